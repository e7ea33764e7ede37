"""A row removed from any report that prints totals is noticed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coderwatch.plans.totals import printed_totals_check
from coderwatch.sources.tables import read_current

TABLES = ("pnr_export", "entry_cells", "prod_export", "code_listing")
DETAIL = {"pnr_export": "facility not in ('---') and all_suggested > 0 and trim(reviewer) <> 'Grand Totals'",
          "entry_cells": "row_no >= 13 and trim(cells[0]) not in ('', 'Totals', 'Entry Method') and try_cast(trim(cells[1]) as int) > 0",
          "prod_export": "trim(coder) <> 'Total' and visits_coded > 0", "code_listing": "trim(visit_id) <> ''"}


@pytest.mark.parametrize("cut", TABLES)
def test_a_removed_row_is_found(spark, sf0001, cut):
    current = {t: read_current(spark, sf0001, t) for t in TABLES}
    wrong = printed_totals_check(*current.values())
    known = {r["path"] for r in wrong.collect()}
    one = current[cut].where(DETAIL[cut]).where(~F.col("path").isin(*known)).orderBy("path", "row_no").first()
    current[cut] = current[cut].where((F.col("path") != one["path"]) | (F.col("row_no") != one["row_no"]))
    found = printed_totals_check(*current.values()).where(F.col("path") == one["path"]).collect()
    assert found and all(r["printed"] > r["summed"] for r in found)


def test_a_file_cut_off_before_its_total_is_found(spark, sf0001):
    current = {t: read_current(spark, sf0001, t) for t in TABLES}
    current["prod_export"] = current["prod_export"].where("trim(coder) <> 'Total' or hub <> 2")
    found = printed_totals_check(*current.values()).where("measure = 'no total row'").collect()
    files = current["prod_export"].where("hub = 2").select("path").distinct().count()
    assert files and sum("Prod016" in r["path"] and r["hub"] == 2 for r in found) == files
