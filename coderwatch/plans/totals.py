"""Checking report files against the totals they print, to notice cut-off or damaged exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.labels import to_long
from ..operators.fill import fill_down
from .entry import FIRST_DATA_ROW, entry_method_long, file_headers

NO_TOTAL = "no total row"
COLUMNS = ["path", "period", "hub", "row_no", "measure", "printed", "summed"]


def _without_total(files: DataFrame, totals: DataFrame) -> DataFrame:
    """One row for every file of ``files`` that has no row in ``totals``."""
    return files.select("path", "period", "hub").distinct().join(totals.select("path").distinct(), "path", "left_anti").select(
        "path", "period", "hub", F.lit(None).cast("bigint").alias("row_no"), F.lit(NO_TOTAL).alias("measure"),
        F.lit(None).cast("bigint").alias("printed"), F.lit(None).cast("bigint").alias("summed"))


def column_totals(current: DataFrame, total: Column, detail: Column, measures: Sequence[str]) -> DataFrame:
    """Total rows whose columns differ from the sums of the file's detail rows, and files without a total row."""
    sums = current.groupBy("path").agg(*[F.coalesce(F.sum(F.when(detail, F.col(m))), F.lit(0)).alias(f"sum_{m}") for m in measures])
    totals = current.where(total)
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("printed"), F.col(f"sum_{m}").alias("summed")) for m in measures]))
    wrong = totals.join(sums, "path").select("path", "period", "hub", "row_no", each.alias("m")).select("path", "period", "hub", "row_no", "m.*")
    return wrong.where("printed <> summed").unionByName(_without_total(current, totals))


def method_totals(current: DataFrame) -> DataFrame:
    """Total rows of entry-method sheets whose counts differ from the entities' counts per method, and sheets without a total row."""
    totals = current.where((F.col("row_no") >= FIRST_DATA_ROW) & (F.trim(F.get("cells", 0)) == "Totals"))
    printed = totals.join(file_headers(current), "path").select("path", "period", "hub", "row_no", "cells", F.explode("methods").alias("m"))
    printed = printed.select("path", "period", "hub", "row_no", F.col("m.method").alias("measure"), to_long(F.get("cells", F.col("m.pos"))).alias("printed"))
    sums = entry_method_long(current).groupBy("path", F.col("method").alias("measure")).agg(F.sum("method_count").alias("summed"))
    compared = printed.join(sums, ["path", "measure"], "left").withColumn("summed", F.coalesce("summed", F.lit(0)))
    return compared.where("printed <> summed").select(COLUMNS).unionByName(_without_total(current, totals))


def listed_code_totals(latest: DataFrame) -> DataFrame:
    """Group rows of the suggestion listing whose total differs from the visits listed below them, up to the next group row.

    Groups are found block by block, so neither a long file nor a long group meets in one task.
    """
    rows = latest.select("path", "period", "hub", "row_no", "total_codes", F.col("code_label").isNotNull().alias("is_group"),
                         (F.trim("visit_id") != "").alias("is_visit"))
    rows = fill_down(rows.withColumn("group_row", F.when(F.col("is_group"), F.col("row_no"))), ["group_row"], distinct=True)
    groups = rows.where("group_row is not null").groupBy("path", "period", "hub", F.col("group_row").alias("row_no")).agg(
        F.max(F.when(F.col("is_group"), F.col("total_codes"))).alias("printed"), F.count_if("is_visit").alias("summed"))
    return groups.where("printed <> summed").withColumn("measure", F.lit("total_codes")).select(COLUMNS)


def printed_totals_check(pnr: DataFrame, entry: DataFrame, productivity: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per printed total that its file's rows don't add up to, over the four reports that print totals.

    Takes the current rows of the precision, entry-method and productivity exports, and
    the latest ones of the suggestion listing. Blank totals aren't checked, blank details
    count 0. A file without a total row is listed too, except for the listing, which has
    a total per code and none at its end.
    """
    label = lambda c: F.coalesce(F.trim(c), F.lit(""))
    coders = column_totals(pnr, label("reviewer") == "Grand Totals", (label("reviewer") != "Grand Totals") & (label("facility") != "---"),
                           ("all_suggested", "accepted", "all_coded"))
    time = column_totals(productivity, label("coder") == "Total", label("coder") != "Total", ("hold_transactions", "coding_transactions", "visits_coded"))
    return coders.unionByName(time).unionByName(method_totals(entry)).unionByName(listed_code_totals(listing))
