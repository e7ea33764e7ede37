"""A delivered quarter on its way through the reports into the histories."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from coderwatch import jobs
from coderwatch.sources.tables import read_table


def test_a_new_quarter_joins_earlier_ones_and_reruns_change_nothing(spark, sf0001, scratch):
    first = {tuple(r) for r in jobs.new_quarter_run(spark, sf0001, scratch).collect()}
    assert {tuple(r) for r in jobs.new_quarter_run(spark, sf0001, scratch).collect()} == first
    found = {r[:3]: r[3:] for r in first}
    assert len(found) == len(first) and len({report for _, report, _ in found}) == 16
    rates = jobs.cdr_pnr(spark, sf0001).groupBy("period").agg(F.count(F.lit(1)).alias("n"), F.sum("accepted").alias("accepted"))
    for r in rates.collect():  # earlier quarters are as without the delivery
        assert found[r["period"], "cdr_pnr", "accepted"] == (r["n"], r["n"], pytest.approx(r["accepted"]))
    (new,) = {period for period, _, _ in found} - {r["period"] for r in rates.collect()}

    run = glob.glob(f"{scratch}/runs/*")[0]
    delivered = read_table(spark, f"{run}/delivery", "prod_export").join(
        read_table(spark, f"{run}/delivery", "prod_export").groupBy("path").agg(F.max("exported_at").alias("exported_at")), ["path", "exported_at"])
    landed = read_table(spark, f"{run}/landed", "prod_export").where(F.col("period") == new)
    assert landed.count() == delivered.count() > 0
    assert {r[0] for r in spark.read.parquet(f"{run}/missing_files").select("period").distinct().collect()} <= {new}
    assert not spark.read.parquet(f"{run}/delivery/problems").isEmpty()
