"""Properties: partitioning does not change results, shares add to 1, a multi-period run
equals its single-period runs, and fill-down equals a running last value on random files."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coderwatch.operators.fill import fill_down
from coderwatch.plans import pnr, queries
from coderwatch.sources.tables import read_current, read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    cur = read_current(spark, sf001, "pnr_export")
    fac = read_table(spark, sf001, "facilities")

    def run(c):
        cons = pnr.consolidate_pnr(c)
        return pnr.coder_pnr(cons, pnr.lead_facility(cons, fac))

    assert rows(run(cur)) == rows(run(cur.repartition(13, "hub"))) == rows(run(cur.coalesce(1)))


def test_query_shares_add_to_one(spark, sf001):
    listing = queries.query_listing(read_current(spark, sf001, "query_export"), read_table(spark, sf001, "facilities"))
    for report in (queries.coder_queries(listing), queries.facility_queries(listing)):
        sums = report.groupBy("period").agg(F.sum("qry_prptn").alias("s"), F.sum("qry_dstn_mean").alias("d")).collect()
        assert sums and all(abs(r.s - 1) < 1e-9 and abs(r.d) < 1e-9 for r in sums)


def test_multi_period_run_equals_single_period_runs(spark, sf001):
    cur = read_current(spark, sf001, "pnr_export")
    fac = read_table(spark, sf001, "facilities")

    def run(c):
        cons = pnr.consolidate_pnr(c)
        return pnr.coder_pnr(cons, pnr.lead_facility(cons, fac))

    periods = [r.period for r in cur.select("period").distinct().collect()]
    single = []
    for p in periods:
        single += rows(run(cur.where(F.col("period") == p)))
    assert rows(run(cur)) == sorted(single, key=repr)


files = st.dictionaries(
    st.sampled_from(["a", "b", "c"]),
    st.lists(st.one_of(st.none(), st.sampled_from(["x", "y", "z"])), min_size=1, max_size=60),
    min_size=1,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=files, block=st.integers(min_value=1, max_value=9))
def test_fill_down_equals_running_last(spark, files, block):
    data = [(path, i + 1, v) for path, vals in files.items() for i, v in enumerate(vals)]
    df = spark.createDataFrame(data, "path string, row_no long, label string")
    got = {(r.path, r.row_no): r.label for r in fill_down(df, ["label"], block_rows=block).collect()}
    expect = {}
    last = defaultdict(lambda: None)
    for path, row_no, v in sorted(data):
        last[path] = v if v is not None else last[path]
        expect[(path, row_no)] = last[path]
    assert got == expect
