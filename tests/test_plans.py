"""Plan checks: reports stay in the JVM, never window over a whole table, and broadcast fixed lookups."""

from __future__ import annotations

import re

import pytest

from coderwatch import jobs

from .compare import plan_text

WRITING_JOBS = {"current_exports", "history_merge", "history_retention", "report_csv_export",
                "quarterly_report_run", "streaming_cdr_pnr", "streaming_code_listing"}
REPORTS = sorted(
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name)) and getattr(jobs, name).__module__ == jobs.__name__
    and name not in WRITING_JOBS and name not in ("rerun_candidates",)
)


@pytest.mark.parametrize("name", REPORTS)
def test_plan_is_jvm_only_and_partitioned(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    physical = plan.split("== Physical Plan ==")[1]
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas)", physical)
    # a window without partition keys would put every row in one task
    for line in physical.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"windowspecdefinition\((?:[^,()]+ (?:ASC|DESC)|specifiedwindowframe)", line), line


@pytest.mark.parametrize("name, lookup", [("apr_visits", "apr_weights"), ("cde_pnr_ccmcc", "code_ref"),
                                          ("top_coder_codes", "code_ref")])
def test_fixed_lookups_are_broadcast(spark, sf0001, name, lookup):
    physical = plan_text(getattr(jobs, name)(spark, sf0001)).split("== Physical Plan ==")[1]
    assert "BroadcastHashJoin" in physical and f"{lookup}.parquet" in physical


def test_window_check_catches_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    lines = [ln for ln in plan_text(df).split("== Physical Plan ==")[1].splitlines() if re.search(r"\bWindow \[", ln)]
    assert any(re.search(r"windowspecdefinition\((?:[^,()]+ (?:ASC|DESC)|specifiedwindowframe)", ln) for ln in lines)


@pytest.mark.parametrize("name", ["top_coder_codes", "rejection_audit_sample", "top_performers"])
def test_top_lists_are_limited_before_the_shuffle(spark, sf0001, name):
    physical = plan_text(getattr(jobs, name)(spark, sf0001)).split("== Physical Plan ==")[1]
    # one limit per task before the exchange and one after it
    assert physical.count("WindowGroupLimit") >= 2
