"""How often the reports over the suggested-code listing, the largest table, shuffle its rows."""

from __future__ import annotations

import re

import pytest

from coderwatch import jobs
from coderwatch.plans import research
from coderwatch.sources.schemas import ddl
from coderwatch.streaming.ingest import code_listing_view

TABLES = ("code_listing", "code_pnr_export", "pnr_export", "prod_export", "visit_export", "query_export", "hac_export", "facilities", "code_ref")
#: Each report with its shuffles of rows that have a visit id, those of its other exports included.
REPORTS = {
    "visit_record": (jobs.visit_record, 6),
    "cdr_acct_rej": (jobs.cdr_acct_rej, 2),
    "approx_distinct_visits": (jobs.approx_distinct_visits, 2),
    "streaming_code_listing": (lambda spark, folder: code_listing_view(spark, f"{folder}/code_listing.parquet"), 2),
    "suggested_code_listing": (jobs.suggested_code_listing, 1),
    "unmatched_codes": (jobs.unmatched_codes, 1),
    "rejection_sources": (jobs.rejection_sources, 1),
    "coder_workload": (jobs.coder_workload, 4),
    "accepted_instead": (lambda spark, folder: research.code_outcomes(jobs.suggested_code_listing(spark, folder)), 1),
}


@pytest.fixture
def large_tables(spark, scratch):
    """Empty export tables that are planned as if they were too large to broadcast."""
    for name in TABLES:
        spark.createDataFrame([], ddl(name)).write.parquet(f"{scratch}/{name}.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield scratch
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("report", REPORTS)
def test_listing_rows_are_shuffled_once_per_step(spark, large_tables, report):
    build, shuffles = REPORTS[report]
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = build(spark, large_tables)._jdf.queryExecution().explainString(formatted)
    inputs = re.findall(r"^\(\d+\) Exchange\s*\nInput \[\d+\]: \[(.*)\]", plan, re.M)
    assert sum("visit_id#" in columns for columns in inputs) == shuffles
