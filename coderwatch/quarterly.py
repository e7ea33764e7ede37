"""The quarterly run: delivery check, landing, every report block, history writes, profiles,
and the CSV publication of the hub-level reports."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import jobs
from .operators.profile import control_totals, profile_numbers, profile_text, text_columns, text_values
from .plans import cmi, code_pnr, entry, hac, listing, pnr, pnr_files, prod, queries, severity, visits
from .session import work_dir
from .sources import delivery, landing
from .sources.csv_sink import write_report_csv, written_counts
from .sources.deliveries import land_delivery
from .sources.history import HistoryStore
from .sources.tables import read_current, read_latest, read_table

Job = Callable[[SparkSession, str], DataFrame]

# Hub-level reports published as CSV folders per period and hub.
CSV_REPORTS: dict[str, Job] = {
    "fac_pnr": jobs.fac_pnr,
    "coder_goal_gap": jobs.coder_goal_gap,
    "fac_pnr_dxpx": jobs.fac_pnr_dxpx,
    "cdr_pnr_dxpx": jobs.cdr_pnr_dxpx,
    "cde_pnr_dxpx": jobs.cde_pnr_dxpx,
    "cdr_entry": jobs.cdr_entry,
    "cdr_cmi_fc": jobs.cdr_cmi_fc,
    "cdr_cmi": jobs.cdr_cmi,
    "cdr_prod": jobs.cdr_prod,
}


def _only(df: DataFrame, periods: Sequence[str] | None) -> DataFrame:
    return df if periods is None else df.where(F.col("period").isin(*periods))


def report_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      periods: Sequence[str] | None = None) -> DataFrame:
    """Write each hub-level report as CSV by period and hub; return rows written per report, period and hub."""
    out = (out_dir or work_dir(spark, "csv", jobs._dir_key(data_dir))).rstrip("/")
    manifest = None
    for name, job in CSV_REPORTS.items():
        df = _only(job(spark, data_dir), periods)
        write_report_csv(df, f"{out}/{name}", periods or ())
        counts = _only(written_counts(spark, f"{out}/{name}", df.schema, name), periods)
        manifest = counts if manifest is None else manifest.unionByName(counts)
    return manifest


class StagedInputs:
    """Shared inputs of one quarterly run, each computed once and written to the run's folder.

    Several reports start from the same cleaned tables (the filled-down visit
    listing, the suggestion listing, the consolidated precision rows, the lead
    facilities). Each is written once as a table in the shared folder and read
    back, which cuts its lineage: later reports neither recompute it nor depend on
    the tasks that made it. Reads of the landed tables keep only the run's
    periods, a partition filter.
    """

    def __init__(self, spark: SparkSession, landed: str, stage_dir: str, periods: Sequence[str] | None):
        self.spark, self.landed, self.stage_dir, self.periods = spark, landed, stage_dir.rstrip("/"), periods
        self._done: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return _only(read_current(self.spark, self.landed, name), self.periods)

    def latest(self, name: str) -> DataFrame:
        return _only(read_latest(self.spark, self.landed, name), self.periods)

    def lookup(self, name: str) -> DataFrame:
        return read_table(self.spark, self.landed, name)

    def staged(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._done:
            path = f"{self.stage_dir}/{name}"
            rows = build()
            rows.write.parquet(path)
            self._done[name] = self.spark.read.schema(rows.schema).parquet(path)
        return self._done[name]

    @property
    def consolidated(self) -> DataFrame:
        return self.staged("pnr_consolidated", lambda: pnr.consolidate_pnr(self.table("pnr_export")))

    @property
    def lead(self) -> DataFrame:
        return self.staged("cdr_fac", lambda: pnr.lead_facility(self.consolidated, self.lookup("facilities")))

    @property
    def code_rows(self) -> DataFrame:
        return self.staged("code_pnr_clean", lambda: code_pnr.clean_code_pnr(self.table("code_pnr_export")))

    @property
    def visits(self) -> DataFrame:
        return self.staged("visit_listing",
                           lambda: visits.visit_listing(self.latest("visit_export"), self.lookup("facilities")))

    @property
    def apr(self) -> DataFrame:
        return self.staged("apr_visits",
                           lambda: visits.apr_visits(visits.drg_long(self.visits), self.lookup("apr_weights")))

    @property
    def severity(self) -> DataFrame:
        return self.staged("severity_per_class", lambda: severity.per_class_from(self.apr, self.visits))

    @property
    def coder_rates(self) -> DataFrame:
        return self.staged("cdr_pnr", lambda: pnr.coder_pnr(self.consolidated, self.lead))

    @property
    def facility_rates(self) -> DataFrame:
        return self.staged("fac_pnr", lambda: pnr.facility_pnr(self.consolidated, self.lookup("facilities")))

    @property
    def queries(self) -> DataFrame:
        return self.staged("query_listing",
                           lambda: queries.query_listing(self.table("query_export"), self.lookup("facilities")))

    @property
    def suggestions(self) -> DataFrame:
        return self.staged("suggested_code_listing", lambda: listing.suggested_code_listing(self.latest("code_listing")))


#: How each report of a run is built from the staged inputs.
RUN_REPORTS: dict[str, Callable[[StagedInputs], DataFrame]] = {
    "fac_pnr": lambda s: s.facility_rates,
    "cdr_fac": lambda s: s.lead,
    "cdr_pnr": lambda s: s.coder_rates,
    "cdr_qry": lambda s: queries.coder_queries(s.queries),
    "fac_qry": lambda s: queries.facility_queries(s.queries),
    "fac_pnr_dxpx": lambda s: code_pnr.facility_code_pnr(s.code_rows),
    "cdr_pnr_dxpx": lambda s: code_pnr.coder_code_pnr(s.code_rows),
    "cde_pnr_dxpx": lambda s: code_pnr.code_pnr(code_pnr.facility_code_pnr(s.code_rows)),
    "cde_pnr_ccmcc": lambda s: code_pnr.ccmcc_code_pnr(code_pnr.code_pnr(code_pnr.facility_code_pnr(s.code_rows)),
                                                       s.lookup("code_ref")),
    "cdr_entry": lambda s: entry.coder_entry(s.table("entry_cells")),
    "fac_entry": lambda s: entry.facility_entry(s.table("entry_cells"), s.lookup("facilities")),
    "cdr_hac": lambda s: hac.coder_hac(s.table("hac_export"), s.lead),
    "cdr_drg_apr_war": lambda s: severity.coder_war(s.severity, s.lead),
    "cdr_cmi_fc": lambda s: cmi.case_mix_by_class(s.table("cmi_export")),
    "cdr_cmi": lambda s: cmi.case_mix(cmi.case_mix_by_class(s.table("cmi_export"))),
    "cdr_prod": lambda s: prod.coder_productivity(s.table("prod_export")),
    "cdr_drg_apr_avg": lambda s: severity.coder_severity_avg(s.severity),
    "cdr_drg_apr_slg": lambda s: severity.coder_slugging(s.severity),
    "cdr_drg_apr_stats": lambda s: severity.coder_severity_stats(s.severity, s.lead),
    "cdr_drg_ms": lambda s: visits.coder_ms_drg(s.visits, visits.ms_visits(visits.drg_long(s.visits))),
    "cdr_acct_rej": lambda s: listing.codes_per_visit(s.suggestions),
}
#: Made for the run's quarters only and not kept in a history.
NOT_KEPT = ("cdr_drg_apr_avg", "cdr_drg_apr_slg", "cdr_drg_apr_stats", "cdr_drg_ms", "cdr_acct_rej")
#: Histories that are profiled once the run's rows are in them, and their numeric columns.
PROFILED = {
    "cdr_pnr": ("accepted", "all_suggested", "all_coded", "precision", "recall"),
    "fac_pnr": ("fac_accepted", "fac_suggested", "fac_coded", "fac_precision", "fac_recall"),
}


def quarterly_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         periods: Sequence[str] | None = None, keep_thru: str | None = None, accept_gaps: bool = False) -> DataFrame:
    """Run every report for ``periods`` (all by default); return a row per period and report.

    The run halts before it writes anything if an expected file of its periods is
    missing, unless ``accept_gaps`` is set. Each run has a folder of its own,
    ``{out_dir}/runs/<id>``, with the list of missing files, the landed exports (current
    rows only), inputs that several reports share, the reports that aren't kept, and the
    profiles. Kept reports replace the run's periods in ``{out_dir}/history/<report>``,
    those without rows included. With ``keep_thru`` the histories let go of earlier
    periods. Then the coder and facility precision histories are profiled per period.

    The rows returned have ``n_rows``, the report's rows in that period, and
    ``missing_files``, the period's files that did not arrive.
    """
    out = (out_dir or work_dir(spark, "quarterly", jobs._dir_key(data_dir))).rstrip("/")
    missing = _only(delivery.missing_files(spark, data_dir), periods)
    if not accept_gaps:
        delivery.require_complete(missing)
    run = f"{out}/runs/{uuid.uuid4().hex}"
    missing.write.parquet(f"{run}/missing_files")
    landed = f"{run}/landed"
    landing.land_current_exports(spark, data_dir, landed)
    covered = periods if periods is not None else landing.landed_periods(spark, landed)
    staged = StagedInputs(spark, landed, f"{run}/stage", periods)
    counts, histories = [], {}
    for name, build in RUN_REPORTS.items():
        rows = build(staged)
        if name in NOT_KEPT:
            rows.write.parquet(f"{run}/reports/{name}")
            rows = spark.read.schema(rows.schema).parquet(f"{run}/reports/{name}")
        else:
            histories[name] = HistoryStore(spark, f"{out}/history/{name}", rows.schema)
            rows = histories[name].read_run(histories[name].write(rows, periods=covered))
            if keep_thru is not None:
                histories[name].trim(keep_thru)
        counts.append(rows.groupBy("period").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("report", F.lit(name)))
    for name, numbers in PROFILED.items():
        stored = histories[name].read()
        profile_numbers(stored, ["period"], numbers).write.parquet(f"{run}/profiles/{name}_numbers")
        profile_text(text_values(stored, name, text_columns(stored))).write.parquet(f"{run}/profiles/{name}_texts")
    grid = spark.createDataFrame([(p, name) for p in covered for name in RUN_REPORTS], "period string, report string")
    gaps = spark.read.schema(missing.schema).parquet(f"{run}/missing_files").groupBy("period").agg(F.count(F.lit(1)).alias("missing_files"))
    found = grid.join(reduce(DataFrame.unionByName, counts), ["period", "report"], "left").join(gaps, "period", "left")
    return found.select("period", "report", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "missing_files")])


def new_quarter_run(spark: SparkSession, data_dir: str, files: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Take delivered workbooks through every kept report into the histories; return control totals.

    ``files`` (path, exported_at, content) are landed and added to the exports of
    ``data_dir``, which stay as they are. Files delivered again replace their earlier
    export. The kept reports are then made for all periods, so that the new quarter can be
    compared with earlier ones, and replace those periods in ``{out_dir}/history/<report>``.

    Each run has a folder of its own, ``{out_dir}/runs/<id>``: ``delivery`` with the landed
    workbooks and the list of damaged and misnamed ones, ``landed`` with all exports,
    ``missing_files`` of the delivered periods, and ``control_totals``, the rows returned:
    per period, report and numeric column the number of rows, of values and their sum.
    """
    out = (out_dir or work_dir(spark, "new_quarter", jobs._dir_key(data_dir))).rstrip("/")
    run = f"{out}/runs/{uuid.uuid4().hex}"
    landed = f"{run}/landed"
    delivered = land_delivery(files, f"{run}/delivery").select("period").distinct()
    landing.land_current_exports(spark, data_dir, landed, deliveries=(f"{run}/delivery",))
    delivery.missing_files(spark, landed).join(delivered, "period", "left_semi").write.parquet(f"{run}/missing_files")
    covered, staged, totals = landing.landed_periods(spark, landed), StagedInputs(spark, landed, f"{run}/stage", None), []
    for name, build in RUN_REPORTS.items():
        if name not in NOT_KEPT:
            rows = build(staged)
            history = HistoryStore(spark, f"{out}/history/{name}", rows.schema)
            stored = history.read_run(history.write(rows, periods=covered))
            totals.append(control_totals(stored, "period", leave_out=("hub", "row_no")).withColumn("report", F.lit(name)))
    found = reduce(DataFrame.unionByName, totals).select("period", "report", "column_name", "n_rows", "filled", "total")
    found.write.parquet(f"{run}/control_totals")
    return spark.read.schema(found.schema).parquet(f"{run}/control_totals")
