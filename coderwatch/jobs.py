"""Entry points: each takes (spark, data_dir), reads the landed tables it needs and runs one report.

``data_dir`` holds one Parquet dataset per table, ``{data_dir}/{table}.parquet``.
Only the current export of every file is read (see ``sources.tables.current_rows``).
Jobs that write (landing, history, CSV, streams) keep their output below the
session's shared checkpoint folder unless given an explicit location.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.profile import profile_text, text_columns, text_values
from .plans import cmi, code_pnr, entry, hac, listing, pnr, pnr_files, prod, queries, research, scorecards, severity, totals, trends, visits
from .session import work_dir
from .sources import delivery, landing
from .sources.deliveries import land_delivery
from .sources.schemas import EXPORT_TABLES
from .sources.history import HistoryStore, with_retention
from .sources.tables import current_rows, read_current, read_latest, read_table


def _dir_key(data_dir: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared checkpoint folder, for reports that read it several times."""
    path = work_dir(df.sparkSession, "stored", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _facilities(spark, d):
    return read_table(spark, d, "facilities")


# --- precision and recall -------------------------------------------------------------

def pnr_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coder x facility precision rows of all hubs and variants, typed."""
    return pnr.consolidate_pnr(read_current(spark, data_dir, "pnr_export"))


def cdr_fac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coder's lead facility per quarter."""
    return pnr.lead_facility(pnr_consolidated(spark, data_dir), _facilities(spark, data_dir))


def cdr_pnr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coder precision and recall per segment and quarter, with the lead facility."""
    cons = pnr_consolidated(spark, data_dir)
    return pnr.coder_pnr(cons, pnr.lead_facility(cons, _facilities(spark, data_dir)))


def fac_pnr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility precision and recall per segment with peer spreads."""
    return pnr.facility_pnr(pnr_consolidated(spark, data_dir), _facilities(spark, data_dir))


def export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current precision export rows breaking a count or rate rule."""
    return pnr_files.export_validation(read_current(spark, data_dir, "pnr_export"))


def period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-period summary statistics of the consolidated precision rows."""
    return pnr_files.period_profile(read_current(spark, data_dir, "pnr_export"))


def coder_goal_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coder subtotal rates per hub file with file statistics and the gap to the 75 percent goal."""
    return pnr_files.coder_goal_gap(read_current(spark, data_dir, "pnr_export"), cdr_fac(spark, data_dir))


def facility_goal_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility pooled rates per hub file above a low-volume cut, with goal gaps."""
    return pnr_files.facility_goal_gap(read_current(spark, data_dir, "pnr_export"))


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hub file, the five best coders by precision and by recall, ties kept."""
    return pnr_files.top_performers(read_current(spark, data_dir, "pnr_export"), cdr_fac(spark, data_dir))


def low_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hub file, coders at or below 55 percent beside their lead facility's coders."""
    return pnr_files.low_performers(read_current(spark, data_dir, "pnr_export"), cdr_fac(spark, data_dir))


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of coder precision and recall from the previous quarter."""
    return pnr_files.period_comparison(cdr_pnr(spark, data_dir))


def facility_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of facility precision and recall from the previous quarter."""
    return pnr_files.facility_period_comparison(pnr_consolidated(spark, data_dir))


def recurring_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coders more than one sd below their peers in two or more quarters."""
    return pnr_files.recurring_outliers(cdr_pnr(spark, data_dir))


# --- precision by code ----------------------------------------------------------------

def code_pnr_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed coder x code and facility x code rows above the volume floor."""
    return code_pnr.clean_code_pnr(read_current(spark, data_dir, "code_pnr_export"))


def fac_pnr_dxpx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility precision and recall per code, segment, hub and quarter."""
    return code_pnr.facility_code_pnr(code_pnr_clean(spark, data_dir))


def cdr_pnr_dxpx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coder precision and recall per code, ranked within hub."""
    return code_pnr.coder_code_pnr(code_pnr_clean(spark, data_dir))


def cde_pnr_dxpx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall per code, segment, hub and quarter from the facility rows."""
    return code_pnr.code_pnr(fac_pnr_dxpx(spark, data_dir))


def cde_pnr_ccmcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inpatient by-code rates restricted to CC/MCC codes."""
    return code_pnr.ccmcc_code_pnr(cde_pnr_dxpx(spark, data_dir), read_table(spark, data_dir, "code_ref"))


def top_coder_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter, the ten coder x code rows with the most suggested and coded codes, per list."""
    return code_pnr.top_coder_codes(code_pnr_clean(spark, data_dir), read_table(spark, data_dir, "code_ref"))


def top_codes_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter, the ten CC/MCC codes and code x facility pairs with the most volume."""
    return code_pnr.top_codes_pooled(code_pnr_clean(spark, data_dir), read_table(spark, data_dir, "code_ref"),
                                     cdr_fac(spark, data_dir))


def flagged_code_pnr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coder precision and recall on unspecified and on chronic codes."""
    return code_pnr.flagged_code_pnr(code_pnr_clean(spark, data_dir), read_table(spark, data_dir, "code_ref"))


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes used in the exports that the code lookup lacks."""
    return code_pnr.unmatched_codes(code_pnr_clean(spark, data_dir), suggested_code_listing(spark, data_dir),
                                    read_table(spark, data_dir, "code_ref"))


def approx_code_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of coder suggested volume per code and quarter."""
    return code_pnr.code_volume_quantiles(code_pnr_clean(spark, data_dir))


# --- entry methods --------------------------------------------------------------------

def _entry(spark, d):
    return read_current(spark, d, "entry_cells")


def entry_method_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per entity, method and file of the entry-method sheets."""
    return entry.entry_method_long(_entry(spark, data_dir))


def cdr_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coder code-entry mix per segment and hub."""
    return entry.coder_entry(_entry(spark, data_dir))


def fac_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility code-entry mix per segment."""
    return entry.facility_entry(_entry(spark, data_dir), _facilities(spark, data_dir))


def entry_mix_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file entry mix as rounded percentages of all four classes."""
    return entry.entry_mix_percent(_entry(spark, data_dir))


def evidence_use_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coders entering at least 75 percent of codes through the evidence view."""
    return entry.evidence_use_flag(_entry(spark, data_dir))


def entry_method_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which entry-method columns each hub's files carry per quarter."""
    return entry.entry_method_drift(_entry(spark, data_dir))


# --- physician queries ----------------------------------------------------------------

def query_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per answered physician query."""
    return queries.query_listing(read_current(spark, data_dir, "query_export", queries.QUERY_INPUT), _facilities(spark, data_dir))


def cdr_qry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physician queries per coder and quarter."""
    return queries.coder_queries(query_listing(spark, data_dir))


def fac_qry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physician queries per facility and quarter."""
    return queries.facility_queries(query_listing(spark, data_dir))


def provider_query_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries sent, answered and agreed per physician and quarter."""
    return queries.provider_query_patterns(read_current(spark, data_dir, "query_export", queries.QUERY_INPUT))


def _query_rate(spark, d, vl):
    ql = query_listing(spark, d)
    return scorecards.query_rate(vl, queries.coder_queries(ql), queries.facility_queries(ql))


def query_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries per visit coded per coder and per facility."""
    return _query_rate(spark, data_dir, visit_listing(spark, data_dir))


def query_rate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of coder query rates within each lead facility."""
    return scorecards.query_rate_spread(query_rate(spark, data_dir), cdr_fac(spark, data_dir))


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations across coders of query rate, severity, precision and volume."""
    vl = visit_listing(spark, data_dir)
    apr = visits.apr_visits(visits.drg_long(vl), read_table(spark, data_dir, "apr_weights"))
    return scorecards.metric_correlations(_query_rate(spark, data_dir, vl), apr, vl, cdr_pnr(spark, data_dir))


# --- HAC, case mix, productivity ------------------------------------------------------

def cdr_hac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case mix and reimbursement before and after HAC adjustment, and HAC rates per coder."""
    return hac.coder_hac(read_current(spark, data_dir, "hac_export"), cdr_fac(spark, data_dir))


def cdr_cmi_fc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed case-mix rows per coder, grouper and financial class."""
    return cmi.case_mix_by_class(read_current(spark, data_dir, "cmi_export"))


def cdr_cmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coder case mix per grouper from the financial-class subtotals."""
    return cmi.case_mix(cdr_cmi_fc(spark, data_dir))


def cdr_prod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inpatient and outpatient productivity stacked."""
    return prod.coder_productivity(read_current(spark, data_dir, "prod_export"))


def normalized_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inpatient minutes per patient day and per DRG weight against the group mean."""
    return prod.normalized_productivity(cdr_prod(spark, data_dir), visit_listing(spark, data_dir),
                                        cdr_fac(spark, data_dir))


def volume_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per coder in the visit listing against the productivity report."""
    return prod.volume_reconciliation(visit_listing(spark, data_dir), cdr_prod(spark, data_dir))


# --- visits and DRGs ------------------------------------------------------------------

def visit_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per printed inpatient visit."""
    return visits.visit_listing(read_latest(spark, data_dir, "visit_export"), _facilities(spark, data_dir))


def drg_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit and DRG slot."""
    return visits.drg_long(visit_listing(spark, data_dir))


def apr_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """APR DRG slots with severity and lookup attributes."""
    return visits.apr_visits(drg_long(spark, data_dir), read_table(spark, data_dir, "apr_weights"))


def ms_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """MS DRG slots with weight and expected stays."""
    return visits.ms_visits(drg_long(spark, data_dir))


def unmapped_groupers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouper texts mapping to neither APR nor MS."""
    return visits.unmapped_groupers(drg_long(spark, data_dir))


def visit_drg_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit with APR and MS measures side by side."""
    vl = visit_listing(spark, data_dir)
    slots = visits.drg_long(vl)
    return visits.visit_drg_wide(vl, visits.apr_visits(slots, read_table(spark, data_dir, "apr_weights")),
                                 visits.ms_visits(slots))


def cdr_drg_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per coder and MS-DRG."""
    vl = visit_listing(spark, data_dir)
    return visits.coder_ms_drg(vl, visits.ms_visits(visits.drg_long(vl)))


def coder_drg_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean severity, stay and visits per coder and MS-DRG."""
    return visits.coder_drg_summary(visit_drg_wide(spark, data_dir))


def facility_cmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean MS-DRG weight and visits per facility, group and quarter."""
    return visits.facility_cmi(visit_drg_wide(spark, data_dir), _facilities(spark, data_dir))


def visit_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit ids listed under more than one hub in a period."""
    return visits.visit_id_collisions(read_current(spark, data_dir, "visit_export", ["visit_id"]))


def _per_class(spark, d):
    vl = visit_listing(spark, d)
    apr = visits.apr_visits(visits.drg_long(vl), read_table(spark, d, "apr_weights"))
    return severity.per_class_from(apr, vl)


def cdr_drg_apr_war(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean APR WAR of medical and surgical visits per coder, with lead facility and quadrant."""
    return severity.coder_war(_per_class(spark, data_dir), cdr_fac(spark, data_dir))


def cdr_drg_apr_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean APR SOI, ROM and their sum per coder and class."""
    return severity.coder_severity_avg(_per_class(spark, data_dir))


def cdr_drg_apr_slg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity slugging score per coder and class."""
    return severity.coder_slugging(_per_class(spark, data_dir))


def cdr_drg_apr_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity averages, slugging and WAR in one row per coder."""
    return severity.coder_severity_stats(_per_class(spark, data_dir), cdr_fac(spark, data_dir))


def war_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data behind the WAR scatter chart over all quarters."""
    return severity.war_chart_data(cdr_drg_apr_war(spark, data_dir))


def visit_outcome_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outs, singles, doubles, triples and home runs of each coder's APR visits."""
    return severity.visit_outcome_class(visit_drg_wide(spark, data_dir))


def adjusted_cmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coder case-mix index with and without obstetric and newborn visits."""
    vl = visit_listing(spark, data_dir)
    return severity.adjusted_cmi(visits.apr_visits(visits.drg_long(vl), read_table(spark, data_dir, "apr_weights")), vl)


def facility_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """APR severity, MS-DRG spread and productivity per facility."""
    vl = visit_listing(spark, data_dir)
    slots = visits.drg_long(vl)
    return scorecards.facility_patterns(vl, visits.apr_visits(slots, read_table(spark, data_dir, "apr_weights")),
                                        visits.ms_visits(slots), cdr_prod(spark, data_dir), cdr_fac(spark, data_dir))


# --- suggested-code listing -----------------------------------------------------------

def suggested_code_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit and suggested code."""
    return listing.suggested_code_listing(read_latest(spark, data_dir, "code_listing"))


def cdr_acct_rej(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each suggested-code row with the number of suggested codes on its visit."""
    return listing.codes_per_visit(suggested_code_listing(spark, data_dir))


def rejection_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten non-accepted suggestions per coder for the coder's top codes, drawn reproducibly."""
    return listing.rejection_audit_sample(suggested_code_listing(spark, data_dir), top_coder_codes(spark, data_dir),
                                          read_table(spark, data_dir, "code_ref"))


def rejection_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a code's rejected suggestions come from one coder or from all."""
    return listing.rejection_sources(suggested_code_listing(spark, data_dir))


def approx_distinct_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct visits per coder and quarter."""
    return listing.approx_distinct_visits(suggested_code_listing(spark, data_dir))


# --- scorecards and activity ----------------------------------------------------------

def _eligible_apr(spark, d, attr):
    vl = visit_listing(spark, d)
    return severity.eligible_apr(visits.apr_visits(visits.drg_long(vl), read_table(spark, d, "apr_weights")), vl, attr)


def correction_impact(spark: SparkSession, data_dir: str, last_run_at: str = "2019-01-31 00:00:00") -> DataFrame:
    """Published precision and recall figures that exports after ``last_run_at`` change.

    Needs the exports as delivered: a landed folder no longer holds the replaced ones.
    """
    exports = read_table(spark, data_dir, "pnr_export")
    last_run = F.lit(last_run_at).cast(exports.schema["exported_at"].dataType)
    return trends.correction_impact(pnr.consolidate_pnr(current_rows(exports.where(F.col("exported_at") <= last_run))),
                                    pnr.consolidate_pnr(current_rows(exports)))


def facility_quarter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility precision, entry mix and APR severity side by side for every quarter."""
    return trends.facility_quarter_history(pnr_consolidated(spark, data_dir), fac_entry(spark, data_dir),
                                           _eligible_apr(spark, data_dir, "facility"))


def coder_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coder's inpatient accuracy, severity and speed against the quarter's coder means."""
    return trends.coder_strengths(cdr_pnr(spark, data_dir), _eligible_apr(spark, data_dir, "coder_id"), cdr_prod(spark, data_dir))


def coder_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hub file and coder: subtotal rates, entry mix and productivity."""
    return scorecards.coder_scorecard(coder_goal_gap(spark, data_dir), entry_mix_percent(spark, data_dir),
                                      cdr_prod(spark, data_dir))


def facility_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hub file and facility: pooled rates and entry mix."""
    return scorecards.facility_scorecard(facility_goal_gap(spark, data_dir), entry_mix_percent(spark, data_dir))


def quadrant_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data behind the coder quadrant charts."""
    return scorecards.quadrant_chart_data(coder_scorecard(spark, data_dir))


def zero_activity_coders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coders with no assisted codes, no queries or no HACs in a quarter."""
    cons = pnr_consolidated(spark, data_dir)
    lead = pnr.lead_facility(cons, _facilities(spark, data_dir))
    hac_rows = hac.coder_hac(read_current(spark, data_dir, "hac_export"), lead)
    return scorecards.zero_activity_coders(visit_listing(spark, data_dir), pnr.coder_pnr(cons, lead),
                                           query_listing(spark, data_dir), hac_rows)


def coder_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coder and quarter, the coder's volume in every report in one row."""
    cons = pnr_consolidated(spark, data_dir)
    lead = pnr.lead_facility(cons, _facilities(spark, data_dir))
    return scorecards.coder_workload(
        pnr.coder_pnr(cons, lead), cdr_prod(spark, data_dir), visit_listing(spark, data_dir), cdr_qry(spark, data_dir),
        hac.coder_hac(read_current(spark, data_dir, "hac_export"), lead), suggested_code_listing(spark, data_dir),
    )


def unmatched_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility names used in the exports that the facility lookup lacks."""
    cons = pnr_consolidated(spark, data_dir)
    sources = {
        "pnr": pnr.detail_rows(cons),
        "code_pnr": code_pnr_clean(spark, data_dir).where(F.col("entity_kind") == "fac"),
        "query": query_listing(spark, data_dir),
        "entry": fac_entry(spark, data_dir),
    }
    return scorecards.unmatched_facilities(sources, _facilities(spark, data_dir))


# --- research of outliers ---------------------------------------------------------------

def visit_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visit its coder, facility, severity and stay, beside its physician queries and suggested codes."""
    return research.visit_record(visit_listing(spark, data_dir), read_current(spark, data_dir, "query_export", queries.QUERY_INPUT),
                                 suggested_code_listing(spark, data_dir), _facilities(spark, data_dir))


def accepted_instead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which codes coders accept on visits where they refuse another one, against chance."""
    return research.accepted_instead(_stored(research.code_outcomes(suggested_code_listing(spark, data_dir)), "code-outcomes"))


def severity_given_drg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity that coders and facilities capture, against that of all visits with the same DRGs."""
    vl = visit_listing(spark, data_dir)
    return research.severity_given_drg(visits.apr_visits(visits.drg_long(vl), read_table(spark, data_dir, "apr_weights")), vl)


def coder_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person of the exports, and whose figures the reports file under a nickname or merge."""
    columns = dict.fromkeys(("pnr_export", "code_pnr_export"), "reviewer") | {"query_export": "query_author_1"}
    columns |= dict.fromkeys(("hac_export", "visit_export", "cmi_export", "prod_export", "code_listing"), "coder")
    exports = {name: (read_latest(spark, data_dir, name), column) for name, column in columns.items()}
    exports["entry_cells"] = entry_method_long(spark, data_dir).where(F.col("entity_kind") == "cdr"), "entity"
    return research.coder_directory(_stored(research.coder_labels(exports), "coder-labels"))


# --- landing, delivery and history ----------------------------------------------------

def current_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land every export table's current rows partitioned by period; returns the manifest."""
    out = out_dir or work_dir(spark, "landed", _dir_key(data_dir))
    return landing.land_current_exports(spark, data_dir, out)


def delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected report files that did not arrive, per hub and period."""
    return delivery.missing_files(spark, data_dir)


def rerun_candidates(spark: SparkSession, data_dir: str,
                     last_run_at: dt.datetime = dt.datetime(2019, 1, 31)) -> DataFrame:
    """Files that arrived or were corrected after the last run."""
    return delivery.rerun_candidates(spark, data_dir, last_run_at)


def _ordered_periods(df: DataFrame) -> list[str]:
    from .functions.labels import period_order

    rows = df.select("period").distinct().orderBy(period_order("period")).collect()
    return [r.period for r in rows]


def history_merge(spark: SparkSession, data_dir: str, history_dir: str | None = None,
                  mode: str = "replace") -> DataFrame:
    """Store coder precision one quarter at a time, then rerun two quarters; return the stored history.

    With the default mode a rerun replaces its quarter, so the history equals the
    report over all quarters whatever the number of reruns.
    """
    rates = cdr_pnr(spark, data_dir)
    path = history_dir or work_dir(spark, "history", _dir_key(data_dir), f"cdr_pnr_{mode}")
    store = HistoryStore(spark, path, rates.schema)
    periods = _ordered_periods(rates)
    reruns = [p for p in periods if p in ("2018.2", "2018.4")]
    for p in periods + reruns:
        store.write(rates.where(F.col("period") == p), mode=mode, periods=[p])
    return store.read()


def history_retention(spark: SparkSession, data_dir: str, keep_thru: str = "2018.2",
                      history_dir: str | None = None) -> DataFrame:
    """Stored coder precision at or after ``keep_thru`` plus the newest quarter's new rows."""
    from .functions.labels import period_order

    rates = cdr_pnr(spark, data_dir)
    periods = _ordered_periods(rates)
    newest = periods[-1]
    path = history_dir or work_dir(spark, "history", _dir_key(data_dir), "cdr_pnr_retention")
    store = HistoryStore(spark, path, rates.schema)
    store.write(rates.where(period_order("period") < period_order(F.lit(newest))))
    return with_retention(store, rates.where(F.col("period") == newest), keep_thru)


# --- streaming ------------------------------------------------------------------------

def _stream(spark: SparkSession, data_dir: str, table: str) -> str:
    """Take in the table's files that have not been read yet; returns the folder of arrived rows."""
    from .sources.tables import table_path
    from .streaming.ingest import start_ingest

    base = work_dir(spark, "streams", _dir_key(data_dir), table)
    start_ingest(spark, table_path(data_dir, table), table, f"{base}/arrived", f"{base}/arrived_checkpoint").awaitTermination()
    return f"{base}/arrived"


def streaming_cdr_pnr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the precision exports into an append-only table, then report coder precision on its current rows."""
    from .streaming.ingest import coder_pnr_view

    return coder_pnr_view(spark, _stream(spark, data_dir, "pnr_export"), _facilities(spark, data_dir))


def streaming_code_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the suggested-code listing into an append-only table, then count codes per visit on its current rows."""
    from .streaming.ingest import code_listing_view

    return code_listing_view(spark, _stream(spark, data_dir, "code_listing"))


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hub-level reports as CSV folders per quarter and hub; returns rows written."""
    from .quarterly import report_csv_export as run

    return run(spark, data_dir)


def quarterly_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole quarterly run over every period, going on where files are missing."""
    from .quarterly import quarterly_report_run as run

    return run(spark, data_dir, accept_gaps=True)


# --- deliveries -----------------------------------------------------------------------

def workbook_landing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the delivered workbooks as export tables in a new folder; return every landed cell.

    Damaged and misnamed files are listed in the folder's table ``problems``.
    """
    out = out_dir or work_dir(spark, "deliveries", uuid.uuid4().hex)
    return land_delivery(spark.read.parquet(f"{data_dir}/workbook_files.parquet"), out)


def new_quarter_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take the delivered workbooks through every kept report; return control totals of all quarters."""
    from .quarterly import new_quarter_run as run

    return run(spark, data_dir, spark.read.parquet(f"{data_dir}/workbook_files.parquet"), out_dir)


def printed_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files whose rows don't add up to the totals they print."""
    current = lambda name, *columns: read_current(spark, data_dir, name, list(columns))
    return totals.printed_totals_check(
        current("pnr_export", "reviewer", "facility", "all_suggested", "accepted", "all_coded"), read_current(spark, data_dir, "entry_cells"),
        current("prod_export", "coder", "hold_transactions", "coding_transactions", "visits_coded"), read_latest(spark, data_dir, "code_listing"))


def text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text column of the exports and of the coder and facility precision reports, per quarter."""
    sources = {name: read_current(spark, data_dir, name) for name in EXPORT_TABLES if name != "entry_cells"}
    sources |= {"cdr_pnr": cdr_pnr(spark, data_dir), "fac_pnr": fac_pnr(spark, data_dir)}
    return profile_text(reduce(DataFrame.unionByName, [text_values(df, name, text_columns(df)) for name, df in sources.items()]))
