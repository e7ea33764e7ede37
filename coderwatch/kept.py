"""Reports that keep their rows: each is stored by period in its history and returned from there.

The reports themselves are in ``jobs``, which other reports build on. Here each run adds
its rows to the report's history below the shared checkpoint folder, or below ``out_dir``,
where they replace those of earlier runs for the same periods.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from . import jobs
from .session import work_dir
from .sources.history import HistoryStore


def history_of(spark: SparkSession, data_dir: str, report: str, schema, out_dir: str | None = None) -> HistoryStore:
    """The history that ``report`` keeps for the exports of ``data_dir``."""
    root = out_dir or work_dir(spark, "kept", jobs._dir_key(data_dir))
    return HistoryStore(spark, f"{root.rstrip('/')}/{report}", schema)


def kept(job: Callable[[SparkSession, str], DataFrame]) -> Callable[..., DataFrame]:
    """``job`` with its rows stored in its history; returns the stored rows of this run."""

    @wraps(job)
    def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
        rows = job(spark, data_dir)
        store = history_of(spark, data_dir, job.__name__, rows.schema, out_dir)
        return store.read_run(store.write(rows))

    return run


pnr_consolidated = kept(jobs.pnr_consolidated)
export_validation = kept(jobs.export_validation)  # its history is the quarantine of failing rows
fac_pnr = kept(jobs.fac_pnr)
cdr_fac = kept(jobs.cdr_fac)
cdr_pnr = kept(jobs.cdr_pnr)
cdr_qry = kept(jobs.cdr_qry)
fac_qry = kept(jobs.fac_qry)
fac_pnr_dxpx = kept(jobs.fac_pnr_dxpx)
cdr_pnr_dxpx = kept(jobs.cdr_pnr_dxpx)
cde_pnr_dxpx = kept(jobs.cde_pnr_dxpx)
cde_pnr_ccmcc = kept(jobs.cde_pnr_ccmcc)
cdr_entry = kept(jobs.cdr_entry)
fac_entry = kept(jobs.fac_entry)
cdr_hac = kept(jobs.cdr_hac)
cdr_drg_apr_war = kept(jobs.cdr_drg_apr_war)
cdr_cmi_fc = kept(jobs.cdr_cmi_fc)
cdr_cmi = kept(jobs.cdr_cmi)
cdr_prod = kept(jobs.cdr_prod)
visit_record = kept(jobs.visit_record)
