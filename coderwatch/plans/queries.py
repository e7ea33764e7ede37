"""Physician queries (CDI09d exports): one cleaned row per answered query and per-coder,
per-facility and per-physician counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.arith import ratio
from ..functions.labels import coder_id, split_provider
from ..operators.grouping import share_and_deviation

WITHDRAWN = "Withdrawn/Not Applicable"


#: Columns that the query reports read; patient identifiers are not among them.
QUERY_INPUT = ["query_author_1", "visit_id", "facility_1", "queried_provider", "responding_provider", "provider_response",
               "soi_rom", "soi_rom_1"]


def _query_rows(current: DataFrame) -> DataFrame:
    return current.where(F.coalesce(F.trim("visit_id"), F.lit("")) != "")


def sent_queries(current: DataFrame) -> DataFrame:
    """Queries that were sent and not withdrawn, answered or not."""
    return _query_rows(current).where(~F.trim("provider_response").eqNullSafe(WITHDRAWN))


def query_listing(current: DataFrame, facilities: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """One row per answered query without patient identifiers.

    Withdrawn queries are always dropped; queries without a response are dropped
    unless ``keep_unanswered``.
    """
    resp = F.trim("provider_response")
    d = _query_rows(current)
    if keep_unanswered:
        d = d.where(~resp.eqNullSafe(WITHDRAWN))
    else:
        d = d.where(resp.isNotNull() & (resp != "") & (resp != WITHDRAWN))
    q_name, q_id = split_provider("queried_provider")
    r_name, r_id = split_provider("responding_provider")
    d = d.select(
        "period", "hub", "path", "row_no",
        coder_id("query_author_1").alias("coder_id"),
        "visit_id",
        F.trim("facility_1").alias("facility"),
        q_name.alias("queried_provider"), q_id.alias("queried_md_id"),
        r_name.alias("responding_provider"), r_id.alias("resp_md_id"),
        "provider_response", "soi_rom", "soi_rom_1",
    )
    d = d.join(facilities.select("facility", "fac", "grp", "vol_pctle_2018"), on="facility", how="left")
    return d.select(
        "period", "hub", "path", "row_no", "coder_id", "visit_id", "facility", "fac", "grp", "vol_pctle_2018",
        "queried_provider", "queried_md_id", "responding_provider", "resp_md_id", "provider_response",
        "soi_rom", "soi_rom_1",
    )


def _counts(listing: DataFrame, keys: list[str]) -> DataFrame:
    g = listing.groupBy("period", *keys).agg(F.count(F.lit(1)).alias("qry_n"))
    return share_and_deviation(g, ["period"], "qry_n", "qry_prptn", "qry_dstn_mean")


def coder_queries(listing: DataFrame) -> DataFrame:
    """Queries per coder and period, share of the period's queries and distance from the mean coder."""
    return _counts(listing, ["coder_id"]).select("period", "coder_id", "qry_n", "qry_prptn", "qry_dstn_mean")


def facility_queries(listing: DataFrame) -> DataFrame:
    """Queries per facility and period, share and distance from the mean facility."""
    return _counts(listing, ["facility", "fac", "grp"]).select(
        "period", "facility", "fac", "grp", "qry_n", "qry_prptn", "qry_dstn_mean"
    )


def provider_query_patterns(current: DataFrame) -> DataFrame:
    """Per queried physician and period: queries sent, answered, agreed and answered by someone else."""
    resp = F.trim("provider_response")
    d = sent_queries(current)
    q_name, q_id = split_provider("queried_provider")
    _, r_id = split_provider("responding_provider")
    d = d.select("period", q_name.alias("name"), q_id.alias("queried_md_id"), r_id.alias("resp_md_id"),
                 "provider_response", (F.coalesce(resp, F.lit("")) != "").alias("_answered"))
    g = d.groupBy("period", "queried_md_id").agg(
        F.min("name").alias("queried_provider"),
        F.count(F.lit(1)).alias("queries"),
        F.count_if("_answered").alias("answered"),
        F.count_if(F.col("provider_response") == "Agreed").alias("agreed"),
        F.count_if(F.col("_answered") & (F.col("resp_md_id").isNull() | ~F.col("resp_md_id").eqNullSafe(F.col("queried_md_id")))).alias(
            "other_responder"
        ),
    )
    return g.withColumn("agree_rate", ratio("agreed", "answered")).select(
        "period", "queried_md_id", "queried_provider", "queries", "answered", "agreed", "agree_rate",
        "other_responder",
    )
