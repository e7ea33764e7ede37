"""Inpatient visit listing (IP004 exports) and its DRG slots.

The printed listing states coder and financial class on group rows only; they
are carried down within each file. Each visit has a primary DRG slot (the
``_1`` columns) and an optional secondary slot. Visits are identified by
(period, hub, visit_id), never by the id alone, since ids repeat across hubs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import (
    classify_grouper, coder_id, drg_label_parts, patient_type, principal_code, soi_rom_parts, to_int,
)
from ..operators.fill import fill_down

VISIT = ["period", "hub", "visit_id"]
MAPPED_GROUPERS = ("APRDRG", "MSDRG")
OBSTETRIC_NEWBORN_MDC = ("14", "15")


VISIT_INPUT = ["coder", "financial_class", "visit_id", "pt_type", "disch_disposition", "prin_dx", "prin_proc",
               "drg", "soi_rom", "drg_1", "soi_rom_1", "los", "disch_date", "wgt", "alos", "glos", "wgt_1", "alos_1",
               "glos_1"]


def visit_listing(latest: DataFrame, facilities: DataFrame) -> DataFrame:
    """One row per printed visit, coder and financial class filled down, codes parsed, facility derived.

    ``latest`` holds the rows of each file's latest export (repeats may remain);
    patient identifiers are dropped before anything else happens.
    """
    d = latest.select("period", "hub", "path", "row_no", *VISIT_INPUT)
    d = fill_down(d, ["coder", "financial_class"], distinct=True)
    d = d.where(F.coalesce(F.trim("visit_id"), F.lit("")) != "")
    ip_op, ptype = patient_type("pt_type")
    d = d.select(
        "*",
        coder_id("coder").alias("coder_id"),
        ip_op.alias("ip_op"),
        ptype.alias("ptype"),
        principal_code("prin_dx").alias("dx"),
        principal_code("prin_proc").alias("px"),
        F.substring("visit_id", 1, 3).alias("_fac3"),
    )
    fac = facilities.select(F.col("hub").alias("_fhub"), F.col("fac").alias("_ffac"), "facility", "fac")
    d = d.join(fac, on=(d["hub"] == fac["_fhub"]) & (d["_fac3"] == fac["_ffac"]), how="left")
    return d.select(
        "period", "hub", "path", "row_no", "visit_id", "coder_id", "financial_class", "ip_op", "ptype",
        "facility", "fac", "disch_disposition", "dx", "px", "los", "disch_date",
        "drg", "soi_rom", "wgt", "alos", "glos", "drg_1", "soi_rom_1", "wgt_1", "alos_1", "glos_1",
    )


def drg_long(listing: DataFrame) -> DataFrame:
    """One row per visit and DRG slot, classified as APR or MS; identical slots of a visit appear once."""
    primary = F.struct(
        F.col("drg_1").alias("label"), F.col("soi_rom_1").alias("soi_rom"),
        F.coalesce("wgt_1", F.lit(0.0)).alias("wgt"), F.coalesce("alos_1", F.lit(0.0)).alias("alos"),
        F.coalesce("glos_1", F.lit(0.0)).alias("glos"),
    )
    secondary = F.struct(
        F.col("drg").alias("label"), F.col("soi_rom").alias("soi_rom"),
        F.col("wgt").alias("wgt"), F.col("alos").alias("alos"), F.col("glos").alias("glos"),
    )
    slots = F.when(F.col("drg").isNull(), F.array(primary)).otherwise(F.array(primary, secondary))
    s = listing.select(*VISIT, F.explode(slots).alias("s"))
    drg, grouper_text = drg_label_parts(F.col("s.label"))
    s = s.select(
        *VISIT, drg.alias("drg"), grouper_text.alias("grouper_text"),
        classify_grouper(grouper_text).alias("grouper"),
        F.col("s.soi_rom").alias("soi_rom"), F.col("s.wgt").alias("wgt"),
        F.col("s.alos").alias("alos"), F.col("s.glos").alias("glos"),
    )
    return s.distinct()


def apr_visits(slots: DataFrame, apr_weights: DataFrame) -> DataFrame:
    """APR slots with severity, mortality risk and the lookup's MDC, medical/surgical class and WAR."""
    soi, rom = soi_rom_parts("soi_rom")
    a = slots.where(F.col("grouper") == "APRDRG").select(
        *VISIT, to_int("drg").alias("aprdrg"), soi.alias("soi"), rom.alias("rom"),
        F.col("wgt").alias("apr_rw"), F.col("alos").alias("apr_los"), F.col("glos").alias("apr_glos"),
    ).withColumn("soirom", F.col("soi") + F.col("rom"))
    # the APR weight table has one row per DRG x SOI and does not grow with the data
    w = F.broadcast(apr_weights.select("aprdrg", "soi", "mdc", "med_proc", "war"))
    a = a.join(w, on=["aprdrg", "soi"], how="left")
    return a.select(*VISIT, "aprdrg", "soi", "rom", "soirom", "apr_rw", "apr_los", "apr_glos", "mdc", "med_proc",
                    "war")


def ms_visits(slots: DataFrame) -> DataFrame:
    """MS slots with numeric DRG, relative weight and expected stays."""
    return slots.where(F.col("grouper") == "MSDRG").select(
        *VISIT, to_int("drg").alias("msdrg"), F.col("wgt").alias("ms_rw"), F.col("alos").alias("ms_los"),
        F.col("glos").alias("ms_glos"),
    )


def unmapped_groupers(slots: DataFrame) -> DataFrame:
    """Grouper texts mapping to neither APR nor MS, with slot and visit counts."""
    u = slots.where(F.col("grouper").isNull() | ~F.col("grouper").isin(*MAPPED_GROUPERS))
    return u.groupBy("period", "hub", "grouper_text").agg(
        F.count(F.lit(1)).alias("slots"), F.count_distinct("visit_id").alias("visits")
    )


def visit_drg_wide(listing: DataFrame, apr: DataFrame, ms: DataFrame) -> DataFrame:
    """One row per visit with APR and MS measures side by side (one per slot combination)."""
    v = listing.select(*VISIT, "coder_id", "facility", "los")
    v = v.join(apr, on=VISIT, how="left").join(ms, on=VISIT, how="left")
    return v.select(
        *VISIT, "coder_id", "facility", "los", "aprdrg", "soi", "rom", "apr_rw", "apr_los", "apr_glos", "mdc",
        "med_proc", "war", "msdrg", "ms_rw", "ms_los", "ms_glos",
    )


def coder_ms_drg(listing: DataFrame, ms: DataFrame) -> DataFrame:
    """Visits per coder and MS-DRG; visits without an MS slot count under a NULL DRG."""
    j = listing.select(*VISIT, "coder_id").join(ms.select(*VISIT, "msdrg"), on=VISIT, how="full")
    return j.groupBy("period", "coder_id", "msdrg").agg(F.count(F.lit(1)).alias("n"))


def coder_drg_summary(wide: DataFrame) -> DataFrame:
    """Mean severity, mean stay and visits per coder and MS-DRG."""
    return wide.where(F.col("msdrg").isNotNull()).groupBy("period", "coder_id", "msdrg").agg(
        F.avg("soi").alias("avg_soi"), F.avg("los").alias("avg_los"), F.count(F.lit(1)).alias("visits")
    )


def facility_cmi(wide: DataFrame, facilities: DataFrame) -> DataFrame:
    """Mean MS-DRG weight and visit count per facility, group and period."""
    w = wide.where(F.col("msdrg").isNotNull()).join(facilities.select("facility", "grp"), on="facility", how="left")
    return w.groupBy("period", "facility", "grp").agg(F.avg("ms_rw").alias("cmi"), F.count(F.lit(1)).alias("n"))


def visit_id_collisions(current: DataFrame) -> DataFrame:
    """Visit ids listed under two or more hubs in one period."""
    v = current.select("period", "hub", F.trim("visit_id").alias("visit_id")).where(F.col("visit_id").isNotNull())
    g = v.groupBy("period", "visit_id").agg(F.count_distinct("hub").alias("hubs"), F.count(F.lit(1)).alias("n_rows"))
    return g.where(F.col("hubs") >= 2)
