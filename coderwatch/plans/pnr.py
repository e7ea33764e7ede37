"""Precision and recall of auto-suggested codes (CAC001 exports).

precision = accepted / all suggested codes, recall = accepted / all final codes.
Rates are pooled as ratios of sums, never means of row rates. The four export
variants (inpatient/outpatient x diagnosis/procedure) are one table here, tagged
with ``ip_op`` and ``dx_px`` from the file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.arith import ratio
from ..functions.labels import coder_id, dx_px_tag, ip_op_tag
from ..operators.joins import null_safe_join

SEGMENT = ["ip_op", "dx_px"]
FACILITY_ATTRS = ["fac", "grp", "vol_pctle_2018"]


def consolidate_pnr(current: DataFrame, zero_fill: bool = True) -> DataFrame:
    """Coder x facility rows of every hub and variant, typed, with rates as fractions.

    Grand totals are dropped; the coder subtotal (facility '---') is kept and
    relabelled 'Total'; NULL counts and rates become 0 unless ``zero_fill`` is off.
    """
    rev = F.trim("reviewer")
    fac = F.trim("facility")
    z = (lambda c, v: F.coalesce(c, F.lit(v))) if zero_fill else (lambda c, v: c)
    return current.where(~rev.eqNullSafe("Grand Totals")).select(
        "period",
        "hub",
        "path",
        "row_no",
        coder_id("reviewer").alias("coder_id"),
        F.when(fac == "---", F.lit("Total")).otherwise(fac).alias("facility"),
        ip_op_tag("path").alias("ip_op"),
        dx_px_tag("path").alias("dx_px"),
        z(F.col("accepted"), 0).cast("bigint").alias("accepted"),
        z(F.col("all_suggested"), 0).cast("bigint").alias("all_suggested"),
        z(F.col("all_coded"), 0).cast("bigint").alias("all_coded"),
        z(F.col("pct_precision") / 100.0, 0.0).alias("precision"),
        z(F.col("pct_recall") / 100.0, 0.0).alias("recall"),
    )


def detail_rows(consolidated: DataFrame) -> DataFrame:
    """Coder x facility rows without the coder subtotals."""
    return consolidated.where(F.col("facility") != "Total")


def facility_attrs(facilities: DataFrame) -> DataFrame:
    return facilities.select("facility", *FACILITY_ATTRS)


def lead_facility(consolidated: DataFrame, facilities: DataFrame, by_total: bool = False) -> DataFrame:
    """Each coder's lead facility per period.

    By default the facility of the single row with the largest share ``cde_prop``
    of the coder's coded codes (ties: smallest facility, then smallest hub). With
    ``by_total`` the facility whose summed coded codes is largest.

    One aggregation per coder computes the coder's total and the best row at once:
    the largest share is the largest ``all_coded`` when the total is positive (the
    smallest when negative); a zero total leaves every share NULL, so the tie-break
    alone decides.
    """
    d = detail_rows(consolidated)
    keys = ["period", "coder_id"]
    if by_total:
        d = d.groupBy(*keys, "facility").agg(F.sum("all_coded").alias("all_coded"), F.min("hub").alias("hub"))
    fac_key = [F.col("facility").isNull(), F.col("facility"), F.col("hub")]
    best = d.groupBy(*keys).agg(
        F.sum("all_coded").alias("_total"),
        F.min(F.struct((-F.col("all_coded")).alias("o"), *[k.alias(f"k{i}") for i, k in enumerate(fac_key)],
                       F.col("all_coded").alias("v"), F.col("facility").alias("f"))).alias("_hi"),
        F.min(F.struct(F.col("all_coded").alias("o"), *[k.alias(f"k{i}") for i, k in enumerate(fac_key)],
                       F.col("all_coded").alias("v"), F.col("facility").alias("f"))).alias("_lo"),
        F.min(F.struct(*[k.alias(f"k{i}") for i, k in enumerate(fac_key)],
                       F.col("facility").alias("f"))).alias("_tie"),
    )
    pick = (
        F.when(F.col("_total") > 0, F.col("_hi"))
        .when(F.col("_total") < 0, F.col("_lo"))
    )
    lead = best.select(
        *keys,
        F.when(F.col("_total") == 0, F.col("_tie.f")).otherwise(pick["f"]).alias("facility"),
        F.when(F.col("_total") != 0, ratio(pick["v"], F.col("_total"))).alias("cde_prop"),
    )
    return lead.join(facility_attrs(facilities), on="facility", how="left").select(
        "period", "coder_id", "facility", "cde_prop", *FACILITY_ATTRS
    )


def coder_pnr(consolidated: DataFrame, lead: DataFrame) -> DataFrame:
    """Coder precision and recall per segment and period, pooled over hubs and facilities."""
    keys = ["period", "coder_id", *SEGMENT]
    agg = detail_rows(consolidated).groupBy(*keys).agg(
        F.sum("accepted").alias("accepted"),
        F.sum("all_suggested").alias("all_suggested"),
        F.sum("all_coded").alias("all_coded"),
    )
    agg = agg.withColumn("precision", ratio("accepted", "all_suggested")).withColumn(
        "recall", ratio("accepted", "all_coded")
    )
    lf = lead.select("period", "coder_id", F.col("facility").alias("lead_facility"))
    return null_safe_join(agg, lf, ["period", "coder_id"], "left").select(
        *keys, "accepted", "all_suggested", "all_coded", "precision", "recall", "lead_facility"
    )


def facility_pnr(consolidated: DataFrame, facilities: DataFrame, floor: int = 100) -> DataFrame:
    """Facility precision and recall per segment with hub rates and the spread of coder rates.

    Pooled facility and hub rates use every detail row; the spread statistics use
    only rows with more than ``floor`` suggested codes, and a facility without such
    a row is left out. Every statistic is an aggregate joined back at facility
    grain, so no window spans a segment or the whole company.
    """
    seg = ["period", *SEGMENT]
    base = detail_rows(consolidated).join(facility_attrs(facilities), on="facility", how="left")

    fac_sums = base.groupBy(*seg, "facility").agg(
        F.sum("accepted").alias("fac_accepted"),
        F.sum("all_suggested").alias("fac_suggested"),
        F.sum("all_coded").alias("fac_coded"),
    )
    fac_sums = fac_sums.withColumn("fac_precision", ratio("fac_accepted", "fac_suggested")).withColumn(
        "fac_recall", ratio("fac_accepted", "fac_coded")
    )
    hub_rates = base.groupBy(*seg, "hub").agg(
        ratio(F.sum("accepted"), F.sum("all_suggested")).alias("hub_precision"),
        ratio(F.sum("accepted"), F.sum("all_coded")).alias("hub_recall"),
    )

    kept = base.where(F.col("all_suggested") > floor)
    kept_fac = null_safe_join(kept, fac_sums.select(*seg, "facility", "fac_precision", "fac_recall"),
                              [*seg, "facility"], "left")

    def spread(level: str, suffix: str) -> DataFrame:
        return kept.groupBy(*seg, level).agg(
            F.max("precision").alias(f"prcn_max_{suffix}"),
            F.stddev_samp("precision").alias(f"prcn_sd_{suffix}"),
            F.max("recall").alias(f"rcl_max_{suffix}"),
            F.stddev_samp("recall").alias(f"rcl_sd_{suffix}"),
        )

    company = kept_fac.groupBy(*seg).agg(
        F.avg("precision").alias("prcn_mean_all"),
        F.max("fac_precision").alias("prcn_max_all"),
        F.stddev_samp("fac_precision").alias("prcn_sd_all"),
        F.avg("fac_recall").alias("rcl_mean_all"),
        F.max("fac_recall").alias("rcl_max_all"),
        F.stddev_samp("fac_recall").alias("rcl_sd_all"),
    )

    out = kept.select(*seg, "facility", "hub", *FACILITY_ATTRS).distinct()
    out = null_safe_join(out, fac_sums, [*seg, "facility"], "left")
    out = null_safe_join(out, hub_rates, [*seg, "hub"], "left")
    out = null_safe_join(out, spread("facility", "fac"), [*seg, "facility"], "left")
    out = null_safe_join(out, spread("hub", "hub"), [*seg, "hub"], "left")
    out = null_safe_join(out, spread("vol_pctle_2018", "size"), [*seg, "vol_pctle_2018"], "left")
    out = null_safe_join(out, spread("grp", "grp"), [*seg, "grp"], "left")
    out = null_safe_join(out, company, seg, "left")
    cols = [
        "period", "facility", "hub", "ip_op", "dx_px", "fac", "grp", "vol_pctle_2018",
        "fac_accepted", "fac_suggested", "fac_coded", "fac_precision", "fac_recall", "hub_precision", "hub_recall",
    ]
    for lvl in ("fac", "hub", "size", "grp"):
        cols += [f"prcn_max_{lvl}", f"prcn_sd_{lvl}", f"rcl_max_{lvl}", f"rcl_sd_{lvl}"]
    cols += ["prcn_mean_all", "prcn_max_all", "prcn_sd_all", "rcl_mean_all", "rcl_max_all", "rcl_sd_all"]
    return out.select(*cols)
