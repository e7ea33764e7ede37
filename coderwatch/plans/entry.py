"""Code-entry methods (CAC007 exports).

The sheets come as raw rows of cells: row 11 names the methods (their set and
order vary by hub), data starts at row 13. A method name is rewritten into a
class-prefixed name (CAC computer-assisted, CDI documentation reviewer, MAN
manual, OTH other), and each data row's counts are summed per class.

The per-file header is a small array joined to the file's data rows; class sums
are then computed with higher-order functions over that array, so the data rows
are never exploded and regrouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arith import pct, ratio, round2
from ..functions.labels import coder_id, dx_px_tag, entity_kind_tag, ip_op_tag, to_long
from ..operators.grouping import attach_group_aggs

HEADER_ROW = 11
FIRST_DATA_ROW = 13
# first cells that mark totals or repeated header rows instead of an entity
NON_ENTITY_LABELS = ("", "Totals", "Total", "Coder", "Last Reviewer/Coder", "Entry Method")

# Tokens (case-sensitive) that put a method in a class, in the order the prefixes are inserted.
CLASS_TOKENS = (
    ("MAN", ("Ana", "Ane", "CRS", "Drc")),
    ("CAC", ("Ann", "Aut", "Codes", "Doc", "Evi", "Und", "Val")),
    ("CDI", ("Wor",)),
    ("OTH", ("Int", "REC", "Tra")),
)
# Repairs applied after the prefixes: an annotation before a manual token stays assisted
# only, and 'Doc Evid' is prefixed once.
CLASS_REPAIRS = (("CAC.Annot.MAN.", "CAC.Annot."), ("Doc.CAC.Evi", "Doc.Evi"))
CLASSES = ("CAC", "CDI", "MAN", "OTH")
MANUAL_FROM_SUGGESTION = ("MAN.CRS.S", "MAN.Drct.Code.S")


def method_class_name(method) -> Column:
    """Class-prefixed method name: 'CRS (S)' -> 'MAN.CRS.S', 'Doc Evid' -> 'CAC.Doc.Evid'."""
    m = F.col(method) if isinstance(method, str) else method
    m = F.regexp_replace(m, r"[ /]", ".")
    m = F.regexp_replace(m, r"[()]", "")
    for cls, tokens in CLASS_TOKENS:
        m = F.regexp_replace(m, "(" + "|".join(tokens) + ")", cls + ".$1")
    for old, new in CLASS_REPAIRS:
        m = F.replace(m, F.lit(old), F.lit(new))
    return m


def file_headers(current: DataFrame) -> DataFrame:
    """Per file, the array of (pos, method, method_name) named in its header row.

    A name repeated within one header gets the suffix __1 (then __2, ...).
    """
    h = current.where(F.col("row_no") == HEADER_ROW).select("path", F.posexplode("cells").alias("pos", "raw"))
    h = h.where((F.col("pos") >= 1) & (F.trim("raw") != "")).select("path", "pos", F.trim("raw").alias("name"))
    dup = F.row_number().over(Window.partitionBy("path", "name").orderBy("pos")) - 1
    h = h.select("path", "pos", F.when(dup > 0, F.concat("name", F.lit("__"), dup.cast("string")))
                 .otherwise(F.col("name")).alias("method"))
    h = h.withColumn("method_name", method_class_name("method"))
    return h.groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("pos", "method", "method_name"))).alias("methods")
    )


def data_rows(current: DataFrame) -> DataFrame:
    """Entity rows of each sheet joined to their file's method header."""
    first = F.coalesce(F.trim(F.get("cells", 0)), F.lit(""))
    d = current.where((F.col("row_no") >= FIRST_DATA_ROW) & ~first.isin(*NON_ENTITY_LABELS))
    d = d.join(file_headers(current), on="path", how="inner")
    return d.select(
        "period", "hub", "path", "row_no",
        ip_op_tag("path").alias("ip_op"), dx_px_tag("path").alias("dx_px"),
        entity_kind_tag("path").alias("entity_kind"),
        F.trim(F.get("cells", 0)).alias("entity"),
        "cells", "methods",
    )


def _count_at(cells: Column, pos: Column) -> Column:
    return to_long(F.get(cells, pos))


def _sum_where(pred) -> Column:
    """Sum over the row's methods of the counts whose method satisfies ``pred(method_struct)``."""
    return F.aggregate(
        "methods",
        F.lit(0).cast("bigint"),
        lambda acc, m: acc + F.when(pred(m), F.coalesce(_count_at(F.col("cells"), m["pos"]), F.lit(0))).otherwise(0),
    )


def class_counts(rows: DataFrame) -> DataFrame:
    """Per data row: counts per class (name contains the class tag, any case), re-keyed
    suggestions (MAN.CRS.S, MAN.Drct.Code.S) and evidence-view entries ('Evi')."""
    new = {cls.lower(): _sum_where(lambda m, c=cls: F.lower(m["method_name"]).contains(c.lower())) for cls in CLASSES}
    new["crs_s"] = _sum_where(lambda m: m["method_name"] == MANUAL_FROM_SUGGESTION[0])
    new["drct_code_s"] = _sum_where(lambda m: m["method_name"] == MANUAL_FROM_SUGGESTION[1])
    new["evidence"] = _sum_where(lambda m: m["method_name"].contains("Evi"))
    return rows.withColumns(new).drop("cells", "methods")


def entry_method_long(current: DataFrame) -> DataFrame:
    """One typed row per entity, method and file."""
    rows = data_rows(current)
    x = rows.select("*", F.explode("methods").alias("m"))
    return x.select(
        "period", "hub", "path", "row_no", "ip_op", "dx_px", "entity_kind", "entity",
        F.col("m.method").alias("method"), F.col("m.method_name").alias("method_name"),
        _count_at(F.col("cells"), F.col("m.pos")).alias("method_count"),
    )


def _shares(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "cac_pct": ratio("cac", "tot_codes"),
        "cdi_pct": ratio("cdi", "tot_codes"),
        "man_pct": ratio("man", "tot_codes"),
        "man_auto_pct": ratio(F.col("crs_s") + F.col("drct_code_s"), "man"),
        "cac_cdi_pct": ratio("cac", "tot_codes") + ratio("cdi", "tot_codes"),
    })


SHARE_COLS = ["cac", "cdi", "man", "oth", "crs_s", "drct_code_s", "tot_codes", "cac_pct", "cdi_pct", "man_pct",
              "man_auto_pct", "cac_cdi_pct"]


def coder_entry(current: DataFrame) -> DataFrame:
    """Coder entry mix per data row; shares divide by the coder's total over all hubs."""
    c = class_counts(data_rows(current).where(F.col("entity_kind") == "cdr"))
    c = c.withColumn("coder_id", coder_id("entity"))
    c = attach_group_aggs(c, ["period", "coder_id", "ip_op", "dx_px"],
                          [F.sum(F.col("cac") + F.col("cdi") + F.col("man")).alias("tot_codes")])
    return _shares(c).select("period", "hub", "path", "row_no", "ip_op", "dx_px", "coder_id", *SHARE_COLS)


def facility_entry(current: DataFrame, facilities: DataFrame) -> DataFrame:
    """Facility entry mix per data row; shares divide by the facility's total over all hubs."""
    c = class_counts(data_rows(current).where(F.col("entity_kind") == "fac"))
    c = c.withColumn("facility", F.col("entity"))
    c = attach_group_aggs(c, ["period", "facility", "ip_op", "dx_px"],
                          [F.sum(F.col("cac") + F.col("cdi") + F.col("man")).alias("tot_codes")])
    c = c.join(facilities.select("facility", "fac", "grp"), on="facility", how="left")
    return _shares(c).select("period", "path", "row_no", "ip_op", "dx_px", "facility", "fac", "grp", *SHARE_COLS)


def entry_mix_percent(current: DataFrame) -> DataFrame:
    """Per-row entry mix as percentages of all four classes, rounded half to even."""
    c = class_counts(data_rows(current))
    c = c.withColumns({
        "entity": F.when(F.col("entity_kind") == "cdr", coder_id("entity")).otherwise(F.col("entity")),
        "tot_codes": F.col("cac") + F.col("cdi") + F.col("man") + F.col("oth"),
        "man_auto": F.col("crs_s") + F.col("drct_code_s"),
    })
    c = c.withColumns({f"{cls}_pct": pct(cls, "tot_codes") for cls in ("cac", "cdi", "man", "oth")}
                      | {"man_auto_pct": pct("man_auto", "man")})
    c = c.withColumn("cac_cdi_pct", round2(F.col("cac_pct") + F.col("cdi_pct")))
    return c.select(
        "period", "hub", "path", "row_no", "ip_op", "dx_px", "entity_kind", "entity", "tot_codes",
        "cac_pct", "cdi_pct", "man_pct", "oth_pct", "man_auto", "man_auto_pct", "cac_cdi_pct",
    )


def evidence_use_flag(current: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Coders entering at least ``threshold`` of their codes through the evidence view."""
    c = class_counts(data_rows(current).where(F.col("entity_kind") == "cdr")).withColumn(
        "coder_id", coder_id("entity")
    )
    g = c.groupBy("period", "coder_id", "ip_op", "dx_px").agg(
        F.sum("evidence").alias("evidence"),
        F.sum(F.col("cac") + F.col("cdi") + F.col("man")).alias("tot_codes"),
    )
    g = g.withColumn("evidence_share", ratio("evidence", "tot_codes"))
    return g.withColumn("uses_evidence", F.col("evidence_share") >= threshold)


def entry_method_drift(current: DataFrame) -> DataFrame:
    """Per period and hub, how many of the hub's files list each method of the period's method set."""
    files = current.select("period", "hub", "path").distinct()
    per_hub = files.groupBy("period", "hub").agg(F.count(F.lit(1)).alias("files"))
    listed = (
        current.where(F.col("row_no") == HEADER_ROW)
        .select("period", "hub", "path", F.posexplode("cells").alias("pos", "raw"))
        .where((F.col("pos") >= 1) & (F.trim("raw") != ""))
        .select("period", "hub", "path", F.trim("raw").alias("method"))
        .distinct()
    )
    with_method = listed.groupBy("period", "hub", "method").agg(F.count(F.lit(1)).alias("with_method"))
    methods = listed.select("period", "method").distinct()
    grid = per_hub.join(methods, on="period", how="inner")
    out = grid.join(with_method, on=["period", "hub", "method"], how="left").fillna(0, ["with_method"])
    return out.select(
        "period", "hub", "method", "files", F.col("with_method").cast("bigint").alias("with_method"),
        (F.col("files") - F.col("with_method")).alias("missing"),
    )
