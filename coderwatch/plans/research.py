"""Reports for researching outliers: what a visit's sources say about it, which codes are
accepted in place of refused ones, severity beside what the DRGs would suggest, and who
stands behind the coder ids of the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.arith import ratio
from ..functions.labels import coder_id, period_order
from ..operators.grouping import attach_group_aggs
from ..operators.joins import null_safe_join
from .queries import sent_queries
from .severity import is_eligible
from .visits import VISIT

ACCEPTED = "Accepted"


def visit_record(listing: DataFrame, current_queries: DataFrame, suggested: DataFrame, facilities: DataFrame) -> DataFrame:
    """One row per visit of any source: coder, facility, severity and stay, its physician queries and suggested codes.

    A visit printed several times is described by its first line. The sources are stacked
    and aggregated together, so each is shuffled once and none multiplies another's counts.
    """
    visit = ["period", "hub", F.trim("visit_id").alias("visit_id")]
    response = F.trim("provider_response")
    listed = listing.select(*visit, F.struct("path", "row_no").alias("place"), F.struct("coder_id", "drg_1", "soi_rom_1", "los").alias("first"))
    queries = sent_queries(current_queries).select(*visit, F.lit(1).alias("query"), (F.coalesce(response, F.lit("")) != "").alias("is_answered"),
                                                   (F.col("provider_response") == "Agreed").alias("is_agreed"))
    codes = suggested.select(*visit, F.lit(1).alias("code"), F.col("coder_id").alias("code_coder"), (F.col("action") == ACCEPTED).alias("is_accepted"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [listed, queries, codes])
    v = rows.groupBy("period", "hub", "visit_id").agg(
        (F.count("place") > 0).alias("listed"), F.min_by("first", "place").alias("first"), F.min("code_coder").alias("code_coder"),
        F.count("query").alias("queries"), F.count_if("is_answered").alias("answered"), F.count_if("is_agreed").alias("agreed"),
        F.count("code").alias("suggested"), F.count_if("is_accepted").alias("accepted"), F.count_if(~F.col("is_accepted")).alias("refused"))
    names = facilities.groupBy("hub", F.col("fac").alias("_fac")).agg(F.min("facility").alias("facility"))
    v = v.withColumn("_fac", F.substring("visit_id", 1, 3)).join(names, ["hub", "_fac"], "left")
    return v.select(
        "period", "hub", "visit_id", "listed", F.when(F.col("listed"), F.col("first.coder_id")).otherwise(F.col("code_coder")).alias("coder_id"),
        "facility", "first.drg_1", "first.soi_rom_1", "first.los", "queries", "answered", "agreed", "suggested", "accepted", "refused")


def code_outcomes(suggested: DataFrame) -> DataFrame:
    """Visits per refused and accepted code of a code type.

    A visit contributes each of its refused codes, and null, with each of its accepted
    codes, and null. One count thus gives the pairs, both codes' own visits and all visits.
    """
    rows = suggested.where("action is not null and dx_px is not null and code is not null")
    visits = rows.groupBy("period", "hub", F.trim("visit_id").alias("visit_id"), "dx_px").agg(
        F.collect_set("code").alias("codes"), F.collect_set(F.when(F.col("action") == ACCEPTED, F.col("code"))).alias("accepted"))
    none = F.array(F.lit(None).cast("string"))
    pairs = visits.select("dx_px", "accepted", F.explode(F.concat(F.array_except("codes", "accepted"), none)).alias("refused_code"))
    pairs = pairs.select("dx_px", "refused_code", F.explode(F.concat("accepted", none)).alias("accepted_code"))
    return pairs.groupBy("dx_px", "refused_code", "accepted_code").agg(F.count(F.lit(1)).alias("together"))


def accepted_instead(n: DataFrame) -> DataFrame:
    """From ``code_outcomes``: how often each code is accepted where another is refused, against chance."""
    refused, accepted = F.col("refused_code").isNotNull(), F.col("accepted_code").isNotNull()
    out = (n.where(refused & accepted)
           .join(n.where(refused & ~accepted).select("dx_px", "refused_code", F.col("together").alias("refused_visits")), ["dx_px", "refused_code"])
           .join(n.where(~refused & accepted).select("dx_px", "accepted_code", F.col("together").alias("accepted_visits")), ["dx_px", "accepted_code"])
           .join(n.where(~refused & ~accepted).select("dx_px", F.col("together").alias("visits")), "dx_px"))
    lift = F.col("together") * F.col("visits").cast("double") / (F.col("refused_visits").cast("double") * F.col("accepted_visits"))
    return out.select("dx_px", "refused_code", "accepted_code", "together", "refused_visits", "accepted_visits", lift.alias("lift"))


def severity_given_drg(apr: DataFrame, listing: DataFrame) -> DataFrame:
    """Mean severity of each coder's and facility's visits beside the mean of all visits with the same DRGs.

    Severity is SOI + ROM of the eligible APR slots. Visits are first reduced to sums per
    DRG, coder and facility, which is all that the later steps shuffle.
    """
    rows = apr.where(is_eligible() & F.col("aprdrg").isNotNull() & F.col("soirom").isNotNull())
    rows = rows.join(listing.select(*VISIT, "coder_id", "facility"), VISIT, "left")
    sums = rows.groupBy("period", "aprdrg", "coder_id", "facility").agg(F.count(F.lit(1)).alias("n"), F.sum("soirom").alias("severity"))
    sums = attach_group_aggs(sums, ["period", "aprdrg"], [(F.sum("severity") / F.sum("n")).alias("of_drg")])
    entities = F.array(*[F.struct(F.lit(level).alias("level"), F.col(c).alias("entity")) for level, c in (("coder", "coder_id"), ("facility", "facility"))])
    g = sums.select("period", "aprdrg", "n", "severity", "of_drg", F.inline(entities)).groupBy("period", "level", "entity").agg(
        F.sum("n").alias("visits"), F.count_distinct("aprdrg").alias("drgs"),
        ratio(F.sum("severity"), F.sum("n")).alias("actual"), ratio(F.sum(F.col("of_drg") * F.col("n")), F.sum("n")).alias("expected"))
    return g.withColumn("difference", F.round(F.col("actual") - F.col("expected"), 9))


def coder_labels(exports: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """The distinct labels of people in export tables, given as {table: (rows, column)}, with hub, period and table."""
    return reduce(DataFrame.unionByName, [
        rows.select(F.col(column).alias("label"), "hub", "period", F.lit(table).alias("source")).distinct() for table, (rows, column) in exports.items()])


def coder_directory(labels: DataFrame) -> DataFrame:
    """One row per person, whose id stands in a label's last brackets; the reports read the first ones.

    ``misfiled_as`` is another id under which the reports file the person, ``merged_with``
    the number of others who share an id of the reports with them.
    """
    person = F.trim(F.regexp_extract("label", r"\(([^()]*)\)[^(]*$", 1))
    rows = labels.select(person.alias("person_id"), coder_id("label").alias("report_id"), F.trim(F.substring_index("label", "(", 1)).alias("name"),
                         "hub", "period", "source").where("person_id <> ''")
    people = rows.groupBy("person_id").agg(
        F.min("name").alias("name"), F.count_distinct("name").alias("names"), F.count_distinct("hub").alias("hubs"),
        F.min_by("period", period_order("period")).alias("first_period"), F.max_by("period", period_order("period")).alias("last_period"),
        F.bool_and(F.col("source") == "query_export").alias("query_only"),
        F.min(F.when(F.col("report_id") != F.col("person_id"), F.col("report_id"))).alias("misfiled_as"))
    filed = rows.select("person_id", "report_id").distinct()
    filed = filed.join(filed.groupBy("report_id").agg((F.count(F.lit(1)) - 1).alias("others")), "report_id")
    shared = filed.groupBy("person_id").agg(F.sum("others").alias("others"), F.count(F.lit(1)).alias("ids"))
    # two people who share several ids were counted once for each; only people with several ids can
    several = filed.select("person_id", "report_id").join(shared.where("ids > 1").select("person_id"), "person_id", "left_semi")
    again = several.join(several.withColumnRenamed("person_id", "other"), "report_id").where("person_id <> other")
    again = again.groupBy("person_id", "other").agg((F.count(F.lit(1)) - 1).alias("again")).groupBy("person_id").agg(F.sum("again").alias("again"))
    out = null_safe_join(people, shared.select("person_id", "others"), ["person_id"], "left").join(again, "person_id", "left")
    return out.select("person_id", "name", "names", "hubs", "first_period", "last_period", "query_only", "misfiled_as",
                      (F.col("others") - F.coalesce("again", F.lit(0))).alias("merged_with"))
