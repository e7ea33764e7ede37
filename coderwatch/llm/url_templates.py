"""URL filter: fixed rules, and a tree of path templates that judges all other URLs.

Each host's paths form a tree. Level by level, segments too rare to stand for a section
of the site become wildcards, and branches whose share of blocked pages does not differ
significantly from that of all their siblings are merged into the wildcard too. A
template is rejected if the smoothed share of blocked URLs among its labelled ones is
above one half. URLs that a rule decides are the labelled ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coderwatch.llm.staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty for null or without ``://``."""
    rest = F.substr(url, F.locate("://", url) + 3)
    found = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return F.coalesce(F.when(url.contains("://"), F.translate(found, UPPER, LOWER)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null or without ``://``."""
    rest = F.substr(url, F.locate("://", url) + 3)
    return F.coalesce(F.when(url.contains("://"), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)), F.lit(""))


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as struct(verdict, rule), or null.

    A rule ``host/path`` fits its host and all subdomains where the path starts with the rule's.
    """
    fitting = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        own_host, _, own_path = rule.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith("/" + own_path)
        fitting.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<verdict:string,rule:string>")


def path_templates(urls: DataFrame, depth: int = 3, support: int = 5, share: float = 0.02, z: float = 3.0) -> DataFrame:
    """Add ``template`` to rows with ``host``, ``path`` and ``blocked`` (1, 0, or null where unlabelled).

    A segment keeps a branch of its own if at least ``support`` URLs and ``share`` of its
    parent's have it, and its blocked share is ``z`` standard errors off the parent's.
    Segments below ``depth`` fall under one last wildcard.
    """
    parts = F.filter(F.split("path", "/"), lambda x: x != "")
    rows = staged(urls.withColumn("_parts", parts).withColumn("template", F.lit("")), "url-level")
    for level in range(depth):
        rows = rows.withColumn("_part", F.get("_parts", F.lit(level)))
        measures = [F.count(F.lit(1)).alias("_n"), F.count("blocked").alias("_labelled"), F.sum("blocked").alias("_blocked")]
        branches = rows.where("_part is not null").groupBy("host", "template", "_part").agg(*measures)
        parents = branches.groupBy("host", "template").agg(*[F.sum(c).alias(f"{c}_all") for c in ("_n", "_labelled", "_blocked")])
        rate = F.col("_blocked_all") / F.col("_labelled_all")
        error = F.sqrt(rate * (1 - rate) / F.col("_labelled"))
        own = (branches.join(parents, ["host", "template"])
               .where((F.col("_n") >= support) & (F.col("_n") >= share * F.col("_n_all")) & (F.col("_labelled") > 0))
               .where(F.abs(F.col("_blocked") / F.col("_labelled") - rate) > z * error)
               .select("host", "template", "_part", F.lit(True).alias("_own")))
        step = F.when(F.col("_part").isNull(), "").when(F.col("_own"), F.concat(F.lit("/"), "_part")).otherwise("/*")
        rows = rows.join(own, ["host", "template", "_part"], "left").withColumn("template", F.concat("template", step)).drop("_own", "_part")
        rows = staged(rows, "url-level")
    return rows.withColumn("template", F.concat("template", F.when(F.size("_parts") > depth, "/**").otherwise(""))).drop("_parts")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], key: str = "page_id", url: str = "url", smoothing: float = 5.0) -> DataFrame:
    """Per row ``key``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``template`` and ``purity``.

    Rules come first. Otherwise the verdict is that of the host's template: its blocked
    share, smoothed towards that of the same first segment on all hosts, which in turn is
    smoothed towards the share over all labelled URLs (one half without any).
    """
    parsed = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    parsed = parsed.withColumn("_rule", rule_of(F.col("host"), F.col("path"), rules))
    parsed = parsed.select(key, "host", "path", F.col("_rule.rule").alias("rule"), F.col("_rule.verdict").alias("_verdict"))
    labelled = parsed.withColumn("blocked", F.when(F.col("_verdict").isNotNull(), (F.col("_verdict") == "block").cast("int")))
    rows = path_templates(labelled).withColumn("_section", F.regexp_extract("path", "^/*([^/]*)", 1))

    overall = rows.agg(F.coalesce(F.avg("blocked"), F.lit(0.5))).first()[0]
    smooth = lambda prior: (F.coalesce(F.sum("blocked"), F.lit(0)) + smoothing * prior) / (F.count("blocked") + smoothing)
    sections = rows.where("blocked is not null").groupBy("_section").agg(smooth(F.lit(overall)).alias("_prior"))
    templates = rows.where("blocked is not null").groupBy("host", "template").agg(
        F.sum("blocked").alias("_blocked"), F.count("blocked").alias("_labelled"))
    judged = rows.join(sections, "_section", "left").join(templates, ["host", "template"], "left")
    prior = F.coalesce("_prior", F.lit(overall))
    purity = (F.coalesce("_blocked", F.lit(0)) + smoothing * prior) / (F.coalesce("_labelled", F.lit(0)) + smoothing)
    return judged.withColumn("purity", purity).select(
        key, "host", "path", "rule", F.coalesce("_verdict", F.when(F.col("purity") > 0.5, "block").otherwise("allow")).alias("verdict"),
        "template", "purity")
