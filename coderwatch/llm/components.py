"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coderwatch.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); the component is its smallest id.

    Every round takes the smallest component among an id's neighbours and then that
    component's own, so chains shorten by half or more; rounds end when nothing changes.
    Only counts reach the driver, and each round is a written table.
    """
    both = links.select(F.col("a").alias("id"), F.col("b").alias("other")).unionByName(
        links.select(F.col("b").alias("id"), F.col("a").alias("other"))).where("id <> other").distinct()
    both = staged(both, "links")
    found = both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("component"))
    found = staged(found, "components")
    while True:
        near = (both.join(found.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("component").alias("near")))
        merged = found.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        parents = merged.select(F.col("id").alias("component"), F.col("component").alias("parent"))
        jumped = merged.join(parents, "component").select("id", "old", F.least("component", "parent").alias("component"))
        jumped = staged(jumped, "components")
        found = jumped.select("id", "component")
        if jumped.where("old <> component").isEmpty():
            return found
