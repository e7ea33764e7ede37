"""Group statistics attached to rows, without windows over whole groups.

A window partitioned by a group key sends every row of the group to one task;
with one hot coder, hub or file holding a large share of the rows that task
becomes the job. These operators aggregate first (partial aggregation on the map
side shrinks the shuffle to one row per group and task), then join the small
aggregate back null-safely. Adaptive execution broadcasts the aggregate when it
is small and splits skewed partitions of the row side when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import null_safe_join


def attach_group_aggs(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Add aggregate columns computed per ``keys`` (NULL keys form a group) to every row."""
    keys = list(keys)
    if not keys:
        # a one-row aggregate, broadcast and joined on a constant key
        agg = df.agg(*aggs).withColumn("_one", F.lit(1))
        return df.withColumn("_one", F.lit(1)).join(F.broadcast(agg), on="_one", how="inner").drop("_one")
    agg = df.groupBy(*keys).agg(*aggs)
    return null_safe_join(df, agg, keys, "left")


def group_totals(df: DataFrame, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Replace each ``sums`` column by its total over the row's group, keeping every row."""
    tmp = [F.sum(c).alias(f"_tot_{c}") for c in sums]
    out = attach_group_aggs(df, keys, tmp)
    return out.withColumns({c: F.col(f"_tot_{c}") for c in sums}).drop(*[f"_tot_{c}" for c in sums])


def share_and_deviation(df: DataFrame, by: Sequence[str], value: str, share: str, deviation: str) -> DataFrame:
    """``value / sum(value)`` and ``value - mean(value)`` over the rows of each ``by`` group."""
    stats = [F.sum(value).alias("_sum"), F.avg(value).alias("_mean")]
    out = attach_group_aggs(df, by, stats)
    return (
        out.withColumn(share, F.try_divide(F.col(value).cast("double"), F.col("_sum").cast("double")))
        .withColumn(deviation, F.col(value) - F.col("_mean"))
        .drop("_sum", "_mean")
    )


def min_rank(df: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    """Ascending rank within ``by`` where ties share the lowest rank; NULL values get NULL.

    The rank of a row is 1 + the number of rows of its group with a strictly lower
    value. It is computed from the histogram of distinct values per group, which
    partial aggregation keeps far smaller than the rows, so only distinct values of
    a group ever meet in one task; the ranks are joined back.
    """
    from pyspark.sql import Window

    by = list(by)
    hist = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.withColumn(out, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int")).drop("_n")
    return null_safe_join(df, ranks, by + [value], "left")


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: Sequence[str]) -> DataFrame:
    """One row per ``keys`` group: the ``cols`` of the row that sorts first by ``order``.

    ``order`` holds ascending sort expressions that must give a total order (add a
    tie-break). Implemented as ``min`` of a struct, a partial-aggregatable
    aggregate, so a hot key is combined on the map side.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c).alias(c) for c in cols]
    agg = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return agg.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def nulls_last_key(col: Column) -> Column:
    """Sort key that puts NULL after every value when sorting ascending."""
    return F.struct(col.isNull().alias("isnull"), col.alias("v"))
