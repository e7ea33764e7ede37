"""Stacking, merging and pivoting tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Union of tables by column name; a column missing from one table is NULL in its rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def merge_union(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``stored`` plus the rows of ``new`` not already stored (equal in all columns).

    A row stored m times and arriving n times appears max(m, n) times.
    """
    return stored.unionByName(new.exceptAll(stored))


def pivot_wider(df: DataFrame, keys: Sequence[str], pivot: str, values: Sequence[str],
                measures: dict[str, str]) -> DataFrame:
    """One row per ``keys`` with a column ``{value}_{measure}`` per declared pivot value and measure.

    Conditional aggregation with declared values: no extra job to discover the
    values, and absent cells are NULL.
    """
    aggs = []
    for v in values:
        for out_name, col in measures.items():
            aggs.append(F.max(F.when(F.col(pivot) == v, F.col(col))).alias(f"{v}_{out_name}"))
    return df.groupBy(*keys).agg(*aggs)


def unpivot_longer(df: DataFrame, keys: Sequence[str], columns: Sequence[str], name: str = "column_name",
                   value: str = "value") -> DataFrame:
    """One row per key and listed column, with the column's name and value (values cast to double)."""
    cast = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(list(keys), list(columns), name, value)
