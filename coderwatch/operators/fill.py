"""Fill-down in print order, scalable to files of any size.

A printed report states a value (coder, code label) once on a group row and
means it for every detail row below. ``fill_down`` carries the last non-null
value down within each file, in ``row_no`` order, and never across files.

A running window over a whole file would put the file in one task. Here the rows
of a file are cut into fixed blocks of ``block_rows`` lines. An aggregate finds each
block's last values, and a window over those (one row per block) what every later
block starts with. These starting values join the blocks as lines before their first,
so that one window per block fills everything and the rows are shuffled only once. The
result equals a file-wide running ``last``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 16


def fill_down(
    df: DataFrame,
    cols: Sequence[str],
    within: str = "path",
    order: str = "row_no",
    block_rows: int = DEFAULT_BLOCK_ROWS,
    distinct: bool = False,
) -> DataFrame:
    """Replace NULLs in ``cols`` by the nearest non-null value at or above the row in its file.

    With ``distinct`` each line counts once: rows of a file with the same ``order`` are
    copies. They are neighbours in the sorted block, so finding them needs no other columns,
    and those that a report doesn't use are never shuffled.
    """
    cols = list(cols)
    blk = "_fill_block"
    d = df.withColumn(blk, F.floor(F.col(order) / F.lit(block_rows)))
    stated = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols])
    ends = d.where(stated).groupBy(within, blk).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in cols])
    before = Window.partitionBy(within).orderBy(blk).rangeBetween(Window.unboundedPreceding, -1)
    blocks = d.select(within, blk).distinct().unionByName(ends, allowMissingColumns=True).where(F.col(blk).isNotNull())
    starts = blocks.select(within, blk, *[F.last(c, ignorenulls=True).over(before).alias(c) for c in cols]).where(stated)
    # starting values have no line number, so they sort before the block's lines
    run = Window.partitionBy(within, blk).orderBy(order)
    line = F.struct(order)
    filled = d.unionByName(starts, allowMissingColumns=True).withColumns(
        {c: F.last(c, ignorenulls=True).over(run.rowsBetween(Window.unboundedPreceding, 0)) for c in cols}
        | ({"_copy": F.lag(line).over(run).eqNullSafe(line)} if distinct else {}))
    out = filled.where(F.col(order).isNotNull() | F.col(blk).isNull())
    return out.where(~F.col("_copy")).drop("_copy", blk) if distinct else out.drop(blk)
