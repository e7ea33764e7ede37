"""Join helpers with R-style key semantics: NULL keys match NULL keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL, keeping one copy of each key column.

    Spark plans ``<=>`` conditions as ordinary equi-join keys, so the join can
    still be a broadcast or a sort-merge join. For a full join the key columns
    are merged with ``coalesce``.
    """
    keys = list(keys)
    r = right.select([F.col(k).alias(f"_r_{k}") for k in keys] + [c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    out = []
    for c in left.columns:
        if c in keys:
            if how in ("full", "outer", "full_outer", "fullouter"):
                out.append(F.coalesce(left[c], r[f"_r_{c}"]).alias(c))
            elif how in ("right", "right_outer", "rightouter"):
                out.append(r[f"_r_{c}"].alias(c))
            else:
                out.append(left[c])
        else:
            out.append(left[c])
    out += [r[c] for c in r.columns if not c.startswith("_r_") and c not in left.columns]
    return joined.select(out)
