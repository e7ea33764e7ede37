"""Comparing a Spark DataFrame with a DuckDB result as unordered multisets of rows."""

from __future__ import annotations

import contextlib
import datetime as dt
import glob
import io
import math
import os

import duckdb


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (x if isinstance(x, str) else f"{x!r:>40}")) for x in row)


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in res.fetchall()]


def assert_same_rows(spark_rows, duck_rows, columns, digits: int = 6, rel: float = 1e-6):
    """Equal as multisets; floats compared after rounding and with a relative tolerance."""
    a = sorted((tuple(_norm(v, digits) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, f"{c}: {x} vs {y}\n{ra}\n{rb}"
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=10 ** -digits), f"{c}: {x} vs {y}\n{ra}\n{rb}"
            else:
                assert x == y, f"{c}: {x!r} vs {y!r}\n{ra}\n{rb}"


def plan_text(df, mode: str = "extended") -> str:
    """The plans Spark prints for ``df``."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()
