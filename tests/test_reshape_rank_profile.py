"""Reshaping, ranking, sampling, profiling and parsing helpers against brute force."""

from __future__ import annotations

import datetime as dt
import statistics

from pyspark.sql import functions as F

from coderwatch.jobs import text_profile
from coderwatch.functions.parse import parse_date, parse_number, round_percent
from coderwatch.operators.reshape import merge_union, pivot_wider, stack_by_name, unpivot_longer


def test_stack_and_merge_union(spark):
    a = spark.createDataFrame([(1, "x")], "k long, a string")
    b = spark.createDataFrame([(2, 5)], "k long, b long")
    assert sorted(tuple(r) for r in stack_by_name([a, b]).collect()) == [(1, "x", None), (2, None, 5)]
    s = spark.createDataFrame([(1,), (1,), (2,)], "v long")
    n = spark.createDataFrame([(1,), (1,), (1,), (3,)], "v long")
    assert sorted(r.v for r in merge_union(s, n).collect()) == [1, 1, 1, 2, 3]


def test_pivot_and_unpivot_are_inverse(spark):
    df = spark.createDataFrame([("c1", "M", 1.0), ("c1", "P", 2.0), ("c2", "M", 3.0)], "k string, cls string, v double")
    wide = pivot_wider(df, ["k"], "cls", ["M", "P"], {"v": "v"})
    assert sorted(tuple(r) for r in wide.collect()) == [("c1", 1.0, 2.0), ("c2", 3.0, None)]
    back = unpivot_longer(wide, ["k"], ["M_v", "P_v"]).where(F.col("value").isNotNull())
    assert sorted((r.k, r.column_name[0], r.value) for r in back.collect()) == sorted(
        (r.k, r.cls, r.v) for r in df.collect())


def plain_text_profile(rows: list[dict], source: str, columns: list[str]) -> set[tuple]:
    periods = sorted({r["period"] for r in rows}, key=lambda p: tuple(map(int, p.split("."))))
    out = set()
    for c in columns:
        values = {p: [r[c] for r in rows if r["period"] == p] for p in periods}
        seen: set[str] = set()
        for at, p in enumerate(periods):
            own, before = {v for v in values[p] if v is not None}, {v for v in values[periods[at - 1]] if v is not None} if at else set()
            size, missing = [len(v) for v in own], values[p].count(None)
            out.add((source, p, c, len(values[p]), missing, len(values[p]) - missing, values[p].count(""), len(own),
                     min(size, default=None), max(size, default=None), len(own - seen), len(before - own)))
            seen |= own
    return out


def test_parse_number_date_and_percent(spark):
    df = spark.createDataFrame([("1,234.5 visits", "3/7/2018", 0.12345), ("N/A", "2018-13-01", 0.5), (None, None, None)],
                               "s string, d string, f double")
    got = df.select(parse_number("s").alias("n"), parse_date("d").alias("d"), round_percent("f").alias("p")).collect()
    assert [tuple(r) for r in got] == [(1234.5, dt.date(2018, 3, 7), 12.34), (None, None, 50.0), (None, None, None)]
