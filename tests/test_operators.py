"""Generic operators checked against brute-force versions on rows built here, with odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from coderwatch.operators.fill import fill_down
from coderwatch.operators.grouping import first_by_order, group_totals, min_rank, share_and_deviation
from coderwatch.operators.joins import null_safe_join
from coderwatch.sources.tables import current_rows


def test_fill_down_matches_running_last_across_blocks(spark):
    rnd = random.Random(7)
    rows = []
    for path in ("a", "b", "c"):
        for r in range(1, 400):
            label = f"{path}{r}" if rnd.random() < 0.05 else None
            rows.append((path, r, label))
    # the first rows of a file have no label above them
    rows.append(("d", 1, None))
    df = spark.createDataFrame(rows, "path string, row_no long, label string").repartition(5)
    got = {(r.path, r.row_no): r.label for r in fill_down(df, ["label"], block_rows=16).collect()}
    expect = {}
    for path in ("a", "b", "c", "d"):
        last = None
        for p, r, lab in sorted(x for x in rows if x[0] == path):
            last = lab if lab is not None else last
            expect[(p, r)] = last
    assert got == expect


def test_fill_down_never_crosses_files(spark):
    df = spark.createDataFrame([("f1", 1, "x"), ("f1", 2, None), ("f2", 1, None), ("f2", 2, "y")],
                               "path string, row_no long, label string")
    got = sorted(tuple(r) for r in fill_down(df, ["label"]).collect())
    assert got == [("f1", 1, "x"), ("f1", 2, "x"), ("f2", 1, None), ("f2", 2, "y")]


def test_fill_down_with_distinct_drops_copies(spark):
    df = spark.createDataFrame([("f", 1, "x"), ("f", 2, None), ("f", 2, None)], "path string, row_no long, label string")
    assert sorted(tuple(r) for r in fill_down(df, ["label"], distinct=True).collect()) == [("f", 1, "x"), ("f", 2, "x")]


def test_min_rank_ties_and_nulls(spark):
    df = spark.createDataFrame([("h", 0.5), ("h", 0.2), ("h", 0.5), ("h", None), ("h", 0.9), (None, 0.1)],
                               "g string, v double")
    got = sorted((r.g or "", r.v if r.v is not None else -1, r.rk) for r in min_rank(df, ["g"], "v", "rk").collect())
    assert got == [("", 0.1, 1), ("h", -1, None), ("h", 0.2, 1), ("h", 0.5, 2), ("h", 0.5, 2), ("h", 0.9, 4)]


def test_first_by_order_is_a_total_order(spark):
    df = spark.createDataFrame([("c", 5, "b"), ("c", 5, "a"), ("c", 3, "z"), (None, 1, "q")], "k string, v long, f string")
    got = first_by_order(df, ["k"], [-F.col("v"), F.col("f")], ["f", "v"])
    assert sorted((r.k or "", r.f, r.v) for r in got.collect()) == [("", "q", 1), ("c", "a", 5)]


def test_null_safe_join_matches_null_keys(spark):
    a = spark.createDataFrame([(None, 1), ("x", 2)], "k string, a long")
    b = spark.createDataFrame([(None, 10), ("y", 20)], "k string, b long")
    left = sorted((r.k or "", r.a, r.b) for r in null_safe_join(a, b, ["k"], "left").collect())
    assert left == [("", 1, 10), ("x", 2, None)]
    full = sorted((r.k or "", r.a, r.b) for r in null_safe_join(a, b, ["k"], "full").collect())
    assert full == [("", 1, 10), ("x", 2, None), ("y", None, 20)]


def test_group_totals_keep_rows(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 5)], "k string, n long")
    got = sorted((r.k or "", r.n) for r in group_totals(df, ["k"], ["n"]).collect())
    assert got == [("", 5), ("a", 3), ("a", 3)]


def test_share_and_deviation_worked_example(spark):
    # query counts 5, 2, 2 give shares 5/9, 2/9, 2/9 and deviations 2, -1, -1
    df = spark.createDataFrame([("p", "c1", 5), ("p", "c2", 2), ("p", "c3", 2)], "period string, c string, n long")
    got = {r.c: (round(r.s, 6), r.d) for r in share_and_deviation(df, ["period"], "n", "s", "d").collect()}
    assert got == {"c1": (0.555556, 2.0), "c2": (0.222222, -1.0), "c3": (0.222222, -1.0)}


def test_current_rows_keeps_latest_export_once(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2018, 1, 1), dt.datetime(2018, 2, 1)
    rows = [("f", 1, t1, 10), ("f", 2, t1, 20), ("f", 3, t1, 30),
            ("f", 1, t2, 11), ("f", 2, t2, 21), ("f", 2, t2, 21),
            ("g", 1, t1, 5)]
    df = spark.createDataFrame(rows, "path string, row_no long, exported_at timestamp_ntz, v long")
    got = sorted((r.path, r.row_no, r.v) for r in current_rows(df).collect())
    # row 3 of the first export of f is superseded even though the later export lacks it
    assert got == [("f", 1, 11), ("f", 2, 21), ("g", 1, 5)]
