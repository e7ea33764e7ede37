"""History, landing and CSV publication: round trips, reruns and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from coderwatch.sources.history import HistoryStore, with_retention

SCHEMA = "period string, coder_id string, n long"


def rows(df):
    return sorted((r.period, r.coder_id, r.n) for r in df.collect())


def test_history_replace_and_merge(spark, scratch):
    stored = spark.createDataFrame([("2017.4", "c1", 3), ("2018.1", "c1", 5)], SCHEMA)
    new = spark.createDataFrame([("2018.1", "c1", 6)], SCHEMA)
    replace = HistoryStore(spark, f"{scratch}/replace", stored.schema)
    replace.write(stored)
    replace.write(new)
    replace.write(new)
    assert rows(replace.read()) == [("2017.4", "c1", 3), ("2018.1", "c1", 6)]
    merge = HistoryStore(spark, f"{scratch}/merge", stored.schema)
    merge.write(stored)
    merge.write(new, mode="merge")
    merge.write(new, mode="merge")
    assert rows(merge.read()) == [("2017.4", "c1", 3), ("2018.1", "c1", 5), ("2018.1", "c1", 6)]
    assert rows(with_retention(merge, new, "2018.1")) == [("2018.1", "c1", 5), ("2018.1", "c1", 6), ("2018.1", "c1", 6)]


def test_history_merge_keeps_max_of_copies(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/h", spark.createDataFrame([], SCHEMA).schema)
    store.write(spark.createDataFrame([("2018.1", "c1", 1)] * 2, SCHEMA))
    store.write(spark.createDataFrame([("2018.1", "c1", 1)] * 3, SCHEMA), mode="merge")
    assert rows(store.read()) == [("2018.1", "c1", 1)] * 3


def test_history_periods_stay_text(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/h", spark.createDataFrame([], SCHEMA).schema)
    store.write(spark.createDataFrame([("2018.1", "a", 1), ("2018.10", "b", 2), ("2018.4", "c", 3)], SCHEMA))
    assert rows(store.read()) == [("2018.1", "a", 1), ("2018.10", "b", 2), ("2018.4", "c", 3)]
    assert [r[0] for r in rows(store.read(keep_thru="2018.4"))] == ["2018.10", "2018.4"]


def test_history_loses_covered_periods_without_rows(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/h", spark.createDataFrame([], SCHEMA).schema)
    store.write(spark.createDataFrame([("2018.1", "a", 1), ("2018.2", "b", 2), ("2018.3", "c", 3)], SCHEMA))
    store.write(spark.createDataFrame([("2018.1", "a", 4)], SCHEMA), periods=["2018.1", "2018.2"])
    assert rows(store.read()) == [("2018.1", "a", 4), ("2018.3", "c", 3)]
    store.trim("2018.2")
    assert rows(store.read()) == [("2018.3", "c", 3)]


@pytest.mark.parametrize("mode", ["replace", "merge"])
def test_history_write_stopped_before_its_end_changes_nothing(spark, scratch, mode):
    store = HistoryStore(spark, f"{scratch}/h", spark.createDataFrame([], SCHEMA).schema)
    store.write(spark.createDataFrame([("2018.1", "a", 1), ("2018.2", "b", 2)], SCHEMA))
    # what a stopped write leaves: rows of a run that no entry names
    spark.createDataFrame([("2018.1", "a", 9)], SCHEMA).write.partitionBy("period").parquet(f"{scratch}/h/rows/run=stopped")
    assert rows(store.read()) == [("2018.1", "a", 1), ("2018.2", "b", 2)]
    store.write(spark.createDataFrame([("2018.1", "a", 9)], SCHEMA), mode=mode)
    kept = [("2018.1", "a", 1)] if mode == "merge" else []
    assert rows(store.read()) == [*kept, ("2018.1", "a", 9), ("2018.2", "b", 2)]


def test_kept_reports_return_their_stored_rows(spark, sf0001, scratch):
    from coderwatch import jobs, kept

    names = [name for name, job in vars(kept).items() if hasattr(job, "__wrapped__")]
    assert len(names) == 19
    for name in names:
        found = getattr(kept, name)(spark, sf0001, scratch)
        expect = getattr(jobs, name)(spark, sf0001)
        assert found.inputFiles() and all(f"{scratch}/{name}/rows/" in f for f in found.inputFiles())
        assert found.dtypes == expect.dtypes
    again = kept.cdr_pnr(spark, sf0001, scratch)
    stored = kept.history_of(spark, sf0001, "cdr_pnr", again.schema, scratch).read()
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, jobs.cdr_pnr(spark, sf0001).collect()), key=repr)
