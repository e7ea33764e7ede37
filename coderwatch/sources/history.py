"""The kept history: one Parquet table per report, partitioned by period.

Every write goes to a folder of its own, ``rows/run=<id>/period=<period>``. Once all its
rows are there, one small file in ``runs`` names the periods that the run now holds, and
readers take each period from its newest run. Stored rows are never overwritten: a write
that stops part way changes nothing that readers see, and running it again completes it.
Folders of replaced runs stay until their owner removes them.

A rerun replaces its periods instead of doubling them. Merge mode instead keeps the
stored rows and adds new rows not already stored, so a row stored m times and arriving
n times is kept max(m, n) times.

Periods are text ``yyyy.q`` and are always read with an explicit schema: partition
type inference would read '2018.10' as the number 2018.1.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.labels import period_order
from ..operators.reshape import merge_union

RUNS = "period string, run string, version bigint"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


class HistoryStore:
    """Period-partitioned history of one report at ``path``, for one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _runs(self) -> DataFrame:
        path = f"{self.path}/runs"
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], RUNS)
        return self.spark.read.schema(RUNS).parquet(path)

    def _rows(self) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField("run", StringType())])
        return self.spark.read.schema(schema).parquet(f"{self.path}/rows")

    def read(self, keep_thru: str | None = None) -> DataFrame:
        """Stored rows; with ``keep_thru``, only periods at or after it (a partition filter)."""
        if not _exists(self.spark, f"{self.path}/rows"):
            return self.spark.createDataFrame([], self.schema)
        rows = self._rows()
        if keep_thru is not None:
            rows = rows.where(period_order("period") >= period_order(F.lit(keep_thru)))
        # one row per period, so the broadcast stays small and prunes the run folders
        newest = F.broadcast(self._runs().groupBy("period").agg(F.max_by("run", "version").alias("run")))
        held = (rows["run"] == newest["run"]) & rows["period"].eqNullSafe(newest["period"])
        return rows.join(newest, held, "left_semi").select(*self.schema.fieldNames())

    def read_run(self, run: str) -> DataFrame:
        """The rows that one run has written."""
        return self._rows().where(F.col("run") == run).select(*self.schema.fieldNames())

    def write(self, rows: DataFrame, mode: str = "replace", periods: Sequence[str] = ()) -> str:
        """Store the periods present in ``rows`` and return the run's name; other stored periods are untouched.

        ``periods`` names all periods that the run covers: in replace mode, those without
        new rows lose their stored ones.
        """
        rows = rows.select(*self.schema.fieldNames())
        if mode == "merge":
            stored = self.read()
            present = F.broadcast(rows.select("period").distinct())
            stored = stored.join(present, stored["period"].eqNullSafe(present["period"]), "left_semi")
            rows, periods = merge_union(stored, rows), ()
        elif mode != "replace":
            raise ValueError(f"unknown history mode {mode!r}")
        run = uuid.uuid4().hex
        version = (self._runs().agg(F.max("version")).first()[0] or 0) + 1
        rows.write.partitionBy("period").parquet(f"{self.path}/rows/run={run}")
        held = self._rows().where(F.col("run") == run).select("period")
        if periods:
            held = held.union(self.spark.createDataFrame([(p,) for p in periods], "period string"))
        # a single file, so either all periods of the run change hands or none
        (held.distinct().select("period", F.lit(run).alias("run"), F.lit(version).cast("bigint").alias("version"))
         .coalesce(1).write.mode("append").parquet(f"{self.path}/runs"))
        return run

    def trim(self, keep_thru: str) -> None:
        """Let go of all stored periods before ``keep_thru``."""
        past = self._runs().where(period_order("period") < period_order(F.lit(keep_thru))).select("period").distinct()
        periods = [r.period for r in past.collect()]
        if periods:
            self.write(self.spark.createDataFrame([], self.schema), periods=periods)


def with_retention(store: HistoryStore, new_rows: DataFrame, keep_thru: str) -> DataFrame:
    """Stored rows at or after ``keep_thru`` plus all of the current run's rows, which are not filtered."""
    return store.read(keep_thru).unionByName(new_rows.select(*store.schema.fieldNames()))
