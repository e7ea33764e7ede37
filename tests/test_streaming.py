"""Streaming ingestion: files in any order and batch size, restarts, and the batch result at the end."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from coderwatch.plans import pnr
from coderwatch.sources.tables import read_current, read_table
from coderwatch.streaming.ingest import coder_pnr_view, start_ingest


def split_into_files(df, folder, parts):
    """Write the rows as ``parts`` single Parquet files ``part{i}.parquet`` in ``folder``.

    Rows are spread by a hash, so one file's rows and one path's exports land in
    several files, arriving in any order.
    """
    os.makedirs(folder, exist_ok=True)
    tagged = df.withColumn("_part", F.pmod(F.xxhash64("path", "row_no", "exported_at", F.lit(3)), F.lit(parts)))
    for i in range(parts):
        tmp = f"{folder}/.tmp{i}"
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(tmp)
        (written,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        os.rename(f"{tmp}/{written}", f"{folder}/part{i}.parquet")


def run_stream(spark, src_folder, table, sink, ckpt):
    q = start_ingest(spark, src_folder, table, sink, ckpt, max_files_per_trigger=1)
    q.awaitTermination()


def test_stream_with_restart_equals_batch(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "pnr_export")
    staged = f"{scratch}/staged"
    split_into_files(raw, staged, 4)
    src = f"{scratch}/incoming"
    os.makedirs(src)
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    facilities = read_table(spark, sf0001, "facilities")
    # first wave of files, then a restart that picks up the rest, then a rerun with nothing new
    for i in (0, 1):
        os.rename(f"{staged}/part{i}.parquet", f"{src}/part{i}.parquet")
    run_stream(spark, src, "pnr_export", sink, ckpt)
    partial = coder_pnr_view(spark, sink, facilities).count()
    assert partial > 0
    for i in (2, 3):
        os.rename(f"{staged}/part{i}.parquet", f"{src}/part{i}.parquet")
    run_stream(spark, src, "pnr_export", sink, ckpt)
    run_stream(spark, src, "pnr_export", sink, ckpt)
    got = coder_pnr_view(spark, sink, facilities)
    cons = pnr.consolidate_pnr(read_current(spark, sf0001, "pnr_export"))
    expect = pnr.coder_pnr(cons, pnr.lead_facility(cons, facilities))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expect.collect()))
    assert spark.read.parquet(sink).count() == raw.count()


def test_listing_stream_stores_no_patient_columns(spark, sf0001, scratch):
    src = f"{scratch}/incoming"
    split_into_files(read_table(spark, sf0001, "code_listing"), src, 1)
    run_stream(spark, src, "code_listing", f"{scratch}/sink", f"{scratch}/ckpt")
    assert not {"patient_name", "mrn"} & set(spark.read.parquet(f"{scratch}/sink").columns)
