"""Streaming ingestion of export rows, and reports kept current over what has arrived.

Export files arrive in any order and batch size; a later export of the same path
replaces the earlier one, and a file's rows may be split across batches. Every arrived
row is appended to a Parquet file sink, whose commit log and checkpoint make it
exactly-once; stored rows are never rewritten. The views apply the current-row rule when
read, so after the whole input the reports equal the batch reports, and a stop and
restart at any point neither loses nor doubles a row. Patient names and record numbers
are dropped before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans import listing, pnr
from ..sources.schemas import ddl
from ..sources.tables import current_rows, latest_export

PATIENT_COLUMNS = ("mrn", "patient_name")


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def start_ingest(spark: SparkSession, source: str, table: str, sink: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream the export files under ``source`` into the sink at ``sink``.

    ``source`` is a folder (or a file) of Parquet files with the declared schema of ``table``.
    """
    reader = spark.readStream.schema(ddl(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, source):
        # a file source watches a folder: watch the file's folder, filtered to its name
        folder, name = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        source = folder
    rows = reader.parquet(source).drop(*PATIENT_COLUMNS)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).partitionBy("period")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def arrived_rows(spark: SparkSession, sink: str, table: str) -> DataFrame:
    """Rows committed to the sink so far (files of failed batches are ignored via the sink's log)."""
    return spark.read.schema(ddl(table)).parquet(sink).drop(*PATIENT_COLUMNS)


def coder_pnr_view(spark: SparkSession, sink: str, facilities: DataFrame) -> DataFrame:
    """Coder precision and recall over the arrived precision exports."""
    cons = pnr.consolidate_pnr(current_rows(arrived_rows(spark, sink, "pnr_export")))
    return pnr.coder_pnr(cons, pnr.lead_facility(cons, facilities))


def code_listing_view(spark: SparkSession, sink: str) -> DataFrame:
    """Suggested-code rows with codes per visit over the arrived listing exports."""
    latest = latest_export(arrived_rows(spark, sink, "code_listing"))
    return listing.codes_per_visit(listing.suggested_code_listing(latest))
