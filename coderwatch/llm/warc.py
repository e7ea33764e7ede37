"""Web archives (WARC) written from page tables and read back as a Spark data source."""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import StructType

END = "\r\n"
SMALLEST_REVISIT = 100
SCHEMA = ("record_id string, record_type string, target_uri string, date string, payload_digest string, refers_to string, "
          "payload_bytes long, payload binary")
#: The header that each column of the reader comes from.
HEADERS = {"record_id": b"warc-record-id", "record_type": b"warc-type", "target_uri": b"warc-target-uri", "date": b"warc-date",
           "payload_digest": b"warc-payload-digest", "refers_to": b"warc-refers-to"}


def write_warc(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
               date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one HTTP record per page to WARC files in the new folder ``path``, each record a gzip member of its own.

    Pages with equal payloads of at least 100 bytes are stored once: the smallest key is
    the response and the others are revisits that refer to it. A null ``html`` is an empty
    payload, a null ``url`` leaves the target out. A lost task is written again, and files
    count once all tasks are done.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    shared = (rows.where(F.col("size") >= SMALLEST_REVISIT).groupBy("digest")
              .agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    rows = rows.join(shared, "digest", "left")
    revisit = F.col("first") < F.col("key")
    record = lambda id: F.concat(F.lit("<urn:page:"), id.cast("string"), F.lit(">"))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"), line("Content-Length", F.col("size").cast("string")),
                    F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    target = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    value = F.concat(
        F.lit(f"WARC/1.1{END}"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Record-ID", record(F.col("key"))),
        line("WARC-Date", F.lit(date)), line("WARC-Target-URI", target),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Refers-To", F.when(revisit, record(F.col("first")))),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", F.octet_length("block").cast("string")),
        F.lit(END), "block", F.lit(END * 2))
    pages.sparkSession.dataSource.register(WarcSource)
    rows.withColumn("block", block).select(value.alias("record")).write.format("warc").mode("append").save(path)


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it; the names that Spark has for S3 are understood."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def _fields(stream: io.BufferedReader) -> tuple[dict[bytes, bytes], int]:
    """Header fields up to the empty line, names in lower case, and the bytes read."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if line in (b"\r\n", b"\n"):
            break
        name, _, value = line.partition(b":")
        fields[name.strip().lower()] = value.strip()
    return fields, size


def _skip(stream: io.BufferedReader, size: int) -> None:
    while size > 0 and (read := len(stream.read(min(size, 1 << 20)))):
        size -= read


def warc_records(stream: io.BufferedReader, wanted: dict[str, set[str]], payload: bool) -> Iterator[dict[str, object]]:
    """The records of one archive whose header columns have the ``wanted`` values.

    Headers are parsed first. The block of any other record, and every payload unless
    asked for, is skipped without being decoded.
    """
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields, _ = _fields(stream)
        left = int(fields.get(b"content-length", 0))
        row: dict[str, object] = {c: fields[h].decode("utf-8", "replace") if h in fields else None for c, h in HEADERS.items()}
        for column in ("record_id", "refers_to"):
            row[column] = row[column] and str(row[column]).strip("<>")
        row["payload_digest"] = row["payload_digest"] and str(row["payload_digest"]).rpartition(":")[2]
        if all(row[c] in values for c, values in wanted.items()):
            row |= {"payload_bytes": left, "payload": None}
            if fields.get(b"content-type", b"").startswith(b"application/http"):
                http, size = _fields(stream)
                left -= size
                row["payload_bytes"] = int(http.get(b"content-length", left))
            if payload and row["record_type"] != "revisit":
                row["payload"], left = stream.read(left), 0
            yield row
        _skip(stream, left)


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """One partition per archive; equality filters on header columns are applied while headers are read."""

    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.wanted = path, payload, {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        files, root = _folder(self.path)
        found = files.get_file_info(fs.FileSelector(root, recursive=True))
        return [ArchiveFile(f.path) for f in found if f.is_file and f.size and f.base_name[0] not in "._"]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        files, _ = _folder(self.path)
        columns = {c: pa.string() for c in HEADERS} | {"payload_bytes": pa.int64(), "payload": pa.binary()}
        rows, size = [], 0
        with files.open_input_stream(partition.path, compression="detect", buffer_size=1 << 20) as raw:
            for row in warc_records(io.BufferedReader(raw, 1 << 20), self.wanted, self.payload):
                rows.append(row)
                size += 500 + len(row["payload"] or b"")
                if size > 4_000_000:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(columns.items()))
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, pa.schema(columns.items()))


@dataclass
class ArchiveWritten(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """One archive per task, from rows with a whole record. Readers skip its name until all tasks are done."""

    def __init__(self, path: str):
        self.path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> ArchiveWritten:
        files, root = _folder(self.path)
        files.create_dir(root)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(f"{root}/_{name}", compression=None, buffer_size=1 << 20) as out:
            for batch in batches:
                for record in batch.column("record"):
                    out.write(gzip.compress(record.as_buffer(), 6, mtime=0))
        return ArchiveWritten(name)

    def commit(self, messages: list[ArchiveWritten]) -> None:
        files, root = _folder(self.path)
        files.create_dir(root)  # no task makes it for a table without partitions
        for done in messages:
            files.move(f"{root}/_{done.name}", f"{root}/{done.name}")


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; the option ``payload`` set to ``true`` also reads payloads.

    Written rows have one column, ``record``, with a whole record.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])

    def reader(self, schema: object) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "false").lower() == "true")


def read_warc(spark: SparkSession, path: str, payload: bool = False) -> DataFrame:
    """The records of all archives in a folder. Turns on filter pushdown for Python sources in the session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)
