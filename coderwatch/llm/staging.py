"""Helpers shared by the corpus operators: staged tables, bounded samples and text batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coderwatch.session import work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder of the shared checkpoint folder and read it back.

    Cuts the lineage and survives lost executors; each call takes a folder of its own.
    """
    path = work_dir(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def has_repeated_keys(df: DataFrame, key: str) -> bool:
    """True if a value of ``key`` stands in several rows, or a row has none."""
    return not df.groupBy(F.col(key).alias("key")).count().where("count > 1 or key is null").isEmpty()


def numbered(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``, a number of its own for every row that rises with ``key``, and write the rows as a table."""
    rows = df.withColumn(name, F.monotonically_increasing_id()).orderBy(key, name)  # the rows of one key can be split over tasks
    return staged(rows.withColumn(name, F.monotonically_increasing_id()), "numbered")


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Column names that ``df`` doesn't have: ``names``, with further underscores in front where needed."""
    taken = {c.lower() for c in df.columns}
    return ["_" * next(i for i in range(len(taken) + 1) if "_" * i + name not in taken) + name for name in names]


def with_fields(df: DataFrame, fields: str) -> StructType:
    """The schema of ``df`` with further nullable fields, given as DDL."""
    return StructType(df.schema.fields + StructType.fromDDL(fields).fields)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def class_sample(df: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, chosen by a hash of ``key``.

    Classes with fewer rows are kept whole. The choice depends on the rows alone, so a
    rerun or a recomputed partition takes the same ones.
    """
    sizes = df.groupBy(label).count().collect()
    if not sizes:
        return df.limit(0)
    share = F.create_map(*[x for r in sizes for x in (F.lit(r[0]), F.lit(min(1.0, per_class / r[1])))])
    return df.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share[F.col(label)] * 1_000_000)


def text_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each hold about ``limit`` bytes (a longer text stands alone)."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(size, dtype=np.int64), 0
        while start < batch.num_rows:
            done = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, done + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def list_array(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType, valid: np.ndarray | None = None) -> pa.Array:
    """An Arrow list column from its flat values and the length of each list."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    mask = None if valid is None else pa.array(~valid)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind), mask=mask)


def whole_numbers(vector: Column, scale: int) -> Column:
    """``vector`` with every component times ``scale``, rounded down; null if it is null or holds null or non-finite ones."""
    x = vector.cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(finite, F.transform(x, lambda v: F.floor(v * scale).cast("long")))
