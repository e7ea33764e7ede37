"""Compression of vectors to short codes, by codebooks of up to 64 entries for each part of a vector.

The nearest entry of a part is found by slicing and intersecting bitmasks. Along every
dimension the entries are sorted, and each place carries the mask of all entries before
it. The distance to one good entry is the initial radius: it selects a range per
dimension, whose entries are the difference of two prefix masks. ANDed over the
dimensions, the masks leave the few entries that can be nearer, and only those are
measured. All numbers are whole, so codes and codebooks don't depend on how Spark
splits the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coderwatch.llm.staging import staged, whole_numbers, with_fields


class NearestEntry:
    """Finds the nearest of up to 64 entries, the first one of several."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.order, 0)
        bits = np.uint64(1) << self.order.astype(np.uint64)
        self.before = np.concatenate([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, 0)])

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every row of ``x`` the entry's number and its squared distance."""
        bound = np.full(len(x), np.iinfo(np.int64).max)
        for d in range(x.shape[1]):
            beside = self.order[np.minimum(np.searchsorted(self.sorted[:, d], x[:, d]), len(self.entries) - 1), d]
            bound = np.minimum(bound, ((x - self.entries[beside]) ** 2).sum(1))
        radius = np.sqrt(bound).astype(np.int64)
        left = np.full(len(x), ~np.uint64(0))
        for d in range(x.shape[1]):
            low = np.searchsorted(self.sorted[:, d], x[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], x[:, d] + radius, "right")
            left &= self.before[high, d] ^ self.before[low, d]
        nearest, distance = np.zeros(len(x), np.int64), np.full(len(x), np.iinfo(np.int64).max)
        rows = np.flatnonzero(left)
        while len(rows):  # one candidate of each row at a time, in the order of the entries
            bit = left[rows] & (~left[rows] + np.uint64(1))
            entry = np.log2(bit.astype(float)).astype(np.int64)
            found = ((x[rows] - self.entries[entry]) ** 2).sum(1)
            closer = found < distance[rows]
            nearest[rows[closer]], distance[rows[closer]] = entry[closer], found[closer]
            left[rows] ^= bit
            rows = rows[left[rows] != 0]
        return nearest, distance


def _coded(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Each slice of rows with its parts, their entries and their squared distances."""
    finders = [NearestEntry(entries) for entries in codebooks]
    for whole in batches:
        for start in range(0, whole.num_rows, 5000):
            batch = whole.slice(start, 5000)
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, len(codebooks), -1)
            found = [find(x[:, part]) for part, find in enumerate(finders)]
            yield batch, x, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _refitted(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean, rounded down, of the parts nearest to it; unused ones stay."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for _, x, codes, _ in _coded(batches, codebooks):
            for part in range(parts):
                np.add.at(sums[part, :, :width], codes[:, part], x[:, part])
                sums[part, :, width] += np.bincount(codes[:, part], minlength=entries)
        at = np.flatnonzero(sums)
        yield pa.record_batch({"at": pa.array(at, pa.int64()), "total": pa.array(sums.ravel()[at], pa.int64())})

    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for r in rows.select("x").mapInArrow(add, "at long, total long").groupBy("at").agg(F.sum("total")).collect():  # as many as the codebooks have numbers
        sums[r[0]] = r[1]
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[:, :, width:]
    return np.where(count > 0, sums[:, :, :width] // np.maximum(count, 1), codebooks)


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                     key: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that spell them.

    The rows have ``key``, the columns ``keep``, ``code`` (a byte for each part, the number
    of its entry) and ``error`` (squared distances summed over the parts). The codebooks are
    whole numbers by part, entry and dimension, in units of 1 / ``scale``. They start as
    the vectors with the ``entries`` smallest keys, at most 64, and are refitted to all
    vectors ``rounds`` times.

    Vectors that are null, empty or hold null or non-finite numbers are left out. So are
    those of another length than most, or of one that ``parts`` doesn't divide. Rows that
    repeat a key are coded each on its own.
    """
    if not 0 < entries <= 64:
        raise ValueError("a mask holds 1 to 64 entries")
    rows = vectors.select(F.col(key).alias("id"), F.struct(*keep).alias("kept") if keep else F.lit(None).cast("int").alias("kept"),
                          whole_numbers(F.col(vector), scale).alias("x")).where(f"size(x) > 0 and size(x) % {parts} = 0")
    usual = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = usual["length"] if usual else parts
    rows = rows.where(F.size("x") == length)
    first = rows.select("id", "x").orderBy("id", "x").limit(entries).collect()
    codebooks = np.array([r["x"] for r in first], np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        codebooks = _refitted(rows, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, codes, distance in _coded(batches, codebooks):
            code = pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("kept"), code, pa.array(distance.sum(1), pa.int64())],
                                             names=["id", "kept", "code", "error"])

    coded = rows.mapInArrow(encode, with_fields(rows.drop("x"), "code binary, error long"))
    return coded.select(F.col("id").alias(key), *[F.col("kept")[c].alias(c) for c in keep], "code", "error"), codebooks


def decompress_vectors(codes: DataFrame, codebooks: np.ndarray, scale: int = 256, code: str = "code", vector: str = "decoded") -> DataFrame:
    """Add ``vector``, the vector that each ``code`` stands for; null stays null. An existing column ``vector`` is replaced."""
    kept = codes.drop(vector)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = [None if c is None else codebooks[np.arange(len(codebooks)), list(c)].ravel() / scale for c in batch.column(code).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spelled, pa.list_(pa.float64()))], names=[*batch.schema.names, vector])

    return kept.mapInArrow(decode, with_fields(kept, f"`{vector}` array<double>"))


def with_group_error(coded: DataFrame, group: str) -> DataFrame:
    """Add ``group_error``, the error summed over all rows with the same ``group``; nulls are a group of their own."""
    coded = staged(coded, "codes")
    total = coded.groupBy(F.col(group).alias("of")).agg(F.sum("error").alias("group_error"))
    return coded.join(total, coded[group].eqNullSafe(total["of"])).drop("of")
