"""Language identification by n-gram filters that answer for all languages at once.

Each language has a Bloom filter of its frequent character n-grams. The filters are
bit-sliced: slot ``i`` of one table holds a bitmask with a bit per language, so ANDing
the slots of an n-gram gives every language whose filter has it. A text's hits per
language are corrected for the filter's false positives; the best language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coderwatch.llm.staging import class_sample, text_slices, with_fields

SLOTS = 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point its lower-case letter, or a space for anything but a letter."""
    return np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else 32 for i in range(0x110000)], np.uint32)


def text_pieces(texts: list[str | None], limit: int = 500_000) -> Iterator[tuple[list[int], list[str]]]:
    """Rows and texts of at most about ``limit`` characters together; longer texts come in several pieces."""
    rows, pieces, size = [], [], 0
    for row, text in enumerate(texts):
        for start in range(0, len(text or ""), limit):
            if size + min(limit, len(text) - start) > limit and pieces:
                yield rows, pieces
                rows, pieces, size = [], [], 0
            rows.append(row)
            pieces.append(text[start : start + limit])
            size += len(pieces[-1])
    if pieces:
        yield rows, pieces


def ngram_hashes(texts: list[str], n: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all character n-grams and the text each belongs to; runs of other characters count as one space."""
    joined = " " + "  ".join(texts) + " "
    chars = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.fromiter(map(len, texts), np.int64, len(texts)) + 2)
    keep = np.ones(len(chars), bool)
    keep[1:] = (chars[1:] != 32) | (chars[:-1] != 32) | (owner[1:] != owner[:-1])
    chars, owner = chars[keep].astype(np.uint64), owner[keep]
    if len(chars) < n:
        return np.empty(0, np.uint64), np.empty(0, np.int32)
    h = np.zeros(len(chars) - n + 1, np.uint64)
    for i in range(n):
        h = h * np.uint64(0x9E3779B97F4A7C15) + chars[i : len(chars) - n + 1 + i]
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    inside = owner[: len(h)] == owner[n - 1 :]
    return h[inside], owner[: len(h)][inside]


def _slots(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (h & np.uint64(SLOTS - 1)).astype(np.int64), ((h >> np.uint64(32)) & np.uint64(SLOTS - 1)).astype(np.int64)


@dataclass
class LanguageFilters:
    """The languages, most frequent first, and one table of bitmasks per 64 of them."""

    languages: list[str]
    tables: list[np.ndarray]

    @classmethod
    def build(cls, languages: list[str], grams: list[np.ndarray]) -> LanguageFilters:
        tables = [np.zeros(SLOTS, np.uint64) for _ in range(0, len(languages), 64)]
        for i, own in enumerate(grams):
            for slots in _slots(own):
                tables[i // 64][np.unique(slots)] |= np.uint64(1 << (i % 64))
        return cls(languages, tables)

    def false_positives(self) -> np.ndarray:
        """Per language the chance that an n-gram outside its filter is reported."""
        bits = [((self.tables[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(self.languages))]
        return np.square(np.array(bits, float))

    def hits(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Hits per text and language, and n-grams per text."""
        found, total = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for rows, pieces in text_pieces(texts):
            h, owner = ngram_hashes(pieces)
            a, b = _slots(h)
            row = np.array(rows)
            np.add.at(total, row, np.bincount(owner, minlength=len(rows)))
            for t, table in enumerate(self.tables):
                masks = table[a] & table[b]
                for i in range(t * 64, min(len(self.languages), t * 64 + 64)):
                    own = (masks >> np.uint64(i % 64)) & np.uint64(1)
                    np.add.at(found[:, i], row, np.bincount(owner, weights=own, minlength=len(rows)))
        return found, total


def learn_filters(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  texts_per_language: int = 1500, grams_per_language: int = 50_000, least: int = 3,
                  rival_share: float = 0.4) -> LanguageFilters:
    """Build the filters from labelled documents.

    Learns from about ``texts_per_language`` labelled texts a language (a bound on the
    fit, not on what is classified). A language's filter gets its ``grams_per_language``
    most frequent n-grams that occur at least ``least`` times and, relative to all
    n-grams of the language, at least ``rival_share`` times as often as in any other.
    """
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sample = class_sample(labelled.where("text is not null and lang is not null"), "lang", "key", texts_per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 4_000_000):
            langs = np.array(part.column("lang").to_pylist(), object)
            texts = part.column("text").to_pylist()
            for name in sorted(set(langs)):
                own = [t for t, x in zip(texts, langs) if x == name]
                for _, pieces in text_pieces(own):
                    grams, n = np.unique(ngram_hashes(pieces)[0], return_counts=True)
                    yield pa.record_batch({"lang": pa.array([name] * len(grams), pa.string()),
                                           "gram": grams.view(np.int64), "n": n.astype(np.int64)})

    counts = sample.select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (counts.where(F.col("n") >= least).withColumn("place", F.row_number().over(best))
           .where(F.col("place") <= grams_per_language).drop("place").toPandas())
    if top.empty:
        return LanguageFilters([], [])
    weight = top.groupby("lang")["n"].sum().sort_index().sort_values(ascending=False, kind="stable")
    top["rate"] = top["n"] / top["lang"].map(weight)
    top = top[top["rate"] >= rival_share * top.groupby("gram")["rate"].transform("max")]
    languages = list(weight.index)
    return LanguageFilters.build(languages, [top.loc[top["lang"] == x, "gram"].to_numpy().view(np.uint64) for x in languages])


def predict_language(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``coverage`` to every row.

    ``coverage`` is the corrected share of a text's n-grams that the winning filter
    has, ``score`` the winner's part of all languages' corrected shares. A null text or
    one without letters is ``und`` with 0; a text whose n-grams no filter knows gets the
    most frequent language with score 0. Ties go to the more frequent language.
    Existing columns of these names are replaced; others pass through.
    """
    added = ("lang_pred", "score", "coverage")
    kept = docs.drop(*added)
    schema = with_fields(kept, "lang_pred string, score double, coverage double")
    false = filters.false_positives() if filters.languages else np.zeros(0)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            texts = part.column(text).to_pylist()
            lettered = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], bool)
            pred, score, coverage = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts))
            if filters.languages:
                hits, total = filters.hits(texts)
                share = np.clip((hits / np.maximum(total, 1)[:, None] - false) / (1 - false), 0, 1)
                best = share.argmax(1)
                coverage = np.where(lettered, share.max(1), 0.0)
                score = coverage / np.maximum(share.sum(1), 1e-12)
                pred[lettered] = np.array(filters.languages, object)[best[lettered]]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(pred, pa.string()), pa.array(np.clip(score, 0, 1)), pa.array(coverage)],
                names=[*part.schema.names, *added])

    return kept.mapInArrow(predict, schema)
