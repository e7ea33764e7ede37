"""Ranked search of documents for many items at once, with the items' words as the index.

The search is reversed. The inverted index is built over the words of the items, which
are few, and sent to every task. Documents stream past it: the counts of a document's
words go through the postings and add to its score for each item that shares a word.
Every task keeps a bounded list of the best documents per item, and the lists are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coderwatch.llm.phrase_index import words
from coderwatch.llm.staging import text_slices


@dataclass
class ItemIndex:
    """The words of a block of items: for every word its items, and how often each has it."""

    vocabulary: dict[bytes, int]
    items: list[np.ndarray]
    counts: list[np.ndarray]
    size: int

    @classmethod
    def build(cls, texts: list[str | None]) -> ItemIndex:
        vocabulary: dict[bytes, int] = {}
        postings: list[dict[int, int]] = []
        for item, text in enumerate(texts):
            for word in words(text or ""):
                at = vocabulary.setdefault(word, len(vocabulary))
                if at == len(postings):
                    postings.append({})
                postings[at][item] = postings[at].get(item, 0) + 1
        return cls(vocabulary, [np.fromiter(p, np.int64, len(p)) for p in postings],
                   [np.fromiter(p.values(), np.int64, len(p)) for p in postings], len(texts))

    def count(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The number of words of each text; then, sorted by word, each text's known words and how often it has them."""
        size, known = np.zeros(len(texts), np.int64), [np.empty(0, np.int64)]
        number = self.vocabulary.get
        for row, text in enumerate(texts):
            if text:
                own = words(text)
                size[row] = len(own)
                found = np.array([at for at in map(number, own) if at is not None], np.int64)
                known.append(found * len(texts) + row)
        pairs, times = np.unique(np.concatenate(known), return_counts=True)
        return size, pairs // max(1, len(texts)), pairs % max(1, len(texts)), times


def _statistics(docs: DataFrame, index: ItemIndex) -> tuple[int, int, np.ndarray]:
    """How many documents have words, how many words they have, and how many documents have each word of the index."""
    slots = len(index.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots + 2, np.int64)
        for part in text_slices(batches, "text"):
            size, word, _, _ = index.count(part.column("text").to_pylist())
            total[:slots] += np.bincount(word, minlength=slots)
            total[slots:] += (size > 0).sum(), size.sum()
        at = np.flatnonzero(total)
        yield pa.record_batch({"at": pa.array(at, pa.int64()), "n": pa.array(total[at], pa.int64())})

    total = np.zeros(slots + 2, np.int64)
    for r in docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n")).collect():  # as many as the index has words
        total[r[0]] = r[1]
    return int(total[slots]), int(total[slots + 1]), total[:slots]


class BestDocuments:
    """The ``k`` best documents of each item so far."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.zeros(items, np.int64)
        self.item = self.score = self.doc = np.empty(0, np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in a score for each document (rows) and item (columns); 0 is no match."""
        row, item = np.nonzero((scores >= self.least) & (scores > 0))
        if not len(row):
            return
        item, score, doc = (np.concatenate(x) for x in ((self.item, item), (self.score, scores[row, item]), (self.doc, docs[row])))
        order = np.lexsort((doc, -score, item))
        order = order[np.arange(len(order)) - np.searchsorted(item[order], item[order]) < self.k]
        self.item, self.score, self.doc = item[order], score[order], doc[order]
        full = np.flatnonzero(np.bincount(self.item, minlength=len(self.least)) == self.k)
        self.least[full] = self.score[np.searchsorted(self.item, full, side="right") - 1]


def _search(docs: DataFrame, index: ItemIndex, k: int) -> DataFrame:
    """The best documents of each task, as (item, doc, score)."""
    n_docs, n_words, holders = _statistics(docs, index)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(index.size, k)
        rows = max(1, 1_000_000 // max(1, index.size))
        for slice_ in text_slices(batches, "text"):
            for start in range(0, slice_.num_rows, rows):
                part = slice_.slice(start, rows)
                size, word, doc, times = index.count(part.column("text").to_pylist())
                if not len(word):
                    continue
                length = 75 + 25 * size[doc] * n_docs // n_words
                gain = weight[word] * (1_000_000_000 * times // (1000 * times + 12 * length))
                scores = np.zeros((part.num_rows, index.size), np.int64)
                present, starts = np.unique(word, return_index=True)
                for at, own, gains in zip(present.tolist(), np.split(doc, starts[1:]), np.split(gain, starts[1:])):
                    scores[np.ix_(own, index.items[at])] += np.multiply.outer(gains, index.counts[at])
                best.add(part.column("doc").to_numpy(), scores)
        yield pa.record_batch({"item": pa.array(best.item, pa.int64()), "doc": pa.array(best.doc, pa.int64()), "score": pa.array(best.score, pa.int64())})

    return docs.where("doc is not null").mapInArrow(score, "item long, doc long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, block_chars: int = 20_000_000,
                   key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per item its ``k`` best documents: ``item``, ``rank`` from 1, ``key`` and ``score``.

    Words are runs of ASCII letters, digits and characters beyond ASCII, A-Z in lower
    case. A rare word weighs more than a common one, further occurrences add less and
    less, and long documents need more of them. A word that an item repeats counts as
    often. Scores are whole numbers above 0, equal ones go by the smaller key.

    Items are read in blocks of about ``block_chars`` characters, each searched over all
    documents, so no task holds a larger index. Null and wordless documents and items
    match nothing. Documents without a key count in the statistics only, documents that
    repeat one are ranked each on its own. Exactly repeated items count once; different
    texts under one item id have a ranking each.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    asked = items.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text is not null").distinct()
    blocks = -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars) or 1
    found = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("text", "item"), F.lit(blocks)) == block).collect()
        ids = rows.sparkSession.createDataFrame([(at, r["item"]) for at, r in enumerate(own)], f"item long, id {asked.schema['item'].dataType.simpleString()}")
        lists = _search(rows, ItemIndex.build([r["text"] for r in own]), k).withColumn("part", F.pmod(F.spark_partition_id(), F.lit(64)))
        for groups in (("item", "part"), ("item",)):  # first the lists of some tasks each, so that no task gets those of all
            order = Window.partitionBy(*groups).orderBy(F.desc("score"), "doc")
            lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        lists = lists.join(F.broadcast(ids), "item").select(F.col("id").alias(item), "rank", F.col("doc").alias(key), "score")
        found = lists if found is None else found.unionByName(lists)
    return found
