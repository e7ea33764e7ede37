"""Benchmark decontamination with a distributed positional inverted index.

Every document's words that occur in test items are stored as postings: the word's
number and its positions. The index is stored, split by document, so a search needs no shuffle.
A test window is looked up from its rarest term: the term's postings, shifted by its
offset in the window, give the possible starts, and the postings of the next rarer
terms, shifted likewise, are intersected with them until all terms agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coderwatch.llm.staging import list_array, staged, text_slices, with_fields

#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: str) -> list[bytes]:
    """Words of ASCII letters, digits and all other characters beyond ASCII, A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


@dataclass
class TestWindows:
    """Runs of consecutive words of test items, as numbers in their vocabulary."""

    vocabulary: dict[bytes, int]
    terms: np.ndarray  # one row per window, -1 beyond the end of a short item
    sizes: np.ndarray
    items: list[list[int]]  # per window the items that hold it

    @classmethod
    def build(cls, items: list[tuple[int, str | None]], window: int, vocabulary: dict[bytes, int] | None = None) -> TestWindows:
        """Windows of ``window`` words; words get the numbers of ``vocabulary``, new ones are added to it."""
        vocabulary = {} if vocabulary is None else vocabulary
        found: dict[tuple[int, ...], dict[int, None]] = {}
        for item, text in items:
            numbers = [vocabulary.setdefault(w, len(vocabulary)) for w in words(text or "")]
            for start in range(max(1, len(numbers) - window + 1) if numbers else 0):
                holders = found.setdefault(tuple(numbers[start : start + window]), {})
                if item is not None:
                    holders[item] = None
        terms = np.full((len(found), window), -1, np.int32)
        for row, own in enumerate(found):
            terms[row, : len(own)] = own
        return cls(vocabulary, terms, np.fromiter(map(len, found), np.int64, len(found)), [list(x) for x in found.values()])


def _vocabulary(items: DataFrame) -> dict[bytes, int]:
    """A number for every word of the items."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            yield pa.record_batch({"word": pa.array(list({w for t in part.column("text").to_pylist() for w in words(t)}), pa.binary())})

    found = items.select("text").mapInArrow(distinct, "word binary").distinct().collect()
    return {bytes(r["word"]): number for number, r in enumerate(found)}


def build_postings(docs: DataFrame, vocabulary: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its number of words and its postings, as parallel arrays of term and position."""
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    schema = with_fields(rows.select("doc_id"), "n_words long, terms array<int>, positions array<int>")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.get
        for part in text_slices(batches, "text"):
            n_words, n_terms, terms, positions = [], [], [np.empty(0, np.int32)], [np.empty(0, np.int32)]
            for value in part.column("text").to_pylist():
                own = words(value) if value else []
                numbers = np.array([number(w, -1) for w in own], np.int32)
                known = np.flatnonzero(numbers >= 0)
                n_words.append(len(own))
                n_terms.append(len(known))
                terms.append(numbers[known])
                positions.append(known.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n_words, pa.int64()), list_array(np.concatenate(terms), np.array(n_terms), pa.int32()),
                 list_array(np.concatenate(positions), np.array(n_terms), pa.int32())], names=["doc_id", "n_words", "terms", "positions"])

    return rows.mapInArrow(index, schema)


def _find(windows: TestWindows, terms: np.ndarray, places: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows and their starts, given all postings sorted by place.

    With ``slack`` 0 every term stands at its own offset; otherwise each may stand up to
    ``slack`` words from it.
    """
    if not len(terms) or not len(windows.terms):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    count = np.append(np.bincount(terms, minlength=len(windows.vocabulary)), len(terms) + 1)  # the last for "no term"
    rare = np.argsort(count[windows.terms], axis=1, kind="stable")
    by_term = np.argsort(terms, kind="stable")
    first = np.cumsum(count[:-1]) - count[:-1]
    anchor = windows.terms[np.arange(len(rare)), rare[:, 0]]
    span = int(places[-1]) + 2 * (windows.terms.shape[1] + slack) + 2
    postings = np.sort(terms.astype(np.int64) * span + places) if slack else None
    at_place = np.full(span, -1, np.int32)
    at_place[places] = terms
    found: list[tuple[np.ndarray, np.ndarray]] = []
    live = np.flatnonzero(count[anchor] > 0)
    size = np.cumsum(count[anchor[live]])
    for part in np.split(live, np.searchsorted(size, np.arange(1_000_000, size[-1] if len(size) else 0, 1_000_000))):
        n = count[anchor[part]]
        window = np.repeat(part, n)
        take = np.arange(len(window)) + np.repeat(first[anchor[part]] - np.cumsum(n) + n, n)
        start = places[by_term[take]] - rare[window, 0]
        window, start = window[start >= 0], start[start >= 0]
        for k in range(1, rare.shape[1]):
            offset = rare[window, k]
            term = windows.terms[window, offset]
            if slack:
                low = term * np.int64(span) + np.maximum(start + offset - slack, 0)
                at = np.searchsorted(postings, low)
                same = (at < len(postings)) & (postings[np.minimum(at, len(postings) - 1)] <= term * np.int64(span) + start + offset + slack)
            else:
                same = at_place[start + offset] == term
            same |= term < 0
            window, start = window[same], start[same]
        found.append((window, start))
    return np.concatenate([w for w, _ in found]), np.concatenate([s for _, s in found])


def search_postings(postings: DataFrame, windows: TestWindows, slack: int = 0) -> DataFrame:
    """Per document ``doc_id``, ``n_words``, the hit word ranges and the items found.

    ``hits`` holds merged ranges [start, end) of word positions that lie in an occurrence
    of a window, ``items`` the sorted distinct items with an occurring window. ``slack``
    above 0 asks for proximity matches, whose terms may each stand that far from their place.
    """
    out = "doc_id {}, n_words long, hits array<struct<start:int,end:int>>, items array<long>".format(
        postings.schema["doc_id"].dataType.simpleString())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                batch = whole.slice(begin, 1000)
                n_words = batch.column("n_words").to_numpy()
                gap = windows.terms.shape[1] + slack  # so that no match reaches into the next document
                base = np.cumsum(n_words + gap) - n_words - gap
                terms, lists = batch.column("terms").flatten().to_numpy(), batch.column("positions")
                sizes = np.diff(lists.offsets.to_numpy())
                places = lists.flatten().to_numpy() + np.repeat(base, sizes)
                window, start = _find(windows, terms, places, slack)
                doc = np.searchsorted(base, start, side="right") - 1
                end = np.minimum(start + windows.sizes[window], base[doc] + n_words[doc])
                hits, items = [[] for _ in n_words], [set() for _ in n_words]
                for i in np.argsort(start, kind="stable").tolist():
                    d = int(doc[i])
                    a, b = int(start[i] - base[d]), int(end[i] - base[d])
                    if hits[d] and a <= hits[d][-1]["end"]:
                        hits[d][-1]["end"] = max(b, hits[d][-1]["end"])
                    else:
                        hits[d].append({"start": a, "end": b})
                    items[d].update(windows.items[window[i]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("n_words"),
                     pa.array(hits, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                     pa.array([sorted(x) for x in items], pa.list_(pa.int64()))], names=["doc_id", "n_words", "hits", "items"])

    return postings.mapInArrow(search, out)


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 0, block_chars: int = 20_000_000,
                       key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """Where test items occur in documents.

    Returns ``doc_id``, ``n_words``, ``hits``, ``items`` (see :func:`search_postings`) and
    ``n_hit``, the words inside any occurrence. The documents' postings are built and
    stored once. Test items are read in blocks of about ``block_chars`` characters, each
    searched in the stored postings, so neither the driver nor a task holds the windows of
    a larger test set at once. An item shorter than ``window`` words is one window; items
    and documents without words match nothing. A repeated item id counts once; an item
    without an id is searched but not listed. Rows that repeat a document id are searched
    and returned each on its own.
    """
    tests = items.select(F.col(item).cast("long").alias("item"), F.col(text).alias("text")).where("text is not null")
    blocks = -(-(tests.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars) or 1
    vocabulary = _vocabulary(tests)
    postings = staged(build_postings(docs, vocabulary, key, text), "postings")
    postings = postings.withColumn("doc_id", F.struct(F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("id")))
    parts = []
    for block in range(blocks):
        own = tests.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        windows = TestWindows.build([(r["item"], r["text"]) for r in own.collect()], window, vocabulary)
        part = search_postings(postings, windows, slack)
        parts.append(part.where(F.size("hits") > 0) if block else part)
    found = parts[0]
    if blocks > 1:
        found = reduce(DataFrame.unionByName, parts).groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    found = found.withColumn("doc_id", F.col("doc_id.id"))
    covered = F.aggregate(F.array_sort("hits"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, x: F.struct(
        (a["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(a["end"], x["start"]))).alias("n"),
        F.greatest(a["end"], x["end"]).alias("end")))
    return found.withColumn("n_hit", covered["n"].cast("long"))
