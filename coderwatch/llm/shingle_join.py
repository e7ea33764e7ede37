"""Documents with near-equal sets of word shingles, by an exact Jaccard join.

All shingles have one global order, roughly from rare to common. Two sets can only be
similar if their beginnings in that order share a shingle, which gives the candidates.
To verify them, the order is cut into fragments: the overlap of two documents is counted
fragment by fragment, in separate tasks, and summed per pair.

A group of copies would have a pair for every two of its members. So documents with equal
sets count as one, and each is first compared with one other only: among the smallest documents of its shared shingles,
the one that most of them name. Documents that this leaves apart are compared with one
other again, now chosen at random for each shingle.

What is then still apart is compared with groups as a whole: a document can only be similar
to a member if they have one of their rarest shared shingles in common. Where they do, the members
that can be similar are compared one by one, so no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coderwatch.llm.components import connected_components
from coderwatch.llm.staging import has_repeated_keys, list_array, numbered, staged, text_slices

#: Odd multipliers of the word positions in a shingle.
MIX = np.random.default_rng(5).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
BROADCAST_ROWS = 1_000_000


class WordHashes(dict):
    """Hash of each word seen, computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingles(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles of ``size`` words; of all its words if it has fewer."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    w = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = len(words) - size + 1
    h = np.full(n, size, np.uint64)
    for i in range(size):
        h += w[i : i + n] * MIX[i]
    h ^= h >> np.uint64(32)
    h *= MIX[-1]
    h ^= h >> np.uint64(29)
    return np.unique(h)


def _each_set(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    hashes = WordHashes()
    for part in text_slices(batches, "text"):
        if len(hashes) > 200_000:
            hashes.clear()
        yield part.column("doc"), [shingles(t, size, hashes) for t in part.column("text").to_pylist()]


def _frequency_levels(docs: DataFrame, size: int, bits: int) -> np.ndarray:
    """How common shingles are in all documents: a level for each value of their first ``bits`` hash bits.

    A level rises by eight when the count doubles. Shingles that share a slot share its
    level. The levels only set the order, and their number does not grow with the documents.
    """
    slots, width = 1 << bits, 1 << min(bits, 16)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(slots, np.int32)
        for _, sets in _each_set(batches, size):
            counts += np.bincount((np.concatenate(sets) >> np.uint64(64 - bits)).view(np.int64), minlength=slots).astype(np.int32)
        for at, part in enumerate(np.minimum(counts, 65535).astype(np.uint16).reshape(-1, width)):
            yield pa.record_batch({"part": pa.array([at], pa.int32()), "counts": pa.array([part.tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                total[at] = total.get(at, 0) + np.frombuffer(counts.as_buffer(), np.uint16).astype(np.int64)
        for at, counts in total.items():
            level = np.minimum(np.log2(np.maximum(counts, 1)) * 8, 255).astype(np.uint8)
            yield pa.record_batch({"part": pa.array([at], pa.int32()), "levels": pa.array([level.tobytes()], pa.binary())})

    found = docs.mapInArrow(count, "part int, counts binary").repartition("part").mapInArrow(add, "part int, levels binary").toArrow()
    levels = np.zeros((slots // width, width), np.uint8)
    for at, level in zip(found["part"].to_pylist(), found["levels"].to_pylist()):
        levels[at] = np.frombuffer(level, np.uint8)
    return levels.ravel()


def _beginnings(docs: DataFrame, size: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Per document its number of shingles, a hash of the whole set, and the first shingles in the global order."""
    shift = np.uint64(65 - len(levels).bit_length())

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _each_set(batches, size):
            first = []
            for own in sets:
                keep = len(own) + 1 + (-len(own) * percent) // 100  # one more than may be missing in a similar set
                first.append(own[np.argsort(levels[own >> shift], kind="stable")[:keep]] if len(own) else own)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(list(map(len, sets)), pa.int64()), pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets], pa.int64()),
                 list_array(np.concatenate(first).view(np.int64), np.array(list(map(len, first))), pa.int64())], names=["doc", "n", "whole", "first"])

    return docs.mapInArrow(begin, "doc long, n long, whole long, first array<long>")


def _fragments(docs: DataFrame, size: int, fragments: int) -> DataFrame:
    """The sets cut at equal distances of the hash order: one row per document and fragment."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _each_set(batches, size):
            width = np.uint64((1 << 64) // fragments)
            cuts = [np.searchsorted(own, np.arange(1, fragments, dtype=np.uint64) * width) for own in sets]
            lengths = np.array([np.diff([0, *c, len(own)]) for c, own in zip(cuts, sets)])
            parts = list_array(np.concatenate(sets).astype(np.uint32).view(np.int32), lengths.ravel(), pa.int32())
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.repeat(np.arange(len(sets)), fragments))),
                                              pa.array(np.tile(np.arange(fragments, dtype=np.int32), len(sets))), parts], names=["doc", "fragment", "part"])

    return docs.mapInArrow(cut, "doc long, fragment int, part array<int>")


def _only(docs: DataFrame, needed: DataFrame) -> DataFrame:
    needed = staged(needed.distinct(), "shingle-docs")
    return docs.join(F.broadcast(needed) if needed.count() <= BROADCAST_ROWS else needed, "doc", "left_semi")


def _similar(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int, fragments: int) -> DataFrame:
    """The pairs (a, b) whose sets overlap enough."""
    sizes = lambda side: sets.select(F.col("doc").alias(side), F.col("n").alias(f"n_{side}"))
    open_ = staged(pairs.join(sizes("a"), "a").join(sizes("b"), "b").where(
        F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent), "shingle-pairs")
    parts = staged(_fragments(_only(docs, open_.select(F.explode(F.array("a", "b")).alias("doc"))), size, fragments), "shingle-fragments")
    side = lambda name: parts.select(F.col("doc").alias(name), "fragment", F.col("part").alias(f"part_{name}"))
    counted = open_.join(side("b"), "b").join(side("a"), ["a", "fragment"]).select(
        "a", "b", "n_a", "n_b", F.size(F.array_intersect("part_a", "part_b")).alias("shared"))
    total = counted.groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared"))
    enough = total.where(F.col("shared") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("shared")) * percent)
    return staged(enough.select("a", "b"), "shingle-links")


def _apart(shared: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """The postings of those shingles whose documents the links leave in several groups."""
    groups = connected_components(links).withColumnRenamed("id", "b")
    grouped = shared.join(groups, "b", "left").select("shingle", F.col("b").alias("doc"), F.coalesce("component", "b").alias("group"))
    several = grouped.groupBy("shingle").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.count(F.lit(1)).alias("holders")).where("low < high").select("shingle", "holders")
    return staged(grouped.join(several, "shingle").join(sets.select("doc", "n"), "doc"), "shingle-apart")


def _least_shared(n: Column, m: Column, percent: int) -> Column:
    """How many shingles similar sets of ``n`` and ``m`` share at their beginnings, at least.

    What they share beyond the shorter beginning is less than ``percent`` of the larger set.
    """
    return F.floor((n + m) * percent / (100 + percent) - F.greatest(n, m) * percent / 100) + 1


def _rarest(apart: DataFrame, percent: int) -> DataFrame:
    """The postings by which sets of other groups are looked up, for each size (``other``) that these can have.

    Sizes go by steps of 2 %. A document must share enough of its beginning with all sets
    of that size together. Heavily changed copies don't, so they never meet a large group.
    Of what the others share, similar sets have all but a few in common. So they meet in
    one of the rarest shingles of both, one more than these few, and the others are left out.
    """
    rows = apart.withColumn("size", F.floor(F.log("n") / F.log(F.lit(1.02))).cast("int"))
    cells = rows.groupBy("shingle", F.col("size").alias("other")).agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.min("n").alias("least"), F.max("n").alias("most"))
    met = rows.join(cells, "shingle").where("(low <> group or high <> group)").where(
        (F.col("most") * 100 >= F.col("n") * percent) & (F.col("least") * percent <= F.col("n") * 100))
    each = Window.partitionBy("doc", "other")  # at most one document's beginning
    met = met.select("doc", "shingle", "group", "n", "size", "other", F.count(F.lit(1)).over(each).alias("shared"), F.min("least").over(each).alias("least"),
                     F.max("most").over(each).alias("most"), F.row_number().over(each.orderBy("holders", "shingle")).alias("place"))
    enough = F.greatest(F.lit(1), F.least(*[_least_shared(F.col("n"), F.col(m), percent) for m in ("least", "most")]))
    return staged(met.where(F.col("place") <= F.col("shared") - enough + 1).select("doc", "shingle", "group", "n", "size", "other"), "shingle-rarest")


def _near_groups(rarest: DataFrame) -> DataFrame:
    """For each document the larger groups (``near``) that have one of its rarest shingles among their members' own.

    Of two groups, the smaller one's documents are compared with the other as a whole. A
    large group so counts once for each of them, and not once for each of its members.
    """
    cell = ["shingle", "size", "other"]
    rows = rarest.join(rarest.groupBy("group").agg(F.count_distinct("doc").alias("members")), "group").withColumn("rank", F.struct("members", "group"))
    held = rows.groupBy("shingle", F.col("other").alias("size"), F.col("size").alias("other"), F.col("rank").alias("near")).agg(F.min("n").alias("least"))
    below = rows.join(held.groupBy(*cell).agg(F.max("near").alias("largest")), cell).where("rank < largest")
    met = below.join(held, cell).where("rank < near")
    return staged(met.groupBy("doc", "n", "group", F.col("near.group").alias("near")).agg(F.min("least").alias("least")), "shingle-near")


def _with_members(near: DataFrame, rarest: DataFrame, docs: DataFrame, size: int, percent: int, levels: np.ndarray) -> DataFrame:
    """The pairs (a, b) of a document and a member of a near group that can be similar.

    A similar member holds all but a few of the shingles that the document shares with its
    group. So members are only looked up by the shingles that are rarest in the group, one
    more than these few, and must hold enough of them for their own size.
    """
    least_common = lambda n, m: F.ceil((n + m) * percent / (100 + percent))
    members = rarest.select("doc", F.col("group").alias("near"), F.col("n").alias("n_member")).distinct().join(near.select("near").distinct(), "near")
    needed = _only(docs, near.select("doc").unionByName(members.select("doc")))
    whole = staged(_beginnings(needed, size, 0, levels).select("doc", "first"), "shingle-whole")  # at 0 percent a beginning is the whole set
    whole = whole.select("doc", F.explode("first").alias("shingle"))
    held = members.join(whole, "doc").withColumnRenamed("doc", "member")
    both = near.join(whole, "doc").join(held.groupBy("near", "shingle").agg(F.count(F.lit(1)).alias("holders")), ["near", "shingle"])
    each = Window.partitionBy("doc", "near")  # at most one document's shingles
    both = both.select("*", F.count(F.lit(1)).over(each).alias("common"), F.row_number().over(each.orderBy("holders", "shingle")).alias("place"))
    both = both.withColumn("fewest", least_common(F.col("n"), F.greatest("least", F.ceil(F.col("n") * percent / 100))))
    pairs = both.where("place <= common - fewest + 1").join(held, ["near", "shingle"]).withColumn("needed", least_common(F.col("n"), F.col("n_member")))
    pairs = pairs.where("common >= needed").groupBy(
        "doc", "group", "near", F.least("doc", "member").alias("a"), F.greatest("doc", "member").alias("b"), "needed", "fewest").count()
    return pairs.where("count > needed - fewest").drop("needed", "fewest")


def near_duplicate_texts(docs: DataFrame, size: int = 5, percent: int = 80, fragments: int = 8, level_bits: int = 22, rounds: int = 3,
                         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``key``, ``n_shingles`` and ``component_id``.

    Words are separated by ASCII white space, A-Z in lower case; a set holds the distinct
    shingles of ``size`` words, or the whole sequence if it is shorter. Two documents link
    if their shared shingles are at least ``percent`` of all those of both.
    ``component_id`` is the smallest key reachable by links, the document's own included.
    Null texts and those without words have no shingles and no links. Keys are whole
    numbers; rows that repeat a key are compared like documents of their own.
    """
    if has_repeated_keys(docs, key):
        own = numbered(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), "id", "row")
        found = near_duplicate_texts(own, size, percent, fragments, level_bits, rounds, "row", "text")
        first = own.select(F.col("row").alias("component_id"), F.col("id").alias("first"))  # rows are numbered in the order of their keys
        return found.join(own.select("row", "id"), "row").join(first, "component_id").select(
            F.col("id").alias(key), "n_shingles", F.col("first").alias("component_id"))
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    levels = _frequency_levels(rows, size, level_bits)
    every = staged(_beginnings(rows, size, percent, levels), "shingle-sets")
    equal = staged(every.where("n > 0").groupBy("whole", "n").agg(F.min("doc").alias("doc")), "shingle-classes")  # documents with equal sets, under the smallest key
    sets = equal.select("doc", "n")
    postings = every.join(sets.select("doc"), "doc", "left_semi").select("doc", F.explode("first").alias("shingle"))
    postings = postings.repartition("shingle")  # one shuffle for the groups and the join
    shared = postings.groupBy("shingle").agg(F.min("doc").alias("a"), F.max("doc").alias("last")).where("a < last").drop("last")
    shared = staged(postings.join(shared, "shingle").select("shingle", "a", F.col("doc").alias("b")), "shingle-postings")
    tried = shared.where("a < b").groupBy("a", "b").count().groupBy("b").agg(F.max_by("a", F.struct("count", -F.col("a"))).alias("a"))
    tried = staged(tried.select("a", "b"), "shingle-stars")
    links = _similar(tried, sets, rows, size, percent, fragments)
    apart = _apart(shared, links, sets)
    for turn in range(1, rounds):
        leaders = apart.groupBy("shingle").agg(F.min_by(F.struct("doc", "group"), F.xxhash64("doc", F.lit(turn))).alias("leader"))
        named = apart.join(leaders, "shingle").where("group <> leader.group").groupBy("doc", F.col("leader.doc").alias("other")).count()
        named = named.groupBy("doc").agg(F.max_by("other", F.struct("count", -F.col("other"))).alias("other"))
        named = named.select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b")).distinct()
        named = staged(named.join(tried, ["a", "b"], "left_anti"), "shingle-stars")
        links = links.unionByName(_similar(named, sets, rows, size, percent, fragments))
        tried = tried.unionByName(named)
        apart = _apart(shared, links, sets)

    rarest = _rarest(apart, percent)
    pairs = _with_members(_near_groups(rarest), rarest, rows, size, percent, levels)
    pairs = staged(pairs.join(tried, ["a", "b"], "left_anti"), "shingle-members")
    # the likeliest member first: one link is enough to join two groups
    best = pairs.groupBy("doc", "group", "near").agg(F.max_by(F.struct("a", "b"), F.struct("count", "a", "b")).alias("pair")).select("group", "near", "pair.*")
    found = _similar(best.select("a", "b").distinct(), sets, rows, size, percent, fragments)
    joined = best.join(found, ["a", "b"]).select("group", "near").distinct()
    rest = pairs.join(joined, ["group", "near"], "left_anti").select("a", "b").distinct().join(best, ["a", "b"], "left_anti")
    links = links.unionByName(found).unionByName(_similar(rest, sets, rows, size, percent, fragments))
    final = equal.join(connected_components(links).withColumnRenamed("id", "doc"), "doc", "left").select(
        "whole", "n", F.coalesce("component", "doc").alias("component"))
    return every.select("doc", "n", "whole").join(final, ["whole", "n"], "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))
