"""Removal of passages that repeat across a corpus, on whole lines.

The lines of each document form a sequence of line IDs. A suffix array over all these
sequences is built by prefix doubling: after round k every position has the rank of the
run of 2^k lines that begins there, in the order of the IDs, found by sorting the pairs
of two ranks of round k-1. Positions whose run occurs only once drop out, so the work
shrinks to the repeated part of the corpus, and rounds end once a run must have the
wanted number of words. Neighbours in the array that share that many words form an
interval of the longest-common-prefix array; its first occurrence stays, the others are
later copies. All of it is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coderwatch.llm.staging import free_names, has_repeated_keys, numbered, staged


def _ranked(keys: DataFrame, columns: list[str]) -> DataFrame:
    """Ranks, in sort order, of the key combinations that occur more than once."""
    repeated = keys.groupBy(*columns).count().where("count > 1").drop("count")
    return repeated.orderBy(*columns).withColumn("rank", F.monotonically_increasing_id())


def _suffix_ranks(lines: DataFrame, longest: int) -> list[DataFrame]:
    """Tables of (doc, pos, rank, words) for runs of 1, 2, 4, ... lines up to ``longest``."""
    ranks = _ranked(lines, ["line_a", "line_b"])
    levels = [staged(lines.join(ranks, ["line_a", "line_b"]).select("doc", "pos", "rank", "words"), "line-ranks")]
    run = 1
    while run * 2 <= longest:
        after = Window.partitionBy("doc").orderBy("pos").rangeBetween(run, run)
        pairs = levels[-1].withColumn("next", F.first("rank").over(after)).where("next is not null").withColumnRenamed("rank", "own")
        level = staged(pairs.join(_ranked(pairs, ["own", "next"]), ["own", "next"]).select("doc", "pos", "rank", "words"), "line-ranks")
        if level.isEmpty():
            break
        levels.append(level)
        run *= 2
    return levels


def _shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of repeated lines with ``min_words`` words that begin or end at each line."""
    by_pos = Window.partitionBy("doc").orderBy("pos")
    upto = lines.withColumn("upto", F.sum("words").over(by_pos)).withColumn("before", F.col("upto") - F.col("words"))
    ahead = Window.partitionBy("doc").orderBy("before").rangeBetween(0, min_words - 1)
    back = Window.partitionBy("doc").orderBy("upto").rangeBetween(1 - min_words, 0)
    sides = upto.select(
        "doc",
        F.struct(F.col("pos").alias("start"), F.max("pos").over(ahead).alias("end"), F.count("pos").over(ahead).alias("n"),
                 (F.max("upto").over(ahead) - F.col("before")).alias("words")).alias("ahead"),
        F.struct(F.min("pos").over(back).alias("start"), F.col("pos").alias("end"), F.count("pos").over(back).alias("n"),
                 (F.col("upto") - F.min("before").over(back)).alias("words")).alias("back"))
    runs = sides.select("doc", F.explode(F.array("ahead", "back")).alias("run")).select("doc", "run.*")
    return runs.where((F.col("words") >= min_words) & (F.col("end") - F.col("start") + 1 == F.col("n"))).select("doc", "start", "end", "n").distinct()


def remove_repeated_runs(docs: DataFrame, min_words: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Delete later copies of runs of lines with at least ``min_words`` words.

    A line goes if it lies in a run of consecutive lines with ``min_words`` words or more
    that also occurs earlier: in a document with a smaller key, or further up in the same
    one. The first occurrence of every line stays somewhere. Blank lines don't count; a
    document that loses lines loses its blank ones too. One that loses all has an empty
    text. Null and empty texts stay as they are. Adds ``lines_removed``, replacing an
    existing column of that name; other columns pass through. Rows that repeat a key are
    treated like documents of their own, one after the other.
    """
    if has_repeated_keys(docs, key):
        row, = free_names(docs, "row")
        return remove_repeated_runs(numbered(docs, key, row), min_words, row, text).drop(row)
    own_doc, own_gone, own_lines = free_names(docs, "doc", "gone", "lines")
    full = F.filter(F.split(F.col(text), "\n"), lambda x: F.trim(x) != "")
    lines = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("doc"), F.posexplode(full).alias("pos", "line"))
    lines = lines.select("doc", F.col("pos").cast("long").alias("pos"), F.xxhash64("line").alias("line_a"), F.hash("line").alias("line_b"),
                         F.greatest(F.lit(1), F.regexp_count("line", F.lit(r"\S+"))).cast("long").alias("words"))
    levels = _suffix_ranks(staged(lines, "lines"), min_words)

    # A run of n lines is named by the ranks of the two runs of 2^k lines that cover it from its start and from its end.
    runs = _shortest_runs(levels[0], min_words)
    runs = runs.withColumn("level", F.floor(F.log2(F.col("n") + F.lit(0.5))).cast("int"))
    runs = runs.withColumn("last", F.col("end") + 1 - F.pow(F.lit(2.0), F.col("level")).cast("long"))
    ranks = None
    for k, level in enumerate(levels):
        own = level.select(F.lit(k).alias("level"), "doc", "pos", "rank")
        ranks = own if ranks is None else ranks.unionByName(own)
    named = runs.join(ranks.withColumnsRenamed({"pos": "start", "rank": "head"}), ["level", "doc", "start"])
    named = named.join(ranks.withColumnsRenamed({"pos": "last", "rank": "tail"}), ["level", "doc", "last"])
    named = staged(named.select("doc", "start", "end", "n", "head", "tail"), "line-runs")
    first = (named.groupBy("n", "head", "tail").agg(F.min(F.struct("doc", "start")).alias("first"), F.count(F.lit(1)).alias("copies"))
             .where("copies > 1").drop("copies"))
    later = named.join(first, ["n", "head", "tail"]).where(F.struct("doc", "start") != F.col("first"))
    gone = (later.groupBy("doc").agg(F.collect_set(F.struct(F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"))).alias("runs"))
            .select(F.col("doc").alias(own_doc), F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["start"], r["end"])))).alias(own_gone)))

    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(own_lines) - 1), F.col(own_gone)), lambda i: F.get(own_lines, i))
    joined = docs.drop("lines_removed").join(gone, F.col(key) == F.col(own_doc), "left")
    joined = joined.withColumn(own_lines, F.when(F.col(own_gone).isNotNull(), full))
    columns = [F.when(F.col(own_gone).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")).alias(text) if c == text else F.col(f"`{c}`")
               for c in docs.columns if c != "lines_removed"]
    return joined.select(*columns, F.when(F.col(own_gone).isNull(), 0).otherwise(F.size(own_gone)).alias("lines_removed"))
