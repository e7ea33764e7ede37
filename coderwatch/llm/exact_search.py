"""Exact search for the rows with the highest inner products, without an index that leaves any out.

Queries and items are sparse: numbered terms with whole-numbered weights. They meet in
blocks, each pair of blocks a task of its own. There the items' postings are worked
through term by term: every query that has the term adds its weight times the
postings' weights to a dense array of scores, one place for each item. The best are
selected from that array, and the lists of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coderwatch.llm.staging import staged

NONE = np.iinfo(np.int64).min


def sparse_columns(vector: Column) -> tuple[Column, Column]:
    """``terms`` and ``weights`` of a column of whole-numbered vectors: the places that are not 0, and their numbers."""
    places = F.filter(F.transform(vector, lambda v, i: F.when(v != 0, i)), lambda i: i.isNotNull())
    return places.alias("terms"), F.filter(vector, lambda v: v != 0).alias("weights")


def _postings(terms: pa.ChunkedArray, weights: pa.ChunkedArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Row numbers and weights of every term."""
    terms, weights = terms.combine_chunks(), weights.combine_chunks()
    row = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())
    flat, weight = terms.flatten().to_numpy(), weights.flatten().to_numpy()
    order = np.argsort(flat, kind="stable")
    found, starts = np.unique(flat[order], return_index=True)
    return dict(zip(found.tolist(), zip(np.split(row[order], starts[1:]), np.split(weight[order], starts[1:]))))


def _best_of_block(table: pa.Table, k: int, at_once: int = 32) -> pa.Table:
    """The ``k`` best items of one block for each query of another, rows of equal ids taken together."""
    asked = table.filter(table["asked"]).sort_by("id")
    items = table.filter(pc.invert(table["asked"])).sort_by("id")
    ids, own = items["id"].to_numpy(), asked["id"].to_numpy()
    out = [(own[:0], ids[:0], ids[:0])]
    postings = _postings(items["terms"], items["weights"]) if len(ids) else {}
    groups = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else ids
    names = ids[groups]
    for start in range(0, len(own) if len(ids) else 0, at_once):
        part = asked.slice(start, at_once)
        scores = np.zeros((part.num_rows, len(ids)), np.int64)
        for term, (queries, asked_weight) in _postings(part["terms"], part["weights"]).items():
            if term in postings:
                rows, weight = postings[term]
                place = queries if len(rows) == len(ids) else np.ix_(queries, rows)
                scores[place] += np.multiply.outer(asked_weight, weight)
        mine = own[start : start + at_once]
        if len(names) < len(ids):
            scores = np.maximum.reduceat(scores, groups, axis=1)
        scores[mine[:, None] == names] = NONE
        last = max(0, len(names) - k)
        query, item = np.nonzero((scores >= np.partition(scores, last, axis=1)[:, last, None]) & (scores != NONE))
        score = scores[query, item]
        order = np.lexsort((item, -score, query))
        query, item, score = query[order], item[order], score[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < k
        out.append((mine[query[first]], names[item[first]], score[first]))
    return pa.table({name: np.concatenate(x) for name, x in zip(("query_id", "id", "score"), zip(*out))})


def best_matches(items: DataFrame, queries: DataFrame, k: int = 5, block: int = 8192, query_block: int = 1024) -> DataFrame:
    """Per query its ``k`` items with the highest inner products: ``query_id``, ``rank`` from 1, ``id``, ``score``.

    Both tables have ``id`` (long), ``terms`` (array<int>, each once) and ``weights``
    (array<long>). Every query is compared with every item but those of its own id, and
    equal scores go by the smaller id. A term that one side lacks counts 0, so rows
    without terms score 0. Rows that share an id count as one item or query, with the
    best score of them. Rows whose id, terms or weights are null take no part. Scores
    are 64-bit numbers. ``block`` and ``query_block`` set how many rows meet in one task.
    """
    complete = "id is not null and terms is not null and weights is not null"
    columns = [F.col("id").cast("long").alias("id"), F.col("terms").cast("array<int>").alias("terms"), F.col("weights").cast("array<long>").alias("weights")]
    items, queries = staged(items.where(complete).select(columns), "search-items"), staged(queries.where(complete).select(columns), "search-queries")
    item_blocks, query_blocks = -(-items.count() // block) or 1, -(-queries.count() // query_block) or 1
    number = lambda blocks: F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).cast("int")  # the rows are a written table, so their numbers stay
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = queries.withColumn("one", number(query_blocks)).withColumn("two", every(item_blocks)).withColumn("asked", F.lit(True))
    right = items.withColumn("two", number(item_blocks)).withColumn("one", every(query_blocks)).withColumn("asked", F.lit(False))
    found = left.unionByName(right).groupBy("one", "two").applyInArrow(lambda t: _best_of_block(t, k), "query_id long, id long, score long")
    found = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
