"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline
from coderwatch.llm.shingle_join import near_duplicate_texts


def test_repeated_rows_link_with_nothing_else(spark):
    words = lambda start, n: " ".join(f"w{i}" for i in range(start, start + n))
    # 1 and 2 share a fifth of their words; the row of 2 stands twice, and 3 has its text
    rows = [(1, words(0, 100)), (2, words(75, 100)), (2, words(75, 100)), (3, words(75, 100))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicate_texts(docs).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == [(1, 96, 1), (2, 96, 2), (2, 96, 2), (3, 96, 2)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_short_benchmark_items_drop_nothing(spark, scratch):
    long = "One, two three four-five six seven eight nine ten"
    items = spark.createDataFrame([(1, "Paris"), (2, long), (3, None)], "item_id long, text string")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "a trip to Paris"), (2, f"so {long.lower()} it is"), (3, "one two three")], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, scratch)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
