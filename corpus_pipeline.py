"""From raw documents to encoded training text, in five stages.

Every stage takes all rows that the one before it kept. ``run`` writes each result as
Parquet below the shared checkpoint folder and reads it back as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coderwatch.llm.language_id import UNKNOWN, learn_filters, predict_language
from coderwatch.llm.line_runs import remove_repeated_runs
from coderwatch.llm.phrase_index import find_contamination
from coderwatch.llm.piece_encoding import round_trip
from coderwatch.llm.queries import piece_model
from coderwatch.llm.shingle_join import near_duplicate_texts
from coderwatch.llm.staging import free_names, has_repeated_keys, numbered, staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and longer ones of whose n-grams no language knows a fifth."""
    judged = predict_language(docs, learn_filters(docs))
    known = (F.col("lang_pred") != UNKNOWN) & ((F.col("coverage") >= 0.2) | (F.length("text") < 50))
    return judged.where(known).select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    cut = remove_repeated_runs(docs).where("lines_removed = 0 or text <> ''")
    length = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", length).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates, and one row of it."""
    key, rows = "doc_id", docs
    if has_repeated_keys(docs, key):
        key, = free_names(docs, "row")
        rows = numbered(docs, "doc_id", key)
    groups = near_duplicate_texts(rows, key=key).where(F.col("component_id") == F.col(key)).select(key)
    return rows.join(groups, key, "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    words = F.regexp_count("text", F.lit(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"))
    found = find_contamination(docs, items.where(words >= 10))  # a shorter item would match as a whole
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    encoded = round_trip(docs.select("doc_id", "lang", "source", "text"), piece_model())
    return encoded.select("doc_id", "lang", "source", "piece_ids", F.size("piece_ids").alias("n_pieces"), "round_trip")


STAGES = [
    ("language", keep_known_languages),
    ("repeated passages", remove_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
