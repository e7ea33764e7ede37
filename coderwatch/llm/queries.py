"""The corpus operators applied to the tables of a data folder; each takes (spark, data_dir)."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coderwatch.llm.exact_search import best_matches, sparse_columns
from coderwatch.llm.language_id import learn_filters, predict_language
from coderwatch.llm.lexical_search import rank_documents
from coderwatch.llm.line_runs import remove_repeated_runs
from coderwatch.llm.main_text import extract_main_text
from coderwatch.llm.phrase_index import find_contamination
from coderwatch.llm.piece_encoding import PieceModel, round_trip
from coderwatch.llm.shingle_join import near_duplicate_texts
from coderwatch.llm.staging import class_sample, held_out, staged, whole_numbers
from coderwatch.llm.toxicity import learn_lexicon, score_toxicity
from coderwatch.llm.url_templates import judge_urls
from coderwatch.llm.vector_codes import compress_vectors, with_group_error
from coderwatch.llm.vector_forest import near_duplicate_vectors
from coderwatch.llm.warc import read_warc, write_warc
from coderwatch.session import work_dir


#: Fixed URL rules: a verdict for a host with its subdomains and the beginning of a path.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
PIECE_MODEL = "piece_bpe_32k.model"
#: About so many toxic texts, and so many others, are learned from.
LABELLED_TEXTS = 4000


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of those with a language."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    filters = learn_filters(docs.where(~held_out(F.col("doc_id"))))
    return predict_language(docs.drop("lang"), filters).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "coverage")


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
    labels = class_sample(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "toxic", "doc_id", LABELLED_TEXTS)
    labelled = staged(docs.join(F.broadcast(labels), "doc_id"), "labelled")  # the bounded sample goes to the texts, which stay where they are
    lexicon = learn_lexicon(labelled, texts_per_class=LABELLED_TEXTS)
    return score_toxicity(docs, lexicon).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def piece_model(folder: str | None = None) -> PieceModel:
    """The SentencePiece model of the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return PieceModel.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def pieces_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives back its text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return round_trip(docs, piece_model()).select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "round_trip")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the words inside 10-word passages of benchmark items, and the items found."""
    found = find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL with its verdict, from the fixed rules or from the templates learned with them."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives and list the records read back from them.

    Size and digest of a response are those of the payload read; a revisit's are in its headers.
    """
    folder = work_dir(spark, "llm", f"warc-{uuid.uuid4().hex}")
    write_warc(_table(spark, data_dir, "pages"), folder)
    records = read_warc(spark, folder, payload=True)
    page = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).cast("long")
    return records.select(
        page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier place already has."""
    return remove_repeated_runs(_table(spark, data_dir, "documents")).select("doc_id", "lines_removed", "text")


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the group it belongs to."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of shingles and the group of near duplicates it belongs to."""
    return near_duplicate_texts(_table(spark, data_dir, "documents"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as a code of 16 bytes, with its error, that of its label, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(_table(spark, data_dir, "embeddings"), keep=("label",))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return with_group_error(coded, "label").select("vec_id", F.lower(F.hex("code")).alias("code"), "error",
                                                   F.col("group_error").alias("label_error"), F.lit(digest).alias("codebooks_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every embedding whose id is divisible by 50, the five others with the highest inner products."""
    numbers = _table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding"), 256).alias("x"))
    items = numbers.where("x is not null").select("id", *sparse_columns(F.col("x")))
    return best_matches(items, items.where("id % 50 = 0")).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every benchmark item, the 20 documents that match its words best."""
    return rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
