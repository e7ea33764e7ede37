"""Toxicity scores from a weighted lexicon matched by one Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts and digits or
signs used as letters become plain letters, all that is no letter or digit a space.
Accents and vowel signs of their own stay, invisible joiners vanish. Lexicon entries
are word beginnings learned from labelled texts, so inflected forms match too. A hit
inside an exception phrase does not count: these are words and pairs of words with a hit
that stand in clean texts rather than in toxic ones. The weights found, also normalised
by length, go through a small logistic model fitted to the same labelled texts.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coderwatch.llm.staging import class_sample, text_slices, with_fields

#: Letters of other scripts that look like Latin ones, each above the letter it stands for.
LOOKALIKES = ("аеорсухіѕјԁԛαορνικτυ",
              "aeopcyxisjdqaopvikru")
#: Digits and signs that are used as letters.
SUBSTITUTES = ("0134578@$", "oieastbas")


class Folding(dict):
    """What each character becomes, worked out once."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        kind = unicodedata.category(char)
        if char.isalnum() or kind[0] == "M":
            self[code] = char
        else:
            self[code] = "" if kind == "Cf" and char != "\u200b" else " "  # a zero-width space parts words
        return self[code]


@lru_cache(maxsize=1)
def _folding() -> Folding:
    return Folding({ord(a): b for pair in (LOOKALIKES, SUBSTITUTES) for a, b in zip(*pair)})


def fold(text: str) -> str:
    """Lower case, without disguises, words between single or repeated spaces."""
    return f" {text.lower().translate(_folding())} "


@dataclass
class ToxicLexicon:
    """Word beginnings with weights, exception phrases, and the logistic model over their sums."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    model: np.ndarray = field(default_factory=lambda: np.array([-3.0, 1.0, 0.0, 0.0]))

    def matcher(self) -> ahocorasick.Automaton | None:
        if not self.weights:
            return None
        automaton = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            automaton.add_word(f" {term}", (len(term) + 1, weight))
        for phrase in self.exceptions:
            automaton.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
        automaton.make_automaton()
        return automaton

    def features(self, texts: list[str | None], automaton: ahocorasick.Automaton | None) -> np.ndarray:
        """Per text: a constant, the sum of weights, that sum per 100 words, and the strongest hit."""
        out = np.zeros((len(texts), 4))
        out[:, 0] = 1
        for row, text in enumerate(texts):
            if not text or automaton is None:
                continue
            folded = fold(text)
            if self.exceptions:
                folded = re.sub(" +", " ", folded)
            hits = list(automaton.iter(folded))
            if not hits:
                continue
            excused = [(end - size + 1, end) for end, (size, weight) in hits if weight == 0]
            found = [w for end, (size, w) in hits if w and not (excused and any(a <= end - size + 1 and end <= b for a, b in excused))]
            if found:
                total = sum(found)
                words = len(text.split()) + 1
                out[row, 1:] = np.log1p(total), np.log1p(100 * total / words), max(found)
        return out

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.model, -30, 30)))


def _fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    ridge = penalty * np.diag([1e-3] + [1.0] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w


def _learn_exceptions(sample: DataFrame, lexicon: ToxicLexicon, least: int, most: int) -> tuple[str, ...]:
    """Words and pairs of words with a hit that at least ``least`` clean texts have, and toxic ones less often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.matcher()
        for part in text_slices(batches, "text", 4_000_000):
            seen = (Counter(), Counter())
            for value, mark in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
                own = [" ", *fold(value).split(), " "]
                hits = [i for i, word in enumerate(own) if next(automaton.iter(f" {word}"), None)]
                phrases = {own[i] for i in hits} | {" ".join(own[i - 1 : i + 1]) for i in hits} | {" ".join(own[i : i + 2]) for i in hits}
                seen[mark].update({p.strip() for p in phrases})
                seen[mark][""] += 1
            phrases = list(seen[0] | seen[1])
            yield pa.record_batch({"phrase": pa.array(phrases, pa.string()), "clean": pa.array([seen[0][p] for p in phrases], pa.int64()),
                                   "toxic": pa.array([seen[1][p] for p in phrases], pa.int64())})

    counts = sample.mapInArrow(count, "phrase string, clean long, toxic long").groupBy("phrase").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    total = counts.where("phrase = ''").first()
    share = lambda c: F.col(c) / total[c]
    found = counts.where("phrase <> ''").where((F.col("clean") >= least) & (share("clean") > share("toxic"))).orderBy(F.desc("clean"), "phrase")
    return tuple(r["phrase"] for r in found.limit(most).collect())


def learn_lexicon(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
                  texts_per_class: int = 4000, longest: int = 8, least: int = 4, odds: float = 2.5,
                  entries: int = 5000) -> ToxicLexicon:
    """Learn word beginnings that mark toxic texts from rows with a 0/1 label.

    Fits to about ``texts_per_class`` texts of each class. An entry of 3 to ``longest``
    letters occurs in at least ``least`` toxic texts, with log odds of at least ``odds``;
    a longer one is kept only where no shorter one marks as well. At most ``entries``
    with the highest counts are used, and as many exception phrases. Without rows of both
    classes the lexicon is empty.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    sample = class_sample(rows.where("text is not null and label in (0, 1)"), "label", "key", texts_per_class).select("text", "label")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 4_000_000):
            seen = (Counter(), Counter())
            for value, mark in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
                words = set(fold(value).split())
                seen[mark].update({w[:k] for w in words for k in range(3, min(len(w), longest) + 1)})
                seen[mark][""] += 1
            terms = list(seen[0] | seen[1])
            yield pa.record_batch({"term": pa.array(terms, pa.string()),
                                   "clean": pa.array([seen[0][t] for t in terms], pa.int64()),
                                   "toxic": pa.array([seen[1][t] for t in terms], pa.int64())})

    counts = sample.mapInArrow(count, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("toxic") >= least)
    total = counts.where("term = ''").first()
    if total is None or not total["clean"]:
        return ToxicLexicon({})
    score = F.log((F.col("toxic") + 0.5) / (total["toxic"] + 1)) - F.log((F.col("clean") + 0.5) / (total["clean"] + 1))
    marked = (counts.where("term <> ''").withColumn("odds", score).where(F.col("odds") >= odds)
              .orderBy(F.desc("toxic"), "term").limit(entries).collect())
    weights: dict[str, float] = {}
    for r in sorted(marked, key=lambda r: (len(r["term"]), r["term"])):
        shorter = max((weights.get(r["term"][:k], 0.0) for k in range(3, len(r["term"]))), default=0.0)
        if r["odds"] > shorter + 1:
            weights[r["term"]] = float(r["odds"])
    lexicon = ToxicLexicon(weights)
    if weights:
        lexicon.exceptions = _learn_exceptions(sample, lexicon, least, entries)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.matcher()
        for part in text_slices(batches, "text"):
            x = lexicon.features(part.column("text").to_pylist(), automaton)
            yield pa.record_batch({"a": x[:, 1], "b": x[:, 2], "c": x[:, 3], "label": part.column("label")})

    fitted = sample.mapInArrow(measure, "a double, b double, c double, label int").toPandas()
    x = np.column_stack([np.ones(len(fitted)), fitted[["a", "b", "c"]].to_numpy()])
    lexicon.model = _fit_logistic(x, fitted["label"].to_numpy(float))
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: ToxicLexicon, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5) to every row.

    Null and empty texts get the score of a text without hits. Existing columns of
    these names are replaced; others pass through.
    """
    kept = docs.drop("score", "predicted")
    schema = with_fields(kept, "score double, predicted int")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.matcher()
        for part in text_slices(batches, text):
            s = lexicon.scores(lexicon.features(part.column(text).to_pylist(), automaton))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(s), pa.array((s >= 0.5).astype(np.int32))],
                                             names=[*part.schema.names, "score", "predicted"])

    return kept.mapInArrow(score, schema)
