"""Vector codes, exact search and ranked documents, against brute force on small made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from coderwatch.llm.exact_search import best_matches, sparse_columns
from coderwatch.llm.lexical_search import rank_documents
from coderwatch.llm.staging import whole_numbers
from coderwatch.llm.vector_codes import NearestEntry, compress_vectors, decompress_vectors, with_group_error

ODD_VECTORS = [None, [float("nan")] * 8, [float("inf")] * 8, [0.5] * 7 + [None], [], [1.0, 2.0]]


def made_up_vectors(rows: int, width: int = 8) -> list[tuple[int, list[float] | None, int | None]]:
    """Vectors with ties, copies and rows that can't be used."""
    rng = np.random.default_rng(7)
    x = np.round(rng.standard_normal((rows, width)), 1).astype("float32")
    x[rows // 2 :: 3] = x[0]  # a third are copies of one
    out = [(i * 3 - 50, v.tolist(), i % 4 if i % 9 else None) for i, v in enumerate(x)]
    return out + [(10_000 + i, v, 1) for i, v in enumerate(ODD_VECTORS)]


def test_nearest_entry_is_the_first_of_the_closest():
    rng = np.random.default_rng(3)
    for size in (1, 2, 63, 64):
        entries, x = rng.integers(-9, 9, (size, 3)), rng.integers(-20, 20, (500, 3))
        distance = ((x[:, None] - entries) ** 2).sum(2)
        nearest, found = NearestEntry(entries)(x)
        assert (nearest == distance.argmin(1)).all() and (found == distance.min(1)).all()


def plain_codes(vectors: dict[int, list[int]], parts: int, entries: int, rounds: int):
    ids = sorted(vectors)
    width = len(vectors[ids[0]]) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in ids[:entries]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min((away(part, e), n) for n, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            own = defaultdict(list)
            for i in ids:
                own[nearest(cut[i][p], book)[1]].append(cut[i][p])
            books[p] = [tuple(sum(c) // len(own[n]) for c in zip(*own[n])) if n in own else e for n, e in enumerate(book)]
    found = {i: [nearest(cut[i][p], books[p]) for p in range(parts)] for i in ids}
    return {i: (bytes(n for _, n in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("rows", [150, 9])
def test_codes_against_plain_fitting(spark, rows):
    table = made_up_vectors(rows)
    df = spark.createDataFrame(table, "vec_id long, embedding array<float>, code int").repartition(5)
    coded, books = compress_vectors(df.withColumnRenamed("code", "label"), parts=4, entries=16, scale=10, keep=("label",))
    valid = {i: [math.floor(10 * float(np.float32(x))) for x in v] for i, v, _ in table[:rows]}
    expected, plain = plain_codes(valid, 4, 16, 2)
    assert books.tolist() == [[list(e) for e in b] for b in plain]
    found = with_group_error(decompress_vectors(coded, books, 10), "label").collect()
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in found} == expected
    labels, total = {i: k for i, _, k in table}, Counter()
    for i, (_, error) in expected.items():
        total[labels[i]] += error
    assert all(r["group_error"] == total[labels[r["vec_id"]]] for r in found)
    assert all(round(sum((10 * a - b) ** 2 for a, b in zip(r["decoded"], valid[r["vec_id"]]))) == r["error"] for r in found)


def test_codes_of_no_vectors(spark):
    df = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    coded, books = compress_vectors(df)
    assert coded.count() == 0 and books.size == 0


@pytest.mark.parametrize("blocks", [{}, {"block": 20, "query_block": 3}])
def test_best_matches_against_all_pairs(spark, blocks):
    table = made_up_vectors(130) + [(-50, [2.0] * 8, 0), (-47, None, 0)]  # one id twice
    df = spark.createDataFrame(table, "id long, embedding array<float>, label int").repartition(4)
    numbers = df.select("id", whole_numbers(F.col("embedding"), 10).alias("x")).where("x is not null")
    items = numbers.select("id", *sparse_columns(F.col("x")))
    found = best_matches(items, items.where("id % 5 = 0"), k=4, **blocks).collect()
    valid = [(i, [math.floor(10 * float(np.float32(x))) for x in v]) for i, v, _ in table if v is not None and None not in v and np.isfinite(v).all()]
    scores: dict[int, dict[int, int]] = defaultdict(dict)
    for a, x in valid:
        for b, y in valid:
            if a % 5 == 0 and a != b:
                scores[a][b] = max(scores[a].get(b, -10**9), sum(p * q for p, q in zip(x, y)))
    expected = {(a, n, b, s) for a, own in scores.items() for n, (s, b) in enumerate(sorted(((-s, b) for b, s in own.items()))[:4], 1)}
    assert {(r["query_id"], r["rank"], r["id"], -r["score"]) for r in found} == expected and len(found) == len(expected)
    assert best_matches(items.limit(0), items).count() == best_matches(items, items.limit(0)).count() == 0


def plain_ranking(docs: list[tuple[int, str | None]], items: list[tuple[int, str | None]], k: int) -> set[tuple[int, int, int, int]]:
    terms = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(w for _, c in counts for w in c)
    out = set()
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 75 + 25 * c.total() * n_docs // n_words
            gain = lambda w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
            scored.append((-sum(gain(w) for w in terms(text) if w in c), i))
        out |= {(item, n, i, -s) for n, (s, i) in enumerate(sorted(x for x in scored if x[0] < 0)[:k], 1)}
    return out


@pytest.mark.parametrize("block_chars", [20_000_000, 60])
def test_ranked_documents_against_plain_scores(spark, block_chars):
    rng = np.random.default_rng(8)
    pool = np.array([f"w{i}" for i in range(30)] + ["Été", "É", "İx", "a-b", " "])
    text = lambda n: " ".join(rng.choice(pool, n, p=np.arange(35, 0, -1) / 630))
    docs = [(i, text(int(n))) for i, n in enumerate(rng.integers(1, 60, 120))] + [(200 + i, "w1 W2 w29") for i in range(60)]
    docs += [(300, None), (301, ""), (302, "--"), (303, "w3 " * 5000)]
    items = [(i, text(12)) for i in range(12)] + [(20, None), (21, "?"), (22, "nowhere"), (23, "w1 w1 W1")]
    df = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, rank int, item long").repartition(6)
    found = rank_documents(df, spark.createDataFrame(items + items[:1], "item_id long, text string"), k=7, block_chars=block_chars).collect()
    got = [(r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in found]
    assert set(got) == plain_ranking(docs, items, 7) and len(got) == len(set(got))
    assert rank_documents(df.limit(0), df.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
