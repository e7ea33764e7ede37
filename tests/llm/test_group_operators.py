"""Archives, repeated runs, near duplicates and components, against brute force on small made-up rows."""

from __future__ import annotations

import glob
import hashlib
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from coderwatch.llm import shingle_join
from coderwatch.llm.components import connected_components
from coderwatch.llm.line_runs import remove_repeated_runs
from coderwatch.llm.shingle_join import near_duplicate_texts
from coderwatch.llm.vector_forest import forest_leaves, near_duplicate_vectors
from coderwatch.llm.warc import read_warc, write_warc


def groups_of(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_archives_give_back_every_page(spark, scratch):
    long, other = "<p>ü" * 40, "y" * 100
    pages = {5: long, 3: long, 9: long, 1: "same", 2: "same", 4: None, 6: other}
    df = spark.createDataFrame([(i, f"http://x/\n{i}" if i != 6 else None, h) for i, h in pages.items()], "page_id long, url string, html string")
    write_warc(df, f"{scratch}/warc")
    rows = {int(r["record_id"].rpartition(":")[2]): r for r in read_warc(spark, f"{scratch}/warc", payload=True).collect()}
    assert {i: r["record_type"] for i, r in rows.items()} == {1: "response", 2: "response", 3: "response", 4: "response", 5: "revisit", 6: "response", 9: "revisit"}
    for i, html in pages.items():
        raw = (html or "").encode()
        assert (rows[i]["payload_bytes"], rows[i]["payload_digest"]) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert rows[i]["payload"] == (None if i in (5, 9) else raw)
    revisits = read_warc(spark, f"{scratch}/warc").where("record_type = 'revisit'")
    assert {r["refers_to"] for r in revisits.collect()} == {"urn:page:3"} and revisits.where("payload is not null").count() == 0


def test_every_record_is_a_gzip_member(spark, scratch):
    df = spark.range(50).selectExpr("id as page_id", "concat('http://x/', id) as url", "repeat('é', int(id)) as html")
    write_warc(df, f"{scratch}/warc")
    members = []
    for path in glob.glob(f"{scratch}/warc/*.warc.gz"):
        left = open(path, "rb").read()
        while left:
            member = zlib.decompressobj(31)
            members.append(member.decompress(left))
            left = member.unused_data
    assert len(members) == 50 and all(m.startswith(b"WARC/1.1\r\n") and m.count(b"WARC/1.1") == 1 and m.endswith(b"\r\n\r\n") for m in members)
    write_warc(df.limit(0), f"{scratch}/none")
    assert read_warc(spark, f"{scratch}/none").isEmpty()


def without_repeats(docs: dict[int, str | None], least: int) -> dict[int, str | None]:
    seen: list[tuple[int, list[str]]] = []
    out: dict[int, str | None] = {}
    for key, text in sorted(docs.items()):
        lines = [x for x in (text or "").split("\n") if x.strip(" ")]
        gone: set[int] = set()
        seen.append((key, lines))
        for start in range(len(lines)):
            for at, (_, earlier) in enumerate(seen):
                for begin in range(start if at == len(seen) - 1 else len(earlier)):
                    n = 0
                    while start + n < len(lines) and begin + n < len(earlier) and lines[start + n] == earlier[begin + n]:
                        n += 1
                    if sum(len(x.split()) for x in lines[start : start + n]) >= least:
                        gone.update(range(start, start + n))
        out[key] = "\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text
    return out


def test_repeated_runs_against_plain_search(spark):
    pick = random.Random(1)
    line = lambda: pick.choice(["a b c", "d e", "f", "g h i j k l m", "", "n o"])
    docs = {i: "\n".join(line() for _ in range(12)) for i in range(25)} | {50: None, 51: "", 52: "f\n" * 30, 53: "q " * 20, 54: "q " * 20}
    df = spark.createDataFrame([(i, t, 0) for i, t in docs.items()], "doc_id long, text string, words int")
    found = remove_repeated_runs(df, min_words=9)
    assert found.columns == ["doc_id", "text", "words", "lines_removed"]
    assert {r["doc_id"]: r["text"] for r in found.collect()} == without_repeats(docs, 9)
    assert remove_repeated_runs(df.limit(0)).count() == 0


def test_repeated_rows_lose_their_repeated_runs(spark):
    rows = [(1, "a b c\nd e f\nx"), (2, "y\na b c\nd e f"), (2, "y\na b c\nd e f")]
    found = remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"), min_words=6).collect()
    assert sorted((r["doc_id"], r["text"]) for r in found) == [(1, "a b c\nd e f\nx"), (2, ""), (2, "y")]


def test_columns_named_like_those_of_the_work_pass_through(spark):
    rows = [(1, "a b c\nd e f", 7, 8, 9, 6), (2, "y\na b c\nd e f", 7, 8, 9, 6), (2, "z", 7, 8, 9, 6)]
    found = remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string, doc int, _doc int, gone int, row int"), min_words=6)
    assert sorted(map(tuple, found.collect())) == [(1, "a b c\nd e f", 7, 8, 9, 6, 0), (2, "y", 7, 8, 9, 6, 2), (2, "z", 7, 8, 9, 6, 0)]


def test_near_duplicates_against_all_pairs(spark):
    pick = random.Random(2)
    base = [[pick.choice("abcdefghij") + str(pick.randrange(9)) for _ in range(80)] for _ in range(4)]
    docs: dict[int, str | None] = {100: None, 101: " \n", 102: "One two", 103: "one TWO", 104: "one"}
    for i in range(60):
        words = list(base[i % 4])
        for _ in range(i % 5):
            words[pick.randrange(80)] = "changed"
        docs[i] = "  ".join(words)

    def shingles(text: str | None) -> set[tuple[str, ...]]:
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in docs.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = groups_of(list(docs), links)
    found = near_duplicate_texts(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), expected[i]) for i in docs}


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 16))
    rows = [(i, (centres[i % 40] + rng.standard_normal(16) * 0.03).astype("float32").tolist(), i % 2) for i in range(300)]
    rows += [(1000, rows[0][1], 0), (1001, rows[0][1], 1), (1002, rows[0][1], None), (1003, None, 0), (1004, [0.0] * 16, 0),
             (1005, [float("nan")] * 16, 0), (1006, [1.0, None], 0), (1007, [float("inf")] + [0.0] * 15, 0)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), leaf=60)
    valid = [(i, np.array(v, float), k) for i, v, k in rows if k is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = [(a, b) for a, x, k in valid for b, y, m in valid if a < b and k == m and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98]
    got = {r["vec_id"]: r for r in found.collect()}
    assert len(got) == len(rows)
    assert 0.97 * 2 * len(links) <= sum(r["n_links"] for r in got.values()) <= 2 * len(links)
    expected = groups_of([r[0] for r in rows], links)
    assert np.mean([got[i]["component_id"] == g for i, g in expected.items()]) > 0.98
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(1002, 1008))


def test_every_link_of_a_dense_group_is_counted(spark):
    rng = np.random.default_rng(6)
    x = np.concatenate([rng.standard_normal(64) + rng.standard_normal((500, 64)) * 0.13, rng.standard_normal((300, 64))])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    expected = dict(enumerate((near.sum(1) - 1).tolist()))
    groups = groups_of(list(expected), [(0, int(i)) for i in np.flatnonzero(near[0])])
    assert 50_000 < sum(expected.values()) < 249_500
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>, label int")
    for options in ({}, {"block": 150}):
        found = near_duplicate_vectors(rows, leaf=60, **options).collect()
        assert {r["vec_id"]: r["n_links"] for r in found} == expected
        assert all(r["component_id"] == 0 for r in found if groups[r["vec_id"]] == 0)


def test_a_forest_compares_few_pairs_and_keeps_linked_ones_together(spark):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((4000, 64))
    x = np.concatenate([x, x[:400] + rng.standard_normal((400, 64)) * 0.15])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, "0/64", v) for i, v in enumerate(unit.tolist())], "id long, root string, unit array<double>")
    leaves = {}
    for r in forest_leaves(rows, leaf=300, reach=0.2, trees=3).collect():
        leaves.setdefault(r["leaf"], set()).add(r["id"])
    assert set().union(*leaves.values()) == set(range(len(x)))
    assert sum(len(own) ** 2 for own in leaves.values()) < 0.6 * len(x) ** 2
    linked = [i for i in range(400) if unit[i] @ unit[4000 + i] >= 0.98]
    together = sum(any({i, 4000 + i} <= own for own in leaves.values()) for i in linked)
    assert len(linked) > 300 and together >= 0.99 * len(linked)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).select(F.count(F.lit(1))).first()[0] == 0


def test_changed_copies_are_not_compared_with_each_member_of_a_group(spark, monkeypatch):
    pick = random.Random(3)
    base = [f"w{pick.randrange(10**6)}" for _ in range(200)]  # made-up words
    texts = []
    for i in range(150):  # one large group
        at = pick.randrange(200)
        texts.append(" ".join([*base[:at], f"x{i}", *base[at + 1 :]]))
    for i in range(40):  # shorter and changed, so just not similar to any of them
        at = pick.randrange(10, 160)
        texts.append(" ".join([*base[:at], f"y{i}", f"z{i}", *base[at + 2 : 171]]))
    compared, similar = [], shingle_join._similar

    def counted(pairs, *options):
        compared.append(pairs.count())
        return similar(pairs, *options)

    monkeypatch.setattr(shingle_join, "_similar", counted)
    found = near_duplicate_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found if r["doc_id"] < 150} == {0}
    assert {r["component_id"] for r in found if r["doc_id"] >= 150} == {150}
    assert sum(compared) < 5 * len(texts), compared


def test_changed_copies_are_looked_up_by_few_of_their_shingles(spark, monkeypatch):
    pick = random.Random(5)
    texts = []
    for _ in range(3):
        base = [f"w{pick.randrange(10**6)}" for _ in range(240)]  # made-up words
        for _ in range(50):  # changed in a few places and cut, so that some are similar and many just not
            words = list(base)
            for _ in range(pick.randrange(2, 7)):
                words[pick.randrange(240)] = f"x{pick.randrange(10**6)}"
            texts.append(" ".join(words[pick.randrange(20) : 240 - pick.randrange(20)]))
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)})
    links = [(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = groups_of(list(range(len(sets))), links)
    postings, near_groups = [], shingle_join._near_groups

    def counted(rows, *options):
        postings.append(rows.select("doc", "shingle").distinct().count() / max(1, rows.select("doc").distinct().count()))
        return near_groups(rows, *options)

    monkeypatch.setattr(shingle_join, "_near_groups", counted)
    found = near_duplicate_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert len(set(expected.values())) > 10
    assert postings[0] < 20, postings
