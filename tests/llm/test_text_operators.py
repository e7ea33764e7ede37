"""Language, toxicity, piece encoding, phrase search, main text and URLs, against hand-made rows and brute force."""

from __future__ import annotations

import os
import random
import re
import struct

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from coderwatch.llm.language_id import LanguageFilters, learn_filters, predict_language
from coderwatch.llm.main_text import extract_main_text, main_text
from coderwatch.llm.phrase_index import TestWindows, build_postings, find_contamination, search_postings
from coderwatch.llm.piece_encoding import Encoder, PieceModel, decode_pieces, encode_pieces, round_trip
from coderwatch.llm.toxicity import ToxicLexicon, fold, learn_lexicon, score_toxicity
from coderwatch.llm.url_templates import judge_urls

# Made-up words of two invented languages; the texts are random for the tests.
WORDS = {"aa": ["balo", "banora", "balika", "norabal", "likano"], "zz": ["zutrix", "trixon", "quizut", "onquix", "zutqui"]}


def made_up_text(lang: str, seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) for _ in range(words))


def test_languages_of_unseen_and_odd_texts(spark):
    rows = [(i, made_up_text(lang, i), lang, 1) for i, lang in enumerate(["aa", "zz"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    filters = learn_filters(docs)
    odd = [(1, made_up_text("aa", 99)), (2, made_up_text("zz", 98)), (3, None), (4, ""), (5, "12 -- 7"), (6, "xyzzy")]
    found = {r["doc_id"]: r for r in predict_language(spark.createDataFrame(odd, "doc_id long, text string"), filters).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 6)] == ["aa", "zz", "und", "und", "und"]
    assert found[6]["lang_pred"] in ("aa", "zz")
    assert all(0 <= r["score"] <= 1 for r in found.values()) and found[3]["score"] == 0
    assert predict_language(docs, filters).columns == ["doc_id", "text", "lang", "lang_pred", "score", "coverage"]
    nothing = learn_filters(docs.limit(0))
    assert {r["lang_pred"] for r in predict_language(docs, nothing).collect()} == {"und"}


def test_one_table_answers_for_more_than_64_languages():
    grams = [np.arange(i * 1000, i * 1000 + 50, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) for i in range(70)]
    filters = LanguageFilters.build([str(i) for i in range(70)], grams)
    assert len(filters.tables) == 2 and (filters.false_positives() < 1e-3).all()


def test_toxic_words_in_disguise_and_exceptions(spark):
    rows = [(i, made_up_text("aa", i) + (" you grubbler" if i % 2 else ""), i % 2) for i in range(60)]  # an invented insult
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = learn_lexicon(labelled)
    assert any("grubbler".startswith(term) for term in lexicon.weights)
    plain = made_up_text("aa", 500)
    texts = [(1, plain + " GRUBBL3R"), (2, plain), (3, None), (4, ""), (5, plain + " grubblеr")]  # the last with a Cyrillic letter
    score = {r["doc_id"]: r["predicted"] for r in score_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), lexicon).collect()}
    assert score == {1: 1, 2: 0, 3: 0, 4: 0, 5: 1}
    fine = [(100 + i, made_up_text("aa", i) + " the grubble screw", 0) for i in range(5)]
    learned = learn_lexicon(spark.createDataFrame(rows + fine, "doc_id long, text string, toxic int"))
    again = {r["doc_id"]: r["predicted"] for r in score_toxicity(spark.createDataFrame([(1, plain + " grubble screw"), (2, plain + " grubbler")], "doc_id long, text string"), learned).collect()}
    assert again == {1: 0, 2: 1}
    excused = ToxicLexicon({"grub": 5.0}, ("grub screw",))
    automaton = excused.matcher()
    assert excused.features(["a grub screw"], automaton)[0, 1] == 0 < excused.features(["a grub"], automaton)[0, 1]
    assert learn_lexicon(labelled.limit(0)).weights == {}


def test_toxic_words_after_signs_of_any_script():
    lexicon = ToxicLexicon({"grub": 5.0})  # an invented insult
    automaton = lexicon.matcher()
    texts = [f"so{sign}grubbler" for sign in "\u00a1\u201e\u201c\u2018\u00ab\u2014\u2026\u00a0\u200b,"] + ["gr\u00adubbler"]
    assert (lexicon.features(texts, automaton)[:, 1] > 0).all()
    assert fold("e\u0301t\u00e9 \u0939\u093f\u0902") == " e\u0301t\u00e9 \u0939\u093f\u0902 "


@pytest.fixture(scope="module")
def model() -> PieceModel:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with tokenizer files")
    return PieceModel.load(os.path.join(folder, "piece_bpe_32k.model"))


def test_pieces_decode_to_the_same_text(spark, model):
    texts = [None, "", " ", "  two  spaces ", "line\n\nline\r\n\ttab", "naïve Straße 北京 🙂", "▁ literal ▁▁", "a" * 3000, "\x00\x01", "x\u00a0y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = decode_pieces(encode_pieces(docs, model), model).orderBy("doc_id").collect()
    assert [r["decoded"] for r in rows] == texts
    assert rows[0]["piece_ids"] is None and rows[1]["piece_ids"] == []


def test_best_segmentation_against_plain_search(model):
    piece_score = {model.pieces[i]: float(s) for n in model.ids for i, s in zip(model.ids[n], model.scores[n])}

    def best(word: str) -> float:
        total = [0.0] + [-1e9] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - 20), end):
                total[end] = max(total[end], total[start] + piece_score.get(word[start:end], -1e9))
        return total[-1]

    encoder = Encoder(model)
    for text in ["unbelievable", "internationalisation", "the", "zxqvk"]:
        ids, _ = encoder.encode([text])
        assert sum(piece_score[model.pieces[i]] for i in ids) == pytest.approx(best("▁" + text), rel=1e-5)


def unigram_model(path: str, pieces: list[tuple[str, float, int]]) -> str:
    """Write a model file with the given pieces (text, score, kind), by the layout of its messages."""

    def field(number: int, value: bytes | int | float) -> bytes:
        if isinstance(value, bytes):
            return varint(number << 3 | 2) + varint(len(value)) + value
        return varint(number << 3 | 5) + struct.pack("<f", value) if isinstance(value, float) else varint(number << 3) + varint(value)

    def varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)

    model = b"".join(field(1, field(1, text.encode()) + field(2, score) + field(3, kind)) for text, score, kind in pieces)
    model += field(2, field(3, 1) + field(35, 1)) + field(3, field(1, b"identity") + field(3, 1) + field(4, 0) + field(5, 1))
    with open(path, "wb") as out:
        out.write(model)
    return path


def test_ids_equal_those_of_the_library(spark, scratch):
    pick = random.Random(11)
    parts = sorted({"".join(pick.choice("▁abcé") for _ in range(pick.randrange(1, 5))) for _ in range(150)} - {"▁"} | set("▁abc"))
    parts = [p for p in parts if "▁" not in p[1:]]  # words are encoded apart
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)] + [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)]
    path = unigram_model(f"{scratch}/made-up.model", pieces + [(p, -pick.uniform(1, 9), 1) for p in parts])
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), PieceModel.load(path)
    texts = ["".join(pick.choice("  aabbccéz") for _ in range(pick.randrange(1, 60))) for _ in range(300)] + [None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in round_trip(rows, own).collect()}
    assert all(r["round_trip"] for r in found.values()) and found[300]["piece_ids"] is None
    assert {i: r["piece_ids"] for i, r in found.items() if texts[i]} == {i: library.encode(t) for i, t in enumerate(texts) if t}


def test_merge_ranks_with_repeated_extremes_are_ranks(model):
    ids, lengths = Encoder(model).encode(["The house"])
    assert [model.pieces[i] for i in ids] == ["▁The", "▁house"]


def plain_contamination(text: str | None, items: dict[int, str | None], size: int) -> tuple[int, set[int]]:
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, own in items.items():
        own = split(own)
        for i in range(max(1, len(own) - size + 1) if own else 0):
            window = own[i : i + size]
            for start in range(len(words) - len(window) + 1):
                if words[start : start + len(window)] == window:
                    hit.update(range(start, start + len(window)))
                    found.add(item)
    return len(hit), found


@pytest.mark.parametrize("block_chars", [10**6, 60])
def test_phrases_against_plain_search(spark, block_chars):
    pick = random.Random(3)
    text = lambda n: " ".join(pick.choice("ab ä C d".split()) for _ in range(n))
    items = {1: text(9), 2: text(4), 3: "a, B", 4: None, 5: "...", 6: text(12)}
    docs = {i: text(40) for i in range(30)} | {90: None, 91: "", 92: "b a", 93: "A--b"}
    found = find_contamination(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                               spark.createDataFrame(list(items.items()), "item_id long, text string"), window=4, block_chars=block_chars)
    got = {r["doc_id"]: (r["n_hit"], set(r["items"])) for r in found.collect()}
    assert got == {i: plain_contamination(t, items, 4) for i, t in docs.items()}
    again = find_contamination(spark.createDataFrame([(1, docs[0]), (1, docs[0]), (1, docs[1]), (None, docs[2])], "doc_id long, text string"),
                               spark.createDataFrame(list(items.items()), "item_id long, text string"), window=4, block_chars=block_chars)
    assert sorted(r["n_hit"] for r in again.collect()) == sorted(got[i][0] for i in (0, 0, 1, 2))


def test_words_near_their_places_match_with_slack(spark):
    docs = spark.createDataFrame([(1, "one two x three four"), (2, "one three")], "doc_id long, text string")
    windows = TestWindows.build([(7, "one two three four")], 4)
    hits = lambda slack: {r["doc_id"]: r["items"] for r in search_postings(build_postings(docs, windows.vocabulary), windows, slack).collect()}
    assert hits(0) == {1: [], 2: []} and hits(1) == {1: [7], 2: []}


def test_main_text_of_marked_and_plain_pages(spark):
    marked = ("<head><title>no</title></head><nav><li>menu</li></nav><div class='ad'>buy</div><article><header><h1>Head &amp; line</h1></header>"
              "<p>One<br>two <b>th</b>ree<script>var a='</p>'</script><p>Last</p><div class=comments>me too</div></article><footer>end</footer>")
    assert main_text(marked) == "Head & line\nOne two three\nLast"
    plain = f"<div><a>Home</a></div><div><a>News</a></div><div><a>Shop</a></div><p>{'word ' * 40}</p><p>short</p><p>{'more ' * 40}</p>"
    assert main_text(plain) == "\n".join([("word " * 40).strip(), "short", ("more " * 40).strip()])
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "<p>Hi", "x"), (4, "<article>cut <a href=\"", "x")], "page_id long, html string, text string")
    assert {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()} == {1: "", 2: "", 3: "Hi", 4: "cut"}


def test_names_that_only_contain_a_listed_word_stay():
    inside = ("<article><h2 id='social-impact'>Impact</h2><section id=\"related-work\"><p>Earlier</p></section><h2 class=search>Search</h2>"
              "<div class='site-footer wide'>end</div><div id=share-buttons>send</div></article>")
    assert main_text(inside) == "Impact\nEarlier\nSearch"
    text = ("word " * 40).strip()
    assert main_text(f"<div class='content has-sidebar'><p>{text}</p></div>") == text
    assert main_text(f"<div class='sidebar'><p>{text}</p><div class='ad'>buy</div></div><div class=menu>a</div>") == text
    assert main_text(f"<p>{text}</p><div class='comments'>{text * 3}</div>") == text


def test_short_first_lines_of_plain_pages_stay():
    text = ("word " * 40).strip()
    page = ("<div><a>Home</a> | <a>News</a></div><h1><a>Title</a></h1><div>By <a>A. Writer</a></div><div>1 May</div><div>Updated</div>"
            f"<p>{text}</p>")
    assert main_text(page) == f"Title\nBy A. Writer\n1 May\nUpdated\n{text}"


def test_rules_come_before_templates(spark):
    rules = (("allow", "org/"), ("block", "example.org/es/"), ("block", "com/de/"))
    urls = {1: "http://a.example.ORG/es/1?q", 2: "https://example.org/en", 3: "x://notexample.org", 4: None, 5: "example.org/es/", 6: "http://b.com/de/5#x"}
    urls |= {10 + i: f"http://b.com/de/{i}" for i in range(30)} | {50 + i: f"http://b.org/fr/{i}" for i in range(30)} | {90: "http://c.net/de/7", 91: "http://c.net/fr/7"}
    found = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(list(urls.items()), "page_id long, url string"), rules).collect()}
    assert len(found) == len(urls)
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) for i in (1, 2)] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en", "org/", "allow")]
    assert found[3]["rule"] is None and (found[4]["host"], found[5]["host"], found[5]["path"]) == ("", "", "")
    assert found[90]["verdict"] == "block" and found[91]["verdict"] == "allow"
