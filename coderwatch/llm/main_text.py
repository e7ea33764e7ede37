"""Main text of web pages by line-block distribution.

Markup is stripped to one line per block element, leaving out elements that are never
part of an article. Text lengths are summed over sliding windows of lines. Where the
sum surges the article begins, where it dives to nothing it ends, and the lines between
are kept. On pages that mark their article, only its lines have a length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coderwatch.llm.staging import text_slices, with_fields

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|iframe|svg|math|object|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
#: Elements that end the line before them and begin a new one.
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody tfoot "
                   "thead tr ul".split())
#: Elements that separate words, but not lines.
SPACES = frozenset("br td th wbr img".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are never part of an article.
OUTSIDE = frozenset("nav footer aside form menu dialog button head".split())
#: Words in class, id or role attributes that mark such parts.
OUTSIDE_WORDS = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|login|masthead|menu|modal"
                 r"|nav|navbar|navigation|newsletter|notice|popup|promo|related|search|share|sidebar|signup|social|sponsor(?:ed)?|subscribe|widget)")
OUTSIDE_NAMES = re.compile(rf"""(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z]){OUTSIDE_WORDS}(?![a-z])""", re.I)
OUTSIDE_WORD = re.compile(OUTSIDE_WORDS)
#: Words that may stand beside them in a name, as in "site-footer" or "share-buttons".
BESIDE = frozenset("area articles bar bottom box buttons container form global google group header icons inner item items left links list main media "
                   "mobile outer page panel post posts primary right secondary section site slot sticky top unit wrap wrapper x".split())
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+))""", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A letter or digit after any signs and character references.
WORD = re.compile(r"(?:&#?\w+;|[\W_])*+\w")


def _named_outside(attributes: str) -> bool:
    """True if a whole name in class, id or role marks a part outside of articles."""
    if not OUTSIDE_NAMES.search(attributes):
        return False
    for values in NAMES.findall(attributes):
        for name in "".join(values).lower().split():
            words = [w for w in re.split(r"[-_\d]+", name) if w]
            marks = [OUTSIDE_WORD.fullmatch(w) is not None for w in words]
            if any(marks) and all(m or w in BESIDE for m, w in zip(marks, words)):
                return True
    return False


def _wrappers(html: str) -> set[int]:
    """Where elements begin that hold more than half of the page's text outside links; comments are none."""
    open_: dict[str, list[tuple[int, int]]] = {}
    held, text, at, in_link = [], 0, 0, False
    for token in TOKEN.finditer(html):
        text += 0 if in_link else len(html[at : token.start()].strip())
        at = token.end()
        name = (token[3] or "").lower()
        if name == "a":
            in_link = not token[2]
        elif name in ("p", "li", "dt", "dd") or name in VOID or not name:  # often without an end
            continue
        elif not token[2]:
            open_.setdefault(name, []).append((-1 if re.search("comment|disqus", token[4], re.I) else token.start(), text))
        elif open_.get(name):
            start, before = open_[name].pop()
            held.append((start, text - before))
    text += 0 if in_link else len(html[at:].strip())
    held += [(start, text - before) for left in open_.values() for start, before in left]
    return {start for start, own in held if 2 * own > text}


def page_lines(html: str, wrappers: set[int] | None = None) -> list[tuple[str, int, bool, bool]]:
    """Text lines outside of menus, adverts and the like.

    Each has its text, the characters in links, whether an article element holds it, and
    whether it is a heading or has words outside links. Elements that begin at one of
    ``wrappers`` are not left out for their names; by default those with most of the text.
    """
    lines: list[tuple[str, int, bool, bool]] = []
    words: list[str] = []
    links = article = depth = 0
    skipped, in_link, at = "", False, 0
    named, hidden, own = False, 0, False

    def end_line() -> None:
        nonlocal words, links, own
        text = " ".join(unescape("".join(words)).split())
        if text:
            lines.append((text, min(links, len(text)), article > 0, own))
        words, links, own = [], 0, False

    for token in TOKEN.finditer(html):
        if token.start() > at and not skipped:
            words.append(html[at : token.start()])
            links += (token.start() - at) * in_link
            own = own or not in_link and WORD.match(html, at, token.start()) is not None
        elif skipped and named:
            hidden += token.start() - at
        at = token.end()
        name, closing = (token[3] or "").lower(), bool(token[2])
        if not name:
            continue
        if name in ("article", "main"):
            if not skipped or not closing:  # an article ends whatever was left open before it
                end_line()
                skipped = ""
                article = max(0, article + (-1 if closing else 1))
            continue
        if skipped:
            if name == skipped:
                depth += -1 if closing else 1
            if depth == 0 or skipped == "p" and name in BLOCKS:
                skipped = ""
            if skipped or closing:
                continue
        if name in BLOCKS:
            end_line()
            own = name in HEADINGS and not closing
        elif name in SPACES:
            words.append(" ")
        elif name == "a":
            in_link = not closing
        if closing or name in VOID or name in HEADINGS or name == "body" or name == "html":
            continue
        named = not (name in OUTSIDE or name == "header" and not article)
        if not named or _named_outside(token[4]) and token.start() not in (wrappers or ()):
            skipped, depth = name, 1
            end_line() if name in BLOCKS else None
    if not skipped:
        words.append(html[at:])
        own = own or not in_link and WORD.match(html, at) is not None
    elif named:
        hidden += len(html) - at
    end_line()
    if wrappers is None and hidden > sum(len(line[0]) for line in lines) / 2:
        found = _wrappers(html)
        return page_lines(html, found) if found else lines
    return lines


def main_text(html: str | None, window: int = 3, least: int = 120) -> str:
    """The article's lines joined by newlines; empty for null and for pages without text.

    Without an article element a surge is a window of at least ``least`` characters
    outside links, or half of the page's fullest window if that is less. The headings and
    lines with words outside links right before it belong to the article too.
    """
    lines = page_lines(html or "")
    if not lines:
        return ""
    marked = any(inside for _, _, inside, _ in lines)
    size = np.array([len(t) * inside if marked else len(t) - linked for t, linked, inside, _ in lines])
    sums = np.convolve(size, np.ones(window, int))[window - 1 :]  # of each line and those after it
    surge = max(1, 0 if marked else min(least, sums.max() / 2))
    kept, inside = np.zeros(len(lines), bool), False
    for at, ((_, _, own, _), now, own_size) in enumerate(zip(lines, sums, size)):
        began, inside = not inside, now > 0 if inside else now >= surge and own_size > 0
        kept[at] = inside and (own or not marked)
        before = at - 1
        while began and inside and not marked and before >= 0 and lines[before][3] and not kept[before]:
            kept[before] = True  # a title or byline too short for a surge
            before -= 1
    return "\n".join(line[0] for line, keep in zip(lines, kept) if keep)


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add each page's main text as column ``text``, replacing an existing one; other columns pass through."""
    kept = pages.drop(text) if text != html else pages
    schema = with_fields(kept, f"`{text}` string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, html):
            found = pa.array([main_text(x) for x in part.column(html).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns, found], names=[*part.schema.names, text])

    return kept.mapInArrow(extract, schema)
