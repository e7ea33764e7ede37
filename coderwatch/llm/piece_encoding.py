"""SentencePiece encoding and decoding of whole columns.

Encoding finds the segmentation with the highest sum of piece scores by a batched
Viterbi search: all distinct words of one length advance together, the hashes of their
substrings are looked up in sorted piece keys, and a vectorised maximum per position
stores the backpointers. Characters without a piece become byte pieces.

For unigram models that is what the library's own encoder returns. The scores of
merge-based models are only ranks, so they are taken as log probabilities that fall with
the rank. Their segmentation needs no more pieces than merging does and decodes to the
same text, but it is not always the one that merging gives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from coderwatch.llm.staging import list_array, text_slices, with_fields

SPACE = "▁"
UNKNOWN_PENALTY = np.float32(10)
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Stands for a literal U+2581 in a text, which no piece holds.
LITERAL = 0x110000
NEVER = np.float32(-1e30)


def _log_scores(scores: np.ndarray) -> np.ndarray:
    """Piece scores as log probabilities; whole-numbered ones that never repeat, but for the extremes, are merge ranks."""
    inner = scores[(scores > scores.min()) & (scores < scores.max())] if len(scores) else scores
    ranked = len(inner) > 1 and (scores == np.round(scores)).all() and len(np.unique(inner)) == len(inner)
    return (-np.log(100 - scores.astype(float)) if ranked else scores).astype(np.float32)


def _hash(codes: np.ndarray) -> np.uint64:
    h = np.zeros(1, np.uint64)
    for c in codes:
        h = h * BASE + np.uint64(c + 1)
    return h[0]


@dataclass
class PieceModel:
    """Pieces with their scores; ``keys[n]`` are the sorted hashes of the pieces of n characters."""

    pieces: list[str]
    byte_of: np.ndarray
    keys: dict[int, np.ndarray]
    ids: dict[int, np.ndarray]
    scores: dict[int, np.ndarray]
    unknown_score: np.float32
    unknown_id: int
    splits_at_spaces: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a SentencePiece model file; tasks get the tables, not the path."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces, byte_of = [model.id_to_piece(i) for i in range(size)], np.full(size, -1)
        by_length: dict[int, list[tuple[int, int, float]]] = {}
        normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        for i, score in zip(normal, _log_scores(np.array([model.get_score(i) for i in normal], np.float32))):
            by_length.setdefault(len(pieces[i]), []).append((int(_hash([ord(c) for c in pieces[i]])), i, score))
        for i in filter(model.is_byte, range(size)):
            byte_of[i] = int(pieces[i][3:5], 16)
        keys, ids, scores = {}, {}, {}
        for n, own in by_length.items():
            own.sort()
            keys[n] = np.array([x[0] for x in own], np.uint64)
            ids[n] = np.array([x[1] for x in own], np.int32)
            scores[n] = np.array([x[2] for x in own], np.float32)
        plain = [pieces[i] for own in ids.values() for i in own]
        lowest = min((s.min() for s in scores.values()), default=np.float32(0))
        return cls(pieces, byte_of, keys, ids, scores, np.float32(lowest - UNKNOWN_PENALTY), model.unk_id(),
                   not any(SPACE in p.lstrip(SPACE) or "\n" in p[1:] or (p[:1] == "\n" and p != "\n") for p in plain))


class Encoder:
    """Encodes words with a model, keeping the ids of the words it has seen."""

    def __init__(self, model: PieceModel, remembered: int = 100_000):
        self.model, self.remembered = model, remembered
        self.unit = re.compile(r"\n| *[^ \n]+| +" if model.splits_at_spaces else r"(?s).+")
        self.byte_ids = np.zeros(256, np.int32)
        has = np.flatnonzero(model.byte_of >= 0)
        self.bytes = len(has) == 256
        self.byte_ids[model.byte_of[has]] = has
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.starts = self.lengths = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the number of ids of each text (0 for null and empty ones)."""
        if len(self.places) > self.remembered:
            self.forget()
        places, known, n_words, found = self.places, len(self.places), [], []
        for text in texts:
            words = self.unit.findall(" " + text) if text else []
            n_words.append(len(words))
            found += [places.setdefault(w, len(places)) for w in words]
        if len(places) > known:
            self._learn(list(places)[known:])
        index = np.array(found, np.int64)
        lengths = self.lengths[index]
        ends = np.cumsum(lengths)
        take = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[index] - ends + lengths, lengths)
        per_text = np.add.reduceat(np.append(lengths, 0), np.minimum(np.cumsum([0, *n_words[:-1]]), len(lengths))) if texts else lengths
        return self.ids[take], np.where(np.array(n_words) > 0, per_text, 0).astype(np.int64)

    def _learn(self, words: list[str]) -> None:
        size = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        codes = np.where(codes == ord(SPACE), LITERAL, np.where(codes == 32, ord(SPACE), codes))
        begins, results = np.cumsum(size) - size, [np.empty(0, np.int32)] * len(words)
        for n in np.unique(size):
            same = np.flatnonzero(size == n)
            for part in np.array_split(same, max(1, len(same) * int(n) // 200_000)):
                for row, ids in zip(part, self._segment(codes[begins[part][:, None] + np.arange(n)])):
                    results[row] = ids
        lengths = np.fromiter(map(len, results), np.int64, len(results))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.ids = np.concatenate([self.ids, *results])

    def _segment(self, codes: np.ndarray) -> list[np.ndarray]:
        """Best ids of the words in the rows of ``codes``, all of one length."""
        rows, n = codes.shape
        longest = max((k for k in self.model.keys if k <= n), default=1)
        best = np.full((rows, n + 1 + longest), NEVER, np.float32)  # position i stands in column i + longest
        best[:, longest] = 0
        step, piece = np.zeros((rows, n), np.uint16), np.zeros((rows, n), np.int32)
        width = max(longest, 2_000_000 // (rows * longest))
        every = np.arange(rows)
        for start in range(0, n, width):
            end, first = min(n, start + width), max(0, start - longest + 1)
            score = np.full((rows, end - start, longest), NEVER, np.float32)  # longest piece first, so that it wins ties
            ids = np.full((rows, end - start, longest), -1, np.int32)
            score[:, :, -1] = self.model.unknown_score
            window = codes[:, first:end].astype(np.uint64) + np.uint64(1)
            h = np.zeros_like(window)
            for k in range(1, min(longest, end - first) + 1):
                h = h[:, : window.shape[1] - k + 1] * BASE + window[:, k - 1 :]
                if k in self.model.keys:
                    keys = self.model.keys[k]
                    at = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
                    r, c = np.nonzero(keys[at] == h)
                    last = c + first + k - 1 - start  # where the substring ends, within this block
                    r, c, last = r[last >= 0], c[last >= 0], last[last >= 0]
                    score[r, last, longest - k] = self.model.scores[k][at[r, c]]
                    ids[r, last, longest - k] = self.model.ids[k][at[r, c]]
            for i in range(end - start):
                total = best[:, start + i + 1 : start + i + 1 + longest] + score[:, i]
                pick = total.argmax(1)
                best[:, start + i + 1 + longest] = total[every, pick]
                step[:, start + i], piece[:, start + i] = longest - pick, ids[every, i, pick]
        return self._walk(codes, step, piece)

    def _walk(self, codes: np.ndarray, step: np.ndarray, piece: np.ndarray) -> list[np.ndarray]:
        """Follow the backpointers of all words together, from their ends."""
        rows, n = codes.shape
        chosen = np.full((rows, n), -2, np.int32)
        at, every = np.full(rows, n), np.arange(rows)
        while len(every):
            chosen[every, at - 1] = piece[every, at - 1]
            at = at - step[every, at - 1]
            every, at = every[at > 0], at[at > 0]
        if not (chosen == -1).any():
            flat, sizes = chosen[chosen != -2], (chosen != -2).sum(1)
            return np.split(flat, np.cumsum(sizes)[:-1])
        return [self._with_bytes(c, p) for c, p in zip(codes, chosen)]

    def _with_bytes(self, codes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        out: list[int] = []
        for c, p in zip(codes.tolist(), chosen.tolist()):
            if p >= 0:
                out.append(p)
            elif p == -1:
                char = chr(ord(SPACE) if c == LITERAL else c).encode("utf-8", "surrogatepass")
                out += self.byte_ids[list(char)].tolist() if self.bytes else [self.model.unknown_id]
        return np.array(out, np.int32)


def _encoded(batches: Iterator[pa.RecordBatch], model: PieceModel, text: str, ids: str) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(model)
    for part in text_slices(batches, text):
        texts = part.column(text).to_pylist()
        found = list_array(*encoder.encode(texts), pa.int32(), np.array([t is not None for t in texts], bool))
        yield pa.RecordBatch.from_arrays([*part.columns, found], names=[*part.schema.names, ids])


def _decoded(batches: Iterator[pa.RecordBatch], model: PieceModel, ids: str, text: str) -> Iterator[pa.RecordBatch]:
    spelled = np.array([bytes([b]) if b >= 0 else p.replace(SPACE, " ").encode() for p, b in zip(model.pieces, model.byte_of)], object)
    for batch in batches:
        column = batch.column(ids)
        for start in range(0, batch.num_rows, 500):
            part = column.slice(start, 500)
            flat, ends = spelled[part.flatten().to_numpy(zero_copy_only=False)], np.cumsum([len(x) if x.is_valid else 0 for x in part])
            texts, begin = [], 0
            for end, own in zip(ends, part.is_valid().to_pylist()):
                texts.append(b"".join(flat[begin:end]).decode("utf-8", "replace").removeprefix(" ") if own else None)
                begin = end
            yield pa.RecordBatch.from_arrays([*batch.slice(start, 500).columns, pa.array(texts, pa.string())], names=[*batch.schema.names, text])


def encode_pieces(docs: DataFrame, model: PieceModel, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Add the column ``ids`` with each text's piece ids; null stays null, an empty text has none.

    As in the library, a text starts with a space that decoding takes off. Every text is
    encoded whole. An existing column ``ids`` is replaced.
    """
    kept = docs.drop(ids)
    return kept.mapInArrow(lambda batches: _encoded(batches, model, text, ids), with_fields(kept, f"`{ids}` array<int>"))


def decode_pieces(docs: DataFrame, model: PieceModel, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text`` that the piece ids spell; null stays null. An existing column ``text`` is replaced."""
    kept = docs.drop(text)
    return kept.mapInArrow(lambda batches: _decoded(batches, model, ids, text), with_fields(kept, f"`{text}` string"))


def round_trip(docs: DataFrame, model: PieceModel, text: str = "text", ids: str = "piece_ids", same: str = "round_trip") -> DataFrame:
    """Replace the column ``text`` by its piece ids and ``same``, whether they spell that text again.

    Encoding and decoding follow each other in one worker, and the texts don't leave it.
    Existing columns ``ids`` and ``same`` are replaced.
    """
    kept = docs.drop(ids, same)
    rest = [c for c in kept.columns if c != text]

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _decoded(_encoded(batches, model, text, ids), model, ids, same):
            texts, again = batch.column(text).cast(pa.string()), batch.column(same)
            equal = pc.or_(pc.fill_null(pc.equal(texts, again), False), pc.and_(texts.is_null(), again.is_null()))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in rest], batch.column(ids), equal], names=[*rest, ids, same])

    return kept.mapInArrow(both, with_fields(kept.select(rest), f"`{ids}` array<int>, `{same}` boolean"))
