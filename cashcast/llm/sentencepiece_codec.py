"""Encodes texts into the ids of a SentencePiece model and back, in numpy batches.

Texts are cut where no piece can reach across, which gives words that repeat a lot; each
distinct word is encoded once per task.  Words of equal length advance together: the
hashes of all their substrings are looked up in the sorted hashes of the pieces, and every
step takes the maximum for all words at once.

* Unigram models take the best path (Viterbi): for each end, the best of all last pieces,
  whose start is stored to walk back.
* Models of merged pairs (BPE) do not score whole paths, and the best path would give other
  ids than the model's own; there, every step merges each word's best neighbouring pair.

Characters without a piece become their UTF-8 bytes.  Null and empty texts have no ids.
Decoding gives back the text exactly, save that the mark for a space (U+2581) becomes a space.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cashcast.llm.common import blocks, read_table

SPACE = "▁"
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Pieces:
    """A vocabulary: ``text`` and ``score`` of the pieces that text can match, with their ids, and the bytes' ids."""

    text: list[str]
    score: np.ndarray
    ids: np.ndarray
    byte_ids: np.ndarray
    unigram: bool
    prefix: bool = True

    def __post_init__(self) -> None:
        if any(SPACE in t.lstrip(SPACE) for t in self.text):
            raise ValueError("pieces must not reach across the start of a word")
        self.longest = max(map(len, self.text), default=1)
        keys = np.array([_hash(t) for t in self.text], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids, self.score = keys[order], self.ids[order], self.score[order].astype(np.float64)
        self.present = np.zeros(1 << 20, bool)  # the first 20 bits of all keys
        self.present[self.keys >> np.uint64(44)] = True
        lines = "" if any("\n" in t for t in self.text) else "\n"
        self.word = re.compile(f"{SPACE}+[^{SPACE}{lines}]*|[^{SPACE}{lines}]+" + (f"|{lines}" if lines else ""))
        size = int(max(self.ids.max(initial=0), self.byte_ids.max(initial=0))) + 1
        self.raw = [b""] * size
        for t, k in zip(self.text, self.keys_to_ids()):
            self.raw[k] = t.replace(SPACE, " ").encode()
        for value, k in enumerate(self.byte_ids):
            self.raw[k] = bytes([value])

    def keys_to_ids(self) -> list[int]:
        place = np.searchsorted(self.keys, np.array([_hash(t) for t in self.text], np.uint64))
        return self.ids[place].tolist()


def _hash(text: str) -> int:
    h = 0
    for c in text:
        h = (h + ord(c) + 1) * int(_STEP) & (1 << 64) - 1
        h ^= h >> 29
    return h


def load_pieces(path: str | None = None) -> Pieces:
    """The vocabulary of a SentencePiece model file; by default a 32,000-piece model in the folder TOKENIZER_DIR."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model.ParseFromString(f.read())
    normal = [(i, p) for i, p in enumerate(model.pieces) if p.type in (p.NORMAL, p.USER_DEFINED)]
    return Pieces([p.piece for _, p in normal], np.array([p.score for _, p in normal]), np.array([i for i, _ in normal], np.int32),
                  np.array([i for i, p in enumerate(model.pieces) if p.type == p.BYTE], np.int32),
                  model.trainer_spec.model_type == model.trainer_spec.UNIGRAM, model.normalizer_spec.add_dummy_prefix)


def lookup(codes: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Place in the sorted pieces of the substring of each word, start and length (-1: not a piece)."""
    n, length = codes.shape
    out = np.full((n, length + 1, pieces.longest + 1), -1, np.int32)
    h = np.zeros((n, length), np.uint64)
    for size in range(1, min(pieces.longest, length) + 1):
        h = (h[:, :length - size + 1] + codes[:, size - 1:] + np.uint64(1)) * _STEP
        h ^= h >> np.uint64(29)
        row, start = np.nonzero(pieces.present[h >> np.uint64(44)])  # most substrings are no piece
        key = h[row, start]
        place = np.minimum(np.searchsorted(pieces.keys, key), len(pieces.keys) - 1)
        out[row, start, size] = np.where(pieces.keys[place] == key, place, -1)
    return out


def viterbi(table: np.ndarray, pieces: Pieces) -> np.ndarray:
    """From the table of ``lookup``: for each word and place, the end of the piece of the best path that starts there (0: none starts).

    A character without a piece costs ten more than the worst piece.
    """
    n, length = len(table), table.shape[1] - 1
    unknown = pieces.score.min(initial=0) - 10
    best, back = np.full((n, length + 1), -np.inf), np.zeros((n, length + 1), np.int64)
    best[:, 0] = 0
    for end in range(1, length + 1):
        starts = np.arange(max(0, end - pieces.longest), end)
        place = table[:, starts, end - starts]
        score = best[:, starts] + np.where(place >= 0, pieces.score[place], np.where(starts == end - 1, unknown, -np.inf))
        pick = score.argmax(1)
        best[:, end], back[:, end] = score[np.arange(n), pick], starts[pick]
    ends, at = np.zeros((n, length), np.int64), np.full(n, length)
    while (on := at > 0).any():
        rows = np.flatnonzero(on)
        start = back[rows, at[rows]]
        ends[rows, start] = at[rows]
        at[rows] = start
    return ends


def merge(table: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Like ``viterbi``, for models of merged pairs: the best pair of each word merges, the left one of equals first."""
    n, length = len(table), table.shape[1] - 1
    none = length + pieces.longest + 1  # an end that no pair can have
    score = np.append(pieces.score, -np.inf).astype(np.float32)[table]

    def pair(rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        size = end - start
        fits = (size > 0) & (size <= pieces.longest)
        return np.where(fits, score[rows, start, np.where(fits, size, 0)], np.float32(-np.inf))

    place = np.arange(length + 1)
    ends = np.tile(np.where(place < length, place + 1, none), (n, 1))
    before = np.tile(np.where(place > 0, place - 1, length), (n, 1))  # the last column stands for no neighbour
    live = np.ones((n, length + 1), bool)
    value = np.full((n, length + 1), -np.inf, np.float32)  # of the pair that starts at each place
    if length > 1 and pieces.longest > 1:
        value[:, :length - 1] = score[:, :length - 1, 2]
    rows = np.arange(n)
    while len(rows):
        pick = value[rows].argmax(1)
        on = value[rows, pick] > -np.inf
        rows, pick = rows[on], pick[on]
        middle = ends[rows, pick]
        end = ends[rows, middle]
        live[rows, middle], value[rows, middle] = False, -np.inf
        ends[rows, pick], before[rows, end] = end, pick
        left = before[rows, pick]
        value[rows, left] = pair(rows, left, end)
        value[rows, pick] = pair(rows, pick, ends[rows, end])
    return np.where(live, ends, 0)[:, :length]


def merge_long(table: np.ndarray, pieces: Pieces) -> np.ndarray:
    """``merge`` for one long word: every step merges all pairs that form the best piece."""
    table, length = table[0], table.shape[1] - 1
    score = np.append(pieces.score, -np.inf)
    cut = np.arange(length + 1)
    while len(cut) > 2:
        size = cut[2:] - cut[:-2]
        value = np.where(size <= pieces.longest, score[table[cut[:-2], np.minimum(size, pieces.longest)]], -np.inf)
        if (top := value.max()) == -np.inf:
            break
        hit = np.flatnonzero(value == top)
        run = np.flatnonzero(np.r_[True, np.diff(hit) > 1])  # of overlapping pairs, every other one
        hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(np.r_[run, len(hit)]))) % 2 == 0]
        cut = np.delete(cut, hit + 1)
    ends = np.zeros((1, length), np.int64)
    ends[0, cut[:-1]] = cut[1:]
    return ends


class Encoder(dict):
    """Numbers words as they come; their ids lie one after the other in ``pool``."""

    def __init__(self, pieces: Pieces, most: int = 400_000):
        super().__init__()
        self.pieces, self.most = pieces, most
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.pool, self.offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = len(self)
        return len(self) - 1

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets at which each starts and ends."""
        if len(self) > self.most:
            self.forget()
        start = SPACE if self.pieces.prefix else ""
        words = [self.pieces.word.findall(start + t.replace(" ", SPACE)) if t else [] for t in texts]
        at = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64)
        if self.new:
            self._encode_new()
        size = np.diff(self.offsets)[at]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.pool[np.arange(ends[-1]) + np.repeat(self.offsets[at] - ends[:-1], size)]
        return ids, ends[np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)]

    def _encode_new(self) -> None:
        new, self.new = self.new, []
        lengths = np.array([len(w) for w in new])
        found: list[np.ndarray] = [np.zeros(0, np.int32)] * len(new)
        for length in np.unique(lengths).tolist():
            same = np.flatnonzero(lengths == length)
            rows = max(1, 100_000 // length)
            for a in range(0, len(same), rows):
                part = same[a:a + rows]
                text = "".join(new[i] for i in part)
                codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length).astype(np.uint64)
                step = viterbi if self.pieces.unigram else merge if length <= 64 else merge_long
                table = lookup(codes, self.pieces)
                alone = [table[i:i + 1] for i in range(len(table))] if step is merge_long else [table]
                self._collect(np.concatenate([step(t, self.pieces) for t in alone]), table, text, part, found)
        self.pool = np.concatenate([self.pool, *found])
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum([len(x) for x in found])])

    def _collect(self, ends: np.ndarray, table: np.ndarray, text: str, part: np.ndarray, found: list[np.ndarray]) -> None:
        """Turn the ends of the pieces into ids, and characters without a piece into bytes."""
        length = ends.shape[1]
        row, start = np.nonzero(ends)
        place = table[row, start, np.minimum(ends[row, start] - start, self.pieces.longest)]
        ids = self.pieces.ids[place]
        cuts = np.searchsorted(row, np.arange(len(part) + 1))
        lost = set(row[place < 0].tolist())
        for k, i in enumerate(part.tolist()):
            found[i] = ids[cuts[k]:cuts[k + 1]]
            if k in lost:
                own = [[x] if p >= 0 else self.pieces.byte_ids[list(text[k * length + s].encode("utf-8", "replace"))].tolist()
                       for x, p, s in zip(found[i].tolist(), place[cuts[k]:cuts[k + 1]].tolist(), start[cuts[k]:cuts[k + 1]].tolist())]
                found[i] = np.array([x for xs in own for x in xs], np.int32)


def decode(ids: np.ndarray, pieces: Pieces) -> str:
    text = b"".join(map(pieces.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")
    return text[1:] if pieces.prefix and text.startswith(" ") else text


def encode_texts(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens`` and ``exact`` (decoding gives the text back) of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for b in blocks(batches, "text", 2_000_000):
            texts = b.column("text").to_pylist()
            ids, offsets = encoder.encode(texts)
            exact = [decode(ids[a:z], shared.value) == (t or "").replace(SPACE, " ") for t, a, z in zip(texts, offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
                 pa.array(np.diff(offsets)), pa.array(exact)], ["doc_id", "ids", "n_tokens", "exact"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids array<int>, n_tokens long, exact boolean")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ids of every document, their number, and whether decoding them gives its text back."""
    return encode_texts(read_table(spark, data_dir, "documents"), load_pieces())


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The ids of every row of ``docs``; ``data_dir`` is not read."""
    return encode_texts(docs, load_pieces())
