"""Finds test items that leaked into training texts, whole, edited or paraphrased.

Texts become words (runs of letters and digits, lower case).  A seed is three words of a test
item in their order, with up to two other words between them.  Documents and items that share
any seed are candidates, and a Smith-Waterman alignment of the item with the words around the
seed decides: its score, as a share of the score of an exact copy, must reach ``least``.  Where it
reaches one half and over six words match, some three matching words in a row have at most two
others between them in the item and in the text, so they are a seed of both, however the copy
was edited.

Seeds have to be rare: where other words stand between the three, two of them at least must not
be function words.  Only copies that have no such words in common but these may be missed.  Seeds
of three words side by side all count.  No seed is left out for being frequent among the
documents, as those that edited copies still share are frequent just because of the copies.
Pairs with too few words in common to reach ``least`` are not aligned.

The documents are scanned once, with a bit table of fixed size that holds the seeds' hashes,
and exact joins settle what the table lets through, so test sets of any size work.  Items are
compared in as few parts of about equal length as hold ``PART`` words at most, so no short rest
is compared alone.  Null texts, and items of fewer than three words, match nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.llm.common import FUNCTION_WORDS, blocks, read_table, stored

WORD = re.compile(r"\w+")
SEED = 3
SHAPES = ((0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 1, 4), (0, 2, 4), (0, 3, 4))  # places of a seed's words
PART = 128
_SLOTS = 26  # bits of a slot number in the bit table
MATCH, MISMATCH, GAP = 2, -1, -1


class _Hashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _words(texts: list[str | None], memo: _Hashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the offsets at which each text starts and ends."""
    words = [WORD.findall(t.lower()) if t else [] for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
    return np.fromiter(map(memo.__getitem__, chain.from_iterable(words)), np.uint64, offsets[-1]), offsets


_FUNCTION_WORDS = np.sort(np.fromiter({xxhash.xxh3_64_intdigest(w) for text in FUNCTION_WORDS.values() for w in text.split()},
                                      np.uint64))


def _seeds(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each shape, the hashes of its seeds, the places of their first words, and how many words they span."""
    rare = _FUNCTION_WORDS[np.minimum(np.searchsorted(_FUNCTION_WORDS, words), len(_FUNCTION_WORDS) - 1)] != words
    for shape in SHAPES:
        n = max(len(words) - shape[-1], 0)
        at = np.arange(n, dtype=np.int32)
        if shape != SHAPES[0]:
            at = at[sum(rare[j:j + n].astype(np.int8) for j in shape) >= 2]
        key = np.zeros(len(at), np.uint64)
        for j in shape:
            key = (key ^ words[at + j]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(31)
        yield key, at, shape[-1] + 1


def _slots(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (seeds >> np.uint64(64 - _SLOTS)).astype(np.int64), (seeds & np.uint64((1 << _SLOTS) - 1)).astype(np.int64)


def _in_table(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (table[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def item_parts(items: DataFrame) -> DataFrame:
    """``item_id``, ``part``, its ``words`` (hashes) and their ``seeds`` for every item of three words or more."""
    id_type = items.schema["item_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _Hashes()
        for b in blocks(batches, "text"):
            words, offsets = _words(b.column("text").to_pylist(), memo)
            out = [(i, k, words[a + (z - a) * k // n:a + (z - a) * (k + 1) // n])
                   for i, a, z in zip(b.column("item_id").to_pylist(), offsets.tolist(), offsets[1:].tolist()) if z - a >= SEED
                   for n in [-(-(z - a) // PART)] for k in range(n)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _, _ in out], b.schema.field("item_id").type), pa.array([k for _, k, _ in out], pa.int32()),
                 pa.array([w.view(np.int64) for _, _, w in out], pa.list_(pa.int64())),
                 pa.array([np.unique(np.concatenate([key for key, _, _ in _seeds(w)])).view(np.int64) for _, _, w in out], pa.list_(pa.int64()))],
                ["item_id", "part", "words", "seeds"])

    return items.select("item_id", "text").mapInArrow(
        run, f"item_id {id_type}, part int, words array<long>, seeds array<long>")


def _bit_table(seeds: DataFrame) -> np.ndarray:
    """A table of 2^26 bits, true in both slots of every seed; 8 MB whatever the number of seeds."""
    low = F.col("seed").bitwiseAND(F.lit((1 << _SLOTS) - 1))
    slots = seeds.select(F.explode(F.array(F.shiftrightunsigned("seed", 64 - _SLOTS), low)).alias("slot"))
    chunks = (slots.groupBy(F.shiftright("slot", 15).cast("int").alias("chunk"))
              .agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")))
    table = np.zeros((1 << (_SLOTS - 15), 1 << 12), np.uint8)
    for chunk, bits in chunks.toLocalIterator():
        table[chunk] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def passages(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Parts of the documents that contain seeds: ``doc_id``, ``start``, ``words`` and the ``seeds`` found.

    Each reaches PART words beyond its first and last seed.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    table = docs.sparkSession.sparkContext.broadcast(_bit_table(seeds))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _Hashes()
        for b in blocks(batches, "text", 2_000_000):
            words, offsets = _words(b.column("text").to_pylist(), memo)
            hits = []
            for key, at, span in _seeds(words):
                high, low = _slots(key)
                hit = _in_table(table.value, high) & _in_table(table.value, low)
                key, at = key[hit], at[hit].astype(np.int64)
                doc = np.searchsorted(offsets, at, "right") - 1
                inside = at + span <= offsets[doc + 1]
                hits.append((key[inside], at[inside], doc[inside]))
            key, at, doc = (np.concatenate(x) for x in zip(*hits))
            order = np.argsort(at, kind="stable")
            key, at, doc = key[order], at[order], doc[order]
            # A passage ends where the next seed is far, or when it has grown long.
            new = np.flatnonzero(np.r_[np.ones(min(1, len(at)), bool), (np.diff(at) > PART // 2) | (np.diff(doc) != 0)
                                       | (np.diff(at // (8 * PART)) != 0)])
            last = np.r_[new[1:], len(at)][:len(new)] - 1
            start = np.maximum(at[new] - PART, offsets[doc[new]])
            end = np.minimum(at[last] + SHAPES[-1][-1] + 1 + PART, offsets[doc[new] + 1])
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id").take(pa.array(doc[new])), pa.array(start - offsets[doc[new]]),
                 pa.array([words[a:z].view(np.int64) for a, z in zip(start, end)], pa.list_(pa.int64())),
                 pa.array([np.unique(key[a:z + 1]).view(np.int64) for a, z in zip(new, last)], pa.list_(pa.int64()))],
                ["doc_id", "start", "words", "seeds"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, start long, words array<long>, seeds array<long>")


def align(items: list[np.ndarray], texts: list[np.ndarray]) -> np.ndarray:
    """Best Smith-Waterman score of each item with its text, as a share of an exact copy's score.

    All pairs advance together, an item word at a time.
    """
    m, n = max(map(len, items), default=0), max(map(len, texts), default=0)
    a, b = np.zeros((len(items), m), np.int64), np.zeros((len(items), n), np.int64)
    for i, (x, y) in enumerate(zip(items, texts)):
        a[i, :len(x)], b[i, :len(y)] = x, y
    long_a, long_b = np.array([len(x) for x in items]), np.array([len(y) for y in texts])
    valid = np.arange(n) < long_b[:, None]
    slope = -GAP * np.arange(n, dtype=np.int32)
    row, best = np.zeros((len(items), n), np.int32), np.zeros(len(items), np.int32)
    for i in range(m):
        step = np.where((a[:, i:i + 1] == b) & valid & (i < long_a)[:, None], MATCH, MISMATCH)
        step[:, 1:] += row[:, :-1]
        t = np.maximum(np.maximum(step, row + GAP), 0)
        row = (np.maximum.accumulate(t + slope, axis=1) - slope).astype(np.int32)  # gaps along the text
        best = np.maximum(best, row.max(1, initial=0))
    return best / np.maximum(MATCH * long_a, 1)


def can_reach(least: float, item: np.ndarray, text: np.ndarray) -> bool:
    """Whether the text has enough of the item's words for a score of ``least``: no other word adds to it."""
    return np.count_nonzero(np.isin(item, text)) >= least * len(item)


def leaks(docs: DataFrame, items: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``item_id`` and ``score`` of every document and test item that align well enough."""
    parts = stored(item_parts(items), "test-item-parts")
    seeds = parts.select("item_id", "part", F.explode("seeds").alias("seed")).distinct()
    found = stored(passages(docs, seeds), "seeded-passages")
    pairs = (found.select("doc_id", "start", F.explode("seeds").alias("seed")).join(seeds, "seed")
             .select("doc_id", "start", "item_id", "part").distinct())
    both = (pairs.join(found.select("doc_id", "start", F.col("words").alias("text_words")), ["doc_id", "start"])
            .join(parts.select("item_id", "part", "words"), ["item_id", "part"])
            .select("doc_id", "item_id", "words", "text_words"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            items, texts = ([x.values.to_numpy() for x in whole.column(c)] for c in ("words", "text_words"))
            near = [i for i, pair in enumerate(zip(items, texts)) if can_reach(least, *pair)]
            near.sort(key=lambda i: len(texts[i]))  # texts aligned together are padded to the longest
            for at in range(0, len(near), 256):
                rows = np.array(near[at:at + 256])
                score = align([items[i] for i in rows], [texts[i] for i in rows])
                keep = pa.array(rows[score >= least])
                yield pa.RecordBatch.from_arrays(
                    [whole.column("doc_id").take(keep), whole.column("item_id").take(keep), pa.array(score[score >= least])],
                    ["doc_id", "item_id", "score"])

    types = [f"{c} {both.schema[c].dataType.simpleString()}" for c in ("doc_id", "item_id")]
    return both.mapInArrow(run, ", ".join([*types, "score double"])).groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains, with the alignment's score."""
    return leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``docs`` without a benchmark item, with all their columns."""
    found = leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
