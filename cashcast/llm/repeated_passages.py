"""Removes long passages that also occur earlier in the corpus, keeping the first copy.

Texts are UTF-8 bytes, and a position is a document's id and a byte offset, in that
order.  A byte goes if a string of ``length`` bytes that covers it also starts at an earlier
position; strings never cross documents and are judged on the input.

This is the test "longest previous factor of at least ``length``".  In suffix order, the
suffixes that share their first ``length`` bytes are neighbours, and the neighbour with the
next smaller position is the earlier match, if there is one.  Sorting all suffixes of a
large corpus is neither possible in one task nor needed, so three steps narrow them down:

1. Every string of ``length`` bytes has an anchor, the grain of ``GRAIN`` bytes in it with the
   smallest hash, so equal strings have equal anchors.  Neighbouring strings with one
   anchor form a segment.  Segments meet by anchor; of equal segments, all but the first
   go, and an anchor that occurs once is done with.
2. Where different segments share an anchor, their suffixes are put in order and each is
   tested as above.  Anchors with more than ``crowd`` segments, as at the edges of a popular
   passage, spread their suffixes over the cluster by the suffixes' own hashes.
3. The bytes are cut from each document.

Blocks of documents first settle what repeats within them, so each sends one row per key
at most, however often it repeats.

A null text is empty.  Equal texts with one id count as one document.  Documents without an id,
and those whose id also stands for another text, lose nothing and count nowhere as an earlier copy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.llm.common import blocks, read_table, stored, whole_groups

GRAIN = 24
BLOCK = 1_500_000
_BITS = 21  # of a place in a block
_ODD = np.uint64(0x9E3779B97F4A7C15)

# What becomes of a span: it is removed, its suffixes are tested, it still waits for equal
# ones elsewhere, or it only counts how many segments share its anchor.
REMOVED, TESTED, WAITING, COUNT = range(4)
_SPANS = "kind byte, anchor long, segment long, doc_id long, start long, n int, route long"


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse (modulo 2^64), and a random number for each byte value."""
    base, inverse = int(_ODD), pow(int(_ODD), -1, 1 << 64)
    powers = []
    for x in (base, inverse):
        p = np.full(1 << _BITS, x, np.uint64)
        p[0] = 1
        powers.append(np.cumprod(p, dtype=np.uint64))
    return *powers, np.random.default_rng(5).integers(0, 1 << 64, 256, dtype=np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x * np.uint64(0xD6E8FEB86659FD93)


class Block:
    """The bytes of several pieces of text, with hashes of any part in constant time."""

    def __init__(self, pieces: list[bytes]):
        power, self.inverse, values = _tables()
        self.ends = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64)
        raw = np.frombuffer(b"".join(pieces), np.uint8)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(values[raw] * power[:len(raw)], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def segments(self, length: int) -> tuple[np.ndarray, ...]:
        """Anchor hash, segment hash, piece, offset in the piece and number of strings of each segment."""
        n = int(self.ends[-1]) - length + 1
        if n < 1:
            return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
        grains = _mix((self.sums[GRAIN:] - self.sums[:-GRAIN]) * self.inverse[:len(self.sums) - GRAIN])
        place = np.uint64((1 << _BITS) - 1)
        low = (grains & ~place) | np.arange(len(grains), dtype=np.uint64)
        width, span = length - GRAIN + 1, 1
        while 2 * span <= width:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        if width > span:
            low = np.minimum(low[:span - width], low[width - span:])
        anchor = (low & place).astype(np.int64)
        piece = np.repeat(np.arange(len(self.ends) - 1, dtype=np.int32), np.diff(self.ends))
        inside = piece[:n] == piece[length - 1:]
        change = (anchor[1:] != anchor[:-1]) | (piece[1:n] != piece[:n - 1])
        first = np.flatnonzero(inside & np.r_[True, change | ~inside[:-1]])
        last = np.flatnonzero(inside & np.r_[change | ~inside[1:], True])
        shape = (anchor[first] - first) * 1024 + (last - first)
        segment = _mix(self.hashes(first, last + length) + shape.astype(np.uint64) * _ODD)
        return grains[anchor[first]], segment, piece[first], first - self.ends[piece[first]], last - first + 1


def _pieces(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[list[tuple[int, int, bytes, list | None]]]:
    """Blocks of (document, offset, bytes, spans); longer texts come in overlapping pieces that share no string."""
    block, size = [], 0
    for b in batches:
        spans = b.column("spans") if "spans" in b.schema.names else [None] * b.num_rows
        for doc, text, own in zip(b.column("doc_id").to_pylist(), b.column("text"), spans):
            text, own = text.as_py() or b"", None if own is None else own.as_py()
            for a in range(0, max(1, len(text) - length + 1), BLOCK):
                piece = text[a:a + BLOCK + length - 1]
                if size + len(piece) > BLOCK + length and block:
                    yield block
                    block, size = [], 0
                part = own and [s for s in own if a <= s["start"] < a + BLOCK]
                block.append((doc, a, piece, part))
                size += len(piece)
    if block:
        yield block


def _repeats(keys: list[np.ndarray], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by keys and position, and whether each row there has an equal one before it.

    Rows with equal keys stand together, smaller positions first, so the row before is the
    one with the previous smaller position.
    """
    order = np.lexsort((start, doc, *keys[::-1]))
    same = np.ones(max(0, len(order) - 1), bool)
    for k in keys:
        same &= k[order[1:]] == k[order[:-1]]
    new = np.flatnonzero(np.r_[np.ones(min(1, len(order)), bool), ~same])
    head = order[np.repeat(new, np.diff(np.r_[new, len(order)]))]  # the first of the equal ones
    return order, (doc[order] != doc[head]) | (start[order] != start[head])


def _rows(kind, anchor, segment, doc, start, n, route) -> pa.RecordBatch:
    size = len(doc)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.broadcast_to(np.asarray(kind, np.int8), size)), pa.array(anchor.view(np.int64)),
         pa.array(segment.view(np.int64)), pa.array(doc.astype(np.int64)), pa.array(start.astype(np.int64)),
         pa.array(n.astype(np.int32)), pa.array(route.view(np.int64))],
        ["kind", "anchor", "segment", "doc_id", "start", "n", "route"])


def _find_segments(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _pieces(batches, length):
            anchor, segment, piece, start, n = Block([p for _, _, p, _ in block]).segments(length)
            doc = np.array([d for d, _, _, _ in block], np.int64)[piece]
            start = start + np.array([a for _, a, _, _ in block], np.int64)[piece]
            order, repeat = _repeats([anchor, segment], doc, start)
            anchor, segment, doc, start, n = (x[order] for x in (anchor, segment, doc, start, n))
            group = np.cumsum(np.r_[np.zeros(min(1, len(anchor)), int), anchor[1:] != anchor[:-1]])
            different = np.r_[np.ones(min(1, len(anchor)), bool), (segment[1:] != segment[:-1]) | (anchor[1:] != anchor[:-1])]
            several = np.bincount(group[different], minlength=1)
            contested = several[group] > 1 if len(group) else np.zeros(0, bool)
            kind = np.where(repeat, REMOVED, np.where(contested, TESTED, WAITING))
            spread = _mix(segment + start.astype(np.uint64) * _ODD + doc.astype(np.uint64))
            keep = repeat | different
            yield _rows(kind[keep], anchor[keep], segment[keep], doc[keep], start[keep], n[keep],
                        np.where(kind == WAITING, anchor, spread)[keep])
            one = different & contested & np.r_[np.ones(min(1, len(anchor)), bool), anchor[1:] != anchor[:-1]]
            yield _rows(COUNT, anchor[one], segment[one], doc[one], start[one], several[group[one]], anchor[one])
    return run


def _settle_segments(crowd: int):
    """Equal segments of different blocks; the rows left are removed, tested, or (COUNT) name a crowded anchor."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches, "route"):
            kind, doc, start, n = (t[k].to_numpy() for k in ("kind", "doc_id", "start", "n"))
            anchor, segment, route = (t[k].to_numpy().view(np.uint64) for k in ("anchor", "segment", "route"))
            done = kind <= TESTED
            yield _rows(kind[done], *(x[done] for x in (anchor, segment, doc, start, n, route)))
            at = np.flatnonzero(~done)
            order, repeat = _repeats([anchor[at], (kind[at] == COUNT).astype(np.uint64), segment[at]], doc[at], start[at])
            at = at[order]
            a, s, count = anchor[at], segment[at], kind[at] == COUNT
            group = np.cumsum(np.r_[np.zeros(min(1, len(a)), int), a[1:] != a[:-1]])
            head = np.r_[np.ones(min(1, len(a)), bool), (a[1:] != a[:-1]) | (s[1:] != s[:-1]) | (count[1:] != count[:-1])]
            members = np.bincount(group, np.where(count, n[at], head), minlength=1)
            test = ~count & ~repeat & (members[group] > 1) if len(a) else np.zeros(0, bool)
            gone = ~count & repeat
            for k, m in ((REMOVED, gone), (TESTED, test)):
                yield _rows(k, *(x[at[m]] for x in (anchor, segment, doc, start, n, route)))
            full = np.flatnonzero(np.r_[np.ones(min(1, len(a)), bool), a[1:] != a[:-1]])
            full = at[full[members[group[full]] > crowd]] if len(a) else at
            yield _rows(COUNT, *(x[full] for x in (anchor, segment, doc, start, n, route)))
    return run


_SUFFIXES = "key long, text binary, doc_id long, start long, n int, removed boolean"


def _suffix_rows(key, text, doc, start, n, removed) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(key, pa.int64()), pa.array(text, pa.binary()), pa.array(doc, pa.int64()), pa.array(start, pa.int64()),
         pa.array(n, pa.int32()), pa.array(np.broadcast_to(removed, len(doc)))],
        ["key", "text", "doc_id", "start", "n", "removed"])


def _send_suffixes(length: int):
    """The bytes of each span to test, by anchor; for crowded anchors one row per suffix, by its hash."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _pieces(batches, length):
            calm = [(s["anchor"], p[s["start"] - a:s["start"] - a + s["n"] + length - 1], d, s["start"], s["n"])
                    for d, a, p, spans in block for s in spans or () if not s["crowded"]]
            yield _suffix_rows(*(map(list, zip(*calm)) if calm else [[]] * 5), False)
            rest = [(i, s["start"] - a, s["n"]) for i, (_, a, _, spans) in enumerate(block)
                    for s in spans or () if s["crowded"]]
            if not rest:
                continue
            piece, start, n = np.array(rest, np.int64).T
            whole = Block([p for _, _, p, _ in block])
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            piece, start = np.repeat(piece, n), np.repeat(start, n) + step
            at = start + whole.ends[piece]
            key = _mix(whole.hashes(at, at + length))
            doc = np.array([d for d, _, _, _ in block], np.int64)[piece]
            start = start + np.array([a for _, a, _, _ in block], np.int64)[piece]
            order, repeat = _repeats([key], doc, start)
            key, doc, start = key[order], doc[order], start[order]
            first = np.r_[True, key[1:] != key[:-1]]
            for keep, removed in ((first, False), (repeat, True)):
                # Removed suffixes need no company; their places spread them.
                to = _mix(doc[keep].astype(np.uint64) * _ODD + start[keep].astype(np.uint64)) if removed else key[keep]
                yield _suffix_rows(to.view(np.int64), [None] * int(keep.sum()), doc[keep], start[keep],
                                   np.ones(int(keep.sum()), np.int32), removed)
    return run


def _test_suffixes(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            removed = table["removed"].to_numpy()
            doc, start, n = (table[k].to_numpy() for k in ("doc_id", "start", "n"))
            out = [(doc[removed], start[removed])]
            table, doc, start, n = table.filter(pa.array(~removed)), doc[~removed], start[~removed], n[~removed]
            texts, key = table["text"].to_pylist(), table["key"].to_numpy().view(np.uint64)
            sizes = np.cumsum([len(t or b"") for t in texts])
            bare = np.array([t is None for t in texts], bool)
            for a, z in _ranges(key, sizes):
                block = Block([t or b"" for t in texts[a:z]])
                m = np.where(bare[a:z], 0, n[a:z])
                row = np.repeat(np.arange(a, z), m)
                step = np.arange(m.sum()) - np.repeat(np.cumsum(m) - m, m)
                at = block.ends[row - a] + step
                own = np.flatnonzero(bare[a:z]) + a
                suffix = np.concatenate([_mix(block.hashes(at, at + length)), key[own]])
                d, s = np.concatenate([doc[row], doc[own]]), np.concatenate([start[row] + step, start[own]])
                order, repeat = _repeats([suffix], d, s)
                out.append((d[order][repeat], s[order][repeat]))
            d, s = (np.concatenate(x) for x in zip(*out))
            order = np.lexsort((s, d))
            d, s = d[order], s[order]
            new = np.flatnonzero(np.r_[np.ones(min(1, len(d)), bool), (d[1:] != d[:-1]) | (s[1:] > s[:-1] + 1)])
            last = np.r_[new[1:], len(d)][:len(new)] - 1
            yield pa.RecordBatch.from_arrays([pa.array(d[new]), pa.array(s[new]), pa.array((s[last] - s[new] + 1).astype(np.int32))],
                                             ["doc_id", "start", "n"])
    return run


def _ranges(key: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of whole keys with about BLOCK bytes of text each."""
    cuts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, int)
    a = 0
    while a < len(key):
        end = int(np.searchsorted(sizes, (sizes[a - 1] if a else 0) + BLOCK, "right"))
        later = cuts[cuts > a]
        inside = later[later <= end]
        z = int(inside[-1]) if len(inside) and end < len(key) else int(later[0]) if len(later) and end < len(key) else len(key)
        yield a, z
        a = z


def repeated_spans(docs: DataFrame, length: int = 100, crowd: int = 2000) -> DataFrame:
    """``doc_id``, ``start`` and ``n``: runs of ``n`` strings of ``length`` bytes that also start earlier.

    ``docs`` has ``doc_id`` (long, not null) and ``text`` (binary).
    """
    if not GRAIN <= length <= 1000:
        raise ValueError(f"the length must be between {GRAIN} and 1000 bytes")
    crowd = min(crowd, (1 << _BITS) // (2 * length))  # the segments of one anchor fit into a block
    found = stored(docs.mapInArrow(_find_segments(length), _SPANS).repartition("route").sortWithinPartitions("route")
                   .mapInArrow(_settle_segments(crowd), _SPANS), "repeated-segments")
    crowded = found.where(F.col("kind") == COUNT).select("anchor", F.lit(True).alias("crowded"))
    tested = (found.where(F.col("kind") == TESTED).join(crowded, "anchor", "left")
              .groupBy("doc_id").agg(F.collect_list(F.struct(
                  "start", "n", "anchor", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("spans")))
    tests = (docs.join(tested, "doc_id").mapInArrow(_send_suffixes(length), _SUFFIXES)
             .repartition("key").sortWithinPartitions("key").mapInArrow(_test_suffixes(length), "doc_id long, start long, n int"))
    return found.where(F.col("kind") == REMOVED).select("doc_id", "start", "n").union(tests)


def _cut(text: bytes, spans: list[dict] | None, length: int) -> tuple[bytes, int, int]:
    """What is left of ``text``, and the number of bytes and of runs removed."""
    kept, at, removed, runs = [], 0, 0, 0
    for s in sorted(spans or (), key=lambda s: s["start"]):
        a, z = s["start"], min(s["start"] + s["n"] + length - 1, len(text))
        runs += a > at or not runs
        if a > at:
            kept.append(text[at:a])
        removed += max(0, z - max(a, at))
        at = max(at, z)
    return b"".join([*kept, text[at:]]), removed, runs


def cut_texts(docs: DataFrame, length: int = 100, crowd: int = 2000) -> DataFrame:
    """What is left of every text of ``docs`` (``kept``, binary), with ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``row`` holds all columns of ``docs`` but ``text``, under their own names.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                       F.struct(*others).alias("row"))
    known, nameless = rows.where(F.col("doc_id").isNotNull()), rows.where(F.col("doc_id").isNull())
    repeated = stored(known.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if not repeated.isEmpty():
        text_hash = F.xxhash64(F.coalesce("text", F.lit(b"")))
        unclear = (known.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
                   .agg(F.min(text_hash).alias("a"), F.max(text_hash).alias("b")).where("a != b").select("doc_id"))
        nameless = nameless.unionByName(known.join(unclear, "doc_id", "left_semi"))
        known = known.join(unclear, "doc_id", "left_anti")
    spans = repeated_spans(known, length, crowd).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    nameless = nameless.withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "text", 16_000_000):
            texts = [t.as_py() or b"" for t in b.column("text")]
            kept, removed, runs = zip(*(_cut(t, s.as_py(), length) for t, s in zip(texts, b.column("spans"))))
            yield pa.RecordBatch.from_arrays(
                [b.column("row"), pa.array(kept, pa.binary()), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                ["row", "kept", "n_bytes", "n_removed", "n_spans"])

    return known.join(spans, "doc_id", "left").unionByName(nameless).mapInArrow(
        run, f"row {rows.schema['row'].dataType.simpleString()}, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, the bytes and runs removed, and the SHA-256 of what is left."""
    return cut_texts(read_table(spark, data_dir, "documents")).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _readable(kept: pd.Series) -> pd.Series:
    return kept.map(lambda b: b.decode("utf-8", "ignore"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with later copies of passages cut from the texts and ``n_chars`` counted anew.

    Bytes of a character that was cut in two are dropped; a null text becomes empty.
    """
    cut = cut_texts(docs).withColumn("text", F.pandas_udf(_readable, "string")("kept"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))
