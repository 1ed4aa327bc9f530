"""Mines hard negatives: rows of another label that are almost as near to an anchor as its positives.

Vectors are scaled and rounded down to integers, so that scores are exact and equal on every
machine.  Tiles of anchors and candidates are multiplied by Strassen's method: seven products
of half the size in place of eight, again and again, on 64-bit integers with zeros added where
a side is odd.  A first pass keeps the best positives of each anchor.  They set the windows of
scores in which a second pass looks for negatives.  In both, a tile keeps only the best few of
each anchor or window, and these merge across tiles.

Rows without id, label or vector, or with a component that is null or not finite, take no
part.  Rows that share an id count once.  Shorter vectors end in zeros.  An anchor without
positives, or an empty table, gives no rows.  Scores are exact as long as they fit into 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.llm.tiles import best, count_and_width, matrix, one_row_per_id, shard, tiled, tiles

ROWS_PER_SHARD = 65_536
ANCHORS, CANDIDATES = 512, 4096  # sides of the products within a tile
LEAF = 16  # Strassen's method stops where a side is this short


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two integer matrices by Strassen's method."""
    if min(*a.shape, b.shape[1]) <= LEAF:
        return _leaf(a, b)
    rows, inner, columns = (-(-n // 2) for n in (*a.shape, b.shape[1]))
    a11, a12, a21, a22 = _quarters(a, rows, inner)
    b11, b12, b21, b22 = _quarters(b, inner, columns)
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    out = np.empty((2 * rows, 2 * columns), np.int64)
    out[:rows, :columns] = m1 + m4 - m5 + m7
    out[:rows, columns:] = m3 + m5
    out[rows:, :columns] = m2 + m4
    out[rows:, columns:] = m1 - m2 + m3 + m6
    return out[:a.shape[0], :b.shape[1]]


def _quarters(x: np.ndarray, rows: int, columns: int) -> list[np.ndarray]:
    if x.shape != (2 * rows, 2 * columns):
        x = np.pad(x, [(0, 2 * rows - x.shape[0]), (0, 2 * columns - x.shape[1])])
    return [x[:rows, :columns], x[:rows, columns:], x[rows:, :columns], x[rows:, columns:]]


def _leaf(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A plain product; in doubles where every sum is an integer that they hold exactly."""
    if not a.size or not b.size:
        return np.zeros((a.shape[0], b.shape[1]), np.int64)
    largest = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
    if 0 <= largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def _integers(table: pa.Table, width: int, scale: int) -> np.ndarray:
    return np.floor(matrix(table["vector"], width) * scale).astype(np.int64)


def _products(anchors: np.ndarray, candidates: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """The products of all anchors and candidates in parts, with the first anchor and candidate of each."""
    for i in range(0, len(anchors), ANCHORS):
        for j in range(0, len(candidates), CANDIDATES):
            yield i, j, multiply(anchors[i:i + ANCHORS], candidates[j:j + CANDIDATES].T)


def _positives(anchors: pa.Table, rows: pa.Table, width: int, scale: int, most: int) -> pa.RecordBatch:
    """The best rows of its own label for each anchor in a tile."""
    found = [np.zeros((3, 0), np.int64)]
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    anchor_ids, anchor_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    a, c = _integers(anchors, width, scale), _integers(rows, width, scale)
    for label in np.unique(anchor_labels):
        mine, theirs = np.flatnonzero(anchor_labels == label), np.flatnonzero(labels == label)
        for i, j, scores in _products(a[mine], c[theirs]):
            ask, candidate = mine[i:i + ANCHORS], theirs[j:j + CANDIDATES]
            k = min(most + 1, len(candidate))  # one more, as the anchor itself may be among them
            limit = np.partition(scores, len(candidate) - k, axis=1)[:, len(candidate) - k]
            x, y = np.nonzero(scores >= limit[:, None])
            other = anchor_ids[ask[x]] != ids[candidate[y]]
            x, y = x[other], y[other]
            new = np.stack([anchor_ids[ask[x]], scores[x, y], ids[candidate[y]]])
            found.append(new[:, best(*new, most)])
    anchor, score, row = np.concatenate(found, axis=1)
    keep = best(anchor, score, row, most)
    return pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (anchor, row, score)],
                                      ["anchor_id", "positive_id", "positive_score"])


def _share(score: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` of each score, rounded down."""
    return percent * (score // 100) + percent * (score % 100) // 100


def _negatives(anchors: pa.Table, rows: pa.Table, width: int, scale: int, most: int,
               low: int, high: int) -> pa.RecordBatch:
    """The best rows of another label in the window of each anchor and positive in a tile."""
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    anchor_labels = anchors["label"].to_numpy()
    positives = anchors["positives"].combine_chunks()
    sizes = positives.value_lengths().to_numpy()
    flat = positives.flatten()
    slot = np.arange(sizes.max(initial=1)) < sizes[:, None]
    score = np.zeros(slot.shape, np.int64)
    score[slot] = flat.field("score").to_numpy()
    # A window's floor rises to its worst kept row once it has enough of them.
    floor = np.where(slot, -_share(-score, low), np.iinfo(np.int64).max)
    ceiling = np.where(slot, _share(score, high), np.iinfo(np.int64).min)
    held = np.zeros((3, 0), np.int64)  # window, score, row
    for i, j, scores in _products(_integers(anchors, width, scale), _integers(rows, width, scale)):
        some = slice(i, i + ANCHORS)
        x, y = np.nonzero((scores >= floor[some].min(axis=1)[:, None]) & (scores <= ceiling[some].max(axis=1)[:, None]))
        other = anchor_labels[i + x] != labels[j + y]
        x, y = x[other], y[other]
        value = scores[x, y]
        hit, window = np.nonzero((value[:, None] >= floor[i + x]) & (value[:, None] <= ceiling[i + x]))
        new = np.stack([(i + x[hit]) * slot.shape[1] + window, value[hit], ids[j + y[hit]]])
        held = np.concatenate([held, new], axis=1)
        held = held[:, best(*held, most)]
        full = np.flatnonzero(held[0, most - 1:] == held[0, :held.shape[1] - most + 1]) + most - 1
        floor.flat[held[0, full]] = held[1, full]
    place = np.zeros(slot.shape, np.int64)
    place[slot] = np.arange(len(flat))
    positive = place.flat[held[0]]
    return pa.RecordBatch.from_arrays(
        [pa.array(anchors["id"].to_numpy()[held[0] // slot.shape[1]]),
         pa.array(flat.field("id").to_numpy()[positive]), pa.array(held[2]),
         pa.array(flat.field("score").to_numpy()[positive]), pa.array(held[1])],
        ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def _ranked(found: DataFrame, keys: list[str], score: str, row: str, most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchor: F.Column, id_column: str = "vec_id", vector_column: str = "embedding",
                   positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256) -> DataFrame:
    """The ``negatives`` best rows of another label for each anchor and each of its ``positives``.

    ``anchor`` is a condition on ``id`` that picks the anchors.  A negative scores between ``low``
    and ``high`` percent of the positive.  Higher scores come first, then smaller ids.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.
    """
    rows = one_row_per_id(vectors, id_column, vector_column, "label")
    n, width = count_and_width(rows)
    shards, place = shard(ROWS_PER_SHARD, n)
    anchors = rows.where(anchor)
    n_anchors = anchors.count()
    sharded = rows.withColumn("shard", place)

    def find_positives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for candidates, asking in tiles(batches):
            yield _positives(asking, candidates, width, scale, positives)

    found = tiled(sharded, shards, anchors, n_anchors).mapInArrow(
        find_positives, "anchor_id long, positive_id long, positive_score long")
    windows = (_ranked(found, ["anchor_id"], "positive_score", "positive_id", positives)
               .groupBy(F.col("anchor_id").alias("id"))
               .agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score")))
                    .alias("positives")))

    def find_negatives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for candidates, asking in tiles(batches):
            yield _negatives(asking, candidates, width, scale, negatives, low, high)

    found = tiled(sharded, shards, anchors.join(windows, "id"), n_anchors).mapInArrow(
        find_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
