"""Finds the nearest vectors of each query by inner product, with one small-world graph per shard.

``build_index`` deals all vectors over shards of bounded size and stores one row per shard: its
distinct vectors, the ids that share each of them, and the layers of its graph as flat arrays of
neighbours.  ``search_index`` sends each query through the graphs of all shards and merges what
they find.  The search is approximate: larger values of ``width`` find more of the true
neighbours and take longer.  Scores are exact inner products in doubles.

Rows without id or vector, with a component that is null or not finite, and vectors of zeros
take no part.  Rows that share an id count once.  Shorter vectors end in zeros.  Equal vectors
are one node of the graph, so copies neither crowd a search nor get lost.  An empty table gives
no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashcast.llm.common import read_table, stored
from cashcast.llm.small_world import BATCH, build, equally_long, search
from cashcast.llm.tiles import best, count_and_width, matrix, one_row_per_id, shard, tiled, tiles

ROWS_PER_SHARD = 16_384
DEGREE = 16
BUILD_WIDTH = 64
INDEX_SCHEMA = "shard int, id long, ids binary, starts binary, vectors binary, layers array<binary>"


def build_index(rows: DataFrame) -> DataFrame:
    """The stored graphs of all ``rows`` (``id``, ``vector``), one row per shard."""
    n, width = count_and_width(rows)
    shards, place = shard(ROWS_PER_SHARD, n)

    def graphs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A shard is a partition of its own, or shares one with other shards, in order.
        parts: list[pa.RecordBatch] = []
        for batch in batches:
            numbers = batch["shard"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for a, b in zip(cuts, cuts[1:]):
                if parts and a < b and parts[0]["shard"][0].as_py() != numbers[a]:
                    yield _graph(pa.Table.from_batches(parts), width)
                    parts = []
                if a < b:
                    parts.append(batch.slice(a, b - a))
        if parts:
            yield _graph(pa.Table.from_batches(parts), width)

    sharded = (rows.withColumn("shard", place).repartitionById(shards, "shard")
               .sortWithinPartitions("shard", F.xxhash64("id", F.lit(1))))
    return stored(sharded.mapInArrow(graphs, INDEX_SCHEMA), "vector-index")


def _graph(rows: pa.Table, width: int) -> pa.RecordBatch:
    ids = rows["id"].to_numpy()
    vectors, first, node = np.unique(matrix(rows["vector"], width), axis=0, return_index=True, return_inverse=True)
    # Nodes enter the graph in the order of the rows, which is random, not in that of their values.
    entry = np.argsort(first)
    node = np.argsort(entry)[node.ravel()]
    vectors = vectors[entry]
    order = np.lexsort((ids, node))
    starts = np.searchsorted(node[order], np.arange(len(vectors) + 1))
    layers = build(equally_long(vectors), DEGREE, BUILD_WIDTH)
    return pa.RecordBatch.from_pydict({
        "shard": pa.array([rows["shard"][0].as_py()], pa.int32()), "id": pa.array([0], pa.int64()),
        "ids": [ids[order].tobytes()], "starts": [starts.astype(np.int64).tobytes()],
        "vectors": [vectors.tobytes()], "layers": [[x.astype(np.int32).tobytes() for x in layers]]})


class _Shard:
    """A stored graph, ready for searches."""

    def __init__(self, row: pa.Table):
        get = {name: row[name][0].as_py() for name in ("ids", "starts", "vectors", "layers")}
        self.ids = np.frombuffer(get["ids"], np.int64)
        self.starts = np.frombuffer(get["starts"], np.int64)
        self.vectors = np.frombuffer(get["vectors"], np.float64).reshape(len(self.starts) - 1, -1)
        self.points = equally_long(self.vectors)
        self.layers = [np.frombuffer(x, np.int32).reshape(-1, 2 * DEGREE) for x in get["layers"]]

    def nearest(self, ids: np.ndarray, queries: np.ndarray, most: int, width: int) -> np.ndarray:
        """Query id, row id and score (three rows of a table) of the best ``most`` rows found for each query."""
        unit = queries / np.abs(queries).max(axis=1, keepdims=True)
        nodes, _ = search(self.layers, self.points, np.column_stack([unit, np.zeros(len(unit))]).astype(np.float32), width)
        query, slot = np.nonzero(nodes >= 0)
        node = nodes[query, slot]
        score = (self.vectors[node] * queries[query]).sum(axis=1)
        keep = best(query, score, node, most + 1)  # one more, as the query itself may be among them
        query, node, score = query[keep], node[keep], score[keep]
        # All rows that share a vector are equally near; the smallest ids come first.
        copies = np.minimum(self.starts[node + 1] - self.starts[node], most + 1)
        copy = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        row = self.ids[np.repeat(self.starts[node], copies) + copy]
        query, score = np.repeat(query, copies), np.repeat(score, copies)
        other = np.flatnonzero(row != ids[query])
        keep = other[best(query[other], score[other], row[other], most)]
        return ids[query[keep]], row[keep], score[keep]


def search_index(index: DataFrame, queries: DataFrame, most: int = 20, width: int | None = None) -> DataFrame:
    """The ``most`` nearest rows found for each of the ``queries`` (``id``, ``vector``), but not itself.

    Returns ``query_id``, ``rank`` (from 1, ties to the smaller id), ``vec_id`` and ``score``.
    Unless given, ``width`` follows from the number of shards: with many of them, each holds
    only a few of a query's neighbours, and a shorter search finds these.
    """
    n = queries.count()
    shards = index.count()
    width = width or 5 * most + 6 * most // max(shards, 1)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, rows = None, None
        for index_row, asking in tiles(batches):
            if index_row is not rows:
                rows, graph = index_row, _Shard(index_row)
            ids, vectors = asking["id"].to_numpy(), matrix(asking["vector"], graph.vectors.shape[1])
            for i in range(0, len(ids), BATCH):
                found = graph.nearest(ids[i:i + BATCH], vectors[i:i + BATCH], most, width)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    found = tiled(index, max(shards, 1), queries, n).mapInArrow(find, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    rows = one_row_per_id(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    rows = rows.where(F.exists("vector", lambda x: x != 0))
    return search_index(build_index(rows), rows.where("id % 20 = 0"))
