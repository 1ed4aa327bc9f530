"""Compares a set of query vectors with all vectors, tile by tile.

A tile is a shard of the vectors together with a block of the queries.  Both have a bounded
size, so a tile fits into one task however large the tables are.  What the tiles find is
merged by Spark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.llm.common import stored

QUERIES_PER_BLOCK = 65_536


def one_row_per_id(vectors: DataFrame, id_column: str, vector_column: str, *others: str) -> DataFrame:
    """The usable vectors as ``id``, the ``others`` and ``vector`` (doubles), stored for several readers.

    Rows take part if the id, the ``others`` and the vector are not null and all components are
    finite numbers.  Of rows that share an id, the least by ``others`` and vector counts.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is greater than infinity
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), *others,
                           F.col(vector_column).cast("array<double>").alias("vector"))
            .dropna(subset=["id", "vector", *others]).where(finite))
    return stored(rows.groupBy("id").agg(F.min(F.struct(*others, "vector")).alias("row")).select("id", "row.*"),
                  "vectors")


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """The number of vectors and the length of the longest."""
    n, width = vectors.agg(F.count("id"), F.max(F.size("vector"))).first()
    return n, width or 0


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The lists of a column as rows of ``width`` doubles, cut or filled with zeros where they differ."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), max(width, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(out[:, :width])


def shard(rows_per_shard: int, n: int) -> tuple[int, F.Column]:
    """How many shards ``n`` rows need, and the shard of an ``id``."""
    shards = -(-n // rows_per_shard) or 1
    return shards, F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")


def tiled(rows: DataFrame, shards: int, queries: DataFrame, n_queries: int) -> DataFrame:
    """Every tile in one partition: the rows of its shard (column ``shard``) first, then its queries."""
    blocks, block = shard(QUERIES_PER_BLOCK, n_queries)
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    left = rows.select("*", every_block.alias("block"), F.lit(False).alias("asks"))
    right = queries.select("*", every_shard.alias("shard"), block.alias("block"), F.lit(True).alias("asks"))
    return (left.unionByName(right, allowMissingColumns=True)
            .withColumn("tile", F.col("shard") * blocks + F.col("block")).drop("shard", "block")
            .repartitionById(shards * blocks, "tile").sortWithinPartitions("tile", "asks", "id"))


def tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.Table]]:
    """The rows of each tile with a part of its queries at a time.

    As long as a tile lasts, its rows come as the same object.
    """
    tile, parts, rows = None, [], None
    for batch in batches:
        state = batch["tile"].to_numpy() * 2 + batch["asks"].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(state)) + 1).tolist(), len(state)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if state[a] // 2 != tile:
                tile, parts, rows = state[a] // 2, [], None
            part = pa.Table.from_batches([batch.slice(a, b - a)])
            if not state[a] % 2:
                parts.append(part)
            elif parts:
                rows = pa.concat_tables(parts) if rows is None else rows
                yield rows, part


def best(group: np.ndarray, score: np.ndarray, row: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores of each group, ties to the smaller ``row``; groups in order."""
    order = np.lexsort((row, -score, group))
    group = group[order]
    return order[np.arange(len(group)) - np.searchsorted(group, group) < most]
