"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.llm.common import stored


def _forest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links that one task holds by a star per component: from each node to the smallest."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.get(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    for b in batches:
        for x, y in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
            x, y = root(x), root(y)
            parent[max(x, y)] = min(x, y)
        if len(parent) > 2_000_000:  # memory stays bounded; what is passed on keeps all connections
            yield _stars(parent, root)
            parent.clear()
    yield _stars(parent, root)


def _stars(parent: dict[int, int], root) -> pa.RecordBatch:
    pairs = [(x, r) for x in list(parent) if (r := root(x)) != x]
    return pa.RecordBatch.from_arrays([pa.array([x for x, _ in pairs], pa.int64()),
                                       pa.array([r for _, r in pairs], pa.int64())], ["a", "b"])


def _with_lowest(edges: DataFrame, parts: int = 64) -> DataFrame:
    """``edges`` with ``low``, the smallest ``b`` of each ``a``.

    A node may have a large share of all links, so a node's links are spread over ``parts``
    parts; only one row of each part is brought together.
    """
    spread = edges.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(parts)))
    lowest = spread.groupBy("a", "part").agg(F.min("b").alias("low")).withColumn(
        "low", F.min("low").over(Window.partitionBy("a")))
    return spread.join(lowest, ["a", "part"]).select("a", "b", "low")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node in ``links`` (``a``, ``b``: long).

    Tasks first reduce the links they hold.  Then every node's larger neighbours are tied
    to its smallest one, and every node's smaller neighbours to their smallest, in turn,
    until nothing changes; the number of turns grows with the logarithm of the longest
    chain.  Each turn writes its links to the shared folder.
    """
    edges = stored(links.mapInArrow(_forest, "a long, b long"), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _with_lowest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        down = large.where("a != b").distinct()
        small = _with_lowest(down).select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct())
