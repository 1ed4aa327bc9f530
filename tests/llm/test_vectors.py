"""Hard negatives and nearest neighbours against brute force, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cashcast.llm import hard_negatives, nearest, small_world, tiles

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, shard string"


def made_up(n: int, odd: bool = True) -> list[tuple]:
    """Random vectors with copies, and rows that take no part or are shorter than the others."""
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=6).astype(np.float32)], i % 3) for i in range(n)]
    if odd:
        rows += [(n + i, rows[5][1], i % 2) for i in range(40)] + [rows[7], rows[7]]
        rows += [(n + 50, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (n + 51, [float("nan")] * 6, 1), (n + 52, None, 1),
                 (n + 53, [float("-inf")] * 6, 2), (None, rows[0][1], 0), (n + 60, [2.0, 1.0], 1), (n + 61, [], 2),
                 (n + 62, [0.0] * 6, 0), (n + 63, rows[3][1], None)]
    return [(*r, "clash", "clash") for r in rows]


def usable(rows: list[tuple], labelled: bool) -> dict:
    out = {}
    for i, v, label, *_ in rows:
        if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v) and (label is not None or not labelled):
            out[i] = (np.array([*v, *[0.0] * (6 - len(v))]), label)
    return out


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (70, 17, 100), (65, 40, 64)])
def test_strassen_products_are_exact(shape):
    rng = np.random.default_rng(1)
    for size in (300, 2**28):  # the larger numbers need more than the 53 bits of a double
        a, b = (rng.integers(-size, size, s) for s in (shape[:2], shape[1:]))
        assert (hard_negatives.multiply(a, b) == a.astype(object) @ b.astype(object)).all()


def brute_negatives(rows: list[tuple], every: int) -> list[tuple]:
    known = {i: (np.floor(v * 256).astype(int), label) for i, (v, label) in sorted(usable(rows, True).items())}
    out = []
    for a in known:
        if a % every:
            continue
        near = sorted((-int(v @ known[a][0]), i) for i, (v, _) in known.items() if i != a)
        for p, positive in [x for x in near if known[x[1]][1] == known[a][1]][:5]:
            fit = [(n, i) for n, i in near if known[i][1] != known[a][1] and -50 * p <= -100 * n <= -95 * p][:3]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_SHARD", 60)
    monkeypatch.setattr(tiles, "QUERIES_PER_BLOCK", 12)
    rows = made_up(200)
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("id") % 5 == 0)
    expected = brute_negatives(rows, 5)
    assert len(expected) > 300
    assert sorted(map(tuple, got.collect())) == expected


def test_neighbours_of_odd_rows_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "ROWS_PER_SHARD", 100)
    monkeypatch.setattr(tiles, "QUERIES_PER_BLOCK", 12)
    rows = made_up(300)
    vectors = tiles.one_row_per_id(spark.createDataFrame(rows, SCHEMA).repartition(4), "vec_id", "embedding")
    vectors = vectors.where(F.exists("vector", lambda x: x != 0))
    got = nearest.search_index(nearest.build_index(vectors), vectors.where("id % 5 = 0"), most=7)
    known = {i: v for i, (v, _) in usable(rows, False).items() if v.any()}
    found: dict = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    expected = {q: [(i, round(float(known[i] @ known[q]), 9))
                    for i in sorted((i for i in known if i != q), key=lambda i: (-round(float(known[i] @ known[q]), 9), i))[:7]]
                for q in known if q % 5 == 0}
    assert found == expected  # shards this small are searched almost whole


def test_graph_recall_and_unequal_lengths():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 32)) * rng.uniform(0.5, 2, size=(3000, 1))
    points = small_world.equally_long(vectors)
    queries = np.column_stack([vectors[:200], np.zeros(200)]).astype(np.float32)
    nodes, _ = small_world.search(small_world.build(points, 16, 64), points, queries, 120)
    true = np.argsort(-(vectors[:200] @ vectors.T), axis=1)[:, :20]
    assert np.mean([len(set(a[:20]) & set(b)) / 20 for a, b in zip(nodes.tolist(), true.tolist())]) >= 0.9


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(empty, F.col("id") % 5 == 0).count() == 0
    rows = tiles.one_row_per_id(empty, "vec_id", "embedding")
    assert nearest.search_index(nearest.build_index(rows), rows).count() == 0


def test_job_returns_twenty_neighbours_of_each_query(spark, sf001):
    got = nearest.nearest_vectors(spark, sf001)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    per_query = got.groupBy("query_id").agg(F.count("*").alias("n"), F.countDistinct("vec_id").alias("d"), F.max("rank").alias("r"))
    assert {(r.n, r.d, r.r) for r in per_query.collect()} == {(20, 20, 20)}
    assert got.where("query_id % 20 != 0 or query_id = vec_id").isEmpty()
