"""Days-to-pay buckets: the class the model predicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cashcast.constants import BUCKET_EDGES


def edges_array(edges: Sequence[int] = BUCKET_EDGES) -> Column:
    return F.array(*[F.lit(int(e)) for e in edges])


def days_bucket(days: Column | str, edges: Sequence[int] = BUCKET_EDGES) -> Column:
    """Smallest edge >= ``days``; null when ``days`` is null, negative or above the last edge."""
    d = F.col(days) if isinstance(days, str) else days
    # A chain of CASE branches stays inside whole-stage codegen.
    expr = F.when(d < 0, F.lit(None).cast("int"))
    for e in edges:
        expr = expr.when(d <= e, F.lit(int(e)))
    return expr.otherwise(F.lit(None).cast("int"))


def bucket_index(days: Column | str, edges: Sequence[int] = BUCKET_EDGES) -> Column:
    """Position (from 0) of :func:`days_bucket` in ``edges``; null with it."""
    d = F.col(days) if isinstance(days, str) else days
    expr = F.when(d < 0, F.lit(None).cast("int"))
    for i, e in enumerate(edges):
        expr = expr.when(d <= e, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))
