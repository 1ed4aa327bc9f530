"""Expressions over distribution arrays: validity, cumulative sums and quantiles.

A forecast is an ``array<double>`` of bucket probabilities (``pmf``).  All work
here is done with Spark's higher-order functions, so it runs in the JVM on each
row without any Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cashcast.constants import BUCKET_EDGES, N_BUCKETS, QUANTILE_LEVELS


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def has_bad_entry(arr: Column | str, allow_infinite: bool = False) -> Column:
    """True when an entry is null or NaN (or infinite unless ``allow_infinite``)."""
    if allow_infinite:
        return F.exists(_c(arr), lambda x: x.isNull() | F.isnan(x))
    return F.exists(_c(arr), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def is_valid_pmf(pmf: Column | str, width: int = N_BUCKETS) -> Column:
    """A usable forecast: not null, exactly ``width`` entries, none null or NaN."""
    p = _c(pmf)
    return (p.isNotNull() & (F.size(p) == width)
            & ~F.exists(p, lambda x: x.isNull() | F.isnan(x)))


def invalid_reason(arr: Column | str, width: int) -> Column:
    """First failing check of a stored array, or null when it is valid."""
    a = _c(arr)
    return (F.when(a.isNull(), F.lit("null_array"))
            .when(F.size(a) != width, F.lit("wrong_width"))
            .when(has_bad_entry(a), F.lit("not_finite")))


def cumulative(pmf: Column | str) -> Column:
    """Prefix sums of each row, added left to right like a running total.

    One ``aggregate`` pass appends each running sum, so every prefix sum is formed
    in the same order as a sequential cumulative sum.
    """
    p = _c(pmf)
    grown = F.aggregate(p, F.array(F.lit(0.0).cast("double")),
                        lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)))
    return F.when(p.isNotNull(), F.slice(grown, 2, F.size(p)))


def quantile_indexes(cdf: Column | str, levels: Sequence[float] = QUANTILE_LEVELS) -> Column:
    """Per level, the index of the first bucket whose cdf is strictly above it (0 if none).

    Pass a column name: an expression would be repeated once per level.
    """
    c = _c(cdf)

    def first_above(q: float) -> Column:
        # transform() reads a two-argument lambda as (element, index), so bind q here.
        above = F.transform(c, lambda x: x > F.lit(q))
        return F.greatest(F.array_position(above, True) - 1, F.lit(0)).cast("int")

    return F.array(*[first_above(q) for q in levels])


def index_to_edge(indexes: Column | str, edges: Sequence[int] = BUCKET_EDGES) -> Column:
    """Map bucket indexes to their upper edges in days."""
    e = F.array(*[F.lit(int(x)) for x in edges])
    return F.transform(_c(indexes), lambda i: F.element_at(e, i + 1))


def with_quantile_days(df, pmf: str, out: str, levels: Sequence[float] = QUANTILE_LEVELS,
                       edges: Sequence[int] = BUCKET_EDGES, cdf: str = "_cdf"):
    """Add ``out``: quantile days of ``pmf``.

    The running sums go into a column of their own first, so each level reads them
    instead of recomputing them."""
    keep = cdf in df.columns
    step = df if keep else df.withColumn(cdf, cumulative(pmf))
    step = step.withColumn(out, quantile_days(cdf, levels, edges))
    return step if keep else step.drop(cdf)


def quantile_days(cdf: Column | str, levels: Sequence[float] = QUANTILE_LEVELS,
                  edges: Sequence[int] = BUCKET_EDGES) -> Column:
    """Per level, the upper edge (days) of the first bucket whose cdf exceeds the level."""
    return index_to_edge(quantile_indexes(cdf, levels), edges)


def pad_pmf(probabilities: Column | str, width: int = N_BUCKETS) -> Column:
    """Pad a probability array with zeros to ``width`` entries (classes unseen in training)."""
    p = _c(probabilities)
    return F.concat(p, F.array_repeat(F.lit(0.0), F.greatest(F.lit(width) - F.size(p), F.lit(0))))


def given_unpaid(pmf: Column | str, days: Column, edges: Sequence[int] = BUCKET_EDGES) -> Column:
    """``pmf`` of an invoice known to be unpaid ``days`` after its issue.

    Buckets up to that day get 0 and the others share their sum; if that is 0, the last bucket gets 1.
    """
    e = F.array(*[F.lit(int(x)) for x in edges])
    left = F.zip_with(_c(pmf), e, lambda p, edge: F.when(edge > days, p).otherwise(F.lit(0.0)))
    total = F.aggregate(left, F.lit(0.0), lambda acc, x: acc + x)
    last = F.array(*[F.lit(0.0)] * (len(edges) - 1), F.lit(1.0))
    return F.when(total > 0, F.transform(left, lambda x: x / total)).otherwise(last)
