"""Stores rows so that a filter on any of several columns reads a small part of them.

Each column is cut into ranges with about equal numbers of rows, and a row gets the number of its
range in each.  Taking the numbers' bits in turn, the highest of every column first, gives one
order in which neighbours are close in all columns at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 6  # 64 ranges per column
LEAST_PARTS = 80
ROWS_PER_PART = 500_000


def _as_number(df: DataFrame, column: str) -> Column:
    return F.unix_date(column) if df.schema[column].dataType.typeName() == "date" else F.col(column)


def _range_of(value: Column, limits: Sequence, first: int = 0) -> Column:
    """How many of the ascending ``limits`` lie below ``value``, found by halving; 0 for null."""
    if not limits:
        return F.lit(first)
    half = len(limits) // 2
    return F.when(value > limits[half], _range_of(value, limits[half + 1:], first + half + 1)).otherwise(
        _range_of(value, limits[:half], first))


def z_value(df: DataFrame, columns: Sequence[str]) -> Column:
    """The place of a row in the common order of ``columns`` (numbers or dates)."""
    levels = [i / 2**BITS for i in range(1, 2**BITS)]
    row = df.agg(*[F.percentile_approx(_as_number(df, c), levels, 1000) for c in columns]).first()
    ranges = [_range_of(_as_number(df, c), sorted(set(limits or []))) for c, limits in zip(columns, row)]
    bits = [F.shiftleft(F.shiftright(r, bit).bitwiseAND(1), bit * len(columns) + i)
            for i, r in enumerate(ranges) for bit in range(BITS)]
    return sum(bits[1:], bits[0])


def in_parts(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """``df`` with ``part``, the number of a range of the common order; each part is one partition."""
    parts = max(LEAST_PARTS, -(-df.count() // ROWS_PER_PART))
    return (df.withColumn("_z", z_value(df, columns)).repartitionByRange(parts, "_z", key)
            .withColumn("part", F.spark_partition_id()).drop("_z"))
