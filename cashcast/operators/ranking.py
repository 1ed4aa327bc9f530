"""Positions in a long order, found without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_position(rows: DataFrame, name: str, within: Sequence[str], first: str, then: str,
                  descending: bool = False) -> DataFrame:
    """Add each row's place, from 1, among the rows with equal ``within`` columns (nulls are equal).

    The order is ``first`` (nulls last), then ``then``.  A place is the number of rows with an
    earlier ``first``, taken from counts per value, plus the row's place among its equals, so
    a task sorts at most the rows that share one value of ``first``.
    """
    keys = [*within, first]
    order = F.desc_nulls_last(first) if descending else F.asc_nulls_last(first)
    earlier = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    counts = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
              .select(*[F.col(k).alias(f"_{k}") for k in keys],
                      F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    placed = rows.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(then)))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return placed.join(counts, same).select(*rows.columns, (F.col("_before") + F.col("_place")).cast("int").alias(name))
