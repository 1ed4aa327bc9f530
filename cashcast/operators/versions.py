"""Current version of each invoice from a ledger of repeated loads.

The extract holds one row per load of an invoice version.  The current version
of an invoice is its row with the greatest ``loaded_at``; exact repeats of a row
count once, and an invoice whose greatest ``loaded_at`` holds two different rows
is a conflict: it has no current version and is quarantined instead.

Plan: two aggregates, no window.  The first groups by (invoice, load time)
and keeps the smallest and largest row of each load; min and max are combined
map-side, so copies of a row, however many, collapse before the shuffle.  The
second groups by invoice and keeps the greatest (load time, smallest row,
largest row); it too is combined map-side, so an invoice loaded a huge number
of times sends one partial row per map task rather than all its loads to one
task.  The two rows of the winning load are equal exactly when the invoice has
one distinct current row.  Conflicting loads are found by a semi-join of the
per-load summary with the conflicting invoices.

Where the conflicts are not asked for, one aggregate by invoice gives the current versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.sources.tables import LEDGER_COLUMNS

KEY = "unique_invoice_id"
_VALUE_COLUMNS = [c for c in LEDGER_COLUMNS if c != KEY]


def annotate_versions(raw: DataFrame, key: str = KEY, order: str = "loaded_at") -> DataFrame:
    """Summarise the loads: one row per ``(key, order)`` with its smallest and largest row.

    ``_lo`` and ``_hi`` are structs of every column but ``key`` (in input order);
    they are equal when all rows of that load are copies of one row.
    """
    values = [c for c in raw.columns if c != key]
    row = F.struct(*values)
    return raw.groupBy(key, order).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))


def _top_loads(annotated: DataFrame, key: str, order: str) -> DataFrame:
    """Per key, the summary of its greatest ``order`` (null when every load time is null)."""
    top = F.max(F.struct(F.col(order).alias("at"), "_lo", "_hi")).alias("_t")
    return (annotated.groupBy(key).agg(top)
            .where(F.col("_t.at").isNotNull())
            .select(key, F.col("_t._lo").alias("_lo"), F.col("_t._hi").alias("_hi")))


def current_from_annotated(annotated: DataFrame, key: str = KEY, order: str = "loaded_at") -> DataFrame:
    """One row per key without a conflict: its row at the greatest load time (key first)."""
    return (_top_loads(annotated, key, order)
            .where(F.col("_lo").eqNullSafe(F.col("_hi")))
            .select(key, "_hi.*"))


def current_versions(raw: DataFrame, key: str = KEY, order: str = "loaded_at") -> DataFrame:
    """Latest non-conflicting row per ``key``, by its time ``order``; rows without one never count.

    The largest and the smallest row of the latest load come from one aggregate: the smallest
    is the least one after the time, counted backwards.
    """
    row = F.struct(*[c for c in raw.columns if c != key])
    backwards = -F.unix_micros(order)
    return (raw.where(F.col(order).isNotNull()).groupBy(key)
            .agg(F.max(F.struct(F.col(order).alias("at"), row.alias("row"))).alias("_hi"),
                 F.min(F.struct(backwards.alias("at"), row.alias("row"))).alias("_lo"))
            .where(F.col("_lo.row").eqNullSafe(F.col("_hi.row"))).select(key, "_hi.row.*"))


def conflicting_rows(annotated: DataFrame, key: str = KEY, order: str = "loaded_at") -> DataFrame:
    """``(key, order)`` of every distinct load of a conflicting key."""
    bad = (_top_loads(annotated, key, order)
           .where(~F.col("_lo").eqNullSafe(F.col("_hi")))
           .select(F.col(key).alias("_k")))
    return (annotated.join(bad, annotated[key].eqNullSafe(bad["_k"]), "left_semi")
            .select(key, order))


def latest_by(df: DataFrame, key: str, *order_desc: str) -> DataFrame:
    """One row per ``key``: the row that sorts first by ``order_desc`` columns, descending.

    Implemented as an aggregate of ``max_by`` over a struct ordering, so it needs one
    shuffle on ``key`` and no window.
    """
    values = [c for c in df.columns if c != key]
    ordering = F.struct(*order_desc)
    picked = F.max_by(F.struct(*values), ordering).alias("_row")
    return df.groupBy(key).agg(picked).select(key, "_row.*")


def merge_versions(current: DataFrame, conflicts: DataFrame, batch: DataFrame,
                   key: str = KEY, order: str = "loaded_at") -> tuple[DataFrame, DataFrame]:
    """Merge a batch of raw loads into a current table and its conflict markers.

    ``current`` holds one row per key; ``conflicts`` holds ``(key, order)`` of keys
    whose greatest load is a conflicting tie.  Per key the greatest ``order`` wins;
    rows tied at it must all be equal, and a stored conflict marker at that time
    keeps the tie a conflict.  Min/max over a union are associative and idempotent,
    so re-applying a batch changes nothing and splitting a batch in load order gives
    the same result as applying it whole.  Returns the new ``(current, conflicts)``.
    """
    cols = list(current.columns)
    values = [c for c in cols if c != key]
    row = F.struct(*values)
    rows = (current.select(*cols, F.lit(False).alias("_marker"))
            .unionByName(batch.select(*cols).withColumn("_marker", F.lit(False)))
            .unionByName(conflicts.select(
                key, *[(F.col(order) if c == order else F.lit(None).cast(current.schema[c].dataType)).alias(c)
                       for c in values],
                F.lit(True).alias("_marker"))))
    # Same two map-side-combined aggregates as ``annotate_versions``: per load, then per key.
    per_load = rows.groupBy(key, order).agg(
        F.min(F.when(~F.col("_marker"), row)).alias("_lo"),
        F.max(F.when(~F.col("_marker"), row)).alias("_hi"),
        F.max("_marker").alias("_marked"))
    top = (per_load.groupBy(key)
           .agg(F.max(F.struct(F.col(order).alias("at"), "_lo", "_hi", "_marked")).alias("_t"))
           .where(F.col("_t.at").isNotNull())
           .select(key, "_t.*")
           .withColumn("_conflict", ~F.col("_lo").eqNullSafe(F.col("_hi")) | F.col("_marked")))
    new_current = top.where(~F.col("_conflict")).select(key, "_hi.*").select(*cols)
    new_conflicts = top.where(F.col("_conflict")).select(key, F.col("at").alias(order))
    return new_current, new_conflicts
