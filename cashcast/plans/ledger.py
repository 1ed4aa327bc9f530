"""Ledger ingestion: current invoice versions and the quarantine of unusable rows."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashcast.operators.ranking import with_position
from cashcast.operators.versions import annotate_versions, conflicting_rows, current_from_annotated, current_versions
from cashcast.operators.zorder import in_parts
from cashcast.sources.tables import LEDGER_SCHEMA, read_ledger, run_dir, work_dir, write_table

# Current invoices in DuckDB SQL: the row at each id's greatest loaded_at, when that
# load holds exactly one distinct row.
CURRENT_INVOICES_SQL = """
WITH top AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY unique_invoice_id) AS top_loaded_at
  FROM invoice_ledger
), cand AS (
  SELECT DISTINCT unique_invoice_id, supplier_number, unique_payer_id, invoice_date, clear_date,
         invoice_amt, days_to_pay, memo, loaded_at
  FROM top WHERE loaded_at = top_loaded_at
), single AS (
  SELECT unique_invoice_id FROM cand GROUP BY unique_invoice_id HAVING count(*) = 1
)
SELECT cand.* FROM cand JOIN single USING (unique_invoice_id)
"""

LEDGER_BY_PAYER_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY unique_payer_id
                             ORDER BY clear_date NULLS LAST, unique_invoice_id)::INTEGER AS payer_position
FROM ({CURRENT_INVOICES_SQL}) c
"""

INVOICE_VERSION_HISTORY_SQL = """
WITH versions AS (
  SELECT DISTINCT unique_invoice_id, supplier_number, unique_payer_id, invoice_date, clear_date,
         invoice_amt, days_to_pay, memo, loaded_at
  FROM invoice_ledger
), loads AS (
  SELECT unique_invoice_id, loaded_at, count(*) AS versions,
         lead(loaded_at) OVER (PARTITION BY unique_invoice_id ORDER BY loaded_at) AS valid_to
  FROM versions GROUP BY 1, 2
)
SELECT v.* EXCLUDE (loaded_at), v.loaded_at AS valid_from, l.valid_to
FROM versions v JOIN loads l USING (unique_invoice_id, loaded_at) WHERE l.versions = 1
"""

INVALID_LEDGER_ROWS_SQL = f"""
WITH cur AS ({CURRENT_INVOICES_SQL}),
top AS (
  SELECT unique_invoice_id, max(loaded_at) AS top_loaded_at FROM invoice_ledger GROUP BY 1
),
conflict_ids AS (
  SELECT l.unique_invoice_id FROM invoice_ledger l JOIN top t
    ON l.unique_invoice_id = t.unique_invoice_id AND l.loaded_at = t.top_loaded_at
  GROUP BY 1
  HAVING count(DISTINCT (l.supplier_number, l.unique_payer_id, l.invoice_date, l.clear_date,
                          l.invoice_amt, l.days_to_pay, l.memo)) > 1
)
SELECT DISTINCT unique_invoice_id, loaded_at, 'conflict' AS reason
FROM invoice_ledger WHERE unique_invoice_id IN (SELECT unique_invoice_id FROM conflict_ids)
UNION ALL SELECT unique_invoice_id, loaded_at, 'null_payer' FROM cur WHERE unique_payer_id IS NULL
UNION ALL SELECT unique_invoice_id, loaded_at, 'null_supplier' FROM cur WHERE supplier_number IS NULL
UNION ALL SELECT unique_invoice_id, loaded_at, 'null_invoice_date' FROM cur WHERE invoice_date IS NULL
UNION ALL SELECT unique_invoice_id, loaded_at, 'null_amount' FROM cur WHERE invoice_amt IS NULL
UNION ALL SELECT unique_invoice_id, loaded_at, 'days_mismatch' FROM cur
  WHERE clear_date IS NOT NULL AND invoice_date IS NOT NULL AND days_to_pay IS NOT NULL
    AND days_to_pay <> (clear_date - invoice_date)
"""


def current_invoices_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current invoices as a lazy plan over the raw extract (no write)."""
    return current_versions(read_ledger(spark, data_dir))


def load_current_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current ledger that every job reads, stored once per state of the extract.

    The table lives under the shared work folder in a sub-folder named after a
    fingerprint of the extract's files; it is built (one shuffle of the extract)
    only when no finished table exists for the current fingerprint.  Jobs then scan
    it with column pruning and filter pushdown instead of re-deriving versions in
    every branch of their plans.
    """
    from cashcast.sources import versioned as V
    from cashcast.sources.tables import input_fingerprint, table_path

    root = work_dir(spark, "current_ledger", source=data_dir)
    store = f"{root}/fp={input_fingerprint(spark, table_path(data_dir, 'invoice_ledger'))}"
    path = V.committed_version_path(spark, store, 0)
    if path is None:
        path = V.write_version(current_invoices_plan(spark, data_dir), store, 0)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def current_invoices(spark: SparkSession, data_dir: str, out_path: str | None = None,
                     conflicts_path: str | None = None) -> DataFrame:
    """Ingest the extract, write the current ledger and the conflicting rows, return the ledger.

    The per-load summary of the extract is computed once and feeds both outputs.
    The returned frame reads the written table, so later jobs start from a short
    lineage.
    """
    out_path = out_path or run_dir(spark, "current_invoices", source=data_dir)
    conflicts_path = conflicts_path or run_dir(spark, "ledger_conflicts", source=data_dir)
    annotated = annotate_versions(read_ledger(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(current_from_annotated(annotated), out_path)
        write_table(conflicting_rows(annotated), conflicts_path)
    finally:
        annotated.unpersist()
    return spark.read.schema(LEDGER_SCHEMA).parquet(out_path)


def ledger_by_payer(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the current ledger ordered by payer, payment date and invoice, with each invoice's place at its payer.

    Files hold ranges of that order, so a filter on payers or payment dates skips most of
    them.  Unpaid invoices and those without a payer come last.
    """
    out_path = out_path or run_dir(spark, "ledger_by_payer", source=data_dir)
    placed = with_position(load_current_invoices(spark, data_dir), "payer_position",
                           ["unique_payer_id"], "clear_date", "unique_invoice_id")
    order = [F.asc_nulls_last("unique_payer_id"), F.asc_nulls_last("clear_date"), F.asc("unique_invoice_id")]
    write_table(placed.repartitionByRange(*order).sortWithinPartitions(*order), out_path)
    return spark.read.schema(placed.schema).parquet(out_path)


def ledger_by_any_key(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the current ledger in parts that each cover a small range of payers, suppliers and issue dates.

    ``ledger_by_payer`` serves one key; here all three count alike (Z-order).  Each part is a
    folder, and a filter on any of the three skips the parts whose file statistics rule them out.
    """
    out_path = out_path or run_dir(spark, "ledger_by_any_key", source=data_dir)
    ledger = load_current_invoices(spark, data_dir)
    placed = in_parts(ledger, ["unique_payer_id", "supplier_number", "invoice_date"], "unique_invoice_id")
    write_table(placed, out_path, partition_by=["part"])
    return spark.read.schema(placed.schema).parquet(out_path)


def dated_versions(raw: DataFrame) -> DataFrame:
    """Every version of each invoice with the period in which it was current (lazy).

    A version is valid from its load to the next load of the invoice, whatever that one
    brings.  A load with two different rows gives no version but ends the one before it.
    """
    next_load = F.lead("loaded_at").over(Window.partitionBy("unique_invoice_id").orderBy("loaded_at"))
    return (annotate_versions(raw).withColumn("valid_to", next_load)
            .where(F.col("_lo").eqNullSafe(F.col("_hi")))
            .select("unique_invoice_id", "_hi.*", "valid_to").withColumnRenamed("loaded_at", "valid_from"))


def invoice_version_history(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every version of each invoice with the period in which it was current."""
    out_path = out_path or run_dir(spark, "invoice_version_history", source=data_dir)
    versions = dated_versions(read_ledger(spark, data_dir))
    write_table(versions, out_path)
    return spark.read.schema(versions.schema).parquet(out_path)


def invalid_rows(annotated: DataFrame) -> DataFrame:
    """Quarantine rows ``(unique_invoice_id, loaded_at, reason)`` from an annotated extract."""
    conflicts = conflicting_rows(annotated).withColumn("reason", F.lit("conflict"))
    cur = current_from_annotated(annotated)
    mismatch = (F.col("clear_date").isNotNull() & F.col("invoice_date").isNotNull()
                & F.col("days_to_pay").isNotNull()
                & (F.col("days_to_pay") != F.datediff("clear_date", "invoice_date")))
    checks = F.array_compact(F.array(
        F.when(F.col("unique_payer_id").isNull(), F.lit("null_payer")),
        F.when(F.col("supplier_number").isNull(), F.lit("null_supplier")),
        F.when(F.col("invoice_date").isNull(), F.lit("null_invoice_date")),
        F.when(F.col("invoice_amt").isNull(), F.lit("null_amount")),
        F.when(mismatch, F.lit("days_mismatch")),
    ))
    bad = cur.select("unique_invoice_id", "loaded_at", F.explode(checks).alias("reason"))
    return conflicts.unionByName(bad)


def invalid_ledger_rows(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Quarantine ledger rows the history and model jobs cannot use, and write them."""
    out_path = out_path or run_dir(spark, "invalid_ledger_rows", source=data_dir)
    write_table(invalid_rows(annotate_versions(read_ledger(spark, data_dir))), out_path)
    return spark.read.parquet(out_path)


def ledger_upsert(spark: SparkSession, data_dir: str, cut: str = "2019-07-01 00:00:00",
                  table_root: str | None = None) -> DataFrame:
    """Merge the loads from ``cut`` on into the stored current ledger built from earlier loads.

    The stored ledger (version 0) is the current ledger over loads before ``cut``, created
    once.  The batch is merged into it and what it changes is added as version 1: per invoice
    the greatest load wins, new invoices are inserted and a conflicting tie removes the
    invoice.  A changed extract or another ``cut`` starts from a new version 0, unless
    ``table_root`` names the folder to use.  Re-running the job, or stopping it half-way and
    running it again, gives version 1 from the same inputs.
    """
    from cashcast.sources import versioned as V
    from cashcast.sources.tables import input_fingerprint, table_path
    from cashcast.streaming.ledger import create_ledger, read_current_ledger, upsert_ledger

    extract = input_fingerprint(spark, table_path(data_dir, "invoice_ledger"))
    root = table_root or f"{work_dir(spark, 'ledger_upsert', source=f'{data_dir}/{extract}/{cut[:10]}')}"
    raw = read_ledger(spark, data_dir)
    t = F.to_timestamp(F.lit(cut))
    if 0 not in V.committed_versions(spark, f"{root}/current"):
        create_ledger(root, raw.where(F.col("loaded_at") < t), raw.count())
    upsert_ledger(spark, root, raw.where(F.col("loaded_at") >= t), 0, 1)
    return read_current_ledger(spark, root, 1)
