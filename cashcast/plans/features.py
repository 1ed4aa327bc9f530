"""Feature jobs: calendar inputs, the model's feature table and the labelled sets."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.constants import BUCKET_EDGES, TRAIN_CUTOFF, WEEKDAYS, history_columns
from cashcast.functions.buckets import bucket_index, days_bucket
from cashcast.functions.calendar import one_hot_calendar_columns, weekday_code, weekday_name
from cashcast.operators.history import attach_history, entity_state
from cashcast.operators.ranking import with_position
from cashcast.plans.history import _history_sql
from cashcast.plans.ledger import CURRENT_INVOICES_SQL, load_current_invoices
from cashcast.sources import versioned as V
from cashcast.sources.tables import input_fingerprint, read_holidays, run_dir, write_table, table_path, work_dir

PAYER = "unique_payer_id"
SUPPLIER = "supplier_number"

LEDGER_FEATURE_COLUMNS = ("unique_invoice_id", "supplier_number", "unique_payer_id", "invoice_date",
                          "clear_date", "invoice_amt", "days_to_pay")
ONE_HOT_COLUMNS = tuple([f"month_{i}" for i in range(1, 13)] + [f"dow_{d}" for d in WEEKDAYS])
FEATURE_TABLE_COLUMNS = (*LEDGER_FEATURE_COLUMNS, *history_columns("payer"), *history_columns("vendor"),
                         "invoice_month", "invoice_dayofweek", "is_us_holiday", *ONE_HOT_COLUMNS)
MODEL_INPUTS = ("invoice_amt", *history_columns("payer"), *history_columns("vendor"),
                "invoice_month", "invoice_dayofweek", "is_us_holiday")


# ---------------------------------------------------------------- calendar

def holiday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday dates with one name each (the calendar holds one row per date)."""
    return (read_holidays(spark, data_dir).where(F.col("holiday_date").isNotNull())
            .groupBy("holiday_date").agg(F.min("holiday_name").alias("holiday_name")))


def with_holiday_flag(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Left-join the holiday calendar on ``invoice_date``.

    The calendar has at most one row per calendar day (a few hundred per century of
    federal holidays), a bound independent of the ledger, so it is broadcast.
    """
    cal = holidays.select(F.col("holiday_date").alias("invoice_date"), "holiday_name")
    return (df.join(F.broadcast(cal), "invoice_date", "left")
            .withColumn("is_us_holiday", F.col("holiday_name").isNotNull().cast("int")))


def with_calendar_features(df: DataFrame, holidays: DataFrame) -> DataFrame:
    out = with_holiday_flag(df, holidays)
    out = (out.withColumn("invoice_month", F.month("invoice_date"))
              .withColumn("invoice_dayofweek", weekday_name("invoice_date")))
    return out.withColumns(one_hot_calendar_columns())


def us_holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = load_current_invoices(spark, data_dir).where(F.col("invoice_date").isNotNull())
    return (with_holiday_flag(cur.select("unique_invoice_id", "invoice_date"), holiday_dates(spark, data_dir))
            .select("unique_invoice_id", "is_us_holiday", "holiday_name"))


def invoice_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = load_current_invoices(spark, data_dir).where(F.col("invoice_date").isNotNull())
    out = with_calendar_features(cur.select("unique_invoice_id", "invoice_date"), holiday_dates(spark, data_dir))
    return out.select("unique_invoice_id", "invoice_month", "invoice_dayofweek", "is_us_holiday",
                      *ONE_HOT_COLUMNS)


# ---------------------------------------------------------------- feature table

def build_invoice_features(current: DataFrame, holidays: DataFrame) -> DataFrame:
    """Current invoices with payer history, supplier history and calendar features (lazy)."""
    return features_by_year(current, holidays).select(*FEATURE_TABLE_COLUMNS)


def features_by_year(current: DataFrame, holidays: DataFrame) -> DataFrame:
    """The feature table's rows with their ``invoice_year``, in its order within each task (lazy).

    Rows without payer or invoice date are dropped before the payer history; rows
    without supplier are dropped afterwards, and the supplier history sees only the
    rows still present.
    """
    inv = (current.where(F.col(PAYER).isNotNull() & F.col("invoice_date").isNotNull())
           .select(*LEDGER_FEATURE_COLUMNS))
    payer_state = entity_state(inv, PAYER)
    kept = inv.where(F.col(SUPPLIER).isNotNull())
    vendor_state = entity_state(kept, SUPPLIER)
    out = attach_history(kept, payer_state, PAYER, "payer")
    out = attach_history(out, vendor_state, SUPPLIER, "vendor", by_year=True)
    return with_calendar_features(out, holidays).select(*FEATURE_TABLE_COLUMNS, "invoice_year")


def invoice_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the feature table, write it partitioned by invoice year, and return the written rows."""
    out_path = out_path or run_dir(spark, "invoice_features", source=data_dir)
    feats = features_by_year(load_current_invoices(spark, data_dir), holiday_dates(spark, data_dir))
    return _write_features(feats, out_path)


def _write_features(by_year: DataFrame, path: str) -> DataFrame:
    """Write the table in folders by invoice year and read it back; an empty one keeps its columns."""
    write_table(by_year, path, partition_by=["invoice_year"])
    return by_year.sparkSession.read.schema(by_year.schema).parquet(path).select(*FEATURE_TABLE_COLUMNS)


def load_invoice_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table that the labelled sets and models read, stored once per state of its inputs."""
    prints = "-".join(input_fingerprint(spark, table_path(data_dir, t)) for t in ("invoice_ledger", "holiday_calendar"))
    store = f"{work_dir(spark, 'feature_table', source=data_dir)}/fp={prints}"
    feats = features_by_year(load_current_invoices(spark, data_dir), holiday_dates(spark, data_dir))
    path = V.committed_version_path(spark, store, 0)
    if path is None:
        return _write_features(feats, V.attempt_path(V.version_path(store, 0)))
    return spark.read.schema(feats.schema).parquet(path).select(*FEATURE_TABLE_COLUMNS)


# ---------------------------------------------------------------- labelled sets

def with_label(features: DataFrame) -> DataFrame:
    return (features.withColumn("days_bucket", days_bucket("days_to_pay"))
            .withColumn("bucket_index", bucket_index("days_to_pay")))


def split_column(cutoff: _dt.date | str = TRAIN_CUTOFF) -> F.Column:
    return F.when(F.col("invoice_date") <= F.to_date(F.lit(str(cutoff))), "train").otherwise("test")


def labelled_rows(features: DataFrame, cutoff: _dt.date | str = TRAIN_CUTOFF) -> DataFrame:
    """Feature rows with a bucket label, a train/test split and the weekday code."""
    return (with_label(features).where(F.col("days_bucket").isNotNull())
            .withColumn("weekday_code", weekday_code("invoice_dayofweek"))
            .withColumn("split", split_column(cutoff)))


def days_bucket_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current invoice's days-to-pay bucket and its index."""
    return load_current_invoices(spark, data_dir).select(
        "unique_invoice_id", "days_to_pay",
        days_bucket("days_to_pay").alias("days_bucket"), bucket_index("days_to_pay").alias("bucket_index"))


def labelled_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_rows(load_invoice_features(spark, data_dir))
    return rows.select("unique_invoice_id", "supplier_number", "unique_payer_id", *MODEL_INPUTS,
                       "weekday_code", "days_bucket", "split")


def scoring_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs for every feature row; the label is null where it is missing."""
    f = load_invoice_features(spark, data_dir)
    return f.select("unique_invoice_id", "invoice_amt", *history_columns("payer"), *history_columns("vendor"),
                    "invoice_month", weekday_code("invoice_dayofweek").alias("weekday_code"), "is_us_holiday",
                    days_bucket("days_to_pay").alias("days_bucket"))


def supplier_test_slice(spark: SparkSession, data_dir: str,
                        suppliers: Sequence[int] = (55501, 55502, 55503)) -> DataFrame:
    rows = labelled_rows(load_invoice_features(spark, data_dir))
    return (rows.where((F.col("split") == "test") & F.col("supplier_number").isin(list(suppliers)))
            .select("unique_invoice_id", "supplier_number", "unique_payer_id", "invoice_date", "days_bucket"))


def supplier_invoice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers ranked by labelled test invoices with an amount; non-null input counts."""
    rows = labelled_rows(load_invoice_features(spark, data_dir)).where(F.col("split") == "test")
    counts = (rows.groupBy("supplier_number")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count("invoice_amt").alias("n_invoice_amt"),
                   F.count("avg_payer_prev_days_to_pay").alias("n_payer_history"),
                   F.count("avg_vendor_prev_days_to_pay").alias("n_vendor_history")))
    return with_position(counts, "rank", [], "n_invoice_amt", "supplier_number", descending=True)


# ---------------------------------------------------------------- oracle SQL (DuckDB)

_CUR = f"({CURRENT_INVOICES_SQL})"
_EDGES = "[" + ", ".join(str(e) for e in BUCKET_EDGES) + "]"

DAYS_BUCKET_SQL = f"""
SELECT unique_invoice_id, days_to_pay,
  CASE WHEN days_to_pay BETWEEN 0 AND 120 THEN list_filter({_EDGES}, lambda e: e >= days_to_pay)[1] END
    AS days_bucket,
  CASE WHEN days_to_pay BETWEEN 0 AND 120 THEN
    list_position({_EDGES}, list_filter({_EDGES}, lambda e: e >= days_to_pay)[1]) - 1 END AS bucket_index
FROM {_CUR} c
"""

US_HOLIDAY_FLAG_SQL = f"""
SELECT c.unique_invoice_id, CASE WHEN h.holiday_date IS NULL THEN 0 ELSE 1 END AS is_us_holiday, h.holiday_name
FROM {_CUR} c LEFT JOIN holiday_calendar h ON h.holiday_date = c.invoice_date
WHERE c.invoice_date IS NOT NULL
"""

_ONE_HOT_SQL = ", ".join([f"month(invoice_date) = {i} AS month_{i}" for i in range(1, 13)]
                         + [f"dayname(invoice_date) = '{d}' AS dow_{d}" for d in WEEKDAYS])

INVOICE_CALENDAR_FEATURES_SQL = f"""
SELECT c.unique_invoice_id, month(c.invoice_date)::INTEGER AS invoice_month, dayname(c.invoice_date) AS invoice_dayofweek,
  CASE WHEN h.holiday_date IS NULL THEN 0 ELSE 1 END AS is_us_holiday, {_ONE_HOT_SQL.replace('invoice_date', 'c.invoice_date')}
FROM {_CUR} c LEFT JOIN holiday_calendar h ON h.holiday_date = c.invoice_date
WHERE c.invoice_date IS NOT NULL
"""

_PAYER_BASE = "unique_payer_id IS NOT NULL AND invoice_date IS NOT NULL"
_VENDOR_BASE = _PAYER_BASE + " AND supplier_number IS NOT NULL"
_PH = ", ".join(history_columns("payer"))
_VH = ", ".join(history_columns("vendor"))

INVOICE_FEATURES_SQL = f"""
WITH c AS (SELECT * FROM {_CUR} x WHERE {_VENDOR_BASE}),
ph AS ({_history_sql(PAYER, "payer", base_where=_PAYER_BASE)}),
vh AS ({_history_sql(SUPPLIER, "vendor", base_where=_VENDOR_BASE)})
SELECT c.unique_invoice_id, c.supplier_number, c.unique_payer_id, c.invoice_date, c.clear_date, c.invoice_amt,
  c.days_to_pay, {_PH}, {_VH}, month(c.invoice_date)::INTEGER AS invoice_month,
  dayname(c.invoice_date) AS invoice_dayofweek,
  CASE WHEN h.holiday_date IS NULL THEN 0 ELSE 1 END AS is_us_holiday,
  {_ONE_HOT_SQL.replace('invoice_date', 'c.invoice_date')}
FROM c JOIN ph USING (unique_invoice_id) JOIN vh USING (unique_invoice_id)
LEFT JOIN holiday_calendar h ON h.holiday_date = c.invoice_date
"""

_LABELLED_SQL = f"""
SELECT *, CASE WHEN days_to_pay BETWEEN 0 AND 120 THEN list_filter({_EDGES}, lambda e: e >= days_to_pay)[1] END
    AS days_bucket,
  (list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'],
    invoice_dayofweek) - 1)::DOUBLE AS weekday_code,
  CASE WHEN invoice_date <= DATE '{TRAIN_CUTOFF}' THEN 'train' ELSE 'test' END AS split
FROM ({INVOICE_FEATURES_SQL}) f
"""

LABELLED_TRAINING_SET_SQL = f"""
SELECT unique_invoice_id, supplier_number, unique_payer_id, {", ".join(MODEL_INPUTS)}, weekday_code, days_bucket, split
FROM ({_LABELLED_SQL}) l WHERE days_bucket IS NOT NULL
"""

SCORING_FRAME_SQL = f"""
SELECT unique_invoice_id, invoice_amt, {_PH}, {_VH}, invoice_month, weekday_code, is_us_holiday, days_bucket
FROM ({_LABELLED_SQL}) l
"""

SUPPLIER_TEST_SLICE_SQL = f"""
SELECT unique_invoice_id, supplier_number, unique_payer_id, invoice_date, days_bucket
FROM ({_LABELLED_SQL}) l
WHERE days_bucket IS NOT NULL AND split = 'test' AND supplier_number IN (55501, 55502, 55503)
"""

SUPPLIER_INVOICE_COUNTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY n_invoice_amt DESC, supplier_number) AS rank FROM (
  SELECT supplier_number, count(*) AS n_rows, count(invoice_amt) AS n_invoice_amt,
    count(avg_payer_prev_days_to_pay) AS n_payer_history, count(avg_vendor_prev_days_to_pay) AS n_vendor_history
  FROM ({_LABELLED_SQL}) l WHERE days_bucket IS NOT NULL AND split = 'test' GROUP BY 1)
"""
