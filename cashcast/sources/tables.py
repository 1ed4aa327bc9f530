"""Declared schemas and Parquet I/O for the ledger, forecast and calendar tables.

Every table is read with an explicit schema, so types never depend on how a file
happens to have been written (dates as dates, money as ``decimal(18,2)``,
timestamps as session-zone timestamps; those stored without a zone keep
their clock time in any session).  Readers only declare the scan; filters and
projections applied later reach the Parquet reader through Catalyst.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType([
    T.StructField("unique_invoice_id", T.LongType()),
    T.StructField("supplier_number", T.LongType()),
    T.StructField("unique_payer_id", T.LongType()),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("clear_date", T.DateType()),
    T.StructField("invoice_amt", T.DecimalType(18, 2)),
    T.StructField("days_to_pay", T.IntegerType()),
    T.StructField("memo", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])
LEDGER_COLUMNS = tuple(f.name for f in LEDGER_SCHEMA.fields)

PAYMENT_FORECAST_SCHEMA = T.StructType([
    T.StructField("unique_invoice_id", T.LongType()),
    T.StructField("supplier_number", T.LongType()),
    T.StructField("unique_payer_id", T.LongType()),
    T.StructField("pmf", T.ArrayType(T.DoubleType())),
    T.StructField("model_version", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
])

QUANTILE_FORECAST_SCHEMA = T.StructType([
    T.StructField("unique_invoice_id", T.LongType()),
    T.StructField("quantile_days", T.ArrayType(T.DoubleType())),
    T.StructField("scored_at", T.TimestampType()),
])

HOLIDAY_SCHEMA = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("holiday_name", T.StringType()),
    T.StructField("observed", T.BooleanType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_schema(spark: SparkSession, path: str, schema: T.StructType) -> T.StructType:
    """``schema`` with the timestamps that the files at ``path`` keep without a zone declared as such."""
    try:
        stored = {f.name: f.dataType for f in spark.read.parquet(path).schema}
    except AnalysisException as e:
        if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # a folder that has no files yet
            raise
        stored = {}
    zoneless = {k for k, t in stored.items() if isinstance(t, T.TimestampNTZType)}
    return T.StructType([T.StructField(f.name, T.TimestampNTZType() if f.name in zoneless else f.dataType)
                         for f in schema])


def as_declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the columns whose type differs from ``schema``."""
    return df.select(*[F.col(f.name) if df.schema[f.name].dataType == f.dataType
                       else F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    path = table_path(data_dir, name)
    return as_declared(spark.read.schema(stored_schema(spark, path, schema)).parquet(path), schema)


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ledger extract: one row per load of an invoice version."""
    return read_table(spark, data_dir, "invoice_ledger", LEDGER_SCHEMA)


def read_payment_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_forecasts", PAYMENT_FORECAST_SCHEMA)


def read_quantile_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quantile_forecasts", QUANTILE_FORECAST_SCHEMA)


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holiday_calendar", HOLIDAY_SCHEMA)


# Version of the folder layout of stored tables, models and stream progress.  It is part
# of every work folder, so progress saved under another layout is never resumed.
STORAGE_LAYOUT = 3


def work_dir(spark: SparkSession, *parts: str, source: str | None = None) -> str:
    """A folder for tables, models and stream progress under the shared checkpoint folder.

    The root is the cluster's ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint folder), so every executor sees it.  When ``source`` is given, a
    short digest of it is appended, keeping outputs of different inputs apart.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "or pass an explicit output path")
    path = "/".join([root.rstrip("/"), "cashcast", f"layout={STORAGE_LAYOUT}", *parts])
    if source is not None:
        path += "-" + hashlib.sha1(qualified(spark, source).encode()).hexdigest()[:10]
    return path


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, so that one place has one name whatever the current folder is."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def run_dir(spark: SparkSession, *parts: str, source: str | None = None) -> str:
    """A fresh output folder for one run of a job: ``work_dir(...)/run=<token>``.

    Runs never write into each other's folders, so nothing a job made earlier
    (or another job is still reading) is replaced.
    """
    from cashcast.sources.versioned import new_token

    return f"{work_dir(spark, *parts, source=source)}/run={new_token()}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = (),
                mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet at ``path``; ``partition_by`` names folder columns.

    By default the write fails if ``path`` already exists rather than replacing it.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Digest of the names, sizes and modification times of the files under ``path``.

    It changes whenever the input is rewritten or gains files, so a table derived
    from the input can be reused exactly while the input stays the same.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h")))
    n, total = files.agg(F.count("h"), F.sum("h")).first()  # the files' contents are not read
    return hashlib.sha1(f"{n} {total}".encode()).hexdigest()[:16]
