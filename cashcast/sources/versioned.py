"""Parquet tables and saved models that are only ever added to, never overwritten.

Layout: ``<root>/v=<n>/a=<token>/`` holds one write attempt of version ``n``;
an attempt counts once its ``_SUCCESS`` marker exists.  Every write goes to a
fresh attempt folder, so a writer stopped half-way leaves an uncommitted attempt
that readers skip, and a replayed step adds a second committed attempt with the
same rows, of which readers take the first.  Nothing here deletes or replaces a
folder: a rerun or a retry only adds new ones.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def new_token() -> str:
    """A name no other writer picks: nanosecond clock (so names sort by age), process and random part."""
    return f"{time.time_ns():020d}-{os.getpid()}-{uuid.uuid4().hex[:12]}"


def mark_committed(spark: SparkSession, path: str) -> None:
    """Create the commit marker of ``path`` (Parquet writes make it themselves; saved models do not)."""
    fs, p = _fs(spark, f"{path.rstrip('/')}/{MARKER}")
    fs.create(p, False).close()


def _committed(spark: SparkSession, pattern: str) -> list[str]:
    """Folders holding a commit marker, for a glob ``pattern`` of folders; one listing call."""
    fs, p = _fs(spark, f"{pattern.rstrip('/')}/{MARKER}")
    found = fs.globStatus(p)
    if found is None:
        return []
    return sorted(st.getPath().getParent().toString() for st in found)


def committed_attempts(spark: SparkSession, folder: str) -> list[str]:
    """Committed ``a=<token>`` folders under ``folder``, oldest first."""
    return _committed(spark, f"{folder.rstrip('/')}/a=*")


def _committed_by_version(spark: SparkSession, root: str) -> dict[int, str]:
    """Version number to its first committed attempt, from one glob over all versions."""
    out: dict[int, str] = {}
    for path in _committed(spark, f"{root.rstrip('/')}/v=*/a=*"):
        n = int(path.rstrip("/").rsplit("/", 2)[-2][2:])
        out.setdefault(n, path)
    return out


def attempt_path(folder: str) -> str:
    """A fresh attempt folder under ``folder``."""
    return f"{folder.rstrip('/')}/a={new_token()}"


def version_path(root: str, n: int) -> str:
    """The folder holding the attempts of version ``n``."""
    return f"{root.rstrip('/')}/v={n:012d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(_committed_by_version(spark, root))


def latest_version(spark: SparkSession, root: str) -> int | None:
    v = committed_versions(spark, root)
    return v[-1] if v else None


def committed_version_path(spark: SparkSession, root: str, n: int) -> str | None:
    attempts = committed_attempts(spark, version_path(root, n))
    return attempts[0] if attempts else None


def read_version(spark: SparkSession, root: str, n: int | None, schema: T.StructType) -> DataFrame:
    """Version ``n`` (or an empty table when ``n`` is None)."""
    path = None if n is None else committed_version_path(spark, root, n)
    if path is None:
        if n is not None:
            raise FileNotFoundError(f"version {n} of {root} has no committed attempt")
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return read_version(spark, root, latest_version(spark, root), schema)


def read_versions(spark: SparkSession, root: str, schema: T.StructType, column: str = "version",
                  below: int | None = None) -> DataFrame:
    """Every committed version (those below ``below`` when given) as one table, with its number in ``column``.

    Used for append-style tables where version ``n`` holds what micro-batch ``n`` added.
    """
    paths = {n: p for n, p in sorted(_committed_by_version(spark, root).items())
             if below is None or n < below}
    out_schema = T.StructType([*schema.fields, T.StructField(column, T.LongType())])
    if not paths:
        return spark.createDataFrame([], out_schema)
    # The folder names carry the version: partition discovery turns ``v=<n>`` into a column.
    df = spark.read.option("basePath", root).schema(schema).parquet(*paths.values())
    return df.select(*schema.fieldNames(), F.col("v").cast("long").alias(column))


def write_version(df: DataFrame, root: str, n: int) -> str:
    """Write ``df`` as a new attempt of version ``n`` and return its folder."""
    path = attempt_path(version_path(root, n))
    df.write.mode("errorifexists").parquet(path)
    return path
