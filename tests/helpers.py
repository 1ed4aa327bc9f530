"""Comparison helpers: Spark results against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ("invoice_ledger", "payment_forecasts", "quantile_forecasts", "holiday_calendar")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def duck_df(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (_dt.datetime, _dt.date, pd.Timestamp)):
        ts = pd.Timestamp(v)
        return ts.tz_convert(None) if ts.tzinfo is not None else ts
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_frames_match(spark_df, expected: pd.DataFrame, key: list[str], tol: float = 1e-9,
                        columns: list[str] | None = None) -> None:
    """Compare a Spark DataFrame with an expected pandas frame on ``key``, value by value."""
    got = spark_df.toPandas()
    cols = columns or list(spark_df.columns)
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"expected frame lacks {missing}"
    g = {tuple(r[: len(key)]): r for r in rows_of(got, key + [c for c in cols if c not in key])}
    e = {tuple(r[: len(key)]): r for r in rows_of(expected, key + [c for c in cols if c not in key])}
    assert len(g) == len(got), "key is not unique in the result"
    assert len(e) == len(expected), "key is not unique in the expected rows"
    only_g = set(g) - set(e)
    only_e = set(e) - set(g)
    assert not only_g and not only_e, (
        f"{len(only_g)} keys only in result (e.g. {list(only_g)[:3]}), "
        f"{len(only_e)} only expected (e.g. {list(only_e)[:3]})")
    names = key + [c for c in cols if c not in key]
    bad = []
    for k, row in g.items():
        exp = e[k]
        for name, a, b in zip(names, row, exp):
            if not _same(a, b, tol):
                bad.append((k, name, a, b))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:5]}"
