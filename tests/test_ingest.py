"""Ingestion laws: current versions ignore row order and file split; the feature table round-trips."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq

from cashcast.plans.features import build_invoice_features, features_by_year, holiday_dates, invoice_features
from cashcast.plans.ledger import CURRENT_INVOICES_SQL, INVALID_LEDGER_ROWS_SQL, current_invoices, current_invoices_plan
from tests.helpers import assert_frames_match, duck_df


def test_current_versions_ignore_order_and_files(spark, odd):
    table = pq.read_table(os.path.join(odd, "invoice_ledger.parquet"))
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 104729) % 99991)
    folder = tempfile.mkdtemp(prefix="cashcast-split-")
    target = os.path.join(folder, "invoice_ledger.parquet")
    os.makedirs(target)
    for k in range(7):
        pq.write_table(table.take(order[k::7]), os.path.join(target, f"part-{k}.parquet"))
    got = current_invoices_plan(spark, folder)
    assert_frames_match(got, duck_df(odd, CURRENT_INVOICES_SQL), ["unique_invoice_id"])


def test_ingestion_writes_current_and_conflicting_rows(spark, odd, scratch):
    returned = current_invoices(spark, odd, f"{scratch}/current", f"{scratch}/conflicts")
    expected = duck_df(odd, CURRENT_INVOICES_SQL)
    for rows in (returned, spark.read.parquet(f"{scratch}/current")):
        assert_frames_match(rows, expected, ["unique_invoice_id"])
    conflicts = duck_df(odd, f"SELECT unique_invoice_id, loaded_at FROM ({INVALID_LEDGER_ROWS_SQL}) WHERE reason = 'conflict'")
    assert len(conflicts)
    assert_frames_match(spark.read.parquet(f"{scratch}/conflicts"), conflicts, ["unique_invoice_id", "loaded_at"])


def test_feature_table_round_trip(spark, sf001, scratch):
    written = invoice_features(spark, sf001, out_path=f"{scratch}/features")
    lazy = build_invoice_features(current_invoices_plan(spark, sf001), holiday_dates(spark, sf001))
    assert_frames_match(written, lazy.toPandas(), ["unique_invoice_id"])


def test_feature_rows_come_in_the_order_of_their_folders(spark, sf001):
    """Writing in folders by year needs sorted rows; the wide rows of the feature table are not sorted again for it."""
    rows = features_by_year(current_invoices_plan(spark, sf001), holiday_dates(spark, sf001))
    sorts = [df._jdf.queryExecution().executedPlan().toString().count("Sort [")
             for df in (rows, rows.sortWithinPartitions("invoice_year"))]
    assert sorts[0] == sorts[1] > 0
