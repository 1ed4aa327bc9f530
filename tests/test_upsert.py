"""Ledger merge laws: equal to a full rebuild, idempotent, and splittable in load order."""

from __future__ import annotations

import os
import shutil
from cashcast.plans.features import INVOICE_FEATURES_SQL
from cashcast.plans.ledger import CURRENT_INVOICES_SQL, ledger_upsert
from cashcast.sources import versioned as V
from cashcast.sources.tables import read_ledger
from tests.helpers import assert_frames_match, duck_df

KEY = ["unique_invoice_id"]


def test_rerun_after_stop_mid_merge(spark, odd, scratch):
    expected = duck_df(odd, CURRENT_INVOICES_SQL)
    ledger_upsert(spark, odd, table_root=scratch)
    # A stopped merge leaves an uncommitted version folder behind.
    half = read_ledger(spark, odd).limit(10)
    partial = V.attempt_path(V.version_path(f"{scratch}/current", 2))
    half.write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    assert V.latest_version(spark, f"{scratch}/current") == 1
    assert_frames_match(ledger_upsert(spark, odd, table_root=scratch), expected, KEY)
