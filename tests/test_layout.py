"""Storage in parts that any key can skip, and rolling percentiles from merged sketches."""

from __future__ import annotations

import numpy as np

from cashcast.plans import ledger
from tests.helpers import assert_frames_match, duck_df

KEYS = ["unique_payer_id", "supplier_number", "invoice_date"]


def test_parts_cover_small_ranges_of_every_key(spark, sf01):
    stored = ledger.ledger_by_any_key(spark, sf01)
    assert_frames_match(stored.drop("part"), duck_df(sf01, ledger.CURRENT_INVOICES_SQL), ["unique_invoice_id"])
    rows = stored.select("part", *KEYS).toPandas()
    sizes = rows.groupby("part").size()
    assert len(sizes) >= 64
    for key in KEYS:
        known = rows[rows[key].notna()]
        low, high = (getattr(known.groupby("part")[key], f)() for f in ("min", "max"))
        counts = known[key].value_counts()
        share = [sizes[low.index[(low <= v) & (v <= high)]].sum() / len(rows) for v in counts.index]
        assert np.average(share, weights=counts) < 0.6, key


def test_small_and_odd_ledgers_keep_every_invoice(spark, odd):
    stored = ledger.ledger_by_any_key(spark, odd)
    assert_frames_match(stored.drop("part"), duck_df(odd, ledger.CURRENT_INVOICES_SQL), ["unique_invoice_id"])
