"""Small hand-worked cases: history edges, cash curves, scalars and arrays."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cashcast.constants import BUCKET_EDGES
from cashcast.functions import distributions as dist
from cashcast.functions.buckets import bucket_index, days_bucket
from cashcast.functions.calendar import weekday_code
from cashcast.operators.history import entity_history, entity_state
from cashcast.sources.tables import LEDGER_SCHEMA

D = dt.date


def _ledger(spark, rows):
    full = [(i, s, p, a, b, None if amt is None else Decimal(amt), dtp, None, dt.datetime(2020, 1, 1))
            for i, p, s, a, b, amt, dtp in rows]
    return spark.createDataFrame(full, LEDGER_SCHEMA)


# id, payer, supplier, invoice_date, clear_date, amount, days_to_pay
HISTORY_ROWS = [
    (1, 1, 10, D(2017, 1, 2), D(2017, 1, 12), "100", 10),
    (2, 1, 10, D(2017, 1, 7), D(2017, 1, 12), "200", 5),
    (3, 1, 20, D(2017, 1, 12), D(2017, 2, 11), "300", 30),
    (4, 1, 10, D(2017, 1, 13), None, "400", None),
    (5, 2, 10, D(2017, 1, 20), D(2017, 1, 18), "50", -2),
    (6, 2, 20, D(2017, 1, 19), D(2017, 6, 18), None, 150),
    (7, 1, 10, D(2018, 7, 14), D(2018, 7, 22), "70", 8),
    (8, 1, 10, D(2018, 7, 15), D(2018, 7, 15), "80", 0),
]

# id: (prev, avg, std, open, dollars) for payer and for supplier
EXPECTED_PAYER = {
    1: (None, None, None, 0, 0), 2: (None, None, None, 1, 100), 3: (None, None, None, 2, 300),
    4: (10, 7.5, 3.5, 1, 300), 5: (-2, -2.0, None, 0, 0), 6: (-2, -2.0, None, 0, 0),
    7: (30, 15.0, 13.2, 1, 400), 8: (30, 30.0, None, 2, 470),
}
EXPECTED_VENDOR = {
    1: (None, None, None, 0, 0), 2: (None, None, None, 1, 100), 3: (None, None, None, 0, 0),
    4: (10, 7.5, 3.5, 0, 0), 5: (-2, 4.3, 6.0, 1, 400), 6: (None, None, None, 1, 300),
    7: (-2, 4.3, 6.0, 1, 400), 8: (-2, -2.0, None, 2, 470),
}


@pytest.mark.parametrize("key,prefix,expected", [
    ("unique_payer_id", "payer", EXPECTED_PAYER),
    ("supplier_number", "vendor", EXPECTED_VENDOR),
])
def test_history_edge_cases(spark, key, prefix, expected):
    out = entity_history(_ledger(spark, HISTORY_ROWS), key, prefix).collect()
    got = {r["unique_invoice_id"]: (r[f"{prefix}_prev_days_to_pay"], r[f"avg_{prefix}_prev_days_to_pay"],
                                    r[f"std_{prefix}_prev_days_to_pay"], r[f"{prefix}_outstanding_invoices"],
                                    float(r[f"{prefix}_outstanding_dollars"])) for r in out}
    assert got == expected


def test_history_ignores_row_order_and_partitioning(spark):
    base = _ledger(spark, HISTORY_ROWS)
    a = entity_history(base, "unique_payer_id", "payer").orderBy("unique_invoice_id").collect()
    b = entity_history(base.repartition(5).orderBy(F.rand(7)), "unique_payer_id", "payer") \
        .orderBy("unique_invoice_id").collect()
    assert a == b


def test_later_payments_do_not_change_earlier_history(spark):
    extra = HISTORY_ROWS + [(9, 1, 10, D(2018, 7, 14), D(2018, 7, 14), "5", 400)]
    out = {r["unique_invoice_id"]: r for r in entity_history(_ledger(spark, extra), "unique_payer_id", "payer")
           .collect()}
    assert out[7]["payer_prev_days_to_pay"] == 30 and out[7]["avg_payer_prev_days_to_pay"] == 15.0


def test_state_is_kept_only_for_days_on_which_an_invoice_is_dated(spark):
    rows = entity_state(_ledger(spark, HISTORY_ROWS), "unique_payer_id").collect()
    assert sorted((r.unique_payer_id, r.day) for r in rows) == sorted({(r[1], r[3]) for r in HISTORY_ROWS})


def test_current_versions_need_one_exchange(spark):
    from cashcast.operators.versions import current_versions

    first, second = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    # id 1: a later load wins; 2: a tie of different rows; 3: copies; 4: no load time; 5: a row without one never counts.
    loads = [(1, "z", first), (1, "a", second), (2, "a", first), (2, "b", first), (3, None, first), (3, None, first),
             (4, "a", None), (5, "a", first), (5, "b", None)]
    got = current_versions(spark.createDataFrame(loads, "unique_invoice_id long, memo string, loaded_at timestamp"))
    assert sorted(map(tuple, got.collect())) == [(1, "a", second), (3, None, first), (5, "a", first)]
    assert got._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange") == 1


def test_bucket_labels(spark):
    df = spark.createDataFrame([(x,) for x in [-1, 0, 7, 8, 9, 41, 120, 121, None]], "d int")
    rows = df.select(days_bucket("d").alias("b"), bucket_index("d").alias("i")).collect()
    assert [r.b for r in rows] == [None, 0, 7, 9, 9, 50, 120, None, None]
    assert [r.i for r in rows] == [None, 0, 7, 8, 8, 18, 25, None, None]


def test_weekday_code(spark):
    df = spark.createDataFrame([(x,) for x in ["Monday", "Sunday", "Funday", None]], "w string")
    assert [r[0] for r in df.select(weekday_code("w")).collect()] == [0.0, 6.0, None, None]


def test_distribution_arrays(spark):
    df = spark.createDataFrame([([0.25, 0.25, 0.5],)], "pmf array<double>")
    cdf = df.select(dist.cumulative("pmf").alias("c"))
    assert cdf.first().c == [0.25, 0.5, 1.0]
    idx = cdf.select(dist.quantile_indexes("c", [0.1, 0.25, 0.5]).alias("i"))
    assert idx.first().i == [0, 1, 2]
    days = idx.select(dist.index_to_edge("i", [0, 5, 10]).alias("d"))
    assert days.first().d == [0, 5, 10]


def test_invalid_reasons(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([1.0, float("nan"), 3.0],), ([1.0, 2.0, 3.0],), (None,)],
                               "a array<double>")
    assert [r[0] for r in df.select(dist.invalid_reason("a", 3)).collect()] == [
        "wrong_width", "not_finite", None, "null_array"]


def _brute_current_and_conflicts(rows):
    """Reference answer by plain Python: greatest load per id, ties must be one distinct row."""
    by_id: dict = {}
    for r in set(rows):
        by_id.setdefault(r[0], []).append(r)
    current, conflicts = set(), set()
    for key, rs in by_id.items():
        timed = [r for r in rs if r[8] is not None]
        if not timed:
            continue
        top = max(r[8] for r in timed)
        at_top = {r for r in timed if r[8] == top}
        if len(at_top) == 1:
            current.add(next(iter(at_top)))
        else:
            conflicts |= {(key, r[8]) for r in rs}
    return current, conflicts


def test_version_choice_with_a_hot_invoice(spark):
    from cashcast.operators.versions import annotate_versions, conflicting_rows, current_from_annotated

    # Made-up ledger rows for this test.
    t0 = dt.datetime(2020, 1, 1)
    rows = []
    # Invoice 1 dominates the input: 400 distinct loads, then 600 copies of its latest row.
    for k in range(400):
        rows.append((1, 10, 7, D(2019, 1, 1), None, Decimal("5.00"), None, f"load {k}", t0 + dt.timedelta(hours=k)))
    rows += [rows[-1]] * 600
    # Invoice 2: two different rows at its latest load time (a conflict) and an earlier load.
    rows += [(2, 11, 8, D(2019, 2, 1), None, Decimal("1.00"), None, None, t0),
             (2, 11, 8, D(2019, 2, 1), D(2019, 3, 1), Decimal("1.00"), 28, None, t0 + dt.timedelta(days=1)),
             (2, 11, 8, D(2019, 2, 1), D(2019, 3, 2), Decimal("1.00"), 29, None, t0 + dt.timedelta(days=1))]
    # Invoice 3: a null load time beside a timed one; invoice 4: only null load times; a null id.
    rows += [(3, 12, 9, None, None, None, None, "x", None),
             (3, 12, 9, D(2019, 4, 1), None, Decimal("2.50"), None, "y", t0),
             (4, 12, 9, D(2019, 4, 1), None, None, None, None, None),
             (None, 13, 9, D(2019, 5, 1), None, Decimal("3.00"), None, None, t0)]
    df = spark.createDataFrame(rows, LEDGER_SCHEMA).repartition(7)
    annotated = annotate_versions(df)
    got_current = {tuple(r) for r in current_from_annotated(annotated).collect()}
    got_conflicts = {tuple(r) for r in conflicting_rows(annotated).collect()}
    want_current, want_conflicts = _brute_current_and_conflicts(rows)
    assert got_current == want_current
    assert got_conflicts == want_conflicts
    assert {r[0] for r in got_current} == {1, 3, None}


def test_distribution_of_an_invoice_known_to_be_unpaid(spark):
    early = [0.5] + [0.0] * 23 + [0.25, 0.25]
    only_early = [1.0] + [0.0] * 25
    df = spark.createDataFrame([(early, 0), (early, 110), (only_early, 3), (early, -1)], "pmf array<double>, days int")
    got = [r[0] for r in df.select(dist.given_unpaid("pmf", F.col("days"))).collect()]
    assert BUCKET_EDGES[24] == 110
    assert got == [[0.0] * 24 + [0.5, 0.5], [0.0] * 25 + [1.0], [0.0] * 25 + [1.0], early]


def test_payment_curve_counts_unpaid_invoices_while_they_are_open(spark):
    from cashcast.plans.payment_curves import payment_curves

    observed = spark.createDataFrame([(1, 5, True), (1, 10, True), (1, 7, False), (2, 500, False), (2, 121, True)],
                                     "supplier_number long, day int, paid boolean")
    got = {(r.supplier_number, r.bucket_edge): (r.at_risk, r.paid_share) for r in payment_curves(observed, "supplier_number").collect()}
    assert len(got) == 2 * len(BUCKET_EDGES)
    third = pytest.approx(1 / 3)
    assert (got[1, 4], got[1, 5], got[1, 7], got[1, 9], got[1, 11]) == ((3, 0.0), (3, third), (2, third), (1, third), (0, 1.0))
    assert got[2, 120] == (2, 0.0)
