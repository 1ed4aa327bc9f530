"""Fixed values of the forecasting problem.

They must stay equal to the original forecaster's values for results to agree.
"""

from __future__ import annotations

import datetime as _dt

# Upper edges, in days, of the 26 days-to-pay buckets, in bucket order.
BUCKET_EDGES: tuple[int, ...] = (
    0, 1, 2, 3, 4, 5, 6, 7, 9, 11, 13, 15, 17, 20, 25, 30, 35, 40, 50, 60, 70, 80, 90, 100, 110, 120,
)
N_BUCKETS = len(BUCKET_EDGES)

# Quantile levels read off each forecast distribution, in ascending order.
QUANTILE_LEVELS: tuple[float, ...] = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95)

# Weekday names in encoding order: Monday is 0, Sunday is 6.
WEEKDAYS: tuple[str, ...] = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Rolling history covers clear dates in [d - LOOKBACK_DAYS, d]; 548 calendar days.
LOOKBACK_DAYS = 547

# Invoices issued on or before this date train the model; later ones test it.
TRAIN_CUTOFF = _dt.date(2018, 1, 1)

# The five history values computed per entity, by suffix.
HISTORY_VALUES = ("prev_days_to_pay", "avg_prev_days_to_pay", "std_prev_days_to_pay",
                  "outstanding_invoices", "outstanding_dollars")


def history_columns(prefix: str) -> list[str]:
    """Names of the five history columns for ``prefix`` ('payer' or 'vendor')."""
    return [
        f"{prefix}_prev_days_to_pay",
        f"avg_{prefix}_prev_days_to_pay",
        f"std_{prefix}_prev_days_to_pay",
        f"{prefix}_outstanding_invoices",
        f"{prefix}_outstanding_dollars",
    ]


# The 14 model inputs, in the order the model sees them.
MODEL_FEATURES: tuple[str, ...] = (
    "invoice_amt",
    *history_columns("payer"),
    *history_columns("vendor"),
    "invoice_month",
    "invoice_dayofweek",
    "is_us_holiday",
)
CATEGORICAL_FEATURES: tuple[str, ...] = ("invoice_month", "invoice_dayofweek", "is_us_holiday")

ID_COLUMNS: tuple[str, ...] = ("supplier_number", "unique_invoice_id", "unique_payer_id")
