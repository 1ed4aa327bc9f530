"""Calendar expressions: effective issue date, month, weekday name and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cashcast.constants import WEEKDAYS


def effective_issue_date(invoice_date: Column | str = "invoice_date",
                         clear_date: Column | str = "clear_date") -> Column:
    """The earlier of issue and payment date; ``least`` skips a null argument."""
    return F.least(F.col(invoice_date) if isinstance(invoice_date, str) else invoice_date,
                   F.col(clear_date) if isinstance(clear_date, str) else clear_date)


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name ('Monday' .. 'Sunday')."""
    return F.date_format(F.col(d) if isinstance(d, str) else d, "EEEE")


def weekday_code(name: Column | str) -> Column:
    """Monday 0.0 .. Sunday 6.0; null for a missing or unknown name."""
    order = F.array(*[F.lit(w) for w in WEEKDAYS])
    n = F.col(name) if isinstance(name, str) else name
    return (F.nullif(F.array_position(order, n), F.lit(0)) - 1).cast("double")


def month_start(d: Column | str) -> Column:
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def one_hot_calendar_columns(month: Column | str = "invoice_month",
                             weekday: Column | str = "invoice_dayofweek") -> dict[str, Column]:
    """The 12 month and 7 weekday indicator columns, always all 19."""
    m = F.col(month) if isinstance(month, str) else month
    w = F.col(weekday) if isinstance(weekday, str) else weekday
    cols = {f"month_{i}": F.coalesce(m == i, F.lit(False)) for i in range(1, 13)}
    cols.update({f"dow_{d}": F.coalesce(w == d, F.lit(False)) for d in WEEKDAYS})
    return cols
