"""Point-in-time payment history of payers and suppliers, from events.

For an invoice issued on day ``t`` the history of its entity (payer or supplier)
is what was known at the end of day ``t - 1``:

* ``prev``: the largest ``days_to_pay`` on the latest clear date before ``t``
  that has one;
* ``avg`` / ``std``: mean and sample deviation of ``days_to_pay`` over invoices
  cleared in ``[t - 548, t - 1]``, rounded half-even to one decimal;
* ``outstanding``: count and sum of non-null amounts issued (by effective issue
  date) on or before ``t - 1`` and not cleared by then.

Instead of materialising one row per entity and calendar day, every invoice
becomes three events, all produced from a single scan with ``inline``:

* *issue* at its effective issue date: +1 open invoice and +amount;
* *clear* at its clear date: -1 and -amount, plus the payment's ``days_to_pay``;
* *probe* at ``invoice_date``, unless the issue event is on that day: nothing, but it
  guarantees a state row on the day every invoice looks up.

Events are summed per (entity, day) with map-side partial aggregation, so a hot
entity shrinks to at most one row per calendar day before any shuffle.  Running
and 548-day range windows, partitioned by entity, then turn the daily deltas into
state (the 548-day sums as differences of running totals, which keeps every
window frame incremental); a window partition holds one row per active day of
one entity, which is bounded by the calendar rather than by its invoice count.  The windows
end the day before, and only days of issue go on to the equi-join on
``(entity, invoice_date)`` that attaches the state to each invoice; that join is keyed
by entity *and* day, so a hot entity spreads over many tasks.  It merges sorted rows: the
states grow with the ledger and would not fit the driver as a broadcast table.

All sums are integers or decimals, so results do not depend on row order or
partitioning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashcast.constants import LOOKBACK_DAYS
from cashcast.functions.calendar import effective_issue_date

_AMOUNT = "decimal(38,2)"


def _event(day: Column, n: Column, amt: Column, cnt: Column, s1: Column, s2: Column, mx: Column, issued: Column) -> Column:
    return F.struct(day.alias("day"), n.alias("n_delta"), amt.alias("amt_delta"), cnt.alias("cnt"),
                    s1.alias("s1"), s2.alias("s2"), mx.alias("mx"), issued.alias("issued"))


def history_events(invoices: DataFrame, key: str) -> DataFrame:
    """Issue, clear and probe events of every invoice: ``(key, day, deltas..., issued)``.

    ``issued`` marks the days on which an invoice is dated.
    """
    amt = F.col("invoice_amt").cast(_AMOUNT)
    has_amt = F.col("invoice_amt").isNotNull().cast("long")
    dtp = F.col("days_to_pay").cast("long")
    has_dtp = F.col("days_to_pay").isNotNull().cast("long")
    zero_l = F.lit(0).cast("long")
    zero_a = F.lit(0).cast(_AMOUNT)
    no_mx = F.lit(None).cast("int")
    on_time = effective_issue_date().eqNullSafe(F.col("invoice_date"))
    issue = _event(effective_issue_date(), has_amt, F.coalesce(amt, zero_a), zero_l, zero_l, zero_l, no_mx, on_time)
    clear = _event(F.col("clear_date"), -has_amt, -F.coalesce(amt, zero_a), has_dtp,
                   F.coalesce(dtp, zero_l), F.coalesce(dtp * dtp, zero_l), F.col("days_to_pay"), F.lit(False))
    probe = _event(F.when(~on_time, F.col("invoice_date")), zero_l, zero_a, zero_l, zero_l, zero_l, no_mx, F.lit(True))
    return (invoices
            .select(key, F.inline(F.array(issue, clear, probe)))
            .where(F.col("day").isNotNull()))


def daily_events(invoices: DataFrame, key: str) -> DataFrame:
    """Events summed per (key, day); one row per day with any event."""
    return (history_events(invoices, key)
            .groupBy(key, "day")
            .agg(F.sum("n_delta").alias("n_delta"),
                 F.sum("amt_delta").alias("amt_delta"),
                 F.sum("cnt").alias("cnt"),
                 F.sum("s1").alias("s1"),
                 F.sum("s2").alias("s2"),
                 F.max("mx").alias("mx"),
                 F.max("issued").alias("issued")))


def rounded_mean(n: Column, s1: Column) -> Column:
    return F.when(n > 0, F.bround(s1.cast("double") / n.cast("double"), 1))


def rounded_std(n: Column, s1: Column, s2: Column) -> Column:
    """Sample deviation from count, sum and sum of squares, exact up to the final sqrt."""
    big = "decimal(38,0)"
    num = n.cast(big) * s2.cast(big) - s1.cast(big) * s1.cast(big)
    den = n.cast("double") * (n - 1).cast("double")
    return F.when(n > 1, F.bround(F.sqrt(num.cast("double") / den), 1))


def rolling_by_difference(df: DataFrame, key: str, day: str, cols: list[str], lookback: int,
                          days_ago: int = 0) -> DataFrame:
    """Add ``_<c>`` = sum of ``c`` over days in ``[last - lookback, last]``, for each column ``c``.

    ``last`` is ``day - days_ago``.  Computed as the running total as of ``last`` minus that as of
    ``last - lookback - 1``.
    Both frames start at the partition's first row, which Spark evaluates
    incrementally, so the cost is linear in the rows; a sliding range frame would be
    re-aggregated for every row.  Integer and decimal sums keep the difference exact.
    """
    # Order by a materialised column: every window then shares one sort.
    ordered = Window.partitionBy(key).orderBy("_day_n")
    cum = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def as_of(c: str, ago: int) -> Column:
        total = F.last(f"_cum_{c}").over(ordered.rangeBetween(Window.unboundedPreceding, -ago))
        return F.coalesce(total, F.lit(0).cast("long"))

    out = df if "_day_n" in df.columns else df.withColumn("_day_n", F.unix_date(day))
    out = out.select("*", *[F.sum(c).over(cum).alias(f"_cum_{c}") for c in cols])
    out = out.select("*", *[
        ((as_of(c, days_ago) if days_ago else F.col(f"_cum_{c}")) - as_of(c, days_ago + lookback + 1)).alias(f"_{c}")
        for c in cols])
    return out.drop(*[f"_cum_{c}" for c in cols])


def state_from_daily(daily: DataFrame, key: str, lookback: int = LOOKBACK_DAYS, days_ago: int = 0) -> DataFrame:
    """Apply running windows to daily deltas: state at the end of each day, or of the day ``days_ago`` before it.

    Rows sharing a day are peers of the range frames, so the input may hold several
    rows per (key, day) (e.g. a spine row and an event row) and all get the same state.
    """
    ordered = Window.partitionBy(key).orderBy("_day_n")
    cum = ordered.rangeBetween(Window.unboundedPreceding, -days_ago)
    rolled = rolling_by_difference(daily.withColumn("_day_n", F.unix_date("day")), key, "day",
                                   ["cnt", "s1", "s2"], lookback, days_ago)
    n, s1, s2 = F.col("_cnt"), F.col("_s1"), F.col("_s2")
    return (rolled.select(
        "*",
        F.last("mx", ignorenulls=True).over(cum).alias("prev_days_to_pay"),
        F.coalesce(F.sum("n_delta").over(cum), F.lit(0).cast("long")).alias("outstanding_invoices"),
        F.coalesce(F.sum("amt_delta").over(cum), F.lit(0)).cast(_AMOUNT).alias("outstanding_dollars"))
        .withColumn("avg_days_to_pay", rounded_mean(n, s1))
        .withColumn("std_days_to_pay", rounded_std(n, s1, s2))
        .drop("_day_n"))


STATE_COLUMNS = ("prev_days_to_pay", "avg_days_to_pay", "std_days_to_pay",
                 "outstanding_invoices", "outstanding_dollars")


def entity_state(invoices: DataFrame, key: str, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """State of each entity at the end of the day before every ``day`` on which an invoice of it is dated."""
    return (state_from_daily(daily_events(invoices, key), key, lookback, days_ago=1)
            .where("issued").select(key, "day", *STATE_COLUMNS))


def _renamed(prefix: str) -> dict[str, str]:
    return {
        "prev_days_to_pay": f"{prefix}_prev_days_to_pay",
        "avg_days_to_pay": f"avg_{prefix}_prev_days_to_pay",
        "std_days_to_pay": f"std_{prefix}_prev_days_to_pay",
        "outstanding_invoices": f"{prefix}_outstanding_invoices",
        "outstanding_dollars": f"{prefix}_outstanding_dollars",
    }


def attach_history(invoices: DataFrame, state: DataFrame, key: str, prefix: str, by_year: bool = False) -> DataFrame:
    """Give each invoice its entity's state at the end of the day before issue.

    A strict backward as-of join expressed as an equi-join: ``state`` has a row for the
    ``invoice_date`` of every invoice.  With ``by_year`` the rows leave the join in the order of an added
    ``invoice_year``, so that a table in folders by year can be written without sorting its wide rows.
    """
    st = state.withColumnsRenamed(_renamed(prefix)).withColumnRenamed("day", "invoice_date")
    if not by_year:
        return invoices.join(st.hint("merge"), [key, "invoice_date"])
    left, right = (side.withColumn("invoice_year", F.year("invoice_date")) for side in (invoices, st))
    return left.join(right.hint("merge"), ["invoice_year", key, "invoice_date"])


def entity_history(invoices: DataFrame, key: str, prefix: str, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """Invoices (non-null ``key`` and ``invoice_date``) plus the five history columns."""
    inv = invoices.where(F.col(key).isNotNull() & F.col("invoice_date").isNotNull())
    return attach_history(inv, entity_state(inv, key, lookback), key, prefix)


def history_as_of(invoices: DataFrame, key: str, prefix: str, as_of: _dt.date | str,
                  lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """One row per entity: the history an invoice of it issued on ``as_of`` would get.

    Needs no window: daily events are folded per entity by one aggregation with
    the as-of conditions inside it (``max_by`` picks the latest payment day).
    """
    t = F.to_date(F.lit(str(as_of)))
    inv = invoices.where(F.col(key).isNotNull() & F.col("invoice_date").isNotNull())
    known = F.col("day") <= F.date_sub(t, 1)
    recent = known & (F.col("day") >= F.date_sub(t, lookback + 1))
    # Conditions sit inside the aggregates, so entities whose invoices all come
    # later still get a row (with empty history) without a second pass.
    agg = (daily_events(inv, key).groupBy(key).agg(
        F.max_by("mx", F.when(known & F.col("mx").isNotNull(), F.unix_date("day"))).alias("prev"),
        F.sum(F.when(recent, F.col("cnt"))).alias("_n"),
        F.sum(F.when(recent, F.col("s1"))).alias("_s1"),
        F.sum(F.when(recent, F.col("s2"))).alias("_s2"),
        F.sum(F.when(known, F.col("n_delta"))).alias("_open_n"),
        F.sum(F.when(known, F.col("amt_delta"))).alias("_open_amt")))
    n = F.coalesce(F.col("_n"), F.lit(0).cast("long"))
    cols = _renamed(prefix)
    return agg.select(
        key,
        t.alias("as_of"),
        F.col("prev").cast("int").alias(cols["prev_days_to_pay"]),
        rounded_mean(n, F.col("_s1")).alias(cols["avg_days_to_pay"]),
        rounded_std(n, F.col("_s1"), F.col("_s2")).alias(cols["std_days_to_pay"]),
        F.coalesce(F.col("_open_n"), F.lit(0).cast("long")).alias(cols["outstanding_invoices"]),
        F.coalesce(F.col("_open_amt"), F.lit(0)).cast(_AMOUNT).alias(cols["outstanding_dollars"]))
