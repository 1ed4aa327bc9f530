"""Payment curves per supplier that learn from unpaid invoices too.

Leaving unpaid invoices out makes a supplier look faster than it is: the slow payments are the
ones still missing.  The product-limit (Kaplan-Meier) estimator counts an unpaid invoice as "not
paid within so many days" for as long as it has been open, and no longer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashcast.constants import BUCKET_EDGES
from cashcast.plans.ledger import CURRENT_INVOICES_SQL, load_current_invoices

AS_OF = _dt.date(2020, 3, 31)
SUPPLIER = "supplier_number"


def payment_curves(observed: DataFrame, group: str, edges: tuple[int, ...] = BUCKET_EDGES) -> DataFrame:
    """The product-limit estimate of each ``group`` at each edge, from ``day`` and whether it was ``paid`` then.

    Days are counted per group before any window, and those beyond the last edge as one day, so a
    window sees at most one row per day up to the last edge.
    """
    day = F.least(F.col("day"), F.lit(max(edges) + 1))
    counts = (observed.groupBy(group, day.alias("day"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("paid").cast("long")).alias("paid")))
    zero = F.lit(0).cast("long")
    marks = counts.select(group).distinct().select(
        group, F.explode(F.array(*[F.lit(int(e)) for e in edges])).alias("day"), zero.alias("n"), zero.alias("paid"))
    days = counts.unionByName(marks).groupBy(group, "day").agg(F.sum("n").alias("n"), F.sum("paid").alias("paid"))
    by_day = Window.partitionBy(group).orderBy("day")
    at_risk = F.sum("n").over(Window.partitionBy(group).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0))
    stay = F.when(F.col("at_risk") > 0, 1 - F.col("paid") / F.col("at_risk")).otherwise(1.0)
    return (days.withColumn("at_risk", at_risk)
            .withColumn("unpaid", F.product(stay).over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
            .where(F.col("day").isin(list(edges)))
            .select(group, F.col("day").cast("int").alias("bucket_edge"), "at_risk", (1 - F.col("unpaid")).alias("paid_share")))


def supplier_payment_curves(spark: SparkSession, data_dir: str, as_of: _dt.date | str = AS_OF) -> DataFrame:
    """Per supplier, the share of invoices paid within each bucket edge, as known on ``as_of``.

    Invoices paid by then count with their days to pay, or not at all if these are missing or
    negative; all others are followed from issue to ``as_of``.
    """
    today = F.to_date(F.lit(str(as_of)))
    paid = F.coalesce(F.col("clear_date") <= today, F.lit(False))
    observed = (load_current_invoices(spark, data_dir)
                .where(F.col(SUPPLIER).isNotNull() & (F.col("invoice_date") <= today))
                .select(SUPPLIER, paid.alias("paid"),
                        F.when(paid, F.col("days_to_pay")).otherwise(F.datediff(today, "invoice_date")).alias("day"))
                .where("day >= 0"))
    return payment_curves(observed, SUPPLIER)


SUPPLIER_PAYMENT_CURVES_SQL = f"""
WITH o AS (
  SELECT supplier_number, coalesce(clear_date <= DATE '{AS_OF}', false) AS paid,
    CASE WHEN clear_date <= DATE '{AS_OF}' THEN days_to_pay ELSE DATE '{AS_OF}' - invoice_date END AS day
  FROM ({CURRENT_INVOICES_SQL}) c WHERE supplier_number IS NOT NULL AND invoice_date <= DATE '{AS_OF}'
), k AS (SELECT * FROM o WHERE day >= 0),
d AS (
  SELECT a.supplier_number, a.day, count(*) FILTER (b.paid AND b.day = a.day) AS e, count(*) AS n
  FROM (SELECT DISTINCT supplier_number, day FROM k) a JOIN k b ON b.supplier_number = a.supplier_number AND b.day >= a.day
  GROUP BY 1, 2
), s AS (SELECT DISTINCT supplier_number FROM k)
SELECT s.supplier_number, e.edge::INTEGER AS bucket_edge,
  (SELECT count(*) FROM k WHERE k.supplier_number = s.supplier_number AND k.day >= e.edge) AS at_risk,
  1 - coalesce((SELECT product(1 - d.e / d.n) FROM d WHERE d.supplier_number = s.supplier_number AND d.day <= e.edge), 1)
    AS paid_share
FROM s, unnest([{", ".join(map(str, BUCKET_EDGES))}]) e(edge)
"""
