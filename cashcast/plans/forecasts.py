"""Jobs over stored forecasts: selection, validation, derived arrays and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.constants import BUCKET_EDGES, N_BUCKETS, QUANTILE_LEVELS
from cashcast.functions import distributions as dist
from cashcast.functions.buckets import days_bucket
from cashcast.functions.scoring import mean_of, pinball_per_level
from cashcast.operators.versions import latest_by
from cashcast.plans.ledger import CURRENT_INVOICES_SQL, load_current_invoices
from cashcast.sources.tables import read_payment_forecasts, read_quantile_forecasts, run_dir, write_table

_N_LEVELS = len(QUANTILE_LEVELS)


def _level_name(q: float) -> str:
    return f"q_{round(q * 100):02d}"


# ---------------------------------------------------------------- building blocks

def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Each invoice's forecast with the greatest ``scored_at`` (ties: greatest model_version)."""
    return latest_by(forecasts, "unique_invoice_id", "scored_at", "model_version")


def usable_current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest forecast per invoice, kept only when its pmf is valid."""
    return latest_forecasts(read_payment_forecasts(spark, data_dir)).where(dist.is_valid_pmf("pmf"))


def labelled_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current invoices paid in 0..120 days, with their actual bucket in days."""
    return (load_current_invoices(spark, data_dir)
            .where(F.col("days_to_pay").between(0, 120))
            .withColumn("days_bucket", days_bucket("days_to_pay")))


def with_predicted_days(df: DataFrame, pmf: str = "pmf") -> DataFrame:
    """Add ``_pred``: the quantile in days at each level, read off the pmf's running sum."""
    return dist.with_quantile_days(df, pmf, "_pred")


def row_score(actual: str = "days_bucket", predicted: str = "_pred") -> F.Column:
    """Mean over levels of the pinball loss of one row."""
    return mean_of(pinball_per_level(F.col(actual), F.col(predicted)))


def _scored_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid forecasts joined to labelled current invoices (invoice ids and dates win)."""
    fc = usable_current_forecasts(spark, data_dir).select("unique_invoice_id", "pmf")
    inv = labelled_invoices(spark, data_dir).select(
        "unique_invoice_id", "supplier_number", "invoice_date", "days_bucket")
    return with_predicted_days(fc.join(inv, "unique_invoice_id"))


# ---------------------------------------------------------------- selection and checks

def current_payment_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invoice's latest stored distribution forecast, values copied as stored."""
    return latest_forecasts(read_payment_forecasts(spark, data_dir)).select(
        "unique_invoice_id", "supplier_number", "unique_payer_id", "pmf", "model_version", "scored_at")


def invalid_forecast_rows(pmf: DataFrame, quantiles: DataFrame) -> DataFrame:
    """Rows no scoring job may use, with the first failing check."""
    a = pmf.select(F.lit("payment_forecasts").alias("source"), "unique_invoice_id", "scored_at",
                   dist.invalid_reason("pmf", N_BUCKETS).alias("reason"))
    b = quantiles.select(F.lit("quantile_forecasts").alias("source"), "unique_invoice_id", "scored_at",
                         dist.invalid_reason("quantile_days", _N_LEVELS).alias("reason"))
    return a.unionByName(b).where(F.col("reason").isNotNull())


def invalid_forecasts(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Check both forecast tables, write the rejected rows and return them."""
    out_path = out_path or run_dir(spark, "invalid_forecasts", source=data_dir)
    write_table(invalid_forecast_rows(read_payment_forecasts(spark, data_dir),
                                      read_quantile_forecasts(spark, data_dir)), out_path)
    return spark.read.parquet(out_path)


# ---------------------------------------------------------------- derived arrays

def pmf_to_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_current_forecasts(spark, data_dir).select(
        "unique_invoice_id", dist.cumulative("pmf").alias("cdf"))


def cdf_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return (usable_current_forecasts(spark, data_dir)
            .select("unique_invoice_id", dist.cumulative("pmf").alias("_cdf"))
            .select("unique_invoice_id", dist.quantile_indexes("_cdf").alias("quantile_index"))
            .withColumn("quantile_days", dist.index_to_edge("quantile_index")))


def monotone_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each stored quantile row ascending; flag rows whose stored order crossed."""
    q = F.col("quantile_days")
    usable = q.isNotNull() & (F.size(q) == _N_LEVELS) & ~dist.has_bad_entry(q, allow_infinite=True)
    return (read_quantile_forecasts(spark, data_dir).where(usable)
            .select("unique_invoice_id", F.array_sort(q).alias("_sorted"), q.alias("_stored"))
            .select("unique_invoice_id", F.col("_sorted").alias("quantile_days"),
                    (F.col("_sorted") != F.col("_stored")).alias("was_crossing")))


def distribution_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One column per bucket probability (``p_<edge>``) and per quantile level (``q_<NN>``)."""
    fc = dist.with_quantile_days(usable_current_forecasts(spark, data_dir), "pmf", "_q")
    return fc.select(
        "unique_invoice_id", "supplier_number", "unique_payer_id",
        *[F.col("pmf")[i].alias(f"p_{e}") for i, e in enumerate(BUCKET_EDGES)],
        *[F.col("_q")[i].alias(_level_name(q)) for i, q in enumerate(QUANTILE_LEVELS)])


# ---------------------------------------------------------------- scores

def forecast_crps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid stored forecast against the actual bucket, per model version."""
    fc = read_payment_forecasts(spark, data_dir).where(dist.is_valid_pmf("pmf")) \
        .select("unique_invoice_id", "model_version", "pmf")
    inv = labelled_invoices(spark, data_dir).select("unique_invoice_id", "days_bucket")
    scored = with_predicted_days(fc.join(inv, "unique_invoice_id"))
    return (scored.groupBy("model_version")
            .agg(F.count(F.lit(1)).alias("n_invoices"), F.avg(row_score()).alias("crps")))


def crps_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_scored_current(spark, data_dir).where(F.col("supplier_number").isNotNull())
            .groupBy("supplier_number")
            .agg(F.count(F.lit(1)).alias("n_invoices"), F.avg(row_score()).alias("crps")))


def crps_by_invoice_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_scored_current(spark, data_dir).where(F.col("invoice_date").isNotNull())
            .groupBy(F.trunc("invoice_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_invoices"), F.avg(row_score()).alias("crps")))


def _quantile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    q = F.col("quantile_days")
    usable = q.isNotNull() & (F.size(q) == _N_LEVELS) & ~dist.has_bad_entry(q)
    stored = read_quantile_forecasts(spark, data_dir).where(usable).select("unique_invoice_id", "quantile_days")
    inv = labelled_invoices(spark, data_dir).select("unique_invoice_id", "days_bucket")
    return stored.join(inv, "unique_invoice_id")


def _per_level(agg_row: DataFrame, value_cols: list[str], names: tuple[str, str]) -> DataFrame:
    """Turn one aggregated row with a column per level into one row per level."""
    pairs = ", ".join(f"{QUANTILE_LEVELS[i]}D, `{c}`" for i, c in enumerate(value_cols))
    return agg_row.selectExpr("n", f"stack({len(value_cols)}, {pairs}) AS ({names[0]}, {names[1]})") \
        .select(names[0], "n", names[1])


def quantile_pinball_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pinball loss per level for stored quantile forecasts, values taken as stored."""
    rows = _quantile_rows(spark, data_dir)
    losses = pinball_per_level(F.col("days_bucket"), F.col("quantile_days"))
    agg = rows.select(losses.alias("_l")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col("_l")[i]).alias(f"l{i}") for i in range(_N_LEVELS)])
    return _per_level(agg, [f"l{i}" for i in range(_N_LEVELS)], ("level", "mean_loss"))


def quantile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows whose actual bucket is at or below each stored quantile."""
    rows = _quantile_rows(spark, data_dir)
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg((F.col("days_bucket") <= F.col("quantile_days")[i]).cast("double")).alias(f"c{i}")
          for i in range(_N_LEVELS)])
    return _per_level(agg, [f"c{i}" for i in range(_N_LEVELS)], ("level", "coverage"))


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted probability against observed frequency, for each of the 26 buckets.

    One aggregation computes 52 sums over the joined rows; the single result row is
    then unpivoted, so the big table is never exploded.
    """
    fc = usable_current_forecasts(spark, data_dir).select("unique_invoice_id", "pmf")
    inv = labelled_invoices(spark, data_dir).select("unique_invoice_id", "days_bucket")
    rows = fc.join(inv, "unique_invoice_id")
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col("pmf")[i]).alias(f"m{i}") for i in range(N_BUCKETS)],
        *[F.avg((F.col("days_bucket") == e).cast("double")).alias(f"o{i}") for i, e in enumerate(BUCKET_EDGES)])
    parts = ", ".join(f"{e}, m{i}, o{i}" for i, e in enumerate(BUCKET_EDGES))
    return agg.selectExpr(
        f"stack({N_BUCKETS}, {parts}) AS (bucket_edge, mean_predicted, observed_rate)", "n") \
        .select(F.col("bucket_edge").cast("int"), "n", "mean_predicted", "observed_rate")


def rescored_forecast_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For invoices with two or more valid forecasts: median in days at the first and last score."""
    fc = read_payment_forecasts(spark, data_dir).where(dist.is_valid_pmf("pmf"))
    med = dist.quantile_days(dist.cumulative("pmf"), levels=(0.5,))[0]
    rows = fc.select("unique_invoice_id", "model_version", "scored_at", med.alias("median"))
    order = F.struct("scored_at", "model_version")
    val = F.struct("model_version", "median")
    g = (rows.groupBy("unique_invoice_id")
         .agg(F.count(F.lit(1)).alias("_n"), F.min_by(val, order).alias("_f"), F.max_by(val, order).alias("_l"))
         .where(F.col("_n") >= 2))
    return g.select(
        "unique_invoice_id",
        F.col("_f.model_version").alias("first_version"),
        F.col("_l.model_version").alias("last_version"),
        F.col("_f.median").alias("first_median"),
        F.col("_l.median").alias("last_median"),
        (F.col("_l.median") - F.col("_f.median")).alias("shift"))


def fair_supplier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores per supplier, drawn towards the mean of all invoices where few invoices back them.

    A supplier's own mean counts in full only as far as suppliers really differ: the spread
    between them, beyond what chance explains, is set against the spread within (empirical Bayes).
    """
    scores = (_scored_current(spark, data_dir).where(F.col("supplier_number").isNotNull())
              .select("supplier_number", row_score().alias("loss"))
              .groupBy("supplier_number").agg(F.count(F.lit(1)).alias("n_invoices"), F.avg("loss").alias("crps"),
                                              F.var_pop("loss").alias("spread")))
    n, own = F.col("n_invoices"), F.col("crps")
    whole = scores.agg(F.sum(n).alias("n_all"), F.count(F.lit(1)).alias("suppliers"),
                       (F.sum(n * own) / F.sum(n)).alias("mean"), F.sum(n * F.col("spread")).alias("within_sum"),
                       F.sum(n * own * own).alias("square_sum"), F.sum(n * n).alias("n_squares"))
    n_all, suppliers, mean = F.col("n_all"), F.col("suppliers"), F.col("mean")
    within = F.when(n_all > suppliers, F.col("within_sum") / (n_all - suppliers))
    between_sum = F.col("square_sum") - n_all * mean * mean
    between = F.when(suppliers > 1, F.greatest(F.lit(0.0), (between_sum - (suppliers - 1) * within)
                                               / (n_all - F.col("n_squares") / n_all)))
    spreads = whole.select("mean", within.alias("within"), between.alias("between"))  # one row
    weight = F.coalesce(F.when(F.col("between") > 0, F.col("between") / (F.col("between") + F.col("within") / n)), F.lit(0.0))
    return (scores.crossJoin(F.broadcast(spreads))
            .select("supplier_number", "n_invoices", "crps", (mean + (own - mean) * weight).alias("fair_crps")))


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of model versions, the difference of their scores on shared invoices and its 95% interval.

    An invoice that is hard for one version is hard for the other, so the differences per invoice
    are compared, not the two means.  Their mean is close to normal for the many invoices that
    versions share, which gives the interval in the same pass and the same one for any partitioning.
    """
    fc = read_payment_forecasts(spark, data_dir).where(dist.is_valid_pmf("pmf")) \
        .select("unique_invoice_id", "model_version", "pmf")
    inv = labelled_invoices(spark, data_dir).select("unique_invoice_id", "days_bucket")
    losses = (with_predicted_days(fc.join(inv, "unique_invoice_id"))
              .groupBy("unique_invoice_id", "model_version").agg(F.min(row_score()).alias("loss")))
    scored = losses.groupBy("unique_invoice_id").agg(
        F.array_sort(F.collect_list(F.struct("model_version", "loss"))).alias("versions"))  # one entry per version
    pairs = (scored.where(F.size("versions") > 1)
             .select("versions", F.posexplode("versions").alias("place", "a"))
             .select("a", F.explode(F.slice("versions", F.col("place") + 2, F.size("versions"))).alias("b")))
    n = F.col("n_invoices")
    half = 1.96 * F.col("deviation") / F.sqrt(n)
    return (pairs.groupBy(F.col("a.model_version").alias("version_a"), F.col("b.model_version").alias("version_b"))
            .agg(F.count(F.lit(1)).alias("n_invoices"), F.avg("a.loss").alias("crps_a"), F.avg("b.loss").alias("crps_b"),
                 F.stddev_samp(F.col("b.loss") - F.col("a.loss")).alias("deviation"))
            .where(n > 1)
            .withColumn("difference", F.col("crps_b") - F.col("crps_a"))
            .select("version_a", "version_b", "n_invoices", "crps_a", "crps_b", "difference",
                    (F.col("difference") - half).alias("low"), (F.col("difference") + half).alias("high")))


# ---------------------------------------------------------------- oracle SQL (DuckDB)

_VALID_PMF = "(pmf IS NOT NULL AND len(pmf) = 26 AND NOT list_bool_or(list_transform(pmf, lambda x: x IS NULL OR isnan(x))))"
_EDGES = "[" + ", ".join(str(e) for e in BUCKET_EDGES) + "]"
_LEVELS = "[" + ", ".join(str(q) for q in QUANTILE_LEVELS) + "]"


def _quantile_days_sql(pmf: str) -> str:
    cdf = f"list_transform(range(1, len({pmf}) + 1), lambda i: list_sum({pmf}[1:i]))"
    return (f"list_transform({_LEVELS}, lambda q: {_EDGES}[greatest(coalesce(list_position("
            f"list_transform({cdf}, lambda c: c > q), true), 0), 1)])")


_BUCKET_SQL = f"(SELECT min(e) FROM unnest({_EDGES}) t(e) WHERE e >= days_to_pay)"

CURRENT_PAYMENT_FORECASTS_SQL = """
SELECT unique_invoice_id, supplier_number, unique_payer_id, pmf, model_version, scored_at
FROM payment_forecasts
QUALIFY row_number() OVER (PARTITION BY unique_invoice_id ORDER BY scored_at DESC, model_version DESC) = 1
"""

INVALID_FORECASTS_SQL = """
SELECT * FROM (
  SELECT 'payment_forecasts' AS source, unique_invoice_id, scored_at,
    CASE WHEN pmf IS NULL THEN 'null_array' WHEN len(pmf) <> 26 THEN 'wrong_width'
         WHEN list_bool_or(list_transform(pmf, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'not_finite' END AS reason
  FROM payment_forecasts
  UNION ALL
  SELECT 'quantile_forecasts', unique_invoice_id, scored_at,
    CASE WHEN quantile_days IS NULL THEN 'null_array' WHEN len(quantile_days) <> 11 THEN 'wrong_width'
         WHEN list_bool_or(list_transform(quantile_days, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'not_finite' END
  FROM quantile_forecasts
) WHERE reason IS NOT NULL
"""

_CURRENT_VALID = f"(SELECT * FROM ({CURRENT_PAYMENT_FORECASTS_SQL}) WHERE {_VALID_PMF})"

PMF_TO_CDF_SQL = f"""
SELECT unique_invoice_id, list_transform(range(1, 27), lambda i: list_sum(pmf[1:i])) AS cdf FROM {_CURRENT_VALID}
"""

CDF_QUANTILES_SQL = f"""
SELECT unique_invoice_id, quantile_index, list_transform(quantile_index, lambda i: {_EDGES}[i + 1]) AS quantile_days
FROM (
  SELECT unique_invoice_id,
    list_transform({_LEVELS}, lambda q: greatest(coalesce(list_position(
      list_transform(list_transform(range(1, 27), lambda i: list_sum(pmf[1:i])), lambda c: c > q), true), 0) - 1, 0))
      AS quantile_index
  FROM {_CURRENT_VALID})
"""

MONOTONE_QUANTILES_SQL = """
SELECT unique_invoice_id, list_sort(quantile_days) AS quantile_days,
       list_sort(quantile_days) <> quantile_days AS was_crossing
FROM quantile_forecasts
WHERE quantile_days IS NOT NULL AND len(quantile_days) = 11
  AND NOT list_bool_or(list_transform(quantile_days, lambda x: x IS NULL OR isnan(x)))
"""

_LABELLED = f"""(SELECT unique_invoice_id, supplier_number, invoice_date, {_BUCKET_SQL} AS days_bucket
   FROM ({CURRENT_INVOICES_SQL}) c WHERE days_to_pay BETWEEN 0 AND 120)"""

_ROW_LOSS = (f"list_avg(list_transform(range(1, 12), lambda i: greatest({_LEVELS}[i] * (days_bucket - pred[i]), "
             f"({_LEVELS}[i] - 1) * (days_bucket - pred[i]))))")

FORECAST_CRPS_SQL = f"""
WITH r AS (
  SELECT f.model_version, l.days_bucket, {_quantile_days_sql('f.pmf')} AS pred
  FROM payment_forecasts f JOIN {_LABELLED} l USING (unique_invoice_id)
  WHERE {_VALID_PMF.replace('pmf', 'f.pmf')}
)
SELECT model_version, count(*) AS n_invoices, avg({_ROW_LOSS}) AS crps FROM r GROUP BY 1
"""

_SCORED_CURRENT = f"""(SELECT l.supplier_number, l.invoice_date, l.days_bucket, {_quantile_days_sql('f.pmf')} AS pred
   FROM {_CURRENT_VALID} f JOIN {_LABELLED} l USING (unique_invoice_id))"""

CRPS_BY_SUPPLIER_SQL = f"""
SELECT supplier_number, count(*) AS n_invoices, avg({_ROW_LOSS}) AS crps
FROM {_SCORED_CURRENT} r WHERE supplier_number IS NOT NULL GROUP BY 1
"""

CRPS_BY_INVOICE_MONTH_SQL = f"""
SELECT date_trunc('month', invoice_date)::DATE AS month, count(*) AS n_invoices, avg({_ROW_LOSS}) AS crps
FROM {_SCORED_CURRENT} r WHERE invoice_date IS NOT NULL GROUP BY 1
"""

_QUANTILE_ROWS = f"""(SELECT q.quantile_days, l.days_bucket FROM quantile_forecasts q JOIN {_LABELLED} l
   USING (unique_invoice_id)
   WHERE q.quantile_days IS NOT NULL AND len(q.quantile_days) = 11
     AND NOT list_bool_or(list_transform(q.quantile_days, lambda x: x IS NULL OR isnan(x) OR isinf(x))))"""

QUANTILE_PINBALL_LOSS_SQL = f"""
SELECT {_LEVELS}[i] AS level, count(*) AS n,
  avg(greatest({_LEVELS}[i] * (days_bucket - quantile_days[i]), ({_LEVELS}[i] - 1) * (days_bucket - quantile_days[i])))
    AS mean_loss
FROM {_QUANTILE_ROWS} r, range(1, 12) t(i) GROUP BY i
"""

QUANTILE_COVERAGE_SQL = f"""
SELECT {_LEVELS}[i] AS level, count(*) AS n, avg(CASE WHEN days_bucket <= quantile_days[i] THEN 1.0 ELSE 0.0 END)
  AS coverage
FROM {_QUANTILE_ROWS} r, range(1, 12) t(i) GROUP BY i
"""

FORECAST_CALIBRATION_SQL = f"""
WITH r AS (SELECT f.pmf, l.days_bucket FROM {_CURRENT_VALID} f JOIN {_LABELLED} l USING (unique_invoice_id))
SELECT {_EDGES}[i]::INTEGER AS bucket_edge, count(*) AS n, avg(pmf[i]) AS mean_predicted,
  avg(CASE WHEN days_bucket = {_EDGES}[i] THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM r, range(1, 27) t(i) GROUP BY i
"""

RESCORED_FORECAST_CHANGES_SQL = f"""
WITH v AS (
  SELECT unique_invoice_id, model_version, scored_at, {_quantile_days_sql('pmf')}[6] AS median
  FROM payment_forecasts WHERE {_VALID_PMF}
), g AS (
  SELECT unique_invoice_id, count(*) AS n,
    arg_min((model_version, median), (scored_at, model_version)) AS f,
    arg_max((model_version, median), (scored_at, model_version)) AS l
  FROM v GROUP BY 1
)
SELECT unique_invoice_id, f[1] AS first_version, l[1] AS last_version, f[2] AS first_median,
       l[2] AS last_median, l[2] - f[2] AS shift
FROM g WHERE n >= 2
"""

_WIDE_P = ", ".join(f"pmf[{i + 1}] AS p_{e}" for i, e in enumerate(BUCKET_EDGES))
_WIDE_Q = ", ".join(f"qd[{i + 1}] AS {_level_name(q)}" for i, q in enumerate(QUANTILE_LEVELS))
DISTRIBUTION_WIDE_SQL = f"""
SELECT unique_invoice_id, supplier_number, unique_payer_id, {_WIDE_P}, {_WIDE_Q}
FROM (SELECT *, {_quantile_days_sql('pmf')} AS qd FROM {_CURRENT_VALID})
"""

FAIR_SUPPLIER_SCORES_SQL = f"""
WITH l AS (SELECT supplier_number, {_ROW_LOSS} AS loss FROM {_SCORED_CURRENT} r WHERE supplier_number IS NOT NULL),
s AS (SELECT supplier_number, count(*) AS n, avg(loss) AS m FROM l GROUP BY 1),
t AS (SELECT (SELECT avg(loss) FROM l) AS m, sum(n) AS n, count(*) AS j,
        (SELECT sum((l.loss - s.m) ** 2) FROM l JOIN s USING (supplier_number)) / nullif(sum(n) - count(*), 0) AS w,
        sum(n ** 2) AS squares FROM s),
b AS (SELECT t.*, greatest(0, ((SELECT sum(s.n * (s.m - t.m) ** 2) FROM s) - (j - 1) * w) / nullif(n - squares / n, 0)) AS b FROM t)
SELECT s.supplier_number, s.n AS n_invoices, s.m AS crps,
  CASE WHEN b.b > 0 AND b.j > 1 AND b.w IS NOT NULL THEN b.m + (s.m - b.m) * b.b / (b.b + b.w / s.n) ELSE b.m END AS fair_crps
FROM s, b
"""

COMPARE_MODEL_VERSIONS_SQL = f"""
WITH r AS (
  SELECT f.unique_invoice_id, f.model_version, l.days_bucket, {_quantile_days_sql('f.pmf')} AS pred
  FROM payment_forecasts f JOIN {_LABELLED} l USING (unique_invoice_id)
  WHERE {_VALID_PMF.replace('pmf', 'f.pmf')}
), k AS (SELECT unique_invoice_id, model_version, min({_ROW_LOSS}) AS loss FROM r GROUP BY 1, 2),
p AS (
  SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS n_invoices, avg(a.loss) AS crps_a,
    avg(b.loss) AS crps_b, avg(b.loss - a.loss) AS difference, 1.96 * stddev_samp(b.loss - a.loss) / sqrt(count(*)) AS h
  FROM k a JOIN k b ON a.unique_invoice_id = b.unique_invoice_id AND a.model_version < b.model_version GROUP BY 1, 2
)
SELECT * EXCLUDE (h), difference - h AS low, difference + h AS high FROM p WHERE n_invoices > 1
"""
