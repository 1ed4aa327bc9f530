"""Model jobs: train, save, reload and score the days-to-pay bucket models.

Training reads the written feature table (a short lineage), fits MLlib models
across the cluster and saves them with their feature step.  Scores are quantile
losses in days (see :mod:`cashcast.functions.scoring`).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.constants import BUCKET_EDGES, N_BUCKETS, QUANTILE_LEVELS, TRAIN_CUTOFF
from cashcast.functions import distributions as dist
from cashcast.functions.scoring import mean_of, pinball_per_level
from cashcast.operators import model as M
from cashcast.operators.hazard_trees import fit_hazard_trees
from cashcast.plans.cashflow import cash_by_period, write_curves
from cashcast.plans.features import labelled_rows, load_invoice_features
from cashcast.sources import versioned as V
from cashcast.sources.tables import input_fingerprint, run_dir, table_path, work_dir, write_table

IDS = ("unique_invoice_id", "supplier_number", "unique_payer_id")


def _training_rows(spark: SparkSession, data_dir: str, cutoff=TRAIN_CUTOFF) -> DataFrame:
    return M.with_training_label(labelled_rows(load_invoice_features(spark, data_dir), cutoff))


def _model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the model for the present extract and calendar is kept; a change of either needs a new one."""
    prints = "-".join(input_fingerprint(spark, table_path(data_dir, t)) for t in ("invoice_ledger", "holiday_calendar"))
    return f"{work_dir(spark, 'models', name, source=data_dir)}/fp={prints}"


def save_model(model: PipelineModel, store: str) -> PipelineModel:
    """Save ``model`` as a new committed entry of the model store at ``store`` and reload it.

    Each save goes to a fresh folder and is marked committed only once complete, so a
    save stopped half-way is never loaded and no earlier model is replaced.
    """
    path = V.attempt_path(store)
    model.write().save(path)
    V.mark_committed(SparkSession.active(), path)
    return PipelineModel.load(path)


def load_model(spark: SparkSession, store: str) -> PipelineModel | None:
    """The newest committed model in ``store``, or None when it holds none."""
    saved = V.committed_attempts(spark, store)
    return PipelineModel.load(saved[-1]) if saved else None


def _score_rows(df: DataFrame, pmf: str = "pmf", unit: str = "days") -> DataFrame:
    """Add the loss of each row, averaged over levels.

    ``unit="days"`` reads each quantile as the bucket's upper edge in days, the unit
    of the label.  ``unit="index"`` keeps the bucket index instead, which is how the
    original forecaster scored (index against days; they agree only up to 7).
    """
    if unit not in ("days", "index"):
        raise ValueError(f"unit must be 'days' or 'index', not {unit!r}")
    values = BUCKET_EDGES if unit == "days" else range(N_BUCKETS)
    return df.withColumn("_loss", M.quantile_loss(F.col(pmf), F.col("days_bucket"), values))


def _crps_by_split(scored: DataFrame, unit: str = "days") -> DataFrame:
    return (_score_rows(scored, unit=unit).groupBy("split")
            .agg(F.count(F.lit(1)).alias("n_invoices"), F.avg("_loss").alias("crps")))


# ---------------------------------------------------------------- bucket model

def fit_bucket_model(train: DataFrame, path: str, **params) -> PipelineModel:
    return save_model(M.fit_spread(M.bucket_pipeline(**params), train), path)


def load_or_fit_bucket_model(spark: SparkSession, data_dir: str, path: str | None = None) -> PipelineModel:
    """The saved bucket model for ``data_dir``; trained and saved first if there is none."""
    path = path or _model_path(spark, data_dir, "bucket_model")
    model = load_model(spark, path)
    if model is None:
        rows = _training_rows(spark, data_dir)
        model = fit_bucket_model(rows.where(F.col("split") == "train"), path)
    return model


def predict_pmf(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    out = model.transform(rows)
    return out.select(*keep, M.predicted_pmf(out).alias("pmf"))


def train_bucket_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the bucket classifier on invoices up to the cutoff, save it, return test distributions.

    Predictions come from the reloaded model, so they are what any later job loading
    the saved model will produce.
    """
    model_path = model_path or _model_path(spark, data_dir, "bucket_model")
    rows = _training_rows(spark, data_dir)
    model = fit_bucket_model(rows.where(F.col("split") == "train"), model_path)
    return predict_pmf(model, rows.where(F.col("split") == "test"), IDS)


def model_crps(spark: SparkSession, data_dir: str, unit: str = "days") -> DataFrame:
    """Score the saved model's distributions on its training and test invoices (see ``_score_rows``)."""
    model = load_or_fit_bucket_model(spark, data_dir)
    rows = _training_rows(spark, data_dir)
    return _crps_by_split(predict_pmf(model, rows, ("split", "days_bucket")), unit)


def score_open_invoices(spark: SparkSession, data_dir: str, model_path: str | None = None,
                        out_path: str | None = None) -> DataFrame:
    """Load the saved model, score every open invoice, write and return pmf, cdf and quantiles."""
    model = load_or_fit_bucket_model(spark, data_dir, model_path)
    out_path = out_path or run_dir(spark, "open_invoice_scores", source=data_dir)
    feats = load_invoice_features(spark, data_dir).where(F.col("clear_date").isNull())
    scored = (predict_pmf(model, feats, IDS)
              .withColumn("cdf", dist.cumulative("pmf"))
              .withColumn("quantiles", dist.quantile_days("cdf")))
    write_table(scored, out_path)
    return spark.read.parquet(out_path)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each of the 14 inputs in the saved forest, largest first, with a rank."""
    model = load_or_fit_bucket_model(spark, data_dir)
    weights = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(name, float(w)) for name, w in zip(M.INPUT_NAMES, weights)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    from pyspark.sql import Window
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), "feature")))


# ---------------------------------------------------------------- recalibrated bucket model

def fit_recalibrated_model(train: DataFrame, store: str, held_out: int = 5, **params) -> None:
    """Fit the bucket model on most of ``train`` and its correction on the rest; save both as one entry of ``store``.

    One training invoice in ``held_out`` serves the correction only.
    """
    rest = F.pmod(F.xxhash64("unique_invoice_id"), F.lit(held_out)) == 0
    model = M.fit_spread(M.bucket_pipeline(**params), train.where(~rest))
    correction = M.fit_correction(predict_pmf(model, train.where(rest), ("bucket_index",)))
    path = V.attempt_path(store)
    model.write().save(path)
    write_table(train.sparkSession.createDataFrame([(correction,)], "correction array<double>"), f"{path}/correction")
    V.mark_committed(train.sparkSession, path)


def predict_recalibrated(spark: SparkSession, store: str, rows: DataFrame, keep: Sequence[str] = IDS) -> DataFrame:
    """The model's distribution of each row and the corrected one, by the newest model in ``store``."""
    path = V.committed_attempts(spark, store)[-1]
    correction = spark.read.schema("correction array<double>").parquet(f"{path}/correction").first()[0]
    return (predict_pmf(PipelineModel.load(path), rows, keep)
            .withColumn("recalibrated_pmf", M.corrected_pmf(F.col("pmf"), correction)))


def recalibrated_bucket_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit and save a bucket model whose stated chances come true about as often as stated; return test distributions."""
    store = model_path or _model_path(spark, data_dir, "recalibrated_bucket_model")
    rows = _training_rows(spark, data_dir)
    fit_recalibrated_model(rows.where(F.col("split") == "train"), store)
    return predict_recalibrated(spark, store, rows.where(F.col("split") == "test"))


# ---------------------------------------------------------------- class-frequency baseline

def class_frequencies(train: DataFrame) -> list[float]:
    """Share of training rows in each of the 26 buckets (a 26-number fitted model)."""
    counts = dict(train.groupBy("bucket_index").count().collect())
    total = sum(counts.values())
    return [counts.get(i, 0) / total if total else 0.0 for i in range(N_BUCKETS)]


def baseline_quantiles(pmf: Sequence[float]) -> list[int]:
    """Edge of the first bucket whose running sum is strictly above each level (edge 0 if none)."""
    out, running = [], []
    acc = 0.0
    for p in pmf:
        acc += p
        running.append(acc)
    for q in QUANTILE_LEVELS:
        idx = next((i for i, c in enumerate(running) if c > q), 0)
        out.append(BUCKET_EDGES[idx])
    return out


def class_frequency_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the no-feature benchmark: training bucket frequencies as every invoice's distribution."""
    rows = _training_rows(spark, data_dir).select("split", "bucket_index", "days_bucket")
    pred = baseline_quantiles(class_frequencies(rows.where(F.col("split") == "train")))
    loss = mean_of(pinball_per_level(F.col("days_bucket"), F.array(*[F.lit(p) for p in pred])))
    return (rows.groupBy("split")
            .agg(F.count(F.lit(1)).alias("n_invoices"), F.avg(loss).alias("crps")))


# ---------------------------------------------------------------- quantile model

LEAF_SCHEMA = "tree int, leaf double, leaf_days array<int>"


def fit_quantile_model(train: DataFrame, store: str, **params) -> None:
    """Fit the quantile forest and save it with its leaves' quantiles as one new entry of ``store``."""
    model = M.fit_spread(M.quantile_pipeline(**params), train)
    path = V.attempt_path(store)
    model.write().save(path)
    write_table(M.leaf_quantiles(model.transform(train)), f"{path}/leaf_quantiles")
    V.mark_committed(train.sparkSession, path)


def predict_quantiles(spark: SparkSession, store: str, rows: DataFrame, keys: Sequence[str] = IDS) -> DataFrame:
    """Days to pay at the 11 quantile levels for ``rows``, by the newest model in ``store``."""
    path = V.committed_attempts(spark, store)[-1]
    leaves = spark.read.schema(LEAF_SCHEMA).parquet(f"{path}/leaf_quantiles")
    return M.predicted_quantiles(PipelineModel.load(path).transform(rows), leaves, keys)


def train_quantile_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit a forest that predicts days to pay at each quantile level, save it, return the test invoices' forecasts."""
    store = model_path or _model_path(spark, data_dir, "quantile_model")
    rows = _training_rows(spark, data_dir)
    fit_quantile_model(rows.where(F.col("split") == "train"), store)
    return predict_quantiles(spark, store, rows.where(F.col("split") == "test"))


# ---------------------------------------------------------------- hazard model

def _hazard_predict(model: PipelineModel, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distributions of ``rows``, which are dealt evenly over the tasks first."""
    return model.transform(rows.repartition("unique_invoice_id")).select(*keys, "pmf")


def train_hazard_model(spark: SparkSession, data_dir: str, model_path: str | None = None,
                       max_iter: int = 20, step_size: float = 0.5, max_depth: int = 5) -> DataFrame:
    """Fit one boosted model of 'pays in bucket k given not paid before k', save it,
    and return the implied 26-bucket distributions of the test invoices."""
    model_path = model_path or _model_path(spark, data_dir, "hazard_model")
    rows = _training_rows(spark, data_dir)
    fitted = fit_hazard_trees(rows.where(F.col("split") == "train"), max_iter, step_size, max_depth)
    model = save_model(fitted, model_path)
    return _hazard_predict(model, rows.where(F.col("split") == "test"), IDS)


def hazard_model_crps(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the saved hazard model's distributions on its training and test invoices.

    Trains and saves the model first when no saved model exists for ``data_dir``.
    """
    model_path = model_path or _model_path(spark, data_dir, "hazard_model")
    model = load_model(spark, model_path)
    if model is None:
        train_hazard_model(spark, data_dir, model_path)
        model = load_model(spark, model_path)
    rows = _training_rows(spark, data_dir)
    return _crps_by_split(_hazard_predict(model, rows, ("unique_invoice_id", "split", "days_bucket")))


def early_stopped_training(spark: SparkSession, data_dir: str, max_iter: int = 100,
                           step_size: float = 0.3, validation_tol: float = 0.001) -> DataFrame:
    """Boosted hazard model trained with a held-out tenth of the training invoices.

    Every training invoice goes to the validation tenth when its id hashes there;
    boosting stops once the validation loss stops improving.  Returns, per split,
    the invoices scored, the score and the number of trees kept.
    """
    rows = _training_rows(spark, data_dir)
    held_out = (F.abs(F.xxhash64("unique_invoice_id")) % 10 == 0)
    train = rows.where(F.col("split") == "train")
    model = fit_hazard_trees(train.where(~held_out), max_iter, step_size, held_out=train.where(held_out),
                             validation_tol=validation_tol)
    trees = model.stages[-1].getNumTrees
    pmfs = _hazard_predict(model, rows, ("unique_invoice_id", "split", "days_bucket"))
    return _crps_by_split(pmfs).withColumn("trees", F.lit(trees))


# ---------------------------------------------------------------- tuning and back-testing

def _crps_of(model: PipelineModel, rows: DataFrame) -> tuple[int, float | None]:
    scored = _score_rows(predict_pmf(model, rows, ("days_bucket",)))
    r = scored.agg(F.count(F.lit(1)), F.avg("_loss")).first()
    return int(r[0]), (float(r[1]) if r[1] is not None else None)


def tune_bucket_model(spark: SparkSession, data_dir: str,
                      grid: Sequence[tuple[int, int]] = ((10, 6), (20, 8), (30, 10)),
                      validation_days: int = 365, cutoff: _dt.date = TRAIN_CUTOFF,
                      model_path: str | None = None) -> DataFrame:
    """Fit each (trees, depth) setting on the training period minus its last year, score it on
    that last year, and flag the best setting by score.

    The best setting is fitted again on the whole training period, and that model is saved.
    """
    rows = _training_rows(spark, data_dir, cutoff).where(F.col("split") == "train") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        split_day = F.date_sub(F.to_date(F.lit(str(cutoff))), validation_days)
        fit_rows = rows.where(F.col("invoice_date") <= split_day)
        val_rows = rows.where(F.col("invoice_date") > split_day)
        results = []
        for trees, depth in grid:
            model = M.fit_spread(M.bucket_pipeline(num_trees=trees, max_depth=depth), fit_rows)
            n, crps = _crps_of(model, val_rows)
            results.append((trees, depth, n, crps))
        best = min((r for r in results if r[3] is not None), key=lambda r: r[3], default=None)
        if best:
            fit_bucket_model(rows, model_path or _model_path(spark, data_dir, "tuned_bucket_model"),
                             num_trees=best[0], max_depth=best[1])
    finally:
        rows.unpersist()
    out = [(t, d, n, c, best is not None and (t, d) == best[:2]) for t, d, n, c in results]
    return spark.createDataFrame(out, "num_trees int, max_depth int, n_validation long, crps double, best boolean")


def _next_month(day: _dt.date) -> _dt.date:
    return (day.replace(day=1) + _dt.timedelta(days=32)).replace(day=1)


def backtest_rolling_cutoffs(spark: SparkSession, data_dir: str, parallelism: int = 4, **params) -> DataFrame:
    """Retrain at each monthly cutoff, score the following month; compare with class frequencies.

    Every first of a month counts that has labelled invoices up to it and in the month after
    it.  The settings are those of ``train_bucket_model`` unless ``params`` changes them.
    Features are encoded once; ``parallelism`` models are fitted at a time.
    """
    feats = M.with_training_label(labelled_rows(load_invoice_features(spark, data_dir)))
    *encode, forest = M.bucket_pipeline(**params).getStages()
    encoder = Pipeline(stages=encode).fit(feats)
    rows = encoder.transform(feats).select("invoice_date", "days_bucket", "bucket_index", "label", "features") \
        .persist(StorageLevel.MEMORY_AND_DISK)

    def score(cutoff: _dt.date) -> tuple[_dt.date, int, float, float]:
        train = rows.where(F.col("invoice_date") <= F.lit(cutoff))
        test = rows.where((F.col("invoice_date") > F.lit(cutoff)) & (F.col("invoice_date") <= F.lit(_next_month(cutoff))))
        base = baseline_quantiles(class_frequencies(train))
        loss = mean_of(pinball_per_level(F.col("days_bucket"), F.array(*[F.lit(p) for p in base])))
        n, base_crps = test.agg(F.count(F.lit(1)), F.avg(loss)).first()
        # Fewer rows than two leaves need cannot be split: the model is the class frequencies.
        splits = train.count() >= 2 * forest.getMinInstancesPerNode()
        return cutoff, n, _crps_of(forest.fit(train), test)[1] if splits else base_crps, base_crps

    try:
        first = rows.agg(F.min("invoice_date")).first()[0]
        # An invoice of the first of a month belongs to the month before the cutoff.
        month = F.to_date(F.date_trunc("month", F.date_sub("invoice_date", 1)))
        cutoffs = [r[0] for r in rows.select(month.alias("m")).distinct().orderBy("m").collect() if r[0] >= first]
        with ThreadPool(parallelism) as pool:
            results = pool.map(score, cutoffs)
    finally:
        rows.unpersist()
    return spark.createDataFrame(results, "cutoff date, n_invoices long, crps double, baseline_crps double")


def model_crps_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of the saved model's test distributions for each supplier, to see which forecasts can be trusted."""
    model = load_or_fit_bucket_model(spark, data_dir)
    test = _training_rows(spark, data_dir).where(F.col("split") == "test")
    return (_score_rows(predict_pmf(model, test, ("supplier_number", "days_bucket"))).groupBy("supplier_number")
            .agg(F.count(F.lit(1)).alias("n_invoices"), F.avg("_loss").alias("crps")))


def model_cashflow_curves(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Cumulative cash that the saved model expects from the test invoices against what came in, per supplier.

    The curves are written as one table without folders: a folder for each supplier takes long once there are many.
    """
    model = load_or_fit_bucket_model(spark, data_dir)
    test = _training_rows(spark, data_dir).where(F.col("split") == "test")
    scored = predict_pmf(model, test, (*IDS, "invoice_date", "clear_date", "invoice_amt"))
    return write_curves(scored, out_path or run_dir(spark, "model_cashflow_curves", source=data_dir), folders=False)


def cash_forecast_as_of(spark: SparkSession, data_dir: str, as_of: str = "2019-12-31", out_path: str | None = None,
                        too_old_path: str | None = None) -> DataFrame:
    """Cash that the saved model expects after a closing day from the invoices unpaid on it, next to what came in.

    An invoice that is still unpaid cannot land on or before the closing day, so its other
    buckets share the whole probability.  Invoices issued too long ago for any bucket to
    land later are not forecast; they are written to a table of their own.
    """
    day = F.to_date(F.lit(as_of))
    unpaid = load_invoice_features(spark, data_dir).where(
        F.col("invoice_amt").isNotNull() & (F.col("invoice_date") <= day)
        & (F.col("clear_date").isNull() | (F.col("clear_date") > day)))
    recent = F.col("invoice_date") > F.date_sub(day, BUCKET_EDGES[-1])
    write_table(unpaid.where(~recent), too_old_path or run_dir(spark, "unpaid_too_old_to_forecast", source=data_dir))
    scored = predict_pmf(load_or_fit_bucket_model(spark, data_dir), unpaid.where(recent),
                         (*IDS, "invoice_date", "clear_date", "invoice_amt"))
    scored = scored.withColumn("pmf", dist.given_unpaid("pmf", F.datediff(day, "invoice_date")))
    forecast = cash_by_period(scored, F.col("date")).where(F.col("date") > day)
    out_path = out_path or run_dir(spark, "cash_forecast_as_of", source=data_dir)
    write_table(forecast, out_path)
    return spark.read.schema(forecast.schema).parquet(out_path)
