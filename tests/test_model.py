"""Model checks: valid distributions, identical predictions after reload, and skill."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cashcast.operators import model as M
from cashcast.plans import model as MD


def _check_pmfs(rows):
    assert rows
    for r in rows:
        assert len(r.pmf) == 26
        assert min(r.pmf) >= 0
        assert abs(sum(r.pmf) - 1.0) < 1e-9


def test_bucket_model_saves_and_reloads(spark, sf001, scratch):
    path = f"{scratch}/bucket"
    pmfs = MD.train_bucket_model(spark, sf001, model_path=path)
    first = {r.unique_invoice_id: r.pmf for r in pmfs.collect()}
    _check_pmfs(pmfs.collect())
    rows = MD._training_rows(spark, sf001).where(F.col("split") == "test")
    again = MD.predict_pmf(MD.load_model(spark, path), rows, ("unique_invoice_id",)).collect()
    assert {r.unique_invoice_id: r.pmf for r in again} == first


def test_model_store_skips_unfinished_saves(spark, sf001, scratch):
    store = f"{scratch}/store"
    rows = MD._training_rows(spark, sf001)
    saved = MD.fit_bucket_model(rows.where(F.col("split") == "train"), store, num_trees=2, max_depth=3)
    # A later save of another model stopped half-way: files are there, the commit marker is not.
    other = MD.M.bucket_pipeline(num_trees=1, max_depth=1).fit(rows.where(F.col("split") == "train"))
    other.write().save(f"{store}/a=99999999999999999999-0-unfinished")
    loaded = MD.load_model(spark, store)
    test = rows.where(F.col("split") == "test")
    keep = ("unique_invoice_id",)
    assert (sorted(map(tuple, MD.predict_pmf(loaded, test, keep).collect()))
            == sorted(map(tuple, MD.predict_pmf(saved, test, keep).collect())))


def test_hazard_model_distributions(spark, sf001, scratch):
    pmfs = MD.train_hazard_model(spark, sf001, model_path=f"{scratch}/hazard", max_iter=5)
    _check_pmfs(pmfs.collect())


def test_score_open_invoices(spark, sf001, scratch):
    out = MD.score_open_invoices(spark, sf001, model_path=f"{scratch}/bucket2", out_path=f"{scratch}/scores")
    rows = out.collect()
    _check_pmfs(rows)
    for r in rows[:50]:
        assert all(a <= b for a, b in zip(r.quantiles, r.quantiles[1:]))


@pytest.mark.slow
def test_model_beats_class_frequencies(spark, sf01):
    base = {r.split: r.crps for r in MD.class_frequency_baseline(spark, sf01).collect()}
    model = {r.split: r.crps for r in MD.model_crps(spark, sf01).collect()}
    assert model["test"] < base["test"]


@pytest.mark.slow
def test_hazard_model_beats_class_frequencies(spark, sf01, scratch):
    base = {r.split: r.crps for r in MD.class_frequency_baseline(spark, sf01).collect()}
    hazard = {r.split: r.crps for r in MD.hazard_model_crps(spark, sf01, model_path=f"{scratch}/h").collect()}
    assert hazard["test"] < base["test"]


def test_index_unit_scores_differ_from_days(spark):
    rows = spark.createDataFrame([("test", 50, [0.0] * 18 + [1.0] + [0.0] * 7)],
                                 "split string, days_bucket int, pmf array<double>")
    days = MD._crps_by_split(rows).first().crps
    index = MD._crps_by_split(rows, unit="index").first().crps
    assert days == pytest.approx(0.0)
    # Bucket 18 has upper edge 50 days: read as an index, every level predicts 18.
    assert index == pytest.approx(sum(q * 32 for q in (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95)) / 11)


def test_month_weekday_and_holiday_are_categories_after_reload(spark, sf001, scratch):
    rows = MD._training_rows(spark, sf001)
    model = MD.fit_bucket_model(rows.where(F.col("split") == "train"), f"{scratch}/categories", num_trees=2, max_depth=3)
    attributes = model.transform(rows).schema["features"].metadata["ml_attr"]["attrs"]
    assert [a["name"] for a in attributes["nominal"]] == ["f_invoice_month", "f_is_us_holiday", "f_invoice_dayofweek"]


def test_backtest_scores_every_month_with_earlier_rows(spark, sf001):
    rows = MD.backtest_rolling_cutoffs(spark, sf001, num_trees=2, max_depth=3).collect()
    issued = [r[0] for r in MD._training_rows(spark, sf001).select("invoice_date").collect()]
    months = {d: 0 for d in {MD._next_month(x).replace(day=1) for x in issued} | {x.replace(day=1) for x in issued}}
    for cutoff in months:
        months[cutoff] = sum(cutoff < x <= MD._next_month(cutoff) for x in issued)
    assert {r.cutoff: r.n_invoices for r in rows} == {c: n for c, n in months.items() if n and c >= min(issued)}


def test_supplier_scores_and_curves_agree_with_the_model(spark, sf001, scratch):
    by_supplier = MD.model_crps_by_supplier(spark, sf001).collect()
    whole = {r.split: r for r in MD.model_crps(spark, sf001).collect()}["test"]
    n = sum(r.n_invoices for r in by_supplier)
    assert n == whole.n_invoices
    assert abs(sum(r.n_invoices * r.crps for r in by_supplier) / n - whole.crps) < 1e-9
    test = MD._training_rows(spark, sf001).where((F.col("split") == "test") & F.col("clear_date").isNotNull())
    paid = {r[0]: float(r[1]) for r in test.groupBy("supplier_number").agg(F.sum("invoice_amt")).collect() if r[1] is not None}
    curves = MD.model_cashflow_curves(spark, sf001, out_path=f"{scratch}/curves")
    last = {r[0]: r[1] for r in curves.groupBy("supplier_number").agg(F.max_by("actual_cashflow", "date")).collect()}
    assert all(abs(last[k] - v) < 0.01 for k, v in paid.items())
    assert len(curves.inputFiles()) < len(last)  # not one file or more for each supplier


def test_feature_table_is_stored_once_and_filters_reach_it(spark, sf001):
    from cashcast.plans.features import load_invoice_features

    first, second = (load_invoice_features(spark, sf001) for _ in range(2))
    assert first.inputFiles() == second.inputFiles()
    plan = second.where("supplier_number = 1")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(supplier_number,1)" in plan


def test_cash_forecast_lands_after_the_closing_day_and_keeps_the_total(spark, sf001, scratch):
    from cashcast.plans.features import load_invoice_features

    rows = MD.cash_forecast_as_of(spark, sf001, out_path=f"{scratch}/f", too_old_path=f"{scratch}/old").collect()
    unpaid = load_invoice_features(spark, sf001).where(
        "invoice_amt IS NOT NULL AND invoice_date <= '2019-12-31' AND (clear_date IS NULL OR clear_date > '2019-12-31')")
    recent = unpaid.where("datediff(DATE'2019-12-31', invoice_date) < 120").collect()
    assert recent and min(str(r.date) for r in rows) > "2019-12-31"
    for supplier in {r.supplier_number for r in recent}:
        own = [r for r in recent if r.supplier_number == supplier]
        got = [r for r in rows if r.supplier_number == supplier]
        assert sum(r.expected for r in got) == pytest.approx(float(sum(r.invoice_amt for r in own)), abs=0.01)
        assert sum(r.actual for r in got) == sum(r.invoice_amt for r in own if r.clear_date)
    assert spark.read.parquet(f"{scratch}/old").count() == unpaid.count() - len(recent)


def test_tuning_saves_the_best_setting(spark, sf001, scratch):
    rows = MD.tune_bucket_model(spark, sf001, grid=((1, 1), (3, 3)), model_path=f"{scratch}/tuned").collect()
    best = next(r for r in rows if r.best)
    assert best.crps == min(r.crps for r in rows)
    assert MD.load_model(spark, f"{scratch}/tuned").stages[-1].getNumTrees == best.num_trees


def test_quantile_model_beats_class_frequencies_and_reloads(spark, sf01, scratch):
    first = MD.train_quantile_model(spark, sf01, model_path=f"{scratch}/quantiles").collect()
    test = MD._training_rows(spark, sf01).where(F.col("split") == "test")
    again = MD.predict_quantiles(spark, f"{scratch}/quantiles", test).collect()
    assert sorted(first) == sorted(again) and len(first) == test.count()
    actual = {r[0]: r[1] for r in test.select("unique_invoice_id", "days_bucket").collect()}
    losses = []
    for r in first:
        assert r.quantile_days == sorted(r.quantile_days) and len(r.quantile_days) == 11
        off = [(q, actual[r.unique_invoice_id] - x) for q, x in zip(MD.QUANTILE_LEVELS, r.quantile_days)]
        losses.append(sum(max(q * d, (q - 1) * d) for q, d in off) / 11)
    base = {r.split: r.crps for r in MD.class_frequency_baseline(spark, sf01).collect()}["test"]
    assert sum(losses) / len(losses) < base


def _calibration_error(chances, paid):
    band = np.minimum((chances * 10).astype(int), 9)
    return sum(abs(chances[band == b].mean() - paid[band == b].mean()) * (band == b).mean() for b in set(band))


def test_recalibration_makes_stated_chances_come_true(spark, sf01, scratch):
    first = MD.recalibrated_bucket_model(spark, sf01, model_path=f"{scratch}/recalibrated").collect()
    rows = MD._training_rows(spark, sf01).where(F.col("split") == "test")
    keep = ("unique_invoice_id", "bucket_index", "days_bucket", "split")
    again = MD.predict_recalibrated(spark, f"{scratch}/recalibrated", rows, keep)
    loaded = {r.unique_invoice_id: r for r in again.collect()}
    assert {r.unique_invoice_id: r.recalibrated_pmf for r in first} == {k: r.recalibrated_pmf for k, r in loaded.items()}
    paid = np.array([[r.bucket_index <= k for k in range(25)] for r in loaded.values()])
    errors = {}
    for name in ("pmf", "recalibrated_pmf"):
        pmf = np.array([r[name] for r in loaded.values()])
        assert pmf.shape[1] == 26 and pmf.min() >= 0 and np.allclose(pmf.sum(axis=1), 1, atol=1e-9)
        errors[name] = _calibration_error(np.minimum(pmf.cumsum(axis=1)[:, :25], 1).ravel(), paid.ravel())
    assert errors["recalibrated_pmf"] < max(errors["pmf"], 0.01)
    own, corrected = (MD._crps_by_split(again.select("split", "days_bucket", F.col(c).alias("pmf"))).first().crps
                      for c in ("pmf", "recalibrated_pmf"))
    assert corrected <= 1.01 * own


def test_early_stopping_keeps_the_trees_that_helped(spark, sf001):
    rows = {r.split: r for r in MD.early_stopped_training(spark, sf001, max_iter=12, step_size=1.0, validation_tol=0.05).collect()}
    labelled = {r.split: r["count"] for r in MD._training_rows(spark, sf001).groupBy("split").count().collect()}
    assert {k: r.n_invoices for k, r in rows.items()} == labelled
    assert len({r.trees for r in rows.values()}) == 1 and 1 <= rows["test"].trees < 12


def test_importance_covers_all_inputs(spark, sf001):
    rows = MD.feature_importance(spark, sf001).orderBy("rank").collect()
    assert sorted(r.feature for r in rows) == sorted(MD.M.INPUT_NAMES) and [r["rank"] for r in rows] == list(range(1, 15))
    weights = [r.importance for r in rows]
    assert weights == sorted(weights, reverse=True) and min(weights) >= 0 and abs(sum(weights) - 1) < 1e-9


def test_steps_of_an_invoice_regroup_without_a_shuffle(spark, sf001, scratch):
    MD.train_hazard_model(spark, sf001, model_path=f"{scratch}/h", max_iter=1)
    rows = MD._training_rows(spark, sf001)
    plan = MD._hazard_predict(MD.load_model(spark, f"{scratch}/h"), rows, ("unique_invoice_id",))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning(unique_invoice_id") == 1


def test_training_rows_are_dealt_evenly_once_they_are_many(spark):
    rows = spark.range(1000).withColumnRenamed("id", "unique_invoice_id").coalesce(1)
    assert M.spread(rows).rdd.getNumPartitions() == 1
    held = M.spread(rows, rows_per_task=50).groupBy(F.spark_partition_id()).count().collect()
    assert len(held) >= 20 and max(r["count"] for r in held) < 100 and sum(r["count"] for r in held) == 1000


def test_training_rows_are_stored_while_a_model_is_fitted(spark, sf001, monkeypatch):
    seen = []
    monkeypatch.setattr(M.Pipeline, "fit", lambda self, rows: seen.append((rows, rows.storageLevel.useDisk)))
    M.fit_spread(M.bucket_pipeline(), MD._training_rows(spark, sf001))
    (rows, stored), = seen
    assert stored and not rows.is_cached
    assert rows.columns == ["unique_invoice_id", *M.INPUT_NAMES, "label"]


def test_blocks_of_invoices_score_like_single_ones(spark):
    random = np.random.default_rng(3)
    pmfs = random.dirichlet(np.full(26, 0.2), 200).tolist()
    rows = [(p, int(random.choice(MD.BUCKET_EDGES))) for p in pmfs]
    df = spark.createDataFrame(rows, "pmf array<double>, days_bucket int").coalesce(1)
    correction = (np.arange(1001) / 1000) ** 2
    got = df.select("*", M.quantile_loss(F.col("pmf"), F.col("days_bucket"), MD.BUCKET_EDGES).alias("loss"),
                    M.corrected_pmf(F.col("pmf"), correction.tolist()).alias("corrected")).collect()
    assert len(got) == len(rows)
    for r in got:
        off = [(q, r.days_bucket - x) for q, x in zip(MD.QUANTILE_LEVELS, MD.baseline_quantiles(r.pmf))]
        assert r.loss == pytest.approx(sum(max(q * d, (q - 1) * d) for q, d in off) / 11)
        sums = np.append(np.interp(np.cumsum(r.pmf)[:25], np.arange(1001) / 1000, correction), 1)
        assert np.allclose(r.corrected, np.diff(sums, prepend=0))
