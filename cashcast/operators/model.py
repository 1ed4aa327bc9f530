"""Model building blocks: the feature step, the bucket classifier and the quantile forest.

The feature step is a ``SQLTransformer`` saved inside the fitted pipeline, so a
reloaded model applies exactly the same encoding: missing history becomes a
sentinel below every real value (trees split it off), and month, weekday and holiday
flag are categories.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashcast.constants import CATEGORICAL_FEATURES, N_BUCKETS, QUANTILE_LEVELS, WEEKDAYS, history_columns
from cashcast.functions.distributions import cumulative, pad_pmf

MISSING = -9999.0
NUMERIC_INPUTS = ("invoice_amt", *history_columns("payer"), *history_columns("vendor"),
                  "invoice_month", "is_us_holiday")
ENCODED_INPUTS = tuple(f"f_{c}" for c in (*NUMERIC_INPUTS, "invoice_dayofweek"))
# The holiday flag as text, whether it is stored as a truth value or a number.
HOLIDAY_VALUES = ["false", "true", "0", "1"]
# Names of the 14 model inputs, in the order of the assembled vector.
INPUT_NAMES = (*NUMERIC_INPUTS, "invoice_dayofweek")


def feature_step() -> SQLTransformer:
    cols = [f"coalesce(CAST({c} AS DOUBLE), {MISSING}) AS f_{c}" for c in NUMERIC_INPUTS if c not in CATEGORICAL_FEATURES]
    cols += [f"CAST({c} AS STRING) AS c_{c}" for c in CATEGORICAL_FEATURES]
    return SQLTransformer(statement=f"SELECT *, {', '.join(cols)} FROM __THIS__")


def category_step() -> StringIndexerModel:
    """Month, weekday and holiday flag as categories, so that trees split them into sets and not by size.

    Missing and unknown values are one more category.
    """
    labels = [[str(m) for m in range(1, 13)], list(WEEKDAYS), HOLIDAY_VALUES]
    return StringIndexerModel.from_arrays_of_labels(
        labels, inputCols=[f"c_{c}" for c in CATEGORICAL_FEATURES],
        outputCols=[f"f_{c}" for c in CATEGORICAL_FEATURES], handleInvalid="keep")


def bucket_pipeline(num_trees: int = 20, max_depth: int = 8, seed: int = 42,
                    min_instances_per_node: int = 20, max_bins: int = 64) -> Pipeline:
    """Feature step, assembler and a multiclass random forest over bucket indexes."""
    assembler = VectorAssembler(inputCols=list(ENCODED_INPUTS), outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=num_trees,
                                    maxDepth=max_depth, seed=seed, maxBins=max_bins,
                                    minInstancesPerNode=min_instances_per_node)
    return Pipeline(stages=[feature_step(), category_step(), assembler, forest])


TRAINING_ROWS_PER_TASK = 500_000


def spread(train: DataFrame, rows_per_task: int = TRAINING_ROWS_PER_TASK) -> DataFrame:
    """Deal ``train`` evenly over tasks of about ``rows_per_task`` invoices; fewer invoices stay as they are.

    Every level of every tree reads the prepared rows again from memory.  They take many times the
    room of the stored ones, so a task that reads one large file part would hold gigabytes of them.
    """
    tasks = train.count() // rows_per_task
    if not tasks:
        return train
    return train.repartition(max(tasks + 1, train.sparkSession.sparkContext.defaultParallelism), "unique_invoice_id")


def fit_spread(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit ``pipeline`` on ``train``, dealt evenly over tasks once there are many rows.

    A fit reads its rows several times before it keeps its own form of them.  The dealt rows are
    therefore stored meanwhile, with the columns that the model needs, so that they move only once.
    """
    dealt = spread(train.select("unique_invoice_id", *INPUT_NAMES, pipeline.getStages()[-1].getLabelCol()))
    dealt.persist(StorageLevel.DISK_ONLY)
    try:
        return pipeline.fit(dealt)
    finally:
        dealt.unpersist()


def with_training_label(rows: DataFrame) -> DataFrame:
    return rows.withColumn("label", F.col("bucket_index").cast("double"))


def predicted_pmf(predictions: DataFrame) -> Column:
    """The 26-entry pmf of a classifier output (classes unseen in training get 0)."""
    return pad_pmf(vector_to_array("probability"), N_BUCKETS)


# ---------------------------------------------------------------- correction of stated chances

STEPS = 1000  # the correction is a table over chances 0, 1/STEPS ... 1


def fit_correction(predictions: DataFrame) -> list[float]:
    """How often invoices really were paid by an edge, for each stated chance of it.

    ``predictions`` has ``pmf`` and ``bucket_index``.  Isotonic regression (pool adjacent violators)
    gives the rising function nearest to what happened.  Its input is one row per step of the
    chance, whatever the number of invoices.
    """
    pairs = F.transform(F.slice(cumulative("pmf"), 1, N_BUCKETS - 1), lambda c, k: F.struct(
        F.round(F.least(c, F.lit(1.0)) * STEPS).alias("step"), (F.col("bucket_index") <= k).cast("double").alias("paid")))
    steps = (predictions.select(F.inline(pairs)).groupBy((F.col("step") / STEPS).alias("chance"))
             .agg(F.avg("paid").alias("label"), F.count(F.lit(1)).cast("double").alias("weight")))
    fitted = IsotonicRegression(featuresCol="chance", weightCol="weight").fit(steps)
    grid = np.arange(STEPS + 1) / STEPS
    return np.interp(grid, fitted.boundaries.toArray(), fitted.predictions.toArray()).tolist()


def corrected_pmf(pmf: Column, correction: list[float]) -> Column:
    """``pmf`` after its running sum went through the correction, between two steps in proportion."""
    table = np.array(correction)

    @F.arrow_udf("array<double>")
    def correct(pmfs: pa.Array) -> pa.Array:
        shares = pmfs.flatten().to_numpy(zero_copy_only=False).reshape(len(pmfs), N_BUCKETS)
        place = np.clip(np.cumsum(shares[:, :-1], axis=1), 0, 1) * STEPS
        step = np.minimum(place.astype(int), STEPS - 1)
        sums = table[step] + (table[step + 1] - table[step]) * (place - step)
        out = np.maximum(np.diff(sums, axis=1, prepend=0.0, append=1.0), 0)
        return pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype=np.int32) * N_BUCKETS, out.ravel())

    return correct(pmf)


# ---------------------------------------------------------------- scores

def quantile_loss(pmf: Column, actual: Column, values: Sequence[int]) -> Column:
    """Pinball loss of a 26-entry ``pmf``, averaged over the quantile levels; bucket ``k`` predicts ``values[k]``.

    A quantile is the first bucket whose running sum is strictly above the level (the first of all if none).
    Blocks of invoices are scored at once, many times faster than with an expression for each array entry.
    """
    value = np.array(values, dtype=float)

    @F.arrow_udf("double")
    def loss(pmfs: pa.Array, actuals: pa.Array) -> pa.Array:
        shares = pmfs.flatten().to_numpy(zero_copy_only=False).reshape(len(pmfs), N_BUCKETS)
        sums, total = np.cumsum(shares, axis=1), np.zeros(len(pmfs))
        for q in QUANTILE_LEVELS:
            off = actuals.to_numpy(zero_copy_only=False) - value[(sums > q).argmax(axis=1)]
            total += np.maximum(q * off, (q - 1.0) * off)
        return pa.array(total / len(QUANTILE_LEVELS))

    return loss(pmf, actual.cast("double"))


# ---------------------------------------------------------------- quantile forest

def quantile_pipeline(num_trees: int = 20, max_depth: int = 8, seed: int = 42,
                      min_instances_per_node: int = 20, max_bins: int = 64) -> Pipeline:
    """Feature step, assembler and a regression forest on days to pay that also names each row's leaves."""
    assembler = VectorAssembler(inputCols=list(ENCODED_INPUTS), outputCol="features", handleInvalid="keep")
    forest = RandomForestRegressor(labelCol="days_to_pay", featuresCol="features", leafCol="leaves",
                                   numTrees=num_trees, maxDepth=max_depth, seed=seed, maxBins=max_bins,
                                   minInstancesPerNode=min_instances_per_node)
    return Pipeline(stages=[feature_step(), category_step(), assembler, forest])


def _by_leaf(predictions: DataFrame, keep: Sequence[str]) -> DataFrame:
    return predictions.select(*keep, F.posexplode(vector_to_array("leaves")).alias("tree", "leaf"))


def leaf_quantiles(predictions: DataFrame) -> DataFrame:
    """Days to pay at each quantile level among the training rows of every leaf of every tree."""
    levels = F.array(*[F.lit(q) for q in QUANTILE_LEVELS])
    return (_by_leaf(predictions, ["days_to_pay"]).groupBy("tree", "leaf")
            .agg(F.percentile_approx("days_to_pay", levels, 10_000).alias("leaf_days")))


def predicted_quantiles(predictions: DataFrame, leaves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean over the trees of the quantiles of the leaf that a row falls into, in ascending order.

    ``leaves`` has at most ``2 ** max_depth`` rows a tree however large the ledger is, so it is broadcast.
    Rows are dealt by their first key before they multiply, so their parts are already together.
    """
    predictions = predictions.repartition(keys[0])
    means = [F.avg(F.col("leaf_days")[i]) for i in range(len(QUANTILE_LEVELS))]
    return (_by_leaf(predictions, keys).join(F.broadcast(leaves), ["tree", "leaf"])
            .groupBy(*keys).agg(F.array_sort(F.array(*means)).alias("quantile_days")))
