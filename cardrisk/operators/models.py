"""Classifiers with the interface of Spark MLlib: fitting, scoring and feature importances.

The three compared models and their settings:

* logistic regression with an L2 penalty 0.5 |w|^2 on the summed log-loss
  (C = 1, unpenalised intercept).  MLlib averages the loss, so the same
  objective is regParam = 1 / n with standardization off.
* a random forest: 200 trees, depth 8, bootstrap, Gini, 5 candidate
  features per split, seed 42 (see ``forest``).
* gradient-boosted trees: 200 rounds of depth-6 trees on logistic loss,
  learning rate 0.3, L2 weight 1 on leaf values (see ``boosting``).

Training data is hash-partitioned on its content to a width that follows from
the data alone, and sorted, so the seeded samplers see the same partitions on
every cluster and whatever the upstream layout.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.config import materialize
from cardrisk.operators.boosting import BoostedTrees, BoostedTreesModel
from cardrisk.operators.forest import RandomForest
from cardrisk.operators.sampling import complete

ROWS_PER_TRAINING_TASK = 100_000
LEAST_TRAINING_TASKS = 8


def to_training_frame(df: DataFrame, vec: str = "scaled", label: str = "label") -> DataFrame:
    """Rows with a complete feature array as (features vector, label), in a fixed layout.

    Rows are hash-partitioned on a hash of their content and sorted inside
    each partition, so seeded training sees the same partitions however the
    input was laid out.
    """
    key = F.xxhash64(label, vec)
    rows = df.where(complete(vec)).select(
        array_to_vector(F.col(vec)).alias("features"), F.col(label).cast("double").alias("label"), key.alias("_k")
    )
    width = max(LEAST_TRAINING_TASKS, math.ceil(rows.count() / ROWS_PER_TRAINING_TASK))
    return materialize(rows.repartition(width, "_k").sortWithinPartitions("_k", "label").drop("_k"))


def logistic_regression(n_rows: int, max_iter: int = 1000, c: float = 1.0) -> LogisticRegression:
    return LogisticRegression(
        maxIter=max_iter,
        regParam=1.0 / (c * max(n_rows, 1)),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        tol=1e-10,
        family="binomial",
    )


def random_forest(trees: int = 200, depth: int = 8, features_per_split: int = 5, seed: int = 42) -> RandomForest:
    return RandomForest(trees=trees, depth=depth, features_per_split=features_per_split, seed=seed)


def boosted_trees(rounds: int = 200, depth: int = 6, step: float = 0.3, l2: float = 1.0) -> BoostedTrees:
    return BoostedTrees(rounds=rounds, depth=depth, step=step, l2=l2)


def score(model, df: DataFrame, vec: str = "scaled", keep: Sequence[str] = ("id", "label")) -> DataFrame:
    """Fraud probability and predicted label of every row with a complete feature array.

    A label is 1 when the probability is above 0.5.  Of a classifier without
    probabilities its own labels are taken, and the probability is NULL.
    """
    rows = df.where(complete(vec)).select(*keep, array_to_vector(F.col(vec)).alias("features"))
    out = model.transform(rows)
    if "probability" in out.columns:
        p = vector_to_array(F.col("probability"))[1]
        predicted = p > 0.5
    else:
        p, predicted = F.lit(None).cast("double"), F.col("prediction")
    return out.select(*keep, p.alias("fraud_probability"), predicted.cast("int").alias("predicted_label"))


def _importances(values: Sequence[float], names: Sequence[str]) -> DataFrame:
    total = sum(values) or 1.0
    rows = [(name, float(v) / total) for name, v in zip(names, values, strict=True)]
    return SparkSession.getActiveSession().createDataFrame(rows, "feature string, importance double")


def feature_importances(model, names: Sequence[str]) -> DataFrame:
    """(feature, importance) for every feature; all 0 when the model has no split."""
    values = model.featureImportances.toArray().tolist()
    return _importances(values + [0.0] * (len(names) - len(values)), names)


def split_gains(model: BoostedTreesModel, names: Sequence[str]) -> DataFrame:
    """(feature, importance) of boosted trees: mean loss reduction per split on the feature, normalised."""
    return _importances(model.mean_gains(len(names)), names)


def logistic_coefficients(model, names: Sequence[str]) -> DataFrame:
    spark = SparkSession.getActiveSession()
    rows = list(zip(names, [float(v) for v in model.coefficients.toArray()]))
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")
