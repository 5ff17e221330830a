"""The modelling job and its parts: split, scale, balance, fit, evaluate, explain.

Two splits of the feature table are used:

* the modelling split - seeded, stratified 75/25 with exact per-class quotas
  (``stratified_split``), which the full training job and scoring use;
* a fixed split for checking the parts on their own - rows whose id is a
  multiple of 4 are held out - so each part can be run and verified alone.

Order matters and follows the held-out evaluation rules: the scaler is fitted
on training rows only; only training rows are oversampled; every model is
fitted on the same rows and scored on untouched test rows.  Rows whose
features are incomplete (no time, undefined log amount) are left out of
fitting and scoring and listed by ``model_input_violations``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.config import materialize
from cardrisk.functions import round_half_even
from cardrisk.operators import metrics as M
from cardrisk.operators import models as ML
from cardrisk.operators.sampling import (
    ScalerStats,
    assemble_features,
    complete,
    fit_scaler,
    minority_neighbors,
    smote,
    stratified_split,
)
from cardrisk.plans.context import cached, clean_stages
from cardrisk.schema import MODEL_FEATURES, MODEL_NAMES

SEED = 42


@dataclass
class Prepared:
    """Scaled model input of one split: id, is_test, label, scaled."""

    rows: DataFrame
    scaler: ScalerStats

    @property
    def train(self) -> DataFrame:
        return self.rows.where(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("is_test"))


def feature_matrix(clean: DataFrame) -> DataFrame:
    """id, label and the 33 model features of every clean row."""
    return assemble_features(clean).select("id", F.col("class").cast("int").alias("label"), "features")


def prepare(with_split: DataFrame) -> Prepared:
    """Fit the scaler on training rows and scale every row (input: id, label, features, is_test)."""
    train = with_split.where(~F.col("is_test"))
    scaler = fit_scaler(train, len(MODEL_FEATURES))
    rows = scaler.apply(with_split).select("id", "is_test", "label", "scaled")
    return Prepared(materialize(rows), scaler)


def fixed_split_prepared(spark: SparkSession, data_dir: str) -> Prepared:
    """Scaled rows of the fixed split (ids that are multiples of 4 held out)."""

    def build():
        m = feature_matrix(clean_stages(spark, data_dir).clean)
        return prepare(m.withColumn("is_test", F.pmod(F.col("id"), F.lit(4)) == 0))

    return cached(spark, data_dir, "fixed_split_prepared", build)


def stratified_prepared(spark: SparkSession, data_dir: str) -> Prepared:
    """Scaled rows of the seeded stratified split."""

    def build():
        clean = clean_stages(spark, data_dir).clean
        split = stratified_split(clean.select("id", "class"), label="class", id_col="id", seed=SEED)
        m = feature_matrix(clean).join(split.select("id", "is_test"), "id")
        return prepare(m)

    return cached(spark, data_dir, "stratified_prepared", build)


def training_neighbors(prepared: Prepared, k: int = 5) -> DataFrame:
    """Exact nearest fraud neighbours among complete fraud training rows."""
    fraud = prepared.train.where((F.col("label") == 1) & complete("scaled"))
    return materialize(minority_neighbors(fraud, k=k))


def balanced_training(prepared: Prepared, neighbors: DataFrame, k: int = 5) -> DataFrame:
    """Training rows plus synthetic fraud rows (SMOTE)."""
    return materialize(smote(prepared.train, neighbors, k=k, seed=SEED))


@dataclass
class TrainedModels:
    models: dict
    test_scores: DataFrame  # name, id, label, fraud_probability, predicted_label
    prepared: Prepared


def standard_classifiers(n_rows: int) -> dict[str, Estimator]:
    """The three compared classifiers, for ``n_rows`` training rows."""
    return dict(zip(MODEL_NAMES, [ML.logistic_regression(n_rows), ML.random_forest(), ML.boosted_trees()], strict=True))


def fit_and_score(prepared: Prepared, balanced: DataFrame, classifiers: Callable[[int], dict[str, Estimator]] = standard_classifiers) -> TrainedModels:
    """Fit each classifier on the same balanced rows and score the untouched test rows.

    ``classifiers`` gets the number of training rows and names the estimators;
    any ``pyspark.ml`` classifier will do, with or without probabilities.
    They are fitted side by side, since boosting alone leaves many cores idle.
    """
    train = ML.to_training_frame(balanced)
    estimators = classifiers(train.count())
    fit = inheritable_thread_target(train.sparkSession)(lambda estimator: estimator.fit(train))
    with ThreadPool(len(estimators)) as pool:
        models = dict(zip(estimators, pool.map(fit, estimators.values()), strict=True))
    scores = [ML.score(model, prepared.test).withColumn("name", F.lit(name)) for name, model in models.items()]
    return TrainedModels(models, materialize(reduce(DataFrame.unionByName, scores)), prepared)


def modelling_run(spark: SparkSession, data_dir: str) -> TrainedModels:
    """The full modelling job on the stratified split (cached per application)."""

    def build():
        prepared = stratified_prepared(spark, data_dir)
        balanced = balanced_training(prepared, training_neighbors(prepared))
        return fit_and_score(prepared, balanced, standard_classifiers)

    return cached(spark, data_dir, "modelling_run", build)


def fixed_split_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        prepared = fixed_split_prepared(spark, data_dir)
        return balanced_training(prepared, fixed_split_neighbors(spark, data_dir))

    return cached(spark, data_dir, "fixed_split_balanced", build)


def fixed_split_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact neighbours of the fixed split's fraud training rows, at any size."""
    return cached(
        spark,
        data_dir,
        "fixed_split_neighbors",
        lambda: training_neighbors(fixed_split_prepared(spark, data_dir)),
    )


def fixed_split_model(spark: SparkSession, data_dir: str, name: str):
    """A tree model fitted on the balanced fixed-split training rows."""

    def build():
        train = ML.to_training_frame(fixed_split_balanced(spark, data_dir))
        return standard_classifiers(train.count())[name].fit(train)

    return cached(spark, data_dir, f"fixed_split_model_{name}", build)


SCORES = ["accuracy", "precision", "recall", "f1", "roc_auc"]


def evaluation(scored: DataFrame) -> DataFrame:
    """Per model: test rows and frauds, accuracy, precision, recall and F1 of the fraud class, and ROC-AUC.

    The ROC-AUC is NULL without probabilities or with one class only.
    """
    cm = M.classification_metrics(scored, label="label", predicted="predicted_label")
    auc = M.roc_auc(scored, label="label", score="fraud_probability")
    rows = cm.withColumns({"test_rows": F.expr("tp + fp + fn + tn"), "test_frauds": F.expr("tp + fn")})
    return rows.join(auc, "name", "left").select("name", "test_rows", "test_frauds", *SCORES)


def performance_summary(trained: TrainedModels) -> DataFrame:
    """Per model: accuracy, precision, recall and F1 of the fraud class, and ROC-AUC."""
    return evaluation(trained.test_scores).select("name", *SCORES)


def best_of(summary: DataFrame) -> DataFrame:
    """The model with the highest unrounded ROC-AUC (ties by name), scores to 4 places."""
    best = summary.orderBy(F.desc_nulls_last("roc_auc"), F.asc("name")).limit(1)
    return best.select(
        F.col("name").alias("best_model"),
        round_half_even("roc_auc", 4).alias("best_model_roc_auc"),
        round_half_even("accuracy", 4).alias("best_model_accuracy"),
        round_half_even("f1", 4).alias("best_model_f1"),
    )


# Single-feature rule scorers, used to check the metric jobs without a trained model:
# probability = 1 / (1 + exp(a * v + b)) rounded half-to-even to 3 places.
RULE_SCORERS = [("v14_score", "v14", 1.0, 3.0), ("v12_score", "v12", 1.0, 3.0), ("v4_score", "v4", -1.0, 3.0)]


def rule_scores(clean: DataFrame) -> DataFrame:
    """name, id, label, probability, predicted_label of the rule scorers on held-out rows."""
    test = clean.where(F.pmod(F.col("id"), F.lit(4)) == 0)
    parts = []
    for name, col, a, b in RULE_SCORERS:
        p = round_half_even(F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(a) * F.col(col) + F.lit(b))), 3)
        parts.append(
            test.select(
                F.lit(name).alias("name"),
                "id",
                F.col("class").cast("int").alias("label"),
                p.alias("probability"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("predicted_label", (F.col("probability") > 0.5).cast("int"))
