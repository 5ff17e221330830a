"""Held-out evaluation: confusion-count metrics and exact ROC-AUC per scorer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions import safe_ratio
from cardrisk.operators.ranking import keyed_running_totals


def _zero_if_null(c):
    return F.coalesce(c, F.lit(0.0))


def classification_metrics(scored: DataFrame, name: str = "name", label: str = "label", predicted: str = "predicted_label") -> DataFrame:
    """Per scorer: tp, fp, fn, tn (class 1 positive), accuracy, precision,
    recall and F1 of the fraud class; each metric is 0 when its denominator is 0."""
    y, p = F.col(label), F.col(predicted)
    counts = scored.groupBy(name).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        name,
        "tp",
        "fp",
        "fn",
        "tn",
        _zero_if_null(safe_ratio(tp + tn, tp + fp + fn + tn)).alias("accuracy"),
        _zero_if_null(safe_ratio(tp, tp + fp)).alias("precision"),
        _zero_if_null(safe_ratio(tp, tp + fn)).alias("recall"),
        _zero_if_null(safe_ratio(2 * tp, 2 * tp + fp + fn)).alias("f1"),
    )


def roc_auc(scored: DataFrame, name: str = "name", label: str = "label", score: str = "probability") -> DataFrame:
    """Exact ROC-AUC per scorer: the share of (positive, negative) pairs ranked
    correctly, ties counting one half; NULL when a class is missing.

    Scores are first counted per distinct value (map-side), then each value
    needs the negatives below it: a running total over the values of one
    scorer, computed with the balanced running-total operator, so a scorer
    with many distinct scores is not held in one task.
    """
    per_value = scored.where(F.col(score).isNotNull()).groupBy(F.col(name).alias("_name"), F.col(score).alias("_p")).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) == 0).cast("long").alias("neg"),
    )
    below = keyed_running_totals(per_value, key="_name", order=["_p"], values=["neg"])
    per_name = below.groupBy("_name").agg(
        F.sum(F.col("pos").cast("decimal(38,0)") * F.col("before_neg") * 2 + F.col("pos") * F.col("neg")).alias("_twice"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    )
    return per_name.select(
        F.col("_name").alias(name),
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_twice").cast("double") / (F.lit(2.0) * F.col("positives").cast("double") * F.col("negatives").cast("double")),
        ).alias("roc_auc"),
    )


def best_model(auc: DataFrame, metrics: DataFrame, name: str = "name") -> DataFrame:
    """The scorer with the highest unrounded ROC-AUC (NULLs last, ties by name)."""
    joined = auc.select(name, "roc_auc").join(metrics.select(name, "accuracy", "f1"), name)
    return joined.orderBy(F.desc_nulls_last("roc_auc"), F.asc(name)).limit(1).select(name, "roc_auc", "accuracy", "f1")


def average_roc_auc(auc: DataFrame) -> DataFrame:
    """Number of scorers with an AUC and the plain mean of those AUCs."""
    return auc.agg(F.count("roc_auc").alias("models"), F.avg("roc_auc").alias("average_roc_auc"))


def rank_importances(importances: DataFrame) -> DataFrame:
    """Add importance_rank: 1-based by importance descending, then feature name."""
    order = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return importances.withColumn("importance_rank", F.row_number().over(order).cast("int"))
