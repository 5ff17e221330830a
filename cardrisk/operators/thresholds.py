"""What scores mean: alerts at every threshold, and the fraud rate behind a score."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import safe_ratio
from cardrisk.operators.ranking import keyed_running_totals


def _rows_per_score(scored: DataFrame, name: str, label: str, score: str) -> DataFrame:
    """Rows and frauds of each scorer at each distinct score; rows without a score are left out."""
    return (
        scored.where(F.col(score).isNotNull())
        .groupBy(F.col(name).alias("name"), F.col(score).alias("score"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("frauds"))
    )


def precision_recall_curve(scored: DataFrame, name: str = "name", label: str = "label", score: str = "probability") -> DataFrame:
    """Precision, recall and F1 of each scorer when rows at or above a threshold are flagged.

    Every distinct score is a threshold.  ``is_best`` marks the scorer's
    highest F1, of equal ones the highest threshold.  Recall is 0 when there
    is no fraud at all.
    """
    above = keyed_running_totals(_rows_per_score(scored, name, label, score), key="name", order=[F.desc("score")], values=["rows", "frauds"])
    flagged = (F.col("before_rows") + F.col("rows")).cast("long")
    caught = (F.col("before_frauds") + F.col("frauds")).cast("long")
    counted = above.select("name", F.col("score").alias("threshold"), flagged.alias("flagged_rows"), caught.alias("caught_frauds"))
    totals = counted.groupBy("name").agg(F.max("caught_frauds").alias("_all_frauds"))
    curve = counted.join(F.broadcast(totals), "name").select(  # one row per scorer
        "name",
        "threshold",
        "flagged_rows",
        "caught_frauds",
        safe_ratio("caught_frauds", "flagged_rows").alias("precision"),
        F.coalesce(safe_ratio("caught_frauds", "_all_frauds"), F.lit(0.0)).alias("recall"),
        safe_ratio(2 * F.col("caught_frauds"), F.col("flagged_rows") + F.col("_all_frauds")).alias("f1"),
    )
    best = curve.groupBy("name").agg(F.max(F.struct("f1", "threshold"))["threshold"].alias("_best"))
    return curve.join(F.broadcast(best), "name").withColumn("is_best", F.col("threshold") == F.col("_best")).drop("_best")


def calibrate(scored: DataFrame, name: str = "name", label: str = "label", score: str = "probability") -> DataFrame:
    """The observed fraud rate behind each score, never falling as the score rises.

    One isotonic least-squares fit per scorer, on the rows and frauds counted
    per distinct score.  Meant for scores rounded to a few places, so that a
    fit's input is small whatever the number of rows.
    """
    counts = _rows_per_score(scored, name, label, score).withColumn("rate", F.col("frauds") / F.col("rows")).persist()
    fit = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="weight", predictionCol="calibrated")
    weighted = counts.withColumn("weight", F.col("rows").cast("double"))
    parts = [weighted.withColumn("calibrated", F.lit(None).cast("double")).limit(0)]
    for row in counts.select("name").distinct().collect():  # the compared scorers
        own = weighted.where(F.col("name") == row["name"])
        parts.append(fit.fit(own).transform(own))
    return reduce(DataFrame.unionByName, parts).select(
        "name",
        F.col("score").alias("p"),
        F.col("rows").alias("test_rows"),
        F.col("frauds").alias("fraud_rows"),
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), "calibrated")).alias("calibrated_probability"),
    )
