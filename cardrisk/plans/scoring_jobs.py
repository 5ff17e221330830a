"""Named jobs for loading landed files, scoring requests and cheap estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk.operators.anomaly import anomaly_scores
from cardrisk.operators.attribution import explained_score, reasons
from cardrisk.operators.cleaning import impute_median
from cardrisk.operators.drift import feature_drift
from cardrisk.operators.features import row_features
from cardrisk.operators.scoring import arrival_features, first_arrival, request_features
from cardrisk.plans.context import cached, clean_stages, target_for
from cardrisk.plans.deployment import deployed_model
from cardrisk.schema import COMPONENTS, IMPUTED, MODEL_FEATURES, REQUEST_COLUMNS
from cardrisk.sources.landing_csv import ingest_landed_lines
from cardrisk.sources.sinks import publish_table, read_published
from cardrisk.sources.tables import read_landed_lines, read_raw_transactions, read_requests


def request_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per scoring request: the first arrival, replays and resubmissions dropped."""
    return first_arrival(read_requests(spark, data_dir).select(*REQUEST_COLUMNS))


def request_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date and hour: how many seconds after their event scoring requests arrive.

    Replays of an arrival count once, resubmissions as arrivals of their own.
    A percentile is the smallest delay that at least so many of the hour's
    arrivals don't exceed.
    """
    arrivals = read_requests(spark, data_dir).select("request_id", "received_at", "time_seconds", "amount")
    arrivals = arrivals.dropDuplicates(["request_id", "received_at"]).where(F.col("time_seconds").isNotNull())
    timed = row_features(arrivals, keep_micros=True)
    hour = ["date", "transaction_hour"]
    delays = (
        timed.select(F.col("transaction_date").alias("date"), "transaction_hour", (F.unix_micros("received_at") - F.col("_ts_micros")).alias("delay"))
        .groupBy(*hour, "delay")
        .count()
    )
    so_far = F.sum("count").over(Window.partitionBy(*hour).orderBy("delay"))
    total = F.sum("count").over(Window.partitionBy(*hour))
    placed = delays.withColumns({"so_far": so_far, "total": total})
    seconds = F.col("delay") / 1e6
    return placed.groupBy(*hour).agg(
        F.max("total").alias("arrivals"),
        F.min(seconds).alias("min_delay_s"),
        *[F.min(F.when(100 * F.col("so_far") >= q * F.col("total"), seconds)).alias(f"p{q}_delay_s") for q in (50, 90, 99)],
        F.max(seconds).alias("max_delay_s"),
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component and amount: how requests differ from the labelled history, as stored."""
    return feature_drift(clean_stages(spark, data_dir).deduplicated, request_dedup(spark, data_dir), IMPUTED)


def score_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of each request; card velocity and prior spend over history plus requests."""

    def build():
        stages = clean_stages(spark, data_dir)
        requests = request_dedup(spark, data_dir)
        return request_features(requests, stages.filled, stages.medians)

    return cached(spark, data_dir, "score_request_features", build)


def batch_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the deployed model; publish scores with the model and its training run."""
    deployed = deployed_model(spark, data_dir)
    scored = deployed.score(score_request_features(spark, data_dir))
    target = target_for(spark, data_dir, "request_scores")
    publish_table(scored.withColumn("training_run", F.lit(deployed.training_run)), target)
    return read_published(spark, target).select("request_id", "card_ref", "fraud_probability", "predicted_label", "model")


def flag_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flagged request and feature: how much it pushed the deployed model's score up or down."""
    flagged = batch_fraud_scoring(spark, data_dir).where(F.col("predicted_label") == 1).select("request_id")
    deployed = deployed_model(spark, data_dir)
    score = explained_score(spark, deployed.model.stages[0], target_for(spark, data_dir, "explained_models"))
    rows = deployed.scaler.apply(score_request_features(spark, data_dir).join(flagged, "request_id"))
    return reasons(rows, score, MODEL_FEATURES)


def request_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each request's components are among legitimate transactions, without a trained classifier."""
    stages = clean_stages(spark, data_dir)
    requests = impute_median(request_dedup(spark, data_dir), stages.medians, IMPUTED)
    return anomaly_scores(requests, stages.filled.where(F.col("class") == 0), COMPONENTS, "request_id")


def ingest_landing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed CSV files into typed rows with load-order ids; reject files with a bad line.

    Accepted rows are published as the raw table, rejected files (with
    their first bad line) as a separate report.
    """

    def build():
        rows, rejected = ingest_landed_lines(read_landed_lines(spark, data_dir))
        publish_table(rejected, target_for(spark, data_dir, "rejected_files"))
        target = target_for(spark, data_dir, "landed_raw")
        publish_table(rows, target)
        return read_published(spark, target)

    return cached(spark, data_dir, "ingest_landing_csv", build)


def approx_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of v1..v28 and amount (rank error at most 0.01% of the rows)."""
    dedup = clean_stages(spark, data_dir).deduplicated
    return dedup.agg(*[F.percentile_approx(c, 0.5, 10_000).alias(c) for c in IMPUTED])


def approx_distinct_card_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct card references (HyperLogLog++, 1% standard error)."""
    raw = read_raw_transactions(spark, data_dir)
    return raw.agg(F.approx_count_distinct("card_ref", 0.01).cast("double").alias("distinct_cards"))


def make_stream_scorer(spark: SparkSession, data_dir: str):
    """A micro-batch scorer with the deployed model, loaded once.

    Each request's features count the labelled history and the requests that
    arrived before it, in earlier batches or in its own.
    """
    stages, deployed = clean_stages(spark, data_dir), deployed_model(spark, data_dir)

    def score_batch(new: DataFrame, earlier: DataFrame) -> DataFrame:
        return deployed.score(arrival_features(new.select(*REQUEST_COLUMNS), earlier.select(*REQUEST_COLUMNS), stages.filled, stages.medians))

    return score_batch
