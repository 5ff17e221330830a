"""Jobs that look at payments in their order and at summaries for free slicing, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions import event_micros, micros_to_timestamp, normalized_card_ref, utc_date
from cardrisk.operators import sequences, summaries
from cardrisk.plans.context import clean_stages, target_for
from cardrisk.plans.etl import publish_transactions_clean, transactions_clean
from cardrisk.plans.scoring_jobs import request_dedup
from cardrisk.schema import CLEAN_COLUMNS
from cardrisk.sources.sinks import publish_table, read_published
from cardrisk.sources.tables import read_raw_transactions, read_table


def _folded(rows: DataFrame) -> DataFrame:
    """Rows with their time in microseconds and the card reference without case and space faults."""
    return rows.withColumns({"_ts_micros": event_micros("time_seconds"), "card_ref": normalized_card_ref("card_ref")})


def card_testing_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fraud: payments of the same amount by other cards within the hour before, as when stolen cards are tried out."""
    stored = clean_stages(spark, data_dir).deduplicated.where("time_seconds is not null and amount is not null")
    payments = _folded(stored).select("txn_id", "card_ref", "_ts_micros", "amount", "class")
    frauds = payments.where("class = 1").select("txn_id", "card_ref", micros_to_timestamp("_ts_micros").alias("transaction_ts"), "amount")
    return frauds.join(sequences.same_amount_signals(payments), "txn_id")


def request_previous_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoring request beside its card's last earlier payment: the pause, the amounts and whether that one was fraud."""
    requests, history = _folded(request_dedup(spark, data_dir)), _folded(clean_stages(spark, data_dir).filled)
    found = requests.join(sequences.previous_payment(requests, history), "request_id", "left")
    return found.select(
        "request_id",
        "card_ref",
        micros_to_timestamp("_ts_micros").alias("transaction_ts"),
        "amount",
        "previous_txn_id",
        micros_to_timestamp("previous_micros").alias("previous_ts"),
        "previous_amount",
        "previous_class",
        ((F.col("_ts_micros") - F.col("previous_micros")) / 1e6).alias("seconds_since_previous"),
    )


def card_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment: the card's payments so far, the pause since the last one and the mean of the last ten."""
    payments = _folded(clean_stages(spark, data_dir).filled).where("time_seconds is not null and card_ref is not null")
    return sequences.sequence_features(payments)


def fraud_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud volume, cost and cards by date, hour, night and amount band, with all subtotals."""
    return summaries.fraud_cube(clean_stages(spark, data_dir).clean)


def period_activity_estimates(spark: SparkSession, data_dir: str, lengths: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Active cards and typical spend in the days up to each date, from one stored summary per day."""
    stored = clean_stages(spark, data_dir).deduplicated.where("time_seconds is not null")
    timed = stored.select(utc_date(event_micros("time_seconds")).alias("date"), "card_ref", "amount")
    target = target_for(spark, data_dir, "daily_activity")
    publish_table(summaries.daily_summaries(timed), target)
    return summaries.period_estimates(read_published(spark, target), list(lengths))


def event_property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which JSON properties app events carry, with which types, and how many texts are broken."""
    return summaries.property_profile(read_table(spark, data_dir, "events"))


def feature_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the latest load changed in the feature table: rows added, removed or altered, and in which columns.

    Publishes the table without the latest load and then with it, compares
    both versions as stored, and publishes the changes.
    """
    raw = read_raw_transactions(spark, data_dir)
    latest = raw.agg(F.max("raw_loaded_at")).first()[0]
    target = target_for(spark, data_dir, "transactions_clean_by_load")
    publish_transactions_clean(transactions_clean(raw.where(F.col("raw_loaded_at") < F.lit(latest))), target)
    publish_transactions_clean(clean_stages(spark, data_dir).clean, target)
    before, now = (read_published(spark, target, back=back).select(*CLEAN_COLUMNS) for back in (1, 0))
    changes = target_for(spark, data_dir, "feature_table_changes")
    publish_table(summaries.table_changes(before, now), changes)
    return read_published(spark, changes)
