"""The ETL job: raw transaction load to the published 39-column feature table.

Order matters and follows the loading rules: re-sent copies are dropped
first, so the medians are taken over distinct records only; gaps are filled;
time features, synthetic cards and rolling card features follow.

Shuffles: hashes and possible copies for the deduplication, a few scalar
passes for the exact medians, one balanced range shuffle for the card ranks,
narrow rows by card for the rolling windows, and the final join on the id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.config import materialize
from cardrisk.functions import card_label
from cardrisk.operators.cleaning import dedup_keep_first, default_label, impute_median
from cardrisk.operators.features import assign_card_bucket, rolling_features_of_even_keys, row_features
from cardrisk.operators.selection import exact_lower_medians
from cardrisk.schema import CLEAN_COLUMNS, IMPUTED, N_CARDS
from cardrisk.sources.sinks import publish_table


@dataclass
class CleanStages:
    """Intermediate results of the ETL job that reports and checks reuse."""

    deduplicated: DataFrame
    medians: dict
    filled: DataFrame
    clean: DataFrame


def deduplicate(raw: DataFrame) -> DataFrame:
    """Re-sent copies dropped, first-loaded row of each export record kept."""
    return dedup_keep_first(raw)


def fill_gaps(deduplicated: DataFrame, medians: dict | None = None) -> tuple[DataFrame, dict]:
    """Exact lower medians over distinct records fill missing values; a missing label is 0."""
    if medians is None:
        medians = exact_lower_medians(deduplicated, list(IMPUTED))
    return default_label(impute_median(deduplicated, medians, IMPUTED)), medians


def clean_from_filled(filled: DataFrame, n_cards: int = N_CARDS) -> DataFrame:
    """Time features, card assignment and rolling card features over filled rows.

    The card rank and the rolling windows run on a narrow projection (id,
    hash inputs, time, amount); the wide rows are joined back once by id.
    """
    wide = row_features(filled, keep_micros=True)
    narrow = wide.select("txn_id", "time_seconds", "amount", "_ts_micros")
    carded = assign_card_bucket(narrow, n_cards=n_cards).select("txn_id", "card_bucket", "_ts_micros", "amount")
    # Rows are dealt evenly to the buckets, so none is large.  The result
    # carries the bucket, so one join by id completes the table.
    rolling = rolling_features_of_even_keys(
        carded,
        key="card_bucket",
        count_out="transactions_per_user_last_24h",
        mean_out="avg_amount_last_7days",
    ).withColumn("card_id", card_label("card_bucket"))
    joined = wide.drop("_ts_micros").join(rolling, "txn_id")
    return joined.withColumnRenamed("txn_id", "id").select(*CLEAN_COLUMNS)


def build_clean_stages(raw: DataFrame, n_cards: int = N_CARDS) -> CleanStages:
    deduplicated = materialize(deduplicate(raw))
    filled, medians = fill_gaps(deduplicated)
    clean = clean_from_filled(filled, n_cards)
    return CleanStages(deduplicated, medians, filled, clean)


def transactions_clean(raw: DataFrame, n_cards: int = N_CARDS) -> DataFrame:
    """The 39-column feature table from a raw load (lazy except for scalar statistics)."""
    return build_clean_stages(raw, n_cards).clean


def publish_transactions_clean(clean: DataFrame, target: str) -> str:
    """Publish the feature table as a new version at ``target``.

    Files are laid out in folders by UTC transaction date and sorted by card
    and time inside, so date filters prune folders and card/time filters
    skip row groups by their statistics.
    """
    laid_out = clean.withColumn("transaction_date", F.to_date("transaction_ts"))
    return publish_table(laid_out, target, partition_by=["transaction_date"], sort_by=["card_id", "transaction_ts", "id"])


__all__ = [
    "CleanStages",
    "build_clean_stages",
    "clean_from_filled",
    "deduplicate",
    "fill_gaps",
    "publish_transactions_clean",
    "transactions_clean",
]
