"""Named batch jobs over a data folder.

Each job takes ``(spark, data_dir)``, reads the folder's tables
(``card_txn_raw``, ``txn_csv_lines``, ``txn_to_score``) and returns a
DataFrame.  Jobs that publish (the feature table, quarantine, reports)
write under ``config.output_root`` as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.config import materialize
from cardrisk.functions import safe_ratio
from cardrisk.operators import reports as R
from cardrisk.operators.correlation import correlation_matrix_long as _correlation_long
from cardrisk.operators.features import assign_card_bucket, rolling_card_features, row_features as _row_features
from cardrisk.plans.context import clean_stages, target_for
from cardrisk.plans.etl import publish_transactions_clean
from cardrisk.schema import CLEAN_COLUMNS, CORRELATION_COLUMNS, IMPUTED, RAW_COLUMNS
from cardrisk.sources.sinks import publish_table, read_published
from cardrisk.sources.tables import read_raw_transactions

# ---------------------------------------------------------------- cleaning


def dedup_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded transactions without re-sent copies: the first-loaded row of each export record."""
    return clean_stages(spark, data_dir).deduplicated.select(*RAW_COLUMNS)


def raw_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median of v1..v28 and amount over the distinct records."""
    medians = clean_stages(spark, data_dir).medians
    schema = ", ".join(f"{c} double" for c in IMPUTED)
    return spark.createDataFrame([tuple(medians[c] for c in IMPUTED)], schema)


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records with gaps filled by the medians and a missing label set to 0."""
    return clean_stages(spark, data_dir).filled.select(*RAW_COLUMNS)


def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp, UTC hour, night flag, log amount and UTC date of every filled row."""
    filled = clean_stages(spark, data_dir).filled
    return _row_features(filled).select(
        "txn_id",
        "transaction_ts",
        "transaction_hour",
        "is_night_transaction",
        "transaction_amount_log",
        "transaction_date",
    )


def card_bucket_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic card of every filled row: rank of its time/amount hash dealt into 2,000 cards."""
    filled = clean_stages(spark, data_dir).filled
    return assign_card_bucket(filled.select("txn_id", "time_seconds", "amount")).select(
        "txn_id", "card_bucket", "card_id"
    )


def card_ref_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per real card: 24-hour transaction count and prior 7-day mean amount of every row."""
    filled = clean_stages(spark, data_dir).filled
    timed = _row_features(filled, keep_micros=True).select("txn_id", "card_ref", "_ts_micros", "amount")
    rolling = rolling_card_features(timed, key="card_ref")
    return rolling.select("txn_id", "card_ref", "txn_count_24h", "avg_amount_prior_7d")


def etl_transactions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the 39-column feature table; returns the published version.

    The build writes a new version (laid out by transaction date, sorted by
    card and time) and makes it current; the same input gives the same table.
    Within one application the table is built once and reused by every report.
    """
    clean_stages(spark, data_dir)
    return read_published(spark, target_for(spark, data_dir, "transactions_clean")).select(*CLEAN_COLUMNS)


def load_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: row counts, copies, missing values and event-time range."""
    raw = read_raw_transactions(spark, data_dir)
    return R.load_quality_audit(raw, clean_stages(spark, data_dir).deduplicated)


def model_input_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report of feature-table rows a classifier cannot take, with the reason.

    The report is published as its own table; the feature table is not changed.
    """
    clean = clean_stages(spark, data_dir).clean
    violations = R.model_input_violations(clean)
    target = target_for(spark, data_dir, "model_input_quarantine")
    publish_table(violations, target)
    return read_published(spark, target)


# ---------------------------------------------------------------- reports


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_stages(spark, data_dir).clean


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions per label."""
    return R.class_distribution(_clean(spark, data_dir))


def global_fraud_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, frauds, fraud rate, mean and largest amount of the clean table."""
    return R.global_stats(_clean(spark, data_dir))


def unique_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of synthetic cards in the clean table."""
    return R.unique_users(_clean(spark, data_dir))


def correlation_matrix_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of all ordered pairs of the 34 numeric columns."""
    return _correlation_long(_clean(spark, data_dir), CORRELATION_COLUMNS)


def fraud_summary_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date and hour: volume, frauds, amount range, fraud rate and night flag."""
    return R.fraud_summary_by_hour(_clean(spark, data_dir))


def fraud_summary_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date: volume, frauds, amount range and fraud rate."""
    return R.fraud_summary_by_day(_clean(spark, data_dir))


def fraud_summary_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per synthetic card: volume, frauds, spend, last activity, rate and risk flag."""
    return R.fraud_summary_by_card(_clean(spark, data_dir), "card_id")


def fraud_summary_by_card_ref(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per real tokenised card (as stored): the same summary over filled rows."""
    filled = _row_features(clean_stages(spark, data_dir).filled)
    return R.fraud_summary_by_card(filled, "card_ref")


def peak_fraud_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of the date-and-hour cell with the highest fraud rate."""
    return R.peak_fraud_hour(fraud_summary_by_hour(spark, data_dir))


def peak_fraud_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date with the highest fraud rate, as text."""
    return R.peak_fraud_date(fraud_summary_by_day(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legitimate and fraud volume and pooled fraud rate per hour of day."""
    return R.hour_of_day_profile(_clean(spark, data_dir))


def top_risky_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten synthetic cards with the highest fraud rate above 1.5%, worst first."""
    return R.top_risky_cards(fraud_summary_by_card(spark, data_dir), min_rate=0.015, k=10)


def safe_high_volume_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic cards with at least 140 transactions and no fraud."""
    return R.safe_high_volume_cards(fraud_summary_by_card(spark, data_dir), min_tx=140)


def spend_risk_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of a card's mean spend with its fraud rate across synthetic cards."""
    return R.spend_risk_correlation(fraud_summary_by_card(spark, data_dir))


def strongest_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most strongly correlated distinct column pairs."""
    return R.strongest_correlations(correlation_matrix_long(spark, data_dir), CORRELATION_COLUMNS, k=10)


def kpi_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data part of the KPI row: counts, fraud percentage, rounded amounts, cards, peaks."""
    clean = _clean(spark, data_dir)
    return R.kpi_statistics(
        R.global_stats(clean),
        R.unique_users(clean),
        peak_fraud_hour(spark, data_dir),
        peak_fraud_date(spark, data_dir),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published column: missing values and value range."""
    return R.column_profile(_clean(spark, data_dir))


def feature_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-language description of each published column (also exported as CSV)."""
    from cardrisk.sources.sinks import export_csv

    descriptions = R.feature_descriptions(spark)
    export_csv(descriptions, target_for(spark, data_dir, "reports/feature_descriptions"))
    return descriptions


# ---------------------------------------------------------------- incremental load


def load_files_in_batches(spark: SparkSession, raw: DataFrame, target: str, ledger: str, batches: int) -> DataFrame:
    """Apply delivered files to the feature table batch by batch.

    Files are taken in load order and cut into ``batches`` consecutive
    groups.  For each group, files already in the ledger are skipped; the
    table is rebuilt over every loaded file (medians, card ranks and windows
    depend on all rows, so earlier rows may change) and published as a new
    version, then the ledger records the group's files.  A restart, or a file
    offered again, applies nothing twice: the ledger says what is loaded,
    and a rebuild over the same files publishes the same table.
    """
    from cardrisk.plans.etl import transactions_clean
    from cardrisk.sources.sinks import current_version

    # Batch boundaries: approximate quantiles of the load time (a file has one
    # load time, so a file never spans two batches).
    loaded = F.unix_micros("raw_loaded_at")
    cuts = raw.agg(F.percentile_approx(loaded, [i / batches for i in range(1, batches)], 10_000).alias("c")).first()["c"]
    batch = F.lit(1)
    for c in sorted(set(cuts or [])):
        batch = batch + (loaded > F.lit(c)).cast("int")
    # A file is known by its name and content, so one that was delivered anew under its old name counts as new.
    content = F.sum(F.xxhash64(*RAW_COLUMNS).cast("decimal(38,0)")).alias("content")
    state = ["source_file", "loaded_at", "rows", "content"]
    files = materialize(
        raw.groupBy("source_file").agg(
            F.min("raw_loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("rows"), content, F.min(batch).alias("batch")
        )
    )
    loaded, outdated = files.select(*state).where("false"), False
    if current_version(spark, ledger) is not None:
        known = read_published(spark, ledger)
        loaded = materialize(files.select(*state).join(known, state, "left_semi"))
        outdated = known.count() != loaded.count()
    for b in range(1, batches + 1):
        fresh = files.where(F.col("batch") == b).select(*state).join(loaded.select("source_file"), "source_file", "left_anti")
        if fresh.isEmpty() and not outdated:
            continue
        loaded, outdated = materialize(loaded.unionByName(fresh)), False
        rows = raw.join(loaded.select("source_file"), "source_file", "left_semi")
        publish_transactions_clean(transactions_clean(rows), target)
        publish_table(loaded, ledger)
    return read_published(spark, target).select(*CLEAN_COLUMNS)


def incremental_file_load(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Load the delivered files into the feature table in successive batches.

    After every batch the published table equals a full build over the files
    loaded so far; after the last it equals the full build over all files.
    Table and ledger belong to the data folder, so a later run goes on where
    an earlier one stopped and applies only files that are new.
    """
    raw = read_raw_transactions(spark, data_dir)
    target = target_for(spark, data_dir, "incremental/transactions_clean")
    ledger = target_for(spark, data_dir, "incremental/loaded_files")
    return load_files_in_batches(spark, raw, target, ledger, batches)


# ---------------------------------------------------------------- data-quality and fraud-pattern reports


def card_ref_summary_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud summary per real card with case and outer blanks of the reference folded.

    ``spellings`` counts the stored forms of the reference; ``faulty_*`` count
    the rows and frauds that a report keyed by the stored value would miss.
    """
    from cardrisk.functions import normalized_card_ref

    rows = _row_features(clean_stages(spark, data_dir).filled).withColumnRenamed("card_ref", "stored")
    rows = rows.withColumn("card_ref", normalized_card_ref("stored"))
    faulty = F.col("stored") != F.col("card_ref")
    extra = (
        rows.where(F.col("card_ref").isNotNull())
        .groupBy("card_ref", "stored")
        .agg(F.count_if(faulty).alias("rows"), F.count_if(faulty & (F.col("class") == 1)).alias("frauds"))
        .groupBy("card_ref")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("rows").alias("faulty_transactions"),
            F.sum("frauds").alias("faulty_frauds"),
        )
    )
    return R.fraud_summary_by_card(rows, "card_ref").join(extra, "card_ref")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: transactions that came days after their event day, and their fraud rate.

    A file is loaded the day after the day it holds.  Re-sent and relabelled
    lines repeat an earlier one and don't count as late.
    """
    raw = read_raw_transactions(spark, data_dir)
    values = [c for c in RAW_COLUMNS if c not in ("txn_id", "class", "card_ref", "source_file", "raw_loaded_at")]
    first = raw.groupBy(*values).agg(F.min(F.struct("txn_id", "class", "source_file", "raw_loaded_at")).alias("first"))
    timed = _row_features(first.select(*values, "first.*")).where(F.col("transaction_ts").isNotNull())
    days = F.datediff(F.to_date("raw_loaded_at"), F.to_date("transaction_ts")) - 1
    fraud = F.coalesce(F.col("class") == 1, F.lit(False))
    late, punctual = F.col("days").between(1, 5), F.col("days") <= 0
    counts = timed.withColumn("days", days).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("timed_rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(F.col("days") > 5).alias("later_rows"),
        F.count_if(late & fraud).alias("late_frauds"),
        F.count_if(punctual).alias("punctual_rows"),
        F.count_if(punctual & fraud).alias("punctual_frauds"),
    )
    files = raw.select("source_file").distinct().join(counts, "source_file", "left").fillna(0)
    return files.select(
        "source_file", "timed_rows", "late_rows", "later_rows", "late_frauds",
        safe_ratio("late_frauds", "late_rows").alias("late_fraud_rate"),
        safe_ratio("punctual_frauds", "punctual_rows").alias("punctual_fraud_rate"),
    )


def card_ref_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card references stored in more than one spelling (case or surrounding spaces).

    One row per stored spelling of such a reference: the normalised form
    (trimmed, lower case), the spelling as stored, its distinct-record count
    and the number of spellings of that reference.  Reports keyed by the
    stored value split these cards; this list shows by how much.
    """
    from cardrisk.functions import normalized_card_ref

    dedup = clean_stages(spark, data_dir).deduplicated.where(F.col("card_ref").isNotNull())
    per_spelling = dedup.groupBy(normalized_card_ref("card_ref").alias("normalized_ref"), "card_ref").agg(
        F.count(F.lit(1)).alias("rows")
    )
    spellings = per_spelling.groupBy("normalized_ref").agg(F.count(F.lit(1)).alias("variants"))
    return (
        per_spelling.join(spellings.where(F.col("variants") > 1), "normalized_ref")
        .select("normalized_ref", F.col("card_ref").alias("variant"), "rows", "variants")
    )


def card_fraud_bursts(spark: SparkSession, data_dir: str, span_hours: int = 72) -> DataFrame:
    """Per real card with fraud: the largest number of its frauds inside any 72-hour window.

    Compromised cards see several frauds within a few days; a high burst
    count flags them.  Frauds are the filled rows with class 1 and a time;
    the count for each fraud covers [t - 72 h, t] of the same card (as
    stored), and the card's burst is the maximum over its frauds.
    """
    from cardrisk.schema import MICROS_PER_HOUR

    filled = _row_features(clean_stages(spark, data_dir).filled, keep_micros=True)
    frauds = filled.where((F.col("class") == 1) & F.col("card_ref").isNotNull() & F.col("_ts_micros").isNotNull())
    counts = rolling_card_features(
        frauds.select("txn_id", "card_ref", "_ts_micros", "amount"),
        key="card_ref",
        count_span=span_hours * MICROS_PER_HOUR,
        count_out="frauds_in_window",
    )
    return (
        frauds.select("txn_id", "card_ref", "transaction_ts")
        .join(counts.select("txn_id", "frauds_in_window"), "txn_id")
        .groupBy("card_ref")
        .agg(
            F.count(F.lit(1)).alias("fraud_transactions"),
            F.max("frauds_in_window").alias("max_frauds_72h"),
            F.min("transaction_ts").alias("first_fraud_ts"),
            F.max("transaction_ts").alias("last_fraud_ts"),
        )
    )
