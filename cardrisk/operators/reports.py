"""Aggregate reports over the feature table: statistics, summaries, peaks, risk.

Every report is a grouped aggregation with partial (map-side) aggregation, so
a hot group (a date, an hour, the fleet card) is pre-aggregated in every task
before the shuffle.  Means are computed from exact decimal sums, so they do
not depend on how rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions import is_night, round_half_even, safe_ratio
from cardrisk.schema import CLEAN_COLUMNS, COLUMN_DESCRIPTIONS, COMPONENTS


def exact_mean(col: str | Column) -> Column:
    """Mean of non-NULL values from an exact decimal(38,6) sum; NULL when none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c.cast("decimal(38,6)")).cast("double"), F.count(c).cast("double"))


def class_distribution(df: DataFrame, label: str = "class") -> DataFrame:
    """Number of rows per label value."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("row_count")).orderBy(label)


def global_stats(df: DataFrame, label: str = "class", amount: str = "amount") -> DataFrame:
    """One row: transactions, frauds, fraud rate (fraction), mean and max amount."""
    return df.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col(label) == 1).alias("fraud_transactions"),
        safe_ratio(F.count_if(F.col(label) == 1), F.count(F.lit(1))).alias("fraud_rate"),
        exact_mean(amount).alias("avg_amount"),
        F.max(amount).alias("max_amount"),
    )


def unique_users(df: DataFrame, key: str = "card_id") -> DataFrame:
    """Exact number of distinct cards."""
    return df.agg(F.count_distinct(key).alias("unique_users"))


def _volume_measures(label: str = "class", amount: str = "amount") -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(F.col(label)).cast("long").alias("fraud_transactions"),
        exact_mean(amount).alias("avg_amount"),
        F.max(amount).alias("max_amount"),
        F.min(amount).alias("min_amount"),
    ]


def fraud_summary_by_hour(df: DataFrame) -> DataFrame:
    """Per (UTC date, hour): volume, frauds, amount range, fraud rate, night flag."""
    return (
        df.where(F.col("transaction_ts").isNotNull())
        .groupBy(F.to_date("transaction_ts").alias("date"), "transaction_hour")
        .agg(*_volume_measures())
        .withColumn("fraud_rate", safe_ratio("fraud_transactions", "total_transactions"))
        .withColumn("is_night", is_night("transaction_hour").cast("int"))
    )


def fraud_summary_by_day(df: DataFrame) -> DataFrame:
    """Per UTC date: volume, frauds, amount range and fraud rate."""
    return (
        df.where(F.col("transaction_ts").isNotNull())
        .groupBy(F.to_date("transaction_ts").alias("date"))
        .agg(*_volume_measures())
        .withColumn("fraud_rate", safe_ratio("fraud_transactions", "total_transactions"))
    )


def fraud_summary_by_key(df: DataFrame, key: str, label: str = "class") -> DataFrame:
    """Per card: volume, frauds, mean and max spend, last activity, fraud rate.

    Rows with a NULL key are left out of the groups.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.sum(F.col(label)).cast("long").alias("fraud_transactions"),
            exact_mean("amount").alias("avg_amount"),
            F.max("amount").alias("max_amount"),
            F.max("transaction_ts").alias("last_tx_ts"),
        )
        .withColumn("fraud_rate", safe_ratio("fraud_transactions", "total_transactions"))
    )


def flag_risky(summary: DataFrame, overall: DataFrame, rate_col: str = "fraud_rate") -> DataFrame:
    """is_risky = 1 when a card's rate is strictly above the overall per-transaction rate.

    ``overall`` is a one-row frame with ``fraud_rate``; it enters as a scalar
    subquery, evaluated once.
    """
    global_rate = overall.select("fraud_rate").scalar()
    return summary.withColumn("is_risky", F.coalesce((F.col(rate_col) > global_rate).cast("int"), F.lit(0)))


def fraud_summary_by_card(df: DataFrame, key: str = "card_id") -> DataFrame:
    """Per card summary with the risk flag against the rate over all rows."""
    summary = fraud_summary_by_key(df, key)
    overall = global_stats(df)
    return flag_risky(summary, overall).select(
        key,
        "total_transactions",
        "fraud_transactions",
        "avg_amount",
        "max_amount",
        "last_tx_ts",
        "fraud_rate",
        "is_risky",
    )


def peak_fraud_hour(by_hour: DataFrame) -> DataFrame:
    """The (date, hour) cell with the highest fraud rate; earliest date, then hour, on ties."""
    return (
        by_hour.orderBy(F.desc_nulls_last("fraud_rate"), F.asc("date"), F.asc("transaction_hour"))
        .limit(1)
        .select(
            F.col("transaction_hour").alias("peak_fraud_hour"),
            F.col("date").alias("peak_date"),
            F.col("fraud_rate").alias("peak_fraud_rate"),
        )
    )


def peak_fraud_date(by_day: DataFrame) -> DataFrame:
    """The date with the highest fraud rate as 'yyyy-MM-dd'; earliest on ties."""
    return (
        by_day.orderBy(F.desc_nulls_last("fraud_rate"), F.asc("date"))
        .limit(1)
        .select(
            F.date_format("date", "yyyy-MM-dd").alias("peak_fraud_date"),
            F.col("fraud_rate").alias("peak_fraud_rate"),
        )
    )


def hour_of_day_profile(df: DataFrame) -> DataFrame:
    """Legitimate and fraud volume per hour of day, pooled over dates; rate of pooled counts."""
    return (
        df.where(F.col("transaction_hour").isNotNull())
        .groupBy("transaction_hour")
        .agg(
            F.count_if(F.col("class") == 0).alias("legit_transactions"),
            F.count_if(F.col("class") == 1).alias("fraud_transactions"),
            F.count(F.lit(1)).alias("total_transactions"),
        )
        .withColumn("fraud_rate", safe_ratio("fraud_transactions", "total_transactions"))
    )


def top_risky_cards(by_card: DataFrame, min_rate: float = 0.015, k: int = 10, key: str = "card_id") -> DataFrame:
    """The k cards with the highest fraud rate strictly above ``min_rate``, worst first."""
    top = (
        by_card.where(F.col("fraud_rate") > F.lit(min_rate))
        .orderBy(F.desc("fraud_rate"), F.asc(key))
        .limit(k)
        .select(key, "total_transactions", "fraud_transactions", "fraud_rate")
    )
    order = Window.orderBy(F.desc("fraud_rate"), F.asc(key))
    return top.withColumn("risk_rank", F.row_number().over(order).cast("int"))


def safe_high_volume_cards(by_card: DataFrame, min_tx: int = 140, key: str = "card_id") -> DataFrame:
    """Busy cards without any fraud."""
    return by_card.where(
        (F.col("total_transactions") >= F.lit(min_tx)) & (F.col("fraud_transactions") == 0)
    ).select(key, "total_transactions", "avg_amount", "max_amount", "last_tx_ts")


def guarded_pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation aggregate; NULL for fewer than two pairs or a constant side."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    xs, ys = F.when(both, xc), F.when(both, yc)
    sxx = F.var_pop(xs)
    syy = F.var_pop(ys)
    value = F.try_divide(F.covar_pop(xs, ys), F.sqrt(sxx * syy))
    defined = (F.count(xs) >= 2) & (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    return F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))


def spend_risk_correlation(by_card: DataFrame) -> DataFrame:
    """Correlation of a card's mean spend with its fraud rate, one card one observation."""
    both = F.col("avg_amount").isNotNull() & F.col("fraud_rate").isNotNull()
    return by_card.agg(
        F.count_if(both).alias("cards"),
        guarded_pearson("avg_amount", "fraud_rate").alias("correlation_value"),
    )


def strongest_correlations(corr_long: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """The k distinct column pairs with the largest absolute correlation.

    Each unordered pair appears once, as the row whose first column comes
    earlier in ``columns``; NULL correlations are dropped.
    """
    spark = corr_long.sparkSession
    pos = spark.createDataFrame(list(enumerate(columns)), "pos int, name string")
    p1 = F.broadcast(pos.select(F.col("name").alias("variable_1"), F.col("pos").alias("p1")))
    p2 = F.broadcast(pos.select(F.col("name").alias("variable_2"), F.col("pos").alias("p2")))
    pairs = (
        corr_long.join(p1, "variable_1")
        .join(p2, "variable_2")
        .where((F.col("p1") < F.col("p2")) & F.col("correlation_value").isNotNull())
    )
    order = [F.desc(F.abs("correlation_value")), F.asc("p1"), F.asc("p2")]
    top = pairs.orderBy(*order).limit(k)
    return top.select(
        "variable_1",
        "variable_2",
        "correlation_value",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pair_rank"),
    )


def kpi_statistics(stats: DataFrame, users: DataFrame, peak_hour: DataFrame, peak_date: DataFrame) -> DataFrame:
    """The data part of the KPI row; rates as a percentage, NumPy-style rounding.

    The card count and the peaks are one-value results; they enter as scalar
    subqueries (NULL when there is no peak, as for an empty table).
    """
    return stats.select(
        "total_transactions",
        "fraud_transactions",
        round_half_even(F.col("fraud_rate") * F.lit(100.0), 3).alias("fraud_rate"),
        round_half_even("avg_amount", 2).alias("avg_transaction_amount"),
        round_half_even("max_amount", 2).alias("max_transaction_amount"),
        users.select("unique_users").scalar().alias("unique_users"),
        peak_hour.select("peak_fraud_hour").scalar().alias("peak_fraud_hour"),
        peak_date.select("peak_fraud_date").scalar().alias("peak_fraud_date"),
    )


def feature_descriptions(spark) -> DataFrame:
    """Plain-language description of each published column except card_bucket."""
    return spark.createDataFrame(COLUMN_DESCRIPTIONS, "column string, description string")


def column_profile(df: DataFrame) -> DataFrame:
    """Per published column (all but card_bucket): NULLs, non-NULLs, numeric range.

    One aggregate pass computes every column's statistics; ``stack`` turns
    the single wide row into one row per column.
    """
    cols = [c for c in CLEAN_COLUMNS if c != "card_bucket"]
    aggs = []
    for i, c in enumerate(cols):
        if c in ("card_id", "transaction_ts"):
            as_num = None
        elif c == "is_night_transaction":
            as_num = F.col(c).cast("int").cast("double")
        else:
            as_num = F.col(c).cast("double")
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"nulls_{i}"),
            F.count(F.col(c)).alias(f"vals_{i}"),
            (F.min(as_num) if as_num is not None else F.lit(None).cast("double")).alias(f"min_{i}"),
            (F.max(as_num) if as_num is not None else F.lit(None).cast("double")).alias(f"max_{i}"),
        ]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', nulls_{i}, vals_{i}, min_{i}, max_{i}" for i, c in enumerate(cols))
    return wide.selectExpr(
        f"stack({len(cols)}, {stack}) as (column, null_count, non_null_count, min_value, max_value)"
    )


def model_input_violations(clean: DataFrame) -> DataFrame:
    """Feature-table rows a classifier cannot take as they are, one row per reason."""
    any_null_component = F.greatest(*[F.col(c).isNull() for c in COMPONENTS])
    reasons = F.array(
        F.when(F.col("transaction_ts").isNull(), F.lit("null_time")),
        F.when(F.col("transaction_amount_log").isNull(), F.lit("log_undefined")),
        F.when(any_null_component, F.lit("null_component")),
    )
    return (
        clean.select("id", "card_id", "amount", F.explode(reasons).alias("reason"))
        .where(F.col("reason").isNotNull())
        .select("id", "reason", "card_id", "amount")
    )


def load_quality_audit(raw: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Per delivered file: counts, copies dropped, missing values, event-time range.

    Copies are the rows the deduplication drops: the file's rows minus the
    file's kept rows (a semi-join on the id would shuffle the whole table;
    two grouped counts do not).
    """
    any_null_component = F.greatest(*[F.col(c).isNull() for c in COMPONENTS])
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("txn_id").alias("first_txn_id"),
        F.max("txn_id").alias("last_txn_id"),
        F.min("raw_loaded_at").alias("raw_loaded_at"),
        F.count_if(F.col("time_seconds").isNull()).alias("null_time_rows"),
        F.count_if(F.col("amount").isNull()).alias("null_amount_rows"),
        F.count_if(F.col("class").isNull()).alias("null_class_rows"),
        F.count_if(F.col("card_ref").isNull()).alias("null_card_rows"),
        F.count_if(any_null_component).alias("null_component_rows"),
        F.count_if(F.col("class") == 1).alias("fraud_rows"),
        F.min("time_seconds").alias("min_time_seconds"),
        F.max("time_seconds").alias("max_time_seconds"),
    )
    kept = deduplicated.groupBy("source_file").agg(F.count(F.lit(1)).alias("_kept"))
    return per_file.join(kept, "source_file", "left").select(
        "source_file",
        "row_count",
        "first_txn_id",
        "last_txn_id",
        "raw_loaded_at",
        (F.col("row_count") - F.coalesce(F.col("_kept"), F.lit(0))).alias("copy_rows"),
        "null_time_rows",
        "null_amount_rows",
        "null_class_rows",
        "null_card_rows",
        "null_component_rows",
        "fraud_rows",
        "min_time_seconds",
        "max_time_seconds",
    )

