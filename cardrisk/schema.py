"""Column lists and schemas of the raw load, the feature table and the reports."""

from __future__ import annotations

from pyspark.sql import types as T

# Anonymised principal components of the export, in field order.
COMPONENTS = [f"v{i}" for i in range(1, 29)]

# The 31 fields of one export record, in file order (bound by position).
EXPORT_FIELDS = ["time_seconds", *COMPONENTS, "amount", "class"]

# Header names of the CSV export, in the same order.
CSV_HEADER = ["Time", *[f"V{i}" for i in range(1, 29)], "Amount", "Class"]

# Columns filled with the exact median when missing.
IMPUTED = [*COMPONENTS, "amount"]

# Columns of the loaded transaction table.
RAW_COLUMNS = ["txn_id", *EXPORT_FIELDS, "card_ref", "source_file", "raw_loaded_at"]

# Columns of the published feature table, in order.
CLEAN_COLUMNS = [
    "id",
    "transaction_ts",
    "card_id",
    "card_bucket",
    *COMPONENTS,
    "amount",
    "class",
    "transaction_hour",
    "is_night_transaction",
    "transaction_amount_log",
    "transactions_per_user_last_24h",
    "avg_amount_last_7days",
]

# Model input: five engineered features, then the components.  Raw amount is
# not a feature.
MODEL_FEATURES = [
    "transaction_amount_log",
    "transaction_hour",
    "is_night_transaction",
    "transactions_per_user_last_24h",
    "avg_amount_last_7days",
    *COMPONENTS,
]

# Columns of the correlation report: amount followed by the model features.
CORRELATION_COLUMNS = ["amount", *MODEL_FEATURES]

# Names the three compared classifiers carry in every report.
MODEL_NAMES = ["LogisticRegression", "RandomForest", "GradientBoostedTrees"]

N_CARDS = 2000
EPOCH = "2013-01-01 00:00:00"
# 2013-01-01 00:00:00 UTC in microseconds since 1970-01-01.
EPOCH_MICROS = 1_356_998_400_000_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
WINDOW_24H = MICROS_PER_DAY
WINDOW_7D = 7 * MICROS_PER_DAY
PRIOR_GAP = MICROS_PER_SECOND

RAW_SCHEMA = T.StructType(
    [T.StructField("txn_id", T.LongType(), False)]
    + [T.StructField(c, T.DoubleType(), True) for c in ["time_seconds", *COMPONENTS, "amount"]]
    + [
        T.StructField("class", T.IntegerType(), True),
        T.StructField("card_ref", T.StringType(), True),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("raw_loaded_at", T.TimestampType(), False),
    ]
)

# Schema of one parsed CSV export record (no loader columns).
EXPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType(), True) for c in ["time_seconds", *COMPONENTS, "amount"]]
    + [T.StructField("class", T.IntegerType(), True)]
)

REQUEST_COLUMNS = ["request_id", "received_at", "card_ref", "time_seconds", *COMPONENTS, "amount"]

# Plain-language description of each published column (all but card_bucket).
COLUMN_DESCRIPTIONS = [
    ("id", "Unique transaction id, taken from the loader's row id"),
    ("transaction_ts", "Transaction time in UTC"),
    ("card_id", "Synthetic card the transaction is assigned to"),
    *[(c, f"Anonymised principal component {c.upper()} of the transaction") for c in COMPONENTS],
    ("amount", "Transaction amount as exported, missing values filled with the median"),
    ("class", "Fraud label: 1 for fraud, 0 for legitimate"),
    ("transaction_hour", "Hour of day of the transaction in UTC, from 0 to 23"),
    ("is_night_transaction", "True when the transaction falls between midnight and 6 AM UTC"),
    ("transaction_amount_log", "Natural logarithm of the amount plus one"),
    ("transactions_per_user_last_24h", "Number of the card's transactions in the 24 hours up to this one"),
    ("avg_amount_last_7days", "Mean amount of the card's transactions over the 7 days before this one"),
]
