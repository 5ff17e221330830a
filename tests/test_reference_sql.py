"""Distributed jobs against their single-machine reference SQL (DuckDB) on sf0.01."""

from __future__ import annotations

import pytest

from cardrisk.plans import jobs, model_jobs, scoring_jobs
from cardrisk.plans import reference_sql as ref
from tests.conftest import assert_frames_match, duckdb_frame, spark_frame

CASES = [
    ("dedup_raw_transactions", ref.DEDUP_RAW_TRANSACTIONS, ["txn_id"]),
    ("raw_column_medians", ref.RAW_COLUMN_MEDIANS, ["v1"]),
    ("impute_missing_values", ref.IMPUTE_MISSING_VALUES, ["txn_id"]),
    ("row_features", ref.ROW_FEATURES, ["txn_id"]),
    ("card_bucket_assignment", ref.CARD_BUCKET_ASSIGNMENT, ["txn_id"]),
    ("card_ref_rolling_features", ref.CARD_REF_ROLLING_FEATURES, ["txn_id"]),
    ("etl_transactions_clean", ref.ETL_TRANSACTIONS_CLEAN, ["id"]),
    ("class_distribution", ref.CLASS_DISTRIBUTION, ["class"]),
    ("global_fraud_stats", ref.GLOBAL_FRAUD_STATS, ["total_transactions"]),
    ("unique_cards", ref.UNIQUE_CARDS, ["unique_users"]),
    ("fraud_summary_by_hour", ref.FRAUD_SUMMARY_BY_HOUR, ["date", "transaction_hour"]),
    ("fraud_summary_by_day", ref.FRAUD_SUMMARY_BY_DAY, ["date"]),
    ("fraud_summary_by_card", ref.FRAUD_SUMMARY_BY_CARD, ["card_id"]),
    ("fraud_summary_by_card_ref", ref.FRAUD_SUMMARY_BY_CARD_REF, ["card_ref"]),
    ("peak_fraud_hour", ref.PEAK_FRAUD_HOUR, ["peak_fraud_hour"]),
    ("peak_fraud_date", ref.PEAK_FRAUD_DATE, ["peak_fraud_date"]),
    ("hour_of_day_profile", ref.HOUR_OF_DAY_PROFILE, ["transaction_hour"]),
    ("top_risky_cards", ref.TOP_RISKY_CARDS, ["card_id"]),
    ("safe_high_volume_cards", ref.SAFE_HIGH_VOLUME_CARDS, ["card_id"]),
    ("spend_risk_correlation", ref.SPEND_RISK_CORRELATION, ["cards"]),
    ("kpi_statistics", ref.KPI_STATISTICS, ["total_transactions"]),
    ("column_profile", ref.COLUMN_PROFILE, ["column"]),
    ("model_input_violations", ref.MODEL_INPUT_VIOLATIONS, ["id", "reason"]),
    ("load_quality_audit", ref.LOAD_QUALITY_AUDIT, ["source_file"]),
    ("correlation_matrix_long", ref.CORRELATION_MATRIX_LONG, ["variable_1", "variable_2"]),
    ("strongest_correlations", ref.STRONGEST_CORRELATIONS, ["pair_rank"]),
    ("classification_metrics", ref.CLASSIFICATION_METRICS, ["name"]),
    ("roc_auc_by_model", ref.ROC_AUC_BY_MODEL, ["name"]),
    ("best_model", ref.BEST_MODEL, ["name"]),
    ("precision_recall_curve", ref.PRECISION_RECALL_CURVE, ["name", "threshold"]),
    ("probability_calibration", ref.PROBABILITY_CALIBRATION, ["name", "p"]),
    ("request_feature_drift", ref.REQUEST_FEATURE_DRIFT, ["feature"]),
    ("average_roc_auc", ref.AVERAGE_ROC_AUC, ["models"]),
    ("card_ref_spelling_variants", ref.CARD_REF_SPELLING_VARIANTS, ["variant"]),
    ("card_fraud_bursts", ref.CARD_FRAUD_BURSTS, ["card_ref"]),
    ("card_ref_summary_normalized", ref.CARD_REF_SUMMARY_NORMALIZED, ["card_ref"]),
    ("late_arrival_report", ref.LATE_ARRIVAL_REPORT, ["source_file"]),
    ("request_latency_profile", ref.REQUEST_LATENCY_PROFILE, ["date", "transaction_hour"]),
]

MODULES = [jobs, model_jobs, scoring_jobs]


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise AttributeError(name)


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, sql, keys):
    actual = spark_frame(_job(name)(spark, sf001))
    expected = duckdb_frame(sql, sf001)
    assert_frames_match(actual, expected, keys)


def test_request_dedup_matches_reference_sql(spark, sf001):
    actual = spark_frame(scoring_jobs.request_dedup(spark, sf001))
    assert_frames_match(actual, duckdb_frame(ref.REQUEST_DEDUP, sf001), ["request_id"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_lines_match_reference_sql(spark, sf001, folder):
    import os

    data_dir = os.path.join(os.path.dirname(sf001), folder)
    from cardrisk.sources.landing_csv import ingest_landed_lines
    from cardrisk.sources.tables import read_landed_lines

    rows, _ = ingest_landed_lines(read_landed_lines(spark, data_dir))
    actual = spark_frame(rows.drop("raw_loaded_at"))
    assert_frames_match(actual, duckdb_frame(ref.LANDED_LINES, data_dir), ["file_name", "line_no"])
