"""Named modelling jobs over a data folder, each a function of (spark, data_dir)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.operators import metrics as M
from cardrisk.operators import models as ML
from cardrisk.operators import thresholds
from cardrisk.operators.sampling import complete, stratified_split
from cardrisk.plans import modelling as P
from cardrisk.plans.context import clean_stages, target_for
from cardrisk.plans.jobs import kpi_statistics
from cardrisk.schema import MODEL_FEATURES
from cardrisk.sources.sinks import export_csv


def model_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and the 33-value feature array of every clean transaction."""
    return P.feature_matrix(clean_stages(spark, data_dir).clean)


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 75/25 split of the clean table with exact per-class quotas."""
    clean = clean_stages(spark, data_dir).clean.select("id", "class")
    return stratified_split(clean, label="class", id_col="id", seed=P.SEED).select("id", "class", "is_test")


def standard_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features z-scored with training-row statistics (fixed split: ids that are multiples of 4 held out)."""
    return P.fixed_split_prepared(spark, data_dir).rows.select("id", "is_test", "label", "scaled")


def minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest other fraud training rows of each fraud training row (exact)."""
    return P.fixed_split_neighbors(spark, data_dir)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled training rows balanced with synthetic fraud rows."""
    return P.fixed_split_balanced(spark, data_dir)


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2 logistic regression (C = 1) on complete training rows."""
    prepared = P.fixed_split_prepared(spark, data_dir)
    train = ML.to_training_frame(prepared.train.where(complete("scaled")))
    model = ML.logistic_regression(train.count()).fit(train)
    return ML.logistic_coefficients(model, MODEL_FEATURES)


def _fixed_split_scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    model = P.fixed_split_model(spark, data_dir, name)
    test = P.fixed_split_prepared(spark, data_dir).test
    return ML.score(model, test).select("id", "label", "fraud_probability", "predicted_label")


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out fraud probabilities of the forest trained on the balanced rows."""
    return _fixed_split_scores(spark, data_dir, "RandomForest")


def boosted_trees_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out fraud probabilities of the boosted trees trained on the balanced rows."""
    return _fixed_split_scores(spark, data_dir, "GradientBoostedTrees")


def _export_importances(spark: SparkSession, data_dir: str, importances: DataFrame, report: str) -> DataFrame:
    ranked = M.rank_importances(importances)
    export_csv(ranked, target_for(spark, data_dir, f"reports/fixed_split/{report}"), order_by=["importance_rank"])
    return ranked


def rf_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each feature in the forest, largest first (also exported as CSV)."""
    importances = ML.feature_importances(P.fixed_split_model(spark, data_dir, "RandomForest"), MODEL_FEATURES)
    return _export_importances(spark, data_dir, importances, "rf_feature_importances")


def boosted_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gain per split of each feature in the boosted trees, largest first (also exported as CSV)."""
    gains = ML.split_gains(P.fixed_split_model(spark, data_dir, "GradientBoostedTrees"), MODEL_FEATURES)
    return _export_importances(spark, data_dir, gains, "xgb_feature_importances")


def top_features_per_model(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The four leading features of each tree model."""
    rf = rf_feature_importances(spark, data_dir).withColumn("model", F.lit("RandomForest"))
    gb = boosted_feature_importances(spark, data_dir).withColumn("model", F.lit("GradientBoostedTrees"))
    both = rf.unionByName(gb)
    return both.where(F.col("importance_rank") <= k).select("model", "importance_rank", "feature", "importance")


def _rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.rule_scores(clean_stages(spark, data_dir).clean)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 of three single-feature rule scorers on held-out rows."""
    return M.classification_metrics(_rule_scores(spark, data_dir))


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of the rule scorers on held-out rows."""
    return M.roc_auc(_rule_scores(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule scorer with the highest ROC-AUC, with its accuracy and F1."""
    return M.best_model(roc_auc_by_model(spark, data_dir), classification_metrics(spark, data_dir))


def average_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ROC-AUC over the rule scorers."""
    return M.average_roc_auc(roc_auc_by_model(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and alert volume of the rule scorers at every threshold."""
    return thresholds.precision_recall_curve(_rule_scores(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud rate observed behind each score of the rule scorers."""
    return thresholds.calibrate(_rule_scores(spark, data_dir))


def fraud_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, scale, balance, fit three classifiers; held-out metrics of each (also exported)."""
    summary = P.performance_summary(P.modelling_run(spark, data_dir))
    order = {name: i for i, name in enumerate(["LogisticRegression", "RandomForest", "GradientBoostedTrees"])}
    rank = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    summary = summary.orderBy(rank[F.col("name")])
    export_csv(summary, target_for(spark, data_dir, "reports/model_performance_summary"))
    return summary


def _kpi_row(stats: DataFrame, best: DataFrame) -> DataFrame:
    run_date = F.lit(datetime.now().strftime("%Y-%m-%d %H:%M:%S"))  # local time, the same in the file and the result
    return stats.select("*", *[best.select(c).scalar().alias(c) for c in best.columns], run_date.alias("run_date"))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single KPI row: data statistics, peaks, the best trained model, run time (also exported)."""
    stats = kpi_statistics(spark, data_dir)
    best = P.best_of(P.performance_summary(P.modelling_run(spark, data_dir)))
    row = _kpi_row(stats, best)
    export_csv(row, target_for(spark, data_dir, "reports/kpi_summary"))
    return row


def approx_minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate five nearest fraud training neighbours (blocks of rows, then neighbours of neighbours)."""
    from cardrisk.operators.approx import approximate_neighbors

    prepared = P.fixed_split_prepared(spark, data_dir)
    fraud = prepared.train.where((F.col("label") == 1) & complete("scaled"))
    return approximate_neighbors(fraud, k=5)


def dashboard_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine dashboard reports as named CSV files with headers.

    Each report replaces the previous run's file of its name.  Returns one row
    per report: name, file, rows.
    """
    from cardrisk.plans import jobs as J

    run = P.modelling_run(spark, data_dir)
    summary = P.performance_summary(run)
    reports = {
        "correlation_matrix_long": J.correlation_matrix_long(spark, data_dir),
        "model_performance_summary": summary,
        "rf_feature_importances": M.rank_importances(
            ML.feature_importances(run.models["RandomForest"], MODEL_FEATURES)
        ).select("feature", "importance"),
        "xgb_feature_importances": ML.split_gains(run.models["GradientBoostedTrees"], MODEL_FEATURES),
        "fraud_summary_by_hour": J.fraud_summary_by_hour(spark, data_dir),
        "fraud_summary_by_day": J.fraud_summary_by_day(spark, data_dir),
        "fraud_summary_by_user": J.fraud_summary_by_card(spark, data_dir),
        "kpi_summary": _kpi_row(J.kpi_statistics(spark, data_dir), P.best_of(summary)),
        "feature_descriptions": J.feature_descriptions(spark, data_dir),
    }
    order = {
        "correlation_matrix_long": None,
        "fraud_summary_by_hour": ["date", "transaction_hour"],
        "fraud_summary_by_day": ["date"],
        "fraud_summary_by_user": ["card_id"],
        "rf_feature_importances": [F.desc("importance"), "feature"],
        "xgb_feature_importances": [F.desc("importance"), "feature"],
    }
    written = []
    for name, df in reports.items():
        df = df.persist()
        path = export_csv(df, target_for(spark, data_dir, f"reports/{name}"), order_by=order.get(name))
        written.append((name, path, df.count()))
        df.unpersist()
    return spark.createDataFrame(written, "report string, path string, rows long")


__all__ = [
    "approx_minority_neighbors",
    "dashboard_report_export",
    "average_roc_auc",
    "best_model",
    "boosted_feature_importances",
    "boosted_trees_fit",
    "classification_metrics",
    "fraud_model_training",
    "kpi_summary",
    "logistic_regression_fit",
    "minority_neighbors",
    "model_feature_matrix",
    "precision_recall_curve",
    "probability_calibration",
    "random_forest_fit",
    "rf_feature_importances",
    "roc_auc_by_model",
    "smote_oversample",
    "standard_scale_features",
    "stratified_holdout_split",
    "top_features_per_model",
]
