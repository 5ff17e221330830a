"""Threshold curve, calibration and drift on hand-worked rows."""

from __future__ import annotations

import pytest

from cardrisk.operators.drift import feature_drift
from cardrisk.operators.thresholds import calibrate, precision_recall_curve

SCORED = "name string, label int, probability double"


def test_curve_flags_every_row_at_the_lowest_threshold_and_marks_the_best(spark):
    rows = [("a", 1, 0.9), ("a", 0, 0.8), ("a", 1, 0.8), ("a", 0, 0.5), ("a", 1, None), ("none", 0, 0.3), ("none", 0, 0.2)]
    got = {(r.name, r.threshold): r for r in precision_recall_curve(spark.createDataFrame(rows, SCORED)).collect()}
    assert got["a", 0.5].flagged_rows == 4 and got["a", 0.5].recall == 1
    assert [k for k, r in got.items() if r.is_best and k[0] == "a"] == [("a", 0.8)]
    assert got["a", 0.8].f1 == pytest.approx(0.8)
    assert got["none", 0.3].is_best and not got["none", 0.2].is_best and got["none", 0.2].recall == 0


def test_calibration_pools_scores_that_rank_the_wrong_way(spark):
    rows = [("a", 0, 0.1), ("a", 1, 0.3), ("a", 0, 0.5), ("a", 1, 0.8), ("a", 0, 0.8), ("a", 1, 0.9), ("b", 1, 0.4), ("b", 1, None)]
    got = {(r.name, r.p): r.calibrated_probability for r in calibrate(spark.createDataFrame(rows, SCORED)).collect()}
    assert got == pytest.approx({("a", 0.1): 0, ("a", 0.3): 0.5, ("a", 0.5): 0.5, ("a", 0.8): 0.5, ("a", 0.9): 1, ("b", 0.4): 1})
    assert calibrate(spark.createDataFrame([], SCORED)).count() == 0


def test_drift_is_symmetric_and_unknown_without_values(spark):
    schema = "x double, y double"
    history = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, 1.0), (4.0, 1.0)], schema)
    current = spark.createDataFrame([(3.0, None), (4.0, None)], schema)
    for a, b in ((history, current), (current, history)):
        got = {r.feature: r for r in feature_drift(a, b, ["x", "y"]).collect()}
        assert got["x"].ks_distance == 0.5 and got["y"].ks_distance is None
    assert got["x"].history_mean == 3.5 and got["y"].history_null_share == 1 and got["y"].request_null_share == 0.5
    alone = {r.feature: r for r in feature_drift(history, current.limit(0), ["x", "y"]).collect()}
    assert alone["x"].request_null_share is None and alone["x"].ks_distance is None and alone["x"].history_mean == 2.5
