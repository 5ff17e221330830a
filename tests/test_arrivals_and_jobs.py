"""Request features by arrival, and the modelling and scoring jobs end to end with small classifiers."""

from __future__ import annotations

import csv
import random

import pytest

from cardrisk.operators import models as ML
from cardrisk.plans import model_jobs
from cardrisk.plans import modelling as P
from cardrisk.schema import MODEL_FEATURES, MODEL_NAMES

HOUR = 3_600_000_000


@pytest.fixture
def small_classifiers(monkeypatch):
    """The standard three with few trees, so that whole jobs run in a test."""
    estimators = [lambda n: ML.logistic_regression(n, max_iter=20), lambda n: ML.random_forest(trees=5, depth=4), lambda n: ML.boosted_trees(rounds=3, depth=2)]
    monkeypatch.setattr(P, "standard_classifiers", lambda n: {name: make(n) for name, make in zip(MODEL_NAMES, estimators, strict=True)})


def test_exported_reports_hold_their_rows(spark, sf001, small_classifiers):
    reports = {r.report: r for r in model_jobs.dashboard_report_export(spark, sf001).collect()}
    assert len(reports) == 9
    for r in reports.values():
        with open(r.path.removeprefix("file:"), encoding="utf-8", newline="") as f:
            assert len(list(csv.reader(f))) == r.rows + 1
    top = model_jobs.top_features_per_model(spark, sf001).collect()
    assert {(r.model, r.importance_rank) for r in top} == {(m, k) for m in MODEL_NAMES[1:] for k in range(1, 5)}
    assert {r.feature for r in top} <= set(MODEL_FEATURES)
    gains = model_jobs.boosted_feature_importances(spark, sf001).collect()
    assert sum(r.importance for r in gains) == pytest.approx(1) and len(gains) == 33
