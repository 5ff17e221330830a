"""Model fits against exact solutions and held-out accuracy; estimates against exact answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.operators import models as ML
from cardrisk.operators.approx import approximate_neighbors
from cardrisk.operators.sampling import minority_neighbors


def _planted(spark, n=1500, dim=6, seed=11):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, dim))
    logit = 2.5 * x[:, 0] - 1.5 * x[:, 1] - 3.0
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(i, int(y[i]), x[i].round(6).tolist()) for i in range(n)]
    return x.round(6), y, spark.createDataFrame(rows, "id long, label int, scaled array<double>")


def _newton_logistic(x, y, c=1.0):
    """Minimise sum log(1 + exp(-s (b + w.x))) + 0.5 |w|^2 / c by Newton's method."""
    xa = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(xa.shape[1])
    pen = np.eye(xa.shape[1]) / c
    pen[-1, -1] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (p - y) + pen @ beta
        hess = xa.T @ (xa * (p * (1 - p))[:, None]) + pen
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_logistic_regression_solves_the_c1_objective(spark):
    x, y, df = _planted(spark)
    train = ML.to_training_frame(df)
    model = ML.logistic_regression(train.count()).fit(train)
    beta = _newton_logistic(x, y)
    assert np.allclose(model.coefficients.toArray(), beta[:-1], atol=1e-4)
    assert model.intercept == pytest.approx(beta[-1], abs=1e-4)


def test_random_forest_separates_a_planted_signal(spark):
    from cardrisk.operators import metrics as M

    x, y, df = _planted(spark, n=2000)
    train = df.where(F.col("id") % 4 != 0)
    test = df.where(F.col("id") % 4 == 0)
    model = ML.random_forest().fit(ML.to_training_frame(train))
    scores = ML.score(model, test).withColumn("name", F.lit("rf"))
    auc = M.roc_auc(scores, score="fraud_probability").first().roc_auc
    assert auc >= 0.9
    imp = ML.feature_importances(model, [f"f{i}" for i in range(6)]).orderBy(F.desc("importance")).collect()
    assert {imp[0].feature, imp[1].feature} == {"f0", "f1"}
    assert sum(r.importance for r in imp) == pytest.approx(1.0)


def test_approximate_neighbors_recall(spark):
    rng = np.random.default_rng(4)
    pts = rng.normal(size=(400, 8))
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(pts)], "id long, scaled array<double>")
    exact = {(r.id, r.neighbor_id) for r in minority_neighbors(df, k=5).collect()}
    approx = approximate_neighbors(df, k=5).collect()
    found = {(r.id, r.neighbor_id) for r in approx}
    assert len(found & exact) / len(exact) >= 0.9
    for r in approx:
        assert r.distance == pytest.approx(float(np.linalg.norm(pts[r.id] - pts[r.neighbor_id])))


@pytest.mark.parametrize("n", [5_000, 50_000])
def test_approximate_neighbors_recall_holds_as_rows_grow(spark, n):
    pts = np.random.default_rng(5).normal(size=(n, 28))
    df = spark.createDataFrame(list(enumerate(pts.tolist())), "id long, scaled array<double>")
    found: dict[int, set[int]] = {}
    for r in approximate_neighbors(df, k=5).where("id % 50 = 0").collect():
        found.setdefault(r.id, set()).add(r.neighbor_id)
    hits = 0
    for i in range(0, n, 50):
        apart = np.square(pts - pts[i]).sum(1)
        apart[i] = np.inf
        hits += len(found[i] & set(np.argpartition(apart, 5)[:5].tolist()))
    assert hits / (5 * len(range(0, n, 50))) >= 0.9


def test_approximate_medians_within_rank_tolerance(spark, sf001):
    from cardrisk.plans import scoring_jobs
    from cardrisk.plans.context import clean_stages

    approx = scoring_jobs.approx_column_medians(spark, sf001).first()
    dedup = clean_stages(spark, sf001).deduplicated.toPandas()
    for c in ["v1", "v14", "amount"]:
        values = np.sort(dedup[c].dropna().to_numpy())
        n = len(values)
        k = math.ceil(n / 2)
        ranks = np.nonzero(values == approx[c])[0] + 1
        assert len(ranks) and np.min(np.abs(ranks - k)) <= max(1, 0.001 * n)


def test_approximate_distinct_cards_within_five_percent(spark, sf001):
    from cardrisk.plans import scoring_jobs
    from cardrisk.sources.tables import read_raw_transactions

    est = scoring_jobs.approx_distinct_card_refs(spark, sf001).first().distinct_cards
    exact = read_raw_transactions(spark, sf001).agg(F.count_distinct("card_ref")).first()[0]
    assert abs(est - exact) <= 0.05 * exact
