"""The forest's splits against an exhaustive search, its samples, and its model as a pipeline stage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector

from cardrisk.operators.forest import RandomForest, best_splits, bootstrap_weights, fit_forest
from cardrisk.operators.models import score


def gini(labels: np.ndarray) -> float:
    n = labels.sum()
    return n - (labels**2).sum() / n if n else 0.0


def test_splits_equal_exhaustive_search():
    counts = np.random.default_rng(1).integers(0, 9, (3, 6, 2, 5)).astype(float)
    counts[:, 0, 1] = 0  # a node without label 1
    counts[1:] = counts[1:, :, :, ::-1]
    counts[:, :, :, -1] += counts.sum(axis=3).max(axis=0) - counts.sum(axis=3)  # candidates share their node's rows
    candidate, last, gain = best_splits(counts)
    for node in range(6):
        c = counts[:, node]
        tried = {(k, b): gini(c[k].sum(axis=1)) - gini(c[k, :, : b + 1].sum(axis=1)) - gini(c[k, :, b + 1 :].sum(axis=1)) for k in range(3) for b in range(4)}
        assert gain[node] == pytest.approx(max(tried.values()))
        assert tried[candidate[node], last[node]] == pytest.approx(gain[node])
    assert gain[0] == 0 and (gain[1:] > 0).all()


def test_samples_draw_rows_with_replacement():
    draws = np.bincount(bootstrap_weights(np.random.default_rng(2), 200_000)) / 200_000
    assert draws[:4] == pytest.approx(np.exp(-1) / np.array([1, 1, 2, 6]), abs=0.005)


@pytest.fixture(scope="module")
def labelled(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(600, 4)).round(2)
    y = (x[:, 0] + x[:, 1] > 0.5).astype(int)
    return x, y, spark.createDataFrame([(a.tolist(), int(b)) for a, b in zip(x, y, strict=True)], "x array<double>, label int").repartition(3)


def test_trees_are_the_same_in_several_turns(labelled, monkeypatch):
    runs = []
    for at_once in (10_000, 4):
        monkeypatch.setattr("cardrisk.operators.forest.NODES_AT_ONCE", at_once)
        runs.append(fit_forest(labelled[2], 4, trees=6, depth=4, features_per_split=2))
    for one, other in zip(*runs, strict=True):
        assert all((getattr(one, field) == getattr(other, field)).all() for field in ("feature", "threshold", "gain", "value"))
    assert len({tuple(tree.threshold) for tree in runs[0]}) == 6


def test_more_trees_take_no_more_jobs(spark, labelled):
    jobs = []
    for trees in (2, 40):
        group = f"forest-{trees}"
        spark.sparkContext.setJobGroup(group, group)
        fit_forest(labelled[2], 4, trees=trees, depth=3, features_per_split=2)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]


def test_model_is_saved_and_scores_rows(spark, labelled, tmp_path):
    x, y, rows = labelled
    model = RandomForest(trees=20, depth=5, features_per_split=2).fit(rows.select(array_to_vector("x").alias("features"), "label"))
    PipelineModel([model]).write().save(f"{tmp_path}/model")
    asked = spark.createDataFrame([(i, int(y[i]), x[i].tolist()) for i in range(200)], "id long, label int, scaled array<double>")
    scores = [sorted(map(tuple, score(m, asked).collect())) for m in (model, PipelineModel.load(f"{tmp_path}/model"))]
    assert scores[0] == scores[1]
    assert all(0 <= p <= 1 and predicted == (p > 0.5) for _, _, p, predicted in scores[0])
    assert np.mean([label == predicted for _, label, _, predicted in scores[0]]) > 0.9
    importances = model.featureImportances.toArray()
    assert importances.sum() == pytest.approx(1) and set(np.argsort(-importances)[:2]) == {0, 1}
