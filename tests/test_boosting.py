"""Second-order boosting against an exhaustive split search, and its model as a pipeline stage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector

from cardrisk.operators.boosting import BoostedTrees, BoostedTreesModel, Tree, best_split, fit_trees
from cardrisk.operators.models import score, split_gains


def exhaustive_tree(x, g, h, rows, depth, l2, least_weight):
    """Leaf value of every row after trying each observed value of each feature at each node."""
    value = -g[rows].sum() / (h[rows].sum() + l2)
    best = (0.0, None)
    if depth:
        for f in range(x.shape[1]):
            for cut in np.unique(x[rows, f])[:-1]:
                left, right = rows[x[rows, f] <= cut], rows[x[rows, f] > cut]
                if min(h[left].sum(), h[right].sum()) >= least_weight:
                    gain = sum(g[s].sum() ** 2 / (h[s].sum() + l2) for s in (left, right)) - g[rows].sum() ** 2 / (h[rows].sum() + l2)
                    if gain / 2 > best[0] + 1e-12:
                        best = (gain / 2, (left, right))
    if best[1] is None:
        return {int(r): value for r in rows}
    return {k: v for side in best[1] for k, v in exhaustive_tree(x, g, h, side, depth - 1, l2, least_weight).items()}


def sample(n=300, features=4, seed=1):
    draw = np.random.default_rng(seed)
    x = np.round(draw.normal(size=(n, features)) * 4) / 4
    y = (x[:, 0] + x[:, 1] * x[:, 2] + draw.normal(size=n) * 0.3 > 0.5).astype(int)
    return x, y


def frame(spark, x, y):
    return spark.createDataFrame([(row.tolist(), int(label)) for row, label in zip(x, y, strict=True)], "x array<double>, label int").repartition(3)


def test_two_rounds_equal_exhaustive_search(spark):
    x, y = sample()
    trees = fit_trees(frame(spark, x, y), x.shape[1], rounds=2, depth=3, bins=250)
    margins = np.zeros(len(x))
    for tree in trees:
        p = 1 / (1 + np.exp(-margins))
        leaves = exhaustive_tree(x, p - y, p * (1 - p), np.arange(len(x)), 3, 1.0, 1.0)
        expected = 0.3 * np.array([leaves[i] for i in range(len(x))])
        assert tree.predict(x) == pytest.approx(expected)
        margins += expected


def test_best_split_of_two_bins():
    g, h = np.array([[2.0, -2.0], [1.0, -1.0]]), np.array([[2.0, 2.0], [2.0, 2.0]])
    assert best_split(g, h, l2=2.0) == (pytest.approx((4 / 4 + 4 / 4) / 2), 0, 0)
    assert best_split(g, h, least_weight=3.0)[0] == -np.inf


def test_writing_the_scores_anew_changes_no_tree(spark, monkeypatch):
    x, y = sample(seed=2)
    runs = []
    for trees_per_table in (20, 2):
        monkeypatch.setattr("cardrisk.operators.boosting.TREES_PER_TABLE", trees_per_table)
        runs.append(fit_trees(frame(spark, x, y), x.shape[1], rounds=6, depth=2))
    for one, other in zip(*runs, strict=True):
        assert (one.feature == other.feature).all() and (one.threshold == other.threshold).all()
        assert one.value == pytest.approx(other.value)


def test_a_level_takes_one_job_and_layout_changes_no_tree(spark):
    x, y = sample(seed=3)
    jobs, runs = [], []
    for parts, rounds in ((1, 1), (5, 1), (5, 3)):
        group = f"boosting-{parts}-{rounds}"
        spark.sparkContext.setJobGroup(group, group)
        runs.append(fit_trees(frame(spark, x, y).repartition(parts), x.shape[1], rounds=rounds, depth=3))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[2] - jobs[1] <= 2 * 3
    assert all((getattr(runs[0][0], field) == getattr(runs[2][0], field)).all() for field in ("feature", "threshold", "gain", "value"))


def test_model_is_saved_and_scores_rows(spark, tmp_path):
    x, y = sample()
    model = BoostedTrees(rounds=3, depth=2).fit(frame(spark, x, y).select(array_to_vector("x").alias("features"), "label"))
    PipelineModel([model]).write().save(f"{tmp_path}/model")
    rows = spark.createDataFrame([(i, int(y[i]), x[i].tolist()) for i in range(50)] + [(99, 0, [None] * 4)], "id long, label int, scaled array<double>")
    scores = [sorted(map(tuple, score(m, rows).collect())) for m in (model, PipelineModel.load(f"{tmp_path}/model"))]
    assert scores[0] == scores[1] and len(scores[0]) == 50
    margins = sum(t.predict(x[:50]) for t in model.trees)
    assert [r[2] for r in scores[0]] == pytest.approx((1 / (1 + np.exp(-margins))).tolist())
    assert all(r[3] == (r[2] > 0.5) for r in scores[0])


def test_importance_is_the_mean_gain_per_split(spark):
    tree = Tree(2)
    tree.feature[:3], tree.gain[:3] = [1, 0, 1], [6.0, 1.0, 2.0]
    text = '[{"feature": %s, "threshold": %s, "gain": %s, "value": %s}]' % tuple(a.tolist() for a in (tree.feature, tree.threshold, tree.gain, tree.value))
    found = split_gains(BoostedTreesModel().set_trees(text), ["a", "b", "c"]).collect()
    assert [tuple(r) for r in found] == [("a", 0.2), ("b", 0.8), ("c", 0.0)]
    assert [r.importance for r in split_gains(BoostedTreesModel().set_trees("[]"), ["a", "b"]).collect()] == [0.0, 0.0]
