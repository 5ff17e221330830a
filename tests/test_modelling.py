"""Split, scaling, neighbours, SMOTE, metrics and correlation against brute force."""

from __future__ import annotations

import itertools
import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardrisk.operators import metrics as M
from cardrisk.operators.sampling import _block_top_k, fit_scaler, largest_remainder_quotas, minority_neighbors, smote, stratified_split


@pytest.mark.parametrize("n0,n1,train0,train1", [(92, 8, 69, 6), (96, 4, 72, 3)])
def test_stratified_split_exact_quotas(spark, n0, n1, train0, train1):
    df = spark.createDataFrame([(i, 1 if i < n1 else 0) for i in range(n0 + n1)], "id long, class int")
    out = stratified_split(df)
    counts = {(r["class"], r.is_test): r["count"] for r in out.groupBy("class", "is_test").count().collect()}
    assert counts[(0, False)] == train0 and counts[(1, False)] == train1
    assert counts[(0, True)] == n0 - train0 and counts[(1, True)] == n1 - train1
    # Independent of partitioning.
    again = stratified_split(df.repartition(5)).select("id", F.col("is_test").alias("t2"))
    assert out.join(again, "id").where(F.col("is_test") != F.col("t2")).count() == 0


def test_largest_remainder_quotas():
    assert largest_remainder_quotas({0: 92, 1: 8}, 0.25) == {0: 69, 1: 6}
    assert sum(largest_remainder_quotas({0: 5, 1: 5, 2: 1}, 0.25).values()) == 11 - math.ceil(11 * 0.25)


def test_scaler_uses_population_deviation_and_centres_constants(spark):
    train = spark.createDataFrame([([1.0, 7.0],), ([2.0, 7.0],), ([3.0, 7.0],), ([4.0, 7.0],)], "features array<double>")
    stats = fit_scaler(train, 2)
    assert stats.means[0] == 2.5 and stats.stds[0] == pytest.approx(1.118034, abs=1e-6)
    test = spark.createDataFrame([([2.5, 9.0],)], "features array<double>")
    assert stats.apply(test).first().scaled == [0.0, 2.0]


def _points(n, dim, seed):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(n, dim)).round(3)


def test_neighbor_search_has_as_many_tasks_as_pairs_of_blocks(spark):
    df = spark.range(48).select("id", F.array(F.col("id").cast("double")).alias("scaled"))
    spark.sparkContext.setJobGroup("neighbors", "neighbors")
    assert minority_neighbors(df, k=2, block_rows=16).count() == 96
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup("neighbors") for stage in tracker.getJobInfo(job).stageIds}
    assert 9 in {info.numTasks for info in map(tracker.getStageInfo, stages) if info}


def test_minority_neighbors_match_brute_force(spark):
    pts = _points(60, 5, 1)
    pts[10] = pts[11]  # an exact tie in distance to others
    df = spark.createDataFrame([(i + 100, p.tolist()) for i, p in enumerate(pts)], "id long, scaled array<double>")
    got = minority_neighbors(df, k=5, block_rows=16).toPandas()
    for i, p in enumerate(pts):
        d = np.sqrt(((pts - p) ** 2).sum(axis=1))
        order = sorted((d[j], j + 100) for j in range(len(pts)) if j != i)[:5]
        mine = got[got.id == i + 100].sort_values("neighbor_rank")
        assert list(mine.neighbor_id) == [j for _, j in order]
        assert np.allclose(mine.distance, [x for x, _ in order])


def test_smote_balances_on_segments_and_skips_small_minorities(spark):
    pts = _points(40, 3, 2)
    rows = [(i, 1 if i < 8 else 0, p.tolist()) for i, p in enumerate(pts)]
    train = spark.createDataFrame(rows, "id long, label int, scaled array<double>")
    nb = minority_neighbors(train.where("label = 1"), k=5)
    out = smote(train, nb, k=5).toPandas()
    counts = out.label.value_counts()
    assert counts[0] == counts[1] == 32
    synth = out[out.synthetic]
    assert len(synth) == 24 and synth.id.isna().all()
    pairs = set(zip(nb.toPandas().id, nb.toPandas().neighbor_id))
    for _, r in synth.iterrows():
        assert (r.source_id, r.neighbor_id) in pairs
        x, z, s = pts[int(r.source_id)], pts[int(r.neighbor_id)], np.array(r.scaled)
        u = (s - x) / np.where(z - x == 0, 1, z - x)
        assert np.allclose(x + u[0] * (z - x), s) and 0 <= u[0] < 1
    again = smote(train.repartition(3), nb, k=5).where("synthetic").select("source_id", "neighbor_id", "scaled")
    assert sorted(map(tuple, again.toPandas()[["source_id", "neighbor_id"]].values)) == sorted(
        map(tuple, synth[["source_id", "neighbor_id"]].values)
    )
    few = spark.createDataFrame([r for r in rows if r[1] == 0 or r[0] < 4], "id long, label int, scaled array<double>")
    assert smote(few, minority_neighbors(few.where("label = 1")), k=5).count() == few.count()


def test_metrics_and_auc_hand_worked(spark):
    pairs = [(1, 0.9), (0, 0.8), (1, 0.8), (0, 0.5), (1, 0.3), (0, 0.1)]
    df = spark.createDataFrame([("m", y, p) for y, p in pairs], "name string, label int, probability double").withColumn(
        "predicted_label", (F.col("probability") > 0.5).cast("int")
    )
    m = M.classification_metrics(df).first()
    assert (m.tp, m.fp, m.fn, m.tn) == (2, 1, 1, 2)
    assert m.accuracy == m.precision == m.recall == m.f1 == pytest.approx(2 / 3)
    assert M.roc_auc(df).first().roc_auc == pytest.approx(13 / 18)
    flat = df.withColumn("probability", F.lit(0.1)).withColumn("predicted_label", F.lit(0))
    f = M.classification_metrics(flat).first()
    assert (f.precision, f.recall, f.f1, f.accuracy) == (0.0, 0.0, 0.0, 0.5)
    assert M.roc_auc(flat).first().roc_auc == 0.5


def test_auc_matches_pair_counting(spark):
    rng = np.random.default_rng(5)
    y = rng.integers(0, 2, 300)
    p = np.round(rng.random(300) * 0.5 + 0.3 * y, 2)
    df = spark.createDataFrame([("m", int(a), float(b)) for a, b in zip(y, p)], "name string, label int, probability double")
    pos, neg = p[y == 1], p[y == 0]
    brute = sum((a > b) + 0.5 * (a == b) for a, b in itertools.product(pos, neg)) / (len(pos) * len(neg))
    assert M.roc_auc(df).first().roc_auc == pytest.approx(brute, rel=1e-12)


def test_neighbour_blocks_take_little_memory_and_equal_plain_search():
    draw = np.random.default_rng(4)
    x = np.vstack([draw.normal(size=(1500, 33)), np.zeros((4, 33)), np.full((1, 33), np.nan)])
    x[100:110] = x[0]  # ties
    ids = draw.permutation(len(x))
    rows = pd.DataFrame({"id": np.tile(ids, 2), "_role": np.repeat([0, 1], len(x)), "vec": [*x, *x]})
    tracemalloc.start()
    found = _block_top_k(5)(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 15e6
    lists = {k: list(zip(g["neighbor_id"], g["distance"], strict=True)) for k, g in found.groupby("id")}
    for i in [*range(0, 1500, 50), 101, 105, 1500, 1503, 1504]:
        d = np.sqrt(((x[i] - x) ** 2).sum(axis=1))
        plain = sorted((v, other) for v, other in zip(d, ids, strict=True) if other != ids[i] and np.isfinite(v))[:5]
        assert lists.get(ids[i], []) == [(other, pytest.approx(v)) for v, other in plain]
