"""Random forests on histograms.

All trees grow together, level by level.  Every task adds up the labels of its
rows by tree, node, candidate feature and bin of the feature's values; the sums of
each tree are brought together in one place, which finds the best split of its
nodes.  Only the splits reach the driver.  The rows stay in Spark's cache as one
byte per value.  What a row weighs in a tree's bootstrap sample is drawn anew at
every level from the same seed, so that memory doesn't grow with the trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, Row

from cardrisk.config import materialize
from cardrisk.operators.boosting import Tree, TreesModel, bin_edges, binned, task_count, trees_text, unpacked, with_values

#: Nodes whose sums a task holds at once; the trees of a wider level take several turns.
NODES_AT_ONCE = 32_768
#: How often a row is drawn into a sample as large as the table (Poisson with mean 1), by 16 random bits.
_DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]), (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


def bootstrap_weights(draw: np.random.Generator, n: int) -> np.ndarray:
    """How often each of the next ``n`` rows is in a tree's sample."""
    return _DRAWS.take(draw.integers(0, 2**16, n, np.uint16))


def _nodes(tree: Tree, level: int, x: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which node of ``level``, counted within it, each of ``rows`` reaches; rows of a higher leaf go on to the left."""
    at, cells = np.zeros(len(rows), np.int64), x.ravel()
    for above in range(level):
        here = slice(2**above - 1, 2 ** (above + 1) - 1)
        split = tree.feature[here] >= 0
        place = np.where(split, tree.feature[here], 0) * x.shape[1]
        last = np.where(split, tree.threshold[here], 255).astype(np.uint8)
        at = 2 * at + (cells.take(place.take(at) + rows) > last.take(at))
    return at


def best_splits(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node: the split that lowers the Gini impurity most, as candidate and last left bin, and by how much.

    ``counts`` holds the rows by candidate, node, label and bin.  The decrease is
    weighted by the node's rows, and 0 where no split separates the labels better.
    """
    left = np.cumsum(counts, axis=3)[..., :-1]
    whole = counts.sum(axis=3)
    decrease = _impurity(whole)[..., None] - _impurity(np.moveaxis(left, 2, -1)) - _impurity(np.moveaxis(whole[..., None] - left, 2, -1))
    flat = decrease.transpose(1, 0, 2).reshape(counts.shape[1], -1)
    at = flat.argmax(axis=1)
    gain = flat[np.arange(len(flat)), at]
    candidate, last = np.divmod(at, counts.shape[3] - 1)
    return candidate, last, np.where(gain > 1e-9 * whole[0].sum(axis=1), gain, 0.0)


def _impurity(labels: np.ndarray) -> np.ndarray:
    """Gini impurity times rows, of the rows per label in the last axis."""
    return 2 * labels[..., 0] * labels[..., 1] / np.maximum(labels.sum(axis=-1), 1)


def _level_splits(blocks: RDD, todo: Sequence[tuple], level: int, bins: int, seed: int) -> list[tuple]:
    """For each (number, tree, nodes, candidates) of ``todo``: number, feature, last left bin, gain and the rows
    by side and label of every node's best split."""

    def add_up(part: Iterator[tuple]) -> Iterator[tuple]:
        kept = sorted(part, key=lambda block: block[2])  # samples depend on the order
        for number, tree, nodes, candidates in todo:
            draw = np.random.Generator(np.random.SFC64([seed, number, kept[0][2] if kept else 0]))
            place = np.full(2**level, -1)
            place[nodes - (2**level - 1)] = np.arange(len(nodes))
            size = len(nodes) * 2 * bins
            total = np.zeros((candidates.shape[1], size))
            for x, labels, _ in kept:
                weights = bootstrap_weights(draw, len(labels))
                rows = np.flatnonzero(weights > 0)
                at = place.take(_nodes(tree, level, x, rows))
                growing = np.flatnonzero(at >= 0)
                at, rows = at.take(growing), rows.take(growing)
                weights = weights.take(rows).astype(float)
                first, cells = (2 * at + labels.take(rows)) * bins, x.ravel()
                for k, feature in enumerate(candidates.T * x.shape[1]):
                    total[k] += np.bincount(first + cells.take(feature.take(at) + rows), weights, size)
            yield number, total

    chosen = {number: candidates for number, _, _, candidates in todo}

    def split(item: tuple[int, np.ndarray]) -> tuple:
        number, total = item
        counts = total.reshape(len(total), -1, 2, bins)
        candidate, last, gain = best_splits(counts)
        each = np.arange(len(gain))
        own = counts[candidate, each]
        left = np.where(np.arange(bins) <= last[:, None, None], own, 0).sum(axis=2)
        return number, chosen[number][each, candidate], last, gain, np.stack([left, own.sum(axis=2) - left], axis=1)

    tasks = min(len(todo), blocks.getNumPartitions())
    return blocks.mapPartitions(add_up).reduceByKey(np.add, tasks).map(split).collect()


def fit_forest(
    rows: DataFrame, n_features: int, trees: int = 200, depth: int = 8, features_per_split: int = 5, seed: int = 42, bins: int = 32
) -> list[Tree]:
    """Grow ``trees`` on bootstrap samples of ``rows``: x (array of ``n_features`` numbers without gaps) and label (0 or 1).

    A leaf's value is its share of label 1 over the number of trees, so that a
    row's leaves add up to its probability.
    """
    edges = bin_edges(rows, n_features, bins)
    table = materialize(binned(rows, edges))

    def read(block: Row) -> tuple:
        return np.frombuffer(block["bins"], np.uint8).reshape(n_features, -1), np.frombuffer(block["labels"], np.uint8), crc32(block["bins"])

    blocks = table.repartition(task_count(rows)).rdd.map(read).persist(StorageLevel.MEMORY_AND_DISK)
    forest = [Tree(depth) for _ in range(trees)]
    growing = {number: np.zeros(1, np.int64) for number in range(trees)}
    for level in range(depth):
        waiting, growing = list(growing.items()), {}
        while waiting:
            todo, held = [], 0
            while waiting and (not todo or held + len(waiting[-1][1]) <= NODES_AT_ONCE):
                number, nodes = waiting.pop()
                order = np.random.default_rng([seed, number, level]).random((len(nodes), n_features)).argsort(axis=1)
                todo.append((number, forest[number], nodes, order[:, :features_per_split]))
                held += len(nodes)
            at = {number: nodes for number, _, nodes, _ in todo}
            for number, feature, last, gain, sides in _level_splits(blocks, todo, level, bins, seed):
                tree, nodes = forest[number], at[number]
                tree.value[nodes] = sides[:, :, 1].sum(axis=1) / np.maximum(sides.sum(axis=(1, 2)), 1) / trees
                split = gain > 0
                nodes, sides = nodes[split], sides[split]
                tree.feature[nodes], tree.threshold[nodes], tree.gain[nodes] = feature[split], last[split], gain[split]
                children = 2 * nodes[:, None] + [1, 2]
                tree.value[children] = sides[:, :, 1] / sides.sum(axis=2) / trees
                mixed = children[(sides > 0).all(axis=2)]
                if len(mixed):
                    growing[number] = mixed
    blocks.unpersist()
    return [with_values(tree, edges) for tree in forest]


class RandomForest(Estimator):
    """A random forest, as a ``pyspark.ml`` classifier of the columns features and label."""

    def __init__(self, **settings):
        super().__init__()
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> RandomForestModel:
        with unpacked(dataset) as (rows, n_features):
            trees = fit_forest(rows, n_features, **self.settings) if n_features else []
        return RandomForestModel().set_trees(trees_text(trees))


class RandomForestModel(TreesModel):
    """A fitted forest, whose leaves add up to the mean of its trees' probabilities."""

    @staticmethod
    def probability(scores: np.ndarray) -> np.ndarray:
        return np.clip(scores, 0.0, 1.0)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of a tree's decrease in impurity, averaged over the trees that have a split."""
        trees = [t for t in self.trees if t.gain.any()]
        shares = [np.bincount(np.maximum(t.feature, 0), t.gain / t.gain.sum()) for t in trees]
        total = np.zeros(max(map(len, shares), default=0))
        for share in shares:
            total[: len(share)] += share
        return DenseVector(total / max(len(trees), 1))
