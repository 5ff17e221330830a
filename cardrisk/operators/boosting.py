"""Second-order gradient boosting on histograms.

Each round fits one tree to the first and second derivatives of the logistic
loss at the current scores.  A tree grows level by level: every task adds up the
derivatives of its rows by node, feature and bin of the feature's values, and the
best split of each node follows from the sums over all tasks.  Only these sums
leave a task, so what travels doesn't grow with its rows.  The rows stay in
Spark's cache, as one byte per value, with their scores.

With the sums G and H of a node's derivatives, a leaf is worth -G / (H + l2),
and a split gains (GL^2 / (HL + l2) + GR^2 / (HR + l2) - G^2 / (H + l2)) / 2.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardrisk.config import materialize

BLOCK_ROWS = 16_384
#: Rows that are worth a task of their own, and the most that one task takes.
LEAST_TASK_ROWS, MOST_TASK_ROWS = 65_536, 2_000_000
#: After so many trees the scores are worked out from the first table again, so that Spark's plan stays short.
TREES_PER_TABLE = 50
#: Derivatives are added up as multiples of this, so that sums are exact in any order.
UNIT = 2.0**-30
#: Up to so many tasks send their sums to the driver; the sums of more are first brought together in tasks.
DIRECT_TASKS = 32

_BLOCKS = pa.schema([("bins", pa.binary()), ("labels", pa.binary())])


class Tree:
    """A binary tree in arrays: node i has the children 2i + 1 and 2i + 2.

    ``feature`` is -1 at leaves.  Rows whose value is at most ``threshold`` go
    left.  ``gain`` is the split's loss reduction, ``value`` what a leaf adds.
    """

    def __init__(self, depth: int):
        n = 2 ** (depth + 1) - 1
        self.depth = depth
        self.feature, self.threshold, self.gain, self.value = np.full(n, -1, np.int32), np.zeros(n), np.zeros(n), np.zeros(n)

    def nodes(self, x: np.ndarray) -> np.ndarray:
        """The last node that each row of ``x`` reaches."""
        # Cells are looked up by their place in memory, which holds either features or rows together.
        row_step, feature_step = (1, len(x)) if x.flags.f_contiguous else (x.shape[1], 1)
        cells, first = x.ravel(order="K"), np.arange(len(x)) * row_step
        split, own = self.feature >= 0, np.arange(len(self.feature))
        place = np.where(split, self.feature, 0) * feature_step
        # No value is above a leaf's threshold, so that rows stay there.
        threshold, left = np.where(split, self.threshold, np.inf), np.where(split, 2 * own + 1, own)
        at = np.zeros(len(x), np.int64)
        for level in range(self.depth):
            if not split[2**level - 1 : 2 ** (level + 1) - 1].any():
                break
            right = cells.take(first + place.take(at)) > threshold.take(at)
            at = left.take(at) + right
        return at

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.value[self.nodes(x)]


def best_split(g: np.ndarray, h: np.ndarray, l2: float = 1.0, least_weight: float = 1.0) -> tuple[float, int, int]:
    """Gain, feature and last left bin of the best split of one node.

    ``g`` and ``h`` hold the derivative sums by feature and bin.  Splits that
    leave a side with less than ``least_weight`` of second derivatives don't
    count.  Equal gains go to the first feature and bin.
    """
    left_g, left_h = np.cumsum(g, axis=1)[:, :-1], np.cumsum(h, axis=1)[:, :-1]
    all_g, all_h = g[0].sum(), h[0].sum()
    right_g, right_h = all_g - left_g, all_h - left_h
    gain = (left_g**2 / (left_h + l2) + right_g**2 / (right_h + l2) - all_g**2 / (all_h + l2)) / 2
    gain = np.where((left_h >= least_weight) & (right_h >= least_weight), gain, -np.inf)
    at = int(np.argmax(gain))
    return float(gain.flat[at]), *divmod(at, gain.shape[1])


def bin_edges(rows: DataFrame, n_features: int, bins: int) -> list[np.ndarray]:
    """Per feature: observed values that cut the rows into at most ``bins`` parts of about equal size."""
    cuts = [i / bins for i in range(1, bins)]
    found = rows.agg(*[F.percentile_approx(F.col("x")[i], cuts, 20 * bins).alias(f"x{i}") for i in range(n_features)]).first()
    return [np.unique(np.array(c or [], float)) for c in found]


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def binned(rows: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """The rows (x, label) as blocks of one byte per value, feature by feature; a block is one row of the result."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, labels = matrix(batch["x"]), batch["label"].to_numpy(zero_copy_only=False).astype(np.uint8)
            for first in range(0, len(x), BLOCK_ROWS):
                part = slice(first, first + BLOCK_ROWS)
                bins = np.stack([np.searchsorted(e, x[part, i]) for i, e in enumerate(edges)]).astype(np.uint8)
                yield pa.RecordBatch.from_pydict({"bins": [bins.tobytes()], "labels": [labels[part].tobytes()]}, schema=_BLOCKS)

    return rows.select("x", "label").mapInArrow(run, from_arrow_schema(_BLOCKS))


def task_count(rows: DataFrame) -> int:
    """Into how many tasks the binned rows are worth dividing."""
    n, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    return max(1, min(cores, math.ceil(n / LEAST_TASK_ROWS)), math.ceil(n / MOST_TASK_ROWS))


def _scored(table: DataFrame, tasks: int, n_features: int, trees: Sequence[Tree]) -> RDD:
    """Blocks of bins by feature, labels and the scores that ``trees`` give."""

    def read(block: Row) -> tuple:
        x = np.frombuffer(block["bins"], np.uint8).reshape(n_features, -1)
        return x, np.frombuffer(block["labels"], np.uint8), sum((t.predict(x.T) for t in trees), np.zeros(x.shape[1]))

    return table.repartition(tasks).rdd.map(read)


def _node_sums(blocks: RDD, tree: Tree, nodes: list[int], n_features: int, bins: int) -> np.ndarray:
    """Both derivative sums of ``nodes``, the last that ``tree`` has, by node, feature and bin, in multiples of UNIT."""
    place = np.full(len(tree.feature), -1)
    place[nodes] = np.arange(len(nodes))
    size = len(nodes) * bins

    def add_up(part: Iterator[tuple]) -> Iterator[np.ndarray]:
        total = np.zeros((n_features, size), complex)
        for x, labels, margins in part:
            at = place[tree.nodes(x.T)]
            rows = np.flatnonzero(at >= 0)
            if len(rows) < len(at):
                x, labels, margins, at = x.take(rows, axis=1), labels[rows], margins[rows], at[rows]
            p = 1 / (1 + np.exp(-np.clip(margins, -500, 500)))
            # Both derivatives are added in one go, as whole numbers, which are exact up to 2**53.
            derivatives = np.rint((p - labels) / UNIT) + 1j * np.rint(p * (1 - p) / UNIT)
            first = at * bins
            for f in range(n_features):
                np.add.at(total[f], first + x[f], derivatives)
        yield np.stack([total.real, total.imag]).astype(np.int64)

    total = blocks.mapPartitions(add_up).treeReduce(np.add, depth=1 if blocks.getNumPartitions() <= DIRECT_TASKS else 2)
    return total.reshape(2, n_features, len(nodes), bins).transpose(2, 0, 1, 3)


def _grow(blocks: RDD, n_features: int, bins: int, depth: int, step: float, l2: float, least_weight: float) -> Tree:
    """The next tree for the blocks' scores; its thresholds are bins.

    Of two sister nodes only the one of less weight is added up.  The other has
    what remains of their parent's sums.
    """
    tree = Tree(depth)
    sums = {0: _node_sums(blocks, tree, [0], n_features, bins)[0]}
    for level in range(depth):
        lighter = {}
        for node, total in sums.items():
            g, h = total * UNIT
            all_g, all_h = g[0].sum(), h[0].sum()
            tree.value[node] = -step * all_g / (all_h + l2)
            gain, feature, last = best_split(g, h, l2, least_weight)
            if gain > 0:
                tree.feature[node], tree.threshold[node], tree.gain[node] = feature, last, gain
                left_g, left_h = g[feature, : last + 1].sum(), h[feature, : last + 1].sum()
                tree.value[2 * node + 1] = -step * left_g / (left_h + l2)
                tree.value[2 * node + 2] = -step * (all_g - left_g) / (all_h - left_h + l2)
                lighter[node] = 2 * node + 1 + int(left_h > all_h - left_h)
        if not lighter or level == depth - 1:
            break
        found = _node_sums(blocks, tree, list(lighter.values()), n_features, bins)
        # The sister of node n is n + 1 for odd n, else n - 1.
        sums = {k: v for (node, child), own in zip(lighter.items(), found, strict=True) for k, v in ((child, own), (4 * node + 3 - child, sums[node] - own))}
    return tree


def fit_trees(
    rows: DataFrame, n_features: int, rounds: int = 200, depth: int = 6, step: float = 0.3, l2: float = 1.0, least_weight: float = 1.0, bins: int = 64
) -> list[Tree]:
    """Boost ``rounds`` trees on ``rows``: x (array of ``n_features`` numbers without gaps) and label (0 or 1)."""
    edges = bin_edges(rows, n_features, bins)
    table = materialize(binned(rows, edges))
    tasks = task_count(rows)
    trees: list[Tree] = []  # with bins as thresholds
    blocks = _scored(table, tasks, n_features, trees).persist(StorageLevel.MEMORY_AND_DISK)
    done = blocks  # the scores before, needed until the new ones are first used
    while len(trees) < rounds:
        tree = _grow(blocks, n_features, bins, depth, step, l2, least_weight)
        trees.append(tree)
        if done is not blocks:
            done.unpersist()
        done = blocks
        blocks = done.map(partial(_add_tree, tree)) if len(trees) % TREES_PER_TABLE else _scored(table, tasks, n_features, list(trees))
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
    for kept in {done, blocks}:
        kept.unpersist()
    return [with_values(tree, edges) for tree in trees]


def _add_tree(tree: Tree, block: tuple) -> tuple:
    x, labels, margins = block
    return x, labels, margins + tree.predict(x.T)


def with_values(tree: Tree, edges: list[np.ndarray]) -> Tree:
    """The tree with thresholds in the features' own values instead of bins."""
    out = copy(tree)
    out.threshold = np.array([edges[f][int(b)] if f >= 0 else 0.0 for f, b in zip(tree.feature, tree.threshold, strict=True)])
    return out


class BoostedTrees(Estimator):
    """Gradient-boosted trees on logistic loss, as a ``pyspark.ml`` classifier of the columns features and label."""

    def __init__(self, **settings):
        super().__init__()
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        with unpacked(dataset) as (rows, n_features):
            trees = fit_trees(rows, n_features, **self.settings) if n_features else []
        return BoostedTreesModel().set_trees(trees_text(trees))


@contextmanager
def unpacked(dataset: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """The rows as x (array) and label, and the length of x.

    They are kept meanwhile: otherwise the quantiles of every feature would
    unpack all vectors again.
    """
    rows = dataset.select(vector_to_array("features").alias("x"), "label").persist(StorageLevel.MEMORY_AND_DISK)
    first = rows.select(F.size("x")).first()
    yield rows, first[0] if first else 0
    rows.unpersist()


def trees_text(trees: Sequence[Tree]) -> str:
    """The trees as JSON text."""
    return json.dumps([{f: getattr(t, f).tolist() for f in ("feature", "threshold", "gain", "value")} for t in trees])


class TreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees whose leaves add up to a score; adds the columns probability (of 0 and of 1) and prediction."""

    def __init__(self):
        super().__init__()
        self.trees_json = Param(self, "trees_json", "the trees, as JSON text", TypeConverters.toString)

    def set_trees(self, text: str) -> TreesModel:
        return self._set(trees_json=text)

    @property
    def trees(self) -> list[Tree]:
        trees = []
        for saved in json.loads(self.getOrDefault(self.trees_json)):
            tree = Tree((len(saved["feature"]) + 1).bit_length() - 2)
            for field, values in saved.items():
                setattr(tree, field, np.array(values))
            trees.append(tree)
        return trees

    @staticmethod
    def probability(scores: np.ndarray) -> np.ndarray:
        """The probability of label 1 for the sums of leaves."""
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees, probability = self.trees, self.probability

        def fraud(features: pa.Array) -> pa.Array:
            x = matrix(features)
            return pa.array(probability(sum((t.predict(x) for t in trees), np.zeros(len(x)))))

        p = F.arrow_udf(fraud, "double")(vector_to_array("features"))
        scored = dataset.withColumn("probability", p)
        both = array_to_vector(F.array(1 - F.col("probability"), F.col("probability")))
        return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double")).withColumn("probability", both)


class BoostedTreesModel(TreesModel):
    """Boosted trees, whose leaves add up to the log-odds."""

    @staticmethod
    def probability(scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(scores, -500, 500)))

    def mean_gains(self, n_features: int) -> list[float]:
        """Mean loss reduction per split on each feature, 0 for those never used."""
        total, count = np.zeros(n_features), np.zeros(n_features)
        for tree in self.trees:
            split = tree.feature >= 0
            np.add.at(total, tree.feature[split], tree.gain[split])
            np.add.at(count, tree.feature[split], 1)
        return (total / np.maximum(count, 1)).tolist()
