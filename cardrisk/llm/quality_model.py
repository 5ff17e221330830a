"""Text quality classifier: Naive Bayes features under a linear support vector machine.

A text is described by the words it holds and by its n-grams of word shapes:
``Word`` has the shape ``Xx``, ``$9.50`` has ``$0.0`` and a word equal to the one
before it has ``=``.  Each n-gram's indicator is scaled by how much likelier it is in good
texts than in bad ones (the log-count ratio of Naive Bayes), and a hinge-loss
model over the scaled indicators is fitted by dual coordinate descent.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.batches import LOWER_ASCII, judge_texts, map_columns

SHAPE_BUCKETS = 1 << 18
#: Words have buckets of their own, behind those of the shapes.
BUCKETS = 2 * SHAPE_BUCKETS

_SHAPE = bytes(ord("X") if 65 <= b <= 90 else ord("x") if 97 <= b <= 122 or b > 127 else ord("0") if 48 <= b <= 57 else b for b in range(256))
_RUNS = re.compile(rb"([^\s])\1+")
_REPEATED = zlib.crc32(b"=")
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)

_FEATURES = pa.schema([("doc_id", pa.int64()), ("features", pa.list_(pa.int32()))])


def ngram_buckets(text: bytes, codes: dict[bytes, int]) -> np.ndarray:
    """Hash buckets of the text's distinct words and 1- to 4-grams of word shapes; ``codes`` remembers shapes."""
    words = text.split()
    if not words:
        return np.zeros(0, np.int64)
    shapes = text.translate(_SHAPE).split()
    try:
        coded = [codes[s] for s in shapes]
    except KeyError:
        if len(codes) > 500_000:
            codes.clear()
        codes.update((s, zlib.crc32(_RUNS.sub(rb"\1", s))) for s in set(shapes))
        coded = [codes[s] for s in shapes]
    grams = np.array(coded, np.uint64)
    grams[1:][np.fromiter(map(eq, words, words[1:]), bool, len(words) - 1)] = _REPEATED
    one, parts = grams * _STEPS[0], []
    hashed = one
    for n in range(4):
        if n:
            hashed = (hashed[:-1] ^ (hashed[:-1] >> np.uint64(29))) * _STEPS[1] + one[n:] * _STEPS[2]
        parts.append((hashed * _STEPS[0]) >> np.uint64(46))
        if len(hashed) < 2:
            break
    own = np.array([zlib.crc32(w) for w in set(text.translate(LOWER_ASCII).split())], np.int64)
    return np.concatenate([np.unique(np.concatenate(parts)).astype(np.int64), SHAPE_BUCKETS + np.unique(own % SHAPE_BUCKETS)])


@dataclass
class QualityModel:
    """Weight of each n-gram bucket and the intercept; the size doesn't depend on the data."""

    weights: np.ndarray
    intercept: float

    def score(self, buckets: np.ndarray) -> float:
        """Chance-like value from 0 to 1; at 0.5 or more a text counts as good."""
        norm = np.sqrt(max(1, len(buckets)))
        return float(1 / (1 + np.exp(-2 * np.clip(self.weights[buckets].sum() / norm + self.intercept, -30, 30))))


def fit_naive_bayes_svm(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, smoothing: float = 1.0, passes: int = 12, seed: int = 7) -> QualityModel:
    """Fit the model on the buckets and 0/1 labels of sample texts.

    With one class only, or no rows, every text gets that class (good, if
    there are none).  The rarer class weighs more, so that both count alike.
    """
    labels = np.asarray(labels)
    if not len(labels) or labels.min() == labels.max():
        return QualityModel(np.zeros(BUCKETS), -1.0 if len(labels) and labels[0] == 0 else 1.0)
    counts = np.full((2, BUCKETS), smoothing)
    for x, y in zip(rows, labels, strict=True):
        counts[y, x] += 1
    counts /= counts.sum(axis=1, keepdims=True)
    ratio = np.log(counts[1] / counts[0])
    share = np.bincount(labels, minlength=2) / len(labels)
    limits = np.where(labels == 1, 0.5 / share[1], 0.5 / share[0]) * cost
    signs = np.where(labels == 1, 1.0, -1.0)
    values = [ratio[x] / np.sqrt(max(1, len(x))) for x in rows]
    sizes = np.array([v @ v + 1 for v in values])
    weights, intercept, alpha = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(passes):
        largest = 0.0
        for i in order.permutation(len(rows)):
            x, v = rows[i], values[i]
            slope = signs[i] * (weights[x] @ v + intercept) - 1
            new = min(max(alpha[i] - slope / sizes[i], 0.0), limits[i])
            step = (new - alpha[i]) * signs[i]
            if step:
                weights[x] += step * v
                intercept += step
                alpha[i] = new
                largest = max(largest, abs(step))
        if largest < 1e-3:
            break
    return QualityModel(weights * ratio, intercept)


def train_quality_model(docs: DataFrame, labels: DataFrame, learn: Column | None = None, most_rows: int = 12_000) -> QualityModel:
    """Fit on texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality 0 or 1) marks.

    ``learn`` says which ids may be learned from.  At most ``most_rows``
    labelled ids are used, half of them of each class, those with the smallest
    hash: enough for the n-grams that matter, and a bound on what reaches the
    driver.  So a rare class is in the sample however rare it is.  An id that
    ``labels`` marks both ways counts as good; of rows that share an id the one
    with the smallest text is used.
    """
    usable = F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    if learn is not None:
        usable &= learn
    known = docs.select("doc_id").distinct().join(labels.where(usable).groupBy("doc_id").agg(F.max("quality").alias("quality")), "doc_id")
    samples = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows // 2) for q in (0, 1)]
    chosen = {r.doc_id: r.quality for r in samples[0].unionByName(samples[1]).collect()}
    ids = docs.sparkSession.createDataFrame([(i,) for i in chosen], "doc_id long")
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))  # at most most_rows ids

    def work(slices: Iterator[list[list]]) -> Iterator[dict]:
        codes: dict[bytes, int] = {}
        for doc_ids, found in slices:
            yield {"doc_id": doc_ids, "features": [ngram_buckets(t or b"", codes) for t in found]}

    table = map_columns(texts, ["doc_id", "text"], work, _FEATURES).toArrow().sort_by("doc_id")
    rows = [np.asarray(f.values, np.int64) for f in table["features"]]
    return fit_naive_bayes_svm(rows, np.array([chosen[i] for i in table["doc_id"].to_pylist()], np.int64))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of each whole text, 0 to 1 and higher for better ones; a missing text counts as empty."""
    weights, intercept = model.weights.astype(np.float32), model.intercept

    def make() -> Callable[[bytes | None], float]:
        fitted, codes = QualityModel(weights, intercept), {}
        return lambda t: fitted.score(ngram_buckets(t or b"", codes))

    return judge_texts(text, make, pa.float64())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score of every row of ``docs`` (doc_id, text)."""
    return docs.select(F.col("doc_id").cast("long"), quality_score(F.col("text"), model).alias("score"))
