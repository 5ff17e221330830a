"""Model input preparation: feature matrix, exact stratified split, scaling,
minority neighbours and SMOTE oversampling.

All choices are seeded by MD5 of values (seed, id, index), never by task or
row order, so results do not depend on partitioning.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.functions import md5_uniform, seeded_hash_long
from cardrisk.operators.ranking import global_row_number
from cardrisk.operators.selection import kth_smallest
from cardrisk.schema import MODEL_FEATURES

log = logging.getLogger(__name__)

#: Into how many tasks the exact neighbour search is divided at most.
MOST_PAIR_TASKS = 10_000


def assemble_features(df: DataFrame, cols: Sequence[str] = tuple(MODEL_FEATURES), out: str = "features") -> DataFrame:
    """Add an array<double> of the model features in order; booleans become 0/1.

    A NULL value stays NULL in its slot (rows the models cannot take are
    reported by the input-violation check).
    """
    parts = []
    for c in cols:
        col = F.col(c)
        if isinstance(df.schema[c].dataType, T.BooleanType):
            col = col.cast("int")
        parts.append(col.cast("double"))
    return df.withColumn(out, F.array(*parts))


def largest_remainder_quotas(counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Training rows per class: floors of exact shares, leftovers to the largest
    remainders (lower label first on ties).  The test set gets ceil(share * n)."""
    n = sum(counts.values())
    test = math.ceil(test_share * n - 1e-9)
    train = n - test
    exact = {c: train * k / n for c, k in counts.items()} if n else {}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = train - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(
    df: DataFrame, label: str = "class", id_col: str = "id", test_share: float = 0.25, seed: int = 42
) -> DataFrame:
    """Add ``is_test``: a seeded split with exact per-class quotas.

    Within each class, rows are ordered by a 60-bit MD5 of (seed, id), ties by
    id; the first quota rows train.  The per-class cut is found by exact
    selection (a few aggregate passes, no sort of the table), and applied as
    a comparison with a handful of literals.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = largest_remainder_quotas(counts, test_share)
    h = seeded_hash_long(F.lit(seed), F.col(id_col))
    hashed = df.withColumn("_split_h", h)
    need = {str(c): q for c, q in quotas.items() if 0 < q < counts[c]}
    cuts = kth_smallest(
        hashed, {str(c): F.when(F.col(label) == F.lit(c), F.col("_split_h")) for c in need}, ranks=need
    )
    is_train = F.lit(False)
    for c, q in quotas.items():
        in_class = F.col(label) == F.lit(c)
        if q >= counts[c]:
            is_train = is_train | in_class
            continue
        if q == 0:
            continue
        cut = cuts[str(c)]
        ties = hashed.where(in_class & (F.col("_split_h") == F.lit(cut)))
        below = hashed.where(in_class & (F.col("_split_h") < F.lit(cut))).count()
        n_ties = ties.count()
        take = q - below
        if take >= n_ties:
            is_train = is_train | (in_class & (F.col("_split_h") <= F.lit(cut)))
        else:
            id_cut = kth_smallest(ties, {"id": F.col(id_col)}, ranks={"id": take})["id"]
            is_train = is_train | (
                in_class
                & (
                    (F.col("_split_h") < F.lit(cut))
                    | ((F.col("_split_h") == F.lit(cut)) & (F.col(id_col) <= F.lit(id_cut)))
                )
            )
    return hashed.withColumn("is_test", ~is_train).drop("_split_h")


@dataclass
class ScalerStats:
    """Per-feature training mean and population standard deviation."""

    means: list[float | None]
    stds: list[float | None]

    def apply(self, df: DataFrame, features: str = "features", out: str = "scaled") -> DataFrame:
        """(x - mean) / sd, or x - mean when sd is 0; NULL stays NULL."""
        parts = []
        for i, (m, s) in enumerate(zip(self.means, self.stds)):
            x = F.col(features)[i]
            if m is None:
                parts.append(x)
                continue
            centred = x - F.lit(m)
            parts.append(centred / F.lit(s) if s not in (None, 0.0) else centred)
        return df.withColumn(out, F.array(*parts))


def fit_scaler(train: DataFrame, n_features: int, features: str = "features") -> ScalerStats:
    """Training-row mean and population sd of every feature slot (NULLs ignored).

    A slot with a single value has that value as mean and sd 0 exactly; sums
    over several partitions would leave a rounding error in both.
    """
    aggs = []
    for i in range(n_features):
        x = F.col(features)[i]
        constant = F.min(x) == F.max(x)
        aggs += [
            F.when(constant, F.min(x)).otherwise(F.avg(x)).alias(f"m{i}"),
            F.when(constant, F.lit(0.0)).otherwise(F.stddev_pop(x)).alias(f"s{i}"),
        ]
    row = train.agg(*aggs).first()
    return ScalerStats([row[f"m{i}"] for i in range(n_features)], [row[f"s{i}"] for i in range(n_features)])


def complete(col: str = "scaled"):
    """True when the array has no NULL element."""
    return F.col(col).isNotNull() & F.forall(F.col(col), lambda x: x.isNotNull())


_NEIGHBOUR_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("neighbor_id", T.LongType()),
        T.StructField("distance", T.DoubleType()),
    ]
)


def _block_top_k(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        q = pdf[pdf["_role"] == 0]
        r = pdf[pdf["_role"] == 1]
        if len(q) == 0 or len(r) == 0:
            return pd.DataFrame({"id": [], "neighbor_id": [], "distance": []})
        qv = np.stack(q["vec"].to_numpy()).astype(float)
        rv = np.stack(r["vec"].to_numpy()).astype(float)
        qid = q["id"].to_numpy(dtype=np.int64)
        rid = r["id"].to_numpy(dtype=np.int64)
        ids, nids, dists = [], [], []
        # Products of matrices tell quickly which rows can be among the nearest; only these are measured exactly.
        r_square = (rv**2).sum(axis=1)
        longest = r_square[np.isfinite(r_square)].max(initial=0.0)
        for start in range(0, len(qv), 64):
            chunk, cid = qv[start : start + 64], qid[start : start + 64]
            q_square = (chunk**2).sum(axis=1)
            near = q_square[:, None] + r_square - 2 * chunk @ rv.T
            near[cid[:, None] == rid[None, :]] = np.inf
            bound = np.partition(near, min(k, len(rid)) - 1, axis=1)[:, min(k, len(rid)) - 1]
            bound = bound + 1e-9 * (q_square + longest)  # far above the rounding error
            for row in range(len(chunk)):
                at = np.flatnonzero(~(near[row] > bound[row]) & (rid != cid[row]))
                d = np.sqrt(((chunk[row] - rv[at]) ** 2).sum(axis=1))
                order = np.lexsort((rid[at], d))
                order = order[np.isfinite(d[order])][:k]
                ids += [cid[row]] * len(order)
                nids += list(rid[at[order]])
                dists += list(d[order])
        return pd.DataFrame({"id": ids, "neighbor_id": nids, "distance": dists})

    return run


def minority_neighbors(rows: DataFrame, k: int = 5, id_col: str = "id", vec: str = "scaled", block_rows: int = 8192) -> DataFrame:
    """For each row, its k nearest other rows by Euclidean distance (ties by lower id).

    Exact search compares every pair, so the rows are cut into blocks of about
    ``block_rows``; there are as many tasks as (query block, reference block)
    pairs, each pair keeps only its k best per query row, and a final top-k
    merges the blocks.  No task holds more than two blocks at once, and only k
    candidates per row and block are shuffled.
    """
    base = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vec).alias("vec"))
    m = base.count()
    blocks = max(1, math.ceil(m / block_rows))
    b = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    queries = base.select(b.alias("_qb"), F.explode(others).alias("_rb"), F.lit(0).alias("_role"), "id", "vec")
    refs = base.select(F.explode(others).alias("_qb"), b.alias("_rb"), F.lit(1).alias("_role"), "id", "vec")
    # Pairs are small but take long to compare, so they are dealt out by number instead of by size.
    pairs = queries.unionByName(refs).repartition(min(blocks**2, MOST_PAIR_TASKS), "_qb", "_rb")
    cand = pairs.groupBy("_qb", "_rb").applyInPandas(_block_top_k(k), _NEIGHBOUR_SCHEMA)
    rank = Window.partitionBy("id").orderBy("distance", "neighbor_id")
    return (
        cand.withColumn("neighbor_rank", F.row_number().over(rank).cast("int"))
        .where(F.col("neighbor_rank") <= k)
        .select("id", "neighbor_rank", "neighbor_id", "distance")
    )


def smote(
    train: DataFrame,
    neighbors: DataFrame,
    k: int = 5,
    seed: int = 42,
    label: str = "label",
    id_col: str = "id",
    vec: str = "scaled",
) -> DataFrame:
    """Balance the classes with synthetic minority rows (Chawla et al., 2002).

    Adds n0 - n1 rows; row j picks a minority row x (uniformly among those
    with neighbours, by MD5 of seed and j), one of x's neighbours z and u in
    [0, 1), and holds x + u (z - x) in every slot.  Needs at least k + 1
    minority rows and more majority rows; otherwise the rows pass through.
    Output: id, label, scaled, synthetic, source_id, neighbor_id.
    """
    spark = train.sparkSession
    originals = train.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label).cast("int").alias("label"),
        F.col(vec).alias("scaled"),
        F.lit(False).alias("synthetic"),
        F.lit(None).cast("long").alias("source_id"),
        F.lit(None).cast("long").alias("neighbor_id"),
    )
    counts = {r["label"]: r["n"] for r in originals.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    if n1 < k + 1 or n0 <= n1:
        log.warning("SMOTE skipped: %d minority and %d majority rows", n1, n0)
        return originals

    with_nb = neighbors.groupBy("id").agg(F.max("neighbor_rank").alias("n_nb"))
    sources = originals.where(F.col("label") == 1).join(with_nb, "id").select("id", "scaled", "n_nb")
    indexed = global_row_number(sources, ["id"], out="_x_index")
    m = indexed.count()
    n_new = n0 - n1
    draws = spark.range(n_new).select(
        F.col("id").alias("j"),
        F.floor(md5_uniform(F.lit(seed), F.col("id"), F.lit("x")) * F.lit(m)).cast("long").alias("_x_index"),
        md5_uniform(F.lit(seed), F.col("id"), F.lit("z")).alias("_uz"),
        md5_uniform(F.lit(seed), F.col("id"), F.lit("u")).alias("_u"),
    ).withColumn("_x_index", F.col("_x_index") + 1)
    picked = draws.join(indexed, "_x_index").select(
        "j",
        F.col("id").alias("source_id"),
        F.col("scaled").alias("_x"),
        "_u",
        (F.floor(F.col("_uz") * F.col("n_nb")) + 1).cast("int").alias("neighbor_rank"),
    )
    nb = neighbors.select(F.col("id").alias("source_id"), "neighbor_rank", "neighbor_id")
    vectors = originals.where(F.col("label") == 1).select(F.col("id").alias("neighbor_id"), F.col("scaled").alias("_z"))
    synth = (
        picked.join(nb, ["source_id", "neighbor_rank"])
        .join(vectors, "neighbor_id")
        .select(
            F.lit(None).cast("long").alias("id"),
            F.lit(1).alias("label"),
            F.zip_with("_x", "_z", lambda x, z: x + F.col("_u") * (z - x)).alias("scaled"),
            F.lit(True).alias("synthetic"),
            "source_id",
            "neighbor_id",
        )
    )
    return originals.unionByName(synth)
