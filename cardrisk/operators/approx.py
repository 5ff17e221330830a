"""Approximate nearest neighbours for oversampling when exact search is too costly.

A first search compares rows in blocks of ``block`` rows.  Rows are dealt to
blocks several times, each time by the sides of a few seeded random planes on
which they lie, so close rows often meet.  Up to ``block`` rows this is an
exact search.  Beyond that, each row's list of near rows improves in rounds:
the rows near a common one are compared with each other, since neighbours of a
neighbour tend to be neighbours too.  Rounds go on until the lists settle,
so the true neighbours are found however many rows there are, while each
round's work grows only in proportion to the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.config import materialize
from cardrisk.operators.ranking import global_row_number

_PAIRS = "id long, neighbor_id long, distance double"


def _dot(vec: str, direction: list[float]):
    d = F.array(*[F.lit(float(x)) for x in direction])
    return F.aggregate(F.zip_with(F.col(vec), d, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)


def _compare(groups: DataFrame, most: int) -> DataFrame:
    """Pairs (id, neighbor_id, distance) among the rows of each group: for every row the ``most`` closest.

    ``groups`` has one column, members: arrays of (id, vec, reach).  Pairs
    farther apart than the row's reach are left out.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(batch.num_rows):
                members = batch.column(0).slice(start, 1).flatten()
                ids, vectors, reach = (members.field(i) for i in range(3))
                ids, first = np.unique(ids.to_numpy(zero_copy_only=False), return_index=True)
                points = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)[first].astype("f8")
                if len(ids) < 2:
                    continue
                centred = points - points.mean(0)
                squares = np.square(centred).sum(1)
                apart = squares[:, None] + squares - 2 * centred @ centred.T
                np.fill_diagonal(apart, np.inf)
                n = min(most, len(ids) - 1)
                near = np.argpartition(apart, n - 1, 1)[:, :n]
                distance = np.sqrt(np.square(points[:, None] - points[near]).sum(2))
                row, place = np.nonzero(distance <= reach.to_numpy(zero_copy_only=False)[first][:, None])
                yield pa.record_batch([pa.array(ids[row]), pa.array(ids[near[row, place]]), pa.array(distance[row, place])], ["id", "neighbor_id", "distance"])

    return groups.mapInArrow(work, _PAIRS)


def _nearest(pairs: DataFrame, most: int) -> DataFrame:
    """Each row's ``most`` closest: id, near (distance, neighbor_id)."""
    near = F.slice(F.array_sort(F.collect_set(F.struct("distance", "neighbor_id"))), 1, most)
    return materialize(pairs.groupBy("id").agg(near.alias("near")))


def _first_lists(base: DataFrame, n: int, dim: int, most: int, deals: int, block: int, seed: int) -> DataFrame:
    """Lists from comparing all rows of a block, for several ways to deal the rows to blocks."""
    planes = math.ceil(math.log2(n / block)) if n > block else 0
    deals = deals if planes else 1
    directions = np.random.default_rng(seed).standard_normal((deals, planes + 1, dim))
    projected = base.select("id", "vec", *(_dot("vec", d.tolist()).alias(f"p{i}_{j}") for i, deal in enumerate(directions) for j, d in enumerate(deal)))
    names = [c for c in projected.columns if c.startswith("p")]
    middle = projected.agg(*(F.percentile_approx(c, 0.5).alias(c) for c in names)).first()
    dealt = [
        F.struct(
            F.lit(i).alias("d"),
            F.concat(F.lit(""), *(F.when(F.col(f"p{i}_{j}") > middle[f"p{i}_{j}"], "1").otherwise("0") for j in range(planes))).alias("cell"),
            F.col(f"p{i}_{planes}").alias("p"),
        )
        for i in range(deals)
    ]
    rows = projected.select("id", "vec", F.explode(F.array(*dealt)).alias("x")).select("id", "vec", "x.*")
    ranked = global_row_number(rows, ["d", "cell", "p", "id"], out="_r")
    # Blocks of equal size, so that none is left with a few rows.
    size = math.ceil(n / math.ceil(n / block))
    place = F.floor((F.col("_r") - 1 - F.col("d") * F.lit(n)) / size)
    member = F.struct("id", F.col("vec").cast("array<float>").alias("vec"), F.lit(math.inf).alias("reach"))
    return _nearest(_compare(ranked.groupBy("d", place.alias("b")).agg(F.collect_list(member).alias("members")).select("members"), most), most)


def _refined(lists: DataFrame, base: DataFrame, most: int, turn: int) -> DataFrame:
    """The lists after comparing the rows near a common one with each other."""
    pairs = lists.select("id", F.explode("near").alias("x")).select("id", "x.neighbor_id", "x.distance")
    # Some rows are near to very many others; a new sample of those takes part in each round.
    turns = Window.partitionBy("neighbor_id").orderBy(F.xxhash64("id", F.lit(turn)), "id")
    back = pairs.withColumn("_n", F.row_number().over(turns)).where(F.col("_n") <= most).select(F.col("neighbor_id").alias("node"), "id")
    meet = pairs.select(F.col("id").alias("node"), F.col("neighbor_id").alias("id")).unionByName(back).unionByName(lists.select(F.col("id").alias("node"), "id"))
    reach = F.when(F.size("near") < most, math.inf).otherwise(F.element_at("near", -1)["distance"])
    known = base.select("id", F.col("vec").cast("array<float>").alias("vec")).join(lists.select("id", reach.alias("reach")), "id")
    groups = meet.join(known, "id").groupBy("node").agg(F.collect_list(F.struct("id", "vec", "reach")).alias("members")).select("members")
    return _nearest(pairs.unionByName(_compare(groups, 5)), most)


def approximate_neighbors(
    rows: DataFrame,
    k: int = 5,
    id_col: str = "id",
    vec: str = "scaled",
    deals: int = 4,
    block: int = 1024,
    seed: int = 42,
) -> DataFrame:
    """Up to k approximate nearest other rows per row: id, neighbor_rank, neighbor_id, distance."""
    base = materialize(rows.select(F.col(id_col).cast("long").alias("id"), F.col(vec).alias("vec")))
    first = base.first()
    dim = len(first["vec"]) if first is not None else 0
    if dim == 0:
        return base.where(F.lit(False)).select(
            "id",
            F.lit(None).cast("int").alias("neighbor_rank"),
            F.lit(None).cast("long").alias("neighbor_id"),
            F.lit(None).cast("double").alias("distance"),
        )
    n = base.count()
    most = max(24, 2 * k)
    lists = _first_lists(base, n, dim, most, deals, block, seed)
    reached = F.sum(F.aggregate(F.slice("near", 1, k), F.lit(0.0), lambda total, x: total + x["distance"]))
    total, before, turn = lists.agg(reached).first()[0], math.inf, 0
    while n > block and total < 0.9995 * before:
        turn += 1
        lists = _refined(lists, base, most, turn)
        before, total = total, lists.agg(reached).first()[0]
    # Lists were made in single precision; the closest are measured again in full.
    pairs = lists.select("id", F.explode(F.slice("near", 1, 2 * k)).alias("x")).select("id", "x.neighbor_id")
    both = pairs.join(base, "id").join(base.select(F.col("id").alias("neighbor_id"), F.col("vec").alias("nvec")), "neighbor_id")
    dist = F.sqrt(
        F.aggregate(F.zip_with("vec", "nvec", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
    )
    rank = Window.partitionBy("id").orderBy("distance", "neighbor_id")
    return (
        both.select("id", "neighbor_id", dist.alias("distance"))
        .withColumn("neighbor_rank", F.row_number().over(rank).cast("int"))
        .where(F.col("neighbor_rank") <= k)
        .select("id", "neighbor_rank", "neighbor_id", "distance")
    )
