"""Exact search for the largest inner products, by ball trees with shared bounds.

Vectors are dealt into shards of bounded size.  In a shard's ball tree every
node bounds the inner product that any vector below it can reach; a search
visits nodes in the order of that bound and stops when none can beat the k-th
best score so far.  Each query first searches one shard, and takes its k-th
score along to all others, which then prune from the start.
"""

from __future__ import annotations

from bisect import insort
from heapq import heappop, heappush
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.config import materialize

#: Rows of a shard and queries of a block: what one task holds in memory.
SHARD_ROWS, BLOCK_QUERIES = 32_768, 4_096
LEAF = 128
_HITS = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


class BallTree:
    """Ball tree over integer vectors; ``ids`` must ascend, which puts small ids first among equal vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        order = np.arange(len(ids))
        self.nodes: list[tuple[int, int, int, int]] = []  # first and last row, left and right child
        centres, radii = [], []
        pending = [(0, len(ids), -1, 0)]
        points = vectors.astype(np.float64)
        while pending:
            first, last, parent, side = pending.pop()
            rows = points[order[first:last]]
            centre = rows.mean(axis=0)
            distance = np.sqrt(((rows - centre) ** 2).sum(axis=1))
            me = len(self.nodes)
            self.nodes.append((first, last, -1, -1))
            centres.append(centre)
            radii.append(distance.max())
            if parent >= 0:
                a, b, left, right = self.nodes[parent]
                self.nodes[parent] = (a, b, me, right) if side == 0 else (a, b, left, me)
            if last - first > LEAF:
                one = rows[distance.argmax()]
                other = rows[((rows - one) ** 2).sum(axis=1).argmax()]
                order[first:last] = order[first:last][np.argsort(rows @ (other - one), kind="stable")]
                middle = (first + last) // 2
                pending += [(middle, last, me, 1), (first, middle, me, 0)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.smallest = [int(self.ids[a:b].min()) for a, b, _, _ in self.nodes]
        self.largest = float(np.abs(points).max(initial=0))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, a value that no inner product with a vector below the node exceeds."""
        q = queries.astype(np.float64)
        length = np.sqrt((q**2).sum(axis=1))[:, None]
        reach = np.sqrt((self.centres**2).sum(axis=1)) + self.radii
        return q @ self.centres.T + length * self.radii + 1e-9 * (length * reach + 1)  # the last part covers rounding

    def search(self, own: int, query: np.ndarray, bounds: list[float], k: int, floor: tuple[int, int] | None) -> list[tuple[int, int]]:
        """The query's k best (-score, id), smallest first, but ``own`` and those that don't beat ``floor``."""
        best: list[tuple[int, int]] = []
        limit = floor or (inf, 0)
        # Sums that 64 bits may not hold are made of Python's own integers.
        wide = self.largest * float(np.abs(query.astype(np.float64)).sum()) >= 2.0**62
        query = query.astype(object) if wide else query
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heappop(queue)
            if -bound < -limit[0]:
                break
            if self.smallest[node] > limit[1] and -bound < 1 - limit[0]:
                continue  # at best a tie with a larger id
            first, last, left, right = self.nodes[node]
            if left >= 0:
                heappush(queue, (-bounds[left], left))
                heappush(queue, (-bounds[right], right))
                continue
            scores = (self.vectors[first:last].astype(object) if wide else self.vectors[first:last]) @ query
            near = np.flatnonzero(scores >= -limit[0])
            by_id = near[np.argsort(self.ids[first + near], kind="stable")]
            for i in by_id[np.argsort(-scores[by_id], kind="stable")]:
                found = (-int(scores[i]), int(self.ids[first + i]))
                if found >= limit:
                    break
                if found[1] == own:
                    continue
                same = next((b for b in best if b[1] == found[1]), None)
                if same is not None:  # another row with this id
                    if same <= found:
                        continue
                    best.remove(same)
                insort(best, found)
                del best[k:]
                if len(best) == k:
                    limit = min(limit, best[-1])
        return best


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return np.asarray(rows.values if isinstance(rows, pa.ListArray) else rows.flatten(), np.int64).reshape(len(rows), -1)


def largest_inner_products(vectors: DataFrame, is_query: Column, k: int, scale: float = 256.0) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) with the largest inner product, for each query row.

    Components x become floor(scale * x), so scores are exact integers.
    Returns query_id, rank (from 1), vec_id and score; equal scores are ranked
    by vec_id, and a query never finds its own vec_id.  Queries with fewer
    partners return them all.  Rows without an id or vector, or with a missing or
    non-finite component take no part; vectors of different lengths don't meet.
    A scaled component or a result that 64 bits can't hold is an error.  Rows that repeat a vec_id count
    as one partner, by their best score, and as one query, by their smallest
    vector.
    """
    too_large = F.raise_error(F.lit("a scaled vector component doesn't fit 64 bits")).cast("long")
    scaled = F.transform(F.col("embedding"), lambda x: F.lit(float(scale)) * x.cast("double"))
    whole = F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)).otherwise(too_large))
    sound = F.size("embedding") > 0
    sound &= F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    rows = materialize(vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(sound, F.lit(False))).select(F.col("vec_id").cast("long"), whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, -(-n // SHARD_ROWS)), max(1, -(-asking // BLOCK_QUERIES))
    keys = ["dims", "shard", "block"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return _HITS.empty_table()
        left = left.sort_by("vec_id")
        tree = BallTree(left["vec_id"].to_numpy(), _vectors(left["v"]))
        queries = _vectors(right["v"])
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        floors = zip(right["floor_score"].to_pylist(), right["floor_id"].to_pylist(), strict=True)
        for at in range(0, len(queries), 256):
            bounds = tree.bounds(queries[at : at + 256])
            for i, row in enumerate(bounds, at):
                score, last = next(floors)
                own = right["query_id"][i].as_py()
                for found, vec_id in tree.search(own, queries[i], row.tolist(), k, None if score is None else (-score, last)):
                    out["query_id"].append(own)
                    out["vec_id"].append(vec_id)
                    out["score"].append(-found)
        return pa.table(out, schema=_HITS)

    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    # Each block of queries meets a shard in a task of its own, so shards go to all blocks.
    held = rows.select("vec_id", "v", F.size("v").alias("dims"), shard.alias("shard"))
    queries = rows.where("asks").groupBy(F.col("vec_id").alias("query_id")).agg(F.min("v").alias("v"))
    queries = queries.select("query_id", "v", F.size("v").alias("dims"), F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"))
    home = F.pmod("block", F.lit(shards))

    def meet(partners: DataFrame, asked: DataFrame) -> DataFrame:
        return partners.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")

    numbers = F.sequence(F.lit(0), F.lit(blocks - 1))
    everywhere = held.withColumn("block", F.explode(numbers))
    none = {"floor_score": F.lit(None).cast("long"), "floor_id": F.lit(None).cast("long")}
    first = materialize(meet(everywhere.where(F.col("shard") == home), queries.withColumns({"shard": home.cast("int"), **none})))
    found = first
    if shards > 1:
        place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        floors = first.withColumn("place", place).where(F.col("place") == k).select("query_id", F.col("score").alias("floor_score"), F.col("vec_id").alias("floor_id"))
        others = queries.join(floors, "query_id", "left").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(F.col("shard") != home)
        found = first.unionByName(meet(everywhere.where(F.col("shard") != home), others))
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
