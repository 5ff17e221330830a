"""Exact order statistics without sorting or buffering whole columns.

``percentile_disc`` is exact but keeps every distinct value of a column in one
aggregation buffer, which does not survive near-unique doubles at scale.  The
selection here is exact and scales:

1. one pass: per column, the count and an approximate bracket around the
   wanted rank (``percentile_approx``, rank error at most n / accuracy);
2. two passes: the count of values below the bracket and the values inside
   it, counted per distinct value, give the exact value at the wanted rank.
   When the approximation missed (the rank lies outside the bracket) an open
   side is used, and a bracket that still holds too many values is narrowed
   again with the values inside it; both are rare extra passes.

Only a few numbers per column reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.config import materialize

DEFAULT_ACCURACY = 10_000
MAX_CANDIDATES = 2_000_000


def _in_bracket(c: Column, lo, hi) -> Column:
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def kth_smallest(
    df: DataFrame,
    columns: Mapping[str, Column],
    ranks: Mapping[str, int] | None = None,
    accuracy: int = DEFAULT_ACCURACY,
    max_candidates: int = MAX_CANDIDATES,
) -> dict[str, object]:
    """The value at 1-based rank k among each column's non-NULL values.

    ``columns`` maps a name to a numeric expression over ``df``.  ``ranks``
    gives k per name; when missing, k is ceil(n / 2), the lower median.
    Repeated values count each time.  A column without values gives None.
    """
    names = list(columns)
    eps = 1.0 / accuracy

    lo: dict[str, object] = {}
    hi: dict[str, object] = {}
    if ranks is None:
        # Lower medians: counts and the bracket around the middle in one pass.
        first = df.agg(
            *[F.count(columns[c]).alias(f"n_{i}") for i, c in enumerate(names)],
            *[F.percentile_approx(columns[c], [0.5 - 2 * eps, 0.5 + 2 * eps], accuracy).alias(f"b_{i}") for i, c in enumerate(names)],
        ).first()
        n = {c: int(first[f"n_{i}"]) for i, c in enumerate(names)}
        k = {c: math.ceil(n[c] / 2) for c in names}
        for i, c in enumerate(names):
            if first[f"b_{i}"] is not None:
                lo[c], hi[c] = first[f"b_{i}"]
    else:
        stats = df.agg(*[F.count(columns[c]).alias(f"n_{i}") for i, c in enumerate(names)]).first()
        n = {c: int(stats[f"n_{i}"]) for i, c in enumerate(names)}
        k = {c: int(ranks[c]) if c in ranks else math.ceil(n[c] / 2) for c in names}
    live = [c for c in names if n[c] > 0 and 1 <= k[c] <= n[c]]
    result: dict[str, object] = {c: None for c in names}
    if not live:
        return result

    if ranks is not None:
        # Approximate bracket around each wanted rank.
        approx = df.agg(
            *[
                F.percentile_approx(
                    columns[c],
                    [max(0.0, k[c] / n[c] - 2 * eps), min(1.0, k[c] / n[c] + 2 * eps)],
                    accuracy,
                ).alias(f"b_{i}")
                for i, c in enumerate(live)
            ]
        ).first()
        for i, c in enumerate(live):
            lo[c], hi[c] = approx[f"b_{i}"]
    below: dict[str, int] = {}
    inside: dict[str, int] = {}

    # Usually two scans finish the job: one counts values below each bracket,
    # one gathers the bracketed values; the loop below only runs when an
    # approximate bracket missed the wanted rank or holds too many values.
    def settle(cand: DataFrame) -> bool:
        under = df.agg(*[F.count_if(columns[c] < F.lit(lo[c])) if lo.get(c) is not None else F.lit(0) for c in live]).first()
        below.update(zip(live, map(int, under), strict=True))
        inside.clear()
        for row in cand.groupBy("col").agg(F.sum("count").alias("n")).collect():
            inside[live[row["col"]]] = int(row["n"])
        return all(below[c] < k[c] <= below[c] + inside.get(c, 0) for c in live)

    cand = _bracket_candidates(df, live, columns, lo, hi)
    settled = settle(cand) and all(inside.get(c, 0) <= max_candidates for c in live)

    if not settled:
        for _ in range(64):
            counts = df.agg(
                *[
                    F.count_if(columns[c] < F.lit(lo[c])).alias(f"lt_{i}")
                    if lo[c] is not None
                    else F.lit(0).alias(f"lt_{i}")
                    for i, c in enumerate(live)
                ],
                *[F.count_if(_in_bracket(columns[c], lo[c], hi[c])).alias(f"in_{i}") for i, c in enumerate(live)],
            ).first()
            retry = []
            for i, c in enumerate(live):
                below[c], inside[c] = int(counts[f"lt_{i}"]), int(counts[f"in_{i}"])
                if below[c] >= k[c]:
                    lo[c] = None
                    retry.append(c)
                elif below[c] + inside[c] < k[c]:
                    hi[c] = None
                    retry.append(c)
            if retry:
                continue
            # A bracket of one repeated value cannot narrow further.
            wide = [c for c in live if inside[c] > max_candidates and (lo[c] is None or hi[c] is None or lo[c] < hi[c])]
            if not wide:
                break
            # Narrow brackets that still hold too many values, using only those values.
            sub = df.agg(
                *[
                    F.percentile_approx(
                        F.when(_in_bracket(columns[c], lo[c], hi[c]), columns[c]),
                        [
                            max(0.0, (k[c] - below[c]) / inside[c] - 2 * eps),
                            min(1.0, (k[c] - below[c]) / inside[c] + 2 * eps),
                        ],
                        accuracy,
                    ).alias(f"b_{i}")
                    for i, c in enumerate(wide)
                ]
            ).first()
            changed = False
            for i, c in enumerate(wide):
                new_lo, new_hi = sub[f"b_{i}"]
                if (new_lo, new_hi) != (lo[c], hi[c]):
                    lo[c], hi[c] = new_lo, new_hi
                    changed = True
            if not changed:
                break
        cand = _bracket_candidates(df, live, columns, lo, hi)
        if not settle(cand):
            # Open brackets on the missing side always contain the rank.
            for c in live:
                if below.get(c, 0) >= k[c]:
                    lo[c] = None
                if below.get(c, 0) + inside.get(c, 0) < k[c]:
                    hi[c] = None
            cand = _bracket_candidates(df, live, columns, lo, hi)
            settle(cand)

    # Exact pick among the bracketed values, counted per distinct value.
    need = F.create_map(*[x for i, c in enumerate(live) for x in (F.lit(i), F.lit(k[c] - below.get(c, 0)))])
    upto = Window.partitionBy("col").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    picked = (
        cand.withColumn("cum", F.sum("count").over(upto))
        .withColumn("need", need[F.col("col")])
        .where(F.col("cum") >= F.col("need"))
        .groupBy("col")
        .agg(F.min("value").alias("value"))
        .collect()
    )
    for row in picked:
        result[live[row["col"]]] = row["value"]
    return result


def _bracket_candidates(df: DataFrame, live: list[str], columns: Mapping[str, Column], lo: dict, hi: dict) -> DataFrame:
    """The bracketed values of each column with their counts.

    Few rows have such a value, and only these are taken apart.  Map-side
    aggregation keeps the shuffle to at most one row per distinct value and task.
    """
    inside = [_in_bracket(columns[c], lo[c], hi[c]) for c in live]
    parts = [F.when(within, F.struct(F.lit(i).alias("col"), columns[c].alias("value"))) for i, (c, within) in enumerate(zip(live, inside, strict=True))]
    rows = df.where(reduce(or_, inside)).select(F.explode(F.array(*parts)).alias("c")).where(F.col("c").isNotNull()).select("c.*")
    return materialize(rows.groupBy("col", "value").count())


def exact_lower_medians(df: DataFrame, cols: list[str], **kw) -> dict[str, float | None]:
    """Lower median (value at rank ceil(n/2)) of each column, NULLs ignored."""
    return kth_smallest(df, {c: F.col(c) for c in cols}, **kw)
