"""Distributed ranks and running totals that stay balanced under skew.

A window without ``partitionBy`` runs in one task, and a window partitioned
by a hot key (one card holding a large share of all rows) runs that key in one
task.  These helpers instead range-partition on the full, unique sort key, so
every partition holds about the same number of rows however the keys are
distributed, and then add the totals of earlier partitions:

1. ``repartitionByRange`` + ``sortWithinPartitions`` on (key, order...).
2. One pass over every sorted partition computes local running totals and a
   one-row summary of the partition (first key, last key, totals of the last
   key).  The result is materialized once: range bounds are sampled at
   run time, so every later step must read this one placement of rows.
3. The summaries (one row per partition, so their broadcast is bounded by the
   partition count) give each partition the totals its first key has in
   earlier partitions; adding them completes the running totals.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.config import materialize

_PID = "_rank_pid"
_SUMMARY = "_rank_summary"
_LAST_KEY = "_rank_last_key"


def _as_orders(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in order]


def _range_sorted(df: DataFrame, orders: list[Column], num_partitions: int | None) -> DataFrame:
    """Range-partition on the sort key and sort inside partitions.

    Without an explicit count the session's shuffle width is used and
    adaptive execution may merge small neighbouring ranges; merged ranges
    stay contiguous, so the order across partitions is kept.
    """
    placed = df.repartitionByRange(num_partitions, *orders) if num_partitions else df.repartitionByRange(*orders)
    return placed.sortWithinPartitions(*orders)


def _local_exclusive_totals(key: str, values: list[str], outs: list[str], columns: list[str]):
    """Per sorted partition: running totals before each row within its key,
    followed by one summary row (first key in ``key``, last key, last-key totals)."""

    def run(batches):
        pid = TaskContext.get().partitionId()
        have_prev = False
        prev_key = None
        first_key = None
        carried = [0] * len(values)
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            keys = pdf[key].to_numpy()
            if not have_prev:
                first_key = keys[0]
            starts = np.empty(n, dtype=bool)
            starts[0] = True
            if n > 1:
                starts[1:] = keys[1:] != keys[:-1]
            continues = have_prev and keys[0] == prev_key
            seg_start = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
            first_seg = seg_start == 0
            last_start = seg_start[-1]
            out = pdf.copy()
            for j, (v, o) in enumerate(zip(values, outs)):
                x = pdf[v].to_numpy(dtype=np.int64)
                inclusive = np.cumsum(x)
                exclusive = inclusive - x
                local = exclusive - exclusive[seg_start]
                if continues:
                    local = local + np.where(first_seg, carried[j], 0)
                out[o] = local
                tail = int(inclusive[-1] - exclusive[last_start])
                carried[j] = tail + (carried[j] if continues and last_start == 0 else 0)
            prev_key = keys[-1]
            have_prev = True
            out[_PID] = pid
            out[_SUMMARY] = False
            out[_LAST_KEY] = None
            yield out[columns]
        if have_prev:
            summary = {c: [None] for c in columns}
            summary[key] = [first_key]
            summary[_LAST_KEY] = [prev_key]
            summary[_PID] = [pid]
            summary[_SUMMARY] = [True]
            for j, o in enumerate(outs):
                summary[o] = [carried[j]]
            yield pd.DataFrame(summary, columns=columns)

    return run


def keyed_running_totals(
    df: DataFrame,
    key: str,
    order: Sequence[str | Column],
    values: Sequence[str],
    prefix: str = "before_",
    num_partitions: int | None = None,
) -> DataFrame:
    """For every row, the sums of ``values`` over earlier rows of the same key.

    ``key`` must be non-NULL; ``values`` are long columns (counts, or integer
    lanes of an exact decimal sum).  The result column ``prefix + v`` is a
    decimal(38,0) total over rows of the same key that come strictly before
    the row in ``order``; (key, order) must be unique.  A key may span many
    partitions: the balanced range partitioning never depends on how rows
    are spread over keys.
    """
    orders = [F.col(key).asc()] + _as_orders(order)
    values = list(values)
    outs = [f"_local_{v}" for v in values]

    s = _range_sorted(df, orders, num_partitions)
    key_type = s.schema[key].dataType
    fields = list(s.schema.fields) + [T.StructField(o, T.LongType(), True) for o in outs]
    fields += [
        T.StructField(_PID, T.IntegerType(), False),
        T.StructField(_SUMMARY, T.BooleanType(), False),
        T.StructField(_LAST_KEY, key_type, True),
    ]
    out_schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in fields])
    columns = [f.name for f in fields]
    local = materialize(s.mapInPandas(_local_exclusive_totals(key, values, outs, columns), out_schema))

    # One row per non-empty partition: its first key, last key and last-key totals.
    summary = local.where(F.col(_SUMMARY)).select(
        _PID, F.col(key).alias("_first_key"), _LAST_KEY, *[F.col(o).cast("decimal(38,0)").alias(o) for o in outs]
    )
    chain = Window.partitionBy(_LAST_KEY).orderBy(_PID).rowsBetween(Window.unboundedPreceding, 0)
    by_pid = Window.orderBy(_PID)
    with_cum = summary.select(
        _PID, "_first_key", _LAST_KEY, *[F.sum(o).over(chain).alias(f"_cum_{o}") for o in outs]
    )
    carry = with_cum.select(
        _PID,
        F.col("_first_key").alias(key),
        F.lag(_LAST_KEY).over(by_pid).alias("_prev_last"),
        *[F.lag(f"_cum_{o}").over(by_pid).alias(f"_carry_{o}") for o in outs],
    ).where(F.col("_prev_last") == F.col(key))

    rows = local.where(~F.col(_SUMMARY))
    joined = rows.join(F.broadcast(carry.drop("_prev_last")), [_PID, key], "left")
    zero = F.lit(0).cast("decimal(38,0)")
    return joined.select(
        *df.columns,
        *[
            (F.col(o).cast("decimal(38,0)") + F.coalesce(F.col(f"_carry_{o}"), zero)).cast("decimal(38,0)").alias(prefix + v)
            for v, o in zip(values, outs)
        ],
    )


def global_row_number(
    df: DataFrame,
    order: Sequence[str | Column],
    out: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in a total order.

    ``order`` must be unique per row (add an id as the last key).  The result
    equals ``row_number() OVER (ORDER BY order)`` but runs on all partitions:
    one range shuffle, local positions, a per-partition count (one row per
    partition) and a broadcast of the running offsets.
    """
    orders = _as_orders(order)
    local = "_rank_local"
    placed = materialize(
        _range_sorted(df, orders, num_partitions)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(
            local,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33),
        )
    )
    counts = placed.groupBy(_PID).agg(F.count(F.lit(1)).alias("_rank_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID, F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).cast("long").alias("_rank_off")
    )
    return (
        placed.join(F.broadcast(offsets), _PID)
        .withColumn(out, F.col("_rank_off") + F.col(local) + F.lit(1))
        .drop(_PID, local, "_rank_off")
    )
