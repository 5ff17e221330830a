"""How far new rows have moved from the rows a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import safe_ratio
from cardrisk.operators.ranking import keyed_running_totals


def _long(df: DataFrame, columns: Sequence[str], side: str) -> DataFrame:
    """feature, value and a count of rows per distinct value, NULLs included."""
    long = df.select([F.col(c).cast("double").alias(c) for c in columns]).unpivot([], list(columns), "feature", "value")
    return long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias(side))


def feature_drift(history: DataFrame, current: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: share of NULLs and mean on both sides, and the Kolmogorov-Smirnov distance.

    The distance is the largest gap between the two sides' cumulative shares,
    exact over all rows.  Both sides are first counted per distinct value;
    the running counts are spread evenly over tasks, so a value or column
    that dominates doesn't slow a single one.  What a side without rows (or
    without values) can't tell is NULL.
    """
    counts = (
        _long(history, columns, "h")
        .unionByName(_long(current, columns, "c"), allowMissingColumns=True)
        .groupBy("feature", "value")
        .agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in ("h", "c")])
    )
    known = F.col("value").isNotNull()
    below = keyed_running_totals(counts.where(known), key="feature", order=["value"], values=["h", "c"])
    totals = below.groupBy("feature").agg(*[F.sum(s).alias(f"{s}_values") for s in ("h", "c")])
    share = {s: safe_ratio(F.col(f"before_{s}") + F.col(s), F.col(f"{s}_values")) for s in ("h", "c")}
    distance = below.join(F.broadcast(totals), "feature").groupBy("feature").agg(F.max(F.abs(share["h"] - share["c"])).alias("ks_distance"))

    sides = []
    for df, side in ((history, "history"), (current, "request")):
        stats = F.array(*[F.struct(F.lit(c).alias("feature"), safe_ratio(F.count_if(F.col(c).isNull()), F.count(F.lit(1))).alias("nulls"), F.avg(c).alias("mean")) for c in columns])
        sides.append(df.agg(stats.alias("s")).select(F.inline("s")).select("feature", F.col("nulls").alias(f"{side}_null_share"), F.col("mean").alias(f"{side}_mean")))
    return (
        sides[0]
        .join(F.broadcast(sides[1]), "feature")
        .join(F.broadcast(distance), "feature", "left")
        .select("feature", "history_null_share", "request_null_share", "history_mean", "request_mean", "ks_distance")
    )
