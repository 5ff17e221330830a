"""Cleaning: drop re-sent copies, compute exact medians, fill gaps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.config import materialize
from cardrisk.operators.selection import exact_lower_medians
from cardrisk.schema import EXPORT_FIELDS, IMPUTED


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str] = tuple(EXPORT_FIELDS), order: str = "txn_id"
) -> DataFrame:
    """Keep the row with the lowest ``order`` value among rows equal on ``keys``.

    NULL equals NULL and doubles compare by value, as in grouping.  All other
    columns of the kept row are returned unchanged.  Hashes of the keys tell
    which rows can have copies.  All others, usually most of the table, stay
    where they are and are neither shuffled nor sorted.  Among the rest the
    aggregation keeps the minimum of a struct led by ``order`` per group, so it
    combines map-side: a group of copies however large shrinks to one row per
    partition before the shuffle, and never lands whole in one task.
    """
    keys = list(keys)
    hashed = df.withColumn("_key_hash", F.xxhash64(*keys))
    # Stored first, so that Spark knows its size and sends it to the rows when it is small.
    repeated = materialize(hashed.groupBy("_key_hash").count().where("count > 1").select("_key_hash"))
    # Grouping turns -0.0 into 0.0; adding 0 does the same.
    floats = {c for c, kind in df.dtypes if c in keys and kind in ("float", "double")}
    single = hashed.join(repeated, "_key_hash", "left_anti").select(*[(F.col(c) + F.lit(0).cast(df.schema[c].dataType)).alias(c) if c in floats else c for c in df.columns])
    rest = [c for c in df.columns if c not in keys and c != order]
    kept = hashed.join(repeated, "_key_hash", "left_semi").groupBy(*keys).agg(F.min(F.struct(order, *rest)).alias("_first"))
    return single.unionByName(kept.select(*[F.col(f"_first.{c}") if c in rest or c == order else F.col(c) for c in df.columns]))


def column_medians(df: DataFrame, cols: Sequence[str] = tuple(IMPUTED)) -> DataFrame:
    """One row with the exact lower median of each column (NULL if no values)."""
    medians = exact_lower_medians(df, list(cols))
    spark = df.sparkSession
    row = [medians[c] for c in cols]
    schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in cols)
    return spark.createDataFrame([tuple(row)], schema)


def impute_median(
    df: DataFrame, medians: Mapping[str, float | None] | DataFrame, cols: Sequence[str] = tuple(IMPUTED)
) -> DataFrame:
    """Replace NULLs in ``cols`` by the given medians; other columns unchanged.

    The medians are a handful of literals, folded into the projection, so no
    join is needed.
    """
    if isinstance(medians, DataFrame):
        row = medians.first()
        medians = {c: row[c] for c in cols}
    out = []
    for c in df.columns:
        if c in cols and medians.get(c) is not None:
            out.append(F.coalesce(F.col(c), F.lit(medians[c]).cast(df.schema[c].dataType)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def default_label(df: DataFrame, col: str = "class", value: int = 0) -> DataFrame:
    """Treat a missing label as ``value`` (legitimate by default)."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)).cast("int"))


def fill_missing(df: DataFrame, cols: Sequence[str] = tuple(IMPUTED)) -> tuple[DataFrame, dict]:
    """Medians over ``df`` and the filled frame with a missing label set to 0."""
    medians = exact_lower_medians(df, list(cols))
    return default_label(impute_median(df, medians, cols)), medians
