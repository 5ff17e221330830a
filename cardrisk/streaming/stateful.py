"""Stream deduplication with Spark's keyed streaming state.

Rows are grouped by a key (an export record, a request id).  The state of a key
holds its first row and the times of the micro-batches that brought it; while
these are all the same, the key is new.  Copies are brought together before the
shuffle, so a key with very many of them costs one row per task.  State lives in
the checkpoint's state store and survives restarts; a micro-batch that runs again
finds the folder that it has finished.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardrisk.functions import event_micros, hour_of_day, micros_to_timestamp
from cardrisk.schema import EXPORT_FIELDS
from cardrisk.sources.batch_sink import read_batches, write_batch

_NULL = "\u0000"
ALERTS = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("card_ref", T.StringType()),
        T.StructField("transaction_ts", T.TimestampType()),
        T.StructField("amount", T.DoubleType()),
    ]
)


def record_key(cols: Sequence[str]) -> Column:
    """A text key equal for rows equal on ``cols`` (NULL equals NULL, -0.0 equals 0.0)."""
    parts = []
    for c in cols:
        v = F.col(c)
        v = F.when(v == 0, F.lit(0)).otherwise(v) if c != "class" else v
        parts.append(F.coalesce(v.cast("string"), F.lit(_NULL)))
    return F.sha2(F.concat_ws("|", *parts), 256)


def first_occurrences(source: DataFrame, key: Column, order: Sequence[str], keep: Sequence[str] | None = None) -> DataFrame:
    """The first row (smallest by ``order``) of every key, once, across micro-batches; a stream of output mode update.

    Of each row the state holds ``keep`` only, which includes ``order``; all columns unless given.
    """
    keep = keep or source.columns
    names = [*order, *(c for c in keep if c not in order)]
    # A micro-batch has one time for all its rows, also when it runs again.
    keyed = source.withColumns({"_key": key, "_now": F.current_timestamp()})
    kept = keyed.groupBy("_key").agg(F.min(F.struct(*names)).alias("_first"), F.min("_now").alias("_from"), F.max("_now").alias("_to"))
    return kept.where(F.col("_from") == F.col("_to")).select(*[F.col("_first")[c].alias(c) for c in keep])


def _sink(df: DataFrame, target: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(run)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def passed_on(spark: SparkSession, target: str, schema: T.StructType, key: str) -> DataFrame:
    """Every row that a stream of this module has written to ``target``, once."""
    return read_batches(spark, target, schema, [key]).select(*schema.names)


def distinct_records(source: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Each distinct export record once: its lowest txn_id copy in the micro-batch it first appears."""
    return first_occurrences(source, record_key(EXPORT_FIELDS), ["txn_id"], keep)


def dedup_stream(source: DataFrame, checkpoint: str, target: str, available_now: bool = True) -> StreamingQuery:
    """Drop re-sent copies from the feed; write each distinct record once."""
    return _sink(distinct_records(source), target, checkpoint, available_now)


def night_alert_stream(source: DataFrame, checkpoint: str, target: str, available_now: bool = True) -> StreamingQuery:
    """One alert per distinct record whose UTC hour is 0 to 5.

    Copies of a record share its time, so only records of the night need to be
    remembered, and of these only what an alert tells.
    """
    micros = event_micros("time_seconds")
    night = source.where(hour_of_day(micros).between(0, 5))
    first = distinct_records(night, ["txn_id", "card_ref", "time_seconds", "amount"])
    alerts = first.select("txn_id", "card_ref", micros_to_timestamp(micros).alias("transaction_ts"), "amount")
    return _sink(alerts, target, checkpoint, available_now)


def request_dedup_stream(source: DataFrame, checkpoint: str, target: str, available_now: bool = True) -> StreamingQuery:
    """Pass each request on once: its earliest arrival; replays and resubmissions are dropped."""
    first = first_occurrences(source, F.col("request_id").cast("string"), ["received_at"])
    return _sink(first, target, checkpoint, available_now)
