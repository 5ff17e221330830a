"""Per-row features, synthetic card assignment and rolling per-card features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import (
    card_label,
    event_micros,
    hour_of_day,
    is_night,
    log_amount,
    micros_to_timestamp,
    plain_decimal_text,
    utc_date,
)
from cardrisk.operators.ranking import global_row_number, keyed_running_totals
from cardrisk.schema import N_CARDS, PRIOR_GAP, WINDOW_7D, WINDOW_24H

TWO_32 = 4294967296


def row_features(
    df: DataFrame,
    seconds: str = "time_seconds",
    amount: str = "amount",
    keep_micros: bool = False,
) -> DataFrame:
    """Add transaction_ts, transaction_hour, is_night_transaction,
    transaction_amount_log and transaction_date (all UTC).

    ``_ts_micros`` (microseconds since 1970) is kept when ``keep_micros`` is set,
    for the rolling windows.
    """
    out = (
        df.withColumn("_ts_micros", event_micros(seconds))
        .withColumn("transaction_ts", micros_to_timestamp("_ts_micros"))
        .withColumn("transaction_hour", hour_of_day("_ts_micros"))
        .withColumn("is_night_transaction", is_night("transaction_hour"))
        .withColumn("transaction_amount_log", log_amount(amount))
        .withColumn("transaction_date", utc_date("_ts_micros"))
    )
    return out if keep_micros else out.drop("_ts_micros")


def card_hash(seconds: str = "time_seconds", amount: str = "amount"):
    """Lower-case hex MD5 of '<time>|<amount>' in shortest plain decimal text.

    NULL when the time is NULL (concat propagates NULL).
    """
    return F.md5(F.concat(plain_decimal_text(seconds), F.lit("|"), plain_decimal_text(amount)))


def assign_card_bucket(
    df: DataFrame,
    n_cards: int = N_CARDS,
    id_col: str = "txn_id",
    seconds: str = "time_seconds",
    amount: str = "amount",
) -> DataFrame:
    """Deal rows round-robin into ``n_cards`` synthetic cards by hash rank.

    Rows are ranked by the MD5 of time and amount (NULL last, equal hashes by
    id); card_bucket = (rank - 1) mod n_cards and card_id = 'card_' + the
    bucket padded to 4 digits.  Bucket sizes differ by at most one.  The rank
    is a balanced distributed rank, never a single-task window.
    """
    hashed = df.withColumn("_card_hash", card_hash(seconds, amount))
    ranked = global_row_number(
        hashed, [F.col("_card_hash").asc_nulls_last(), F.col(id_col).asc()], out="_card_rank"
    )
    return (
        ranked.withColumn("card_bucket", F.pmod(F.col("_card_rank") - 1, F.lit(n_cards)).cast("int"))
        .withColumn("card_id", card_label("card_bucket"))
        .drop("_card_hash", "_card_rank")
    )


# Probe kinds: a probe ordered before equal-time rows counts rows strictly
# earlier; one ordered after them counts rows up to and including that time.
_BEFORE, _ROW, _AFTER = 0, 1, 2


def _amount_lanes(amount: str) -> list[Column]:
    """Whether there is an amount, and its micro-units as two integers whose sums can't overflow."""
    micro_units = (F.col(amount).cast("decimal(38,6)") * F.lit(1_000_000)).cast("long")
    return [
        F.when(F.col(amount).isNotNull(), 1).otherwise(0).cast("long").alias("_w_amt"),
        F.coalesce(F.shiftright(micro_units, 32), F.lit(0).cast("long")).alias("_hi"),
        F.coalesce(micro_units.bitwiseAND(F.lit(TWO_32 - 1)), F.lit(0).cast("long")).alias("_lo"),
    ]


def _mean_amount(micro_units: Column, n: Column) -> Column:
    """The mean of ``n`` amounts with the sum ``micro_units``; 0.0 without any."""
    total = (micro_units.cast("decimal(38,0)") * F.lit("0.000001").cast("decimal(7,6)")).cast("decimal(38,6)").cast("double")
    return F.when(n > 0, total / n.cast("double")).otherwise(F.lit(0.0))


def rolling_card_features(
    df: DataFrame,
    key: str,
    micros: str = "_ts_micros",
    amount: str = "amount",
    id_col: str = "txn_id",
    count_span: int = WINDOW_24H,
    mean_span: int = WINDOW_7D,
    mean_gap: int = PRIOR_GAP,
    count_out: str = "txn_count_24h",
    mean_out: str = "avg_amount_prior_7d",
) -> DataFrame:
    """Trailing count and prior mean amount per key, for every row.

    Returns (id_col, key, count_out, mean_out) for every input row.

    * ``count_out``: the key's rows with time in [t - count_span, t], the row
      itself and same-time rows included.
    * ``mean_out``: mean non-NULL amount of the key's rows with time in
      [t - mean_span, t - mean_gap], or 0.0 when there are none.
    * The key's rows with NULL time form one frame of their own: each gets the
      number of those rows and their mean amount, itself included.
    * Rows with a NULL key get NULL features.

    Both frames are differences of running totals, evaluated at probe points
    inserted into one balanced sort by (key, time) - so a hot key is split
    over many tasks and each row costs O(log n), not O(frame size).  Amount
    sums are exact (decimal micro-units carried as two integer lanes).
    """
    base = df.select(
        F.col(id_col).alias("_id"),
        F.col(key).alias("_key"),
        F.col(micros).alias("_t"),
        F.col(amount).alias("_amt"),
    )
    timed = base.where(F.col("_key").isNotNull() & F.col("_t").isNotNull()).select("_id", "_key", "_t", *_amount_lanes("_amt"))

    def event(t, kind, probe, real):
        one = F.lit(1 if real else 0).cast("long")
        return F.struct(
            t.alias("t"),
            F.lit(kind).alias("kind"),
            F.lit(probe).alias("probe"),
            one.alias("w_all"),
            (F.col("_w_amt") if real else F.lit(0).cast("long")).alias("w_amt"),
            (F.col("_hi") if real else F.lit(0).cast("long")).alias("hi"),
            (F.col("_lo") if real else F.lit(0).cast("long")).alias("lo"),
        )

    t = F.col("_t")
    events = timed.select(
        "_id",
        "_key",
        F.explode(
            F.array(
                event(t, _ROW, 0, True),
                event(t, _AFTER, 1, False),
                event(t - F.lit(count_span), _BEFORE, 2, False),
                event(t - F.lit(mean_gap), _AFTER, 3, False),
                event(t - F.lit(mean_span), _BEFORE, 4, False),
            )
        ).alias("e"),
    ).select("_id", "_key", "e.*")

    totals = keyed_running_totals(
        events,
        key="_key",
        order=["t", "kind", "_id", "probe"],
        values=["w_all", "w_amt", "hi", "lo"],
    ).where(F.col("probe") > 0)

    def at(probe: int, v: str):
        return F.sum(F.when(F.col("probe") == probe, F.col(f"before_{v}")))

    pivot = totals.groupBy("_id", "_key").agg(
        (at(1, "w_all") - at(2, "w_all")).alias("_count"),
        (at(3, "w_amt") - at(4, "w_amt")).alias("_n_amt"),
        (
            (at(3, "hi") - at(4, "hi")) * F.lit(TWO_32).cast("decimal(38,0)") + (at(3, "lo") - at(4, "lo"))
        ).alias("_units"),
    )
    timed_out = pivot.select(
        F.col("_id"),
        F.col("_key"),
        F.col("_count").cast("long").alias(count_out),
        _mean_amount(F.col("_units"), F.col("_n_amt")).alias(mean_out),
    )

    # Rows without time: one frame per key, aggregated map-side first.
    untimed = base.where(F.col("_key").isNotNull() & F.col("_t").isNull())
    untimed_stats = untimed.groupBy("_key").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.sum(F.col("_amt").cast("decimal(38,6)")).alias("_sum"),
        F.count("_amt").alias("_n_amt"),
    )
    untimed_out = untimed.join(untimed_stats, "_key").select(
        F.col("_id"),
        F.col("_key"),
        F.col("_cnt").cast("long").alias(count_out),
        F.when(F.col("_n_amt") > 0, F.col("_sum").cast("double") / F.col("_n_amt").cast("double"))
        .otherwise(F.lit(0.0))
        .alias(mean_out),
    )

    keyless = base.where(F.col("_key").isNull()).select(
        F.col("_id"), F.col("_key"), F.lit(None).cast("long").alias(count_out), F.lit(None).cast("double").alias(mean_out)
    )
    return (
        timed_out.unionByName(untimed_out)
        .unionByName(keyless)
        .withColumnRenamed("_id", id_col)
        .withColumnRenamed("_key", key)
    )


def rolling_features_of_even_keys(
    df: DataFrame,
    key: str,
    micros: str = "_ts_micros",
    amount: str = "amount",
    id_col: str = "txn_id",
    count_span: int = WINDOW_24H,
    mean_span: int = WINDOW_7D,
    mean_gap: int = PRIOR_GAP,
    count_out: str = "txn_count_24h",
    mean_out: str = "avg_amount_prior_7d",
) -> DataFrame:
    """The result of :func:`rolling_card_features` for keys that share the rows evenly and are never NULL.

    No key is large here, so each one's rows come together in a task, once,
    where both frames are found by binary search in the sorted times.
    """
    rows = df.select(F.col(id_col), F.col(key), F.col(micros).alias("_t"), *_amount_lanes(amount))
    kept = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in (id_col, key))

    def frames(table: pa.Table) -> pa.Table:
        known = table["_t"].is_valid().to_numpy()
        t = table["_t"].fill_null(0).to_numpy()
        amounts = np.stack([table[c].to_numpy() for c in ("_w_amt", "_hi", "_lo")])
        # Rows without time are one frame of their own.
        counts = np.full(len(t), np.count_nonzero(~known))
        sums = np.repeat(amounts[:, ~known].sum(axis=1, keepdims=True), len(t), axis=1)
        at = np.flatnonzero(known)
        at = at[np.argsort(t[at], kind="stable")]
        t = t[at]
        so_far = np.pad(np.cumsum(amounts[:, at], axis=1), ((0, 0), (1, 0)))
        counts[at] = np.searchsorted(t, t, "right") - np.searchsorted(t, t - count_span, "left")
        sums[:, at] = so_far[:, np.searchsorted(t, t - mean_gap, "right")] - so_far[:, np.searchsorted(t, t - mean_span, "left")]
        return pa.table({id_col: table[id_col], key: table[key], count_out: counts, "_w_amt": sums[0], "_hi": sums[1], "_lo": sums[2]})

    found = rows.groupBy(key).applyInArrow(frames, f"{kept}, `{count_out}` long, _w_amt long, _hi long, _lo long")
    micro_units = F.col("_hi").cast("decimal(20,0)") * F.lit(TWO_32).cast("decimal(10,0)") + F.col("_lo")
    return found.select(id_col, key, count_out, _mean_amount(micro_units, F.col("_w_amt")).alias(mean_out))
