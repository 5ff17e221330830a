"""Looking back from a payment: the one before it, the last ten, and equal amounts within the hour.

One card or one amount can hold a large share of all rows, so nothing here sorts
a whole card in one task or pairs up its rows.  Places and counts come from
balanced running totals (``ranking``); what remains are equal joins on them and
windows over short blocks of a card's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.operators.ranking import keyed_running_totals
from cardrisk.schema import MICROS_PER_HOUR

BLOCK_ROWS = 10_000


def in_blocks(rows: DataFrame, key: str, order: list[str], reach: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Number each key's rows and deal them into blocks for windows that look back ``reach`` rows.

    Adds ``place`` (from 0, in ``order``), ``block`` and ``guest``.  A block's
    last rows also come as guests in the next one, so a window over
    (key, block) by place sees all it needs; drop the guests after it.
    (key, order) must be unique, and key and order must not be NULL.
    """
    placed = keyed_running_totals(rows.withColumn("_one", F.lit(1).cast("long")), key, order, ["_one"], prefix="_place")
    placed = placed.withColumn("place", F.col("_place_one").cast("long")).drop("_one", "_place_one")
    block = F.floor(F.col("place") / block_rows)
    last = F.col("place") % block_rows >= block_rows - reach
    own, next_one = F.struct(block.alias("block"), F.lit(False).alias("guest")), F.struct((block + 1).alias("block"), F.lit(True).alias("guest"))
    return placed.withColumn("_dealt", F.explode(F.when(last, F.array(own, next_one)).otherwise(F.array(own)))).select(*rows.columns, "place", "_dealt.*")


def sequence_features(payments: DataFrame, last: int = 10) -> DataFrame:
    """Per payment: the card's payments before it, the pause since the last one and the mean of the ``last`` before it.

    ``payments`` holds txn_id, card_ref, _ts_micros (neither NULL) and amount.
    Payments at the same time are ordered by txn_id.
    """
    rows = payments.select("txn_id", "card_ref", "_ts_micros", "amount")
    block = Window.partitionBy("card_ref", "block").orderBy("place")
    before = block.rowsBetween(-last, -1)
    seen = in_blocks(rows, "card_ref", ["_ts_micros", "txn_id"], last).select(
        "txn_id",
        "card_ref",
        F.timestamp_micros("_ts_micros").alias("transaction_ts"),
        F.col("place").alias("prior_payments"),
        ((F.col("_ts_micros") - F.lag("_ts_micros").over(block)) / 1e6).alias("seconds_since_previous"),
        F.coalesce(
            F.try_divide(F.sum(F.col("amount").cast("decimal(38,6)")).over(before).cast("double"), F.count("amount").over(before).cast("double")), F.lit(0.0)
        ).alias(f"avg_amount_prior_{last}"),
        "guest",
    )
    return seen.where("not guest").drop("guest")


def previous_payment(requests: DataFrame, history: DataFrame) -> DataFrame:
    """request_id and the last payment of its card strictly before it, for requests that have one.

    Both sides hold card_ref and _ts_micros; requests request_id, history
    txn_id, amount and class.  Counting how many of the card's payments lie
    before a request tells the place of the last one, so an equal join on card
    and place finds it.  Of payments at the same time the highest txn_id counts.
    """

    def events(side: DataFrame, id_col: str, payment: int) -> DataFrame:
        rows = side.where("card_ref is not null and _ts_micros is not null")
        return rows.select(F.col(id_col).alias("id"), "card_ref", "_ts_micros", F.lit(payment).cast("long").alias("payment"))

    # At the same time requests come first, so that they don't count that moment's payments.
    both = events(history, "txn_id", 1).unionByName(events(requests, "request_id", 0))
    counted = keyed_running_totals(both, "card_ref", ["_ts_micros", "payment", "id"], ["payment"])
    payments = counted.where("payment = 1").select("card_ref", F.col("before_payment").alias("place"), F.col("id").alias("txn_id"))
    asked = counted.where("payment = 0 and before_payment > 0").select("card_ref", (F.col("before_payment") - 1).cast("decimal(38,0)").alias("place"), F.col("id").alias("request_id"))
    found = asked.join(payments, ["card_ref", "place"]).select("request_id", "txn_id")
    return found.join(history.select("txn_id", "_ts_micros", "amount", "class"), "txn_id").select(
        "request_id", F.col("txn_id").alias("previous_txn_id"), F.col("_ts_micros").alias("previous_micros"), F.col("amount").alias("previous_amount"), F.col("class").alias("previous_class")
    )


def _text_key(*parts: str | Column) -> Column:
    return F.concat_ws("|", *[(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts])


def same_amount_signals(payments: DataFrame, span: int = MICROS_PER_HOUR) -> DataFrame:
    """Per fraud: payments of the same amount by other cards within ``span`` before it, and their cards.

    ``payments`` holds txn_id, card_ref, _ts_micros, amount and class, times and
    amounts not NULL.  Returns txn_id and the counts same_amount_payments,
    same_amount_cards and same_amount_fraud_cards.

    No payments are paired.  Cards in a window are those seen by its end less
    those that paused through it: a card pauses from ``span`` after a payment
    until its next one.  Both are running totals over an amount's payments.
    """
    frauds = payments.where("class = 1")
    rows = payments.join(frauds.select("amount").distinct(), "amount", "left_semi")
    # Every payment counts among all, frauds also among the frauds.
    kinds = F.explode(F.when(F.col("class") == 1, F.array(F.lit("all"), F.lit("fraud"))).otherwise(F.array(F.lit("all"))))
    group = _text_key("amount", "kind")
    carded = rows.where("card_ref is not null").withColumn("kind", kinds).select("txn_id", "card_ref", "_ts_micros", group.alias("group"))
    backwards = carded.withColumns({"key": _text_key("group", "card_ref"), "_back": -F.col("_ts_micros"), "_back_id": -F.col("txn_id")})
    block = Window.partitionBy("key", "block").orderBy("place")
    following = in_blocks(backwards, "key", ["_back", "_back_id"], 1).withColumn("next", F.lag("_ts_micros").over(block)).where("not guest")
    earlier = in_blocks(backwards.select("txn_id", "group", "key", "_ts_micros"), "key", ["_ts_micros", "txn_id"], 0)
    firsts = earlier.where("place = 0").select("txn_id", "group", "_ts_micros")

    def event(rows: DataFrame, t: Column, phase: int, **values: int) -> DataFrame:
        counts = [F.lit(values.get(c, 0)).cast("long").alias(c) for c in ("paid", "new", "paused", "probe")]
        return rows.select("group", "txn_id", t.alias("t"), F.lit(phase).alias("phase"), *counts)

    t, paused = F.col("_ts_micros"), following.where(F.col("next").isNull() | (F.col("next") > F.col("_ts_micros") + span))
    asked = frauds.withColumn("kind", F.explode(F.array(F.lit("all"), F.lit("fraud")))).select("txn_id", "_ts_micros", group.alias("group"))
    events = [
        event(asked, t - span, 0, probe=1),
        event(carded, t, 1, paid=1),
        event(firsts, t, 2, new=1),
        event(paused.where("next is not null"), F.col("next"), 3, paused=-1),
        event(asked, t, 4, probe=2),
        event(paused, t + span, 5, paused=1),
    ]
    everything = events[0]
    for e in events[1:]:
        everything = everything.unionByName(e)
    totals = keyed_running_totals(everything, "group", ["t", "phase", "txn_id"], ["paid", "new", "paused"]).where("probe > 0")

    def at(kind: str, probe: int, value: str) -> Column:
        return F.sum(F.when(F.col("group").endswith(kind) & (F.col("probe") == probe), F.col(f"before_{value}"))).cast("long")

    counts = totals.groupBy("txn_id").agg(
        (at("all", 2, "paid") - at("all", 1, "paid")).alias("payments"),
        (at("all", 2, "new") - at("all", 2, "paused")).alias("cards"),
        (at("fraud", 2, "new") - at("fraud", 2, "paused")).alias("fraud_cards"),
    )
    own = _own_payments(rows, frauds, span)
    # The fraud itself is in its window, so its own card is always among the cards.
    return counts.join(own, "txn_id", "left").select(
        "txn_id",
        (F.col("payments") - F.coalesce("own", F.lit(0))).alias("same_amount_payments"),
        (F.col("cards") - F.when(F.col("own").isNull(), 0).otherwise(1)).alias("same_amount_cards"),
        (F.col("fraud_cards") - F.when(F.col("own").isNull(), 0).otherwise(1)).alias("same_amount_fraud_cards"),
    )


def _own_payments(rows: DataFrame, frauds: DataFrame, span: int) -> DataFrame:
    """How many payments of the same amount a fraud's own card made within ``span`` before it, itself included."""
    own = rows.where("card_ref is not null").select("txn_id", "_ts_micros", _text_key("amount", "card_ref").alias("key"))
    asked = frauds.where("card_ref is not null").select("txn_id", "_ts_micros", _text_key("amount", "card_ref").alias("key"))

    def event(rows: DataFrame, t: Column, phase: int, paid: int) -> DataFrame:
        return rows.select("key", "txn_id", t.alias("t"), F.lit(phase).alias("phase"), F.lit(paid).cast("long").alias("paid"))

    t = F.col("_ts_micros")
    events = event(asked, t - span, 0, 0).unionByName(event(own, t, 1, 1)).unionByName(event(asked, t, 2, 0))
    totals = keyed_running_totals(events, "key", ["t", "phase", "txn_id"], ["paid"]).where("phase != 1")
    signed = F.when(F.col("phase") == 2, F.col("before_paid")).otherwise(-F.col("before_paid"))
    return totals.groupBy("txn_id").agg(F.sum(signed).cast("long").alias("own"))
