"""Summaries that answer many questions at once: all subtotals, stored daily sketches, and profiles of free-form fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lower bounds of the amount bands.
AMOUNT_BANDS = [0, 1, 10, 100, 1000, 10000]

CUBE = ["date", "transaction_hour", "is_night_transaction", "amount_band"]


def amount_band(amount: str) -> Column:
    """The largest band bound that is at most the amount; NULL for negative or missing amounts."""
    band = F.lit(None).cast("int")
    for bound in AMOUNT_BANDS:
        band = F.when(F.col(amount) >= bound, bound).otherwise(band)
    return band


def fraud_cube(clean: DataFrame) -> DataFrame:
    """Volume, frauds, their cost and distinct cards for every combination of date, hour, night and amount band.

    ``grouped_by`` names the dimensions of a row's subtotal, so a NULL that was
    summed up and a NULL in the data stay apart.  Rows are first summed per
    cell and card, so the cube's copies are made of those sums.
    """
    rows = clean.select(
        F.to_date("transaction_ts").alias("date"), "transaction_hour", "is_night_transaction", amount_band("amount").alias("amount_band"), "card_id", "class", "amount"
    )
    fraud = F.col("class") == 1
    cells = rows.groupBy(*CUBE, "card_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(fraud).alias("frauds"), F.sum(F.when(fraud, F.col("amount").cast("decimal(38,6)"))).alias("cost")
    )
    totals = cells.cube(*CUBE).agg(
        F.grouping_id(*CUBE).alias("left_out"),
        F.sum("n").alias("total_transactions"),
        F.sum("frauds").alias("fraud_transactions"),
        F.coalesce(F.sum("cost").cast("double"), F.lit(0.0)).alias("fraud_amount"),
        F.count_distinct("card_id").alias("cards"),
    )
    bits = [F.when(F.col("left_out").bitwiseAND(1 << (len(CUBE) - 1 - i)) == 0, F.lit(c)) for i, c in enumerate(CUBE)]
    rate = F.col("fraud_transactions") / F.col("total_transactions")
    return totals.select(F.concat_ws(",", *bits).alias("grouped_by"), *CUBE, "total_transactions", "fraud_transactions", rate.alias("fraud_rate"), "fraud_amount", "cards")


def daily_summaries(timed: DataFrame, card_bits: int = 14, amount_size: int = 1000) -> DataFrame:
    """One row per date: transactions, a sketch of its distinct cards and one of its amounts.

    ``timed`` holds date, card_ref and amount.  Sketches of several days merge
    into that of the period.  2 ** ``card_bits`` registers estimate distinct
    cards within about 0.7% (one standard error); ``amount_size`` bounds the
    rank error of percentiles, to about 0.3% at 1000.
    """
    return timed.groupBy("date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count("amount").alias("amounts"),
        F.hll_sketch_agg("card_ref", card_bits).alias("cards"),
        F.kll_sketch_agg_double("amount", amount_size).alias("amount_sketch"),
    )


def period_estimates(summaries: DataFrame, lengths: list[int]) -> DataFrame:
    """Activity in the ``lengths`` days up to each date, from :func:`daily_summaries` alone."""
    dates = summaries.select(F.col("date").alias("end_date"))
    periods = dates.select("end_date", F.explode(F.array(*map(F.lit, lengths))).alias("days"))
    # A day belongs to the periods that end on it or up to days - 1 later.
    member = periods.select("*", F.explode(F.sequence(F.date_sub("end_date", F.col("days") - 1), F.col("end_date"))).alias("date"))
    merged = member.join(summaries, "date").groupBy("end_date", "days").agg(
        F.sum("transactions").alias("transactions"),
        F.sum("amounts").alias("amounts"),
        F.hll_sketch_estimate(F.hll_union_agg("cards")).cast("double").alias("distinct_cards"),
        F.kll_merge_agg_double(F.when(F.col("amounts") > 0, F.col("amount_sketch"))).alias("sketch"),
    )
    observed = [F.when(F.col("amounts") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name) for name, q in (("median_amount", 0.5), ("p95_amount", 0.95))]
    return merged.select("end_date", "days", "transactions", "distinct_cards", *observed)


def _whole_json(text: Column) -> Column:
    """The text as a variant; NULL unless all of it is one JSON value.

    The parser stops after the first value.  Inside an array and inside an
    object, whatever follows a value is an error in one of them at least.
    """
    within = [F.try_parse_json(F.concat(F.lit(a), text, F.lit(b))) for a, b in (("[", "]"), ('{"a":', "}"))]
    return F.when(within[0].isNotNull() & within[1].isNotNull(), F.try_parse_json(text))


def property_profile(events: DataFrame, column: str = "props") -> DataFrame:
    """Which top-level properties the JSON objects in a text column have, by type, and how many texts are no object.

    Names are compared exactly and come from the data.  Rows without an object
    count under property NULL: missing (NULL), broken (no JSON) or other (JSON,
    but no object).
    """
    counted = events.groupBy(column).count().withColumn("json", _whole_json(F.col(column)))
    kind = F.schema_of_variant("json")
    no_object = (
        counted.select(F.when(F.col(column).isNull(), "missing").when(F.col("json").isNull(), "broken").when(~kind.startswith("OBJECT"), "other").alias("value_type"), "count")
        .where("value_type is not null")
        .groupBy("value_type")
        .agg(F.sum("count").alias("event_rows"))
    )
    objects = counted.where(kind.startswith("OBJECT"))
    fields = objects.lateralJoin(objects.sparkSession.tvf.variant_explode(F.col("json").outer())).select("key", "value", "count")
    found = F.schema_of_variant("value")
    names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    value_type = F.when(found.startswith("ARRAY"), "array").when(found.startswith("OBJECT"), "object")
    for spark_name, name in names.items():
        value_type = value_type.when(found == spark_name, name)
    typed = fields.select(F.col("key").alias("property"), value_type.otherwise("number").alias("value_type"), "value", "count")
    number = F.when(F.col("value_type") == "number", F.try_variant_get("value", "$", "double"))
    profile = typed.groupBy("property", "value_type").agg(F.sum("count").alias("event_rows"), F.min(number).alias("min_number"), F.max(number).alias("max_number"))
    none = F.lit(None)
    rest = no_object.select(none.cast("string").alias("property"), "value_type", "event_rows", none.cast("double").alias("min_number"), none.cast("double").alias("max_number"))
    return profile.unionByName(rest)


def table_changes(old: DataFrame, new: DataFrame, key: str = "id", tolerance: float = 1e-9) -> DataFrame:
    """Rows that only one of two versions of a table has, or that differ, with the columns that do.

    Doubles may differ by ``tolerance`` times the larger of 1 and their size;
    NULL equals NULL.  ``key`` must be unique in each version.
    """
    columns = [c for c in new.columns if c != key]
    types = dict(new.dtypes)

    def differs(c: str) -> Column:
        a, b = F.col(f"old.{c}"), F.col(f"new.{c}")
        same = a.eqNullSafe(b)
        if types[c] in ("double", "float"):
            same = same | F.coalesce(F.abs(a - b) <= tolerance * F.greatest(F.lit(1.0), F.abs(a), F.abs(b)), F.lit(False))
        return ~same

    both = old.select(key, F.struct(*columns).alias("old")).join(new.select(key, F.struct(*columns).alias("new")), key, "full")
    changed = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in columns]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(changed) > 0, "changed")
    found = both.select(key, change.alias("change"), changed.alias("changed_columns")).where("change is not null")
    return found.withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")))
