"""Operators on small hand-built rows, including odd ones (NULLs, ties, copies)."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardrisk.operators import reports as R
from cardrisk.operators.cleaning import dedup_keep_first, default_label, impute_median
from cardrisk.operators.features import assign_card_bucket, rolling_card_features, rolling_features_of_even_keys, row_features
from cardrisk.operators.ranking import global_row_number, keyed_running_totals
from cardrisk.operators.selection import exact_lower_medians, kth_smallest
from cardrisk.schema import COMPONENTS, EXPORT_FIELDS, RAW_SCHEMA


def raw_rows(spark, rows):
    """Raw-table rows from (txn_id, time_seconds, amount, class, card_ref) tuples; v columns 0."""
    full = []
    for txn_id, t, amount, label, card in rows:
        full.append(
            (txn_id, t, *([0.0] * 28), amount, label, card, "inbound/test.csv", dt.datetime(2013, 2, 1))
        )
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_dedup_then_impute_uses_medians_of_distinct_records(spark):
    raw = raw_rows(
        spark,
        [
            (1, 0.0, 10.0, 0, "a"),
            (2, 1.0, 40.0, 0, "a"),
            (3, 1.0, 40.0, 0, "b"),  # copy of 2 (card is not compared)
            (4, 1.0, 40.0, 1, "a"),  # label differs: kept
            (5, 2.0, None, None, "a"),
            (6, 2.0, None, None, "a"),  # NULLs compare equal: copy of 5
            (7, 2.0, 20.0, 0, "a"),
        ],
    )
    dedup = dedup_keep_first(raw)
    assert sorted(r.txn_id for r in dedup.collect()) == [1, 2, 4, 5, 7]
    medians = exact_lower_medians(dedup, ["amount"])
    assert medians["amount"] == 20.0
    filled = default_label(impute_median(dedup, medians, ["amount"]))
    got = {r.txn_id: (r.amount, r["class"]) for r in filled.collect()}
    assert got[5] == (20.0, 0)
    assert got[7] == (20.0, 0)
    # Idempotent: deduplicating the output changes nothing.
    assert dedup_keep_first(dedup).count() == dedup.count()


@pytest.mark.parametrize(
    "values,expected",
    [([1, 2, 3, 4], 2), ([10, 20, 40, 40], 20), ([5], 5), ([3, None, 1, 2], 2), ([None, None], None)],
)
def test_lower_median(spark, values, expected):
    df = spark.createDataFrame([(v if v is None else float(v),) for v in values], "x double")
    assert exact_lower_medians(df, ["x"])["x"] == expected


def test_kth_smallest_matches_sorting_with_many_ties(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(size=3000), np.ones(2000), np.zeros(1500), -np.ones(10)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(7)
    ordered = np.sort(values)
    for k in [1, 500, 3255, 4000, len(values)]:
        got = kth_smallest(df, {"x": F.col("x")}, ranks={"x": k}, accuracy=100, max_candidates=50)
        assert got["x"] == ordered[k - 1]


def test_time_features_are_utc(spark):
    df = spark.createDataFrame([(0.5,), (21599.0,), (21600.0,), (86399.0,), (86400.0,), (None,)], "time_seconds double")
    out = row_features(df.withColumn("amount", F.lit(1.0))).orderBy(F.col("time_seconds").asc_nulls_last()).collect()
    assert [r.transaction_hour for r in out] == [0, 5, 6, 23, 0, None]
    assert [r.is_night_transaction for r in out] == [True, True, False, False, True, False]
    assert out[0].transaction_ts == dt.datetime(2013, 1, 1, 0, 0, 0, 500000)
    assert out[4].transaction_date == dt.date(2013, 1, 2)


def test_log_amount_undefined_at_or_below_minus_one(spark):
    df = spark.createDataFrame([(0.0, -1.0), (0.0, -1.5), (0.0, 0.0), (0.0, None)], "time_seconds double, amount double")
    logs = [r.transaction_amount_log for r in row_features(df).collect()]
    assert logs[0] is None and logs[1] is None and logs[2] == 0.0 and logs[3] is None


@pytest.mark.parametrize("n_cards,expected", [(2000, [2, 1, 3, 0, 4]), (2, [0, 1, 1, 0, 0])])
def test_card_assignment_by_hash_rank(spark, n_cards, expected):
    df = spark.createDataFrame(
        [(1, 0.0, 10.0), (2, 1.0, 20.5), (3, 2.0, 0.0), (4, 3.0, 149.62), (5, 4.0, 100.0)],
        "txn_id long, time_seconds double, amount double",
    )
    out = assign_card_bucket(df, n_cards=n_cards).orderBy("txn_id").collect()
    assert [r.card_bucket for r in out] == expected
    assert out[0].card_id == f"card_{expected[0]:04d}"


def test_card_buckets_differ_by_at_most_one(spark):
    df = spark.range(1, 1001).select(
        F.col("id").alias("txn_id"),
        F.when(F.col("id") % 50 == 0, F.lit(None)).otherwise((F.col("id") % 37).cast("double")).alias("time_seconds"),
        (F.col("id") % 11).cast("double").alias("amount"),
    )
    sizes = [r["count"] for r in assign_card_bucket(df, n_cards=7).groupBy("card_bucket").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 1000


def test_rolling_frames_on_one_card(spark):
    rows = [
        (1, 0.0, 10.0), (2, 0.0, 20.0), (3, 0.5, 30.0), (4, 1.0, 40.0), (5, 86400.0, 50.0),
        (6, 86401.0, 60.0), (7, 604800.0, 70.0), (8, 604801.0, 80.0), (9, None, 90.0), (10, None, 110.0),
    ]
    df = spark.createDataFrame([(i, "c", t, a) for i, t, a in rows], "txn_id long, card string, time_seconds double, amount double")
    timed = row_features(df, keep_micros=True)
    out = {r.txn_id: r for r in rolling_card_features(timed, key="card").collect()}
    assert [out[i].txn_count_24h for i in range(1, 11)] == [2, 2, 3, 4, 5, 3, 1, 2, 2, 2]
    assert [out[i].avg_amount_prior_7d for i in range(1, 11)] == [0.0, 0.0, 0.0, 15.0, 25.0, 30.0, 35.0, 55.0, 100.0, 100.0]


def test_rolling_features_match_window_brute_force_under_skew(spark):
    rng = np.random.default_rng(7)
    n = 4000
    cards = np.where(rng.random(n) < 0.4, "fleet", np.array([f"c{i}" for i in rng.integers(0, 30, n)]))
    times = rng.integers(0, 20 * 86400, n).astype(float)
    times[rng.random(n) < 0.02] = np.nan
    amounts = np.round(rng.normal(50, 30, n), 2)
    rows = [
        (i, None if rng.random() < 0.01 else str(c), None if np.isnan(t) else float(t), float(a))
        for i, (c, t, a) in enumerate(zip(cards, times, amounts))
    ]
    df = spark.createDataFrame(rows, "txn_id long, card string, time_seconds double, amount double").repartition(5)
    timed = row_features(df, keep_micros=True)
    got = rolling_card_features(timed, key="card").toPandas().set_index("txn_id").sort_index()
    pdf = pd.DataFrame(rows, columns=["txn_id", "card", "t", "amount"]).set_index("txn_id")
    for i, r in pdf.iterrows():
        if r.card is None:
            assert pd.isna(got.loc[i, "txn_count_24h"])
            continue
        same = pdf[pdf.card == r.card]
        if pd.isna(r.t):
            frame = same[same.t.isna()]
            count, prior = len(frame), frame.amount
        else:
            count = int(((same.t >= r.t - 86400) & (same.t <= r.t)).sum())
            prior = same[(same.t >= r.t - 7 * 86400) & (same.t <= r.t - 1)].amount
        assert got.loc[i, "txn_count_24h"] == count
        expected = prior.mean() if len(prior) else 0.0
        assert got.loc[i, "avg_amount_prior_7d"] == pytest.approx(expected, rel=1e-12, abs=1e-9)


def test_global_row_number_matches_window(spark):
    df = spark.range(0, 3000).select("id", (F.col("id") % 17).alias("x")).repartition(6)
    ours = global_row_number(df, [F.col("x").desc(), "id"], out="rn")
    ref = df.withColumn("rn2", F.row_number().over(Window.orderBy(F.col("x").desc(), "id")))
    assert ours.join(ref, "id").where(F.col("rn") != F.col("rn2")).count() == 0


def test_keyed_running_totals_match_window_with_hot_key(spark):
    df = spark.range(0, 6000).select(
        "id",
        F.when(F.col("id") % 3 != 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 23).cast("string"))).alias("key"),
        (F.col("id") % 7 - 3).alias("x"),
    )
    ours = keyed_running_totals(df, "key", ["id"], ["x"], num_partitions=9)
    w = Window.partitionBy("key").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    ref = df.select("id", F.coalesce(F.sum("x").over(w), F.lit(0)).alias("ref"))
    assert ours.join(ref, "id").where(F.col("before_x") != F.col("ref")).count() == 0


def test_summaries_peaks_and_risk(spark):
    rows = [
        ("A", "2013-01-01 02:00:00", 1), ("B", "2013-01-01 04:00:00", 1), ("B", "2013-01-01 04:10:00", 0),
        ("A", "2013-01-02 02:00:00", 0), ("A", "2013-01-02 02:30:00", 0), ("C", "2013-01-02 02:40:00", 0),
    ]
    df = spark.createDataFrame(rows, "card_id string, ts string, class int").select(
        "card_id",
        F.to_timestamp("ts").alias("transaction_ts"),
        F.hour(F.to_timestamp("ts")).alias("transaction_hour"),
        "class",
        F.lit(1.0).alias("amount"),
    )
    assert R.peak_fraud_hour(R.fraud_summary_by_hour(df)).first().peak_fraud_hour == 2
    assert R.peak_fraud_date(R.fraud_summary_by_day(df)).first().peak_fraud_date == "2013-01-01"
    profile = {r.transaction_hour: r.fraud_rate for r in R.hour_of_day_profile(df).collect()}
    assert profile == {2: 0.25, 4: 0.5}
    risky = {r.card_id: r.is_risky for r in R.fraud_summary_by_card(df).collect()}
    assert risky == {"A": 0, "B": 1, "C": 0}
    kpi = R.kpi_statistics(
        R.global_stats(df), R.unique_users(df), R.peak_fraud_hour(R.fraud_summary_by_hour(df)),
        R.peak_fraud_date(R.fraud_summary_by_day(df)),
    ).first()
    assert kpi.fraud_rate == 33.333 and kpi.unique_users == 3 and kpi.peak_fraud_hour == 2


def test_round_half_even_like_numpy(spark):
    from cardrisk.functions import round_half_even

    df = spark.createDataFrame([(0.125,), (1.015,), (2.5,)], "x double")
    got = [r.r for r in df.select(round_half_even("x", 2).alias("r")).collect()]
    assert got == [float(np.round(0.125, 2)), float(np.round(1.015, 2)), 2.5]


def test_model_input_violations_lists_each_reason(spark):
    cols = ["id", "transaction_ts", "card_id", "amount", "transaction_amount_log", *COMPONENTS]
    rows = [
        (1, None, "card_0001", 5.0, 1.0, *([0.0] * 28)),
        (2, dt.datetime(2013, 1, 1), "card_0002", -1.0, None, *([0.0] * 28)),
        (3, dt.datetime(2013, 1, 1), "card_0003", 1.0, 0.5, *([0.0] * 28)),
    ]
    schema = "id long, transaction_ts timestamp, card_id string, amount double, transaction_amount_log double, " + ", ".join(
        f"{c} double" for c in COMPONENTS
    )
    df = spark.createDataFrame(rows, schema).select(*cols)
    out = sorted((r.id, r.reason) for r in R.model_input_violations(df).collect())
    assert out == [(1, "null_time"), (2, "log_undefined")]


def test_export_fields_are_the_31_csv_columns():
    assert len(EXPORT_FIELDS) == 31 and EXPORT_FIELDS[0] == "time_seconds" and EXPORT_FIELDS[-1] == "class"


def test_running_totals_with_wide_shuffle_and_merged_partitions(spark):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        df = spark.range(0, 5000).select(
            "id",
            F.when(F.col("id") % 5 != 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 7).cast("string"))).alias("key"),
            (F.col("id") % 9 - 4).alias("x"),
        )
        ours = keyed_running_totals(df, "key", ["id"], ["x"])
        w = Window.partitionBy("key").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
        ref = df.select("id", F.coalesce(F.sum("x").over(w), F.lit(0)).alias("ref"))
        assert ours.join(ref, "id").where(F.col("before_x") != F.col("ref")).count() == 0
        ranked = global_row_number(df, ["key", F.col("id").desc()], out="rn")
        ref2 = df.withColumn("rn2", F.row_number().over(Window.orderBy("key", F.col("id").desc())))
        assert ranked.join(ref2, "id").where(F.col("rn") != F.col("rn2")).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_features_of_even_keys_equal_those_of_any_keys(spark):
    draw = np.random.default_rng(5)
    hour = 3_600_000_000
    rows = [(i, i % 7, None if i % 31 == 0 else int(draw.integers(0, 400)) * hour, None if i % 13 == 0 else round(float(draw.normal(0, 90)), 2)) for i in range(900)]
    df = spark.createDataFrame(rows, "txn_id long, card int, _ts_micros long, amount double").repartition(5)
    found, expected = (sorted(map(tuple, f(df, key="card").collect())) for f in (rolling_features_of_even_keys, rolling_card_features))
    assert found == expected and len(found) == 900


def test_rows_without_copies_are_not_shuffled(spark):
    wide = spark.range(3000).selectExpr("id as txn_id", "id div 2 + if(id > 20, id, 0) as k", "repeat(cast(id as string), 50) as note")
    kept = dedup_keep_first(wide, keys=["k"])
    assert kept.count() == wide.select("k").distinct().count()
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti, BuildRight" in plan and "SortMergeJoin" not in plan
