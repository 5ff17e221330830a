"""Jobs over payments in their order and over stored summaries, against plain SQL and small cases."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from cardrisk.operators.sequences import same_amount_signals, sequence_features
from cardrisk.operators.summaries import property_profile, table_changes
from cardrisk.plans import pattern_jobs
from cardrisk.plans import reference_sql as ref
from tests.conftest import assert_frames_match, duckdb_frame, spark_frame

CASES = [
    ("card_testing_signals", ref.CARD_TESTING_SIGNALS, ["txn_id"]),
    ("request_previous_payment", ref.REQUEST_PREVIOUS_PAYMENT, ["request_id"]),
    ("card_sequence_features", ref.CARD_SEQUENCE_FEATURES, ["txn_id"]),
    ("fraud_cube", ref.FRAUD_CUBE, ["grouped_by", "date", "transaction_hour", "is_night_transaction", "amount_band"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, folder, name, sql, keys):
    data_dir = os.path.join(os.path.dirname(sf001), folder)
    assert_frames_match(spark_frame(getattr(pattern_jobs, name)(spark, data_dir)), duckdb_frame(sql, data_dir), keys)


def test_one_card_with_half_of_all_payments(spark, monkeypatch):
    monkeypatch.setattr("cardrisk.operators.sequences.in_blocks.__defaults__", (20,))  # blocks of 20 rows, so that frames cross them
    draw = random.Random(1)
    rows = [(i, "hot" if draw.random() < 0.5 else f"c{draw.randrange(9)}", draw.randrange(300) * 1_000_000, draw.choice([None, 1.0, 2.5, 7.0])) for i in range(600)]
    found = {r.txn_id: r for r in sequence_features(spark.createDataFrame(rows, "txn_id long, card_ref string, _ts_micros long, amount double")).collect()}
    assert len(found) == len(rows)
    for card in {r[1] for r in rows}:
        own = sorted((t, i, a) for i, c, t, a in rows if c == card)
        for k, (t, i, _) in enumerate(own):
            last = [a for _, _, a in own[max(0, k - 10) : k] if a is not None]
            assert found[i].prior_payments == k
            assert found[i].seconds_since_previous == ((t - own[k - 1][0]) / 1e6 if k else None)
            assert found[i].avg_amount_prior_10 == pytest.approx(sum(last) / len(last) if last else 0.0)


def test_equal_amounts_within_the_span(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice([None, "hot", "hot", "a", "b", "c"]), draw.randrange(60), draw.choice([1.0, 1.0, 5.0]), int(draw.random() < 0.3)) for i in range(250)]
    table = spark.createDataFrame(rows, "txn_id long, card_ref string, _ts_micros long, amount double, class int")
    signals = same_amount_signals(table, span=10)
    found = {r.txn_id: tuple(r)[1:] for r in signals.collect()}
    for i, card, t, amount, label in rows:
        if label:
            near = [r for r in rows if r[3] == amount and t - 10 <= r[2] <= t and r[1] is not None and r[1] != card]
            assert found.pop(i) == (len(near), len({r[1] for r in near}), len({r[1] for r in near if r[4]}))
    assert not found
    plan = signals._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_period_estimates_stay_within_their_error(spark, sf001):
    found = pattern_jobs.period_activity_estimates(spark, sf001).collect()
    stored = pattern_jobs.clean_stages(spark, sf001).deduplicated.where("time_seconds is not null")
    day = F.floor(F.col("time_seconds") / 86400).cast("int").alias("day")
    rows = stored.select(day, "card_ref", "amount").collect()
    assert {(r.end_date, r.days) for r in found} == {(d, n) for d in {r.end_date for r in found} for n in (1, 7, 28)}
    for r in found:
        last = r.end_date.toordinal() - 734869  # days since 2013-01-01
        period = [x for x in rows if last - r.days < x.day <= last]
        amounts = sorted(x.amount for x in period if x.amount is not None)
        cards = len({x.card_ref for x in period} - {None})
        assert r.transactions == len(period)
        assert abs(r.distinct_cards - cards) <= max(1, 0.05 * cards)
        for value, share in ((r.median_amount, 0.5), (r.p95_amount, 0.95)):
            if not amounts:
                assert value is None
                continue
            places = [i + 1 for i, a in enumerate(amounts) if a == value]
            goal, slack = math.ceil(share * len(amounts)), max(1, 0.01 * len(amounts))
            assert places and places[0] - slack <= goal <= places[-1] + slack


def test_properties_of_all_kinds(spark):
    texts = ['{"k": 5}', '{"k": 5}', '{"k": -2.5e3, "K": true}', '{"k": "5", "n": null}', '{"l": [1], "o": {"k": 1}}', "{}", None, "", "{k: 1}", '{"k": 1', '{"k": 1} x', "[1]", "7", "null", '"a"', '{"big": 123456789012345678901234567890}']
    found = property_profile(spark.createDataFrame([(t,) for t in texts], "props string"))
    expected = {
        ("k", "number", 3, -2500.0, 5.0),
        ("K", "boolean", 1, None, None),
        ("k", "string", 1, None, None),
        ("n", "null", 1, None, None),
        ("l", "array", 1, None, None),
        ("o", "object", 1, None, None),
        ("big", "number", 1, 123456789012345678901234567890.0, 123456789012345678901234567890.0),
        (None, "missing", 1, None, None),
        (None, "broken", 4, None, None),
        (None, "other", 4, None, None),
    }
    assert set(map(tuple, found.collect())) == expected


def test_changes_turn_the_old_table_into_the_new_one(spark):
    schema = "id long, a double, b string"
    old = spark.createDataFrame([(1, 1.0, "x"), (2, None, "y"), (3, 3.0, None), (4, 1e12, "z")], schema)
    new = spark.createDataFrame([(1, 1.0 + 1e-12, "x"), (2, 2.0, "Y"), (4, 1e12 + 1, "z"), (5, None, None)], schema)
    assert {tuple(r) for r in table_changes(old, new).select("id", "change", F.concat_ws(",", "changed_columns")).collect()} == {(2, "changed", "a,b"), (3, "removed", ""), (5, "added", "")}
    assert {tuple(r)[:2] for r in table_changes(new, old).collect()} == {(2, "changed"), (3, "added"), (5, "removed")}


def test_latest_load_changes_the_feature_table(spark, sf0001):
    changes = pattern_jobs.feature_table_changes(spark, sf0001)
    rows = {r.id: r.change for r in changes.collect()}
    stages = pattern_jobs.clean_stages(spark, sf0001)
    latest = stages.deduplicated.agg(F.max("raw_loaded_at")).first()[0]
    added = {r.txn_id for r in stages.deduplicated.where(F.col("raw_loaded_at") == F.lit(latest)).select("txn_id").collect()}
    assert added and {i for i, c in rows.items() if c == "added"} == added
    assert "removed" not in rows.values()
