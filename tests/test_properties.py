"""Generated-input properties: exact selection, idempotent dedup, partition invariance."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardrisk.operators.cleaning import dedup_keep_first
from cardrisk.operators.selection import kth_smallest

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(
    st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False)),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(values=values, pick=st.floats(0, 1))
def test_kth_smallest_equals_sorting(spark, values, pick):
    present = sorted(v for v in values if v is not None)
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    if not present:
        assert kth_smallest(df, {"x": F.col("x")})["x"] is None
        return
    k = max(1, math.ceil(pick * len(present)))
    got = kth_smallest(df, {"x": F.col("x")}, ranks={"x": k}, accuracy=10, max_candidates=4)
    assert got["x"] == present[k - 1]
    median = kth_smallest(df, {"x": F.col("x")})["x"]
    assert median == present[math.ceil(len(present) / 2) - 1]


rows = st.lists(
    st.tuples(st.sampled_from([None, 1.0, 2.0]), st.sampled_from([None, 0.0, -0.0, 5.5]), st.sampled_from([None, 0, 1])),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(rows=rows)
def test_dedup_keeps_lowest_id_and_is_idempotent(spark, rows):
    data = [(i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "txn_id long, a double, b double, c int")
    out = dedup_keep_first(df, keys=["a", "b", "c"])
    # Expected: the first id of each group, with NULL equal to NULL and -0.0 equal to 0.0.
    seen, expected = set(), []
    for i, a, b, c in data:
        key = (a, None if b is None else b + 0.0, c)
        if key not in seen:
            seen.add(key)
            expected.append(i)
    assert sorted(r.txn_id for r in out.collect()) == expected
    assert dedup_keep_first(out, keys=["a", "b", "c"]).count() == out.count()
    again = dedup_keep_first(df.repartition(4), keys=["a", "b", "c"])
    assert sorted(r.txn_id for r in again.collect()) == expected


@SETTINGS
@given(
    numbers=st.lists(
        st.one_of(
            st.integers(-10**12, 10**12).map(float),
            st.decimals(min_value=-10**9, max_value=10**9, places=3, allow_nan=False, allow_infinity=False).map(float),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_plain_decimal_text_reads_back_without_exponent(spark, numbers):
    from cardrisk.functions import plain_decimal_text

    df = spark.createDataFrame([(x,) for x in numbers], "x double")
    for x, text in df.select("x", plain_decimal_text("x").alias("t")).collect():
        assert float(text) == x
        assert "e" not in text.lower() and not text.endswith(".")
        assert "." not in text or not text.endswith("0")


def test_plain_decimal_text_examples(spark):
    from cardrisk.functions import plain_decimal_text

    df = spark.createDataFrame([(100.0,), (20.5,), (0.0,), (1e7,), (-1.0,), (-0.0,), (149.62,)], "x double")
    got = [r.t for r in df.select(plain_decimal_text("x").alias("t")).collect()]
    assert got == ["100", "20.5", "0", "10000000", "-1", "0", "149.62"]
