"""Landed-CSV parsing, versioned publishing and plan shapes."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from cardrisk.sources.landing_csv import ingest_landed_lines
from cardrisk.sources.sinks import current_version, publish_table, read_published

HEADER = "Time," + ",".join(f"V{i}" for i in range(1, 29)) + ",Amount,Class"


def _line(time="1.0", amount="2.5", label="0", v=None):
    values = v or ["0.1"] * 28
    return ",".join([time, *values, amount, label])


def test_landed_lines_accept_and_reject_whole_files(spark):
    # Made-up export lines for the test, with the spelling faults the feed has.
    quoted_header = ",".join(f'"{h}"' for h in HEADER.split(","))
    lines = [
        ("a.csv", 1, HEADER + "\r"),
        ("a.csv", 2, _line(time=" 406 ", amount="1.5e2") + "\r"),
        ("a.csv", 3, _line(time="", label='"1"') + "\r"),
        ("a.csv", 3, _line(time="", label='"1"') + "\r"),  # the file delivered twice
        ("b.csv", 1, quoted_header),
        ("b.csv", 2, _line()),
        ("b.csv", 3, _line(amount="n/a")),  # not a number: rejects b.csv
        ("c.csv", 1, HEADER),
        ("c.csv", 2, _line(amount="3,50")),  # decimal comma splits a field: rejects c.csv
        ("d.csv", 1, HEADER),
        ("d.csv", 2, _line(time="2.0")),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    rows, rejected = ingest_landed_lines(df)
    got = rows.orderBy("load_id").collect()
    assert [(r.file_name, r.line_no, r.load_id) for r in got] == [("a.csv", 2, 1), ("a.csv", 3, 2), ("d.csv", 2, 3)]
    assert got[0].time_seconds == 406.0 and got[0].amount == 150.0
    assert got[1].time_seconds is None and got[1]["class"] == 1
    bad = {r.file_name: r.first_bad_line for r in rejected.collect()}
    assert bad == {"b.csv": 3, "c.csv": 2}


def test_publish_versions_and_pointer(spark):
    root = tempfile.mkdtemp(prefix="cardrisk-publish-")
    target = os.path.join(root, "t")
    assert current_version(spark, target) is None
    publish_table(spark.range(3), target)
    v2 = publish_table(spark.range(5), target, sort_by=["id"])
    assert current_version(spark, target) == v2
    assert read_published(spark, target).count() == 5


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rolling_plan_has_no_single_partition_window_or_row_udf(spark):
    from cardrisk.operators.features import rolling_card_features, row_features

    df = spark.range(0, 200).select(
        F.col("id").alias("txn_id"),
        F.concat(F.lit("c"), (F.col("id") % 3).cast("string")).alias("card"),
        (F.col("id") * 100).cast("double").alias("time_seconds"),
        F.lit(1.0).alias("amount"),
    )
    out = rolling_card_features(row_features(df, keep_micros=True), key="card")
    out.explain()
    plan = _plan(out)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # A single-partition exchange may only gather the one-row-per-partition
    # summaries of the running totals, never transaction rows.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            block = []
            for nxt in lines[i + 1 :]:
                if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                    break
                block.append(nxt)
            assert any("_rank_summary" in b for b in block), line


@pytest.mark.parametrize("fn", ["dedup_keep_first"])
def test_dedup_combines_map_side(spark, fn):
    from cardrisk.operators.cleaning import dedup_keep_first

    df = spark.range(0, 100).select(F.col("id").alias("txn_id"), (F.col("id") % 3).alias("k"))
    plan = _plan(dedup_keep_first(df, keys=["k"]))
    assert "partial_min" in plan or "HashAggregate" in plan or "ObjectHashAggregate" in plan


def test_read_export_csv_binds_by_position_and_numbers_rows(spark):
    from cardrisk.sources.landing_csv import assign_row_ids, read_export_csv

    folder = tempfile.mkdtemp(prefix="cardrisk-csv-")
    # Made-up export files for the test.
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write(HEADER + "\n" + _line(time="5") + "\n" + _line(time="1", amount="") + "\n")
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write(HEADER + "\n" + _line(time=" 7 ") + "\n")
    rows = assign_row_ids(read_export_csv(spark, folder)).orderBy("txn_id").collect()
    assert [(r.txn_id, r.time_seconds) for r in rows] == [(1, 5.0), (2, 1.0), (3, 7.0)]
    assert rows[1].amount is None and rows[0].amount == 2.5
    with open(os.path.join(folder, "c.csv"), "w") as f:
        f.write(HEADER + "\n" + _line(amount="n/a") + "\n")
    with pytest.raises(Exception):
        read_export_csv(spark, folder).collect()
