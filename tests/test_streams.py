"""Streams over small arrivals, in one go and with a stop in between, against plain results."""

from __future__ import annotations

import datetime
import os
import random
import shutil
import tempfile

import pytest

from cardrisk.schema import  EXPORT_FIELDS
from cardrisk.streaming import  stateful

START = datetime.datetime(2013, 2, 1)
REQUEST = "request_id long, received_at timestamp, card_ref string, time_seconds double, amount double"


def arrive(spark, rows, schema, folder, name):
    """Add one file to a landing folder; files are read in order of their time."""
    part = tempfile.mkdtemp(prefix="cardrisk-part-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(part)
    os.makedirs(folder, exist_ok=True)
    file = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    shutil.copy(f"{part}/{file}", f"{folder}/{name}.parquet")


def request(i, minutes_after, card, minute, amount):
    offset = (START - datetime.datetime(2013, 1, 1)).total_seconds() + 60 * minute
    return (i, START + datetime.timedelta(minutes=minute + minutes_after), card, float(offset), amount)


def test_records_are_passed_on_once_and_without_python(spark):
    schema = "txn_id long, card_ref string, class int, " + ", ".join(f"{c} double" for c in EXPORT_FIELDS if c != "class")
    record = lambda i, second, v: (i, f"card{i}", None, *[second if c == "time_seconds" else v for c in EXPORT_FIELDS if c != "class"])
    night, noon = 3600.0, 43200.0
    batches = [
        [record(5, night, -0.0), record(4, night, 0.0), record(6, noon, None)],
        [record(3, night, 0.0), record(7, noon, None), record(9, noon, 1.0), record(8, night, 2.0), record(10, None, 1.0)],
        [record(1, noon, 1.0), record(2, night, 2.0)],
    ]
    run = tempfile.mkdtemp(prefix="cardrisk-records-")
    for k, rows in enumerate(batches):  # each start goes on from the checkpoint of the one before
        arrive(spark, rows, schema, f"{run}/in", f"part{k}")
        source = spark.readStream.schema(schema).parquet(f"{run}/in")
        stateful.dedup_stream(source, f"{run}/checkpoint", f"{run}/out").awaitTermination()
        stateful.night_alert_stream(source, f"{run}/alert_checkpoint", f"{run}/alerts").awaitTermination()
    found = stateful.passed_on(spark, f"{run}/out", source.schema, "txn_id").collect()
    assert {tuple(r) for r in found} == {batches[0][1], batches[0][2], *batches[1][2:]} and len(found) == 5
    alerts = stateful.passed_on(spark, f"{run}/alerts", stateful.ALERTS, "txn_id").collect()
    assert sorted((r.txn_id, r.card_ref, r.amount) for r in alerts) == [(4, "card4", 0.0), (8, "card8", 2.0)]
    assert "Pandas" not in stateful.distinct_records(source)._jdf.queryExecution().toString()


def test_night_alerts_remember_night_records_only(spark):
    schema = "txn_id long, card_ref string, class int, " + ", ".join(f"{c} double" for c in EXPORT_FIELDS if c != "class")
    rows = [(i, "card", None, *[i * 3600.0 if c == "time_seconds" else 1.0 for c in EXPORT_FIELDS if c != "class"]) for i in range(24)]
    run = tempfile.mkdtemp(prefix="cardrisk-night-")
    arrive(spark, rows, schema, f"{run}/in", "part0")
    stream = stateful.night_alert_stream(spark.readStream.schema(schema).parquet(f"{run}/in"), f"{run}/checkpoint", f"{run}/alerts")
    stream.awaitTermination()
    assert max(operator["numRowsTotal"] for p in stream.recentProgress for operator in p["stateOperators"]) == 6
    assert sorted(r.txn_id for r in stateful.passed_on(spark, f"{run}/alerts", stateful.ALERTS, "txn_id").collect()) == list(range(6))
