"""Jobs follow their data: changed files, restarts, large ids, named reports, constant columns."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from cardrisk.operators.sampling import fit_scaler
from cardrisk.plans import jobs, scoring_jobs
from cardrisk.plans.context import target_for
from cardrisk.sources.landing_csv import parse_lines
from cardrisk.sources.sinks import export_csv, read_published


def test_jobs_see_files_that_arrive_in_a_live_session(spark, sf0001, tmp_path):
    for table in ("card_txn_raw", "txn_to_score"):
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
        rows.where("time_seconds < 15e5 or request_id % 2 = 0" if table == "txn_to_score" else "time_seconds < 15e5").write.parquet(f"{tmp_path}/{table}.parquet")
    folder = str(tmp_path)
    before = jobs.etl_transactions_clean(spark, folder).count()
    loaded = jobs.incremental_file_load(spark, folder).count()
    assert loaded == before
    assert jobs.incremental_file_load(spark, folder).count() == before
    ledger = read_published(spark, target_for(spark, folder, "incremental/loaded_files"))
    assert ledger.count() == ledger.select("source_file").distinct().count()
    for table in ("card_txn_raw", "txn_to_score"):
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
        rows.where("not coalesce(time_seconds < 15e5 or request_id % 2 = 0, false)" if table == "txn_to_score" else "not coalesce(time_seconds < 15e5, false)").write.mode("append").parquet(f"{tmp_path}/{table}.parquet")
    after = jobs.etl_transactions_clean(spark, folder).count()
    assert after == jobs.etl_transactions_clean(spark, sf0001).count() > before
    assert jobs.incremental_file_load(spark, folder).count() == after
    features = scoring_jobs.score_request_features(spark, folder).count()
    assert features == scoring_jobs.request_dedup(spark, folder).count() > 0


def test_constant_column_is_only_centred(spark):
    train = spark.createDataFrame([([1.1, float(i)],) for i in range(147)], "features array<double>").repartition(3)
    stats = fit_scaler(train, 2)
    assert (stats.means[0], stats.stds[0]) == (1.1, 0.0)
    assert stats.apply(spark.createDataFrame([([3.1, 73.0],)], "features array<double>")).first().scaled == [2.0, 0.0]


def test_named_report_replaces_the_earlier_one(spark, tmp_path):
    target = f"{tmp_path}/reports/summary"
    export_csv(spark.range(5).select("id", F.lit('a "b", c').alias("text, quoted")), target, order_by=["id"])
    path = export_csv(spark.range(2).select("id", F.lit('a "b", c').alias("text, quoted")), target, order_by=["id"])
    assert path.endswith("/summary.csv") and os.listdir(f"{tmp_path}/reports")
    read = pd.read_csv(f"{tmp_path}/reports/summary.csv", escapechar="\\")
    assert read.columns.tolist() == ["id", "text, quoted"]
    assert read.values.tolist() == [[0, 'a "b", c'], [1, 'a "b", c']]


def test_landed_lines_end_in_one_carriage_return_and_fit_their_types(spark):
    # Made-up export lines: a good one, one with two line ends, one with a label beyond an integer.
    fields = ",".join(["1.5"] * 30)
    lines = [("f", 1, "header"), ("f", 2, f"{fields},1\r"), ("f", 3, f"{fields},1\r\r"), ("f", 4, f"{fields},99999999999")]
    valid = {r.line_no: r.valid for r in parse_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string")).collect()}
    assert valid[2] and not valid[4]
    assert not valid[3]
