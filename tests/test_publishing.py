"""Publishing the feature table and loading delivered files in batches."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from cardrisk.plans.etl import publish_transactions_clean, transactions_clean
from cardrisk.plans.jobs import load_files_in_batches
from cardrisk.schema import CLEAN_COLUMNS
from cardrisk.sources.sinks import current_version, read_published
from cardrisk.sources.tables import read_raw_transactions


def test_incremental_load_equals_full_build_and_applies_files_once(spark, sf0001):
    raw = read_raw_transactions(spark, sf0001)
    root = tempfile.mkdtemp(prefix="cardrisk-incremental-")
    target, ledger = os.path.join(root, "clean"), os.path.join(root, "ledger")
    out = load_files_in_batches(spark, raw, target, ledger, batches=2)
    full = transactions_clean(raw).select(*CLEAN_COLUMNS)
    assert out.count() == full.count()
    assert out.exceptAll(full).count() == 0 and full.exceptAll(out).count() == 0
    version = current_version(spark, target)
    # Offering the same files again applies nothing.
    load_files_in_batches(spark, raw, target, ledger, batches=2)
    assert current_version(spark, target) == version
    loaded = read_published(spark, ledger)
    assert loaded.count() == raw.select("source_file").distinct().count()


def test_published_table_is_laid_out_by_date_and_sorted(spark, sf0001):
    clean = transactions_clean(read_raw_transactions(spark, sf0001))
    target = os.path.join(tempfile.mkdtemp(prefix="cardrisk-layout-"), "clean")
    version = publish_transactions_clean(clean, target)
    folders = {os.path.basename(p) for p in glob.glob(os.path.join(version, "transaction_date=*"))}
    dates = {f"transaction_date={r.d}" for r in clean.select(F.to_date("transaction_ts").alias("d")).distinct().collect() if r.d}
    assert dates <= folders
    back = read_published(spark, target).select(*CLEAN_COLUMNS)
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0
    one_file = spark.read.parquet(glob.glob(os.path.join(version, "transaction_date=*", "*.parquet"))[0]).toPandas()
    keys = list(zip(one_file.card_id, one_file.transaction_ts, one_file.id))
    assert keys == sorted(keys)
