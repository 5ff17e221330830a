"""Shared per-session state of the jobs: the cleaned stages of a data folder.

Many reports read the same feature table.  Within one Spark application the
table of a data folder is built and published once, and every report reads
the published version; a different application or folder builds its own, and
so does a folder whose files have changed since.
"""

from __future__ import annotations

import hashlib
import os
import threading

from pyspark.sql import SparkSession

from cardrisk.config import output_root, prepare_session
from cardrisk.plans.etl import CleanStages, build_clean_stages, publish_transactions_clean
from cardrisk.schema import CLEAN_COLUMNS
from cardrisk.sources.sinks import table_state
from cardrisk.sources.tables import read_raw_transactions

_LOCK = threading.RLock()
_STAGES: dict[tuple, CleanStages] = {}
_CACHE: dict[tuple, object] = {}


#: Tables that the jobs' shared results are built from.
INPUTS = ["card_txn_raw", "txn_to_score", "txn_csv_lines", "txn_outcomes"]


def _key(spark: SparkSession, data_dir: str) -> tuple:
    """Application, folder and the state of the folder's files; results of an earlier state are let go."""
    place = spark.sparkContext.applicationId, os.path.abspath(data_dir)
    key = (*place, tuple(table_state(spark, f"{data_dir}/{name}.parquet") for name in INPUTS))
    with _LOCK:
        for kept in (_STAGES, _CACHE):
            for old in [k for k in kept if k[:2] == place and k[:3] != key]:
                del kept[old]
    return key


def data_state(spark: SparkSession, data_dir: str) -> str:
    """A checksum that changes with the folder's input files."""
    return hashlib.md5(repr(_key(spark, data_dir)[2]).encode("utf-8")).hexdigest()


def clean_stages(spark: SparkSession, data_dir: str, n_cards: int = 2000) -> CleanStages:
    """Deduplicated, filled and clean tables of ``data_dir``, built once per application."""
    prepare_session(spark)
    key = (*_key(spark, data_dir), n_cards)
    with _LOCK:
        stages = _STAGES.get(key)
        if stages is None:
            raw = read_raw_transactions(spark, data_dir)
            stages = build_clean_stages(raw, n_cards)
            # The published table is the one copy reports read: building it
            # once both publishes it and cuts the lineage of every report.
            name = "transactions_clean" if n_cards == 2000 else f"transactions_clean_{n_cards}"
            version = publish_transactions_clean(stages.clean, target_for(spark, data_dir, name))
            stages.clean = spark.read.parquet(version).select(*CLEAN_COLUMNS)
            _STAGES[key] = stages
        return stages


def cached(spark: SparkSession, data_dir: str, name: str, build):
    """Build a per-application, per-folder value once (fitted models, splits)."""
    key = (*_key(spark, data_dir), name)
    with _LOCK:
        if key not in _CACHE:
            _CACHE[key] = build()
        return _CACHE[key]


def target_for(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job publishes ``name`` for the data of ``data_dir``."""
    tag = hashlib.md5(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:10]
    return f"{output_root(spark)}/{tag}/{name}"
