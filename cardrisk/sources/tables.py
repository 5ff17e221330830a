"""Reading stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.config import prepare_session


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``; filters and projections push down to the scan."""
    prepare_session(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded transactions (31 export fields plus the loader's columns)."""
    return read_table(spark, data_dir, "card_txn_raw")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled transactions waiting for a fraud score."""
    return read_table(spark, data_dir, "txn_to_score")


def read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What scored requests turned out to be, as reported, corrections included."""
    return read_table(spark, data_dir, "txn_outcomes")


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV export files of the landing area, one row per line."""
    return read_table(spark, data_dir, "txn_csv_lines")
