"""Publishing tables and exporting reports.

A published table lives in versioned folders under its target; pointer files
in ``<target>/_current/`` name the versions in publish order, and the newest
pointer is the current table.  A new version is written completely before
its pointer appears, so readers see the old or the new table, never a mix,
and nothing is ever deleted or overwritten in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTERS = "_current"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically: write a hidden temporary file, then rename it."""
    fs, hpath, jvm = _jvm_fs(spark, path)
    parent = hpath.getParent()
    tmp = jvm.org.apache.hadoop.fs.Path(parent, f".{hpath.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, hpath):
        raise OSError(f"could not create {path}")


def _read_text(spark: SparkSession, path: str) -> str:
    fs, hpath, jvm = _jvm_fs(spark, path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def _new_version_name() -> str:
    return f"{int(time.time() * 1000):015d}_{uuid.uuid4().hex[:8]}"


def commit_version(spark: SparkSession, target: str, version_path: str, name: str) -> None:
    """Make ``version_path`` the current version of ``target``."""
    _write_text(spark, f"{target.rstrip('/')}/{POINTERS}/{name}", version_path)


def published_versions(spark: SparkSession, target: str) -> list[str]:
    """Names of the committed versions of ``target``, oldest first."""
    fs, hpath, _ = _jvm_fs(spark, f"{target.rstrip('/')}/{POINTERS}")
    if not fs.exists(hpath):
        return []
    names = (st.getPath().getName() for st in fs.listStatus(hpath))
    return sorted(n for n in names if not n.startswith("."))


def current_version(spark: SparkSession, target: str, back: int = 0) -> str | None:
    """Folder of the newest committed version of ``target``, or of the one ``back`` versions earlier; None without one."""
    names = published_versions(spark, target)
    if len(names) <= back:
        return None
    return _read_text(spark, f"{target.rstrip('/')}/{POINTERS}/{names[-1 - back]}")


def publish_table(
    df: DataFrame,
    target: str,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
    num_partitions: int | None = None,
) -> str:
    """Write ``df`` as a new version of the table at ``target`` and make it current.

    ``partition_by`` lays the files out in folders (for partition pruning);
    ``sort_by`` orders rows inside files (for min/max statistics on reads).
    Rows are range-partitioned on (partition_by + sort_by) first, so each
    task writes a contiguous slice and folders get few, large files.
    Returns the version folder.
    """
    spark = df.sparkSession
    name = _new_version_name()
    version = f"{target.rstrip('/')}/v_{name}"
    keys = list(partition_by or []) + list(sort_by or [])
    out = df
    if keys:
        placed = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
        out = placed.sortWithinPartitions(*keys)
    writer = out.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(version)
    commit_version(spark, target, version, name)
    return version


def read_published(spark: SparkSession, target: str, drop: list[str] | None = None, back: int = 0) -> DataFrame:
    """Read the current version of a published table, or the one published ``back`` versions before it."""
    version = current_version(spark, target, back)
    if version is None:
        raise FileNotFoundError(f"no published table at {target}")
    return spark.read.parquet(version).drop(*(drop or []))


def export_csv(df: DataFrame, target: str, order_by: list[str] | None = None) -> str:
    """Write a bounded report to the file ``<target>.csv`` with a header, replacing an earlier one.

    Reports are small (tens to thousands of rows), so their lines pass
    through the driver.  Returns the file's path.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    header = df.sparkSession.range(1).select(F.to_csv(F.struct(*[F.lit(c) for c in df.columns])))
    lines = [r[0] for frame in (header, ordered.select(F.to_csv(F.struct(*[F.col(f"`{c}`") for c in df.columns])))) for r in frame.collect()]
    path = f"{target.rstrip('/')}.csv"
    fs, hpath, _ = _jvm_fs(df.sparkSession, path)
    out = fs.create(hpath, True)
    out.write(bytearray("".join(f"{line}\n" for line in lines).encode("utf-8")))
    out.close()
    return path


def table_state(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Name, size and change time of every file of a stored table; empty when there is none."""
    fs, hpath, _ = _jvm_fs(spark, path)
    found = []
    if fs.exists(hpath):
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            file = files.next()
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))
