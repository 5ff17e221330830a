"""Session settings and lineage management shared by every job."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Every time feature is defined in UTC; the session zone only affects how
# timestamps are printed and parsed, so jobs pin it.
UTC = "UTC"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on: UTC session time and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Configured shuffle width; the cluster sizes it for its data volume."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any.

    ``spark.checkpoint.dir`` is read from the session.  It is applied to the
    SparkContext when the context did not pick it up itself.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    existing = checkpoint_dir(spark)
    if existing:
        return existing
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs publish tables and reports.

    ``cardrisk.output.dir`` wins; otherwise a ``cardrisk`` folder beside the
    checkpoints, otherwise under the SQL warehouse.
    """
    explicit = spark.conf.get("cardrisk.output.dir", None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/cardrisk-output"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cardrisk-output"


def materialize(df: DataFrame, eager: bool = True) -> DataFrame:
    """Cut lineage of an intermediate result that several steps reuse.

    With a checkpoint folder the result is written there once as a Parquet
    table and read back: it survives lost executors, later scans read only
    the columns they need, and the plan above it starts from files.  Without
    one it is persisted to memory and disk, which Spark recomputes from
    lineage if an executor is lost.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        path = f"{folder.rstrip('/')}/cardrisk-tables/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    if eager:
        out.count()
    return out
