"""Where the operators of this package keep tables that outlive an executor."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from cardrisk.config import checkpoint_dir


def use_checkpoint_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, where intermediate tables are written.

    A session on one machine that names none gets a temporary folder; on a
    cluster that would not be shared, so it is an error there.
    """
    folder = checkpoint_dir(spark)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardrisk-llm-"))
        folder = checkpoint_dir(spark)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh path in the checkpoint folder."""
    return f"{use_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
