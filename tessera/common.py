"""Small helpers shared across the package: scratch locations and column names."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints (``spark.checkpoint.dir``).

    Jobs that need to materialise intermediate results or land output without a
    caller-supplied location put it under this folder, so every executor can reach it.
    Only a local-mode session without that setting gets a fresh temporary folder (all
    its executors share the machine); on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; pass an explicit output location or set "
                "the session's checkpoint directory to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never-before-used location under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/tessera-{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to a scratch location and read it back, so later steps neither repeat nor lose it."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quote(name: str) -> str:
    """Backquote a column name so dots, spaces and other odd characters are literal."""
    return "`" + name.replace("`", "``") + "`"
