"""Shared folders for job outputs and materialised intermediates.

Everything a job writes for itself (materialised series, stream progress,
default output folders) goes under the session's checkpoint folder, which on a
cluster is a shared file system every executor can reach. The folder is read
from the session; only when it is unset (a local session in tests) is a fresh
temporary folder set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a temporary one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="epitally-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for ``name``."""
    return f"{checkpoint_root(spark).rstrip('/')}/epitally/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Used for small intermediates that several later steps read (per-location
    daily sums, running totals): the data is computed once, its lineage is
    cut, and size checks on it are cheap. Unlike ``DataFrame.checkpoint``,
    the input is not computed a second time to write it.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
