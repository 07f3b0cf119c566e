"""Intermediate tables in the folder that a session's executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, ``spark.checkpoint.dir``.

    Only a local-mode session without one gets a fresh private folder; a cluster session without one is
    refused, because its executors do not see each other's local folders.
    """
    sc = spark.sparkContext
    found = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if found:
        return found
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="herdmatch-"))
    return sc.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """Writes ``df`` to a new table in the shared folder and reads it back.

    Later reads neither repeat the work nor depend on the executors that did it.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
