"""Helpers for the caller's Spark session: shared checkpoint folder and scratch paths.

The library never picks a machine-local folder on its own. Lineage is cut, and streaming
progress kept, under the folder the session names in ``spark.checkpoint.dir`` (a folder
every executor can reach on a cluster).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, from the context or the configuration."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
        return spark.sparkContext.getCheckpointDir()
    return None


def require_checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder; in local mode one is made when the session names none.

    On a cluster the folder must be shared by every executor, so it is never guessed there.
    """
    d = checkpoint_root(spark)
    if d:
        return d
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tunegraph-checkpoints-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder, for one run's intermediate tables."""
    return f"{require_checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder, read back: computed once, with no lineage.

    The folder is new and this session's own; it goes when the session's JVM ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jpath)
    return spark.read.schema(df.schema).parquet(path)


def lasting(df: DataFrame, name: str) -> DataFrame:
    """A table whose rows keep their ``_metadata`` file and row number in every scan.

    That is ``df`` itself where it is a Parquet table as read, else ``written``.
    """
    plan = df._jdf.queryExecution().analyzed()
    as_read = plan.getClass().getSimpleName() == "LogicalRelation" and plan.relation().toString().lower() == "parquet"
    return df if as_read else written(df, name)
