"""Tables that are replaced as a whole while others read them.

A table is a folder of versions. A new version is written beside the old one and counts once
Spark has marked it as complete; readers have the old one until then. A run that stops half-way
leaves a version that nobody reads, and the next run writes another. Old versions stay: remove
those that no reader needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _numbers(spark: SparkSession, path: str, pattern: str) -> list[int]:
    found = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{pattern}")
    files = found.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(found) or []
    return [int(part[1:]) for f in files for part in f.getPath().toString().split("/")[-2:] if part[:1] == "v" and part[1:].isdigit()]


def current(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest complete version of the table at ``path``; None before the first."""
    done = _numbers(spark, path, "v*/_SUCCESS")
    return spark.read.parquet(f"{path.rstrip('/')}/v{max(done)}") if done else None


def replace(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the table at ``path``, which it may have been computed from, and read it back."""
    spark = df.sparkSession
    target = f"{path.rstrip('/')}/v{max(_numbers(spark, path, 'v*'), default=0) + 1}"
    df.write.parquet(target)
    return spark.read.parquet(target)
