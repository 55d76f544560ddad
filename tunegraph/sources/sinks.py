"""Writing results. Every writer refuses to replace an existing path.

Outputs are written by all tasks in parallel (one part file per partition); a single file
is produced only on request, with ``single_file``, for small results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _prepare(df: DataFrame, single_file: bool) -> DataFrame:
    return df.coalesce(1) if single_file else df


def write_assignments(labels: DataFrame, path: str, single_file: bool = False) -> None:
    """A labelling as headerless comma-separated ``id,x[,y],cluster`` text."""
    _prepare(labels, single_file).write.mode("errorifexists") \
        .option("header", False).csv(path)


def write_by_cluster(rows: DataFrame, path: str, cluster_col: str = "cluster") -> None:
    """One output directory per cluster (``<cluster_col>=<n>``) of the remaining columns."""
    rows.write.mode("errorifexists").partitionBy(cluster_col).option("header", False).csv(path)


def write_graph_clusters(nested: DataFrame, path: str) -> None:
    """One JSON record per centre with its members and weights."""
    nested.write.mode("errorifexists").json(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """A Parquet table."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
