"""Connected components of an undirected edge list by alternating star contractions.

Edges are kept as (child, parent) with the parent smaller. A round hangs every vertex's larger
neighbours on the smallest vertex it can see (large star), then its smaller neighbours too
(small star). Each step keeps the components and at least halves long chains, so the number
of rounds grows with the logarithm of the longest path. The loop ends only when a round
changes nothing: every component is then one star around its smallest vertex.

Minima are combined before the shuffle, and the joins run on a vertex that may have very many
neighbours, which adaptive execution splits. Every round is written to the shared folder, so
a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegraph.session import written


def _hang(child, parent):
    return F.struct(F.greatest(child, parent).alias("child"), F.least(child, parent).alias("parent"))


def _tidy(links: DataFrame) -> DataFrame:
    return links.filter("child != parent").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    ends = F.explode(F.array(F.struct(F.col("parent").alias("at"), F.col("child").alias("seen")),
                             F.struct(F.col("child").alias("at"), F.col("parent").alias("seen"))))
    lowest = links.select(ends.alias("e")).groupBy(F.col("e.at").alias("parent")) \
        .agg(F.min("e.seen").alias("low"))
    return _tidy(links.join(lowest, "parent")
                 .select("child", F.least("parent", "low").alias("parent")))


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("child").agg(F.min("parent").alias("low"))
    hung = F.explode(F.array(_hang(F.col("child"), F.col("low")),
                             _hang(F.col("parent"), F.col("low"))))
    return _tidy(links.join(lowest, "child").select(hung.alias("e")).select("e.*"))


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)")))
                 .first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """vertex, component (smallest vertex id reachable, itself included).

    Edges with a null end are ignored; a self-loop only names its vertex.
    """
    links = written(edges.filter(F.col(src).isNotNull() & F.col(dst).isNotNull())
                    .select(_hang(F.col(src), F.col(dst)).alias("e")).select("e.*").distinct(),
                    "component-edges")
    vertices = links.select(F.explode(F.array("child", "parent")).alias("vertex")).distinct()
    links, before = links.filter("child != parent"), None
    while before != (now := _signature(links)):
        before = now
        links = written(_small_star(_large_star(links)), "component-round")
    return vertices.join(links.withColumnRenamed("child", "vertex"), "vertex", "left") \
        .select("vertex", F.coalesce("parent", "vertex").alias("component"))
