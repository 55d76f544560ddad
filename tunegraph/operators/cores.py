"""Dense cores of a graph, and the strongest links that hold it together.

Neither peels vertices or adds links one at a time. A vertex's core number is the fixed point of a
rule that looks at its neighbours only, so that all vertices move towards theirs together. The
strongest links are those that each group of joined vertices would pick for itself, so that all
groups grow together, and at least halve in number each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.operators.components import connected_components
from tunegraph.operators.ranking import numbered_links
from tunegraph.session import written


def core_numbers(pairs: DataFrame) -> DataFrame:
    """vertex, neighbours, core: the largest k for which some group gives each member k neighbours in it.

    ``pairs`` (a, b) link two vertices whatever their order and number; null and equal ones don't.

    Each vertex starts at its number of neighbours. It then falls to the largest k of which it has k
    neighbours at k or more, until no vertex falls any more. A round sends one count for each vertex
    and different value beside it, of which there are few: a graph of n links has at most about
    sqrt(2n) different numbers of neighbours. The rounds follow the depth to which the graph can be peeled.
    Vertices are numbers meanwhile, and no round hands its state to the driver to be broadcast.
    """
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    ids, links = numbered_links(written(pairs.filter("a != b").select(both.alias("e")).select("e.a", "e.b").distinct(), "core-links"), "a", "b")
    state = written(links.groupBy(F.col("a").alias("vertex")).agg(F.count("*").alias("neighbours"))
                    .withColumn("core", F.col("neighbours")).withColumn("fell", F.lit(True)), "core-round")
    higher = Window.partitionBy("vertex").orderBy(F.desc("core"))
    while not state.filter("fell").isEmpty():
        beside = links.join(state.select(F.col("vertex").alias("b"), "core").hint("merge"), "b") \
            .groupBy(F.col("a").alias("vertex"), "core").agg(F.count("*").alias("n"))
        held = beside.withColumn("n", F.sum("n").over(higher)) \
            .groupBy("vertex").agg(F.max(F.least("core", "n")).alias("held"))
        state = written(state.join(held.hint("merge"), "vertex").select(
            "vertex", "neighbours", F.least("core", "held").alias("core"), (F.col("held") < F.col("core")).alias("fell")), "core-round")
    return state.join(ids.toDF("id", "vertex"), "vertex").select(F.col("id").alias("vertex"), "neighbours", F.col("core").cast("int").alias("core"))


def strongest_links(links: DataFrame) -> DataFrame:
    """The ``links`` (a, b, weight) that no chain of stronger ones makes needless.

    Of equally heavy links the one with the smaller ends is stronger, ``a`` first. There must be one
    row for each pair, with ``a < b``. The result joins the same vertices as all links, without a ring.
    """
    rank = F.struct((-F.col("weight")).alias("order"), "a", "b", "weight")
    left = written(links.select(F.col("a").alias("from"), F.col("b").alias("to"), rank.alias("link")), "strong-links")
    kept = None
    while not left.isEmpty():
        ends = F.explode(F.array("from", "to"))
        picked = written(left.select(ends.alias("group"), "from", "to", "link").groupBy("group")
                         .agg(F.min(F.struct("link", "from", "to")).alias("best")).select("best.*").distinct(), "strong-picks")
        kept = picked.select("link") if kept is None else kept.unionByName(picked.select("link"))
        groups = connected_components(picked, "from", "to")
        for end in ("from", "to"):
            left = left.join(groups.toDF(end, f"{end}_group"), end)
        near, far = F.least("from_group", "to_group"), F.greatest("from_group", "to_group")
        left = written(left.filter("from_group != to_group").groupBy(near.alias("from"), far.alias("to"))
                       .agg(F.min("link").alias("link")), "strong-links")
    return links.limit(0) if kept is None else kept.select("link.a", "link.b", "link.weight")
