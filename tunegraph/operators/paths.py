"""Distances and triangles in the graph of similar artists.

Both work on tables of links with joins alone. Distances from many starting points are searched
breadth first together: each artist carries one bit for each starting point that reached it.
Triangles are found once each, by giving every link a direction from the artist with fewer
neighbours to the one with more, so that popular artists start next to none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegraph.session import written

#: Starting points that share one search: the bits of a positive 64-bit number.
_BITS = 62


def steps_from(links: DataFrame, starts: list[str]) -> DataFrame:
    """start, vertex, steps: the fewest ``links`` (from, to) that lead from each start to a vertex.

    Repeated links and links to oneself change nothing. A start reaches itself in 0 steps.
    """
    spark = links.sparkSession
    links = written(links.select("from", "to").dropna().filter("from != to").distinct(), "links")
    found = None
    for i in range(0, len(starts), _BITS):
        some = starts[i:i + _BITS]
        bits = spark.createDataFrame([(s, 1 << b) for b, s in enumerate(some)], "start string, bit long")
        reached = _reached(links, bits)
        one = reached.join(F.broadcast(bits), F.col("new").bitwiseAND(F.col("bit")) != 0).select("start", "vertex", "steps")
        found = one if found is None else found.unionByName(one)
    return found if found is not None else spark.createDataFrame([], "start string, vertex string, steps int")


def _reached(links: DataFrame, bits: DataFrame) -> DataFrame:
    """vertex, steps and the bits ``new`` of all starts that reach it first in that many steps."""
    front = written(bits.select(F.col("start").alias("vertex"), F.col("bit").alias("new")), "front")
    seen, levels, steps = front.withColumnRenamed("new", "all"), [front.withColumn("steps", F.lit(0))], 0
    while True:
        steps += 1
        next_ones = front.join(links, F.col("vertex") == F.col("from")).groupBy(F.col("to").alias("vertex")).agg(F.bit_or("new").alias("got"))
        state = written(seen.join(next_ones, "vertex", "full")
                        .select("vertex", F.coalesce("all", F.lit(0)).alias("before"), F.coalesce("got", F.lit(0)).alias("got"))
                        .select("vertex", F.col("before").bitwiseOR(F.col("got")).alias("all"),
                                F.col("got").bitwiseAND(F.bitwise_not("before")).alias("new")), "reached")
        front, seen = state.filter("new != 0").select("vertex", "new"), state.select("vertex", "all")
        if front.isEmpty():
            break
        levels.append(front.withColumn("steps", F.lit(steps)))
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def neighbour_links(pairs: DataFrame) -> DataFrame:
    """vertex, neighbours, linked_pairs: how many of a vertex's neighbours are each other's.

    ``pairs`` (a, b) link two vertices whatever their order and number; null and equal ones don't.
    """
    ends = pairs.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    ends = written(ends, "neighbours")
    degree = written(ends.select(F.explode(F.array("a", "b")).alias("vertex")).groupBy("vertex").agg(F.count("*").alias("neighbours")), "degrees")
    at = [degree.select(F.col("vertex").alias(end), F.struct("neighbours", "vertex").alias(f"place_{end}")) for end in "ab"]
    placed = ends.join(at[0], "a").join(at[1], "b")
    up = written(placed.select(F.least("place_a", "place_b")["vertex"].alias("low"), F.greatest("place_a", "place_b")["vertex"].alias("high")), "upward")
    corners = up.toDF("x", "y").join(up.toDF("y", "z"), "y").join(up.toDF("x", "z"), ["x", "z"], "left_semi")
    inside = corners.select(F.explode(F.array("x", "y", "z")).alias("vertex")).groupBy("vertex").agg(F.count("*").alias("linked_pairs"))
    return degree.join(inside, "vertex", "left").withColumn("linked_pairs", F.coalesce("linked_pairs", F.lit(0)))
