"""Where artists stand in the similar-artist lists: clicks from the top, how close their scene is, and what holds it together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.operators import cores, paths
from tunegraph.operators.graph import weighted_pairs
from tunegraph.plans.artist_graph import TOP_ARTISTS_SQL, top_artists
from tunegraph.sources.tables import artist_terms, similar_artists


def artist_steps_from_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest clicks through similar-artist lists from each of the 30 most popular artists to others."""
    top = [r.artist_id for r in top_artists(spark, data_dir).collect()]
    found = paths.steps_from(similar_artists(spark, data_dir).toDF("from", "to"), top)
    return found.toDF("top_artist_id", "artist_id", "steps")


def artist_neighbour_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of an artist's similar artists are similar to each other, and which share of all pairs that is."""
    found = paths.neighbour_links(similar_artists(spark, data_dir).toDF("a", "b"))
    n = F.col("neighbours")
    return found.select(F.col("vertex").alias("artist_id"), "neighbours", "linked_pairs",
                        F.try_divide(F.col("linked_pairs"), n * (n - 1) / 2).alias("linked_share"))


def artist_graph_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep inside a tightly linked group of similar artists each one sits."""
    return cores.core_numbers(similar_artists(spark, data_dir).toDF("a", "b")).withColumnRenamed("vertex", "artist_id")


def strongest_artist_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links with the most shared terms that still join all artists of the shared-term graph."""
    pairs = weighted_pairs(artist_terms(spark, data_dir), similar_artists(spark, data_dir)).filter("a != b")
    links = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "weight").distinct()
    return cores.strongest_links(links).toDF("artist_a", "artist_b", "weight")


ARTIST_STEPS_FROM_TOP_SQL = f"""
WITH RECURSIVE
links AS (SELECT DISTINCT artist_id AS a, similar_id AS b FROM artist_similarity WHERE similar_id IS NOT NULL),
reached AS (
  SELECT artist_id AS top_artist_id, artist_id, 0 AS steps FROM ({TOP_ARTISTS_SQL}) t
  UNION
  SELECT r.top_artist_id, l.b, r.steps + 1 FROM reached r JOIN links l ON l.a = r.artist_id WHERE r.steps < 40)
SELECT top_artist_id, artist_id, CAST(min(steps) AS INTEGER) AS steps FROM reached GROUP BY ALL
"""

ARTIST_NEIGHBOUR_LINKS_SQL = """
WITH both_ways AS (
  SELECT artist_id AS a, similar_id AS b FROM artist_similarity WHERE artist_id != similar_id
  UNION SELECT similar_id, artist_id FROM artist_similarity WHERE artist_id != similar_id),
counted AS (SELECT a, count(*) AS n FROM both_ways GROUP BY a),
linked AS (
  SELECT x.a, count(*) AS pairs FROM both_ways x JOIN both_ways y ON x.a = y.a AND x.b < y.b
  JOIN both_ways z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT c.a AS artist_id, n AS neighbours, coalesce(pairs, 0) AS linked_pairs,
       CASE WHEN n > 1 THEN coalesce(pairs, 0) / (n * (n - 1) / 2.0) END AS linked_share
FROM counted c LEFT JOIN linked l ON l.a = c.a
"""
