"""Artists that may be one and the same under several ids, by how their names are spelt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.operators.spelling import one_slip_apart
from tunegraph.session import written
from tunegraph.sources.tables import songs


def artist_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of different artists that are equal or one typing slip apart, whatever their case and spacing."""
    return near_matches(songs(spark, data_dir).select("artist_id", "artist_name"))


def near_matches(named: DataFrame) -> DataFrame:
    """name_a, name_b, edits (0 or 1) and how many artists have the first, the second and either name.

    ``named`` (artist_id, artist_name) may repeat rows; an artist has every name found with it.
    Pairs that belong to one artist alone are left out, and so are null and blank names.
    """
    name = F.trim(F.regexp_replace(F.lower("artist_name"), r"\p{IsWhite_Space}+", " "))
    has = written(named.select("artist_id", name.alias("text")).filter("artist_id IS NOT NULL AND text != ''").distinct(), "artist-names")
    names = written(has.groupBy("text").agg(F.count("*").alias("artists")).withColumn("id", F.monotonically_increasing_id()), "names")
    pairs = written(one_slip_apart(names.select("id", "text")), "name-pairs")

    # Only artists with several names can have both names of a pair.
    several = has.groupBy("artist_id").agg(F.count("*").alias("n")).filter("n > 1")
    both = has.join(several, "artist_id", "left_semi").join(names, "text").select("id", "artist_id")
    shared = pairs.join(both.toDF("a", "artist_id"), "a").join(both.toDF("b", "artist_id"), ["b", "artist_id"]) \
        .groupBy("a", "b").agg(F.count("*").alias("shared"))
    a, b = (names.select(F.col("id").alias(end), F.col("text").alias(f"name_{end}"), F.col("artists").alias(f"artists_{end}")) for end in "ab")
    near = pairs.join(shared, ["a", "b"], "left").join(a, "a").join(b, "b").select(
        "name_a", "name_b", F.lit(1).alias("edits"), "artists_a", "artists_b",
        (F.col("artists_a") + F.col("artists_b") - F.coalesce("shared", F.lit(0))).alias("artists"))
    equal = names.select(F.col("text").alias("name_a"), F.col("text").alias("name_b"), F.lit(0).alias("edits"),
                         F.col("artists").alias("artists_a"), F.col("artists").alias("artists_b"), "artists")
    return equal.unionByName(near).filter("artists > 1")
