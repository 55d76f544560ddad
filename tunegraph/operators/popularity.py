"""Artist statistics and popularity.

``popularity = mean_familiarity x (song_count x similar_count)``, where ``song_count`` counts
every song row of the artist (repeats and rows with bad fields included), ``similar_count``
the artist's rows in the similar-artist list with a non-null similar artist (repeats and
self-loops included), and ``mean_familiarity`` averages the valid familiarity values. An
artist lacking any of the three is not scored. The counts multiply as 64-bit integers.

All statistics are plain grouped aggregates, so Spark combines them map-side before the
shuffle; an artist holding a large share of the rows costs one partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.functions.numbers import valid_double
from tunegraph.operators.ranking import global_rank


def song_stats(song_info: DataFrame) -> DataFrame:
    """Per non-null artist_id: song_rows, familiarity_rows and mean_familiarity."""
    fam = valid_double("artist_familiarity")
    return (song_info.filter(F.col("artist_id").isNotNull())
            .select("artist_id", fam.alias("fam"))
            .groupBy("artist_id")
            .agg(F.count(F.lit(1)).alias("song_rows"),
                 F.count("fam").alias("familiarity_rows"),
                 F.avg("fam").alias("mean_familiarity")))


def similarity_stats(similarity: DataFrame) -> DataFrame:
    """Per artist_id: similar_rows (non-null similar_id rows) and distinct_similar."""
    return (similarity.filter(F.col("similar_id").isNotNull())
            .groupBy("artist_id")
            .agg(F.count(F.lit(1)).alias("similar_rows"),
                 F.countDistinct("similar_id").alias("distinct_similar")))


def artist_stats(song_info: DataFrame, similarity: DataFrame) -> DataFrame:
    """Counts for every artist named in either table (zeros where it is absent)."""
    s = song_stats(song_info)
    m = similarity_stats(similarity)
    j = s.join(m, "artist_id", "full_outer")
    return j.select(
        "artist_id",
        F.coalesce("song_rows", F.lit(0)).cast("long").alias("song_rows"),
        F.coalesce("familiarity_rows", F.lit(0)).cast("long").alias("familiarity_rows"),
        F.col("mean_familiarity").cast("double").alias("mean_familiarity"),
        F.coalesce("similar_rows", F.lit(0)).cast("long").alias("similar_rows"),
        F.coalesce("distinct_similar", F.lit(0)).cast("long").alias("distinct_similar"))


def scored_artists(song_info: DataFrame, similarity: DataFrame) -> DataFrame:
    """Every scorable artist: artist_id, song_count, similar_count, mean_familiarity, popularity."""
    s = song_stats(song_info).filter(F.col("mean_familiarity").isNotNull())
    m = similarity.filter(F.col("similar_id").isNotNull()) \
        .groupBy("artist_id").agg(F.count(F.lit(1)).alias("similar_count"))
    j = s.join(m, "artist_id")
    product = (F.col("song_rows").cast("long") * F.col("similar_count").cast("long"))
    return j.select(
        "artist_id",
        F.col("song_rows").cast("long").alias("song_count"),
        F.col("similar_count").cast("long").alias("similar_count"),
        F.col("mean_familiarity").cast("double").alias("mean_familiarity"),
        (F.col("mean_familiarity") * product.cast("double")).alias("popularity"))


def popularity_order() -> list:
    """Popularity descending, then artist_id ascending: a total order of scored artists."""
    return [F.col("popularity").desc(), F.col("artist_id").asc()]


def artist_popularity(song_info: DataFrame, similarity: DataFrame) -> DataFrame:
    """All scored artists ranked by popularity (descending), ties by artist_id."""
    ranked = global_rank(scored_artists(song_info, similarity), popularity_order())
    return ranked.select(F.col("rank").cast("int").alias("rank"), "artist_id", "song_count",
                         "similar_count", "mean_familiarity", "popularity")


def top_artists(song_info: DataFrame, similarity: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` most popular artists: rank, artist_id, popularity.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a merge of at most
    ``n`` rows per partition, so only those rows meet in one task.
    """
    top = scored_artists(song_info, similarity).orderBy(*popularity_order()).limit(n)
    rank = F.row_number().over(Window.orderBy(*popularity_order()))
    return top.select(rank.cast("int").alias("rank"), "artist_id", "popularity")
