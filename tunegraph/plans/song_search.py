"""Finding songs that sound alike by their numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.operators.neighbours import nearest_points
from tunegraph.session import written
from tunegraph.sources.tables import numeric_features, songs

FEATURES = ["duration", "loudness", "tempo"]


def similar_tracks(song_info: DataFrame, k: int = 5) -> DataFrame:
    """track_id, rank, similar_id, distance: the ``k`` tracks closest in duration, loudness and tempo.

    A track's value is the mean over its rows with a valid one; tracks that lack a feature take no
    part. Each feature is divided by its standard deviation; one that never varies is ignored.
    """
    tracks = written(numeric_features(song_info, FEATURES, ["track_id"], require_all=False)
                     .groupBy("track_id").agg(*(F.avg(f).alias(f) for f in FEATURES)).dropna(), "track-features")
    spread = tracks.agg(*(F.when(F.min(f) < F.max(f), F.stddev_pop(f)).alias(f) for f in FEATURES)).first()
    # over infinity, a feature that never varies is 0 everywhere
    scaled = tracks.select("track_id", *((F.col(f) / F.lit(spread[f] or float("inf"))).alias(f) for f in FEATURES))
    return nearest_points(scaled, FEATURES, k, "track_id") \
        .select(F.col("id").alias("track_id"), "rank", F.col("near_id").alias("similar_id"), "distance")


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five tracks closest to every track."""
    return similar_tracks(songs(spark, data_dir))
