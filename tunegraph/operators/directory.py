"""One record per artist from attributes that its songs repeat, not always alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunegraph.functions.numbers import trimmed, valid_double

_TEXTS = ["artist_name", "artist_location", "artist_mbid"]


def _commonest(kind: str, value: Column) -> Column:
    """The value of ``kind`` with most rows; ties go to the smallest. Other kinds are passed over."""
    return F.min_by(value, F.when(F.col("kind") == kind, F.struct(-F.col("n"), value)))


def commonest_attributes(song_info: DataFrame, texts: list[str]) -> DataFrame:
    """artist_id, ``texts`` and the latitude and longitude seen most often for every artist.

    White space around a text is not part of it, and empty texts don't count. All attributes are
    counted in one aggregate; an artist's rows shrink to its different values before the shuffle.
    """
    nothing = F.lit(None)
    seen = [F.struct(F.lit(c).alias("kind"), F.nullif(trimmed(c), F.lit("")).alias("text"),
                     nothing.cast("double").alias("lat"), nothing.cast("double").alias("lon")) for c in texts]
    seen.append(F.struct(F.lit("place").alias("kind"), nothing.cast("string").alias("text"),
                         valid_double("artist_latitude").alias("lat"), valid_double("artist_longitude").alias("lon")))
    values = song_info.filter("artist_id is not null").select("artist_id", F.explode(F.array(*seen)).alias("v")) \
        .select("artist_id", "v.*").filter("text is not null or lat is not null and lon is not null") \
        .groupBy("artist_id", "kind", "text", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    place = F.struct("lat", "lon")
    return values.groupBy("artist_id").agg(*(_commonest(c, F.col("text")).alias(c) for c in texts),
                                           _commonest("place", place).alias("place")) \
        .select("artist_id", *texts, F.col("place.lat").alias("latitude"), F.col("place.lon").alias("longitude"))


def artist_directory(song_info: DataFrame) -> DataFrame:
    """Name, location, id in other catalogues, place, mean scores and number of tracks of every artist."""
    known = song_info.filter("artist_id is not null").groupBy("artist_id").agg(
        F.avg(valid_double("artist_familiarity")).alias("mean_familiarity"),
        F.avg(valid_double("artist_hotness")).alias("mean_hotness"), F.countDistinct("track_id").alias("tracks"))
    return known.join(commonest_attributes(song_info, _TEXTS), "artist_id", "left") \
        .select("artist_id", *_TEXTS, "latitude", "longitude", "mean_familiarity", "mean_hotness", "tracks")
