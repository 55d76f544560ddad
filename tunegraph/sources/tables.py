"""Loading the catalogue tables and projecting typed song features.

The song file has 26 positional fields, all kept as text. Only a few are analysed; they are
parsed with :func:`tunegraph.functions.numbers.valid_double` where they are used, so that a
bad value in one field leaves the row in every analysis that does not read that field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.functions.numbers import valid_double

# The 26 fields of a song-file line, in file order.
SONG_COLUMNS = [
    "track_id", "title", "release", "artist_name", "artist_location",
    "duration", "loudness", "tempo", "key", "mode",
    "time_signature", "year", "energy", "end_of_fade_in", "start_of_fade_out",
    "artist_mbid", "artist_id", "artist_latitude", "artist_longitude", "artist_familiarity",
    "artist_hotness", "release_id", "track_digital_id", "song_id", "sample_rate",
    "song_hotness",
]

# The numeric song fields the analyses read.
NUMERIC_FEATURES = [
    "duration", "loudness", "tempo", "artist_familiarity", "artist_hotness", "song_hotness",
]

TERM_COLUMNS = ["artist_id", "term"]
SIMILARITY_COLUMNS = ["artist_id", "similar_id"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_info")


def artist_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "artist_term")


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "artist_similarity")


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_file_lines")


def numeric_features(df: DataFrame, features: list[str], keep: list[str] | None = None,
                     require_all: bool = True) -> DataFrame:
    """Project ``keep`` columns as written plus ``features`` parsed to doubles.

    With ``require_all`` the rows with any invalid feature are dropped; the filter runs on
    the parsed value, so a row missing one feature still serves analyses of the others.
    """
    keep = keep or []
    out = df.select(*[F.col(c) for c in keep],
                    *[valid_double(c).alias(c) for c in features])
    if require_all and features:
        cond = None
        for c in features:
            cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
        out = out.filter(cond)
    return out


def song_features(song_info: DataFrame) -> DataFrame:
    """Every song row with ids as written and the six numeric fields as doubles."""
    return numeric_features(song_info, NUMERIC_FEATURES,
                            keep=["track_id", "song_id", "artist_id"], require_all=False)
