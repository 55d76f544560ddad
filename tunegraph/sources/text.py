"""Reading the catalogue's ``;``-delimited text files by position.

The files have no quoting and no declared schema: a line is split on ``;`` and fields are
taken by position; missing fields are null and extra fields are ignored. Each file starts
with a header line, and *every* line equal to the first line of any input file is dropped,
including repeats of the header in the middle of a file.

The first line of each file is found without reading files on the driver: the text source
exposes each row's file and split start, and the first row of the split that starts at
byte 0 is the file's first line. Only the distinct header texts (one per file at most)
are collected, and they are broadcast for the anti-join only when their number is small.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.sources.tables import SIMILARITY_COLUMNS, SONG_COLUMNS, TERM_COLUMNS

# Stands for a null field in written files; an empty field is an empty text.
NULL_FIELD = "\\N"
# Distinct header texts at or below this count are broadcast to drop header lines.
BROADCAST_HEADERS = 10_000


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The lines of the text files at ``path`` with every header line removed."""
    raw = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"))
    # rows of a split are numbered in the order of its lines
    headers = raw.filter("block = 0").withColumn("place", F.monotonically_increasing_id()) \
        .groupBy("file").agg(F.min_by("value", "place").alias("header")) \
        .select("header").distinct()
    n = headers.count()
    if n <= BROADCAST_HEADERS:
        headers = F.broadcast(headers)
    lines = raw.select("value")
    return lines.join(headers, lines["value"] == headers["header"], "left_anti")


def read_delimited(spark: SparkSession, path: str | list[str], columns: list[str]) -> DataFrame:
    """Text files as string columns named by position."""
    parts = F.split(F.col("value"), ";", -1)
    return read_lines(spark, path).select(
        *[F.nullif(F.get(parts, i), F.lit(NULL_FIELD)).alias(name)
          for i, name in enumerate(columns)])


def read_songs(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The song file: the 26 positional fields as text."""
    return read_delimited(spark, path, SONG_COLUMNS)


def read_artist_terms(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return read_delimited(spark, path, TERM_COLUMNS)


def read_similar_artists(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return read_delimited(spark, path, SIMILARITY_COLUMNS)


def to_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows as ``;``-joined text lines (a value column), nulls marked so that no field moves."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_FIELD)) for c in columns]
    return df.select(F.concat_ws(";", *fields).alias("value"))


def write_delimited(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write rows as ``;``-delimited text, each part file starting with a header line.

    Fails when ``path`` exists.
    """
    header = ";".join(columns)

    def with_header(batches):
        yield pa.RecordBatch.from_pydict({"value": [header]})
        for batch in batches:
            yield pa.RecordBatch.from_arrays(batch.columns, ["value"])

    to_lines(df, columns).mapInArrow(with_header, "value string") \
        .write.mode("errorifexists").text(path)
