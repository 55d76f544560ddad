"""Parsing the landing table of delivered text files.

Each row of ``song_file_lines`` is one physical line of a delivered file
``incoming/<kind>/<date>/<kind>_<batch>.csv``. A line is classified as

* a **header**: line 0 of its file, or any line equal to a line 0 of that file name;
* **bad**, with the first reason that applies: ``empty`` (only white space), ``no_delimiter``
  (no ``;``), ``bad_key`` (field 0 is not the kind's prefix followed by 16 characters from
  0-9 and A-Z; the prefix is ``TR`` for song files and ``AR`` otherwise);
* **accepted** otherwise.

One trailing carriage return is removed first. Fields are split on ``;`` with no quoting;
missing fields are null and extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunegraph.functions.numbers import valid_double
from tunegraph.sources.tables import SONG_COLUMNS

SONG_PREFIX = "incoming/song_info/"
TERM_PREFIX = "incoming/artist_terms/"
SIMILARITY_PREFIX = "incoming/similar_artists/"

# Analysed song fields and their 0-based positions in a song line.
SONG_FIELD_POSITIONS = {
    "track_id": 0, "duration": 5, "loudness": 6, "tempo": 7, "artist_id": 16,
    "artist_familiarity": 19, "artist_hotness": 20, "song_id": 23, "song_hotness": 25,
}
SONG_NUMBERS = ["duration", "loudness", "tempo", "artist_familiarity", "artist_hotness",
                "song_hotness"]


def stripped(col: Column | str = "line") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "\r\\z", "")


def file_kind(col: Column | str = "file_name") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.element_at(F.split(c, "/"), 2)


def field(text: Column, pos: int) -> Column:
    """Field ``pos`` (0-based) of a ``;``-separated line, null when missing."""
    return F.get(F.split(text, ";", -1), pos)


def bad_reason(text: Column, file_name: Column) -> Column:
    """The first failed check of a non-header line, or null when the line is accepted."""
    key = field(text, 0)
    key_ok = F.when(file_name.startswith(SONG_PREFIX), key.rlike(r"^TR[0-9A-Z]{16}\z")) \
        .otherwise(key.rlike(r"^AR[0-9A-Z]{16}\z"))
    return (F.when(text.rlike(r"^\s*$"), F.lit("empty"))
            .when(~text.contains(";"), F.lit("no_delimiter"))
            .when(~key_ok, F.lit("bad_key")))


def header_texts(lines: DataFrame) -> DataFrame:
    """Distinct (file_name, header text) of every delivered line 0."""
    return lines.filter(F.col("line_no") == 0) \
        .select("file_name", stripped().alias("header_text")).distinct()


def classify(lines: DataFrame, known_headers: DataFrame | None = None, *keep: str) -> DataFrame:
    """Every landed line with text, kind, is_header and reason (null when accepted), and the columns ``keep``.

    Headers are found by joining each line to its file's line-0 texts on
    ``(file_name, text)``; the key includes the text, so one very large file still spreads
    over many tasks. ``known_headers`` (file_name, header_text) adds line-0 texts seen
    earlier, for lines that arrive in later batches than their file's line 0.
    """
    base = lines.select("line_id", "file_name", "line_no", "received_at",
                        stripped().alias("text"), *keep)
    heads = header_texts(lines)
    if known_headers is not None:
        heads = heads.unionByName(known_headers.select("file_name", "header_text")).distinct()
    heads = heads.withColumn("header_match", F.lit(True))
    j = base.join(heads, (base["file_name"] == heads["file_name"])
                  & (base["text"] == heads["header_text"]), "left") \
        .select(base["*"], heads["header_match"])
    is_header = (F.col("line_no") == 0) | F.col("header_match").isNotNull()
    return j.select(
        "line_id", "file_name", "line_no", "received_at", "text",
        file_kind("file_name").alias("kind"), is_header.alias("is_header"),
        F.when(~is_header, bad_reason(F.col("text"), F.col("file_name"))).alias("reason"), *keep)


def quarantined(lines: DataFrame) -> DataFrame:
    """line_id, file_name, line_no, reason of every bad line."""
    c = classify(lines)
    return c.filter(F.col("reason").isNotNull()) \
        .select("line_id", "file_name", "line_no", "reason")


def accepted(lines: DataFrame, prefix: str) -> DataFrame:
    """Accepted lines of files under ``prefix``: line_id, received_at, text."""
    c = classify(lines.filter(F.col("file_name").startswith(prefix)))
    return c.filter(~F.col("is_header") & F.col("reason").isNull()) \
        .select("line_id", "received_at", "text", "file_name", "line_no")


def song_records(accepted_lines: DataFrame) -> DataFrame:
    """Typed song records of accepted song lines."""
    t = F.col("text")
    cols = [F.col("line_id"), F.col("received_at")]
    cols += [field(t, SONG_FIELD_POSITIONS[c]).alias(c) for c in ("track_id", "song_id",
                                                                  "artist_id")]
    cols += [valid_double(field(t, SONG_FIELD_POSITIONS[c])).alias(c) for c in SONG_NUMBERS]
    return accepted_lines.select(*cols)


def song_rows_as_text(accepted_lines: DataFrame, *keep: str) -> DataFrame:
    """The 26 song fields of each accepted line as text, plus line_id, received_at and the columns ``keep``."""
    t = F.col("text")
    return accepted_lines.select("line_id", "received_at", *keep,
                                 *[field(t, i).alias(c) for i, c in enumerate(SONG_COLUMNS)])


def parse_song_lines(lines: DataFrame) -> DataFrame:
    return song_records(accepted(lines, SONG_PREFIX))


def parse_artist_term_lines(lines: DataFrame) -> DataFrame:
    t = F.col("text")
    a = accepted(lines, TERM_PREFIX)
    term = field(t, 1)
    return a.select("line_id", "received_at", field(t, 0).alias("artist_id"),
                    F.when(term != "", term).alias("term"))


def parse_similarity_lines(lines: DataFrame) -> DataFrame:
    t = F.col("text")
    a = accepted(lines, SIMILARITY_PREFIX)
    sim = field(t, 1)
    return a.select("line_id", "received_at", field(t, 0).alias("artist_id"),
                    F.when(sim != "", sim).alias("similar_id"))
