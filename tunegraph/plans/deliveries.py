"""Analyses of delivered files: parsing, quarantine, per-file summaries and merges.

``data_dir`` holds ``song_file_lines`` (the landing table) and ``song_info`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.operators.kmeans import assign_nearest
from tunegraph.operators.ordered import max_before
from tunegraph.plans.song_kmeans import run_analysis
from tunegraph.sources import landing as ld
from tunegraph.sources.tables import (NUMERIC_FEATURES, SONG_COLUMNS, landed_lines,
                                      song_features as project_features, songs)
from tunegraph.functions.numbers import valid_double
from tunegraph.session import scratch_path
from tunegraph.sources.versions import replace


def parse_song_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed song records of every accepted song line."""
    return ld.parse_song_lines(landed_lines(spark, data_dir))


def parse_artist_term_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(artist, term) records of accepted artist-term lines."""
    return ld.parse_artist_term_lines(landed_lines(spark, data_dir))


def parse_similarity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed (artist, similar artist) records of accepted similarity lines."""
    return ld.parse_similarity_lines(landed_lines(spark, data_dir))


def quarantine_song_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of delivered lines that cannot be loaded, with the reasons, as written."""
    return replace(ld.quarantined(landed_lines(spark, data_dir)), scratch_path(spark, "quarantine"))


def delivery_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: deliveries, line counts by class, first and last landing time."""
    c = ld.classify(landed_lines(spark, data_dir))
    return c.groupBy("file_name").agg(
        F.min("kind").alias("kind"),
        F.count(F.when(F.col("line_no") == 0, 1)).alias("deliveries"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("is_header"), 1)).alias("header_lines"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("bad_lines"),
        F.count(F.when(~F.col("is_header") & F.col("reason").isNull(), 1))
        .alias("accepted_lines"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose line 0 landed with a time earlier than some line landed before it."""
    lines = landed_lines(spark, data_dir).select("line_id", "file_name", "line_no",
                                                 "received_at")
    with_prev = max_before(lines, "line_id", "received_at", "latest_before")
    late = with_prev.filter((F.col("line_no") == 0)
                            & (F.col("received_at") < F.col("latest_before")))
    behind = F.floor((F.unix_micros("latest_before") - F.unix_micros("received_at")) / 1e6)
    return late.select("file_name", F.col("line_id").alias("first_line_id"), "received_at",
                       behind.cast("long").alias("behind_seconds"))


def merge_deliveries(song_info: DataFrame, lines: DataFrame) -> DataFrame:
    """The song table with delivered versions applied.

    The latest accepted line of a track (by received_at, then line_id) replaces all of the
    track's rows; other tracks keep their rows with exact repeats collapsed. ``max_by`` is a
    partial aggregate, so a track delivered many times adds one row per partition.
    """
    acc = ld.song_rows_as_text(ld.accepted(lines, ld.SONG_PREFIX))
    latest = acc.groupBy("track_id").agg(F.max_by(
        F.struct(*[F.col(c) for c in SONG_COLUMNS if c != "track_id"], F.col("line_id")),
        F.struct("received_at", "line_id")).alias("v"))
    delivered = latest.select("track_id",
                              *[F.col(f"v.{c}").alias(c) for c in SONG_COLUMNS if c != "track_id"],
                              F.col("v.line_id").alias("version_line_id"))
    kept = song_info.select(*SONG_COLUMNS) \
        .join(latest.select("track_id"), "track_id", "left_anti").distinct() \
        .withColumn("version_line_id", F.lit(None).cast("long"))
    return kept.select(*SONG_COLUMNS, "version_line_id").unionByName(
        delivered.select(*SONG_COLUMNS, "version_line_id"))


def upsert_song_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song table after merging every delivered song version, as written."""
    return replace(merge_deliveries(songs(spark, data_dir), landed_lines(spark, data_dir)), scratch_path(spark, "song_info"))


def song_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song rows projected to ids and the six numeric fields as doubles."""
    return project_features(songs(spark, data_dir))


def song_field_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric field: total, valid, missing and unreadable values, and the valid range."""
    s = songs(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in NUMERIC_FEATURES:
        v = valid_double(c)
        aggs += [F.count(v).alias(f"{c}__valid"),
                 F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__missing"),
                 F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    wide = s.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"{c}__valid").alias("valid_rows"),
                 F.col(f"{c}__missing").alias("missing_rows"),
                 F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"))
        for c in NUMERIC_FEATURES])).alias("f")
    out = wide.select("total_rows", stacked)
    return out.select(
        "f.field", "total_rows", F.col("f.valid_rows").alias("valid_rows"),
        F.col("f.missing_rows").alias("missing_rows"),
        (F.col("total_rows") - F.col("f.valid_rows") - F.col("f.missing_rows"))
        .alias("invalid_rows"),
        F.col("f.min_value").alias("min_value"), F.col("f.max_value").alias("max_value"))


def kmeans_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered songs labelled with the loudness model fitted on the song table."""
    model = run_analysis(songs(spark, data_dir), "loudness")
    parsed = parse_song_lines(spark, data_dir).filter(F.col("loudness").isNotNull())
    labelled = assign_nearest(parsed, ["loudness"], model.final_centroids)
    return labelled.select("line_id", "track_id", "loudness", "cluster")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over views named like the tables)

CLASSIFIED_CTE = """
l AS (SELECT line_id, file_name, line_no, received_at,
             regexp_replace(line, '\\r$', '') AS text FROM song_file_lines),
h AS (SELECT DISTINCT file_name, text FROM l WHERE line_no = 0),
c AS (SELECT l.*, split_part(file_name, '/', 2) AS kind,
             (line_no = 0 OR EXISTS (SELECT 1 FROM h WHERE h.file_name = l.file_name
                                     AND h.text = l.text)) AS is_header
      FROM l),
r AS (SELECT c.*, CASE WHEN is_header THEN NULL
                       WHEN regexp_full_match(text, '\\s*') THEN 'empty'
                       WHEN NOT contains(text, ';') THEN 'no_delimiter'
                       WHEN NOT regexp_full_match(split_part(text, ';', 1),
                            CASE WHEN starts_with(file_name, 'incoming/song_info/') THEN 'TR'
                                 ELSE 'AR' END || '[0-9A-Z]{16}') THEN 'bad_key'
                  END AS reason
      FROM c)"""

QUARANTINE_SONG_LINES_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT line_id, file_name, line_no, reason FROM r WHERE reason IS NOT NULL
"""


def _song_lines_sql() -> str:
    from tunegraph.functions.sql import valid_double_sql

    def f(i: int) -> str:
        return f"string_split(text, ';')[{i + 1}]"

    nums = ", ".join(f"{valid_double_sql(f(ld.SONG_FIELD_POSITIONS[c]))} AS {c}"
                     for c in ld.SONG_NUMBERS)
    return f"""
WITH {CLASSIFIED_CTE}
SELECT line_id, received_at, {f(0)} AS track_id, {f(23)} AS song_id, {f(16)} AS artist_id,
       {nums}
FROM r WHERE starts_with(file_name, 'incoming/song_info/') AND NOT is_header AND reason IS NULL
"""


PARSE_SONG_LINES_SQL = _song_lines_sql()

PARSE_ARTIST_TERM_LINES_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT line_id, received_at, string_split(text, ';')[1] AS artist_id,
       nullif(string_split(text, ';')[2], '') AS term
FROM r WHERE starts_with(file_name, 'incoming/artist_terms/') AND NOT is_header
         AND reason IS NULL
"""

PARSE_SIMILARITY_LINES_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT line_id, received_at, string_split(text, ';')[1] AS artist_id,
       nullif(string_split(text, ';')[2], '') AS similar_id
FROM r WHERE starts_with(file_name, 'incoming/similar_artists/') AND NOT is_header
         AND reason IS NULL
"""

DELIVERY_FILE_SUMMARY_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT file_name, min(kind) AS kind, count(*) FILTER (WHERE line_no = 0) AS deliveries,
       count(*) AS lines, count(*) FILTER (WHERE is_header) AS header_lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines,
       count(*) FILTER (WHERE NOT is_header AND reason IS NULL) AS accepted_lines,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM r GROUP BY file_name
"""

LATE_DELIVERY_REPORT_SQL = """
WITH m AS (SELECT line_id, file_name, line_no, received_at,
                  max(received_at) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING
                                         AND 1 PRECEDING) AS before
           FROM song_file_lines)
SELECT file_name, line_id AS first_line_id, received_at,
       CAST(floor((epoch_us(before) - epoch_us(received_at)) / 1e6) AS BIGINT) AS behind_seconds
FROM m WHERE line_no = 0 AND received_at < before
"""


def _upsert_sql() -> str:
    cols = ", ".join(f"string_split(text, ';')[{i + 1}] AS {c}" for i, c in enumerate(SONG_COLUMNS))
    names = ", ".join(SONG_COLUMNS)
    return f"""
WITH {CLASSIFIED_CTE},
acc AS (SELECT line_id, received_at, {cols} FROM r
        WHERE starts_with(file_name, 'incoming/song_info/') AND NOT is_header
              AND reason IS NULL),
latest AS (SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY track_id
           ORDER BY received_at DESC, line_id DESC) = 1)
SELECT DISTINCT {names}, CAST(NULL AS BIGINT) AS version_line_id FROM song_info
WHERE track_id NOT IN (SELECT track_id FROM latest)
UNION ALL
SELECT {names}, line_id AS version_line_id FROM latest
"""


UPSERT_SONG_DELIVERIES_SQL = _upsert_sql()


def _validity_sql() -> str:
    from tunegraph.functions.sql import valid_double_sql

    parts = []
    for c in NUMERIC_FEATURES:
        v = valid_double_sql(c)
        parts.append(f"""SELECT '{c}' AS field, count(*) AS total_rows, count({v}) AS valid_rows,
       count(*) FILTER (WHERE {c} IS NULL) AS missing_rows,
       count(*) - count({v}) - count(*) FILTER (WHERE {c} IS NULL) AS invalid_rows,
       min({v}) AS min_value, max({v}) AS max_value FROM song_info""")
    return "\nUNION ALL\n".join(parts)


SONG_FIELD_VALIDITY_SQL = _validity_sql()


def _features_sql() -> str:
    from tunegraph.functions.sql import valid_double_sql

    nums = ", ".join(f"{valid_double_sql(c)} AS {c}" for c in NUMERIC_FEATURES)
    return f"SELECT track_id, song_id, artist_id, {nums} FROM song_info"


SONG_FEATURES_SQL = _features_sql()


def _model_scoring_sql() -> str:
    from tunegraph.plans.song_kmeans import ITERATIONS, _analysis_sql

    # Row ITERATIONS + 1 of the model holds the centroids after the tenth move.
    q = _analysis_sql("loudness", iterations=ITERATIONS + 1)
    return f"""
WITH RECURSIVE {q.ctes},
parsed AS (SELECT line_id, track_id, loudness AS x0 FROM ({PARSE_SONG_LINES_SQL}) s
           WHERE loudness IS NOT NULL)
SELECT line_id, track_id, x0 AS loudness, {q.label()} AS cluster
FROM parsed, {q.model} WHERE r = {q.iterations}
"""


KMEANS_MODEL_SCORING_SQL = _model_scoring_sql()
