"""The streaming analyses, run over the landing table in ``data_dir`` until it is consumed.

Each function streams ``song_file_lines.parquet`` from ``data_dir`` into a fresh folder
under the session's checkpoint folder (progress and outputs), processes everything
available, and returns the job's keyed result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunegraph.session import scratch_path
from tunegraph.streaming import deliveries as sd

# In braces it is a pattern, which the stream reader takes for a file and for a folder of files.
LANDING_TABLE = "{song_file_lines.parquet}"


def _run(spark: SparkSession, data_dir: str, name: str, process) -> str:
    root = scratch_path(spark, name)
    sd.run_stream(sd.landing_stream(spark, f"{data_dir}/{LANDING_TABLE}"), process, root)
    return root


def stream_ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed song records ingested from the landing stream."""
    root = _run(spark, data_dir, "stream-ingest", sd.ingest_batch)
    return sd.ingested_songs(spark, root)


def stream_artist_song_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-artist delivered lines, distinct tracks and last landing time."""
    root = _run(spark, data_dir, "stream-artist-counts", sd.artist_counts_batch)
    return sd.artist_counts(spark, root)


def stream_hourly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per hour and kind, by class, late lines in their own hour."""
    root = _run(spark, data_dir, "stream-hourly", sd.hourly_batch)
    return sd.hourly_counts(spark, root)


def stream_delivery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """When suppliers deliver and how much: bursts of lines of one kind, at most ten minutes apart."""
    root = _run(spark, data_dir, "stream-sessions", sd.sessions_batch)
    return sd.delivery_sessions(spark, root)


def stream_latest_track_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest accepted version of every delivered track."""
    root = _run(spark, data_dir, "stream-latest-versions", sd.latest_versions_batch)
    return sd.latest_versions(spark, root)


def stream_hourly_deliveries_watermarked(spark: SparkSession, data_dir: str,
                                         files_per_batch: int | None = None) -> DataFrame:
    """Hourly lines per kind, dropping lines more than an hour behind the watermark.

    The watermark moves between micro-batches, so within one no line is late.
    """
    root = scratch_path(spark, "stream-hourly-watermarked")
    lines = sd.landing_stream(spark, f"{data_dir}/{LANDING_TABLE}", files_per_batch)
    sd.run_stream(sd.hourly_watermarked(lines), sd.open_hours_batch, root, output_mode="update")
    return sd.open_hours(spark, root)


# ---------------------------------------------------------------------------------------
# Reference SQL over the whole landing table (DuckDB dialect)

def _reference_sql():
    from tunegraph.functions.sql import valid_double_sql
    from tunegraph.plans.deliveries import CLASSIFIED_CTE, PARSE_SONG_LINES_SQL

    acc = """acc AS (SELECT * FROM r WHERE starts_with(file_name, 'incoming/song_info/')
                  AND NOT is_header AND reason IS NULL)"""
    counts = f"""
WITH {CLASSIFIED_CTE}, {acc},
a AS (SELECT string_split(text, ';')[17] AS artist_id, string_split(text, ';')[1] AS track_id,
             file_name, line_no, received_at FROM acc)
SELECT artist_id, count(DISTINCT (file_name, line_no)) AS delivered_lines,
       count(DISTINCT track_id) AS distinct_tracks, max(received_at) AS last_received_at
FROM a WHERE artist_id IS NOT NULL GROUP BY artist_id
"""
    hourly = f"""
WITH {CLASSIFIED_CTE}
SELECT date_trunc('hour', received_at) AS window_start, kind, count(*) AS lines,
       count(*) FILTER (WHERE is_header) AS header_lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines,
       count(*) FILTER (WHERE NOT is_header AND reason IS NULL) AS accepted_lines
FROM r GROUP BY 1, 2
"""

    def f(i: int) -> str:
        return f"string_split(text, ';')[{i + 1}]"

    latest = f"""
WITH {CLASSIFIED_CTE}, {acc},
v AS (SELECT {f(0)} AS track_id, line_id, received_at, {f(23)} AS song_id, {f(16)} AS artist_id,
             {valid_double_sql(f(6))} AS loudness, {valid_double_sql(f(7))} AS tempo,
             {valid_double_sql(f(5))} AS duration, {valid_double_sql(f(25))} AS song_hotness,
             count(*) OVER (PARTITION BY {f(0)}) AS versions
      FROM acc)
SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY track_id
                                           ORDER BY received_at DESC, line_id DESC) = 1
"""
    return PARSE_SONG_LINES_SQL, counts, hourly, latest


(STREAM_INGEST_DELIVERIES_SQL, STREAM_ARTIST_SONG_COUNTS_SQL, STREAM_HOURLY_DELIVERIES_SQL,
 STREAM_LATEST_TRACK_VERSIONS_SQL) = _reference_sql()

STREAM_DELIVERY_SESSIONS_SQL = """
WITH l AS (SELECT split_part(file_name, '/', 2) AS kind, file_name, received_at, line_id FROM song_file_lines),
g AS (SELECT *, CASE WHEN received_at > lag(received_at) OVER (PARTITION BY kind ORDER BY received_at, line_id)
                          + INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS starts FROM l),
s AS (SELECT *, sum(starts) OVER (PARTITION BY kind ORDER BY received_at, line_id) AS session FROM g)
SELECT kind, min(received_at) AS session_start, max(received_at) AS last_received_at,
       count(DISTINCT file_name) AS files, count(*) AS lines
FROM s GROUP BY kind, session
"""
