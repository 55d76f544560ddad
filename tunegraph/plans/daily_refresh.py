"""Keeping the catalogue up to date day by day, from the lines that landed since the last refresh.

Every song row keeps when its version landed, so a day's lines are enough to tell which tracks
change. There is one refresh for each day. All days that have landed since the last run are worked
out together, in order within each track or pair, so the time of a run doesn't follow the number of days.

A run writes its tables to a folder of its own, ``<root>/<its last refresh>``, and counts once it is in the
table ``<root>/log``. Each row says which refresh brought it (``since``) and which replaced it (``until``), so
that the tables can be read as any refresh left them. A run that is stopped before leaves the last one as
it was, and the next run starts from there: no line is lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunegraph.operators.ordered import max_before
from tunegraph.plans.deliveries import CLASSIFIED_CTE
from tunegraph.session import scratch_path, written
from tunegraph.sources import landing as ld
from tunegraph.sources.tables import SONG_COLUMNS, artist_terms, landed_lines, similar_artists, songs
from tunegraph.sources.versions import current, replace

LOG = "run int, refresh int, last_line_id long, day date, kind string, lines long, added long, replaced long, unchanged long"
#: Tables by the kind of file that brings their rows.
TABLES = {"song_info": "song_info", "artist_terms": "artist_term", "similar_artists": "artist_similarity"}
_VERSION = "struct<received_at:timestamp,line_id:bigint>"
_FATES = ("added", "replaced", "unchanged")


def with_later_versions(table: DataFrame, accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``table`` with the tracks of ``accepted`` song lines that are new or landed later, and each track's fate by refresh.

    ``version`` holds when a row landed and on which line; it is null for rows that no delivery brought.
    """
    version = F.struct("received_at", "line_id")
    latest = ld.song_rows_as_text(accepted, "refresh").groupBy("track_id", "refresh") \
        .agg(F.max_by(F.struct(*SONG_COLUMNS, version.alias("version")), version).alias("row"))
    given = table.groupBy("track_id").agg(F.max("version").alias("given"), F.lit(True).alias("known"))
    earlier = Window.partitionBy("track_id").orderBy("refresh").rowsBetween(Window.unboundedPreceding, -1)
    kept = F.greatest("given", F.max("row.version").over(earlier))
    fate = F.when(F.col("known").isNull() & F.col("kept").isNull(), "added") \
        .when(F.col("kept").isNull() | (F.col("row.version") > F.col("kept")), "replaced").otherwise("unchanged")
    tracks = latest.join(given, "track_id", "left").withColumn("kept", kept).select("track_id", "refresh", "row", fate.alias("fate"))
    tracks = written(tracks, "delivered-tracks")
    taken = tracks.filter("fate != 'unchanged'")
    next_one = F.lead("refresh").over(Window.partitionBy("track_id").orderBy("refresh"))
    brought = taken.select("row.*", F.col("refresh").alias("since"), next_one.alias("until"))
    ended = taken.groupBy("track_id").agg(F.min("refresh").alias("until"))
    return table.drop("until").join(ended, "track_id", "left").unionByName(brought), tracks


def with_new_pairs(table: DataFrame, accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``table`` with the pairs of ``accepted`` lines that it lacks, and each pair's fate by refresh."""
    key, other = (c for c in table.columns if c not in ("since", "until"))
    second = ld.field(F.col("text"), 1)
    pairs = accepted.select(ld.field(F.col("text"), 0).alias(key), F.when(second != "", second).alias(other), "refresh").dropna().distinct()
    known = table.select(key, other).distinct().withColumn("known", F.lit(True))
    first = F.min("refresh").over(Window.partitionBy(key, other))
    fate = F.when(F.col("known").isNull() & (F.col("refresh") == F.col("first")), "added").otherwise("unchanged").alias("fate")
    pairs = written(pairs.withColumn("first", first).join(known, [key, other], "left").select(key, other, "refresh", fate), "delivered-pairs")
    added = pairs.filter("fate = 'added'").select(key, other, F.col("refresh").alias("since"), F.lit(None).cast("int").alias("until"))
    return table.unionByName(added), pairs


def _by_day(lines: DataFrame, after, done: int) -> DataFrame:
    """``lines`` with the day that each belongs to, and the number of that day's refresh, counted on from ``done``.

    Lines that land late belong to the day that had begun when they did, so days follow line ids.
    """
    seen = max_before(lines, "line_id", "received_at", "before")
    begun = F.date_from_unix_date(F.floor(F.unix_seconds(F.greatest("received_at", "before")) / 86400).cast("int"))
    dated = written(seen.withColumn("day", F.greatest(begun, F.lit(after).cast("date"))).drop("before"), "dated-lines")
    # one row for each day
    days = dated.select("day").distinct().withColumn("refresh", F.row_number().over(Window.orderBy("day")) + done)
    return dated.join(F.broadcast(days), "day")


def refresh_days(given: dict[str, DataFrame], lines: DataFrame, root: str) -> DataFrame:
    """Apply the ``lines`` landed since the last refresh under ``root``, day after day, and return the log.

    ``given`` has the tables to start from, by name. The log has one row for each day and kind of file.
    If one day's lines came to several refreshes, it has a row for each.
    """
    spark = lines.sparkSession
    log = current(spark, f"{root}/log")
    done = None if log is None else log.agg(F.max("refresh").alias("refresh"), F.max("last_line_id").alias("line"), F.max("day").alias("day")).first()
    if done:
        lines = lines.filter(F.col("line_id") > done.line)
        tables = refreshed_tables(spark, root)
    else:
        version = F.lit(None).cast(_VERSION).alias("version")
        tables = {**given, "song_info": given["song_info"].select(*SONG_COLUMNS, version).distinct(),
                  "headers": spark.createDataFrame([], "file_name string, header_text string")}
        tables = {name: table.withColumn("since", F.lit(0)) for name, table in tables.items()}
    if log is None:
        log = spark.createDataFrame([], LOG)
    if lines.isEmpty():
        return log
    landed = _by_day(lines, done and done.day, done.refresh if done else 0)
    number = landed.agg(F.max("refresh")).first()[0]
    tables = {name: table.withColumn("until", F.lit(None).cast("int")) for name, table in tables.items()}
    sorted_out = written(ld.classify(landed, tables["headers"], "refresh", "day"), "landed-lines")
    headers = landed.filter("line_no = 0").groupBy("file_name", ld.stripped().alias("header_text")).agg(F.min("refresh").alias("since")) \
        .join(tables["headers"], ["file_name", "header_text"], "left_anti").withColumn("until", F.lit(None).cast("int"))
    new = {"headers": tables["headers"].unionByName(headers),
           "quarantine": sorted_out.filter("reason IS NOT NULL").select("line_id", "file_name", "line_no", "reason", F.col("refresh").alias("since"))}
    fates = []
    for kind, name in TABLES.items():
        accepted = sorted_out.filter((F.col("kind") == kind) & ~F.col("is_header") & F.col("reason").isNull())
        apply = with_later_versions if name == "song_info" else with_new_pairs
        new[name], items = apply(tables[name], accepted)
        fates.append(items.groupBy("refresh", F.lit(kind).alias("kind")).agg(*(F.count_if(F.col("fate") == f).alias(f) for f in _FATES)))
    for name, table in new.items():
        replace(table, f"{root}/{number}/{name}")
    last = sorted_out.groupBy("refresh").agg(F.max("line_id").alias("last_line_id"))
    rows = sorted_out.groupBy("refresh", "day", "kind").agg(F.count("*").alias("lines")).join(last, "refresh") \
        .join(fates[0].unionByName(fates[1]).unionByName(fates[2]), ["refresh", "kind"], "left").fillna(0, _FATES).withColumn("run", F.lit(number))
    return replace(log.unionByName(rows.select(log.columns)).coalesce(1), f"{root}/log")


def refreshed_tables(spark: SparkSession, root: str, refresh: int | None = None) -> dict[str, DataFrame]:
    """The tables under ``root`` as the given ``refresh`` left them, by default the last finished one.

    ``headers`` has the first lines of all files so far.
    """
    runs = current(spark, f"{root}/log").select("run").distinct()
    number = refresh or runs.agg(F.max("run")).first()[0]
    run = runs.filter(F.col("run") >= number).agg(F.min("run")).first()[0]
    valid = (F.col("since") <= number) & (F.col("until").isNull() | (F.col("until") > number))
    return {name: current(spark, f"{root}/{run}/{name}").filter(valid).drop("until") for name in (*TABLES.values(), "headers")}


def daily_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each day's deliveries changed in a new copy of the catalogue that is refreshed day by day."""
    given = {"song_info": songs(spark, data_dir), "artist_term": artist_terms(spark, data_dir),
             "artist_similarity": similar_artists(spark, data_dir)}
    log = refresh_days(given, landed_lines(spark, data_dir), scratch_path(spark, "daily-catalogue"))
    return log.select("day", "kind", "lines", "added", "replaced", "unchanged")


DAILY_REFRESH_RUN_SQL = f"""
WITH {CLASSIFIED_CTE},
d AS (SELECT *, CAST(max(received_at) OVER (ORDER BY line_id) AT TIME ZONE 'UTC' AS DATE) AS day,
             string_split(text, ';')[1] AS k1, nullif(string_split(text, ';')[2], '') AS k2,
             NOT is_header AND reason IS NULL AS ok FROM r),
best AS (SELECT day, k1, max((received_at, line_id)) AS v FROM d WHERE ok AND kind = 'song_info' GROUP BY day, k1),
before AS (SELECT *, max(v) OVER (PARTITION BY k1 ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS kept,
                  k1 IN (SELECT track_id FROM song_info) AS given FROM best),
pairs AS (SELECT kind, k1, k2, day, row_number() OVER (PARTITION BY kind, k1, k2 ORDER BY day) > 1
                 OR CASE kind WHEN 'artist_terms' THEN EXISTS (SELECT 1 FROM artist_term t WHERE t.artist_id = k1 AND t.term = k2)
                    ELSE EXISTS (SELECT 1 FROM artist_similarity s WHERE s.artist_id = k1 AND s.similar_id = k2) END AS known
          FROM (SELECT DISTINCT kind, k1, k2, day FROM d WHERE ok AND kind != 'song_info' AND k2 IS NOT NULL)),
fates AS (
  SELECT day, 'song_info' AS kind, CASE WHEN kept IS NULL AND NOT given THEN 'added'
                                        WHEN kept IS NULL OR v > kept THEN 'replaced' ELSE 'unchanged' END AS fate FROM before
  UNION ALL SELECT day, kind, CASE WHEN known THEN 'unchanged' ELSE 'added' END FROM pairs),
counted AS (SELECT day, kind, count(*) FILTER (WHERE fate = 'added') AS added, count(*) FILTER (WHERE fate = 'replaced') AS replaced,
                   count(*) FILTER (WHERE fate = 'unchanged') AS unchanged FROM fates GROUP BY day, kind)
SELECT l.day, l.kind, l.lines, coalesce(added, 0) AS added, coalesce(replaced, 0) AS replaced, coalesce(unchanged, 0) AS unchanged
FROM (SELECT day, kind, count(*) AS lines FROM d GROUP BY day, kind) l LEFT JOIN counted c ON c.day = l.day AND c.kind = l.kind
"""
