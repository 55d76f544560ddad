"""What deliveries changed in each track, and which terms rise and fall over the decades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.functions.numbers import valid_double
from tunegraph.functions.sql import valid_double_sql
from tunegraph.operators.history import BLOCK_ROWS, with_previous
from tunegraph.plans.deliveries import CLASSIFIED_CTE
from tunegraph.sources import landing as ld
from tunegraph.sources.tables import SONG_COLUMNS, artist_terms, landed_lines, songs


def version_changes(song_info: DataFrame, lines: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per delivered version of a track and field that differs from the version before.

    A track's row in ``song_info`` is its first version, unless it has several that differ.
    """
    delivered = ld.song_rows_as_text(ld.accepted(lines, ld.SONG_PREFIX))
    whole = F.struct(*SONG_COLUMNS)
    # the least and the greatest row are combined before the shuffle, however often a track is listed
    first = song_info.join(delivered.select("track_id").distinct(), "track_id", "left_semi").groupBy("track_id") \
        .agg(F.min(whole).alias("v"), F.max(whole).alias("w")).filter(F.col("v").eqNullSafe(F.col("w"))) \
        .select(F.lit(None).cast("long").alias("line_id"), F.lit(None).cast("timestamp").alias("received_at"), "v.*")
    pairs = with_previous(delivered.unionByName(first), "track_id", [F.asc_nulls_first("received_at"), F.asc_nulls_first("line_id")], block_rows)
    fields = [F.struct(F.lit(c).alias("field"), F.col(f"previous.{c}").alias("old_value"), F.col(f"row.{c}").alias("new_value"))
              for c in SONG_COLUMNS]
    changed = F.filter(F.array(*fields), lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    return pairs.filter("previous is not null") \
        .select("row.track_id", "row.line_id", "row.received_at", F.col("previous.line_id").alias("previous_line_id"),
                F.explode(changed).alias("f")) \
        .select("track_id", "line_id", "received_at", "previous_line_id", "f.*")


def track_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field by field, what each delivered version of a track changed."""
    return version_changes(songs(spark, data_dir), landed_lines(spark, data_dir))


def term_decade_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each decade's songs whose artists carry a term, and how it moved since the decade before."""
    year = valid_double("year")
    dated = songs(spark, data_dir).select("artist_id", year.alias("year")).filter("year between 1 and 9999 and year = floor(year)")
    # one row per artist and decade, so that an artist with very many songs meets its terms once
    by_artist = dated.groupBy("artist_id", (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade")).agg(F.count("*").alias("songs"))
    terms = artist_terms(spark, data_dir).dropna().distinct()
    by_artist = by_artist.join(terms.select("artist_id").distinct(), "artist_id", "left_semi")
    totals = by_artist.groupBy("decade").agg(F.sum("songs").alias("total"))
    shares = by_artist.join(terms, "artist_id").groupBy("decade", "term").agg(F.sum("songs").alias("songs")) \
        .join(totals, "decade").withColumn("share", F.col("songs") / F.col("total"))
    earlier = shares.select((F.col("decade") + 10).alias("decade"), "term", F.col("share").alias("before"))
    known = totals.select((F.col("decade") + 10).alias("decade"), F.lit(0.0).alias("none"))
    return shares.join(earlier, ["decade", "term"], "left").join(known, "decade", "left") \
        .select("decade", "term", "songs", "share", (F.col("share") - F.coalesce("before", "none")).alias("change"))


_FIELDS = ", ".join(f"nullif(list_extract(f, {i + 1}), NULL) AS {c}" for i, c in enumerate(SONG_COLUMNS))
TRACK_VERSION_CHANGES_SQL = f"""
WITH {CLASSIFIED_CTE},
delivered AS (SELECT line_id, received_at, string_split(text, ';') AS f FROM r
              WHERE file_name LIKE 'incoming/song_info/%' AND NOT is_header AND reason IS NULL),
versions AS (
  SELECT line_id, received_at, {_FIELDS} FROM delivered
  UNION ALL SELECT NULL, NULL, {", ".join(f"any_value({c})" if c != "track_id" else c for c in SONG_COLUMNS)}
  FROM (SELECT DISTINCT {", ".join(SONG_COLUMNS)} FROM song_info) GROUP BY track_id HAVING count(*) = 1),
pairs AS (SELECT *, row_number() OVER w AS place, lag(line_id) OVER w AS previous_line_id,
                 {", ".join(f"lag({c}) OVER w AS old_{c}" for c in SONG_COLUMNS)}
          FROM versions WINDOW w AS (PARTITION BY track_id ORDER BY received_at NULLS FIRST, line_id NULLS FIRST))
{" UNION ALL ".join(f'''SELECT track_id, line_id, received_at, previous_line_id, '{c}' AS field, old_{c} AS old_value, {c} AS new_value
FROM pairs WHERE place > 1 AND old_{c} IS DISTINCT FROM {c}''' for c in SONG_COLUMNS)}
"""

TERM_DECADE_TRENDS_SQL = f"""
WITH terms AS (SELECT DISTINCT artist_id, term FROM artist_term WHERE term IS NOT NULL),
dated AS (SELECT artist_id, CAST(floor(y / 10) * 10 AS INTEGER) AS decade FROM (SELECT artist_id, {valid_double_sql("year")} AS y FROM song_info)
          WHERE y BETWEEN 1 AND 9999 AND y = floor(y) AND artist_id IN (SELECT artist_id FROM terms)),
totals AS (SELECT decade, count(*) AS total FROM dated GROUP BY decade),
shares AS (SELECT decade, term, count(*) AS songs, count(*) / any_value(total) AS share
           FROM dated JOIN terms USING (artist_id) JOIN totals USING (decade) GROUP BY decade, term)
SELECT s.decade, s.term, s.songs, s.share, CASE WHEN t.decade IS NOT NULL THEN s.share - coalesce(p.share, 0) END AS change
FROM shares s LEFT JOIN shares p ON p.decade = s.decade - 10 AND p.term = s.term LEFT JOIN totals t ON t.decade = s.decade - 10
"""
