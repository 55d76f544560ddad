"""The bottom-up song analyses: contiguous value ranges by midpoint merging.

Each analysis clusters the song rows whose analysed field is a valid number (repeats count)
into ``k`` contiguous ranges and reports ``artist_id`` as written, the value and the cluster
number (1.. by ascending position). The hotness analysis reads ``song_hotness``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunegraph.operators import hierarchy as h
from tunegraph.operators.directory import commonest_attributes
from tunegraph.operators.kmeans import assign_nearest
from tunegraph.plans.song_kmeans import run_analysis
from tunegraph.sources.tables import numeric_features, songs

# Analysis name -> analysed song field.
ANALYSES = {
    "loudness": "loudness",
    "duration": "duration",
    "tempo": "tempo",
    "hotness": "song_hotness",
}
K = 3


def feature_points(song_info: DataFrame, field: str) -> DataFrame:
    return numeric_features(song_info, [field], keep=["artist_id"])


def clustered(song_info: DataFrame, field: str, k: int = K):
    return h.agglomerative(feature_points(song_info, field), field, k)


def _labels(spark: SparkSession, data_dir: str, field: str, k: int = K) -> DataFrame:
    labelled, _, _ = clustered(songs(spark, data_dir), field, k)
    return labelled.select("artist_id", field, "cluster")


def agglomerative_loudness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three contiguous loudness ranges."""
    return _labels(spark, data_dir, "loudness")


def agglomerative_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three contiguous duration ranges."""
    return _labels(spark, data_dir, "duration")


def agglomerative_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three contiguous tempo ranges."""
    return _labels(spark, data_dir, "tempo")


def agglomerative_hotness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three contiguous song-hotness ranges."""
    return _labels(spark, data_dir, "song_hotness")


def agglomerative_loudness_k5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five contiguous loudness ranges."""
    return _labels(spark, data_dir, "loudness", 5)


def adjacent_gaps_loudness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap from each distinct loudness value to the next larger one."""
    pts = feature_points(songs(spark, data_dir), "loudness")
    return h.adjacent_gaps(pts, "loudness")


def closest_pair_loudness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest neighbouring pair of distinct loudness values (the first merge)."""
    pts = feature_points(songs(spark, data_dir), "loudness")
    return h.closest_pair(h.adjacent_gaps(pts, "loudness"))


def merge_closest_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loudness clusters after exactly one merge."""
    pts = feature_points(songs(spark, data_dir), "loudness")
    return h.merge_closest_once(pts, "loudness")


def agglomerative_merge_log_loudness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merge of the loudness values down to a single cluster."""
    pts = feature_points(songs(spark, data_dir), "loudness")
    return h.merge_log(pts, "loudness")


def agglomerative_cluster_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range, size and final position of the three clusters of each analysis."""
    song_info = songs(spark, data_dir)
    parts = []
    for name, field in ANALYSES.items():
        pts = feature_points(song_info, field)
        _, cuts, log = h.agglomerative(pts, field, K)
        b = h.cluster_bounds(pts, field, cuts, log)
        parts.append(b.select(F.lit(name).alias("analysis"), F.col("cluster").cast("int"),
                              "lo", "hi", "points", "position"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def agglomerative_cluster_artists(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The artists with most songs in each of the three loudness clusters, by name.

    Spark keeps only the first ``top`` of a cluster in each partition before it ranks them together.
    """
    song_info = songs(spark, data_dir)
    labelled, _, _ = clustered(song_info, "loudness")
    counts = labelled.groupBy("cluster", "artist_id").agg(
        F.count(F.lit(1)).alias("songs"), F.min("loudness").alias("lo"), F.max("loudness").alias("hi"))
    ranges = counts.groupBy("cluster").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    best = Window.partitionBy("cluster").orderBy(F.desc("songs"), "artist_id")
    ranked = counts.filter("artist_id is not null").withColumn("rank", F.row_number().over(best)) \
        .filter(F.col("rank") <= top).select("cluster", "rank", "artist_id", "songs")
    names = commonest_attributes(song_info.join(F.broadcast(ranked.select("artist_id")), "artist_id", "left_semi"), ["artist_name"])
    return ranked.join(ranges, "cluster").join(names, "artist_id", "left") \
        .select("cluster", "lo", "hi", "rank", "artist_id", "artist_name", "songs")


def kmeans_vs_agglomerative_loudness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by loudness k-means label and bottom-up loudness cluster.

    Both labels are functions of the value (fitted centroids, cut values), so they are
    computed side by side on the same rows.
    """
    song_info = songs(spark, data_dir)
    km = run_analysis(song_info, "loudness")
    pts = feature_points(song_info, "loudness")
    _, cuts, _ = h.agglomerative(pts, "loudness", K)
    both = assign_nearest(pts, ["loudness"], km.trace[-1].centroids, label="kmeans_cluster")
    both = h.label_by_cuts(both, "loudness", cuts, "agglomerative_cluster")
    return both.groupBy("kmeans_cluster", "agglomerative_cluster") \
        .agg(F.count(F.lit(1)).alias("points"))


def labelled_union(song_info: DataFrame, k: int = K) -> DataFrame:
    """All four analyses in one table: analysis, artist_id, value, cluster."""
    parts = []
    for name, field in ANALYSES.items():
        labelled, _, _ = clustered(song_info, field, k)
        parts.append(labelled.select(F.lit(name).alias("analysis"), "artist_id",
                                     F.col(field).alias("value"), "cluster"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------------------
# Reference SQL: the merge process one step at a time over a list of positions.

def _agglomerative_reference_sql(field: str, k: int = K) -> str:
    from tunegraph.functions.sql import valid_double_sql

    return f"""
WITH RECURSIVE pts AS (
  SELECT * FROM (SELECT artist_id, {valid_double_sql(field)} AS x FROM song_info)
  WHERE x IS NOT NULL
),
start AS (SELECT list(x ORDER BY x) AS pos, list(x ORDER BY x) AS lows
          FROM (SELECT DISTINCT x FROM pts)),
steps(pos, lows) AS (
  SELECT pos, lows FROM start
  UNION ALL
  SELECT list_concat(pos[1:i-1], [(pos[i] + pos[i+1]) / 2], pos[i+2:]),
         list_concat(lows[1:i], lows[i+2:])
  FROM (SELECT pos, lows,
               list_position(list_transform(g, lambda y: y <= tie), true) AS i
        FROM (SELECT *, list_min(g) * (1 + 1e-12) AS tie
              FROM (SELECT pos, lows,
                           list_transform(range(1, len(pos)), lambda j: pos[j+1] - pos[j]) AS g
                    FROM steps WHERE len(pos) > {k})))
),
final AS (SELECT lows FROM steps ORDER BY len(pos) LIMIT 1)
SELECT artist_id, x AS {field},
       CAST(len(list_filter(final.lows, lambda b: b <= x)) AS INTEGER) AS cluster
FROM pts, final
"""


AGGLOMERATIVE_LOUDNESS_SQL = _agglomerative_reference_sql("loudness")
AGGLOMERATIVE_DURATION_SQL = _agglomerative_reference_sql("duration")
AGGLOMERATIVE_TEMPO_SQL = _agglomerative_reference_sql("tempo")
AGGLOMERATIVE_HOTNESS_SQL = _agglomerative_reference_sql("song_hotness")
AGGLOMERATIVE_LOUDNESS_K5_SQL = _agglomerative_reference_sql("loudness", 5)


def _gaps_reference_sql() -> str:
    from tunegraph.functions.sql import valid_double_sql

    return f"""
WITH v AS (SELECT x AS value, count(*) AS points FROM
             (SELECT {valid_double_sql('loudness')} AS x FROM song_info)
           WHERE x IS NOT NULL GROUP BY x),
n AS (SELECT value, points, lead(value) OVER (ORDER BY value) AS next_value FROM v)
SELECT value, points, next_value, next_value - value AS gap FROM n WHERE next_value IS NOT NULL
"""


ADJACENT_GAPS_LOUDNESS_SQL = _gaps_reference_sql()

CLOSEST_PAIR_LOUDNESS_SQL = f"""
SELECT value, next_value, gap FROM ({ADJACENT_GAPS_LOUDNESS_SQL})
ORDER BY gap, value LIMIT 1
"""


def _merge_once_reference_sql() -> str:
    from tunegraph.functions.sql import valid_double_sql

    return f"""
WITH v AS (SELECT x AS value, count(*) AS points FROM
             (SELECT {valid_double_sql('loudness')} AS x FROM song_info)
           WHERE x IS NOT NULL GROUP BY x),
n AS (SELECT value, lead(value) OVER (ORDER BY value) AS next_value FROM v),
best AS (SELECT value, next_value FROM n WHERE next_value IS NOT NULL
         ORDER BY next_value - value, value LIMIT 1)
SELECT value AS lo, value AS hi, value AS position, points FROM v
WHERE value NOT IN (SELECT value FROM best UNION ALL SELECT next_value FROM best)
UNION ALL
SELECT b.value, b.next_value, (b.value + b.next_value) / 2,
       (SELECT sum(points) FROM v WHERE v.value IN (b.value, b.next_value))
FROM best b
"""


MERGE_CLOSEST_ONCE_SQL = _merge_once_reference_sql()


def _merge_steps_cte(field: str, k: int = 1, name: str = "") -> str:
    """``steps<name>``: one row per state, with the merge that made it (null at the start)."""
    from tunegraph.functions.sql import valid_double_sql

    return f"""pts{name} AS (
  SELECT * FROM (SELECT {valid_double_sql(field)} AS x FROM song_info) WHERE x IS NOT NULL
),
steps{name}(pos, lows, highs, cnt, boundary, gap, lo, hi, position, points) AS (
  SELECT list(x ORDER BY x), list(x ORDER BY x), list(x ORDER BY x), list(c ORDER BY x),
         CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
         CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT)
  FROM (SELECT x, count(*) AS c FROM pts{name} GROUP BY x)
  UNION ALL
  SELECT list_concat(pos[1:i-1], [(pos[i] + pos[i+1]) / 2], pos[i+2:]),
         list_concat(lows[1:i], lows[i+2:]),
         list_concat(highs[1:i-1], highs[i+1:]),
         list_concat(cnt[1:i-1], [cnt[i] + cnt[i+1]], cnt[i+2:]),
         lows[i+1], g[i], lows[i], highs[i+1], (pos[i] + pos[i+1]) / 2, cnt[i] + cnt[i+1]
  FROM (SELECT *, list_position(list_transform(g, lambda y: y <= tie), true) AS i
        FROM (SELECT *, list_min(g) * (1 + 1e-12) AS tie
              FROM (SELECT pos, lows, highs, cnt,
                           list_transform(range(1, len(pos)), lambda j: pos[j+1] - pos[j]) AS g
                    FROM steps{name} WHERE len(pos) > {k})))
)"""


AGGLOMERATIVE_MERGE_LOG_LOUDNESS_SQL = f"""
WITH RECURSIVE {_merge_steps_cte("loudness")}
SELECT boundary, gap, lo, hi, position, points FROM steps WHERE boundary IS NOT NULL
"""


def _cluster_bounds_sql(k: int = K) -> str:
    ctes, parts = [], []
    for name, field in ANALYSES.items():
        ctes.append(_merge_steps_cte(field, k, f"_{name}"))
        parts.append(f"""SELECT '{name}' AS analysis, CAST(i AS INTEGER) AS cluster,
       lows[i] AS lo, highs[i] AS hi, CAST(cnt[i] AS BIGINT) AS points, pos[i] AS position
FROM (SELECT * FROM steps_{name} ORDER BY len(pos) LIMIT 1) f,
     (SELECT unnest(range(1, {k} + 1)) AS i) r
WHERE i <= len(pos)""")
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(parts) + "\n"


AGGLOMERATIVE_CLUSTER_BOUNDS_SQL = _cluster_bounds_sql()


def _kmeans_vs_agglomerative_sql() -> str:
    from tunegraph.plans.song_kmeans import _analysis_sql

    q = _analysis_sql("loudness")
    return f"""
WITH RECURSIVE {q.ctes},
{_merge_steps_cte("loudness", K)},
final AS (SELECT lows FROM steps ORDER BY len(pos) LIMIT 1)
SELECT kmeans_cluster, agglomerative_cluster, count(*) AS points
FROM (SELECT {q.label()} AS kmeans_cluster,
             CAST(len(list_filter(final.lows, lambda b: b <= x0)) AS INTEGER)
                 AS agglomerative_cluster
      FROM {q.pts}, {q.model}, final WHERE r = {q.iterations}) t
GROUP BY 1, 2
"""


KMEANS_VS_AGGLOMERATIVE_LOUDNESS_SQL = _kmeans_vs_agglomerative_sql()
