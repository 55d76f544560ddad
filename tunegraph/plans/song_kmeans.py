"""The song k-means analyses: fixed seeds, ten rounds, one feature or two.

Each analysis clusters the rows of ``song_info`` whose analysed fields are valid numbers;
repeated rows are separate points. The five presets and their seeds:

=================  ===================================  =============================
analysis           features                             seeds (labels 0, 1, 2)
=================  ===================================  =============================
loudness           loudness                             0, -10, -30
tempo              tempo                                0, 100, 200
duration           duration                             0, 1000, 1500
song_hotness       song_hotness                         0, 0.3, 0.7
combined_hotness   artist_hotness, song_hotness         (0, 0), (0.3, 0.3), (0.7, 0.7)
=================  ===================================  =============================
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunegraph.operators.kmeans import KMeansResult, assign_nearest, kmeans, trace_rows
from tunegraph.sources.tables import numeric_features, songs

# Analysis name -> (features, seeds); the seed order gives the labels.
ANALYSES: dict[str, tuple[list[str], list]] = {
    "loudness": (["loudness"], [0.0, -10.0, -30.0]),
    "tempo": (["tempo"], [0.0, 100.0, 200.0]),
    "duration": (["duration"], [0.0, 1000.0, 1500.0]),
    "song_hotness": (["song_hotness"], [0.0, 0.3, 0.7]),
    "combined_hotness": (["artist_hotness", "song_hotness"],
                         [(0.0, 0.0), (0.3, 0.3), (0.7, 0.7)]),
}

# Evenly spaced tempo seeds for the five-cluster variant.
TEMPO_K5_SEEDS = [0.0, 60.0, 120.0, 180.0, 240.0]

ITERATIONS = 10


def analysis_points(song_info: DataFrame, analysis: str, keep=("song_id",)) -> DataFrame:
    features, _ = ANALYSES[analysis]
    return numeric_features(song_info, features, keep=list(keep))


def run_analysis(song_info: DataFrame, analysis: str, iterations: int = ITERATIONS,
                 keep=("song_id",), seeds=None, until_stable: bool = False) -> KMeansResult:
    features, default_seeds = ANALYSES[analysis]
    points = analysis_points(song_info, analysis, keep)
    return kmeans(points, features, seeds or default_seeds, iterations, until_stable=until_stable)


def labels_for(spark: SparkSession, data_dir: str, analysis: str) -> DataFrame:
    result = run_analysis(songs(spark, data_dir), analysis)
    return result.labels.select("song_id", *result.features, "cluster")


def kmeans_loudness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three loudness clusters after ten rounds from seeds 0, -10, -30."""
    return labels_for(spark, data_dir, "loudness")


def kmeans_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three tempo clusters after ten rounds from seeds 0, 100, 200."""
    return labels_for(spark, data_dir, "tempo")


def kmeans_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three duration clusters after ten rounds from seeds 0, 1000, 1500."""
    return labels_for(spark, data_dir, "duration")


def kmeans_song_hotness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three song-hotness clusters after ten rounds from seeds 0, 0.3, 0.7."""
    return labels_for(spark, data_dir, "song_hotness")


def kmeans_combined_hotness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three clusters of (artist hotness, song hotness) by 2-D k-means."""
    return labels_for(spark, data_dir, "combined_hotness")


def kmeans_tempo_k5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five tempo clusters from evenly spaced seeds 0, 60, 120, 180, 240."""
    result = run_analysis(songs(spark, data_dir), "tempo", seeds=TEMPO_K5_SEEDS)
    return result.labels.select("song_id", "tempo", "cluster")


def kmeans_loudness_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared error of loudness k-means for k from 2 to 8, to choose k by the elbow.

    Seeds are spread evenly from the smallest to the largest value.
    """
    song_info = songs(spark, data_dir)
    ends = analysis_points(song_info, "loudness").agg(F.min("loudness"), F.max("loudness"), F.count("loudness")).first()
    rows = []
    if ends[2]:
        for k in range(2, 9):
            seeds = [ends[0] + i * (ends[1] - ends[0]) / (k - 1) for i in range(k)]
            last = run_analysis(song_info, "loudness", seeds=seeds).trace[-1]
            rows.append((k, ends[2], float(last.sse)))
    return spark.createDataFrame(rows, "k int, points long, sse double")


def kmeans_year_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of release years from one seed per decade, beside the decades themselves.

    A year of 0 is unknown. There are at most 1,000 decades, so their counts fit the driver.
    """
    years = numeric_features(songs(spark, data_dir), ["year"]).filter("year between 1 and 9999 and year = floor(year)")
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    decades = {r["decade"]: r["count"] for r in years.groupBy(decade.alias("decade")).count().collect()}
    rows = []
    if decades:
        first = sorted(decades)
        result = kmeans(years, ["year"], [d + 4.5 for d in first], ITERATIONS)
        found = {r["cluster"]: r for r in result.labels.groupBy("cluster").agg(
            F.count("year").alias("n"), F.min("year").alias("lo"), F.max("year").alias("hi")).collect()}
        for i, d in enumerate(first):
            n, lo, hi = (found[i][c] for c in ("n", "lo", "hi")) if i in found else (0, None, None)
            rows.append((d, decades[d], float(result.trace[-1].centroids[i][0]), n,
                         *((int(lo), int(hi), int(lo) - d) if n else (None, None, None))))
    return spark.createDataFrame(rows, "decade int, decade_songs long, centroid double, songs long, "
                                       "first_year int, last_year int, break_shift int")


def nearest_centroid_loudness(spark: SparkSession, data_dir: str) -> DataFrame:
    """One assignment to the loudness seeds, with the distance to the chosen seed."""
    features, seeds = ANALYSES["loudness"]
    points = analysis_points(songs(spark, data_dir), "loudness")
    return assign_nearest(points, features, seeds, distance="distance") \
        .select("song_id", "loudness", "cluster", "distance")


def nearest_centroid_hotness_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """One assignment to the (artist hotness, song hotness) seeds, with the distance."""
    features, seeds = ANALYSES["combined_hotness"]
    points = analysis_points(songs(spark, data_dir), "combined_hotness")
    return assign_nearest(points, features, seeds, distance="distance") \
        .select("song_id", "artist_hotness", "song_hotness", "cluster", "distance")


def kmeans_loudness_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loudness model: the centroid of the tenth labelling, its rows and their mean."""
    result = run_analysis(songs(spark, data_dir), "loudness")
    last = result.trace[-1]
    rows = [(i, float(last.centroids[i][0]), int(last.rows[i]),
             float(result.final_centroids[i][0]) if last.rows[i] else None)
            for i in range(len(last.centroids))]
    schema = "cluster int, centroid double, rows bigint, mean double"
    return spark.createDataFrame(rows, schema)


_TRACE_SCHEMA = T.StructType([
    T.StructField("analysis", T.StringType()), T.StructField("round", T.IntegerType()),
    T.StructField("cluster", T.IntegerType()), T.StructField("cx", T.DoubleType()),
    T.StructField("cy", T.DoubleType()), T.StructField("rows", T.LongType()),
])


def kmeans_centroid_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroids and label counts of every round of the five song analyses."""
    song_info = songs(spark, data_dir)
    rows = []
    for name in ANALYSES:
        rows += trace_rows(run_analysis(song_info, name), name)
    return spark.createDataFrame(rows, _TRACE_SCHEMA)


def kmeans_sse_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster squared error per round of the five song analyses."""
    song_info = songs(spark, data_dir)
    rows = []
    for name in ANALYSES:
        for st in run_analysis(song_info, name).trace:
            rows.append((name, st.round, int(sum(st.rows)), float(st.sse)))
    return spark.createDataFrame(rows, "analysis string, round int, points bigint, sse double")


def kmeans_loudness_converged(spark: SparkSession, data_dir: str,
                              max_rounds: int = 100) -> DataFrame:
    """Loudness k-means run until a round's labels equal the previous round's."""
    result = run_analysis(songs(spark, data_dir), "loudness", iterations=max_rounds,
                          until_stable=True)
    return result.labels.select("song_id", "loudness", "cluster",
                                F.lit(result.rounds).cast("int").alias("rounds"))


def labelled_union(song_info: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """All five labellings in one table: analysis, song_id, x, y (or null), cluster."""
    parts = []
    for name in ANALYSES:
        res = run_analysis(song_info, name, iterations)
        f = res.features
        y = F.col(f[1]) if len(f) > 1 else F.lit(None).cast("double")
        parts.append(res.labels.select(F.lit(name).alias("analysis"), "song_id",
                                       F.col(f[0]).alias("x"), y.alias("y"), "cluster"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kmeans_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, range and mean of the features in each cluster of the five analyses."""
    labelled = labelled_union(songs(spark, data_dir))
    return labelled.groupBy("analysis", "cluster").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("x").alias("min_x"), F.max("x").alias("max_x"), F.avg("x").alias("mean_x"),
        F.min("y").alias("min_y"), F.max("y").alias("max_y"), F.avg("y").alias("mean_y"),
    )


def loudness_tempo_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by loudness label and tempo label, each model fitted on its own valid rows.

    The final labelling is a function of a row's value and the fitted centroids, so both
    labels are computed on the same rows in one projection: no join on a row identity.
    """
    song_info = songs(spark, data_dir)
    loud = run_analysis(song_info, "loudness")
    tempo = run_analysis(song_info, "tempo")
    both = numeric_features(song_info, ["loudness", "tempo"])
    both = assign_nearest(both, ["loudness"], loud.trace[-1].centroids, label="loudness_cluster")
    both = assign_nearest(both, ["tempo"], tempo.trace[-1].centroids, label="tempo_cluster")
    return both.groupBy("loudness_cluster", "tempo_cluster").agg(
        F.count(F.lit(1)).alias("songs"))


def artist_loudness_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist, labelled loudness rows in each of the three clusters and the dominant one."""
    res = run_analysis(songs(spark, data_dir), "loudness", keep=("artist_id",))
    lab = res.labels.filter(F.col("artist_id").isNotNull())
    agg = lab.groupBy("artist_id").agg(
        *[F.sum((F.col("cluster") == i).cast("long")).alias(f"songs_{i}") for i in range(3)],
        F.avg("loudness").alias("mean_loudness"))
    dominant = F.array_max(F.array(
        *[F.struct(F.col(f"songs_{i}").alias("n"), F.lit(-i).alias("neg")) for i in range(3)]))
    return agg.select("artist_id", "songs_0", "songs_1", "songs_2",
                      (-dominant["neg"]).cast("int").alias("dominant_cluster"),
                      "mean_loudness")


# ---------------------------------------------------------------------------------------
# Reference SQL: the same analyses as recursive queries, one model row per round.

class _KMeansSQL:
    """CTEs ``p_<name>`` (valid points) and ``m_<name>`` (centroids ``c<i>_<j>`` of rounds
    1..``iterations``) for one analysis, and the label and distance expressions over them."""

    def __init__(self, name: str, features: list[str], seeds: list, iterations: int = ITERATIONS,
                 keep=("song_id",)):
        from tunegraph.functions.sql import valid_double_sql

        cents = [tuple(s) if isinstance(s, (tuple, list)) else (s,) for s in seeds]
        self.k, self.dim, self.iterations = len(cents), len(features), iterations
        self.pts, self.model = f"p_{name}", f"m_{name}"
        ccols = [f"c{i}_{j}" for i in range(self.k) for j in range(self.dim)]
        seed_vals = ", ".join(f"CAST({cents[i][j]!r} AS DOUBLE)"
                              for i in range(self.k) for j in range(self.dim))
        updates = ", ".join(
            f"coalesce(avg(x{j}) FILTER (WHERE lab = {i}), any_value(c{i}_{j}))"
            for i in range(self.k) for j in range(self.dim))
        xs = ", ".join(f"{valid_double_sql(f)} AS x{j}" for j, f in enumerate(features))
        notnull = " AND ".join(f"x{j} IS NOT NULL" for j in range(self.dim))
        self.ctes = f"""{self.pts} AS (
  SELECT * FROM (SELECT {', '.join(keep)}, {xs} FROM song_info) WHERE {notnull}
),
{self.model}(r, {', '.join(ccols)}) AS (
  SELECT 1, {seed_vals}
  UNION ALL
  SELECT r + 1, {updates}
  FROM (SELECT m.*, p.*, {self.label()} AS lab FROM {self.model} m, {self.pts} p
        WHERE m.r < {iterations}) t
  GROUP BY r
)"""

    def sq(self, i: int, x: str = "x", c: str = "c") -> str:
        return " + ".join(f"({x}{j} - {c}{i}_{j}) * ({x}{j} - {c}{i}_{j})"
                          for j in range(self.dim))

    def dist(self, i: int, x: str = "x", c: str = "c") -> str:
        if self.dim == 1:
            return f"abs({x}0 - {c}{i}_0)"
        return f"sqrt({self.sq(i, x, c)})"

    def label(self, x: str = "x", c: str = "c") -> str:
        """Nearest centroid, ties to the lower label, for point columns ``<x><j>``."""
        whens = []
        for i in range(self.k - 1):
            cond = " AND ".join(f"{self.dist(i, x, c)} <= {self.dist(j, x, c)}"
                                for j in range(i + 1, self.k))
            whens.append(f"WHEN {cond} THEN {i}")
        return "CAST(CASE " + " ".join(whens) + f" ELSE {self.k - 1} END AS INTEGER)"

    def labelled(self, cols: str, rounds: str = "") -> str:
        """Points labelled against the centroids of the last round (or of every round)."""
        where = "" if rounds == "all" else f" WHERE r = {self.iterations}"
        return (f"SELECT r, {cols}, {self.label()} AS lab FROM {self.pts}, {self.model}"
                f"{where}")

    def centroid_rows(self) -> str:
        """r, cluster, cx, cy: one row per round and label."""
        parts = []
        for i in range(self.k):
            cy = f"c{i}_1" if self.dim > 1 else "CAST(NULL AS DOUBLE)"
            parts.append(f"SELECT r, {i} AS cluster, c{i}_0 AS cx, {cy} AS cy FROM {self.model}")
        return " UNION ALL ".join(parts)


def _analysis_sql(name: str, iterations: int = ITERATIONS, keep=("song_id",)) -> _KMeansSQL:
    return _KMeansSQL(name, *ANALYSES[name], iterations=iterations, keep=keep)


def _kmeans_reference_sql(features: list[str], seeds: list, iterations: int = ITERATIONS,
                          out_names: list[str] | None = None) -> str:
    q = _KMeansSQL("a", features, seeds, iterations)
    outs = ", ".join(f"x{j} AS {n}" for j, n in enumerate(out_names or features))
    return f"""
WITH RECURSIVE {q.ctes}
SELECT song_id, {outs}, {q.label()} AS cluster
FROM {q.pts}, {q.model} WHERE r = {iterations}
"""


def _nearest_seed_sql(name: str) -> str:
    q = _analysis_sql(name, iterations=1)
    features = ANALYSES[name][0]
    outs = ", ".join(f"x{j} AS {n}" for j, n in enumerate(features))
    least = ", ".join(q.dist(i) for i in range(q.k))
    return f"""
WITH RECURSIVE {q.ctes}
SELECT song_id, {outs}, {q.label()} AS cluster, least({least}) AS distance
FROM {q.pts}, {q.model} WHERE r = 1
"""


def _loudness_centroids_sql() -> str:
    q = _analysis_sql("loudness")
    return f"""
WITH RECURSIVE {q.ctes},
cent AS ({q.centroid_rows()}),
lab AS ({q.labelled("x0")})
SELECT CAST(c.cluster AS INTEGER) AS cluster, c.cx AS centroid, count(l.x0) AS rows,
       avg(l.x0) AS mean
FROM cent c LEFT JOIN lab l ON l.lab = c.cluster
WHERE c.r = {q.iterations}
GROUP BY c.cluster, c.cx
"""


def _per_analysis_sql(body) -> str:
    qs = {name: _analysis_sql(name) for name in ANALYSES}
    ctes = ",\n".join(q.ctes for q in qs.values())
    parts = "\nUNION ALL\n".join(body(name, q) for name, q in qs.items())
    return f"WITH RECURSIVE {ctes}\n{parts}\n"


def _trace_part(name: str, q: _KMeansSQL) -> str:
    return f"""SELECT '{name}' AS analysis, CAST(c.r AS INTEGER) AS round,
       CAST(c.cluster AS INTEGER) AS cluster, c.cx, c.cy, count(l.lab) AS rows
FROM ({q.centroid_rows()}) c
LEFT JOIN ({q.labelled("x0", "all")}) l ON l.r = c.r AND l.lab = c.cluster
GROUP BY c.r, c.cluster, c.cx, c.cy"""


def _sse_part(name: str, q: _KMeansSQL) -> str:
    chosen = "CASE lab " + " ".join(f"WHEN {i} THEN {q.sq(i)}" for i in range(q.k)) + " END"
    xs = ", ".join(f"x{j}" for j in range(q.dim))
    cs = ", ".join(f"c{i}_{j}" for i in range(q.k) for j in range(q.dim))
    return f"""SELECT '{name}' AS analysis, CAST(r AS INTEGER) AS round, count(*) AS points,
       sum({chosen}) AS sse
FROM (SELECT r, {xs}, {cs}, {q.label()} AS lab FROM {q.pts}, {q.model}) t
GROUP BY r"""


def _summary_part(name: str, q: _KMeansSQL) -> str:
    if q.dim > 1:
        ys = "min(x1), max(x1), avg(x1)"
        cols = "x0, x1"
    else:
        ys = "CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)"
        cols = "x0"
    return f"""SELECT '{name}' AS analysis, lab AS cluster, count(*) AS rows,
       min(x0), max(x0), avg(x0), {ys}
FROM ({q.labelled(cols)}) t
GROUP BY lab"""


def _crosstab_sql() -> str:
    from tunegraph.functions.sql import valid_double_sql

    lq, tq = _analysis_sql("loudness"), _analysis_sql("tempo")
    return f"""
WITH RECURSIVE {lq.ctes},
{tq.ctes},
both_valid AS (
  SELECT * FROM (SELECT {valid_double_sql("loudness")} AS l0, {valid_double_sql("tempo")} AS t0
                 FROM song_info) WHERE l0 IS NOT NULL AND t0 IS NOT NULL
)
SELECT loudness_cluster, tempo_cluster, count(*) AS songs
FROM (SELECT {lq.label("b.l", "ml.c")} AS loudness_cluster,
             {tq.label("b.t", "mt.c")} AS tempo_cluster
      FROM both_valid b,
           (SELECT * FROM {lq.model} WHERE r = {lq.iterations}) ml,
           (SELECT * FROM {tq.model} WHERE r = {tq.iterations}) mt) t
GROUP BY 1, 2
"""


def _artist_mix_sql() -> str:
    q = _analysis_sql("loudness", keep=("artist_id",))
    counts = ", ".join(f"count(*) FILTER (WHERE lab = {i}) AS songs_{i}" for i in range(q.k))
    return f"""
WITH RECURSIVE {q.ctes},
per_artist AS (
  SELECT artist_id, {counts}, avg(x0) AS mean_loudness
  FROM ({q.labelled("artist_id, x0")}) t
  WHERE artist_id IS NOT NULL
  GROUP BY artist_id
)
SELECT artist_id, songs_0, songs_1, songs_2,
       CAST(CASE WHEN songs_0 >= songs_1 AND songs_0 >= songs_2 THEN 0
                 WHEN songs_1 >= songs_2 THEN 1 ELSE 2 END AS INTEGER) AS dominant_cluster,
       mean_loudness
FROM per_artist
"""


def _converged_sql(max_rounds: int = 100) -> str:
    from tunegraph.functions.sql import valid_double_sql

    features, seeds = ANALYSES["loudness"]
    q = _KMeansSQL("c", features, seeds, max_rounds)
    k = q.k
    seed_vals = ", ".join(f"CAST({float(v)!r} AS DOUBLE)" for v in seeds)
    nulls = ", ".join("CAST(NULL AS DOUBLE)" for _ in range(k))
    updates = ", ".join(f"coalesce(avg(x0) FILTER (WHERE lab = {i}), any_value(c{i}_0))"
                        for i in range(k))
    prev = ", ".join(f"any_value(c{i}_0)" for i in range(k))
    ccols = ", ".join(f"c{i}_0" for i in range(k))
    pcols = ", ".join(f"p{i}_0" for i in range(k))
    return f"""
WITH RECURSIVE pts AS (
  SELECT * FROM (SELECT song_id, {valid_double_sql("loudness")} AS x0 FROM song_info)
  WHERE x0 IS NOT NULL
),
model(r, {ccols}, {pcols}, stable) AS (
  SELECT 1, {seed_vals}, {nulls}, false
  UNION ALL
  SELECT r + 1, {updates}, {prev},
         r > 1 AND count(*) FILTER (WHERE lab <> plab) = 0
  FROM (SELECT m.*, p.*, {q.label()} AS lab, {q.label("x", "p")} AS plab
        FROM model m, pts p WHERE m.r <= {max_rounds} AND NOT m.stable) t
  GROUP BY r
),
fin AS (SELECT coalesce(min(r) FILTER (WHERE stable) - 1, {max_rounds}) AS rounds FROM model)
SELECT song_id, x0 AS loudness, {q.label()} AS cluster, CAST(fin.rounds AS INTEGER) AS rounds
FROM pts, model, fin WHERE model.r = fin.rounds
"""


KMEANS_LOUDNESS_SQL = _kmeans_reference_sql(*ANALYSES["loudness"])
KMEANS_TEMPO_SQL = _kmeans_reference_sql(*ANALYSES["tempo"])
KMEANS_DURATION_SQL = _kmeans_reference_sql(*ANALYSES["duration"])
KMEANS_SONG_HOTNESS_SQL = _kmeans_reference_sql(*ANALYSES["song_hotness"])
KMEANS_COMBINED_HOTNESS_SQL = _kmeans_reference_sql(*ANALYSES["combined_hotness"])
KMEANS_TEMPO_K5_SQL = _kmeans_reference_sql(["tempo"], TEMPO_K5_SEEDS)
NEAREST_CENTROID_LOUDNESS_SQL = _nearest_seed_sql("loudness")
NEAREST_CENTROID_HOTNESS_2D_SQL = _nearest_seed_sql("combined_hotness")
KMEANS_LOUDNESS_CENTROIDS_SQL = _loudness_centroids_sql()
KMEANS_CENTROID_TRACE_SQL = _per_analysis_sql(_trace_part)
KMEANS_SSE_TRACE_SQL = _per_analysis_sql(_sse_part)
KMEANS_CLUSTER_SUMMARY_SQL = _per_analysis_sql(_summary_part)
LOUDNESS_TEMPO_LABEL_CROSSTAB_SQL = _crosstab_sql()
ARTIST_LOUDNESS_CLUSTER_MIX_SQL = _artist_mix_sql()
KMEANS_LOUDNESS_CONVERGED_SQL = _converged_sql()
