import os

import pytest
from pyspark.sql import functions as F

from comparing import assert_matches_sql, sf_dir, spark_rows
from tunegraph.plans import song_kmeans
from tunegraph.operators.kmeans import assign_nearest, kmeans
from tunegraph.plans import song_kmeans as sk


def _points(spark, values, cols=("x",)):
    rows = [(f"s{i}",) + (v if isinstance(v, tuple) else (v,)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ["id", *cols])


def _labels(df):
    return [r["cluster"] for r in df.orderBy("id").collect()]


@pytest.mark.parametrize("iterations,labels", [(1, [0, 0, 1, 1, 2, 2]), (2, [0, 0, 0, 1, 1, 2]),
                                               (5, [0, 0, 0, 1, 1, 2])])
def test_one_dimension_ties_and_lag(spark, iterations, labels):
    pts = _points(spark, [0.0, -5.0, -6.0, -20.0, -21.0, -40.0])
    res = kmeans(pts, ["x"], [0, -10, -30], iterations)
    assert _labels(res.labels) == labels


def test_empty_cluster_keeps_centroid(spark):
    pts = _points(spark, [-1.0, -9.0])
    res = kmeans(pts, ["x"], [0, -10, -30], 3)
    assert _labels(res.labels) == [0, 1]
    assert res.final_centroids[2] == (-30.0,)


def test_two_dimensions(spark):
    pts = _points(spark, [(0.0, 0.0), (0.125, 0.0), (0.25, 0.375), (0.75, 0.75), (1.0, 0.5)],
                  ("a", "b"))
    res = kmeans(pts, ["a", "b"], [(0, 0), (0.3, 0.3), (0.7, 0.7)], 10)
    assert _labels(res.labels) == [0, 0, 1, 2, 2]


def test_sse_never_rises(spark):
    pts = _points(spark, [float(v % 37) - 0.5 * (v % 5) for v in range(300)])
    res = kmeans(pts, ["x"], [0, 10, 20], 10)
    sse = [st.sse for st in res.trace]
    assert all(b <= a + 1e-9 for a, b in zip(sse, sse[1:]))


def test_nearest_distance(spark):
    pts = _points(spark, [-5.0, -20.0, 3.0])
    out = assign_nearest(pts, ["x"], [0, -10, -30], distance="d").orderBy("id").collect()
    assert [(r["cluster"], r["d"]) for r in out] == [(0, 5.0), (1, 10.0), (0, 3.0)]


def test_partition_independence(spark):
    pts = _points(spark, [float((v * 7919) % 101) for v in range(500)])
    a = _labels(kmeans(pts, ["x"], [0, 50, 100], 10).labels)
    b = _labels(kmeans(pts.repartition(7), ["x"], [0, 50, 100], 10).labels)
    assert a == b


@pytest.mark.parametrize("name,sql", [
    ("kmeans_loudness", sk.KMEANS_LOUDNESS_SQL),
    ("kmeans_tempo", sk.KMEANS_TEMPO_SQL),
    ("kmeans_duration", sk.KMEANS_DURATION_SQL),
    ("kmeans_song_hotness", sk.KMEANS_SONG_HOTNESS_SQL),
    ("kmeans_combined_hotness", sk.KMEANS_COMBINED_HOTNESS_SQL),
    ("kmeans_tempo_k5", sk.KMEANS_TEMPO_K5_SQL),
])
def test_song_analyses_match_reference_sql(spark, name, sql):
    d = sf_dir("sf0.01")
    assert_matches_sql(getattr(sk, name)(spark, d), sql, d)


@pytest.mark.parametrize("name", [
    "nearest_centroid_loudness", "nearest_centroid_hotness_2d", "kmeans_loudness_centroids",
    "kmeans_centroid_trace", "kmeans_sse_trace", "kmeans_cluster_summary",
    "loudness_tempo_label_crosstab", "artist_loudness_cluster_mix", "kmeans_loudness_converged",
])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_model_reports_match_reference_sql(spark, name, tables):
    d = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert_matches_sql(getattr(sk, name)(spark, d), getattr(sk, name.upper() + "_SQL"), d)


def test_trace_and_summary_are_consistent(spark):
    d = sf_dir("sf0.001")
    trace = spark_rows(sk.kmeans_centroid_trace(spark, d))
    sse = spark_rows(sk.kmeans_sse_trace(spark, d))
    assert len(trace) == 5 * 10 * 3 and len(sse) == 50
    for name, g in sse.groupby("analysis"):
        s = list(g.sort_values("round")["sse"])
        assert all(b <= a * (1 + 1e-12) for a, b in zip(s, s[1:])), name
    summary = spark_rows(sk.kmeans_cluster_summary(spark, d))
    last = trace[trace["round"] == 10]
    for _, r in summary.iterrows():
        row = last[(last.analysis == r.analysis) & (last.cluster == r.cluster)]
        assert int(row["rows"].iloc[0]) == r["rows"]


def test_converged_labels_are_stable(spark):
    d = sf_dir("sf0.001")
    out = sk.kmeans_loudness_converged(spark, d)
    rounds = {r["rounds"] for r in out.select("rounds").distinct().collect()}
    assert len(rounds) == 1
    n = rounds.pop()
    ten = sk.kmeans_loudness(spark, d)
    if n <= 10:
        a = sorted(map(tuple, out.select("song_id", "loudness", "cluster").collect()),
                   key=str)
        b = sorted(map(tuple, ten.collect()), key=str)
        assert a == b


def test_k_sweep_equals_plain_rounds(spark):
    points = spark_rows(song_kmeans.kmeans_loudness(spark, sf_dir("sf0.001")))["loudness"].to_numpy()
    for r in song_kmeans.kmeans_loudness_k_sweep(spark, sf_dir("sf0.001")).collect():
        centres = [points.min() + i * (points.max() - points.min()) / (r.k - 1) for i in range(r.k)]
        for _ in range(10):
            away = abs(points[:, None] - centres)
            label = away.argmin(axis=1)
            centres = [points[label == i].mean() if (label == i).any() else c for i, c in enumerate(centres)]
        assert r.points == len(points) and r.sse == pytest.approx((away.min(axis=1) ** 2).sum())
