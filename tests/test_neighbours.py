"""Nearest points against all distances, with repeated points and odd tables."""

import numpy as np
import pytest

from comparing import sf_dir
from tunegraph.operators.neighbours import nearest_points
from tunegraph.plans.song_search import FEATURES, similar_songs, similar_tracks
from tunegraph.sources.tables import numeric_features, songs


def check(rows, ids, points, k):
    """Every id has ``k`` different others, at the true distances."""
    place = {t: i for i, t in enumerate(ids)}
    found = {t: [] for t in ids}
    for t, rank, near, distance in sorted(rows, key=lambda r: r[1]):
        found[t].append((rank, near, distance))
    for t, i in place.items():
        away = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        want = np.sort(np.delete(away, i))[:k]
        assert [r for r, _, _ in found[t]] == list(range(1, len(want) + 1))
        assert np.allclose([d for *_, d in found[t]], want)
        assert np.allclose([away[place[n]] for _, n, _ in found[t]], want)
        assert len({n for _, n, _ in found[t]} - {t}) == len(want)


@pytest.mark.parametrize("n", [1, 4, 700])
def test_nearest_points_equal_all_distances(spark, n):
    pick = np.random.default_rng(5)
    points = np.round(pick.standard_normal((n, 2)) * [1, 30], 2)
    points[n // 2:] = points[n // 2:] * [0, 1]
    points[:n // 4] = points[0]
    ids = [f"t{i:04d}" for i in range(n)]
    table = spark.createDataFrame([(t, *p.tolist()) for t, p in zip(ids, points)], "t string, x double, y double")
    check(map(tuple, nearest_points(table, ["x", "y"], 3, "t", cell_rows=50).collect()), ids, points, 3)


def test_similar_songs_equal_all_distances(spark):
    d = sf_dir("sf0.001")
    tracks = numeric_features(songs(spark, d), FEATURES, ["track_id"], require_all=False).toPandas() \
        .groupby("track_id").mean().dropna()
    points = tracks.to_numpy() / tracks.to_numpy().std(axis=0)
    check(map(tuple, similar_songs(spark, d).collect()), list(tracks.index), points, 5)


def test_features_that_never_vary_are_ignored(spark):
    rows = [(f"T{i}", "1.5", str(i), "90") for i in range(4)] + [("T9", "1.5", "NaN", "90"), ("T0", " 1.5", None, "x")]
    table = spark.createDataFrame(rows, "track_id string, duration string, loudness string, tempo string")
    got = similar_tracks(table, 1).collect()
    assert {r.track_id for r in got} == {"T0", "T1", "T2", "T3"} and all(r.distance == pytest.approx(1 / np.sqrt(1.25)) for r in got)
    assert {r.distance for r in similar_tracks(table.filter("track_id != 'T9'").withColumn("loudness", table.tempo), 2).collect()} == {0.0}
    assert similar_tracks(table.limit(0)).collect() == []


def test_pairs_are_not_joined_with_ids(spark):
    table = spark.createDataFrame([(f"t{i}", float(i)) for i in range(9)], "t string, x double")
    plan = nearest_points(table, ["x"], 2, "t", cell_rows=4)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1, "only further rows of a spot are joined"
