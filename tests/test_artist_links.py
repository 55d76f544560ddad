import collections
import random

import numpy as np
import pandas as pd
import pytest

from comparing import assert_matches_sql, duck, same_rows, sf_dir, spark_rows
from tunegraph.operators import graph
from tunegraph.operators.directory import artist_directory
from tunegraph.plans import artist_graph, song_agglomerative, song_kmeans


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_suggestions_match_reference_sql(spark, sf):
    d = sf_dir(sf)
    assert_matches_sql(artist_graph.similar_artist_suggestions(spark, d), artist_graph.SIMILAR_ARTIST_SUGGESTIONS_SQL, d)


def _solved(pairs):
    names = sorted({a for p in pairs for a in p if a is not None})
    at = {a: i for i, a in enumerate(names)}
    n, linked = len(names), {(a, b) for a, b in pairs if b is not None and a != b}
    move = np.zeros((n, n))
    for a, b in linked:
        move[at[b], at[a]] = 1
    out = move.sum(axis=0)
    move[:, out == 0] = 1
    score = np.linalg.solve(np.eye(n) - 0.85 * move / move.sum(axis=0), np.full(n, 0.15 / n))
    return {a: (score[i], int(sum(b == a for _, b in linked)), int(out[i])) for a, i in at.items()}


def test_scores_solve_the_link_equations_of_a_catalogue(spark):
    d = sf_dir("sf0.001")
    rows = duck(d).sql("SELECT artist_id, similar_id FROM artist_similarity").fetchall()
    want = _solved(rows)
    got = {r.artist_id: r.score for r in artist_graph.artist_pagerank(spark, d).collect()}
    assert got == pytest.approx({a: s[0] for a, s in want.items()}, rel=1e-4)


def test_directory_takes_the_commonest_values(spark):
    columns = ["track_id", "artist_id", "artist_name", "artist_location", "artist_mbid", "artist_latitude",
               "artist_longitude", "artist_familiarity", "artist_hotness"]
    # invented songs
    rows = [("t1", "a", " Abe", "", None, "1", "2", "0.5", "nan"), ("t1", "a", "Abe ", " ", None, "1.0", "2", "0.7", None),
            ("t2", "a", "ABE", "Rome", None, "0", "9", "x", None), ("t3", "a", "ABE", None, None, "0", None, None, None),
            ("t4", "b", None, None, None, None, "3", None, None), ("t5", None, "Nobody", None, None, "1", "1", "1", "1")]
    got = {r[0]: tuple(r[1:]) for r in artist_directory(
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))).collect()}
    assert got == {"a": ("ABE", "Rome", None, 1.0, 2.0, pytest.approx(0.6), None, 3), "b": (None,) * 7 + (1,)}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_directory_has_every_artist(spark, sf):
    d = sf_dir(sf)
    got = spark_rows(artist_graph.artist_directory(spark, d)[["artist_id", "tracks"]])
    same_rows(got, duck(d).sql("""SELECT artist_id, count(DISTINCT track_id) AS tracks FROM song_info
                                  WHERE artist_id IS NOT NULL GROUP BY ALL""").df())


def test_popular_artists_are_split_without_change(spark):
    pairs = [(f"a{i}", "hub") for i in range(300)] + [("hub", "a1"), ("a1", "a2")]
    terms = [(f"a{i}", t) for i in range(300) for t in ("x", f"y{i % 3}")] + [("hub", "x"), ("hub", "y1")]
    sim = spark.createDataFrame(pairs, "artist_id string, similar_id string")
    held = spark.createDataFrame(terms, "artist_id string, term string")
    whole, split = graph.weighted_pairs(held, sim), graph.weighted_pairs(held, sim, listings=20)
    assert collections.Counter(whole.collect()) == collections.Counter(split.collect()) and whole.count() == 302


def test_overlaps_cover_all_artists_of_two_rounds(spark):
    d = sf_dir("sf0.01")
    got = spark_rows(artist_graph.graph_cluster_stability(spark, d))
    assert set(got["round"]) == set(range(2, 11)) and (got.overlap > 0).all() and (got.overlap <= 1).all()
    last = spark_rows(artist_graph.graph_clusters(spark, d)).groupby("center_id").size().to_dict()
    final = got[got["round"] == 10].drop_duplicates("center_id").set_index("center_id").members.to_dict()
    assert final.items() <= last.items()
    assert (got.groupby(["round", "previous_center_id"]).shared.sum() <= got.groupby(["round", "previous_center_id"]).previous_members.first()).all()


def test_year_clusters_start_from_the_decades(spark):
    d = sf_dir("sf0.01")
    got = spark_rows(song_kmeans.kmeans_year_decades(spark, d))
    years = pd.to_numeric(duck(d).sql("SELECT trim(year) AS y FROM song_info").df().y, errors="coerce").dropna()
    years = np.sort(years[(years >= 1) & (years <= 9999) & (years % 1 == 0)].to_numpy())
    decades, counts = np.unique(years // 10 * 10, return_counts=True)
    centres = decades + 4.5
    for _ in range(10):
        used, label = centres.copy(), np.abs(years[:, None] - centres).argmin(axis=1)
        centres = np.array([years[label == i].mean() if (label == i).any() else c for i, c in enumerate(centres)])
    assert got.decade.tolist() == decades.tolist() and got.decade_songs.tolist() == counts.tolist()
    assert got.centroid.tolist() == pytest.approx(used.tolist())
    assert got.songs.tolist() == np.bincount(label, minlength=len(decades)).tolist()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_cluster_artists_are_those_with_most_songs(spark, sf):
    d = sf_dir(sf)
    got = spark_rows(song_agglomerative.agglomerative_cluster_artists(spark, d))
    rows = spark_rows(song_agglomerative.agglomerative_loudness(spark, d))
    for cluster, part in rows.groupby("cluster"):
        counts = sorted(((-n, a) for a, n in part.groupby("artist_id").size().items()))[:5]
        mine = got[got.cluster == cluster].sort_values("rank")
        assert list(zip(-mine.songs, mine.artist_id)) == counts
        assert set(mine.lo) == {part.loudness.min()} and set(mine.hi) == {part.loudness.max()}
