import pandas as pd
import pytest

from comparing import assert_matches_sql, duck, same_rows, sf_dir, spark_rows
from tunegraph.plans import artist_graph
from tunegraph.operators import graph as g
from tunegraph.plans import artist_graph as ag


@pytest.mark.parametrize("name,sql", [
    ("top_artists", ag.TOP_ARTISTS_SQL),
    ("artist_popularity", ag.ARTIST_POPULARITY_SQL),
    ("artist_stats", ag.ARTIST_STATS_SQL),
    ("commonality_graph", ag.COMMONALITY_GRAPH_SQL),
    ("commonality_graph_distinct", ag.COMMONALITY_GRAPH_DISTINCT_SQL),
    ("similarity_pairs_distinct", ag.SIMILARITY_PAIRS_DISTINCT_SQL),
    ("term_artist_counts", ag.TERM_ARTIST_COUNTS_SQL),
    ("artist_weighted_degree", ag.ARTIST_WEIGHTED_DEGREE_SQL),
    ("mutual_similarity_pairs", ag.MUTUAL_SIMILARITY_PAIRS_SQL),
    ("shared_term_pair_counts", ag.SHARED_TERM_PAIR_COUNTS_SQL),
    ("similarity_unknown_artists", ag.SIMILARITY_UNKNOWN_ARTISTS_SQL),
    ("song_id_conflicts", ag.SONG_ID_CONFLICTS_SQL),
    ("top_artist_terms", ag.TOP_ARTIST_TERMS_SQL),
    ("graph_first_assignment", ag.GRAPH_FIRST_ASSIGNMENT_SQL),
    ("graph_next_centers", ag.GRAPH_NEXT_CENTERS_SQL),
    ("graph_clusters", ag.GRAPH_CLUSTERS_SQL),
    ("graph_cluster_stats", ag.GRAPH_CLUSTER_STATS_SQL),
    ("commonality_components", ag.COMMONALITY_COMPONENTS_SQL),
    ("graph_cluster_terms", ag.GRAPH_CLUSTER_TERMS_SQL),
])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sql, sf):
    d = sf_dir(sf)
    assert_matches_sql(getattr(ag, name)(spark, d), sql, d)


def test_term_sets_match_reference_sql(spark):
    d = sf_dir("sf0.01")
    got = spark_rows(ag.artist_term_sets(spark, d))
    exp = duck(d).sql(ag.ARTIST_TERM_SETS_SQL).df()
    a = {r.artist_id: (list(r.terms), r.n_terms) for r in got.itertuples()}
    b = {r.artist_id: (list(r.terms), r.n_terms) for r in exp.itertuples()}
    assert a == b


# ---------------------------------------------------------------------------------------
# A direct, one-machine model of the clustering rounds, used as the expected answer.

def _model_clusters(edges: pd.DataFrame, candidates: set, seeds: list, rounds: int):
    e = edges[edges.src.isin(candidates)]
    centres = sorted(set(seeds))
    history = []
    assign = None
    for _ in range(rounds):
        ce = e[e.dst.isin(centres)].copy()
        ce["nw"] = -ce.weight
        ce = ce.sort_values(["src", "nw", "dst"]).drop_duplicates("src")
        assign = ce.rename(columns={"src": "artist_id", "dst": "center_id"})[
            ["center_id", "artist_id", "weight"]]
        history.append(centres)
        nxt = set()
        for c, grp in assign.groupby("center_id"):
            grp = grp.sort_values(["weight", "artist_id"])
            nxt.add(grp.iloc[len(grp) // 2].artist_id)
        centres = sorted(nxt)
    return assign, history


def _edges(spark, d):
    return spark_rows(ag.commonality_graph(spark, d))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_graph_clusters_match_direct_model(spark, sf):
    d = sf_dir(sf)
    edges = _edges(spark, d)
    top = spark_rows(ag.top_artists(spark, d))
    scored = spark_rows(ag.artist_popularity(spark, d))
    expected, _ = _model_clusters(edges, set(scored.artist_id), list(top.artist_id), 10)
    got = spark_rows(ag.graph_clusters(spark, d))
    key = ["center_id", "artist_id", "weight"]
    assert sorted(map(tuple, got[key].values)) == sorted(map(tuple, expected[key].values))
    assert got.artist_id.is_unique


def test_first_round_and_medians(spark):
    d = sf_dir("sf0.01")
    edges = _edges(spark, d)
    top = spark_rows(ag.top_artists(spark, d))
    scored = spark_rows(ag.artist_popularity(spark, d))
    first, _ = _model_clusters(edges, set(scored.artist_id), list(top.artist_id), 1)
    got = spark_rows(ag.graph_first_assignment(spark, d))
    assert sorted(map(tuple, got[["artist_id", "center_id", "weight"]].values)) == \
        sorted(map(tuple, first[["artist_id", "center_id", "weight"]].values))
    nxt = spark_rows(ag.graph_next_centers(spark, d))
    for r in nxt.itertuples():
        grp = first[first.center_id == r.center_id].sort_values(["weight", "artist_id"])
        assert len(grp) == r.n_members
        assert grp.iloc[len(grp) // 2].artist_id == r.next_center_id


def test_cluster_summaries_agree(spark):
    d = sf_dir("sf0.01")
    flat = spark_rows(ag.graph_clusters(spark, d))
    nested = spark_rows(ag.graph_clusters_nested(spark, d))
    stats = spark_rows(ag.graph_cluster_stats(spark, d))
    assert nested.n_members.sum() == len(flat) == stats.members.sum()
    assert nested.weight_sum.sum() == flat.weight.sum()
    for r in nested.itertuples():
        ids = [m["artist_id"] for m in r.members]
        assert ids == sorted(ids)
    terms = spark_rows(ag.graph_cluster_terms(spark, d))
    assert terms.groupby("center_id")["rank"].max().max() <= 5


def test_center_cycle_repeats(spark):
    d = sf_dir("sf0.001")
    edges = _edges(spark, d)
    top = spark_rows(ag.top_artists(spark, d))
    scored = spark_rows(ag.artist_popularity(spark, d))
    got = spark_rows(ag.graph_center_cycle(spark, d))
    last = got["round"].max()
    _, history = _model_clusters(edges, set(scored.artist_id), list(top.artist_id), last)
    for r in range(1, last + 1):
        assert sorted(got[got["round"] == r].center_id) == history[r - 1]
    rep = got[got["round"] == last].repeats_round.dropna().unique()
    if last < 200:
        assert len(rep) == 1 and history[int(rep[0]) - 1] == history[last - 1]
    same_rows(got, duck(d).sql(ag.GRAPH_CENTER_CYCLE_SQL).df())


def test_worked_example_cycles(spark):
    # Artists A..G with hand-picked familiarity, similarity rows and terms.
    songs = [("A", "0.5"), ("A", "1.0"), ("A", "NA"), ("B", "0.5"), ("B", "0.5"), ("C", "0.5"),
             ("D", "0.25"), ("E", "0.125"), ("F", "NA"), ("G", "0.0625")]
    sim = [("A", "B"), ("A", "B"), ("A", "C"), ("B", "A"), ("C", "B"), ("D", "A"), ("E", "D"),
           ("F", "A"), ("G", "A")]
    terms = [("A", "rock"), ("A", "pop"), ("A", "jazz"), ("B", "rock"), ("B", "rock"),
             ("B", "pop"), ("C", "rock"), ("D", "folk"), ("E", "folk"), ("F", "jazz")]
    s = spark.createDataFrame(songs, "artist_id string, artist_familiarity string")
    m = spark.createDataFrame(sim, "artist_id string, similar_id string")
    t = spark.createDataFrame(terms, "artist_id string, term string")
    from tunegraph.operators import popularity as pop
    scored = pop.scored_artists(s, m)
    pops = {r.artist_id: r.popularity for r in scored.collect()}
    assert pops == {"A": 6.75, "B": 1.0, "C": 0.5, "D": 0.25, "E": 0.125, "G": 0.0625}
    edges = g.commonality_graph(t, m)
    w = {(r.src, r.dst): r.weight for r in edges.collect()}
    assert w[("A", "B")] == 2 and w[("A", "D")] == 0 and edges.count() == 14
    res = g.cluster_graph(edges, scored.select("artist_id"), ["A"], 10, until_repeat=True)
    assert [r.centres for r in res.rounds] == [["A"], ["C"], ["B"], ["A"]]
    assert res.repeats_round == 1
    res2 = g.cluster_graph(edges, scored.select("artist_id"), ["A", "B"], 10)
    got = sorted((r.center_id, r.artist_id, r.weight) for r in res2.assignment.collect())
    assert got == [("A", "B", 2), ("A", "C", 1), ("A", "D", 0), ("C", "A", 1)]


def test_components_match_union_find(spark):
    d = sf_dir("sf0.01")
    got = spark_rows(ag.commonality_components(spark, d))
    edges = _edges(spark, d)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in zip(edges.src, edges.dst):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {v: find(v) for v in list(parent)}
    members = {}
    for v, c in comp.items():
        members.setdefault(c, []).append(v)
    expected = {v: (min(members[c]), len(members[c])) for v, c in comp.items()}
    assert {r.artist_id: (r.component_id, r.component_size) for r in got.itertuples()} == expected


def test_song_title_duplicates(spark):
    got = artist_graph.song_title_duplicates(spark, sf_dir("sf0.01"))
    assert_matches_sql(got, artist_graph.SONG_TITLE_DUPLICATES_SQL, sf_dir("sf0.01"))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_clusters_by_shared_part_match_direct_model(spark, sf):
    d = sf_dir(sf)
    terms = {a: set(t) for a, t in spark_rows(ag.artist_term_sets(spark, d))[["artist_id", "terms"]].values}
    edges = _edges(spark, d)
    edges["weight"] = [len(terms[a] & terms[b]) / len(terms[a] | terms[b]) for a, b in zip(edges.src, edges.dst)]
    scored = spark_rows(ag.artist_popularity(spark, d))
    expected, _ = _model_clusters(edges, set(scored.artist_id), list(spark_rows(ag.top_artists(spark, d)).artist_id), 10)
    got, key = spark_rows(ag.graph_clusters_jaccard(spark, d)), ["center_id", "artist_id", "weight"]
    assert sorted(map(tuple, got[key].values)) == sorted(map(tuple, expected[key].values))
