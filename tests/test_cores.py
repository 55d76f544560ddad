import random
from collections import defaultdict

import pytest

from comparing import duck, sf_dir
from tunegraph.operators import cores
from tunegraph.plans import artist_graph as ag
from tunegraph.plans import artist_paths as ap


def peeled(pairs):
    """vertex -> (neighbours, core), by taking away the vertex with the fewest neighbours again and again."""
    beside = defaultdict(set)
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            beside[a].add(b)
            beside[b].add(a)
    degree, left, core, k = {v: len(n) for v, n in beside.items()}, {v: set(n) for v, n in beside.items()}, {}, 0
    while left:
        v = min(left, key=lambda u: len(left[u]))
        k = max(k, len(left[v]))
        core[v] = k
        for u in left.pop(v):
            left[u].discard(v)
    return {v: (degree[v], core[v]) for v in degree}


def kept_in_turn(links):
    """Links from the strongest to the weakest, each kept if its ends aren't joined yet."""
    root = {}

    def find(v):
        while root.setdefault(v, v) != v:
            v = root[v]
        return v

    kept = set()
    for a, b, w in sorted(links, key=lambda r: (-r[2], r[0], r[1])):
        if find(a) != find(b):
            root[find(a)] = find(b)
            kept.add((a, b, w))
    return kept


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_cores_of_similar_artists(spark, sf):
    pairs = duck(sf_dir(sf)).sql("SELECT artist_id, similar_id FROM artist_similarity").fetchall()
    got = [tuple(r) for r in ap.artist_graph_cores(spark, sf_dir(sf)).collect()]
    assert {v: (n, k) for v, n, k in got} == peeled(pairs) and len(got) == len({r[0] for r in got}) > 0


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_strongest_links_between_artists(spark, sf):
    graph = duck(sf_dir(sf)).sql(ag.COMMONALITY_GRAPH_DISTINCT_SQL).fetchall()
    got = [tuple(r) for r in ap.strongest_artist_links(spark, sf_dir(sf)).collect()]
    assert set(got) == kept_in_turn({(a, b, w) for a, b, w in graph if a < b}) and len(got) == len(set(got)) > 0


def test_small_graphs(spark):
    rng = random.Random(5)
    # a ring of four with a tail, a loop, a repeated pair, a null, and a dense part with many ties
    pairs = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "a"), ("d", "e"), ("e", "f"), ("b", "a"), ("f", "f"), ("g", None)]
    pairs += [(str(rng.randrange(30)), str(rng.randrange(30))) for _ in range(150)]
    got = cores.core_numbers(spark.createDataFrame(pairs, "a string, b string")).collect()
    assert {r.vertex: (r.neighbours, r.core) for r in got} == peeled(pairs)
    links = [(*p, rng.randrange(3)) for p in sorted({tuple(sorted(p)) for p in pairs if None not in p and p[0] != p[1]})]
    got = cores.strongest_links(spark.createDataFrame(links, "a string, b string, weight int")).collect()
    assert {tuple(r) for r in got} == kept_in_turn(links)
    none = spark.createDataFrame([], "a string, b string, weight int")
    assert cores.strongest_links(none).isEmpty() and cores.core_numbers(none).isEmpty()


def test_no_round_broadcasts_its_state(spark, monkeypatch):
    plans, write = [], cores.written

    def kept(df, name):
        if name == "core-round":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(cores, "written", kept)
    pairs = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e")], "a string, b string")
    assert {tuple(r) for r in cores.core_numbers(pairs).collect()} == {("a", 2, 2), ("b", 2, 2), ("c", 3, 2), ("d", 2, 1), ("e", 1, 1)}
    assert len(plans) > 1 and not any("Broadcast" in p for p in plans)
