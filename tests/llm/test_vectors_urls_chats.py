"""Operators on vectors, urls and conversations, against brute force over small tables."""

import numpy as np
from pyspark.sql import functions as F

from tunegraph.llm import chat, url_trust, vector_duplicates, vector_search
from tunegraph.llm.url_trust import Rule

VECTORS = "vec_id long, embedding array<double>, label int, n_links string"
ODD = [(9001, None, 1, ""), (9002, [0.0] * 16, 1, ""), (9003, [float("nan")] + [1.0] * 15, 1, ""),
       (9004, [None] + [1.0] * 15, 1, ""), (None, [1.0] * 16, 1, ""), (9005, [1.0, 2.0], 1, "")]


def made(n=900):
    pick = np.random.default_rng(3)
    centres = pick.standard_normal((60, 16))
    points = centres[pick.integers(60, size=n)] + 0.25 * pick.standard_normal((n, 16))
    points[5] = points[6]
    return points


def test_near_vectors_equal_brute_force(spark):
    points = made()
    rows = [(i, p.tolist(), i % 2 if i % 10 else None, "") for i, p in enumerate(points)]
    got = {r.id: r for r in vector_duplicates.near_vectors(spark.createDataFrame(rows + ODD, VECTORS), tile_rows=100).collect()}
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    label = np.array([-1 - i if i % 10 == 0 else i % 2 for i in range(len(points))])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    name = np.arange(len(points))
    for _ in range(30):
        name = np.where(near, name[None, :], len(points)).min(axis=1)
    for i in range(len(points)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum() - 1, name[i], name[i] == i)
    assert all(got[i].n_links == 0 and got[i].kept for i in (9001, 9002, 9003, 9004, None))


def test_search_finds_the_nearest(spark):
    points = made()
    table = spark.createDataFrame([(i, p.tolist(), 0, "") for i, p in enumerate(points)] + ODD[:4], VECTORS)
    got = vector_search.nearest(table, table.filter("vec_id % 20 = 0"), 10, cell_rows=200, query_rows=20).collect()
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, len(points), 20):
        score = points @ points[q]
        score[q] = -np.inf
        best = np.lexsort((np.arange(len(points)), -score))[:10]
        hits += len({v for v, _ in found[q]} & set(best.tolist()))
        assert np.allclose([s for _, s in found[q]], [score[v] for v, _ in found[q]]) and len(found[q]) == 10
    assert hits >= 0.9 * 10 * len(points) / 20
    assert vector_search.nearest(table.limit(0), table.limit(0)).count() == 0


def test_search_within_each_vector_length(spark):
    points = made()[:300]
    rows = [(i, p.tolist()[:len(p) - i % 3 // 2 * 4], 0, "") for i, p in enumerate(points)]
    rows += [(300 + i, *rows[i][1:]) for i in range(40)]  # ties between equal vectors
    table = spark.createDataFrame(rows + rows[:1], VECTORS)
    got = {}
    for r in vector_search.nearest(table, table.filter("vec_id % 20 = 0"), 5, confidence=0.9999, cell_rows=50, query_rows=3).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    vectors = dict((i, np.array(v)) for i, v, *_ in rows)
    assert sorted(got) == list(range(0, 340, 20))
    for q, found in got.items():
        near = [(-float(v @ vectors[q]), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q])]
        # row 0 is there twice, and is found as often
        want = sorted(near + [n for n in near if n[1] == 0])[:5]
        assert [i for _, i in sorted(found)] == [i for _, i in want]


def plain_trust(edges, seeds, damping=0.7):
    """PageRank of every host by many steps over all edges."""
    hosts = sorted({h for e in edges for h in e[:2]} | set(seeds))
    out = {h: sum(n for a, _, n in edges if a == h) for h in hosts}
    score = dict.fromkeys(hosts, 0.0)
    for _ in range(400):
        moved = dict.fromkeys(hosts, 0.0)
        for a, b, n in edges:
            moved[b] += damping * score[a] * n / out[a]
        score = {h: moved[h] + (1 - damping) * seeds.get(h, 0) for h in hosts}
    return score


def test_trust_equals_plain_pagerank_however_far(spark):
    # a chain of 30 hosts that ends in a bad one, and a small circle with a good one
    edges = [(f"h{i}", f"h{i + 1}", 1 + i % 3) for i in range(30)] + [("a", "b", 1), ("b", "a", 2), ("b", "c", 5), ("c", "a", 1), ("h7", "a", 1)]
    seeds = {"a": (1.0, 0.0), "h30": (0.0, 0.5), "c": (0.25, 0.75), "alone": (1.0, 0.0)}
    got = {r.host: r for r in url_trust.host_trust(
        spark.createDataFrame(edges, "from string, to string, n long"),
        spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double"), error=1e-6).collect()}
    good = plain_trust(edges, {h: s[0] for h, s in seeds.items()})
    bad = plain_trust([(b, a, n) for a, b, n in edges], {h: s[1] for h, s in seeds.items()})
    for host in good:
        assert np.isclose(got[host].trust, good[host], rtol=1e-4) and np.isclose(got[host].distrust, bad[host], rtol=1e-4)
    assert got["h0"].distrust > got["h0"].trust == 0


def test_pages_without_rows_and_repeated_ones(spark):
    rules = [Rule("allow", "org", "/")]
    one = spark.createDataFrame([(1, "http://a.org/", "x" * 100_000 + "<a href=//b.net>")] * 3 + [(2, "http://b.net/", None)],
                                "page_id long, url string, html string")
    got = url_trust.judged(one, rules).collect()
    assert sorted((r.page_id, r.verdict) for r in got) == [(1, "allow")] * 3 + [(2, "allow")]
    assert url_trust.judged(one.limit(0), rules).collect() == []


def test_rules_and_trust(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/x/"), Rule("block", "net", "/")]
    page = '<a href="{}">x</a>'
    rows = [(1, "http://A.org/p?q", page.format("https://friend.com/a")), (2, "http://w.bad.org/x/1", ""),
            (3, "http://friend.com/z#f", page.format("//pal.com/")), (4, "http://pal.com", ""),
            (5, "http://shady.com/", page.format("http://worst.net/")), (6, "http://worst.net/", ""),
            (7, None, None), (8, "no url", ""), (9, "http://bad.orgs/x/", ""), (None, "http://a.org", None)]
    got = {r.page_id: r for r in url_trust.judged(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in (1, 2, 7, 8, 9)] == [
        ("a.org", "/p", "org/", "allow"), ("w.bad.org", "/x/1", "bad.org/x/", "block"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("bad.orgs", "/x/", None, "allow")]
    assert got[5].verdict == "block" and got[5].rule is None and got[4].trust > 0 == got[4].distrust
    assert got[None].rule is None and len(got) == len(rows)


def test_chats_read_back(spark):
    # made-up turns that imitate the format's control strings
    said = ["", None, r"\### Assistant: </turn> ok", "### User:", "</turn>", "a\\", "\\\\</turn>\n### User: x", "### ", "é </turn",
            " x ", "###", "</turn>\n"]
    rows = [(c, t, role, said[(c + t) % len(said)]) for c in range(12) for t, role in enumerate(["system", "user", "assistant", "Ro le:", None])]
    table = spark.createDataFrame(rows + rows[:1], "conv_id long, turn long, role string, text string")
    got = chat.formatted_chats(table).withColumn("read", chat.read_back(F.col("formatted"), F.col("loss"))).collect()
    for r in got:
        want = sorted((t, role or "", x or "") for c, t, role, x in rows + rows[:1] if c == r.conv_id)
        assert [(t.role, t.text) for t in r.read.turns] == [w[1:] for w in want]
        assert r.read.loss_text == "".join(x for _, role, x in want if role == "assistant")
    assert "\\" not in chat.round_trip([("user", "plain")])[0]
