"""Manifests, periodic runs and languages, against plain models over small tables with odd rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tunegraph.llm import manifest
from tunegraph.llm.periodic_runs import periodic_runs


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climbed(nodes):
    """The top over ``nodes`` and each one's siblings, joined level by level."""
    around, members = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    around[leaf] += "".join(nodes[j] for j in run if j != i)
        nodes, members = [sha(*(nodes[i] for i in run)) for run in runs], [sum((members[i] for i in run), []) for run in runs]
    return nodes[0], around


def test_manifest_equals_trees_built_one_by_one(spark):
    # groups of 1, 16, 17 and 300 rows, one without a name; a repeated id and a repeated row
    rows = [(i, g, f"text {i}", "p") for g, n in (("a", 1), ("b", 16), (None, 17), ("é", 300)) for i in range(n)]
    rows += [(5, "b", "other", None), (None, "b", None, "p"), rows[3]]
    table = spark.createDataFrame(rows, "id long, source string, text string, path string").repartition(5) \
        .withColumn("leaf", manifest.row_digest(F.col("id"), F.col("text")))
    found = manifest.with_proofs(table, "source", "id")
    got = found.withColumns({"around": manifest.siblings(F.col("path")), "again": manifest.folded(F.col("leaf"), F.col("path")),
                             "wrong": manifest.folded(F.sha2(F.lit("x"), 256), F.col("path"))}).collect()

    def leaf(r):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[2])))

    groups = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(r[1], []).append(leaf(r))
    trees = [climbed(leaves) for leaves in groups.values()]
    root, beside = climbed([top for top, _ in trees])
    want = sorted((x, top, root, a + b) for leaves, (top, around), b in zip(groups.values(), trees, beside)
                  for x, a in zip(leaves, around))
    assert sorted((r.leaf, r.subroot, r.root, r.around) for r in got) == want
    assert all(r.again == root != r.wrong for r in got)
    assert found.columns == ["id", "source", "text", "leaf", "subroot", "root", "path"]


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, None, "ab")], "id long, source string, leaf string")
    row = manifest.with_proofs(one, "source", "id").first()
    assert (row.subroot, row.root, row.path) == ("ab", "ab", [])
    assert manifest.with_proofs(one.filter("id > 1"), "source", "id").collect() == []


def plain_runs(words):
    """Runs by comparing all words at every distance, and the words that none of them repeats."""
    runs, dropped = [], set()
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            size, run = j - i + q, words[i:j + q]
            if size >= max(24, 3 * q) and not any(run[r:] == run[:-r] for r in range(1, q)):
                runs.append((i, size, q))
                dropped.update(range(i + q, i + size))
            i = max(j, i + 1)
    return sorted(runs), " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_equal_all_distances(spark):
    draw = random.Random(3)
    texts = ["", None, " \n", "one", "a " * 5000, "é b " * 30, "A a " * 12]
    for _ in range(150):
        words = []
        while len(words) < draw.randint(1, 250):
            part = [draw.choice("abc") for _ in range(draw.randint(1, 40))]
            part = part[:draw.randint(1, 5)] * draw.randint(1, 9) + part
            words += (part * draw.randint(1, 6))[:draw.randint(1, 200)]
        texts.append("\t".join(words))
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    got = table.select("text", periodic_runs(F.col("text")).alias("r")).collect()
    assert len(got) == len(texts)
    for row in got:
        runs, collapsed = plain_runs([w.decode() for w in (row.text or "").encode().split()])
        assert ([tuple(r) for r in row.r.runs], row.r.collapsed) == (runs, collapsed)


#: Made-up words in the manner of two languages and one script.
SYLLABLES = {"aa": ["the", "ing", "er", "th", "ou", "wh"], "bb": ["ción", "que", "os", "ar", "ñ", "ie"], "ru": ["ов", "ст", "на", "ени"]}


def talk(draw, name, words):
    return " ".join("".join(draw.choices(SYLLABLES[name], k=draw.randint(1, 3))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def talks(spark):
    draw = random.Random(1)
    rows = [(talk(draw, name, draw.randint(1, 60)), name) for name in SYLLABLES for _ in range(1500)]
    return spark.createDataFrame([*rows, (None, "aa"), ("", "bb"), ("12 !", "bb"), ("the", None)], "text string, lang string")
