"""Operators on documents, against brute force over small tables with odd rows."""

import os
import re
import subprocess
import sys
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from tunegraph.llm import byte_pairs, mixing, quality, repeated_passages, sharding, simhash
from tunegraph.llm.byte_pairs import BytePairs, Tokenizer
from tunegraph.llm.running import running_total

SCHEMA = "doc_id long, text string, source string, size long, spans string"


def docs(spark, texts):
    """Rows with a null and a repeated id, and extra columns named as the operators' own."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[0], None, None, None), rows[-1]], SCHEMA)


def passage(seed, words):
    pick = np.random.default_rng(seed)
    return " ".join("".join(pick.choice(list("abdeghiér"), 5)) for _ in range(words))


TEXTS = [passage(1, 90), passage(2, 300), "", None, "One two", passage(1, 90), passage(3, 40) + passage(2, 200),
         "a" * 900, "\n \t", passage(4, 9000), passage(5, 60) + "." + passage(2, 90)[7:], passage(2, 299) + " end"]


def test_repeats_equal_brute_force(spark):
    table = docs(spark, TEXTS)
    for crowd in (4000, 1):
        got = repeated_passages.repeated_spans(table, crowd=crowd).withColumn(
            "kept", repeated_passages.without_spans(F.col("text"), F.col("spans"))).collect()
        raws = [(r.text or "").encode() for r in got]
        seen = Counter(raw[i:i + 400] for raw in raws for i in range(len(raw) - 399))
        for row, raw in zip(got, raws):
            left = np.ones(len(raw), bool)
            for i in range(len(raw) - 399):
                if seen[raw[i:i + 400]] > 1:
                    left[i:i + 400] = False
            assert bytes(row.kept) == np.frombuffer(raw, np.uint8)[left].tobytes()
            assert sum(s.stop - s.start for s in row.spans) == (~left).sum()
        assert len(got) == len(TEXTS) + 2 and got[0].source in ("s0", "s1", "s2", None)


def test_repeats_cut_at_whole_characters(spark):
    one = spark.createDataFrame([("é" * 300 + "x",), ("é" * 300 + "y",)], "text string")
    got = repeated_passages.repeated_spans(one).select(
        repeated_passages.without_spans(F.col("text"), F.col("spans"), True).cast("string").alias("t")).collect()
    assert sorted(r.t for r in got) == ["x", "y"]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    texts = TEXTS + [TEXTS[9].replace("a", "e", k) for k in range(1, 9)] + ["ONE two", "É one"]
    table = docs(spark, texts)
    got = simhash.near_duplicates(table).collect()
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in table.collect()]
    name = [i for i, _ in rows]
    for _ in rows:
        name = [min((m for m, (_, q) in zip(name, rows) if (p ^ q).bit_count() <= 3 and m is not None), default=None)
                for _, p in rows]
    assert Counter((r.id, r.fingerprint, r.component_id) for r in got) == \
        Counter((i, f"{p:016x}", m) for (i, p), m in zip(rows, name))


def test_fingerprint_tiles_link_across(spark):
    values = [0, 7, 7 << 3, 15, 1 << 40, (1 << 63) - 1, -1, -8]
    got = simhash.near_groups(spark.createDataFrame([(v,) for v in values], "p long"), tile_rows=1).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.group, set()).add(r.print)
    assert sorted(map(sorted, groups.values())) == [[-8, -1, (1 << 63) - 1], [0, 7, 15, 56, 1 << 40]]


def test_tokens_equal_the_tokenizer_library_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coder = Tokenizer(spark, path)
    own = byte_pairs._coder(open(path, "rb").read(), byte_pairs.SPLIT)
    assert all(own._merged(t) == [t] for t in own.ranks)
    known = tiktoken.Encoding("known", pat_str=byte_pairs.SPLIT, mergeable_ranks=own.ranks, special_tokens={})
    texts = TEXTS + ["<|endoftext|> it's  12 34\n\n x", "=-" * 700, "日本語\U0001f600" * 50, "the" * 500]
    rows = docs(spark, texts).withColumn("ids", coder.encode(F.col("text"))) \
        .withColumn("back", coder.decode(F.col("ids"))).collect()
    for r in rows:
        assert r.ids == known.encode_ordinary(r.text or "") and bytes(r.back) == (r.text or "").encode()


def test_halves_of_ordinary_texts_are_joined(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        own = byte_pairs._coder(f.read(), byte_pairs.SPLIT)
    text = "It's  \n\n 12 o'clock,they'll   see!! " * 30 + passage(8, 200) + " " * 90 + "x" * 90 + "'re"
    flat, joined = own.split.findall(text), []
    monkeypatch.setattr(BytePairs, "_joined", lambda self, a, b, join=BytePairs._joined: joined.append(1) or join(self, a, b))
    for part in (1, 5, 64):
        monkeypatch.setattr(byte_pairs, "_PART", part)
        assert own.pieces(text) == flat and own.decode(own.encode(text)) == text.encode()
    assert len(joined) > len(text)


def test_quality_ranks_held_out_texts(spark):
    # made-up texts: good ones are words, bad ones repeat a word or shout
    texts = [passage(i, 60) if i % 3 else (f"w{i} " * 60 if i % 2 else passage(i, 40).upper() + "!!") for i in range(240)]
    table = docs(spark, texts + ["", None])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)] + [(None, 1), (7, None)], "doc_id long, q int")
    ranking = quality.fit_ranking(table, labels, F.col("q") == 1)
    scores = {r.doc_id: r.s for r in table.select("doc_id", quality.quality_score(ranking, F.col("text")).alias("s")).collect()}
    held = range(160, 240)
    assert np.mean([(scores[i] >= quality.KEEP_AT) == (i % 3 > 0) for i in held]) > 0.95
    assert all(0 <= s <= 1 for s in scores.values())
    assert quality.fit_ranking(table, labels.filter("q = 1"), F.col("q") == 1) is None


def test_mix_meets_targets_in_order(spark):
    rows = [(i, "abc"[i % 3] if i % 11 else None, i % 50) for i in range(900)] + [(None, "a", None)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    ends = [(s, at, w * (1.5 - at)) for s, w in (("a", 3.0), ("b", 1.0), ("c", 2.0), (None, 3.0)) for at in (0.0, 1.0)]
    schedule = spark.createDataFrame(ends, "source string, at double, weight double")
    mixed = mixing.mix(table, schedule)
    got = mixed.collect()
    taken, target = Counter(), {}
    for r in got:
        words = sum(t.words for t in r.turns)
        taken[r.source] += words
        target[r.source] = r.target
        assert words <= 2 * (r.size or 0)
    size = sum(r[2] or 0 for r in rows)
    assert sum(target.values()) == pytest.approx(1.5 * size)
    assert all(abs(taken[s] - target[s]) < 1 for s in target)
    order = mixing.in_training_order(mixed).collect()
    places = [r.position for r in order]
    assert places == sorted(places) and 0 <= places[0] and places[-1] <= 1
    # weights fall over time, so the first half of training holds more than half of the turns
    assert sum(p < 0.5 for p in places) > 0.6 * len(places)
    assert mixing.mix(table.limit(0), schedule).count() == 0


@pytest.mark.parametrize("groups", [[5, 1, 1, 1], [60, 3, 2, 2] + [1] * 30, [1] * 13, []])
def test_shards_are_even_and_keep_groups_together(spark, groups):
    rows = [(i, g) for g, n in enumerate(groups) for i in range(n)]
    got = sharding.balanced_shards(spark.createDataFrame(rows, "id long, group long"), 4).collect()
    counts = Counter(r.shard for r in got)
    assert len(got) == len(rows) and max((counts[s] for s in range(4)), default=0) - min(counts[s] for s in range(4)) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(counts[s])) for s in range(4))
    small = [g for g, n in enumerate(groups) if 1 < n <= 3]
    assert all(len({r.shard for r in got if r.group == g}) == 1 for g in small)


@pytest.mark.parametrize("pairs, alone, shards, most_cut", [(400, 0, 8, 0), (320, 160, 8, 0), (100, 0, 8, 4)])
def test_full_shards_exchange_members(spark, pairs, alone, shards, most_cut):
    # 25 rows a shard leave one of a pair over in each
    rows = [(i, i // 2) for i in range(2 * pairs)] + [(2 * pairs + i, pairs + i) for i in range(alone)]
    got = sharding.balanced_shards(spark.createDataFrame(rows, "id long, group long"), shards).collect()
    counts, held = Counter(r.shard for r in got), {}
    for r in got:
        held.setdefault(r.group, set()).add(r.shard)
    assert sorted(r.id for r in got) == [i for i, _ in rows] and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in counts.items())
    assert sum(len(s) > 1 for s in held.values()) <= most_cut


def test_groups_are_cut_only_where_none_fits():
    assert sharding.packed({3: 1, 2: 2}, [4, 3]) == {3: [(0, [(1, 3)])], 2: [(0, [(0, 2)])]}
    assert sharding.packed({9: 1, 2: 1}, [4, 5, 3]) == {9: [(0, [(1, 5), (0, 4)])], 2: [(0, [(2, 2)])]}


def test_quality_is_learned_from_every_label(spark, monkeypatch):
    kept, write = {}, quality.written

    def noted(df, name):
        kept[name] = write(df, name)
        return kept[name]

    monkeypatch.setattr(quality, "written", noted)
    # texts made up for this test
    docs = spark.range(7000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 50 == 0, F.concat(F.lit("zz zz "), "id"))
                                    .otherwise(F.concat(F.lit("a plain line "), "id")).alias("text"))
    ranking = quality.fit_ranking(docs, docs, F.col("doc_id") % 50 != 0, group=1000)
    assert kept["labelled-features"].count() == 7000
    sizes = [(len(r.good) // 4 // 265, len(r.bad) // 4 // 265) for r in kept["comparisons"].collect()]
    assert sum(good for good, _ in sizes) == 6860 and sum(bad for _, bad in sizes) >= 140 and all(bad for _, bad in sizes)
    wrong = docs.filter((quality.quality_score(ranking, F.col("text")) >= quality.KEEP_AT) != (F.col("doc_id") % 50 != 0))
    assert wrong.isEmpty()


def test_workers_that_read_texts_do_without_pandas():
    # every worker of an executor would hold it beside the texts
    names = "tunegraph.llm.quality, tunegraph.llm.simhash, tunegraph.llm.repeated_passages"
    code = f"import sys; import {names}; sys.exit('pandas' in sys.modules)"
    assert subprocess.run([sys.executable, "-c", code], env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)}).returncode == 0


def test_running_total_moves_rows_once(spark):
    rows = spark.range(60).select("id", F.when(F.col("id") % 3 > 0, (F.col("id") % 3).cast("string")).alias("key"), F.lit("long text").alias("text"))
    found = running_total(rows, ["key"], ["id"], "id", "before")
    total = {}
    for r in sorted(found.collect(), key=lambda r: r.before):
        assert r.before == total.get(r.key, 0)
        total[r.key] = r.before + r.id
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert found.count() == 60 and set(total) == {None, "1", "2"} and "Join" in plan
    moved = re.findall(r"Window .*windowspecdefinition\((\w+#\d+).*\n|Join \[(.+?)\],", plan)
    keys = {re.sub(r"#.*", "", a or b) for a, b in moved}
    assert "_place" in keys and not any("coalesce" in k for k in keys), "the join must use the window's partitions"
