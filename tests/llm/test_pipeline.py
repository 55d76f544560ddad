"""The corpus pipeline on a small table with odd rows and with columns named like its own."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, size string, weight string, row string, "
          "target string, spans string, turns string, doc string, id string")
EXTRA = tuple("abcdefgh")


def prose(seed, words):
    pick = np.random.default_rng(seed)
    return " ".join("".join(pick.choice(list("abdeghiér"), 5)) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up texts: the good ones are words, the bad ones repeat one."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    shared = prose(999, 90)
    texts = [f"w{i} " * 80 if i % 4 == 0 else prose(i, 120) for i in range(80)]
    texts[5] = texts[5] + " " + shared + " end"
    texts[6] = shared + " " + texts[6]
    rows = [(i, t, "en", "abc"[i % 3], len(t), *EXTRA) for i, t in enumerate(texts)]
    odd = [rows[1], rows[1], (None, prose(500, 100), None, None, None, *[None] * 8), (None, prose(501, 100), "en", "a", 1, *EXTRA),
           (900, None, "en", "a", None, *EXTRA), (901, "", "en", None, 0, *EXTRA), (902, texts[2], "en", "b", 1, *EXTRA),
           (903, prose(502, 20_000), "en", "b", 1, *EXTRA)]
    spark.createDataFrame(rows + odd, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(60)] + [(None, None, None)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_clean_documents_and_all_columns(spark, corpus):
    docs = before = spark.read.parquet(f"{corpus}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{corpus}/{name}"
        stage(spark, docs, corpus).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns[:len(before.columns)] == before.columns
        seen[name] = docs.collect()
    good = {r.doc_id for r in seen["quality"]}
    assert {i for i in range(80) if i % 4} <= good and not {i for i in range(80) if i % 4 == 0} & good
    unique = [r.doc_id for r in seen["near_duplicates"]]
    # repeated rows and the copy are one document, and two without an id stay apart
    assert unique.count(1) == 1 and 902 not in unique and unique.count(None) == 2 and 903 in unique
    assert {i for i in range(80) if i % 4} <= set(unique)
    texts = {r.doc_id: r.text for r in seen["repeated_passages"]}
    assert len(seen["repeated_passages"]) == len(unique)
    assert prose(999, 90) not in texts[5] and prose(5, 120) in texts[5] and prose(6, 120)[10:] in texts[6]
    for r in seen["mixing"]:
        assert r.doc_id is None or r.doc_id >= 900 or (r.size, r.weight, r.row, r.target, r.spans) == EXTRA[:5]
    assert {r.doc_id for r in seen["mixing"]} <= set(unique)
    assert len(seen["tokens"]) == len(seen["mixing"]) and all(r.exact for r in seen["tokens"])


def test_repeated_passages_of_fifty_words_go(spark):
    # made-up texts, two of which share 51 words of five letters and of three
    long, short = prose(1, 51), " ".join(w[:3] for w in prose(2, 51).split())
    texts = [prose(i, 60) for i in range(10, 16)]
    rows = [(i, f"{t} {(long, short, '')[i // 2]} {prose(20 + i, 60)}") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, len(r[1])) for r in rows], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.drop_repeats(spark, docs, "").collect()}
    for i, text in enumerate(texts):
        assert text in got[i] and prose(20 + i, 60) in got[i]
        assert i > 3 or len(got[i]) <= len(text) + len(prose(20 + i, 60)) + 2
    assert [got[i] for i in (4, 5)] == [r[1] for r in rows[4:]]


def test_stages_take_an_empty_table(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").filter(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus).collect() == []


def test_near_duplicates_do_not_depend_on_how_files_are_split(spark, tmp_path):
    # made-up texts, each in two copies
    rows = [(i, prose(i // 2, 30 + i)) for i in range(40)]
    rows = [(i, rows[i - i % 2][1]) for i, _ in rows]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(8, "doc_id").write.parquet(f"{tmp_path}/docs")
    split = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(split)
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{tmp_path}/docs"), "")
    try:
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        spark.conf.set(split, "1")
        assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 40, 2))
    finally:
        spark.conf.set(split, before)
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_training_order_outlasts_files(spark, tmp_path):
    # made-up texts, longer ones later in each source
    rows = [(i, "abc"[i % 3], prose(i, 5 + i)) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        mixed = corpus_pipeline.mix_sources(spark, docs, "")
        want = [r.doc_id for r in mixed.collect()]
        mixed.write.parquet(f"{tmp_path}/mixed")
        corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").write.parquet(f"{tmp_path}/tokens")
    finally:
        spark.conf.unset(coalesce)
    assert len(list((tmp_path / "mixed").glob("*.parquet"))) > 1
    parts = sorted((tmp_path / "tokens").glob("*.parquet"))
    assert [r.doc_id for p in parts for r in spark.read.parquet(str(p)).collect()] == want
    assert [r.doc_id for r in spark.read.parquet(f"{tmp_path}/tokens").orderBy("training_order").collect()] == want


def test_stopped_run_goes_on_after_the_last_finished_stage(spark, corpus, tmp_path, monkeypatch):
    calls, broken = [], [True]

    def number(spark, docs, _):
        calls.append("number")
        return docs.withColumn("training_order", F.col("n_chars"))

    def half(spark, docs, _):
        calls.append("half")
        fails = F.raise_error(F.lit("stopped")).cast("boolean") if broken.pop() else F.col("doc_id") % 2 == 0
        return docs.filter(fails)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("number", number), ("half", half)])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, corpus, str(tmp_path))
    broken.append(False)
    first = [r.doc_id for r in corpus_pipeline.run(spark, corpus, str(tmp_path)).collect()]
    assert calls == ["number", "half", "half"] and set(range(0, 80, 2)) <= set(first)
    assert [r.doc_id for r in corpus_pipeline.run(spark, corpus, str(tmp_path)).collect()] == first and len(calls) == 3
