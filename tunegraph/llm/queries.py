"""The operators applied to the tables of a data folder, each as (spark, data_dir) -> DataFrame.

Results carry ids, sizes and digests, so that runs can be compared without moving the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.llm import mixing, quality, repeated_passages, sharding, simhash, url_trust, vector_duplicates, vector_search
from tunegraph.llm.byte_pairs import Tokenizer
from tunegraph.llm.url_trust import Rule
from tunegraph.operators.ranking import global_rank
from tunegraph.session import written

#: Weights that sources take in turn, in the order of their names.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]
SHARDS = 40


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(spark: SparkSession) -> Tokenizer:
    return Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def held_out() -> Column:
    """True for one document in five, whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def ranking(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.Ranking | None:
    """The quality ranking learned from the labels that are not held out."""
    return quality.fit_ranking(docs, table(spark, data_dir, "labels").filter(~held_out()), F.col("quality") == 1)


def sha256(raw: Column) -> Column:
    return F.sha2(raw, 256)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = table(spark, data_dir, "documents")
    score = quality.quality_score(ranking(spark, docs, data_dir), F.col("text"))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= quality.KEEP_AT).cast("int"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return simhash.near_duplicates(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document repeat elsewhere, and a digest of the rest."""
    found = repeated_passages.repeated_spans(table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        sha256(repeated_passages.without_spans(F.col("text"), F.col("spans"))).alias("kept_sha256"))


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's number of near-duplicates with its label, and their group."""
    return vector_duplicates.near_vectors(table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the text they decode to."""
    coder = tokenizer(spark)
    ids = table(spark, data_dir, "documents").select("doc_id", coder.encode(F.col("text")).alias("ids"))
    line = F.array_join(F.col("ids").cast("array<string>"), " ")
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      sha256(line.cast("binary")).alias("ids_sha256"),
                      sha256(coder.decode(F.col("ids"))).alias("decoded_sha256"))


def source_schedule(docs: DataFrame) -> DataFrame:
    """Weights by source over training: heavy sources fade, the middle ones grow."""
    place = (F.col("rank") - 1) % len(SOURCE_WEIGHTS)
    names = global_rank(docs.select("source").distinct(), [F.asc_nulls_last("source")])
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (place + 1).cast("int"))
    lean = F.element_at(F.array(F.lit(0.5), F.lit(0.0), F.lit(-0.5)), (place + 1).cast("int"))
    ends = F.explode(F.array(*(F.struct(F.lit(at).alias("at"), (weight * (1 + sign * lean)).alias("weight"))
                               for at, sign in ((0.0, 1), (1.0, -1)))))
    return names.select("source", ends.alias("e")).select("source", "e.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of its source takes, and when its first turn comes."""
    docs = table(spark, data_dir, "documents")
    sizes = written(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "word-counts")
    mixed = mixing.mix(sizes, source_schedule(sizes))
    words = F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["words"])
    return mixed.select("doc_id", "size", "source_size", "target", words.alias("taken"),
                        F.get("turns", F.lit(0))["position"].alias("position")) \
        .repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's url is allowed, by which rule, and its host's trust and distrust."""
    return url_trust.judged(table(spark, data_dir, "pages"), RULES)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard for every document: equal texts together, row counts at most one apart."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("same"))
    return sharding.balanced_shards(docs, SHARDS, "doc_id", "same") \
        .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                F.lit(None).cast("int").alias("grown_shard"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.filter("vec_id % 20 = 0"), 20)
