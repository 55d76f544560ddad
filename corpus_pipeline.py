"""From raw documents to training tokens, stage by stage.

Bad documents go, then near-duplicates, then passages that repeat across what is left. The rest is
mixed from its sources in training order, and encoded. Each stage is written as Parquet and read
again, so a lost executor costs tasks of one stage only. A run that is stopped can go on after the
last finished stage, if it is given a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.llm import mixing, quality, repeated_passages, simhash
from tunegraph.llm.queries import ranking, source_schedule, tokenizer
from tunegraph.session import lasting, scratch_path
from tunegraph.sources.versions import current, replace

#: Column with the place of a document in training, from the mixing stage on.
ORDER = "training_order"
#: Documents that a Python worker gets at once. They are long, and Spark's 10,000 would fill its memory.
BATCH = 1000
#: Bytes from which on a repeated passage goes: 50 words of three letters and their spaces.
PASSAGE = 200


def in_small_batches(spark: SparkSession) -> None:
    """Have the session hand texts to Python workers in batches of ``BATCH`` at most."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH:
        spark.conf.set(name, str(BATCH))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking does not reject."""
    in_small_batches(spark)
    return docs.filter(quality.quality_score(ranking(spark, docs, sf_dir), F.col("text")) >= quality.KEEP_AT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the least id, the first row where ids repeat.

    A document without an id comes after those that have one. Rows are told apart by their place in
    the files, which stays the same however a scan is split.
    """
    in_small_batches(spark)
    docs = lasting(docs, "documents")
    place = docs.metadataColumn("_metadata")
    row = F.struct(place["file_path"].alias("file"), place["row_index"].alias("number")).alias("row")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    first = groups.filter("id.row = component_id.row").select("id.row")
    return docs.select(row, F.struct("*").alias("doc")).join(first, "row", "left_semi").select("doc.*")


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without the passages of ``PASSAGE`` bytes or more that occur elsewhere too."""
    in_small_batches(spark)
    found = repeated_passages.repeated_spans(docs.select("text", F.struct(*(c for c in docs.columns if c != "text")).alias("doc")), PASSAGE)
    kept = repeated_passages.without_spans(F.col("text"), F.col("spans"), whole_characters=True).cast("string")
    text = F.when(F.size("spans") > 0, kept).otherwise(F.col("text"))
    return found.select("doc.*", text.alias("text")).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's weight asks for.

    ``training_order`` grows along the order, as tables of several files are not read in the order of their rows.
    """
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.struct("*").alias("doc"))
    mixed = mixing.mix(sized, source_schedule(docs), cut=False)
    return mixing.in_training_order(mixed).select("doc.*").withColumn(ORDER, F.monotonically_increasing_id())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, and whether these decode to the text again; in training order if they have one."""
    in_small_batches(spark)
    coder = tokenizer(spark)
    docs = docs.orderBy(ORDER) if ORDER in docs.columns else docs
    ids = docs.withColumn("token_ids", coder.encode(F.col("text")))
    return ids.withColumn("exact", coder.decode(F.col("token_ids")) == F.coalesce("text", F.lit("")).cast("binary"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeats),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the folder's documents, the last one's result as a table sorted by ``training_order``.

    Stages are written to ``folder``, by default a new one. Those that an earlier run finished there
    are taken as they are, so use one folder for the same documents only.
    """
    folder = folder or scratch_path(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        done = current(spark, f"{folder}/{name}")
        docs = replace(stage(spark, docs, sf_dir), f"{folder}/{name}") if done is None else done
    return docs.orderBy(ORDER)
