"""Structured Streaming jobs over the landing table of delivered lines.

The landing table is read as a file stream (new Parquet files are new micro-batches). Each
job processes a micro-batch with ``foreachBatch`` and writes what the batch adds to
``<root>/<table>/batch=<id>``, overwriting that one folder. A micro-batch replayed after a
failure therefore replaces its own output instead of adding to it, and the stream's
checkpoint (``<root>/_checkpoint``) makes a restart resume after the last committed batch:
no line is lost or counted twice.

Keyed results are kept per batch and merged when read, so no batch rewrites earlier output.

A file's first line makes every equal line of that file a header, whichever arrives first. So the
first lines seen so far are kept in ``<root>/headers`` and all other lines in ``<root>/lines``. If a
known file gets a first line that it didn't have, earlier lines equal to it are withdrawn: they are
listed in ``<root>/withdrawn``, and the batch corrects what they had counted for. The result is
that of all lines read at once, however they are dealt to batches.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunegraph.sources import landing as ld
from tunegraph.sources.versions import current, replace

LANDING_SCHEMA = ("line_id long, file_name string, line_no int, line string, "
                  "received_at timestamp")

BatchFn = Callable[[DataFrame, int, str], None]


def landing_stream(spark: SparkSession, folder: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing table as a stream of the Parquet files in ``folder`` (or matching a pattern)."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_stream(stream: DataFrame, process: BatchFn, root: str,
               checkpoint: str | None = None, available_now: bool = True, output_mode: str = "append"):
    """Run ``process(batch_df, batch_id, root)`` for every micro-batch.

    With ``available_now`` the stream processes what is available and stops; otherwise the
    started query is returned to the caller.
    """
    writer = stream.writeStream.outputMode(output_mode) \
        .foreachBatch(lambda df, bid: process(df, bid, root)) \
        .option("checkpointLocation", checkpoint or f"{root.rstrip('/')}/_checkpoint")
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def _write(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{table}/batch={batch_id}")


def read_table(spark: SparkSession, root: str, table: str,
               before: int | None = None) -> DataFrame | None:
    """The batches of ``table`` (optionally only those before batch ``before``)."""
    path = f"{root.rstrip('/')}/{table}"
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath):
        return None
    df = spark.read.parquet(path)
    if before is not None:
        df = df.filter(F.col("batch") < before)
    return df


def _in_batch(df: DataFrame, batch_id: int) -> DataFrame:
    return df.filter(F.col("batch") == batch_id)


_ACCEPTED_SONG = f"startswith(file_name, '{ld.SONG_PREFIX}') AND NOT is_header AND reason IS NULL"
_LINE_FIELDS = ["line_id", "file_name", "line_no", "received_at", "kind", "text", "reason", "is_header"]


def _classified(batch: DataFrame, batch_id: int, root: str) -> tuple[DataFrame, DataFrame | None]:
    """The batch's lines by class, and the earlier lines that it shows to be headers (None: none).

    The earlier ones come as they were classified until now. Each line is withdrawn once at most:
    only first lines that the file didn't have before are looked for.
    """
    spark = batch.sparkSession
    prior = read_table(spark, root, "headers", before=batch_id)
    first = ld.header_texts(batch)
    _write(batch.select("file_name").distinct().join(first, "file_name", "left"), root, "headers", batch_id)
    lines = ld.classify(batch, prior)
    song = [F.when(F.expr(_ACCEPTED_SONG), ld.field(F.col("text"), at)).alias(name) for name, at in (("track_id", 0), ("artist_id", 16))]
    _write(lines.filter(~F.col("is_header")).select(*_LINE_FIELDS, *song), root, "lines", batch_id)
    if prior is None:
        return lines, None
    late = first.join(prior.select("file_name").distinct(), "file_name", "left_semi") \
        .join(prior, ["file_name", "header_text"], "left_anti")
    if late.isEmpty():
        return lines, None
    earlier = read_table(spark, root, "lines", before=batch_id).drop("batch") \
        .join(late.withColumnRenamed("header_text", "text"), ["file_name", "text"], "left_semi")
    _write(earlier, root, "withdrawn", batch_id)
    return lines, _in_batch(read_table(spark, root, "withdrawn"), batch_id).drop("batch")


def _standing(table: DataFrame, root: str, before: int | None = None) -> DataFrame:
    """The rows of ``table`` whose lines have not been withdrawn."""
    gone = read_table(table.sparkSession, root, "withdrawn", before)
    return table if gone is None else table.join(gone.select("line_id"), "line_id", "left_anti")


def _song_lines(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The accepted song lines of all batches up to this one."""
    lines = read_table(spark, root, "lines", before=batch_id + 1).filter(F.col("track_id").isNotNull())
    return _standing(lines, root, batch_id + 1)


# ---------------------------------------------------------------------------------------
# Ingest: typed records, quarantine, terms and similarities

def ingest_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    batch = batch.persist()
    try:
        c = _classified(batch, batch_id, root)[0].persist()
        t = F.col("text")
        _write(ld.song_records(c.filter(_ACCEPTED_SONG)), root, "songs", batch_id)
        _write(c.filter(F.col("reason").isNotNull())
               .select("line_id", "file_name", "line_no", "reason"), root, "quarantine", batch_id)
        ok = ~F.col("is_header") & F.col("reason").isNull()
        for prefix, table, second in ((ld.TERM_PREFIX, "artist_terms", "term"),
                                      (ld.SIMILARITY_PREFIX, "similar_artists", "similar_id")):
            _write(c.filter(F.col("file_name").startswith(prefix) & ok)
                   .select("line_id", "received_at", ld.field(t, 0).alias("artist_id"),
                           F.when(ld.field(t, 1) != "", ld.field(t, 1)).alias(second)), root, table, batch_id)
        c.unpersist()
    finally:
        batch.unpersist()


def ingested(spark: SparkSession, root: str, table: str) -> DataFrame:
    """``songs``, ``artist_terms``, ``similar_artists`` or ``quarantine`` as the lines read so far have it."""
    found = read_table(spark, root, table)
    return _standing(found, root).select([c for c in found.columns if c != "batch"])


def ingested_songs(spark: SparkSession, root: str) -> DataFrame:
    return ingested(spark, root, "songs")


# ---------------------------------------------------------------------------------------
# Running per-artist counts

def artist_counts_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Count anew the lines of every artist whom the batch names or withdraws a line from."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        withdrawn = _classified(batch, batch_id, root)[1]
        lines = _song_lines(spark, root, batch_id)
        touched = _in_batch(lines, batch_id).select("artist_id")
        if withdrawn is not None:
            touched = touched.unionByName(withdrawn.select("artist_id"))
        touched = touched.dropna().distinct()
        counts = lines.join(touched, "artist_id", "left_semi").groupBy("artist_id").agg(
            F.countDistinct("file_name", "line_no").alias("delivered_lines"),
            F.countDistinct("track_id").alias("distinct_tracks"),
            F.max("received_at").alias("last_received_at"))
        _write(touched.join(counts, "artist_id", "left"), root, "artist_counts", batch_id)
    finally:
        batch.unpersist()


def artist_counts(spark: SparkSession, root: str) -> DataFrame:
    """The current counts: those of the last batch that touched each artist."""
    counts = F.struct("delivered_lines", "distinct_tracks", "last_received_at")
    return read_table(spark, root, "artist_counts").groupBy("artist_id").agg(F.max_by(counts, "batch").alias("last")) \
        .select("artist_id", "last.*").filter(F.col("delivered_lines").isNotNull())


# ---------------------------------------------------------------------------------------
# Hourly line counts per kind

def _utc_hour(at: str):
    """The start of the hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(at)) / 3600) * 3600)


def _by_class(lines: DataFrame, counts: dict) -> DataFrame:
    return lines.groupBy(_utc_hour("received_at").alias("window_start"), "kind") \
        .agg(*[F.sum(n.cast("long")).alias(name) for name, n in counts.items()])


def hourly_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Count the batch's lines, and move withdrawn ones over to the headers of their hour."""
    batch = batch.persist()
    try:
        lines, withdrawn = _classified(batch, batch_id, root)
        header, bad = F.col("is_header").cast("int"), F.col("reason").isNotNull().cast("int")
        counts = _by_class(lines, {"lines": F.lit(1), "header_lines": header, "bad_lines": bad,
                                   "accepted_lines": 1 - header - bad})
        if withdrawn is not None:
            counts = counts.unionByName(_by_class(withdrawn, {
                "lines": F.lit(0), "header_lines": F.lit(1), "bad_lines": -bad, "accepted_lines": bad - 1}))
        _write(counts, root, "hourly", batch_id)
    finally:
        batch.unpersist()


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hourly").groupBy("window_start", "kind").agg(
        *[F.sum(c).cast("long").alias(c)
          for c in ("lines", "header_lines", "bad_lines", "accepted_lines")])


def hourly_watermarked(stream: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Hourly line counts per kind; lines more than ``delay`` behind the watermark are dropped.

    A native windowed aggregation: the engine keeps one state row per open hour and kind, and
    drops it once the watermark passes the hour's end.
    """
    return stream.withWatermark("received_at", delay) \
        .groupBy(F.window("received_at", "1 hour").alias("w"),
                 ld.file_kind("file_name").alias("kind")) \
        .agg(F.count(F.lit(1)).alias("lines")) \
        .select(F.col("w.start").alias("window_start"), "kind", "lines")


def open_hours_batch(changed: DataFrame, batch_id: int, root: str) -> None:
    """Keep the new counts of the hours that a micro-batch changed."""
    _write(changed, root, "open_hours", batch_id)


def open_hours(spark: SparkSession, root: str) -> DataFrame:
    """The last count of every hour and kind, of hours that are still open too."""
    return read_table(spark, root, "open_hours").groupBy("window_start", "kind") \
        .agg(F.max_by("lines", "batch").alias("lines"))


# ---------------------------------------------------------------------------------------
# Delivery sessions

#: Seconds without a line that end a session. Lines of one span of this length always share one.
SESSION_GAP = 600


def sessions_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Keep how many lines of each file landed in each span of time, and the first and last of them."""
    span = F.floor(F.unix_seconds("received_at") / SESSION_GAP).alias("span")
    _write(batch.groupBy(ld.file_kind("file_name").alias("kind"), span, "file_name").agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"), F.count("*").alias("lines")),
        root, "spans", batch_id)


def delivery_sessions(spark: SparkSession, root: str) -> DataFrame:
    """kind, session_start, last_received_at, files, lines: bursts of lines with quiet time around them.

    However late a line is, it counts, and it may join two sessions. What is put in order is one row
    for each span and kind, so its size depends on the time covered and not on the number of lines.
    """
    landed = read_table(spark, root, "spans")
    in_order = Window.partitionBy("kind").orderBy("span")
    quiet = F.col("first") > F.lag("last").over(in_order) + F.make_dt_interval(secs=F.lit(SESSION_GAP))
    spans = landed.groupBy("kind", "span").agg(F.min("first").alias("first"), F.max("last").alias("last")) \
        .withColumn("starts", F.when(quiet, 1).otherwise(0)).withColumn("session", F.sum("starts").over(in_order))
    files = landed.join(spans.select("kind", "span", "session"), ["kind", "span"]) \
        .groupBy("kind", "session", "file_name").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("lines").alias("lines"))
    return files.groupBy("kind", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("last_received_at"),
        F.count("*").alias("files"), F.sum("lines").alias("lines")).drop("session")


# ---------------------------------------------------------------------------------------
# Latest version of every track

_VERSION_FIELDS = ["line_id", "received_at", "song_id", "artist_id", "loudness", "tempo",
                   "duration", "song_hotness"]


def _versions(lines: DataFrame) -> DataFrame:
    return ld.song_records(lines).groupBy("track_id").agg(
        F.max_by(F.struct(*_VERSION_FIELDS), F.struct("received_at", "line_id")).alias("v"),
        F.count(F.lit(1)).alias("versions"))


def latest_versions_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Keep the latest of the batch's versions, and start anew with tracks that lose an earlier line."""
    batch = batch.persist()
    try:
        lines, withdrawn = _classified(batch, batch_id, root)
        found = _versions(lines.filter(_ACCEPTED_SONG)).withColumn("anew", F.lit(False))
        if withdrawn is not None:
            tracks = withdrawn.select("track_id").dropna().distinct()
            left = _song_lines(batch.sparkSession, root, batch_id).join(tracks, "track_id", "left_semi")
            again = tracks.join(_versions(left), "track_id", "left").withColumn("anew", F.lit(True))
            found = found.join(tracks, "track_id", "left_anti").unionByName(again)
        _write(found, root, "track_versions", batch_id)
    finally:
        batch.unpersist()


def latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """The table with one row per track, after adding the batches that it lacks.

    Call it between runs of the stream. The table is replaced as a whole under ``<root>/tracks``;
    the latest batch in it tells which ones are new, so none is added twice.
    """
    new = read_table(spark, root, "track_versions")
    table = current(spark, f"{root}/tracks")
    if table is not None:
        done = table.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]
        new = table.withColumn("anew", F.lit(False)).unionByName(new.filter(F.col("batch") > done))
    restart = F.max(F.when(F.col("anew"), F.col("batch"))).over(Window.partitionBy("track_id"))
    valid = new.withColumn("restart", restart).filter("restart IS NULL OR batch >= restart")
    merged = replace(valid.groupBy("track_id").agg(
        F.max_by("v", F.struct("v.received_at", "v.line_id")).alias("v"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("long").alias("versions"), F.max("batch").alias("batch")), f"{root}/tracks")
    return merged.filter("versions > 0").select("track_id", *[F.col(f"v.{c}").alias(c) for c in _VERSION_FIELDS],
                         "versions")
