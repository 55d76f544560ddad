import os
import time

import pytest
from pyspark.sql import functions as F

from comparing import sf_dir
from tunegraph.plans import deliveries as dv
from tunegraph.plans import streams
from tunegraph.sources import landing as ld
from tunegraph.streaming import deliveries as sd


def _bag(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def landing_parts(spark, tmp_path_factory):
    """The sf0.01 landing table cut into five files by line_id, oldest first."""
    folder = tmp_path_factory.mktemp("landing")
    lines = spark.read.parquet(os.path.join(sf_dir("sf0.01"), "song_file_lines.parquet"))
    ids = sorted(r.line_id for r in lines.select("line_id").collect())
    cuts = [ids[len(ids) * i // 5] for i in range(1, 5)]
    bounds = [None] + cuts + [None]
    paths = []
    for i in range(5):
        part = lines
        if bounds[i] is not None:
            part = part.filter(F.col("line_id") >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.filter(F.col("line_id") < bounds[i + 1])
        out = folder / f"staging-{i}"
        part.coalesce(1).write.parquet(str(out))
        src = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        paths.append((out / src, f"part-{i:02d}.parquet"))
    return lines, paths


def _feed(paths, folder, upto, start=0):
    os.makedirs(folder, exist_ok=True)
    for i in range(start, upto):
        src, name = paths[i]
        dst = os.path.join(folder, name)
        with open(src, "rb") as a, open(dst, "wb") as b:
            b.write(a.read())
        t = time.time() - 1000 + i
        os.utime(dst, (t, t))


def test_ingest_in_many_batches_with_restart(spark, landing_parts, scratch_dir):
    lines, paths = landing_parts
    folder = os.path.join(scratch_dir, "in")
    root = os.path.join(scratch_dir, "out")
    _feed(paths, folder, 2)
    sd.run_stream(sd.landing_stream(spark, folder, max_files_per_trigger=1), sd.ingest_batch, root)
    _feed(paths, folder, 5, start=2)
    sd.run_stream(sd.landing_stream(spark, folder, max_files_per_trigger=1), sd.ingest_batch, root)
    got = sd.ingested_songs(spark, root)
    assert _bag(got) == _bag(ld.parse_song_lines(lines))
    q = sd.read_table(spark, root, "quarantine").drop("batch")
    assert _bag(q) == _bag(ld.quarantined(lines))
    assert sd.read_table(spark, root, "songs").select("batch").distinct().count() == 5


def test_replayed_batch_is_not_counted_twice(spark, landing_parts, scratch_dir):
    lines, _ = landing_parts
    root = os.path.join(scratch_dir, "replay")
    first = lines.filter(F.col("line_id") < 1000)
    rest = lines.filter(F.col("line_id") >= 1000)
    sd.artist_counts_batch(first, 0, root)
    sd.artist_counts_batch(rest, 1, root)
    sd.artist_counts_batch(rest, 1, root)
    once = os.path.join(scratch_dir, "once")
    sd.artist_counts_batch(lines, 0, once)
    assert _bag(sd.artist_counts(spark, root)) == _bag(sd.artist_counts(spark, once))


def test_first_line_that_arrives_after_its_copies(spark, scratch_dir):
    # made-up deliveries: the second brings the same file with another first line, a song line of the first
    def song(n, artist="ARAAAAAAAAAAAAAAA1"):
        return ";".join([f"TR{n:016d}"] + ["1"] * 15 + [artist] + ["1"] * 9)

    name = ld.SONG_PREFIX + "2026-01-01/song_info_1.csv"
    rows = [(name, 0, "track_id;title"), (name, 1, song(1)), (name, 2, song(2)), (name, 3, song(3, "ARAAAAAAAAAAAAAAA2")),
            (name, 4, "no delimiter"), (name, 0, song(1)), (name, 1, song(2) + ";new"), (name, 0, song(3, "ARAAAAAAAAAAAAAAA2")),
            (name, 0, "no delimiter"), (name, 5, song(1))]
    lines = spark.createDataFrame([(i, *r, 3000 * i) for i, r in enumerate(rows)],
                                  "line_id long, file_name string, line_no int, line string, at long") \
        .withColumn("received_at", F.timestamp_seconds("at")).drop("at")
    jobs = {"ingest": (sd.ingest_batch, sd.ingested_songs), "counts": (sd.artist_counts_batch, sd.artist_counts),
            "hours": (sd.hourly_batch, sd.hourly_counts), "latest": (sd.latest_versions_batch, sd.latest_versions)}
    for job, (process, result) in jobs.items():
        found = {}
        for cuts in ([0, 10], [0, 3, 5, 8, 10]):
            root = f"{scratch_dir}/{job}-{len(cuts)}"
            for batch, (a, b) in enumerate(zip(cuts, cuts[1:])):
                process(lines.filter(F.col("line_id").between(a, b - 1)), batch, root)
                if job == "latest" and len(cuts) > 3:
                    result(spark, root)
            found[len(cuts)] = _bag(result(spark, root))
        assert found[2] and found[2] == found[5], job
    assert _bag(sd.ingested_songs(spark, f"{scratch_dir}/ingest-5")) == _bag(ld.parse_song_lines(lines))
    assert sd.ingested(spark, f"{scratch_dir}/ingest-5", "quarantine").isEmpty()


def _expected_counts(lines):
    acc = ld.accepted(lines, ld.SONG_PREFIX).select(
        ld.field(F.col("text"), 16).alias("artist_id"), ld.field(F.col("text"), 0).alias("track_id"),
        "file_name", "line_no", "received_at").filter(F.col("artist_id").isNotNull())
    return acc.groupBy("artist_id").agg(
        F.countDistinct("file_name", "line_no").alias("delivered_lines"),
        F.countDistinct("track_id").alias("distinct_tracks"),
        F.max("received_at").alias("last_received_at"))


def test_keyed_stream_results_match_batch(spark, landing_parts, scratch_dir):
    lines, paths = landing_parts
    folder = os.path.join(scratch_dir, "in")
    _feed(paths, folder, 5)
    for name, fn in [("counts", sd.artist_counts_batch), ("hourly", sd.hourly_batch),
                     ("latest", sd.latest_versions_batch)]:
        sd.run_stream(sd.landing_stream(spark, folder, max_files_per_trigger=2), fn,
                      os.path.join(scratch_dir, name))
    assert _bag(sd.artist_counts(spark, os.path.join(scratch_dir, "counts"))) == \
        _bag(_expected_counts(lines))
    c = ld.classify(lines)
    hourly = c.groupBy(F.date_trunc("hour", "received_at").alias("window_start"), "kind").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("is_header"), 1)).alias("h"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("b"),
        F.count(F.when(~F.col("is_header") & F.col("reason").isNull(), 1)).alias("a"))
    assert _bag(sd.hourly_counts(spark, os.path.join(scratch_dir, "hourly"))) == _bag(hourly)
    recs = ld.parse_song_lines(lines)
    latest = recs.groupBy("track_id").agg(
        F.max_by(F.struct("line_id", "received_at", "song_id", "artist_id", "loudness", "tempo",
                          "duration", "song_hotness"), F.struct("received_at", "line_id")).alias("v"),
        F.count(F.lit(1)).alias("versions"))
    latest = latest.select("track_id", "v.*", "versions")
    assert _bag(sd.latest_versions(spark, os.path.join(scratch_dir, "latest"))) == _bag(latest)


@pytest.mark.parametrize("name", ["stream_ingest_deliveries", "stream_artist_song_counts",
                                  "stream_hourly_deliveries", "stream_latest_track_versions"])
def test_registered_streams_match_reference_sql(spark, name):
    from comparing import assert_matches_sql
    from tunegraph.plans import streams
    d = sf_dir("sf0.01")
    assert_matches_sql(getattr(streams, name)(spark, d), getattr(streams, name.upper() + "_SQL"), d)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sessions_match_reference_sql(spark, sf):
    from comparing import assert_matches_sql
    assert_matches_sql(streams.stream_delivery_sessions(spark, sf_dir(sf)), streams.STREAM_DELIVERY_SESSIONS_SQL, sf_dir(sf))


def test_late_line_joins_two_sessions(spark, scratch_dir):
    # made-up landing times in seconds; exactly ten minutes apart is one session, a second more is two
    batches = [[("a", 0), ("a", 600), ("b", 1201), ("a", 5000)], [("a", 5601), ("b", 5100)], [("c", 900)]]
    want = [[(0, 600, 1, 2), (1201, 1201, 1, 1), (5000, 5000, 1, 1)],
            [(0, 600, 1, 2), (1201, 1201, 1, 1), (5000, 5601, 2, 3)],
            [(0, 1201, 3, 4), (5000, 5601, 2, 3)]]
    for batch, rows in enumerate(batches):
        lines = spark.createDataFrame([(f"incoming/song_info/{f}.csv", at) for f, at in rows], "file_name string, at long") \
            .withColumn("received_at", F.timestamp_seconds("at"))
        sd.sessions_batch(lines, batch, scratch_dir)
        got = sd.delivery_sessions(spark, scratch_dir).select(
            F.unix_seconds("session_start"), F.unix_seconds("last_received_at"), "files", "lines")
        assert sorted(map(tuple, got.collect())) == want[batch]


def test_watermarked_counts_never_exceed_full_counts(spark):
    from tunegraph.plans import streams
    d = sf_dir("sf0.01")
    wm = {(r.window_start, r.kind): r.lines
          for r in streams.stream_hourly_deliveries_watermarked(spark, d).collect()}
    full = {(r.window_start, r.kind): r.lines
            for r in streams.stream_hourly_deliveries(spark, d).collect()}
    assert wm and all(v <= full[k] for k, v in wm.items())


def test_late_lines_are_dropped_and_open_hours_counted(spark, scratch_dir):
    # made-up arrivals: minutes after midnight of each landed file's lines
    arrivals = [[5, 50, 70], [200, 10, 130], [150, 205], [15, 155, 210]]
    folder = scratch_dir + "/song_file_lines.parquet"
    for i, minutes in enumerate(arrivals):
        rows = [(10 * i + n, "incoming/song_info/x.csv", n, "x", m * 60) for n, m in enumerate(minutes)]
        spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string, at long") \
            .withColumn("received_at", F.timestamp_seconds("at")).drop("at").coalesce(1).write.mode("append").parquet(folder)
    got = streams.stream_hourly_deliveries_watermarked(spark, scratch_dir, files_per_batch=1)
    # the second file moves the watermark to 140 minutes, which holds for the fourth: minute 15 is late there
    assert sorted((r.window_start.hour, r.lines) for r in got.collect()) == [(0, 3), (1, 1), (2, 3), (3, 3)]


def test_landing_table_in_one_file_or_in_several(spark, scratch_dir):
    lines = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "song_file_lines.parquet"))
    lines.repartition(3).write.parquet(scratch_dir + "/song_file_lines.parquet")
    for query in (streams.stream_hourly_deliveries, streams.stream_latest_track_versions):
        assert _bag(query(spark, scratch_dir)) == _bag(query(spark, sf_dir("sf0.001")))
