import os

import pytest

from tunegraph.functions.numbers import valid_double
from tunegraph.plans import runs
from tunegraph.sources import sinks
from tunegraph.sources.tables import SONG_COLUMNS
from tunegraph.sources.text import read_delimited, write_delimited


def test_header_lines_anywhere_are_dropped(spark, scratch_dir):
    # Invented file contents: a header, a repeated header, an unmatched quote, a short row.
    body = ["id;a;b", "x1;\"open quote;2", "id;a;b", "x2;5", "x3;1;2;extra", ""]
    for i in range(2):
        with open(os.path.join(scratch_dir, f"part-{i}.txt"), "w") as fh:
            fh.write("\n".join(body) + "\n")
    rows = read_delimited(spark, scratch_dir, ["id", "a", "b"]).collect()
    got = sorted((r.id, r.a, r.b) for r in rows)
    assert got == sorted([("x1", "\"open quote", "2"), ("x2", "5", None),
                          ("x3", "1", "2"), ("", None, None)] * 2)


def test_write_then_read_round_trip(spark, scratch_dir):
    rows = [("a", "", "1.5"), ("b", None, None), ("c", "t;", "2")]
    df = spark.createDataFrame([(r[0], r[1], r[2]) for r in rows[:2]], "k string, v string, w string")
    path = os.path.join(scratch_dir, "out")
    write_delimited(df.repartition(3), path, ["k", "v", "w"])
    back = sorted(tuple(r) for r in read_delimited(spark, path, ["k", "v", "w"]).collect())
    assert back == [("a", "", "1.5"), ("b", None, None)]
    with pytest.raises(Exception):
        write_delimited(df, path, ["k", "v", "w"])


@pytest.mark.parametrize("text,value", [
    ("1.5", 1.5), (" 1.5 ", 1.5), ("1e3", 1000.0), ("-1.46e+01", -14.6), (".5", 0.5),
    ("+2", 2.0), ("", None), ("NA", None), ("n/a", None), ("1,5", None), ("NaN", None),
    ("nan", None), ("Infinity", None), ("-Infinity", None), ("inf", None), ("1e999", None),
    ("0x1p3", None), ("1.5d", None), (None, None), ("\t1.5\n", 1.5), ("1.5\u2028", None), ("1. 5", None), ("-1e999", None),
])
def test_number_validation(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(valid_double("t").alias("v")).first().v
    assert got == value


def test_writers_refuse_existing_paths(spark, scratch_dir):
    df = spark.createDataFrame([("s", 1.0, 0)], "song_id string, x double, cluster int")
    p = os.path.join(scratch_dir, "labels")
    sinks.write_assignments(df, p)
    with pytest.raises(Exception):
        sinks.write_assignments(df, p)
    q = os.path.join(scratch_dir, "by_cluster")
    sinks.write_by_cluster(df, q)
    assert os.path.isdir(os.path.join(q, "cluster=0"))


def test_nulls_keep_their_place(spark, scratch_dir):
    rows = [("a", None, "c"), (None, "b", None), ("", None, ""), (None, None, None)]
    df = spark.createDataFrame(rows, "k string, v string, w string")
    write_delimited(df, scratch_dir + "/nulls", ["k", "v", "w"])
    got = read_delimited(spark, scratch_dir + "/nulls", ["k", "v", "w"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)


def test_bottom_up_run_splits_the_lines_once(spark, tmp_path):
    rows = spark.createDataFrame([tuple(str(i * 7 % 11) for _ in SONG_COLUMNS) for i in range(9)], SONG_COLUMNS)
    write_delimited(rows, str(tmp_path / "songs"), SONG_COLUMNS)
    got = runs.song_agglomerative_run(spark, str(tmp_path / "songs"), str(tmp_path / "out"))
    assert got.count() == 4 * 9 and not any("songs" in f for f in got.inputFiles())
