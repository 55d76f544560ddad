import pytest
from pyspark.sql import functions as F

from comparing import assert_matches_sql, sf_dir, spark_rows
from tunegraph.plans import deliveries as dv
from tunegraph.sources import landing as ld


@pytest.mark.parametrize("name,sql", [
    ("quarantine_song_lines", dv.QUARANTINE_SONG_LINES_SQL),
    ("parse_song_lines", dv.PARSE_SONG_LINES_SQL),
    ("parse_artist_term_lines", dv.PARSE_ARTIST_TERM_LINES_SQL),
    ("parse_similarity_lines", dv.PARSE_SIMILARITY_LINES_SQL),
    ("delivery_file_summary", dv.DELIVERY_FILE_SUMMARY_SQL),
    ("late_delivery_report", dv.LATE_DELIVERY_REPORT_SQL),
    ("upsert_song_deliveries", dv.UPSERT_SONG_DELIVERIES_SQL),
    ("song_field_validity", dv.SONG_FIELD_VALIDITY_SQL),
    ("song_features", dv.SONG_FEATURES_SQL),
    ("kmeans_model_scoring", dv.KMEANS_MODEL_SCORING_SQL),
])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sql, sf):
    d = sf_dir(sf)
    assert_matches_sql(getattr(dv, name)(spark, d), sql, d)


def test_every_line_classified_once(spark):
    d = sf_dir("sf0.01")
    lines = spark.read.parquet(f"{d}/song_file_lines.parquet")
    c = spark_rows(ld.classify(lines))
    assert c.line_id.is_unique and len(c) == lines.count()
    accepted = sum(spark_rows(getattr(dv, q)(spark, d)).shape[0] for q in
                   ["parse_song_lines", "parse_artist_term_lines", "parse_similarity_lines"])
    bad = spark_rows(dv.quarantine_song_lines(spark, d)).shape[0]
    assert int(c.is_header.sum()) + accepted + bad == len(c)


def test_dirty_lines_made_up_for_the_test(spark):
    # Invented delivery lines covering each rule.
    key = "TR" + "A1" * 8
    song = ";".join([key] + [""] * 4 + [" 1.5 ", "1e3", "nan"] + [""] * 8 + ["AR" + "B" * 16]
                    + [""] * 9) + ";extra"
    rows = [
        (1, "incoming/song_info/2026-01-01/song_info_1.csv", 0, "track_id;title\r"),
        (2, "incoming/song_info/2026-01-01/song_info_1.csv", 1, song + "\r"),
        (3, "incoming/song_info/2026-01-01/song_info_1.csv", 2, "track_id;title"),
        (4, "incoming/song_info/2026-01-01/song_info_1.csv", 3, "   "),
        (5, "incoming/song_info/2026-01-01/song_info_1.csv", 4, "junk without delimiter"),
        (6, "incoming/song_info/2026-01-01/song_info_1.csv", 5, "tr" + "A1" * 8 + ";x"),
        (7, "incoming/song_info/2026-01-01/song_info_1.csv", 6, key),
        (8, "incoming/artist_terms/2026-01-01/artist_terms_1.csv", 0, "artist_id;term"),
        (9, "incoming/artist_terms/2026-01-01/artist_terms_1.csv", 1, "AR" + "C" * 16 + ";Rock "),
        (10, "incoming/artist_terms/2026-01-01/artist_terms_1.csv", 2, "AR" + "C" * 16 + ";"),
    ]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string") \
        .withColumn("received_at", F.current_timestamp())
    q = {r.line_id: r.reason for r in ld.quarantined(df).collect()}
    assert q == {4: "empty", 5: "no_delimiter", 6: "bad_key", 7: "no_delimiter"}
    s = ld.parse_song_lines(df).collect()
    assert len(s) == 1 and s[0].track_id == key
    assert (s[0].duration, s[0].loudness, s[0].tempo) == (1.5, 1000.0, None)
    assert s[0].artist_id == "AR" + "B" * 16
    t = {r.line_id: r.term for r in ld.parse_artist_term_lines(df).collect()}
    assert t == {9: "Rock ", 10: None}


def test_upsert_is_idempotent(spark):
    d = sf_dir("sf0.01")
    lines = spark.read.parquet(f"{d}/song_file_lines.parquet")
    once = dv.merge_deliveries(spark.read.parquet(f"{d}/song_info.parquet"), lines)
    twice = dv.merge_deliveries(once.drop("version_line_id"), lines)
    a = sorted(map(tuple, once.collect()), key=str)
    b = sorted(map(tuple, twice.collect()), key=str)
    assert a == b
