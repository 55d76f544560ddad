import pytest
from pyspark.sql import functions as F

from comparing import duck, sf_dir, spark_rows
from tunegraph.plans import daily_refresh as dr
from tunegraph.plans import refresh
from tunegraph.sources import tables
from tunegraph.sources.tables import SONG_COLUMNS
from tunegraph.sources.versions import current, replace


def _log(rows):
    return sorted((str(day)[:10], *map(str, rest)) for day, *rest in rows)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_each_day_matches_reference_sql(spark, sf):
    got = spark_rows(dr.daily_refresh_run(spark, sf_dir(sf))).values.tolist()
    assert _log(got) == _log(duck(sf_dir(sf)).sql(dr.DAILY_REFRESH_RUN_SQL).fetchall())


def test_refresh_in_parts_and_after_a_stop(spark, scratch_dir, monkeypatch):
    d = sf_dir("sf0.001")
    given = {"song_info": tables.songs(spark, d), "artist_term": tables.artist_terms(spark, d),
             "artist_similarity": tables.similar_artists(spark, d)}
    lines = tables.landed_lines(spark, d)

    def stopping(df, path):
        if path.endswith("artist_similarity"):
            raise InterruptedError(path)
        return replace(df, path)

    half = lines.filter(F.col("line_id") <= lines.approxQuantile("line_id", [0.5], 0)[0])
    dr.refresh_days(given, half, f"{scratch_dir}/daily")
    monkeypatch.setattr(dr, "replace", stopping)
    with pytest.raises(InterruptedError):
        dr.refresh_days(given, lines, f"{scratch_dir}/daily")
    monkeypatch.setattr(dr, "replace", replace)
    log = dr.refresh_days(given, lines, f"{scratch_dir}/daily")
    assert log.agg(F.sum("lines")).first()[0] == lines.count()
    assert dr.refresh_days(given, lines, f"{scratch_dir}/daily").collect() == log.collect()

    refresh.refresh_catalogue(*given.values(), lines, f"{scratch_dir}/whole")
    left = dr.refreshed_tables(spark, f"{scratch_dir}/daily")
    for name in given:
        columns = SONG_COLUMNS if name == "song_info" else given[name].columns
        one, other = left[name].select(columns), current(spark, f"{scratch_dir}/whole/{name}").select(columns)
        assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty(), name


def _spread(lines, seconds: int):
    """The lines as if each had landed ``seconds`` after the one before."""
    return lines.withColumn("received_at", F.timestamp_seconds(F.col("line_id") * seconds))


def _jobs(spark, given, lines, root) -> int:
    spark.sparkContext.setJobGroup(root, root)
    dr.refresh_days(given, lines, root)
    spark.sparkContext.setJobGroup("rest", "rest")
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(root))


def test_many_days_take_as_many_jobs_as_one_and_each_can_be_read(spark, scratch_dir):
    d = sf_dir("sf0.001")
    given = {"song_info": tables.songs(spark, d), "artist_term": tables.artist_terms(spark, d),
             "artist_similarity": tables.similar_artists(spark, d)}
    lines = tables.landed_lines(spark, d).limit(200).localCheckpoint()
    many = _spread(lines, 10_000)
    assert _jobs(spark, given, many, f"{scratch_dir}/many") < 1.5 * _jobs(spark, given, _spread(lines, 1), f"{scratch_dir}/one")

    log = current(spark, f"{scratch_dir}/many/log")
    middle = log.filter("refresh <= 12").agg(F.max("last_line_id")).first()[0]
    dr.refresh_days(given, many.filter(F.col("line_id") <= middle), f"{scratch_dir}/part")
    then, part = dr.refreshed_tables(spark, f"{scratch_dir}/many", 12), dr.refreshed_tables(spark, f"{scratch_dir}/part")
    for name in given:
        one, other = then[name], part[name].select(then[name].columns)
        assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty(), name
