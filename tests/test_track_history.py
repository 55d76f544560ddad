import pytest
from pyspark.sql import functions as F

from comparing import assert_matches_sql, sf_dir, spark_rows
from tunegraph.operators import paths
from tunegraph.operators.history import with_previous
from tunegraph.plans import artist_paths as ap
from tunegraph.plans import track_history as th
from tunegraph.sources.tables import SONG_COLUMNS, landed_lines, songs


@pytest.mark.parametrize("job,sql", [
    (th.track_version_changes, th.TRACK_VERSION_CHANGES_SQL),
    (th.term_decade_trends, th.TERM_DECADE_TRENDS_SQL),
    (ap.artist_steps_from_top, ap.ARTIST_STEPS_FROM_TOP_SQL),
    (ap.artist_neighbour_links, ap.ARTIST_NEIGHBOUR_LINKS_SQL),
])
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, job, sql, sf):
    assert_matches_sql(job(spark, sf_dir(sf)), sql, sf_dir(sf))


def test_changes_do_not_depend_on_the_size_of_blocks(spark):
    tables = songs(spark, sf_dir("sf0.01")), landed_lines(spark, sf_dir("sf0.01"))
    whole = th.version_changes(*tables)
    assert whole.count() > 0 and set(spark_rows(whole).field) <= set(SONG_COLUMNS)
    assert whole.exceptAll(th.version_changes(*tables, block_rows=7)).isEmpty()


def test_previous_rows_across_blocks(spark):
    rows = [("a" if i < 50 else None if i < 60 else str(i), i) for i in range(70)]
    got = with_previous(spark.createDataFrame(rows, "k string, n int"), "k", [F.asc("n")], block_rows=8).collect()
    want = {n: next((m for j, m in reversed(rows[:n]) if j == k), None) for k, n in rows}
    assert {r.row.n: r.previous and r.previous.n for r in got} == want and len(got) == 70


def test_steps_over_a_long_chain_and_many_starts(spark):
    # a chain with a shortcut, a loop, a repeated link and a null
    links = [(str(i), str(i + 1)) for i in range(70)] + [("0", "40"), ("3", "3"), ("0", "1"), ("5", None)]
    starts = [str(i) for i in range(64)] + ["nobody"]
    got = {(r.start, r.vertex): r.steps for r in paths.steps_from(spark.createDataFrame(links, "from string, to string"), starts).collect()}
    assert got[("0", "70")] == 31 and got[("0", "39")] == 39 and got[("1", "70")] == 69
    assert len(got) == sum(71 - i for i in range(64)) + 1 and got[("nobody", "nobody")] == 0
    assert paths.steps_from(spark.createDataFrame(links, "from string, to string"), []).isEmpty()
