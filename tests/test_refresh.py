import pytest

from comparing import sf_dir
from tunegraph.plans import refresh
from tunegraph.sources import tables
from tunegraph.sources.versions import current, replace


def _bag(df):
    return sorted(map(str, df.collect()))


def test_a_version_counts_once_complete(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    assert current(spark, path) is None
    replace(spark.range(3), path)
    # what a run leaves that stopped while it wrote
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/v2")
    assert current(spark, path).count() == 3
    replace(current(spark, path).filter("id > 0"), path)
    assert _bag(current(spark, path)) == _bag(spark.range(1, 3))


@pytest.mark.parametrize("stop", [None, "artist_term"])
def test_refresh_once_twice_or_after_a_stop(spark, scratch_dir, monkeypatch, stop):
    d = sf_dir("sf0.001")
    given = [f(spark, d) for f in (tables.songs, tables.artist_terms, tables.similar_artists, tables.landed_lines)]

    def stopping(df, path):
        if path.endswith(stop):
            raise InterruptedError(stop)
        return replace(df, path)

    if stop:
        monkeypatch.setattr(refresh, "replace", stopping)
        with pytest.raises(InterruptedError):
            refresh.refresh_catalogue(*given, scratch_dir)
        monkeypatch.setattr(refresh, "replace", replace)
    first = refresh.refresh_catalogue(*given, scratch_dir)
    whole = refresh.catalogue_refresh_run(spark, d)
    assert _bag(first.select("artist_id", "new_rank", "new_popularity")) == _bag(whole.select("artist_id", "new_rank", "new_popularity"))
    names = ["song_info", "artist_term", "artist_similarity", "quarantine"]
    before = [_bag(current(spark, f"{scratch_dir}/{n}")) for n in names]
    again = refresh.refresh_catalogue(*given, scratch_dir)
    assert [_bag(current(spark, f"{scratch_dir}/{n}")) for n in names] == before
    assert again.filter("not (old_rank <=> new_rank and old_popularity <=> new_popularity)").isEmpty()
