import pytest

from comparing import duck, sf_dir, spark_rows
from tunegraph.functions.sql import valid_double_sql
from tunegraph.plans import statistics as st
from tunegraph.sources.tables import NUMERIC_FEATURES


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quantiles_within_rank_bound(spark, sf):
    d = sf_dir(sf)
    got = spark_rows(st.approx_feature_quantiles(spark, d))
    con = duck(d)
    assert len(got) == len(NUMERIC_FEATURES) * len(st.QUANTILES)
    for f in NUMERIC_FEATURES:
        vals = sorted(v for (v,) in con.sql(
            f"SELECT {valid_double_sql(f)} FROM song_info WHERE {valid_double_sql(f)} IS NOT NULL"
        ).fetchall())
        n = len(vals)
        for r in got[got.feature == f].itertuples():
            assert r.n == n
            ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
            assert any(abs(k - r.q * n) <= 0.001 * n + 1 for k in ranks), (f, r.q)


def test_artists_per_term_within_bound(spark):
    d = sf_dir("sf0.1")
    got = {r.term: r.artists_estimate for r in st.approx_artists_per_term(spark, d).collect()}
    exact = dict(duck(d).sql("SELECT term, count(DISTINCT artist_id) FROM artist_term "
                             "WHERE term IS NOT NULL GROUP BY term").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[t] - exact[t]) <= max(2, 0.02 * exact[t]) for t in exact)


def test_top_terms_thresholds(spark):
    d = sf_dir("sf0.1")
    got = {r.term: r.rows_estimate for r in st.approx_top_terms(spark, d).collect()}
    con = duck(d)
    total = con.sql("SELECT count(*) FROM artist_term WHERE term IS NOT NULL").fetchall()[0][0]
    exact = dict(con.sql("SELECT term, count(*) FROM artist_term WHERE term IS NOT NULL "
                         "GROUP BY term").fetchall())
    assert all(t in got for t, c in exact.items() if c >= 0.01 * total)
    assert all(exact[t] >= 0.005 * total and abs(c - exact[t]) <= 0.001 * total
               for t, c in got.items())


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_hotness_model_beats_mean(spark, sf):
    d = sf_dir(sf)
    out = spark_rows(st.song_hotness_model(spark, d))
    rows = spark_rows(st.usable_rows(spark.read.parquet(f"{d}/song_info.parquet")))
    train = rows[~rows.track_id.str[-1].isin(list("0123"))]
    test = rows[rows.track_id.str[-1].isin(list("0123"))]
    assert len(out) == len(test)
    assert out.predicted.between(0, 1).all()
    base = ((out.song_hotness - train.song_hotness.mean()) ** 2).mean()
    mse = ((out.song_hotness - out.predicted) ** 2).mean()
    assert mse <= 0.97 * base, (mse, base)


def test_model_reads_numbers_not_text(spark):
    fields = st.MODEL_INPUTS + ["song_hotness"]
    songs = spark.createDataFrame([("T1", *["1.5"] * 6), ("T2", *["1.5"] * 5, "n/a")], ["track_id", *fields])
    rows = st.usable_rows(songs)
    assert [r.track_id for r in rows.collect()] == ["T1"]
    assert "regexp" not in rows._jdf.queryExecution().optimizedPlan().toString()
