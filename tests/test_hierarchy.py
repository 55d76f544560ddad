import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from comparing import assert_matches_sql, sf_dir, spark_rows
from tunegraph.operators import hierarchy as h
from tunegraph.plans import song_agglomerative as sa
from tunegraph.sources.tables import songs


def _one_at_a_time(values, k):
    """Direct model: merge the closest neighbouring clusters, leftmost on ties, until k remain."""
    pos = sorted(set(values))
    lows = list(pos)
    while len(pos) > k:
        gaps = [pos[i + 1] - pos[i] for i in range(len(pos) - 1)]
        least = min(gaps) * (1 + 1e-12)
        i = next(i for i, g in enumerate(gaps) if g <= least)
        pos[i:i + 2] = [(pos[i] + pos[i + 1]) / 2]
        del lows[i + 1]
    return [sum(1 for b in lows if b <= v) for v in values]


def _labels(spark, values, k=3, **kw):
    df = spark.createDataFrame([(f"a{i}", float(v)) for i, v in enumerate(values)], "id string, x double")
    labelled, _, _ = h.agglomerative(df, "x", k, **kw)
    return [r["cluster"] for r in labelled.orderBy(F.col("id").substr(2, 10).cast("int")).collect()]


@pytest.mark.parametrize("values,expected", [
    ([0, 4, 10, 17, 24.5], [1, 1, 2, 2, 3]),
    ([0, 0, 0, 4, 10, 100, 108.5], [1, 1, 1, 1, 1, 2, 3]),
    ([23, 25, 31, 46, 55], [1, 1, 1, 2, 3]),
    ([0, 1, 2, 3], [1, 1, 2, 3]),
    ([5, 5, 5, 9], [1, 1, 1, 2]),
])
def test_worked_cases(spark, values, expected):
    assert _labels(spark, values) == expected


def test_merge_sorted_matches_model_on_random_inputs():
    rng = random.Random(7)
    for _ in range(300):
        n = rng.randint(1, 40)
        vals = sorted({rng.choice([rng.randint(0, 30), rng.random() * 30]) for _ in range(n)})
        k = rng.randint(1, 5)
        log = h.merge_sorted(vals, vals, vals, [1] * len(vals))
        assert all(a[1] <= b[1] * (1 + 1e-12) for a, b in zip(log, log[1:]))
        cuts = sorted(m[0] for m in log[len(log) - (k - 1):]) if k > 1 else []
        cuts = cuts if len(log) >= k - 1 else sorted(m[0] for m in log)
        got = [1 + sum(1 for c in cuts if c <= v) for v in vals]
        assert got == _one_at_a_time(vals, k)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_distributed_phases_match_one_task(spark, seed):
    rng = random.Random(seed)
    vals = [round(rng.gauss(0, 10), 2) for _ in range(600)] + [float(i) for i in range(0, 60, 3)]
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    full = spark_rows(h.merge_log(df, "x"))
    phased = spark_rows(h.merge_log(df, "x", local_limit=40, range_rows=60))
    key = lambda r: (r.boundary,)
    a = sorted(full.itertuples(index=False), key=key)
    b = sorted(phased.itertuples(index=False), key=key)
    assert len(a) == len(b) == len(set(vals)) - 1
    assert [tuple(x) for x in a] == [tuple(x) for x in b]
    assert _labels(spark, vals, 3, local_limit=40, range_rows=60) == _one_at_a_time(vals, 3)


@pytest.mark.parametrize("name,sql", [
    ("agglomerative_loudness", sa.AGGLOMERATIVE_LOUDNESS_SQL),
    ("agglomerative_duration", sa.AGGLOMERATIVE_DURATION_SQL),
    ("agglomerative_tempo", sa.AGGLOMERATIVE_TEMPO_SQL),
    ("agglomerative_hotness", sa.AGGLOMERATIVE_HOTNESS_SQL),
    ("agglomerative_loudness_k5", sa.AGGLOMERATIVE_LOUDNESS_K5_SQL),
    ("adjacent_gaps_loudness", sa.ADJACENT_GAPS_LOUDNESS_SQL),
    ("closest_pair_loudness", sa.CLOSEST_PAIR_LOUDNESS_SQL),
    ("merge_closest_once", sa.MERGE_CLOSEST_ONCE_SQL),
    ("agglomerative_merge_log_loudness", sa.AGGLOMERATIVE_MERGE_LOG_LOUDNESS_SQL),
    ("agglomerative_cluster_bounds", sa.AGGLOMERATIVE_CLUSTER_BOUNDS_SQL),
    ("kmeans_vs_agglomerative_loudness", sa.KMEANS_VS_AGGLOMERATIVE_LOUDNESS_SQL),
])
def test_matches_reference_sql(spark, name, sql):
    d = sf_dir("sf0.001")
    assert_matches_sql(getattr(sa, name)(spark, d), sql, d)


def test_merge_log_laws(spark):
    d = sf_dir("sf0.001")
    log = spark_rows(sa.agglomerative_merge_log_loudness(spark, d)).sort_values(["gap", "boundary"])
    assert log.boundary.is_unique
    bounds = spark_rows(sa.agglomerative_cluster_bounds(spark, d))
    loud = bounds[bounds.analysis == "loudness"].sort_values("cluster")
    cuts = sorted(log.boundary.iloc[-2:])
    assert list(loud.lo.iloc[1:]) == cuts
    labels = spark_rows(sa.agglomerative_loudness(spark, d))
    assert list(labels.groupby("cluster").size()) == list(loud.points)
    cross = spark_rows(sa.kmeans_vs_agglomerative_loudness(spark, d))
    assert cross.points.sum() == len(labels)


@pytest.mark.parametrize("field", ["tempo", "loudness", "duration"])
def test_ranges_merge_song_values_as_one_task_does(spark, field):
    points = sa.feature_points(songs(spark, sf_dir("sf0.01")), field)
    n = points.select(field).distinct().count()
    _, cuts, log = h.agglomerative(points, field)
    for limit, rows in ((n // 4, n // 5), (n // 30, n // 12)):
        _, got, ranged = h.agglomerative(points, field, local_limit=limit, range_rows=rows)
        assert got == cuts
        assert sorted(map(tuple, ranged.drop("step").collect())) == sorted(map(tuple, log.drop("step").collect()))


def test_a_range_leaves_what_hangs_on_other_ranges():
    # the middle gap is tied with the one before it, but smaller: far smaller gaps decide which goes first
    values = [0.0, 1.0, 2.0 - 5e-13, 9.0]
    clusters, log, doubt = h.merge_range(values, values, values, [1] * 4, float("-inf"), float("inf"), float("inf"))
    assert (len(clusters), log, doubt) == (4, [], values[2] - 1.0)
    # the first value may merge to the left, and the second with it; the others are far enough away
    clusters, log, doubt = h.merge_range(v := [0.0, 3.0, 10.0, 11.0], v, v, [1] * 4, -2.0, float("inf"), float("inf"))
    assert ([c[0] for c in clusters], [m[0] for m in log], doubt) == ([0.0, 3.0, 10.0], [11.0], None)


def test_evenly_spaced_values_finish(spark):
    values = list(range(300))
    assert _labels(spark, values, 3, local_limit=40, range_rows=60) == _one_at_a_time(values, 3)


def test_merging_keeps_no_objects_for_each_cluster():
    values = np.cumsum(np.random.default_rng(3).uniform(0.1, 1, 20_000))
    rows = pd.DataFrame({"lo": values, "hi": values, "position": values, "points": 1, "left": -np.inf, "right": np.inf, "level": 0.5})
    for merge in (h._merge_group, h._merge_rest):
        tracemalloc.start()
        merge(rows)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert most < 400 * len(values)
