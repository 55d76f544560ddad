"""Seeded k-means (Lloyd's algorithm) over DataFrame columns.

The points stay distributed; only the model, ``k`` centroids, lives on the driver. A round
labels every point with its nearest centroid (ties go to the lower label) and moves each
centroid to the mean of its points; a centroid without points keeps its value. The result of
``iterations`` rounds is the *last labelling*, made against centroids moved
``iterations - 1`` times.

A point's label depends only on its feature values, so the rounds run over the *distinct*
feature values with their row counts: one grouped pre-aggregate (combined map-side) turns the
points into ``(values, n)`` rows, which are cached, and every round weights counts, sums and
squared errors by ``n``. Repeated values -- song features are rounded, and artist attributes
repeat on every song row -- therefore cost one cached row however often they occur; when
all values differ the pre-aggregate costs about one extra pass.

Each round is one Spark job: a map-side partial aggregate of ``(count, sums, squared error)``
per label, so the shuffle carries ``k`` rows per partition whatever the data size. The
labels are a column expression with the centroids as literals (whole-stage codegen, no
Python in the hot path), so the returned labelling is a plain lazy projection of the input.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroid = tuple[float, ...]


def _as_centroids(seeds: Sequence) -> list[Centroid]:
    out = []
    for s in seeds:
        out.append(tuple(float(v) for v in s) if isinstance(s, (tuple, list)) else (float(s),))
    return out


def distance_expr(features: Sequence[str], centroid: Centroid) -> Column:
    """Distance of a point to ``centroid``: absolute difference in 1-D, Euclidean otherwise."""
    if len(features) == 1:
        return F.abs(F.col(features[0]) - F.lit(centroid[0]))
    sq = None
    for f, c in zip(features, centroid):
        d = F.col(f) - F.lit(c)
        sq = d * d if sq is None else sq + d * d
    return F.sqrt(sq)


def nearest(features: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    """Struct ``(d, i)`` of the nearest centroid: smallest distance, then lowest label.

    ``array_min`` over ``(distance, label)`` structs compares distance first and label
    second, which is exactly the tie rule. Inputs must be non-null.
    """
    cands = [F.struct(distance_expr(features, c).alias("d"), F.lit(i).alias("i"))
             for i, c in enumerate(centroids)]
    return F.array_min(F.array(*cands))


def assign_nearest(points: DataFrame, features: Sequence[str], centroids: Sequence,
                   label: str = "cluster", distance: str | None = None) -> DataFrame:
    """Label each point with its nearest centroid; optionally keep the distance to it."""
    best = nearest(features, _as_centroids(centroids))
    out = points.withColumn(label, best["i"].cast("int"))
    if distance:
        out = out.withColumn(distance, best["d"].cast("double"))
    return out


@dataclass
class RoundStats:
    """What one round saw: the centroids it labelled against, and per-label counts and SSE."""

    round: int
    centroids: list[Centroid]
    rows: list[int]
    sse: float
    changed: int | None = None


@dataclass
class KMeansResult:
    features: list[str]
    labels: DataFrame
    trace: list[RoundStats] = field(default_factory=list)
    final_centroids: list[Centroid] = field(default_factory=list)

    @property
    def rounds(self) -> int:
        return len(self.trace)


WEIGHT = "_rows"


def compact_points(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Distinct feature values with their row counts in ``_rows``."""
    return points.groupBy(*features).agg(F.count(F.lit(1)).alias(WEIGHT))


def cluster_stats(labelled: DataFrame, features: Sequence[str], centroids: Sequence[Centroid],
                  label: str = "cluster", previous: Column | None = None,
                  weight: str | None = None) -> list:
    """One aggregate over labelled points: count, feature sums and squared error per label.

    With ``weight`` each row stands for that many points.
    """
    w = F.col(weight) if weight else F.lit(1)
    d2 = None
    for j, f in enumerate(features):
        c = F.element_at(F.array(*[F.lit(cv[j]) for cv in centroids]), F.col(label) + 1)
        diff = F.col(f) - c
        d2 = diff * diff if d2 is None else d2 + diff * diff
    aggs = [F.sum(w).cast("long").alias("n")]
    aggs += [F.sum(F.col(f) * w).alias(f"s{j}") for j, f in enumerate(features)]
    aggs += [F.sum(d2 * w).alias("sse")]
    if previous is not None:
        aggs += [F.sum(F.when(F.col(label) != previous, w).otherwise(0)).cast("long")
                 .alias("changed")]
    return labelled.groupBy(label).agg(*aggs).collect()


def kmeans(points: DataFrame, features: Sequence[str], seeds: Sequence, iterations: int = 10,
           label: str = "cluster", until_stable: bool = False) -> KMeansResult:
    """Run seeded k-means over the non-null ``features`` of ``points``.

    ``seeds`` gives the initial centroids; their positions are the labels. With
    ``until_stable`` the loop stops after the first round whose labels equal those of the
    previous round, and ``iterations`` is the round limit.
    """
    if iterations < 1:
        raise ValueError("k-means needs at least one round")
    features = list(features)
    centroids = _as_centroids(seeds)
    if any(len(c) != len(features) for c in centroids):
        raise ValueError("every seed needs one value per feature")
    k = len(centroids)
    cached = compact_points(points, features).persist(StorageLevel.MEMORY_AND_DISK)
    trace: list[RoundStats] = []
    previous_centroids: list[Centroid] | None = None
    try:
        for r in range(1, iterations + 1):
            labelled = cached.withColumn(label, nearest(features, centroids)["i"].cast("int"))
            prev_label = None
            if until_stable and previous_centroids is not None:
                prev_label = nearest(features, previous_centroids)["i"].cast("int")
            rows = cluster_stats(labelled, features, centroids, label, prev_label, WEIGHT)
            counts = [0] * k
            sums = [[0.0] * len(features) for _ in range(k)]
            sse = 0.0
            changed = 0 if prev_label is not None else None
            for row in rows:
                i = row[label]
                counts[i] = row["n"]
                sums[i] = [row[f"s{j}"] for j in range(len(features))]
                sse += row["sse"] or 0.0
                if changed is not None:
                    changed += row["changed"] or 0
            trace.append(RoundStats(r, list(centroids), counts, sse, changed))
            previous_centroids = centroids
            centroids = [tuple(s / counts[i] for s in sums[i]) if counts[i] else centroids[i]
                         for i in range(k)]
            if until_stable and changed == 0:
                break
    finally:
        cached.unpersist()
    used = trace[-1].centroids
    labels = points.withColumn(label, nearest(features, used)["i"].cast("int"))
    return KMeansResult(features, labels, trace, centroids)


def trace_rows(result: KMeansResult, analysis: str) -> list[tuple]:
    """Flatten a run's trace to ``(analysis, round, cluster, cx, cy, rows)`` tuples."""
    out = []
    for st in result.trace:
        for i, c in enumerate(st.centroids):
            cy = c[1] if len(c) > 1 else None
            out.append((analysis, st.round, i, float(c[0]), cy, int(st.rows[i])))
    return out
