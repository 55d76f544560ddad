"""Bottom-up (agglomerative) clustering of one numeric column with midpoint merging.

Start with one cluster per distinct value, positioned at that value. Repeatedly merge the two
neighbouring clusters whose positions are closest -- the leftmost pair on ties -- into one
cluster positioned at the plain mean of the two positions, whatever their sizes (median
linkage). Clusters stay contiguous value ranges, so the state is a sorted list of
``(lo, hi, position, points)`` and a merge is described by its *boundary*: the smallest
original value of the right-hand cluster.

Facts the distributed plan rests on:

* A merge only widens the two gaps beside it (by half the merged gap), so the merged gaps,
  in merge order, never fall, and equal gaps merge left to right. Ordering the merge log by
  ``(gap, boundary)`` therefore reproduces the merge order, and the ``k`` clusters are
  split at the boundaries of the last ``k - 1`` merges.
* Gaps only grow, so merges inside a range of clusters can run ahead of the rest of the data. A
  cluster whose gap to the range's edge is reached may have merged across it: it is held from then
  on, and so is each neighbour once the gap to a held one is reached. All others go on.
* Gaps are compared with a tolerance, relative to the smallest of all data. Which of two
  neighbouring gaps that are tied but not equal goes first can hang on clusters far away. A range
  can't tell, so it reports the gap, and no range merges at that level or above.

:func:`merge_log` uses this in phases: the distinct values are cut into ranges at approximate
quantiles, one task per range merges as far as is certain, the survivors and the merges are
checkpointed, and the next phase cuts the survivors at shifted quantiles. What is left finishes in
one task, which sees all data as it stood at one level, so the result is the same however the
ranges were cut. Neighbouring gaps are tied early where values have few decimals, and then there are
few distinct values; others are down to a few clusters by then. Nothing but ``k`` cut values and
per-range edges reaches the driver.
"""

from __future__ import annotations

import heapq
import math
from array import array
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegraph.operators.ranking import global_rank
from tunegraph.session import checkpoint_root

# Survivors at or below this count finish in a single task.
LOCAL_LIMIT = 1_000_000
# Target clusters per range task in a distributed phase.
RANGE_ROWS = 500_000

CLUSTER_SCHEMA = "lo double, hi double, position double, points long"
LOG_SCHEMA = "boundary double, gap double, lo double, hi double, position double, points long"
_PHASE_SCHEMA = ("kind string, lo double, hi double, position double, points long, "
                 "boundary double, gap double, step long")
_CLUSTER = ["lo", "hi", "position", "points"]
_MERGE = ["boundary", "gap", "lo", "hi", "position", "points", "step"]
#: Levels tried for ranges to merge below, before all is left to one task.
_TRIES = 5
# Gaps this close, relative to the smallest, are tied: the leftmost pair merges first.
TIE = 1e-12


class _Gaps:
    """Gaps between neighbouring clusters below ``level``, smallest and then leftmost first.

    Those there are at first are sorted once, in 16 bytes each; only gaps that merges widen are in a
    heap. A gap that was widened since stays, so takers must check it.
    """

    def __init__(self, position: array, level: float = math.inf):
        gap = np.diff(position)
        at = np.flatnonzero(gap < level)
        at = at[np.argsort(gap[at], kind="stable")]
        self.size, self.at, self.seen = array("d", gap[at].tobytes()), array("q", at.tobytes()), 0
        self.wider: list[tuple[float, int]] = []
        self.level = level

    def first(self) -> tuple[float, int] | None:
        gap = (self.size[self.seen], self.at[self.seen]) if self.seen < len(self.at) else None
        return self.wider[0] if self.wider and (gap is None or self.wider[0] < gap) else gap

    def drop_first(self) -> None:
        if self.wider and self.first() is self.wider[0]:
            heapq.heappop(self.wider)
        else:
            self.seen += 1

    def add(self, gap: float, at: int) -> None:
        if gap < self.level:
            heapq.heappush(self.wider, (gap, at))


class _Run:
    """A sorted run of clusters between two neighbours' positions, and its merges, as columns of numbers.

    Python objects for a million clusters would take gigabytes.
    """

    def __init__(self, lo, hi, pos, pts, left: float = -math.inf, right: float = math.inf):
        self.lo, self.hi, self.pos = (array("d", [left, *x, right]) for x in (lo, hi, pos))
        self.pts = array("q", [0, *map(int, pts), 0])
        n = len(self.pos)
        self.after, self.before = array("q", range(1, n + 1)), array("q", range(-1, n - 1))
        self.log = [array(t) for t in "dddddq"]

    def is_gap(self, gap: float, i: int) -> bool:
        """Whether cluster ``i`` is still there with this gap after it; a merged one has no position."""
        return self.pos[self.after[i]] - self.pos[i] == gap

    def merge(self, i: int, gap: float) -> None:
        """Merge cluster ``i`` with the next one."""
        j = self.after[i]
        self.hi[i], self.pos[i], self.pts[i] = self.hi[j], (self.pos[i] + self.pos[j]) / 2.0, self.pts[i] + self.pts[j]
        self.pos[j] = math.nan
        self.after[i] = self.after[j]
        self.before[self.after[i]] = i
        for column, x in zip(self.log, (self.lo[j], gap, self.lo[i], self.hi[i], self.pos[i], self.pts[i])):
            column.append(x)

    def clusters(self) -> list[np.ndarray]:
        left = ~np.isnan(self.pos)
        left[[0, -1]] = False
        return [np.asarray(x)[left] for x in (self.lo, self.hi, self.pos, self.pts)]


def _merged_down(lo, hi, pos, pts) -> _Run:
    """A sorted run of clusters merged down to one.

    A merge only widens the gaps beside it, so the smallest gap never falls, and a pair once tied
    with it stays so. Tied pairs wait in ``tied``, leftmost first.
    """
    run = _Run(lo, hi, pos, pts)
    gaps, tied, least = _Gaps(run.pos), [], []
    for _ in range(len(run.pos) - 3):
        while (first := gaps.first()) and not run.is_gap(*first):
            gaps.drop_first()
        while least and not run.is_gap(*least[0]):
            heapq.heappop(least)
        bound = min(x[0] for x in (first, *least[:1]) if x) * (1 + TIE)
        while first and first[0] <= bound:
            gaps.drop_first()
            heapq.heappush(tied, first[::-1])
            heapq.heappush(least, first)
            first = gaps.first()
        while not run.is_gap(*tied[0][::-1]):
            heapq.heappop(tied)
        i, gap = heapq.heappop(tied)
        run.merge(i, gap)
        for k in (run.before[i], i):
            gaps.add(run.pos[run.after[k]] - run.pos[k], k)
    return run


def merge_sorted(lo, hi, pos, pts) -> list[tuple]:
    """Merge a sorted run of clusters down to one; the merges, in order, as tuples."""
    return list(zip(*_merged_down(lo, hi, pos, pts).log))


def _merged_ahead(lo, hi, pos, pts, left: float, right: float, level: float) -> tuple[_Run, float | None]:
    """A sorted range of clusters merged as far as is certain, and the gap from which on it isn't, if that was met."""
    run = _Run(lo, hi, pos, pts, left, right)
    gaps, held = _Gaps(run.pos, level), bytearray(len(run.pos))
    held[0] = held[-1] = True
    while first := gaps.first():
        gaps.drop_first()
        gap, i = first
        if not run.is_gap(gap, i):
            continue
        j, p = run.after[i], run.before[i]
        if held[i] or held[j]:
            held[i] = held[j] = True
            continue
        if run.pos[i] - run.pos[p] <= gap * (1 + 4 * TIE):
            return run, gap
        run.merge(i, gap)
        for k in (p, i):
            gaps.add(run.pos[run.after[k]] - run.pos[k], k)
    return run, None


def merge_range(lo, hi, pos, pts, left: float, right: float, level: float):
    """Merge a sorted range of clusters as far as is certain whatever lies beyond its neighbours.

    ``left`` and ``right`` are the neighbours' positions, infinite where there is none. Only gaps
    below ``level`` merge. Returns the surviving clusters and the merges as tuples, and the gap from
    which on the order hangs on other ranges, if it was met.
    """
    run, doubt = _merged_ahead(lo, hi, pos, pts, left, right, level)
    return list(zip(*run.clusters())), list(zip(*run.log)), doubt


def _merge_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """applyInPandas body: one range of clusters, merged as far as is certain."""
    pdf = pdf.sort_values("lo")
    run, doubt = _merged_ahead(*(pdf[c].to_numpy() for c in _CLUSTER), *pdf[["left", "right", "level"]].iloc[0])
    parts = [pd.DataFrame(dict(zip(_CLUSTER, run.clusters()))).assign(kind="cluster"),
             pd.DataFrame(dict(zip(_MERGE, map(np.asarray, run.log)))).assign(kind="merge", step=-1)]
    if doubt is not None:
        parts.append(pd.DataFrame({"kind": ["doubt"], "gap": [doubt]}))
    return pd.concat(parts).reindex(columns=["kind", *_CLUSTER, "boundary", "gap", "step"])


def _merge_rest(pdf: pd.DataFrame) -> pd.DataFrame:
    """applyInPandas body: all clusters that are left, with ``step`` for merges from ``level`` on."""
    pdf = pdf.sort_values("lo")
    log = pd.DataFrame(dict(zip(_MERGE, map(np.asarray, _merged_down(*(pdf[c].to_numpy() for c in _CLUSTER)).log))))
    return log.assign(step=np.where(log["gap"] >= pdf["level"].iloc[0], np.arange(len(log)), -1))


def _cut(df: DataFrame) -> DataFrame:
    if checkpoint_root(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.cache()


def value_clusters(values: DataFrame, col: str) -> DataFrame:
    """One cluster per distinct non-null value: lo = hi = position = value, points = rows."""
    v = values.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    return v.groupBy("v").agg(F.count(F.lit(1)).alias("points")).select(
        F.col("v").alias("lo"), F.col("v").alias("hi"), F.col("v").alias("position"),
        F.col("points").cast("long"))


def _phase(clusters: DataFrame, n: int, range_rows: int, shift: float, level: float) -> DataFrame:
    buckets = max(2, math.ceil(n / range_rows))
    probs = [min(1.0, (i + shift) / buckets) for i in range(1, buckets)]
    splits = sorted(set(clusters.approxQuantile("lo", probs, 0.25 / buckets)))
    splits = [s for s in splits if not math.isinf(s)]
    if splits:
        bucketed = Bucketizer(splits=[-math.inf] + splits + [math.inf], inputCol="lo",
                              outputCol="bucket").transform(clusters) \
            .withColumn("bucket", F.col("bucket").cast("int"))
    else:
        bucketed = clusters.withColumn("bucket", F.lit(0))
    edges = bucketed.groupBy("bucket").agg(F.min_by("position", "lo").alias("first"),
                                           F.max_by("position", "lo").alias("last")).collect()
    edges = sorted((r["bucket"], r["first"], r["last"]) for r in edges)
    sides = [(b, edges[i - 1][2] if i else -math.inf, edges[i + 1][1] if i + 1 < len(edges) else math.inf, level)
             for i, (b, _, _) in enumerate(edges)]
    spark = clusters.sparkSession
    sides = F.broadcast(spark.createDataFrame(sides, "bucket int, left double, right double, level double"))
    return bucketed.join(sides, "bucket").groupBy("bucket").applyInPandas(_merge_group, _PHASE_SCHEMA)


def merge_log(values: DataFrame, col: str, local_limit: int = LOCAL_LIMIT,
              range_rows: int = RANGE_ROWS) -> DataFrame:
    """Every merge down to one cluster: boundary, gap, lo, hi, position, points."""
    return _merges(values, col, local_limit, range_rows).drop("step")


def _ahead(clusters: DataFrame, n: int, local_limit: int, range_rows: int, level: float):
    """Clusters left and merges made by ranges below ``level``, and the least gap in doubt, if any."""
    logs, phase, idle = [], 0, 0
    while n > local_limit and idle < 2:
        out = _cut(_phase(clusters, n, range_rows, 0.5 * (phase % 2), level))
        clusters = out.filter(F.col("kind") == "cluster").select("lo", "hi", "position", "points")
        logs.append(out.filter(F.col("kind") == "merge").select(_MERGE))
        doubt = out.filter(F.col("kind") == "doubt").agg(F.min("gap")).first()[0]
        if doubt is not None:
            return clusters, logs, doubt
        before, n = n, clusters.count()
        idle = idle + 1 if n > 0.99 * before else 0
        phase += 1
    return clusters, logs, None


def _clear_level(logs: list[DataFrame], level: float) -> float:
    """The highest of some levels up to ``level`` that is tied with no merge; 0 if there is none."""
    levels = [level] + [level * (1 - 10.0 ** -e) for e in range(10, 0, -1)] + [level / 2 ** e for e in range(1, 8)]
    merges = reduce(DataFrame.unionByName, logs)
    near = merges.agg(*(F.count_if(F.abs(F.col("gap") - x) <= 4 * TIE * x).alias(f"n{i}") for i, x in enumerate(levels))).first()
    return next((x for x, n in zip(levels, near) if not n), 0.0)


def _merges(values: DataFrame, col: str, local_limit: int, range_rows: int) -> DataFrame:
    """The merge log with ``step``, which orders the last merges; it is -1 for those before."""
    start = _cut(value_clusters(values, col))
    n, least, most = start.agg(F.count("*"), F.min("lo"), F.max("lo")).first()
    clusters, logs, level = start, [], 0.0
    if n > local_limit:
        # at most a quarter of the limit can be left with gaps of this level
        level = (most - least) / (local_limit / 4)
        for _ in range(_TRIES):
            clusters, logs, doubt = _ahead(start, n, local_limit, range_rows, level)
            clear = _clear_level(logs, level if doubt is None else doubt * (1 - 1e-9))
            if clear == level:
                break
            level = clear
        else:
            clusters, logs, level = start, [], 0.0
    rest = clusters.withColumns({"level": F.lit(level), "bucket": F.lit(0)}).groupBy("bucket").applyInPandas(_merge_rest, LOG_SCHEMA + ", step long")
    return reduce(DataFrame.unionByName, [*logs, rest.select(_MERGE)])


def final_cuts(log: DataFrame, k: int) -> list[float]:
    """Boundaries of the last ``k - 1`` merges: the cuts between the ``k`` clusters."""
    if k <= 1:
        return []
    rows = log.orderBy(F.col("step").desc(), F.col("gap").desc(), F.col("boundary").desc()).limit(k - 1) \
        .select("boundary").collect()
    return sorted(r["boundary"] for r in rows)


def label_by_cuts(df: DataFrame, col: str, cuts: list[float], label: str = "cluster") -> DataFrame:
    """Cluster number 1.. of each row: one plus the number of cuts at or below its value."""
    expr = F.lit(1)
    for c in cuts:
        expr = expr + (F.col(col) >= F.lit(c)).cast("int")
    return df.withColumn(label, expr.cast("int"))


def agglomerative(points: DataFrame, col: str, k: int = 3, local_limit: int = LOCAL_LIMIT,
                  range_rows: int = RANGE_ROWS) -> tuple[DataFrame, list[float], DataFrame]:
    """Label each row of ``points`` (non-null ``col``) with its cluster 1..k.

    Returns the labelled rows, the cut values and the merge log (checkpointed).
    """
    log = _cut(_merges(points, col, local_limit, range_rows))
    cuts = final_cuts(log, k)
    return label_by_cuts(points, col, cuts), cuts, log


def cluster_bounds(points: DataFrame, col: str, cuts: list[float], log: DataFrame) -> DataFrame:
    """cluster, lo, hi, points and final position of each of the clusters split at ``cuts``."""
    labelled = label_by_cuts(points, col, cuts)
    bounds = labelled.groupBy("cluster").agg(F.min(col).alias("lo"), F.max(col).alias("hi"),
                                             F.count(F.lit(1)).alias("points"))
    whole = log.select(F.col("lo").alias("mlo"), F.col("hi").alias("mhi"),
                       F.col("position").alias("mpos"))
    j = bounds.join(whole, (F.col("lo") == F.col("mlo")) & (F.col("hi") == F.col("mhi")), "left")
    return j.select("cluster", "lo", "hi", F.col("points").cast("long"),
                    F.coalesce("mpos", "lo").alias("position"))


# ---------------------------------------------------------------------------------------
# Neighbouring distinct values

def adjacent_gaps(points: DataFrame, col: str) -> DataFrame:
    """value, points, next_value, gap for every distinct value but the largest.

    Distinct values are ranked with the range-partitioned :func:`global_rank` and each
    joined to the next rank, so no step needs all values in one task.
    """
    vals = value_clusters(points, col).select(F.col("lo").alias("value"), "points")
    ranked = global_rank(vals, [F.col("value")], "r")
    nxt = ranked.select((F.col("r") - 1).alias("r"), F.col("value").alias("next_value"))
    j = ranked.join(nxt, "r")
    return j.select("value", "points", "next_value",
                    (F.col("next_value") - F.col("value")).alias("gap"))


def closest_pair(gaps: DataFrame) -> DataFrame:
    """The pair of neighbouring values with the smallest gap, the smaller value on ties."""
    best = gaps.agg(F.min(F.struct("gap", "value", "next_value")).alias("b"))
    return best.filter(F.col("b").isNotNull()).select(
        F.col("b.value").alias("value"), F.col("b.next_value").alias("next_value"),
        F.col("b.gap").alias("gap"))


def merge_closest_once(points: DataFrame, col: str) -> DataFrame:
    """The clusters after exactly one merge: lo, hi, position, points."""
    gaps = adjacent_gaps(points, col)
    pair = closest_pair(gaps)
    vals = value_clusters(points, col)
    marked = vals.join(F.broadcast(pair.select("value", "next_value")),
                       (F.col("lo") == F.col("value")) | (F.col("lo") == F.col("next_value")),
                       "left")
    single = marked.filter(F.col("value").isNull()).select("lo", "hi", "position", "points")
    merged = marked.filter(F.col("value").isNotNull()).groupBy("value", "next_value").agg(
        F.sum("points").alias("points")).select(
        F.col("value").alias("lo"), F.col("next_value").alias("hi"),
        ((F.col("value") + F.col("next_value")) / 2).alias("position"),
        F.col("points").cast("long"))
    return single.unionByName(merged)
