"""The nearest other points of every point, exactly, for a few numeric coordinates.

Points that share all coordinates are one spot, so a value that very many rows have costs one
search. A kd-tree over a bounded sample cuts the spots into cells, one task each. A spot is
searched in its own cell first. The distance found there is a ball around it; only other cells
which that ball meets are searched too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.session import written

_LEAF = 64
_NEAR = "array<struct<distance: double, ids: array<string>>>"

#: Dimension and value of each inner node, as a heap: the children of i are 2i + 1 and 2i + 2.
Tree = tuple[np.ndarray, np.ndarray]


def cut(points: np.ndarray, leaves: int) -> Tree:
    """A kd-tree with ``leaves`` (a power of two) leaves: medians along the widest dimension."""
    dims, values, parts = [], [], [points]
    while len(parts) < leaves:
        halves = []
        for p in parts:
            d, value = 0, 0.0
            if len(p):
                d = int(np.argmax(np.ptp(p, axis=0)))
                x = p[:, d]
                # where the median is the largest value, the rows that have it go to the right
                below = x[x < x.max()]
                value = min(float(np.median(x)), float(below.max())) if len(below) else float(x.max())
            dims.append(d)
            values.append(value)
            halves += [p[p[:, d] <= value], p[p[:, d] > value]]
        parts = halves
    return np.array(dims, np.int64), np.array(values)


def leaves_met(points: np.ndarray, reach: np.ndarray, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of point and leaf, for every leaf that the ball of ``reach`` around a point meets."""
    dims, values = tree
    row, at = np.arange(len(points)), np.zeros(len(points), np.int64)
    for _ in range(int(math.log2(len(dims) + 1))):
        x, cut_at, r = points[row, dims[at]], values[at], reach[row]
        left, right = x - r <= cut_at, x + r > cut_at
        row, at = np.concatenate([row[left], row[right]]), np.concatenate([2 * at[left] + 1, 2 * at[right] + 2])
    return row, at - len(dims)


def leaf_of(points: np.ndarray, tree: Tree) -> np.ndarray:
    """The number of each point's leaf."""
    row, leaf = leaves_met(points, np.zeros(len(points)), tree)
    return leaf[np.argsort(row)]


def search(rows: np.ndarray, asked: np.ndarray, reach: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Numbers of query and row, and their distance, of the ``k`` rows nearest to each query.

    Rows farther than a query's ``reach`` may be left out.
    """
    leaves = 1 << max(0, math.ceil(math.log2(len(rows) / _LEAF)))
    tree = cut(rows, leaves)
    leaf = leaf_of(rows, tree)
    order = np.argsort(leaf, kind="stable")
    start = np.searchsorted(leaf[order], np.arange(leaves + 1))

    def by_leaf(query: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        by = np.argsort(at, kind="stable")
        ends = np.searchsorted(at[by], np.arange(leaves + 1))
        return ((i, query[by[ends[i]:ends[i + 1]]]) for i in np.flatnonzero(np.diff(ends)))

    def distance(who: np.ndarray, some: np.ndarray) -> np.ndarray:
        return np.sqrt(sum((asked[who, None, d] - rows[None, some, d]) ** 2 for d in range(rows.shape[1])))

    # any k rows bound the distance of the k-th nearest: those around the query's place in the tree
    reach = reach.copy()
    for i, who in by_leaf(np.arange(len(asked)), leaf_of(asked, tree)):
        low = max(0, min(start[i], len(rows) - _LEAF))
        some = order[low:max(start[i + 1], low + _LEAF)]
        if len(some) >= k:
            reach[who] = np.minimum(reach[who], np.partition(distance(who, some), k - 1, axis=1)[:, k - 1])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for i, who in by_leaf(*leaves_met(asked, reach * (1 + 1e-9), tree)):
        some = order[start[i]:start[i + 1]]
        if len(some):
            away = distance(who, some)
            best = np.argpartition(away, k - 1, axis=1)[:, :k] if len(some) > k else np.arange(len(some))[None, :]
            away = np.take_along_axis(away, np.broadcast_to(best, (len(who), best.shape[1])), axis=1)
            a, b = np.nonzero(away <= reach[who, None])
            found.append((who[a], some[np.broadcast_to(best, away.shape)[a, b]], away[a, b]))
    q, r, d = map(np.concatenate, zip(*found))
    by = np.lexsort((r, d, q))
    q, r, d = q[by], r[by], d[by]
    first = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[first], r[first], d[first]


def _at(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    at = rows.column("at")
    return (at.combine_chunks() if isinstance(at, pa.ChunkedArray) else at).flatten().to_numpy().reshape(-1, width)


def _found(ids: pa.ChunkedArray, asked: int, q: np.ndarray, r: np.ndarray, d: np.ndarray) -> pa.Array:
    """For each query, sorted by number, the list of its rows with their distance and ids."""
    ends = np.searchsorted(q, np.arange(asked + 1)).astype(np.int32)
    near = pa.StructArray.from_arrays([pa.array(d, pa.float64()), ids.combine_chunks().take(pa.array(r, pa.int64()))], ["distance", "ids"])
    return pa.ListArray.from_arrays(pa.array(ends), near)


def _searched(spots: DataFrame, width: int, k: int, cell_rows: int, sample_rows: int) -> DataFrame:
    """ids, near of every spot: ``near`` holds at least its ``k`` nearest other spots, and itself.

    Near spots come with their ids, so these needn't be looked up for every pair. Only spots whose
    ball meets another cell are moved again.
    """
    count = spots.count()
    one_in = max(1, math.ceil(count / sample_rows))
    sample = spots.filter(F.pmod(F.xxhash64("at"), F.lit(one_in)) == 0).select("at").toArrow()
    tree = cut(_at(sample, width), 1 << max(0, math.ceil(math.log2(max(1, count) / cell_rows))))

    @F.arrow_udf("long")
    def cell(at: pa.Array) -> pa.Array:
        return pa.array(leaf_of(at.flatten().to_numpy().reshape(-1, width), tree))

    def at_home(rows: pa.Table) -> pa.Table:
        at = _at(rows, width)
        q, r, d = search(at, at, np.full(len(at), np.inf), k + 1)
        last = np.searchsorted(q, np.arange(len(at)), side="right") - 1
        reach = np.where(np.bincount(q, minlength=len(at)) > k, d[last], np.inf)
        met = np.bincount(leaves_met(at, reach * (1 + 1e-9), tree)[0], minlength=len(at))
        return pa.table({"cell": rows["cell"], "at": rows["at"], "ids": rows["ids"], "reach": pa.array(reach),
                         "travels": pa.array(met > 1), "near": _found(rows["ids"], len(at), q, r, d)})

    def travel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            spot, at, home_cell, reach = part.columns
            row, leaf = leaves_met(_at(part, width), reach.to_numpy() * (1 + 1e-9), tree)
            away = leaf != home_cell.to_numpy()[row]
            row = pa.array(row[away])
            yield pa.RecordBatch.from_arrays([spot.take(row), at.take(row), pa.array(leaf[away]), reach.take(row)], part.schema.names)

    def abroad(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(rows) or not len(asked):
            return pa.table({"spot": pa.array([], pa.string()), "near": _found(pa.chunked_array([], rows["ids"].type), 0, *np.zeros((3, 0)))})
        q, r, d = search(_at(rows, width), _at(asked, width), asked["reach"].to_numpy(), k + 1)
        some = pa.array(np.unique(q))
        return pa.table({"spot": asked["spot"].take(some), "near": _found(rows["ids"], len(asked), q, r, d).take(some)})

    home = written(spots.withColumn("cell", cell("at")).groupBy("cell").applyInArrow(
        at_home, f"cell long, at array<double>, ids array<string>, reach double, travels boolean, near {_NEAR}"), "spots-near")
    leaving = home.filter("travels").withColumn("spot", F.get("ids", F.lit(0)))
    asked = leaving.select("spot", "at", "cell", "reach").mapInArrow(travel, "spot string, at array<double>, cell long, reach double")
    far = home.select("cell", "at", "ids").groupBy("cell").cogroup(asked.groupBy("cell")).applyInArrow(abroad, f"spot string, near {_NEAR}")
    back = leaving.select("spot", "ids", "near").unionByName(far, allowMissingColumns=True).groupBy("spot") \
        .agg(F.any_value("ids", F.lit(True)).alias("ids"), F.flatten(F.collect_list("near")).alias("near"))
    return home.filter("NOT travels").select("ids", "near").unionByName(back.select("ids", "near"))


def nearest_points(points: DataFrame, coordinates: list[str], k: int, id_col: str = "id",
                   cell_rows: int = 1 << 15, sample_rows: int = 200_000) -> DataFrame:
    """id, rank (from 1), near_id, distance: the ``k`` other rows nearest to each row.

    Distance is Euclidean. Ids are unique texts; coordinates are finite. Fewer rows are returned
    where there are fewer other points. ``points`` is read twice, so it is best a stored table.
    """
    points = points.select(F.col(id_col).alias("id"), F.array(*(F.col(c) + F.lit(0.0) for c in coordinates)).alias("at"))
    # k + 1 rows of a spot are enough to give each of its rows k others
    few = points.withColumn("n", F.row_number().over(Window.partitionBy("at").orderBy("id"))).filter(F.col("n") <= k + 1)
    spots = written(few.groupBy("at").agg(F.sort_array(F.collect_list("id")).alias("ids")), "spot-ids")
    near = _searched(spots, len(coordinates), k, cell_rows, sample_rows).select(F.explode("ids").alias("id"), F.sort_array("near").alias("near"))
    # further rows of a spot have all their others right there
    further = points.join(spots.filter(F.size("ids") > k), "at").filter(~F.array_contains("ids", F.col("id"))) \
        .select("id", F.array(F.struct(F.lit(0.0).alias("distance"), "ids")).alias("near"))
    each = F.flatten(F.transform("near", lambda s: F.transform(
        s["ids"], lambda i: F.struct(s["distance"].alias("distance"), i.alias("id")))))
    others = F.slice(F.filter(each, lambda o: o["id"] != F.col("id")), 1, k)
    return near.unionByName(further).select("id", F.posexplode(others).alias("rank", "o")) \
        .select("id", (F.col("rank") + 1).alias("rank"), F.col("o.id").alias("near_id"), F.col("o.distance").alias("distance"))
