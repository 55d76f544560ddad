"""Nearest vectors by inner product, through random projections and a kd-tree.

With one more component that gives all vectors the same length, the largest inner product is the
smallest distance. Distances are projected to a few dimensions by normal random numbers, after
which the squared projected distance over the squared true one follows a chi-square law. A
kd-tree over the projections yields candidates by increasing projected distance, and each is
verified on the original vectors. The search of a query stops once any vector nearer than those
found would, with ``confidence``, have had a smaller projected distance than the next candidates.

The upper levels of the tree cut the table into cells of bounded size, one task each; a cell that
stays larger, as with equal vectors, is dealt to several. So are the queries, where they are many. A query is searched in its own cell first.
What it finds there tells which other cells the same test cannot rule out.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.llm.vector_duplicates import usable
from tunegraph.session import written

#: Projected dimensions; even, so that the chi-square law has a closed form.
DIMENSIONS = 10
_LEAF = 256
_FOUND = "query_id long, vec_id long, score double"


def chi_square(x: float, freedom: int = DIMENSIONS) -> float:
    """P(X <= x) for an even number of degrees of freedom."""
    half = x / 2
    return 1 - math.exp(-half) * sum(half ** i / math.factorial(i) for i in range(freedom // 2))


def widest_ratio(confidence: float) -> float:
    """The ratio of squared distances that is exceeded with 1 - ``confidence`` only."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square(mid) < confidence else (low, mid)
    return high


def cut(points: np.ndarray, leaves: int) -> list[tuple[int, float]]:
    """A kd-tree as a heap of (dimension, value): medians along the widest dimension."""
    tree, parts = [], [points]
    for _ in range(int(math.log2(leaves))):
        halves = []
        for p in parts:
            d = int(np.argmax(np.ptp(p, axis=0))) if len(p) else 0
            value = float(np.median(p[:, d])) if len(p) else 0.0
            tree.append((d, value))
            right = p[:, d] > value if len(p) else np.zeros(0, bool)
            halves += [p[~right], p[right]]
        parts = halves
    return tree


def leaf_of(points: np.ndarray, tree: list[tuple[int, float]]) -> np.ndarray:
    """The number of each point's leaf."""
    at = np.zeros(len(points), np.int64)
    if tree:
        dims, values = np.array([d for d, _ in tree]), np.array([v for _, v in tree])
        for _ in range(int(math.log2(len(tree) + 1))):
            at = 2 * at + 1 + (points[np.arange(len(points)), dims[at]] > values[at])
    return at - len(tree)


def box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every box."""
    return sum(np.maximum(0, np.maximum(low[None, :, i] - points[:, i, None], points[:, i, None] - high[None, :, i])) ** 2
               for i in range(points.shape[1]))


def search(ids: np.ndarray, vectors: np.ndarray, near: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
           query_near: np.ndarray, reach: float, k: int, ratio: float) -> tuple[np.ndarray, ...]:
    """Query number, row number and score of the ``k`` best rows found for every query.

    ``near`` and ``query_near`` are projections; ``reach`` is the squared length all rows share.
    """
    leaves = 1 << max(0, math.ceil(math.log2(len(ids) / _LEAF)))
    leaf = leaf_of(near, cut(near, leaves))
    rows = [r for r in (np.flatnonzero(leaf == i) for i in range(leaves)) if len(r)]
    ahead = box_distance(query_near, np.array([near[r].min(axis=0) for r in rows]), np.array([near[r].max(axis=0) for r in rows]))
    order = np.argsort(ahead, axis=1)
    ahead = np.take_along_axis(ahead, order, axis=1)
    length = np.einsum("ij,ij->i", queries, queries)
    worst = np.full(len(queries), -np.inf)
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    done, step, active = 0, 1, np.arange(len(queries))
    while len(active) and done < len(rows):
        some = [found]
        chosen = order[active, done:done + step]
        for i in np.unique(chosen):
            who = active[(chosen == i).any(axis=1)]
            score = np.einsum("id,jd->ij", queries[who], vectors[rows[i]])
            a, b = np.nonzero((score >= worst[who, None]) & (query_ids[who, None] != ids[rows[i]][None, :]))
            some.append((who[a], rows[i][b], score[a, b]))
        q, r, s = map(np.concatenate, zip(*some))
        best = np.lexsort((ids[r], -s, q))
        q, r, s = q[best], r[best], s[best]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        worst[q[place == k - 1]] = s[place == k - 1]
        found = tuple(x[place < k] for x in (q, r, s))
        done, step = done + step, 2 * step
        if done < len(rows):
            active = active[ahead[active, done] <= ratio * np.maximum(0, reach + length[active] - 2 * worst[active])]
    return found


def _square(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda s, x: s + x * x)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, confidence: float = 0.98, id_col: str = "vec_id",
            vector_col: str = "embedding", cell_rows: int = 1 << 15, sample_rows: int = 20_000,
            query_rows: int = 1 << 15) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` rows found for each query, best first.

    Ties go to the smaller id, and a query does not find rows with its own id. Rows without an id
    or a usable vector take no part. Vectors are compared with those of as many components, and
    each such number has an index of its own. The cells are cut along medians of at most
    ``sample_rows`` rows; every row is indexed. A task holds about ``query_rows`` queries at a time.
    """

    def taken(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")) \
            .filter(F.col("id").isNotNull() & usable(F.col("v")))

    square = _square(F.col("v"))
    widths = taken(vectors).groupBy(F.size("v").alias("width")).agg(F.count("id").alias("n"), F.max(square).alias("reach"))
    found = [_nearest(taken(vectors).filter(F.size("v") == w.width), taken(queries).filter(F.size("v") == w.width).dropDuplicates(["id"]),
                      w.width, w.n, w.reach * (1 + 1e-12), k, confidence, cell_rows, sample_rows, query_rows)
             for w in widths.orderBy("width").collect()]
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, found) if found else empty


def _nearest(points: DataFrame, wanted: DataFrame, width: int, count: int, reach: float, k: int, confidence: float,
             cell_rows: int, sample_rows: int, query_rows: int) -> DataFrame:
    """``nearest`` for ``count`` vectors of ``width`` components and a squared length of ``reach`` at most."""
    turn = np.random.default_rng(11).standard_normal((width + 1, DIMENSIONS))

    def projected(lengthen: bool):
        @F.arrow_udf("array<double>")
        def project(rows: pa.Array) -> pa.Array:
            v = rows.flatten().to_numpy().reshape(-1, width)
            more = np.sqrt(np.maximum(0, reach - np.einsum("ij,ij->i", v, v))) if lengthen else np.zeros(len(v))
            return pa.array(list(v @ turn[:-1] + more[:, None] * turn[-1]), pa.list_(pa.float64()))
        return project("v")

    points = points.withColumn("near", projected(True))
    sample = points.orderBy(F.xxhash64("id")).limit(sample_rows).select("near").toPandas()
    tree = cut(np.array(sample["near"].tolist()), 1 << max(0, math.ceil(math.log2(count / cell_rows))))

    @F.arrow_udf("long")
    def cell(rows: pa.Array) -> pa.Array:
        return pa.array(leaf_of(rows.flatten().to_numpy().reshape(-1, DIMENSIONS), tree))

    points = written(points.withColumn("cell", cell("near")), "vector-cells")
    sides = [f(F.get("near", F.lit(i))).alias(f"{f.__name__}{i}") for f in (F.min, F.max) for i in range(DIMENSIONS)]
    boxes = points.groupBy("cell").agg(F.count("id").alias("n"), *sides).toPandas().sort_values("cell")
    low, high = (boxes[[f"{f}{i}" for i in range(DIMENSIONS)]].to_numpy() for f in ("min", "max"))
    cells, parts = boxes["cell"].to_numpy(), np.ceil(boxes["n"].to_numpy() / cell_rows / 2).astype(int)
    first = np.concatenate([[0], np.cumsum(parts)])
    ratio = widest_ratio(confidence)

    @F.pandas_udf("long")
    def block(id: pd.Series, at: pd.Series) -> pd.Series:
        i = np.searchsorted(cells, at)
        return pd.Series(first[i] + id.to_numpy() % parts[i])

    @F.pandas_udf("array<long>")
    def asked(near: pd.Series, worst: pd.Series) -> pd.Series:
        away = box_distance(np.array(near.tolist()), low, high)
        if worst.isna().all():
            return pd.Series([[int(first[i])] for i in away.argmin(axis=1)])
        own, far = first[away.argmin(axis=1)], worst.fillna(np.inf).to_numpy()
        return pd.Series([[b for i in np.flatnonzero(a <= ratio * w) for b in range(first[i], first[i + 1]) if b != o]
                          for a, w, o in zip(away, far, own)])

    def within(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(wanted):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, query_ids = rows["id"].to_numpy(), wanted["id"].to_numpy()
        q, r, s = search(ids, np.array(rows["v"].tolist()), np.array(rows["near"].tolist()), query_ids,
                         np.array(wanted["v"].tolist()), np.array(wanted["near"].tolist()), reach, k, ratio)
        return pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[r], "score": s})

    wanted, points = wanted.withColumn("near", projected(False)), points.withColumn("block", block("id", "cell"))

    def look(wanted: DataFrame) -> DataFrame:
        # a block is copied only where it has more queries than a task can hold
        each = written(wanted.select("id", F.explode(asked("near", "worst")).alias("block")), "vector-queries")
        shares = written(each.groupBy("block").agg(F.ceil(F.count("id") / query_rows).cast("int").alias("shares")), "vector-shares")
        rows = points.join(shares, "block").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        dealt = each.join(shares.toDF("block", "of"), "block").join(wanted.select("id", "v", "near"), "id") \
            .select("block", F.pmod(F.xxhash64("id"), F.col("of")).cast("int").alias("share"), "id", "v", "near")
        return rows.groupBy("block", "share").cogroup(dealt.groupBy("block", "share")).applyInPandas(within, _FOUND)

    home = written(look(wanted.withColumn("worst", F.lit(None).cast("double"))), "vector-home")
    worst = home.groupBy("query_id").agg(F.min("score").alias("s"), F.count("score").alias("n")).filter(F.col("n") >= k)
    wanted = wanted.join(worst.withColumnRenamed("query_id", "id"), "id", "left") \
        .withColumn("worst", F.coalesce(F.greatest(reach + _square(F.col("v")) - 2 * F.col("s"), F.lit(0.0)), F.lit(float("inf"))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return home.unionByName(look(wanted)).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
