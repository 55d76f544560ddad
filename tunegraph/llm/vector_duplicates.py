"""Near-duplicate vectors by cosine, screened with 8-bit integers.

Vectors are compared within their group (a label), tile by tile. Each unit vector is rounded to
8-bit steps of its own largest component, and the length of what rounding lost is kept. The
product of two rounded vectors is exact, and the true cosine lies within the two losses of it,
so only pairs that may reach the threshold are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunegraph.llm.tiles import Merged
from tunegraph.operators.components import connected_components
from tunegraph.session import written

_CELLS = 1 << 20
#: Components whose 8-bit products always add up exactly in single precision.
_EXACT = 1024


def usable(vector: Column) -> Column:
    """True for vectors with finite components only, not all of them zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit steps, the size of a step, and the length of the rounding loss, for each row."""
    step = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / step[:, None]).astype(np.int8)
    return codes, step, np.linalg.norm(units - codes * step[:, None], axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    parts = [a[:, i:i + _EXACT].astype(np.float32) @ b[:, i:i + _EXACT].astype(np.float32).T
             for i in range(0, a.shape[1], _EXACT)]
    return parts[0] if len(parts) == 1 else sum(x.astype(np.float64) for x in parts)


def tile_links(left: np.ndarray, right: np.ndarray | None, least: float) -> tuple[np.ndarray, Merged]:
    """Number of partners of each row, and the groups they form; ``right`` None: within ``left``."""
    within = right is None
    rows = left if within else np.concatenate([left, right])
    norm = np.linalg.norm(rows, axis=1)
    units = rows / norm[:, None]
    codes, step, loss = quantised(units)
    size = np.linalg.norm(codes * step[:, None], axis=1)
    start, links, merged = 0 if within else len(left), np.zeros(len(rows), np.int64), Merged(len(rows))
    height = max(1, _CELLS // max(1, len(rows) - start))
    for i in range(0, len(left), height):
        at = slice(i, min(i + height, len(left)))
        about = _products(codes[at], codes[start:]) * step[at, None] * step[None, start:]
        # |u.v - u'.v'| <= |u - u'| |v'| + |u| |v - v'|
        slack = loss[at, None] * size[None, start:] + loss[None, start:] + 1e-6
        a, b = np.nonzero(about + slack >= least)
        a, b = a + i, b + start
        if within:
            a, b = a[a < b], b[a < b]
        for j in range(0, len(a), _CELLS // 8):
            x, y = a[j:j + _CELLS // 8], b[j:j + _CELLS // 8]
            near = np.einsum("ij,ij->i", rows[x], rows[y]) / (norm[x] * norm[y]) >= least
            x, y = x[near], y[near]
            links += np.bincount(x, minlength=len(rows)) + np.bincount(y, minlength=len(rows))
            merged.link(x, y)
    return links, merged


def near_vectors(vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id",
                 vector_col: str = "embedding", group_col: str = "label",
                 tile_rows: int = 4096) -> DataFrame:
    """``id``, ``n_links``, ``component_id``, ``kept`` for every row.

    Rows link when their groups are equal and not null, their lengths agree and their cosine is
    ``least`` or more. Rows without a usable vector, group or id link with nothing. Rows that
    repeat an id count as separate vectors and get the id's links together.
    """
    every = vectors.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
    rows = every.filter(usable(F.col("vector")) & F.col("id").isNotNull() & F.col("group").isNotNull()) \
        .withColumn("width", F.size("vector"))
    tiles = rows.groupBy("group", "width").agg(F.ceil(F.count("id") / tile_rows).cast("int").alias("tiles"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    dealt = rows.join(tiles, ["group", "width"]) \
        .withColumn("tile", F.pmod(F.xxhash64("id", "vector"), "tiles").cast("int")) \
        .withColumn("other", other) \
        .withColumn("first", F.least("tile", "other")).withColumn("second", F.greatest("tile", "other"))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id", kind="stable")
        mine = (part["tile"] == part["first"]).to_numpy()
        part = pd.concat([part[mine], part[~mine]])
        points = np.array(part["vector"].tolist(), np.float64)
        cut = int(mine.sum())
        alone = part["first"].iloc[0] == part["second"].iloc[0]
        if cut in (0, len(part)) and not alone:
            return pd.DataFrame({"id": [], "links": [], "root": []})
        links, merged = tile_links(points[:cut], None if alone else points[cut:], least)
        ids, found = part["id"].to_numpy(), links > 0
        return pd.DataFrame({"id": ids[found], "links": links[found], "root": ids[merged.root][found]})

    kind = dict(every.dtypes)["id"]
    found = written(dealt.select("id", "vector", "group", "width", "tile", "first", "second")
                    .groupBy("group", "width", "first", "second")
                    .applyInPandas(compare, f"id {kind}, links long, root {kind}"), "near-vectors")
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found, "id", "root").withColumnRenamed("vertex", "id")
    component = F.coalesce("component", "id")
    return every.select("id").join(counts.join(groups, "id"), "id", "left") \
        .select("id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
