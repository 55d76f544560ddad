"""Near-duplicate documents by SimHash fingerprints, compared exactly.

A fingerprint has a bit set where over half the hashes of the text's word shingles have it, so
texts that share most shingles differ in few bits. Equal fingerprints are joined first. The
distinct ones are then compared exactly, tile by tile, with exclusive-or and bit counts.

Two fingerprints within a radius also have population counts within it, in any part of them.
Tiles hold fingerprints with equal counts in the upper and in the lower half, and tile pairs
whose counts differ by more than the radius are never formed. Tiles over ``tile_rows`` are
split, so a task's memory is bounded.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunegraph.llm.tiles import Merged
from tunegraph.operators.components import connected_components
from tunegraph.session import written

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of one text as a signed 64-bit integer; 0 where it has no words.

    Only A-Z is lower-cased. A text with fewer words than a shingle is one shingle.
    """
    words = _WORD.findall((text or "").encode("utf-8", "replace").lower())
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    line, width = b" ".join(words), min(shingle, len(words))
    starts = np.concatenate([[0], ends])[:len(words) - width + 1].tolist()
    stops = (ends[width - 1:] - 1).tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), _BLOCK):
        h = np.array([digest(line[a:b], 42) for a, b in
                      zip(starts[i:i + _BLOCK], stops[i:i + _BLOCK])], np.uint64)
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") \
            .sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each text; a null text has that of an empty one."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return of(text)


def _links(left: np.ndarray, right: np.ndarray, radius: int) -> Merged:
    """Groups among ``left`` followed by ``right``, linked where a left and a right one are near."""
    merged, rows = Merged(len(left) + len(right)), max(1, (1 << 20) // max(1, len(right)))
    for i in range(0, len(left), rows):
        near = np.bitwise_count(left[i:i + rows, None] ^ right[None, :]) <= radius
        a, b = np.nonzero(near)
        merged.link(a + i, b + len(left))
    return merged


def near_groups(prints: DataFrame, radius: int = 3, tile_rows: int = 8192) -> DataFrame:
    """``print``, ``group``: every distinct value of the one column, and its group's least value."""
    values = written(prints.toDF("print").dropna().distinct(), "fingerprints")
    upper, lower = F.bit_count(F.shiftrightunsigned("print", 32)), \
        F.bit_count(F.col("print").bitwiseAND(F.lit(0xFFFFFFFF)))
    placed = values.select("print", upper.alias("up"), lower.alias("low"))
    # 33 x 33 cells at most, each with its number of tiles
    cells = {(r.up, r.low): math.ceil(r["count"] / tile_rows)
             for r in placed.groupBy("up", "low").count().collect()}
    near = [(*a, cells[a], *b, cells[b], a == b) for a in cells for b in cells
            if a <= b and abs(a[0] - b[0]) + abs(a[1] - b[1]) <= radius]
    if not near:
        return values.select("print", F.col("print").alias("group"))
    # the number of tile pairs grows with the data, so they are listed on the executors
    sides = [F.struct(F.col(up).alias("up"), F.col(low).alias("low"), F.col(tile).alias("tile"), F.lit(side).alias("side"))
             for side, (up, low, tile) in enumerate((("up", "low", "i"), ("up2", "low2", "j")))]
    # an Arrow table reaches the executors' JVMs without more Python workers
    columns = dict(zip(("up", "low", "n", "up2", "low2", "n2", "same"), zip(*near)))
    plan = prints.sparkSession.createDataFrame(pa.table({c: pa.array(x, pa.bool_() if c == "same" else pa.int32()) for c, x in columns.items()})) \
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n") - 1))) \
        .withColumn("j", F.explode(F.sequence(F.when(F.col("same"), F.col("i")).otherwise(0), F.col("n2") - 1))) \
        .withColumn("pair", F.monotonically_increasing_id()) \
        .select("pair", F.explode(F.array(*sides)).alias("s")).select("pair", "s.*")
    split = F.create_map(*[F.lit(x) for (u, v), n in cells.items() for x in (u * 64 + v, n)])
    tile = F.pmod(F.xxhash64("print"), split[F.col("up") * 64 + F.col("low")]).cast("int")
    dealt = placed.withColumn("tile", tile).join(plan, ["up", "low", "tile"])

    def compare(rows: pa.Table) -> pa.Table:
        side, value = rows["side"].to_numpy(), rows["print"].to_numpy()
        value, left = value[np.lexsort((value, side))], int((side == 0).sum())
        sides = value.view(np.uint64)
        root = _links(sides[:left], sides[left:], radius).root
        linked = value != value[root]
        return pa.table({"a": value[linked], "b": value[root][linked]})

    found = dealt.groupBy("pair").applyInArrow(compare, "a long, b long")
    groups = connected_components(found, "a", "b")
    return values.join(groups.withColumnRenamed("vertex", "print"), "print", "left") \
        .select("print", F.coalesce("component", "print").alias("group"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, radius: int = 3) -> DataFrame:
    """``id``, ``fingerprint``, ``component_id`` (the group's least id) for every row.

    Rows that repeat an id each get their own fingerprint's group. A null id is never a
    group's name unless all its ids are null.
    """
    marked = written(docs.select(F.col(id_col).alias("id"),
                                 fingerprints(F.col(text_col), shingle).alias("print")), "simhash")
    named = marked.groupBy("print").agg(F.min("id").alias("first")) \
        .join(near_groups(marked.select("print"), radius), "print")
    least = named.groupBy("group").agg(F.min("first").alias("component_id"))
    names = named.join(least, "group").select("print", "component_id")
    return marked.join(names, "print") \
        .select("id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
