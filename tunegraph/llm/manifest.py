"""A signed-off state of a dataset: digests of all rows in trees, with a proof for every row.

The rows of a group are the leaves of its tree, in order. Runs of ``ARITY`` neighbours become
their parent, level by level, and the tops of all groups form one more tree, whose top stands for
the whole dataset. Who knows that top can check a single row with the siblings on its way up.

Every node is labelled with the interval of leaf ranks it covers. All intervals of a level are
equally wide, so a node finds its parent by a bucket of that width, in a join that also checks the
containment. What a parent's interval has beside the node's is the node's siblings. Going down from
the top, every node inherits its parent's way up, so no join meets more than ``ARITY`` rows of one
key, however large a group is.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.operators.ranking import global_rank
from tunegraph.session import written

ARITY = 16
_HEX = 64
#: Rows of one group that look up their group together.
_PIECE = 4096
_PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts one after another, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and the value, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """Nodes that cover ``width`` leaves each, with their children's digests in one text."""
    children = F.sort_array(F.collect_list(F.struct("first", "digest")))
    return nodes.groupBy("tree", "size", F.floor(F.col("first") / width).alias("run")) \
        .agg(F.min("first").alias("first"), F.max("last").alias("last"),
             F.array_join(F.transform(children, lambda c: c["digest"]), "").alias("children")) \
        .withColumn("digest", digest(F.col("children")))


def _ways_up(nodes: DataFrame, parents: DataFrame | None, tops: DataFrame, width: int) -> DataFrame:
    """``nodes`` of one level, with ``top`` and ``path``; these cover ``width`` leaves each."""
    ends = nodes.filter(F.col("size") <= width).join(tops, "tree")
    if parents is None:
        return ends
    above = parents.select("tree", "run", F.struct("first", "last", "children", "path").alias("parent"), "top")
    inside = (F.col("first") >= F.col("parent.first")) & (F.col("last") <= F.col("parent.last"))
    before = F.floor((F.col("first") - F.col("parent.first")) / width).cast("int") * _HEX
    siblings = F.struct(F.substring("parent.children", F.lit(1), before).alias("left"),
                        F.substring("parent.children", before + _HEX + 1, F.lit(ARITY * _HEX)).alias("right"))
    inner = nodes.filter(F.col("size") > width)
    if "run" in nodes.columns:
        inner = inner.withColumnRenamed("run", "own")
    inner = inner.withColumn("run", F.floor(F.col("first") / (width * ARITY))) \
        .join(above, ["tree", "run"]).filter(inside) \
        .withColumn("path", F.concat(F.array(siblings), "parent.path")).drop("run", "parent")
    return inner.withColumnRenamed("own", "run").unionByName(ends)


def _in_trees(leaves: DataFrame, crowned: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``leaves`` (tree, size, first, last, digest and more) with ``top`` and ``path``.

    ``crowned`` gets tree and digest of all tops, and returns tree, top and the path from there on.
    """
    levels, width, nodes = [], 1, leaves
    ends = [leaves.filter("size = 1")]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        nodes = written(_parents(nodes.filter(F.col("size") > width), width * ARITY), "manifest-level")
        width *= ARITY
        levels.append((nodes, width))
        ends.append(nodes.filter(F.col("size") <= width))
    tops = crowned(reduce(DataFrame.unionByName, (e.select("tree", "digest") for e in ends)))
    above = None
    for nodes, width in reversed(levels):
        above = _ways_up(nodes, above, tops, width)
    return _ways_up(leaves, above, tops, 1)


def _joined_tops(tops: DataFrame) -> DataFrame:
    """The groups' tops as the leaves of the last tree, in the order of their numbers."""
    last = global_rank(tops, [F.col("tree")])
    leaves = last.select(F.lit(0).cast("long").alias("tree"), F.lit(last.count()).cast("long").alias("size"),
                         (F.col("rank") - 1).alias("first"), (F.col("rank") - 1).alias("last"), "digest",
                         F.col("tree").alias("group"))
    alone = F.array().cast(_PATH)
    found = _in_trees(leaves, lambda top: top.select("tree", F.col("digest").alias("top"), alone.alias("path")))
    return written(found.select(F.col("group").alias("tree"), F.struct(F.col("digest").alias("subroot"),
                                                                      F.col("top").alias("root")).alias("top"), "path"),
                   "manifest-groups")


def with_proofs(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``, the siblings on the way from ``leaf`` to ``root``.

    ``path`` has for each level the digests left and right of the row's own, as text. Groups come in
    ascending order, and so do rows by ``order``; nulls come first, and rows that repeat ``order`` are
    sorted by ``leaf``. Input columns named like the three new ones are replaced. Each row keeps its
    other columns; an empty table stays empty.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    packed = rows.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("digest"),
                         F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"))
    ranked = global_rank(packed, [F.asc_nulls_first("group"), F.asc_nulls_first("order"), F.asc("digest")]) \
        .withColumn("piece", F.floor(F.col("rank") / _PIECE))
    whole = Window.partitionBy("group")
    pieces = ranked.groupBy("group", "piece").agg(F.min("rank").alias("start"), F.count("*").alias("n")) \
        .select(F.col("group").alias("_group"), F.col("piece").alias("_piece"),
                F.min("start").over(whole).alias("tree"), F.sum("n").over(whole).alias("size"))
    at = F.col("rank") - F.col("tree")
    leaves = written(ranked.join(pieces, F.col("group").eqNullSafe(F.col("_group")) & (F.col("piece") == F.col("_piece")))
                     .select("tree", "size", at.alias("first"), at.alias("last"), "digest", "row"), "manifest-leaves")
    return _in_trees(leaves, _joined_tops).select("row.*", "top.*", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a row's digest leads to with these siblings."""
    return F.aggregate(path, leaf, lambda node, s: digest(s["left"], node, s["right"]))


def siblings(path: Column) -> Column:
    """All digests of a path in one text: level by level, left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "")
