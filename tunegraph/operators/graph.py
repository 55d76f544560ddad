"""The shared-term artist graph and clustering around popular artists on it.

**Graph.** An artist's term set is its distinct non-null terms, compared exactly. Each
distinct listed pair ``(a, b)`` of the similar-artist list whose ends both have a term set
gives an edge weighted by the number of terms the two sets share (0 included). The graph is
undirected: each edge is stored in both directions, as a bag (a pair listed both ways gives
each direction twice) or, with ``distinct``, once per direction.

**Clustering.** Candidates are the scored artists; the ``n`` most popular are the first
centres. Each round assigns every candidate with an edge to a current centre to the centre
of its heaviest such edge (ties to the smaller centre id), then replaces every centre that
has members by its median member: index ``floor(m/2)`` of its ``m`` members sorted by
``(weight, artist_id)``. Centres without members vanish.

The centres are at most ``n`` rows: they live on the driver between rounds and reach the
executors as a broadcast relation, so the loop never grows a lineage. The edges are
restricted to candidate sources once, before the loop, and kept in the shared checkpoint
folder. The median is found from per-(centre, weight) counts -- one small aggregate -- and
a rank inside the single (centre, weight) group that holds it; a group too large for one
task is ranked with the range-partitioned :func:`global_rank` instead of a window.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.operators.ranking import global_rank
from tunegraph.session import checkpoint_root, written

# Largest (centre, weight) group whose members are ranked by a window inside one task.
WINDOW_GROUP_LIMIT = 2_000_000
# Largest centre set shipped to executors as a broadcast relation.
BROADCAST_CENTRE_LIMIT = 100_000
# Listings of one artist that are joined with its terms in one task.
LISTINGS_PER_TASK = 1_000_000


def term_sets(artist_term: DataFrame) -> DataFrame:
    """artist_id, terms (distinct non-null terms sorted by code point), n_terms."""
    sets = (artist_term.filter(F.col("term").isNotNull())
            .groupBy("artist_id")
            .agg(F.array_sort(F.collect_set("term")).alias("terms")))
    return sets.withColumn("n_terms", F.size("terms").cast("int"))


def distinct_pairs(similarity: DataFrame) -> DataFrame:
    """Distinct directed (artist_id, similar_id) pairs with a non-null similar_id."""
    return similarity.filter(F.col("similar_id").isNotNull()) \
        .select("artist_id", "similar_id").distinct()


def shared_terms(ta: Column, tb: Column) -> Column:
    """Edge weight: the number of terms in both sets."""
    return F.size(F.array_intersect(ta, tb)).cast("int")


def shared_part(ta: Column, tb: Column) -> Column:
    """Edge weight: the terms in both sets as a part of those in at least one."""
    return F.size(F.array_intersect(ta, tb)) / F.size(F.array_union(ta, tb))


def weighted_pairs(artist_term: DataFrame, similarity: DataFrame, weight=shared_terms,
                   listings: int = LISTINGS_PER_TASK) -> DataFrame:
    """One row per distinct listed pair whose ends both have terms: a, b, weight.

    A popular artist may end a large share of all pairs, each carrying a term set by then. Artists
    in more than ``listings`` pairs are split over several keys, and their terms repeated for each.
    There is at most one such artist per ``listings`` pairs, so the list of them stays small.
    """
    sets = term_sets(artist_term).select("artist_id", "terms")
    left = sets.select(F.col("artist_id").alias("a"), F.col("terms").alias("ta"))
    right = sets.select(F.col("artist_id").alias("b"), F.col("terms").alias("tb"))
    pairs = distinct_pairs(similarity).select(F.col("artist_id").alias("a"),
                                              F.col("similar_id").alias("b"))
    popular = pairs.groupBy("b").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > listings) \
        .select("b", F.ceil(F.col("n") / listings).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    pairs = pairs.join(F.broadcast(popular), "b", "left") \
        .select("a", "b", F.pmod(F.xxhash64("a"), parts).cast("int").alias("part"))
    right = right.join(F.broadcast(popular), "b", "left") \
        .select("b", "tb", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    j = pairs.join(left, "a").join(right, ["b", "part"])
    return j.select("a", "b", weight(F.col("ta"), F.col("tb")).alias("weight"))


def commonality_graph(artist_term: DataFrame, similarity: DataFrame,
                      distinct: bool = False, weight=shared_terms) -> DataFrame:
    """Undirected edges src, dst, weight: both directions of every weighted pair.

    Each weighted pair is exploded into its two directions, so the pairs and their term-set
    joins are computed once (a union of two projections would plan them twice).
    """
    w = weighted_pairs(artist_term, similarity, weight)
    both = F.explode(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                             F.struct(F.col("b").alias("src"), F.col("a").alias("dst"))))
    edges = w.select(both.alias("e"), "weight").select("e.src", "e.dst", "weight")
    return edges.distinct() if distinct else edges


# ---------------------------------------------------------------------------------------
# Clustering

def assign_to_centres(edges: DataFrame, centres: list[str]) -> DataFrame:
    """Each source with an edge to a centre joins the centre of its heaviest such edge.

    Returns artist_id, center_id, weight. ``min_by`` over ``(-weight, centre)`` is a
    partial aggregate, so an artist with many edges adds one row per partition.
    """
    spark = edges.sparkSession
    cdf = spark.createDataFrame([(c,) for c in centres], "center_id string")
    if len(centres) <= BROADCAST_CENTRE_LIMIT:
        cdf = F.broadcast(cdf)
    e = edges.join(cdf, edges["dst"] == cdf["center_id"], "left_semi")
    best = e.groupBy("src").agg(
        F.min_by(F.struct("dst", "weight"), F.struct((-F.col("weight")).alias("nw"),
                                                     F.col("dst"))).alias("b"))
    return best.select(F.col("src").alias("artist_id"), F.col("b.dst").alias("center_id"),
                       F.col("b.weight").alias("weight"))


def median_members(assignment: DataFrame) -> DataFrame:
    """Per centre with members: center_id, n_members, next_center_id, next_weight.

    The median is the member at 0-based index ``floor(n/2)`` in ``(weight, artist_id)``
    order. Counts per (centre, weight) locate the weight group holding it and the rank
    inside that group; only that group is ranked.
    """
    spark, kind = assignment.sparkSession, dict(assignment.dtypes)["weight"]
    counts = assignment.groupBy("center_id", "weight").count().collect()
    per_centre: dict[str, list[tuple[int, int]]] = {}
    for r in counts:
        per_centre.setdefault(r["center_id"], []).append((r["weight"], r["count"]))
    targets = []
    largest = 0
    for c, groups in per_centre.items():
        n = sum(k for _, k in groups)
        want = n // 2
        for w, k in sorted(groups):
            if want < k:
                targets.append((c, w, int(want), int(n)))
                largest = max(largest, k)
                break
            want -= k
    if not targets:
        return spark.createDataFrame([], "center_id string, n_members bigint, "
                                         f"next_center_id string, next_weight {kind}")
    tdf = F.broadcast(spark.createDataFrame(
        targets, f"center_id string, t_weight {kind}, t_index int, n_members bigint"))
    group = assignment.join(tdf, (assignment["center_id"] == tdf["center_id"])
                            & (assignment["weight"] == tdf["t_weight"])) \
        .select(assignment["center_id"], "artist_id", "weight", "t_index", "n_members")
    if largest <= WINDOW_GROUP_LIMIT:
        pos = F.row_number().over(Window.partitionBy("center_id").orderBy("artist_id")) - 1
        picked = group.withColumn("pos", pos).filter(F.col("pos") == F.col("t_index"))
    else:
        ranked = global_rank(group, [F.col("center_id"), F.col("artist_id")], "g")
        first = ranked.groupBy("center_id").agg(F.min("g").alias("g0"))
        picked = ranked.join(first, "center_id") \
            .filter(F.col("g") - F.col("g0") == F.col("t_index"))
    return picked.select("center_id", F.col("n_members").cast("long").alias("n_members"),
                         F.col("artist_id").alias("next_center_id"),
                         F.col("weight").alias("next_weight"))


@dataclass
class GraphRound:
    round: int
    centres: list[str]
    members: dict[str, int]


@dataclass
class GraphClustering:
    assignment: DataFrame
    rounds: list[GraphRound] = field(default_factory=list)
    assignments: list[DataFrame] = field(default_factory=list)
    repeats_round: int | None = None


def candidate_edges(edges: DataFrame, candidates: DataFrame) -> DataFrame:
    """Edges whose source is a candidate, kept for the whole loop."""
    e = edges.join(candidates.select(F.col("artist_id").alias("src")), "src", "left_semi")
    if checkpoint_root(edges.sparkSession):
        return e.checkpoint(eager=True)
    return e.persist(StorageLevel.MEMORY_AND_DISK)


def cluster_graph(edges: DataFrame, candidates: DataFrame, seeds: list[str], rounds: int = 10,
                  until_repeat: bool = False, keep_rounds: bool = False) -> GraphClustering:
    """Run the assign / re-centre rounds from ``seeds``.

    With ``until_repeat`` the loop stops at the first round whose starting centre set was
    seen at the start of an earlier round, or after ``rounds`` rounds; that round still
    assigns members. With ``keep_rounds`` the result has every round's assignment.
    """
    ce = candidate_edges(edges, candidates)
    centres = sorted(set(seeds))
    history: list[GraphRound] = []
    kept: list[DataFrame] = []
    seen: dict[tuple, int] = {}
    assignment = None
    repeats = None
    for r in range(1, rounds + 1):
        key = tuple(centres)
        if until_repeat and key in seen:
            repeats = seen[key]
        seen.setdefault(key, r)
        if assignment is not None:
            assignment.unpersist()
        # Read twice (median counts, then the median pick); the lineage behind it is short.
        assignment = assign_to_centres(ce, centres).persist(StorageLevel.MEMORY_AND_DISK)
        if keep_rounds:
            kept.append(written(assignment, "graph-round"))
        med = median_members(assignment).collect()
        history.append(GraphRound(r, centres, {m["center_id"]: m["n_members"] for m in med}))
        if repeats is not None or r == rounds:
            break
        centres = sorted({m["next_center_id"] for m in med})
        if not centres:
            break
    return GraphClustering(assignment, history, kept, repeats)
