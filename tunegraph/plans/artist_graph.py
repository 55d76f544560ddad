"""Artist analyses: popularity, the shared-term graph, and clustering on it.

Every function here is a named analysis taking ``(spark, data_dir)``, where ``data_dir``
holds ``song_info``, ``artist_term`` and ``artist_similarity`` as Parquet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunegraph.operators import directory
from tunegraph.operators import graph as g
from tunegraph.operators import links
from tunegraph.operators import popularity as pop
from tunegraph.operators.components import connected_components
from tunegraph.sources.tables import artist_terms, similar_artists, songs

SEEDS = 30
ROUNDS = 10
CYCLE_ROUND_LIMIT = 200
CLUSTER_TERMS = 5


def _inputs(spark: SparkSession, data_dir: str):
    return songs(spark, data_dir), artist_terms(spark, data_dir), similar_artists(spark, data_dir)


# ---------------------------------------------------------------------------------------
# Popularity and per-artist statistics

def top_artists(spark: SparkSession, data_dir: str, n: int = SEEDS) -> DataFrame:
    """The n most popular artists: rank, artist_id, popularity."""
    return pop.top_artists(songs(spark, data_dir), similar_artists(spark, data_dir), n)


def artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored artist ranked by popularity, with its counts and mean familiarity."""
    return pop.artist_popularity(songs(spark, data_dir), similar_artists(spark, data_dir))


def artist_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song and similarity counts for every artist named in either table."""
    return pop.artist_stats(songs(spark, data_dir), similar_artists(spark, data_dir))


def artist_term_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's distinct terms as one sorted array."""
    return g.term_sets(artist_terms(spark, data_dir))


def top_artist_terms(spark: SparkSession, data_dir: str, n: int = SEEDS) -> DataFrame:
    """Terms of the n most popular artists, one row per term (null term if it has none)."""
    song_info, terms, sim = _inputs(spark, data_dir)
    top = pop.top_artists(song_info, sim, n)
    sets = g.term_sets(terms).select("artist_id", "terms")
    j = top.join(sets, "artist_id", "left")
    return j.select("rank", "artist_id", F.explode_outer("terms").alias("term"))


def term_artist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term: the artists holding it and the song rows of those artists."""
    song_info, terms, _ = _inputs(spark, data_dir)
    at = terms.filter(F.col("term").isNotNull()).select("artist_id", "term").distinct()
    rows = song_info.filter(F.col("artist_id").isNotNull()) \
        .groupBy("artist_id").agg(F.count(F.lit(1)).alias("song_rows"))
    j = at.join(rows, "artist_id", "left")
    return j.groupBy("term").agg(F.count(F.lit(1)).alias("artists"),
                                 F.coalesce(F.sum("song_rows"), F.lit(0)).cast("long")
                                 .alias("song_rows"))


def song_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song ids carried by more than one track."""
    s = songs(spark, data_dir).filter(F.col("song_id").isNotNull())
    agg = s.groupBy("song_id").agg(F.countDistinct("track_id").alias("tracks"),
                                   F.count(F.lit(1)).alias("rows"),
                                   F.countDistinct("artist_id").alias("artists"))
    return agg.filter(F.col("tracks") >= 2)


def song_title_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks of one artist that share a title apart from case, spacing and quotes.

    ``shares_song_id`` tells which of them also share a song id with another track.
    """
    key = F.trim(F.regexp_replace(F.lower(F.replace("title", F.lit('"'), F.lit(""))), r"(?U)\s+", " "))
    shared = song_id_conflicts(spark, data_dir).select("song_id", F.lit(True).alias("shared"))
    tracks = songs(spark, data_dir).select("artist_id", key.alias("title_key"), "track_id", "song_id") \
        .filter("artist_id is not null and title_key != ''").join(shared, "song_id", "left") \
        .groupBy("artist_id", "title_key", "track_id") \
        .agg(F.count(F.lit(1)).alias("rows"), F.max(F.coalesce("shared", F.lit(False))).alias("shares_song_id"))
    groups = tracks.groupBy("artist_id", "title_key").agg(F.count("track_id").alias("group_tracks")) \
        .filter("group_tracks > 1")
    return tracks.join(groups, ["artist_id", "title_key"]) \
        .select("artist_id", "title_key", "track_id", "group_tracks", "rows", "shares_song_id")


SONG_TITLE_DUPLICATES_SQL = r"""
WITH s AS (SELECT artist_id, track_id, song_id,
                  trim(regexp_replace(lower(replace(title, '"', '')), '[\s\x0B\x{85}\p{Z}]+', ' ', 'g')) AS title_key
           FROM song_info),
shared AS (SELECT song_id FROM song_info WHERE song_id IS NOT NULL
           GROUP BY song_id HAVING count(DISTINCT track_id) > 1),
t AS (SELECT artist_id, title_key, track_id, count(*) AS rows,
             bool_or(coalesce(song_id IN (SELECT song_id FROM shared), false)) AS shares_song_id
      FROM s WHERE artist_id IS NOT NULL AND title_key != '' GROUP BY ALL)
SELECT artist_id, title_key, track_id, count(*) OVER g AS group_tracks, rows, shares_song_id FROM t
WINDOW g AS (PARTITION BY artist_id, title_key) QUALIFY group_tracks > 1
"""


# ---------------------------------------------------------------------------------------
# The similar-artist list and the shared-term graph

def similarity_pairs_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed pairs with their row count, reverse listing and self-loop flags."""
    sim = similar_artists(spark, data_dir).filter(F.col("similar_id").isNotNull())
    counts = sim.groupBy("artist_id", "similar_id").agg(F.count(F.lit(1)).alias("listed_rows"))
    rev = counts.select(F.col("similar_id").alias("artist_id"),
                        F.col("artist_id").alias("similar_id"), F.lit(True).alias("rev"))
    j = counts.join(rev, ["artist_id", "similar_id"], "left")
    return j.select("artist_id", "similar_id", "listed_rows",
                    F.coalesce("rev", F.lit(False)).alias("listed_both_ways"),
                    (F.col("artist_id") == F.col("similar_id")).alias("self_loop"))


def commonality_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undirected shared-term graph as a bag of directed rows."""
    _, terms, sim = _inputs(spark, data_dir)
    return g.commonality_graph(terms, sim)


def commonality_graph_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared-term graph with each directed edge once."""
    _, terms, sim = _inputs(spark, data_dir)
    return g.commonality_graph(terms, sim, distinct=True)


def artist_weighted_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source artist: neighbours, total and zero-weight edges, and self-loop flag."""
    _, terms, sim = _inputs(spark, data_dir)
    e = g.commonality_graph(terms, sim, distinct=True)
    other = F.col("dst") != F.col("src")
    return e.groupBy(F.col("src").alias("artist_id")).agg(
        F.count(F.when(other, 1)).cast("long").alias("neighbours"),
        F.coalesce(F.sum(F.when(other, F.col("weight"))), F.lit(0)).cast("long")
        .alias("weight_sum"),
        F.count(F.when(other & (F.col("weight") == 0), 1)).cast("long").alias("zero_edges"),
        F.max((~other).cast("int")).cast("boolean").alias("self_loop"))


def mutual_similarity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different artists listing each other, with their shared-term count."""
    _, terms, sim = _inputs(spark, data_dir)
    pairs = g.distinct_pairs(sim).filter(F.col("artist_id") != F.col("similar_id"))
    fwd = pairs.filter(F.col("artist_id") < F.col("similar_id")) \
        .select(F.col("artist_id").alias("artist_a"), F.col("similar_id").alias("artist_b"))
    back = pairs.filter(F.col("artist_id") > F.col("similar_id")) \
        .select(F.col("similar_id").alias("artist_a"), F.col("artist_id").alias("artist_b"))
    mutual = fwd.join(back, ["artist_a", "artist_b"], "left_semi")
    sets = g.term_sets(terms).select("artist_id", "terms")
    j = mutual.join(sets.select(F.col("artist_id").alias("artist_a"), F.col("terms").alias("ta")),
                    "artist_a", "left") \
        .join(sets.select(F.col("artist_id").alias("artist_b"), F.col("terms").alias("tb")),
              "artist_b", "left")
    shared = F.when(F.col("ta").isNotNull() & F.col("tb").isNotNull(),
                    F.size(F.array_intersect("ta", "tb")))
    return j.select("artist_a", "artist_b", shared.cast("int").alias("shared_terms"))


def shared_term_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unordered pair of different terms: how many artists hold both.

    Pairs are generated inside each artist's term set, which is bounded by the term
    vocabulary, and counted with map-side partial aggregation, so the shuffle carries at
    most one row per term pair and partition.
    """
    sets = g.term_sets(artist_terms(spark, data_dir)).filter(F.col("n_terms") >= 2)
    pairs = sets.select(F.explode(F.flatten(F.transform(
        F.sequence(F.lit(1), F.col("n_terms") - 1),
        lambda i: F.transform(F.slice("terms", i + 1, F.col("n_terms")),
                              lambda t: F.struct(F.element_at("terms", i).alias("term_a"),
                                                 t.alias("term_b")))))).alias("p"))
    return pairs.groupBy(F.col("p.term_a").alias("term_a"), F.col("p.term_b").alias("term_b")) \
        .agg(F.count(F.lit(1)).alias("artists"))


def similarity_unknown_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the similar-artist list found in neither the song table nor the term list."""
    song_info, terms, sim = _inputs(spark, data_dir)
    known = song_info.select("artist_id").unionByName(terms.select("artist_id")) \
        .filter(F.col("artist_id").isNotNull()).distinct()
    src = sim.groupBy("artist_id").agg(F.count(F.lit(1)).alias("as_source"))
    dst = sim.filter(F.col("similar_id").isNotNull()) \
        .groupBy(F.col("similar_id").alias("artist_id")).agg(F.count(F.lit(1)).alias("as_target"))
    both = src.join(dst, "artist_id", "full_outer")
    unknown = both.join(known, "artist_id", "left_anti")
    return unknown.select("artist_id",
                          F.coalesce("as_source", F.lit(0)).cast("long").alias("as_source"),
                          F.coalesce("as_target", F.lit(0)).cast("long").alias("as_target"))


def commonality_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the shared-term graph, named by their smallest artist id."""
    _, terms, sim = _inputs(spark, data_dir)
    w = g.weighted_pairs(terms, sim)
    comp = connected_components(w, "a", "b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("vertex").alias("artist_id"), F.col("component").alias("component_id"),
        F.col("component_size").cast("long"))


# ---------------------------------------------------------------------------------------
# Clustering on the graph

def _clustering(spark: SparkSession, data_dir: str, n: int = SEEDS, rounds: int = ROUNDS,
                until_repeat: bool = False, keep_rounds: bool = False,
                weight=g.shared_terms) -> g.GraphClustering:
    song_info, terms, sim = _inputs(spark, data_dir)
    scored = pop.scored_artists(song_info, sim)
    seeds = [r["artist_id"] for r in
             pop.top_artists(song_info, sim, n).select("artist_id").collect()]
    edges = g.commonality_graph(terms, sim, weight=weight)
    return g.cluster_graph(edges, scored.select("artist_id"), seeds, rounds, until_repeat, keep_rounds)


def graph_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final clusters after ten rounds: center_id, artist_id, weight."""
    return _clustering(spark, data_dir).assignment.select("center_id", "artist_id", "weight")


def graph_clusters_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final clusters where edges weigh the part of their terms that two artists share."""
    return _clustering(spark, data_dir, weight=g.shared_part).assignment.select("center_id", "artist_id", "weight")


def graph_cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the clusters of each round overlap with those of the round before, and which centres return."""
    kept = _clustering(spark, data_dir, keep_rounds=True).assignments
    rounds = reduce(DataFrame.unionByName, (a.select(F.lit(i).alias("round"), "artist_id", "center_id")
                                            for i, a in enumerate(kept, 1)))
    # at most 30 centres a round
    earlier = F.lag("round").over(Window.partitionBy("center_id").orderBy("round"))
    sizes = rounds.groupBy("round", "center_id").agg(F.count("artist_id").alias("members")) \
        .withColumn("last_round_as_center", earlier)
    before = rounds.select((F.col("round") + 1).alias("round"), "artist_id", F.col("center_id").alias("previous_center_id"))
    previous = sizes.select((F.col("round") + 1).alias("round"), F.col("center_id").alias("previous_center_id"),
                            F.col("members").alias("previous_members"))
    shared = rounds.join(before, ["round", "artist_id"]).groupBy("round", "previous_center_id", "center_id") \
        .agg(F.count("artist_id").alias("shared"))
    either = F.col("previous_members") + F.col("members") - F.col("shared")
    return shared.join(sizes, ["round", "center_id"]).join(previous, ["round", "previous_center_id"]) \
        .select("round", "previous_center_id", "center_id", "previous_members", "members", "shared",
                (F.col("shared") / either).alias("overlap"), "last_round_as_center")


def artist_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every artist's standing among those that list it as similar."""
    return links.pagerank(similar_artists(spark, data_dir))


def similar_artist_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten artists missing from each similar-artist list that its artists list."""
    return links.suggested_artists(similar_artists(spark, data_dir), artist_terms(spark, data_dir))


def artist_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per artist from the attributes on its song rows."""
    return directory.artist_directory(songs(spark, data_dir))


def nested_clusters(assignment: DataFrame) -> DataFrame:
    """One record per centre with its members sorted by artist_id, then weight."""
    return assignment.groupBy("center_id").agg(
        F.array_sort(F.collect_list(F.struct("artist_id", "weight"))).alias("members"),
        F.count(F.lit(1)).cast("int").alias("n_members"),
        F.sum("weight").cast("long").alias("weight_sum"))


def graph_clusters_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final clusters grouped into one record per centre."""
    return nested_clusters(_clustering(spark, data_dir).assignment)


def graph_first_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round one: each candidate's heaviest directly connected top-30 centre."""
    res = _clustering(spark, data_dir, rounds=1)
    return res.assignment.select("artist_id", "center_id", "weight")


def graph_next_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round one's clusters and the median member that becomes each next centre."""
    res = _clustering(spark, data_dir, rounds=1)
    return g.median_members(res.assignment)


def graph_cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and edge weights of each final cluster, and whether its centre sits elsewhere."""
    a = _clustering(spark, data_dir).assignment
    stats = a.groupBy("center_id").agg(
        F.count(F.lit(1)).alias("members"), F.sum("weight").cast("long").alias("weight_sum"),
        F.min("weight").cast("int").alias("min_weight"),
        F.max("weight").cast("int").alias("max_weight"))
    elsewhere = a.filter(F.col("center_id") != F.col("artist_id")) \
        .select(F.col("artist_id").alias("center_id"), F.lit(True).alias("e"))
    j = stats.join(elsewhere, "center_id", "left")
    return j.select("center_id", "members", "weight_sum", "min_weight", "max_weight",
                    F.coalesce("e", F.lit(False)).alias("center_elsewhere"))


def graph_cluster_terms(spark: SparkSession, data_dir: str, top: int = CLUSTER_TERMS) -> DataFrame:
    """The five terms most common among each final cluster's members."""
    a = _clustering(spark, data_dir).assignment
    at = artist_terms(spark, data_dir).filter(F.col("term").isNotNull()) \
        .select("artist_id", "term").distinct()
    counts = a.join(at, "artist_id").groupBy("center_id", "term") \
        .agg(F.count(F.lit(1)).alias("members"))
    rank = F.row_number().over(Window.partitionBy("center_id")
                               .orderBy(F.col("members").desc(), F.col("term")))
    return counts.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top) \
        .select("center_id", "rank", "term", "members")


def graph_center_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every round's starting centres until the centre set repeats (or round 200)."""
    res = _clustering(spark, data_dir, rounds=CYCLE_ROUND_LIMIT, until_repeat=True)
    last = res.rounds[-1].round
    rows = [(r.round, c, int(r.members.get(c, 0)),
             res.repeats_round if r.round == last else None)
            for r in res.rounds for c in r.centres]
    return spark.createDataFrame(rows, "round int, center_id string, members bigint, "
                                       "repeats_round int")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over views named like the tables)

_FAM = ("CASE WHEN regexp_full_match(regexp_replace(artist_familiarity, '^\\s+|\\s+$', '', 'g'), "
        "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST("
        "regexp_replace(artist_familiarity, '^\\s+|\\s+$', '', 'g') AS DOUBLE)) THEN CAST("
        "regexp_replace(artist_familiarity, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END")

_SCORED_CTE = f"""
s AS (SELECT artist_id, count(*) AS song_count, avg({_FAM}) AS mf
      FROM song_info WHERE artist_id IS NOT NULL GROUP BY artist_id),
m AS (SELECT artist_id, count(*) AS similar_count FROM artist_similarity
      WHERE similar_id IS NOT NULL GROUP BY artist_id),
p AS (SELECT s.artist_id, song_count, similar_count, mf,
             mf * CAST(song_count * similar_count AS DOUBLE) AS popularity
      FROM s JOIN m USING (artist_id) WHERE mf IS NOT NULL)"""

TOP_ARTISTS_SQL = f"""
WITH {_SCORED_CTE}
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, artist_id) AS INTEGER) AS rank,
       artist_id, popularity
FROM p ORDER BY popularity DESC, artist_id LIMIT 30
"""

ARTIST_POPULARITY_SQL = f"""
WITH {_SCORED_CTE}
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, artist_id) AS INTEGER) AS rank,
       artist_id, song_count, similar_count, mf AS mean_familiarity, popularity
FROM p
"""

ARTIST_STATS_SQL = f"""
WITH s AS (SELECT artist_id, count(*) AS song_rows, count({_FAM}) AS familiarity_rows,
                  avg({_FAM}) AS mean_familiarity
           FROM song_info WHERE artist_id IS NOT NULL GROUP BY artist_id),
m AS (SELECT artist_id, count(*) AS similar_rows, count(DISTINCT similar_id) AS distinct_similar
      FROM artist_similarity WHERE similar_id IS NOT NULL GROUP BY artist_id),
ids AS (SELECT artist_id FROM song_info WHERE artist_id IS NOT NULL
        UNION SELECT artist_id FROM artist_similarity WHERE artist_id IS NOT NULL)
SELECT ids.artist_id, coalesce(song_rows, 0) AS song_rows,
       coalesce(familiarity_rows, 0) AS familiarity_rows, mean_familiarity,
       coalesce(similar_rows, 0) AS similar_rows, coalesce(distinct_similar, 0) AS distinct_similar
FROM ids LEFT JOIN s USING (artist_id) LEFT JOIN m USING (artist_id)
"""

ARTIST_TERM_SETS_SQL = """
SELECT artist_id, list_sort(list(DISTINCT term)) AS terms,
       CAST(count(DISTINCT term) AS INTEGER) AS n_terms
FROM artist_term WHERE term IS NOT NULL GROUP BY artist_id
"""

_EDGES_CTE = """
ts AS (SELECT artist_id, list(DISTINCT term) AS terms FROM artist_term
       WHERE term IS NOT NULL GROUP BY artist_id),
pairs AS (SELECT DISTINCT artist_id AS a, similar_id AS b FROM artist_similarity
          WHERE similar_id IS NOT NULL),
w AS (SELECT a, b, CAST(len(list_intersect(x.terms, y.terms)) AS INTEGER) AS weight
      FROM pairs JOIN ts x ON x.artist_id = a JOIN ts y ON y.artist_id = b)"""

COMMONALITY_GRAPH_SQL = f"""
WITH {_EDGES_CTE}
SELECT a AS src, b AS dst, weight FROM w
UNION ALL SELECT b AS src, a AS dst, weight FROM w
"""

COMMONALITY_GRAPH_DISTINCT_SQL = f"""
WITH {_EDGES_CTE}
SELECT a AS src, b AS dst, weight FROM w
UNION SELECT b AS src, a AS dst, weight FROM w
"""

SIMILARITY_PAIRS_DISTINCT_SQL = """
WITH c AS (SELECT artist_id, similar_id, count(*) AS listed_rows FROM artist_similarity
           WHERE similar_id IS NOT NULL GROUP BY artist_id, similar_id)
SELECT c.artist_id, c.similar_id, c.listed_rows,
       EXISTS (SELECT 1 FROM c r WHERE r.artist_id = c.similar_id
               AND r.similar_id = c.artist_id) AS listed_both_ways,
       c.artist_id = c.similar_id AS self_loop
FROM c
"""

TERM_ARTIST_COUNTS_SQL = """
WITH tagged AS (SELECT DISTINCT artist_id, term FROM artist_term WHERE term IS NOT NULL),
r AS (SELECT artist_id, count(*) AS n FROM song_info WHERE artist_id IS NOT NULL GROUP BY 1)
SELECT term, count(*) AS artists, CAST(coalesce(sum(n), 0) AS BIGINT) AS song_rows
FROM tagged LEFT JOIN r USING (artist_id) GROUP BY term
"""

ARTIST_WEIGHTED_DEGREE_SQL = f"""
WITH {_EDGES_CTE},
e AS (SELECT a AS src, b AS dst, weight FROM w UNION SELECT b, a, weight FROM w)
SELECT src AS artist_id,
       count(*) FILTER (WHERE dst <> src) AS neighbours,
       CAST(coalesce(sum(weight) FILTER (WHERE dst <> src), 0) AS BIGINT) AS weight_sum,
       count(*) FILTER (WHERE dst <> src AND weight = 0) AS zero_edges,
       bool_or(dst = src) AS self_loop
FROM e GROUP BY src
"""

MUTUAL_SIMILARITY_PAIRS_SQL = """
WITH pairs AS (SELECT DISTINCT artist_id AS a, similar_id AS b FROM artist_similarity
               WHERE similar_id IS NOT NULL),
ts AS (SELECT artist_id, list(DISTINCT term) AS terms FROM artist_term
       WHERE term IS NOT NULL GROUP BY artist_id)
SELECT p.a AS artist_a, p.b AS artist_b,
       CAST(CASE WHEN x.terms IS NOT NULL AND y.terms IS NOT NULL
                 THEN len(list_intersect(x.terms, y.terms)) END AS INTEGER) AS shared_terms
FROM pairs p JOIN pairs q ON q.a = p.b AND q.b = p.a
LEFT JOIN ts x ON x.artist_id = p.a LEFT JOIN ts y ON y.artist_id = p.b
WHERE p.a < p.b
"""

SHARED_TERM_PAIR_COUNTS_SQL = """
WITH tagged AS (SELECT DISTINCT artist_id, term FROM artist_term WHERE term IS NOT NULL)
SELECT x.term AS term_a, y.term AS term_b, count(*) AS artists
FROM tagged x JOIN tagged y ON x.artist_id = y.artist_id AND x.term < y.term
GROUP BY x.term, y.term
"""

SIMILARITY_UNKNOWN_ARTISTS_SQL = """
WITH known AS (SELECT artist_id FROM song_info WHERE artist_id IS NOT NULL
               UNION SELECT artist_id FROM artist_term WHERE artist_id IS NOT NULL),
ids AS (SELECT artist_id AS id FROM artist_similarity WHERE artist_id IS NOT NULL
        UNION SELECT similar_id FROM artist_similarity WHERE similar_id IS NOT NULL)
SELECT id AS artist_id,
       (SELECT count(*) FROM artist_similarity s WHERE s.artist_id = id) AS as_source,
       (SELECT count(*) FROM artist_similarity s WHERE s.similar_id = id) AS as_target
FROM ids WHERE id NOT IN (SELECT artist_id FROM known)
"""

SONG_ID_CONFLICTS_SQL = """
SELECT song_id, count(DISTINCT track_id) AS tracks, count(*) AS rows,
       count(DISTINCT artist_id) AS artists
FROM song_info WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(DISTINCT track_id) >= 2
"""

TOP_ARTIST_TERMS_SQL = f"""
WITH {_SCORED_CTE},
top AS (SELECT CAST(row_number() OVER (ORDER BY popularity DESC, artist_id) AS INTEGER) AS rank,
               artist_id FROM p ORDER BY popularity DESC, artist_id LIMIT 30),
tagged AS (SELECT DISTINCT artist_id, term FROM artist_term WHERE term IS NOT NULL)
SELECT rank, top.artist_id, tagged.term FROM top LEFT JOIN tagged USING (artist_id)
"""

# Graph clustering: the centres of every round as a recursive query. A round's assignment
# takes each candidate's heaviest edge to a current centre (ties to the smaller centre id);
# the next centres are the members at index floor(n/2) in (weight, artist_id) order.

_ASSIGN = """
  SELECT artist_id, center_id, weight FROM (
    SELECT ce.src AS artist_id, ce.dst AS center_id, ce.weight,
           row_number() OVER (PARTITION BY ce.src ORDER BY ce.weight DESC, ce.dst) AS k
    FROM ce JOIN {centres} c ON c.center_id = ce.dst {where}) t
  WHERE k = 1"""

_MEDIANS = """
  SELECT center_id, n_members, artist_id AS next_center_id, weight AS next_weight FROM (
    SELECT *, row_number() OVER (PARTITION BY center_id ORDER BY weight, artist_id) - 1 AS pos,
           count(*) OVER (PARTITION BY center_id) AS n_members
    FROM ({assignment}) a) t
  WHERE pos = n_members // 2"""


def _graph_rounds_cte(n: int = SEEDS, rounds: int = ROUNDS) -> str:
    step = _MEDIANS.format(assignment=_ASSIGN.format(centres="centres", where=""))
    return f"""{_SCORED_CTE}, {_EDGES_CTE},
ce AS (SELECT * FROM (SELECT a AS src, b AS dst, weight FROM w
                      UNION ALL SELECT b AS src, a AS dst, weight FROM w) e
       WHERE src IN (SELECT artist_id FROM p)),
seeds AS (SELECT artist_id AS center_id FROM p ORDER BY popularity DESC, artist_id LIMIT {n}),
centres(r, center_id) AS (
  SELECT 1, center_id FROM seeds
  UNION ALL
  SELECT DISTINCT r + 1, next_center_id
  FROM (SELECT (SELECT max(r) FROM centres) AS r, * FROM ({step}) s) t
  WHERE r < {rounds}
)"""


def _round_assignment(r: int) -> str:
    return _ASSIGN.format(centres="centres", where=f"AND c.r = {r}")


GRAPH_FIRST_ASSIGNMENT_SQL = f"""
WITH RECURSIVE {_graph_rounds_cte()}
{_round_assignment(1)}
"""

GRAPH_NEXT_CENTERS_SQL = f"""
WITH RECURSIVE {_graph_rounds_cte()}
{_MEDIANS.format(assignment=_round_assignment(1))}
"""

GRAPH_CLUSTERS_SQL = f"""
WITH RECURSIVE {_graph_rounds_cte()},
asg AS ({_round_assignment(ROUNDS)})
SELECT center_id, artist_id, weight FROM asg
"""

GRAPH_CLUSTER_STATS_SQL = f"""
WITH RECURSIVE {_graph_rounds_cte()},
asg AS ({_round_assignment(ROUNDS)})
SELECT center_id, count(*) AS members, CAST(sum(weight) AS BIGINT) AS weight_sum,
       min(weight) AS min_weight, max(weight) AS max_weight,
       center_id IN (SELECT artist_id FROM asg a2 WHERE a2.center_id <> a2.artist_id)
           AS center_elsewhere
FROM asg GROUP BY center_id
"""

# Connected components by min-label propagation, one row set per round, until no label moves.
COMMONALITY_COMPONENTS_SQL = f"""
WITH RECURSIVE {_EDGES_CTE},
e AS (SELECT a AS u, b AS v FROM w UNION SELECT b AS u, a AS v FROM w),
lab(it, v, l, moved) AS (
  SELECT 0, u, u, true FROM (SELECT DISTINCT u FROM e)
  UNION ALL
  SELECT it, v, nl, bool_or(nl <> l) OVER () FROM (
    SELECT a.it + 1 AS it, a.v, a.l, least(a.l, min(b.l)) AS nl
    FROM lab a JOIN e ON e.u = a.v JOIN lab b ON b.v = e.v
    WHERE a.moved
    GROUP BY a.it, a.v, a.l) t
),
fin AS (SELECT v, l FROM lab WHERE it = (SELECT max(it) FROM lab))
SELECT v AS artist_id, l AS component_id, count(*) OVER (PARTITION BY l) AS component_size
FROM fin
"""

GRAPH_CLUSTER_TERMS_SQL = f"""
WITH RECURSIVE {_graph_rounds_cte()},
asg AS ({_round_assignment(ROUNDS)}),
held AS (SELECT DISTINCT artist_id, term FROM artist_term WHERE term IS NOT NULL),
counts AS (SELECT center_id, term, count(*) AS members
           FROM asg JOIN held USING (artist_id) GROUP BY center_id, term),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY center_id
                                             ORDER BY members DESC, term) AS INTEGER) AS rank
           FROM counts)
SELECT center_id, rank, term, members FROM ranked WHERE rank <= {CLUSTER_TERMS}
"""


def _center_cycle_sql(limit: int = CYCLE_ROUND_LIMIT) -> str:
    """Every round's starting centres until the set repeats; each row carries the sorted
    centre sets of the earlier rounds (``hist``) and of its own round (``cur``)."""
    step = _MEDIANS.format(assignment=_ASSIGN.format(centres="st", where=""))
    return f"""
WITH RECURSIVE {_SCORED_CTE}, {_EDGES_CTE},
ce AS (SELECT * FROM (SELECT a AS src, b AS dst, weight FROM w
                      UNION ALL SELECT b AS src, a AS dst, weight FROM w) e
       WHERE src IN (SELECT artist_id FROM p)),
seeds AS (SELECT artist_id AS center_id FROM p ORDER BY popularity DESC, artist_id
          LIMIT {SEEDS}),
st(r, center_id, cur, hist) AS (
  SELECT 1, center_id, (SELECT list(center_id ORDER BY center_id) FROM seeds),
         CAST([] AS VARCHAR[][]) FROM seeds
  UNION ALL
  SELECT r + 1, nid, list(nid ORDER BY nid) OVER (), list_append(hist, prev_cur)
  FROM (SELECT DISTINCT s.r, s.hist, s.cur AS prev_cur, m.next_center_id AS nid
        FROM ({step}) m, (SELECT DISTINCT r, hist, cur FROM st) s) t
  WHERE r < {limit} AND NOT list_contains(hist, prev_cur)
),
members AS (
  SELECT r, center_id, count(*) AS n FROM (
    SELECT st.r, ce.src, ce.dst AS center_id,
           row_number() OVER (PARTITION BY st.r, ce.src ORDER BY ce.weight DESC, ce.dst) AS k
    FROM ce JOIN st ON st.center_id = ce.dst) t
  WHERE k = 1 GROUP BY r, center_id
),
last AS (SELECT max(r) AS last_round FROM st)
SELECT CAST(st.r AS INTEGER) AS round, st.center_id, coalesce(m.n, 0) AS members,
       CASE WHEN st.r = last.last_round AND list_contains(st.hist, st.cur)
            THEN CAST(list_position(st.hist, st.cur) AS INTEGER) END AS repeats_round
FROM st CROSS JOIN last
LEFT JOIN members m ON m.r = st.r AND m.center_id = st.center_id
"""


GRAPH_CENTER_CYCLE_SQL = _center_cycle_sql()

SIMILAR_ARTIST_SUGGESTIONS_SQL = """
WITH l AS (SELECT DISTINCT artist_id AS a, similar_id AS b FROM artist_similarity WHERE artist_id != similar_id),
t AS (SELECT DISTINCT artist_id, term FROM artist_term WHERE term IS NOT NULL),
c AS (SELECT x.a, y.b AS c, count(*) AS via FROM l x JOIN l y ON x.b = y.a
      WHERE x.a != y.b AND (x.a, y.b) NOT IN (SELECT (a, b) FROM l) GROUP BY ALL),
w AS (SELECT c.a, c.c, any_value(via) AS via, count(u.term) AS shared FROM c
      LEFT JOIN t ON t.artist_id = c.a LEFT JOIN t u ON u.artist_id = c.c AND u.term = t.term GROUP BY ALL)
SELECT a AS artist_id, row_number() OVER (PARTITION BY a ORDER BY via DESC, shared DESC, c) AS rank,
       c AS suggested_id, via, shared AS shared_terms FROM w QUALIFY rank <= 10
"""
