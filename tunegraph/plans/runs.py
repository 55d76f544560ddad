"""End-to-end batch jobs over the catalogue's text files.

Each job reads ``;``-delimited files by their positional schema (dropping every header line),
runs its analyses, writes every output under ``output_dir`` (an existing path is an error),
and returns the union of what it wrote as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.operators import graph as g
from tunegraph.operators import popularity as pop
from tunegraph.plans import song_agglomerative as sa
from tunegraph.plans import song_kmeans as sk
from tunegraph.plans.artist_graph import nested_clusters
from tunegraph.session import written
from tunegraph.sources import sinks
from tunegraph.sources.tables import NUMERIC_FEATURES
from tunegraph.sources.text import read_artist_terms, read_similar_artists, read_songs


def song_kmeans_run(spark: SparkSession, songs_path: str, output_dir: str,
                    iterations: int = sk.ITERATIONS) -> DataFrame:
    """The five song k-means analyses; writes ``<output_dir>/<analysis>`` per labelling.

    Returns analysis, song_id, x, y (null in 1-D), cluster for every analysed row.
    """
    song_info = written(read_songs(spark, songs_path).select("song_id", *NUMERIC_FEATURES), "song-fields")
    out = []
    for name in sk.ANALYSES:
        res = sk.run_analysis(song_info, name, iterations)
        labels = res.labels.select("song_id", *res.features, "cluster")
        sinks.write_assignments(labels, f"{output_dir.rstrip('/')}/{name}")
        f = res.features
        y = F.col(f[1]) if len(f) > 1 else F.lit(None).cast("double")
        out.append(res.labels.select(F.lit(name).alias("analysis"), "song_id",
                                     F.col(f[0]).alias("x"), y.alias("y"), "cluster"))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


def song_agglomerative_run(spark: SparkSession, songs_path: str, output_dir: str,
                           k: int = sa.K) -> DataFrame:
    """The four bottom-up analyses; writes one directory per analysis and cluster.

    Returns analysis, artist_id, value, cluster for every analysed row.
    """
    # the lines are split once, not for every pass of every analysis
    song_info = written(read_songs(spark, songs_path).select("artist_id", *sa.ANALYSES.values()), "song-fields")
    out = []
    for name, field in sa.ANALYSES.items():
        labelled, _, _ = sa.clustered(song_info, field, k)
        rows = labelled.select("artist_id", F.col(field).alias("value"), "cluster")
        sinks.write_by_cluster(rows, f"{output_dir.rstrip('/')}/{name}")
        out.append(rows.select(F.lit(name).alias("analysis"), "artist_id", "value", "cluster"))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


def artist_graph_run(spark: SparkSession, songs_path: str, terms_path: str,
                     similar_path: str, output_dir: str, n: int = 30,
                     rounds: int = 10) -> DataFrame:
    """Popularity, the shared-term graph and its clustering.

    Writes ``top_artists`` (rank, artist_id, popularity) and ``clusters`` (one JSON record
    per centre) under ``output_dir`` and returns the flat clusters: center_id, artist_id,
    weight.
    """
    song_info = read_songs(spark, songs_path)
    terms = read_artist_terms(spark, terms_path)
    sim = read_similar_artists(spark, similar_path)
    top = pop.top_artists(song_info, sim, n)
    sinks.write_assignments(top, f"{output_dir.rstrip('/')}/top_artists", single_file=True)
    seeds = [r["artist_id"] for r in top.select("artist_id").collect()]
    scored = pop.scored_artists(song_info, sim).select("artist_id")
    edges = g.commonality_graph(terms, sim)
    res = g.cluster_graph(edges, scored, seeds, rounds)
    flat = res.assignment.select("center_id", "artist_id", "weight")
    sinks.write_graph_clusters(nested_clusters(flat), f"{output_dir.rstrip('/')}/clusters")
    return flat
