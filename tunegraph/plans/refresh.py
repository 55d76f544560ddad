"""Bringing the catalogue up to date with delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.operators.popularity import artist_popularity
from tunegraph.plans.deliveries import merge_deliveries
from tunegraph.session import scratch_path
from tunegraph.sources import landing as ld
from tunegraph.sources.tables import artist_terms, landed_lines, similar_artists, songs
from tunegraph.sources.versions import current, replace


def with_new_pairs(table: DataFrame, delivered: DataFrame) -> DataFrame:
    """All rows of ``table``, and once each delivered pair without nulls that it lacks."""
    pairs = delivered.select(*table.columns).dropna().distinct()
    return table.unionByName(pairs.join(table.distinct(), table.columns, "left_anti"))


def refresh_catalogue(song_info: DataFrame, terms: DataFrame, similar: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Apply all ``lines`` delivered so far to the tables under ``root`` and compare artist ranks.

    The first run starts from the given tables, later ones from those that the last one left. Bad
    lines go to the table ``quarantine``. Each table is replaced in one step, and a delivery that
    is already in it changes nothing, so a run that was stopped is simply started again.
    """
    spark = lines.sparkSession
    old = {name: table if (kept := current(spark, f"{root}/{name}")) is None else kept for name, table in
           (("song_info", song_info), ("artist_term", terms), ("artist_similarity", similar))}
    replace(ld.quarantined(lines), f"{root}/quarantine")
    new = {"song_info": merge_deliveries(old["song_info"], lines),
           "artist_term": with_new_pairs(old["artist_term"], ld.parse_artist_term_lines(lines)),
           "artist_similarity": with_new_pairs(old["artist_similarity"], ld.parse_similarity_lines(lines))}
    new = {name: replace(table, f"{root}/{name}") for name, table in new.items()}
    before, after = (artist_popularity(t["song_info"], t["artist_similarity"]).select(
        "artist_id", F.col("rank").alias(f"{age}_rank"), F.col("popularity").alias(f"{age}_popularity"))
        for age, t in (("old", old), ("new", new)))
    return before.join(after, "artist_id", "full_outer") \
        .select("artist_id", "old_rank", "new_rank", "old_popularity", "new_popularity")


def catalogue_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """How artists' ranks move when all landed deliveries are applied to a new copy of the catalogue."""
    return refresh_catalogue(songs(spark, data_dir), artist_terms(spark, data_dir), similar_artists(spark, data_dir),
                             landed_lines(spark, data_dir), scratch_path(spark, "catalogue"))
