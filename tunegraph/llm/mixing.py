"""Mixing sources to target weights that change over training.

Each source has a schedule: weights at points in training time from 0 to 1, straight lines
between them. The integral of a schedule is the source's share of the mix. A source that would
need more than ``most_repeats`` times its size gets that, and the others share what is left by
weight, until none needs more.

A source's documents lie in random order on a line, one after another, as often as needed. A
document's place on it is the demand that must have built up before its turn comes; inverting
the integrated schedule turns that into its training position. Sorting all documents by position
gives the training order.

Only built-in functions are used. The driver sees sums over sources, never rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.llm.running import running_total
from tunegraph.session import written


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _integrated(schedule: DataFrame) -> DataFrame:
    """source, weight (the integral), and the lines of its schedule with the demand before each."""
    by_time = Window.partitionBy("source").orderBy("at")
    lines = schedule.select("source", F.col("at").cast("double").alias("at"), F.col("weight").cast("double").alias("w")) \
        .withColumns({"to": F.lead("at").over(by_time), "v": F.lead("w").over(by_time)}).dropna(subset=["to"]) \
        .withColumn("area", (F.col("to") - F.col("at")) * (F.col("w") + F.col("v")) / 2) \
        .withColumn("done", F.sum("area").over(by_time.rowsBetween(Window.unboundedPreceding, 0)) - F.col("area"))
    return lines.groupBy("source").agg(F.sum("area").alias("weight"),
                                       F.sort_array(F.collect_list(F.struct("at", "to", "w", "v", "area", "done")))
                                       .alias("lines"))


def _position(lines: Column, demand: Column) -> Column:
    """The training time by which a schedule has asked for ``demand``."""
    line = F.coalesce(F.try_element_at(F.filter(lines, lambda s: s["done"] + s["area"] > demand), F.lit(1)),
                      F.element_at(lines, -1))
    rest = F.greatest(demand - line["done"], F.lit(0.0))
    slope = (line["v"] - line["w"]) / (line["to"] - line["at"])
    speed = line["w"] + F.sqrt(F.greatest(line["w"] * line["w"] + 2 * slope * rest, F.lit(0.0)))
    return F.least(line["at"] + F.coalesce(F.try_divide(2 * rest, speed), F.lit(0.0)), line["to"])


def source_targets(sizes: DataFrame, schedule: DataFrame, share: float, most_repeats: int) -> DataFrame:
    """source, source_size, target, weight, lines; ``sizes`` has source and size.

    The targets sum to ``share`` times all sizes, or to what the limits on repeats allow. A
    source without a schedule has weight 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = _integrated(schedule).withColumnRenamed("source", "_source")
    most = F.col("source_size") * most_repeats
    sources = written(totals.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
                      .withColumn("weight", F.coalesce("weight", F.lit(0.0))), "sources")
    whole = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    rate, last = 0.0, -1.0
    while rate > last:
        full = F.lit(rate) * F.col("weight") >= most
        fixed, open_weight = sources.agg(F.sum(F.when(full, most).otherwise(0)),
                                         F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        rate, last = (whole - fixed) / open_weight if open_weight else float("inf"), rate
    return sources.withColumn("target", F.when(F.col("weight") > 0, F.least(most.cast("double"), F.lit(rate) * F.col("weight")))
                              .otherwise(0.0))


def mix(docs: DataFrame, schedule: DataFrame, share: float = 1.5, most_repeats: int = 2, cut: bool = True,
        id_col: str = "doc_id") -> DataFrame:
    """Every row with its source's ``source_size`` and ``target``, and its ``turns`` in the mix.

    ``docs`` has columns ``source`` and ``size`` besides any others, of which those named like a
    result are replaced; ``schedule`` has source, at and weight. ``turns`` holds a training position and a number of words for each time that the
    mix takes the document: none, or up to ``most_repeats``. With ``cut`` the last document of a
    source is taken up to the word where its target is met; else documents are taken whole and the
    target is met to within half a document. A null size counts as 0, a null source is a source.
    """
    results = ("source", "size", "source_size", "target", "turns")
    rows = docs.select(F.col(id_col).alias("id"), "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                       F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in results)).alias("row"))
    targets = source_targets(rows.select("source", "size"), schedule, share, most_repeats)
    ordered = running_total(rows, ["source"], ["id", "size"], "size", "_from")
    joined = ordered.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))

    def turn(k: Column) -> Column:
        start = F.col("_from") + k * F.col("source_size")
        left = F.col("target") - start
        words = F.least(F.col("size"), F.greatest(F.round(left), F.lit(0)).cast("long")) if cut else \
            F.when(left > F.col("size") / 2, F.col("size")).otherwise(F.lit(0).cast("long"))
        share_before = F.coalesce(F.try_divide(start * F.col("weight"), F.col("target")), F.lit(0.0))
        return F.struct(_position(F.col("lines"), share_before).alias("position"), words.alias("words"))

    turns = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), turn), lambda t: t["words"] > 0)
    return joined.select("row.*", *results[:-1], turns.alias("turns"))


def in_training_order(mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """A row for each ``turn`` of ``mixed``, sorted by its ``position`` over all partitions."""
    turns = mixed.withColumn("turn", F.explode("turns")).drop("turns") \
        .withColumn("position", F.col("turn.position"))
    return turns.repartitionByRange(F.col("position"), F.col(id_col)).sortWithinPartitions("position", id_col)
