"""Texts that are one typing slip apart, found without comparing all with all.

Two texts of one length are a replaced character apart if they are equal once the character at one
place is left out of both. Otherwise the longer one without some character is the shorter one. So
every text is looked up by itself and by what is left without each of its characters. Only hashes
and numbers are shuffled for that. Texts that meet are compared in full, and nearly all do match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_slip_apart(texts: DataFrame) -> DataFrame:
    """a, b: the ids of texts that one inserted, deleted or replaced character turns into each other.

    ``texts`` (id, text) holds different texts without nulls, under ids that stay the same in every
    scan. The text of ``a`` is the smaller one by code point.
    """
    place = F.explode(F.sequence(F.lit(1), F.length("text"))).alias("place")
    rest = F.concat(F.expr("substring(text, 1, place - 1)"), F.expr("substring(text, place + 1)"))
    without = texts.filter("text != ''").select("id", "text", place).select("id", "place", F.xxhash64(rest).alias("rest"))
    replaced = without.toDF("a", "place", "rest").join(without.toDF("b", "place", "rest"), ["place", "rest"]).filter("a < b")
    longer = without.select(F.col("id").alias("a"), "rest").distinct() \
        .join(texts.select(F.col("id").alias("b"), F.xxhash64("text").alias("rest")), "rest")
    met = replaced.select("a", "b").unionByName(longer.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))).distinct()
    full = met.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b") \
        .filter(F.levenshtein("text_a", "text_b", 1) == 1)
    in_order = F.col("text_a") < F.col("text_b")
    return full.select(F.when(in_order, F.col("a")).otherwise(F.col("b")).alias("a"),
                       F.when(in_order, F.col("b")).otherwise(F.col("a")).alias("b"))
