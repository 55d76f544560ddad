"""Running aggregates over a total order without a single-task window.

A window ordered over the whole table (no ``partitionBy``) runs in one task. Here the order
key is cut into ranges at approximate quantiles; each range runs its own ordered window, the
driver receives one maximum per range and turns them into a prefix, and a broadcast join of
that ``B``-row prefix completes every row's value. ``B`` is chosen from the row count.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 2_000_000


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
               rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows with a smaller ``order_col``.

    ``order_col`` must be unique and numeric. Rows with no earlier row get null.
    """
    spark = df.sparkSession
    n = df.count()
    buckets = max(1, math.ceil(n / rows_per_range))
    splits = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        splits = sorted(set(df.approxQuantile(order_col, probs, 0.25 / buckets)))
    ranged = df.withColumn("_order", F.col(order_col).cast("double"))
    if splits:
        b = Bucketizer(splits=[-math.inf] + [float(s) for s in splits] + [math.inf],
                       inputCol="_order", outputCol="_range")
        ranged = b.transform(ranged).withColumn("_range", F.col("_range").cast("int"))
    else:
        ranged = ranged.withColumn("_range", F.lit(0))
    local = F.max(value_col).over(Window.partitionBy("_range").orderBy(order_col)
                                  .rowsBetween(Window.unboundedPreceding, -1))
    ranged = ranged.withColumn("_local", local)
    tops = ranged.groupBy("_range").agg(F.max(value_col).alias("m")).collect()
    prefix, acc = [], None
    for r in sorted(tops, key=lambda r: r["_range"]):
        prefix.append((r["_range"], acc))
        m = r["m"]
        acc = m if acc is None or (m is not None and m > acc) else acc
    vtype = dict(df.dtypes)[value_col]
    pdf = spark.createDataFrame(prefix, f"_range int, _before {vtype}")
    j = ranged.join(F.broadcast(pdf), "_range", "left")
    best = F.greatest(F.col("_local"), F.col("_before"))
    return j.withColumn(out_col, best).drop("_order", "_range", "_local", "_before")
