"""Running totals within keys of any size.

A window over a key that holds a third of all rows would run in one task. Rows are spread over
``BUCKETS`` hash buckets of each key instead: buckets are totalled first (combined before the
shuffle), their totals give every bucket its start, and a window within the bucket does the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096


def running_total(df: DataFrame, keys: list[str], order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``keys`` that come before.

    Rows come in order of a hash of the ``order`` columns, so in a fixed but random order. Null
    keys are equal. Columns ``_place``, ``_before`` and ``_within`` must be free.
    """
    # as one struct, the keys compare null to null and rows are shuffled once for the window and the join
    place = F.struct(*keys, F.pmod(F.xxhash64(*order), F.lit(BUCKETS)).cast("int").alias("_bucket"))
    rows = df.withColumn("_place", place)
    sums = rows.groupBy("_place").agg(F.sum(value).alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy(*(F.col("_place")[k] for k in keys)).orderBy(F.col("_place")["_bucket"])
                                .rowsBetween(Window.unboundedPreceding, -1))
    starts = sums.select("_place", F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.sum(value).over(Window.partitionBy("_place").orderBy(F.xxhash64(*order), *order)
                               .rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("_within", F.coalesce(within, F.lit(0))).join(starts, "_place") \
        .withColumn(out, F.col("_before") + F.col("_within")).drop("_place", "_before", "_within")
