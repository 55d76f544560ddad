"""Ranks over a total order without moving every row into one task.

A window with an ``orderBy`` and no ``partitionBy`` sends all rows to a single task. Instead
the rows are range-partitioned on the sort key (Spark samples the key to pick balanced
bounds, and a key with many equal values is still split because the order is total), sorted
inside each partition, and written to the checkpoint folder so that every later step sees
exactly the same partitions. The driver then receives one count per partition, turns them
into offsets, and each row's rank is its partition's offset plus its place in the
partition, both read from ``monotonically_increasing_id`` (partition id in the upper bits,
row index in the lower 33 bits).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunegraph.session import require_checkpoint_root, written

_ROW_BITS = 33


def _target_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    try:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        n = 200
    return max(1, n)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` (1-based, bigint) by a total ``order`` of the rows.

    ``order`` must break every tie (end it with a unique column) so the ranks are
    deterministic.
    """
    spark = df.sparkSession
    require_checkpoint_root(spark)
    n = partitions or _target_partitions(df)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    counts = ordered.groupBy(F.spark_partition_id().alias("p")).count().collect()
    sizes = {r["p"]: r["count"] for r in counts}
    offsets, acc = {}, 0
    for p in sorted(sizes):
        offsets[p] = acc
        acc += sizes[p]
    if not offsets:
        return ordered.withColumn(rank_col, F.lit(None).cast("long"))
    offset_of = F.element_at(
        F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]),
        F.shiftright(mid, _ROW_BITS).cast("int"))
    local = mid.bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return ordered.withColumn(rank_col, (offset_of + local + 1).cast("long"))


def numbered_links(links: DataFrame, start: str, end: str, names: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """id, number (from 1, by id) of all that ``links`` join, and the links with numbers in place of ids.

    Links that are shuffled again and again take a fraction of the space that way, the more so as they
    are sorted by ``start``. ``names`` (id) are all ids, where some may be without a link.
    """
    names = links.select(F.explode(F.array(start, end)).alias("id")).distinct() if names is None else names
    ids = written(global_rank(names, [F.col("id")], "number").select("id", F.col("number").cast("int")), "numbers")
    numbered = links.join(ids.toDF(start, "_start"), start).join(ids.toDF(end, "_end"), end) \
        .select(F.col("_start").alias(start), F.col("_end").alias(end))
    return ids, written(numbered.repartition(start).sortWithinPartitions(start, end), "numbered-links")
