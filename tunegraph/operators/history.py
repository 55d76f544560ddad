"""Each row with the one before it, for keys of any size.

A window over one key's rows runs in one task, which a much-repeated key would overload. Rows are
ranked over the whole table instead and cut into blocks of equal size. The last row of a block
also goes to the next one, so that every row finds its predecessor inside its block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.operators.ranking import global_rank

BLOCK_ROWS = 100_000


def with_previous(rows: DataFrame, key: str, order: list[Column], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``row`` and ``previous``, structs of a row and the one before it with the same ``key``.

    ``order`` sorts the rows of one key and must tell them all apart. ``previous`` is null for a
    key's first row. Null keys are equal.
    """
    ranked = global_rank(rows, [F.asc_nulls_first(key), *order], "_rank") \
        .select(F.struct(*rows.columns).alias("row"), F.col("_rank").alias("rank"))
    own = F.floor((F.col("rank") - 1) / block_rows)
    blocks = F.when(F.col("rank") % block_rows == 0, F.array(own, own + 1)).otherwise(F.array(own))
    before = F.lag("row").over(Window.partitionBy("block").orderBy("rank"))
    return ranked.withColumn("block", F.explode(blocks)).withColumn("before", before).filter(F.col("block") == own) \
        .select("row", F.when(F.col(f"before.{key}").eqNullSafe(F.col(f"row.{key}")), F.col("before")).alias("previous"))
