"""Exact row numbering and top-n selection that scale with the data.

``row_number().over(Window.partitionBy(g).orderBy(k))`` sends each group whole
to one task, so a day with a third of all rows would be ranked by one core.
``number_rows`` instead sorts globally (range partitioning with sampled
boundaries spreads even a single huge group over many tasks), tags each row
with its position inside its sorted block, and adds the number of rows of the
same group in earlier blocks.  The per-block counts are tiny: at most one row
per (block, group), i.e. partitions plus groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed

_BLOCK_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def number_rows(df: DataFrame, partition_cols: list[str], order_cols: list[Column],
                name: str = "row_number") -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group of ``partition_cols`` in the
    order of ``order_cols`` (which should make the order total)."""
    sort_keys = [F.col(c).asc_nulls_first() for c in partition_cols] + list(order_cols)
    tagged = checkpointed(df.orderBy(*sort_keys)
                          .withColumn("_seq", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_blk", F.shiftright("_seq", _BLOCK_BITS))
    blocks = (tagged.groupBy("_blk", *partition_cols)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")))
    earlier = Window.partitionBy(*partition_cols).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    b = blocks.alias("b")
    t = tagged.alias("t")
    cond = reduce(lambda a, c: a & c,
                  [F.col(f"t.{c}").eqNullSafe(F.col(f"b.{c}"))
                   for c in ["_blk", *partition_cols]])
    joined = t.join(b, cond)
    rank = (F.col("b._before") + F.col("t._seq") - F.col("b._first") + 1).cast("bigint")
    return joined.select("t.*", rank.alias(name)).drop("_seq", "_blk")


def top_n(df: DataFrame, partition_cols: list[str], order_cols: list[Column],
          n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group, numbered 1..n.

    A row_number filter lets Spark keep only the top ``n`` per group inside
    each task before the shuffle, so no group travels whole.
    """
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return (df.withColumn(name, F.row_number().over(w).cast("bigint"))
            .where(F.col(name) <= n))
