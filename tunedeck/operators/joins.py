"""Joins that stay balanced when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_HEAVY_KEYS = 64


def heavy_keys(rows: DataFrame, key: str, min_rows: int = 100_000) -> list:
    """Keys that each hold at least 1/64 of ``rows``, so at most 64 of them.

    Counts are combined inside each task before the shuffle.  Tables below
    ``min_rows`` fit any task and have no heavy keys.  Runs a job: pass a
    materialised table.
    """
    total = rows.count()
    if total < min_rows:
        return []
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    heavy = counts.where(F.col("_n") >= total / MAX_HEAVY_KEYS).select(key).collect()
    return [r[0] for r in heavy]


def lookup_join(rows: DataFrame, table: DataFrame, key: str, heavy: list,
                how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``table``, which holds one row per ``key``.

    Rows of the ``heavy`` keys stay where they are and meet a broadcast of the
    at most 64 table rows they need; all other rows are shuffled by key.
    """
    if not heavy:
        return rows.join(table, key, how)
    is_heavy: Column = F.coalesce(F.col(key).isin(heavy), F.lit(False))
    light = rows.where(~is_heavy).join(table, key, how)
    hot = rows.where(is_heavy).join(F.broadcast(table.where(F.col(key).isin(heavy))), key, how)
    return light.unionByName(hot)
