"""Duplicate handling on any table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row that is smallest in ``order`` (then in the
    remaining columns).  A grouped min over a struct, so it combines map-side
    and a hot key never travels whole."""
    rest = [c for c in df.columns if c not in keys]
    ranked = [c for c in order] + [c for c in rest if c not in order]
    return (df.groupBy(*keys).agg(F.min(F.struct(*ranked)).alias("_first"))
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest]))


def drop_all_duplicates(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose values in ``columns`` occur exactly once; every copy of a
    repeated row is dropped.  Nulls compare equal to nulls."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
            .where(F.col("_copies") == 1).select(*columns))
