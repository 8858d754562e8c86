"""Table audits: primary-key violations and dangling links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, keys: list[str], label: str) -> DataFrame:
    """One row: ``rows``, ``null_keys`` (rows with any null key column) and
    ``repeated_keys`` (rows beyond the first per key value)."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = (df.select(*keys).groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.max(any_null).alias("_null")))
    return per_key.agg(
        F.lit(label).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("repeated_keys"))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
            label: str) -> DataFrame:
    """One row: how many ``child`` rows have a ``column`` value missing from
    ``parent``.  A null never matches."""
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    missing = child.select(column).join(keys, column, "left_anti")
    return missing.agg(F.lit(label).alias("check_name"),
                       F.count(F.lit(1)).cast("bigint").alias("orphans"))
