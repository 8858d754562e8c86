"""Idempotent micro-batch sinks.

``write_changes`` keeps, per micro-batch, the rows that batch produced in a
``batch_id`` partition that a re-run of the same batch overwrites.  ``upsert``
keeps a keyed table as such a log, in which the latest row of a key counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..sources.catalog_store import path_exists

#: Micro-batches after which a keyed table's log is folded to one row per key.
FOLD_EVERY = 100


def write_changes(changes: DataFrame, path: str, batch_id: int) -> None:
    (changes.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def upsert(rows: DataFrame, path: str, keys: list[str], batch_id: int) -> None:
    """Update a keyed table: rows replace stored rows with the same key, other
    rows stay.  A micro-batch has at most one row per key.

    Only the given rows are written, so the cost follows the change, and a
    stop half-way leaves all stored rows as they were.  Every ``FOLD_EVERY``
    micro-batches the table is also written as one row per key, from where
    readers start.
    """
    write_changes(rows, f"{path}/changes", batch_id)
    if (batch_id + 1) % FOLD_EVERY == 0:
        (read_table(rows.sparkSession, path, rows.schema, keys, before=batch_id)
         .write.mode("overwrite").parquet(f"{path}/folded/{batch_id}"))


def _folds(spark: SparkSession, path: str) -> list[int]:
    """Micro-batches at which the table was completely folded."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/folded/*/_SUCCESS")
    fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [int(f.getPath().getParent().getName()) for f in fs.globStatus(done) or []]


def read_table(spark: SparkSession, path: str, schema: StructType, keys: list[str],
               before: int | None = None) -> DataFrame:
    """The current rows of an upserted table (empty when never written),
    read from its last fold, or its last one ``before`` a micro-batch."""
    if not path_exists(spark, f"{path}/changes"):
        return spark.createDataFrame([], schema)
    fold = max((n for n in _folds(spark, path) if before is None or n < before), default=-1)
    logged = StructType([*schema.fields, StructField("batch_id", LongType())])
    rows = spark.read.schema(logged).parquet(f"{path}/changes").where(F.col("batch_id") > fold)
    if fold >= 0:
        rows = rows.unionByName(spark.read.schema(schema).parquet(f"{path}/folded/{fold}")
                                .withColumn("batch_id", F.lit(fold).cast("long")))
    values = [c for c in schema.fieldNames() if c not in keys]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_latest"))
            .select(*keys, "_latest.*").select(*schema.fieldNames()))
