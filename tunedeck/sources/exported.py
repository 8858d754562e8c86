"""An existing catalog's tables, exported from a database to files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..schemas import CATALOG_COLUMNS


def read_exported(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seven catalog tables below ``root``: a folder for each, with one
    JSON object per row and dates as text, YYYY-MM-DD.

    Null and empty text stay distinct.  A row that can't be parsed, or a date
    that is none, fails.
    """
    def read(table: str) -> DataFrame:
        schema = CATALOG_COLUMNS[table]
        texts = StructType([StructField(f.name, StringType() if f.dataType.typeName() == "date" else f.dataType)
                            for f in schema])
        rows = spark.read.schema(texts).json(f"{root.rstrip('/')}/{table}", mode="FAILFAST")
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema])
    return {table: read(table) for table in CATALOG_COLUMNS}
