"""Readers for the landed inputs, always with fixed schemas.

Landed data is either Parquet (one file or folder per table below a root) or
JSON Lines folders.  A fixed schema means no inference pass over the data and
a stable plan whatever a given day's files contain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .. import schemas

LANDED_SCHEMAS = {
    "release_feed": schemas.RELEASE_FEED,
    "track_pages": schemas.TRACK_PAGES,
    "artist_profiles": schemas.ARTIST_PROFILES,
    "genre_lookups": schemas.GENRE_LOOKUPS,
    "recipients": schemas.RECIPIENTS,
}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of a landed table below ``root``."""
    return f"{root.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{root.rstrip('/')}/{name}"


def read_landed_table(spark: SparkSession, root: str, name: str,
                      fmt: str = "parquet") -> DataFrame:
    """Read one landed table with its fixed schema; a missing table or a
    broken JSON line fails."""
    reader = spark.read.schema(LANDED_SCHEMAS[name])
    path = table_path(root, name, fmt)
    return reader.parquet(path) if fmt == "parquet" else reader.json(path, mode="FAILFAST")


def read_release_feed(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return read_landed_table(spark, root, "release_feed", fmt)


def read_track_pages(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return read_landed_table(spark, root, "track_pages", fmt)


def read_artist_profiles(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return read_landed_table(spark, root, "artist_profiles", fmt)


def read_genre_lookups(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Genres looked up on their own, apart from artist profiles."""
    return read_landed_table(spark, root, "genre_lookups", fmt)


def read_recipients(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The digest's mailing list.  Fails when the table is missing."""
    return read_landed_table(spark, root, "recipients", fmt)


@dataclass(frozen=True)
class Landed:
    """The three landed feeds of one batch (any number of collection days)."""

    feed: DataFrame
    pages: DataFrame
    profiles: DataFrame

    def for_dates(self, first, last) -> "Landed":
        """Only rows whose collection_date lies in [first, last]."""
        def cut(df):
            return df.where(df.collection_date.between(first, last))
        return Landed(cut(self.feed), cut(self.pages), cut(self.profiles))


def read_landed(spark: SparkSession, root: str, fmt: str = "parquet") -> Landed:
    return Landed(read_release_feed(spark, root, fmt),
                  read_track_pages(spark, root, fmt),
                  read_artist_profiles(spark, root, fmt))
