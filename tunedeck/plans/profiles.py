"""Histories from the daily artist lookups, which the frozen catalog keeps
only at first sight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import staging


def artist_profile_of_day(profiles: DataFrame) -> DataFrame:
    """One profile per artist and day: the earliest landed lookup."""
    return staging.profile_of_day(profiles).select(
        "artist_id", "collection_date", "popularity", "followers", "genres", "lookups")


def popularity_history(profiles: DataFrame) -> DataFrame:
    """Each artist's popularity as periods of consecutive looked-up days with
    the same value.  Works on one row per artist and day, so an artist's
    group holds at most one row per day."""
    daily = staging.popularity_of_day(profiles)
    by_day = Window.partitionBy("artist_id").orderBy("collection_date")
    changed = F.coalesce(~F.lag("popularity").over(by_day).eqNullSafe(F.col("popularity")),
                         F.lit(True))
    runs = (daily.withColumn("_new", changed.cast("int"))
            .withColumn("_run", F.sum("_new").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("artist_id", "_run")
            .agg(F.min("collection_date").alias("valid_from"),
                 F.min("popularity").alias("popularity"),
                 F.count(F.lit(1)).alias("days")))
    next_run = Window.partitionBy("artist_id").orderBy("valid_from")
    return runs.select("artist_id", "valid_from",
                       F.lead("valid_from").over(next_run).alias("valid_to"),
                       "popularity", "days")


def artist_genre_history(profiles: DataFrame) -> DataFrame:
    """When each genre first and last appeared in an artist's lookups, on how
    many days, and whether the artist's latest lookup day lists it."""
    latest = profiles.groupBy("artist_id").agg(F.max("collection_date").alias("_latest"))
    listed = (profiles.select("artist_id", "collection_date", F.explode("genres").alias("genre"))
              .distinct())
    return (listed.groupBy("artist_id", "genre")
            .agg(F.min("collection_date").alias("first_seen"),
                 F.max("collection_date").alias("last_seen"),
                 F.count(F.lit(1)).alias("lookup_days"))
            .join(latest, "artist_id")
            .select("artist_id", "genre", "first_seen", "last_seen", "lookup_days",
                    (F.col("last_seen") == F.col("_latest")).alias("current")))


# Reference SQL (DuckDB dialect) over the landed tables.
ARTIST_PROFILE_OF_DAY_SQL = """
SELECT artist_id, collection_date, popularity, followers, genres, lookups FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY artist_id, collection_date) AS lookups
  FROM artist_profiles
  WINDOW w AS (PARTITION BY artist_id, collection_date
               ORDER BY landed_at, popularity, followers, array_to_string(genres, ',')))
WHERE rn = 1"""

POPULARITY_HISTORY_SQL = """
WITH daily AS (
  SELECT artist_id, collection_date, popularity FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id, collection_date
              ORDER BY landed_at, popularity, followers, array_to_string(genres, ',')) AS rn
    FROM artist_profiles) WHERE rn = 1),
marked AS (
  SELECT *, CASE WHEN lag(popularity) OVER (PARTITION BY artist_id ORDER BY collection_date)
                      IS NOT DISTINCT FROM popularity THEN 0 ELSE 1 END AS starts
  FROM daily),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY artist_id ORDER BY collection_date) AS run FROM marked)
SELECT artist_id, min(collection_date) AS valid_from,
       lead(min(collection_date)) OVER (PARTITION BY artist_id ORDER BY min(collection_date)) AS valid_to,
       any_value(popularity) AS popularity, count(*) AS days
FROM runs GROUP BY artist_id, run"""

ARTIST_GENRE_HISTORY_SQL = """
WITH listed AS (
  SELECT DISTINCT artist_id, collection_date, unnest(genres) AS genre FROM artist_profiles),
latest AS (SELECT artist_id, max(collection_date) AS last_day FROM artist_profiles GROUP BY ALL)
SELECT l.artist_id, l.genre, min(collection_date) AS first_seen, max(collection_date) AS last_seen,
       count(*) AS lookup_days, max(collection_date) = any_value(t.last_day) AS current
FROM listed l JOIN latest t USING (artist_id) GROUP BY l.artist_id, l.genre"""
