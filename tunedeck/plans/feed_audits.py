"""Audits and views of the landed inputs themselves: routing, limits,
repeats, key violations, rejects, late landings and incomplete listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import distinct_with_null, feed_position, landed_late
from ..operators.dedup import drop_all_duplicates
from ..operators.ranking import top_n
from . import staging
from .catalog import LANDED_ITEMS_SQL


def route_of(feed: DataFrame):
    return (F.when(F.col("release_id").isNull(), "rejected")
            .when(F.col("album_type") == "album", "album")
            .when(F.col("album_type") == "single", "single")
            .otherwise("dropped"))


def route_releases(feed: DataFrame) -> DataFrame:
    """Feed rows per day by raw album_type and the route it causes."""
    return (feed.groupBy("collection_date", "album_type", route_of(feed).alias("route"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("release_id").alias("releases")))


def feed_order() -> list[Column]:
    """The order in which a day's feed items count towards a limit."""
    return [F.col("feed_pos"), F.col("landed_at"), F.col("release_id").asc_nulls_first(),
            F.col("album_type").asc_nulls_first(), F.col("name").asc_nulls_first()]


def first_items(feed: DataFrame, n: int) -> DataFrame:
    """The rows of ``limit_feed``, as feed rows."""
    rows = feed.select("*", feed_position())
    return top_n(rows, ["collection_date"], feed_order(), n, "position").select(*feed.columns)


def limit_feed(feed: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` items of each day's feed by position, then landing
    time, before any routing.  Exact repeats sit next to each other."""
    rows = feed.select("*", feed_position())
    return (top_n(rows, ["collection_date"], feed_order(), n, "position")
            .select("collection_date", "position", "release_id", "album_type",
                    "name", "feed_offset", "feed_index"))


UNREPEATED_COLUMNS = ["release_id", "collection_date", "feed_offset", "feed_index",
                      "album_type", "name", "release_date", "landed_at"]


def unrepeated_feed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows whose listed columns occur exactly once."""
    return drop_all_duplicates(feed, UNREPEATED_COLUMNS)


def feed_key_violations(feed: DataFrame) -> DataFrame:
    """(collection_date, release_id) groups with a null id or more than one
    row: their size, distinct positions, and whether all rows are identical.
    Identical rows are folded first, so a huge group never travels whole."""
    variants = (feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n"))
                .select("collection_date", "release_id", "_n", feed_position()))
    groups = (variants.groupBy("collection_date", "release_id")
              .agg(F.sum("_n").alias("rows"),
                   F.countDistinct("feed_pos").alias("positions"),
                   (F.count(F.lit(1)) == 1).alias("exact")))
    return (groups.where(F.col("release_id").isNull() | (F.col("rows") > 1))
            .select("collection_date", "release_id", F.col("rows").cast("bigint"),
                    F.col("positions").cast("bigint"), "exact"))


def feed_reappearance_stats(feed: DataFrame) -> DataFrame:
    """Per release: days and rows seen, first and last day, span and number
    of distinct raw types."""
    return (feed.where(F.col("release_id").isNotNull())
            .groupBy("release_id")
            .agg(F.countDistinct("collection_date").alias("days"),
                 F.count(F.lit(1)).alias("rows"),
                 F.min("collection_date").alias("first_day"),
                 F.max("collection_date").alias("last_day"),
                 distinct_with_null(F.col("album_type")).alias("types"))
            .select("release_id", "days", "rows", "first_day", "last_day",
                    F.datediff("last_day", "first_day").alias("span_days"), "types"))


def release_name_changes(feed: DataFrame) -> DataFrame:
    """Releases landed under two or more distinct names, with the first and
    the last name seen."""
    at = F.struct("collection_date", "feed_pos", "name")
    return (feed.where(F.col("release_id").isNotNull()).select("*", feed_position())
            .groupBy("release_id")
            .agg(distinct_with_null(F.col("name")).alias("names"),
                 F.min(at).getField("name").alias("first_name"),
                 F.max(at).getField("name").alias("last_name"))
            .where(F.col("names") >= 2))


def release_type_changes(feed: DataFrame) -> DataFrame:
    """Releases landed under two or more distinct raw types (null counting as
    one), with the first and the last type seen (at one position a null type
    counts as earlier) and how many appearances were routed as stored albums
    or singles.  A type change changes the route:
    the catalog keeps whatever the first stored sighting was."""
    at = F.struct("collection_date", "feed_pos", "album_type")
    routed = F.col("album_type").isin("album", "single")
    return (feed.where(F.col("release_id").isNotNull()).select("*", feed_position())
            .groupBy("release_id")
            .agg(distinct_with_null(F.col("album_type")).alias("types"),
                 F.min(at).getField("album_type").alias("first_type"),
                 F.max(at).getField("album_type").alias("last_type"),
                 F.count(F.when(routed, 1)).alias("routed_rows"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("types") >= 2))


def _all_landed_credits(feed: DataFrame, pages: DataFrame) -> DataFrame:
    release = feed.select(F.explode("artists").alias("c"))
    tracks = (pages.select(F.explode("items").alias("i"))
              .select(F.explode("i.artists").alias("c")))
    return (release.unionByName(tracks)
            .select(F.col("c.id").alias("artist_id"), F.col("c.name").alias("name"))
            .where(F.col("artist_id").isNotNull()))


def artist_name_variants(feed: DataFrame, pages: DataFrame) -> DataFrame:
    """Artist ids credited under several names (kind 'id') and names borne by
    several ids (kind 'name').  Pairs are made distinct first."""
    pairs = _all_landed_credits(feed, pages).distinct()
    by_id = (pairs.groupBy("artist_id").agg(F.countDistinct("name").alias("names"))
             .where(F.col("names") >= 2)
             .select(F.lit("id").alias("kind"), F.col("artist_id").alias("value"), "names"))
    by_name = (pairs.where(F.col("name").isNotNull()).groupBy("name").agg(F.countDistinct("artist_id").alias("names"))
               .where(F.col("names") >= 2)
               .select(F.lit("name").alias("kind"), F.col("name").alias("value"), "names"))
    return by_id.unionByName(by_name)


def quarantine_rejects(feed: DataFrame, pages: DataFrame) -> DataFrame:
    """Every landed release, track or credit with a null id (a multiset)."""
    null_str = F.lit(None).cast("string")
    releases = (feed.where(F.col("release_id").isNull())
                .select(F.lit("release").alias("kind"), "collection_date",
                        null_str.alias("release_id"), null_str.alias("track_id")))
    release_credits = (feed.select("collection_date", "release_id",
                                   F.explode("artists").alias("c"))
                       .where(F.col("c.id").isNull())
                       .select(F.lit("release_credit").alias("kind"), "collection_date",
                               "release_id", null_str.alias("track_id")))
    items = pages.select("collection_date", "release_id", F.explode("items").alias("i"))
    tracks = (items.where(F.col("i.id").isNull())
              .select(F.lit("track").alias("kind"), "collection_date", "release_id",
                      null_str.alias("track_id")))
    track_credits = (items.select("collection_date", "release_id",
                                  F.col("i.id").alias("track_id"),
                                  F.explode("i.artists").alias("c"))
                     .where(F.col("c.id").isNull())
                     .select(F.lit("track_credit").alias("kind"), "collection_date",
                             "release_id", "track_id"))
    return (releases.unionByName(release_credits).unionByName(tracks)
            .unionByName(track_credits))


def late_digest_dates(feed: DataFrame, pages: DataFrame) -> DataFrame:
    """Collection days with rows landed after the day closed (UTC)."""
    def per_day(df, name):
        return (df.groupBy("collection_date")
                .agg(F.count(F.when(landed_late(F.col("landed_at"), F.col("collection_date")),
                                    1)).alias(name),
                     F.max("landed_at").alias(f"_last_{name}")))
    f = per_day(feed, "late_feed_rows")
    p = per_day(pages, "late_pages")
    out = f.join(p, "collection_date", "full").fillna(0, ["late_feed_rows", "late_pages"])
    return (out.where((F.col("late_feed_rows") > 0) | (F.col("late_pages") > 0))
            .select("collection_date", "late_feed_rows", "late_pages",
                    F.greatest("_last_late_feed_rows", "_last_late_pages").alias("last_landed")))


def incomplete_listings(feed: DataFrame, pages: DataFrame) -> DataFrame:
    """Routed (release, day) appearances whose landed pages list fewer
    distinct tracks than the listing announces."""
    candidates = (staging.routed_rows(feed).groupBy("release_id", "collection_date")
                  .agg(F.max("total_tracks").alias("_announced")))
    ids = F.flatten(F.collect_list(F.transform("items", lambda i: i["id"])))
    landed = (pages.groupBy("release_id", "collection_date")
              .agg(F.max("page_total").alias("_page_total"),
                   F.countDistinct("page_offset").alias("pages"),
                   F.size(F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))).alias("landed_tracks")))
    out = (candidates.join(landed, ["release_id", "collection_date"], "left")
           .select("release_id", "collection_date",
                   F.coalesce("_page_total", "_announced").alias("expected"),
                   F.coalesce("landed_tracks", F.lit(0)).cast("bigint").alias("landed_tracks"),
                   F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages")))
    return out.where(F.col("landed_tracks") < F.col("expected"))


def missing_profiles(feed: DataFrame, pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Credited (artist, day) pairs without a profile lookup that day."""
    credits = staging.all_credits(staging.feed_items(feed, pages), feed)
    per_day = credits.groupBy("artist_id", "collection_date").agg(
        F.count(F.lit(1)).alias("credits"))
    looked_up = profiles.select("artist_id", "collection_date").distinct()
    ever = profiles.select("artist_id").distinct().withColumn("ever_profiled", F.lit(True))
    return (per_day.join(looked_up, ["artist_id", "collection_date"], "left_anti")
            .join(ever, "artist_id", "left")
            .select("artist_id", "collection_date", "credits",
                    F.coalesce("ever_profiled", F.lit(False)).alias("ever_profiled")))


# Reference SQL (DuckDB dialect) over the landed tables; the tests compare the
# plans above with it.
ROUTE_RELEASES_SQL = """
SELECT collection_date, album_type,
       CASE WHEN release_id IS NULL THEN 'rejected'
            WHEN album_type = 'album' THEN 'album'
            WHEN album_type = 'single' THEN 'single' ELSE 'dropped' END AS route,
       count(*) AS rows, count(DISTINCT release_id) AS releases
FROM release_feed GROUP BY ALL"""

LIMIT_FEED_SQL = """
SELECT collection_date, position, release_id, album_type, name, feed_offset, feed_index
FROM (SELECT *, row_number() OVER (PARTITION BY collection_date
                                   ORDER BY feed_offset + feed_index, landed_at,
                                            release_id NULLS FIRST, album_type NULLS FIRST,
                                            name NULLS FIRST) AS position
      FROM release_feed)
WHERE position <= 10"""

UNREPEATED_FEED_ROWS_SQL = """
SELECT release_id, collection_date, feed_offset, feed_index, album_type, name,
       release_date, landed_at
FROM release_feed
GROUP BY ALL HAVING count(*) = 1"""

FEED_KEY_VIOLATIONS_SQL = """
SELECT collection_date, release_id, count(*) AS rows,
       count(DISTINCT feed_offset + feed_index) AS positions,
       count(DISTINCT (release_id, collection_date, feed_offset, feed_index, album_type,
                       name, release_date, total_tracks, images, artists, landed_at)) = 1
         AS exact
FROM release_feed
GROUP BY collection_date, release_id
HAVING release_id IS NULL OR count(*) > 1"""

FEED_REAPPEARANCE_STATS_SQL = """
SELECT release_id, count(DISTINCT collection_date) AS days, count(*) AS rows,
       min(collection_date) AS first_day, max(collection_date) AS last_day,
       date_diff('day', min(collection_date), max(collection_date)) AS span_days,
       count(DISTINCT coalesce(album_type, chr(0) || 'null')) AS types
FROM release_feed WHERE release_id IS NOT NULL GROUP BY release_id"""

RELEASE_NAME_CHANGES_SQL = """
SELECT release_id, count(DISTINCT coalesce(name, chr(0) || 'null')) AS names,
       arg_min_null(name, (collection_date, feed_offset + feed_index)) AS first_name,
       arg_max_null(name, (collection_date, feed_offset + feed_index)) AS last_name
FROM release_feed WHERE release_id IS NOT NULL
GROUP BY release_id HAVING names >= 2"""

ARTIST_NAME_VARIANTS_SQL = """
WITH credits AS (
  SELECT DISTINCT c.id AS artist_id, c.name AS name FROM (
    SELECT unnest(artists) AS c FROM release_feed
    UNION ALL
    SELECT unnest(i.artists) AS c FROM (SELECT unnest(items) AS i FROM track_pages))
  WHERE c.id IS NOT NULL)
SELECT 'id' AS kind, artist_id AS value, count(DISTINCT name) AS names
FROM credits GROUP BY artist_id HAVING count(DISTINCT name) >= 2
UNION ALL
SELECT 'name', name, count(DISTINCT artist_id)
FROM credits WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT artist_id) >= 2"""

QUARANTINE_REJECTS_SQL = """
SELECT 'release' AS kind, collection_date, NULL::VARCHAR AS release_id, NULL::VARCHAR AS track_id
FROM release_feed WHERE release_id IS NULL
UNION ALL
SELECT 'release_credit', collection_date, release_id, NULL
FROM (SELECT collection_date, release_id, unnest(artists) AS c FROM release_feed)
WHERE c.id IS NULL
UNION ALL
SELECT 'track', collection_date, release_id, NULL
FROM (SELECT collection_date, release_id, unnest(items) AS i FROM track_pages)
WHERE i.id IS NULL
UNION ALL
SELECT 'track_credit', collection_date, release_id, track_id
FROM (SELECT collection_date, release_id, i.id AS track_id, unnest(i.artists) AS c
      FROM (SELECT collection_date, release_id, unnest(items) AS i FROM track_pages))
WHERE c.id IS NULL"""

LATE_DIGEST_DATES_SQL = """
WITH rows AS (
  SELECT collection_date, landed_at, 1 AS feed, 0 AS page FROM release_feed
  UNION ALL
  SELECT collection_date, landed_at, 0, 1 FROM track_pages)
SELECT collection_date,
       count(*) FILTER (WHERE feed = 1 AND landed_at >= (collection_date + 1)::TIMESTAMPTZ) AS late_feed_rows,
       count(*) FILTER (WHERE page = 1 AND landed_at >= (collection_date + 1)::TIMESTAMPTZ) AS late_pages,
       max(landed_at) AS last_landed
FROM rows GROUP BY collection_date
HAVING count(*) FILTER (WHERE landed_at >= (collection_date + 1)::TIMESTAMPTZ) > 0"""

INCOMPLETE_LISTINGS_SQL = """
WITH candidates AS (
  SELECT release_id, collection_date, max(total_tracks) AS announced
  FROM release_feed
  WHERE release_id IS NOT NULL AND album_type IN ('album', 'single')
  GROUP BY ALL),
landed AS (
  SELECT p.release_id, p.collection_date, max(page_total) AS page_total,
         count(DISTINCT page_offset) AS pages,
         (SELECT count(DISTINCT i.id) FROM track_pages q, unnest(q.items) AS u(i)
          WHERE q.release_id = p.release_id AND q.collection_date = p.collection_date)
           AS landed_tracks
  FROM track_pages p GROUP BY ALL)
SELECT c.release_id, c.collection_date, coalesce(l.page_total, c.announced) AS expected,
       coalesce(l.landed_tracks, 0) AS landed_tracks, coalesce(l.pages, 0) AS pages
FROM candidates c LEFT JOIN landed l USING (release_id, collection_date)
WHERE coalesce(l.landed_tracks, 0) < coalesce(l.page_total, c.announced)"""

MISSING_PROFILES_SQL = "WITH" + LANDED_ITEMS_SQL + """
SELECT c.artist_id, c.collection_date, count(*) AS credits,
       EXISTS (SELECT 1 FROM artist_profiles p WHERE p.artist_id = c.artist_id) AS ever_profiled
FROM credits c
WHERE NOT EXISTS (SELECT 1 FROM artist_profiles p
                  WHERE p.artist_id = c.artist_id AND p.collection_date = c.collection_date)
GROUP BY c.artist_id, c.collection_date"""

RELEASE_TYPE_CHANGES_SQL = """
SELECT release_id, count(DISTINCT coalesce(album_type, chr(0) || 'null')) AS types,
       arg_min_null(album_type, (collection_date, feed_offset + feed_index,
                                 album_type IS NOT NULL, album_type)) AS first_type,
       arg_max_null(album_type, (collection_date, feed_offset + feed_index,
                                 album_type IS NOT NULL, album_type)) AS last_type,
       count(*) FILTER (WHERE album_type IN ('album', 'single')) AS routed_rows,
       count(*) AS rows
FROM release_feed WHERE release_id IS NOT NULL
GROUP BY release_id HAVING types >= 2"""
