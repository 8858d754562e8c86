"""Reports over the catalog and the digest: volumes, lead times, coverage,
genres, artist activity and guest appearances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (has_text, iso_weekday, release_date_precision,
                                 trimmed_lower, utc_date)
from ..operators.ranking import top_n
from .catalog import CATALOG_TABLES_SQL, Catalog
from .digest import CARDS_SQL, DIGEST_CREDITS_SQL


def daily_release_volume(feed: DataFrame, cat: Catalog) -> DataFrame:
    """Per collection day: feed rows, distinct releases, releases seen on an
    earlier day, and the albums and single tracks first stored that day."""
    rel_days = (feed.where(F.col("release_id").isNotNull())
                .select("release_id", "collection_date").distinct())
    # A release's days form a small group (one row per day it was seen).
    first = F.min("collection_date").over(Window.partitionBy("release_id"))
    releases = (rel_days.withColumn("_first", first)
                .groupBy("collection_date")
                .agg(F.count(F.lit(1)).alias("releases"),
                     F.count(F.when(F.col("_first") < F.col("collection_date"), 1)).alias("reappearing")))
    rows = feed.groupBy("collection_date").agg(F.count(F.lit(1)).alias("feed_rows"))
    albums = cat.albums.groupBy("collection_date").agg(F.count(F.lit(1)).alias("new_albums"))
    singles = (cat.tracks.where(F.col("single_collection_date").isNotNull())
               .groupBy(F.col("single_collection_date").alias("collection_date"))
               .agg(F.count(F.lit(1)).alias("new_single_tracks")))
    return (rows.join(releases, "collection_date", "left")
            .join(albums, "collection_date", "left")
            .join(singles, "collection_date", "left")
            .fillna(0, ["releases", "reappearing", "new_albums", "new_single_tracks"])
            .select("collection_date", "feed_rows", "releases", "reappearing",
                    "new_albums", "new_single_tracks"))


def weekday_release_pattern(volume: DataFrame) -> DataFrame:
    """New albums and single tracks per ISO weekday (1 Monday .. 7 Sunday)."""
    return (volume.groupBy(iso_weekday(F.col("collection_date")).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.sum("new_albums").cast("bigint").alias("new_albums"),
                 F.sum("new_single_tracks").cast("bigint").alias("new_single_tracks"))
            .withColumn("avg_albums", F.col("new_albums") / F.col("days")))


def release_lead_time(albums: DataFrame) -> DataFrame:
    """Per stored album: the stated release date's precision and, for full
    dates, the days from release to first collection."""
    precision = release_date_precision(F.col("release_date"))
    lead = F.when(precision == "day",
                  F.datediff("collection_date", F.try_to_date("release_date", "yyyy-MM-dd")))
    return albums.select("album_id", precision.alias("precision"),
                         lead.cast("int").alias("lead_days"))


def preview_coverage(cat: Catalog) -> DataFrame:
    """Per day, the newly stored tracks and the share that can be played.
    An album-form track belongs to the earliest album day linking it."""
    album_day = (cat.album_track.select("album_id", "track_id")
                 .join(cat.albums.select("album_id", "collection_date"), "album_id")
                 .groupBy("track_id").agg(F.min("collection_date").alias("_album_day")))
    tracks = (cat.tracks.join(album_day, "track_id", "left")
              .select(F.coalesce("single_collection_date", "_album_day").alias("collection_date"),
                      has_text(F.col("preview_url")).alias("_playable"))
              .where(F.col("collection_date").isNotNull()))
    return (tracks.groupBy("collection_date")
            .agg(F.count(F.lit(1)).alias("tracks"),
                 F.count(F.when(F.col("_playable"), 1)).alias("playable"))
            .withColumn("share", F.col("playable") / F.col("tracks")))


def genre_daily_new_releases(album_cards: DataFrame, single_cards: DataFrame) -> DataFrame:
    """Per day and genre, album and single cards carrying it."""
    a = album_cards.select("run_date", F.explode("genres").alias("genre"),
                           F.lit(1).alias("_a"), F.lit(0).alias("_s"))
    s = single_cards.select("run_date", F.explode("genres").alias("genre"),
                            F.lit(0).alias("_a"), F.lit(1).alias("_s"))
    return (a.unionByName(s).groupBy("run_date", "genre")
            .agg(F.sum("_a").cast("bigint").alias("albums"),
                 F.sum("_s").cast("bigint").alias("singles")))


def artist_release_counts(cat: Catalog) -> DataFrame:
    """Per stored artist: linked albums, single tracks and album tracks, and
    the first and last day among its albums and single tracks."""
    albums = (cat.album_artist.select("artist_id", "album_id")
              .join(cat.albums.select("album_id", "collection_date"), "album_id")
              .select("artist_id", F.lit("album").alias("kind"),
                      F.col("collection_date").alias("day")))
    tracks = (cat.track_artist.select("artist_id", "track_id")
              .join(cat.tracks.select("track_id", "single_collection_date"), "track_id")
              .select("artist_id",
                      F.when(F.col("single_collection_date").isNotNull(), "single")
                      .otherwise("album_track").alias("kind"),
                      F.col("single_collection_date").alias("day")))
    counts = (albums.unionByName(tracks).groupBy("artist_id")
              .agg(F.count(F.when(F.col("kind") == "album", 1)).alias("albums"),
                   F.count(F.when(F.col("kind") == "single", 1)).alias("single_tracks"),
                   F.count(F.when(F.col("kind") == "album_track", 1)).alias("album_tracks"),
                   F.min("day").alias("first_day"), F.max("day").alias("last_day")))
    return (cat.artists.select("artist_id", "name").join(counts, "artist_id", "left")
            .fillna(0, ["albums", "single_tracks", "album_tracks"])
            .select("artist_id", "name", "albums", "single_tracks", "album_tracks",
                    "first_day", "last_day"))


def repeat_announcements(album_credits: DataFrame, single_credits: DataFrame) -> DataFrame:
    """Digest cards that repeat an earlier day's card of their section under a
    new id, with the earliest card each matches (ties: the smaller id).

    Cards match by a common artist and equal names, whatever their case and
    white space; cards without a name match nothing.  Each (name, artist) is
    reduced to its earliest card before the join, so no pairs are listed.
    """
    def titled(credits: DataFrame, section: str, key: str, name: str) -> DataFrame:
        title = trimmed_lower(F.regexp_replace(name, r"\s+", " "))
        return credits.select(F.lit(section).alias("section"), F.col(key).alias("card_id"),
                              "run_date", "artist_id", title.alias("title"))

    cards = (titled(album_credits, "albums", "album_id", "album_name")
             .unionByName(titled(single_credits, "singles", "track_id", "track_name"))
             .where(F.col("title").isNotNull()))
    match = ["section", "title", "artist_id"]
    earliest = cards.groupBy(*match).agg(F.min(F.struct("run_date", "card_id")).alias("_first"))
    return (cards.join(earliest, match).where(F.col("_first.run_date") < F.col("run_date"))
            .groupBy("section", "card_id", "run_date").agg(F.min("_first").alias("_first"))
            .select("section", "card_id", "run_date", F.col("_first.card_id").alias("first_card_id"),
                    F.col("_first.run_date").alias("first_date")))


def top_artists_monthly(album_credits: DataFrame, single_credits: DataFrame,
                        artists: DataFrame, n: int = 10) -> DataFrame:
    """Per month, the ``n`` artists credited on the most new cards.  Every
    credited release is a card, with one credit per artist."""
    per_artist = (album_credits.select("run_date", "artist_id")
                  .unionByName(single_credits.select("run_date", "artist_id"))
                  .groupBy(F.trunc("run_date", "month").alias("month"), "artist_id")
                  .agg(F.count(F.lit(1)).alias("cards")))
    ranked = top_n(per_artist, ["month"], [F.col("cards").desc(), F.col("artist_id")], n)
    return (ranked.join(artists.select("artist_id", "popularity"), "artist_id", "left")
            .select("month", "rank", "artist_id", "cards", "popularity"))


def featured_artist_pairs(cat: Catalog) -> DataFrame:
    """(host, guest) pairs: a guest is on a track of an album without being one
    of the album's artists; hosts are the album's artists."""
    guests = (cat.album_track.select("album_id", "track_id")
              .join(cat.track_artist.select("track_id", F.col("artist_id").alias("guest_id")),
                    "track_id")
              .join(cat.album_artist.select("album_id", F.col("artist_id").alias("guest_id")),
                    ["album_id", "guest_id"], "left_anti"))
    pairs = guests.join(cat.album_artist.select("album_id", F.col("artist_id").alias("host_id")),
                        "album_id")
    return (pairs.groupBy("host_id", "guest_id")
            .agg(F.count(F.lit(1)).alias("tracks"),
                 F.countDistinct("album_id").alias("albums")))


def single_to_album_tracks(cat: Catalog) -> DataFrame:
    """Tracks first stored from a single that an album links as well."""
    singles = cat.tracks.where(F.col("single_collection_date").isNotNull()).select(
        "track_id", "single_collection_date")
    return (singles.join(cat.album_track.select("album_id", "track_id"), "track_id")
            .join(cat.albums.select("album_id", F.col("collection_date").alias("album_collection_date")),
                  "album_id")
            .select("track_id", "album_id", "single_collection_date", "album_collection_date",
                    F.datediff("album_collection_date", "single_collection_date")
                    .cast("int").alias("days_between")))


def stale_popularity(artists: DataFrame, day_profiles: DataFrame,
                     threshold: int = 10) -> DataFrame:
    """Stored artists whose frozen popularity differs from the latest lookup
    by at least ``threshold``."""
    latest = (day_profiles.groupBy("artist_id")
              .agg(F.max(F.struct("collection_date", "popularity")).alias("_l"))
              .select("artist_id", F.col("_l.popularity").alias("latest"),
                      F.col("_l.collection_date").alias("latest_day")))
    return (artists.where(F.col("popularity").isNotNull())
            .select("artist_id", F.col("popularity").alias("stored"))
            .join(latest, "artist_id")
            .withColumn("drift", F.col("latest") - F.col("stored"))
            .where(F.abs("drift") >= threshold)
            .select("artist_id", "stored", "latest", "drift", "latest_day"))


def recipient_growth(clean: DataFrame) -> DataFrame:
    """Per UTC month: addresses first added and the running total."""
    monthly = (clean.groupBy(F.trunc(utc_date(F.col("first_added")), "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("added")))
    # One row per month: a tiny table, so a single ordered window is fine.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("total", F.sum("added").over(running).cast("bigint"))


# Reference SQL (DuckDB dialect) over the landed tables.
DAILY_RELEASE_VOLUME_SQL = CATALOG_TABLES_SQL + """,
firsts AS (SELECT release_id, min(collection_date) AS first_day
           FROM release_feed WHERE release_id IS NOT NULL GROUP BY release_id)
SELECT d.collection_date, d.feed_rows,
       (SELECT count(DISTINCT release_id) FROM release_feed f
        WHERE f.collection_date = d.collection_date) AS releases,
       (SELECT count(DISTINCT f.release_id) FROM release_feed f JOIN firsts USING (release_id)
        WHERE f.collection_date = d.collection_date AND first_day < d.collection_date) AS reappearing,
       (SELECT count(*) FROM cat_albums a WHERE a.collection_date = d.collection_date) AS new_albums,
       (SELECT count(*) FROM cat_tracks t
        WHERE t.single_collection_date = d.collection_date) AS new_single_tracks
FROM (SELECT collection_date, count(*) AS feed_rows FROM release_feed GROUP BY ALL) d"""

RELEASE_LEAD_TIME_SQL = CATALOG_TABLES_SQL + """
SELECT album_id,
       CASE WHEN regexp_full_match(release_date, '\\d{4}-\\d{2}-\\d{2}')
                 AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL THEN 'day'
            WHEN regexp_full_match(release_date, '\\d{4}-\\d{2}') THEN 'month'
            WHEN regexp_full_match(release_date, '\\d{4}') THEN 'year'
            ELSE 'other' END AS precision,
       CASE WHEN precision = 'day'
            THEN date_diff('day', try_strptime(release_date, '%Y-%m-%d')::DATE,
                           collection_date) END AS lead_days
FROM cat_albums"""

PREVIEW_COVERAGE_SQL = CATALOG_TABLES_SQL + """,
days AS (
  SELECT t.track_id, coalesce(t.single_collection_date,
           (SELECT min(a.collection_date) FROM cat_album_track l
            JOIN cat_albums a USING (album_id) WHERE l.track_id = t.track_id)) AS day,
         coalesce(length(t.preview_url) > 0, false) AS playable
  FROM cat_tracks t)
SELECT day AS collection_date, count(*) AS tracks, count(*) FILTER (WHERE playable) AS playable,
       count(*) FILTER (WHERE playable) / count(*) AS share
FROM days WHERE day IS NOT NULL GROUP BY day"""

ARTIST_RELEASE_COUNTS_SQL = CATALOG_TABLES_SQL + """,
links AS (
  SELECT l.artist_id, 'album' AS kind, a.collection_date AS day
  FROM cat_album_artist l JOIN cat_albums a USING (album_id)
  UNION ALL
  SELECT l.artist_id, CASE WHEN t.single_collection_date IS NULL THEN 'album_track'
                           ELSE 'single' END, t.single_collection_date
  FROM cat_track_artist l JOIN cat_tracks t USING (track_id))
SELECT r.artist_id, r.name,
       count(*) FILTER (WHERE kind = 'album') AS albums,
       count(*) FILTER (WHERE kind = 'single') AS single_tracks,
       count(*) FILTER (WHERE kind = 'album_track') AS album_tracks,
       min(day) AS first_day, max(day) AS last_day
FROM cat_artists r LEFT JOIN links l USING (artist_id)
GROUP BY r.artist_id, r.name"""

FEATURED_ARTIST_PAIRS_SQL = CATALOG_TABLES_SQL + """
SELECT h.artist_id AS host_id, g.artist_id AS guest_id,
       count(DISTINCT (l.album_id, l.track_id)) AS tracks,
       count(DISTINCT l.album_id) AS albums
FROM cat_album_track l
JOIN cat_track_artist g ON g.track_id = l.track_id
JOIN cat_album_artist h ON h.album_id = l.album_id
WHERE NOT EXISTS (SELECT 1 FROM cat_album_artist x
                  WHERE x.album_id = l.album_id AND x.artist_id = g.artist_id)
GROUP BY ALL"""

SINGLE_TO_ALBUM_TRACKS_SQL = CATALOG_TABLES_SQL + """
SELECT t.track_id, l.album_id, t.single_collection_date,
       a.collection_date AS album_collection_date,
       date_diff('day', t.single_collection_date, a.collection_date) AS days_between
FROM cat_tracks t JOIN cat_album_track l USING (track_id) JOIN cat_albums a USING (album_id)
WHERE t.single_collection_date IS NOT NULL"""

STALE_POPULARITY_SQL = CATALOG_TABLES_SQL + """,
day_pop AS (
  SELECT artist_id, collection_date, popularity FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id, collection_date
              ORDER BY landed_at, popularity, followers, array_to_string(genres, ',')) AS rn
    FROM artist_profiles) WHERE rn = 1),
latest AS (
  SELECT artist_id, arg_max(popularity, collection_date) AS latest,
         max(collection_date) AS latest_day FROM day_pop GROUP BY artist_id)
SELECT r.artist_id, r.popularity AS stored, l.latest, l.latest - r.popularity AS drift,
       l.latest_day
FROM cat_artists r JOIN latest l USING (artist_id)
WHERE r.popularity IS NOT NULL AND abs(l.latest - r.popularity) >= 10"""

RECIPIENT_GROWTH_SQL = """
WITH clean AS (
  SELECT nullif(lower(regexp_replace(email_address, '^\\s+|\\s+$', '', 'g')), '') AS addr,
         min(added_at) AS first_added
  FROM recipients GROUP BY addr),
monthly AS (
  SELECT date_trunc('month', timezone('UTC', first_added))::DATE AS month, count(*) AS added
  FROM clean WHERE addr IS NOT NULL GROUP BY month)
SELECT month, added, sum(added) OVER (ORDER BY month)::BIGINT AS total FROM monthly"""

REPEAT_ANNOUNCEMENTS_SQL = DIGEST_CREDITS_SQL + """,
titled AS (
  SELECT 'albums' AS section, album_id AS card_id, run_date, artist_id,
         lower(trim(regexp_replace(album_name, '\\s+', ' ', 'g'))) AS title FROM album_credit_rows
  UNION ALL
  SELECT 'singles', track_id, run_date, artist_id,
         lower(trim(regexp_replace(track_name, '\\s+', ' ', 'g'))) FROM single_credit_rows)
SELECT c.section, c.card_id, c.run_date, arg_min(e.card_id, (e.run_date, e.card_id)) AS first_card_id,
       min(e.run_date) AS first_date
FROM titled c JOIN titled e ON c.section = e.section AND c.title = e.title
  AND c.artist_id = e.artist_id AND e.run_date < c.run_date
WHERE c.title <> '' GROUP BY ALL"""

GENRE_DAILY_NEW_RELEASES_SQL = CARDS_SQL + """
SELECT run_date, genre, count(*) FILTER (WHERE kind = 'a') AS albums,
       count(*) FILTER (WHERE kind = 's') AS singles
FROM (SELECT run_date, 'a' AS kind, unnest(genres) AS genre FROM album_cards_t
      UNION ALL
      SELECT run_date, 's', unnest(genres) FROM single_cards_t)
GROUP BY run_date, genre"""

TOP_ARTISTS_MONTHLY_SQL = CARDS_SQL + """,
per_artist AS (
  SELECT date_trunc('month', run_date)::DATE AS month, artist_id, count(*) AS cards FROM (
    SELECT DISTINCT c.run_date, 'a:' || c.album_id AS card, c.artist_id FROM album_credit_rows c
    WHERE c.album_id IN (SELECT album_id FROM album_cards_t)
    UNION ALL
    SELECT DISTINCT c.run_date, 's:' || c.track_id, c.artist_id FROM single_credit_rows c
    WHERE c.track_id IN (SELECT track_id FROM single_cards_t))
  GROUP BY ALL)
SELECT month, rank, artist_id, cards, popularity FROM (
  SELECT p.*, r.popularity,
         row_number() OVER (PARTITION BY month ORDER BY cards DESC, artist_id) AS rank
  FROM per_artist p LEFT JOIN cat_artists r USING (artist_id))
WHERE rank <= 10"""

WEEKDAY_RELEASE_PATTERN_SQL = CATALOG_TABLES_SQL + """,
days AS (
  SELECT d.collection_date,
         (SELECT count(*) FROM cat_albums a WHERE a.collection_date = d.collection_date) AS albums,
         (SELECT count(*) FROM cat_tracks t
          WHERE t.single_collection_date = d.collection_date) AS singles
  FROM (SELECT DISTINCT collection_date FROM release_feed) d)
SELECT isodow(collection_date)::INT AS weekday, count(*) AS days, sum(albums)::BIGINT AS new_albums,
       sum(singles)::BIGINT AS new_single_tracks, sum(albums) / count(*) AS avg_albums
FROM days GROUP BY ALL"""
