"""The seven catalog tables as a pure function of landed batches.

``stage_catalog`` gives, for a batch of any number of collection days, every
table's rows at their first sighting together with ``first_seen``, the
collection date of that sighting.  Over the whole landed history this *is* the
stored catalog: rows are frozen at first sight and links accumulate, so the
result equals ingesting the days one by one in ascending order.  Incremental
ingestion (``plans.ingest``) subtracts what is already stored from the same
staging.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import CATALOG_COLUMNS
from ..sources.landed import Landed
from . import staging


@dataclass(frozen=True)
class Catalog:
    """The seven catalog tables; every frame also has ``first_seen``."""

    albums: DataFrame
    tracks: DataFrame
    artists: DataFrame
    artist_genre: DataFrame
    album_artist: DataFrame
    album_track: DataFrame
    track_artist: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def public(self, name: str) -> DataFrame:
        """The table with its published columns only."""
        return self.table(name).select(*CATALOG_COLUMNS[name].fieldNames())


def stage_albums(feed: DataFrame) -> DataFrame:
    """Albums at their first sighting (date, then feed position)."""
    first = F.min(F.struct("collection_date", "feed_pos", "landed_at", "name",
                           "release_date", "image_url")).alias("s")
    return (staging.routed_rows(feed).where(F.col("album_type") == "album")
            .groupBy(F.col("release_id").alias("album_id")).agg(first)
            .select("album_id", "s.collection_date", "s.name",
                    "s.release_date", "s.image_url",
                    F.col("s.collection_date").alias("first_seen")))


def stage_tracks(items: DataFrame) -> DataFrame:
    """Tracks at their first sighting; single-only columns set when that
    sighting is a single."""
    order = ["collection_date", "feed_pos", "item_pos", "album_type"]
    names = [*order, "track_name", "preview_url"]
    single = F.col("s.album_type") == "single"
    # Three minimums of one order, each continuing the one before: readers that
    # need only days or names don't carry the rest through the shuffle, and
    # sightings on albums never carry what only singles keep.
    of_single = F.when(F.col("album_type") == "single", F.struct(*names, "track_number", "release_date", "image_url"))
    return (items.where(F.col("track_id").isNotNull())
            .groupBy("track_id")
            .agg(F.min(F.struct(*order)).alias("s"), F.min(F.struct(*names)).alias("n"),
                 F.min(of_single).alias("r"))
            .select("track_id",
                    F.when(single, F.col("s.collection_date")).alias("single_collection_date"),
                    F.col("n.track_name").alias("name"),
                    F.col("n.preview_url").alias("preview_url"),
                    F.when(single, F.col("r.track_number")).alias("single_track_number"),
                    F.when(single, F.col("r.release_date")).alias("single_release_date"),
                    F.when(single, F.col("r.image_url")).alias("single_image_url"),
                    F.col("s.collection_date").alias("first_seen")))


def stage_artists(credits: DataFrame, day_profiles: DataFrame) -> DataFrame:
    """Artists with the name of their first credit and the popularity looked
    up on that credit's day (null when there was no lookup that day)."""
    first = F.min(F.struct("collection_date", "feed_pos", "kind", "item_pos",
                           "credit_idx", "artist_name")).alias("s")
    # The day has a minimum of its own, for readers that need no names.
    firsts = (credits.groupBy("artist_id").agg(first, F.min(F.struct("collection_date")).alias("d"))
              .select("artist_id", F.col("s.artist_name").alias("name"),
                      F.col("d.collection_date").alias("first_seen")))
    pops = day_profiles.select("artist_id",
                               F.col("collection_date").alias("first_seen"),
                               "popularity")
    return (firsts.join(pops, ["artist_id", "first_seen"], "left")
            .select("artist_id", "name", "popularity", "first_seen"))


def stage_artist_genre(credits: DataFrame, profiles: DataFrame) -> DataFrame:
    """Genres listed by any lookup of an artist on a day the artist is
    credited.  Both sides are reduced to distinct keys before the join."""
    credit_days = credits.select("artist_id", "collection_date").distinct()
    keys = ["artist_id", "collection_date"]
    genres = profiles.select(*keys, F.explode("genres").alias("genre")).distinct()
    return (genres.join(credit_days, keys, "left_semi").groupBy("artist_id", "genre")
            .agg(F.min("collection_date").alias("first_seen")))


def stage_album_artist(feed: DataFrame) -> DataFrame:
    return (staging.release_credits(feed)
            .groupBy(F.col("release_id").alias("album_id"), "artist_id")
            .agg(F.min("collection_date").alias("first_seen")))


def stage_album_track(items: DataFrame) -> DataFrame:
    """Album-track links; the track number is the one at first sighting."""
    first = F.min(F.struct("collection_date", "item_pos", "track_number")).alias("s")
    return (items.where((F.col("album_type") == "album") & F.col("track_id").isNotNull())
            .groupBy(F.col("release_id").alias("album_id"), "track_id").agg(first)
            .select("album_id", "track_id", F.col("s.track_number").alias("track_number"),
                    F.col("s.collection_date").alias("first_seen")))


def stage_track_artist(items: DataFrame) -> DataFrame:
    """Track-artist links.  They are gathered by track first, so joins by track
    find them in place and each link is shuffled once."""
    seen = F.collect_set(F.struct("artist_id", "collection_date")).alias("_seen")
    return (staging.track_credits(items).groupBy("track_id").agg(seen)
            .select("track_id", F.inline("_seen")).groupBy("track_id", "artist_id")
            .agg(F.min("collection_date").alias("first_seen")))


def stage_catalog(landed: Landed, items: DataFrame | None = None) -> Catalog:
    """All seven tables of a batch at first sighting.  ``items`` may pass in
    the batch's items as ``staging.stored_items`` or ``staging.shared_items``
    gives them, for several readers."""
    if items is None:
        items = staging.feed_items(landed.feed, landed.pages, distinct_pages=False)
    credits = staging.all_credits(items, landed.feed)
    day_profiles = staging.popularity_of_day(landed.profiles)
    return Catalog(
        albums=stage_albums(landed.feed),
        tracks=stage_tracks(items),
        artists=stage_artists(credits, day_profiles),
        artist_genre=stage_artist_genre(credits, landed.profiles),
        album_artist=stage_album_artist(landed.feed),
        album_track=stage_album_track(items),
        track_artist=stage_track_artist(items),
    )


# Reference SQL (DuckDB dialect) stating each catalog table directly with
# window functions over the landed tables; the tests compare the plans above
# with it.  Shared common table expressions come first.
LANDED_ITEMS_SQL = """
routed AS (
  SELECT release_id, collection_date, feed_offset + feed_index AS feed_pos,
         album_type, release_date, images[1].url AS image_url, artists
  FROM release_feed
  WHERE release_id IS NOT NULL AND album_type IN ('album', 'single')
),
distinct_pages AS (
  SELECT DISTINCT release_id, collection_date, page_offset, items FROM track_pages
),
page_items AS (
  SELECT release_id, collection_date, page_offset + idx - 1 AS item_pos, item
  FROM (SELECT release_id, collection_date, page_offset,
               generate_subscripts(items, 1) AS idx, unnest(items) AS item
        FROM distinct_pages)
),
items AS (
  SELECT r.release_id, r.collection_date, r.feed_pos, r.album_type,
         r.release_date, r.image_url, p.item_pos, p.item.id AS track_id,
         p.item.name AS track_name, p.item.track_number AS track_number,
         p.item.preview_url AS preview_url, p.item.artists AS credits
  FROM routed r JOIN page_items p
    ON r.release_id = p.release_id AND r.collection_date = p.collection_date
),
track_credits AS (
  SELECT collection_date, feed_pos, 0 AS kind, item_pos, track_id,
         credit_idx, credit.id AS artist_id, credit.name AS artist_name
  FROM (SELECT *, generate_subscripts(credits, 1) AS credit_idx,
               unnest(credits) AS credit
        FROM items WHERE track_id IS NOT NULL)
  WHERE credit.id IS NOT NULL
),
release_credits AS (
  SELECT release_id, collection_date, feed_pos, 1 AS kind, 0 AS item_pos,
         credit_idx, credit.id AS artist_id, credit.name AS artist_name
  FROM (SELECT *, generate_subscripts(artists, 1) AS credit_idx,
               unnest(artists) AS credit
        FROM routed WHERE album_type = 'album')
  WHERE credit.id IS NOT NULL
),
credits AS (
  SELECT collection_date, feed_pos, kind, item_pos, credit_idx, artist_id, artist_name
  FROM track_credits
  UNION ALL
  SELECT collection_date, feed_pos, kind, item_pos, credit_idx, artist_id, artist_name
  FROM release_credits
)"""

CATALOG_ALBUMS_SELECT = """
SELECT album_id, collection_date, name, release_date, image_url FROM (
  SELECT release_id AS album_id, collection_date, name, release_date,
         images[1].url AS image_url,
         row_number() OVER (PARTITION BY release_id
                            ORDER BY collection_date, feed_offset + feed_index,
                                     landed_at) AS rn
  FROM release_feed WHERE release_id IS NOT NULL AND album_type = 'album')
WHERE rn = 1"""

CATALOG_TRACKS_SELECT = """
SELECT track_id,
       CASE WHEN album_type = 'single' THEN collection_date END AS single_collection_date,
       track_name AS name, preview_url,
       CASE WHEN album_type = 'single' THEN track_number END AS single_track_number,
       CASE WHEN album_type = 'single' THEN release_date END AS single_release_date,
       CASE WHEN album_type = 'single' THEN image_url END AS single_image_url
FROM (SELECT *, row_number() OVER (PARTITION BY track_id
                                   ORDER BY collection_date, feed_pos, item_pos) AS rn
      FROM items WHERE track_id IS NOT NULL)
WHERE rn = 1"""

CATALOG_ARTISTS_SELECT = """
SELECT f.artist_id, f.name, d.popularity
FROM (SELECT artist_id, artist_name AS name, collection_date FROM (
        SELECT *, row_number() OVER (PARTITION BY artist_id
                  ORDER BY collection_date, feed_pos, kind, item_pos, credit_idx) AS rn
        FROM credits) WHERE rn = 1) f
LEFT JOIN (SELECT artist_id, collection_date, popularity FROM (
             SELECT *, row_number() OVER (PARTITION BY artist_id, collection_date
                                          ORDER BY landed_at, popularity) AS rn
             FROM artist_profiles) WHERE rn = 1) d
  ON f.artist_id = d.artist_id AND f.collection_date = d.collection_date"""

CATALOG_ARTIST_GENRE_SELECT = """
SELECT DISTINCT p.artist_id, p.genre
FROM (SELECT artist_id, collection_date, unnest(genres) AS genre
      FROM artist_profiles) p
WHERE EXISTS (SELECT 1 FROM credits c
              WHERE c.artist_id = p.artist_id
                AND c.collection_date = p.collection_date)"""

CATALOG_ALBUM_ARTIST_SELECT = """
SELECT DISTINCT release_id AS album_id, artist_id FROM release_credits"""

CATALOG_ALBUM_TRACK_SELECT = """
SELECT album_id, track_id, track_number FROM (
  SELECT release_id AS album_id, track_id, track_number,
         row_number() OVER (PARTITION BY release_id, track_id
                            ORDER BY collection_date, item_pos) AS rn
  FROM items WHERE album_type = 'album' AND track_id IS NOT NULL)
WHERE rn = 1"""

CATALOG_TRACK_ARTIST_SELECT = """
SELECT DISTINCT track_id, artist_id FROM track_credits"""

CATALOG_ALBUMS_SQL = "WITH" + LANDED_ITEMS_SQL + CATALOG_ALBUMS_SELECT
CATALOG_TRACKS_SQL = "WITH" + LANDED_ITEMS_SQL + CATALOG_TRACKS_SELECT
CATALOG_ARTISTS_SQL = "WITH" + LANDED_ITEMS_SQL + CATALOG_ARTISTS_SELECT
CATALOG_ARTIST_GENRE_SQL = "WITH" + LANDED_ITEMS_SQL + CATALOG_ARTIST_GENRE_SELECT
CATALOG_ALBUM_ARTIST_SQL = "WITH" + LANDED_ITEMS_SQL + CATALOG_ALBUM_ARTIST_SELECT
CATALOG_ALBUM_TRACK_SQL = "WITH" + LANDED_ITEMS_SQL + CATALOG_ALBUM_TRACK_SELECT
CATALOG_TRACK_ARTIST_SQL = "WITH" + LANDED_ITEMS_SQL + CATALOG_TRACK_ARTIST_SELECT

# All seven tables as common table expressions named cat_<table>, for
# reference SQL of queries built on the catalog.
CATALOG_TABLES_SQL = "WITH" + LANDED_ITEMS_SQL + "".join(
    f",\ncat_{name} AS ({body})" for name, body in [
        ("albums", CATALOG_ALBUMS_SELECT), ("tracks", CATALOG_TRACKS_SELECT),
        ("artists", CATALOG_ARTISTS_SELECT),
        ("artist_genre", CATALOG_ARTIST_GENRE_SELECT),
        ("album_artist", CATALOG_ALBUM_ARTIST_SELECT),
        ("album_track", CATALOG_ALBUM_TRACK_SELECT),
        ("track_artist", CATALOG_TRACK_ARTIST_SELECT)])
