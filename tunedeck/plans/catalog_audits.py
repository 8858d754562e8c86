"""Audits of the stored catalog: key integrity, dangling links, track
numbering and same-name tracks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.audits import key_violations, orphans
from ..schemas import CATALOG_KEYS, REPORT_TABLES
from .catalog import CATALOG_TABLES_SQL, Catalog


def catalog_key_audit(cat: Catalog) -> DataFrame:
    """Per catalog table: rows, rows with a null key, rows repeating a key."""
    parts = [key_violations(cat.table(t), CATALOG_KEYS[t], t) for t in REPORT_TABLES]
    return reduce(DataFrame.unionByName, parts)


ORPHAN_CHECKS = [
    ("album_artist", "album_id", "albums", "album_id"),
    ("album_artist", "artist_id", "artists", "artist_id"),
    ("album_track", "album_id", "albums", "album_id"),
    ("album_track", "track_id", "tracks", "track_id"),
    ("track_artist", "track_id", "tracks", "track_id"),
    ("track_artist", "artist_id", "artists", "artist_id"),
    ("artist_genre", "artist_id", "artists", "artist_id"),
]


def catalog_orphans(cat: Catalog) -> DataFrame:
    """One row per link check ('table.column') with the dangling link rows."""
    parts = [orphans(cat.table(c), col, cat.table(p), pcol, f"{c}.{col}")
             for c, col, p, pcol in ORPHAN_CHECKS]
    return reduce(DataFrame.unionByName, parts)


def track_number_gaps(album_track: DataFrame) -> DataFrame:
    """Albums whose track numbers are not exactly 1..n for n links."""
    n = F.col("tracks")
    per_album = (album_track.groupBy("album_id")
                 .agg(F.count(F.lit(1)).alias("tracks"),
                      F.max("track_number").alias("max_number"),
                      F.min("track_number").alias("_min"),
                      F.count("track_number").alias("_numbered"),
                      F.countDistinct("track_number").alias("_distinct"),
                      F.countDistinct(F.when(F.col("track_number") >= 1,
                                             F.col("track_number"))).alias("_in_range")))
    exact = ((F.col("_distinct") == n) & (F.col("_numbered") == n)
             & (F.col("_min") == 1) & (F.col("max_number") == n))
    missing = F.greatest(F.coalesce(F.col("max_number"), F.lit(0)) - F.col("_in_range"), F.lit(0))
    return (per_album.where(~exact)
            .select("album_id", F.col("tracks").cast("bigint"), "max_number",
                    missing.cast("bigint").alias("missing"),
                    (F.col("_numbered") - F.col("_distinct")).cast("bigint").alias("repeated")))


def same_name_tracks(album_track: DataFrame, tracks: DataFrame) -> DataFrame:
    """(album, name) pairs with two or more distinct tracks of that exact name."""
    named = (album_track.select("album_id", "track_id")
             .join(tracks.select("track_id", "name"), "track_id")
             .where(F.col("name").isNotNull()))
    return (named.groupBy("album_id", "name")
            .agg(F.countDistinct("track_id").alias("tracks"))
            .where(F.col("tracks") >= 2))


# Reference SQL (DuckDB dialect) over the landed tables.
TRACK_NUMBER_GAPS_SQL = CATALOG_TABLES_SQL + """
SELECT album_id, count(*) AS tracks, max(track_number) AS max_number,
       (SELECT count(*) FROM range(1, max(track_number) + 1) r(n)
        WHERE n NOT IN (SELECT track_number FROM cat_album_track x
                        WHERE x.album_id = t.album_id)) AS missing,
       count(*) - count(DISTINCT track_number) AS repeated
FROM cat_album_track t GROUP BY album_id
HAVING NOT (count(DISTINCT track_number) = count(*) AND min(track_number) = 1
            AND max(track_number) = count(*))"""

SAME_NAME_TRACKS_SQL = CATALOG_TABLES_SQL + """
SELECT l.album_id, t.name, count(DISTINCT t.track_id) AS tracks
FROM cat_album_track l JOIN cat_tracks t USING (track_id)
WHERE t.name IS NOT NULL
GROUP BY l.album_id, t.name HAVING count(DISTINCT t.track_id) >= 2"""

CATALOG_KEY_AUDIT_SQL = CATALOG_TABLES_SQL + """
SELECT * FROM (VALUES
  ('albums', (SELECT count(*) FROM cat_albums), 0, 0),
  ('tracks', (SELECT count(*) FROM cat_tracks), 0, 0),
  ('artists', (SELECT count(*) FROM cat_artists), 0, 0),
  ('artist_genre', (SELECT count(*) FROM cat_artist_genre), 0, 0),
  ('album_artist', (SELECT count(*) FROM cat_album_artist), 0, 0),
  ('album_track', (SELECT count(*) FROM cat_album_track), 0, 0),
  ('track_artist', (SELECT count(*) FROM cat_track_artist), 0, 0))
  t(table_name, rows, null_keys, repeated_keys)"""

CATALOG_ORPHANS_SQL = CATALOG_TABLES_SQL + """
SELECT * FROM (VALUES
  ('album_artist.album_id', (SELECT count(*) FROM cat_album_artist x
     WHERE x.album_id NOT IN (SELECT album_id FROM cat_albums))),
  ('album_artist.artist_id', (SELECT count(*) FROM cat_album_artist x
     WHERE x.artist_id NOT IN (SELECT artist_id FROM cat_artists))),
  ('album_track.album_id', (SELECT count(*) FROM cat_album_track x
     WHERE x.album_id NOT IN (SELECT album_id FROM cat_albums))),
  ('album_track.track_id', (SELECT count(*) FROM cat_album_track x
     WHERE x.track_id NOT IN (SELECT track_id FROM cat_tracks))),
  ('track_artist.track_id', (SELECT count(*) FROM cat_track_artist x
     WHERE x.track_id NOT IN (SELECT track_id FROM cat_tracks))),
  ('track_artist.artist_id', (SELECT count(*) FROM cat_track_artist x
     WHERE x.artist_id NOT IN (SELECT artist_id FROM cat_artists))),
  ('artist_genre.artist_id', (SELECT count(*) FROM cat_artist_genre x
     WHERE x.artist_id NOT IN (SELECT artist_id FROM cat_artists))))
  t(check_name, orphans)"""
