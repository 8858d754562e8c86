"""Fixed schemas of the landed inputs and of the stored catalog and outbox."""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)


def _fields(*pairs):
    return StructType([StructField(n, t, True) for n, t in pairs])


CREDIT = _fields(("id", StringType()), ("name", StringType()))
IMAGE = _fields(("url", StringType()), ("height", IntegerType()),
                ("width", IntegerType()))
TRACK_ITEM = _fields(
    ("id", StringType()), ("name", StringType()),
    ("track_number", IntegerType()), ("disc_number", IntegerType()),
    ("duration_ms", IntegerType()), ("explicit", BooleanType()),
    ("preview_url", StringType()), ("artists", ArrayType(CREDIT)))

# Landed inputs: one row per feed item, per fetched listing page, per artist
# lookup, and the digest's recipient list.
RELEASE_FEED = _fields(
    ("release_id", StringType()), ("collection_date", DateType()),
    ("feed_offset", IntegerType()), ("feed_index", IntegerType()),
    ("album_type", StringType()), ("name", StringType()),
    ("release_date", StringType()), ("total_tracks", IntegerType()),
    ("images", ArrayType(IMAGE)), ("artists", ArrayType(CREDIT)),
    ("landed_at", TimestampType()))

TRACK_PAGES = _fields(
    ("release_id", StringType()), ("page_offset", IntegerType()),
    ("page_total", IntegerType()), ("items", ArrayType(TRACK_ITEM)),
    ("collection_date", DateType()), ("landed_at", TimestampType()))

ARTIST_PROFILES = _fields(
    ("artist_id", StringType()), ("collection_date", DateType()),
    ("name", StringType()), ("popularity", IntegerType()),
    ("followers", LongType()), ("genres", ArrayType(StringType())),
    ("landed_at", TimestampType()))

GENRE_LOOKUPS = _fields(
    ("artist_id", StringType()), ("genres", ArrayType(StringType())),
    ("landed_at", TimestampType()))

RECIPIENTS = _fields(
    ("email_address", StringType()), ("name", StringType()),
    ("added_at", TimestampType()))

# Catalog tables.  Every stored row also carries ``first_seen`` (the collection
# date of its first sighting; files are sorted by it) and ``ingest_run`` (the id
# of the run that appended it).
CATALOG_COLUMNS = {
    "albums": _fields(("album_id", StringType()), ("collection_date", DateType()),
                      ("name", StringType()), ("release_date", StringType()),
                      ("image_url", StringType())),
    "tracks": _fields(("track_id", StringType()),
                      ("single_collection_date", DateType()),
                      ("name", StringType()), ("preview_url", StringType()),
                      ("single_track_number", IntegerType()),
                      ("single_release_date", StringType()),
                      ("single_image_url", StringType())),
    "artists": _fields(("artist_id", StringType()), ("name", StringType()),
                       ("popularity", IntegerType())),
    "artist_genre": _fields(("artist_id", StringType()), ("genre", StringType())),
    "album_artist": _fields(("album_id", StringType()), ("artist_id", StringType())),
    "album_track": _fields(("album_id", StringType()), ("track_id", StringType()),
                           ("track_number", IntegerType())),
    "track_artist": _fields(("track_id", StringType()), ("artist_id", StringType())),
}

CATALOG_KEYS = {
    "albums": ["album_id"],
    "tracks": ["track_id"],
    "artists": ["artist_id"],
    "artist_genre": ["artist_id", "genre"],
    "album_artist": ["album_id", "artist_id"],
    "album_track": ["album_id", "track_id"],
    "track_artist": ["track_id", "artist_id"],
}

# Append order: a release never becomes visible before its artists and links.
CATALOG_TABLES = ["artists", "artist_genre", "track_artist", "album_artist",
                  "album_track", "tracks", "albums"]
# Order used when reporting per-table figures.
REPORT_TABLES = ["albums", "tracks", "artists", "artist_genre", "album_artist",
                 "album_track", "track_artist"]

STORED_EXTRA = [("first_seen", DateType()), ("ingest_run", StringType())]


def stored_schema(table: str) -> StructType:
    base = CATALOG_COLUMNS[table]
    return StructType(list(base.fields)
                      + [StructField(n, t, True) for n, t in STORED_EXTRA])


QUARANTINE = _fields(("kind", StringType()), ("collection_date", DateType()),
                     ("release_id", StringType()), ("track_id", StringType()),
                     ("ingest_run", StringType()))

MESSAGES = _fields(("message_id", StringType()), ("run_date", DateType()),
                   ("part", LongType()), ("from_address", StringType()),
                   ("to_address", StringType()), ("subject", StringType()),
                   ("html", StringType()), ("cards", LongType()),
                   ("album_cards", LongType()), ("single_cards", LongType()))

DELIVERIES = _fields(("message_id", StringType()), ("run_date", DateType()),
                     ("part", LongType()), ("email_address", StringType()))

OUTBOX = {"messages": MESSAGES, "deliveries": DELIVERIES,
          "personal_messages": StructType([*MESSAGES.fields, StructField("genre", StringType())]),
          "personal_deliveries": DELIVERIES}

# Which publish of each outbox table counts for a run date: its largest number.
PUBLISHED = _fields(("run_date", DateType()), ("table_name", StringType()), ("publish", LongType()))
