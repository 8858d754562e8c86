"""Incremental ingestion: append only unseen rows to the catalog, then build
and publish the day's digest.

``ingest`` takes a batch of any number of collection days.  Each table's rows
are staged at their first sighting inside the batch and subtracted from what
is stored (a left anti-join on the table's key), so a rerun adds nothing and
processing days one at a time or many at once stores the same rows.  A stored
row gives way when the batch holds an earlier sighting of its key, so the order
in which days are ingested changes nothing either.  Tables
are appended in dependency order: artists and links before tracks and albums,
so no album or single is visible before its artists.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import feed_position
from ..operators.ranking import number_rows
from ..schemas import CATALOG_COLUMNS, CATALOG_KEYS, CATALOG_TABLES, REPORT_TABLES
from ..session import checkpointed
from ..sources.catalog_store import CatalogStore
from ..sources.landed import Landed
from . import digest, staging
from .catalog import CATALOG_TABLES_SQL, Catalog, stage_catalog
from .feed_audits import feed_order, first_items, quarantine_rejects

#: Track ids that every task may hold at a time, to look for them among all sightings.
MAX_SOUGHT_TRACKS = 1_000_000


def per_date_and_table(dates: DataFrame, counts: DataFrame, value: str) -> DataFrame:
    """Every (date, table) pair, with ``value`` from ``counts`` or 0."""
    names = F.array(*[F.lit(t) for t in REPORT_TABLES])
    grid = dates.select("collection_date", F.explode(names).alias("table_name"))
    return (grid.join(counts, ["collection_date", "table_name"], "left")
            .fillna(0, [value]).select("collection_date", "table_name", value))


def new_rows(batch: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not stored yet.

    Only the stored key columns are read.  They are first cut down to the
    keys the batch stages (a semi-join, broadcast when the batch's measured
    size allows, so the stored keys need not be shuffled), and the batch is
    anti-joined with what is left.
    """
    seen = stored.select(*keys).join(batch.select(*keys), keys, "left_semi")
    return batch.join(seen, keys, "left_anti")


def earlier_rows(batch: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` that are to replace stored rows: first seen on an
    earlier day, or on the same day but different, since more of that day has
    landed by now.  ``batch`` must hold all that has landed for its days."""
    values = [c for c in batch.columns if c not in keys]
    old = stored.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in values])
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in values])
    return (batch.join(old, keys).where((F.col("first_seen") <= F.col("_old_first_seen")) & changed)
            .select(*batch.columns))


def ingest(store: CatalogStore, landed: Landed, run_id: str | None = None,
           feed_limit: int | None = None) -> DataFrame:
    """Bring the seven tables up to date with a batch of whole days, and its
    null-id rejects into the quarantine.

    Unseen keys are appended; rows stored from a later sighting are revised.
    ``feed_limit`` takes only the first items of each day's feed, before routing
    and novelty checks; by default there is no limit.  Returns rows added per
    (first_seen date, table).
    """
    run_id = run_id or uuid.uuid4().hex
    if feed_limit is not None:
        landed = replace(landed, feed=first_items(landed.feed, feed_limit))
    store.ensure()
    first_day = landed.feed.agg(F.min("collection_date")).first()[0]
    staged = stage_catalog(landed, staging.stored_items(landed.feed, landed.pages))
    stored = store.catalog()
    store.write_quarantine(quarantine_rejects(landed.feed, landed.pages)
                           .withColumn("ingest_run", F.lit(run_id)))
    for table in CATALOG_TABLES:
        if stored.table(table).isEmpty():
            # Every key is new, so there is nothing to compare the rows with.
            store.append(table, staged.table(table).withColumn("ingest_run", F.lit(run_id)))
            continue
        keys, rows = CATALOG_KEYS[table], checkpointed(staged.table(table))
        fresh = new_rows(rows, stored.table(table), keys)
        # Only rows first seen from the batch's first day on can give way.
        later = stored.table(table).where(F.col("first_seen") >= F.lit(first_day).cast("date"))
        if not later.isEmpty():
            earlier = checkpointed(earlier_rows(rows, later, keys))
            if not earlier.isEmpty():
                store.revise(table, earlier.withColumn("ingest_run", F.lit(run_id)))
        store.append(table, fresh.withColumn("ingest_run", F.lit(run_id)))
    added = [store.appended(t).where(F.col("ingest_run") == run_id)
             .groupBy(F.col("first_seen").alias("collection_date"))
             .agg(F.count(F.lit(1)).alias("rows_added"))
             .withColumn("table_name", F.lit(t)) for t in REPORT_TABLES]
    return reduce(DataFrame.unionByName, added)


def take_over(store: CatalogStore, tables: dict[str, DataFrame], last_day: date) -> DataFrame:
    """Import an existing catalog, complete up to ``last_day``, as a starting
    state.  Returns the rows imported per table.

    Keys that are already stored are left alone, so a second import adds
    nothing, and rows with a null in their key go to the store's ``rejected``
    tables.  Rows that bear no collection date count as first seen on
    ``last_day``; later days can be ingested on top and change no imported row.
    """
    store.ensure()
    run_id, day = uuid.uuid4().hex, F.lit(last_day).cast("date")
    dates = {"albums": F.col("collection_date"), "tracks": F.col("single_collection_date")}
    counts = []
    for table in CATALOG_TABLES:
        keys = CATALOG_KEYS[table]
        rows = checkpointed(tables[table].withColumn("first_seen", F.coalesce(dates.get(table, day), day))
                            .withColumn("ingest_run", F.lit(run_id)))
        whole = reduce(lambda a, b: a & b, [F.col(key).isNotNull() for key in keys])
        store.reject(table, rows.where(~whole), run_id)
        fresh, stored = rows.where(whole).dropDuplicates(keys), store.read(table)
        # An empty table has nothing to compare the rows with.
        store.append(table, fresh if stored.isEmpty() else new_rows(fresh, stored, keys))
        counts.append(store.appended(table).where(F.col("ingest_run") == run_id)
                      .agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("imported")))
    return reduce(DataFrame.unionByName, counts)


def retract(store: CatalogStore, landed: Landed, days: list[date]) -> DataFrame:
    """Withdraw collection days that should never have been stored, and restore
    what the other days say.  ``landed`` is everything that has landed.

    Only keys first seen on these days can change: their first remaining
    sighting takes over, and those without one go.  Withdrawing a day again
    changes nothing; ingesting it again brings it back.  One row per table: keys
    ``removed``, keys ``changed`` in another column, and ``rows`` left.
    """
    days, run_id = sorted(set(days)), uuid.uuid4().hex
    counts = []
    if days:
        later = landed.for_dates(days[0], date.max)
        rest = Landed(*(df.where(~F.col("collection_date").isin(days))
                        for df in (later.feed, later.pages, later.profiles)))
        items = staging.stored_items(rest.feed, rest.pages)
        staged = of_tracks = stage_catalog(rest, items)
    all_lost = {table: checkpointed(store.read(table).where(F.col("first_seen").isin(days))) for table in CATALOG_TABLES}
    tracks = checkpointed(reduce(DataFrame.unionByName, [
        rows.select("track_id") for table, rows in all_lost.items() if "track_id" in CATALOG_KEYS[table]]).distinct())
    if days and tracks.count() <= MAX_SOUGHT_TRACKS:
        # Most tracks were never on these days; their sightings need no grouping.
        of_tracks = stage_catalog(rest, items.join(F.broadcast(tracks), "track_id", "left_semi"))
    # Releases go before the artists and links they need.
    for table in reversed(CATALOG_TABLES):
        removed = changed = 0
        keys, lost = CATALOG_KEYS[table], all_lost[table]
        if not lost.isEmpty():
            values = [c for c in CATALOG_COLUMNS[table].fieldNames() if c not in keys]
            differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in values], F.lit(False))
            old = lost.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in values])
            found = of_tracks if "track_id" in keys else staged
            back = checkpointed(found.table(table).join(old, keys).withColumn("_changed", differs)
                                .withColumn("ingest_run", F.lit(run_id)))
            gone = checkpointed(lost.join(back, keys, "left_anti"))
            removed, changed = gone.count(), back.where("_changed").count()
            store.revise(table, back)
            store.withdraw(table, gone)
        counts.append(store.read(table).agg(
            F.lit(table).alias("table_name"), F.lit(removed).cast("bigint").alias("removed"),
            F.lit(changed).cast("bigint").alias("changed"), F.count(F.lit(1)).alias("rows")))
    return reduce(DataFrame.unionByName, counts)


def feed_limit_coverage(landed: Landed, limits: list[int]) -> DataFrame:
    """Per feed limit and catalog table: the keys stored under the limit, and
    those that are stored only without it.

    Each key is staged once, with the smallest position in a day's feed that
    leads to it; that answers every limit.
    """
    placed = number_rows(landed.feed.select("*", feed_position()), ["collection_date"], feed_order(), "_place")
    # Staging carries a row's feed position along; here it is the row's place in its day.
    feed = checkpointed(placed.select(*[
        {"feed_offset": F.col("_place").cast("int"), "feed_index": F.lit(0)}.get(c, F.col(c)).alias(c)
        for c in landed.feed.columns]))
    items = staging.stored_items(feed, landed.pages)
    named, credits = items.where(F.col("track_id").isNotNull()), staging.all_credits(items, feed)
    days = ["artist_id", "collection_date"]
    genres = (landed.profiles.select(*days, F.explode("genres").alias("genre")).distinct()
              .join(credits.groupBy(*days).agg(F.min("feed_pos").alias("feed_pos")), days))
    sightings = {
        "albums": (staging.routed_rows(feed).where(F.col("album_type") == "album"), ["release_id"]),
        "tracks": (named, ["track_id"]),
        "artists": (credits, ["artist_id"]),
        "artist_genre": (genres, ["artist_id", "genre"]),
        "album_artist": (staging.release_credits(feed), ["release_id", "artist_id"]),
        "album_track": (named.where(F.col("album_type") == "album"), ["release_id", "track_id"]),
        "track_artist": (staging.track_credits(items), ["track_id", "artist_id"]),
    }
    limits = sorted(set(limits))
    reached = reduce(DataFrame.unionByName, [
        rows.groupBy(*keys).agg(F.min("feed_pos").alias("place"))
        .agg(F.count(F.lit(1)).alias("total"),
             F.array(*[F.count_if(F.col("place") <= n) for n in limits]).alias("kept"))
        .withColumn("table_name", F.lit(table)) for table, (rows, keys) in sightings.items()])
    return (reached.select("table_name", "total", F.posexplode("kept").alias("_i", "rows"))
            .select(F.element_at(F.array(*map(F.lit, limits)), F.col("_i") + 1).alias("feed_limit"),
                    "table_name", "rows", (F.col("total") - F.col("rows")).alias("missed")))


def batch_dates(landed: Landed) -> list:
    """The batch's collection dates in ascending order (one small row each)."""
    return [r[0] for r in landed.feed.select("collection_date").distinct()
            .orderBy("collection_date").collect()]


def ingest_days(store: CatalogStore, landed: Landed, days_per_batch: int | None = None,
                feed_limit: int | None = None) -> DataFrame:
    """Ingest landed days in ascending order, ``days_per_batch`` at a time
    (all at once when None), each under ``feed_limit`` if one is given.  One row
    per (collection date of the feed, table)."""
    spark = landed.feed.sparkSession
    if days_per_batch is None:
        counts = ingest(store, landed, feed_limit=feed_limit)
    else:
        dates = batch_dates(landed)
        parts = []
        for i in range(0, len(dates), days_per_batch):
            chunk = dates[i:i + days_per_batch]
            parts.append(checkpointed(ingest(store, landed.for_dates(chunk[0], chunk[-1]),
                                              feed_limit=feed_limit)))
        counts = reduce(DataFrame.unionByName, parts) if parts else None
    dates_df = landed.feed.select("collection_date").distinct()
    if counts is None:
        counts = spark.createDataFrame([], "collection_date date, table_name string, rows_added long")
    return per_date_and_table(dates_df, counts, "rows_added")


def rows_added_by_day(cat: Catalog, feed: DataFrame) -> DataFrame:
    """What day-by-day ingestion adds per (day, table), computed from the
    first-seen dates of the whole-history catalog in one pass."""
    counts = reduce(DataFrame.unionByName, [
        cat.table(t).groupBy(F.col("first_seen").alias("collection_date"))
        .agg(F.count(F.lit(1)).alias("rows_added")).withColumn("table_name", F.lit(t))
        for t in REPORT_TABLES])
    return per_date_and_table(feed.select("collection_date").distinct(), counts, "rows_added")


def catalog_growth(rows_added: DataFrame) -> DataFrame:
    """Running size of each table as of every collection day.  One group per
    table holding one row per day."""
    upto = Window.partitionBy("table_name").orderBy("collection_date").rowsBetween(
        Window.unboundedPreceding, 0)
    return rows_added.select("collection_date", "table_name",
                             F.sum("rows_added").over(upto).cast("bigint").alias("rows_total"))


def key_sightings(landed: Landed) -> DataFrame:
    """(table_name, key, collection_date) for every key a day's batch
    contributes to each table, distinct."""
    items = staging.feed_items(landed.feed, landed.pages, distinct_pages=False)
    named = items.where(F.col("track_id").isNotNull())
    credits = staging.all_credits(items, landed.feed)
    tc = staging.track_credits(items)
    rc = staging.release_credits(landed.feed)
    genre_days = (landed.profiles.select("artist_id", "collection_date",
                                         F.explode("genres").alias("genre")).distinct()
                  .join(credits.select("artist_id", "collection_date").distinct(),
                        ["artist_id", "collection_date"], "left_semi"))
    albums = staging.routed_rows(landed.feed).where(F.col("album_type") == "album")

    def keyed(df, table, *cols):
        return df.select(F.lit(table).alias("table_name"),
                         F.array(*[F.col(c) for c in cols]).alias("key"), "collection_date")

    parts = [
        keyed(albums, "albums", "release_id"),
        keyed(named, "tracks", "track_id"),
        keyed(credits, "artists", "artist_id"),
        keyed(genre_days, "artist_genre", "artist_id", "genre"),
        keyed(rc, "album_artist", "release_id", "artist_id"),
        keyed(named.where(F.col("album_type") == "album"), "album_track", "release_id", "track_id"),
        keyed(tc, "track_artist", "track_id", "artist_id"),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def batch_novelty(landed: Landed) -> DataFrame:
    """Per day and table: keys the day's batch stages, how many an earlier
    day already stored, and how many are new."""
    sightings = key_sightings(landed)
    # A key's group holds one row per day it was seen.
    first = F.min("collection_date").over(Window.partitionBy("table_name", "key"))
    counts = (sightings.withColumn("_first", first)
              .groupBy("collection_date", "table_name")
              .agg(F.count(F.lit(1)).alias("staged"),
                   F.count(F.when(F.col("_first") < F.col("collection_date"), 1)).alias("stored_before")))
    dates = landed.feed.select("collection_date").distinct()
    grid = per_date_and_table(dates, counts.select("collection_date", "table_name", "staged"), "staged")
    before = counts.select("collection_date", "table_name", "stored_before")
    return (grid.join(before, ["collection_date", "table_name"], "left")
            .fillna(0, ["stored_before"])
            .select("collection_date", "table_name", "staged", "stored_before",
                    (F.col("staged") - F.col("stored_before")).alias("new_keys")))


def publish(store: CatalogStore, recipients: DataFrame, run_dates: list, as_of: bool = False,
            max_cards: int = digest.DEFAULT_MAX_CARDS, sender: str = digest.DEFAULT_SENDER,
            title: str = digest.DEFAULT_TITLE, subject: str = digest.DEFAULT_SUBJECT) -> DataFrame:
    """Build the digests of ``run_dates`` from the stored catalog, without
    ingesting, and replace those dates' messages and deliveries in the outbox.

    ``as_of`` builds each date from what was stored by then instead of all
    that is stored now.  One row per distinct run date, with zeros for a date
    without cards, which publishes nothing and loses what it had.
    """
    run_dates = sorted(set(run_dates))
    d = digest.build_digest(store.catalog(), as_of=as_of, run_dates=run_dates, max_cards=max_cards)
    albums_html, singles_html = d.rendered_cards()
    messages = checkpointed(digest.digest_messages(d.parts, albums_html, singles_html, title=title,
                                                   sender=sender, subject=subject))
    deliveries = digest.digest_deliveries(messages.select("run_date", "part"), recipients, sender)
    dates = store.spark.createDataFrame([(day,) for day in run_dates], "run_date date")
    store.publish(dates, messages=messages,
                  deliveries=deliveries.select("message_id", "run_date", "part", "email_address"))
    sent = (messages.groupBy("run_date")
            .agg(F.sum("album_cards").alias("album_cards"), F.sum("single_cards").alias("single_cards"),
                 F.count(F.lit(1)).alias("messages")))
    addressed = (store.read_outbox("deliveries").join(sent, "run_date", "left_semi")
                 .groupBy("run_date").agg(F.count(F.lit(1)).alias("deliveries")))
    return (dates.join(sent, "run_date", "left").join(addressed, "run_date", "left").fillna(0)
            .select("run_date", *[F.col(c).cast("bigint") for c in (
                "album_cards", "single_cards", "messages", "deliveries")]))


def changed_digests(store: CatalogStore, run_id: str) -> list[date]:
    """Run dates whose digests can differ through what one ingestion stored.

    A digest holds what was first seen by its day, so a change counts from its
    own day on.  It is followed from artists to tracks and albums, and from
    tracks to albums; a release that moved to an earlier day counts on both.
    """
    rows = {table: store.versions(table) for table in CATALOG_TABLES}
    singles = rows["tracks"].where(F.col("single_collection_date").isNotNull())
    # A day that got releases of its own is concerned anyway; only what the
    # other days show has to be followed.
    own = F.coalesce(F.col("ingest_run") == run_id, F.lit(False))
    shown = (rows["albums"].select("first_seen", own.alias("own")).unionByName(singles.select("first_seen", own.alias("own")))
             .where(F.col("first_seen").isNotNull()).groupBy("first_seen").agg(F.max("own").alias("own")).collect())
    found, others = [r["first_seen"] for r in shown if r["own"]], [r["first_seen"] for r in shown if not r["own"]]
    if not others:
        return sorted(found)

    def stored(table: str, key: str) -> DataFrame:
        return rows[table].where(F.col("ingest_run") == run_id).select(key, F.col("first_seen").alias("since"))

    def linked(table: str, changes: DataFrame, by: str, key: str) -> DataFrame:
        return rows[table].join(changes, by).select(key, F.greatest("first_seen", "since").alias("since"))

    def earliest(key: str, *changes: DataFrame) -> DataFrame:
        return reduce(DataFrame.unionByName, changes).groupBy(key).agg(F.min("since").alias("since"))

    artists = checkpointed(earliest("artist_id", stored("artists", "artist_id"), stored("artist_genre", "artist_id")))
    tracks = checkpointed(earliest("track_id", stored("tracks", "track_id"), stored("track_artist", "track_id"),
                                   linked("track_artist", artists, "artist_id", "track_id")))
    albums = earliest("album_id", *[stored(t, "album_id") for t in ("albums", "album_artist", "album_track")],
                      linked("album_artist", artists, "artist_id", "album_id"),
                      linked("album_track", tracks, "track_id", "album_id"))
    on_others = F.col("first_seen").isin(others)
    days = (rows["albums"].where(on_others).join(albums, "album_id").select("first_seen", "since")
            .unionByName(singles.where(on_others).join(tracks, "track_id").select("first_seen", "since"))
            .where(F.col("first_seen") >= F.col("since")).select("first_seen").distinct())
    return sorted([*found, *(r[0] for r in days.collect())])


def daily_run(store: CatalogStore, landed: Landed, recipients: DataFrame,
              max_cards: int = digest.DEFAULT_MAX_CARDS, sender: str = digest.DEFAULT_SENDER,
              title: str = digest.DEFAULT_TITLE, subject: str = digest.DEFAULT_SUBJECT) -> DataFrame:
    """Ingest the batch, then build and publish the digest of each of its
    days from the catalog as stored on that day.  Days without cards publish
    nothing; rebuilding a day replaces its outbox rows.  One row per run date."""
    counts = ingest_days(store, landed)
    run_dates = [r[0] for r in landed.feed.select("collection_date").distinct().collect()]
    published = publish(store, recipients, run_dates, True, max_cards, sender, title, subject)
    added = (counts.where(F.col("table_name").isin("albums", "tracks"))
             .groupBy(F.col("collection_date").alias("run_date"))
             .pivot("table_name", ["albums", "tracks"]).agg(F.sum("rows_added")))
    return (added.join(published, "run_date", "left")
            .fillna(0, ["messages", "album_cards", "single_cards"])
            .select("run_date", F.col("albums").cast("bigint").alias("albums_added"),
                    F.col("tracks").cast("bigint").alias("tracks_added"),
                    F.col("album_cards").cast("bigint"), F.col("single_cards").cast("bigint"),
                    F.col("messages").cast("bigint")))


# Reference SQL (DuckDB dialect): rows each day adds per table, from the
# first-sighting dates of the whole-history catalog.
_FIRST_SEEN_SQL = CATALOG_TABLES_SQL + """,
first_seen AS (
  SELECT 'albums' AS table_name, collection_date FROM cat_albums
  UNION ALL
  SELECT 'tracks', min(collection_date) FROM items WHERE track_id IS NOT NULL GROUP BY track_id
  UNION ALL
  SELECT 'artists', min(collection_date) FROM credits GROUP BY artist_id
  UNION ALL
  SELECT 'artist_genre', min(p.collection_date)
  FROM (SELECT artist_id, collection_date, unnest(genres) AS genre FROM artist_profiles) p
  WHERE EXISTS (SELECT 1 FROM credits c WHERE c.artist_id = p.artist_id
                AND c.collection_date = p.collection_date)
  GROUP BY p.artist_id, p.genre
  UNION ALL
  SELECT 'album_artist', min(collection_date) FROM release_credits GROUP BY release_id, artist_id
  UNION ALL
  SELECT 'album_track', min(collection_date) FROM items
  WHERE album_type = 'album' AND track_id IS NOT NULL GROUP BY release_id, track_id
  UNION ALL
  SELECT 'track_artist', min(collection_date) FROM track_credits GROUP BY track_id, artist_id),
grid AS (
  SELECT d.collection_date, t.table_name
  FROM (SELECT DISTINCT collection_date FROM release_feed) d,
       (VALUES ('albums'), ('tracks'), ('artists'), ('artist_genre'), ('album_artist'),
               ('album_track'), ('track_artist')) t(table_name)),
added AS (
  SELECT g.collection_date, g.table_name,
         (SELECT count(*) FROM first_seen f WHERE f.table_name = g.table_name
          AND f.collection_date = g.collection_date) AS rows_added
  FROM grid g)"""

INGEST_DAILY_SQL = _FIRST_SEEN_SQL + "\nSELECT * FROM added"

CATALOG_GROWTH_SQL = _FIRST_SEEN_SQL + """
SELECT collection_date, table_name,
       sum(rows_added) OVER (PARTITION BY table_name ORDER BY collection_date)::BIGINT AS rows_total
FROM added"""

BATCH_NOVELTY_SQL = CATALOG_TABLES_SQL + """,
sightings AS (
  SELECT DISTINCT 'albums' AS table_name, [release_id] AS key, collection_date
  FROM release_feed WHERE release_id IS NOT NULL AND album_type = 'album'
  UNION ALL
  SELECT DISTINCT 'tracks', [track_id], collection_date FROM items WHERE track_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'artists', [artist_id], collection_date FROM credits
  UNION ALL
  SELECT DISTINCT 'artist_genre', [p.artist_id, p.genre], p.collection_date
  FROM (SELECT artist_id, collection_date, unnest(genres) AS genre FROM artist_profiles) p
  WHERE EXISTS (SELECT 1 FROM credits c WHERE c.artist_id = p.artist_id
                AND c.collection_date = p.collection_date)
  UNION ALL
  SELECT DISTINCT 'album_artist', [release_id, artist_id], collection_date FROM release_credits
  UNION ALL
  SELECT DISTINCT 'album_track', [release_id, track_id], collection_date FROM items
  WHERE album_type = 'album' AND track_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'track_artist', [track_id, artist_id], collection_date FROM track_credits),
flagged AS (
  SELECT *, min(collection_date) OVER (PARTITION BY table_name, key) < collection_date AS seen
  FROM sightings),
grid AS (
  SELECT d.collection_date, t.table_name
  FROM (SELECT DISTINCT collection_date FROM release_feed) d,
       (VALUES ('albums'), ('tracks'), ('artists'), ('artist_genre'), ('album_artist'),
               ('album_track'), ('track_artist')) t(table_name))
SELECT g.collection_date, g.table_name, count(f.key) AS staged,
       count(f.key) FILTER (WHERE f.seen) AS stored_before,
       count(f.key) FILTER (WHERE NOT f.seen) AS new_keys
FROM grid g LEFT JOIN flagged f USING (collection_date, table_name)
GROUP BY ALL"""
