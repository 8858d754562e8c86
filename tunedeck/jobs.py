"""Published jobs.  Each takes ``(spark, root)``, where ``root`` is the folder
holding the landed tables, and returns a DataFrame.

Jobs only read and compose; the work lives in ``plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import (approx, catalog_audits, digest, feed_audits, graph, ingest, insights,
                    profiles, staging)
from .plans.catalog import Catalog, stage_catalog
from .session import checkpointed, scratch_dir
from .sources.catalog_store import CatalogStore
from .sources.landed import (read_artist_profiles, read_genre_lookups, read_landed,
                             read_recipients, read_release_feed, read_track_pages)
from .streaming import jobs as streams
from .streaming import status as status_stream


def catalog(spark: SparkSession, root: str, shared_items: bool = False) -> Catalog:
    """The catalog as ingesting every landed collection day would store it.

    With ``shared_items`` the feed's listings are checkpointed once, for jobs
    whose several stages (each ranking materialises its input) would otherwise
    join them with the feed again each time.
    """
    landed = read_landed(spark, root)
    if not shared_items:
        return stage_catalog(landed)
    return stage_catalog(landed, staging.stored_items(landed.feed, landed.pages))


def catalog_albums(spark: SparkSession, root: str) -> DataFrame:
    """Stored albums, one per album id, frozen at first sighting."""
    return catalog(spark, root).public("albums")


def catalog_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Stored album and single tracks, one per track id, first sighting wins."""
    return catalog(spark, root).public("tracks")


def catalog_artists(spark: SparkSession, root: str) -> DataFrame:
    """Stored artists: first credit's name, popularity looked up that day."""
    return catalog(spark, root).public("artists")


def catalog_artist_genre(spark: SparkSession, root: str) -> DataFrame:
    """Every genre looked up for an artist on a day the artist was credited."""
    return catalog(spark, root).public("artist_genre")


def catalog_album_artist(spark: SparkSession, root: str) -> DataFrame:
    """Album-to-artist links from release credits of every album appearance."""
    return catalog(spark, root).public("album_artist")


def catalog_album_track(spark: SparkSession, root: str) -> DataFrame:
    """Album-to-track links with the track number at first sighting."""
    return catalog(spark, root).public("album_track")


def catalog_track_artist(spark: SparkSession, root: str) -> DataFrame:
    """Track-to-artist links from every listed album and single track."""
    return catalog(spark, root).public("track_artist")


# ---------------------------------------------------------------- digest

def _digest(spark: SparkSession, root: str, **options) -> digest.Digest:
    return digest.build_digest(catalog(spark, root, shared_items=True), **options)


def album_credits(spark: SparkSession, root: str) -> DataFrame:
    """Flat credits of each day's new albums, one row per album and artist."""
    return digest.album_credits(catalog(spark, root))


def album_track_credits(spark: SparkSession, root: str) -> DataFrame:
    """Flat track credits of each day's new albums."""
    landed = read_landed(spark, root)
    return digest.album_track_credits(stage_catalog(landed, staging.shared_items(landed.feed, landed.pages)))


def single_credits(spark: SparkSession, root: str) -> DataFrame:
    """Flat credits of each day's new single tracks."""
    return digest.single_credits(catalog(spark, root))


def album_cards(spark: SparkSession, root: str) -> DataFrame:
    """Each day's new albums as ranked cards with artists and genres."""
    return _digest(spark, root).album_cards


def single_cards(spark: SparkSession, root: str) -> DataFrame:
    """Each day's new single tracks as ranked cards with artists and genres."""
    return _digest(spark, root).single_cards


def _listed_albums(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(run_date, album_id) of every album card, and the track lines under the
    cards.  Nothing is ranked, so both come from one pass over the listings."""
    landed = read_landed(spark, root)
    cat = stage_catalog(landed, staging.shared_items(landed.feed, landed.pages))
    credits = digest.album_credits(cat)
    cards = digest.card_albums(credits)
    return cards, digest.album_track_lines(cards, digest.album_track_credits(cat), credits)


def album_track_lines(spark: SparkSession, root: str) -> DataFrame:
    """Ordered track lines under each album card, with featured guests."""
    return _listed_albums(spark, root)[1]


def album_tracklists(spark: SparkSession, root: str) -> DataFrame:
    """Each album card with its ordered track lines nested in one row."""
    return digest.album_tracklists(*_listed_albums(spark, root))


def digest_status(spark: SparkSession, root: str) -> DataFrame:
    """Per collection day: new albums and singles and whether a digest goes out."""
    landed = read_landed(spark, root)
    cat = stage_catalog(landed)
    return digest.digest_status(landed.feed, digest.album_credits(cat),
                                digest.single_credits(cat))


def digest_parts(spark: SparkSession, root: str,
                 max_cards: int = digest.DEFAULT_MAX_CARDS) -> DataFrame:
    """Which card goes into which bounded message part, in digest order."""
    return _digest(spark, root, max_cards=max_cards).parts


def render_track_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each album track line rendered as an HTML heading."""
    return digest.render_track_lines(album_track_lines(spark, root))


def render_single_cards(spark: SparkSession, root: str) -> DataFrame:
    """Each single card rendered as an HTML block."""
    return digest.render_single_cards(_digest(spark, root).single_cards)


def render_album_cards(spark: SparkSession, root: str) -> DataFrame:
    """Each album card rendered as an HTML block including its track lines."""
    d = _digest(spark, root)
    return digest.render_album_cards(d.album_cards,
                                     digest.render_track_lines(d.album_track_lines))


def _published(spark: SparkSession, root: str, store_root: str | None, name: str,
               rows: DataFrame) -> DataFrame:
    """``rows`` published in the outbox of a store for all days of the feed,
    and read back from it."""
    store = CatalogStore(spark, store_root or scratch_dir(spark, "outbox"))
    days = read_release_feed(spark, root).select(F.col("collection_date").alias("run_date"))
    store.publish(days, **{name: rows})
    return store.read_outbox(name)


def digest_messages(spark: SparkSession, root: str, store_root: str | None = None,
                    max_cards: int = digest.DEFAULT_MAX_CARDS, sender: str = digest.DEFAULT_SENDER,
                    title: str = digest.DEFAULT_TITLE,
                    subject: str = digest.DEFAULT_SUBJECT) -> DataFrame:
    """The outbox's messages: one rendered HTML message per digest part."""
    d = _digest(spark, root, max_cards=max_cards)
    albums, singles = d.rendered_cards()
    return _published(spark, root, store_root, "messages", digest.digest_messages(
        d.parts, albums, singles, title=title, sender=sender, subject=subject))


def digest_deliveries(spark: SparkSession, root: str, store_root: str | None = None,
                      sender: str = digest.DEFAULT_SENDER,
                      max_cards: int = digest.DEFAULT_MAX_CARDS) -> DataFrame:
    """The outbox's deliveries: one per digest part and distinct address."""
    cat = catalog(spark, root)
    parts = digest.part_numbers(digest.album_credits(cat), digest.single_credits(cat), max_cards)
    recipients = read_recipients(spark, root)
    deliveries = digest.digest_deliveries(parts, recipients, sender).select(
        "message_id", "run_date", "part", "email_address")
    return _published(spark, root, store_root, "deliveries", deliveries).select(
        "run_date", "part", "email_address")


def recipients_clean(spark: SparkSession, root: str) -> DataFrame:
    """The recipient list reduced to one row per normalised address."""
    return digest.recipients_clean(read_recipients(spark, root))


# ---------------------------------------------------------------- landed audits

def route_releases(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows per day by raw type and route (album, single, dropped, rejected)."""
    return feed_audits.route_releases(read_release_feed(spark, root))


def limit_feed(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first n items of each day's feed, before routing."""
    return feed_audits.limit_feed(read_release_feed(spark, root), n)


def unrepeated_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows occurring exactly once; every copy of a repeat is dropped."""
    return feed_audits.unrepeated_feed_rows(read_release_feed(spark, root))


def feed_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Null ids and repeated (day, release) keys in the landed feed."""
    return feed_audits.feed_key_violations(read_release_feed(spark, root))


def feed_reappearance_stats(spark: SparkSession, root: str) -> DataFrame:
    """How often and over how many days each release came back."""
    return feed_audits.feed_reappearance_stats(read_release_feed(spark, root))


def release_name_changes(spark: SparkSession, root: str) -> DataFrame:
    """Releases whose landed name changed between appearances."""
    return feed_audits.release_name_changes(read_release_feed(spark, root))


def release_type_changes(spark: SparkSession, root: str) -> DataFrame:
    """Releases whose raw type changed between appearances."""
    return feed_audits.release_type_changes(read_release_feed(spark, root))


def artist_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Ids credited under several names and names shared by several ids."""
    return feed_audits.artist_name_variants(read_release_feed(spark, root),
                                            read_track_pages(spark, root))


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every landed release, track or credit that has a null id."""
    return feed_audits.quarantine_rejects(read_release_feed(spark, root),
                                          read_track_pages(spark, root))


def late_digest_dates(spark: SparkSession, root: str) -> DataFrame:
    """Days whose data kept landing after the day closed."""
    return feed_audits.late_digest_dates(read_release_feed(spark, root),
                                         read_track_pages(spark, root))


def incomplete_listings(spark: SparkSession, root: str) -> DataFrame:
    """Album and single appearances whose pages miss part of the listing."""
    return feed_audits.incomplete_listings(read_release_feed(spark, root),
                                           read_track_pages(spark, root))


def missing_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Credited artists without a lookup on the day of their credit."""
    landed = read_landed(spark, root)
    return feed_audits.missing_profiles(landed.feed, landed.pages, landed.profiles)


# ---------------------------------------------------------------- catalog audits

def catalog_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Null and repeated primary keys in the seven catalog tables."""
    return catalog_audits.catalog_key_audit(catalog(spark, root, shared_items=True))


def catalog_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Catalog links pointing at rows that do not exist."""
    return catalog_audits.catalog_orphans(catalog(spark, root, shared_items=True))


def track_number_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Albums whose stored track numbers are not exactly 1..n."""
    return catalog_audits.track_number_gaps(catalog(spark, root).album_track)


def same_name_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Albums listing different tracks under one name."""
    cat = catalog(spark, root)
    return catalog_audits.same_name_tracks(cat.album_track, cat.tracks)


# ---------------------------------------------------------------- insights

def daily_release_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per day: what the feed brought and what was new to the catalog."""
    landed = read_landed(spark, root)
    return insights.daily_release_volume(landed.feed, stage_catalog(landed))


def weekday_release_pattern(spark: SparkSession, root: str) -> DataFrame:
    """New albums and single tracks per weekday."""
    return insights.weekday_release_pattern(daily_release_volume(spark, root))


def release_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Days between an album's stated release date and its first collection."""
    return insights.release_lead_time(catalog(spark, root).albums)


def preview_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the share of newly stored tracks with a playable preview."""
    return insights.preview_coverage(catalog(spark, root))


def genre_daily_new_releases(spark: SparkSession, root: str) -> DataFrame:
    """Per day and genre, new album and single cards carrying it."""
    d = _digest(spark, root)
    return insights.genre_daily_new_releases(d.album_card_rows, d.single_card_rows)


def artist_release_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per stored artist: albums, single tracks, album tracks and active span."""
    return insights.artist_release_counts(catalog(spark, root))


def top_artists_monthly(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Per month, the artists on the most new digest cards."""
    cat = catalog(spark, root)
    return insights.top_artists_monthly(digest.album_credits(cat), digest.single_credits(cat),
                                        cat.artists, n)


def repeat_announcements(spark: SparkSession, root: str) -> DataFrame:
    """Digest cards that repeat earlier news under a new id."""
    cat = catalog(spark, root)
    return insights.repeat_announcements(digest.album_credits(cat), digest.single_credits(cat))


def featured_artist_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Guests on album artists' tracks and how often."""
    return insights.featured_artist_pairs(catalog(spark, root))


def single_to_album_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Tracks first announced on a single that an album lists later."""
    return insights.single_to_album_tracks(catalog(spark, root))


def stale_popularity(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    """Stored artists whose frozen popularity drifted from the latest lookup."""
    landed = read_landed(spark, root)
    return insights.stale_popularity(stage_catalog(landed).artists,
                                     staging.popularity_of_day(landed.profiles), threshold)


def recipient_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly growth of the digest audience by distinct address."""
    return insights.recipient_growth(digest.recipients_clean(read_recipients(spark, root)))


# ---------------------------------------------------------------- artist lookups

def artist_profile_of_day(spark: SparkSession, root: str) -> DataFrame:
    """One profile per artist and day, the earliest landed lookup."""
    return profiles.artist_profile_of_day(read_artist_profiles(spark, root))


def popularity_history(spark: SparkSession, root: str) -> DataFrame:
    """Each artist's popularity as periods of unchanged value."""
    return profiles.popularity_history(read_artist_profiles(spark, root))


def artist_genre_history(spark: SparkSession, root: str) -> DataFrame:
    """When each genre first and last appeared in an artist's lookups."""
    return profiles.artist_genre_history(read_artist_profiles(spark, root))


# ---------------------------------------------------------------- ingestion

def ingest_daily(spark: SparkSession, root: str, store_root: str | None = None,
                 days_per_batch: int | None = None) -> DataFrame:
    """Ingest every landed day into a catalog store and report rows added
    per (day, table).  The store defaults to a new folder below the session's
    shared checkpoint folder."""
    store = CatalogStore(spark, store_root or scratch_dir(spark, "catalog"))
    return checkpointed(ingest.ingest_days(store, read_landed(spark, root), days_per_batch))


def batch_novelty(spark: SparkSession, root: str) -> DataFrame:
    """Per day and table: staged keys, keys stored earlier, and new keys."""
    return ingest.batch_novelty(read_landed(spark, root))


def catalog_growth(spark: SparkSession, root: str) -> DataFrame:
    """Size of each catalog table as of every collection day."""
    landed = read_landed(spark, root)
    cat = stage_catalog(landed, staging.shared_items(landed.feed, landed.pages))
    return ingest.catalog_growth(ingest.rows_added_by_day(cat, landed.feed))


def feed_limit_coverage(spark: SparkSession, root: str, limits: tuple[int, ...] = (10, 50, 100)) -> DataFrame:
    """What the catalog would hold, and miss, if only the first items of each
    day's feed were ingested, for several limits."""
    return ingest.feed_limit_coverage(read_landed(spark, root), list(limits))


def daily_run(spark: SparkSession, root: str, store_root: str | None = None,
              max_cards: int = digest.DEFAULT_MAX_CARDS) -> DataFrame:
    """Ingest the landed days, then build and publish each day's digest to
    the outbox tables.  One row per run date."""
    store = CatalogStore(spark, store_root or scratch_dir(spark, "catalog"))
    return checkpointed(ingest.daily_run(store, read_landed(spark, root),
                                         read_recipients(spark, root), max_cards))


def republish_digests(spark: SparkSession, root: str, run_dates: list | None = None,
                      max_cards: int = digest.DEFAULT_MAX_CARDS) -> DataFrame:
    """Publish digests again from the stored catalog, without ingesting; by
    default those of days whose data kept landing after the day closed.

    The stored catalog is that of all landed days, filled here in a new store.
    """
    store = CatalogStore(spark, scratch_dir(spark, "catalog"))
    ingest.ingest_days(store, read_landed(spark, root)).count()
    if run_dates is None:
        run_dates = [r["collection_date"] for r in late_digest_dates(spark, root).collect()]
    return ingest.publish(store, read_recipients(spark, root), run_dates, max_cards=max_cards)


def retract_days(spark: SparkSession, root: str, days: list | None = None) -> DataFrame:
    """Withdraw collection days from the stored catalog, by default the day
    with the longest feed (the first of several), and restore what others say.

    The stored catalog is that of all landed days, filled here in a new store.
    """
    landed = read_landed(spark, root)
    store = CatalogStore(spark, scratch_dir(spark, "catalog"))
    ingest.ingest(store, landed)
    if days is None:
        longest = (landed.feed.groupBy("collection_date").count()
                   .orderBy(F.desc("count"), "collection_date").first())
        days = [longest["collection_date"]] if longest else []
    return ingest.retract(store, landed, days)


# ---------------------------------------------------------------- estimates

def approx_distinct_artists_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct credited artists per day, with exact credit counts."""
    return approx.approx_distinct_artists_daily(read_release_feed(spark, root),
                                                read_track_pages(spark, root))


def approx_popularity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of stored popularity per genre."""
    return approx.approx_popularity_quantiles(catalog(spark, root))


def approx_top_genres_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Genres carried by at least one percent of a month's digest cards."""
    d = _digest(spark, root)
    return approx.approx_top_genres_monthly(d.album_card_rows, d.single_card_rows)


# ---------------------------------------------------------------- co-credit graph

def artist_collaboration_edges(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of artists credited together on stored tracks."""
    return graph.artist_collaboration_edges(catalog(spark, root).track_artist)


def artist_collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected communities of the co-credit graph."""
    cat = catalog(spark, root)
    edges = checkpointed(graph.artist_collaboration_edges(cat.track_artist))
    return graph.artist_collaboration_components(cat.artists, edges)


def artist_collaboration_rank(spark: SparkSession, root: str) -> DataFrame:
    """Artists ranked by damped random-walk centrality."""
    edges = checkpointed(graph.artist_collaboration_edges(catalog(spark, root).track_artist))
    return graph.artist_collaboration_rank(edges)


def similar_artists(spark: SparkSession, root: str) -> DataFrame:
    """For each artist, the five artists with the most similar collaborators."""
    edges = checkpointed(graph.artist_collaboration_edges(catalog(spark, root).track_artist))
    return graph.similar_artists(edges)


def artist_genre_inference(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Suggested genres for artists whose lookups list none."""
    landed = read_landed(spark, root)
    cat = stage_catalog(landed)
    edges = checkpointed(graph.artist_collaboration_edges(cat.track_artist))
    # Stored artists with their genres are few, while each reading of either
    # table goes through all listings.  One pass serves all readers.
    known = checkpointed(cat.artists.select("artist_id").join(digest.artist_genre_lists(cat), "artist_id", "left"))
    genres = known.select("artist_id", F.explode("genre_links.genre").alias("genre"))
    return graph.artist_genre_inference(known.select("artist_id"), genres, edges, landed.profiles, n)


def genre_suggestion_check(spark: SparkSession, root: str) -> DataFrame:
    """Genres suggested for held-out artists, and whether they are right."""
    edges = checkpointed(graph.artist_collaboration_edges(catalog(spark, root).track_artist))
    return graph.genre_suggestion_check(edges, read_genre_lookups(spark, root))


# ---------------------------------------------------------------- streaming

def _stream_once(spark: SparkSession, root: str, label: str, start) -> str:
    work = scratch_dir(spark, label)
    streams.run_to_end(start(spark, root, work))
    return work


def feed_first_seen_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each release's first sighting, kept by a streaming job over the feed."""
    work = _stream_once(spark, root, "first-seen", streams.start_feed_first_seen)
    return streams.feed_first_seen(spark, work)


def landing_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed per table and UTC hour, counted by a streaming job."""
    work = _stream_once(spark, root, "landing-hourly", streams.start_landing_hourly)
    return streams.landing_hourly(spark, work)


def ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Catalog table sizes after a streaming job ingested the landed files."""
    work = _stream_once(spark, root, "ingest-stream", streams.start_ingest)
    return streams.catalog_sizes(spark, work)


def digest_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-day digest status kept current by two chained streaming jobs."""
    work = _stream_once(spark, root, "status-stream", status_stream.start_sightings)
    streams.run_to_end(status_stream.start_status(spark, work))
    return status_stream.digest_status(spark, work)


def digest_stream(spark: SparkSession, root: str) -> DataFrame:
    """The outbox after a streaming job ingested the landed files and published
    every digest they reach: one row per message, with its deliveries."""
    work = scratch_dir(spark, "digest-stream")
    streams.run_to_end(streams.start_digests(spark, root, work, recipients_root=root))
    return streams.published_messages(spark, work)
