"""Staging: flatten landed feed rows, listing pages and credits.

Every staged row carries the order key of a sighting, so "first sighting wins"
becomes a grouped ``min`` over structs that starts with that key.  Such
aggregates combine map-side, which keeps a hot key (one artist on a tenth of
all credits) from landing whole in one task.

Order of sightings: collection_date, then feed position (feed_offset +
feed_index), then the item's position in its listing (page_offset + index),
then the credit's position within the item.  Within one feed row, track credits
come before the release's own credits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import feed_position, first_image_url
from ..session import checkpointed

ROUTES = ("album", "single")


def routed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows that are stored: a non-null id and a type of exactly 'album'
    or 'single' (case and spaces matter).  Repeated rows are kept."""
    return (feed.where(F.col("release_id").isNotNull()
                       & F.col("album_type").isin(*ROUTES))
            .select("release_id", "collection_date", feed_position(),
                    "album_type", "name", "release_date",
                    first_image_url().alias("image_url"), "artists",
                    "landed_at", "total_tracks"))


def listings(pages: DataFrame) -> DataFrame:
    """One row per (release_id, collection_date) with its distinct pages.

    Pages equal in (release_id, collection_date, page_offset) are copies of one
    fetch; the group keeps each copy once.  Pages are dealt by release, as the
    feed join needs them, so that join reuses this shuffle.
    """
    return (pages.repartition("release_id").groupBy("release_id", "collection_date")
            .agg(F.array_distinct(F.collect_list(
                F.struct("page_offset", "items"))).alias("pages")))


def page_rows(pages: DataFrame, distinct: bool = True) -> DataFrame:
    """(release_id, collection_date, page_offset, items) per landed page,
    repeated copies of a page kept once when ``distinct``.

    First-sighting minimums and distinct link sets are unchanged by copies,
    so the catalog skips the grouping; counts of credits need it.
    """
    if not distinct:
        return pages.select("release_id", "collection_date", "page_offset", "items")
    return (listings(pages)
            .select("release_id", "collection_date", F.explode("pages").alias("page"))
            .select("release_id", "collection_date", "page.page_offset", "page.items"))


_SIGHTING = ["release_id", "collection_date", "feed_pos", "album_type", "release_date", "image_url"]


def feed_items(feed: DataFrame, pages: DataFrame, distinct_pages: bool = True) -> DataFrame:
    """Each routed feed row joined with the items of its day's listing.

    One row per (feed row, item), items with null ids included; a repeated
    feed row lists its items again.  With ``distinct_pages=False`` a repeated
    page lists its items again too.
    """
    return _items(_listed(feed, pages, distinct_pages))


def stored_items(feed: DataFrame, pages: DataFrame) -> DataFrame:
    """``feed_items`` of a batch, repeated pages included, for several readers.
    Whole pages are materialised: items would each repeat their release."""
    return _items(checkpointed(_listed(feed, pages, distinct_pages=False)))


def shared_items(feed: DataFrame, pages: DataFrame) -> DataFrame:
    """``feed_items`` of a batch, repeated pages included, for one query that
    reads them several times: whole listings are gathered by release, a shuffle
    that is the same for all readers, whatever columns they take, and runs once."""
    fields = _page_fields(page_rows(pages, distinct=False))
    page = F.struct(*[c for c in fields.columns if c != "release_id"])
    listed = fields.groupBy("release_id").agg(F.collect_list(page).alias("_pages"))
    of_day = F.filter("_pages", lambda p: p["_listed_on"] == F.col("collection_date"))
    return _items(routed_rows(feed).select(*_SIGHTING).join(listed, "release_id")
                  .select(*_SIGHTING, F.inline(of_day)).drop("_listed_on"))


def _page_fields(pages: DataFrame) -> DataFrame:
    # One array per field of the items, so that a table takes only the fields
    # it needs through the join.
    return pages.select(
        "release_id", F.col("collection_date").alias("_listed_on"), "page_offset",
        F.col("items.id").alias("_ids"), F.col("items.name").alias("_names"),
        F.col("items.track_number").alias("_numbers"), F.col("items.preview_url").alias("_previews"),
        F.transform("items.artists", lambda c: c["id"]).alias("_credit_ids"),
        F.transform("items.artists", lambda c: c["name"]).alias("_credit_names"))


def _listed(feed: DataFrame, pages: DataFrame, distinct_pages: bool) -> DataFrame:
    """Each routed feed row with each page of its day's listing."""
    # Days are compared as a difference, which is no join key: all days of a
    # release then meet in one task, where repeated links and sightings combine
    # before the next shuffle, and groups within a release need no other one.
    return (routed_rows(feed).select(*_SIGHTING)
            .join(_page_fields(page_rows(pages, distinct_pages)), "release_id")
            .where(F.datediff("collection_date", "_listed_on") == 0).drop("_listed_on"))


def _items(listed: DataFrame) -> DataFrame:
    per_item = listed.select("*", F.posexplode("_ids").alias("item_idx", "track_id"))

    def item(name: str) -> Column:
        return F.get(name, F.col("item_idx"))

    return per_item.select(
        *_SIGHTING, "page_offset",
        (F.col("page_offset") + F.col("item_idx")).alias("item_pos"), "track_id",
        item("_names").alias("track_name"), item("_numbers").alias("track_number"),
        item("_previews").alias("preview_url"), item("_credit_ids").alias("credit_ids"),
        item("_credit_names").alias("credit_names"))


def track_credits(items: DataFrame) -> DataFrame:
    """Credits of listed tracks (non-null track and artist ids)."""
    return (items.where(F.col("track_id").isNotNull())
            .select("release_id", "collection_date", "feed_pos", "album_type",
                    "item_pos", "track_id", "credit_names",
                    F.posexplode("credit_ids").alias("credit_idx", "artist_id"))
            .where(F.col("artist_id").isNotNull())
            .select("release_id", "collection_date", "feed_pos", "album_type",
                    "item_pos", "track_id", "credit_idx", "artist_id",
                    F.get("credit_names", F.col("credit_idx")).alias("artist_name")))


def release_credits(feed: DataFrame) -> DataFrame:
    """Release-level credits of routed album rows (non-null artist ids)."""
    return (routed_rows(feed).where(F.col("album_type") == "album")
            .select("release_id", "collection_date", "feed_pos",
                    F.posexplode("artists").alias("credit_idx", "credit"))
            .where(F.col("credit.id").isNotNull())
            .select("release_id", "collection_date", "feed_pos", "credit_idx",
                    F.col("credit.id").alias("artist_id"),
                    F.col("credit.name").alias("artist_name")))


def all_credits(items: DataFrame, feed: DataFrame) -> DataFrame:
    """Every artist credit of stored releases with its sighting order key.

    ``kind`` 0 marks a track credit and 1 a release credit, so within one feed
    row the track credits (by item position and credit order) come first.
    """
    tracks = track_credits(items).select(
        "collection_date", "feed_pos", F.lit(0).alias("kind"), "item_pos",
        "credit_idx", "artist_id", "artist_name")
    releases = release_credits(feed).select(
        "collection_date", "feed_pos", F.lit(1).alias("kind"),
        F.lit(0).alias("item_pos"), "credit_idx", "artist_id", "artist_name")
    return tracks.unionByName(releases)


def popularity_of_day(profiles: DataFrame) -> DataFrame:
    """(artist_id, collection_date, popularity) of the earliest landed lookup
    (ties: the lower popularity), the same popularity ``profile_of_day``
    picks, from a narrow aggregate."""
    pick = F.min(F.struct(F.col("landed_at").alias("landed_at"),
                          F.col("popularity").alias("popularity")))
    return (profiles.groupBy("artist_id", "collection_date").agg(pick.alias("p"))
            .select("artist_id", "collection_date", "p.popularity"))


def profile_of_day(profiles: DataFrame) -> DataFrame:
    """One profile per (artist_id, collection_date): the earliest landed lookup.

    Ties go to the lower popularity, the smaller follower count, then the
    genres joined by ',' in binary order.  ``lookups`` counts all rows.
    """
    pick = F.min(F.struct(
        F.col("landed_at").alias("landed_at"),
        F.col("popularity").alias("popularity"),
        F.col("followers").alias("followers"),
        F.array_join("genres", ",").alias("genre_key"),
        F.col("genres").alias("genres")))
    return (profiles.groupBy("artist_id", "collection_date")
            .agg(pick.alias("p"), F.count(F.lit(1)).alias("lookups"))
            .select("artist_id", "collection_date", "p.popularity",
                    "p.followers", "p.genres", "lookups"))
