"""Column expressions shared by the plans.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def feed_position(offset: str = "feed_offset", index: str = "feed_index") -> Column:
    """Position of a feed item within its day's feed: page offset + index."""
    return (F.col(offset) + F.col(index)).alias("feed_pos")


def first_image_url(images: str = "images") -> Column:
    """URL of the first image; null for an empty or missing image list.

    ``get`` returns null past the end instead of failing under ANSI mode.
    """
    return F.get(F.col(images), 0).getField("url")


def popularity_sort_key(popularity: Column, artist_id: Column) -> Column:
    """Ascending sort key for 'popularity descending, nulls last, then id'."""
    return F.struct(popularity.isNull().alias("p_null"),
                    (-popularity).alias("p_neg"), artist_id.alias("p_id"))


def html_escape(col: Column) -> Column:
    """Escape text for HTML: & first, then < > " ' ; null becomes empty."""
    out = F.coalesce(col, F.lit(""))
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"),
                        ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def has_text(col: Column) -> Column:
    """True when the value is neither null nor empty."""
    return F.coalesce(F.length(col) > 0, F.lit(False))


def preview_link(name_html: Column, url: Column) -> Column:
    """Wrap already escaped text in a link when the preview URL is usable."""
    return F.when(has_text(url),
                  F.concat(F.lit("<a href='"), html_escape(url), F.lit("'>"),
                           name_html, F.lit("</a>"))).otherwise(name_html)


def joined_names(arr: Column) -> Column:
    """Escaped array elements joined by ', '."""
    return F.array_join(F.transform(arr, html_escape), ", ")


def trimmed_lower(col: Column) -> Column:
    """Text trimmed of surrounding white space and lower-cased, as addresses,
    genres and titles are compared; null when nothing is left."""
    trimmed = F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return F.when(F.length(trimmed) > 0, trimmed)


def release_date_precision(col: Column) -> Column:
    """'day' for a valid YYYY-MM-DD date, 'month' for YYYY-MM, 'year' for YYYY,
    'other' for anything else."""
    as_day = F.try_to_date(col, "yyyy-MM-dd")
    return (F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$") & as_day.isNotNull(), "day")
            .when(col.rlike(r"^\d{4}-\d{2}$"), "month")
            .when(col.rlike(r"^\d{4}$"), "year")
            .otherwise("other"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def landed_late(landed_at: Column, collection_date: Column) -> Column:
    """True when a row landed at or after midnight UTC starting the day after
    its collection date."""
    return F.unix_seconds(landed_at) >= (F.unix_date(collection_date) + 1).cast("long") * 86400


def iso_weekday(date: Column) -> Column:
    """ISO weekday: 1 Monday ... 7 Sunday."""
    return ((F.dayofweek(date) + 5) % 7 + 1).cast("int")


def distinct_with_null(col: Column) -> Column:
    """Number of distinct values, a null counting as one more value."""
    return (F.countDistinct(col)
            + F.max(F.when(col.isNull(), 1).otherwise(0))).cast("bigint")
