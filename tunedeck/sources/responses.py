"""The music service's responses, as they come: nested JSON documents.

A folder holds one folder per kind of request, with one document on each line
of its files.  Besides the response itself, a document says when and for which
day it was fetched (``landed_at``, ``collection_date``), and a track listing
also of which release (``release_id``):

* ``new_releases``: releases under ``albums.items``, from ``albums.offset``;
* ``tracks``: a listing's page under ``items``, from ``offset``, of ``total``;
* ``artists``: one artist, with followers under ``followers.total``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from .landed import Landed

_CREDITS = "array<struct<id: string, name: string>>"
_REQUEST = "collection_date date, landed_at timestamp"

RESPONSES = {
    "new_releases": f"""{_REQUEST}, albums struct<offset: int, items: array<struct<
        id: string, album_type: string, name: string, release_date: string, total_tracks: int,
        images: array<struct<url: string, height: int, width: int>>, artists: {_CREDITS}>>>""",
    "tracks": f"""{_REQUEST}, release_id string, offset int, total int, items array<struct<
        id: string, name: string, track_number: int, disc_number: int, duration_ms: int,
        explicit: boolean, preview_url: string, artists: {_CREDITS}>>""",
    "artists": f"""{_REQUEST}, id string, name string, popularity int,
        followers struct<total: bigint>, genres array<string>""",
}


def _present(name: str) -> Column:
    """The field, which no document may lack."""
    return F.when(F.col(name).isNull(), F.raise_error(F.lit(f"A document lacks {name}"))).otherwise(F.col(name))


def _documents(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return spark.read.schema(RESPONSES[kind]).json(f"{root.rstrip('/')}/{kind}", mode="FAILFAST")


def read_responses(spark: SparkSession, root: str) -> Landed:
    """The three landed tables out of the responses below ``root``.

    All documents are parsed before this returns, so a malformed one, or one
    without the fields that identify its request, fails before anything can be
    stored.  Fields that the schemas don't name are ignored.
    """
    releases = _documents(spark, root, "new_releases").select(
        _present("collection_date").alias("collection_date"), "landed_at",
        _present("albums.offset").alias("feed_offset"),
        F.posexplode(_present("albums.items")).alias("feed_index", "r"))
    pages = _documents(spark, root, "tracks").select(
        _present("release_id").alias("release_id"), _present("offset").alias("page_offset"),
        F.col("total").alias("page_total"), _present("items").alias("items"),
        _present("collection_date").alias("collection_date"), "landed_at")
    profiles = _documents(spark, root, "artists").select(
        F.col("id").alias("artist_id"), _present("collection_date").alias("collection_date"), "name",
        "popularity", F.col("followers.total").alias("followers"), "genres", "landed_at")
    feed = releases.select(
        F.col("r.id").alias("release_id"), "collection_date", "feed_offset", "feed_index",
        *[f"r.{c}" for c in ("album_type", "name", "release_date", "total_tracks", "images", "artists")],
        "landed_at")
    return Landed(checkpointed(feed), checkpointed(pages), checkpointed(profiles))
