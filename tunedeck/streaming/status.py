"""Incremental digest status from landed files, exact whatever the arrival
order.

A day's status counts the albums and single tracks first collected that day
that credit at least one artist.  Two chained streaming queries keep it:

1. ``start_sightings`` lands each micro-batch (partitioned by collection date
   and micro-batch) and, for the (release, day) pairs the batch touches,
   emits first-sighting candidates: one per album row, one per listed track
   of a stored album or single, and one marker per collection day.
2. ``start_status`` keeps per album and per track, in Spark's state store,
   the earliest sighting seen so far and whether any sighting credits an
   artist.  The sink logs, in a partition of its own per micro-batch, which a
   repeated micro-batch replaces, on which day a key now counts, if at all.

A day's counts follow from the log: where a key's day differs from the one
before, it leaves the old day and joins the new one.  The days with such changes
are the digest rebuild requests.

Work per micro-batch grows with what the batch touches, not with history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..plans import staging
from ..plans.digest import DIGEST_STATUS_SQL
from ..sources.catalog_store import path_exists
from ..sources.landed import LANDED_SCHEMAS
from .sinks import write_changes
from .sources import STREAMED, envelope_stream, unpack

SIGHTING = ("kind string, key string, collection_date date, feed_pos int, "
            "item_pos int, is_single boolean, credited boolean")
COUNTED = schemas._fields(("kind", schemas.StringType()), ("key", schemas.StringType()),
                          ("run_date", schemas.DateType()), ("counted", schemas.BooleanType()),
                          ("batch_id", schemas.LongType()))


def _bronze(work: str, table: str) -> str:
    return f"{work}/landed/{table}"


def _land(batch: DataFrame, work: str, batch_id: int) -> None:
    for table in STREAMED:
        (unpack(batch, table).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("collection_date", "batch_id").parquet(_bronze(work, table)))


def _landed(spark: SparkSession, work: str, table: str) -> DataFrame:
    path = _bronze(work, table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], LANDED_SCHEMAS[table])
    return spark.read.schema(LANDED_SCHEMAS[table]).parquet(path)


def sightings_of(feed: DataFrame, pages: DataFrame) -> DataFrame:
    """First-sighting candidates of the given landed rows."""
    routed = staging.routed_rows(feed)
    albums = (routed.where(F.col("album_type") == "album")
              .select(F.lit("album").alias("kind"), F.col("release_id").alias("key"),
                      "collection_date", "feed_pos", F.lit(0).alias("item_pos"),
                      F.lit(False).alias("is_single"),
                      F.exists("artists", lambda c: c["id"].isNotNull()).alias("credited")))
    items = staging.feed_items(feed, pages, distinct_pages=False).where(F.col("track_id").isNotNull())
    tracks = items.select(
        F.lit("track").alias("kind"), F.col("track_id").alias("key"), "collection_date",
        "feed_pos", "item_pos", (F.col("album_type") == "single").alias("is_single"),
        F.exists("credit_ids", lambda c: c.isNotNull()).alias("credited"))
    return albums.unionByName(tracks)


def start_sightings(spark: SparkSession, landing: str, work: str,
                    max_files_per_trigger: int | None = None,
                    once: bool = True) -> StreamingQuery:
    """Land micro-batches and emit the sightings of the pairs they touch."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        _land(batch, work, batch_id)
        touched = (unpack(batch, "release_feed").select("release_id", "collection_date")
                   .unionByName(unpack(batch, "track_pages").select("release_id", "collection_date"))
                   .where(F.col("release_id").isNotNull()).distinct())
        dates = [r[0] for r in touched.select("collection_date").distinct().collect()]
        feed = _landed(spark, work, "release_feed").where(F.col("collection_date").isin(dates))
        pages = _landed(spark, work, "track_pages").where(F.col("collection_date").isin(dates))
        keys = ["release_id", "collection_date"]
        found = sightings_of(feed.join(touched, keys, "left_semi"),
                             pages.join(touched, keys, "left_semi"))
        day_marks = (unpack(batch, "release_feed")
                     .select(F.lit("day").alias("kind"),
                             F.col("collection_date").cast("string").alias("key"),
                             "collection_date", F.lit(0).alias("feed_pos"),
                             F.lit(0).alias("item_pos"), F.lit(False).alias("is_single"),
                             F.lit(False).alias("credited")).distinct())
        write_changes(found.unionByName(day_marks),
                      f"{work}/sightings", batch_id)

    writer = (envelope_stream(spark, landing, max_files_per_trigger).writeStream
              .foreachBatch(sink).option("checkpointLocation", f"{work}/checkpoints/sightings"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_status(spark: SparkSession, work: str, once: bool = True) -> StreamingQuery:
    """Fold sightings into keyed state and log the day each key counts on."""
    schema = spark.createDataFrame([], SIGHTING).schema
    firsts = (spark.readStream.schema(schema.add("batch_id", "long")).parquet(f"{work}/sightings")
              .groupBy("kind", "key")
              .agg(F.min(F.struct("collection_date", "feed_pos", "item_pos", "is_single")).alias("first"),
                   F.max("credited").alias("credited"), F.max("is_single").alias("ever_single")))
    is_album, is_day = F.col("kind") == "album", F.col("kind") == "day"
    # A track that was on no single so far, or an uncredited key, never counted.
    may_count = F.col("credited") & (is_album | F.col("ever_single"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch.where(is_day | may_count).select(
            "kind", "key", F.col("first.collection_date").alias("run_date"),
            (F.col("credited") & (is_album | F.col("first.is_single"))).alias("counted")),
            f"{work}/counted", batch_id)

    writer = (firsts.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", f"{work}/checkpoints/status"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def _changes(spark: SparkSession, work: str) -> DataFrame:
    """(run_date, batch_id, albums, singles): what each micro-batch added to
    the days' counts or took away, one row per key and day."""
    path = f"{work}/counted"
    log = (spark.read.schema(COUNTED).parquet(path) if path_exists(spark, path)
           else spark.createDataFrame([], COUNTED))
    # A key's group holds one row per micro-batch that touched it.
    before = F.lag(F.struct("run_date", "counted")).over(Window.partitionBy("kind", "key").orderBy("batch_id"))
    moves = (log.withColumn("_old", before)
             .where(F.col("_old").isNull() | ~F.col("_old").eqNullSafe(F.struct("run_date", "counted")))
             .select("kind", "batch_id", F.explode(F.array(
                 F.struct("run_date", F.when(F.col("counted"), 1).otherwise(0).alias("delta")),
                 F.struct(F.col("_old.run_date").alias("run_date"),
                          F.when(F.col("_old.counted"), -1).otherwise(0).alias("delta")))).alias("_m"))
             .where((F.col("_m.delta") != 0) | ((F.col("kind") == "day") & F.col("_m.run_date").isNotNull())))
    return moves.select("_m.run_date", "batch_id", *[
        F.when(F.col("kind") == kind, F.col("_m.delta")).otherwise(0).alias(name)
        for kind, name in (("album", "albums"), ("track", "singles"))])


def digest_status(spark: SparkSession, work: str) -> DataFrame:
    """Per day: new albums, new singles and whether its digest goes out."""
    return (_changes(spark, work).groupBy("run_date")
            .agg(F.sum("albums").alias("new_albums"), F.sum("singles").alias("new_singles"))
            .withColumn("send", (F.col("new_albums") > 0) | (F.col("new_singles") > 0)))


def rebuild_requests(spark: SparkSession, work: str, since_batch: int = 0) -> list:
    """Days whose counts changed in or after a micro-batch: their digests are
    due, to be published from the stored catalog."""
    days = _changes(spark, work).where(F.col("batch_id") >= since_batch).select("run_date").distinct()
    return sorted(r[0] for r in days.collect())


# Reference SQL: once every landed file is processed the stream holds the
# batch digest status.
DIGEST_STATUS_STREAM_SQL = DIGEST_STATUS_SQL
