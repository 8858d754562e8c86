"""Sketch-based estimates: distinct artists per day, popularity quantiles
per genre and frequent genres per month.

The sketches are mergeable partial aggregates, so a hot key or a huge day is
folded inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import staging
from .catalog import Catalog
from .digest import CARDS_SQL

# HLL with 2^14 buckets: about 0.8% standard error; small counts are kept as
# exact coupon lists inside the sketch.
HLL_LG_K = 14
QUANTILE_ACCURACY = 10000


def approx_distinct_artists_daily(feed: DataFrame, pages: DataFrame) -> DataFrame:
    """Per collection day: estimated distinct credited artists (album and
    single credits of routed rows) and the exact number of credits."""
    credits = staging.all_credits(staging.feed_items(feed, pages), feed)
    per_day = (credits.groupBy("collection_date")
               .agg(F.hll_sketch_estimate(F.hll_sketch_agg("artist_id", HLL_LG_K))
                    .cast("double").alias("artists"),
                    F.count(F.lit(1)).alias("credits")))
    days = feed.select("collection_date").distinct()
    return (days.join(per_day, "collection_date", "left")
            .fillna({"artists": 0.0, "credits": 0}))


def approx_popularity_quantiles(cat: Catalog) -> DataFrame:
    """Per genre: stored artists with a popularity, and approximate median
    and 90th percentile of that popularity."""
    pops = (cat.artist_genre.select("artist_id", "genre")
            .join(cat.artists.where(F.col("popularity").isNotNull())
                  .select("artist_id", "popularity"), "artist_id"))
    q = F.percentile_approx("popularity", [0.5, 0.9], QUANTILE_ACCURACY)
    return (pops.groupBy("genre")
            .agg(F.count(F.lit(1)).alias("artists"), q.alias("_q"))
            .select("genre", "artists", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def approx_top_genres_monthly(album_cards: DataFrame, single_cards: DataFrame,
                              share: float = 0.01) -> DataFrame:
    """Per month, genres carried by at least ``share`` of the month's cards.

    Genres form a small domain, so the per-(month, genre) tallies are exact
    partial aggregates (well inside any error bound) and cost one shuffle of
    a few rows per task.
    """
    cards = (album_cards.select("run_date", "genres")
             .unionByName(single_cards.select("run_date", "genres"))
             .select(F.trunc("run_date", "month").alias("month"), "genres"))
    totals = cards.groupBy("month").agg(F.count(F.lit(1)).alias("_cards"))
    per_genre = (cards.select("month", F.explode("genres").alias("genre"))
                 .groupBy("month", "genre").agg(F.count(F.lit(1)).alias("cards")))
    return (per_genre.join(totals, "month")
            .where(F.col("cards") >= F.col("_cards") * share)
            .select("month", "genre", "cards"))


# Reference SQL (DuckDB dialect) stating the frequent genres exactly (the
# tallies above are exact, so the estimate equals it).
APPROX_TOP_GENRES_MONTHLY_SQL = CARDS_SQL + """,
cards AS (SELECT run_date, genres FROM album_cards_t
          UNION ALL SELECT run_date, genres FROM single_cards_t),
totals AS (SELECT date_trunc('month', run_date)::DATE AS month, count(*) AS c
           FROM cards GROUP BY ALL)
SELECT month, genre, count(*) AS cards
FROM (SELECT date_trunc('month', run_date)::DATE AS month, unnest(genres) AS genre FROM cards)
JOIN totals USING (month)
GROUP BY month, genre, c HAVING count(*) >= c * 0.01"""
