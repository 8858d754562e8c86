"""Landed JSON Lines read like Parquet, results do not depend on the number
of shuffle partitions, and plans stay inside the JVM with filters pushed to
the scans."""

import datetime as dt
import random
import string
import tempfile

import pytest

from tunedeck import jobs
from tunedeck.plans import digest, ingest
from tunedeck.plans.catalog import stage_catalog
from tunedeck.schemas import REPORT_TABLES
from tunedeck.sources.landed import read_landed

from .helpers import (assert_same_rows, feed_row, landed_frames, page_row, profile_row, shuffled,
                      track_item)

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_json_lines_landing_reads_like_parquet(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    folder = tempfile.mkdtemp(prefix="landed-json-")
    for table in ["release_feed", "track_pages", "artist_profiles"]:
        spark.read.parquet(f"{root}/{table}.parquet").write.json(f"{folder}/{table}")
    from_json = stage_catalog(read_landed(spark, folder, fmt="json"))
    from_parquet = stage_catalog(read_landed(spark, root))
    for t in REPORT_TABLES:
        assert_same_rows(from_json.public(t).toPandas(), from_parquet.public(t).toPandas())


def test_cards_do_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "3", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(jobs.album_cards(spark, root).toPandas())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for other in results[1:]:
        assert_same_rows(other, results[0])


@pytest.mark.parametrize("name", ["catalog_artists", "album_cards", "album_track_lines",
                                  "digest_messages", "featured_artist_pairs",
                                  "artist_collaboration_edges", "approx_distinct_artists_daily"])
def test_no_python_in_batch_plans(spark, data_dir, name):
    plan = executed_plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_tables_shuffle_only_the_item_fields_they_need(spark):
    """Track names of 20,000 random characters, made up for the test, must not
    travel for tables without names."""
    rng, day = random.Random(3), dt.date(2026, 1, 2)
    items = [track_item(f"t{i}", i, "".join(rng.choices(string.ascii_letters, k=20_000)), None, [("a1", "Ann")])
             for i in range(20)]
    feed = [feed_row("r1", day, 0, "album", "R", "2026-01-01", [("a1", "Ann")])]
    landed = landed_frames(spark, feed, [page_row("r1", day, items)], [profile_row("a1", day, "Ann", 5, ["pop"])])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for table in ("track_artist", "album_track", "artists"):
            rows = stage_catalog(landed).public(table)
            assert rows.collect()
            assert shuffled(rows, "shuffleBytesWritten") < 50_000, table
        days = stage_catalog(landed).tracks.select("track_id", "first_seen")
        assert days.count() == len(days.collect()) == 20
        assert shuffled(days, "shuffleBytesWritten") < 50_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
