"""How many rows the catalog's and the digest's steps move between tasks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tunedeck import jobs
from tunedeck.plans import catalog, digest, ingest, staging

from .helpers import feed_row, landed_frames, page_row, profile_row, shuffled, track_item

DAYS = [dt.date(2020, 5, 1) + dt.timedelta(n) for n in range(40)]
CREDIT = [("a1", "Ann")]


@pytest.fixture
def large_tables(spark):
    """Joins and tasks as on tables too large to be broadcast or merged."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in old.items():
        spark.conf.set(key, value)


@pytest.fixture
def landed(spark):
    """One album of ten tracks that comes back on every day."""
    items = [track_item(f"t{n}", n, f"Track {n}", None, CREDIT) for n in range(10)]
    return landed_frames(spark, [feed_row("r1", day, 0, "album", "Record", "2020", CREDIT) for day in DAYS],
                         [page_row("r1", day, items) for day in DAYS],
                         [profile_row("a1", day, "Ann", 50, ["pop"]) for day in DAYS])


def test_days_of_a_release_combine_before_the_next_shuffle(large_tables, landed):
    tracks = catalog.stage_tracks(staging.feed_items(landed.feed, landed.pages, distinct_pages=False))
    assert len(tracks.collect()) == 10
    assert shuffled(tracks) == 2 * len(DAYS) + 10


def test_links_stay_grouped_by_track(large_tables, landed):
    links = catalog.stage_track_artist(staging.feed_items(landed.feed, landed.pages, distinct_pages=False))
    per_track = links.groupBy("track_id").agg(F.count("artist_id").alias("artists"))
    assert {tuple(r) for r in per_track.collect()} == {(f"t{n}", 1) for n in range(10)}
    assert shuffled(per_track) == 2 * len(DAYS) + 10


def test_readers_of_shared_items_move_listings_once(large_tables, landed):
    items = staging.shared_items(landed.feed, landed.pages)
    both = items.select("track_name").unionByName(items.select(F.col("credit_names")[0].alias("track_name")))
    assert len(both.collect()) == 2 * 10 * len(DAYS)
    # The feed moves once per reader at most; the release's listings are one row per task that read them.
    tasks = landed.pages.rdd.getNumPartitions()
    assert shuffled(both) <= 2 * len(DAYS) + tasks


def test_track_credits_move_once_for_an_albums_lines(spark, large_tables):
    credits = spark.createDataFrame([("r1", "a1")], "album_id string, artist_id string")
    track_credits = spark.createDataFrame(
        [(DAYS[0], "r1", f"t{n}", n, f"Track {n}", None, artist, artist.upper(), 50)
         for n in range(50) for artist in ("a1", "a2")],
        "run_date date, album_id string, track_id string, track_number int, track_name string, "
        "preview_url string, artist_id string, artist_name string, popularity int")
    lines = digest.album_track_lines(credits, track_credits, credits)
    assert [(r["line"], r["featured"]) for r in lines.orderBy("line").collect()] == [
        (n + 1, ["A2"]) for n in range(50)]
    lines.collect()
    assert shuffled(lines) <= 100 + 2


def write_landed(landed, root):
    for name, rows in (("release_feed", landed.feed), ("track_pages", landed.pages),
                       ("artist_profiles", landed.profiles)):
        rows.write.parquet(f"{root}/{name}.parquet")


@pytest.fixture
def read_only(monkeypatch):
    """Fails whatever materialises listings or credits."""
    def store(_):
        raise AssertionError("listings or credits were written before they were read")

    monkeypatch.setattr(staging, "checkpointed", store)
    monkeypatch.setattr(digest, "checkpointed", store)


def test_tracklists_store_no_listings(spark, landed, tmp_path, read_only):
    write_landed(landed, tmp_path)
    assert [r["track_count"] for r in jobs.album_tracklists(spark, str(tmp_path)).collect()] == [10]


def test_rendered_track_lines_store_no_listings(spark, landed, tmp_path, read_only):
    write_landed(landed, tmp_path)
    html = {r["html"] for r in jobs.render_track_lines(spark, str(tmp_path)).collect()}
    assert html == {f"<h4 style='margin-left:80px;'>{n}. Track {n}</h4>" for n in range(10)}


def test_genres_are_suggested_from_one_reading_of_the_listings(spark, large_tables, landed, tmp_path, monkeypatch):
    def moved(artists, artist_genre, *_):
        assert [tuple(r) for r in artists.collect()] == [("a1",)]
        assert [tuple(r) for r in artist_genre.collect()] == [("a1", "pop")]
        return shuffled(artists), shuffled(artist_genre)

    write_landed(landed, tmp_path)
    monkeypatch.setattr(jobs.graph, "artist_genre_inference", moved)
    assert jobs.artist_genre_inference(spark, str(tmp_path)) == (0, 0)
