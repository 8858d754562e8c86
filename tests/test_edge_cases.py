"""Edge cases of storing and rendering, each on a tiny made-up feed."""

import datetime as dt

from pyspark.sql import functions as F

from tunedeck.plans import digest
from tunedeck.plans.catalog import stage_catalog
from tunedeck.schemas import RECIPIENTS

from .helpers import feed_row, landed_frames, page_row, profile_row, track_item

D = dt.date(2021, 3, 5)
A, B, C = ("x1", "Ana"), ("x2", "Ben"), ("x3", "Ana")


def profiles(*rows):
    return [profile_row(a, D, n, p, g) for a, n, p, g in rows]


def build(spark, feed, pages, profs):
    cat = stage_catalog(landed_frames(spark, feed, pages, profs))
    return cat, digest.build_digest(cat, max_cards=2)


def test_same_name_tracks_and_repeated_release_are_all_stored(spark):
    feed = [feed_row("r1", D, 0, "album", "Twice", "2021", [A]),
            feed_row("r1", D, 5, "album", "Twice", "2021", [A])]
    pages = [page_row("r1", D, [track_item("t1", 1, "Intro", None, [A]),
                                track_item("t2", 2, "Intro", None, [A])])] * 2
    cat, _ = build(spark, feed, pages, profiles(("x1", "Ana", 50, [])))
    assert cat.albums.count() == 1
    assert sorted(r["track_id"] for r in cat.tracks.collect()) == ["t1", "t2"]


def test_album_form_wins_within_a_batch_and_gives_no_single_card(spark):
    feed = [feed_row("r1", D, 0, "album", "LP", "2021", [A]),
            feed_row("r2", D, 1, "single", "Cut", "2021", [A])]
    pages = [page_row("r1", D, [track_item("t1", 1, "Song", None, [A])]),
             page_row("r2", D, [track_item("t1", 1, "Song", None, [A])])]
    cat, d = build(spark, feed, pages, profiles(("x1", "Ana", 50, [])))
    assert cat.tracks.collect()[0]["single_collection_date"] is None
    assert d.single_cards.count() == 0


def test_lines_follow_track_numbers_and_pages(spark):
    feed = [feed_row("r1", D, 0, "album", "LP", "2021", [A], total_tracks=3)]
    pages = [page_row("r1", D, [track_item("t10", 10, "Ten", None, [A]),
                                track_item("t2", 2, "Two", None, [A])], offset=0, total=3),
             page_row("r1", D, [track_item("t1", 1, "One", None, [A])], offset=2, total=3)]
    _, d = build(spark, feed, pages, profiles(("x1", "Ana", 50, [])))
    lines = [(r["line"], r["track_number"]) for r in d.album_track_lines.orderBy("line").collect()]
    assert lines == [(1, 1), (2, 2), (3, 10)]


def test_missing_album_artist_and_namesake_guest(spark):
    feed = [feed_row("r1", D, 0, "album", "LP", "2021", [A, B])]
    pages = [page_row("r1", D, [track_item("t1", 1, "Song", None, [B, C])])]
    _, d = build(spark, feed, pages, profiles(("x1", "Ana", 50, []), ("x2", "Ben", 40, []),
                                             ("x3", "Ana", 30, [])))
    line = d.album_track_lines.collect()[0]
    assert line["featured"] == ["Ana"]


def test_equal_popularity_orders_by_id_and_no_profile_ranks_last(spark):
    feed = [feed_row(r, D, i, "album", r, "2021", [a])
            for i, (r, a) in enumerate([("rb", A), ("ra", B), ("rc", ("x9", "Nobody"))])]
    pages = [page_row(r, D, [track_item(f"t{r}", 1, "S", None, [a])])
             for r, a in [("rb", A), ("ra", B), ("rc", ("x9", "Nobody"))]]
    _, d = build(spark, feed, pages, profiles(("x1", "Ana", 50, []), ("x2", "Ben", 50, [])))
    order = [r["album_id"] for r in d.album_cards.orderBy("rank").collect()]
    assert order == ["ra", "rb", "rc"]


def test_html_escaping_and_missing_image(spark):
    feed = [feed_row("r1", D, 0, "single", "R&B <Live>", "2021", [A], images=())]
    pages = [page_row("r1", D, [track_item("t1", 1, "R&B <Live>", "https://a.example/?x=1&y='2'", [A])])]
    _, d = build(spark, feed, pages, profiles(("x1", "Ana", 50, [])))
    card = d.single_cards.collect()[0]
    assert card["image_url"] is None
    html = digest.render_single_cards(d.single_cards).collect()[0]["html"]
    assert "<img src=''" in html
    assert "<a href='https://a.example/?x=1&amp;y=&#39;2&#39;'>R&amp;B &lt;Live&gt;</a>" in html


def test_parts_split_cards_in_order(spark):
    feed = [feed_row(f"r{i}", D, i, "album", f"A{i}", "2021", [A]) for i in range(3)]
    feed += [feed_row(f"s{i}", D, 10 + i, "single", f"S{i}", "2021", [A]) for i in range(2)]
    pages = [page_row(f"r{i}", D, [track_item(f"ta{i}", 1, "x", None, [A])]) for i in range(3)]
    pages += [page_row(f"s{i}", D, [track_item(f"ts{i}", 1, "y", None, [A])]) for i in range(2)]
    _, d = build(spark, feed, pages, profiles(("x1", "Ana", 50, [])))
    parts = [(r["position"], r["part"], r["section"]) for r in d.parts.orderBy("position").collect()]
    assert parts == [(1, 1, "albums"), (2, 1, "albums"), (3, 2, "albums"),
                     (4, 2, "singles"), (5, 3, "singles")]


def test_deliveries_once_per_address(spark):
    # Made-up addresses for the test.
    recipients = spark.createDataFrame([
        ("Fan@Example.org ", "Fan", dt.datetime(2020, 1, 1)),
        ("fan@example.org", None, dt.datetime(2020, 1, 2)),
        ("digest@news.example", "Us", dt.datetime(2020, 1, 3)),
        ("  ", "Blank", dt.datetime(2020, 1, 4)),
        (None, "Null", dt.datetime(2020, 1, 4))], RECIPIENTS)
    parts = spark.createDataFrame([(D, 1), (D, 2)], "run_date date, part long")
    rows = digest.digest_deliveries(parts, recipients).select("part", "email_address").collect()
    assert sorted((r[0], r[1]) for r in rows) == [
        (1, "digest@news.example"), (1, "fan@example.org"),
        (2, "digest@news.example"), (2, "fan@example.org")]
    clean = digest.recipients_clean(recipients).where(F.col("email_address") == "fan@example.org").collect()[0]
    assert clean["name"] == "Fan" and clean["rows"] == 2


def test_part_numbers_match_ranked_parts(spark, data_dir):
    from tunedeck import jobs
    cat = jobs.catalog(spark, f"{data_dir}/sf0.001")
    d = digest.build_digest(cat, max_cards=7)
    ranked = sorted(tuple(r) for r in d.parts.select("run_date", "part").distinct().collect())
    counted = sorted(tuple(r) for r in digest.part_numbers(
        digest.album_credits(cat), digest.single_credits(cat), 7).collect())
    assert counted == ranked


def test_missing_recipient_table_fails(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    from tunedeck import jobs
    with pytest.raises(AnalysisException):
        jobs.recipients_clean(spark, str(tmp_path)).collect()
