"""A small hand-worked feed, from landed rows to rendered HTML.

Collected on 2020-05-01: two albums, one two-track single and one
compilation (which is not stored).  All names and URLs are made up.
"""

import datetime as dt

import pytest

from tunedeck.plans import digest
from tunedeck.plans.catalog import stage_catalog

from .helpers import feed_row, landed_frames, page_row, profile_row, track_item

D = dt.date(2020, 5, 1)
URL = "https://audio.example/{}"
ADA, BO, CY = ("a1", "Ada"), ("a2", "Bo"), ("a3", "Cy")


def hand_worked(spark, day=D):
    feed = [
        feed_row("r1", day, 0, "album", "First Light", "2020-05-01", [ADA, BO]),
        feed_row("r2", day, 1, "album", "Quiet", "2020", [CY]),
        feed_row("r3", day, 2, "single", "Pair", "2020-04-30", [ADA]),
        feed_row("r4", day, 3, "compilation", "Hits", "2020-05-01", [BO]),
    ]
    pages = [
        page_row("r1", day, [track_item("t1", 1, "Dawn", URL.format("t1"), [ADA, BO]),
                             track_item("t2", 2, "Noon", None, [ADA, BO, CY])]),
        page_row("r2", day, [track_item("t3", 1, "Hush", "", [CY])]),
        page_row("r3", day, [track_item("t4", 1, "Left", URL.format("t4"), [ADA]),
                             track_item("t5", 2, "Right", None, [CY, BO])]),
        page_row("r4", day, [track_item("t6", 1, "Old", URL.format("t6"), [BO])]),
    ]
    profiles = [profile_row("a1", day, "Ada", 80, ["pop", "dance"]),
                profile_row("a2", day, "Bo", 95, ["pop", "rap"]),
                profile_row("a3", day, "Cy", 40, [])]
    return landed_frames(spark, feed, pages, profiles)


@pytest.fixture(scope="module")
def built(spark):
    cat = stage_catalog(hand_worked(spark))
    return cat, digest.build_digest(cat)


def test_stored_row_counts(built):
    cat, _ = built
    counts = {t: cat.table(t).count() for t in
              ["albums", "tracks", "artists", "artist_genre", "album_artist",
               "album_track", "track_artist"]}
    assert counts == {"albums": 2, "tracks": 5, "artists": 3, "artist_genre": 4,
                      "album_artist": 3, "album_track": 3, "track_artist": 9}


def test_album_cards(built):
    _, d = built
    rows = [r.asDict() for r in d.album_cards.orderBy("rank").collect()]
    assert [(r["rank"], r["name"], r["artists"], r["genres"]) for r in rows] == [
        (1, "First Light", ["Bo", "Ada"], ["pop", "rap", "dance"]),
        (2, "Quiet", ["Cy"], []),
    ]


def test_single_cards(built):
    _, d = built
    rows = d.single_cards.orderBy("rank").collect()
    assert [(r["rank"], r["name"], r["artists"], r["genres"]) for r in rows] == [
        (1, "Right", ["Bo", "Cy"], ["pop", "rap"]),
        (2, "Left", ["Ada"], ["dance", "pop"]),
    ]


def test_track_lines_and_html(built):
    _, d = built
    html = {(r["album_id"], r["line"]): r["html"] for r in
            digest.render_track_lines(d.album_track_lines).collect()}
    assert html == {
        ("r1", 1): "<h4 style='margin-left:80px;'>1. <a href='https://audio.example/t1'>Dawn</a></h4>",
        ("r1", 2): "<h4 style='margin-left:80px;'>2. Noon ft. Cy</h4>",
        ("r2", 1): "<h4 style='margin-left:80px;'>1. Hush</h4>",
    }


def test_single_card_html(built):
    _, d = built
    html = {r["track_id"]: r["html"] for r in digest.render_single_cards(d.single_cards).collect()}
    assert html["t5"] == (
        "<table style='margin-bottom:25px'><tr><td valign='top'>"
        "<img src='https://img.example/r3/640' style='width:200px;height:200px;'></td>"
        "<td valign='top'><h2 style='line-height:15px;margin-left:40px;'>Right</h2>"
        "<h3 style='margin-left:40px;'>by Bo, Cy</h3>"
        "<h3 style='margin-left:40px;'>Genres: pop, rap</h3>"
        "<h3 style='margin-left:40px;'>Released: 2020-04-30</h3></td></tr></table>")
    assert "<a href='https://audio.example/t4'>Left</a>" in html["t4"]


def test_message_sections(built):
    _, d = built
    albums = digest.render_album_cards(d.album_cards, digest.render_track_lines(d.album_track_lines))
    singles = digest.render_single_cards(d.single_cards)
    msgs = digest.digest_messages(d.parts, albums, singles, title="New Releases").collect()
    assert len(msgs) == 1
    body = msgs[0]["html"]
    assert body.startswith("<html><head></head><body><h1>New Releases</h1>")
    assert body.index("<u>Albums</u>") < body.index("First Light") < body.index("Quiet")
    assert body.index("Quiet") < body.index("<u>Singles</u>") < body.index("Right") < body.index("Left")
    assert "Genres:" not in body[body.index("Quiet"):body.index("<u>Singles</u>")]
    assert body.endswith("</body></html>")
