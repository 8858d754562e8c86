"""Other ways into the catalog: raw responses, existing tables, a feed limit."""

import datetime as dt
import json
import os

import pytest

from tunedeck.plans import ingest
from tunedeck.plans.catalog import stage_catalog
from tunedeck.session import scratch_dir
from tunedeck.sources.responses import read_responses

REQUEST = {"collection_date": "2026-01-02", "landed_at": "2026-01-02T08:00:00.123456Z"}
CREDIT = [{"id": "a1", "name": 'Ada "the\nfirst" é ', "href": "ignored"}]
# Documents made up for the test, in the service's form.
RESPONSES = {
    "new_releases": [REQUEST | {"albums": {"offset": 50, "limit": 50, "items": [
        {"id": None, "album_type": "album", "images": [], "artists": []},
        {"id": "r1", "album_type": "album", "name": "", "release_date": "2026", "total_tracks": 1,
         "images": [{"url": "u", "height": None, "width": None}], "artists": CREDIT}]}}],
    "tracks": [REQUEST | {"release_id": "r1", "offset": 0, "total": 1, "items": [
        {"id": "t1", "name": " x ", "track_number": 1, "preview_url": None, "artists": CREDIT}]}],
    "artists": [REQUEST | {"id": "a1", "name": "Ada", "popularity": 7, "followers": {"total": 9},
                           "genres": ["pop"]}],
}


def write_lines(root, folders):
    for kind, documents in folders.items():
        os.makedirs(f"{root}/{kind}", exist_ok=True)
        with open(f"{root}/{kind}/1.json", "w") as file:
            file.writelines((d if isinstance(d, str) else json.dumps(d)) + "\n" for d in documents)


def test_responses_fill_the_landed_tables(spark):
    root = scratch_dir(spark, "responses")
    write_lines(root, RESPONSES)
    landed = read_responses(spark, root)
    feed = landed.feed.orderBy("feed_index").collect()
    assert [(r.release_id, r.feed_offset, r.feed_index) for r in feed] == [(None, 50, 0), ("r1", 50, 1)]
    assert feed[1].name == "" and feed[0].name is None and feed[1].artists[0].name == CREDIT[0]["name"]
    assert feed[1].landed_at.microsecond == 123456
    cat = stage_catalog(landed)
    assert cat.public("artists").collect() == [("a1", CREDIT[0]["name"], 7)]
    assert cat.public("album_track").collect() == [("r1", "t1", 1)]


@pytest.mark.parametrize("kind, broken", [
    ("new_releases", '{"collection_date": "2026-01-02", "albums": {"items": [{"id": "r2"'),
    ("tracks", REQUEST | {"release_id": "r1", "offset": 0}),
    ("artists", REQUEST | {"id": "a2", "popularity": "high"})])
def test_a_malformed_document_fails(spark, kind, broken):
    root = scratch_dir(spark, "responses")
    write_lines(root, RESPONSES | {kind: [*RESPONSES[kind], broken]})
    with pytest.raises(Exception, match="(?i)malformed|lacks"):
        read_responses(spark, root)
