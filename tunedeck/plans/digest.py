"""The digest: each day's new albums and single tracks as ranked cards,
rendered to HTML, split into bounded parts and addressed to recipients.

All functions work on every run date at once (``run_date`` is a column), so a
backfill of many days costs one job, not one per day.  With ``as_of=True`` the
cards of day d see only catalog rows first stored on or before d, which is what
a job running on day d would have seen.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (html_escape, joined_names,
                                 popularity_sort_key, preview_link,
                                 trimmed_lower)
from ..operators.joins import heavy_keys, lookup_join
from ..operators.ranking import number_rows
from ..session import checkpointed
from .catalog import CATALOG_TABLES_SQL, Catalog

DEFAULT_MAX_CARDS = 1000
DEFAULT_SENDER = "digest@news.example"
DEFAULT_TITLE = "New Releases"
DEFAULT_SUBJECT = "New Releases"

_SEEN_BY_RUN = "run_date"


def _seen_by(cols: list[str], as_of: bool) -> Column:
    if not as_of:
        return F.lit(True)
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) <= F.col(_SEEN_BY_RUN))
    return cond


def _dates_filter(df: DataFrame, col: str, run_dates) -> DataFrame:
    return df if run_dates is None else df.where(F.col(col).isin(list(run_dates)))


def album_credits(cat: Catalog, as_of: bool = False, run_dates=None) -> DataFrame:
    """One row per (album, artist) link of each day's new albums whose artist
    is stored, with the artist's stored popularity."""
    albums = _dates_filter(cat.albums, "first_seen", run_dates).select(
        F.col("collection_date").alias("run_date"), "album_id",
        F.col("name").alias("album_name"), "release_date", "image_url")
    links = cat.album_artist.select("album_id", "artist_id",
                                    F.col("first_seen").alias("_link_seen"))
    artists = cat.artists.select("artist_id", F.col("name").alias("artist_name"),
                                 "popularity", F.col("first_seen").alias("_artist_seen"))
    return (albums.join(links, "album_id").join(artists, "artist_id")
            .where(_seen_by(["_link_seen", "_artist_seen"], as_of))
            .select("run_date", "album_id", "album_name", "release_date",
                    "image_url", "artist_id", "artist_name", "popularity"))


def album_track_credits(cat: Catalog, as_of: bool = False, run_dates=None) -> DataFrame:
    """One row per (album, track, track artist) of each day's new albums.
    The date filter is on the album, not the track."""
    albums = _dates_filter(cat.albums, "first_seen", run_dates).select(
        F.col("collection_date").alias("run_date"), "album_id")
    at = cat.album_track.select("album_id", "track_id", "track_number",
                                F.col("first_seen").alias("_at_seen"))
    tracks = cat.tracks.select("track_id", F.col("name").alias("track_name"),
                               "preview_url", F.col("first_seen").alias("_t_seen"))
    ta = cat.track_artist.select("track_id", "artist_id",
                                 F.col("first_seen").alias("_ta_seen"))
    artists = cat.artists.select("artist_id", F.col("name").alias("artist_name"),
                                 "popularity", F.col("first_seen").alias("_a_seen"))
    # Artists join the narrow links first: whole credits then move only by track.
    return (albums.join(at, "album_id").join(tracks, "track_id")
            .join(ta.join(artists, "artist_id"), "track_id")
            .where(_seen_by(["_at_seen", "_t_seen", "_ta_seen", "_a_seen"], as_of))
            .select("run_date", "album_id", "track_id", "track_number",
                    "track_name", "preview_url", "artist_id", "artist_name",
                    "popularity"))


def single_credits(cat: Catalog, as_of: bool = False, run_dates=None) -> DataFrame:
    """One row per (track, artist) of each day's new single tracks.  Tracks
    stored in album form never appear."""
    tracks = _dates_filter(
        cat.tracks.where(F.col("single_collection_date").isNotNull()),
        "first_seen", run_dates).select(
        F.col("single_collection_date").alias("run_date"), "track_id",
        F.col("name").alias("track_name"), "preview_url",
        "single_release_date", "single_image_url")
    ta = cat.track_artist.select("track_id", "artist_id",
                                 F.col("first_seen").alias("_ta_seen"))
    artists = cat.artists.select("artist_id", F.col("name").alias("artist_name"),
                                 "popularity", F.col("first_seen").alias("_a_seen"))
    return (tracks.join(ta, "track_id").join(artists, "artist_id")
            .where(_seen_by(["_ta_seen", "_a_seen"], as_of))
            .select("run_date", "track_id", "track_name", "preview_url",
                    "single_release_date", "single_image_url", "artist_id",
                    "artist_name", "popularity"))


def artist_genre_lists(cat: Catalog) -> DataFrame:
    """Per artist, its genres in ascending binary order with the date each
    link was first stored.  One small row per artist."""
    return (cat.artist_genre.groupBy("artist_id")
            .agg(F.array_sort(F.collect_list(F.struct(
                "genre", F.col("first_seen").alias("seen")))).alias("genre_links")))


def _cards(credits: DataFrame, genre_lists: DataFrame, key: str,
           card_cols: list[str], as_of: bool) -> DataFrame:
    """Group credits into one card per ``key``: artists by popularity
    descending (nulls last, then id), score = top popularity, genres merged in
    artist order keeping first occurrences.  ``credits`` must be materialised:
    artists credited very often are counted first, to be looked up without a
    shuffle."""
    member = F.struct(
        popularity_sort_key(F.col("popularity"), F.col("artist_id")).alias("k"),
        F.col("artist_name").alias("name"),
        F.col("genre_links").alias("genres"))
    hot = heavy_keys(credits, "artist_id")
    grouped = (lookup_join(credits, genre_lists, "artist_id", hot, "left")
               .groupBy("run_date", key, *card_cols)
               .agg(F.array_sort(F.collect_list(member)).alias("_members"),
                    F.max("popularity").alias("score")))
    run_date = F.col("run_date")

    def visible(g):
        return (g["seen"] <= run_date) if as_of else F.lit(True)

    per_artist = F.transform("_members", lambda m: F.transform(
        F.filter(F.coalesce(m["genres"], F.array()), visible), lambda g: g["genre"]))
    return (grouped
            .withColumn("artists", F.transform("_members", lambda m: m["name"]))
            .withColumn("genres", F.array_distinct(F.flatten(per_artist)))
            .drop("_members"))


def album_card_rows(credits: DataFrame, genre_lists: DataFrame, as_of: bool = False) -> DataFrame:
    """Each day's new albums as cards, not yet ranked."""
    cards = _cards(credits, genre_lists, "album_id",
                   ["album_name", "release_date", "image_url"], as_of)
    return cards.select("run_date", "album_id", F.col("album_name").alias("name"),
                        "release_date", "image_url", "artists", "genres", "score")


def single_card_rows(credits: DataFrame, genre_lists: DataFrame, as_of: bool = False) -> DataFrame:
    """Each day's new single tracks as cards (one per track), not yet ranked."""
    cards = _cards(credits, genre_lists, "track_id",
                   ["track_name", "preview_url", "single_release_date",
                    "single_image_url"], as_of)
    return cards.select("run_date", "track_id", F.col("track_name").alias("name"),
                        "preview_url", F.col("single_release_date").alias("release_date"),
                        F.col("single_image_url").alias("image_url"),
                        "artists", "genres", "score")


def _ranked(rows: DataFrame, key: str) -> DataFrame:
    """Rank cards within their day by score (nulls last), then id.  Only ids
    and scores are sorted; the cards' content joins them afterwards."""
    ranks = number_rows(rows.select("run_date", key, "score"), ["run_date"],
                        [F.col("score").desc_nulls_last(), F.col(key).asc()], "rank")
    return (rows.join(ranks.drop("score"), ["run_date", key])
            .select("run_date", "rank", *[c for c in rows.columns if c != "run_date"]))


def card_albums(credits: DataFrame) -> DataFrame:
    """(run_date, album_id) of every album card: each new album with at least
    one credit.  Same set as the ranked cards, without ranking them."""
    return credits.select("run_date", "album_id").distinct()


def album_track_lines(cards: DataFrame, track_credits: DataFrame,
                      credits: DataFrame) -> DataFrame:
    """The ordered track lines under each album card with featured artists:
    track artists whose id is not among the album's artists (namesakes stay).
    ``cards`` needs only an album_id column."""
    # Every step goes by album, so the credits are shuffled once.
    hosts = credits.groupBy("album_id").agg(F.collect_set("artist_id").alias("_hosts"))
    is_host = F.coalesce(F.array_contains("_hosts", F.col("artist_id")), F.lit(False))
    guest = F.when(~is_host, F.struct(
        popularity_sort_key(F.col("popularity"), F.col("artist_id")).alias("k"),
        F.col("artist_name").alias("name")))
    lines = (track_credits.join(cards.select("album_id"), "album_id", "left_semi")
             .join(hosts, "album_id", "left")
             .groupBy("run_date", "album_id", "track_id", "track_number",
                      F.col("track_name").alias("name"), "preview_url")
             .agg(F.array_sort(F.collect_list(guest)).alias("_guests")))
    # An album's lines form one small group: its track listing.
    order = Window.partitionBy("album_id").orderBy(
        F.col("track_number").asc_nulls_last(), "track_id")
    return lines.select(
        "run_date", "album_id", F.row_number().over(order).cast("bigint").alias("line"),
        "track_id", "track_number", "name", "preview_url",
        F.transform("_guests", lambda g: g["name"]).alias("featured"))


def album_tracklists(cards: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per album card (``cards`` needs run_date and album_id) with its
    track lines nested in line order; an album without lines gets an empty
    array."""
    nested = (lines.groupBy("album_id")
              .agg(F.array_sort(F.collect_list(F.struct(
                  "line", "track_number", "track_id", "name", "preview_url",
                  "featured"))).alias("_lines")))
    tracks = F.transform(F.coalesce("_lines", F.array()), lambda x: F.struct(
        x["track_number"].alias("track_number"), x["track_id"].alias("track_id"),
        x["name"].alias("name"), x["preview_url"].alias("preview_url"),
        x["featured"].alias("featured")))
    return (cards.select("run_date", "album_id").join(nested, "album_id", "left")
            .select("run_date", "album_id", F.size(tracks).cast("bigint").alias("track_count"),
                    tracks.alias("tracks")))


def digest_status(feed_dates: DataFrame, credits: DataFrame,
                  singles: DataFrame) -> DataFrame:
    """Per collection day: new albums and single tracks that have a stored
    artist, and whether a digest goes out."""
    a = (credits.select("run_date", "album_id").distinct()
         .groupBy("run_date").agg(F.count(F.lit(1)).alias("new_albums")))
    s = (singles.select("run_date", "track_id").distinct()
         .groupBy("run_date").agg(F.count(F.lit(1)).alias("new_singles")))
    out = (feed_dates.select(F.col("collection_date").alias("run_date")).distinct()
           .join(a, "run_date", "left").join(s, "run_date", "left")
           .fillna(0, ["new_albums", "new_singles"]))
    return out.select("run_date", "new_albums", "new_singles",
                      ((F.col("new_albums") > 0) | (F.col("new_singles") > 0)).alias("send"))


def digest_parts(album_rows: DataFrame, single_rows: DataFrame,
                 max_cards: int = DEFAULT_MAX_CARDS, per: Sequence[str] = ()) -> DataFrame:
    """Cards in digest order (albums by rank, then singles by rank) with the
    message part each falls into; every part but the last holds max_cards.

    One ranking over both sections: a card's position is its place among the
    day's cards ordered by section, score (nulls last) and id, which equals
    the album rank, or the album count plus the single rank.  Ranked or
    unranked card rows may be passed.  ``per`` names columns of the rows whose
    values get digests of their own.
    """
    cards = (album_rows.select("run_date", *per, F.lit(0).alias("_section"),
                               F.lit("albums").alias("section"),
                               F.col("album_id").alias("card_id"), "score")
             .unionByName(single_rows.select("run_date", *per, F.lit(1).alias("_section"),
                                             F.lit("singles").alias("section"),
                                             F.col("track_id").alias("card_id"), "score")))
    placed = number_rows(cards, ["run_date", *per],
                         [F.col("_section").asc(), F.col("score").desc_nulls_last(),
                          F.col("card_id").asc()], "position")
    return placed.select(
        "run_date", *per, "position",
        (F.floor((F.col("position") - 1) / max_cards) + 1).cast("bigint").alias("part"),
        "section", "card_id")


def part_numbers(album_credits_df: DataFrame, single_credits_df: DataFrame,
                 max_cards: int = DEFAULT_MAX_CARDS) -> DataFrame:
    """(run_date, part) of every message part, from the day's card counts
    alone: a day with n cards has parts 1..ceil(n / max_cards).  Needs no
    ranking, so addressing a digest does not wait for it."""
    cards = (album_credits_df.select("run_date", F.col("album_id").alias("card")).distinct()
             .unionByName(single_credits_df.select("run_date", F.concat(F.lit("\u0000"), "track_id")
                                                   .alias("card")).distinct()))
    per_day = cards.groupBy("run_date").agg(F.count(F.lit(1)).alias("_cards"))
    parts = F.sequence(F.lit(1).cast("bigint"), F.ceil(F.col("_cards") / max_cards).cast("bigint"))
    return per_day.select("run_date", F.explode(parts).alias("part"))


H3 = "<h3 style='margin-left:40px;'>"


def render_track_lines(lines: DataFrame) -> DataFrame:
    """Each album track line as an <h4> heading with an optional preview link
    and the featured artists."""
    number = F.coalesce(F.col("track_number").cast("string"), F.lit(""))
    featured = F.when(F.size("featured") > 0,
                      F.concat(F.lit(" ft. "), joined_names(F.col("featured")))
                      ).otherwise(F.lit(""))
    html = F.concat(F.lit("<h4 style='margin-left:80px;'>"), number, F.lit(". "),
                    preview_link(html_escape(F.col("name")), F.col("preview_url")),
                    featured, F.lit("</h4>"))
    return lines.select("run_date", "album_id", "line", html.alias("html"))


def _card_html(image_px: int, title: Column, middle: Column) -> Column:
    genres = F.when(F.size("genres") > 0,
                    F.concat(F.lit(H3 + "Genres: "), joined_names(F.col("genres")),
                             F.lit("</h3>"))).otherwise(F.lit(""))
    return F.concat(
        F.lit("<table style='margin-bottom:25px'><tr><td valign='top'><img src='"),
        html_escape(F.col("image_url")),
        F.lit(f"' style='width:{image_px}px;height:{image_px}px;'></td>"
              "<td valign='top'><h2 style='line-height:15px;margin-left:40px;'>"),
        title, F.lit("</h2>" + H3 + "by "), joined_names(F.col("artists")),
        F.lit("</h3>"), middle, genres,
        F.lit(H3 + "Released: "), html_escape(F.col("release_date")),
        F.lit("</h3></td></tr></table>"))


def _card_keys(cards: DataFrame, key: str) -> list[str]:
    return [c for c in ("run_date", "rank", key) if c in cards.columns]


def render_single_cards(cards: DataFrame) -> DataFrame:
    """Each single card as an HTML block: image, linked title, artists,
    genres (only when any) and release date.  Ranked or unranked cards."""
    title = preview_link(html_escape(F.col("name")), F.col("preview_url"))
    return cards.select(*_card_keys(cards, "track_id"),
                        _card_html(200, title, F.lit("")).alias("html"))


def render_album_cards(cards: DataFrame, rendered_lines: DataFrame) -> DataFrame:
    """Each album card as an HTML block: cover, title, artists, its track
    lines in order, genres (only when any) and release date."""
    per_album = (rendered_lines.groupBy("album_id")
                 .agg(F.array_sort(F.collect_list(F.struct("line", "html"))).alias("_l")))
    lines_html = F.array_join(F.transform(F.coalesce("_l", F.array()), lambda x: x["html"]), "")
    return (cards.join(per_album, "album_id", "left")
            .select(*_card_keys(cards, "album_id"),
                    _card_html(300, html_escape(F.col("name")), lines_html).alias("html")))


SECTION_HEADING = "<h2 style='margin-bottom:25px;'><u>{}</u></h2>"


def message_id(run_date: Column, part: Column) -> Column:
    return F.concat(F.lit("digest-"), F.date_format(run_date, "yyyyMMdd"),
                    F.lit("-"), part.cast("string"))


def digest_messages(parts: DataFrame, album_html: DataFrame, single_html: DataFrame,
                    title: str = DEFAULT_TITLE, sender: str = DEFAULT_SENDER,
                    subject: str = DEFAULT_SUBJECT, per: Sequence[str] = ()) -> DataFrame:
    """One HTML message per digest part: title, then the album section and the
    single section, each only when the part holds such cards.  A part holds at
    most max_cards cards, so each message is assembled from a bounded group.
    ``per`` is as in ``digest_parts``."""
    html = (album_html.select("run_date", F.lit("albums").alias("section"),
                              F.col("album_id").alias("card_id"), "html")
            .unionByName(single_html.select("run_date", F.lit("singles").alias("section"),
                                            F.col("track_id").alias("card_id"), "html")))
    placed = parts.join(html, ["run_date", "section", "card_id"])
    grouped = (placed.groupBy("run_date", *per, "part")
               .agg(F.array_sort(F.collect_list(F.struct("position", "section", "html"))).alias("_c")))

    def section(name: str, heading: str) -> Column:
        body = F.array_join(F.transform(F.filter("_c", lambda c: c["section"] == name),
                                        lambda c: c["html"]), "")
        return F.when(F.length(body) > 0,
                      F.concat(F.lit(SECTION_HEADING.format(heading)), body)).otherwise(F.lit(""))

    body = F.concat(F.lit("<html><head></head><body><h1>"), html_escape(F.lit(title)),
                    F.lit("</h1>"), section("albums", "Albums"),
                    section("singles", "Singles"), F.lit("</body></html>"))
    return grouped.select(
        message_id(F.col("run_date"), F.col("part")).alias("message_id"),
        "run_date", *per, "part", F.lit(sender).alias("from_address"),
        F.lit(sender).alias("to_address"), F.lit(subject).alias("subject"),
        body.alias("html"), F.size("_c").cast("bigint").alias("cards"),
        F.size(F.filter("_c", lambda c: c["section"] == "albums")).cast("bigint").alias("album_cards"),
        F.size(F.filter("_c", lambda c: c["section"] == "singles")).cast("bigint").alias("single_cards"))


def recipient_addresses(recipients: DataFrame, sender: str = DEFAULT_SENDER) -> DataFrame:
    """Distinct normalised addresses of all recipients plus the sender."""
    spark = recipients.sparkSession
    sender_row = spark.range(1).select(F.lit(sender).alias("email_address"))
    return (recipients.select("email_address").unionByName(sender_row)
            .select(trimmed_lower(F.col("email_address")).alias("email_address"))
            .where(F.col("email_address").isNotNull()).distinct())


def digest_deliveries(parts: DataFrame, recipients: DataFrame,
                      sender: str = DEFAULT_SENDER) -> DataFrame:
    """One delivery per (message part, distinct address).

    Every address receives every part, so the result is the product of the
    two.  The addresses are dealt to all cores and meet a broadcast of the few
    parts, so the product itself is never shuffled.
    """
    messages = parts.select("run_date", "part").distinct()
    cores = recipients.sparkSession.sparkContext.defaultParallelism
    return (recipient_addresses(recipients, sender).repartition(cores)
            .crossJoin(F.broadcast(messages))
            .select("run_date", "part", "email_address",
                    message_id(F.col("run_date"), F.col("part")).alias("message_id")))


def recipients_clean(recipients: DataFrame) -> DataFrame:
    """One row per normalised address: when it was first added, the name of
    its earliest named row (ties: smallest name), and how many rows it had."""
    address = trimmed_lower(F.col("email_address"))
    named = F.when(F.col("name").isNotNull(), F.struct("added_at", "name"))
    return (recipients.where(address.isNotNull())
            .groupBy(address.alias("email_address"))
            .agg(F.min(named).getField("name").alias("name"),
                 F.min("added_at").alias("first_added"),
                 F.count(F.lit(1)).alias("rows")))


class Digest:
    """Every stage of one digest build, each built on first use.

    Ranking materialises its input, so stages a caller never asks for are
    never computed.
    """

    def __init__(self, cat: Catalog, as_of: bool = False, run_dates=None,
                 max_cards: int = DEFAULT_MAX_CARDS):
        self.catalog = cat
        self.as_of = as_of
        self.run_dates = run_dates
        self.max_cards = max_cards

    @cached_property
    def album_credits(self) -> DataFrame:
        return album_credits(self.catalog, self.as_of, self.run_dates)

    @cached_property
    def album_track_credits(self) -> DataFrame:
        return album_track_credits(self.catalog, self.as_of, self.run_dates)

    @cached_property
    def single_credits(self) -> DataFrame:
        return single_credits(self.catalog, self.as_of, self.run_dates)

    @cached_property
    def _stored_album_credits(self) -> DataFrame:
        """Album credits written once for ranking, rendering and track lines."""
        return checkpointed(self.album_credits)

    @cached_property
    def genre_lists(self) -> DataFrame:
        return artist_genre_lists(self.catalog)

    @cached_property
    def album_card_rows(self) -> DataFrame:
        return album_card_rows(self._stored_album_credits, self.genre_lists, self.as_of)

    @cached_property
    def single_card_rows(self) -> DataFrame:
        return single_card_rows(checkpointed(self.single_credits), self.genre_lists, self.as_of)

    @cached_property
    def album_cards(self) -> DataFrame:
        """Each day's new albums as cards ranked by their most popular artist
        (nulls last), then album id."""
        return _ranked(self.album_card_rows, "album_id")

    @cached_property
    def single_cards(self) -> DataFrame:
        """Each day's new single tracks as ranked cards (one per track)."""
        return _ranked(self.single_card_rows, "track_id")

    @cached_property
    def card_albums(self) -> DataFrame:
        return card_albums(self._stored_album_credits)

    @cached_property
    def album_track_lines(self) -> DataFrame:
        return album_track_lines(self.card_albums, self.album_track_credits,
                                 self._stored_album_credits)

    @cached_property
    def parts(self) -> DataFrame:
        return digest_parts(self.album_card_rows, self.single_card_rows, self.max_cards)

    def rendered_cards(self) -> tuple[DataFrame, DataFrame]:
        """HTML of the album and single cards (unranked; messages take their
        order from ``parts``)."""
        albums = render_album_cards(self.album_card_rows,
                                    render_track_lines(self.album_track_lines))
        return albums, render_single_cards(self.single_card_rows)


def build_digest(cat: Catalog, as_of: bool = False, run_dates=None,
                 max_cards: int = DEFAULT_MAX_CARDS) -> Digest:
    """Credits, cards, track lines and parts of the given run dates (all
    dates when None), built lazily."""
    return Digest(cat, as_of, run_dates, max_cards)


# Reference SQL (DuckDB dialect) over the landed tables; the tests compare the
# plans above with it.
DIGEST_CREDITS_SQL = CATALOG_TABLES_SQL + """,
album_credit_rows AS (
  SELECT a.collection_date AS run_date, a.album_id, a.name AS album_name,
         a.release_date, a.image_url, r.artist_id, r.name AS artist_name,
         r.popularity
  FROM cat_albums a JOIN cat_album_artist l ON a.album_id = l.album_id
  JOIN cat_artists r ON r.artist_id = l.artist_id
),
single_credit_rows AS (
  SELECT t.single_collection_date AS run_date, t.track_id, t.name AS track_name,
         t.preview_url, t.single_release_date, t.single_image_url, r.artist_id,
         r.name AS artist_name, r.popularity
  FROM cat_tracks t JOIN cat_track_artist l ON t.track_id = l.track_id
  JOIN cat_artists r ON r.artist_id = l.artist_id
  WHERE t.single_collection_date IS NOT NULL
),
artist_genres AS (
  SELECT artist_id, list(genre ORDER BY genre) AS genres
  FROM cat_artist_genre GROUP BY artist_id
)"""

ALBUM_CREDITS_SQL = DIGEST_CREDITS_SQL + "\nSELECT * FROM album_credit_rows"

SINGLE_CREDITS_SQL = DIGEST_CREDITS_SQL + "\nSELECT * FROM single_credit_rows"

ALBUM_TRACK_CREDITS_SQL = CATALOG_TABLES_SQL + """
SELECT a.collection_date AS run_date, a.album_id, t.track_id, l.track_number,
       t.name AS track_name, t.preview_url, r.artist_id, r.name AS artist_name,
       r.popularity
FROM cat_albums a JOIN cat_album_track l ON a.album_id = l.album_id
JOIN cat_tracks t ON t.track_id = l.track_id
JOIN cat_track_artist ta ON ta.track_id = t.track_id
JOIN cat_artists r ON r.artist_id = ta.artist_id"""

_CARD_SQL = """
SELECT run_date,
       row_number() OVER (PARTITION BY run_date
                          ORDER BY score DESC NULLS LAST, {key}) AS rank,
       {key}, {cols}, artists,
       list_distinct_ordered AS genres, score
FROM (
  SELECT c.run_date, c.{key}, {first_cols},
         list(c.artist_name ORDER BY c.popularity DESC NULLS LAST, c.artist_id) AS artists,
         flatten(list(coalesce(g.genres, []) ORDER BY c.popularity DESC NULLS LAST,
                      c.artist_id)) AS all_genres,
         max(c.popularity) AS score
  FROM {credits} c LEFT JOIN artist_genres g ON g.artist_id = c.artist_id
  GROUP BY c.run_date, c.{key}
) x, LATERAL (
  SELECT coalesce(list(v ORDER BY i), []) AS list_distinct_ordered FROM (
    SELECT v, min(i) AS i FROM (
      SELECT unnest(all_genres) AS v, generate_subscripts(all_genres, 1) AS i)
    GROUP BY v)
) y"""

ALBUM_CARDS_SQL = DIGEST_CREDITS_SQL + _CARD_SQL.format(
    key="album_id", credits="album_credit_rows",
    cols="album_name AS name, release_date, image_url",
    first_cols="any_value(c.album_name) AS album_name, "
               "any_value(c.release_date) AS release_date, "
               "any_value(c.image_url) AS image_url")

SINGLE_CARDS_SQL = DIGEST_CREDITS_SQL + _CARD_SQL.format(
    key="track_id", credits="single_credit_rows",
    cols="track_name AS name, preview_url, single_release_date AS release_date, "
         "single_image_url AS image_url",
    first_cols="any_value(c.track_name) AS track_name, "
               "any_value(c.preview_url) AS preview_url, "
               "any_value(c.single_release_date) AS single_release_date, "
               "any_value(c.single_image_url) AS single_image_url")

DIGEST_STATUS_SQL = DIGEST_CREDITS_SQL + """
SELECT run_date, new_albums, new_singles, new_albums + new_singles > 0 AS send
FROM (
  SELECT d.run_date,
         (SELECT count(DISTINCT album_id) FROM album_credit_rows a
          WHERE a.run_date = d.run_date) AS new_albums,
         (SELECT count(DISTINCT track_id) FROM single_credit_rows s
          WHERE s.run_date = d.run_date) AS new_singles
  FROM (SELECT DISTINCT collection_date AS run_date FROM release_feed) d)"""

RECIPIENTS_CLEAN_SQL = """
SELECT addr AS email_address,
       arg_min(name, (added_at, name)) FILTER (WHERE name IS NOT NULL) AS name,
       min(added_at) AS first_added, count(*) AS rows
FROM (SELECT *, nullif(lower(regexp_replace(email_address, '^\\s+|\\s+$', '', 'g')), '') AS addr
      FROM recipients)
WHERE addr IS NOT NULL
GROUP BY addr"""

CARDS_SQL = DIGEST_CREDITS_SQL + """,
album_cards_t AS (""" + _CARD_SQL.format(
    key="album_id", credits="album_credit_rows",
    cols="album_name AS name, release_date, image_url",
    first_cols="any_value(c.album_name) AS album_name, "
               "any_value(c.release_date) AS release_date, "
               "any_value(c.image_url) AS image_url") + """),
single_cards_t AS (""" + _CARD_SQL.format(
    key="track_id", credits="single_credit_rows",
    cols="track_name AS name, preview_url, single_release_date AS release_date, "
         "single_image_url AS image_url",
    first_cols="any_value(c.track_name) AS track_name, "
               "any_value(c.preview_url) AS preview_url, "
               "any_value(c.single_release_date) AS single_release_date, "
               "any_value(c.single_image_url) AS single_image_url") + """),
track_credit_rows AS (
  SELECT a.collection_date AS run_date, a.album_id, t.track_id, l.track_number,
         t.name AS track_name, t.preview_url, r.artist_id, r.name AS artist_name, r.popularity
  FROM cat_albums a JOIN cat_album_track l ON a.album_id = l.album_id
  JOIN cat_tracks t ON t.track_id = l.track_id
  JOIN cat_track_artist ta ON ta.track_id = t.track_id
  JOIN cat_artists r ON r.artist_id = ta.artist_id),
lines_t AS (
  SELECT run_date, album_id,
         row_number() OVER (PARTITION BY album_id ORDER BY track_number, track_id) AS line,
         track_id, track_number, name, preview_url, featured
  FROM (
    SELECT c.run_date, c.album_id, c.track_id, c.track_number, any_value(c.track_name) AS name,
           any_value(c.preview_url) AS preview_url,
           coalesce(list(c.artist_name ORDER BY c.popularity DESC NULLS LAST, c.artist_id)
                    FILTER (WHERE NOT EXISTS (
                      SELECT 1 FROM album_credit_rows h
                      WHERE h.album_id = c.album_id AND h.artist_id = c.artist_id))
                    , []) AS featured
    FROM track_credit_rows c
    WHERE c.album_id IN (SELECT album_id FROM album_cards_t)
    GROUP BY c.run_date, c.album_id, c.track_id, c.track_number))"""

ALBUM_TRACK_LINES_SQL = CARDS_SQL + "\nSELECT * FROM lines_t"

DIGEST_PARTS_SQL = CARDS_SQL + """
SELECT run_date, position, (position - 1) // 1000 + 1 AS part, section, card_id FROM (
  SELECT run_date, rank AS position, 'albums' AS section, album_id AS card_id FROM album_cards_t
  UNION ALL
  SELECT s.run_date, s.rank + coalesce((SELECT count(*) FROM album_cards_t a
                                        WHERE a.run_date = s.run_date), 0),
         'singles', s.track_id FROM single_cards_t s)"""

RENDER_TRACK_LINES_SQL = CARDS_SQL + """,
esc AS (SELECT *, replace(replace(replace(replace(replace(coalesce(name, ''), '&', '&amp;'),
                  '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;') AS n,
               replace(replace(replace(replace(replace(coalesce(preview_url, ''), '&', '&amp;'),
                  '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;') AS u,
               list_transform(featured, lambda f: replace(replace(replace(replace(replace(
                  coalesce(f, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'),
                  '''', '&#39;')) AS fe
        FROM lines_t)
SELECT run_date, album_id, line,
       '<h4 style=''margin-left:80px;''>' || track_number || '. ' ||
       CASE WHEN length(preview_url) > 0 THEN '<a href=''' || u || '''>' || n || '</a>' ELSE n END ||
       CASE WHEN len(fe) > 0 THEN ' ft. ' || array_to_string(fe, ', ') ELSE '' END ||
       '</h4>' AS html
FROM esc"""

ALBUM_TRACKLISTS_SQL = CARDS_SQL + """
SELECT c.run_date, c.album_id, coalesce(len(l.tracks), 0) AS track_count,
       coalesce(l.tracks, []) AS tracks
FROM album_cards_t c LEFT JOIN (
  SELECT album_id, list({'track_number': track_number, 'track_id': track_id, 'name': name,
                         'preview_url': preview_url, 'featured': featured} ORDER BY line) AS tracks
  FROM lines_t GROUP BY album_id) l USING (album_id)"""

# SQL escaping of one text value: & first, then < > " ' (null as empty).
_ESCAPED = ("replace(replace(replace(replace(replace(coalesce({}, ''), '&', '&amp;'), "
            "'<', '&lt;'), '>', '&gt;'), '\"', '&quot;'), '''', '&#39;')")

RENDER_SINGLE_CARDS_SQL = CARDS_SQL + """
SELECT run_date, rank, track_id,
  '<table style=''margin-bottom:25px''><tr><td valign=''top''><img src=''' || """ + _ESCAPED.format("image_url") + """ ||
  ''' style=''width:200px;height:200px;''></td><td valign=''top''><h2 style=''line-height:15px;margin-left:40px;''>' ||
  CASE WHEN length(preview_url) > 0
       THEN '<a href=''' || """ + _ESCAPED.format("preview_url") + """ || '''>' || """ + _ESCAPED.format("name") + """ || '</a>'
       ELSE """ + _ESCAPED.format("name") + """ END ||
  '</h2><h3 style=''margin-left:40px;''>by ' ||
  array_to_string(list_transform(artists, lambda a: """ + _ESCAPED.format("a") + """), ', ') || '</h3>' ||
  CASE WHEN len(genres) > 0
       THEN '<h3 style=''margin-left:40px;''>Genres: ' ||
            array_to_string(list_transform(genres, lambda g: """ + _ESCAPED.format("g") + """), ', ') || '</h3>'
       ELSE '' END ||
  '<h3 style=''margin-left:40px;''>Released: ' || """ + _ESCAPED.format("release_date") + """ ||
  '</h3></td></tr></table>' AS html
FROM single_cards_t"""

DIGEST_DELIVERIES_SQL = CARDS_SQL + """,
cards AS (SELECT run_date FROM album_cards_t UNION ALL SELECT run_date FROM single_cards_t),
parts AS (SELECT run_date, unnest(range(1, (count(*) - 1) // 1000 + 2)) AS part
          FROM cards GROUP BY run_date),
addresses AS (
  SELECT DISTINCT a FROM (
    SELECT nullif(lower(regexp_replace(email_address, '^\\s+|\\s+$', '', 'g')), '') AS a
    FROM recipients
    UNION ALL SELECT 'digest@news.example')
  WHERE a IS NOT NULL)
SELECT p.run_date, p.part, a.a AS email_address FROM parts p, addresses a"""
