"""The artist co-credit graph: edges, communities, centrality and genre
suggestions from collaborators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import trimmed_lower
from ..operators.graph import connected_components, jaccard_top_k, pagerank
from ..operators.joins import heavy_keys, lookup_join
from ..operators.ranking import number_rows, top_n
from ..session import checkpointed
from .catalog import CATALOG_TABLES_SQL


def artist_collaboration_edges(track_artist: DataFrame) -> DataFrame:
    """Unordered pairs of distinct artists linked to a common track, with the
    number of such tracks.  Each track contributes the pairs of its own
    credits (a handful), so the join emits exactly the pairs being counted."""
    a = track_artist.select("track_id", F.col("artist_id").alias("artist_a"))
    b = track_artist.select("track_id", F.col("artist_id").alias("artist_b"))
    return (a.join(b, "track_id").where(F.col("artist_a") < F.col("artist_b"))
            .groupBy("artist_a", "artist_b").agg(F.count("track_id").alias("tracks")))


def artist_collaboration_components(artists: DataFrame, edges: DataFrame) -> DataFrame:
    """Per stored artist: its community (smallest artist id connected to it)
    and the community's size."""
    nodes = artists.select(F.col("artist_id").alias("node"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("artist_id"), "component", "size"))


def artist_collaboration_rank(edges: DataFrame) -> DataFrame:
    """Artists with at least one edge, by damped random-walk score."""
    scores = pagerank(edges).select(F.col("node").alias("artist_id"), "score")
    return number_rows(scores, [], [F.col("score").desc(), F.col("artist_id").asc()], "rank")


def similar_artists(edges: DataFrame, k: int = 5) -> DataFrame:
    """For each artist, the ``k`` artists with the most similar sets of
    collaborators (Jaccard similarity of neighbour sets, ties by id)."""
    return jaccard_top_k(edges, k).select(
        F.col("node").alias("artist_id"), "position", F.col("other").alias("other_id"),
        "similarity")


#: How much the overall genre frequencies weigh, in votes.
PRIOR_VOTES = 0.05


def suggest_genres(targets: DataFrame, artist_genre: DataFrame, edges: DataFrame,
                   n: int) -> DataFrame:
    """``n`` genres for each artist of ``targets``, as their collaborators in
    ``artist_genre`` vote; ``edges`` must be materialised.

    A collaborator votes for each of its genres with the number of shared
    tracks, divided by the number of artists it works with: who works with
    everyone says little about anyone.  How common each genre is overall
    counts as ``PRIOR_VOTES`` more votes, so artists without a known
    collaborator get the most common genres.  The score is a genre's share of
    the votes for all genres considered.
    """
    arcs = (edges.select(F.col("artist_a").alias("artist_id"), F.col("artist_b").alias("peer"), "tracks")
            .unionByName(edges.select(F.col("artist_b").alias("artist_id"),
                                      F.col("artist_a").alias("peer"), "tracks")))
    voices = (arcs.groupBy("peer").agg(F.count(F.lit(1)).alias("_reach"))
              .join(artist_genre.groupBy(F.col("artist_id").alias("peer"))
                    .agg(F.collect_set("genre").alias("_genres")), "peer"))
    votes = (lookup_join(arcs.join(targets, "artist_id", "left_semi"), voices, "peer",
                         heavy_keys(arcs, "peer"))
             .select("artist_id", F.explode("_genres").alias("genre"),
                     (F.col("tracks") / F.col("_reach")).alias("_votes"), F.lit(1).alias("_peers")))
    common = checkpointed(artist_genre.groupBy("genre").agg(F.count(F.lit(1)).alias("_artists")))
    links = common.agg(F.sum("_artists")).first()[0]
    usual = [r["genre"] for r in common.orderBy(F.col("_artists").desc(), "genre").limit(n).collect()]
    considered = votes.unionByName(targets.select(
        "artist_id", F.explode(F.array(*[F.lit(g) for g in usual]).cast("array<string>")).alias("genre"),
        F.lit(0.0).alias("_votes"), F.lit(0).alias("_peers")))
    scored = (considered.groupBy("artist_id", "genre")
              .agg(F.sum("_votes").alias("_votes"), F.sum("_peers").alias("collaborators"))
              .join(common, "genre")
              .withColumn("_votes", F.col("_votes") + PRIOR_VOTES * F.col("_artists") / F.lit(links))
              # An artist's group holds one row per genre.
              .withColumn("score", F.col("_votes") / F.sum("_votes").over(Window.partitionBy("artist_id"))))
    return (top_n(scored, ["artist_id"], [F.col("score").desc(), F.col("genre")], n)
            .select("artist_id", "rank", "genre", "score", "collaborators"))


def artist_genre_inference(artists: DataFrame, artist_genre: DataFrame,
                           edges: DataFrame, profiles: DataFrame, n: int = 3) -> DataFrame:
    """``n`` suggested genres for stored artists whose lookups never list one."""
    listed = (profiles.where(F.size("genres") > 0).select("artist_id").distinct())
    targets = artists.select("artist_id").join(listed, "artist_id", "left_anti")
    return suggest_genres(targets, artist_genre, edges, n)


def genre_suggestion_check(edges: DataFrame, lookups: DataFrame) -> DataFrame:
    """How well genres are suggested: for each artist held out, those whose id
    ends in a digit, the genre suggested from all other artists' genres, and
    whether it is among the artist's own."""
    genres = (lookups.select("artist_id", F.explode("genres").alias("genre"))
              .select("artist_id", trimmed_lower(F.col("genre")).alias("genre"))
              .where(F.col("genre").isNotNull()).distinct())
    is_held = F.substring("artist_id", -1, 1).between("0", "9")
    own = genres.where(is_held)
    held = own.select("artist_id").distinct()
    top = (suggest_genres(held, genres.where(~is_held), edges, 1)
           .select("artist_id", F.col("genre").alias("suggested")))
    hits = own.select("artist_id", F.col("genre").alias("suggested"), F.lit(True).alias("hit"))
    return (held.join(top, "artist_id", "left").join(hits, ["artist_id", "suggested"], "left")
            .select("artist_id", "suggested", F.coalesce("hit", F.lit(False)).alias("hit")))


# Reference SQL (DuckDB dialect) over the landed tables.
ARTIST_COLLABORATION_EDGES_SQL = CATALOG_TABLES_SQL + """
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(DISTINCT a.track_id) AS tracks
FROM cat_track_artist a JOIN cat_track_artist b
  ON a.track_id = b.track_id AND a.artist_id < b.artist_id
GROUP BY ALL"""
