"""Graph algorithms and estimates against brute-force computations on the
small tables."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunedeck import jobs
from tunedeck.operators.graph import connected_components, jaccard_top_k, pagerank
from tunedeck.plans import approx, graph, staging
from tunedeck.session import checkpointed
from tunedeck.sources.landed import read_landed

from .helpers import shuffled


@pytest.fixture(scope="module")
def edges(spark, data_dir):
    cat = jobs.catalog(spark, f"{data_dir}/sf0.01")
    return checkpointed(graph.artist_collaboration_edges(cat.track_artist))


@pytest.fixture(scope="module")
def neighbours(edges):
    nb = defaultdict(set)
    for a, b in edges.select("artist_a", "artist_b").collect():
        nb[a].add(b)
        nb[b].add(a)
    return nb


@pytest.mark.parametrize("heavy", [None, 3, 20])
def test_jaccard_top_k_matches_all_pairs(edges, neighbours, heavy):
    expected = []
    for a, na in neighbours.items():
        cands = set().union(*(neighbours[w] for w in na)) - {a}
        ranked = sorted((-len(na & neighbours[b]) / len(na | neighbours[b]), b) for b in cands)
        expected += [(a, i + 1, b, round(-s, 12)) for i, (s, b) in enumerate(ranked[:5])]
    got = [(r[0], r[1], r[2], round(r[3], 12)) for r in jaccard_top_k(edges, 5, heavy).collect()]
    assert sorted(got) == sorted(expected)


def test_components_match_union_find(spark, edges, neighbours):
    nodes = spark.createDataFrame([(n,) for n in neighbours] + [("zz-alone",)], "node string")
    parent = {n: n for n in list(neighbours) + ["zz-alone"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, bs in neighbours.items():
        for b in bs:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    expected = {n: min(ms) for ms in members.values() for n in ms}
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == expected


def test_pagerank_matches_dense_solution(edges, neighbours):
    ids = sorted(neighbours)
    pos = {n: i for i, n in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    for a, bs in neighbours.items():
        for b in bs:
            m[pos[b], pos[a]] = 1.0 / len(bs)
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {r["node"]: r["score"] for r in pagerank(edges).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[i] - exact[pos[i]]) for i in ids) < 1e-9


def test_distinct_artist_estimates(spark, data_dir):
    landed = read_landed(spark, f"{data_dir}/sf0.1")
    credits = staging.all_credits(staging.feed_items(landed.feed, landed.pages), landed.feed)
    exact = {r[0]: r[1] for r in credits.groupBy("collection_date")
             .agg(F.countDistinct("artist_id")).collect()}
    for r in approx.approx_distinct_artists_daily(landed.feed, landed.pages).collect():
        truth = exact.get(r["collection_date"], 0)
        if truth < 100:
            assert r["artists"] == truth
        else:
            assert abs(r["artists"] - truth) <= 0.05 * truth


def test_popularity_quantiles_within_rank_tolerance(spark, data_dir):
    cat = jobs.catalog(spark, f"{data_dir}/sf0.01")
    pops = (cat.artist_genre.join(cat.artists.where(F.col("popularity").isNotNull()), "artist_id")
            .groupBy("genre").agg(F.sort_array(F.collect_list("popularity")).alias("v")))
    values = {r[0]: r[1] for r in pops.collect()}
    for r in approx.approx_popularity_quantiles(cat).collect():
        v = values[r["genre"]]
        n = len(v)
        assert r["artists"] == n
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = int(np.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_genre_suggestions_recover_held_out_community_genres(spark):
    """Held-out check on a made-up graph with genre communities: folk artists
    collaborate with folk artists, metal with metal (metal is the more common
    genre overall).  Hiding one genre per artist in turn, the top suggestion
    must be that artist's community genre, which always guessing the most
    common genre gets right only for the metal side."""
    folk = [f"f{i}" for i in range(6)]
    metal = [f"m{i}" for i in range(9)]
    edge_rows = [(a, b, 1 + (i + j) % 3) for grp in (folk, metal)
                 for i, a in enumerate(grp) for j, b in enumerate(grp) if a < b]
    edge_rows.append(("f0", "m0", 1))
    edges = spark.createDataFrame(edge_rows, "artist_a string, artist_b string, tracks long")
    genre_of = {a: "folk" for a in folk} | {a: "metal" for a in metal}
    hits = baseline = 0
    for hidden in folk + metal:
        artists = spark.createDataFrame([(a,) for a in genre_of], "artist_id string")
        known = spark.createDataFrame([(a, g) for a, g in genre_of.items() if a != hidden],
                                      "artist_id string, genre string")
        profiles = spark.createDataFrame(
            [(a, [] if a == hidden else [g]) for a, g in genre_of.items()],
            "artist_id string, genres array<string>")
        top = graph.artist_genre_inference(artists, known, edges, profiles).where("rank = 1").collect()
        assert [r["artist_id"] for r in top] == [hidden]
        hits += top[0]["genre"] == genre_of[hidden]
        baseline += genre_of[hidden] == "metal"
    assert hits == len(genre_of) > baseline


def test_suggested_genres_beat_the_most_common_genre(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    rows = jobs.genre_suggestion_check(spark, root).collect()
    own, counts = defaultdict(set), defaultdict(set)
    for r in spark.read.parquet(f"{root}/genre_lookups.parquet").collect():
        names = {g.strip().lower() for g in r["genres"] if g and g.strip()}
        if names and r["artist_id"][-1].isdigit():
            own[r["artist_id"]] |= names
        else:
            for g in names:
                counts[g].add(r["artist_id"])
    assert {r["artist_id"] for r in rows} == set(own) and len(rows) == len(own)
    assert all(r["hit"] == (r["suggested"] in own[r["artist_id"]]) for r in rows)
    most_common = max(counts, key=lambda g: len(counts[g]))
    assert sum(r["hit"] for r in rows) >= 3 * sum(most_common in names for names in own.values())


def test_collaboration_rank_orders_by_score_then_id(edges):
    rows = graph.artist_collaboration_rank(edges).collect()
    ordered = sorted(rows, key=lambda r: (-r["score"], r["artist_id"]))
    assert [r["rank"] for r in ordered] == list(range(1, len(rows) + 1))


def test_graph_operators_on_a_graph_without_edges(spark):
    no_edges = spark.createDataFrame([], "artist_a string, artist_b string, tracks long")
    nodes = spark.createDataFrame([("a",), ("b",)], "node string")
    assert pagerank(no_edges).count() == 0
    assert jaccard_top_k(no_edges).count() == 0
    comps = {r["node"]: r["component"] for r in connected_components(nodes, no_edges).collect()}
    assert comps == {"a": "a", "b": "b"}
    assert graph.artist_collaboration_rank(no_edges).count() == 0


def test_jaccard_top_k_compares_blocks_without_listing_pairs(spark, monkeypatch):
    """Every artist works with a few of twenty hubs, so nearly all pairs share
    one; what is shuffled must stay near the number of edges."""
    rng = np.random.default_rng(5)
    edges = sorted({(f"a{i:04d}", f"h{h:02d}") for i in range(600) for h in rng.integers(0, 20, 4)}
                   | {(f"a{i:04d}", f"a{i + 1:04d}") for i in range(0, 598, 3)})
    nb = defaultdict(set)
    for a, b in edges:
        nb[a].add(b)
        nb[b].add(a)
    expected = []
    for a in nb:
        ranked = sorted((-len(nb[a] & nb[b]) / len(nb[a] | nb[b]), b) for b in nb if b != a and nb[a] & nb[b])
        expected += [(a, i + 1, b, -s) for i, (s, b) in enumerate(ranked[:5])]
    monkeypatch.setattr("tunedeck.operators.graph.PAIRS_PER_TASK", 1000)
    table = spark.createDataFrame(edges, "artist_a string, artist_b string")
    similar = jaccard_top_k(table, 5, 50)
    assert sorted(map(tuple, similar.collect())) == sorted(expected)
    assert shuffled(similar) < 50 * len(edges)
