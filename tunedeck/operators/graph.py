"""Graph algorithms on edge tables, as iterated joins and aggregations.

Each iteration is a join of edges with the current node values and a grouped
aggregate (combined map-side, so a hub node is folded before the shuffle).
Iterations are materialised in the shared checkpoint folder so lineage stays
short and a lost executor recomputes one step, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .joins import heavy_keys, lookup_join
from .ranking import number_rows, top_n
from .similarity import best_of_blocks

#: Node and edge rows that one task reads; small graphs take few tasks a round.
ROWS_PER_TASK = 250_000

#: Pairs that one task lists when it looks for similar nodes.
PAIRS_PER_TASK = 1 << 26


def both_directions(edges: DataFrame, a: str = "artist_a", b: str = "artist_b") -> DataFrame:
    """Undirected edges as (src, dst) in both directions."""
    fwd = edges.select(F.col(a).alias("src"), F.col(b).alias("dst"))
    return fwd.unionByName(fwd.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def connected_components(nodes: DataFrame, edges: DataFrame, a: str = "artist_a",
                         b: str = "artist_b") -> DataFrame:
    """(node, component): the smallest node id reachable from each node.

    Minimum-label propagation with pointer jumping: each round a node takes
    the smallest label among itself and its neighbours, then the label of
    that label, until no label changes.  Hub nodes and labels of large
    components are looked up without a shuffle (see ``lookup_join``), so one
    giant component is not joined in one task.
    """
    arcs = checkpointed(both_directions(edges, a, b).distinct())
    tasks = arcs.count() // ROWS_PER_TASK + 1
    arcs = arcs.coalesce(tasks)
    hubs = heavy_keys(arcs, "src")
    labels = checkpointed(arcs.select(F.col("src").alias("node")).distinct()
                          .withColumn("label", F.col("node"))).coalesce(tasks)
    while True:
        offered = (lookup_join(arcs, labels.withColumnRenamed("node", "src"), "src", hubs)
                   .select(F.col("dst").alias("node"), "label",
                           F.lit(None).cast(labels.schema["label"].dataType).alias("_old")))
        best = checkpointed(labels.withColumn("_old", F.col("label")).unionByName(offered)
                            .groupBy("node")
                            .agg(F.min("label").alias("label"), F.max("_old").alias("_old"))).coalesce(tasks)
        moved = (best.where(F.col("label") < F.col("node"))
                 .select(F.col("node").alias("label"), F.col("label").alias("_via")))
        jumped = lookup_join(best, moved, "label", heavy_keys(best, "label"), "left")
        labels = checkpointed(jumped.select(
            "node", F.coalesce("_via", "label").alias("label"), "_old")).coalesce(tasks)
        if labels.where(F.col("label") != F.col("_old")).isEmpty():
            break
        labels = labels.drop("_old")
    return (nodes.select("node").join(labels.select("node", "label"), "node", "left")
            .select("node", F.coalesce("label", "node").alias("component")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 300, check_every: int = 10) -> DataFrame:
    """(node, score) of the damped random walk on an undirected, unweighted
    graph without isolated nodes; scores sum to 1.

    Power iteration; convergence (L1 change below ``tol``) is checked and the
    scores materialised every ``check_every`` rounds.
    """
    arcs = both_directions(edges).distinct()
    deg = arcs.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    arcs = checkpointed(arcs.join(deg, "src"))
    n = deg.count()
    if n == 0:
        return deg.select(F.col("src").alias("node"), F.lit(0.0).alias("score"))
    scores = checkpointed(deg.select(F.col("src").alias("node"), F.lit(1.0 / n).alias("score")))
    base = (1.0 - damping) / n
    done = 0
    while done < max_iter:
        prev = scores
        for _ in range(check_every):
            contrib = (arcs.join(scores.withColumnRenamed("node", "src"), "src")
                       .groupBy(F.col("dst").alias("node"))
                       .agg(F.sum(F.col("score") / F.col("deg")).alias("_in")))
            scores = contrib.select("node", (F.lit(base) + damping * F.col("_in")).alias("score"))
        scores = checkpointed(scores)
        done += check_every
        delta = (scores.join(prev.withColumnRenamed("score", "_prev"), "node")
                 .agg(F.sum(F.abs(F.col("score") - F.col("_prev")))).first()[0])
        if delta is not None and delta < tol:
            return scores
    raise RuntimeError(f"scores still change after {max_iter} rounds")


def jaccard_top_k(edges: DataFrame, k: int = 5, heavy_degree: int | None = None) -> DataFrame:
    """For each node, the ``k`` other nodes with the highest Jaccard
    similarity of neighbour sets (ties: smaller id), among nodes sharing at
    least one neighbour.  Columns: node, position, other, similarity.

    Exact, without shuffling pairs of nodes.  The nodes are dealt into blocks
    and each task compares two blocks, of which only the ``k`` best per node
    leave it.  Neighbours with degree above ``heavy_degree`` (default: four
    times the square root of twice the edge count, at least 50) are heavy.
    * Pairs sharing a light neighbour are listed through it.
    * Pairs sharing only heavy neighbours are compared per set of heavy
      neighbours, not per node (see ``similarity``).
    """
    arcs = checkpointed(both_directions(edges, "artist_a", "artist_b").distinct())
    # Nodes are numbered in the order of their ids, so ties can go by number.
    nodes = checkpointed(number_rows(
        arcs.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).cast("int").alias("deg")),
        [], [F.col("id").asc()], "node").withColumn("node", F.col("node").cast("int")))
    if heavy_degree is None:
        heavy_degree = max(50, int(4 * arcs.count() ** 0.5))
    is_light = F.col("_via_deg") <= heavy_degree
    rows = checkpointed(
        arcs.join(nodes.select(F.col("id").alias("dst"), F.col("node").alias("_via"), F.col("deg").alias("_via_deg")), "dst")
        .groupBy(F.col("src").alias("id"))
        .agg(F.collect_list(F.when(is_light, F.col("_via"))).alias("light"),
             F.collect_list(F.when(~is_light, F.col("_via"))).alias("heavy"))
        .join(nodes, "id").select("node", "deg", "light", "heavy"))
    pairs = nodes.where(F.col("deg") <= heavy_degree).agg(F.sum(F.col("deg").cast("double") ** 2)).first()[0] or 0
    blocks = int((pairs / PAIRS_PER_TASK) ** 0.5) + 1
    own, each = F.col("node") % blocks, F.sequence(F.lit(0), F.lit(blocks - 1))
    met = rows.select("*", F.explode(F.concat(
        F.transform(each, lambda x: F.struct(own.alias("a"), x.alias("b"), F.lit(True).alias("asks"))),
        F.transform(each, lambda x: F.struct(x.alias("a"), own.alias("b"), F.lit(False).alias("asks"))))).alias("_in"))
    # Small rows, long work: a fixed number of tasks keeps the groups apart.
    best = (met.select("_in.*", "node", "deg", "light", "heavy").repartition(4 * blocks ** 2, "a", "b")
            .groupBy("a", "b").applyInArrow(best_of_blocks(k), "node int, other int, similarity double"))
    top = top_n(best, ["node"], [F.col("similarity").desc(), F.col("other")], k, "position")
    return (top.join(nodes.select("node", "id"), "node")
            .join(nodes.select(F.col("node").alias("other"), F.col("id").alias("_other")), "other")
            .select(F.col("id").alias("node"), "position", F.col("_other").alias("other"), "similarity"))
