"""Near duplicates among embedding vectors, compared cell by cell."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import checkpointed
from .words import list_array

#: Vectors on which cell centres are fitted, at most.
SAMPLE_ROWS = 20_000
#: Vectors that a cell should hold; the number of cells follows from it.
CELL_ROWS, MAX_CELLS = 1_000, 2_000
#: Vectors of either side that one group compares.
BLOCK_ROWS = 4_096
#: How far over the border between two cells a vector is also listed, in
#: standard deviations of the distance that a border pair spans across it.
BORDER_SIGMAS = 3.0


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """Unit-length centres that maximise the cosine of each unit vector to
    its nearest centre; an empty cell restarts at a random vector."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        spare = vectors[rng.integers(len(vectors), size=len(centres))]
        centres = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), spare)
    return centres


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)


def _cells_of(centres: np.ndarray, threshold: float):
    """Lists each vector in its nearest cell, its home, and as a guest in
    cells whose border is near enough for a similar vector to lie beyond."""
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)
    margin = BORDER_SIGMAS * np.sqrt((2 - 2 * threshold) / centres.shape[1])

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(first, BLOCK_ROWS)
                cosines = _matrix(part["vector"]) @ centres.T
                home = cosines.argmax(axis=1)
                gap = cosines.max(axis=1, keepdims=True) - cosines
                row, cell = np.nonzero(gap <= margin * apart[home])
                guests = np.diff(np.searchsorted(row, np.arange(part.num_rows + 1)))
                cells = list_array(cell, np.append(0, np.cumsum(guests)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["node"], part["copies"], part["vector"], pa.array(home, pa.int32()), cells],
                    ["node", "copies", "vector", "home", "cells"])
    return listed


def _smallest_linked(linked: np.ndarray, left: np.ndarray, right: np.ndarray):
    """Each row's and column's smallest id within its connected part of the
    links between them."""
    top = np.iinfo(np.int64).max
    while True:
        lower = np.minimum(left, np.where(linked, right[None, :], top).min(axis=1, initial=top))
        upper = np.minimum(right, np.where(linked, lower[:, None], top).min(axis=0, initial=top))
        if (lower == left).all() and (upper == right).all():
            return left, right
        left, right = lower, upper


def _compare(threshold: float):
    """Links of a block of a cell's own vectors, its homes, to a block of all
    vectors listed there."""
    def compared(key: tuple, table: pa.Table) -> pa.Table:
        cell = key[0].as_py()
        node, copies, home = (table[c].to_numpy() for c in ("node", "copies", "home"))
        vectors = _matrix(table["vector"].combine_chunks())
        left = np.flatnonzero(table["is_left"].to_numpy())
        right = np.flatnonzero(table["is_right"].to_numpy())
        linked = vectors[left] @ vectors[right].T >= threshold
        linked &= node[left][:, None] != node[right][None, :]
        # A pair across a border may be listed in both cells: the first counts it.
        listed = table["cells"].combine_chunks().take(pa.array(left))
        owner = np.repeat(np.arange(len(left)), listed.value_lengths().to_numpy())
        cells = listed.flatten().to_numpy()
        for other in np.unique(home[right]):
            if other < cell:
                linked[np.ix_(owner[cells == other], home[right] == other)] = False
        roots = _smallest_linked(linked, node[left], node[right])
        guest = home[right] != cell
        found = [(node[left], linked @ copies[right], roots[0]),
                 (node[right][guest], linked[:, guest].T @ copies[left], roots[1][guest])]
        node, links, root = (np.concatenate(c) for c in zip(*found, strict=True))
        some = links > 0
        return pa.table({"node": node[some], "links": links[some].astype(np.int64), "root": root[some]})
    return compared


def _links(classes: DataFrame, threshold: float) -> DataFrame:
    """(node, links, root) of distinct vectors of one length."""
    sample = classes.select("vector").orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS).toArrow()
    cells = min(MAX_CELLS, classes.count() // CELL_ROWS + 1)
    centres = spherical_kmeans(_matrix(sample["vector"].combine_chunks()), cells)
    listed = checkpointed(classes.select("node", "copies", "vector").mapInArrow(
        _cells_of(centres, threshold),
        "node long, copies long, vector array<double>, home int, cells array<int>"))
    rows = listed.withColumn("cell", F.explode("cells"))
    is_home = F.col("home") == F.col("cell")
    blocks = rows.groupBy("cell").agg(
        F.ceil(F.sum(is_home.cast("int")) / BLOCK_ROWS).alias("_lefts"),
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("_rights")).where(F.col("_lefts") > 0)
    rows = (rows.join(F.broadcast(blocks), "cell")
            .withColumn("_l", F.pmod(F.xxhash64("node"), "_lefts"))
            .withColumn("_r", F.pmod(F.xxhash64("node"), "_rights")))

    def dealt(own: str, others: str, count: str, left: bool) -> DataFrame:
        return rows.select("cell", "node", "copies", "vector", "home", "cells",
                           F.col(own).alias(own[1:]), F.lit(left).alias("is_left"),
                           F.lit(not left).alias("is_right"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1)).alias(others[1:]))

    both = dealt("_l", "_r", "_rights", True).where(is_home).unionByName(
        dealt("_r", "_l", "_lefts", False))
    return both.groupBy("cell", "l", "r").applyInArrow(
        _compare(threshold), "node long, links long, root long")


def similar_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    threshold: float = 0.9) -> DataFrame:
    """Per vector: how many others have a cosine of at least ``threshold``
    with it, the smallest id that such links reach, and whether it is that one.

    Spherical k-means, fitted on at most 20,000 vectors, divides the sphere
    into up to 2,000 cells.  All vectors are indexed: each in its nearest
    cell, and also in cells across a near border.  Cells are compared in
    blocks of 4,096 vectors, as matrix products in double precision, and
    return counts and one root per vector instead of pairs.  Equal vectors are
    compared once.

    Links below the threshold are never reported.  A pair at the threshold is
    missed only if it spans a border by more than 3 standard deviations of
    what such pairs span.  Vectors that are null, empty, zero or hold null,
    NaN or infinite components link with nothing, nor do vectors of different
    lengths.  Rows that repeat an id count as one vector, the first by value.
    An empty table gives an empty result; other columns are ignored.
    """
    given = rows.select(F.col(id_col).alias("vec_id"),
                        F.col(vector_col).cast("array<double>").alias("_v"))
    finite = F.forall("_v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Scaled by the largest component first, so that no square overflows.
    valid = (given.where(finite & (F.size("_v") > 0))
             .groupBy("vec_id").agg(F.min("_v").alias("_v"))
             .withColumn("_max", F.array_max(F.transform("_v", F.abs))).where(F.col("_max") > 0)
             .withColumn("_v", F.transform("_v", lambda x: x / F.col("_max")))
             .withColumn("_norm", F.sqrt(F.aggregate("_v", F.lit(0.0), lambda s, x: s + x * x)))
             .select("vec_id", F.transform("_v", lambda x: x / F.col("_norm")).alias("vector")))
    valid = checkpointed(valid)
    classes = checkpointed(valid.groupBy("vector").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    lengths = [r[0] for r in classes.select(F.size("vector")).distinct().collect()]
    found = rows.sparkSession.createDataFrame([], "node long, links long, root long")
    for length in lengths:
        found = found.unionByName(_links(classes.where(F.size("vector") == length), threshold))
    found = checkpointed(found)
    groups = connected_components(classes.select("node"), found.select("node", "root"), "node", "root")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = (valid.join(classes, "vector").select("vec_id", "node", "copies")
              .join(counts, "node", "left").join(groups, "node")
              .select("vec_id", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                      .alias("links")))
    return (given.select("vec_id").join(placed, "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def vector_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
