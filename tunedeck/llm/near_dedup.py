"""Near duplicates: documents whose sets of word shingles largely agree."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import ROWS_PER_TASK, connected_components
from ..operators.joins import heavy_keys, lookup_join
from ..session import checkpointed
from .words import Words, list_array, mix, run_hashes, text_runs

#: 32 bands of 6 coordinates: at a similarity of 0.8 all bands miss a pair
#: once in 17,000 times.
BANDS, BAND_ROWS = 32, 6

#: Counters for the rough frequencies that order shingles.
SLOTS = 1 << 20


def similarity_sketches(values: np.ndarray, sets: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """Fast similarity sketches of ``n_sets`` sets, ``size`` coordinates each.

    Each round throws every element of a set into one hashed bin, which keeps
    its smallest value; round i's values lie above round i-1's.  After
    ``size`` rounds, round ``size + b`` throws all elements into bin b.  A set
    is done once all its bins are filled, which large sets reach in the first
    round and every non-empty set in the last.  Two sets agree in a coordinate
    with the probability of their Jaccard similarity.
    """
    empty = np.uint64(2**64 - 1)
    sketch = np.full(n_sets * size, empty)
    for i in range(2 * size):
        if not len(values):
            break
        hashed = mix(values, i + 1)
        bins = hashed % np.uint64(size) if i < size else np.uint64(i - size)
        placed = (np.uint64(i) << np.uint64(54)) | (mix(hashed) >> np.uint64(10))
        np.minimum.at(sketch, sets * size + bins.astype(np.int64), placed)
        unfilled = (sketch.reshape(n_sets, size) == empty).any(axis=1)[sets]
        values, sets = values[unfilled], sets[unfilled]
    return sketch.reshape(n_sets, size)


def _distinct(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sets = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return np.concatenate(sets or [hashes]), np.cumsum([0] + [len(s) for s in sets])


def _shingle_sets(width: int):
    def shingled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_runs(batch, "text"):
                values, offsets = _distinct(*Words(run["text"]).shingles(width, fold_case=True))
                yield pa.RecordBatch.from_arrays(
                    [run["doc_id"], list_array(values.view(np.int64), offsets, pa.int64())],
                    ["doc_id", "shingles"])
    return shingled


def _sketched(width: int):
    def sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_runs(batch, "text"):
                values, offsets = _distinct(*Words(run["text"]).shingles(width, fold_case=True))
                counts = np.diff(offsets)
                sets = np.repeat(np.arange(len(counts)), counts)
                sketch = similarity_sketches(values, sets, len(counts), BANDS * BAND_ROWS).ravel()
                starts = np.arange(0, len(sketch), BAND_ROWS)
                band = np.tile(np.arange(BANDS, dtype=np.uint64), len(counts))
                buckets = mix(run_hashes(sketch, starts, starts + BAND_ROWS, 11) ^ mix(band))
                sums = [np.add.reduceat(np.append(mix(values, s), np.uint64(0)), offsets[:-1])
                        if len(counts) else values for s in (21, 22)]
                yield pa.RecordBatch.from_arrays(
                    [run["doc_id"], pa.array(counts, pa.int64()),
                     pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                     list_array(buckets.view(np.int64), np.arange(len(counts) + 1) * BANDS, pa.int64())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "buckets"])
    return sketched


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    heavy = heavy_keys(pairs, "a")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_sa"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_sb"))
    both = lookup_join(pairs.join(right, "b"), left, "a", heavy)
    common = F.size(F.array_intersect("_sa", "_sb"))
    return (both.where(100 * common >= percent * (F.size("_sa") + F.size("_sb") - common))
            .select("a", "b"))


def _open_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(bucket, node, component, low, high) of buckets that hold more than one
    component; low and high are members of its first and last one."""
    placed = members.join(groups, "node").select("bucket", "node", "component")
    ends = (placed.groupBy("bucket").agg(F.min(F.struct("component", "node")).alias("low"),
                                         F.max(F.struct("component", "node")).alias("high"))
            .where(F.col("low.component") != F.col("high.component")))
    return _kept_narrow(placed.join(ends, "bucket"))


def _slot_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SLOTS, np.int64)
    for batch in batches:
        counts += np.bincount(batch["shingles"].flatten().to_numpy() % SLOTS, minlength=SLOTS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def _rare_shingles(counts: np.ndarray, percent: int):
    """Each set's rarest shingles, so many that two similar sets share one.

    If all sets are ordered alike, sets with a similarity of s share an
    element among the first n - ceil(s * n) + 1 of each.  Any order is right;
    rarest first, by ``counts``, leaves the fewest pairs.
    """
    def rare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["shingles"].value_lengths().to_numpy()
            values = batch["shingles"].flatten().to_numpy()
            sets = np.repeat(np.arange(len(lengths)), lengths)
            order = np.lexsort((values, counts[values % SLOTS], sets))
            firsts = np.cumsum(lengths) - lengths
            rank = np.arange(len(values)) - np.repeat(firsts, lengths)
            lead = lengths + percent * -lengths // 100 + 1
            leading = rank < np.repeat(lead, lengths)
            taken, owner = order[leading], pa.array(sets[leading])
            yield pa.RecordBatch.from_arrays(
                [batch["node"].take(owner), batch["component"].take(owner),
                 pa.array(lengths, pa.int64()).take(owner),
                 pa.array((np.repeat(lengths, lengths) - rank)[leading], pa.int64()),
                 pa.array(values[taken])],
                ["node", "component", "n", "rest", "shingle"])
    return rare


def _pairs_between(open_: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents in open buckets and different components, without
    those that cannot be similar.

    A similar pair shares a leading shingle.  At the first one they share,
    the rest of either set must still hold enough shingles for the overlap
    that the similarity needs.
    """
    nodes = open_.select("node", "component").distinct()
    held = checkpointed(sets.withColumnRenamed("doc_id", "node").join(nodes, "node"))
    counts = np.zeros(SLOTS, np.int64)
    slots = (held.select("shingles").mapInArrow(_slot_counts, "slot long, n long")
             .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())
    counts[slots["slot"].to_numpy()] = slots["n"].to_numpy()
    rare = checkpointed(held.mapInArrow(_rare_shingles(counts, percent),
                                        "node long, component long, n long, rest long, shingle long"))
    spread = (rare.groupBy("shingle").agg(F.min("component").alias("_lo"), F.max("component").alias("_hi"))
              .where(F.col("_lo") != F.col("_hi")).select("shingle"))
    rare = rare.join(spread, "shingle")
    left = rare.select("shingle", F.col("node").alias("a"), F.col("component").alias("_ca"),
                       F.col("n").alias("_na"), F.col("rest").alias("_ra"))
    right = rare.select("shingle", F.col("node").alias("b"), F.col("component").alias("_cb"),
                        F.col("n").alias("_nb"), F.col("rest").alias("_rb"))
    return (left.join(right, "shingle")
            .where((F.col("_ca") < F.col("_cb"))
                   & ((100 + percent) * F.least("_ra", "_rb")
                      >= percent * (F.col("_na") + F.col("_nb"))))
            .select("a", "b").distinct())


def _kept_narrow(rows: DataFrame) -> DataFrame:
    """``rows`` of ids, materialised and read by as many tasks as they need."""
    rows = checkpointed(rows)
    return rows.coalesce(rows.count() // ROWS_PER_TASK + 1)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: the size of its shingle set, the smallest id of its group
    of near duplicates, and whether it is that one.

    A document's set holds its runs of ``width`` words, A-Z lower-cased; a
    shorter text is one run.  Documents link when their sets' Jaccard
    similarity is at least ``percent`` / 100, and groups are what links reach.

    Documents with equal sets are merged first, so copies never form pairs.
    Fast similarity sketches put the others into buckets.  Every document is
    compared, by its full set, with one hub of its buckets; linked documents
    form components.  Then each is compared with one document of another
    component in its bucket.  Last come all pairs from buckets that still hold
    several components, but for those whose rarest shingles rule a link out.
    A group of n near copies thus costs about n comparisons a step, and no
    link between components of a bucket is left out.

    Null, empty and white-space texts have the empty set and stay on their
    own.  Rows that repeat an id count as one document with either text.  An
    empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = checkpointed(texts.mapInArrow(
        _sketched(width), "doc_id long, n_shingles long, set_a long, set_b long, buckets array<long>"))
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = (sketches.where(F.col("n_shingles") > 0).groupBy(*same_set)
               .agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")))
    members = classes.select("node", F.explode("buckets").alias("bucket"))
    shared = (members.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("_last"))
              .where(F.col("hub") != F.col("_last")).drop("_last"))
    members = _kept_narrow(members.join(shared, "bucket"))
    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    sets = checkpointed(texts.join(wanted, "doc_id", "left_semi")
                        .mapInArrow(_shingle_sets(width), "doc_id long, shingles array<long>")
                        .dropDuplicates(["doc_id"]))

    nodes = _kept_narrow(members.select("node").distinct())
    # Each document and the hub that most of its buckets share.
    pairs = (members.where(F.col("node") != F.col("hub")).groupBy("node", "hub")
             .agg(F.count(F.lit(1)).alias("_n")).groupBy("node")
             .agg(F.max_by("hub", F.struct("_n", "hub")).alias("a"))
             .select("a", F.col("node").alias("b")))
    links = _kept_narrow(_linked(_kept_narrow(pairs), sets, percent))
    groups = connected_components(nodes, links, "a", "b")
    # Each document and one of another component in its bucket.
    open_ = _open_buckets(members, groups)
    other = F.when(F.col("component") == F.col("low.component"), F.col("high.node")).otherwise(
        F.col("low.node"))
    pairs = open_.select(other.alias("a"), F.col("node").alias("b")).distinct()
    links = links.unionByName(_kept_narrow(_linked(_kept_narrow(pairs), sets, percent)))
    groups = connected_components(nodes, links, "a", "b")
    # Whatever may still link two components.
    pairs = _pairs_between(_open_buckets(members, groups), sets, percent)
    links = links.unionByName(_kept_narrow(_linked(_kept_narrow(pairs), sets, percent)))
    groups = connected_components(nodes, links, "a", "b")

    found = (classes.join(groups, "node", "left")
             .select(*same_set, F.coalesce("component", "node").alias("component_id")))
    return (sketches.join(found, same_set, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), width=2)
