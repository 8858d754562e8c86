"""Exact duplicates of whole texts, with frequent texts settled map-side."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .columns import sha256_hex, whole_text

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW g AS (PARTITION BY coalesce(text, ''))
"""


def _trimmed(digests: np.ndarray, counts: np.ndarray, counters: int):
    """Misra-Gries step: with more than ``counters`` entries, lower every
    count by the largest one that has to go, and drop those at zero."""
    if len(digests) <= counters:
        return digests, counts
    cut = np.partition(counts, -counters - 1)[-counters - 1]
    left = counts > cut
    return digests[left], counts[left] - cut


def _summaries(counters: int):
    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, counts = np.array([], dtype="S32"), np.array([], dtype=np.int64)
        for batch in batches:
            new = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype="V32").view("S32")
            both = np.concatenate([digests, new])
            weights = np.concatenate([counts, np.ones(len(new), np.int64)])
            digests, where = np.unique(both, return_inverse=True)
            counts = np.bincount(where, weights, len(digests)).astype(np.int64)
            digests, counts = _trimmed(digests, counts, counters)
        yield pa.RecordBatch.from_arrays(
            [pa.array([d.ljust(32, b"\0") for d in digests.tolist()], pa.binary()),
             pa.array(counts)], ["digest", "estimate"])
    return summarise


def frequent_digests(digests: DataFrame, counters: int) -> list[bytes]:
    """At most ``counters`` digests, among them every one that more than
    2/``counters`` of all rows hold.

    Each task keeps a Misra-Gries summary of ``counters`` counters, which
    undercounts a digest by at most 1/``counters`` of the task's rows; the
    summaries are added up and the largest sums taken.
    """
    parts = digests.select("digest").mapInArrow(_summaries(counters), "digest binary, estimate long")
    top = (parts.groupBy("digest").agg(F.sum("estimate").alias("estimate"))
           .orderBy(F.desc("estimate"), "digest").limit(counters))
    return [bytes(r["digest"]) for r in top.where(F.col("estimate") > 1).collect()]


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     counters: int = 256) -> DataFrame:
    """Per document: the id that stays of its group of equal texts (the
    largest), the group's size, whether this row stays and the text's SHA-256.

    Frequent texts are found by Misra-Gries summaries, counted exactly, and
    their at most ``counters`` winners broadcast, so their copies are settled
    where they are read.  The other digests are shuffled, and no digest among
    them holds more than 2/``counters`` of the rows.

    Null counts as the empty text, which is a text like any other.  Rows that
    repeat an id and text both count in ``group_size``; if theirs is the id
    that stays, both are marked as kept.  An empty table gives an empty
    result; other columns are ignored.
    """
    digests = checkpointed(docs.select(
        F.col(id_col).alias("doc_id"),
        F.unhex(sha256_hex(whole_text(F.col(text_col)))).alias("digest")))
    frequent = frequent_digests(digests, counters)
    spark = docs.sparkSession
    listed = F.broadcast(spark.createDataFrame([(d,) for d in frequent], "digest binary"))
    winners = (digests.join(listed, "digest").groupBy("digest")
               .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    hot = digests.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rest = digests.join(listed, "digest", "left_anti").select(
        "digest", "doc_id", F.max("doc_id").over(group).alias("keep_id"),
        F.count(F.lit(1)).over(group).alias("group_size"))
    return hot.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
