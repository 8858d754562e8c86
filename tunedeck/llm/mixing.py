"""Mixing sources to target weights by apportioning blocks of words."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .columns import WORD, whole_text

#: Words per block: the unit in which sources are apportioned.
BLOCK_WORDS = 64
#: Words per shard: a shard is ordered and cut into blocks in one task.
SHARD_WORDS = 2_000_000


def capped_targets(sizes: np.ndarray, weights: np.ndarray, max_repeats: float) -> np.ndarray:
    """Shares of the total size by weight, none above ``max_repeats`` times
    its source's size; what a source can't take is shared again by weight."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    limits, targets = max_repeats * sizes, np.zeros(len(sizes))
    open_, left = np.ones(len(sizes), bool), sizes.sum()
    while open_.any():
        share = left * weights / weights[open_].sum()
        over = open_ & (share > limits)
        if not over.any():
            targets[open_] = share[open_]
            break
        targets[over] = limits[over]
        left -= limits[over].sum()
        open_ &= ~over
    return targets


def apportion(votes: np.ndarray, seats: int, limits: np.ndarray) -> np.ndarray:
    """Sainte-Laguë: ``seats`` go one by one to the highest quotient
    votes / (2 * seats held + 1) among those below their limit; the first of
    equals wins.

    Starting from rounded shares leaves at most a few seats per party to hand
    out or take back in that order, whatever the number of seats.
    """
    votes, limits = np.asarray(votes, float), np.asarray(limits, np.int64)
    seats = min(int(seats), int(limits[votes > 0].sum()))
    if seats <= 0:
        return np.zeros(len(votes), np.int64)
    held = np.minimum(np.floor(votes * seats / votes.sum() + 0.5).astype(np.int64), limits)
    while held.sum() < seats:
        held[np.argmax(np.where(held < limits, votes / (2 * held + 1), -1.0))] += 1
    while held.sum() > seats:
        last = np.where(held > 0, votes / np.maximum(2 * held - 1, 1), np.inf)
        held[len(held) - 1 - np.argmin(last[::-1])] -= 1
    return held


def _draw(seed: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])


def _shard_quotas(max_repeats: int):
    def quotas(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("_shard", ignore_index=True)
        blocks = -(-shards["_words"] // BLOCK_WORDS)
        shards["_blocks"] = blocks
        shards["_quota"] = apportion(shards["_words"], shards["_source_quota"].iloc[0],
                                     max_repeats * blocks)
        return shards[["_place", "_shard", "_blocks", "_quota"]]
    return quotas


def mix_sources(docs: DataFrame, weights: list[float], max_repeats: int = 3, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Per document: its size in words, its source's size and target, and how
    many of its words the mix takes, repeats counted.

    Sources in code-point order, null last, weigh ``weights``, repeating, and
    share the total size; no target exceeds ``max_repeats`` times its source.
    Blocks of 64 words are apportioned by Sainte-Laguë quotients: first over
    sources, then over each source's shards.  A shard lines its documents up
    in seeded order and takes its quota as whole passes plus one run of blocks
    from a seeded start, so a document is taken at most ``max_repeats`` times.
    The same rows and seed give the same mix.

    One row per source reaches the driver; shards hold about 2 million words
    each, so a source of any size is cut by many tasks.  Null or empty texts
    have size 0 and nothing to take; null sources form one source.  Rows that
    repeat an id and text share one place in line.  An empty table gives an
    empty result; other columns are ignored.
    """
    sized = checkpointed(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.regexp_count(whole_text(F.col(text_col)), F.lit(WORD)).cast("long").alias("size")))
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("n")).collect(),
                     key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = np.array([r["n"] for r in sources], dtype=np.int64)
    share = np.array([weights[i % len(weights)] for i in range(len(sources))], dtype=float)
    targets = capped_targets(sizes, share, max_repeats)
    quotas = apportion(targets, round(targets.sum() / BLOCK_WORDS),
                       max_repeats * -(-sizes // BLOCK_WORDS))
    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(i, r["source"], int(n), float(t), int(q), int(n // SHARD_WORDS + 1))
         for i, (r, n, t, q) in enumerate(zip(sources, sizes, targets, quotas, strict=True))],
        "_place int, _source string, source_size long, target double, _source_quota long, _shards long")
    placed = (sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_shard", F.pmod(_draw(seed, "doc_id"), F.col("_shards"))))
    shards = (placed.groupBy("_place", "_shard", "_source_quota").agg(F.sum("size").alias("_words"))
              .groupBy("_place").applyInPandas(
                  _shard_quotas(max_repeats), "_place int, _shard long, _blocks long, _quota long"))
    line = Window.partitionBy("_place", "_shard").orderBy(_draw(seed + 1, "doc_id"), "doc_id", "size")
    ends = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0))
    lined = placed.withColumn("_end", ends).join(shards, ["_place", "_shard"])
    # The run [first, first + run) of words wraps around the end of the line.
    words = F.col("_blocks") * BLOCK_WORDS
    first = F.pmod(_draw(seed + 2, "_place", "_shard"), F.greatest("_blocks", F.lit(1))) * BLOCK_WORDS
    run = F.pmod(F.col("_quota"), F.greatest("_blocks", F.lit(1))) * BLOCK_WORDS
    passes = F.floor(F.col("_quota") / F.greatest("_blocks", F.lit(1)))

    def overlap(start: Column, end: Column) -> Column:
        inside = (F.least(F.col("_end"), end)
                  - F.greatest(F.col("_end") - F.col("size"), start))
        return F.greatest(inside, F.lit(0))

    taken = (passes * F.col("size") + overlap(first, F.least(first + run, words))
             + overlap(F.lit(0), first + run - words))
    return lined.select("doc_id", "source", "size", "source_size", "target",
                        taken.cast("long").alias("taken"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed with source weights 1, 2, 3, repeating."""
    mixed = mix_sources(spark.read.parquet(f"{root}/documents.parquet"), weights=[1, 2, 3])
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
