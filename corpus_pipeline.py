"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, root) and works on all that the one before
kept; ``root`` is the folder that also holds ``labels.parquet``.  All stages
but the last return documents with their columns unchanged.  Documents whose
id is null can't be told apart: filters keep them, except that equal texts
without an id become one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunedeck.llm.byte_bpe import encode_texts, load_ranks
from tunedeck.llm.columns import sha256_hex, whole_text
from tunedeck.llm.exact_dedup import exact_duplicates
from tunedeck.llm.mixing import mix_sources
from tunedeck.llm.near_dedup import near_duplicates
from tunedeck.llm.quality import score_quality
from tunedeck.session import scratch_dir


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    scores = score_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.join(scores.where(~F.col("kept")), "doc_id", "left_anti")


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text; a row that repeats id and text goes too."""
    copies = exact_duplicates(docs).where(~F.col("kept")).select(
        "doc_id", F.col("text_sha256").alias("_text"))
    keys = ["doc_id", "_text"]
    return (docs.withColumn("_text", sha256_hex(whole_text(F.col("text"))))
            .join(copies, keys, "left_anti").dropDuplicates(keys).drop("_text"))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares 80% of its runs of five words."""
    return docs.join(near_duplicates(docs).where(~F.col("kept")), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them, up to three times.

    Sources weigh 1, 2, 3, repeating.  A document of which the mix takes a
    part is rounded to whole copies; texts without words go.  Documents without
    an id are told apart by their texts.
    """
    keyed = docs.withColumn("_key", F.coalesce("doc_id", F.xxhash64("text")))
    taken = (mix_sources(keyed, weights=[1, 2, 3], id_col="_key").where(F.col("taken") > 0)
             .groupBy(F.col("doc_id").alias("_key"))
             .agg(F.round(F.max(F.col("taken") / F.col("size"))).cast("int").alias("_times")))
    return (keyed.join(taken, "_key").withColumn("_copy", F.explode(F.expr("array_repeat(0, _times)")))
            .select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """(doc_id, n_tokens, ids) of every document, by the multilingual
    vocabulary in the folder that TOKENIZER_DIR names."""
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    # Small chunks, as whole lists of ids leave the tasks here.
    return encode_texts(docs, ranks, chunk_bytes=8 << 20).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_near_copy),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents.parquet``; each is written to the shared
    folder before the next reads it, so a lost executor repeats one stage."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
