"""Lines that many documents share, kept in one document only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import heavy_keys, lookup_join
from ..session import checkpointed
from .columns import lower_ascii, sha256_hex, strip_spaces, whole_text

SHARED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(l) AS line, generate_subscripts(l, 1) AS spot
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents)
), keyed AS (
  SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), shared AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
  SELECT k.*, s.keeper IS NOT NULL AND s.keeper <> doc_id AS dropped
  FROM keyed k LEFT JOIN shared s USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY spot) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Per document: its text without the lines that at least ``min_docs``
    documents share, which only the largest id among them keeps.

    Lines compare by a key: the line without ASCII white space at both ends
    and with A-Z lower-cased.  Keys below ``min_chars`` characters never go.
    Returns doc_id, n_lines, n_dropped and kept_text.

    Only 128-bit hashes of long lines are shuffled to count documents; a line
    of a third of all documents is combined inside each task and looked up
    from a broadcast of the few heaviest keys.  The positions to drop then
    meet each document once, and the remaining lines are joined in order.

    Null counts as the empty text: one empty line.  Rows that repeat an id
    count as one document, and each row returns its own text.  An empty table
    gives an empty result; other columns are ignored.
    """
    texts = (docs.select(F.col(id_col).alias("doc_id"), whole_text(F.col(text_col)).alias("_text"))
             .withColumn("_version", F.xxhash64("_text")))
    long_lines = (texts.select("doc_id", "_version",
                               F.posexplode(_lines(F.col("_text"))).alias("at", "_line"))
                  .where(F.char_length("_line") >= min_chars)
                  .withColumn("_line", strip_spaces(F.col("_line")))
                  .where(F.char_length("_line") >= min_chars)
                  .select("doc_id", "_version", "at",
                          F.unhex(F.md5(lower_ascii(F.col("_line")))).alias("key")))
    long_lines = checkpointed(long_lines)
    shared = (long_lines.groupBy("key").agg(F.min("doc_id").alias("_first"),
                                            F.max("doc_id").alias("_keeper"),
                                            F.count(F.lit(1)).alias("_n"))
              .where((F.col("_n") >= min_docs) & (F.col("_first") != F.col("_keeper"))))
    held = lookup_join(long_lines, checkpointed(shared.select("key", "_keeper")), "key",
                       heavy_keys(long_lines, "key"))
    held = checkpointed(held)
    # A document may repeat a line, so documents are counted once a line is
    # known to occur often enough.
    frequent = checkpointed(held.groupBy("key", "doc_id").agg(F.lit(1).alias("_one"))
                            .groupBy("key").agg(F.count(F.lit(1)).alias("_docs"))
                            .where(F.col("_docs") >= min_docs).select("key"))
    gone = (lookup_join(held.where(F.col("doc_id") != F.col("_keeper")), frequent, "key",
                        heavy_keys(held, "key"))
            .groupBy("doc_id", "_version").agg(F.collect_set("at").alias("_gone")))
    lines = _lines(F.col("_text"))
    kept = F.when(F.col("_gone").isNull(), F.col("_text")).otherwise(
        F.array_join(F.filter(lines, lambda line, at: ~F.array_contains("_gone", at)), "\n"))
    return texts.join(gone, ["doc_id", "_version"], "left").select(
        "doc_id", F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("_gone"), F.lit(0)).cast("long").alias("n_dropped"),
        kept.alias("kept_text"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without shared lines: line counts and the remaining text's hash."""
    kept = drop_shared_lines(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       sha256_hex(F.col("kept_text")).alias("kept_sha256"))
