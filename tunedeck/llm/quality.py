"""A quality classifier trained on two views of a document by co-training."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import Words, text_runs

#: Columns into which language and source names are hashed.
LANG_SLOTS, SOURCE_SLOTS = 16, 64

_DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def text_view(texts: pa.Array) -> np.ndarray:
    """What a text is made of: the share of each byte value, and how long and
    how varied its words and lines are."""
    words = Words(texts)
    n = len(texts)
    counts = np.diff(words.firsts)
    sizes = np.array([0 if t is None else len(t) for t in texts.cast(pa.binary()).to_pylist()])
    owner = np.repeat(np.arange(n), sizes)
    shares = np.bincount(owner * 256 + words.data, minlength=n * 256).reshape(n, 256)
    hashes = words.hashes()
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in
                         zip(words.firsts[:-1], words.firsts[1:], strict=True)])
    lines = shares[:, ord("\n")] + 1
    length = np.maximum(sizes, 1)
    more = np.column_stack([distinct / np.maximum(counts, 1),
                            np.log1p(distinct) / np.log1p(np.maximum(counts, 1)),
                            length / np.maximum(counts, 1) / 10, np.log1p(counts / lines) / 5])
    return np.hstack([np.sqrt(shares / length[:, None]), more]).astype(np.float32)


def metadata_view(lang: list, source: list, n_chars: np.ndarray) -> np.ndarray:
    """What is known without reading a text: language, source and length."""
    def slots(values: list, width: int) -> np.ndarray:
        at = [0 if v is None else 1 + zlib.crc32(v.encode()) % (width - 1) for v in values]
        return np.eye(width, dtype=np.float32)[np.array(at, dtype=int)]
    size = np.log1p(np.maximum(np.nan_to_num(n_chars.astype(float)), 0)) / 10
    return np.hstack([slots(lang, LANG_SLOTS), slots(source, SOURCE_SLOTS),
                      np.column_stack([size, size**2, size**3])]).astype(np.float32)


def _views(run: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return text_view(run["text"]), metadata_view(
        run["lang"].to_pylist(), run["source"].to_pylist(),
        run["n_chars"].to_numpy(zero_copy_only=False))


def _both_views(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in text_runs(batch, "text"):
            text, meta = _views(run)
            yield pa.RecordBatch.from_arrays(
                [run["doc_id"], pa.array(list(text), pa.list_(pa.float32())),
                 pa.array(list(meta), pa.list_(pa.float32()))], ["doc_id", "text", "meta"])


@dataclass
class LinearView:
    """A logistic regression and the line that calibrates its scores."""
    weights: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Calibrated log-odds of good quality."""
        return (x @ self.weights[:-1] + self.weights[-1]) * self.scale + self.shift


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float, rounds: int = 12) -> np.ndarray:
    """Regularised logistic regression by Newton steps; the last weight is
    the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(float)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = _chance(x @ w)
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge),
                               x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def co_train(views: list[np.ndarray], labels: np.ndarray, pools: list[np.ndarray],
             rounds: int = 4, confidence: float = 0.98) -> tuple[list[LinearView], float]:
    """Fit one classifier per view; each round, both label the unlabelled
    documents of which they are confident, for the other view to learn from.

    Every fifth labelled document is held out to calibrate the scores of each
    view.  Returns the views and the log-odds of good quality among labels.
    """
    held = np.arange(len(labels)) % 5 == 0
    if len(set(labels[held])) < 2 or len(set(labels[~held])) < 2:
        held[:] = False
    check = held if held.any() else ~held
    taught = [np.full(len(pools[0]), np.nan) for _ in views]
    for _ in range(rounds):
        fitted = []
        for x, pool, given in zip(views, pools, taught, strict=True):
            known = ~np.isnan(given)
            view = LinearView(_logistic(np.vstack([x[~held], pool[known]]),
                                        np.append(labels[~held], given[known]), penalty=1e-2))
            raw = view.scores(x[check])
            view.scale, view.shift = _logistic(raw[:, None], labels[check].astype(float), penalty=1e-2)
            fitted.append(view)
        for i, view in enumerate(fitted):
            chance = _chance(view.scores(pools[i]))
            sure = np.where(chance >= confidence, 1.0, np.where(chance <= 1 - confidence, 0.0, np.nan))
            taught[1 - i] = sure
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    return fitted, float(np.log(share / (1 - share)))


def _scored(fitted: list[LinearView], prior: float):
    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_runs(batch, "text"):
                text, meta = (v.scores(x) for v, x in zip(fitted, _views(run), strict=True))
                wordless = np.diff(Words(run["text"]).firsts) == 0
                text = np.where(wordless, prior, text)
                yield pa.RecordBatch.from_arrays(
                    [run["doc_id"], pa.array(_chance(text)), pa.array(_chance(meta)),
                     pa.array(_chance(text + meta - prior))],
                    ["doc_id", "text_score", "metadata_score", "quality"])
    return scored


def score_quality(docs: DataFrame, labels: DataFrame, min_quality: float = 0.5,
                  max_labelled: int = 10_000, max_pool: int = 10_000) -> DataFrame:
    """Per document: the calibrated chance of good quality by its text, by its
    metadata and by both, and whether it is kept.

    ``docs`` has doc_id, text, lang, source and n_chars; ``labels`` has doc_id
    and quality, 1 for good and 0 for bad.  The classifiers are fitted on at
    most ``max_labelled`` labelled and ``max_pool`` unlabelled documents, drawn by
    a hash of their ids; all documents are scored, where they are read.  The two views
    count as independent, so their log-odds add up.

    Texts without words, null ones included, are judged by metadata alone.
    Null metadata is a value of its own.  Without labels of both kinds nothing
    can be learned: scores are null and every document is kept.  Repeated
    rows get a score each.  An empty table gives an empty result; other
    columns are ignored.
    """
    docs = docs.select(*[F.col(f.split()[0]).cast(f.split()[1]) for f in _DOCS.split(", ")])
    rated = (labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
             .agg(F.min("quality").alias("label")))
    by_chance = F.xxhash64(F.lit(1), "doc_id")
    sample = rated.join(docs.select("doc_id").distinct(), "doc_id").orderBy(by_chance).limit(max_labelled)
    pool = (docs.select("doc_id").distinct().join(rated, "doc_id", "left_anti")
            .orderBy(by_chance).limit(max_pool).withColumn("label", F.lit(None).cast("int")))
    drawn = {r["doc_id"]: r["label"] for r in sample.unionByName(pool).collect()}
    if not {0, 1} <= set(drawn.values()):
        none = F.lit(None).cast("double")
        return docs.select("doc_id", none.alias("text_score"), none.alias("metadata_score"),
                           none.alias("quality"), F.lit(True).alias("kept"))
    chosen = docs.sparkSession.createDataFrame([(i,) for i in drawn], "doc_id long")
    seen = (docs.join(F.broadcast(chosen), "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .mapInArrow(_both_views, "doc_id long, text array<float>, meta array<float>")
            .orderBy(by_chance).toArrow())
    label = np.array([np.nan if drawn[i] is None else drawn[i] for i in seen["doc_id"].to_pylist()])
    x = [seen[c].combine_chunks().flatten().to_numpy().reshape(len(label), -1) for c in ("text", "meta")]
    known = ~np.isnan(label)
    fitted, prior = co_train([v[known] for v in x], label[known], [v[~known] for v in x])
    scores = docs.mapInArrow(_scored(fitted, prior), "doc_id long, text_score double, "
                             "metadata_score double, quality double")
    return scores.withColumn("kept", F.col("quality") >= min_quality)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """All documents scored by a classifier learned from the labelled ones."""
    return score_quality(spark.read.parquet(f"{root}/documents.parquet"),
                         spark.read.parquet(f"{root}/labels.parquet"))
