"""Long passages that occur earlier in the corpus, removed word by word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import sha256_hex
from .words import Words, list_array, run_hashes, text_runs

#: Positions modulo 13 of which every two, whatever their distance, have a
#: common shift below 13 that brings both into the set (a difference cover).
PERIOD, COVER = 13, (0, 1, 3, 9)

#: Hashes that a task gathers before it deals them out.
BUFFERED = 1 << 21

_DEALT = ("part int, hash array<long>, doc_id array<long>, version array<long>, at array<int>, "
          "settled boolean")
_PACKED = "part int, doc_id array<long>, version array<long>, at array<int>"
_FOUND = "doc_id long, version long, at array<int>"


def _dealt(hashes, docs, versions, at, parts: int, keep_all: bool) -> Iterator[pa.RecordBatch]:
    """Rows that bring equal hashes together, one per part.

    A hash that occurs often in this task's texts is sent to its part once,
    as its earliest occurrence.  The others already have an earlier copy, so
    they are settled here and spread evenly.  A repeated row brings the same
    occurrence twice, which counts once.
    """
    order = np.lexsort((at, versions, docs, hashes))
    columns = hashes[order], docs[order], versions[order], at[order]
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    hashes, docs, versions, at = (c[new] for c in columns)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    settled = again.copy()
    if keep_all:
        settled[:-1] |= again[1:]
    for rows, spread, done in ((~again, hashes, False), (settled, docs.view(np.uint64), True)):
        if not rows.any():
            continue
        part = ((spread[rows] >> np.uint64(7)) % np.uint64(parts)).astype(np.int32)
        # In reading order, ids and positions compress to almost nothing.
        by_part = np.lexsort((at[rows], versions[rows], docs[rows], part))
        found, firsts = np.unique(part[by_part], return_index=True)
        bounds = np.append(firsts, len(part))
        columns = [(hashes.view(np.int64), pa.int64()), (docs, pa.int64()),
                   (versions, pa.int64()), (at, pa.int32())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(found)]
            + [list_array(c[rows][by_part], bounds, kind) for c, kind in columns]
            + [pa.array(np.full(len(found), done))],
            ["part", "hash", "doc_id", "version", "at", "settled"])


def _hashed(hashes_of: Callable, parts: int, keep_all: bool):
    """A task that hashes positions of its texts and deals the hashes out."""
    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for run in text_runs(batch, "text"):
                held.append(hashes_of(run))
                size += len(held[-1][0])
                if size >= BUFFERED:
                    yield from _dealt(*map(np.concatenate, zip(*held, strict=True)), parts, keep_all)
                    held, size = [], 0
        if size:
            yield from _dealt(*map(np.concatenate, zip(*held, strict=True)), parts, keep_all)
    return dealt


def _anchors(window: int):
    """Hashes of the runs of ``window`` - 12 words that start at cover
    positions: two equal windows share one at the same shift."""
    width = window - PERIOD + 1
    in_cover = np.isin(np.arange(PERIOD), COVER)

    def anchors(run: pa.RecordBatch):
        words = Words(run["text"])
        counts = np.diff(words.firsts)
        at = np.arange(len(words.starts)) - np.repeat(words.firsts[:-1], counts)
        starts = np.flatnonzero(in_cover[at % PERIOD] & (at + width <= np.repeat(counts, counts)))
        text = np.repeat(np.arange(len(counts)), counts)[starts]
        return (run_hashes(words.hashes(), starts, starts + width, 3),
                run["doc_id"].to_numpy()[text], run["version"].to_numpy()[text],
                at[starts].astype(np.int32))
    return anchors


def _windows(window: int):
    """Hashes of all windows that reach over a repeated anchor."""
    width = window - PERIOD + 1

    def windows(run: pa.RecordBatch):
        run = run.filter(pc.is_valid(run["at"]))
        words = Words(run["text"])
        counts = np.diff(words.firsts)
        anchors = run["at"]
        text = np.repeat(np.arange(len(counts)), anchors.value_lengths().to_numpy())
        anchor = anchors.flatten().to_numpy() + words.firsts[text]
        # Difference array: +1 where an anchor's windows begin, -1 after.
        reach = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(reach, np.maximum(anchor - (window - width), words.firsts[text]), 1)
        np.add.at(reach, anchor + 1, -1)
        last = np.repeat(words.firsts[1:], counts)
        starts = np.flatnonzero(np.cumsum(reach[:-1]) > 0)
        starts = starts[starts + window <= last[starts]]
        text = np.repeat(np.arange(len(counts)), counts)[starts]
        return (run_hashes(words.hashes(1), starts, starts + window, 5),
                run["doc_id"].to_numpy()[text], run["version"].to_numpy()[text],
                (starts - words.firsts[text]).astype(np.int32))
    return windows


def _packed(docs: np.ndarray, versions: np.ndarray, at: np.ndarray, parts: int) -> pa.RecordBatch:
    """Positions on their way to their texts: one row per part of the texts."""
    part = ((docs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33))
            % np.uint64(parts)).astype(np.int32)
    order = np.lexsort((at, versions, docs, part))
    found, firsts = np.unique(part[order], return_index=True)
    bounds = np.append(firsts, len(part))
    return pa.RecordBatch.from_arrays(
        [pa.array(found), list_array(docs[order], bounds, pa.int64()),
         list_array(versions[order], bounds, pa.int64()), list_array(at[order], bounds, pa.int32())],
        ["part", "doc_id", "version", "at"])


def _repeats(keep_all: bool, parts: int):
    """A task that returns where hashes of its part occur again, with
    ``keep_all`` also where they occur first."""
    def repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            settled = batch["settled"].to_numpy(zero_copy_only=False)
            for done in (True, False):
                rows = batch.filter(pa.array(settled == done))
                columns = tuple(rows[c].flatten().to_numpy() for c in ("hash", "doc_id", "version", "at"))
                if done:
                    yield _packed(*columns[1:], parts)
                else:
                    held.append(columns)
        if held:
            hashes, docs, versions, at = map(np.concatenate, zip(*held, strict=True))
            order = np.argsort(hashes, kind="stable")
            again = hashes[order[1:]] == hashes[order[:-1]]
            twice = np.zeros(len(order), bool)
            twice[1:] |= again
            twice[:-1] |= again
            order = order[twice]
            order = order[np.lexsort((at[order], versions[order], docs[order], hashes[order]))]
            columns = hashes[order], docs[order], versions[order], at[order]
            later = np.zeros(len(order), bool)
            later[1:] = columns[0][1:] == columns[0][:-1]
            # A repeated row brings the same occurrence twice: not a copy.
            first = np.maximum.accumulate(np.where(later, 0, np.arange(len(order))))
            itself = np.all([c == c[first] for c in columns], axis=0)
            rows = np.ones(len(order), bool) if keep_all else ~itself
            yield _packed(*(c[rows] for c in columns[1:]), parts)
    return repeats


def _by_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All positions of each text of the part in one row."""
    held = [tuple(b[c].flatten().to_numpy() for c in ("doc_id", "version", "at")) for b in batches]
    if not held:
        return
    docs, versions, at = map(np.concatenate, zip(*held, strict=True))
    order = np.lexsort((at, versions, docs))
    docs, versions, at = docs[order], versions[order], at[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (versions[1:] != versions[:-1])
    firsts = np.flatnonzero(new)
    yield pa.RecordBatch.from_arrays(
        [pa.array(docs[firsts]), pa.array(versions[firsts]),
         list_array(at, np.append(firsts, len(docs)), pa.int32())], ["doc_id", "version", "at"])


def _without(window: int):
    def removed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_runs(batch, "text"):
                words = Words(run["text"])
                counts = np.diff(words.firsts)
                lengths = run["at"].value_lengths().fill_null(0).to_numpy()
                starts = (run["at"].flatten().to_numpy()
                          + np.repeat(words.firsts[:-1], lengths)).astype(np.int64)
                cover = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(cover, starts, 1)
                np.add.at(cover, starts + window, -1)
                stays = np.cumsum(cover[:-1]) == 0
                data = words.data.tobytes()
                texts = []
                for first, last in zip(words.firsts[:-1], words.firsts[1:], strict=True):
                    own = np.flatnonzero(stays[first:last]) + first
                    texts.append(b" ".join([data[a:b] for a, b in zip(
                        words.starts[own].tolist(), words.ends[own].tolist(), strict=True)]))
                gone = counts - np.diff(np.append(0, np.cumsum(stays))[words.firsts])
                yield pa.RecordBatch.from_arrays(
                    [run["doc_id"], pa.array(counts, pa.int64()), pa.array(gone, pa.int64()),
                     pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_text"])
    return removed


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window: int = 20) -> DataFrame:
    """Per document: its word counts and its text without repeated passages.

    A word goes if any ``window`` consecutive words around it also start
    earlier: in a document with a smaller id, or earlier in its own.  Windows
    are judged on the texts as given, and the words left are joined by one
    space.  Returns doc_id, n_words, n_removed and kept_text.

    Only positions of a difference cover modulo 13 are hashed at first, four
    in thirteen, as anchors of ``window`` - 12 words: two equal windows always
    share an anchor at the same shift.  Around anchors that occur twice, all
    windows are hashed in full and every occurrence but the earliest is
    removed.  A passage in very many documents sends each task's earliest
    occurrence only, so no task gathers them all.  Hashes have 64 bits.

    ``spark.sql.shuffle.partitions`` sets in how many parts hashes are
    compared; a part holds about 6 bytes per byte of text and part.

    Null and empty texts have no words.  Texts shorter than ``window`` words
    stay whole.  Rows that repeat an id and text are one document; with
    different texts they are documents of their own.  An empty table gives an
    empty result; other columns are ignored.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = (docs.select(F.col(id_col).alias("doc_id"),
                         F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
             .withColumn("version", F.xxhash64("text")))

    def repeated(source: DataFrame, hashes_of: Callable, keep_all: bool) -> DataFrame:
        dealt = source.mapInArrow(_hashed(hashes_of, parts, keep_all), _DEALT)
        return (dealt.repartition(parts, "part").mapInArrow(_repeats(keep_all, parts), _PACKED)
                .repartition(parts, "part").mapInArrow(_by_text, _FOUND))

    keys = ["doc_id", "version"]
    anchors = repeated(texts, _anchors(window), keep_all=True)
    # Left joins both times, so that they share one shuffle of the texts.
    later = repeated(texts.join(anchors, keys, "left"), _windows(window), keep_all=False)
    return texts.join(later, keys, "left").mapInArrow(
        _without(window), "doc_id long, n_words long, n_removed long, kept_text string")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without passages of 20 words that occur earlier."""
    kept = drop_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed",
                       sha256_hex(F.col("kept_text")).alias("kept_sha256"))
