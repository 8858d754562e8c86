"""Words of whole texts as flat numpy arrays, for use inside Arrow tasks.

Texts are read straight from Arrow's byte buffers.  A word is a longest run
of bytes other than the six ASCII white-space characters, which never occur
inside a longer UTF-8 character.  Hashes are polynomials modulo 2**64 over
random byte values, so any run of bytes or words is hashed from two prefix
sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values; different salts give unrelated results."""
    x = x + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base % 2**64, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``."""
    base = int(mix(np.array([salt + 1], np.uint64))[0]) // 8 * 8 + 3
    size = 1 << max(len(values), 1).bit_length()
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, size)[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(pow(base, -1, 2**64), size)[starts], salt)


@lru_cache(maxsize=8)
def _byte_values(salt: int, fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64), salt + 101)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


def text_runs(batch: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of consecutive rows with about ``limit`` bytes of text each; a
    longer text is a slice of its own."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each starts and the last ends.
    Null is the empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """All words of some texts: ``starts`` and ``ends`` in their joined bytes
    ``data``, ``offsets``, where each text begins there (and the last ends),
    and ``firsts``, the index of each text's first word (and the total at the
    end)."""

    def __init__(self, texts: pa.Array):
        self.data, offsets = text_bytes(texts)
        inside = ~_SPACE[self.data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(inside))]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.firsts, self.offsets = np.searchsorted(self.starts, offsets), offsets

    def hashes(self, salt: int = 0, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word, optionally with A-Z taken as a-z."""
        return run_hashes(_byte_values(salt, fold_case)[self.data], self.starts, self.ends, salt)

    def shingles(self, width: int, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` consecutive words of one text, and
        where each text's begin.  A shorter text with words is one run."""
        counts = np.diff(self.firsts)
        at = np.arange(len(self.starts))
        last = np.repeat(self.firsts[1:], counts)
        short = np.repeat(counts < width, counts) & (at == np.repeat(self.firsts[:-1], counts))
        starts = at[(at + width <= last) | short]
        ends = np.minimum(starts + width, last[starts])
        return (run_hashes(self.hashes(0, fold_case), starts, ends, 7),
                np.searchsorted(starts, self.firsts))


def list_array(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column of ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values, kind))
