"""The most similar nodes of a graph, found between two blocks of its nodes.

Both sides hold each node's light and heavy neighbours.  Shared light
neighbours are counted through lists of them, shared heavy ones by comparing
bit sets.  Pairs are listed a chunk at a time and only the best leave the task.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pairs held in memory at a time.
CHUNK = 1 << 22


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A list column as (row of each value, values)."""
    return (np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False)),
            column.flatten().to_numpy(zero_copy_only=False))


def _bit_sets(rows: int, row: np.ndarray, bit: np.ndarray, width: int) -> np.ndarray:
    sets = np.zeros((rows, width // 64 + 1), np.uint64)
    np.bitwise_or.at(sets, (row, bit >> 6), np.uint64(1) << (bit & 63).astype(np.uint64))
    return sets


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bits the sets of ``a`` and ``b`` share, a word at a time."""
    total = np.bitwise_count(a[..., 0] & b[..., 0]).astype(np.int32)
    for word in range(1, a.shape[-1]):
        total += np.bitwise_count(a[..., word] & b[..., word])
    return total


def _chunks(sizes: np.ndarray) -> Iterator[slice]:
    """Runs of rows that together make about ``CHUNK`` pairs."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK, "right")))
        yield slice(start, stop)
        start = stop


def _light_pairs(a: dict, b: dict, k: int) -> Iterator[tuple]:
    """The best ``k`` partners among those that share a light neighbour."""
    order = np.argsort(b["light"], kind="stable")
    via, members = b["light"][order], b["light_row"][order]
    first = np.searchsorted(via, a["light"], "left")
    lengths = np.searchsorted(via, a["light"], "right") - first
    n = len(b["node"])
    per_row = np.bincount(a["light_row"], lengths, len(a["node"])).astype(np.int64)
    bounds = np.searchsorted(a["light_row"], np.arange(len(a["node"]) + 1))
    for rows in _chunks(per_row):
        arcs = slice(bounds[rows.start], bounds[rows.stop])
        size = lengths[arcs]
        if not size.sum():
            continue
        skipped = np.cumsum(size) - size
        at = np.arange(size.sum()) + np.repeat(first[arcs] - skipped, size)
        pairs = np.repeat(a["light_row"][arcs] * n, size) + members[at]
        pairs, light = np.unique(pairs, return_counts=True)
        left, right = pairs // n, pairs % n
        common = light + _shared(a["heavy"][left], b["heavy"][right])
        score = common / (a["deg"][left] + b["deg"][right] - common)
        score[a["node"][left] == b["node"][right]] = -1
        starts = np.flatnonzero(np.diff(left, prepend=-1))
        lengths_of = np.diff(starts, append=len(left))
        for _ in range(k):
            top = np.flatnonzero(score == np.repeat(np.maximum.reduceat(score, starts), lengths_of))
            top = top[np.diff(left[top], prepend=-1) != 0]
            top = top[score[top] > 0]
            yield a["node"][left[top]], b["node"][right[top]], score[top]
            score[top] = -1


def _heavy_pairs(a: dict, b: dict, k: int) -> Iterator[tuple]:
    """The best partners judged by heavy neighbours alone.

    Nodes with the same heavy neighbours share as many with any node, so only
    the ``k + 1`` of them with the fewest neighbours can be among the best;
    and nodes that also have equally many neighbours have the same best ones.
    """
    asks, = np.nonzero(a["heavy"].any(axis=1))
    offers, = np.nonzero(b["heavy"].any(axis=1))
    if not len(asks) or not len(offers):
        return
    _, group = np.unique(b["heavy"][offers], axis=0, return_inverse=True)
    group = group.reshape(-1)
    order = np.lexsort((offers, b["deg"][offers], group))
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    offers = np.sort(offers[order[place <= k]])
    kinds, kind = np.unique(np.column_stack([a["heavy"][asks], a["deg"][asks].astype(np.uint64)]),
                            axis=0, return_inverse=True)
    kind = kind.reshape(-1)
    by_kind = np.argsort(kind, kind="stable")
    bounds = np.searchsorted(kind[by_kind], np.arange(len(kinds) + 1))
    sets, degrees = b["heavy"][offers], b["deg"][offers]
    for rows in _chunks(np.full(len(kinds), len(offers))):
        common = _shared(kinds[rows, None, :-1], sets[None])
        score = common / (kinds[rows, -1:].astype(np.int64) + degrees - common)
        members = by_kind[bounds[rows.start]:bounds[rows.stop]]
        for _ in range(k + 1):
            best = score.argmax(axis=1)
            value = score[np.arange(len(best)), best]
            score[np.arange(len(best)), best] = -1
            row = kind[members] - rows.start
            left, right = a["node"][asks[members]], b["node"][offers[best[row]]]
            found = (value[row] > 0) & (left != right)
            yield left[found], right[found], value[row][found]


def best_of_blocks(k: int):
    """For one group of rows (asks, node, deg, light, heavy): the ``k`` most
    similar of the rows that don't ask for each row that does."""
    def best(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("node")
        _, hubs = _lists(group["heavy"].combine_chunks())
        hubs = np.unique(hubs)

        def side(asks: bool) -> dict:
            rows = group.filter(pc.equal(group["asks"], asks)).combine_chunks()
            light_row, light = _lists(rows["light"].combine_chunks())
            heavy_row, heavy = _lists(rows["heavy"].combine_chunks())
            return {"node": rows["node"].to_numpy(), "deg": rows["deg"].to_numpy(), "light_row": light_row,
                    "light": light, "heavy": _bit_sets(len(rows), heavy_row, np.searchsorted(hubs, heavy), len(hubs))}

        a, b = side(True), side(False)
        found = [*_light_pairs(a, b, k), *_heavy_pairs(a, b, k)]
        node, other, score = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0),) * 3
        # A pair found both ways keeps its larger, exact similarity.
        order = np.lexsort((-score, other, node))
        order = order[(np.diff(node[order], prepend=-1) != 0) | (np.diff(other[order], prepend=-1) != 0)]
        order = order[np.lexsort((other[order], -score[order], node[order]))]
        starts = np.flatnonzero(np.diff(node[order], prepend=-1))
        place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
        order = order[place < k]
        return pa.table({"node": node[order].astype(np.int32), "other": other[order].astype(np.int32),
                         "similarity": score[order].astype(float)})
    return best
