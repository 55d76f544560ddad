"""Stretches of text that repeat with a fixed period, and texts with only one period left of each.

A run is a stretch of consecutive words in which words a period apart are equal, as long as it gets.
One with at least three periods is found by internal pattern matching: some block inside it, of a
power of two or one and a half times that, is at least as long as the period, and so comes again
exactly one period later. Its occurrences near by are a progression whose difference is the period.

1. Suffixes are sorted by prefix doubling. Words of different texts are different signs, so many
   short texts share one suffix array. Only what occurs twice at the shortest block length goes on.
2. The suffixes that begin with a block are an interval of the suffix array. A wavelet tree over the
   array answers, for all blocks at once, which position of the interval follows the block's own.
3. Such a pair of positions is a candidate; it is extended both ways, once for each run.

Memory is in proportion to a batch of ``_BATCH`` words or the longest text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_BATCH = 1 << 17
#: Shortest block. A run has at least three times as many words.
_BLOCK = 8
_RESULT = "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


def _doubled(order: np.ndarray, rank: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes in ``order`` by twice the ``depth``; also where each group of equal ones starts.

    ``rank`` has for every suffix the place of its group in the whole suffix array.
    """
    key = rank[order] * len(rank) + rank[order + depth]
    by = np.argsort(key, kind="stable")
    order, key = order[by], key[by]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    return order, new


def _repeated_blocks(signs: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray]]]:
    """Suffixes that share ``_BLOCK`` signs with another one, sorted; and length, step and edges of blocks.

    ``edges`` of a block length are true where a suffix doesn't share that many signs with the one before.
    """
    n = len(signs)
    order = np.argsort(signs, kind="stable")
    slot, ranked = np.arange(n), signs[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    # behind the end: smaller than all, so that a suffix comes before its continuations
    rank = np.full(n + 2 * longest + 2 * _BLOCK, -1)
    rank[order] = slot[new][np.cumsum(new) - 1]
    depth = 1
    while depth < _BLOCK:
        order, new = _doubled(order, rank, depth)
        rank[order] = slot[new][np.cumsum(new) - 1]
        depth *= 2
    twice = ~new | ~np.concatenate([new[1:], [True]])
    order, slot, edges = order[twice], slot[twice], new[twice]
    blocks = [(_BLOCK, _BLOCK, edges)]
    while not edges.all() and depth <= longest:
        order, new = _doubled(order, rank, depth)
        middle = rank[order + depth // 2]
        half = edges | np.concatenate([[True], middle[1:] != middle[:-1]])
        rank[order] = slot[new][np.cumsum(new) - 1]
        blocks += [(depth * 3 // 2, depth // 2, half), (2 * depth, depth, new)]
        edges, depth = new, 2 * depth
    return order, blocks


class WaveletTree:
    """Integers in a fixed order, for questions about the values within many intervals at once."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(values.max(initial=0)).bit_length()))):
            one = (values >> bit) & 1 == 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~one)])))
            values = np.concatenate([values[~one], values[one]])

    def following(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The least value over ``value`` within ``low`` to ``high`` (exclusive), or -1; ``value`` is in there."""
        a, b, place = low, high, np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            one, x, y = (value >> bit) & 1 == 1, zeros[a], zeros[b]
            place += np.where(one, y - x, 0)
            a, b = np.where(one, zeros[-1] + a - x, x), np.where(one, zeros[-1] + b - y, y)
        place += 1
        found, a, b, out = place < high - low, low, high, np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            x, y = zeros[a], zeros[b]
            one = place >= y - x
            place = np.where(one, place - (y - x), place)
            out |= one.astype(np.int64) << bit
            a, b = np.where(one, zeros[-1] + a - x, x), np.where(one, zeros[-1] + b - y, y)
            a, b = np.where(found, a, 0), np.where(found, b, 0)
        return np.where(found, out, -1)


def _candidates(signs: np.ndarray, longest: int) -> np.ndarray:
    """Rows of period, start and block length: blocks that come again a period later; sorted, distinct."""
    order, blocks = _repeated_blocks(signs, longest)
    asked = []
    for length, step, edges in blocks:
        bounds = np.append(np.flatnonzero(edges), len(order))
        group = np.cumsum(edges) - 1
        low, high = bounds[group], bounds[group + 1]
        pick = (high - low > 1) & (order % step == 0)
        asked.append(np.stack([low[pick], high[pick], order[pick], np.full(pick.sum(), length)]))
    low, high, start, length = np.concatenate(asked, axis=1)
    if not len(low):
        return np.empty((0, 3), np.int64)
    period = WaveletTree(order).following(low, high, start) - start
    near = (period > 0) & (period <= length)
    found = np.stack([period[near], start[near], length[near]], axis=1)
    return found[np.lexsort((found[:, 1], found[:, 0]))]


def _equal_ahead(left: np.ndarray, right: np.ndarray) -> int:
    """Number of leading signs that are equal, found in steps of growing size."""
    n, at, step = min(len(left), len(right)), 0, 32
    while at < n:
        other = left[at:min(n, at + step)] != right[at:min(n, at + step)]
        if other.any():
            return at + int(other.argmax())
        at, step = at + step, 2 * step
    return n


def find_runs(signs: np.ndarray, longest: int, least: int = 24, periods: int = 3) -> list[tuple[int, int, int]]:
    """start, length and period of all runs of ``least`` signs and ``periods`` periods, by start and period.

    No run is longer than ``longest``. ``least`` must be at least 24, ``periods`` at least 3.
    """
    runs, last, end = [], 0, 0
    if len(signs) < least:
        return runs
    for period, start, length in _candidates(signs, longest).tolist():
        if period == last and start + length + period <= end:
            continue
        ahead = _equal_ahead(signs[start:], signs[start + period:])
        behind = _equal_ahead(signs[:start][::-1], signs[:start + period][::-1])
        last, end, size = period, start + ahead + period, behind + ahead + period
        if size >= max(least, periods * period):
            runs.append((start - behind, size, period))
    return sorted(runs)


def _split(texts: list[list[bytes]]) -> list[tuple[list[tuple[int, int, int]], bytes]]:
    """Runs of each text's words, and its words without all periods but each run's first."""
    known: dict[tuple, int] = {}
    signs = np.fromiter((known.setdefault((i, w), len(known)) for i, words in enumerate(texts) for w in words),
                        np.int64, sum(map(len, texts)))
    ends = np.cumsum([len(words) for words in texts])
    found: list[list] = [[] for _ in texts]
    for start, length, period in find_runs(signs, max(map(len, texts), default=0)):
        text = int(np.searchsorted(ends, start, "right"))
        found[text].append((start - int(ends[text]) + len(texts[text]), length, period))
    out = []
    for words, runs in zip(texts, found):
        kept, at, stop = [], 0, 0
        for a, b in sorted((start + period, start + length) for start, length, period in runs):
            if a > stop:
                kept += words[at:a]
            at = stop = max(stop, b)
        out.append((runs, b" ".join(kept + words[at:])))
    return out


def periodic_runs(text: Column) -> Column:
    """A struct of each text's ``runs`` and the ``collapsed`` text.

    Words are what stands between ASCII white space, numbered from 0. ``runs`` has start, length and
    period of every run of at least 24 words and three periods, by start, then period. ``collapsed``
    is the words outside all runs and of each run's first period, joined by one space. A word that one run
    repeats is dropped although another run begins with it. A null or empty text has no runs and
    collapses to an empty one.
    """
    @F.arrow_udf(_RESULT)
    def found(texts: pa.Array) -> pa.Array:
        out, some, size = [], [], 0
        for t in texts:
            some.append((t.as_py() or "").encode("utf-8", "replace").split())
            size += len(some[-1])
            if size >= _BATCH:
                out += _split(some)
                some, size = [], 0
        out += _split(some)
        return pa.array([{"runs": [dict(zip(("start", "length", "period"), r)) for r in runs], "collapsed": left.decode()}
                         for runs, left in out],
                        pa.struct([("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                                   ("collapsed", pa.string())]))

    return found.asNondeterministic()(text)
