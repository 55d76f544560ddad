"""Byte-level BPE: texts to token ids and back, exactly as the vocabulary's own merges would.

Encodings form a monoid: a text is halved until its parts are short, and the parts are joined up the
tree. What stands at a seam can differ from what both sides made of it, so a window around it is
encoded again, and grows until everything outside is certain.

This happens on two levels. The split pattern cuts texts into pieces that no merge crosses. It looks
at most ``_LOOK`` characters past a piece's start or end, and never back, so a piece that ends
earlier stays, and from a cut that both sides share on all later ones are the same. Within a long
piece the tokens are joined likewise: a window is stable once each end token and the one beside it
are the encoding of their own joint bytes, as a sequence in which every neighbouring pair is so is
the encoding of the whole. Decoding concatenates up the tree.

Pieces repeat a lot, so each worker remembers the ids of those it has met, up to ``_REMEMBERED``.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate, chain

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Contractions, then letters, digits and other signs with a space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_REMEMBERED = 1 << 19
_LEAF = 24
#: Characters of a text, and ids, that are handled at once.
_PART = 2048
_LOOK = 3


class BytePairs:
    """Encoder and decoder for a table of ``ranks``: the lower a token's rank, the earlier its merge."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks, self.split = ranks, regex.compile(split)
        self.tokens = {i: t for t, i in ranks.items()}
        self._pieces: dict[str, tuple[int, ...]] = {}
        self._stable = lru_cache(1 << 16)(lambda a, b: self._merged(a + b) == [a, b])

    def _merged(self, raw: bytes) -> list[bytes]:
        """Merge neighbours in order of rank, leftmost first, until none can be."""
        rank, n = self.ranks.get, len(raw)
        after, before, end = list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(raw[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            j = after[i] if end[i] else n
            if j >= n or end[j] != stop:
                continue
            end[i], end[j], after[i] = stop, 0, after[j]
            if after[i] < n:
                before[after[i]] = i
                if (r := rank(raw[i:end[after[i]]])) is not None:
                    heapq.heappush(heap, (r, i, end[after[i]]))
            if before[i] >= 0 and (r := rank(raw[before[i]:stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
        return [raw[i:e] for i, e in enumerate(end) if e]

    def _join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        i, j = 1, 1
        while True:
            i, j = min(i, len(left)), min(j, len(right))
            window = self._merged(b"".join([*left[len(left) - i:], *right[:j]]))
            first = i == len(left) or self._stable(left[-i - 1], window[0])
            last = j == len(right) or self._stable(window[-1], right[j])
            if first and last:
                return left[:len(left) - i] + window + right[j:]
            i, j = i if first else 2 * i, j if last else 2 * j

    def _tree(self, raw: bytes) -> list[bytes]:
        if len(raw) <= _LEAF:
            return self._merged(raw)
        half = len(raw) // 2
        return self._join(self._tree(raw[:half]), self._tree(raw[half:]))

    def piece(self, text: str) -> tuple[int, ...]:
        """Ids of one match of the split pattern."""
        raw = text.encode("utf-8", "replace")
        whole = self.ranks.get(raw)
        return (whole,) if whole is not None else tuple(self.ranks[t] for t in self._tree(raw))

    def pieces(self, text: str) -> list[str]:
        """The matches of the split pattern, which cover the text."""
        if len(text) <= _PART:
            return self.split.findall(text)
        half = len(text) // 2
        return self._joined(self.pieces(text[:half]), self.pieces(text[half:]))

    def _joined(self, left: list[str], right: list[str]) -> list[str]:
        """The pieces of two texts that follow each other; ``left`` is changed."""
        seam, n = "", 4
        while left and len(seam) < _LOOK:
            seam = left.pop() + seam
        while True:
            window = seam + "".join(right[:n])
            new, last = self.split.findall(window), len(window) - _LOOK
            if n >= len(right):
                return left + new
            cuts = {at: i for i, at in enumerate(accumulate(map(len, right[:n]), initial=len(seam)))}
            for i, at in enumerate(accumulate(map(len, new)), 1):
                if at > last:
                    break
                if at in cuts:
                    return left + new[:i] + right[cuts[at]:]
            n *= 2

    def encode(self, text: str) -> array:
        """Ids of a text; no string in it is taken for a special token."""
        pieces, known = self.pieces(text), self._pieces
        ids = list(map(known.get, pieces))
        if None in ids:
            for i, got in enumerate(ids):
                if got is None:
                    ids[i] = got = known.get(pieces[i]) or self.piece(pieces[i])
                    if len(known) >= _REMEMBERED:
                        known.clear()
                    if len(got) < 64:
                        known[pieces[i]] = got
        return array("i", chain.from_iterable(ids))

    def decode(self, ids: Sequence[int]) -> bytes:
        if len(ids) <= _PART:
            return b"".join(map(self.tokens.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(2)
def _coder(lines: bytes, split: str) -> BytePairs:
    return BytePairs({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines.splitlines()) if r},
                     split)


class Tokenizer:
    """Column functions for a file of ranks: a base64 token and its rank on each line.

    The driver reads the file and broadcasts it; a vocabulary's size does not depend on the data.
    """

    def __init__(self, spark: SparkSession, ranks_path: str, split: str = SPLIT):
        with open(ranks_path, "rb") as f:
            self._lines, self._split = spark.sparkContext.broadcast(f.read()), split

    def encode(self, text: Column) -> Column:
        """Token ids of a text; none for a null or empty one."""
        lines, split = self._lines, self._split

        @F.arrow_udf("array<int>")
        def encoded(texts: pa.Array) -> pa.Array:
            coder, ids, ends = _coder(lines.value, split), array("i"), [0]
            for t in texts:
                ids.extend(coder.encode(t.as_py() or ""))
                ends.append(len(ids))
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                            pa.Array.from_buffers(pa.int32(), len(ids), [None, pa.py_buffer(ids)]))

        # so that Spark doesn't encode again for each use of the ids
        return encoded.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that ids stand for; a null list has none."""
        lines, split = self._lines, self._split

        @F.arrow_udf("binary")
        def decoded(lists: pa.Array) -> pa.Array:
            coder = _coder(lines.value, split)
            return pa.array([coder.decode(x.values.to_numpy().tolist()) if x.is_valid else b"" for x in lists],
                            pa.binary())

        return decoded(ids)
