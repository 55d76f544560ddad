"""Passages that occur more than once in a corpus, found with a Burrows-Wheeler transform.

Every string of ``least`` bytes that starts anywhere else too is repeated. A corpus is too large
for one transform, so its strings are first dealt to tasks in a way that keeps equal ones
together:

1. Each string of ``least`` bytes contains one anchor: of its 32-byte grams, the one with the
   smallest hash. Neighbouring strings mostly share their anchor; such a run and its text are
   one context. Equal strings have equal anchors, so only contexts of one anchor need comparing.
2. Equal contexts are counted, not kept: one that occurs twice is repeated as a whole.
3. Two different contexts can only share a string if they agree on the bytes of half its length before their
   anchor or on those after it, as one of these is in every such string. Others are left out.
   What remains of an anchor is searched together. Starting from the boundaries between
   their 32-byte prefixes, intervals of the transform are extended backwards by one byte at a
   time, breadth first. That yields the common prefixes of neighbouring suffixes by increasing
   length, and stops at ``least``: what has no boundary by then is repeated.
4. An anchor with more than ``crowd`` different contexts would not fit a task. Its strings are
   counted by a 128-bit hash instead, spread over all tasks, which is exact too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunegraph.session import written

_GRAM = 32
#: Bytes that are handled at once; their arrays take some 60 times as much.
_BATCH = 1 << 19
_SPANS = "array<struct<start:long,stop:long>>"
#: Ends a context; this byte is in no UTF-8 text.
_END = b"\xff"


def _words(raw: bytes, order: str) -> np.ndarray:
    """The 8 bytes from every position on, as integers."""
    return np.ndarray(len(raw) - 7, f"{order}u8", raw, strides=(1,))


def anchors(raw: bytes, least: int) -> tuple[np.ndarray, np.ndarray]:
    """For every string of ``least`` bytes in ``raw`` its anchor's position; every gram's hash."""
    word = _words(raw, "<")
    gram = word[:len(raw) - _GRAM + 1] * np.uint64(0x9E3779B97F4A7C15)
    for i, odd in ((8, 0xC2B2AE3D27D4EB4F), (16, 0x165667B19E3779F9), (24, 0xD6E8FEB86659FD93)):
        gram += word[i:i + len(gram)] * np.uint64(odd)
    gram ^= gram >> np.uint64(29)
    gram *= np.uint64(0xBF58476D1CE4E5B9)
    width = least - _GRAM + 1
    # hash above, position below: the smallest is the leftmost gram with the smallest hash
    key = np.full(-(-len(gram) // width) * width, np.iinfo(np.uint64).max)
    key[:len(gram)] = gram & np.uint64(0xFFFFFFFF00000000) | np.arange(len(gram), dtype=np.uint64)
    rows = key.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(gram) - width + 1
    best = np.minimum(behind[:count], ahead[width - 1:width - 1 + count])
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64), gram


def _batches(texts: pa.BinaryArray) -> Iterator[tuple[int, memoryview, np.ndarray]]:
    """Number of the first text, bytes and ends of some neighbouring texts, without copying them."""
    texts = texts.cast(pa.binary())
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw, first = memoryview(texts.buffers()[2] or b""), 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + _BATCH)))
        last = min(last, len(texts))
        yield first, raw[ends[first]:ends[last]], ends[first + 1:last + 1] - ends[first]
        first = last


def contexts(texts: pa.BinaryArray, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays of text number, first start, number of starts, bytes before the anchor, and hashes of anchor and context."""
    for first, raw, stop in _batches(texts):
        if len(raw) < least:
            continue
        at, gram = anchors(raw, least)
        begin = np.concatenate([[0], stop[:-1]])
        inside = np.zeros(len(at) + 1, np.int32)
        long = stop - begin >= least
        inside[begin[long]] += 1
        np.subtract.at(inside, stop[long] - least + 1, 1)
        inside = np.cumsum(inside[:-1]) > 0
        new = inside & np.concatenate([[True], (at[1:] != at[:-1]) | ~inside[:-1]])
        new[begin[long]] = True
        start = np.flatnonzero(new)
        ends = np.flatnonzero(inside & np.concatenate([new[1:] | ~inside[1:], [True]])) + 1
        anchor = at[start]
        digest = np.array([xxhash.xxh3_64_intdigest(raw[a:b], s) for a, b, s in
                           zip(start.tolist(), (ends + least - 1).tolist(), (anchor - start).tolist())],
                          np.uint64)
        text = np.searchsorted(stop, start, "right")
        yield text + first, start - begin[text], ends - start, anchor - start, gram[anchor].view(np.int64), \
            digest.view(np.int64)


def _sorted_suffixes(raw: bytes, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` bytes, by doubling the length compared.

    Only suffixes that are still tied with another one are sorted again.
    """
    n, size = len(raw), 8
    key = _words(raw + _END * 8, ">")[:n]
    order = np.argsort(key)
    ranked = key[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    rank = np.full(n + 2 * depth, -1)
    slot, tied = np.arange(n), order
    while True:
        rank[tied] = slot[new][np.cumsum(new) - 1]
        more = ~new | ~np.concatenate([new[1:], [True]])
        slot, tied = slot[more], tied[more]
        if size >= depth or not len(tied):
            return order
        key = rank[tied] * len(rank) + rank[tied + size]
        by = np.argsort(key, kind="stable")
        tied, key = tied[by], key[by]
        order[slot] = tied
        new = np.concatenate([[True], key[1:] != key[:-1]])
        size *= 2


def repeated(raw: bytes, least: int) -> np.ndarray:
    """Whether the ``least`` bytes from each position of ``raw`` on start elsewhere in it too."""
    n = len(raw)
    suffix = _sorted_suffixes(raw, least)
    place = np.empty(n, np.int64)
    place[suffix] = np.arange(n)
    before = np.frombuffer(raw, np.uint8)[suffix - 1].astype(np.int64)
    back = place[suffix - 1]
    # edge[i]: the common prefix of neighbours i - 1 and i is known, so shorter than the length reached
    word = _words(raw + _END * (_GRAM + 8), ">")
    edge, last = np.zeros(n + 1, bool), np.ones(n + 1, bool)
    edge[[0, n]] = True
    for i in range(0, _GRAM, 8):
        x = word[suffix + i]
        if i == _GRAM - 8:
            last[1:-1] = ~edge[1:-1] & (x[1:] >> np.uint64(8) == x[:-1] >> np.uint64(8))
        edge[1:-1] |= x[1:] != x[:-1]
    bounds = np.flatnonzero(edge)
    new = last[bounds[1:]] & (bounds[1:] < n)
    low, high = bounds[:-1][new], bounds[1:][new]
    for _ in range(_GRAM, least):
        if not len(low):
            break
        size = high - low
        first = np.cumsum(size) - size
        row = np.arange(size.sum()) + np.repeat(low - first, size)
        byte, to = before[row], back[row]
        # most intervals go on with one byte only; the others are cut by it
        mixed = np.logical_or.reduceat(byte != np.repeat(byte[first], size), first)
        if mixed.any():
            own = np.repeat(mixed, size)
            group = np.repeat(np.arange(len(low)), size) * 256
            group[own] += byte[own]
            order = np.argsort(group[own], kind="stable")
            group[own], to[own] = group[own][order], to[own][order]
            first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        low, high = np.minimum.reduceat(to, first), np.maximum.reduceat(to, first) + 1
        fresh = ~edge[high]
        low, high = low[fresh], high[fresh]
        edge[high] = True
    out = np.empty(n, bool)
    out[suffix] = ~edge[:-1] | ~edge[1:]
    return out


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    steps = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def _search(rows: list[tuple], least: int) -> Iterator[tuple]:
    """Repeated starts within contexts (text id, first start, number of starts, single, bytes)."""
    raw = _END.join(r[4] for r in rows) + _END
    if len(raw) <= least:
        return
    found, at = repeated(raw, least), 0
    for key, start, starts, single, text in rows:
        if single:
            for a, b in zip(*_runs(found[at:at + starts])):
                yield key, start + int(a), start + int(b) - 1 + least
        at += len(text) + 1


def _alike(texts: DataFrame, least: int) -> DataFrame:
    """Contexts that agree with another one, at least one of both being single, before or after their anchor."""
    side = -(-(least - _GRAM) // 2) + _GRAM
    first = F.col("before") + _GRAM - side
    before = F.when(first >= 0, F.xxhash64(F.substring("text", first + 1, F.lit(side)), F.lit(0)))
    after = F.when(F.col("before") + side <= F.octet_length("text"), F.xxhash64(F.substring("text", F.col("before") + 1, F.lit(side)), F.lit(1)))
    sides = texts.select("key", "start", "single", F.explode(F.array(before, after)).alias("side")).dropna()
    shared = sides.groupBy("side").agg(F.count("*").alias("n"), F.max("single").alias("single")).filter("n > 1 and single")
    return written(texts.join(sides.join(shared, "side", "left_semi").select("key", "start"), ["key", "start"], "left_semi"),
                   "alike-contexts")


def _found(docs: DataFrame, least: int, crowd: int) -> DataFrame:
    """``key``, ``start``, ``stop`` of repeated strings, overlapping ones partly joined."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0)
            for text, *rest in contexts(batch.column(1), least):
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(text)), *(pa.array(x, pa.int64()) for x in rest)],
                    ["key", "start", "starts", "before", "anchor", "context"])

    runs = written(docs.mapInArrow(scan, "key binary, start long, starts long, before long, anchor long, context long")
                   .withColumns({c: F.col(c).cast("int") for c in ("start", "starts", "before")}),
                   "contexts")
    one = F.struct("key", "start", "starts", "before")
    kinds = written(runs.groupBy("anchor", "context").agg(F.count("key").alias("n"), F.min(one).alias("one")),
                    "distinct-contexts")
    whole = runs.join(kinds.filter("n > 1").select("anchor", "context"), ["anchor", "context"]) \
        .select("key", F.col("start").cast("long"), (F.col("start") + F.col("starts") - 1 + least).alias("stop"))

    mixed = kinds.groupBy("anchor").agg(F.count("n").alias("kinds"), F.min("n").alias("fewest")) \
        .filter("kinds > 1 and fewest = 1")
    wanted = kinds.join(mixed, "anchor") \
        .select("one.*", "anchor", (F.col("n") == 1).alias("single"), (F.col("kinds") > crowd).alias("crowded"))
    lists = wanted.groupBy("key").agg(F.collect_list(F.struct("start", "starts", "before", "anchor", "single", "crowded"))
                                      .alias("wanted"))
    piece = F.substring("text", F.col("w.start") + 1, F.col("w.starts") + (least - 1))
    texts = _alike(written(docs.dropDuplicates(["key"]).join(lists, "key").select("key", "text", F.explode("wanted").alias("w"))
                           .select("key", "w.*", piece.alias("text")), "context-texts"), least)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last = [], 0, None
        for batch in batches:
            for anchor, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= _BATCH // 2 and anchor != last:
                    yield _spans(_search(rows, least))
                    rows, size = [], 0
                rows.append(row)
                size, last = size + len(row[4]), anchor
        yield _spans(_search(rows, least))

    near = texts.filter("not crowded").select("anchor", "key", "start", "starts", "single", "text") \
        .repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(search, "key binary, start long, stop long")

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, start, starts, single, text in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = [xxhash.xxh3_128_digest(text[i:i + least]) for i in range(starts)]
                yield pa.RecordBatch.from_pydict(
                    {"key": [key] * starts, "start": range(start, start + starts),
                     "single": [single] * starts, "string": hashes})

    each = texts.filter("crowded").select("key", "start", "starts", "single", "text") \
        .mapInArrow(strings, "key binary, start long, single boolean, string binary")
    twice = each.groupBy("string").count().filter("count > 1").select("string")
    far = each.filter("single").join(twice, "string").select("key", "start", (F.col("start") + least).alias("stop"))
    return whole.unionByName(near).unionByName(far)


def _spans(rows: Iterator[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))],
        ["key", "start", "stop"])


def repeated_spans(docs: DataFrame, least: int = 400, text_col: str = "text", spans_col: str = "spans",
                   crowd: int = 4000) -> DataFrame:
    """``docs`` with ``spans_col``: the byte ranges of each text that repeated strings cover.

    Texts are taken as UTF-8 bytes, a null text as empty. Ranges are sorted and apart from each
    other; a text without repeats has none. Rows with equal texts repeat each other. An input
    column named ``spans_col`` is replaced.
    """
    raw = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    key = F.unhex(F.md5(raw))
    found = _found(docs.select(key.alias("key"), raw.alias("text")).filter(F.octet_length("text") >= least),
                   least, crowd)

    @F.arrow_udf(_SPANS)
    def union(lists: pa.Array) -> pa.Array:
        return pa.array([_union(x) for x in lists.to_pylist()],
                        pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))

    per_text = found.groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("s")) \
        .select("key", union("s").alias("s"))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != spans_col)).alias("row")
    return docs.select(key.alias("key"), row).join(per_text, "key", "left") \
        .select("row.*", F.coalesce("s", F.array().cast(_SPANS)).alias(spans_col))


def _union(spans: list[dict]) -> list[dict]:
    out: list[dict] = []
    for s in sorted(spans, key=lambda s: s["start"]):
        if out and s["start"] <= out[-1]["stop"]:
            out[-1]["stop"] = max(out[-1]["stop"], s["stop"])
        else:
            out.append(dict(s))
    return out


def without_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """The bytes of ``text`` outside ``spans``, joined; binary.

    With ``whole_characters`` a character that a range covers in part only is kept, so the
    bytes are UTF-8 text again.
    """
    @F.arrow_udf("binary")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for text, removed in zip(texts, lists):
            raw, at, kept = (text.as_py() or "").encode("utf-8", "replace"), 0, []
            for s in removed.as_py() or ():
                a, b = s["start"], s["stop"]
                while whole_characters and a < b and a < len(raw) and raw[a] & 0xC0 == 0x80:
                    a += 1
                while whole_characters and a < b < len(raw) and raw[b] & 0xC0 == 0x80:
                    b -= 1
                kept.append(raw[at:a])
                at = b
            out.append(b"".join([*kept, raw[at:]]))
        return pa.array(out, pa.binary())

    return cut(text, spans)
