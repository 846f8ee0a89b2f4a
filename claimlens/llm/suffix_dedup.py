"""Remove repeated passages: every byte of a string that also starts earlier in the corpus.

Suffix arrays find the repeats, one array per shard of text. Equal strings meet in
the same shard because shards are chosen by content: every string of `length`
bytes belongs to its anchor, the smallest hash among the short grams within it.
Neighbouring strings mostly have the same anchor and travel as one piece. An
anchor that occurs once in the corpus can't belong to a repeat, so only pieces of
repeated anchors are sent at all.

A shard is sorted by induced sorting: suffixes are classified as larger or smaller
than their right neighbour; the substrings between leftmost smaller suffixes are
sorted and named; if names repeat, pairs of neighbours are named in turn, until
all differ or are long enough; from their order all others are induced bucket by
bucket. Common prefixes are computed in text order, where most follow from the one
before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.flat import BYTE_VALUES, SpanCache, checkpointed, running_sum, slices, span_hash, utf8

GRAM = 24
#: Bytes of different pieces that a suffix array is built for, at least.
SHARD_BYTES = 2 << 20
#: Strings of anchors with more pieces than this are dealt out in groups of HOT_STEP, by the text they have in common.
HOT_PIECES = 4096
HOT_STEP = 8
#: Hashes are sent with so many bits; two together tell pieces apart.
HASH = np.uint64((1 << 48) - 1)


def _bucket_append(sa: np.ndarray, heads: np.ndarray, chars: np.ndarray, suffixes: np.ndarray, back: bool) -> None:
    """Puts suffixes at the free front (or back) of their characters' buckets, in order."""
    order = np.argsort(chars, kind="stable")
    counts = np.bincount(chars, minlength=257)
    own = chars[order]
    rank = np.arange(len(own)) - (np.cumsum(counts) - counts)[own]
    sa[heads[own] - rank if back else heads[own] + rank] = suffixes[order]
    heads += -counts if back else counts


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost smaller ones in theirs."""
    n = len(text)
    counts = np.bincount(text, minlength=257)
    ends = np.cumsum(counts)
    starts = ends - counts
    sa = np.full(n, -1, np.int32)
    used = np.flatnonzero(counts)

    heads = starts.copy()
    chars = text[leftmost]
    by_char = np.argsort(chars, kind="stable")
    seeds, bounds = leftmost[by_char], np.searchsorted(chars[by_char], np.arange(258))
    # the last suffix is larger than the empty one after it
    last = np.array([n - 1]) if not smaller[n - 1] else np.zeros(0, np.int64)
    _bucket_append(sa, heads, text[last], last, False)

    def before(suffixes: np.ndarray, kind: bool) -> np.ndarray:
        left = suffixes[suffixes > 0] - 1
        return left[smaller[left] == kind]

    for c in used:
        done = starts[c]
        while done < heads[c]:
            wave, done = sa[done : heads[c]], heads[c]
            left = before(wave, False)
            _bucket_append(sa, heads, text[left], left, False)
        left = before(seeds[bounds[c] : bounds[c + 1]], False)
        _bucket_append(sa, heads, text[left], left, False)
    larger_ends, heads = heads, ends - 1
    for c in used[::-1]:
        done = ends[c] - 1
        while done > heads[c]:
            wave, done = sa[heads[c] + 1 : done + 1][::-1], heads[c]
            left = before(wave, True)
            _bucket_append(sa, heads, text[left], left, True)
        left = before(sa[starts[c] : larger_ends[c]][::-1], True)
        _bucket_append(sa, heads, text[left], left, True)
    return sa


def _order_names(names: np.ndarray, longest: int, step: int = 1) -> np.ndarray:
    """The order of the suffixes of a string of names, looking at `longest` names at least."""
    if step >= longest or names.max(initial=0) + 1 == len(names):
        return np.argsort(names, kind="stable")
    follow = np.zeros(len(names), np.int64)
    follow[:-step] = names[step:] + 1
    pairs = names.astype(np.int64) * (len(names) + 1) + follow
    return _order_names(np.unique(pairs, return_inverse=True)[1], longest, 2 * step)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of `text` (uint8) in the order of their first `depth` characters at least."""
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    differs = np.append(text[1:] != text[:-1], True)
    following = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    smaller = np.append(text, np.uint8(0))[following] < np.append(text, np.uint8(0))[following + 1]
    smaller[following == n - 1] = False
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        sa = _induce(text, smaller, leftmost)
        is_leftmost = np.zeros(n, bool)
        is_leftmost[leftmost] = True
        ordered = sa[is_leftmost[sa]]
        place = np.searchsorted(leftmost, ordered)
        stop = np.append(leftmost[1:] + 1, n)
        hashes = span_hash(running_sum(BYTE_VALUES[text]), leftmost, stop)[place]
        names = np.zeros(len(leftmost), np.int64)
        names[place] = np.cumsum(np.append(False, hashes[1:] != hashes[:-1]))
        leftmost = leftmost[_order_names(names, depth // 2 + 1)]
    return _induce(text, smaller, leftmost)


def common_prefixes(text: np.ndarray, sa: np.ndarray, fresh: np.ndarray, most: int) -> np.ndarray:
    """For each position of the text, the length it has in common with the suffix that sorts before it, up to `most`.

    Where the characters before both agree, it is one less than at the position
    before; elsewhere, and where `fresh` is set, it is counted.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[sa[1:]] = sa[:-1]
    count = fresh | (before <= 0)
    count[0] = True
    count[1:] |= text[:-1] != text[before[1:] - 1]
    count[1:] |= before[1:] != before[:-1] + 1
    padded = np.concatenate([text, np.zeros(most + 16, np.uint8)])
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    at = np.flatnonzero(count)
    length, active = np.zeros(len(at), np.int64), np.flatnonzero(before[at] >= 0)
    for k in range(0, most, 8):
        a, b = words[at[active] + k], words[np.minimum(before[at[active]] + k, len(words) - 1)]
        x = a ^ b
        same = x == 0
        low = x[~same]
        length[active[~same]] = k + (np.log2((low & (~low + np.uint64(1))).astype(np.float64)).astype(np.int64) >> 3)
        active = active[same]
        if not len(active):
            break
    length[active] = most
    start = np.maximum.accumulate(np.where(count, np.arange(n), 0))
    counted = np.zeros(n, np.int64)
    counted[at] = length
    return np.maximum(counted[start] - (np.arange(n) - start), 0)


def repeated_starts(data: np.ndarray, sizes: np.ndarray, order: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(piece, offset) of each string of `length` bytes that another place of the pieces has earlier.

    data: the bytes of all pieces; order: a number for the start of each piece, offsets add to it.
    """
    # bytes of UTF-8 are below 255, so that 0 is free to end a piece
    text = np.zeros(len(data) + len(sizes), np.uint8)
    text[np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)] = data + np.uint8(1)
    begins = np.cumsum(sizes + 1) - sizes - 1
    fresh = np.zeros(len(text), bool)
    fresh[begins] = True
    sa = suffix_array(text, length)
    shared = common_prefixes(text, sa, fresh, int(sizes.max()) + 8)
    piece = np.repeat(np.arange(len(sizes)), sizes + 1)
    offset = np.arange(len(text)) - begins[piece]
    whole = offset + length <= sizes[piece]
    group = np.cumsum(shared[sa] < length)
    sa, group = sa[whole[sa]], group[whole[sa]]
    time = (order[piece] + offset)[sa]
    new = np.append(True, group[1:] != group[:-1])
    first = np.minimum.reduceat(time, np.flatnonzero(new))
    again = np.sort(sa[time != first[np.cumsum(new) - 1]])
    return piece[again], offset[again]


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbours."""
    done = 1
    while 2 * done <= width:
        hashes, done = np.minimum(hashes[: len(hashes) - done], hashes[done:]), 2 * done
    return np.minimum(hashes[: len(hashes) - (width - done)], hashes[width - done :]) if width > done else hashes


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with the same anchor: row, first start in the row, number of strings, anchor and its distance from there."""
    width = length - GRAM + 1
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    starts = np.arange(len(data) - GRAM + 1)
    grams = span_hash(running_sum(BYTE_VALUES[data]), starts, starts + GRAM)
    # the low bits hold the place: the leftmost of equal grams counts, and equal strings never share a run
    low = np.uint64((1 << max(24, len(data).bit_length())) - 1)
    anchor = _smallest(grams & ~low | starts.astype(np.uint64), width) & low
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    inside = np.arange(len(anchor)) + length <= offsets[row + 1]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))
    first = np.flatnonzero(new & inside)
    edge = np.flatnonzero(new | ~inside)
    stop = np.append(edge, len(anchor))[np.searchsorted(edge, first, "right")]
    return row[first], first - offsets[row[first]], stop - first, grams[anchor[first]] & HASH, anchor[first].astype(np.int64) - first


def _cut_hot(data: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """(first, number, key) of groups of strings that have a text in common, chosen by content alone."""
    starts = np.arange(len(data) - GRAM + 1)
    sums = running_sum(BYTE_VALUES[data])
    views = np.lib.stride_tricks.sliding_window_view(span_hash(sums, starts, starts + GRAM), length - GRAM + 1)
    into = views.argmin(1)
    gram = np.arange(len(into)) + into
    group = into // HOT_STEP
    cuts = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (gram[1:] != gram[:-1])))
    for a, b in zip(cuts, np.append(cuts[1:], len(into)), strict=True):
        core = gram[a] - HOT_STEP * group[a]
        key = span_hash(sums, np.array([core]), np.array([core + length - HOT_STEP + 1]))
        yield int(a), int(b - a), int(key[0] & HASH)


def gathered(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of several spans on end."""
    return data[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))]


class Shard:
    """Pieces of text that wait for their suffix array; of equal ones the first place, and their bytes once."""

    def __init__(self, length: int):
        self.length, self.last, self.last_bytes = length, None, True
        self.keys, self.docs, self.starts, self.sizes = (np.zeros(0, np.int64) for _ in range(4))
        self.data: list[np.ndarray] = []

    def add(self, keys: np.ndarray, same: np.ndarray, docs: np.ndarray, starts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Takes rows in the order of key, piece and place; returns which are later copies, repeats as a whole."""
        both = np.stack([keys, same], 1)
        new = np.append(self.last is None or (both[0] != self.last).any(), (both[1:] != both[:-1]).any(1))
        group = np.cumsum(new)
        held = np.flatnonzero(np.diff(offsets) > 0)
        _, first = np.unique(group[held], return_index=True)
        held = held[first]
        if self.last_bytes and len(held) and group[held[0]] == 0:
            held = held[1:]  # a piece that goes on from the rows before and is there already
        sizes = np.diff(offsets)[held]
        self.data.append(gathered(data, offsets[held], sizes))
        self.sizes = np.append(self.sizes, sizes)
        self.last_bytes = bool(len(held) and group[held[-1]] == group[-1]) or group[-1] == 0 and self.last_bytes
        self.last = both[-1]
        self.keys, self.docs, self.starts = (np.append(x, y[new]) for x, y in ((self.keys, keys), (self.docs, docs), (self.starts, starts)))
        return ~new

    def solve(self, everything: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """doc_id, start and stop of repeated spans; the pieces of the last key wait for more unless it's the end."""
        others = np.flatnonzero(self.keys != self.keys[-1])
        n = len(self.keys) if everything else int(others[-1]) + 1 if len(others) else 0
        data, size = np.concatenate(self.data), int(self.sizes[:n].sum())
        docs, starts, sizes = self.docs[:n], self.starts[:n], self.sizes[:n]
        self.keys, self.docs, self.starts, self.sizes, self.data = self.keys[n:], self.docs[n:], self.starts[n:], self.sizes[n:], [data[size:]]
        if not n:
            return (np.zeros(0, np.int64),) * 3
        order = np.unique(docs, return_inverse=True)[1].astype(np.int64) << 40
        piece, offset = repeated_starts(data[:size], sizes, order + starts, self.length)
        if not len(piece):
            return (np.zeros(0, np.int64),) * 3
        new = np.append(True, (piece[1:] != piece[:-1]) | (offset[1:] != offset[:-1] + 1))
        first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(new)) - 1
        begin = starts[piece[first]]
        return docs[piece[first]], begin + offset[first], begin + offset[last] + self.length


def _solve_shards(pieces: DataFrame, length: int) -> DataFrame:
    """doc_id, start, stop of repeated bytes, from (key, same, doc_id, start, size, piece)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(length)
        record = lambda *columns: pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "stop"])
        for batch in batches:
            if not len(batch):
                continue
            keys, same, docs, starts, sizes = (c.to_numpy() for c in batch.columns[:5])
            column = batch.column(5)
            offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1 + column.offset)[column.offset :].astype(np.int64)
            data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
            new = shard.add(keys, same, docs, starts, data, offsets)
            yield record(docs[new], starts[new], (starts + sizes)[new])
            if shard.sizes.sum() >= SHARD_BYTES:
                yield record(*shard.solve(False))
        if len(shard.keys):
            yield record(*shard.solve(True))

    ordered = pieces.repartition("key").sortWithinPartitions("key", "same", "doc_id", "start")
    return ordered.mapInArrow(run, "doc_id long, start long, stop long")


def _one_row_each(texts: DataFrame) -> DataFrame:
    """The rows (doc_id, text) with each doc_id once. Texts are only moved where some doc_id has several rows."""
    several = checkpointed(texts.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"))
    if several.isEmpty():
        return texts
    return texts.join(several, "doc_id", "left_anti").unionByName(texts.join(several, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text")))


def remove_repeats(docs: DataFrame, length: int = 100, keep_text: bool = True) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and, if wanted, the kept bytes as `kept`.

    A byte goes if it lies in a string of `length` bytes that also starts at a
    smaller doc_id, or earlier in the same document. Strings don't cross
    documents. Null texts count as empty. Rows without a doc_id are left out. Of
    several rows with one doc_id, the one with the smallest text counts.
    """
    texts = _one_row_each(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string")))

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                row, start, n, anchor, into = anchors(*utf8(part.column(1)), length)
                # start, number and distance in one number; the last bit will say whether the anchor is hot
                yield pa.record_batch([pa.array(anchor.view(np.int64)), part.column(0).take(pa.array(row)), pa.array((start << 12 | n) << 13 | into << 1)], names=["anchor", "doc_id", "place"])

    # copies of whole documents are repeats from end to end; only the first of them takes part
    digests = texts.where(F.octet_length("text") >= length).select("doc_id", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = checkpointed(digests.join(firsts, "digest").where("doc_id > first").select("doc_id"))
    runs = texts.join(copies, "doc_id", "left_anti").mapInArrow(list_runs, "anchor long, doc_id long, place long")
    repeated = runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    places = runs.join(repeated.hint("shuffle_hash"), "anchor").groupBy("doc_id").agg(F.collect_list(F.col("place") + (F.col("n") > HOT_PIECES).cast("long")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = SpanCache(0, np.int8)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                data, offsets = utf8(part.column(1))
                lists, found = part.column(2), part.column(2).flatten()
                row = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
                place = found.to_numpy(zero_copy_only=False)
                hot, into = (place & 1) == 1, place >> 1 & 4095
                start, size = offsets[row] + (place >> 25), (place >> 13 & 4095) + length - 1
                sums = running_sum(BYTE_VALUES[data])
                keys = (span_hash(sums, start + into, start + into + GRAM) & HASH).view(np.int64)
                if hot.any():
                    cuts = [(i, *x) for i in np.flatnonzero(hot).tolist() for x in _cut_hot(data[start[i] : start[i] + size[i]], length)]
                    of, first, n, own = np.array(cuts, np.int64).T
                    row, keys = np.append(row[~hot], row[of]), np.append(keys[~hot], own)
                    start, size = np.append(start[~hot], start[of] + first), np.append(size[~hot], n + length - 1)
                same = span_hash(sums, start, start + size) & HASH
                # of equal pieces, a task sends the bytes once
                new = sent.add(same)
                bounds = np.append(0, np.cumsum(np.where(new, size, 0))).astype(np.int32)
                piece = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(bounds), pa.py_buffer(gathered(data, start[new], size[new]))])
                yield pa.record_batch([pa.array(keys), pa.array(same.view(np.int64)), part.column(0).take(pa.array(row)), pa.array(start - offsets[row]), pa.array(size), piece], names=["key", "same", "doc_id", "start", "size", "piece"])

    pieces = texts.join(places, "doc_id").mapInArrow(cut, "key long, same long, doc_id long, start long, size long, piece binary")
    whole = copies.select("doc_id", F.lit(0).cast("long").alias("start"), F.lit(-1).cast("long").alias("stop"))
    spans = _solve_shards(pieces, length).unionByName(whole).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), *[("kept", pa.binary())] * keep_text])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                raw, kept, at, n = (text or "").encode(), [], 0, 0
                for start, stop in sorted((s["start"], s["stop"] if s["stop"] >= 0 else len(raw)) for s in found or ()):
                    if start > at or not n:
                        kept.append(raw[at:start])
                        n += 1
                    at = max(at, stop)
                kept = b"".join([*kept, raw[at:]])
                rows.append((doc, len(raw), len(raw) - len(kept), n, hashlib.sha256(kept).hexdigest(), kept)[: len(schema)])
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema) if rows else pa.record_batch([pa.array([], t) for t in schema.types], schema=schema)

    return texts.join(spans, "doc_id", "left").mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_text)
