"""Find benchmark passages in training documents, also where words were replaced.

A mask such as 1101011 marks which of the words under it count. Every place of
a text and every mask give one hash; a passage with replaced words still agrees
with the original wherever all replaced words fall on zeros. Hashes of the
benchmark meet those of the documents, and each hit is verified: benchmark item
and document are laid over each other at that place and compared word by word.
A document may hold only part of an item, or have words added or dropped, which
shifts the rest; so hits at nearly the same place are compared together, and a long
enough stretch counts as well as the whole item.

Benchmark items come in blocks of fixed size, each sent to all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.flat import BYTE_VALUES, lower_bytes, own_columns, running_sum, runs, slices, span_hash, utf8

#: Five words count in each mask; between them the masks let through any single word in five.
MASKS = ("11111", "111101", "1101011", "10110011")
#: For items shorter than the longest mask: they fit into five to seven words whichever one is replaced.
SHORT_MASKS = ("1111", "11011", "10111", "11101")
SIMILARITY = 0.8
LEAST_WORDS = 5
#: So many words of a longer item are enough.
STRETCH = 13
#: Words added or dropped at one place of a stretch.
MOST_SHIFT = 5
ITEM_BLOCK = 10_000

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_FACTORS = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the characters of scripts that put no spaces between words, in UTF-8."""
    at = np.flatnonzero(data >= 0xE0)
    # text that is cut off within a character has no such bytes
    lead, second, third = data[at], data[np.minimum(at + 1, len(data) - 1)], data[np.minimum(at + 2, len(data) - 1)]
    thai_lao_tibetan = (lead == 0xE0) & (second >= 0xB8)
    myanmar_khmer = (lead == 0xE1) & ((second >= 0x80) & (second <= 0x81) | (second == 0x82) & (third < 0xA0) | (second >= 0x9E) & (second <= 0x9F))
    kana_han = (lead >= 0xE3) & (lead <= 0xE9) | (lead == 0xEF) & (second >= 0xA4) & (second <= 0xAB)
    narrow_kana = (lead == 0xEF) & ((second == 0xBD) & (third >= 0xA6) | (second == 0xBE) & (third < 0xA0))
    rare_han = (lead == 0xF0) & (second >= 0xA0)
    which = thai_lao_tibetan | myanmar_khmer | kana_han | narrow_kana | rare_han
    return at[which], at[which] + np.where(lead[which] == 0xF0, 4, 3)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every word in lower case, len + 1 offsets of the rows in it, and the words' byte places in their rows."""
    data, offsets = utf8(column)
    data = lower_bytes(data, latin=True)
    starts, ends = runs(_WORD[data], offsets)
    cuts = np.unique(np.concatenate(_unspaced(data)))
    inner = cuts[np.searchsorted(starts, cuts) > np.searchsorted(ends, cuts, "right")]
    if len(inner):
        starts, ends = np.union1d(starts, inner), np.union1d(ends, inner)
    rows = np.searchsorted(starts, offsets)
    return span_hash(running_sum(BYTE_VALUES[data]), starts, ends), rows, starts - np.repeat(offsets[:-1], np.diff(rows))


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """A hash of the counted words at every place where the whole mask fits."""
    n = len(words) - len(mask) + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k, c in enumerate(mask):
        if c == "1" and n > 0:
            out += words[k : k + n] * _FACTORS[k]
    out ^= out >> np.uint64(33)
    return out * np.uint64(0xFF51AFD7ED558CCD)


def _inside(offsets: np.ndarray, total: int, span: int) -> np.ndarray:
    """Whether a span that starts at each place ends in the same row."""
    row_end = np.repeat(offsets[1:], np.diff(offsets))
    return np.arange(max(total - span + 1, 0)) + span <= row_end[: max(total - span + 1, 0)]


class SeedPlaces:
    """Where one mask's seeds stand in the benchmark items.

    Hits of neighbouring words lay item and document over each other in the same
    way, so only the first of each such row of hits is listed. A text that repeats
    one phrase thus has about as many hits as it has words, not their square.
    """

    def __init__(self, hashes: np.ndarray, places: np.ndarray):
        self.values, value = np.unique(hashes, return_inverse=True)
        self.step = len(self.values) + 1
        before = np.zeros(len(places), np.int64)
        follows = np.flatnonzero(np.diff(places) == 1) + 1
        before[follows] = value[follows - 1] + 1
        keys = value * self.step + before
        order = np.argsort(keys, kind="stable")
        self.keys, self.places = keys[order], places[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.values >> np.uint64(44)] = True

    def hits(self, hashes: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the document and in the items where the same seed stands and the words before don't hold the same one too."""
        if not len(hashes) or not len(self.values):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)] & inside)
        value = np.minimum(np.searchsorted(self.values, hashes[at]), len(self.values) - 1)
        known = self.values[value] == hashes[at]
        at, value = at[known], value[known]
        low, high = np.searchsorted(self.keys, value * self.step), np.searchsorted(self.keys, (value + 1) * self.step)
        # of these places, those from skip to go_on continue a row of hits
        skip, go_on = high.copy(), high.copy()
        follows = np.flatnonzero(np.diff(at) == 1) + 1
        same = value[follows] * self.step + value[follows - 1] + 1
        skip[follows], go_on[follows] = np.searchsorted(self.keys, same), np.searchsorted(self.keys, same, "right")
        first, n = np.concatenate([low, go_on]), np.concatenate([skip - low, high - go_on])
        which = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(np.concatenate([at, at]), n), self.places[which]


def stretches(agree: np.ndarray, size: int, similarity: float) -> tuple[np.ndarray, int, int]:
    """Which places lie in a stretch that proves a copy of an item of `size` words, and start and end of the longest one.

    A stretch starts and ends with words that agree, as at least a share of
    `similarity` of its words do. It has STRETCH words or that share of the item.
    """
    per_mille = round(1000 * similarity)
    score = np.concatenate([[0], np.cumsum(np.where(agree, 1000 - per_mille, -per_mille))])
    at = np.flatnonzero(agree)
    # the first start from which the score doesn't fall until each end
    start = np.searchsorted(-np.minimum.accumulate(score[at]), -score[at + 1])
    first, n_agree = at[start], np.arange(len(at)) - start + 1
    proves = (n_agree / size >= similarity) | ((at + 1 - first >= STRETCH) & (size >= STRETCH))
    first, last = first[proves], at[proves] + 1
    if not len(first):
        return np.zeros(len(agree), bool), 0, 0
    depth = np.bincount(first, minlength=len(agree) + 1) - np.bincount(last, minlength=len(agree) + 1)
    longest = np.argmax(last - first)
    return np.cumsum(depth)[:-1] > 0, int(first[longest]), int(last[longest])


def compare(words: np.ndarray, item: np.ndarray, starts: list[int], similarity: float) -> tuple[float, int, int, float] | None:
    """similarity, first word, number of words and share of the item that a document holds; None if it proves nothing.

    `starts` are the places where the item would start in the document, in order.
    """
    size, best, laid = len(item), (0.0, 0, 0), []
    for start in starts:
        first, last = max(start, 0), min(start + size, len(words))
        agree = words[first:last] == item[first - start : last - start]
        laid.append((start, first, last, agree))
        best = max(best, (float(agree.sum() / size), -first, last - first))
        if best[0] == 1:
            return 1.0, first, size, 1.0
    whole = (best[0], -best[1], best[2]) if best[0] >= similarity else None
    if sum(int(x[3].sum()) for x in laid) < similarity * min(size, STRETCH):
        return None
    held, longest = np.zeros(size, bool), (0, 0, 0.0)
    for near in np.split(np.arange(len(laid)), np.flatnonzero(np.diff(starts) > MOST_SHIFT) + 1):
        group = [laid[i] for i in near]
        low, high = group[0][1], group[-1][2]
        agree = np.zeros(high - low, bool)
        for _, first, last, own in group:
            agree[first - low : last - low] |= own
        inside, a, b = stretches(agree, size, similarity)
        if b:
            longest = max(longest, (b - a, -low - a, float(agree[a:b].mean())))
            for start, first, last, own in group:
                held[first - start : last - start] |= own & inside[first - low : last - low]
    share = float(held.mean())
    if whole:
        return *whole, max(share, whole[0])
    if not longest[0] or size < STRETCH and share < similarity:
        return None
    return longest[2], -longest[1], longest[0], share


def overlaps(docs: DataFrame, items: list[tuple[int, str]], masks: tuple[str, ...] = MASKS, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document and benchmark item that it holds, for one block of items."""
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("item_share", pa.float64())])
    text, bounds, _ = word_hashes(pa.array([t for _, t in items], pa.string()))
    ids = np.array([i for i, _ in items], np.int64)
    sizes = np.diff(bounds)
    longest = max(map(len, masks))
    short = (sizes >= LEAST_WORDS) & (sizes < longest)
    tables = []
    for mask, which in [*((m, sizes >= longest) for m in masks), *((m, short) for m in SHORT_MASKS if short.any())]:
        at = np.flatnonzero(_inside(bounds, len(text), len(mask))) if len(text) else np.zeros(0, np.int64)
        at = at[which[np.searchsorted(bounds, at, "right") - 1]]
        tables.append((mask, SeedPlaces(seeds(text, mask)[at], at)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                words, offsets, _ = word_hashes(part.column(1))
                rows_of = np.repeat(np.arange(len(part)), np.diff(offsets))
                hits = []
                for mask, known in tables:
                    at, place = known.hits(seeds(words, mask), _inside(offsets, len(words), len(mask)))
                    item = np.searchsorted(bounds, place, "right") - 1
                    # where the item would start in the document; negative if it is cut off
                    hits.append(np.stack([rows_of[at], item, at - (place - bounds[item])], 1))
                found = []
                for (row, item), group in groupby(np.unique(np.concatenate(hits), axis=0).tolist(), key=lambda x: (x[0], x[1])):
                    own = compare(words[offsets[row] : offsets[row + 1]], text[bounds[item] : bounds[item + 1]], [x[2] - int(offsets[row]) for x in group], similarity)
                    if own:
                        found.append((row, ids[item], *own))
                if found:
                    row, *columns = zip(*found, strict=True)
                    yield pa.record_batch([part.column(0).take(pa.array(row)), *(pa.array(x, f.type) for x, f in zip(columns, list(schema)[1:], strict=True))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, "doc_id long, item_id long, similarity double, first_word long, n_words long, item_share double")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, item_id, similarity, first_word, n_words and item_share of what documents hold of benchmark items.

    That is a whole item or the longest stretch of one; `similarity` is the share of
    its words that agree, `item_share` how much of the item's words the document holds in all.

    Items of fewer than five words prove nothing and aren't looked for, nor are
    null ones; null and empty documents hold none. Words are runs of letters and
    digits, in any case; in scripts without spaces, such as Chinese, Japanese and
    Thai, every character counts as one.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    found, after = None, None
    while True:
        block = (items if after is None else items.where(F.struct("item_id", "text") > F.struct(*map(F.lit, after)))).orderBy("item_id", "text").limit(ITEM_BLOCK).collect()
        if not block and found is not None:
            return found
        part = overlaps(docs, [(r["item_id"], r["text"]) for r in block], masks, similarity)
        found = part if found is None else found.unionByName(part)
        if len(block) < ITEM_BLOCK:
            return found
        after = tuple(block[-1])


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, as they are."""
    found = benchmark_overlaps(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*own_columns(docs))
