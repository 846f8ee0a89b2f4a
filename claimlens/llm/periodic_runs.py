"""Finds periodic runs of words: passages that say the same thing over and over.

A run is a stretch of consecutive words in which words one period apart are the
same, which holds its shortest period at least twice, and which no neighbouring
word extends.

Squares (two equal passages on end) are caught as in an online search. Once a
block of 2**k words that starts at a multiple of 2**k is complete, a catcher
compares it with the latest 2**k words whenever a word is appended from two to
four block lengths later. Every square with a period of that size holds such a
block and its repetition. The catchers of one size are advanced together, over
all appended words of a batch of texts. What they catch is widened to both sides
as far as words one period apart agree, which merges the squares of one run.

Words are numbered exactly; stretches of words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.flat import MIX, running_sum, slices, span_hash

#: Periods below this one have catchers of their own; longer ones share those of one block size.
SHORT = 8
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _values(numbers: np.ndarray) -> np.ndarray:
    """Numbers that look random, one for each word number."""
    x = (numbers.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * MIX
    return x ^ (x >> np.uint64(31))


def caught_squares(sums: np.ndarray, longest: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Starts of blocks that come again, after how many words, and the block size; neighbouring blocks count once.

    `longest` is the number of words of the longest text, `least` that of the shortest run looked for.
    """
    n = len(sums) - 1
    for period in range(1, min(SHORT, longest // 2 + 1)):
        size = 1
        while 4 * size - 1 <= max(least, 2 * period) - period:
            size *= 2
        blocks = np.arange(0, max(n - period - size + 1, 0), size)
        same = span_hash(sums, blocks, blocks + size) == span_hash(sums, blocks + period, blocks + period + size)
        first = same.copy()
        first[1:] &= ~same[:-1]
        yield blocks[first], np.full(int(first.sum()), period), size
    size = SHORT // 2
    while 4 * size <= longest:
        places = np.arange(n - size + 1)
        latest = span_hash(sums, places, places + size)
        block = np.repeat(latest[::size], size)
        for apart in (2 * size, 3 * size):
            same = latest[apart:] == block[: max(len(latest) - apart, 0)]
            first = same.copy()
            first[size:] &= ~same[:-size]
            again = np.flatnonzero(first) + apart
            period = again % size + apart
            yield again - period, period, size
        size *= 2


def _agreement(sums: np.ndarray, left: np.ndarray, right: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """For how many words the texts from both places on are the same, going forwards (step 1) or back (-1)."""
    low, high = np.zeros(len(left), np.int64), most.copy()
    while (low < high).any():
        half = (low + high + 1) // 2
        if step > 0:
            same = span_hash(sums, left, left + half) == span_hash(sums, right, right + half)
        else:
            same = span_hash(sums, left - half, left) == span_hash(sums, right - half, right)
        low, high = np.where(same, half, low), np.where(same, high, half - 1)
    return low


def runs_of(numbers: np.ndarray, longest: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and shortest periods of all runs, in order of start and period.

    `numbers` stands for the words of all texts; a number that occurs nowhere else follows each text.
    """
    sums = running_sum(_values(numbers))
    n, found = len(numbers), [np.zeros((0, 3), np.int64)]
    for block, period, size in caught_squares(sums, longest, least):
        start = block - _agreement(sums, block, block + period, block, -1)
        after = block + period + size
        end = after + _agreement(sums, block + size, after, n - after, 1)
        whole = end - start >= np.maximum(least, 2 * period)
        found.append(np.unique(np.column_stack([start, end, period])[whole], axis=0))
    start, end, period = np.concatenate(found).T
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # the same stretch also repeats after multiples of its shortest period
    shortest = np.ones(len(start), bool)
    shortest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[shortest], end[shortest], period[shortest]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _runs_of_texts(texts: list[str | None], least: int) -> tuple[list[int], pa.Array, list[str]]:
    """Word counts, runs, and what is left without the repetitions, for each text."""
    words = [(text or "").encode().split() for text in texts]
    number = defaultdict(count().__next__)
    sizes = np.array([len(w) for w in words], np.int64)
    firsts = np.concatenate([[0], np.cumsum(sizes + 1)])
    numbers = np.empty(firsts[-1], np.int64)
    for own, first in zip(words, firsts, strict=False):
        numbers[first : first + len(own)] = np.fromiter(map(number.__getitem__, own), np.int64, len(own))
    numbers[firsts[1:] - 1] = len(number) + np.arange(len(words))
    start, end, period = runs_of(numbers, int(sizes.max(initial=0)), least)
    repeats = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, end, -1)
    kept = np.cumsum(repeats) == 0
    left = [b" ".join(compress(own, kept[first : first + len(own)].tolist())).decode() for own, first in zip(words, firsts, strict=False)]
    row = np.searchsorted(firsts, start, "right") - 1
    runs = pa.StructArray.from_arrays([pa.array(start - firsts[row]), pa.array(end - start), pa.array(period)], fields=list(RUN))
    return sizes.tolist(), pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(words) + 1)), pa.int32()), runs), left


def find_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Per row of (doc_id, text): doc_id, n_words, runs (start, length, period) and the text without repetitions.

    Words are what white space of ASCII separates, numbered from 0. Runs have at
    least `least` words and come by start, then period. `collapsed` holds the words
    that no run repeats, joined by single spaces: of each run its first period
    stays. Null texts count as empty. Repeated rows and rows without a doc_id are
    treated like others; further columns are left out.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                sizes, runs, left = _runs_of_texts(part.column(1).to_pylist(), least)
                yield pa.record_batch([part.column(0), pa.array(sizes, pa.int64()), runs.cast(pa.list_(RUN)), pa.array(left, pa.string())], schema=schema)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
