"""Whole batches of text as flat arrays, so that tasks work on arrays, not on single rows.

A batch of strings becomes one byte array and the offsets of its rows. Hashes
of any number of spans of that array come from one running sum: with odd base B,
the sum of value[i] * B**i over a span, times B**-start, depends only on the
span's content. Sums wrap at 64 bits.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)

#: Bytes of text that a task turns into arrays at a time; a longer row is taken alone.
SLICE_BYTES = 1 << 20


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, from spark.checkpoint.dir.

    Where the setting is missing, as in a single-process session, Spark's
    warehouse folder holds the checkpoints.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def checkpointed(frame: DataFrame) -> DataFrame:
    """The same rows, written once to the shared folder."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def own_columns(frame: DataFrame) -> list[Column]:
    """All columns of a frame in order, also those whose names hold dots."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in frame.columns]


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most `most` bytes of text, one row at least."""
    if not len(column):
        return
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    ends = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1 + column.offset)[column.offset + 1 :]
    start, base = 0, int(np.frombuffer(column.buffers()[1], np.int64, column.offset + 1)[column.offset])
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(ends, base + most, "right")))
        yield start, stop
        start, base = stop, int(ends[stop - 1])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The rows' UTF-8 bytes on end, and len + 1 offsets; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1 + column.offset)[column.offset :]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(BASE), -1, 2**64))
    up, down = np.full(size, BASE), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def running_sum(values: np.ndarray) -> np.ndarray:
    """Sums that span_hash() reads, one more than there are values."""
    up, _ = _powers(1 << max(16, int(len(values) + 1).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the values in each span [start, end)."""
    _, down = _powers(1 << max(16, int(len(sums)).bit_length()))
    h = (sums[ends] - sums[starts]) * down[starts]
    h ^= h >> np.uint64(32)
    h *= MIX
    return h ^ (h >> np.uint64(29))


def lower_bytes(data: np.ndarray, latin: bool = False) -> np.ndarray:
    """A copy with A-Z in lower case, and with `latin` also the accented capitals of Latin-1."""
    out = data.copy()
    out[(data >= 65) & (data <= 90)] += 32
    if latin and len(data):
        second = np.flatnonzero(data[:-1] == 0xC3) + 1
        out[second[(data[second] >= 0x80) & (data[second] <= 0x9E) & (data[second] != 0x97)]] += 32
    return out


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of true values that don't cross the offsets of rows."""
    edge = np.zeros(len(inside) + 1, np.int8)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[0] = edge[-1] = 1
    edge[offsets] = 1
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    keep = inside[starts] if len(starts) else np.zeros(0, bool)
    return starts[keep], ends[keep]


class SpanCache:
    """Remembers numbers worked out for spans with a given hash; of fixed size, new entries replace old ones."""

    def __init__(self, width: int, dtype: type, bits: int = 18):
        self.shift = np.uint64(64 - bits)
        self.keys = np.zeros(1 << bits, np.uint64)
        self.rows = np.zeros((1 << bits, width), dtype)

    def get(self, hashes: np.ndarray, compute) -> np.ndarray:
        """A row for each hash; compute(indices) gives the rows of those not known, each once."""
        slot = hashes >> self.shift
        out = self.rows[slot]
        missing = np.flatnonzero(self.keys[slot] != hashes)
        if len(missing):
            new, first, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            rows = compute(missing[first])
            out[missing] = rows[back]
            self.keys[new >> self.shift] = new
            self.rows[new >> self.shift] = rows
            # of new entries that share a slot the last one stays, in both arrays
        return out

    def add(self, hashes: np.ndarray) -> np.ndarray:
        """Remembers the hashes; true for those that weren't known, each once."""
        missing = np.flatnonzero(self.keys[hashes >> self.shift] != hashes)
        new, first = np.unique(hashes[missing], return_index=True)
        self.keys[new >> self.shift] = new
        out = np.zeros(len(hashes), bool)
        out[missing[first]] = True
        return out
