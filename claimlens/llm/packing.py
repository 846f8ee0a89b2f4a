"""Pack tokenised documents into training sequences of fixed length, leaving as little room as possible.

Documents are tokenised once. Only those longer than a sequence are cut; their
full pieces fill sequences of their own. What remains is packed by length
alone: how many pieces there are of each length is a table of at most
`capacity` rows, whatever the size of the corpus. A plan over that table says
how many sequences get which combination of lengths; then every piece finds its
place from its rank among the pieces of its length.

Each combination is filled greedily, the largest length that fits first. If a
gap stays, the smallest document gives way to two others that fill the widened
gap more tightly.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.flat import MIX, SpanCache, checkpointed, running_sum, slices, span_hash

#: Pieces of one length are ranked in so many parts, so that a common length is no single task.
RANK_PARTS = 64

LETTER, NUMBER, SPACE, BREAK = 1, 2, 3, 4


class WordPieces:
    """Token ids of many texts by a byte-level BPE tokenizer; a word that came before isn't tokenised again."""

    def __init__(self, path: str):
        import unicodedata

        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.split = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or "(?!)")
        kinds = {"L": LETTER, "N": NUMBER}
        self.kind = np.array([kinds.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)] + [BREAK], np.uint8)
        self.kind[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
        self._forget()

    def _forget(self) -> None:
        self.cache, self.pool, self.size = SpanCache(2, np.int64, bits=20), np.zeros(1 << 20, np.uint32), 0

    def _starts(self, points: np.ndarray) -> np.ndarray:
        """Where words start: letters, digits or other signs with a space before them, or white space."""
        kind = self.kind[points]
        start = np.ones(len(points) + 4, bool)
        start[1 : len(kind)] = kind[1:] != kind[:-1]
        after = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] < SPACE)) + 1
        start[after - 1] = True
        start[after[points[after - 1] == 32]] = False
        quote = np.flatnonzero((points == 39) & start[: len(points)])
        padded = np.concatenate([points, np.zeros(3, points.dtype)])
        one, two = padded[quote + 1], padded[quote + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        start[quote[short | long] + 1] = False
        start[quote[short] + 2] = True
        start[quote[long] + 3] = True
        return np.flatnonzero(start[: len(points)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids on end, and the number of ids of each text.

        Added tokens such as <|endoftext|> have ids of their own; what lies between them is tokenised by itself.
        """
        held = [any(x in t for x in self.added) for t in texts]
        if not any(held):
            return self._encode_words(texts)
        between = [self.split.split(t) if h else [t] for t, h in zip(texts, held, strict=True)]
        added = [self.added[x] for t, h in zip(texts, held, strict=True) if h for x in self.split.findall(t)]
        n_parts = np.array([len(x) for x in between])
        ids, counts = self._encode_words([x for parts in between for x in parts])
        last = np.cumsum(n_parts) - 1
        ids = np.insert(ids, np.delete(np.cumsum(counts), last), added)
        return ids, np.add.reduceat(counts, last - n_parts + 1) + n_parts - 1

    def _encode_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts without added tokens."""
        if self.size > 8 << 20:
            self._forget()
        joined = "\0".join([*texts, ""])
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).copy()
        breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
        points[breaks] = 0x110000
        starts = self._starts(points)
        ends = np.append(starts[1:], len(points))
        real = points[starts] != 0x110000
        starts, ends = starts[real], ends[real]
        mixed = (points.astype(np.uint64) + np.uint64(1)) * MIX
        hashes = span_hash(running_sum(mixed ^ (mixed >> np.uint64(31))), starts, ends)

        def tokenise(which: np.ndarray) -> np.ndarray:
            words = [joined[a:b] for a, b in zip(starts[which].tolist(), ends[which].tolist(), strict=True)]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            counts = np.array([len(x) for x in ids], np.int64)
            new = np.fromiter((i for x in ids for i in x), np.uint32, int(counts.sum()))
            while self.size + len(new) > len(self.pool):
                self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
            self.pool[self.size : self.size + len(new)] = new
            places = np.stack([self.size + np.cumsum(counts) - counts, counts], 1)
            self.size += len(new)
            return places

        places = self.cache.get(hashes, tokenise)
        counts = places[:, 1]
        before = np.concatenate([[0], np.cumsum(counts)])
        ids = self.pool[np.repeat(places[:, 0] - before[:-1], counts) + np.arange(before[-1])]
        per_text = np.diff(before[np.searchsorted(starts, np.concatenate([[0], breaks]))])
        return ids, per_text


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece: doc_id, piece (from 0), start, length and ids_crc32.

    A document's ids are its text's, then `end_id`; a null or empty text has
    that one id. Of a longer document, the first piece takes what is over and
    all others are full.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = WordPieces(tokenizer_file)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                ids, counts = words.encode([t or "" for t in part.column(1).to_pylist()])
                ids = np.insert(ids, np.cumsum(counts), end_id)
                counts = counts + 1
                n_pieces = -(-counts // capacity)
                row = np.repeat(np.arange(len(counts)), n_pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                first = counts - (n_pieces - 1) * capacity
                start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
                length = np.where(piece == 0, first[row], capacity)
                raw, at = memoryview(ids.astype("<u4")).cast("B"), (np.cumsum(counts) - counts)[row] + start
                crc = [zlib.crc32(raw[4 * x : 4 * y]) for x, y in zip(at.tolist(), (at + length).tolist(), strict=True)]
                yield pa.record_batch([part.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packing_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Rows that give places to pieces: those of one length, from a rank on, in `bins` sequences, `copies` in each.

    Sequences with the same combination of lengths are planned at once.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    rank, rows, sequence = np.zeros(capacity + 1, np.int64), [], 0
    while left.any():
        free, taken, gap = left.copy(), {}, capacity

        def put(length: int, copies: int) -> None:
            nonlocal gap
            free[length] -= copies
            taken[length] = taken.get(length, 0) + copies
            gap -= length * copies

        put(int(np.flatnonzero(free)[-1]), 1)
        while gap and len(fits := np.flatnonzero(free[: gap + 1])):
            put(int(fits[-1]), int(min(free[fits[-1]], gap // fits[-1])))
        smallest = min(taken)
        if gap and sum(taken.values()) > 1:
            room = gap + smallest
            there = np.flatnonzero(free[: room + 1])
            # for each length the largest partner that still fits; itself only if there are two
            partner = np.searchsorted(there, room - there, "right") - 1
            pairs = [(int(x + there[p]), int(x), int(there[p])) for x, p in zip(there, partner, strict=True) if p >= 0 and (there[p] != x or free[x] > 1)]
            best = max(pairs, default=(0, 0, 0))
            if best[0] > smallest:
                put(smallest, -1)
                put(best[1], 1)
                put(best[2], 1)
        taken = {length: copies for length, copies in taken.items() if copies}
        bins = int(min(left[length] // copies for length, copies in taken.items()))
        offset = 0
        for length, copies in taken.items():
            rows.append((length, int(rank[length]), bins, copies, sequence, offset))
            rank[length] += bins * copies
            left[length] -= bins * copies
            offset += length * copies
        sequence += bins
    return pd.DataFrame(rows, columns=["length", "rank", "bins", "copies", "sequence", "offset"])


def best_two_fit(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Adds sequence_id and offset to pieces of 1 to `capacity` ids; other columns stay.

    `pieces` is read twice, so hand over stored rows. Repeated rows get a place each.
    """
    parts = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)).cast("int"))
    sizes = parts.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = checkpointed(sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = packing_plan(counts, capacity)
    of = {length: rows for length, rows in plan.groupby("length")}

    own = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = parts.withColumn("_rank", F.row_number().over(own)).join(sizes.drop("_n"), ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_before") - 1)
    ranked = ranked.select(*pieces.columns, "_rank")

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sequence, offset = np.zeros(len(frame), np.int64), np.zeros(len(frame), np.int64)
            length, rank = frame["length"].to_numpy(), frame["_rank"].to_numpy()
            for x in np.unique(length):
                rows, at = of[x], np.flatnonzero(length == x)
                which = np.searchsorted(rows["rank"].to_numpy(), rank[at], "right") - 1
                row = rows.iloc[which]
                past = rank[at] - row["rank"].to_numpy()
                sequence[at] = row["sequence"].to_numpy() + past % row["bins"].to_numpy()
                offset[at] = row["offset"].to_numpy() + past // row["bins"].to_numpy() * x
            yield frame.drop(columns="_rank").assign(sequence_id=sequence, offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.mapInPandas(place, schema + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Every document's pieces with their places in sequences of at most `capacity` ids.

    An empty table gives no rows; a null doc_id is kept and packed like any other.
    """
    return best_two_fit(checkpointed(token_pieces(docs, tokenizer_file, capacity, end_id)), capacity)
