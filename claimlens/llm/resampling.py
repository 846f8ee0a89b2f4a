"""Draws the documents that are most like a target corpus, by importance resampling.

Each feature (a word, or two words in a row) falls into one of a fixed number of
buckets. How much more often the target uses a bucket than the documents do is
the bucket's gain, a document's weight is the mean gain of its features, and
random Gumbel numbers on top of the weights turn the highest scores into a draw
without replacement.

The buckets are counted by segments: texts are cut into lines, equal lines are
brought together, and each distinct line is cut into features only once, whose
counts then go in as often as the line occurs. Pairs of words across the end of
a line are segments of their own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.flat import checkpointed, slices

#: Lower case for A-Z; what is neither a digit, a letter nor beyond ASCII separates words, and line ends stay.
CLEAN = bytes(10 if c == 10 else c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def feature_buckets(words: list[bytes], buckets: int) -> np.ndarray:
    """The bucket of each word, then of each two words in a row, joined by a space."""
    if not words:
        return np.zeros(0, np.int64)
    single = list(map(crc32, words))
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), single))
    return np.concatenate([np.array(single, np.int64), np.fromiter(pairs, np.int64, len(words) - 1)]) % buckets


def segments(texts: DataFrame) -> DataFrame:
    """Distinct segments of all texts and how often they occur: segment, crosses, n.

    A segment is a line's words, or, with `crosses`, the last word of one line and the
    first of the next. Lines without words don't count as lines.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                found = Counter()
                for text in batch.column(0)[a:b].to_pylist():
                    lines = [words for line in (text or "").encode().translate(CLEAN).split(b"\n") if (words := line.split())]
                    found.update((b" ".join(words), False) for words in lines)
                    found.update((above[-1] + b" " + below[0], True) for above, below in zip(lines, lines[1:], strict=False))
                yield pa.record_batch([pa.array([s for s, _ in found], pa.binary()), pa.array([c for _, c in found], pa.bool_()), pa.array(found.values(), pa.int64())], names=["segment", "crosses", "n"])

    found = texts.select(F.col("text").cast("string")).mapInArrow(cut, "segment binary, crosses boolean, n long")
    return found.groupBy("segment", "crosses").agg(F.sum("n").alias("n"))


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for a, b in slices(batch.column(0)):
                part = [c[a:b].to_pylist() for c in batch.columns]
                found = [feature_buckets(segment.split(b" "), buckets) for segment in part[0]]
                # of the features of a crossing pair only the pair itself is new
                found = [own[2:] if crosses else own for own, crosses in zip(found, part[1], strict=True)]
                np.add.at(total, np.concatenate(found), np.repeat(part[2], [len(own) for own in found]))
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = segments(texts).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in counts.collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more often the target uses each bucket, rounded down; counts are smoothed by one."""
    s, t, buckets = docs.astype(float), target.astype(float), len(docs)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight, the mean gain of all features, rounded down."""
    names = ["doc_id", "n_words", "n_features", "weight"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                rows = []
                for text in batch.column(1)[a:b].to_pylist():
                    words = (text or "").encode().translate(CLEAN).split()
                    own = feature_buckets(words, len(gains))
                    rows.append((len(words), len(own), int(gains[own].sum()) // max(len(own), 1)))
                yield pa.record_batch([batch.column(0)[a:b], *(pa.array(c, pa.int64()) for c in zip(*rows, strict=True))], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(add_up, ", ".join(f"{n} long" for n in names))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10000, seed: int = 7) -> DataFrame:
    """Per row of `docs`: doc_id, n_features, weight, score and rank; rank is null unless the document is drawn.

    Of the documents (doc_id, text) with at least `least_words` words, `percent` in a
    hundred are drawn, rounded down: those with the highest scores, of equal ones the
    smaller doc_id. The same seed and doc_id always give the same random number.
    Null texts count as empty and weigh 0. Rows without a doc_id have no score and are
    never drawn. Repeated rows are drawn like others. An empty target is one that uses
    all buckets alike.
    """
    rows = checkpointed(weigh(docs, bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))))
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    chance = (number.cast("double") + 0.5) / 4294967296
    rows = rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    return _ranked(rows.withColumn("open", (F.col("n_words") >= least_words) & F.col("score").isNotNull()), percent)


def _ranked(rows: DataFrame, percent: int) -> DataFrame:
    """Ranks of the rows that are open to the draw: how many have a higher score, plus the place among equal ones.

    Gains and random numbers have fixed ranges, so there are some ten thousands of
    different scores, however many rows: the table of scores is small, and no score has a large share of the rows.
    """
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    scores = rows.where("open").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    scores = scores.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("ahead"), F.sum("n").over(Window.partitionBy()).alias("all"))
    place = F.row_number().over(Window.partitionBy("score", "open").orderBy("doc_id"))
    rank = F.when(F.col("open"), F.col("ahead") + F.col("place"))
    ranked = rows.withColumn("place", place).join(F.broadcast(scores), "score", "left").withColumn("rank", rank)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= F.floor(F.col("all") * percent / 100), F.col("rank")).alias("rank"))
