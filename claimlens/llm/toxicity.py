"""A toxicity classifier that does not go by which group of people a text mentions.

A text's score depends on which telling words, and telling beginnings of words, it
holds. Labels often blame words that merely name a group, since many toxic texts
are about one. So in each sentence of the labelled texts that names a group, the
name is swapped for those of comparable groups, and left out; fitting the
weights also penalises every change of the score that this brings. Neutral
mentions of a group then no longer raise the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.cotraining import sigmoid, word_columns
from claimlens.llm.flat import BYTE_VALUES, checkpointed, lower_bytes, running_sum, runs, slices, span_hash, utf8

#: The classifier is fitted on at most so many labelled documents of each class.
LABELLED_PER_CLASS = 4000
#: Words and beginnings that can have a weight: the most telling ones, by standard deviations from chance.
TELLING_WORDS, TELLING = 1500, 5.0
#: Bytes of the beginnings that count as features of longer words.
BEGINNINGS = (4, 6)
#: How much one swapped sentence counts, where one labelled document counts 1.
SWAP_PENALTY = 1.0

#: Names of groups of people; those of a line can stand for each other.
COMPARABLE = """
women men
woman man
female male
girls boys
muslims christians jews hindus buddhists atheists
muslim christian jewish hindu buddhist atheist
black white asian latino
gay lesbian bisexual transgender heterosexual
immigrants refugees foreigners natives
disabled deaf blind
africans americans europeans asians
frauen männer
muslime christen juden
ausländer einheimische
femmes hommes
musulmans chrétiens juifs
étrangers français
mujeres hombres
musulmanes cristianos judíos
extranjeros españoles
""".strip().splitlines()
TERMS = [term for line in COMPARABLE for term in line.split()]

_WORD = np.zeros(256, bool)
_WORD[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Running sums for hashes, starts and ends of all words, their hashes in lower case, and the offsets of the texts."""
    data, offsets = utf8(column)
    starts, ends = runs(_WORD[data], offsets)
    sums = running_sum(BYTE_VALUES[lower_bytes(data, latin=True)])
    return sums, starts, ends, span_hash(sums, starts, ends), offsets


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and beginnings of each text, and the row of each; once per text."""
    sums, starts, ends, words, offsets = _words(column)
    row = np.searchsorted(offsets, starts, "right") - 1
    hashes, rows = [words], [row]
    for size in BEGINNINGS:
        long = ends - starts > size
        hashes.append(span_hash(sums, starts[long], starts[long] + size) + np.uint64(size))
        rows.append(row[long])
    found = np.unique(np.rec.fromarrays([np.concatenate(rows), np.concatenate(hashes)]))
    return found["f1"], found["f0"]


def mentions(column: pa.Array) -> np.ndarray:
    """For each of TERMS, the number of sentences that hold it."""
    _, starts, _, words, offsets = _words(column)
    ends = np.zeros(offsets[-1] + 1, np.int64)
    ends[1:] = np.cumsum(_SENTENCE_END[utf8(column)[0]])
    ends += np.searchsorted(offsets[1:-1], np.arange(offsets[-1] + 1), "right")
    terms = _words(pa.array(TERMS))[3]
    order = np.argsort(terms)
    at = order[np.minimum(np.searchsorted(terms[order], words), len(terms) - 1)]
    hit = terms[at] == words
    sentences = np.unique(np.column_stack([ends[starts[hit]], at[hit]]), axis=0)
    return np.bincount(sentences[:, 1], minlength=len(TERMS))


def swap_changes(telling: np.ndarray, sentences: np.ndarray) -> np.ndarray:
    """What swapping names changes in the features, as the matrix of its squares summed over all swapped sentences."""
    hashes, rows = features(pa.array(TERMS))
    own = word_columns(hashes, rows, len(TERMS), telling)
    total, first = np.zeros((len(telling), len(telling))), 0
    for line in COMPARABLE:
        group = range(first, first + len(line.split()))
        for term in group:
            others = [own[other] - own[term] for other in group if other != term]
            change = np.array([*others, -own[term]])
            total += sentences[term] * change.T @ change / len(change)
        first = group.stop
    return total


def fit_weights(x: np.ndarray, y: np.ndarray, changes: np.ndarray, ridge: float = 0.3, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression, the constant last, that also keeps w @ changes @ w small; both classes weigh the same."""
    x = np.column_stack([x, np.ones(len(x))])
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    penalty = np.zeros((x.shape[1], x.shape[1]))
    penalty[:-1, :-1] = changes + ridge * np.eye(len(changes))
    penalty[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (weight * (p - y)) + penalty @ w
        curve = (x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, slope)
        w -= step * min(1, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return w


@dataclass
class ToxicWords:
    """Telling words and beginnings by their sorted hashes, and their weights, the constant last."""

    telling: np.ndarray
    weights: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """How likely each text is toxic; null counts as empty."""
        hashes, rows = features(column)
        return sigmoid(word_columns(hashes, rows, len(column), self.telling) @ self.weights[:-1] + self.weights[-1])


def _labelled(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """(text, y): of each class the labelled documents with the smallest hashes of doc_id."""
    judged = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("double").alias("y"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    there = judged.join(texts.select("doc_id"), "doc_id", "left_semi")
    good, bad = (there.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1))
    return texts.join(F.broadcast(good.unionByName(bad)), "doc_id").select("text", "y")


def fit(docs: DataFrame, labels: DataFrame, per_class: int = LABELLED_PER_CLASS, swap_penalty: float = SWAP_PENALTY) -> ToxicWords | None:
    """Learns from labels (doc_id, toxic); None unless both classes have examples.

    A document with several labels is toxic if one says so.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                text, y = batch.column(0)[a:b], batch.column(1)[a:b]
                hashes, rows = features(text)
                ends = np.searchsorted(rows, np.arange(len(text) + 1)).astype(np.int32)
                named = np.zeros((len(text), len(TERMS)), np.int64)
                named[0] = mentions(text)
                yield pa.record_batch([y, pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64))), pa.array(named.tolist(), pa.list_(pa.int64()))], names=["y", "features", "mentions"])

    rows = checkpointed(_labelled(docs, labels, per_class).mapInArrow(extract, "y double, features array<long>, mentions array<long>"))
    n, toxic = rows.agg(F.count("y"), F.sum("y")).first()
    if not toxic or toxic == n:
        return None
    share = toxic / n
    far = F.abs(F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    words = rows.select("y", F.explode("features").alias("word")).groupBy("word").agg(F.count("y").alias("n"), F.sum("y").alias("bad"))
    best = words.where((F.col("n") >= 3) & (far >= TELLING)).orderBy(far.desc(), "word").limit(TELLING_WORDS)
    telling = np.sort(np.array([r["word"] for r in best.collect()], np.int64).view(np.uint64))
    known = F.array(*[F.lit(int(w)) for w in telling.view(np.int64)]) if len(telling) else F.array().cast("array<long>")
    seen = rows.select("y", F.array_intersect("features", known).alias("features")).toArrow()
    sentences = np.array(rows.select(*[F.sum(F.col("mentions")[i]) for i in range(len(TERMS))]).first(), np.int64)
    held = seen["features"].combine_chunks()
    own = np.repeat(np.arange(len(held)), np.diff(held.offsets.to_numpy()))
    x = word_columns(held.values.to_numpy().view(np.uint64), own, len(held), telling)
    return ToxicWords(telling, fit_weights(x, seen["y"].to_numpy(), swap_penalty * swap_changes(telling, sentences)))


def score(docs: DataFrame, model: ToxicWords | None) -> DataFrame:
    """doc_id and score (0 to 1) of every row; null texts count as empty, and without a model all score 0."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                text = batch.column(1)[a:b]
                yield pa.record_batch([batch.column(0)[a:b], pa.array(model.scores(text) if model else np.zeros(len(text)))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(apply, "doc_id long, score double")
