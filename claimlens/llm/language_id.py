"""Language identification by unigram pieces, summed over every way to cut a word into pieces.

The vocabulary is a fixed public one. Each language has a probability for every
piece, learned by expectation-maximisation from words of labelled texts. A
word's probability in a language is the sum over all its segmentations, found
by a forward pass over its bytes; a text's is the product over its words.

Words and pieces may have any length. Where no piece of the vocabulary reaches
across a place in a word, all segmentations are cut there, so the parts on both
sides are summed on their own and multiplied; long runs of letters, as in scripts
without spaces, fall into many such parts. Probabilities are kept as logarithms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.flat import BYTE_VALUES, SpanCache, lower_bytes, running_sum, runs, slices, span_hash, utf8

#: Bytes of words that are segmented at a time; a longer word is taken alone.
BLOCK_BYTES = 1 << 17
#: Labelled texts of each language that the probabilities are learned from.
TEXTS_PER_LANGUAGE = 300
EM_ROUNDS = 3

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def letter_pieces(model_file: str) -> list[bytes]:
    """Lower-case pieces of letters in a sentencepiece vocabulary, a leading space for those that start words, and all single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {bytes([b]) for b in range(256)}
    for i in range(model.get_piece_size()):
        text = model.id_to_piece(i)
        if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)) and text.removeprefix("▁").isalpha() and text == text.lower():
            pieces.add(text.replace("▁", " ").encode())
    return sorted(pieces)


@dataclass
class Pieces:
    """All pieces found in some words that stand on end, each word after a space.

    `cuts` are the places that no piece reaches across, the borders of words among
    them; `words` says which of the parts between them is the first of each word.
    """

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    cuts: np.ndarray
    words: np.ndarray

    def sums(self, logs: np.ndarray, backward: bool = False) -> np.ndarray:
        """Log of the summed probability of all segmentations from the cut before each place up to it, or from it to the next cut.

        At a cut itself it is that of the whole part before it, or after it. `logs` has a row per piece found.
        """
        origin, goal = (self.end, self.start) if backward else (self.start, self.end)
        if backward:
            steps = self.cuts[np.searchsorted(self.cuts, goal, "right")] - goal
        else:
            steps = goal - self.cuts[np.searchsorted(self.cuts, goal) - 1]
        order = np.lexsort((goal, steps))
        origin, goal, steps, logs = origin[order], goal[order], steps[order], logs[order]
        inner = np.ones(self.cuts[-1] + 1, bool)
        inner[self.cuts] = False
        inner = inner[origin]
        out = np.zeros((self.cuts[-1] + 1, logs.shape[1]))
        first = np.flatnonzero(np.diff(goal, prepend=-1) | np.diff(steps, prepend=-1))
        for a, b in pairwise([*np.flatnonzero(np.diff(steps, prepend=-1)).tolist(), len(steps)]):
            ways = logs[a:b] + out[origin[a:b]] * inner[a:b, None]
            own = first[np.searchsorted(first, a) : np.searchsorted(first, b)]
            out[goal[own]] = np.logaddexp.reduceat(ways, own - a, axis=0)
        return out


class Segmenter:
    """Sums over the segmentations of many words at once, for a fixed vocabulary."""

    def __init__(self, pieces: list[bytes]):
        data = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.array([len(p) for p in pieces])
        ends = np.cumsum(sizes)
        hashes = span_hash(running_sum(BYTE_VALUES[data]), ends - sizes, ends)
        self.n_pieces, self.sizes = len(pieces), np.unique(sizes).tolist()
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], order
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def pieces_of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Pieces:
        """Every piece in the words at these places of `data`; there is one word at least."""
        lengths = ends - starts + 1
        borders = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(borders[-1])
        text = data[np.maximum(at + np.repeat(starts - 1 - borders[:-1], lengths), 0)]
        text[borders[:-1]] = 32
        room = np.repeat(borders[1:], lengths) - at
        sums, found = running_sum(BYTE_VALUES[text]), []
        for size in self.sizes:
            at = at[room[at] >= size]
            h = span_hash(sums, at, at + size)
            some = np.flatnonzero(self.maybe[h >> np.uint64(44)])
            near = np.minimum(np.searchsorted(self.hashes, h[some]), len(self.hashes) - 1)
            hit = self.hashes[near] == h[some]
            start = at[some[hit]]
            found.append((start, start + size, self.ids[near[hit]]))
        start, end, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        n = len(text) + 2
        across = np.cumsum(np.bincount(start + 1, minlength=n) - np.bincount(end, minlength=n))[:-1]
        cuts = np.flatnonzero(across == 0)
        return Pieces(start, end, piece, cuts, np.searchsorted(cuts, borders[:-1]))

    def log_chances(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, logs: np.ndarray) -> np.ndarray:
        """Log probability of each word, a column for each of `logs`."""
        found = self.pieces_of(data, starts, ends)
        return np.add.reduceat(found.sums(logs[found.piece])[found.cuts[1:]], found.words, axis=0)

    def expected(self, found: Pieces, logs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in `counts` copies of the words, over all segmentations; one language."""
        own = logs[found.piece]
        before, after = found.sums(own[:, None])[:, 0], found.sums(own[:, None], backward=True)[:, 0]
        part = np.searchsorted(found.cuts, found.start, "right") - 1
        whole = before[found.cuts[part + 1]]
        before[found.cuts] = after[found.cuts] = 0
        word = np.searchsorted(found.words, part, "right") - 1
        return np.bincount(found.piece, counts[word] * np.exp(before[found.start] + own + after[found.end] - whole), self.n_pieces)


def learn(labelled: dict[str, list[str]], segmenter: Segmenter, rounds: int = EM_ROUNDS) -> np.ndarray:
    """Logarithms of piece probabilities, a column for each language in order."""
    columns = []
    for texts in labelled.values():
        data, offsets = utf8(pa.array(texts, pa.string()))
        data = lower_bytes(data, latin=True)
        starts, ends = runs(_LETTER[data], offsets)
        logs = np.full(segmenter.n_pieces, -np.log(segmenter.n_pieces))
        if len(starts):
            _, first, counts = np.unique(span_hash(running_sum(BYTE_VALUES[data]), starts, ends), return_index=True, return_counts=True)
            found = segmenter.pieces_of(data, starts[first], ends[first])
            for _ in range(rounds):
                used = segmenter.expected(found, logs, counts) + 0.01
                logs = np.log(used / used.sum())
        columns.append(logs)
    return np.stack(columns, 1)


def predict(docs: DataFrame, languages: list[str], logs: np.ndarray, pieces: list[bytes]) -> DataFrame:
    """doc_id, lang_pred and score: the most likely language of each whole text, and its share among all languages.

    A null text or one without a letter gets `und` and score 0.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter, cache = Segmenter(pieces), SpanCache(len(languages), np.float64)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                data, offsets = utf8(part.column(1))
                lettered = np.diff(np.concatenate([[0], np.cumsum(_LETTER[data] & (data < 128))])[offsets]) > 0
                for i in np.flatnonzero(~lettered & (np.diff(offsets) > 0)):
                    lettered[i] = any(c.isalpha() for c in part.column(1)[int(i)].as_py())
                data = lower_bytes(data, latin=True)
                starts, ends = runs(_LETTER[data], offsets)

                def chance(which: np.ndarray) -> np.ndarray:
                    block = np.cumsum(ends[which] - starts[which] + 1) // BLOCK_BYTES
                    blocks = np.split(which, np.flatnonzero(np.diff(block)) + 1)
                    return np.concatenate([segmenter.log_chances(data, starts[x], ends[x], logs) for x in blocks])

                chances = cache.get(span_hash(running_sum(BYTE_VALUES[data]), starts, ends), chance)
                row = np.searchsorted(offsets, starts, "right") - 1
                total = np.stack([np.bincount(row, chances[:, k], len(part)) for k in range(len(languages))], 1)
                share = np.exp(total - total.max(1, keepdims=True))
                share = share.max(1) / share.sum(1)
                best = np.array(languages, object)[total.argmax(1)]
                yield pa.record_batch([part.column(0), pa.array(np.where(lettered, best, "und"), pa.string()), pa.array(np.where(lettered, share, 0.0))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, lang_pred string, score double")


def identify_languages(docs: DataFrame, labelled: DataFrame, model_file: str, texts_per_language: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """Learns from (doc_id, text, lang) rows with a text and a label, and predicts for all of `docs`.

    The rows with the smallest hash of doc_id are taken, at most
    `texts_per_language` of each language. Without any, every text is `und`.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.where("lang is not null and text is not null").select("doc_id", "lang").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= texts_per_language).drop("_n")
    rows = labelled.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text").collect()
    texts: dict[str, list[str]] = {}
    for r in sorted(rows):
        texts.setdefault(r["lang"], []).append(r["text"])
    if not texts:
        return docs.select(F.col("doc_id").cast("long"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    pieces = letter_pieces(model_file)
    return predict(docs, list(texts), learn(texts, Segmenter(pieces)), pieces)
