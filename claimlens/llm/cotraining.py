"""A quality classifier that learns from two views of a document which teach each other.

One classifier sees the text: which signs it consists of, how often words repeat
and which telling words it holds. The other sees only the page's metadata: source, language and length.
Between rounds each of them goes through all unlabelled documents and labels those
it is sure about, and the other one learns from a bounded number of them too. Both
are calibrated on labelled documents kept aside, and their combination scores every
document.

A document is acceptable if it is labelled as good quality and not as toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.flat import BYTE_VALUES, checkpointed, lower_bytes, own_columns, running_sum, runs, slices, span_hash, utf8

#: The classifiers are fitted on at most so many labelled documents of each class,
LABELLED_PER_CLASS = 4000
#: and on at most so many of each class that the other one has labelled in a round.
TAUGHT_PER_CLASS = 1000
ROUNDS = 3
#: What a classifier has to be sure of to teach the other.
CONFIDENT = 0.97
#: How far from chance the use of a word has to be, in standard deviations, to be a telling word.
TELLING = 6.0

_WORD = np.zeros(256, bool)
_WORD[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Signs that are counted: each ASCII sign of its own; capitals, small letters, digits, other letters together.
_SIGN = np.arange(256)
for _n, _group in enumerate((range(65, 91), range(97, 123), range(48, 58), range(128, 256), [*range(9), *range(11, 32), 127])):
    _SIGN[list(_group)] = 256 + _n
_SIGN = np.unique(_SIGN, return_inverse=True)[1]
N_SIGNS = int(_SIGN.max()) + 1
#: A text's signs say little if it has few more than this.
FEW_SIGNS = 200


def text_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts for each text: its signs, then words, words like the one before, words like the one two before.

    Also all words' hashes in lower case, and the row of each.
    """
    data, offsets = utf8(column)
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(sizes)), sizes)
    signs = np.bincount(row * N_SIGNS + _SIGN[data], minlength=len(sizes) * N_SIGNS).reshape(len(sizes), N_SIGNS)
    lower = lower_bytes(data, latin=True)
    starts, ends = runs(_WORD[data], offsets)
    words, own = span_hash(running_sum(BYTE_VALUES[lower]), starts, ends), row[starts]
    again = [np.bincount(own[k:][(words[k:] == words[:-k]) & (own[k:] == own[:-k])], minlength=len(sizes)) for k in (1, 2)]
    return np.column_stack([signs, np.bincount(own, minlength=len(sizes)), *again]), words, own


def usual_shares(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean share of each count in a text's signs, and how much the shares vary."""
    shares = counts / np.maximum(counts[:, :N_SIGNS].sum(1), 1)[:, None]
    return shares.mean(0), shares.std(0) + 1e-4


def unusual(counts: np.ndarray, usual: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How far a text's shares are from the usual ones; short texts count as more usual."""
    sizes = counts[:, :N_SIGNS].sum(1)[:, None]
    return np.clip((counts - sizes * usual[0]) / (sizes + FEW_SIGNS) / usual[1], -10, 10)


def metadata_view(source: list, lang: list, sizes: np.ndarray, known: tuple[dict, dict]) -> np.ndarray:
    """One column for each known source and language, and the order of magnitude of the length."""
    sources, langs = known
    out = np.zeros((len(sizes), len(sources) + len(langs) + 2))
    for i, (s, x) in enumerate(zip(source, lang, strict=True)):
        if s in sources:
            out[i, sources[s]] = 1
        if x in langs:
            out[i, len(sources) + langs[x]] = 1
    out[:, -2] = np.log10(sizes + 1.0) / 5
    out[:, -1] = sizes == 0
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method; both classes weigh the same."""
    x = np.column_stack([x, np.ones(len(x))])
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    w, ridge = np.zeros(x.shape[1]), np.append(np.full(x.shape[1] - 1, penalty), 1e-6)
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (weight * (p - y)) + ridge * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(ridge + 1e-9)
        step = np.linalg.solve(curve, slope)
        w -= step * min(1, 10 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return w


def telling_words(words: list[np.ndarray], y: np.ndarray, least: float = TELLING, most: int = 1000) -> np.ndarray:
    """Sorted hashes of the words whose documents are of one class far more often than chance has it."""
    every, where = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]), return_inverse=True)
    good = np.repeat(y, [len(w) for w in words])
    total, accepted = np.bincount(where, minlength=len(every)), np.bincount(where, good, len(every))
    share = y.mean()
    far = np.abs(accepted - total * share) / np.sqrt(np.maximum(total * share * (1 - share), 1e-9))
    chosen = np.flatnonzero((far >= least) & (total >= 10))
    return np.sort(every[chosen[np.argsort(-far[chosen], kind="stable")[:most]]])


def word_columns(hashes: np.ndarray, rows: np.ndarray, n: int, telling: np.ndarray) -> np.ndarray:
    """Which of the telling words each row holds."""
    out = np.zeros((n, len(telling)))
    if len(telling) and len(hashes):
        at = np.minimum(np.searchsorted(telling, hashes), len(telling) - 1)
        hit = telling[at] == hashes
        out[rows[hit], at[hit]] = 1
    return out


@dataclass
class TwoViews:
    """Both classifiers and their combination; picklable, of bounded size."""

    usual: tuple[np.ndarray, np.ndarray]
    telling: np.ndarray
    text: np.ndarray
    known: tuple[dict, dict]
    metadata: np.ndarray
    combined: np.ndarray

    def scores(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Probability that a document is acceptable, from the columns of both views."""
        return sigmoid(np.column_stack([linear(text, self.text), linear(metadata, self.metadata), np.ones(len(text))]) @ self.combined)


def linear(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -15, 15)


def calibrated(view: np.ndarray, w: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Probability that documents are acceptable by one view alone."""
    return sigmoid(linear(view, w) * scale[0] + scale[1])


def _texts(docs: DataFrame) -> DataFrame:
    """The columns that the views read; missing ones are null."""
    column = lambda c, kind: F.col(c).cast(kind) if c in docs.columns else F.lit(None).cast(kind)
    return docs.select(column("doc_id", "long").alias("doc_id"), column("text", "string").alias("text"), column("source", "string").alias("source"), column("lang", "string").alias("lang"))


def _features(rows: DataFrame) -> pd.DataFrame:
    """What both views need of some documents, on the driver; of copies of a text, the one with the smallest doc_id."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                signs, hashes, row = text_view(part.column(1))
                words = [np.unique(hashes[row == i]).view(np.int64) for i in range(len(part))]
                sizes = pa.array(np.diff(utf8(part.column(1))[1]))
                yield pa.record_batch([part.column(0), *part.columns[2:], sizes, pa.array(signs.tolist(), pa.list_(pa.int64())), pa.array(words, pa.list_(pa.int64()))], names=["doc_id", "source", "lang", "y", "copy", "size", "signs", "words"])

    rows = rows.select("doc_id", "text", "source", "lang", "y", F.xxhash64("text").alias("copy"))
    seen = rows.mapInArrow(extract, "doc_id long, source string, lang string, y double, copy long, size long, signs array<long>, words array<long>").toArrow().to_pandas()
    return seen.sort_values("doc_id").drop_duplicates("copy").reset_index(drop=True)


def _teach(docs: DataFrame, judged: DataFrame, model: TwoViews, scales: list[np.ndarray], most: int) -> list[pd.DataFrame]:
    """Goes through all documents without a label; for each view, documents that it is sure about, with its labels as y."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, text, metadata in _views(batches, model):
            p = [calibrated(view, w, scale) for view, w, scale in zip((text, metadata), (model.text, model.metadata), scales, strict=True)]
            yield pa.record_batch([ids, *map(pa.array, p)], names=["doc_id", "by_text", "by_metadata"])

    sure = [F.abs(F.col(c) - 0.5) >= CONFIDENT - 0.5 for c in ("by_text", "by_metadata")]
    scored = _texts(docs).where("doc_id is not null").mapInArrow(judge, "doc_id long, by_text double, by_metadata double")
    # labelled documents go only now, since a join before would shuffle texts
    found = checkpointed(scored.where(sure[0] | sure[1]).join(judged.select("doc_id"), "doc_id", "left_anti"))
    taught = []
    for column, own in zip(("by_text", "by_metadata"), sure, strict=True):
        label = (F.col(column) > 0.5).cast("double").alias("y")
        classes = [found.where(own & (F.col(column) > 0.5 if good else F.col(column) <= 0.5)).select("doc_id", label).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for good in (True, False)]
        taught.append(_features(_texts(docs).join(F.broadcast(classes[0].unionByName(classes[1])), "doc_id")))
    return taught


def fit(docs: DataFrame, labels: DataFrame, per_class: int = LABELLED_PER_CLASS, taught_per_class: int = TAUGHT_PER_CLASS) -> TwoViews | None:
    """Learns from labels (doc_id, quality, toxic); None if there are no examples of one of the classes.

    Where there are more labelled documents, or more that a view is sure about, than
    a fit may take, those with the smallest hash of doc_id are taken. Copies of a text count once.
    """
    judged = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    judged = judged.select(F.col("doc_id").cast("long"), F.when(F.col("toxic") == 1, 0.0).when(F.col("quality").isNotNull(), F.col("quality").cast("double")).alias("y")).where("y is not null")
    there = docs.select(F.col("doc_id").cast("long")).where("doc_id is not null")
    here = judged.join(there, "doc_id", "left_semi")
    poor, good = (here.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1))
    chosen = poor.unionByName(good)
    seen = _features(_texts(docs).join(F.broadcast(chosen), "doc_id"))
    y = seen["y"].to_numpy(float)
    if min((y == 0).sum(), (y == 1).sum()) < 8:
        return None
    aside = np.arange(len(y)) % 4 == 0
    if min(len(np.unique(y[aside])), len(np.unique(y[~aside]))) < 2:
        # ids that alternate between the classes
        aside = np.isin(np.arange(len(y)), np.concatenate([np.flatnonzero(y == c)[::4] for c in (0, 1)]))
    telling = telling_words([w.view(np.uint64) for w in seen["words"]], y)
    usual = usual_shares(np.stack(seen["signs"]))
    known = tuple({v: i for i, v in enumerate(seen[c].value_counts().index[:200])} for c in ("source", "lang"))

    def columns(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        words = [w.view(np.uint64) for w in rows["words"]]
        place = np.repeat(np.arange(len(words)), [len(w) for w in words])
        text = np.column_stack([unusual(np.stack(rows["signs"]), usual), word_columns(np.concatenate(words), place, len(words), telling)])
        return text, metadata_view(rows["source"].tolist(), rows["lang"].tolist(), rows["size"].to_numpy(), known)

    views = columns(seen)
    lessons: list[list[tuple[np.ndarray, np.ndarray]]] = [[], []]
    for left in reversed(range(ROUNDS)):
        weights = [fit_logistic(np.concatenate([view[~aside], *(x for x, _ in own)]), np.concatenate([y[~aside], *(t for _, t in own)])) for view, own in zip(views, lessons, strict=True)]
        both = np.column_stack([linear(view[aside], w) for view, w in zip(views, weights, strict=True)])
        model = TwoViews(usual, telling, weights[0], known, weights[1], fit_logistic(both, y[aside], penalty=1.0))
        if left:
            scales = [fit_logistic(both[:, [k]], y[aside]) for k in (0, 1)]
            for k, rows in enumerate(_teach(docs, judged, model, scales, taught_per_class)):
                # what one view is sure about teaches the other; a new round's labels replace the last one's
                lessons[1 - k] = [(columns(rows)[1 - k], rows["y"].to_numpy(float))] if len(rows) else []
    return model


def _views(batches: Iterator[pa.RecordBatch], model: TwoViews) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids and the columns of both views, from batches of doc_id, text, source and lang."""
    for batch in batches:
        for a, b in slices(batch.column(1)):
            part = batch.slice(a, b - a)
            signs, hashes, row = text_view(part.column(1))
            text = np.column_stack([unusual(signs, model.usual), word_columns(hashes, row, len(part), model.telling)])
            yield part.column(0), text, metadata_view(part.column(2).to_pylist(), part.column(3).to_pylist(), np.diff(utf8(part.column(1))[1]), model.known)


def score(docs: DataFrame, model: TwoViews | None) -> DataFrame:
    """doc_id, quality (0 to 1) and accepted for every document.

    Null texts count as empty, unknown sources and languages as none. Without a
    model all documents are accepted, with a null score.
    """
    if model is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit(None).cast("double").alias("quality"), F.lit(True).alias("accepted"))
    schema = pa.schema([("doc_id", pa.int64()), ("quality", pa.float64()), ("accepted", pa.bool_())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, text, metadata in _views(batches, model):
            p = model.scores(text, metadata)
            yield pa.record_batch([ids, pa.array(p), pa.array(p >= 0.5)], schema=schema)

    return _texts(docs).mapInArrow(apply, "doc_id long, quality double, accepted boolean")


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, as they are; those without a doc_id stay."""
    rejected = score(docs, fit(docs, labels)).where("not accepted").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*own_columns(docs))
