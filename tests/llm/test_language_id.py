"""Sums over segmentations against listing them all, and texts that hold little to go by."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest

from claimlens.llm.language_id import Segmenter, identify_languages


def _segmentations(word: bytes, pieces: list[bytes]) -> list[list[int]]:
    if not word:
        return [[]]
    return [[i, *rest] for i, p in enumerate(pieces) if word.startswith(p) for rest in _segmentations(word[len(p) :], pieces)]


def test_forward_sums_equal_those_over_all_listed_segmentations():
    rng = random.Random(5)
    pieces = [b" ", b"a", b"b", b"c", b" a", b" ab", b"ab", b"bab", b"abcabca", b"cc"]
    segmenter, logs = Segmenter(pieces), np.log(np.random.default_rng(2).uniform(0.01, 0.3, (len(pieces), 2)))
    words = [bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 12))) for _ in range(60)]
    ends = np.cumsum([len(w) for w in words])
    place = np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends
    ways = [_segmentations(b" " + w, pieces) for w in words]
    chance = [[sum(math.exp(logs[x, k].sum()) for x in own) for k in (0, 1)] for own in ways]
    assert np.allclose(np.exp(segmenter.log_chances(*place, logs)), chance)
    counts, used = np.arange(1, 61), np.zeros(len(pieces))
    for own, n, total in zip(ways, counts, chance, strict=True):
        for x in own:
            np.add.at(used, x, n * math.exp(logs[x, 0].sum()) / total[0])
    assert np.allclose(segmenter.expected(segmenter.pieces_of(*place), logs[:, 0], counts), used)


def test_a_long_word_is_summed_as_a_whole():
    segmenter = Segmenter([b" ", b"a", b"aa"])
    n, logs = 5000, np.log([[1.0], [0.5], [0.25]])
    ways = [1, 1]
    for _ in range(n - 1):
        ways.append(ways[-1] + ways[-2])
    found = segmenter.log_chances(np.full(n, 97, np.uint8), np.array([0]), np.array([n]), logs)
    assert found[0, 0] == pytest.approx(math.log(ways[n]) + n * math.log(0.5))


def test_texts_without_letters_and_tables_without_rows(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    english, german = "the house and the garden of the old man", "das Haus und der Garten für den alten Mann"
    labelled = spark.createDataFrame([(1, english, "en"), (2, german, "de"), (3, None, "de"), (4, "text", None), (5, "", "fr")], "doc_id long, text string, lang string")
    texts = [None, "", " 12 -- ", "“…”", "the garden", "der Garten für", "garten" * 3000, "今天的天气非常好" * 500]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs, labelled, model).collect()}
    assert [found[i] for i in range(4)] == [("und", 0.0)] * 4
    assert [found[i][0] for i in (4, 5)] == ["en", "de"] and all(0 < found[i][1] <= 1 for i in range(4, 8))
    assert identify_languages(docs.limit(0), labelled, model).count() == 0
    assert {r["lang_pred"] for r in identify_languages(docs, labelled.limit(0), model).collect()} == {"und"}
