"""Periodic runs against a search over all periods, on random words."""

from __future__ import annotations

import random

import pytest

from claimlens.llm import periodic_runs


def _plain(words: list[str], least: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(least, 2 * period):
                found.setdefault((start, i + period), period)
            i += i == start
    return sorted((start, period, end - start) for (start, end), period in found.items())


def _texts(rng: random.Random, n: int) -> list[list[str]]:
    texts = []
    for _ in range(n):
        size, kinds = rng.choice([0, 1, 5, 20, 60, 200]), rng.choice([1, 2, 3, 4, 30])
        words = [f"w{rng.randrange(kinds)}" for _ in range(size)]
        if size and rng.random() < 0.5:
            start, period = rng.randrange(size), rng.randint(1, size)
            words = [w if i < start else words[start + (i - start) % min(period, size - start)] for i, w in enumerate(words)]
        texts.append(words)
    return texts


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_equal_plain_search(spark, least):
    texts = _texts(random.Random(least), 400)
    rows = [(i, " \t\n".join(w), "clash") for i, w in enumerate(texts)]
    found = {r["doc_id"]: r for r in periodic_runs.find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"), least).collect()}
    for i, words in enumerate(texts):
        runs = _plain(words, least)
        assert [(r["start"], r["period"], r["length"]) for r in found[i]["runs"]] == runs
        again = {k for start, period, length in runs for k in range(start + period, start + length)}
        assert found[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in again)
        assert found[i]["n_words"] == len(words)


def test_odd_rows_and_long_texts(spark):
    passage = " ".join(f"é{i}" for i in range(3000))
    rows = [(1, None), (1, None), (None, "a " * 12), (2, "a b " * 11), (3, f"{passage} {passage} {passage} end"), (4, "x y " * 50000)]
    found = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs.find_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert found == [
        (1, 0, [], ""), (1, 0, [], ""), (None, 12, [(0, 12, 1)], "a"), (2, 11, [], " ".join(["a b"] * 11)),
        (3, 9001, [(0, 9000, 3000)], f"{passage} end"), (4, 100000, [(0, 100000, 2)], "x y"),
    ]
    assert periodic_runs.find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
