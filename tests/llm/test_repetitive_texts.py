"""Benchmark passages in texts that repeat few words again and again."""

from __future__ import annotations

import random

from claimlens.llm import spaced_seeds
from claimlens.llm.spaced_seeds import MASKS, SIMILARITY, compare, seeds, word_hashes


def test_all_ways_to_lay_items_over_repetitive_texts_are_compared(spark):
    import pyarrow as pa

    rng = random.Random(3)
    write = lambda n, kinds: " ".join(rng.choice("abcdef"[:kinds]) for _ in range(n))
    items = [write(rng.randrange(8, 40), rng.randint(1, 6)) for _ in range(12)] + ["a b " * 10]
    texts = [write(rng.randrange(0, 90), rng.randint(1, 6)) for _ in range(40)] + [f"{write(9, 5)} {x} {write(9, 5)}" for x in items]
    expected = set()
    for d, text in enumerate(texts):
        words = word_hashes(pa.array([text]))[0]
        for i, text in enumerate(items):
            item = word_hashes(pa.array([text]))[0]
            hits = {a - b for m in MASKS for a, x in enumerate(seeds(words, m).tolist()) for b, y in enumerate(seeds(item, m).tolist()) if x == y}
            if hits and (found := compare(words, item, sorted(hits), SIMILARITY)):
                expected.add((d, i, *found))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert len(expected) > len(items)
    assert {tuple(r) for r in spaced_seeds.benchmark_overlaps(docs, benchmark).collect()} == expected


def test_hits_grow_with_the_words_of_a_repetitive_text():
    import numpy as np

    item, text = np.full(1000, 7, np.uint64), np.full(4000, 7, np.uint64)
    known = spaced_seeds.SeedPlaces(seeds(item, "11111"), np.arange(996))
    at, place = known.hits(seeds(text, "11111"), np.ones(3996, bool))
    assert len(at) == 996 + 3995 and len(set((at - place).tolist())) == len(at)
