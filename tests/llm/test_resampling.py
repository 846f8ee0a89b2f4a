"""Importance resampling against a plain version, on small invented texts."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from claimlens.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [
    None, "", " \n\n ", "one", "Same line here\nsame LINE, here\n\nother é1 line\n", "a\nb\nc\r\nd", "x " * 60 + "\n" + "x " * 60,
    *(f"the river {i} meets the sea\nand stone {i % 3} stays\nsame line here" for i in range(40)),
    *("the letter is in the garden of the house " * k for k in range(2, 9)),
]


def _features(text: str | None, buckets: int) -> tuple[int, list[int]]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = WORD.findall(lower)
    return len(words), [crc32(f.encode()) % buckets for f in words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]]


def test_segments_give_the_counts_of_whole_texts(spark):
    counts = Counter(b for t in TEXTS for b in _features(t, 500)[1])
    found = resampling.bucket_counts(spark.createDataFrame([(t,) for t in TEXTS], "text string"), 500)
    assert {b: n for b, n in enumerate(found.tolist()) if n} == counts
    rows = resampling.segments(spark.createDataFrame([("A b\n\nc d",), ("c D!\na b",), ("a  b",)], "text string")).collect()
    assert {(bytes(r["segment"]), r["crosses"], r["n"]) for r in rows} == {(b"a b", False, 3), (b"c d", False, 2), (b"b c", True, 1), (b"d a", True, 1)}


def test_draw_equals_plain_version(spark):
    target = ["The letter is in the garden", None, "river"]
    rows = [*enumerate(TEXTS), (None, TEXTS[-1]), (3, TEXTS[3])]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id int, text string, score string")
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, least_words=10, buckets=500)
    s, t = (Counter(b for x in texts for b in _features(x, 500)[1]) for texts in ([x for _, x in rows], target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
    expected, drawn = [], []
    for i, text in rows:
        n, own = _features(text, 500)
        weight = sum(gain[b] for b in own) // max(len(own), 1)
        chance = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log(chance)))
        expected.append([i, len(own), weight, score, None])
        if n >= 10 and score is not None:
            drawn.append(expected[-1])
    for rank, row in enumerate(sorted(drawn, key=lambda r: (-r[3], r[0]))[: 30 * len(drawn) // 100], 1):
        row[4] = rank
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).collect() == []
    assert [tuple(r)[:3] for r in resampling.resample(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), none).collect()] == [(1, 3, -693)]
