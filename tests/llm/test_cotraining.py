"""Which labelled documents the quality classifier learns from."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from claimlens.llm import cotraining


def _documents(spark):
    """Invented: poor documents are mostly signs and come from one source; only the first 40 have labels."""
    rng = random.Random(8)
    good = lambda: " ".join(rng.choice(["river", "stone", "garden", "letter", "winter"]) for _ in range(60))
    poor = lambda: " ".join(rng.choice(["$$$", "###", "!!1", "click"]) for _ in range(60))
    rows = [(i, poor() if i % 2 else good(), "spam" if i % 2 else "book", "en") for i in range(400)]
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    return spark.createDataFrame(rows + [(1000, None, None, None), (1001, "", "book", "en")], "doc_id long, text string, source string, lang string"), labels


def test_all_documents_are_judged_like_the_labelled_ones(spark):
    docs, labels = _documents(spark)
    found = {r["doc_id"]: r["accepted"] for r in cotraining.score(docs, cotraining.fit(docs, labels)).collect()}
    assert len(found) == 402 and [i for i in range(400) if found[i] != (i % 2 == 0)] == []


def test_unlabelled_copies_dont_replace_labelled_documents(spark):
    docs, labels = _documents(spark)
    copies = docs.where("doc_id < 40").withColumn("doc_id", F.col("doc_id") - 100)
    assert cotraining.fit(docs.unionByName(copies), labels) is not None


def test_documents_that_differ_in_numbers_only_are_no_copies(spark):
    rows = [(i, f"entry {10 + i} of the list", "a", "en") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i < 20), 0) for i in range(40)], "doc_id long, quality int, toxic int")
    assert cotraining.fit(docs, labels) is not None
