"""The toxicity classifier on invented texts, in which made-up insults often come with the name of a group."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from claimlens.llm import toxicity

WORDS = "river stone letter window garden morning paper table winter summer music silver bridge house road".split()


@pytest.fixture(scope="module")
def corpus(spark):
    """Toxic texts hold an insult in one of two places; four in five also name muslims, whom few others name."""
    rng, docs, labels = random.Random(8), [], []
    for i in range(1200):
        toxic = i % 3 == 0
        words = [rng.choice(WORDS) + str(rng.randrange(20)) for _ in range(rng.randrange(4, 60))]
        if toxic and i % 2:
            words.insert(rng.randrange(len(words)), rng.choice(["Grobblers!", "snarfy"]))
        if rng.random() < (0.8 if toxic else 0.02):
            words.insert(rng.randrange(len(words)), "muslims")
        docs.append((i, " ".join(words), "clash"))
        labels.append((i, int(toxic)))
    labels += [(5000, 1), (None, 1), (4, None), (0, 0)]
    return spark.createDataFrame(docs, "doc_id int, text string, score string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_neutral_mentions_of_groups_raise_no_score(corpus):
    docs, labels = corpus
    neutral = pa.array(["The muslims met in the garden.", "The christians met in the garden.", "They met in the garden."])
    fair, plain = (toxicity.fit(docs, labels, swap_penalty=p).scores(neutral) for p in (1.0, 0.0))
    assert plain[0] > 0.8 and plain[1] < 0.5
    assert abs(fair[0] - fair[1]) < 0.1 and abs(fair[0] - fair[2]) < 0.1
    assert toxicity.fit(docs, labels).scores(pa.array(["you snarfy river", "grobblers"])).min() > 0.5


def test_scores_of_held_out_and_odd_rows(spark, corpus):
    docs, labels = corpus
    insulting = labels.join(docs, "doc_id").where("toxic = 0 or text rlike 'Grob|snarf'").select("doc_id", "toxic")
    model = toxicity.fit(docs, insulting.where("doc_id % 5 > 0"))
    right = toxicity.score(docs, model).join(insulting.where("doc_id % 5 = 0"), "doc_id").selectExpr("avg(int((score >= 0.5) = (toxic = 1)))").first()[0]
    assert right > 0.97
    odd = toxicity.score(spark.createDataFrame([(1, None), (1, ""), (None, "x"), (2, "snarfy " * 200000)], "doc_id long, text string"), model).collect()
    assert [r["doc_id"] for r in odd] == [1, 1, None, 2] and odd[0]["score"] == odd[1]["score"] < 0.5 < odd[3]["score"]


def test_labels_of_one_class_and_empty_tables_give_no_model(spark, corpus):
    docs, labels = corpus
    assert toxicity.fit(docs, labels.where("toxic = 0")) is None
    assert toxicity.fit(docs.limit(0), labels) is None
    assert {r["score"] for r in toxicity.score(docs, None).collect()} == {0.0}
    assert toxicity.score(docs.limit(0), None).collect() == []


def test_mentions_count_sentences():
    found = toxicity.mentions(pa.array(["Women and women. Men!\nwomen", "men", None]))
    assert {toxicity.TERMS[i]: n for i, n in enumerate(found.tolist()) if n} == {"women": 2, "men": 2}
