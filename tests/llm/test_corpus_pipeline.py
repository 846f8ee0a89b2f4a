"""The corpus pipeline on small invented tables with odd rows and extra columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, accepted string, _values int, `a.b` int, row int"
LABELS, BENCHMARK = "doc_id long, quality int, toxic int", "item_id long, text string"
PASSAGE = " ".join(f"question{i}" for i in range(20))


def _prose(rng: random.Random, n: int = 60) -> str:
    return " ".join(rng.choice("the of and river stone letter window garden morning paper table winter".split()) + ("." if i % 9 == 8 else "") for i in range(n))


def _rows() -> list[tuple]:
    """Good documents 0 to 39, poor ones 100 to 139, then one for each later stage and some odd ones; all made up for the test."""
    rng = random.Random(3)
    good = [_prose(rng) for _ in range(40)]
    poor = [" ".join(f"$$$ {rng.randrange(10**6)} !!! click" for _ in range(rng.randrange(10, 30))) for _ in range(40)]
    texts = [*enumerate(good), (2, good[2]), *enumerate(poor, 100)]
    texts += [(200, good[0]), (201, good[1] + " more"), (202, f"{_prose(rng)} {PASSAGE} {_prose(rng)}"), (203, f"{_prose(rng)} password = 'q7Zk29xLmP0aa1'"), (204, None), (205, ""), (None, _prose(rng))]
    return [(i, t, None if i is None else "en", None if i in (None, 7) else "books", None if t is None else len(t), None, 1, 2, 3) for i, t in texts]


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "shared_folder", lambda _: str(tmp_path / "stages"))

    def write(documents: list, labels: list, benchmark: list) -> str:
        for name, rows, schema in (("documents", documents, DOCUMENTS), ("labels", labels, LABELS), ("benchmark", benchmark, BENCHMARK)):
            spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def test_each_stage_drops_what_it_should_and_keeps_the_rest(spark, folder):
    labels = [(i, 1, 0) for i in range(30)] + [(i, 0, 0) for i in range(100, 130)] + [(5, None, None), (None, 1, 0)]
    pieces = corpus_pipeline.run(spark, folder(_rows(), labels, [(1, PASSAGE), (2, None)])).collect()
    kept = sorted(r["doc_id"] for r in pieces if r["doc_id"] is not None and r["doc_id"] not in (204, 205))
    assert kept == [*range(40), 203]
    assert sum(r["doc_id"] is None for r in pieces) == 1


def test_stages_return_the_columns_of_the_documents(spark, folder):
    data_dir = folder(_rows(), [], [(1, PASSAGE)])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, data_dir)
        assert found.schema == docs.schema
        kept[name] = {(r["doc_id"], r["text"]) for r in found.collect()}
    whole = {(r["doc_id"], r["text"]) for r in docs.collect()}
    # without labels nothing can be learned, so every document stays
    assert kept["quality classifier"] == whole
    assert {i for i, _ in whole - kept["near duplicates"]} == {200, 201}
    assert {i for i, _ in whole - kept["benchmark decontamination"]} == {202}
    assert {i for i, _ in whole - kept["secret masking"]} == {203}


def test_empty_tables_give_no_pieces(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [], [])).count() == 0
