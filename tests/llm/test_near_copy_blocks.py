"""Texts that are connected through others only aren't compared with each other."""

from __future__ import annotations

import numpy as np

from claimlens.llm import ngram_join


def test_rows_of_a_long_chain_are_not_copied_for_every_tile(spark, monkeypatch):
    # made-up words: each text shares one half with the text before it and one with the next
    parts = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(65)]
    rows = [(i, f"{parts[i]} {parts[i + 1]}") for i in range(64)]
    rows += [(100, rows[5][1] + " end"), (101, "start " + rows[60][1])]
    counts, solve = [], ngram_join._links_in_blocks

    def counted(incidences, percent):
        counts.append(incidences.count())
        return solve(incidences, percent)

    monkeypatch.setattr(ngram_join, "TILE", 8)
    monkeypatch.setattr(ngram_join, "_links_in_blocks", counted)
    found = ngram_join.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"), n=4, percent=85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i for i in range(64)} | {100: 5, 101: 60}
    assert 66 <= counts[0] <= 4 * 66


def test_blocks_are_dealt_to_all_tasks_however_few_rows_they_have(spark):
    rows = [(block, 10 * block + k, 3, [block, 100 + block, 200 + block]) for block in range(40) for k in range(2)]
    links = ngram_join._links_in_blocks(spark.createDataFrame(rows, "block long, id long, size long, grams array<long>"), 80)
    assert sorted(map(tuple, links.collect())) == [(10 * block + 1, 10 * block) for block in range(40)]
    assert links.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_common_and_rare_ngrams_of_a_tile_count_alike():
    # 40 sets of 50 n-grams: each is 41 common ones and nine that it shares with one or two others
    sets = [[*range(41), *(1000 + 100 * (i // 3) + k for k in range(7 - i % 3)), 5000 + i, 6000 + i, *(7000 + 10 * i + k for k in range(i % 3))] for i in range(40)]
    row, gram = np.repeat(np.arange(40), [len(s) for s in sets]), np.concatenate(sets)
    # listed twice, an n-gram counts once
    found = ngram_join.connected_in_tile(np.array([len(s) for s in sets], float), np.tile(row, 2), np.tile(gram, 2), 80)
    linked = [[100 * len({*a} & {*b}) >= 80 * len({*a} | {*b}) for b in sets] for a in sets]
    expected = list(range(40))
    for _ in sets:
        expected = [min(expected[k] for k in range(40) if linked[i][k]) for i in range(40)]
    assert 1 < len(set(expected)) < 40
    assert found.tolist() == expected
