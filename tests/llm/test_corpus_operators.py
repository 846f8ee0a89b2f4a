"""Corpus operators against plain versions of what they compute, on small invented texts."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from claimlens.llm import archive, cotraining, kdtree, language_id, license_scan, ngram_join, packing, secret_scan, spaced_seeds, suffix_dedup

VOCABULARY = "the of and river stone letter window garden morning paper table winter summer music silver bridge".split()


def _texts(n: int = 60) -> list[str | None]:
    """Invented texts with copies, near copies, shared passages, and odd rows: null, empty, one word, very long ones."""
    rng = random.Random(4)
    write = lambda k: " ".join(rng.choice(VOCABULARY) + rng.choice(["", "", "s", "x", "é"]) + str(rng.randrange(30)) for _ in range(k))
    shared, texts = write(25), [None, "", " \n ", "word", "aa " * 200, "ab" * 3000, write(4000)]
    for i in range(n):
        text = write(rng.randrange(3, 80))
        texts += [text] + [f"{write(5)} {shared} {write(5)}"] * (i % 7 == 0) + [text] * (i % 5 == 0) + [text + " more"] * (i % 3 == 0)
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"source {i % 3}", None, i) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row int").cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("hot", [4096, 2])
def test_repeats_are_removed_byte_for_byte(docs, texts, monkeypatch, hot):
    monkeypatch.setattr(suffix_dedup, "HOT_PIECES", hot)
    seen, expected = set(), {}
    for doc, text in sorted(texts.items()):
        raw = text.encode()
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(raw[i : i + 100])
        kept = bytes(b for b, g in zip(raw, gone, strict=False) if not g)
        expected[doc] = (len(raw), int(gone.sum()), int((gone[:-1] & ~np.append(False, gone[:-2])).sum()), hashlib.sha256(kept).hexdigest(), kept)
    found = {r[0]: tuple(r[1:5]) + (bytes(r[5]),) for r in suffix_dedup.remove_repeats(docs, 100).collect()}
    assert found == expected


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(1)
    for _ in range(200):
        raw = bytes(rng.choice(b"abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(1, 60)))
        assert suffix_dedup.suffix_array(np.frombuffer(raw, np.uint8), 100).tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_components_of_near_copies(docs, texts, n, percent):
    sets = {}
    for doc, text in texts.items():
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text.lower()) if w]
        sets[doc] = set(zip(*[words[k:] for k in range(n)], strict=False)) if len(words) >= n else {tuple(words)} if words else set()
    group = {doc: doc for doc in texts}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.jaccard_components(docs, n, percent).collect()}
    assert found == {d: (len(sets[d]), group[d]) for d in texts}


def test_large_groups_are_split_into_tiles(docs, monkeypatch):
    whole = {tuple(r) for r in ngram_join.jaccard_components(docs).collect()}
    monkeypatch.setattr(ngram_join, "TILE", 2)
    assert {tuple(r) for r in ngram_join.jaccard_components(docs).collect()} == whole


def test_packing_keeps_every_token_once(docs, texts, tokenizer):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer)
    rows = packing.pack_documents(docs, tokenizer, capacity=64).collect()
    lengths = {d: len(model.encode(t, add_special_tokens=False).ids) + 1 for d, t in texts.items()}
    for doc, n in lengths.items():
        own = sorted((r["piece"], r["start"], r["length"]) for r in rows if r["doc_id"] == doc)
        assert [p for p, _, _ in own] == list(range(-(-n // 64)))
        assert [s for _, s, _ in own] == [sum(x for _, _, x in own[:i]) for i in range(len(own))] and sum(x for _, _, x in own) == n
    bins = {}
    for r in rows:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in bins.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64
    assert len(bins) <= 1.03 * sum(lengths.values()) / 64 + 1


def test_word_cache_gives_the_tokenizers_ids(tokenizer):
    from tokenizers import Tokenizer

    rng, words, model = random.Random(2), packing.WordPieces(tokenizer), Tokenizer.from_file(tokenizer)
    end = "<|endoftext|>"
    texts = ["", "  a  b\n\n 's 're'sx 12ab é ", end, f"one  {end} two{end}{end}\n", f"{end}'s <|endoftext| >", "日本 12"] + ["".join(rng.choice("ab's tre vml d\n  '!1é") for _ in range(50)) for _ in range(300)]
    ids, counts = words.encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [model.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids[counts[:2].sum()] == model.token_to_id(end)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 5) / 2]) for i in range(400)] + [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 5), (None, [1.0] * 5), (1003, [float("inf")] * 5)]
    found = kdtree.top_k_inner_product(spark.createDataFrame(rows, "id long, vector array<double>"), "id % 50 = 0", k=5)
    whole = {i: np.floor(256 * np.array(v)) for i, v in rows[:400]}
    expected = set()
    for q in range(0, 400, 50):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, None, None), (3, "http://b.example/", "<p>é</p>"), (4, "x\r\ny", ""), (5, "u", "long " * 50000)]
    rows = {r["page_id"]: r for r in archive.archive_pages(spark, spark.createDataFrame(pages, "page_id long, url string, html string"), payloads=True).collect()}
    assert {i: (r["record_type"], r["refers_to"], r["payload_bytes"]) for i, r in rows.items()} == {1: ("response", None, 9), 2: ("response", None, 0), 3: ("revisit", 1, 9), 4: ("revisit", 2, 0), 5: ("response", None, 250000)}
    assert bytes(rows[5]["payload"]).decode() == pages[4][2] and rows[3]["payload"] is None


def test_benchmark_passages_with_replaced_words(spark):
    words = [f"w{i}" for i in range(40)]
    changed = [w if i % 6 else "other" for i, w in enumerate(words)]
    texts = [(1, "start " + " ".join(words).upper() + " end"), (2, "a b c " + " ".join(changed)), (3, " ".join(words[:10])), (4, None), (5, "")]
    benchmark = spark.createDataFrame([(7, " ".join(words)), (8, None), (9, "w1 w2")], "item_id long, text string")
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in spaced_seeds.benchmark_overlaps(docs, benchmark).collect()} == {(1, 7, 1), (2, 7, 3)}
    assert {r["doc_id"] for r in spaced_seeds.without_benchmark(docs, benchmark).collect()} == {3, 4, 5}


def test_parts_of_benchmark_passages_and_shifted_copies(spark):
    long, medium, short = ([f"{c}{i}" for i in range(n)] for c, n in (("l", 300), ("m", 40), ("s", 20)))
    other = [f"o{i}" for i in range(30)]
    texts = [other + long[50:250] + other, other + medium[:20] + ["new"] + medium[20:], medium[:20] + medium[21:] + other, other + short[:10] + ["new"] + short[10:], other + long[:12] + other, other + long[7:20] + other]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate((long, medium, short))], "item_id long, text string")
    found = {tuple(r)[:2]: (r["first_word"], r["n_words"], round(r["item_share"], 3)) for r in spaced_seeds.benchmark_overlaps(docs, benchmark).collect()}
    assert found == {(0, 0): (30, 200, 0.667), (1, 1): (30, 41, 1.0), (2, 1): (0, 39, 0.975), (3, 2): (30, 21, 1.0), (5, 0): (30, 13, 0.043)}
    assert [r["doc_id"] for r in spaced_seeds.without_benchmark(docs, benchmark).collect()] == [4]


def test_short_benchmark_items_and_scripts_without_spaces(spark):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in (5, 6, 7)}
    texts = [(n, ["a", *w[:k], "other", *w[k + 1 :], "b"]) for n, w in items.items() for k in range(n)]
    expected = {(i, n) for i, (n, _) in enumerate(texts)}
    unspaced = {20: "今天的天气非常好我们去公园", 21: "吾輩は猫である。名前はまだ無い", 22: "วันนี้อากาศดีมาก", 23: "𠀀𠀁𠀂𠀃𠀄𠀅"}
    rows = [(i, " ".join(t)) for i, (_, t) in enumerate(texts)] + [(100 + i, f"é{t}x，abc") for i, t in unspaced.items()] + [(200, "今天 été 한국어 문장")]
    benchmark = spark.createDataFrame([*((n, " ".join(w)) for n, w in items.items()), *unspaced.items()], "item_id long, text string")
    found = spaced_seeds.benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected | {(100 + i, i) for i in unspaced}
    assert {r["item_share"] for r in found if r["doc_id"] >= 100} == {1.0} and {r["first_word"] for r in found} == {1}


def test_secrets_by_ownership(spark):
    # made-up credentials
    own, copied = "q7Zk29xLmP0aa1", "EXAMPLEKEY12345"
    rows = [(1, f"é password = '{own}'", "a"), (2, f"token:{copied} password=short", "a"), (3, f"token:{copied}", "b"), (4, None, "b"), (5, "AKIA" + "Z" * 12 + " " + "0a" * 16, None)]
    rows += [(10 + i, f"manual {i} token:{copied}", f"reader {i}") for i in range(secret_scan.MOST_OWNERS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in secret_scan.scan_secrets(docs).collect()}
    assert found[1]["base_spans"] == "assign:2:28" and found[1]["n_live"] == 1 and found[2]["n_live"] == 0
    assert found[5]["base_spans"] == "access:0:16,hex:17:49" and found[4]["spans"] == ""
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[1] == "é password = '[SECRET]'" and masked[3] == rows[2][1] and masked[4] is None


def test_licence_notices(spark):
    rows = [(1, "All rights reserved. CC-BY"), (2, "under the GNU Lesser General Public License, version 2.1"), (3, "licensed under the MIT License"), (4, None), (5, "nothing here")]
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(found[1])[1:6] == (5, 2, 0, 3, "cc-by,reserved")
    assert found[2]["base_labels"] == "gpl" and "lgpl-2.1" in found[2]["labels"].split(",")
    assert found[3]["labels"] == "mit" and found[3]["base_labels"] == "" and found[4]["n_words"] == 0 and found[5]["score"] == 0


def test_only_wide_copying_makes_a_secret_an_example(spark):
    # made-up credentials
    shared, mirrored, manual = "q7Zk29xLmP0aa1", "ghp_" + "a1B2" * 10, "EXAMPLEKEY12345"
    rows = [(1, f"password={shared}", "a"), (2, f"other text, password={shared}", "b")]
    rows += [(10 + i, f"mirrored {mirrored}", f"mirror {i}") for i in range(20)]
    rows += [(100 + i, f"page {i} token:{manual}", "a") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in secret_scan.scan_secrets(docs).collect()}
    assert {found[i]["n_live"] for i in (1, 2)} == {1}
    assert {found[10 + i]["spans"] for i in range(20)} == {"github:9:53"}
    assert {found[100 + i]["n_live"] for i in range(200)} == {0}
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[1] == "password=[SECRET]" and masked[10] == "mirrored [SECRET]" and masked[100] == rows[22][1]


def _matches(pattern: str) -> list[str]:
    """All texts that a pattern of groups, choices, optional parts and character sets matches."""
    done, todo = set(), [re.sub(r"\(\?<= \)|\(\?= \)", "", pattern)]
    while todo:
        text = todo.pop()
        if m := re.search(r"\(\?:([^()]*)\)(\??)|\[(\w+)\](\??)|(\w| )\?", text):
            choices = m[1].split("|") if m[1] is not None else [*(m[3] or m[5])]
            inner = [x for c in choices for x in _matches(c)]
            todo += [text[: m.start()] + x + text[m.end() :] for x in inner + [""] * m[0].endswith("?")]
        else:
            done.add(text)
    return sorted(done)


def test_all_that_a_licence_rule_matches_holds_a_keyword(spark):
    keywords = {}
    for r in license_scan.rules(spark).collect():
        keywords.setdefault(r["pattern"], set()).add(r["keyword"])
    assert [(p, x) for p, own in keywords.items() for x in _matches(p) if not own & set(x.split())] == []
    # in these, a name stands without the licence's usual short form
    texts = {"the Expat License": "mit", "FreeBSD License": "bsd-2-clause", "Berkeley Software Distribution license": "bsd", "PSF License version 2": "python-2.0", "Internet Systems Consortium license": "isc"}
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["labels"] for r in found.orderBy("doc_id").collect()] == list(texts.values())


def test_every_way_to_name_each_licence_is_found(spark):
    texts = {}
    for label, _, name, address in license_scan.LICENSES:
        tag = label.replace("-", " ").replace(".", " ")
        grants = [f"this is distributed under the terms of the {x}" for x in _matches(name)]
        titles = [x if "licen" in x or label.startswith(("cc", "public")) else f"{x} license" for x in _matches(name)]
        for way, found in enumerate(([f"spdx license identifier {tag}"], grants, _matches(address), titles)):
            texts[label, way] = max(found, key=len)
    keys = list(texts)
    rows = [(i, f"So {texts[k]} ends") for i, k in enumerate(keys)]
    odd = {-1: ("This program is released under the GNU GPL version 2.", "gpl-2.0"), -2: ("in the public\ndomain", "public-domain"), -3: ("CC0 1.0 Universal", "cc0-1.0"), -4: ("https://www.eclipse.org/legal/epl-2.0", "epl-2.0")}
    rows += [(i, text) for i, (text, _) in odd.items()]
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(k, rows[i][1], found[i]["labels"]) for i, k in enumerate(keys) if k[0] not in found[i]["labels"].split(",")] == []
    assert {i: label for i, (_, label) in odd.items() if label not in found[i]["labels"].split(",") or found[i]["score"] < 0.8} == {}


def test_language_and_quality_on_held_out_rows(spark, data_root):
    from pyspark.sql import functions as F

    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 1
    names = language_id.identify_languages(docs, docs.where(~held_out), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    right = names.join(docs.where(held_out), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.98
    scored = cotraining.score(docs, cotraining.fit(docs, labels.where(~held_out)))
    judged = scored.drop("quality").join(labels.where(held_out), "doc_id").withColumn("good", (F.col("quality") == 1) & (F.col("toxic") == 0))
    assert judged.agg(F.avg((F.col("good") == F.col("accepted")).cast("double"))).first()[0] > 0.95


def test_empty_tables(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for found in (suffix_dedup.remove_repeats(docs), ngram_join.jaccard_components(docs), packing.pack_documents(docs, tokenizer), secret_scan.scan_secrets(docs), license_scan.scan_licenses(docs), cotraining.score(docs, cotraining.fit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))), archive.archive_pages(spark, spark.createDataFrame([], "page_id long, url string, html string")), kdtree.top_k_inner_product(spark.createDataFrame([], "id long, vector array<double>"), "id % 50 = 0"), spaced_seeds.benchmark_overlaps(docs, spark.createDataFrame([], "item_id long, text string"))):
        assert found.count() == 0
