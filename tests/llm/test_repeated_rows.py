"""Repeated rows and rows without a doc_id keep their text, and only credentials are masked."""

from __future__ import annotations

import hashlib

from claimlens.llm import secret_scan, suffix_dedup


def test_repeated_rows_keep_their_text(spark):
    text, other = " ".join(f"word{i}" for i in range(80)), " ".join(f"other{i}" for i in range(80))
    rows = [(1, text), (1, text), (2, text), (3, other), (3, "a short text"), (4, None), (4, None), (None, text)]
    found = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 100, keep_text=False).collect()
    digest = lambda kept: hashlib.sha256(kept.encode()).hexdigest()
    n = len(text)
    assert sorted(tuple(r) for r in found) == [(1, n, 0, 0, digest(text)), (2, n, n, 1, digest("")), (3, 12, 0, 0, digest("a short text")), (4, 0, 0, 0, digest(""))]


def test_only_the_credential_itself_is_masked(spark):
    # made-up credentials
    key = "0123456789abcdef" * 2
    texts = [
        (1, "Set token: document here. The document and all documents stay."),
        (None, "é password = 'q7Zk29xLmP0aa1'; q7Zk29xLmP0aa1"),
        (2, f"https://user:hunter22@host.example/ secret={key}"), (2, f"https://user:hunter22@host.example/ secret={key}"),
        (3, f"{key}zz AKIA{'Q7' * 8}"), (4, None), (5, "nothing"),
    ]
    docs = spark.createDataFrame([(i, t, "s", None if t is None else len(t), 1) for i, t in texts], "doc_id long, text string, source string, n_chars int, live int")
    masked = secret_scan.mask_secrets(docs)
    assert masked.schema == docs.schema
    found = sorted((tuple(r)[:4] for r in masked.collect()), key=lambda r: (r[0] or 0))
    expected = [
        (None, "é password = '[SECRET]'; q7Zk29xLmP0aa1"), (1, "Set token: [SECRET] here. The document and all documents stay."),
        *[(2, "https://user:[SECRET]@host.example/ secret=[SECRET]")] * 2, (3, "[SECRET]zz [SECRET]"), (4, None), (5, "nothing"),
    ]
    assert found == [(i, t, "s", None if t is None else len(t)) for i, t in expected]
