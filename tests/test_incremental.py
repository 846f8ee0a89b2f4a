"""Merging slices of the log into stored tables gives the tables of the whole log."""

from __future__ import annotations

import tempfile
import threading
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimlens import build_history
from claimlens.plans.history import TABLES
from claimlens.plans.incremental import KEYS, HistoryStore, close_vanished, resume
from claimlens.sources.watch_log import WATCH_LOG_SCHEMA, read_watch_log

from tests.logs import LogBuilder, at


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_merging_slices_equals_full_build(spark, sf001):
    log = read_watch_log(spark, f"{sf001}/watch_log.parquet")
    full = build_history(log)
    want = {t: bag(full.table(t)) for t in TABLES}
    cuts = log.select(F.percentile_approx("observed_at", [0.3, 0.6, 0.85], 1000)).first()[0]
    store = HistoryStore(spark, tempfile.mkdtemp(prefix="claimlens-store-"), buckets=8)
    store.build(log.filter(F.col("observed_at") <= cuts[0]))
    bounds = list(cuts) + [None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = log.filter(F.col("observed_at") > lo)
        if hi is not None:
            part = part.filter(F.col("observed_at") <= hi)
        store.merge(part)
    got = {t: bag(store.table(t)) for t in TABLES}
    for t in TABLES:
        assert got[t] == want[t], t
    # replaying a slice changes nothing
    store.merge(log.filter(F.col("observed_at") > cuts[2]))
    assert bag(store.table("pod_mount")) == want["pod_mount"]
    assert bag(store.table("pvc")) == want["pvc"]


def test_closing_vanished_objects_writes_the_tables(spark, sf001):
    from claimlens.plans.jobs import cluster_listing

    log = read_watch_log(spark, f"{sf001}/watch_log.parquet")
    store = HistoryStore(spark, tempfile.mkdtemp(prefix="claimlens-store-"), buckets=4)
    store.build(log)
    listing = cluster_listing(spark, sf001)
    listed_at = listing.agg(F.max(F.unix_micros("listed_at"))).first()[0]
    before = {t: store.table(t).count() for t in ("pod", "pv", "pvc")}
    closed = close_vanished(store, listing, listed_at).collect()
    assert closed
    for r in closed:
        table = {"pods": "pod", "persistentvolumes": "pv", "persistentvolumeclaims": "pvc"}[r.kind]
        row = store.table(table).filter(F.col("uid") == r.uid).collect()
        assert len(row) == 1 and row[0].delete_time == r.delete_time
    assert {t: store.table(t).count() for t in ("pod", "pv", "pvc")} == before
    assert close_vanished(store, listing, listed_at).count() == 0


def test_later_events_do_not_open_a_closed_object_again(spark):
    log = LogBuilder()
    log.claim("ADDED", "c1", "x", 10)
    log.claim("ADDED", "c2", "y", 11)
    store = HistoryStore(spark, tempfile.mkdtemp(prefix="claimlens-store-"), buckets=4)
    store.build(log.frame(spark))
    nothing = spark.createDataFrame([], "kind string, uid string, listed_at timestamp")
    assert close_vanished(store, nothing, at(100)).count() == 2
    later = LogBuilder()
    later.rv = 200
    later.claim("MODIFIED", "c1", "x", 10, storage="2Gi", observed=110)
    later.claim("DELETED", "c2", "y", 11, deleted=90, observed=111)
    store.merge(later.frame(spark))
    times = dict(store.table("pvc").select("uid", F.unix_seconds("delete_time")).collect())
    assert times == {"c1": at(100).timestamp(), "c2": at(90).timestamp()}


def test_resuming_applies_only_newer_events(spark):
    log = _late_claim_log()
    rows = log.frame(spark)
    store = HistoryStore(spark, tempfile.mkdtemp(prefix="claimlens-store-"), buckets=4)
    store.build(spark.createDataFrame(log.rows[:4], WATCH_LOG_SCHEMA))
    saved = store.table("resource_version")
    kept = resume(store, rows, spark.createDataFrame(saved.collect(), saved.schema))
    assert sorted(r.uid for r in kept.collect()) == ["c2", "p2"]
    want = build_history(rows)
    for t in TABLES:
        assert bag(store.table(t)) == bag(want.table(t)), t


def _late_claim_log():
    """A pod that mounts a claim seen later, and another that goes before its claim appears."""
    log = LogBuilder()
    log.pod("ADDED", "p1", "one", 10, mounts=["x"])
    log.pod("ADDED", "p2", "two", 11, mounts=["y"])
    log.raw("pods", "broken {", 5)
    log.claim("ADDED", "c1", "x", 20)
    log.claim("ADDED", "c2", "y", 50)
    log.pod("DELETED", "p2", "two", 11, mounts=["y"], deleted=30)
    return log


def test_slices_that_touch_few_buckets(spark):
    log = _late_claim_log()
    want = build_history(log.frame(spark))
    root = tempfile.mkdtemp(prefix="claimlens-store-")
    store = HistoryStore(spark, root, buckets=16)
    for start, stop in ((0, 3), (3, 4), (4, 6)):
        store.merge(spark.createDataFrame(log.rows[start:stop], WATCH_LOG_SCHEMA))
        # opened again under another setting, the store keeps its buckets
        store = HistoryStore(spark, root, buckets=7)
    assert store.buckets == 16
    for t in TABLES:
        assert bag(store.table(t)) == bag(want.table(t)), t


@pytest.mark.parametrize("writes", [1, 9])
def test_a_merge_that_stops_half_way_changes_nothing(spark, monkeypatch, writes):
    rows = _late_claim_log().rows
    first, rest = (spark.createDataFrame(part, WATCH_LOG_SCHEMA) for part in (rows[:4], rows[3:]))
    root = tempfile.mkdtemp(prefix="claimlens-store-")
    write, done = HistoryStore._write, []

    def fail_late(self, name, *args):
        if len(done) == writes:
            raise OSError("no space left")
        done.append(name)
        write(self, name, *args)

    for log, whole in ((first, rows[:4]), (rest, rows)):
        store = HistoryStore(spark, root, buckets=4)
        before = {t: bag(store.table(t)) for t in TABLES}
        monkeypatch.setattr(HistoryStore, "_write", fail_late)
        done.clear()
        with pytest.raises(OSError):
            store.merge(log)
        monkeypatch.setattr(HistoryStore, "_write", write)
        for reader in (store, HistoryStore(spark, root)):
            assert {t: bag(reader.table(t)) for t in TABLES} == before
        store.merge(log)
        store.merge(log)
        want = build_history(spark.createDataFrame(whole, WATCH_LOG_SCHEMA))
        for t in TABLES:
            assert bag(store.table(t)) == bag(want.table(t)), t
        assert [r.json for r in store.read("quarantine").collect()] == ["broken {"]


def test_readers_keep_their_tables_until_they_refresh(spark):
    rows, root = _late_claim_log().rows, tempfile.mkdtemp(prefix="claimlens-store-")
    store = HistoryStore(spark, root, buckets=2)
    store.merge(spark.createDataFrame(rows[:3], WATCH_LOG_SCHEMA))
    reader = HistoryStore(spark, root)
    store.merge(spark.createDataFrame(rows[3:], WATCH_LOG_SCHEMA))
    assert reader.table("pvc").count() == 0 and reader.table("pod_mount").filter("pvc_uid is null").count() == 2
    reader.refresh()
    assert reader.table("pvc").count() == 2 and reader.table("pod_mount").filter("pvc_uid is null").count() == 0
    assert ["/pod_mount/" in " ".join(reader.outdated(keep)) for keep in (1, 2)] == [True, False]


def test_a_late_claim_reads_only_the_bucket_of_its_name(spark, monkeypatch):
    log = LogBuilder()
    for i in range(60):
        log.pod("ADDED", f"p{i}", f"pod {i}", 10 + i, mounts=[f"x{i}"])
    store = HistoryStore(spark, tempfile.mkdtemp(prefix="claimlens-store-"), buckets=16)
    store.build(log.frame(spark))
    late = LogBuilder()
    late.rv = 500
    late.claim("ADDED", "c7", "x7", 200)
    read, asked = HistoryStore.read, {}

    def note(self, name, buckets=None):
        asked.setdefault(name, set()).update(buckets if buckets is not None else range(16) if name in KEYS else ())
        return read(self, name, buckets)

    monkeypatch.setattr(HistoryStore, "read", note)
    store.merge(late.frame(spark))
    monkeypatch.setattr(HistoryStore, "read", read)
    assert {name: len(buckets) for name, buckets in asked.items() if buckets} == dict.fromkeys(
        ["keys", "claims_fold", "closures", "pvc", "mounts_by_claim_name", "claims_by_name", "requests", "pod_mount"], 1)
    assert store.table("pod_mount").filter("pvc_uid is not null").select("pod_uid", "pvc_uid").collect() == [("p7", "c7")]


def test_the_three_kinds_are_merged_side_by_side(spark, monkeypatch):
    """One after the other, dozens of small jobs keep most cores waiting."""
    rows = _late_claim_log().rows
    store = HistoryStore(spark, tempfile.mkdtemp(prefix="claimlens-store-"), buckets=2)
    store.build(spark.createDataFrame(rows[:4], WATCH_LOG_SCHEMA))
    fold, all_begun = HistoryStore._merge_fold, threading.Barrier(3, timeout=60)

    def wait_for_the_others(self, *args):
        all_begun.wait()
        return fold(self, *args)

    monkeypatch.setattr(HistoryStore, "_merge_fold", wait_for_the_others)
    store.merge(spark.createDataFrame(rows[4:], WATCH_LOG_SCHEMA))
    want = build_history(spark.createDataFrame(rows, WATCH_LOG_SCHEMA))
    for t in TABLES:
        assert bag(store.table(t)) == bag(want.table(t)), t
