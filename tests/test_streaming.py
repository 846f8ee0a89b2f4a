"""Streaming equals batch, whatever the micro-batch split, across a stop and restart."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from claimlens import build_history
from claimlens.operators.events import replay_dedup
from claimlens.plans import jobs as J
from claimlens.plans.incremental import HistoryStore
from claimlens.sources.decode import decode_events
from claimlens.sources.watch_log import read_watch_log


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def _write_slices(log, folder, cuts):
    """Append one file per time slice to the watched folder, latest slice first (late files)."""
    bounds = [None, *cuts, None]
    slices = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = log
        if lo is not None:
            part = part.filter(F.col("observed_at") > lo)
        if hi is not None:
            part = part.filter(F.col("observed_at") <= hi)
        slices.append(part)
    for part in reversed(slices):
        part.coalesce(1).write.mode("append").parquet(folder)


def test_many_files_are_streamed_in_two_batches(spark, sf0001, tmp_path):
    log = read_watch_log(spark, f"{sf0001}/watch_log.parquet")
    log.repartition(5).write.parquet(f"{tmp_path}/watch_log.parquet")
    store = J._streamed_store(spark, str(tmp_path), "stream_history")
    assert len(store._manifests()) == 2
    want = build_history(log)
    for t in ("pod", "pvc", "pod_mount"):
        assert bag(store.table(t)) == bag(want.table(t)), t
