"""Plan shape of every batch job: JVM-side only, and no cartesian products."""

from __future__ import annotations

import inspect
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from claimlens import build_history
from claimlens.plans import jobs as J
from claimlens.sources.watch_log import read_capture_files

# Jobs that run streams or write stored tables are covered by their own tests.
SKIP = {
    "history_tables", "incremental_history_merge", "stream_history", "stream_late_bind", "stream_mount_repair",
    "stream_live_usage", "watch_log_stream", "stream_replay_dedup", "stream_event_rate", "history", "watch_log",
    "cluster_listing",
}
BATCH_JOBS = sorted(
    name for name, fn in inspect.getmembers(J, inspect.isfunction)
    if fn.__module__ == J.__name__ and not name.startswith("_") and name not in SKIP
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_stays_on_the_jvm_without_pairs(spark, sf0001, name):
    df = getattr(J, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name}: {op}"


@pytest.mark.parametrize("name", ["iscsi_volumes_for_pods", "unresolved_claim_references", "mount_mode_differences"])
def test_tables_that_grow_with_the_log_are_not_sent_through_the_driver(spark, sf0001, name):
    plan = getattr(J, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan


def test_a_change_type_written_with_escapes_counts(spark):
    # made-up capture line for the test
    line = (r'{"type":"\u0041DDED","object":{"kind":"Pod","metadata":{"uid":"p1","name":"web","namespace":"a",'
            '"resourceVersion":"1","creationTimestamp":"2024-01-01T00:00:00Z"},"spec":{"containers":[]}}}')
    log = spark.sql("select 'pods' kind, timestamp'2024-01-01 00:00:01' observed_at").withColumn("json", F.lit(line))
    assert [r.uid for r in build_history(log).pod.collect()] == ["p1"]


def test_read_raw_capture_files(spark):
    folder = tempfile.mkdtemp(prefix="claimlens-capture-")
    os.makedirs(f"{folder}/pods")
    # made-up capture lines for the test, one of them cut off
    lines = [
        '{"type":"ADDED","object":{"kind":"Pod","metadata":{"uid":"p1","name":"web","namespace":"a",'
        '"resourceVersion":"1","creationTimestamp":"2024-01-01T00:00:00Z"},"spec":{"containers":[]}}}',
        "",
        '{"type":"ADDED","object":{"kind":"Pod","metadata":{"uid":"p2"',
        '{"type":"DELETED","object":{"kind":"Pod","metadata":{"uid":"p1","name":"web","namespace":"a",'
        '"resourceVersion":"2","creationTimestamp":"2024-01-01T00:00:00Z","deletionTimestamp":"2024-01-01T00:00:09Z"}}}',
    ]
    with open(f"{folder}/pods/part-0.log", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    log = read_capture_files(spark, {"pods": f"{folder}/pods"})
    rows = log.collect()
    assert [r.json for r in rows] == lines and all(r.kind == "pods" and r.observed_at for r in rows)
    pod = build_history(log).pod.collect()
    assert len(pod) == 1 and pod[0].delete_time is not None
