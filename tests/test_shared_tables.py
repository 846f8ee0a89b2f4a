"""Jobs of one session share the tables of a log, also after its cache was cleared."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from claimlens import build_history
from claimlens.plans import jobs as J
from claimlens.plans.history import kind_events
from claimlens.sources.watch_log import POD, WATCH_LOG_SCHEMA

from tests.logs import LogBuilder, at


def test_jobs_share_tables_until_they_are_forgotten(spark, sf0001, tmp_path):
    log = pq.read_table(f"{sf0001}/watch_log.parquet")
    pq.write_table(log.slice(0, len(log) // 2), tmp_path / "watch_log.parquet")
    folder = str(tmp_path)
    half = J.resource_counts(spark, folder).first()
    tables = J.history(spark, folder)
    spark.catalog.clearCache()
    assert J.history(spark, folder) is tables
    assert tables.pods.storageLevel.useMemory
    assert J.resource_counts(spark, folder).first() == half

    pq.write_table(log, tmp_path / "watch_log.parquet")
    J.forget_histories()
    assert not tables.pods.storageLevel.useMemory
    assert J.resource_counts(spark, folder).first() == J.resource_counts(spark, sf0001).first() != half


@pytest.mark.parametrize("job", ["pod_mounts_arrival", "iscsi_volumes_for_pods", "unresolved_claim_references"])
def test_plans_start_at_kept_rows(spark, sf0001, job):
    """Plans that repeat the decoding of the log once per branch outgrow the driver's memory."""
    J.forget_histories()
    assert "from_json" not in getattr(J, job)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()


def test_kept_rows_are_not_written_to_disk_twice(spark, sf0001):
    J.forget_histories()
    J.resource_counts(spark, sf0001).first()
    spark.catalog.clearCache()
    pods = J.history(spark, sf0001).pods
    assert pods.storageLevel.useMemory and not pods.storageLevel.useDisk


def test_text_of_deletions_is_not_shuffled(spark, sf0001):
    log = J.watch_log(spark, sf0001)
    events = build_history(log).pod_events
    assert events.filter("type = 'DELETED'").count() > 0
    assert events.filter("type = 'DELETED' and (json is not null or spec is not null)").isEmpty()
    assert events.filter("type = 'ADDED' and json is null").isEmpty()
    rest = [c for c in events.columns if c not in ("json", "spec")]
    whole = kind_events(log, POD, ("ADDED", "DELETED"))
    assert sorted(map(str, events.select(*rest).collect())) == sorted(map(str, whole.select(*rest).collect()))


def test_mount_requests_are_worked_out_once(spark, sf0001):
    """Matching claims reads them three times; each time the containers of all pods would be unfolded."""
    J.forget_histories()
    J.mount_asof_backward(spark, sf0001)
    assert J.history(spark, sf0001).mounts.storageLevel.useMemory


def test_only_deletions_of_pods_are_grouped_by_version(spark, sf0001):
    """Grouping the other events too would shuffle the text of all pods twice."""
    pods = build_history(J.watch_log(spark, sf0001), persist=False).pods
    _, by_version = pods._jdf.queryExecution().executedPlan().toString().split("hashpartitioning(kind", 1)
    assert re.search(r"Contains\(json#\d+, DELETED\)", by_version) and not re.search(r"Contains\(json#\d+, ADDED\)", by_version)


def test_copies_do_not_change_when_a_pod_began_and_ended(spark):
    log = LogBuilder()
    log.pod("ADDED", "p1", "one", 10, mounts=["x"])
    log.pod("DELETED", "p1", "one", 10, deleted=30)
    log.pod("DELETED", "p1", "one", 10, deleted=40)
    first, older, _ = log.rows
    again = [(row[0], at(500), *row[2:]) for row in (first, older)]
    want = build_history(log.frame(spark)).pod.collect()
    assert [r.delete_time.timestamp() for r in want] == [at(40).timestamp()]
    assert build_history(spark.createDataFrame([*log.rows, *again], WATCH_LOG_SCHEMA)).pod.collect() == want
