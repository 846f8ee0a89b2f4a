"""Each job against its reference SQL (DuckDB) on the shared test tables."""

from __future__ import annotations

import pytest

from claimlens.plans import history_sql as HS
from claimlens.plans import jobs as J
from claimlens.plans import reports_sql as RS
from claimlens.testing import bag_difference, duckdb_connection, duckdb_rows, spark_rows

HISTORY_CASES = [
    ("decode_events", J.decode_events, HS.DECODE_EVENTS_SQL),
    ("replay_dedup", J.replay_dedup, HS.REPLAY_DEDUP_SQL),
    ("pod_history", J.pod_history, HS.POD_HISTORY_SQL),
    ("volume_history", J.volume_history, HS.VOLUME_HISTORY_SQL),
    ("claim_history", J.claim_history, HS.CLAIM_HISTORY_SQL),
    ("pod_containers", J.pod_containers, HS.POD_CONTAINERS_SQL),
    ("nfs_backends", J.nfs_backends, HS.NFS_BACKENDS_SQL),
    ("iscsi_backends", J.iscsi_backends, HS.ISCSI_BACKENDS_SQL),
    ("mount_asof_backward", J.mount_asof_backward, HS.MOUNT_ASOF_BACKWARD_SQL),
    ("mount_asof_forward", J.mount_asof_forward, HS.MOUNT_ASOF_FORWARD_SQL),
    ("mount_unresolved", J.mount_unresolved, HS.MOUNT_UNRESOLVED_SQL),
    ("mount_purge", J.mount_purge, HS.MOUNT_PURGE_SQL),
    ("pod_mounts", J.pod_mounts, HS.POD_MOUNTS_SQL),
]

OPERATOR_CASES = [
    ("status_events", J.status_events, HS.STATUS_EVENTS_SQL),
    ("namespace_scope", J.namespace_scope, HS.NAMESPACE_SCOPE_SQL),
    ("route_events", J.route_events, HS.ROUTE_EVENTS_SQL),
    ("resume_after_version", J.resume_after_version, HS.RESUME_AFTER_VERSION_SQL),
    ("container_claim_mounts", J.container_claim_mounts_job, HS.CONTAINER_CLAIM_MOUNTS_SQL),
    ("volume_specs", J.volume_specs_job, HS.VOLUME_SPECS_SQL),
    ("claim_specs", J.claim_specs_job, HS.CLAIM_SPECS_SQL),
    ("pod_insert", J.pod_insert, HS.POD_INSERT_SQL),
    ("pod_close", J.pod_close, HS.POD_CLOSE_SQL),
    ("pv_insert", J.pv_insert, HS.PV_INSERT_SQL),
    ("pv_update", J.pv_update, HS.PV_UPDATE_SQL),
    ("pv_close", J.pv_close, HS.PV_CLOSE_SQL),
    ("pvc_upsert", J.pvc_upsert, HS.PVC_UPSERT_SQL),
    ("pvc_update", J.pvc_update, HS.PVC_UPDATE_SQL),
    ("pvc_bind", J.pvc_bind, HS.PVC_BIND_SQL),
    ("pvc_close", J.pvc_close, HS.PVC_CLOSE_SQL),
    ("cross_namespace_mounts", J.cross_namespace_mounts, HS.CROSS_NAMESPACE_MOUNTS_SQL),
    ("pod_mounts_by_namespace", J.pod_mounts_by_namespace, HS.POD_MOUNTS_BY_NAMESPACE_SQL),
    ("resource_versions", J.resource_versions, HS.RESOURCE_VERSIONS_SQL),
    ("relist_recovery", J.relist_recovery, HS.RELIST_RECOVERY_SQL),
    ("claim_spec_history", J.claim_spec_history, HS.CLAIM_SPEC_HISTORY_SQL),
    ("volume_spec_history", J.volume_spec_history, HS.VOLUME_SPEC_HISTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", OPERATOR_CASES, ids=[c[0] for c in OPERATOR_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_operators_match_sql(spark, data_root, folder, name, job, sql):
    _check(spark, f"{data_root}/{folder}", job, sql)


REPORT_CASES = [
    ("volumes_for_pods", J.volumes_for_pods, RS.VOLUMES_FOR_PODS_SQL),
    ("volumes_for_pods_running", J.volumes_for_pods_running, RS.VOLUMES_FOR_PODS_RUNNING_SQL),
    ("volumes_for_pods_stopped", J.volumes_for_pods_stopped, RS.VOLUMES_FOR_PODS_STOPPED_SQL),
    ("nfs_volumes_for_pods", J.nfs_volumes_for_pods, RS.NFS_VOLUMES_FOR_PODS_SQL),
    ("iscsi_volumes_for_pods", J.iscsi_volumes_for_pods, RS.ISCSI_VOLUMES_FOR_PODS_SQL),
    ("pods_for_released_volumes", J.pods_for_released_volumes, RS.PODS_FOR_RELEASED_VOLUMES_SQL),
    ("pods_per_volume", J.pods_per_volume, RS.PODS_PER_VOLUME_SQL),
    ("volumes_per_pod", J.volumes_per_pod, RS.VOLUMES_PER_POD_SQL),
    ("unused_claims", J.unused_claims, RS.UNUSED_CLAIMS_SQL),
    ("volumes_for_namespace", J.volumes_for_namespace, RS.VOLUMES_FOR_NAMESPACE_SQL),
    ("pv_durations", J.pv_durations, RS.PV_DURATIONS_SQL),
    ("resource_counts", J.resource_counts, RS.RESOURCE_COUNTS_SQL),
]


def _check(spark, folder, job, sql):
    con = duckdb_connection(folder)
    got = spark_rows(job(spark, folder))
    want = duckdb_rows(con, sql)
    assert sum(want.values()) > 0
    diff = bag_difference(got, want)
    assert not diff, diff


@pytest.mark.parametrize("name,job,sql", HISTORY_CASES, ids=[c[0] for c in HISTORY_CASES])
def test_history_tables_match_sql_on_odd_rows(spark, odd, name, job, sql):
    _check(spark, odd, job, sql)


@pytest.mark.parametrize("name,job,sql", HISTORY_CASES + REPORT_CASES, ids=[c[0] for c in HISTORY_CASES + REPORT_CASES])
def test_jobs_match_sql(spark, sf001, name, job, sql):
    _check(spark, sf001, job, sql)


def test_pv_durations_lists_live_volumes_first(spark, sf001):
    rows = J.pv_durations(spark, sf001).collect()
    deletes = [r.delete_time for r in rows]
    nulls = [d is None for d in deletes]
    assert nulls == sorted(nulls, reverse=True)
    present = [d for d in deletes if d is not None]
    assert present == sorted(present)


ARRIVAL_CASES = [
    ("pod_mounts_arrival", J.pod_mounts_arrival, HS.POD_MOUNTS_ARRIVAL_SQL),
    ("mount_backfill", J.mount_backfill, HS.MOUNT_BACKFILL_SQL),
    ("mount_mode_differences", J.mount_mode_differences, HS.MOUNT_MODE_DIFFERENCES_SQL),
]


@pytest.mark.parametrize("name,job,sql", ARRIVAL_CASES, ids=[c[0] for c in ARRIVAL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_arrival_mode_matches_sql(spark, data_root, folder, name, job, sql):
    _check(spark, f"{data_root}/{folder}", job, sql)


WHOLE_JOB_CASES = [
    ("watch_log_scan", J.watch_log_scan, HS.WATCH_LOG_SCAN_SQL),
    ("watch_log_stream", J.watch_log_stream, HS.WATCH_LOG_SCAN_SQL),
    ("history_tables", J.history_tables, HS.TABLE_COUNTS_SQL),
    ("incremental_history_merge", J.incremental_history_merge, HS.TABLE_COUNTS_SQL),
    ("stream_history", J.stream_history, HS.TABLE_COUNTS_SQL),
    ("stream_late_bind", J.stream_late_bind, HS.CLAIM_HISTORY_SQL),
    ("stream_mount_repair", J.stream_mount_repair, HS.POD_MOUNTS_SQL),
    ("stream_live_usage", J.stream_live_usage, RS.VOLUMES_FOR_PODS_RUNNING_SQL),
    ("stream_event_rate", J.stream_event_rate, HS.STREAM_EVENT_RATE_SQL),
    ("adhoc_sql", J.adhoc_sql, HS.RUNNING_POD_NODES_SQL),
]


@pytest.mark.parametrize("name,job,sql", WHOLE_JOB_CASES, ids=[c[0] for c in WHOLE_JOB_CASES])
def test_whole_jobs_match_sql(spark, sf001, name, job, sql):
    _check(spark, sf001, job, sql)
