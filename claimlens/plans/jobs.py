"""Ready-to-run jobs: each takes a SparkSession and a data folder and returns a DataFrame.

The folder holds the captured ``watch_log`` (and, for some jobs,
``cluster_listing`` and ``saved_versions``) as Parquet tables. Every job
builds what it needs from the whole log; nothing is sampled or capped.
Parameterised analytics use their documented defaults here: "as of" is the
end of the capture (the latest arrival time in the log).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import events as E
from claimlens.operators import lifecycle as L
from claimlens.operators import mounts as M
from claimlens.operators.flatten import claim_specs, container_claim_mounts, volume_specs
from claimlens.operators.sweeps import lit_ts, materialize
from claimlens.plans import analytics as A
from claimlens.plans import incremental as I
from claimlens.plans import quality as Q
from claimlens.plans import reports as R
from claimlens.plans.history import HistoryTables, build_history, kind_events
from claimlens.sources import decode as D
from claimlens.sources import store as S
from claimlens.streaming import history as SH
from claimlens.sources.watch_log import (
    WATCH_LOG_SCHEMA,
    PV,
    PVC,
    read_cluster_listing,
    read_saved_versions,
    read_watch_log,
    table_path,
)


def watch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_watch_log(spark, table_path(data_dir, "watch_log"))


#: Tables in use, by session, folder and scope.
_histories: dict[tuple[SparkSession, str, str], HistoryTables] = {}


def history(spark: SparkSession, data_dir: str, scope: str = "name") -> HistoryTables:
    """The tables of the folder's log, shared by all jobs of the session.

    They show the log as it was when the first job read it, until
    :func:`forget_histories` is called. Planning them takes longer than most reports.
    """
    key = (spark, data_dir, scope)
    if key not in _histories:
        _histories[key] = build_history(watch_log(spark, data_dir), scope=scope)
    _histories[key].keep_again()
    return _histories[key]


def forget_histories() -> None:
    """Release what the jobs share; the next job reads its log anew."""
    while _histories:
        _, tables = _histories.popitem()
        tables.release()


def end_of_capture(log: DataFrame) -> int:
    """Latest arrival time in the log (epoch microseconds): the default "as of" of the analytics."""
    return log.agg(F.max(F.unix_micros("observed_at")).alias("m")).first()["m"]


# ---- sources -----------------------------------------------------------------------


def watch_log_scan(spark, data_dir):
    return watch_log(spark, data_dir)


def decode_events(spark, data_dir):
    return D.decode_events(watch_log(spark, data_dir))


def status_events(spark, data_dir):
    return D.status_events(watch_log(spark, data_dir))


# ---- event operators ------------------------------------------------------------------


def replay_dedup(spark, data_dir):
    return E.replay_dedup(D.decode_events(watch_log(spark, data_dir)))


def namespace_scope(spark, data_dir, ns: str = "default"):
    return E.namespace_scope(D.decode_events(watch_log(spark, data_dir)), ns)


def route_events(spark, data_dir):
    return E.route_events(D.decode_with_spec(watch_log(spark, data_dir)))


def resume_after_version(spark, data_dir, initialize: bool = False):
    """The events that a restart applies; they are also folded into the stored tables.

    The tables that the previous run left are those of the events up to the
    saved resume points.
    """
    saved = read_saved_versions(spark, table_path(data_dir, "saved_versions"))
    log = watch_log(spark, data_dir)
    store = I.HistoryStore(spark, I.store_root(spark, data_dir, "resume_after_version"))
    if not store.published:
        store.build(E.applied_before(D.decode_events(log), saved).select(*log.columns))
    return I.resume(store, log, saved, initialize)


# ---- flattening and dimensions ----------------------------------------------------------


def pod_containers(spark, data_dir):
    return history(spark, data_dir).container


def container_claim_mounts_job(spark, data_dir):
    h = history(spark, data_dir)
    first = h.pods.filter(F.col("add_seq").isNotNull()).select("uid", F.col("ins.spec").alias("spec"))
    return container_claim_mounts(first)


def volume_specs_job(spark, data_dir):
    return volume_specs(kind_events(watch_log(spark, data_dir), PV))


def claim_specs_job(spark, data_dir):
    return claim_specs(kind_events(watch_log(spark, data_dir), PVC))


def nfs_backends(spark, data_dir):
    return history(spark, data_dir).nfs


def iscsi_backends(spark, data_dir):
    return history(spark, data_dir).iscsi


def resource_versions(spark, data_dir):
    return history(spark, data_dir).resource_version


# ---- folds ----------------------------------------------------------------------------------


def pod_insert(spark, data_dir):
    return L.pod_insert(history(spark, data_dir).pods)


def pod_close(spark, data_dir):
    return L.pod_close(history(spark, data_dir).pods)


def pod_history(spark, data_dir):
    return history(spark, data_dir).pod


def pv_insert(spark, data_dir):
    return L.pv_insert(history(spark, data_dir).pvs)


def pv_update(spark, data_dir):
    return L.pv_update(history(spark, data_dir).pvs)


def pv_close(spark, data_dir):
    return L.pv_close(history(spark, data_dir).pvs)


def volume_history(spark, data_dir):
    return history(spark, data_dir).pv


def pvc_upsert(spark, data_dir):
    return L.pvc_upsert(history(spark, data_dir).claims)


def pvc_update(spark, data_dir):
    return L.pvc_update(history(spark, data_dir).claims)


def pvc_bind(spark, data_dir):
    return L.pvc_bind(history(spark, data_dir).claims)


def pvc_close(spark, data_dir):
    return L.pvc_close(history(spark, data_dir).claims)


def claim_history(spark, data_dir):
    return history(spark, data_dir).pvc


# ---- mounts ------------------------------------------------------------------------------


def mount_asof_backward(spark, data_dir):
    return M.step_rows(history(spark, data_dir).resolved, "backward")


def mount_asof_forward(spark, data_dir):
    return M.step_rows(history(spark, data_dir).resolved, "forward")


def mount_unresolved(spark, data_dir):
    return M.step_rows(history(spark, data_dir).resolved, "unresolved")


def mount_purge(spark, data_dir):
    return M.mount_purge(history(spark, data_dir).resolved)


def pod_mounts(spark, data_dir):
    return history(spark, data_dir).pod_mount


def pod_mounts_by_namespace(spark, data_dir):
    return history(spark, data_dir, scope="namespace").pod_mount


def pod_mounts_arrival(spark, data_dir):
    return history(spark, data_dir).pod_mount_arrival


def mount_backfill(spark, data_dir):
    from claimlens.operators import arrival as AR

    h = history(spark, data_dir)
    positions = materialize(AR.per_uid_positions(AR.log_positions(h.pods, h.claims)))
    req = AR.arrival_requests(h.mounts, positions)
    return AR.mount_backfill(req, AR.arrival_claims(h.pvc, positions)).select("pod_uid", "pvc_name", "pvc_uid")


def mount_mode_differences(spark, data_dir):
    h = history(spark, data_dir)
    return M.mode_differences(h.pod_mount, h.pod_mount_arrival)


def cross_namespace_mounts(spark, data_dir):
    h = history(spark, data_dir)
    pod = h.pod.select(F.col("uid").alias("pod_uid"), F.col("namespace").alias("pod_namespace"))
    pvc = h.pvc.select(F.col("uid").alias("pvc_uid"), F.col("namespace").alias("pvc_namespace"))
    j = h.pod_mount.filter(F.col("pvc_uid").isNotNull()).join(pod, "pod_uid").join(pvc, "pvc_uid")
    j = j.filter(~F.col("pod_namespace").eqNullSafe(F.col("pvc_namespace")))
    return j.select("pod_uid", "pod_namespace", "container_name", "pvc_name", "pvc_uid", "pvc_namespace")


# ---- reports ------------------------------------------------------------------------------


def volumes_for_pods(spark, data_dir):
    return R.volumes_for_pods(history(spark, data_dir))


def volumes_for_pods_running(spark, data_dir):
    return R.volumes_for_pods_running(history(spark, data_dir))


def volumes_for_pods_stopped(spark, data_dir):
    return R.volumes_for_pods_stopped(history(spark, data_dir))


def nfs_volumes_for_pods(spark, data_dir):
    return R.nfs_volumes_for_pods(history(spark, data_dir))


def iscsi_volumes_for_pods(spark, data_dir):
    return R.iscsi_volumes_for_pods(history(spark, data_dir))


def pods_for_released_volumes(spark, data_dir):
    return R.pods_for_released_volumes(history(spark, data_dir))


def pods_per_volume(spark, data_dir):
    return R.pods_per_volume(history(spark, data_dir))


def volumes_per_pod(spark, data_dir):
    return R.volumes_per_pod(history(spark, data_dir))


def unused_claims(spark, data_dir):
    return R.unused_claims(history(spark, data_dir))


def volumes_for_namespace(spark, data_dir):
    return R.volumes_for_namespace(history(spark, data_dir))


def pv_durations(spark, data_dir):
    return R.pv_durations(history(spark, data_dir))


def resource_counts(spark, data_dir):
    return R.resource_counts(history(spark, data_dir))


def cluster_listing(spark, data_dir):
    return read_cluster_listing(spark, table_path(data_dir, "cluster_listing"))


# ---- analytics ----------------------------------------------------------------------------

# Namespaces the trailing-window job looks at by default: the cluster's default namespace.
DEFAULT_WINDOW_NAMESPACES = ["default"]


def _hist_and_as_of(spark, data_dir):
    h = history(spark, data_dir)
    return h, end_of_capture(h.log)


def space_by_namespace(spark, data_dir):
    h, a = _hist_and_as_of(spark, data_dir)
    return A.space_by_namespace(h, a)


def namespaces_for_volume(spark, data_dir):
    h, a = _hist_and_as_of(spark, data_dir)
    return A.namespaces_for_volume(h, a)


def apps_on_volume(spark, data_dir):
    h, a = _hist_and_as_of(spark, data_dir)
    return A.apps_on_volume(h, a)


def storage_touched_in_window(spark, data_dir):
    h, a = _hist_and_as_of(spark, data_dir)
    return A.storage_touched_in_window(h, DEFAULT_WINDOW_NAMESPACES, a, days=30)


def volume_idle_time(spark, data_dir):
    h, a = _hist_and_as_of(spark, data_dir)
    return A.volume_idle_time(h, a)


def app_set_changes(spark, data_dir):
    h, a = _hist_and_as_of(spark, data_dir)
    return A.app_set_changes(h, a)


def volume_creation_rate(spark, data_dir):
    return A.volume_creation_rate(history(spark, data_dir))


def containers_using_claim(spark, data_dir):
    h, a = _hist_and_as_of(spark, data_dir)
    return A.containers_using_claim(h, a)


def pods_started_in_claim_lifetime(spark, data_dir):
    return A.pods_started_in_claim_lifetime(history(spark, data_dir))


def close_vanished_objects(spark, data_dir):
    """Store the tables of the whole log and write the closing times into them; returns the closures."""
    listing = cluster_listing(spark, data_dir)
    listed_at = listing.agg(F.max(F.unix_micros("listed_at")).alias("m")).first()["m"]
    store = I.HistoryStore(spark, I.store_root(spark, data_dir, "close_vanished_objects"))
    store.build(watch_log(spark, data_dir))
    return I.close_vanished(store, listing, listed_at)


def claim_bind_latency(spark, data_dir):
    return A.claim_bind_latency(history(spark, data_dir))


def released_volumes_leak(spark, data_dir):
    return A.released_volumes_leak(history(spark, data_dir))


def volume_peak_concurrency(spark, data_dir):
    return A.volume_peak_concurrency(history(spark, data_dir))


def volume_usage_intervals(spark, data_dir):
    return A.volume_usage_intervals(history(spark, data_dir))


def claim_overprovision(spark, data_dir):
    h, a = _hist_and_as_of(spark, data_dir)
    return A.claim_overprovision(h, a)


def namespace_storage_daily(spark, data_dir):
    return A.namespace_storage_daily(history(spark, data_dir))


def storage_demand_forecast(spark, data_dir):
    return A.storage_demand_forecast(A.namespace_storage_daily(history(spark, data_dir)))


def claim_name_reuse(spark, data_dir):
    return A.claim_name_reuse(history(spark, data_dir))


def claim_spec_history(spark, data_dir):
    return A.claim_spec_history(claim_specs(kind_events(watch_log(spark, data_dir), PVC)))


def volume_spec_history(spark, data_dir):
    return A.volume_spec_history(volume_specs(kind_events(watch_log(spark, data_dir), PV)))


def noisy_objects(spark, data_dir):
    return A.noisy_objects(D.decode_events(watch_log(spark, data_dir)))


def nfs_server_usage(spark, data_dir):
    h, a = _hist_and_as_of(spark, data_dir)
    return A.nfs_server_usage(h, a)


def image_storage_footprint(spark, data_dir):
    h, a = _hist_and_as_of(spark, data_dir)
    return A.image_storage_footprint(h, a)


def namespace_pod_churn(spark, data_dir):
    return A.namespace_pod_churn(history(spark, data_dir))


def approx_distinct_pods_per_volume(spark, data_dir):
    return A.approx_distinct_pods_per_volume(history(spark, data_dir))


def approx_pod_lifetime_quantiles(spark, data_dir):
    return A.approx_pod_lifetime_quantiles(history(spark, data_dir))


def shared_storage_groups(spark, data_dir):
    return A.shared_storage_groups(history(spark, data_dir))


def unresolved_claim_references(spark, data_dir):
    return A.unresolved_claim_references(history(spark, data_dir))


def orphan_bindings(spark, data_dir):
    return A.orphan_bindings(history(spark, data_dir))


def log_quality_summary(spark, data_dir):
    return Q.log_quality_summary(watch_log(spark, data_dir))


def relist_recovery(spark, data_dir):
    log = watch_log(spark, data_dir)
    return Q.relist_recovery(log, D.decode_events(log))


def adhoc_sql(spark, data_dir):
    """Example of user SQL over the tables: the node of every running pod, read from the raw JSON."""
    return S.node_of_each_running_pod(spark, history(spark, data_dir).tables())


# ---- whole jobs: stored tables, merges and streams ------------------------------------------


def history_tables(spark, data_dir):
    """Build the eight tables from the whole log and write them (replacing the last run's)."""
    store = I.HistoryStore(spark, I.store_root(spark, data_dir, "history_tables"))
    store.build(watch_log(spark, data_dir))
    return store.counts()


def incremental_history_merge(spark, data_dir, cutoff=None):
    """Store the tables of the log up to ``cutoff`` (default: mid-capture), then merge the rest."""
    log = watch_log(spark, data_dir)
    if cutoff is None:
        us = F.unix_micros("observed_at")
        b = log.agg(F.min(us).alias("lo"), F.max(us).alias("hi")).first()
        cutoff = b["lo"] + (b["hi"] - b["lo"]) // 2
    at = lit_ts(cutoff)
    store = I.HistoryStore(spark, I.store_root(spark, data_dir, "incremental_history_merge"))
    store.build(log.filter(F.col("observed_at") <= at))
    store.merge(log.filter(F.col("observed_at") > at))
    return store.counts()


def _streamed_store(spark, data_dir, job):
    """Stream the folder's log into a fresh store and wait for it to catch up.

    The files that are there go into two micro-batches: one builds the tables, one is
    merged into them. A merge takes long even for a few rows, so one for each
    file would take as long as there are files.
    """
    import uuid

    root = f"{I.store_root(spark, data_dir, job)}/run-{uuid.uuid4().hex[:12]}"
    store = I.HistoryStore(spark, root)
    src = table_path(data_dir, "watch_log")
    files = len(watch_log(spark, data_dir).inputFiles())
    log = SH.watch_log_stream(spark, src, max_files_per_trigger=max(1, (files + 1) // 2))
    SH.stream_history(log, store, f"{root}/_stream").awaitTermination()
    return store


def stream_history(spark, data_dir):
    return _streamed_store(spark, data_dir, "stream_history").counts()


def stream_late_bind(spark, data_dir):
    return _streamed_store(spark, data_dir, "stream_late_bind").table("pvc")


def stream_mount_repair(spark, data_dir):
    return _streamed_store(spark, data_dir, "stream_mount_repair").table("pod_mount")


def stream_live_usage(spark, data_dir):
    return R.volumes_for_pods_running(_streamed_store(spark, data_dir, "stream_live_usage").history())


def watch_log_stream(spark, data_dir):
    import uuid

    root = f"{I.store_root(spark, data_dir, 'watch_log_stream')}/run-{uuid.uuid4().hex[:12]}"
    q = SH.copy_stream(SH.watch_log_stream(spark, table_path(data_dir, "watch_log")), f"{root}/rows", f"{root}/_stream")
    q.awaitTermination()
    return spark.read.schema(WATCH_LOG_SCHEMA).parquet(f"{root}/rows")


def stream_replay_dedup(spark, data_dir, root=None):
    """Deduplicated events of the log read as a stream, as Parquet files.

    ``root`` is the folder of an earlier run to continue; by default a new one is made.
    """
    import uuid

    root = root or f"{I.store_root(spark, data_dir, 'stream_replay_dedup')}/run-{uuid.uuid4().hex[:12]}"
    events = SH.stream_replay_dedup(SH.watch_log_stream(spark, table_path(data_dir, "watch_log")))
    with SH.state_on_disk(spark):
        query = SH.copy_stream(events, f"{root}/rows", f"{root}/_stream")
    query.awaitTermination()
    return spark.read.schema(events.schema).parquet(f"{root}/rows")


def stream_event_rate(spark, data_dir):
    """Counts per window, of bounded number, so the result is an in-memory table."""
    import uuid

    run = uuid.uuid4().hex[:12]
    rate = SH.stream_event_rate(SH.watch_log_stream(spark, table_path(data_dir, "watch_log")))
    root = f"{I.store_root(spark, data_dir, 'stream_event_rate')}/run-{run}"
    SH.run_to_table(rate, f"stream_event_rate_{run}", f"{root}/_stream").awaitTermination()
    return spark.table(f"stream_event_rate_{run}")


def export_history_database(spark, data_dir):
    """The tables as a portable SQL script (schema reset, then inserts), one statement per row."""
    return S.sql_script(history(spark, data_dir).tables())
