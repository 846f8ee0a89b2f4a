"""Analytics against brute-force reference SQL, plus checks of the approximate and model outputs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from claimlens.plans import analytics_sql as AS
from claimlens.plans import jobs as J
from claimlens.plans import quality
from claimlens.plans.history_sql import with_history
from claimlens.testing import bag_difference, duckdb_connection, duckdb_rows, spark_rows

CASES = [
    ("space_by_namespace", J.space_by_namespace, AS.SPACE_BY_NAMESPACE_SQL),
    ("namespaces_for_volume", J.namespaces_for_volume, AS.NAMESPACES_FOR_VOLUME_SQL),
    ("apps_on_volume", J.apps_on_volume, AS.APPS_ON_VOLUME_SQL),
    ("storage_touched_in_window", J.storage_touched_in_window, AS.STORAGE_TOUCHED_IN_WINDOW_SQL),
    ("volume_idle_time", J.volume_idle_time, AS.VOLUME_IDLE_TIME_SQL),
    ("volume_creation_rate", J.volume_creation_rate, AS.VOLUME_CREATION_RATE_SQL),
    ("containers_using_claim", J.containers_using_claim, AS.CONTAINERS_USING_CLAIM_SQL),
    ("pods_started_in_claim_lifetime", J.pods_started_in_claim_lifetime, AS.PODS_STARTED_IN_CLAIM_LIFETIME_SQL),
    ("close_vanished_objects", J.close_vanished_objects, AS.CLOSE_VANISHED_OBJECTS_SQL),
    ("claim_bind_latency", J.claim_bind_latency, AS.CLAIM_BIND_LATENCY_SQL),
    ("released_volumes_leak", J.released_volumes_leak, AS.RELEASED_VOLUMES_LEAK_SQL),
    ("claim_overprovision", J.claim_overprovision, AS.CLAIM_OVERPROVISION_SQL),
    ("namespace_storage_daily", J.namespace_storage_daily, AS.NAMESPACE_STORAGE_DAILY_SQL),
    ("claim_name_reuse", J.claim_name_reuse, AS.CLAIM_NAME_REUSE_SQL),
    ("noisy_objects", J.noisy_objects, AS.NOISY_OBJECTS_SQL),
    ("nfs_server_usage", J.nfs_server_usage, AS.NFS_SERVER_USAGE_SQL),
    ("image_storage_footprint", J.image_storage_footprint, AS.IMAGE_STORAGE_FOOTPRINT_SQL),
    ("namespace_pod_churn", J.namespace_pod_churn, AS.NAMESPACE_POD_CHURN_SQL),
    ("volume_peak_concurrency", J.volume_peak_concurrency, AS.VOLUME_PEAK_CONCURRENCY_SQL),
    ("volume_usage_intervals", J.volume_usage_intervals, AS.VOLUME_USAGE_INTERVALS_SQL),
    ("log_quality_summary", J.log_quality_summary, AS.LOG_QUALITY_SUMMARY_SQL),
    ("app_set_changes", J.app_set_changes, AS.APP_SET_CHANGES_SQL),
    ("unresolved_claim_references", J.unresolved_claim_references, AS.UNRESOLVED_CLAIM_REFERENCES_SQL),
    ("orphan_bindings", J.orphan_bindings, AS.ORPHAN_BINDINGS_SQL),
    ("storage_demand_forecast", J.storage_demand_forecast, AS.STORAGE_DEMAND_FORECAST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_analytics_match_sql(spark, sf001, name, job, sql):
    con = duckdb_connection(sf001)
    got = spark_rows(job(spark, sf001))
    want = duckdb_rows(con, sql)
    diff = bag_difference(got, want)
    assert not diff, diff


def test_approx_distinct_within_bound(spark, sf001):
    con = duckdb_connection(sf001)
    exact = dict(con.execute(with_history("SELECT pv_uid, count(DISTINCT pod_uid) FROM usage GROUP BY pv_uid")).fetchall())
    got = {r.pv_uid: r.pods_approx for r in J.approx_distinct_pods_per_volume(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.1 * n, 2)


def test_lifetime_quantiles_within_rank_bound(spark, sf001):
    con = duckdb_connection(sf001)
    rows = con.execute(with_history(
        "SELECT namespace, list_sort(list((epoch_us(delete_time) - epoch_us(create_time)) / 1e6)) FROM pod "
        "WHERE create_time IS NOT NULL AND delete_time IS NOT NULL GROUP BY namespace"
    )).fetchall()
    exact = {ns: lst for ns, lst in rows}
    got = {r.namespace: r for r in J.approx_pod_lifetime_quantiles(spark, sf001).collect()}
    assert set(got) == set(exact)
    for ns, lst in exact.items():
        n = len(lst)
        assert got[ns].pods == n
        for q, v in ((0.5, got[ns].p50), (0.9, got[ns].p90), (0.99, got[ns].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(lst) if abs(x - v) < 1e-6]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_forecast_is_least_squares(spark, sf001):
    daily = {(r.namespace, r.day): r.requested_bytes for r in J.namespace_storage_daily(spark, sf001).collect()}
    last = max(d for _, d in daily)
    for r in J.storage_demand_forecast(spark, sf001).collect():
        first = min(d for ns, d in daily if ns == r.namespace)
        n = (last - first).days + 1
        ys = [float(daily.get((r.namespace, first + (d - first) * 0 + __import__("datetime").timedelta(days=i)), 0)) for i, d in enumerate([first] * n)]
        xs = list(range(n))
        mx, my = sum(xs) / n, sum(ys) / n
        b = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
        a = my - b * mx
        assert r.days == n
        assert math.isclose(r.slope_bytes_per_day, b, rel_tol=1e-6, abs_tol=1e-3)
        assert math.isclose(r.forecast_bytes, a + b * (n - 1 + 30), rel_tol=1e-6, abs_tol=1e-3)


def test_shared_storage_groups_are_components(spark, sf001):
    con = duckdb_connection(sf001)
    edges = con.execute(with_history("SELECT DISTINCT pod_uid, pv_uid FROM usage")).fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for pod, pv in edges:
        parent[find(("pod", pod))] = find(("pv", pv))
    smallest = {}
    for _, pv in edges:
        root = find(("pv", pv))
        smallest[root] = min(smallest.get(root, pv), pv)
    want = {pod: smallest[find(("pod", pod))] for pod, _ in edges}
    got = {r.pod_uid: r.group_id for r in J.shared_storage_groups(spark, sf001).collect()}
    assert got == want


def test_spec_histories_end_where_the_tables_end(spark, sf001):
    claims = {r.uid: (r.storage, r.access_modes) for r in J.claim_history(spark, sf001).collect() if r.name is not None}
    last = {}
    for r in J.claim_spec_history(spark, sf001).filter(F.col("valid_to").isNull()).collect():
        assert r.pvc_uid not in last
        last[r.pvc_uid] = (r.storage, r.access_modes)
    for uid, spec in last.items():
        if uid in claims:
            assert claims[uid] == spec
    vols = {r.uid: (r.storage, r.access_modes) for r in J.volume_history(spark, sf001).collect()}
    vlast = {r.pv_uid: (r.storage, r.access_modes) for r in J.volume_spec_history(spark, sf001).filter(F.col("valid_to").isNull()).collect()}
    assert vlast == vols


def test_relist_epochs_account_for_every_event(spark, sf001):
    rows = J.relist_recovery(spark, sf001).collect()
    assert sum(r.events for r in rows) == J.replay_dedup(spark, sf001).count()
    assert any(r.epoch > 0 and r.relisted > 0 for r in rows)


DAY_CASES = [c for c in CASES if c[0] in (
    "volume_creation_rate", "namespace_storage_daily", "namespace_pod_churn", "app_set_changes", "volume_idle_time",
)]


@pytest.mark.parametrize("name,job,sql", DAY_CASES, ids=[c[0] for c in DAY_CASES])
def test_reference_sql_does_not_depend_on_the_sql_session_zone(spark, sf001, name, job, sql):
    got = spark_rows(job(spark, sf001))
    want = duckdb_rows(duckdb_connection(sf001, time_zone="America/New_York"), sql)
    diff = bag_difference(got, want)
    assert not diff, diff


def test_relist_epochs_by_table_and_by_running_count_agree(spark, sf0001, monkeypatch):
    few = sorted(map(tuple, J.relist_recovery(spark, sf0001).collect()))
    monkeypatch.setattr(quality, "MOST_MARKERS", 0)
    assert few and sorted(map(tuple, J.relist_recovery(spark, sf0001).collect())) == few
