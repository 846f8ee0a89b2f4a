"""Scenario tests on small literal logs: mounts, bindings, updates, closes, bad lines."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from claimlens import build_history
from claimlens.plans import analytics
from claimlens.plans import reports as R
from claimlens.sources.decode import decode_events, status_events
from tests.logs import LogBuilder, at


def mounts_of(spark, log: LogBuilder, scope="name"):
    h = build_history(log.frame(spark), scope=scope)
    return Counter((r.pod_uid, r.container_name, r.pvc_name, r.pvc_uid) for r in h.pod_mount.collect())


def test_latest_live_claim_of_the_name_wins(spark):
    b = LogBuilder()
    b.claim("ADDED", "c1", "x", 0, ns="n1")
    b.claim("ADDED", "c2", "x", 1, ns="n2")
    b.claim("ADDED", "c3", "x", 4, ns="n3")
    b.claim("ADDED", "c4", "y", 1, ns="n4")
    b.claim("ADDED", "c5", "z", 2, ns="n5")
    b.pod("ADDED", "p", "web", 3, mounts=["x"], ns="other")
    assert mounts_of(spark, b) == Counter({("p", "main", "x", "c2"): 1})


def test_forward_match_when_the_earlier_claim_is_gone(spark):
    for pod_first in (False, True):
        b = LogBuilder()
        if pod_first:
            b.pod("ADDED", "p", "web", 2, mounts=["x"])
        b.claim("ADDED", "c1", "x", 0, deleted=1)
        b.claim("DELETED", "c1", "x", 0, deleted=1)
        b.claim("ADDED", "c2", "x", 3)
        if not pod_first:
            b.pod("ADDED", "p", "web", 2, mounts=["x"])
        assert mounts_of(spark, b) == Counter({("p", "main", "x", "c2"): 1})


def test_pod_deleted_before_its_claim_existed_loses_all_mounts(spark):
    b = LogBuilder()
    b.claim("ADDED", "c1", "y", 0)
    b.claim("ADDED", "c2", "x", 2)
    b.claim("ADDED", "c3", "z", 2, rv=999)
    b.pod("ADDED", "p", "early", 0, mounts=["x", "y"])
    b.pod("DELETED", "p", "early", 0, mounts=["x", "y"], deleted=1)
    b.pod("ADDED", "q", "late", 5, mounts=["x", "y"])
    b.pod("DELETED", "q", "late", 5, mounts=["x", "y"], deleted=6)
    assert mounts_of(spark, b) == Counter({("q", "main", "x", "c2"): 1, ("q", "main", "y", "c1"): 1})


def test_delete_boundary_is_inclusive_and_ties_give_two_rows(spark):
    b = LogBuilder()
    b.claim("ADDED", "c1", "x", 0, deleted=2)
    b.claim("DELETED", "c1", "x", 0, deleted=2)
    b.pod("ADDED", "p", "web", 2, mounts=["x"])
    b.claim("ADDED", "t1", "w", 0)
    b.claim("ADDED", "t2", "w", 0)
    b.pod("ADDED", "q", "tie", 1, mounts=["w"])
    assert mounts_of(spark, b) == Counter(
        {("p", "main", "x", "c1"): 1, ("q", "main", "w", "t1"): 1, ("q", "main", "w", "t2"): 1}
    )


def test_latest_claim_dead_so_an_older_live_one_is_used(spark):
    b = LogBuilder()
    b.claim("ADDED", "c1", "x", 0)
    b.claim("ADDED", "c2", "x", 1, deleted=2)
    b.claim("DELETED", "c2", "x", 1, deleted=2)
    b.pod("ADDED", "p", "web", 3, mounts=["x"])
    assert mounts_of(spark, b) == Counter({("p", "main", "x", "c1"): 1})


def test_unknown_name_keeps_a_null_mount_and_purge_needs_a_match(spark):
    b = LogBuilder()
    b.pod("ADDED", "p", "web", 0, mounts=["nothing"])
    b.pod("DELETED", "p", "web", 0, mounts=["nothing"], deleted=1)
    b.claim("ADDED", "c1", "x", 2)
    b.pod("ADDED", "q", "gone", 0, mounts=["x"])
    b.pod("DELETED", "q", "gone", 0, mounts=["x"], deleted=1)
    assert mounts_of(spark, b) == Counter({("p", "main", "nothing", None): 1})


def test_namespace_scope_only_matches_own_namespace(spark):
    b = LogBuilder()
    b.claim("ADDED", "c1", "x", 0, ns="n1")
    b.claim("ADDED", "c2", "x", 1, ns="n2")
    b.pod("ADDED", "p", "web", 3, mounts=["x"], ns="n1")
    assert mounts_of(spark, b, scope="namespace") == Counter({("p", "main", "x", "c1"): 1})
    assert mounts_of(spark, b, scope="name") == Counter({("p", "main", "x", "c2"): 1})


def test_two_containers_on_one_claim_count_twice(spark):
    b = LogBuilder()
    b.volume("ADDED", "v1", "vol", 0, claim="c1", phase="Bound", nfs=("192.0.2.1", "/export"))
    b.claim("ADDED", "c1", "data", 1)
    two = [
        {"name": "a", "image": "img", "volumeMounts": [{"name": "v0"}]},
        {"name": "b", "image": "img", "volumeMounts": [{"name": "v0", "readOnly": True}]},
    ]
    b.pod("ADDED", "p1", "web", 2, mounts=["data"], containers=two)
    h = build_history(b.frame(spark))
    assert [tuple(r) for r in R.pods_per_volume(h).collect()] == [("vol", "data", 2)]
    assert [tuple(r) for r in R.volumes_per_pod(h).collect()] == [("web", "p1", 2)]
    ro = sorted((r.container_name, r.read_only) for r in h.pod_mount.collect())
    assert ro == [("a", False), ("b", True)]
    assert [tuple(r) for r in R.volumes_for_pods(h).collect()].count(("web", "a", "data", "vol", "NFS")) == 1


def test_bind_before_claim_gives_stub_then_full_row(spark):
    b = LogBuilder()
    b.volume("ADDED", "v1", "vol", 0, claim="c1", phase="Bound", rv=401)
    stub = build_history(b.frame(spark)).pvc.collect()
    assert len(stub) == 1 and stub[0].uid == "c1" and stub[0].pv_uid == "v1" and stub[0].name is None
    b.claim("ADDED", "c1", "data", 1, rv=200)
    h = build_history(b.frame(spark))
    row = h.pvc.collect()[0]
    assert (row.name, row.pv_uid, row.bind_time) == ("data", "v1", at(1).replace(tzinfo=None))
    rv = {r.resource: r.resource_version for r in h.resource_version.collect()}
    assert rv == {"persistentvolumes": "401", "persistentvolumeclaims": "200"}


def test_updates_apply_only_in_their_phase(spark):
    b = LogBuilder()
    b.volume("ADDED", "v1", "vol", 0, storage="400", nfs=("192.0.2.1", "/a"))
    b.volume("MODIFIED", "v1", "vol", 0, storage="1000", nfs=("192.0.2.9", "/b"), modes=("ReadWriteMany",))
    b.volume("MODIFIED", "v1", "vol", 0, storage="5000", phase="Released")
    b.claim("ADDED", "c1", "data", 1, storage="200")
    b.claim("MODIFIED", "c1", "data", 1, storage="900", modes=("ReadOnlyMany",))
    b.claim("MODIFIED", "c1", "data", 1, storage="7000", phase="Bound")
    h = build_history(b.frame(spark))
    pv = h.pv.collect()[0]
    assert (pv.storage, pv.access_modes) == (1000, "ReadWriteMany")
    nfs = {r.id: (r.server, r.path) for r in h.nfs.collect()}
    assert nfs[pv.nfs_id] == ("192.0.2.9", "/b") and len(nfs) == 2
    pvc = h.pvc.collect()[0]
    assert (pvc.storage, pvc.access_modes) == (900, "ReadOnlyMany")


def test_unknown_uids_do_not_create_rows(spark):
    b = LogBuilder()
    b.pod("DELETED", "ghost", "g", 0, deleted=1)
    b.volume("MODIFIED", "vghost", "v", 0)
    b.claim("MODIFIED", "cghost", "c", 0)
    h = build_history(b.frame(spark))
    assert h.pod.count() == 0 and h.pv.count() == 0 and h.pvc.count() == 0


def test_bad_lines_are_quarantined(spark):
    b = LogBuilder()
    b.pod("ADDED", "p", "web", 0)
    b.raw("pods", '{"type":"ADDED","object":{"kind":"Pod","metadata":{"uid":"x"', 5)
    b.raw("pods", "", 6)
    b.raw("pods", '{"type":"ERROR","object":{"kind":"Status","status":"Failure","reason":"Expired","code":410}}', 7)
    b.raw("pods", '{"kind":"Status","status":"Failure","code":500}', 8)
    b.volume("MODIFIED", "v1", "vol", 0, phase="Bound")
    log = b.frame(spark)
    assert decode_events(log).count() == 2
    st = sorted((r.category, r.code, r.reason) for r in status_events(log).collect())
    assert st == [("status", 410, "Expired"), ("status", 500, None), ("undecodable", None, None), ("undecodable", None, None)]
    assert build_history(log).pod.count() == 1


def test_row_order_partitioning_and_redelivery_change_nothing(spark, sf0001):
    from claimlens.sources.watch_log import read_watch_log

    log = read_watch_log(spark, f"{sf0001}/watch_log.parquet")
    base = Counter(tuple(r) for r in R.volumes_for_pods(build_history(log)).collect())
    shuffled = log.unionByName(log.sample(0.3, seed=7)).repartition(5, F.rand(3))
    again = Counter(tuple(r) for r in R.volumes_for_pods(build_history(shuffled)).collect())
    assert base == again and sum(base.values()) > 0


def arrival_of(spark, log: LogBuilder):
    h = build_history(log.frame(spark))
    return Counter((r.pod_uid, r.container_name, r.pvc_name, r.pvc_uid) for r in h.pod_mount_arrival.collect())


def test_running_pod_moves_to_a_recreated_claim_only_in_arrival_mode(spark):
    b = LogBuilder()
    b.claim("ADDED", "c1", "x", 0)
    b.pod("ADDED", "p", "web", 1, mounts=["x"])
    b.claim("DELETED", "c1", "x", 0, deleted=2)
    b.claim("ADDED", "c2", "x", 3)
    assert mounts_of(spark, b) == Counter({("p", "main", "x", "c1"): 1})
    assert arrival_of(spark, b) == Counter({("p", "main", "x", "c2"): 1})


def test_pod_deleted_before_its_claim_appears(spark):
    b = LogBuilder()
    b.pod("ADDED", "p", "web", 0, mounts=["x"])
    b.pod("DELETED", "p", "web", 0, mounts=["x"], deleted=1)
    b.claim("ADDED", "c1", "x", 2)
    assert mounts_of(spark, b) == Counter()
    assert arrival_of(spark, b) == Counter({("p", "main", "x", None): 1})
    from claimlens.operators.mounts import mode_differences

    h = build_history(b.frame(spark))
    diff = [(r.pod_uid, r.event_time_uids, r.arrival_uids) for r in mode_differences(h.pod_mount, h.pod_mount_arrival).collect()]
    assert diff == [("p", [], [""])]


def test_late_claim_is_backfilled_in_arrival_mode(spark):
    b = LogBuilder()
    b.pod("ADDED", "p", "web", 2, mounts=["x"])
    b.claim("ADDED", "c1", "x", 0)
    b.claim("ADDED", "c2", "x", 1, ns="other")
    assert mounts_of(spark, b) == Counter({("p", "main", "x", "c2"): 1})
    assert arrival_of(spark, b) == Counter({("p", "main", "x", "c2"): 1})


def test_resume_points_count_events_of_unknown_objects(spark):
    log = LogBuilder()
    log.pod("ADDED", "p", "one", 10, rv=5)
    log.pod("DELETED", "unknown", "two", 10, deleted=20, rv=9)
    log.pod("ADDED", "p", "one", 10, rv=12)
    log.volume("MODIFIED", "v", "vol", 10, phase="Available", rv=7)
    log.claim("MODIFIED", "c", "x", 10, phase="Bound", rv=8)
    versions = build_history(log.frame(spark)).resource_version
    assert sorted(tuple(r) for r in versions.collect()) == [("persistentvolumes", "default", "7"), ("pods", "", "9")]


def test_objects_gone_before_or_when_they_came_count_nowhere(spark):
    day = 86400
    log = LogBuilder()
    log.volume("ADDED", "v", "vol", 0, claim="c", phase="Bound")
    log.claim("ADDED", "c", "x", 0, storage="1Gi")
    log.claim("DELETED", "d", "y", 3 * day, deleted=day)
    log.claim("ADDED", "d", "y", 3 * day, storage="2Gi")
    box = lambda image: [{"name": "main", "image": image, "volumeMounts": [{"name": "v0"}]}]
    log.pod("ADDED", "p1", "one", day, mounts=["x"], containers=box("web"))
    log.pod("ADDED", "p2", "two", 2 * day + 5, mounts=["x"], containers=box("flash"))
    log.pod("DELETED", "p2", "two", 2 * day + 5, mounts=["x"], containers=box("flash"), deleted=2 * day + 5)
    h = build_history(log.frame(spark))
    assert analytics.app_set_changes(h, at(4 * day)).collect() == []
    daily = analytics.namespace_storage_daily(h).select("claims", "requested_bytes").collect()
    assert daily == [(1, 1 << 30)] * 4
