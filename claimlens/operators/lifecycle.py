"""Lifecycle folds: pods, volumes and claims as one row per uid.

Every table is a single ``groupBy(uid)`` over deduplicated events. "First"
and "last" are ``min_by``/``max_by`` over the log-order struct, with the
ordering value nulled out for events of other types, so one pass computes
the insert, update, bind and close of an object together. Whole structs are
folded, so a null in the winning event is never filled from an older one.
The aggregations are partial (map-side), so an object with a flood of events
costs one row per task before the shuffle.

Updates and closes only apply once the row exists; a binding from a volume
event creates a stub claim row when the claim itself was never seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.operators.events import seq
from claimlens.operators.flatten import access_modes, claim_storage, iscsi_id, nfs_id, volume_storage
from claimlens.sources.watch_log import POD, PV, PVC



def _when(cond, col):
    return F.when(cond, col)


def fold_pods(pod_events: DataFrame) -> DataFrame:
    """Per pod uid: first ADDED (``ins``), last and first DELETED, their log positions.

    ADDED events may hold redeliveries; among copies at one position a hash of the line decides.
    """
    ev = pod_events.filter(F.col("type").isin("ADDED", "DELETED")).withColumn("seq", seq())
    add, dele = F.col("type") == "ADDED", F.col("type") == "DELETED"
    return ev.groupBy("uid").agg(
        F.min_by(
            F.struct("name", "namespace", "create_time", "json", "spec"), _when(add, F.struct("seq", F.xxhash64("json")))
        ).alias("ins"),
        F.min(_when(add, F.col("seq"))).alias("add_seq"),
        F.max_by(F.coalesce("delete_ts", "observed_at"), _when(dele, F.col("seq"))).alias("close_time"),
        F.max(_when(dele, F.col("seq"))).alias("last_del_seq"),
        F.min(_when(dele, F.col("seq"))).alias("first_del_seq"),
    )


def _pv_payload():
    return F.struct(
        volume_storage().alias("storage"),
        access_modes().alias("access_modes"),
        nfs_id().alias("nfs_id"),
        iscsi_id().alias("iscsi_id"),
        F.col("json").alias("json"),
    )


def bind_events(pv_events: DataFrame) -> DataFrame:
    """Binding events, re-keyed by the claim they name.

    A volume ADDED with a claim reference binds whatever its phase; a
    MODIFIED binds only while Bound. Later phases never undo a binding.
    """
    typ, phase, ref = F.col("type"), F.col("phase"), F.col("spec.claimRef.uid")
    binds = pv_events.filter(ref.isNotNull() & ((typ == "ADDED") | ((typ == "MODIFIED") & (phase == "Bound"))))
    return binds.select(
        ref.alias("claim_uid"),
        F.col("uid").alias("pv_uid"),
        F.col("observed_at").alias("bind_time"),
        seq().alias("seq"),
    )


def fold_volumes(pv_events: DataFrame) -> DataFrame:
    """Per volume uid: first ADDED, last Available update, last close, last bind it made."""
    ev = pv_events.withColumn("seq", seq())
    typ = F.col("type")
    add, dele = typ == "ADDED", typ == "DELETED"
    avail = (typ == "MODIFIED") & (F.col("phase") == "Available")
    binding = F.col("spec.claimRef.uid").isNotNull() & (add | ((typ == "MODIFIED") & (F.col("phase") == "Bound")))
    s = F.col("seq")
    return ev.groupBy("uid").agg(
        F.min_by(F.struct("name", "create_time", _pv_payload().alias("spec")), _when(add, s)).alias("ins"),
        F.min(_when(add, s)).alias("add_seq"),
        F.max_by(_pv_payload(), _when(avail, s)).alias("upd"),
        F.max(_when(avail, s)).alias("upd_seq"),
        F.max_by(F.coalesce("delete_ts", "observed_at"), _when(dele, s)).alias("close_time"),
        F.max(_when(dele, s)).alias("last_del_seq"),
        F.max(_when(binding, s)).alias("last_bind_seq"),
    )


def fold_claims(pvc_events: DataFrame, binds: DataFrame) -> DataFrame:
    """Per claim uid, over the claim's own events and the bindings that name it.

    One shuffle: claim events and re-keyed bindings are unioned and folded in
    the same aggregation (a full outer join in effect).
    """
    claim_rows = pvc_events.select(
        "uid",
        F.lit("claim").alias("src"),
        "type",
        "phase",
        seq().alias("seq"),
        "name",
        "namespace",
        "create_time",
        claim_storage().alias("storage"),
        access_modes().alias("access_modes"),
        "json",
        F.coalesce("delete_ts", "observed_at").alias("close_time"),
        F.lit(None).cast("string").alias("pv_uid"),
        F.lit(None).cast("timestamp").alias("bind_time"),
    )
    bind_rows = binds.select(
        F.col("claim_uid").alias("uid"),
        F.lit("bind").alias("src"),
        F.lit(None).cast("string").alias("type"),
        F.lit(None).cast("string").alias("phase"),
        "seq",
        *[F.lit(None).cast(t).alias(n) for n, t in [
            ("name", "string"), ("namespace", "string"), ("create_time", "timestamp"),
            ("storage", "long"), ("access_modes", "string"), ("json", "string"), ("close_time", "timestamp"),
        ]],
        "pv_uid",
        "bind_time",
    )
    rows = claim_rows.unionByName(bind_rows)
    is_claim = F.col("src") == "claim"
    add = is_claim & (F.col("type") == "ADDED")
    pend = is_claim & (F.col("type") == "MODIFIED") & (F.col("phase") == "Pending")
    dele = is_claim & (F.col("type") == "DELETED")
    bind = F.col("src") == "bind"
    s = F.col("seq")
    return rows.groupBy("uid").agg(
        F.max_by(
            F.struct("name", "namespace", "create_time", "storage", "access_modes", "json"), _when(add, s)
        ).alias("ups"),
        F.max(_when(add, s)).alias("last_add_seq"),
        F.min(_when(add, s)).alias("first_add_seq"),
        F.max_by(F.struct("storage", "access_modes", "json"), _when(pend, s)).alias("upd"),
        F.max(_when(pend, s)).alias("upd_seq"),
        F.max_by(F.struct("pv_uid", "bind_time"), _when(bind, s)).alias("bnd"),
        F.min(_when(bind, s)).alias("first_bind_seq"),
        F.max(_when(bind, s)).alias("last_bind_seq"),
        F.max_by("close_time", _when(dele, s)).alias("close_time"),
        F.max(_when(dele, s)).alias("last_del_seq"),
    )


# ---- merging folds of two slices of a log --------------------------------------------
# Every fold column is a first or last by log position, so folds of disjoint
# slices combine associatively: re-aggregate the union, keeping each value
# with the position that chose it.


def merge_pod_folds(rows: DataFrame) -> DataFrame:
    return rows.groupBy("uid").agg(
        F.min_by("ins", "add_seq").alias("ins"),
        F.min("add_seq").alias("add_seq"),
        F.max_by("close_time", "last_del_seq").alias("close_time"),
        F.max("last_del_seq").alias("last_del_seq"),
        F.min("first_del_seq").alias("first_del_seq"),
    )


def merge_volume_folds(rows: DataFrame) -> DataFrame:
    return rows.groupBy("uid").agg(
        F.min_by("ins", "add_seq").alias("ins"),
        F.min("add_seq").alias("add_seq"),
        F.max_by("upd", "upd_seq").alias("upd"),
        F.max("upd_seq").alias("upd_seq"),
        F.max_by("close_time", "last_del_seq").alias("close_time"),
        F.max("last_del_seq").alias("last_del_seq"),
        F.max("last_bind_seq").alias("last_bind_seq"),
    )


def merge_claim_folds(rows: DataFrame) -> DataFrame:
    return rows.groupBy("uid").agg(
        F.max_by("ups", "last_add_seq").alias("ups"),
        F.max("last_add_seq").alias("last_add_seq"),
        F.min("first_add_seq").alias("first_add_seq"),
        F.max_by("upd", "upd_seq").alias("upd"),
        F.max("upd_seq").alias("upd_seq"),
        F.max_by("bnd", "last_bind_seq").alias("bnd"),
        F.min("first_bind_seq").alias("first_bind_seq"),
        F.max("last_bind_seq").alias("last_bind_seq"),
        F.max_by("close_time", "last_del_seq").alias("close_time"),
        F.max("last_del_seq").alias("last_del_seq"),
    )


# ---- table views over the folds -------------------------------------------------


def pod_insert(pods: DataFrame) -> DataFrame:
    p = pods.filter(F.col("add_seq").isNotNull())
    return p.select("uid", "ins.name", "ins.namespace", "ins.create_time", "ins.json")


def pod_close(pods: DataFrame) -> DataFrame:
    p = pods.filter(F.col("add_seq").isNotNull() & F.col("last_del_seq").isNotNull())
    return p.select("uid", F.col("close_time").alias("delete_time"))


def pod_history(pods: DataFrame) -> DataFrame:
    p = pods.filter(F.col("add_seq").isNotNull())
    return p.select(
        "uid", "ins.name", "ins.create_time", F.col("close_time").alias("delete_time"), "ins.namespace", "ins.json"
    )


def pv_insert(pvs: DataFrame) -> DataFrame:
    p = pvs.filter(F.col("add_seq").isNotNull())
    return p.select(
        "uid", "ins.name", "ins.create_time", "ins.spec.storage", "ins.spec.access_modes", "ins.spec.json",
        "ins.spec.nfs_id", "ins.spec.iscsi_id",
    )


def _has_update(pvs: DataFrame):
    return F.col("add_seq").isNotNull() & F.col("upd_seq").isNotNull() & (F.col("upd_seq") > F.col("add_seq"))


def pv_update(pvs: DataFrame) -> DataFrame:
    p = pvs.filter(_has_update(pvs))
    return p.select("uid", "upd.storage", "upd.access_modes", "upd.nfs_id", "upd.iscsi_id", "upd.json")


def pv_close(pvs: DataFrame) -> DataFrame:
    p = pvs.filter(F.col("add_seq").isNotNull() & F.col("last_del_seq").isNotNull())
    return p.select("uid", F.col("close_time").alias("delete_time"))


def volume_history(pvs: DataFrame) -> DataFrame:
    p = pvs.filter(F.col("add_seq").isNotNull())
    cur = F.when(_has_update(pvs), F.col("upd")).otherwise(F.col("ins.spec"))
    p = p.withColumn("cur", cur)
    return p.select(
        "uid",
        "ins.name",
        "ins.create_time",
        F.col("close_time").alias("delete_time"),
        "cur.storage",
        "cur.access_modes",
        "cur.json",
        "cur.nfs_id",
        "cur.iscsi_id",
    )


def pvc_upsert(claims: DataFrame) -> DataFrame:
    c = claims.filter(F.col("last_add_seq").isNotNull())
    return c.select("uid", "ups.name", "ups.namespace", "ups.create_time", "ups.storage", "ups.access_modes", "ups.json")


def _claim_has_update():
    return F.col("last_add_seq").isNotNull() & F.col("upd_seq").isNotNull() & (F.col("upd_seq") > F.col("last_add_seq"))


def pvc_update(claims: DataFrame) -> DataFrame:
    c = claims.filter(_claim_has_update())
    return c.select("uid", "upd.storage", "upd.access_modes", "upd.json")


def pvc_bind(claims: DataFrame) -> DataFrame:
    c = claims.filter(F.col("first_bind_seq").isNotNull())
    return c.select(
        F.col("uid").alias("pvc_uid"), "bnd.pv_uid", "bnd.bind_time", F.col("last_add_seq").isNull().alias("stub")
    )


def _claim_exists():
    return F.col("last_add_seq").isNotNull() | F.col("first_bind_seq").isNotNull()


def pvc_close(claims: DataFrame) -> DataFrame:
    c = claims.filter(_claim_exists() & F.col("last_del_seq").isNotNull())
    return c.select("uid", F.col("close_time").alias("delete_time"))


def claim_history(claims: DataFrame) -> DataFrame:
    c = claims.filter(_claim_exists())
    cur = F.when(_claim_has_update(), F.col("upd")).otherwise(
        F.struct("ups.storage", "ups.access_modes", "ups.json")
    )
    c = c.withColumn("cur", cur)
    return c.select(
        "uid",
        "ups.name",
        "ups.create_time",
        F.col("close_time").alias("delete_time"),
        "bnd.bind_time",
        "ups.namespace",
        "cur.storage",
        "cur.access_modes",
        "cur.json",
        "bnd.pv_uid",
    )


# ---- resume points ----------------------------------------------------------------


#: Per kind, the fold columns that hold positions of applied events. Bindings come
#: from volume events and count there.
APPLIED = {
    POD: ("add_seq", "last_del_seq"),
    PV: ("add_seq", "upd_seq", "last_del_seq", "last_bind_seq"),
    PVC: ("last_add_seq", "upd_seq", "last_del_seq"),
}


def last_applied(fold: DataFrame, kind: str, *by: Column) -> DataFrame:
    """Log position ``s`` of the kind's last applied event (``resource``), per value of ``by``.

    Applied means that the event has an action: the first ADDED of a pod or volume,
    every ADDED of a claim, every binding, and all updates and closes, whether or
    not their object has a row. Each fold knows its uid's last applied position,
    so this is a max over small per-uid columns.
    """
    last = fold.groupBy(*by).agg(F.max(F.greatest(*APPLIED[kind])).alias("s"))
    return last.filter(F.col("s").isNotNull()).select(F.lit(kind).alias("resource"), *[c for c in last.columns])


def resource_versions(pods: DataFrame, pvs: DataFrame, claims: DataFrame) -> DataFrame:
    """Version of the last applied event per watched kind, in log order."""
    rows = last_applied(pods, POD).unionByName(last_applied(pvs, PV)).unionByName(last_applied(claims, PVC))
    return resource_version_rows(rows)


def resource_version_rows(applied: DataFrame) -> DataFrame:
    """The resume-point table from positions of applied events (resource, s)."""
    return applied.groupBy("resource").agg(F.max("s").alias("s")).select(
        "resource",
        F.when(F.col("resource") == PV, F.lit("default")).otherwise(F.lit("")).alias("namespace"),
        F.col("s.rv").cast("string").alias("resource_version"),
    )


__all__ = [
    "POD",
    "PV",
    "PVC",
    "bind_events",
    "claim_history",
    "fold_claims",
    "fold_pods",
    "fold_volumes",
    "pod_close",
    "pod_history",
    "pod_insert",
    "pv_close",
    "pv_insert",
    "pv_update",
    "pvc_bind",
    "pvc_close",
    "pvc_update",
    "pvc_upsert",
    "resource_versions",
    "volume_history",
]
