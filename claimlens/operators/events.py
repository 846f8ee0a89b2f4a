"""Event-level operators: log order, redelivery removal, routing, scoping, resuming.

Log order ("seq") is ``observed_at``, then the resource version, then the
stream kind, then the change type ranked ADDED, MODIFIED, DELETED. "First"
and "last" everywhere mean by this order. It is a struct column, so that
``min``/``max``/``min_by``/``max_by`` compare it field by field on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.sources.decode import DECODED_COLUMNS, type_rank
from claimlens.sources.watch_log import KINDS, POD, PV, PVC

DEDUP_KEY = ["kind", "uid", "type", "rv"]


def seq(prefix: str = "") -> Column:
    """Log position of an event row as an orderable struct."""
    c = (lambda n: F.col(prefix + n)) if prefix else F.col
    return F.struct(
        c("observed_at").alias("observed_at"),
        c("rv").alias("rv"),
        c("kind").alias("kind"),
        type_rank(c("type")).alias("type_rank"),
    )


def replay_dedup(decoded: DataFrame, deletion_text: bool = True) -> DataFrame:
    """One row per (kind, uid, type, rv): the copy first in log order.

    Redelivered lines carry the same key, so they collapse; a relisted ADDED
    that shares its version with an earlier MODIFIED survives because the type
    differs. The aggregation is partial (map-side) before the shuffle, so a
    flood of copies of one object costs one row per task, not per copy.
    Within a key the earliest ``observed_at`` wins and a hash of the raw line
    breaks ties, which makes the choice deterministic.

    Without ``deletion_text`` the ``json`` and ``spec`` of DELETED events are null: the
    tables take a deletion's time only, so its text needn't be shuffled.
    """
    payload = [c for c in decoded.columns if c not in DEDUP_KEY]
    text = () if deletion_text else ("json", "spec")
    values = [F.when(F.col("type") != "DELETED", F.col(c)).alias(c) if c in text else F.col(c) for c in payload]
    kept = decoded.groupBy(*DEDUP_KEY).agg(
        F.min_by(F.struct(*values), F.struct("observed_at", F.xxhash64("json"))).alias("e")
    )
    return kept.select(*DEDUP_KEY, *[F.col(f"e.{c}").alias(c) for c in payload]).select(
        *[c for c in decoded.columns]
    )


def namespace_scope(decoded: DataFrame, ns: str) -> DataFrame:
    """Events a watcher of namespace ``ns`` would see; '' means all. Volumes always pass."""
    if ns == "":
        return decoded
    return decoded.filter((F.col("kind") == PV) | (F.col("namespace") == F.lit(ns)))


def _action(cond: Column, name: str, target: Column) -> Column:
    return F.when(cond, F.struct(F.lit(name).alias("action"), target.alias("target_uid")))


def route_events(decoded_spec: DataFrame) -> DataFrame:
    """One row per (event, table action) the event triggers.

    Needs the ``spec`` column of :func:`claimlens.sources.decode.decode_with_spec`
    for the claim reference of volume events.
    """
    kind, typ, phase = F.col("kind"), F.col("type"), F.col("phase")
    uid = F.col("uid")
    claim_ref = F.col("spec.claimRef.uid")
    added, modified, deleted = typ == "ADDED", typ == "MODIFIED", typ == "DELETED"
    is_pod, is_pv, is_pvc = kind == POD, kind == PV, kind == PVC
    actions = F.array(
        _action(is_pod & added, "pod_insert", uid),
        _action(is_pod & deleted, "pod_close", uid),
        _action(is_pv & added, "pv_insert", uid),
        _action(is_pv & added & claim_ref.isNotNull(), "pvc_bind", claim_ref),
        _action(is_pv & modified & (phase == "Bound") & claim_ref.isNotNull(), "pvc_bind", claim_ref),
        _action(is_pv & modified & (phase == "Bound") & claim_ref.isNull(), "quarantine", uid),
        _action(is_pv & modified & (phase == "Available"), "pv_update", uid),
        _action(is_pv & deleted, "pv_close", uid),
        _action(is_pvc & added, "pvc_upsert", uid),
        _action(is_pvc & modified & (phase == "Pending"), "pvc_update", uid),
        _action(is_pvc & deleted, "pvc_close", uid),
    )
    present = F.filter(actions, lambda a: a.isNotNull())
    return decoded_spec.select(
        "kind", "uid", "rv", "observed_at", "type", F.explode(present).alias("a")
    ).select("kind", "uid", "rv", "observed_at", "type", "a.action", "a.target_uid")


def watcher_namespace(kind: Column) -> Column:
    """Namespace a resume point is filed under for an all-namespace watch."""
    return F.when(kind == PV, F.lit("default")).otherwise(F.lit(""))


def saved_resume_points(saved_versions: DataFrame) -> DataFrame:
    """The resume point that applies to each kind: at most one row per kind.

    Pods and claims use the row saved for all namespaces (''), volumes the one
    filed under 'default'. Repeated rows are copies, so they collapse.
    """
    sv = saved_versions.filter(F.col("resource").isin(*KINDS))
    sv = sv.filter(F.col("namespace") == watcher_namespace(F.col("resource")))
    return sv.groupBy("resource").agg(
        F.max(F.col("resource_version").try_cast("decimal(38,0)")).alias("saved_rv")
    )


_IS_NEW = "(saved_rv is null or cast(rv as decimal(38,0)) > saved_rv)"


def _with_saved_version(decoded: DataFrame, saved_versions: DataFrame) -> DataFrame:
    points = saved_resume_points(saved_versions)
    return decoded.join(F.broadcast(points), decoded["kind"] == points["resource"], "left")


def resume_after_version(decoded: DataFrame, saved_versions: DataFrame, initialize: bool) -> DataFrame:
    """Events newer than the stored resume point of their kind.

    An event whose version equals the stored one was already applied and is
    skipped. ``initialize`` keeps everything, as does a kind with no stored
    point. The resume points have at most one row per kind (three rows), so
    they are broadcast; the log is never shuffled for this.
    """
    if initialize:
        return decoded
    return _with_saved_version(decoded, saved_versions).filter(_IS_NEW).select(*decoded.columns)


def applied_before(decoded: DataFrame, saved_versions: DataFrame) -> DataFrame:
    """The other events: those that the run which saved the resume points had applied."""
    return _with_saved_version(decoded, saved_versions).filter(f"{_IS_NEW} is not true").select(*decoded.columns)


__all__ = [
    "DECODED_COLUMNS",
    "DEDUP_KEY",
    "applied_before",
    "namespace_scope",
    "replay_dedup",
    "resume_after_version",
    "route_events",
    "saved_resume_points",
    "seq",
]
