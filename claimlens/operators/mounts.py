"""Which claim did each container mount? As-of resolution of claim names.

Pods name claims, not claim uids, and names are reused over time (and, with
name-only matching, across namespaces). For a mount of name n by a pod
created at t:

1. backward: the latest same-name claim created at or before t and alive at
   t (not deleted, or deleted at or after t);
2. forward, only if there is none: the earliest same-name claim created at
   or after t and not deleted by t;
3. unresolved otherwise: the mount stays, with a null claim uid.

For the chosen creation time every same-name claim with exactly that time
gives a row, so ties yield several rows. Finally a pod that was deleted
before a claim it resolved to was created never started: all of its mount
rows are dropped ("purge").

Both rules make the answer a step function of t, worked out per name from the claims
alone (:func:`claimlens.operators.intervals.steps`). One sweep in the order of (name, t)
then looks up all pods: it runs side by side over hours of each name, so a name used
everywhere is spread over many tasks, and no (mount, claim) pairs are ever formed.
The default ``event_time`` mode resolves against the final claim table and
does not depend on how the streams interleaved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.flatten import container_claim_mounts
from claimlens.operators.intervals import AXIS_MAX, AXIS_MIN, RANGE, steps, time_axis
from claimlens.operators.sweeps import latest, shuffled

MOUNT_COLUMNS = ["pod_uid", "pvc_uid", "container_name", "pvc_name", "read_only"]
STEP_COLUMNS = ["pod_uid", "container_name", "pvc_name", "read_only", "pvc_uid"]


def scope_keys(scope: str) -> list[str]:
    if scope == "name":
        return ["name"]
    if scope == "namespace":
        return ["namespace", "name"]
    raise ValueError(f"unknown scope {scope!r}: use 'name' or 'namespace'")


def mount_requests(pods_fold: DataFrame) -> DataFrame:
    """Container claim mounts of recorded pods, with the pod's namespace and lifetime."""
    first = pods_fold.filter(F.col("add_seq").isNotNull()).select(
        "uid",
        F.col("ins.spec").alias("spec"),
        F.col("ins.create_time").alias("pod_create"),
        F.col("close_time").alias("pod_delete"),
        F.col("ins.namespace").alias("pod_namespace"),
    )
    return container_claim_mounts(first, extra=["pod_create", "pod_delete", "pod_namespace"])


def named_claims(claims: DataFrame) -> DataFrame:
    """Claims that can be matched: a name and a creation time (stubs never match)."""
    c = claims.filter(F.col("name").isNotNull() & F.col("create_time").isNotNull())
    return c.select(
        "name",
        "namespace",
        F.col("uid").alias("pvc_uid"),
        F.col("create_time").alias("c"),
        F.col("delete_time").alias("d"),
    )


def resolve_names(mounts: DataFrame, claims: DataFrame, scope: str = "name") -> DataFrame:
    """Per distinct (key, t): the matching claim uids and the rule that found them.

    Returns keys + ``t`` (axis position of the pod's creation) + ``step``
    ('backward' or 'forward') + ``pvc_uid`` + ``claim_create``; several rows
    on creation-time ties; unresolvable (key, t) pairs are absent.
    """
    keys = scope_keys(scope)
    nc = named_claims(claims)
    q = mounts.select(
        F.col("pvc_name").alias("name"),
        F.col("pod_namespace").alias("namespace"),
        time_axis(F.col("pod_create")).alias("t"),
    ).select(*keys, "t")
    c_ax, d_ax = time_axis(F.col("c")), time_axis(F.col("d"))
    backward = nc.select(*keys, F.lit(True).alias("back"), c_ax.alias("lo"), F.coalesce(d_ax, F.lit(AXIS_MAX)).alias("hi"), c_ax.alias("c"))
    until = F.when(F.col("d").isNull(), c_ax).otherwise(F.least(c_ax, d_ax - F.lit(1)))
    forward = nc.select(*keys, F.lit(False).alias("back"), F.lit(AXIS_MIN).cast("long").alias("lo"), until.alias("hi"), (-c_ax).alias("c"))
    # the latest claim, or the earliest as the largest of the negative times
    known = steps(backward.unionByName(forward), [*keys, "back"], "lo", "hi", "c", "max")
    step = F.struct("edge", "best")
    known = known.select(*keys, F.col("edge").alias("t"), F.when(F.col("back"), step).alias("earlier"), F.when(~F.col("back"), step).alias("later"))
    rows = q.filter(F.col("t").isNotNull()).distinct().withColumn("asked", F.lit(True)).unionByName(known, allowMissingColumns=True)
    order = [F.col("t"), F.col("asked").asc_nulls_first()]
    best = latest(rows, keys, order, F.floor(F.col("t") / F.lit(RANGE)), ["earlier", "later"]).filter("asked").select(
        *keys,
        "t",
        F.coalesce(F.col("earlier.best"), -F.col("later.best")).alias("m"),
        F.when(F.col("earlier.best").isNotNull(), "backward").otherwise("forward").alias("step"),
    )
    matches = nc.select(*keys, c_ax.alias("m"), "pvc_uid", F.col("c").alias("claim_create"))
    return best.join(shuffled(matches), on=[*keys, "m"], how="inner").select(*keys, "t", "step", "pvc_uid", "claim_create")


def resolve_mounts(mounts: DataFrame, claims: DataFrame, scope: str = "name") -> DataFrame:
    """Every mount with its resolution: ``step`` is backward, forward or unresolved."""
    keys = scope_keys(scope)
    res = resolve_names(mounts, claims, scope)
    m = mounts.withColumn("name", F.col("pvc_name")).withColumn("t", time_axis(F.col("pod_create")))
    if scope == "namespace":
        m = m.withColumn("namespace", F.col("pod_namespace"))
    joined = m.join(shuffled(res), on=[*keys, "t"], how="left")
    return joined.select(
        "pod_uid",
        "container_name",
        "pvc_name",
        "read_only",
        "pvc_uid",
        F.coalesce(F.col("step"), F.lit("unresolved")).alias("step"),
        "claim_create",
        "pod_create",
        "pod_delete",
        "pod_namespace",
    )


def purge_flags(resolved: DataFrame) -> DataFrame:
    """Adds ``purged``: the pod resolved some mount to a claim created after its deletion."""
    bad = (
        F.col("pvc_uid").isNotNull()
        & F.col("pod_delete").isNotNull()
        & (F.col("claim_create") > F.col("pod_delete"))
    )
    w = Window.partitionBy("pod_uid")
    return resolved.withColumn("purged", F.max(F.coalesce(bad, F.lit(False))).over(w))


def mount_purge(resolved: DataFrame) -> DataFrame:
    """Pods that never started, with the number of mount rows dropped for them."""
    bad = (
        F.col("pvc_uid").isNotNull()
        & F.col("pod_delete").isNotNull()
        & (F.col("claim_create") > F.col("pod_delete"))
    )
    per_pod = resolved.groupBy("pod_uid").agg(
        F.max(F.coalesce(bad, F.lit(False))).alias("bad"), F.count(F.lit(1)).alias("dropped")
    )
    return per_pod.filter("bad").select("pod_uid", "dropped")


def pod_mounts(resolved: DataFrame) -> DataFrame:
    """The pod_mount table: resolved, forward and unresolved rows minus purged pods."""
    return purge_flags(resolved).filter(~F.col("purged")).select(*MOUNT_COLUMNS)


def step_rows(resolved: DataFrame, step: str) -> DataFrame:
    """Rows of one resolution rule, before the purge."""
    return resolved.filter(F.col("step") == step).select(*STEP_COLUMNS)


def mode_differences(event_time: DataFrame, arrival: DataFrame) -> DataFrame:
    """Container mounts whose claim uids differ between two pod_mount tables.

    Per (pod_uid, container_name, pvc_name): the sorted uid lists of each mode
    (null written as ''), a group missing from one side counting as empty.
    """
    keys = ["pod_uid", "container_name", "pvc_name"]

    def lists(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.array_sort(F.collect_list(F.coalesce("pvc_uid", F.lit("")))).alias(name))

    j = lists(event_time, "event_time_uids").join(shuffled(lists(arrival, "arrival_uids")), keys, "full")
    empty = F.array().cast("array<string>")
    j = j.select(*keys, F.coalesce("event_time_uids", empty).alias("event_time_uids"),
                 F.coalesce("arrival_uids", empty).alias("arrival_uids"))
    return j.filter(F.col("event_time_uids") != F.col("arrival_uids"))
