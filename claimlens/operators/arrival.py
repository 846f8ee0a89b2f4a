"""Arrival-order mount resolution: what applying the events one by one would give.

A process that applies events as they arrive resolves a pod's mounts when
the pod's first ADDED arrives, against the claims it has seen by then: a
claim counts once its first ADDED has arrived, and its deletion only once
its DELETED has. Later, a claim whose first ADDED arrives while the pod is
still undeleted takes over every mount of that name ("backfill"). Finally
a pod resolved to a claim created after the pod's deletion never started
and loses all its mounts.

Log order is turned into an integer position by one sort of the handful of
events that matter (first ADDED and deletion of each pod and claim); then
every condition is a containment on one axis plus an order condition on the
other, answered by :func:`claimlens.operators.intervals.stab_before` without
forming (mount, claim) pairs, and the backfill is one sweep in log order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.intervals import AXIS_MAX, AXIS_MIN, stab_before, time_axis
from claimlens.operators.mounts import MOUNT_COLUMNS, purge_flags, scope_keys
from claimlens.operators.sweeps import DAY_MICROS, latest, materialize, running_total, shuffled, utc_minute

POS_BUCKET = 1 << 16


def log_positions(pods_fold: DataFrame, claims_fold: DataFrame) -> DataFrame:
    """Integer log positions (uid, what, pos) of pod and claim events that order the replay.

    ``what`` is pod_add, pod_del (first DELETED), claim_add (first ADDED) or
    claim_del (last DELETED). The position is a running count in log order,
    computed per arrival minute plus the counts of earlier ones, so it is the
    same however often it is recomputed and no single task sorts everything.
    """
    rows = (
        pods_fold.select("uid", F.lit("pod_add").alias("what"), F.col("add_seq").alias("seq"))
        .unionByName(pods_fold.select("uid", F.lit("pod_del").alias("what"), F.col("first_del_seq").alias("seq")))
        .unionByName(claims_fold.select("uid", F.lit("claim_add").alias("what"), F.col("first_add_seq").alias("seq")))
        .unionByName(claims_fold.select("uid", F.lit("claim_del").alias("what"), F.col("last_del_seq").alias("seq")))
        .filter(F.col("seq").isNotNull())
    )
    counted = running_total(
        rows, [], [F.col("seq"), F.col("what"), F.col("uid")], utc_minute(F.col("seq.observed_at")), F.lit(1),
        out="pos",
    )
    return counted.select("uid", "what", F.col("pos").cast("long").alias("pos"))


def per_uid_positions(positions: DataFrame) -> DataFrame:
    """One row per uid: s / pod_del_pos for pods, add_pos / del_pos for claims."""
    pos = F.col("pos")
    return positions.groupBy("uid").agg(
        F.max(F.when(F.col("what") == "pod_add", pos)).alias("s"),
        F.max(F.when(F.col("what") == "pod_del", pos)).alias("pod_del_pos"),
        F.max(F.when(F.col("what") == "claim_add", pos)).alias("add_pos"),
        F.max(F.when(F.col("what") == "claim_del", pos)).alias("del_pos"),
    )


def arrival_claims(claims: DataFrame, positions: DataFrame) -> DataFrame:
    """Named claims with their creation/deletion times and log positions (from :func:`per_uid_positions`)."""
    c = claims.filter(F.col("name").isNotNull() & F.col("create_time").isNotNull())
    c = c.join(positions.filter(F.col("add_pos").isNotNull()).select("uid", "add_pos", "del_pos"), "uid")
    return c.select(
        "name", "namespace", F.col("uid").alias("pvc_uid"), F.col("create_time").alias("c"),
        F.col("delete_time").alias("d"), "add_pos", "del_pos",
    )


def arrival_requests(mounts: DataFrame, positions: DataFrame) -> DataFrame:
    """Mount requests with the pod's first ADDED and first DELETED positions."""
    p = positions.filter(F.col("s").isNotNull()).select(F.col("uid").alias("pod_uid"), "s", "pod_del_pos")
    return mounts.join(p, "pod_uid")


def resolve_at_arrival(req: DataFrame, claims: DataFrame, scope: str = "name") -> DataFrame:
    """Per distinct (key, s, t): claim uids a pod added at position s, created at t, resolves to."""
    keys = scope_keys(scope)
    q = req.select(
        F.col("pvc_name").alias("name"), F.col("pod_namespace").alias("namespace"), "s",
        time_axis(F.col("pod_create")).alias("tx"), F.unix_micros("pod_create").alias("tu"),
    ).select(*keys, "s", "tx", "tu").distinct().withColumn("ntu", -F.col("tu"))
    c = claims.withColumn("cu", F.unix_micros("c")).withColumn("ncu", -F.unix_micros("c"))
    # still open from the pod's view: added before it, deletion not yet seen
    v1 = c.select(*keys, (F.col("add_pos") + 1).alias("lo"),
                  F.coalesce(F.col("del_pos") - 1, F.lit(AXIS_MAX)).alias("hi"), "cu", "ncu")
    v1b = stab_before(v1, q, keys, "lo", "hi", "cu", "cu", "s", "tu", "v1b", strict=False, bucket_width=DAY_MICROS)
    v1f = stab_before(v1, q, keys, "lo", "hi", "ncu", "ncu", "s", "ntu", "v1f", strict=False, bucket_width=DAY_MICROS)
    # deletion already seen: alive only within [create, delete]
    closed = c.filter(F.col("del_pos").isNotNull() & F.col("d").isNotNull()).withColumn(
        "vis", F.greatest("add_pos", "del_pos")
    )
    cx, dx = time_axis(F.col("c")), time_axis(F.col("d"))
    v2 = closed.select(*keys, cx.alias("lo"), dx.alias("hi"), "vis", "cu")
    v2b = stab_before(v2, q, keys, "lo", "hi", "vis", "cu", "tx", "s", "v2b", strict=True, bucket_width=POS_BUCKET)
    v2f_iv = closed.select(*keys, F.lit(AXIS_MIN).cast("long").alias("lo"), F.least(cx, dx - F.lit(1)).alias("hi"),
                           "vis", "ncu")
    v2f = stab_before(v2f_iv, q, keys, "lo", "hi", "vis", "ncu", "tx", "s", "v2f", strict=True, bucket_width=POS_BUCKET)
    best = (
        q.join(shuffled(v1b), [*keys, "s", "tu"], "left")
        .join(shuffled(v1f.withColumn("tu", -F.col("ntu")).drop("ntu")), [*keys, "s", "tu"], "left")
        .join(shuffled(v2b), [*keys, "tx", "s"], "left")
        .join(shuffled(v2f), [*keys, "tx", "s"], "left")
    )
    m_b = F.greatest("v1b", "v2b")
    m_f = F.least(-F.col("v1f"), -F.col("v2f"))
    best = best.select(*keys, "s", "tu", F.coalesce(m_b, m_f).alias("m")).filter(F.col("m").isNotNull())
    matches = c.select(*keys, F.col("cu").alias("m"), "pvc_uid", "add_pos", F.col("c").alias("claim_create"))
    j = best.join(shuffled(matches), [*keys, "m"]).filter(F.col("add_pos") < F.col("s"))
    return j.select(*keys, "s", "tu", "pvc_uid", "claim_create")


def mount_backfill(req: DataFrame, claims: DataFrame, scope: str = "name") -> DataFrame:
    """Per (pod, claim name): the claim that takes the mounts over, if any.

    The last claim of that name whose first ADDED comes after the pod's
    first ADDED and before its first DELETED.
    """
    keys = scope_keys(scope)
    pairs = req.select(
        "pod_uid", F.col("pvc_name").alias("name"), F.col("pod_namespace").alias("namespace"), "s",
        F.coalesce(F.col("pod_del_pos"), F.lit(AXIS_MAX)).alias("until"),
    ).distinct()
    # one sweep in log order: a claim added at the very end doesn't count
    added = claims.select(*keys, F.col("add_pos").alias("until"), F.col("add_pos").alias("last_add"), F.lit(False).alias("asked"))
    rows = added.unionByName(pairs.select(*keys, "until", F.lit(True).alias("asked")).distinct(), allowMissingColumns=True)
    last = latest(rows, keys, [F.col("until"), F.col("asked").desc()], F.floor(F.col("until") / F.lit(POS_BUCKET)), ["last_add"])
    j = shuffled(pairs).join(last.filter("asked and last_add is not null").drop("asked"), [*keys, "until"]).filter(F.col("last_add") > F.col("s"))
    who = claims.select(*keys, F.col("add_pos").alias("last_add"), "pvc_uid", F.col("c").alias("claim_create"))
    return j.join(shuffled(who), [*keys, "last_add"]).select(
        "pod_uid", F.col("name").alias("pvc_name"), "pvc_uid", "claim_create"
    )


def resolve_arrival_mounts(mounts: DataFrame, pods_fold: DataFrame, claims_fold: DataFrame, claims: DataFrame,
                           scope: str = "name") -> DataFrame:
    """Every mount request resolved in arrival order, backfilled, with purge flags."""
    keys = scope_keys(scope)
    positions = materialize(per_uid_positions(log_positions(pods_fold, claims_fold)))
    ac = materialize(arrival_claims(claims, positions))
    req = materialize(arrival_requests(mounts, positions))
    res = resolve_at_arrival(req, ac, scope)
    m = req.withColumn("name", F.col("pvc_name")).withColumn("tu", F.unix_micros("pod_create"))
    if scope == "namespace":
        m = m.withColumn("namespace", F.col("pod_namespace"))
    m = m.join(shuffled(res), [*keys, "s", "tu"], "left")
    bf = mount_backfill(req, ac, scope).withColumnRenamed("pvc_uid", "bf_uid").withColumnRenamed(
        "claim_create", "bf_create"
    )
    m = m.join(shuffled(bf), ["pod_uid", "pvc_name"], "left")
    replaced = F.col("bf_uid").isNotNull()
    return m.select(
        "pod_uid", "container_name", "pvc_name", "read_only",
        F.when(replaced, F.col("bf_uid")).otherwise(F.col("pvc_uid")).alias("pvc_uid"),
        F.when(replaced, F.col("bf_create")).otherwise(F.col("claim_create")).alias("claim_create"),
        "pod_create", "pod_delete", "pod_namespace",
    )


def pod_mounts_arrival(resolved: DataFrame) -> DataFrame:
    return purge_flags(resolved).filter(~F.col("purged")).select(*MOUNT_COLUMNS)
