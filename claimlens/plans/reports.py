"""The standard reports over the history tables.

All joins are inner equi-joins with bag semantics, and deleted objects are
included unless a report says otherwise. "Usage" rows are
pod ⋈ pod_mount ⋈ claim ⋈ volume. Join strategies are left to the optimizer:
adaptive execution broadcasts a side only when its measured size is under
the broadcast threshold, and splits skewed join partitions (a claim mounted
by very many pods) at run time.

Each function takes any object with the table attributes of
:class:`claimlens.plans.history.HistoryTables` (``pod``, ``pv``, ``pvc``,
``pod_mount``, ``nfs``, ``iscsi``, ``container``), so the same code runs on
freshly built or on stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import volume_type


def usage(h) -> DataFrame:
    """Resolved mount rows with their pod, claim and volume columns."""
    pod = h.pod.select(
        F.col("uid").alias("pod_uid"),
        F.col("name").alias("pod_name"),
        F.col("namespace").alias("pod_namespace"),
        F.col("create_time").alias("pod_create_time"),
        F.col("delete_time").alias("pod_delete_time"),
    )
    mount = h.pod_mount.filter(F.col("pvc_uid").isNotNull()).select(
        "pod_uid", "pvc_uid", "container_name", "read_only"
    )
    pvc = h.pvc.select(
        F.col("uid").alias("pvc_uid"),
        F.col("name").alias("pvc_name"),
        F.col("namespace").alias("pvc_namespace"),
        F.col("create_time").alias("pvc_create_time"),
        F.col("delete_time").alias("pvc_delete_time"),
        "pv_uid",
    )
    pv = h.pv.select(
        F.col("uid").alias("pv_uid"),
        F.col("name").alias("pv_name"),
        F.col("storage"),
        F.col("nfs_id"),
        F.col("iscsi_id"),
        F.col("create_time").alias("pv_create_time"),
        F.col("delete_time").alias("pv_delete_time"),
    )
    u = mount.join(pod, "pod_uid").join(pvc, "pvc_uid").join(pv, "pv_uid")
    return u.withColumn("volume_type", volume_type(F.col("nfs_id"), F.col("iscsi_id")))


R1_COLUMNS = ["pod_name", "container_name", "pvc_name", "pv_name", "volume_type"]


def volumes_for_pods(h) -> DataFrame:
    """Every resolved container mount of a bound claim, with volume and backend type."""
    return usage(h).select(*R1_COLUMNS)


def volumes_for_pods_running(h) -> DataFrame:
    """The usage report for pods not deleted."""
    return usage(h).filter(F.col("pod_delete_time").isNull()).select(*R1_COLUMNS)


def volumes_for_pods_stopped(h) -> DataFrame:
    """The usage report for deleted pods, with their lifetimes."""
    u = usage(h).filter(F.col("pod_delete_time").isNotNull())
    return u.select(
        "pod_name", "container_name", "pod_create_time", "pod_delete_time", "pvc_name", "pv_name", "volume_type"
    )


def nfs_volumes_for_pods(h) -> DataFrame:
    """Usage rows on NFS volumes with the export's server text and path."""
    nfs = h.nfs.select(F.col("id").alias("nfs_id"), "server", "path")
    u = usage(h).join(nfs, "nfs_id")
    return u.select(
        "pod_name",
        "container_name",
        "pvc_name",
        "pv_name",
        F.col("server").alias("volume_ip_address"),
        F.col("path").alias("mount_path"),
    )


def iscsi_volumes_for_pods(h) -> DataFrame:
    """Usage rows on iSCSI volumes with the target."""
    iscsi = h.iscsi.select(F.col("id").alias("iscsi_id"), "target_portal", "iqn", "lun", "fs_type")
    u = usage(h).join(iscsi, "iscsi_id")
    return u.select("pod_name", "container_name", "pvc_name", "pv_name", "target_portal", "iqn", "lun", "fs_type")


def pods_for_released_volumes(h) -> DataFrame:
    """Who used NFS volumes whose claim has been deleted (volume phase is not consulted)."""
    nfs = h.nfs.select(F.col("id").alias("nfs_id"), "server", "path")
    u = usage(h).filter(F.col("pvc_delete_time").isNotNull()).join(nfs, "nfs_id")
    return u.select(F.col("server").alias("ip_address"), "path", "pv_name", "pod_name", "container_name")


def pods_per_volume(h) -> DataFrame:
    """Mount rows per bound claim (two containers of one pod count twice)."""
    counts = h.pod_mount.filter(F.col("pvc_uid").isNotNull()).groupBy("pvc_uid").agg(F.count(F.lit(1)).alias("pod_count"))
    pvc = h.pvc.select(F.col("uid").alias("pvc_uid"), F.col("name").alias("pvc_name"), "pv_uid")
    pv = h.pv.select(F.col("uid").alias("pv_uid"), F.col("name").alias("pv_name"))
    return counts.join(pvc, "pvc_uid").join(pv, "pv_uid").select("pv_name", "pvc_name", "pod_count")


def volumes_per_pod(h) -> DataFrame:
    """Resolved mount rows per pod; 0 when all of its mounts are unresolved."""
    counts = h.pod_mount.groupBy("pod_uid").agg(F.count("pvc_uid").alias("volume_count"))
    pod = h.pod.select(F.col("uid").alias("pod_uid"), F.col("name").alias("pod_name"))
    return counts.join(pod, "pod_uid").select("pod_name", "pod_uid", "volume_count")


def unused_claims(h) -> DataFrame:
    """Bound claims that no pod ever mounted, deleted claims and stubs included."""
    used = h.pod_mount.filter(F.col("pvc_uid").isNotNull()).select(F.col("pvc_uid").alias("uid"))
    pvc = h.pvc.join(used, "uid", "left_anti")
    pv = h.pv.select(F.col("uid").alias("pv_uid"), F.col("name").alias("pv_name"), "nfs_id", "iscsi_id")
    j = pvc.join(pv, "pv_uid")
    return j.select(F.col("name").alias("pvc_name"), "pv_name", volume_type(F.col("nfs_id"), F.col("iscsi_id")).alias("volume_type"))


def volumes_for_namespace(h) -> DataFrame:
    """Distinct NFS volumes ever bound to claims of each namespace."""
    pv = h.pv.select(F.col("uid").alias("pv_uid"), F.col("name").alias("pv_name"), "nfs_id")
    nfs = h.nfs.select(F.col("id").alias("nfs_id"), F.col("server").alias("ip_address"), "path")
    j = h.pvc.select("namespace", "pv_uid").join(pv, "pv_uid").join(nfs, "nfs_id")
    return j.select("namespace", "pv_name", "ip_address", "path").distinct()


def pv_durations(h) -> DataFrame:
    """Volume lifetimes ordered by deletion time, live volumes first."""
    return h.pv.select("name", "create_time", "delete_time").orderBy(F.asc_nulls_first("delete_time"))


def resource_counts(h) -> DataFrame:
    """All-time row counts of the pod, claim and volume tables, as one row."""
    tagged = (
        h.pod.select(F.lit("pod").alias("t"))
        .unionByName(h.pvc.select(F.lit("pvc").alias("t")))
        .unionByName(h.pv.select(F.lit("pv").alias("t")))
    )
    return tagged.agg(
        F.count_if(F.col("t") == "pod").alias("pod_count"),
        F.count_if(F.col("t") == "pvc").alias("pvc_count"),
        F.count_if(F.col("t") == "pv").alias("pv_count"),
    )
