"""Flatten nested objects: volume and claim specs, containers and their claim mounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions import backend_id, join_access_modes, join_command, quantity_to_bytes


def nfs_id(spec: str = "spec") -> Column:
    """Backend id of the volume's NFS export, 0 when it has none."""
    nfs = F.col(f"{spec}.nfs")
    return F.when(nfs.isNotNull(), backend_id(nfs["server"], nfs["path"])).otherwise(F.lit(0).cast("long"))


def iscsi_lun(spec: str = "spec") -> Column:
    return F.col(f"{spec}.iscsi.lun").try_cast("int")


def iscsi_fs_type(spec: str = "spec") -> Column:
    return F.coalesce(F.col(f"{spec}.iscsi.fsType"), F.lit(""))


def iscsi_id(spec: str = "spec") -> Column:
    """Backend id of the volume's iSCSI target; 0 when it has none or is NFS."""
    iscsi = F.col(f"{spec}.iscsi")
    has = F.col(f"{spec}.nfs").isNull() & iscsi.isNotNull()
    key = backend_id(iscsi["targetPortal"], iscsi["iqn"], iscsi_lun(spec), iscsi_fs_type(spec))
    return F.when(has, key).otherwise(F.lit(0).cast("long"))


def backend_type(spec: str = "spec") -> Column:
    return (
        F.when(F.col(f"{spec}.nfs").isNotNull(), "NFS")
        .when(F.col(f"{spec}.iscsi").isNotNull(), "ISCSI")
        .otherwise("Unknown")
    )


def volume_storage(spec: str = "spec") -> Column:
    return quantity_to_bytes(F.col(f"{spec}.capacity.storage"))


def claim_storage(spec: str = "spec") -> Column:
    return quantity_to_bytes(F.col(f"{spec}.resources.requests.storage"))


def access_modes(spec: str = "spec") -> Column:
    return join_access_modes(F.col(f"{spec}.accessModes"))


def volume_specs(pv_events: DataFrame) -> DataFrame:
    """Normalised volume ADDED and MODIFIED events: backend, bytes, access modes."""
    ev = pv_events.filter(F.col("type").isin("ADDED", "MODIFIED"))
    return ev.select(
        "uid",
        "rv",
        "observed_at",
        "type",
        "phase",
        backend_type().alias("backend_type"),
        F.col("spec.nfs.server").alias("nfs_server"),
        F.col("spec.nfs.path").alias("nfs_path"),
        F.col("spec.iscsi.targetPortal").alias("iscsi_portal"),
        F.col("spec.iscsi.iqn").alias("iscsi_iqn"),
        iscsi_lun().alias("iscsi_lun"),
        F.when(F.col("spec.iscsi").isNotNull(), iscsi_fs_type()).alias("iscsi_fs_type"),
        volume_storage().alias("storage_bytes"),
        access_modes().alias("access_modes"),
    )


def claim_specs(pvc_events: DataFrame) -> DataFrame:
    """Normalised claim ADDED and MODIFIED events: requested bytes, access modes."""
    ev = pvc_events.filter(F.col("type").isin("ADDED", "MODIFIED"))
    return ev.select(
        "uid",
        "rv",
        "observed_at",
        "type",
        "phase",
        claim_storage().alias("storage_bytes"),
        access_modes().alias("access_modes"),
    )


def pod_containers(first_added: DataFrame) -> DataFrame:
    """Container table from each pod's first ADDED (columns ``uid`` and ``spec``)."""
    c = first_added.select(F.col("uid").alias("pod_uid"), F.explode("spec.containers").alias("c"))
    return c.select(
        "pod_uid",
        F.col("c.name").alias("name"),
        F.col("c.image").alias("image"),
        join_command(F.col("c.command")).alias("command"),
    )


def container_claim_mounts(first_added: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Claim mounts of every container, from each pod's first ADDED.

    Each volume mount is looked up among the pod's volumes by name (the last
    one wins if several share it); only claim-backed volumes give a row.
    ``read_only`` is the mount's own flag, false when absent. Everything is
    array work inside one row, so there is no shuffle.
    """
    extra = extra or []
    c = first_added.select(
        F.col("uid").alias("pod_uid"), *extra, "spec.volumes", F.explode("spec.containers").alias("c")
    )
    m = c.select("pod_uid", *extra, "volumes", F.col("c.name").alias("container_name"),
                 F.explode("c.volumeMounts").alias("m"))
    vol = F.try_element_at(F.filter(F.col("volumes"), lambda v: v["name"] == F.col("m.name")), F.lit(-1))
    m = m.select(
        "pod_uid", *extra, "container_name", vol.alias("vol"),
        F.coalesce(F.col("m.readOnly").try_cast("boolean"), F.lit(False)).alias("read_only"),
    )
    m = m.filter(F.col("vol.persistentVolumeClaim").isNotNull())
    return m.select(
        "pod_uid",
        *extra,
        "container_name",
        F.col("vol.persistentVolumeClaim.claimName").alias("pvc_name"),
        "read_only",
    )
