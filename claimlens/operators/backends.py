"""Deduplicated storage backends: NFS exports and iSCSI targets.

Both are fed by every volume ADDED event and every MODIFIED event while the
volume is Available, so an export a volume moved away from stays listed.
Ids are content hashes of the natural key, so volume rows carry the same id
without a lookup join, and no global sequence is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import backend_id, ipv4_to_long
from claimlens.operators.flatten import iscsi_fs_type, iscsi_lun


def _sources(pv_events: DataFrame) -> DataFrame:
    typ, phase = F.col("type"), F.col("phase")
    return pv_events.filter((typ == "ADDED") | ((typ == "MODIFIED") & (phase == "Available")))


def nfs_backends(pv_events: DataFrame) -> DataFrame:
    """One row per distinct (server, path); ip_addr for dotted IPv4 servers."""
    src = _sources(pv_events).filter(F.col("spec.nfs").isNotNull())
    exports = src.select(F.col("spec.nfs.server").alias("server"), F.col("spec.nfs.path").alias("path")).distinct()
    return exports.select(
        backend_id(F.col("server"), F.col("path")).alias("id"),
        "server",
        ipv4_to_long(F.col("server")).alias("ip_addr"),
        "path",
    )


def iscsi_backends(pv_events: DataFrame) -> DataFrame:
    """One row per distinct (target_portal, iqn, lun, fs_type); absent fsType is ''."""
    src = _sources(pv_events).filter(F.col("spec.iscsi").isNotNull())
    targets = src.select(
        F.col("spec.iscsi.targetPortal").alias("target_portal"),
        F.col("spec.iscsi.iqn").alias("iqn"),
        iscsi_lun().alias("lun"),
        iscsi_fs_type().alias("fs_type"),
    ).distinct()
    key = backend_id(F.col("target_portal"), F.col("iqn"), F.col("lun"), F.col("fs_type"))
    return targets.select(key.alias("id"), "target_portal", "iqn", "lun", "fs_type")
