"""Reference SQL (DuckDB) for the reports, over the history CTEs."""

from claimlens.plans.history_sql import with_history

VOLUMES_FOR_PODS_SQL = with_history("SELECT pod_name, container_name, pvc_name, pv_name, volume_type FROM usage")
VOLUMES_FOR_PODS_RUNNING_SQL = with_history(
    "SELECT pod_name, container_name, pvc_name, pv_name, volume_type FROM usage WHERE pod_delete_time IS NULL"
)
VOLUMES_FOR_PODS_STOPPED_SQL = with_history(
    "SELECT pod_name, container_name, pod_create_time, pod_delete_time, pvc_name, pv_name, volume_type "
    "FROM usage WHERE pod_delete_time IS NOT NULL"
)
NFS_VOLUMES_FOR_PODS_SQL = with_history(
    "SELECT pod_name, container_name, pvc_name, pv_name, n.server AS volume_ip_address, n.path AS mount_path "
    "FROM usage u JOIN nfs n ON n.id = u.nfs_id"
)
ISCSI_VOLUMES_FOR_PODS_SQL = with_history(
    "SELECT pod_name, container_name, pvc_name, pv_name, i.target_portal, i.iqn, i.lun, i.fs_type "
    "FROM usage u JOIN iscsi i ON i.id = u.iscsi_id"
)
PODS_FOR_RELEASED_VOLUMES_SQL = with_history(
    "SELECT n.server AS ip_address, n.path, pv_name, pod_name, container_name "
    "FROM usage u JOIN nfs n ON n.id = u.nfs_id WHERE u.pvc_delete_time IS NOT NULL"
)
PODS_PER_VOLUME_SQL = with_history(
    "SELECT v.name AS pv_name, c.name AS pvc_name, k.n AS pod_count "
    "FROM (SELECT pvc_uid, count(*) AS n FROM pod_mount WHERE pvc_uid IS NOT NULL GROUP BY pvc_uid) k "
    "JOIN pvc c ON c.uid = k.pvc_uid JOIN pv v ON v.uid = c.pv_uid"
)
VOLUMES_PER_POD_SQL = with_history(
    "SELECT p.name AS pod_name, p.uid AS pod_uid, k.n AS volume_count "
    "FROM (SELECT pod_uid, count(pvc_uid) AS n FROM pod_mount GROUP BY pod_uid) k JOIN pod p ON p.uid = k.pod_uid"
)
UNUSED_CLAIMS_SQL = with_history(
    "SELECT c.name AS pvc_name, v.name AS pv_name, "
    "CASE WHEN v.nfs_id <> 0 THEN 'NFS' WHEN v.iscsi_id <> 0 THEN 'ISCSI' ELSE 'Unknown' END AS volume_type "
    "FROM pvc c JOIN pv v ON v.uid = c.pv_uid "
    "WHERE c.uid NOT IN (SELECT pvc_uid FROM pod_mount WHERE pvc_uid IS NOT NULL)"
)
VOLUMES_FOR_NAMESPACE_SQL = with_history(
    "SELECT DISTINCT c.namespace, v.name AS pv_name, n.server AS ip_address, n.path "
    "FROM pvc c JOIN pv v ON v.uid = c.pv_uid JOIN nfs n ON n.id = v.nfs_id"
)
PV_DURATIONS_SQL = with_history("SELECT name, create_time, delete_time FROM pv ORDER BY delete_time ASC NULLS FIRST")
RESOURCE_COUNTS_SQL = with_history(
    "SELECT (SELECT count(*) FROM pod) AS pod_count, (SELECT count(*) FROM pvc) AS pvc_count, "
    "(SELECT count(*) FROM pv) AS pv_count"
)
