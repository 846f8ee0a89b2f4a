"""Reference SQL (DuckDB dialect) for the history tables and the reports.

These statements restate what the Spark jobs compute in the most direct
form -- window functions for first/last, and plain range joins for the
as-of mount resolution -- so the tests can compare the two. They run over
views named ``watch_log``, ``cluster_listing`` and ``saved_versions``. The
range joins here are pairwise and only suitable for small test inputs; the
Spark jobs avoid them.
"""

from __future__ import annotations

_ASC = "observed_at, rv NULLS FIRST, kind, trank"
_DESC = "observed_at DESC, rv DESC NULLS LAST, kind DESC, trank DESC"

_QUANTITY_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))(?:[eE]([+-]?[0-9]+))?(Ki|Mi|Gi|Ti|Pi|Ei|k|M|G|T|P|E|m)?\s*$"


def _quantity(q: str) -> str:
    """Bytes of a quantity as exact integer arithmetic (HUGEINT), rounded up."""
    pat = _QUANTITY_PATTERN
    mant = f"regexp_extract({q}, '{pat}', 1)"
    expo = f"coalesce(TRY_CAST(nullif(regexp_extract({q}, '{pat}', 2), '') AS INTEGER), 0)"
    sfx = f"regexp_extract({q}, '{pat}', 3)"
    m_int = f"TRY_CAST(replace(replace({mant}, '.', ''), '+', '') AS HUGEINT)"
    m_scale = f"(CASE WHEN strpos({mant}, '.') > 0 THEN length({mant}) - strpos({mant}, '.') ELSE 0 END)"
    mult = (
        f"(CASE {sfx} WHEN 'Ki' THEN 1024::HUGEINT WHEN 'Mi' THEN (1024::HUGEINT)*1024 "
        f"WHEN 'Gi' THEN (1024::HUGEINT)*1024*1024 WHEN 'Ti' THEN (1024::HUGEINT)*1024*1024*1024 "
        f"WHEN 'Pi' THEN (1024::HUGEINT)*1024*1024*1024*1024 WHEN 'Ei' THEN (1024::HUGEINT)*1024*1024*1024*1024*1024 "
        f"WHEN 'k' THEN 1000::HUGEINT WHEN 'M' THEN (1000::HUGEINT)*1000 WHEN 'G' THEN (1000::HUGEINT)*1000*1000 "
        f"WHEN 'T' THEN (1000::HUGEINT)*1000*1000*1000 WHEN 'P' THEN (1000::HUGEINT)*1000*1000*1000*1000 "
        f"WHEN 'E' THEN (1000::HUGEINT)*1000*1000*1000*1000*1000 ELSE 1::HUGEINT END)"
    )
    p = f"({expo} - {m_scale} - (CASE WHEN {sfx} = 'm' THEN 3 ELSE 0 END))"
    num = f"({m_int} * {mult})"
    pow_pos = f"CAST('1' || repeat('0', greatest({p}, 0)) AS HUGEINT)"
    pow_neg = f"CAST('1' || repeat('0', greatest(-{p}, 0)) AS HUGEINT)"
    scaled = (
        f"(CASE WHEN {p} >= 0 THEN {num} * {pow_pos} "
        f"WHEN {num} >= 0 THEN ({num} + {pow_neg} - 1) // {pow_neg} "
        f"ELSE -((-{num}) // {pow_neg}) END)"
    )
    return (
        f"(CASE WHEN {q} IS NULL THEN 0::BIGINT WHEN regexp_full_match({q}, '{pat}') "
        f"THEN TRY_CAST({scaled} AS BIGINT) END)"
    )


def _framed(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL THEN 'N' ELSE length({x})::VARCHAR || ':' || {x} END)"


def _backend_id(*xs: str) -> str:
    key = "concat_ws('|', " + ", ".join(_framed(x) for x in xs) + ")"
    return f"(('0x' || substr(md5({key}), 1, 15))::BIGINT + 1)"


def _modes(j: str) -> str:
    lst = f"from_json({j}->'$.object.spec.accessModes', '[\"VARCHAR\"]')"
    return f"coalesce(array_to_string(list_filter({lst}, lambda x: x IS NOT NULL), ','), '')"


_NFS = "j->>'$.object.spec.nfs'"
_NFS_SERVER = "(j->>'$.object.spec.nfs.server')"
_NFS_PATH = "(j->>'$.object.spec.nfs.path')"
_ISCSI = "j->>'$.object.spec.iscsi'"
_PORTAL = "(j->>'$.object.spec.iscsi.targetPortal')"
_IQN = "(j->>'$.object.spec.iscsi.iqn')"
_LUN = "TRY_CAST(j->>'$.object.spec.iscsi.lun' AS INTEGER)"
_FS = "coalesce(j->>'$.object.spec.iscsi.fsType', '')"

HISTORY_CTES = f"""
raw AS (
  SELECT kind, observed_at, json,
         CASE WHEN json_valid(json) AND json_type(json) = 'OBJECT' THEN json::JSON END AS j
  FROM watch_log
),
decoded_all AS (
  SELECT kind, j->>'$.type' AS type, j->>'$.object.metadata.uid' AS uid,
         j->>'$.object.metadata.name' AS name, j->>'$.object.metadata.namespace' AS namespace,
         TRY_CAST(j->>'$.object.metadata.resourceVersion' AS BIGINT) AS rv, observed_at,
         CASE WHEN json_type(j, '$.object.status') = 'OBJECT' THEN j->>'$.object.status.phase' END AS phase,
         TRY_CAST(j->>'$.object.metadata.creationTimestamp' AS TIMESTAMPTZ) AS create_time,
         TRY_CAST(j->>'$.object.metadata.deletionTimestamp' AS TIMESTAMPTZ) AS delete_ts,
         json, j
  FROM raw
  WHERE j IS NOT NULL AND j->>'$.type' IN ('ADDED', 'MODIFIED', 'DELETED')
    AND coalesce(j->>'$.object.kind', '') <> 'Status' AND j->>'$.object.metadata.uid' IS NOT NULL
),
decoded AS (SELECT * EXCLUDE (j) FROM decoded_all),
ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CASE type WHEN 'ADDED' THEN 0 WHEN 'MODIFIED' THEN 1 ELSE 2 END AS trank,
           row_number() OVER (PARTITION BY kind, uid, type, rv ORDER BY observed_at, json) AS rn
    FROM decoded_all) WHERE rn = 1
),
pv_ev AS (
  SELECT *, {_quantity("(j->>'$.object.spec.capacity.storage')")} AS storage, {_modes("j")} AS access_modes,
         CASE WHEN {_NFS} IS NOT NULL THEN {_backend_id(_NFS_SERVER, _NFS_PATH)} ELSE 0 END AS nfs_id,
         CASE WHEN {_NFS} IS NULL AND {_ISCSI} IS NOT NULL THEN {_backend_id(_PORTAL, _IQN, _LUN + "::VARCHAR", _FS)} ELSE 0 END AS iscsi_id,
         j->>'$.object.spec.claimRef.uid' AS claim_ref
  FROM ev WHERE kind = 'persistentvolumes'
),
pvc_ev AS (
  SELECT *, {_quantity("(j->>'$.object.spec.resources.requests.storage')")} AS storage, {_modes("j")} AS access_modes
  FROM ev WHERE kind = 'persistentvolumeclaims'
),
pod_add AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY {_ASC}) AS rn
                 FROM ev WHERE kind = 'pods' AND type = 'ADDED') WHERE rn = 1
),
pod_del AS (
  SELECT uid, coalesce(delete_ts, observed_at) AS delete_time FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY {_DESC}) AS rn
    FROM ev WHERE kind = 'pods' AND type = 'DELETED') WHERE rn = 1
),
pod AS (
  SELECT a.uid, a.name, a.create_time, d.delete_time, a.namespace, a.json
  FROM pod_add a LEFT JOIN pod_del d USING (uid)
),
pv_add AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY {_ASC}) AS rn
                 FROM pv_ev WHERE type = 'ADDED') WHERE rn = 1
),
pv_upd AS (
  SELECT u.* FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY {_DESC}) AS rn
                   FROM pv_ev WHERE type = 'MODIFIED' AND phase = 'Available') u
  JOIN pv_add a USING (uid)
  WHERE u.rn = 1 AND (u.observed_at, u.rv, u.kind, u.trank) > (a.observed_at, a.rv, a.kind, a.trank)
),
pv_del AS (
  SELECT uid, coalesce(delete_ts, observed_at) AS delete_time FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY {_DESC}) AS rn
    FROM pv_ev WHERE type = 'DELETED') WHERE rn = 1
),
pv AS (
  SELECT a.uid, a.name, a.create_time, d.delete_time,
         coalesce(u.storage, a.storage) AS storage,
         CASE WHEN u.uid IS NOT NULL THEN u.access_modes ELSE a.access_modes END AS access_modes,
         CASE WHEN u.uid IS NOT NULL THEN u.json ELSE a.json END AS json,
         CASE WHEN u.uid IS NOT NULL THEN u.nfs_id ELSE a.nfs_id END AS nfs_id,
         CASE WHEN u.uid IS NOT NULL THEN u.iscsi_id ELSE a.iscsi_id END AS iscsi_id
  FROM pv_add a LEFT JOIN pv_upd u USING (uid) LEFT JOIN pv_del d USING (uid)
),
binds AS (
  SELECT claim_ref AS claim_uid, uid AS pv_uid, observed_at AS bind_time, observed_at, rv, kind, trank
  FROM pv_ev
  WHERE claim_ref IS NOT NULL AND (type = 'ADDED' OR (type = 'MODIFIED' AND phase = 'Bound'))
),
last_bind AS (
  SELECT claim_uid, pv_uid, bind_time FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_uid ORDER BY {_DESC}) AS rn FROM binds) WHERE rn = 1
),
pvc_add AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY {_DESC}) AS rn
                 FROM pvc_ev WHERE type = 'ADDED') WHERE rn = 1
),
pvc_upd AS (
  SELECT u.* FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY {_DESC}) AS rn
                   FROM pvc_ev WHERE type = 'MODIFIED' AND phase = 'Pending') u
  JOIN pvc_add a USING (uid)
  WHERE u.rn = 1 AND (u.observed_at, u.rv, u.kind, u.trank) > (a.observed_at, a.rv, a.kind, a.trank)
),
pvc_del AS (
  SELECT uid, coalesce(delete_ts, observed_at) AS delete_time FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY {_DESC}) AS rn
    FROM pvc_ev WHERE type = 'DELETED') WHERE rn = 1
),
pvc_uids AS (SELECT uid FROM pvc_add UNION SELECT claim_uid FROM last_bind),
pvc AS (
  SELECT k.uid, a.name, a.create_time, d.delete_time, b.bind_time, a.namespace,
         CASE WHEN u.uid IS NOT NULL THEN u.storage ELSE a.storage END AS storage,
         CASE WHEN u.uid IS NOT NULL THEN u.access_modes ELSE a.access_modes END AS access_modes,
         CASE WHEN u.uid IS NOT NULL THEN u.json ELSE a.json END AS json,
         b.pv_uid
  FROM pvc_uids k LEFT JOIN pvc_add a ON a.uid = k.uid LEFT JOIN pvc_upd u ON u.uid = k.uid
  LEFT JOIN pvc_del d ON d.uid = k.uid LEFT JOIN last_bind b ON b.claim_uid = k.uid
),
pod_spec AS (
  SELECT uid AS pod_uid, create_time AS t, namespace AS pod_ns,
         from_json(j->'$.object.spec', '{{"volumes": [{{"name": "VARCHAR", "persistentVolumeClaim": {{"claimName": "VARCHAR"}}}}],
            "containers": [{{"name": "VARCHAR", "image": "VARCHAR", "command": ["VARCHAR"],
                            "volumeMounts": [{{"name": "VARCHAR", "readOnly": "VARCHAR"}}]}}]}}') AS spec
  FROM pod_add
),
container AS (
  SELECT pod_uid, c.name AS name, c.image AS image,
         coalesce(array_to_string(list_filter(c.command, lambda x: x IS NOT NULL), ' '), '') AS command
  FROM (SELECT pod_uid, unnest(spec.containers) AS c FROM pod_spec)
),
mount_req AS (
  SELECT pod_uid, t, pod_ns, container_name,
         list_filter(vols, lambda v: v.name = m.name)[-1].persistentVolumeClaim AS pvcref,
         coalesce(TRY_CAST(m.readOnly AS BOOLEAN), false) AS read_only
  FROM (SELECT pod_uid, t, pod_ns, vols, c.name AS container_name, unnest(c.volumeMounts) AS m
        FROM (SELECT pod_uid, t, pod_ns, spec.volumes AS vols, unnest(spec.containers) AS c FROM pod_spec))
),
mounts AS (
  SELECT pod_uid, t, pod_ns, container_name, pvcref.claimName AS pvc_name, read_only
  FROM mount_req WHERE pvcref IS NOT NULL
),
named AS (
  SELECT uid AS pvc_uid, name, namespace, create_time AS c, delete_time AS d
  FROM pvc WHERE name IS NOT NULL AND create_time IS NOT NULL
),
q AS (SELECT DISTINCT pvc_name, t FROM mounts),
q_back AS (
  SELECT q.pvc_name, q.t, max(n.c) AS mb FROM q JOIN named n
    ON n.name = q.pvc_name AND n.c <= q.t AND (n.d IS NULL OR n.d >= q.t)
  GROUP BY ALL
),
q_fwd AS (
  SELECT q.pvc_name, q.t, min(n.c) AS mf FROM q JOIN named n
    ON n.name = q.pvc_name AND n.c >= q.t AND (n.d IS NULL OR n.d > q.t)
  GROUP BY ALL
),
resolved AS (
  SELECT m.*, n.pvc_uid, n.c AS claim_create,
         CASE WHEN b.mb IS NOT NULL THEN 'backward' WHEN f.mf IS NOT NULL THEN 'forward' ELSE 'unresolved' END AS step
  FROM mounts m
  LEFT JOIN q_back b ON b.pvc_name = m.pvc_name AND b.t = m.t
  LEFT JOIN q_fwd f ON f.pvc_name = m.pvc_name AND f.t = m.t
  LEFT JOIN named n ON n.name = m.pvc_name AND n.c = coalesce(b.mb, f.mf)
),
purged AS (
  SELECT r.pod_uid, count(*) AS dropped FROM resolved r JOIN pod p ON p.uid = r.pod_uid
  GROUP BY r.pod_uid
  HAVING bool_or(r.pvc_uid IS NOT NULL AND p.delete_time IS NOT NULL AND r.claim_create > p.delete_time)
),
pod_mount AS (
  SELECT pod_uid, pvc_uid, container_name, pvc_name, read_only FROM resolved
  WHERE pod_uid NOT IN (SELECT pod_uid FROM purged)
),
nfs_src AS (
  SELECT DISTINCT {_NFS_SERVER} AS server, {_NFS_PATH} AS path FROM pv_ev
  WHERE {_NFS} IS NOT NULL AND (type = 'ADDED' OR (type = 'MODIFIED' AND phase = 'Available'))
),
nfs AS (SELECT {_backend_id("server", "path")} AS id, server, path FROM nfs_src),
iscsi_src AS (
  SELECT DISTINCT {_PORTAL} AS target_portal, {_IQN} AS iqn, {_LUN} AS lun, {_FS} AS fs_type FROM pv_ev
  WHERE {_ISCSI} IS NOT NULL AND (type = 'ADDED' OR (type = 'MODIFIED' AND phase = 'Available'))
),
iscsi AS (
  SELECT {_backend_id("target_portal", "iqn", "lun::VARCHAR", "fs_type")} AS id, target_portal, iqn, lun, fs_type
  FROM iscsi_src
),
usage AS (
  SELECT p.uid AS pod_uid, p.name AS pod_name, p.namespace AS pod_namespace, p.create_time AS pod_create_time,
         p.delete_time AS pod_delete_time, m.container_name, m.read_only,
         c.uid AS pvc_uid, c.name AS pvc_name, c.namespace AS pvc_namespace, c.delete_time AS pvc_delete_time,
         v.uid AS pv_uid, v.name AS pv_name, v.storage, v.nfs_id, v.iscsi_id,
         CASE WHEN v.nfs_id <> 0 THEN 'NFS' WHEN v.iscsi_id <> 0 THEN 'ISCSI' ELSE 'Unknown' END AS volume_type
  FROM pod p JOIN pod_mount m ON m.pod_uid = p.uid JOIN pvc c ON c.uid = m.pvc_uid JOIN pv v ON v.uid = c.pv_uid
)
"""


def with_history(select: str) -> str:
    """A full statement: the history CTEs followed by ``select``."""
    return "WITH " + HISTORY_CTES.strip() + "\n" + select


DECODE_EVENTS_SQL = with_history(
    "SELECT kind, type, uid, name, namespace, rv, observed_at, phase, create_time, delete_ts, json FROM decoded"
)
REPLAY_DEDUP_SQL = with_history(
    "SELECT kind, type, uid, name, namespace, rv, observed_at, phase, create_time, delete_ts, json FROM ev"
)
POD_HISTORY_SQL = with_history("SELECT uid, name, create_time, delete_time, namespace, json FROM pod")
VOLUME_HISTORY_SQL = with_history(
    "SELECT uid, name, create_time, delete_time, storage, access_modes, json, nfs_id, iscsi_id FROM pv"
)
CLAIM_HISTORY_SQL = with_history(
    "SELECT uid, name, create_time, delete_time, bind_time, namespace, storage, access_modes, json, pv_uid FROM pvc"
)
POD_CONTAINERS_SQL = with_history("SELECT pod_uid, name, image, command FROM container")
NFS_BACKENDS_SQL = with_history(
    "SELECT id, server, CASE WHEN regexp_full_match(server, '([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})') "
    "AND list_bool_and(list_transform(string_split(server, '.'), lambda x: x::INTEGER <= 255)) THEN "
    "list_reduce(list_transform(string_split(server, '.'), lambda x: x::BIGINT), lambda a, b: a * 256 + b) END AS ip_addr, path FROM nfs"
)
ISCSI_BACKENDS_SQL = with_history("SELECT id, target_portal, iqn, lun, fs_type FROM iscsi")
POD_MOUNTS_SQL = with_history("SELECT pod_uid, pvc_uid, container_name, pvc_name, read_only FROM pod_mount")
MOUNT_PURGE_SQL = with_history("SELECT pod_uid, dropped FROM purged")
MOUNT_ASOF_BACKWARD_SQL = with_history(
    "SELECT pod_uid, container_name, pvc_name, read_only, pvc_uid FROM resolved WHERE step = 'backward'"
)
MOUNT_ASOF_FORWARD_SQL = with_history(
    "SELECT pod_uid, container_name, pvc_name, read_only, pvc_uid FROM resolved WHERE step = 'forward'"
)
MOUNT_UNRESOLVED_SQL = with_history(
    "SELECT pod_uid, container_name, pvc_name, read_only, pvc_uid FROM resolved WHERE step = 'unresolved'"
)


_ARRIVAL = """
pod_first_del AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY observed_at, rv NULLS FIRST, kind, trank) AS rn
                 FROM ev WHERE kind = 'pods' AND type = 'DELETED') WHERE rn = 1
),
claim_first_add AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY observed_at, rv NULLS FIRST, kind, trank) AS rn
                 FROM ev WHERE kind = 'persistentvolumeclaims' AND type = 'ADDED') WHERE rn = 1
),
claim_last_del AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY observed_at DESC, rv DESC NULLS LAST, kind DESC, trank DESC) AS rn
                 FROM ev WHERE kind = 'persistentvolumeclaims' AND type = 'DELETED') WHERE rn = 1
),
pos AS (
  SELECT uid, what, row_number() OVER (ORDER BY observed_at, rv NULLS FIRST, kind, trank) AS p FROM (
    SELECT uid, 'pod_add' AS what, observed_at, rv, kind, trank FROM pod_add
    UNION ALL SELECT uid, 'pod_del', observed_at, rv, kind, trank FROM pod_first_del
    UNION ALL SELECT uid, 'claim_add', observed_at, rv, kind, trank FROM claim_first_add
    UNION ALL SELECT uid, 'claim_del', observed_at, rv, kind, trank FROM claim_last_del)
),
areq AS (
  SELECT m.*, pa.p AS s, pd.p AS pod_del_p FROM mounts m
  JOIN pos pa ON pa.uid = m.pod_uid AND pa.what = 'pod_add'
  LEFT JOIN pos pd ON pd.uid = m.pod_uid AND pd.what = 'pod_del'
),
aclaims AS (
  SELECT n.*, ca.p AS add_p, cd.p AS del_p FROM named n
  JOIN pos ca ON ca.uid = n.pvc_uid AND ca.what = 'claim_add'
  LEFT JOIN pos cd ON cd.uid = n.pvc_uid AND cd.what = 'claim_del'
),
aq AS (SELECT DISTINCT pvc_name, t, s FROM areq),
a_back AS (
  SELECT q.pvc_name, q.t, q.s, max(c.c) AS mb FROM aq q JOIN aclaims c ON c.name = q.pvc_name AND c.add_p < q.s
    AND c.c <= q.t AND (c.del_p IS NULL OR c.del_p > q.s OR c.d >= q.t) GROUP BY ALL
),
a_fwd AS (
  SELECT q.pvc_name, q.t, q.s, min(c.c) AS mf FROM aq q JOIN aclaims c ON c.name = q.pvc_name AND c.add_p < q.s
    AND c.c >= q.t AND (c.del_p IS NULL OR c.del_p > q.s OR c.d > q.t) GROUP BY ALL
),
a_bf AS (
  SELECT r.pod_uid, r.pvc_name, arg_max(c.pvc_uid, c.add_p) AS bf_uid, arg_max(c.c, c.add_p) AS bf_create
  FROM (SELECT DISTINCT pod_uid, pvc_name, s, pod_del_p FROM areq) r JOIN aclaims c ON c.name = r.pvc_name
    AND c.add_p > r.s AND (r.pod_del_p IS NULL OR c.add_p < r.pod_del_p)
  GROUP BY r.pod_uid, r.pvc_name
),
a_res AS (
  SELECT m.pod_uid, m.container_name, m.pvc_name, m.read_only,
         coalesce(bf.bf_uid, c.pvc_uid) AS pvc_uid,
         CASE WHEN bf.bf_uid IS NOT NULL THEN bf.bf_create ELSE c.c END AS claim_create
  FROM areq m
  LEFT JOIN a_back b ON b.pvc_name = m.pvc_name AND b.t = m.t AND b.s = m.s
  LEFT JOIN a_fwd f ON f.pvc_name = m.pvc_name AND f.t = m.t AND f.s = m.s
  LEFT JOIN aclaims c ON c.name = m.pvc_name AND c.c = coalesce(b.mb, f.mf) AND c.add_p < m.s
  LEFT JOIN a_bf bf ON bf.pod_uid = m.pod_uid AND bf.pvc_name = m.pvc_name
),
a_purged AS (
  SELECT r.pod_uid FROM a_res r JOIN pod p ON p.uid = r.pod_uid GROUP BY r.pod_uid
  HAVING bool_or(r.pvc_uid IS NOT NULL AND p.delete_time IS NOT NULL AND r.claim_create > p.delete_time)
)
"""


def with_arrival(select: str) -> str:
    return "WITH " + HISTORY_CTES.strip() + ",\n" + _ARRIVAL.strip() + "\n" + select


POD_MOUNTS_ARRIVAL_SQL = with_arrival(
    "SELECT pod_uid, pvc_uid, container_name, pvc_name, read_only FROM a_res "
    "WHERE pod_uid NOT IN (SELECT pod_uid FROM a_purged)"
)
MOUNT_BACKFILL_SQL = with_arrival("SELECT pod_uid, pvc_name, bf_uid AS pvc_uid FROM a_bf")

_OK = "j IS NOT NULL"
_IS_EVENT = (
    "(j IS NOT NULL AND j->>'$.type' IN ('ADDED', 'MODIFIED', 'DELETED') "
    "AND coalesce(j->>'$.object.kind', '') <> 'Status' AND j->>'$.object.metadata.uid' IS NOT NULL)"
)
_IS_STATUS = (
    "(j IS NOT NULL AND ((j->>'$.type' = 'ERROR' AND j->>'$.object.kind' = 'Status') "
    "OR (j->>'$.type' IS NULL AND (j->'$.object') IS NULL AND j->>'$.kind' = 'Status')))"
)
STATUS_EVENTS_SQL = with_history(
    f"SELECT kind, observed_at, CASE WHEN {_IS_STATUS} THEN 'status' ELSE 'undecodable' END AS category, "
    f"CASE WHEN {_IS_STATUS} THEN TRY_CAST(CASE WHEN (j->'$.object') IS NOT NULL THEN j->>'$.object.code' "
    f"ELSE j->>'$.code' END AS INTEGER) END AS code, "
    f"CASE WHEN {_IS_STATUS} THEN CASE WHEN (j->'$.object') IS NOT NULL THEN j->>'$.object.reason' "
    f"ELSE j->>'$.reason' END END AS reason, json FROM raw WHERE NOT coalesce({_IS_EVENT}, false)"
)
NAMESPACE_SCOPE_SQL = with_history(
    "SELECT kind, type, uid, name, namespace, rv, observed_at, phase, create_time, delete_ts, json FROM decoded "
    "WHERE kind = 'persistentvolumes' OR namespace = 'default'"
)
_ROUTE_SRC = "(SELECT *, j->>'$.object.spec.claimRef.uid' AS ref FROM decoded_all)"
ROUTE_EVENTS_SQL = with_history(
    "SELECT kind, uid, rv, observed_at, type, action, target_uid FROM ("
    f"SELECT *, 'pod_insert' AS action, uid AS target_uid FROM {_ROUTE_SRC} WHERE kind = 'pods' AND type = 'ADDED' "
    f"UNION ALL SELECT *, 'pod_close', uid FROM {_ROUTE_SRC} WHERE kind = 'pods' AND type = 'DELETED' "
    f"UNION ALL SELECT *, 'pv_insert', uid FROM {_ROUTE_SRC} WHERE kind = 'persistentvolumes' AND type = 'ADDED' "
    f"UNION ALL SELECT *, 'pvc_bind', ref FROM {_ROUTE_SRC} WHERE kind = 'persistentvolumes' AND ref IS NOT NULL "
    f"AND (type = 'ADDED' OR (type = 'MODIFIED' AND phase = 'Bound')) "
    f"UNION ALL SELECT *, 'quarantine', uid FROM {_ROUTE_SRC} WHERE kind = 'persistentvolumes' AND type = 'MODIFIED' "
    f"AND phase = 'Bound' AND ref IS NULL "
    f"UNION ALL SELECT *, 'pv_update', uid FROM {_ROUTE_SRC} WHERE kind = 'persistentvolumes' AND type = 'MODIFIED' "
    f"AND phase = 'Available' "
    f"UNION ALL SELECT *, 'pv_close', uid FROM {_ROUTE_SRC} WHERE kind = 'persistentvolumes' AND type = 'DELETED' "
    f"UNION ALL SELECT *, 'pvc_upsert', uid FROM {_ROUTE_SRC} WHERE kind = 'persistentvolumeclaims' AND type = 'ADDED' "
    f"UNION ALL SELECT *, 'pvc_update', uid FROM {_ROUTE_SRC} WHERE kind = 'persistentvolumeclaims' "
    f"AND type = 'MODIFIED' AND phase = 'Pending' "
    f"UNION ALL SELECT *, 'pvc_close', uid FROM {_ROUTE_SRC} WHERE kind = 'persistentvolumeclaims' AND type = 'DELETED')"
)
RESUME_AFTER_VERSION_SQL = with_history(
    "SELECT d.kind, d.type, d.uid, d.name, d.namespace, d.rv, d.observed_at, d.phase, d.create_time, d.delete_ts, d.json "
    "FROM decoded d LEFT JOIN (SELECT resource, max(TRY_CAST(resource_version AS DECIMAL(38,0))) AS saved "
    "FROM saved_versions WHERE namespace = CASE WHEN resource = 'persistentvolumes' THEN 'default' ELSE '' END "
    "GROUP BY resource) s ON s.resource = d.kind WHERE s.saved IS NULL OR CAST(d.rv AS DECIMAL(38,0)) > s.saved"
)
CONTAINER_CLAIM_MOUNTS_SQL = with_history("SELECT pod_uid, container_name, pvc_name, read_only FROM mounts")
VOLUME_SPECS_SQL = with_history(
    f"SELECT uid, rv, observed_at, type, phase, CASE WHEN {_NFS} IS NOT NULL THEN 'NFS' WHEN {_ISCSI} IS NOT NULL "
    f"THEN 'ISCSI' ELSE 'Unknown' END AS backend_type, {_NFS_SERVER} AS nfs_server, {_NFS_PATH} AS nfs_path, "
    f"{_PORTAL} AS iscsi_portal, {_IQN} AS iscsi_iqn, {_LUN} AS iscsi_lun, "
    f"CASE WHEN {_ISCSI} IS NOT NULL THEN {_FS} END AS iscsi_fs_type, storage AS storage_bytes, access_modes "
    f"FROM pv_ev WHERE type IN ('ADDED', 'MODIFIED')"
)
CLAIM_SPECS_SQL = with_history(
    "SELECT uid, rv, observed_at, type, phase, storage AS storage_bytes, access_modes FROM pvc_ev "
    "WHERE type IN ('ADDED', 'MODIFIED')"
)
POD_INSERT_SQL = with_history("SELECT uid, name, namespace, create_time, json FROM pod_add")
POD_CLOSE_SQL = with_history("SELECT d.uid, d.delete_time FROM pod_del d JOIN pod_add a USING (uid)")
PV_INSERT_SQL = with_history(
    "SELECT uid, name, create_time, storage, access_modes, json, nfs_id, iscsi_id FROM pv_add"
)
PV_UPDATE_SQL = with_history("SELECT uid, storage, access_modes, nfs_id, iscsi_id, json FROM pv_upd")
PV_CLOSE_SQL = with_history("SELECT d.uid, d.delete_time FROM pv_del d JOIN pv_add a USING (uid)")
PVC_UPSERT_SQL = with_history("SELECT uid, name, namespace, create_time, storage, access_modes, json FROM pvc_add")
PVC_UPDATE_SQL = with_history("SELECT uid, storage, access_modes, json FROM pvc_upd")
PVC_BIND_SQL = with_history(
    "SELECT claim_uid AS pvc_uid, pv_uid, bind_time, claim_uid NOT IN (SELECT uid FROM pvc_add) AS stub FROM last_bind"
)
PVC_CLOSE_SQL = with_history("SELECT d.uid, d.delete_time FROM pvc_del d JOIN pvc_uids k ON k.uid = d.uid")
CROSS_NAMESPACE_MOUNTS_SQL = with_history(
    "SELECT m.pod_uid, p.namespace AS pod_namespace, m.container_name, m.pvc_name, m.pvc_uid, "
    "c.namespace AS pvc_namespace FROM pod_mount m JOIN pod p ON p.uid = m.pod_uid JOIN pvc c ON c.uid = m.pvc_uid "
    "WHERE p.namespace IS DISTINCT FROM c.namespace"
)
POD_MOUNTS_BY_NAMESPACE_SQL = with_history(
    "SELECT pod_uid, pvc_uid, container_name, pvc_name, read_only FROM ("
    "SELECT m.*, n.pvc_uid, n.c AS claim_create, p.delete_time AS pod_delete FROM mounts m JOIN pod p ON p.uid = m.pod_uid "
    "LEFT JOIN named n ON n.name = m.pvc_name AND n.namespace = m.pod_ns AND n.c = coalesce("
    "(SELECT max(b.c) FROM named b WHERE b.name = m.pvc_name AND b.namespace = m.pod_ns AND b.c <= m.t "
    "AND (b.d IS NULL OR b.d >= m.t)), "
    "(SELECT min(f.c) FROM named f WHERE f.name = m.pvc_name AND f.namespace = m.pod_ns AND f.c >= m.t "
    "AND (f.d IS NULL OR f.d > m.t)))) r "
    "WHERE pod_uid NOT IN (SELECT x.pod_uid FROM ("
    "SELECT m.pod_uid, n.pvc_uid, n.c AS cc, p.delete_time AS pd FROM mounts m JOIN pod p ON p.uid = m.pod_uid "
    "JOIN named n ON n.name = m.pvc_name AND n.namespace = m.pod_ns AND n.c = coalesce("
    "(SELECT max(b.c) FROM named b WHERE b.name = m.pvc_name AND b.namespace = m.pod_ns AND b.c <= m.t "
    "AND (b.d IS NULL OR b.d >= m.t)), "
    "(SELECT min(f.c) FROM named f WHERE f.name = m.pvc_name AND f.namespace = m.pod_ns AND f.c >= m.t "
    "AND (f.d IS NULL OR f.d > m.t)))) x WHERE x.pd IS NOT NULL AND x.cc > x.pd)"
)
_APPLIED = """(
  SELECT 'pods' AS resource, observed_at, rv, kind, trank FROM pod_add
  UNION ALL SELECT 'pods', observed_at, rv, kind, trank FROM ev WHERE kind = 'pods' AND type = 'DELETED'
  UNION ALL SELECT 'persistentvolumes', observed_at, rv, kind, trank FROM pv_add
  UNION ALL SELECT 'persistentvolumes', observed_at, rv, kind, trank FROM pv_ev
    WHERE (type = 'MODIFIED' AND phase = 'Available') OR type = 'DELETED'
  UNION ALL SELECT 'persistentvolumes', observed_at, rv, kind, trank FROM binds
  UNION ALL SELECT 'persistentvolumeclaims', observed_at, rv, kind, trank FROM pvc_ev
    WHERE type IN ('ADDED', 'DELETED') OR (type = 'MODIFIED' AND phase = 'Pending')
)"""
RESOURCE_VERSIONS_SQL = with_history(
    "SELECT resource, CASE WHEN resource = 'persistentvolumes' THEN 'default' ELSE '' END AS namespace, "
    "CAST(arg_max(rv, (observed_at, rv, kind, trank)) AS VARCHAR) AS resource_version FROM "
    + _APPLIED + " GROUP BY resource"
)

_EPOCHS = """(
  SELECT e.*, (SELECT count(*) FROM raw r WHERE r.kind = e.kind AND r.observed_at <= e.observed_at
               AND r.j IS NOT NULL AND ((r.j->>'$.type' = 'ERROR' AND r.j->>'$.object.kind' = 'Status')
                 OR (r.j->>'$.type' IS NULL AND (r.j->'$.object') IS NULL AND r.j->>'$.kind' = 'Status'))
               AND TRY_CAST(CASE WHEN (r.j->'$.object') IS NOT NULL THEN r.j->>'$.object.code'
                                 ELSE r.j->>'$.code' END AS INTEGER) = 410) AS epoch
  FROM ev e
)"""
RELIST_RECOVERY_SQL = with_history(
    "SELECT x.kind, CAST(x.epoch AS INTEGER) AS epoch, count(*) AS events, "
    "count(*) FILTER (WHERE x.type = 'ADDED' AND x.epoch > f.fe) AS relisted, "
    "(SELECT count(*) FROM (SELECT kind, uid, min(epoch) AS fe FROM " + _EPOCHS + " WHERE type = 'ADDED' GROUP BY ALL) g "
    "WHERE g.kind = x.kind AND g.fe = x.epoch) AS new_objects "
    "FROM " + _EPOCHS + " x LEFT JOIN (SELECT kind, uid, min(epoch) AS fe FROM " + _EPOCHS + " WHERE type = 'ADDED' "
    "GROUP BY ALL) f ON f.kind = x.kind AND f.uid = x.uid GROUP BY x.kind, x.epoch"
)
_ORDER = "observed_at, rv NULLS FIRST, trank"
CLAIM_SPEC_HISTORY_SQL = with_history(
    f"SELECT uid AS pvc_uid, observed_at AS valid_from, lead(observed_at) OVER (PARTITION BY uid ORDER BY {_ORDER}) "
    f"AS valid_to, storage, access_modes FROM (SELECT *, row_number() OVER o AS rn, lag(storage) OVER o AS ps, "
    f"lag(access_modes) OVER o AS pm FROM pvc_ev WHERE type = 'ADDED' OR (type = 'MODIFIED' AND phase = 'Pending') "
    f"WINDOW o AS (PARTITION BY uid ORDER BY {_ORDER})) "
    f"WHERE rn = 1 OR ps IS DISTINCT FROM storage OR pm IS DISTINCT FROM access_modes"
)
_PV_VERSIONS = (
    f"(SELECT e.*, CASE WHEN {_NFS} IS NOT NULL THEN 'NFS' WHEN {_ISCSI} IS NOT NULL THEN 'ISCSI' ELSE 'Unknown' END AS bt, "
    f"{_NFS_SERVER} AS ns_, {_NFS_PATH} AS np_, {_PORTAL} AS ip_, {_IQN} AS iq_, {_LUN} AS il_, "
    f"CASE WHEN {_ISCSI} IS NOT NULL THEN {_FS} END AS if_ FROM pv_ev e "
    f"JOIN (SELECT uid, observed_at AS a_o, rv AS a_rv, kind AS a_k, trank AS a_t FROM pv_add) a USING (uid) "
    f"WHERE (e.type = 'ADDED' AND (e.observed_at, e.rv, e.trank) = (a.a_o, a.a_rv, a.a_t)) "
    f"OR (e.type = 'MODIFIED' AND e.phase = 'Available' "
    f"AND (e.observed_at, e.rv, e.kind, e.trank) > (a.a_o, a.a_rv, a.a_k, a.a_t)))"
)
_PV_FIELDS = ["storage", "access_modes", "bt", "ns_", "np_", "ip_", "iq_", "il_", "if_"]
VOLUME_SPEC_HISTORY_SQL = with_history(
    f"SELECT uid AS pv_uid, observed_at AS valid_from, lead(observed_at) OVER (PARTITION BY uid ORDER BY {_ORDER}) "
    f"AS valid_to, storage, access_modes, bt AS backend_type, ns_ AS nfs_server, np_ AS nfs_path FROM ("
    f"SELECT *, row_number() OVER o AS rn, "
    + ", ".join(f"lag({c}) OVER o AS p_{c}" for c in _PV_FIELDS)
    + f" FROM {_PV_VERSIONS} WINDOW o AS (PARTITION BY uid ORDER BY {_ORDER})) WHERE rn = 1 OR "
    + " OR ".join(f"p_{c} IS DISTINCT FROM {c}" for c in _PV_FIELDS)
)


def _lists(src: str, name: str) -> str:
    return (
        f"(SELECT pod_uid, container_name, pvc_name, list_sort(list(coalesce(pvc_uid, ''))) AS {name} "
        f"FROM {src} GROUP BY ALL)"
    )


MOUNT_MODE_DIFFERENCES_SQL = with_arrival(
    "SELECT pod_uid, container_name, pvc_name, coalesce(e.event_time_uids, []) AS event_time_uids, "
    "coalesce(a.arrival_uids, []) AS arrival_uids FROM " + _lists("pod_mount", "event_time_uids") + " e FULL JOIN "
    + _lists("(SELECT * FROM a_res WHERE pod_uid NOT IN (SELECT pod_uid FROM a_purged))", "arrival_uids")
    + " a USING (pod_uid, container_name, pvc_name) "
    "WHERE coalesce(e.event_time_uids, []) <> coalesce(a.arrival_uids, [])"
)

WATCH_LOG_SCAN_SQL = "SELECT kind, observed_at, json FROM watch_log"
TABLE_COUNTS_SQL = with_history(
    "SELECT 'nfs' AS \"table\", count(*) AS rows FROM nfs UNION ALL SELECT 'iscsi', count(*) FROM iscsi "
    "UNION ALL SELECT 'pv', count(*) FROM pv UNION ALL SELECT 'pvc', count(*) FROM pvc "
    "UNION ALL SELECT 'pod', count(*) FROM pod UNION ALL SELECT 'pod_mount', count(*) FROM pod_mount "
    "UNION ALL SELECT 'container', count(*) FROM container "
    "UNION ALL SELECT 'resource_version', count(DISTINCT resource) FROM " + _APPLIED
)
STREAM_EVENT_RATE_SQL = with_history(
    f"SELECT kind, to_timestamp(floor(epoch(observed_at) / 600) * 600) AS window_start, "
    f"to_timestamp(floor(epoch(observed_at) / 600) * 600 + 600) AS window_end, count(*) AS lines, "
    f"count(*) FILTER (WHERE coalesce({_IS_EVENT}, false)) AS events FROM raw GROUP BY ALL"
)
RUNNING_POD_NODES_SQL = with_history(
    "SELECT name, namespace, json->>'$.object.spec.nodeName' AS node FROM pod WHERE delete_time IS NULL"
)
