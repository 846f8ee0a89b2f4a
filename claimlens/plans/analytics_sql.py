"""Reference SQL (DuckDB) for the analytics, written as direct brute-force statements.

``as_of`` is the end of the capture, as in the registered jobs. Interval
questions are answered by pairwise joins and per-day expansion here, which
is only suitable for test-sized inputs.
"""

from claimlens.plans.history_sql import with_history

AS_OF = "(SELECT max(observed_at) FROM watch_log)"


def _day(x: str) -> str:
    """UTC day start of a TIMESTAMPTZ as a plain timestamp, whatever the session time zone."""
    return f"date_trunc('day', ({x}) AT TIME ZONE 'UTC')"


def _tz(x: str) -> str:
    """A plain UTC timestamp back as TIMESTAMPTZ."""
    return f"(({x}) AT TIME ZONE 'UTC')"


def _live(c: str, d: str, a: str = AS_OF) -> str:
    return f"({c} IS NOT NULL AND {c} <= {a} AND ({d} IS NULL OR {d} > {a}))"


SPACE_BY_NAMESPACE_SQL = with_history(
    f"SELECT c.namespace, count(*) AS claims, sum(c.storage) AS requested_bytes, "
    f"sum(coalesce(v.storage, 0)) AS bound_bytes FROM pvc c LEFT JOIN pv v ON v.uid = c.pv_uid "
    f"WHERE {_live('c.create_time', 'c.delete_time')} GROUP BY c.namespace"
)
NAMESPACES_FOR_VOLUME_SQL = with_history(
    f"SELECT pv_name, pod_namespace AS namespace, count(DISTINCT pod_uid) AS pods FROM usage "
    f"WHERE {_live('pod_create_time', 'pod_delete_time')} GROUP BY ALL"
)
APPS_ON_VOLUME_SQL = with_history(
    f"SELECT DISTINCT u.pv_name, k.image, k.command FROM usage u JOIN container k "
    f"ON k.pod_uid = u.pod_uid AND k.name = u.container_name WHERE {_live('u.pod_create_time', 'u.pod_delete_time')}"
)
STORAGE_TOUCHED_IN_WINDOW_SQL = with_history(
    f"SELECT DISTINCT pod_namespace AS namespace, pv_name, storage FROM usage "
    f"WHERE pod_namespace IN ('default') AND pod_create_time IS NOT NULL AND pod_create_time <= {AS_OF} "
    f"AND (pod_delete_time IS NULL OR pod_delete_time >= {AS_OF} - INTERVAL 30 DAY)"
)
VOLUME_IDLE_TIME_SQL = with_history(
    f"SELECT v.uid AS pv_uid, v.name AS pv_name, coalesce(x.last_end, v.create_time) AS idle_since, "
    f"CAST(floor((epoch_us({AS_OF}) - epoch_us(coalesce(x.last_end, v.create_time))) / 1000000) AS BIGINT) AS idle_seconds "
    f"FROM pv v LEFT JOIN (SELECT pv_uid, bool_or({_live('pod_create_time', 'pod_delete_time')}) AS busy, "
    f"max(CASE WHEN pod_delete_time <= {AS_OF} THEN pod_delete_time END) AS last_end FROM usage GROUP BY pv_uid) x "
    f"ON x.pv_uid = v.uid WHERE {_live('v.create_time', 'v.delete_time')} AND NOT coalesce(x.busy, false)"
)
VOLUME_CREATION_RATE_SQL = with_history(
    f"SELECT {_tz('d')} AS period_start, coalesce(n, 0) AS created, "
    f"coalesce(n, 0) - lag(coalesce(n, 0)) OVER (ORDER BY d) AS delta "
    f"FROM (SELECT unnest(generate_series(min({_day('create_time')}), max({_day('create_time')}), "
    f"INTERVAL 1 DAY)) AS d FROM pv) cal LEFT JOIN (SELECT {_day('create_time')} AS day, count(*) AS n "
    f"FROM pv GROUP BY 1) k ON k.day = cal.d"
)
CONTAINERS_USING_CLAIM_SQL = with_history(
    f"SELECT m.pvc_name, p.name AS pod_name, m.container_name, m.read_only FROM pod_mount m "
    f"JOIN pod p ON p.uid = m.pod_uid JOIN pvc c ON c.uid = m.pvc_uid "
    f"WHERE {_live('p.create_time', 'p.delete_time')} AND {_live('c.create_time', 'c.delete_time')}"
)
PODS_STARTED_IN_CLAIM_LIFETIME_SQL = with_history(
    "SELECT c.uid AS pvc_uid, count(p.uid) AS pods FROM pvc c LEFT JOIN pod p ON p.namespace = c.namespace "
    "AND p.create_time >= c.create_time AND (c.delete_time IS NULL OR p.create_time <= c.delete_time) "
    "WHERE c.namespace IS NOT NULL AND c.create_time IS NOT NULL GROUP BY c.uid"
)
CLOSE_VANISHED_OBJECTS_SQL = with_history(
    "SELECT o.kind, o.uid, (SELECT max(listed_at) FROM cluster_listing) AS delete_time FROM ("
    "SELECT 'pods' AS kind, uid, create_time, delete_time FROM pod UNION ALL "
    "SELECT 'persistentvolumes', uid, create_time, delete_time FROM pv UNION ALL "
    "SELECT 'persistentvolumeclaims', uid, create_time, delete_time FROM pvc) o "
    "WHERE o.delete_time IS NULL AND o.create_time IS NOT NULL "
    "AND o.create_time <= (SELECT max(listed_at) FROM cluster_listing) "
    "AND NOT EXISTS (SELECT 1 FROM cluster_listing l WHERE l.kind = o.kind AND l.uid = o.uid)"
)
CLAIM_BIND_LATENCY_SQL = with_history(
    "SELECT namespace, count(*) AS claims, avg((epoch_us(bind_time) - epoch_us(create_time)) / 1e6) AS mean_seconds, "
    "max((epoch_us(bind_time) - epoch_us(create_time)) / 1e6) AS max_seconds FROM pvc "
    "WHERE namespace IS NOT NULL AND create_time IS NOT NULL AND bind_time IS NOT NULL GROUP BY namespace"
)
RELEASED_VOLUMES_LEAK_SQL = with_history(
    "SELECT v.uid AS pv_uid, v.name AS pv_name, v.storage, x.m AS claim_deleted_at, "
    "(SELECT min(c2.namespace) FROM pvc c2 WHERE c2.pv_uid = v.uid AND c2.delete_time = x.m) AS namespace "
    "FROM pv v JOIN (SELECT pv_uid, max(delete_time) AS m, count(*) FILTER (WHERE delete_time IS NULL) AS open "
    "FROM pvc WHERE pv_uid IS NOT NULL GROUP BY pv_uid) x ON x.pv_uid = v.uid WHERE v.delete_time IS NULL AND x.open = 0"
)
CLAIM_OVERPROVISION_SQL = with_history(
    f"SELECT c.uid AS pvc_uid, c.namespace, c.storage AS requested_bytes, v.storage AS capacity_bytes, "
    f"v.storage - c.storage AS excess_bytes FROM pvc c JOIN pv v ON v.uid = c.pv_uid "
    f"WHERE {_live('c.create_time', 'c.delete_time')}"
)
NAMESPACE_STORAGE_DAILY_SQL = with_history(
    f"SELECT c.namespace, {_tz('cal.d')} AS day, count(*) AS claims, sum(coalesce(c.storage, 0)) AS requested_bytes "
    f"FROM (SELECT unnest(generate_series(min({_day('create_time')}), max({_day('create_time')}), "
    f"INTERVAL 1 DAY)) AS d FROM pvc WHERE namespace IS NOT NULL) cal JOIN pvc c "
    f"ON c.namespace IS NOT NULL AND c.create_time <= {_tz('cal.d + INTERVAL 1 DAY')} "
    f"AND (c.delete_time IS NULL OR c.delete_time > {_tz('cal.d + INTERVAL 1 DAY')}) GROUP BY ALL"
)
CLAIM_NAME_REUSE_SQL = with_history(
    "SELECT g.namespace, g.name, g.generations, g.first_create, g.last_create, "
    "EXISTS (SELECT 1 FROM pvc a JOIN pvc b ON a.namespace = b.namespace AND a.name = b.name AND a.uid < b.uid "
    "WHERE a.namespace = g.namespace AND a.name = g.name AND a.create_time IS NOT NULL AND b.create_time IS NOT NULL "
    "AND greatest(a.create_time, b.create_time) < least(coalesce(a.delete_time, TIMESTAMPTZ '9999-12-31 00:00:00+00'), "
    "coalesce(b.delete_time, TIMESTAMPTZ '9999-12-31 00:00:00+00'))) AS overlapping "
    "FROM (SELECT namespace, name, count(*) AS generations, min(create_time) AS first_create, max(create_time) AS last_create "
    "FROM pvc WHERE name IS NOT NULL AND namespace IS NOT NULL GROUP BY ALL HAVING count(*) >= 2) g"
)
NOISY_OBJECTS_SQL = with_history(
    "SELECT kind, uid, name, events, CAST(rk AS INTEGER) AS rank FROM ("
    "SELECT kind, uid, count(*) AS events, arg_max(name, (observed_at, rv, trank)) AS name, "
    "row_number() OVER (ORDER BY count(*) DESC, kind, uid) AS rk FROM ev GROUP BY kind, uid) WHERE rk <= 20"
)
NFS_SERVER_USAGE_SQL = with_history(
    f"SELECT n.server, count(DISTINCT v.uid) AS volumes, "
    f"(SELECT sum(v2.storage) FROM pv v2 JOIN nfs n2 ON n2.id = v2.nfs_id WHERE n2.server = n.server "
    f"AND {_live('v2.create_time', 'v2.delete_time')}) AS bytes, "
    f"count(DISTINCT CASE WHEN {_live('u.pod_create_time', 'u.pod_delete_time')} THEN u.pod_uid END) AS live_pods "
    f"FROM pv v JOIN nfs n ON n.id = v.nfs_id LEFT JOIN usage u ON u.pv_uid = v.uid "
    f"WHERE {_live('v.create_time', 'v.delete_time')} AND v.nfs_id <> 0 GROUP BY n.server"
)
IMAGE_STORAGE_FOOTPRINT_SQL = with_history(
    f"SELECT image, count(*) AS claims, sum(coalesce(v.storage, 0)) AS bytes FROM ("
    f"SELECT DISTINCT k.image, m.pvc_uid FROM pod_mount m JOIN pod p ON p.uid = m.pod_uid "
    f"JOIN container k ON k.pod_uid = m.pod_uid AND k.name = m.container_name "
    f"WHERE m.pvc_uid IS NOT NULL AND {_live('p.create_time', 'p.delete_time')}) x "
    f"LEFT JOIN pvc c ON c.uid = x.pvc_uid LEFT JOIN pv v ON v.uid = c.pv_uid GROUP BY image"
)
NAMESPACE_POD_CHURN_SQL = with_history(
    f"SELECT namespace, {_tz('day')} AS day, sum(c) AS created, sum(d) AS deleted FROM ("
    f"SELECT namespace, {_day('create_time')} AS day, 1 AS c, 0 AS d FROM pod WHERE create_time IS NOT NULL "
    f"UNION ALL SELECT namespace, {_day('delete_time')}, 0, 1 FROM pod WHERE delete_time IS NOT NULL) GROUP BY ALL"
)
_LIVES = (
    "(SELECT DISTINCT pv_uid, pv_name, pod_uid, pod_create_time AS s, pod_delete_time AS e FROM usage "
    "WHERE pod_create_time IS NOT NULL AND (pod_delete_time IS NULL OR pod_delete_time > pod_create_time))"
)
_COUNTS_AT_STARTS = (
    f"(SELECT a.pv_uid, a.pv_name, a.s AS at, count(DISTINCT b.pod_uid) AS n FROM {_LIVES} a JOIN {_LIVES} b "
    f"ON a.pv_uid = b.pv_uid AND b.s <= a.s AND (b.e IS NULL OR b.e > a.s) GROUP BY a.pv_uid, a.pv_name, a.s)"
)
VOLUME_PEAK_CONCURRENCY_SQL = with_history(
    f"SELECT c.pv_uid, c.pv_name, c.n AS peak_pods, min(c.at) AS peak_at FROM {_COUNTS_AT_STARTS} c "
    f"JOIN (SELECT pv_uid, max(n) AS m FROM {_COUNTS_AT_STARTS} GROUP BY pv_uid) p ON p.pv_uid = c.pv_uid AND c.n = p.m "
    f"GROUP BY c.pv_uid, c.pv_name, c.n"
)
VOLUME_USAGE_INTERVALS_SQL = with_history(
    f"SELECT pv_uid, min(s) AS start_time, CASE WHEN bool_or(e IS NULL) THEN NULL ELSE max(e) END AS end_time FROM ("
    f"SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end THEN 1 ELSE 0 END) OVER (PARTITION BY pv_uid ORDER BY s, "
    f"coalesce(e, TIMESTAMPTZ '9999-12-31 23:59:59+00') ROWS UNBOUNDED PRECEDING) AS run FROM ("
    f"SELECT pv_uid, s, e, max(coalesce(e, TIMESTAMPTZ '9999-12-31 23:59:59+00')) OVER (PARTITION BY pv_uid ORDER BY s, "
    f"coalesce(e, TIMESTAMPTZ '9999-12-31 23:59:59+00') ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end "
    f"FROM (SELECT DISTINCT pv_uid, s, e FROM {_LIVES}))) GROUP BY pv_uid, run"
)
LOG_QUALITY_SUMMARY_SQL = with_history(
    "SELECT w.kind, w.lines, coalesce(d.n, 0) AS events, coalesce(d.n, 0) - coalesce(e.n, 0) AS duplicates, "
    "w.lines - coalesce(d.n, 0) - w.undecodable AS status, w.undecodable, w.expired FROM ("
    "SELECT kind, count(*) AS lines, "
    "count(*) FILTER (WHERE NOT (j IS NOT NULL AND ((j->>'$.type' = 'ERROR' AND j->>'$.object.kind' = 'Status') "
    "OR (j->>'$.type' IS NULL AND (j->'$.object') IS NULL AND j->>'$.kind' = 'Status'))) "
    "AND NOT (j IS NOT NULL AND j->>'$.type' IN ('ADDED','MODIFIED','DELETED') AND coalesce(j->>'$.object.kind','') <> 'Status' "
    "AND j->>'$.object.metadata.uid' IS NOT NULL)) AS undecodable, "
    "count(*) FILTER (WHERE j IS NOT NULL AND ((j->>'$.type' = 'ERROR' AND j->>'$.object.kind' = 'Status') "
    "OR (j->>'$.type' IS NULL AND (j->'$.object') IS NULL AND j->>'$.kind' = 'Status')) "
    "AND TRY_CAST(coalesce(j->>'$.object.code', j->>'$.code') AS INTEGER) = 410) AS expired "
    "FROM raw GROUP BY kind) w LEFT JOIN (SELECT kind, count(*) AS n FROM decoded GROUP BY kind) d ON d.kind = w.kind "
    "LEFT JOIN (SELECT kind, count(*) AS n FROM ev GROUP BY kind) e ON e.kind = w.kind"
)

_DAY_SETS = (
    f"(SELECT DISTINCT u.pv_uid, u.pv_name, days.d, k.image FROM usage u "
    f"JOIN container k ON k.pod_uid = u.pod_uid AND k.name = u.container_name "
    f"JOIN (SELECT unnest(generate_series({_day('(SELECT min(pod_create_time) FROM usage)')}, "
    f"{_day(AS_OF)}, INTERVAL 1 DAY)) AS d) days "
    f"ON u.pod_create_time IS NOT NULL AND u.pod_create_time < {_tz('days.d + INTERVAL 1 DAY')} "
    f"AND (u.pod_delete_time IS NULL OR u.pod_delete_time > {_tz('days.d')}))"
)
APP_SET_CHANGES_SQL = with_history(
    f"SELECT pv_name, {_tz('d')} AS period_start, "
    f"coalesce(list_sort(list(image) FILTER (WHERE change = 'added')), []) AS added, "
    f"coalesce(list_sort(list(image) FILTER (WHERE change = 'removed')), []) AS removed FROM ("
    f"SELECT a.pv_uid, a.pv_name, a.d, a.image, 'added' AS change FROM {_DAY_SETS} a "
    f"WHERE a.d > (SELECT min(f.d) FROM {_DAY_SETS} f WHERE f.pv_uid = a.pv_uid) "
    f"AND NOT EXISTS (SELECT 1 FROM {_DAY_SETS} b WHERE b.pv_uid = a.pv_uid AND b.image = a.image "
    f"AND b.d = a.d - INTERVAL 1 DAY) "
    f"UNION ALL SELECT b.pv_uid, b.pv_name, b.d + INTERVAL 1 DAY, b.image, 'removed' FROM {_DAY_SETS} b "
    f"WHERE b.d + INTERVAL 1 DAY <= {_day(AS_OF)} "
    f"AND NOT EXISTS (SELECT 1 FROM {_DAY_SETS} a WHERE a.pv_uid = b.pv_uid AND a.image = b.image "
    f"AND a.d = b.d + INTERVAL 1 DAY)) GROUP BY pv_uid, pv_name, d"
)

UNRESOLVED_CLAIM_REFERENCES_SQL = with_history(
    "SELECT p.namespace AS pod_namespace, m.pvc_name, count(*) AS mounts, count(DISTINCT m.pod_uid) AS pods, "
    "min(p.create_time) AS first_pod_created, max(p.create_time) AS last_pod_created "
    "FROM pod_mount m JOIN pod p ON p.uid = m.pod_uid WHERE m.pvc_uid IS NULL GROUP BY p.namespace, m.pvc_name"
)
ORPHAN_BINDINGS_SQL = with_history(
    "SELECT c.uid AS pvc_uid, c.pv_uid, v.name AS pv_name, v.storage, c.bind_time, c.delete_time AS claim_delete_time, "
    "v.delete_time AS pv_delete_time FROM pvc c LEFT JOIN pv v ON v.uid = c.pv_uid "
    "WHERE c.name IS NULL AND c.create_time IS NULL"
)

_DAILY = (
    f"(SELECT c.namespace, cal.d AS day, sum(coalesce(c.storage, 0)) AS requested_bytes "
    f"FROM (SELECT unnest(generate_series(min({_day('create_time')}), max({_day('create_time')}), "
    f"INTERVAL 1 DAY)) AS d FROM pvc WHERE namespace IS NOT NULL) cal JOIN pvc c "
    f"ON c.namespace IS NOT NULL AND c.create_time <= {_tz('cal.d + INTERVAL 1 DAY')} "
    f"AND (c.delete_time IS NULL OR c.delete_time > {_tz('cal.d + INTERVAL 1 DAY')}) GROUP BY ALL)"
)
STORAGE_DEMAND_FORECAST_SQL = with_history(
    f"SELECT namespace, count(*) AS days, regr_slope(y, x) AS slope_bytes_per_day, "
    f"regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 30) AS forecast_bytes FROM ("
    f"SELECT s.namespace, CAST(datediff('day', s.first, s.d) AS DOUBLE) AS x, "
    f"CAST(coalesce(k.requested_bytes, 0) AS DOUBLE) AS y FROM ("
    f"SELECT namespace, first, unnest(generate_series(first, (SELECT max(day) FROM {_DAILY}), INTERVAL 1 DAY)) AS d "
    f"FROM (SELECT namespace, min(day) AS first FROM {_DAILY} GROUP BY namespace)) s "
    f"LEFT JOIN {_DAILY} k ON k.namespace = s.namespace AND k.day = s.d) GROUP BY namespace HAVING count(*) >= 2"
)
