"""Questions about storage use over time, answered from the history tables.

"Users" are namespaces and "applications" container images. An object is
live at ``as_of`` when it was created at or before it and not deleted by
then (delete_time null or later); stubs, having no creation time, are never
live. Every function takes the history tables (built or stored) and returns
a DataFrame; all work is joins, aggregations and windows on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.events import DEDUP_KEY
from claimlens.operators.graph import connected_components
from claimlens.operators.sweeps import DAY_MICROS, lit_ts, materialize, running_total, utc_day
from claimlens.plans.reports import usage


def live(create: Column, delete: Column, as_of: Column) -> Column:
    return create.isNotNull() & (create <= as_of) & (delete.isNull() | (delete > as_of))


def _pods_live(h, as_of) -> DataFrame:
    a = lit_ts(as_of)
    return h.pod.filter(live(F.col("create_time"), F.col("delete_time"), a))


def _usage_live(h, as_of) -> DataFrame:
    a = lit_ts(as_of)
    return usage(h).filter(live(F.col("pod_create_time"), F.col("pod_delete_time"), a))


def space_by_namespace(h, as_of) -> DataFrame:
    """Requested and bound bytes over live claims, per namespace."""
    a = lit_ts(as_of)
    claims = h.pvc.filter(live(F.col("create_time"), F.col("delete_time"), a))
    pv = h.pv.select(F.col("uid").alias("pv_uid"), F.col("storage").alias("pv_storage"))
    j = claims.join(pv, "pv_uid", "left")
    return j.groupBy("namespace").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("storage").alias("requested_bytes"),
        F.sum(F.coalesce(F.col("pv_storage"), F.lit(0))).alias("bound_bytes"),
    )


def namespaces_for_volume(h, as_of) -> DataFrame:
    """Namespaces with a live pod on each volume, with the number of such pods."""
    u = _usage_live(h, as_of)
    return u.groupBy("pv_name", F.col("pod_namespace").alias("namespace")).agg(
        F.countDistinct("pod_uid").alias("pods")
    )


def apps_on_volume(h, as_of) -> DataFrame:
    """Images and command lines of live containers on each volume."""
    u = _usage_live(h, as_of).select("pv_name", "pod_uid", "container_name")
    c = h.container.select("pod_uid", F.col("name").alias("container_name"), "image", "command")
    return u.join(c, ["pod_uid", "container_name"]).select("pv_name", "image", "command").distinct()


def storage_touched_in_window(h, namespaces: list[str], as_of, days: int = 30) -> DataFrame:
    """Volumes mounted by pods of the given namespaces during the trailing window."""
    a = lit_ts(as_of)
    start = a - F.make_interval(days=F.lit(days))
    u = usage(h).filter(F.col("pod_namespace").isin(*namespaces))
    u = u.filter(
        F.col("pod_create_time").isNotNull()
        & (F.col("pod_create_time") <= a)
        & (F.col("pod_delete_time").isNull() | (F.col("pod_delete_time") >= start))
    )
    return u.select(F.col("pod_namespace").alias("namespace"), "pv_name", "storage").distinct()


def volume_idle_time(h, as_of) -> DataFrame:
    """Live volumes no live pod uses: since when, and for how many whole seconds."""
    a = lit_ts(as_of)
    u = usage(h)
    pod_live = live(F.col("pod_create_time"), F.col("pod_delete_time"), a)
    per_pv = u.groupBy("pv_uid").agg(
        F.max(pod_live.cast("int")).alias("busy"),
        F.max(F.when(F.col("pod_delete_time") <= a, F.col("pod_delete_time"))).alias("last_end"),
    )
    pv = h.pv.filter(live(F.col("create_time"), F.col("delete_time"), a))
    j = pv.join(per_pv, F.col("uid") == F.col("pv_uid"), "left").filter(F.coalesce(F.col("busy"), F.lit(0)) == 0)
    since = F.coalesce(F.col("last_end"), F.col("create_time"))
    secs = F.floor((F.unix_micros(a) - F.unix_micros(since)) / F.lit(1_000_000)).cast("long")
    return j.select(F.col("uid").alias("pv_uid"), F.col("name").alias("pv_name"), since.alias("idle_since"),
                    secs.alias("idle_seconds"))


def _day_index(ts: Column) -> Column:
    us = F.unix_micros(ts)
    return ((us - F.pmod(us, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)).cast("long")


def app_set_changes(h, as_of) -> DataFrame:
    """Images gained and lost on each volume from one UTC day to the next.

    Each (volume, image) is present on the days some pod with that image
    lives; those day ranges are merged into runs (gaps and islands), and a
    run start is a gain, the day after a run end a loss. No per-day rows are
    materialised, so long-lived pods cost one row each.
    """
    a = lit_ts(as_of)
    last_day = _day_index(a)
    u = usage(h).select("pv_uid", "pv_name", "pod_uid", "container_name", "pod_create_time", "pod_delete_time")
    c = h.container.select("pod_uid", F.col("name").alias("container_name"), "image")
    born, gone = F.col("pod_create_time"), F.col("pod_delete_time")
    x = u.join(c, ["pod_uid", "container_name"]).filter(born.isNotNull() & (gone.isNull() | (gone > born)))
    first = _day_index(F.col("pod_create_time"))
    last = F.when(
        F.col("pod_delete_time").isNull(), last_day
    ).otherwise(F.least(last_day, _day_index(F.col("pod_delete_time") - F.expr("INTERVAL 1 MICROSECOND"))))
    spans = x.select("pv_uid", "pv_name", "image", first.alias("s"), last.alias("e")).filter(F.col("s") <= F.col("e"))
    # of spans with one first day the longest decides, so a bucket of days holds one row a day
    spans = materialize(spans.groupBy("pv_uid", "pv_name", "image", "s").agg(F.max("e").alias("e")))
    keys = ["pv_uid", "image"]
    spans = running_total(
        spans, keys, [F.col("s"), F.col("e")], F.floor(F.col("s") / 32), F.col("e"), how="max",
        out="prev_end", include_current=False,
    )
    spans = spans.withColumn("new_run", F.col("prev_end").isNull() | (F.col("s") > F.col("prev_end") + 1))
    spans = running_total(spans, keys, [F.col("s"), F.col("e")], F.floor(F.col("s") / 32),
                          F.col("new_run").cast("long"), out="run")
    runs = materialize(spans.groupBy("pv_uid", "pv_name", "image", "run").agg(
        F.min("s").alias("s"), F.max("e").alias("e")
    ))
    first_day = runs.groupBy("pv_uid").agg(F.min("s").alias("vol_first"))
    runs = runs.join(first_day, "pv_uid")
    gains = runs.filter(F.col("s") > F.col("vol_first")).select(
        "pv_uid", "pv_name", F.col("s").alias("day"), "image", F.lit("added").alias("change")
    )
    losses = runs.filter(F.col("e") + 1 <= last_day).select(
        "pv_uid", "pv_name", (F.col("e") + 1).alias("day"), "image", F.lit("removed").alias("change")
    )
    ch = gains.unionByName(losses).groupBy("pv_uid", "pv_name", "day").agg(
        F.array_sort(F.collect_list(F.when(F.col("change") == "added", F.col("image")))).alias("added"),
        F.array_sort(F.collect_list(F.when(F.col("change") == "removed", F.col("image")))).alias("removed"),
    )
    return ch.select(
        "pv_name", F.timestamp_micros(F.col("day") * F.lit(DAY_MICROS)).alias("period_start"), "added", "removed"
    )


def volume_creation_rate(h) -> DataFrame:
    """Volumes created per UTC day over the whole span, gaps as 0, with the change."""
    days = h.pv.filter(F.col("create_time").isNotNull()).select(_day_index(F.col("create_time")).alias("d"))
    counts = days.groupBy("d").agg(F.count(F.lit(1)).alias("created"))
    span = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    series = calendar.join(counts, "d", "left").withColumn("created", F.coalesce("created", F.lit(0)))
    prev = series.select((F.col("d") + 1).alias("d"), F.col("created").alias("prev"))
    out = series.join(prev, "d", "left")
    return out.select(
        F.timestamp_micros(F.col("d") * F.lit(DAY_MICROS)).alias("period_start"),
        F.col("created").cast("long").alias("created"),
        (F.col("created") - F.col("prev")).cast("long").alias("delta"),
    )


def containers_using_claim(h, as_of) -> DataFrame:
    """Live containers mounting each live claim."""
    a = lit_ts(as_of)
    pods = _pods_live(h, as_of).select(F.col("uid").alias("pod_uid"), F.col("name").alias("pod_name"))
    claims = h.pvc.filter(live(F.col("create_time"), F.col("delete_time"), a)).select(F.col("uid").alias("pvc_uid"))
    m = h.pod_mount.filter(F.col("pvc_uid").isNotNull()).join(pods, "pod_uid").join(claims, "pvc_uid")
    return m.select("pvc_name", "pod_name", "container_name", "read_only")


def pods_started_in_claim_lifetime(h) -> DataFrame:
    """Same-namespace pods created during each claim's life (both ends inclusive).

    Counts are differences of running pod counts per namespace, looked up at
    the claim's two ends, so no (claim, pod) pairs are formed. Pods and ends of
    one instant are a single row of the running count.
    """
    pods = h.pod.filter(F.col("namespace").isNotNull() & F.col("create_time").isNotNull()).select(
        "namespace", F.col("create_time").alias("t"), F.lit(1).alias("n")
    )
    claims = h.pvc.filter(F.col("namespace").isNotNull() & F.col("create_time").isNotNull()).select(
        F.col("uid").alias("pvc_uid"), "namespace", "create_time", "delete_time"
    )
    ends = claims.select("namespace", F.explode(F.array("create_time", "delete_time")).alias("t"), F.lit(0).alias("n"))
    counts = pods.unionByName(ends.filter(F.col("t").isNotNull())).groupBy("namespace", "t").agg(F.sum("n").alias("n"))
    counts = running_total(counts, ["namespace"], [F.col("t")], utc_day(F.col("t")), F.col("n"), out="seen")
    before = counts.select("namespace", F.col("t").alias("create_time"), (F.col("seen") - F.col("n")).alias("before"))
    upto = counts.select("namespace", F.col("t").alias("delete_time"), F.col("seen").alias("upto"))
    totals = pods.groupBy("namespace").agg(F.sum("n").alias("total"))
    j = claims.join(before, ["namespace", "create_time"]).join(upto, ["namespace", "delete_time"], "left")
    j = j.join(totals, "namespace", "left")
    last = F.coalesce(F.col("upto"), F.col("total"), F.lit(0))
    return j.select("pvc_uid", F.greatest(last - F.col("before"), F.lit(0)).cast("long").alias("pods"))


def close_vanished_objects(h, listing: DataFrame, listed_at) -> DataFrame:
    """Open objects missing from a complete listing, closed at the listing time."""
    a = lit_ts(listed_at)
    seen = listing.select("kind", "uid").distinct()
    parts = []
    for kind, table in (("pods", h.pod), ("persistentvolumes", h.pv), ("persistentvolumeclaims", h.pvc)):
        open_rows = table.filter(
            F.col("delete_time").isNull() & F.col("create_time").isNotNull() & (F.col("create_time") <= a)
        ).select(F.lit(kind).alias("kind"), "uid")
        parts.append(open_rows)
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.join(seen, ["kind", "uid"], "left_anti").select("kind", "uid", a.alias("delete_time"))


def claim_bind_latency(h) -> DataFrame:
    """Seconds from creation to binding of claims, per namespace."""
    c = h.pvc.filter(F.col("namespace").isNotNull() & F.col("create_time").isNotNull() & F.col("bind_time").isNotNull())
    lat = (F.unix_micros("bind_time") - F.unix_micros("create_time")) / F.lit(1_000_000.0)
    return c.groupBy("namespace").agg(
        F.count(F.lit(1)).alias("claims"), F.avg(lat).alias("mean_seconds"), F.max(lat).alias("max_seconds")
    )


def released_volumes_leak(h) -> DataFrame:
    """Volumes still present although every claim bound to them is deleted."""
    c = h.pvc.filter(F.col("pv_uid").isNotNull())
    order = F.struct(
        (-F.unix_micros("delete_time")).alias("d"), F.col("namespace").isNull().alias("n"), F.col("namespace").alias("ns")
    )
    per_pv = c.groupBy("pv_uid").agg(
        F.count_if(F.col("delete_time").isNull()).alias("open_claims"),
        F.max("delete_time").alias("claim_deleted_at"),
        F.min_by("namespace", order).alias("namespace"),
    ).filter(F.col("open_claims") == 0)
    pv = h.pv.filter(F.col("delete_time").isNull()).select(
        F.col("uid").alias("pv_uid"), F.col("name").alias("pv_name"), "storage"
    )
    return pv.join(per_pv, "pv_uid").select("pv_uid", "pv_name", "storage", "claim_deleted_at", "namespace")


def _pod_volume_lives(h) -> DataFrame:
    u = usage(h).select("pv_uid", "pv_name", "pod_uid", "pod_create_time", "pod_delete_time").distinct()
    return u.filter(
        F.col("pod_create_time").isNotNull()
        & (F.col("pod_delete_time").isNull() | (F.col("pod_delete_time") > F.col("pod_create_time")))
    )


def volume_peak_concurrency(h) -> DataFrame:
    """Most pods using each volume at one instant, and the earliest such instant.

    A sweep over +1 (pod start) and -1 (pod end) events. Those of one instant
    are added up first, as [start, end) lives that touch do not overlap.
    """
    lives = materialize(_pod_volume_lives(h))
    starts = lives.select("pv_uid", "pv_name", F.col("pod_create_time").alias("t"), F.lit(1).alias("delta"))
    ends = lives.filter(F.col("pod_delete_time").isNotNull()).select(
        "pv_uid", "pv_name", F.col("pod_delete_time").alias("t"), F.lit(-1).alias("delta")
    )
    ev = starts.unionByName(ends).groupBy("pv_uid", "pv_name", "t").agg(F.sum("delta").alias("delta"))
    ev = running_total(ev, ["pv_uid"], [F.col("t")], utc_day(F.col("t")), F.col("delta"), out="level")
    # the highest level, and among equal levels the earliest time: one aggregate
    best = F.max(F.struct(F.col("level"), (-F.unix_micros("t")).alias("neg_t")))
    per = ev.groupBy("pv_uid", "pv_name").agg(best.alias("b"))
    return per.select(
        "pv_uid", "pv_name", F.col("b.level").cast("long").alias("peak_pods"),
        F.timestamp_micros(-F.col("b.neg_t")).alias("peak_at"),
    )


_FAR_FUTURE = 253402300799000000  # 9999-12-31T23:59:59Z in microseconds: "never ends"


def volume_usage_intervals(h) -> DataFrame:
    """Maximal periods in which each volume had at least one pod (touching lives merge)."""
    end_us = F.coalesce(F.unix_micros("pod_delete_time"), F.lit(_FAR_FUTURE))
    # of lives with one start the longest decides
    lives = materialize(
        _pod_volume_lives(h).groupBy("pv_uid", F.col("pod_create_time").alias("s")).agg(F.max(end_us).alias("e_us"))
    )
    lives = running_total(
        lives, ["pv_uid"], [F.col("s"), F.col("e_us")], utc_day(F.col("s")), F.col("e_us"), how="max",
        out="prev_end", include_current=False,
    )
    lives = lives.withColumn("new_run", F.col("prev_end").isNull() | (F.unix_micros("s") > F.col("prev_end")))
    lives = running_total(lives, ["pv_uid"], [F.col("s"), F.col("e_us")], utc_day(F.col("s")),
                          F.col("new_run").cast("long"), out="run")
    runs = lives.groupBy("pv_uid", "run").agg(F.min("s").alias("start_time"), F.max("e_us").alias("e"))
    end = F.when(F.col("e") < _FAR_FUTURE, F.timestamp_micros("e"))
    return runs.select("pv_uid", "start_time", end.alias("end_time"))


def claim_overprovision(h, as_of) -> DataFrame:
    """Bytes a live claim's volume provides beyond the request (negative if smaller)."""
    a = lit_ts(as_of)
    c = h.pvc.filter(live(F.col("create_time"), F.col("delete_time"), a))
    pv = h.pv.select(F.col("uid").alias("pv_uid"), F.col("storage").alias("capacity_bytes"))
    j = c.join(pv, "pv_uid")
    return j.select(
        F.col("uid").alias("pvc_uid"), "namespace", F.col("storage").alias("requested_bytes"), "capacity_bytes",
        (F.col("capacity_bytes") - F.col("storage")).alias("excess_bytes"),
    )


def namespace_storage_daily(h) -> DataFrame:
    """Claims live at the end of each UTC day, and their requested bytes, per namespace.

    Days run from the earliest to the latest claim creation day. Each claim
    adds itself on its first live day and removes itself after its last; a
    running sum over one row per (namespace, day) gives the series, so
    long-lived claims cost two rows, not one per day.
    """
    c = h.pvc.filter(F.col("create_time").isNotNull() & F.col("namespace").isNotNull())
    span = c.agg(F.min(_day_index(F.col("create_time"))).alias("lo"), F.max(_day_index(F.col("create_time"))).alias("hi"))
    bounds = span.first()
    if bounds is None or bounds["lo"] is None:
        return h.pvc.sparkSession.createDataFrame([], "namespace string, day timestamp, claims long, requested_bytes long")
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    day = F.lit(DAY_MICROS)
    # live at the end of day D, the instant (D + 1) days: create <= it < delete
    first = F.ceil((F.unix_micros("create_time") - day) / day).cast("long")
    last = F.ceil((F.unix_micros("delete_time") - day) / day).cast("long") - 1
    ranges = c.select("namespace", "storage", first.alias("s"), last.alias("e")).filter("e is null or s <= e")
    plus = ranges.select("namespace", F.col("s").alias("d"), F.lit(1).alias("dc"), F.col("storage").alias("ds"))
    minus = ranges.filter(F.col("e").isNotNull()).select(
        "namespace", (F.col("e") + 1).alias("d"), F.lit(-1).alias("dc"), (-F.col("storage")).alias("ds")
    )
    deltas = plus.unionByName(minus).groupBy("namespace", F.greatest(F.col("d"), F.lit(lo)).alias("d")).agg(
        F.sum("dc").alias("dc"), F.sum("ds").alias("ds")
    )
    deltas = deltas.filter(F.col("d") <= hi)
    starts = deltas.groupBy("namespace").agg(F.min("d").alias("first"))
    cal = starts.select("namespace", F.explode(F.sequence(F.col("first"), F.lit(hi).cast("long"))).alias("d"))
    series = cal.join(deltas, ["namespace", "d"], "left")
    w = Window.partitionBy("namespace").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    claims = F.sum(F.coalesce(F.col("dc"), F.lit(0))).over(w)
    bytes_ = F.sum(F.coalesce(F.col("ds"), F.lit(0))).over(w)
    out = series.select("namespace", "d", claims.alias("claims"), bytes_.alias("requested_bytes"))
    return out.filter(F.col("claims") > 0).select(
        "namespace",
        F.timestamp_micros(F.col("d") * day).alias("day"),
        F.col("claims").cast("long").alias("claims"),
        F.col("requested_bytes").cast("long").alias("requested_bytes"),
    )


def claim_name_reuse(h) -> DataFrame:
    """(namespace, name) pairs used by two or more claims, and whether lives overlapped."""
    c = h.pvc.filter(F.col("name").isNotNull() & F.col("namespace").isNotNull())
    keys = ["namespace", "name"]
    groups = c.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("generations"),
        F.min("create_time").alias("first_create"),
        F.max("create_time").alias("last_create"),
    ).filter(F.col("generations") >= 2)
    lives = c.filter(
        F.col("create_time").isNotNull() & (F.col("delete_time").isNull() | (F.col("delete_time") > F.col("create_time")))
    ).select(*keys, F.col("create_time").alias("s"), F.coalesce(F.unix_micros("delete_time"), F.lit(_FAR_FUTURE)).alias("e"))
    lives = running_total(lives, keys, [F.col("s"), F.col("e")], utc_day(F.col("s")), F.col("e"), how="max",
                          out="prev_end", include_current=False)
    over = lives.groupBy(*keys).agg(F.max(F.unix_micros("s") < F.col("prev_end")).alias("overlapping"))
    j = groups.join(over, keys, "left")
    return j.select(*keys, "generations", "first_create", "last_create",
                    F.coalesce(F.col("overlapping"), F.lit(False)).alias("overlapping"))


def claim_spec_history(claim_specs: DataFrame) -> DataFrame:
    """Versions of each claim's request and modes, from ADDED and Pending updates, with validity.

    ``claim_specs`` is the normalised claim event table (deduplicated events).
    """
    ev = claim_specs.filter((F.col("type") == "ADDED") | ((F.col("type") == "MODIFIED") & (F.col("phase") == "Pending")))
    return _versions(ev, "pvc_uid", ["storage_bytes", "access_modes"], {"storage_bytes": "storage"})


def volume_spec_history(volume_specs: DataFrame) -> DataFrame:
    """Versions of each volume's size, modes and backend, from its first ADDED and later Available updates."""
    rank = F.when(F.col("type") == "ADDED", 0).when(F.col("type") == "MODIFIED", 1).when(F.col("type") == "DELETED", 2)
    pos = F.struct("observed_at", "rv", F.lit("persistentvolumes").alias("kind"), rank.alias("r"))
    ev = volume_specs.withColumn("_pos", pos)
    first_add = F.min(F.when(F.col("type") == "ADDED", F.col("_pos"))).over(Window.partitionBy("uid"))
    ev = ev.withColumn("_first", first_add).filter(
        ((F.col("type") == "ADDED") & (F.col("_pos") == F.col("_first")))
        | ((F.col("type") == "MODIFIED") & (F.col("phase") == "Available") & (F.col("_pos") > F.col("_first")))
    )
    cols = ["storage_bytes", "access_modes", "backend_type", "nfs_server", "nfs_path", "iscsi_portal", "iscsi_iqn",
            "iscsi_lun", "iscsi_fs_type"]
    out = _versions(ev.drop("_pos", "_first"), "pv_uid", cols, {"storage_bytes": "storage"})
    return out.select("pv_uid", "valid_from", "valid_to", "storage", "access_modes", "backend_type", "nfs_server", "nfs_path")


def _versions(ev: DataFrame, key_out: str, cols: list[str], rename: dict[str, str]) -> DataFrame:
    rank = F.when(F.col("type") == "ADDED", 0).when(F.col("type") == "MODIFIED", 1).otherwise(2)
    w = Window.partitionBy("uid").orderBy("observed_at", "rv", rank)
    changed = F.lit(False)
    for c in cols:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag("uid").over(w).isNull()
    marked = ev.withColumn("_new", first | changed).filter("_new")
    nxt = F.lead("observed_at").over(Window.partitionBy("uid").orderBy("observed_at", "rv", rank))
    out = marked.withColumn("valid_to", nxt)
    return out.select(
        F.col("uid").alias(key_out), F.col("observed_at").alias("valid_from"), "valid_to",
        *[F.col(c).alias(rename.get(c, c)) for c in cols],
    )


def noisy_objects(events: DataFrame, top: int = 20) -> DataFrame:
    """The objects with the most change events, redelivered copies counted once: a top-k report."""
    s = F.struct("observed_at", "rv", "kind", F.when(F.col("type") == "ADDED", 0).when(F.col("type") == "MODIFIED", 1).otherwise(2))
    # per event only its log position and name are needed, never the raw line
    once = events.groupBy(*DEDUP_KEY).agg(F.min(F.struct("observed_at", F.xxhash64("json"), "name")).alias("e"))
    once = once.select(*DEDUP_KEY, "e.observed_at", "e.name")
    counts = once.groupBy("kind", "uid").agg(F.count(F.lit(1)).alias("events"), F.max_by("name", s).alias("name"))
    topk = counts.orderBy(F.desc("events"), F.asc("kind"), F.asc("uid")).limit(top)
    w = Window.orderBy(F.desc("events"), F.asc("kind"), F.asc("uid"))
    return topk.select("kind", "uid", "name", "events", F.row_number().over(w).cast("int").alias("rank"))


def nfs_server_usage(h, as_of) -> DataFrame:
    """Per NFS server: live volumes, their bytes, and distinct live pods using them."""
    a = lit_ts(as_of)
    nfs = h.nfs.select(F.col("id").alias("nfs_id"), "server")
    vols = h.pv.filter(live(F.col("create_time"), F.col("delete_time"), a) & (F.col("nfs_id") != 0)).join(nfs, "nfs_id")
    per_server = vols.groupBy("server").agg(F.count(F.lit(1)).alias("volumes"), F.sum("storage").alias("bytes"))
    live_vols = vols.select(F.col("uid").alias("pv_uid"), "server")
    pods = _usage_live(h, as_of).select("pv_uid", "pod_uid").join(live_vols, "pv_uid")
    per_pods = pods.groupBy("server").agg(F.countDistinct("pod_uid").alias("live_pods"))
    j = per_server.join(per_pods, "server", "left")
    return j.select("server", "volumes", "bytes", F.coalesce(F.col("live_pods"), F.lit(0)).alias("live_pods"))


def image_storage_footprint(h, as_of) -> DataFrame:
    """Per image: distinct claims its live containers mount, and those claims' bound bytes."""
    pods = _pods_live(h, as_of).select(F.col("uid").alias("pod_uid"))
    m = h.pod_mount.filter(F.col("pvc_uid").isNotNull()).join(pods, "pod_uid")
    c = h.container.select("pod_uid", F.col("name").alias("container_name"), "image")
    pairs = m.join(c, ["pod_uid", "container_name"]).select("image", "pvc_uid").distinct()
    pvc = h.pvc.select(F.col("uid").alias("pvc_uid"), "pv_uid")
    pv = h.pv.select(F.col("uid").alias("pv_uid"), F.col("storage").alias("pv_storage"))
    sized = pairs.join(pvc, "pvc_uid", "left").join(pv, "pv_uid", "left")
    return sized.groupBy("image").agg(
        F.count(F.lit(1)).alias("claims"), F.sum(F.coalesce(F.col("pv_storage"), F.lit(0))).alias("bytes")
    )


def namespace_pod_churn(h) -> DataFrame:
    """Pods created and deleted per namespace per UTC day."""
    p = h.pod
    made = p.filter(F.col("create_time").isNotNull()).select("namespace", utc_day(F.col("create_time")).alias("day"),
                                                               F.lit(1).alias("c"), F.lit(0).alias("d"))
    gone = p.filter(F.col("delete_time").isNotNull()).select("namespace", utc_day(F.col("delete_time")).alias("day"),
                                                               F.lit(0).alias("c"), F.lit(1).alias("d"))
    return made.unionByName(gone).groupBy("namespace", "day").agg(
        F.sum("c").cast("long").alias("created"), F.sum("d").cast("long").alias("deleted")
    )


def approx_distinct_pods_per_volume(h, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct pods per volume (mergeable, fixed memory per group)."""
    u = usage(h).select("pv_uid", "pod_uid")
    return u.groupBy("pv_uid").agg(F.approx_count_distinct("pod_uid", rsd=rsd).cast("long").alias("pods_approx"))


def approx_pod_lifetime_quantiles(h, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of deleted pods' lifetimes (seconds), per namespace."""
    p = h.pod.filter(F.col("create_time").isNotNull() & F.col("delete_time").isNotNull())
    life = (F.unix_micros("delete_time") - F.unix_micros("create_time")) / F.lit(1_000_000.0)
    q = F.percentile_approx(life, [0.5, 0.9, 0.99], accuracy)
    agg = p.groupBy("namespace").agg(F.count(F.lit(1)).alias("pods"), q.alias("q"))
    return agg.select("namespace", "pods", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def storage_demand_forecast(daily: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Least-squares trend of each namespace's daily requested bytes, projected ahead.

    ``daily`` is :func:`namespace_storage_daily`; days from a namespace's first
    row to the last day of the whole series count, missing days as 0.
    """
    bounds = daily.agg(F.max(_day_index(F.col("day"))).alias("last")).first()
    if bounds is None or bounds["last"] is None:
        return daily.sparkSession.createDataFrame(
            [], "namespace string, days long, slope_bytes_per_day double, forecast_bytes double"
        )
    last = F.lit(int(bounds["last"])).cast("long")
    d = daily.select("namespace", _day_index(F.col("day")).alias("d"), F.col("requested_bytes").cast("double").alias("y"))
    firsts = d.groupBy("namespace").agg(F.min("d").alias("d0"))
    cal = firsts.select("namespace", "d0", F.explode(F.sequence(F.col("d0"), last)).alias("d"))
    s = cal.join(d, ["namespace", "d"], "left").select(
        "namespace", (F.col("d") - F.col("d0")).cast("double").alias("x"), F.coalesce(F.col("y"), F.lit(0.0)).alias("y")
    )
    agg = s.groupBy("namespace").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.max("x").alias("xmax"),
    ).filter(F.col("n") >= 2)
    n, sx, sy, sxx, sxy = (F.col(c) for c in ("n", "sx", "sy", "sxx", "sxy"))
    b = (n * sxy - sx * sy) / (n * sxx - sx * sx)
    a = (sy - b * sx) / n
    return agg.select(
        "namespace", F.col("n").cast("long").alias("days"), b.alias("slope_bytes_per_day"),
        (a + b * (F.col("xmax") + F.lit(horizon_days))).alias("forecast_bytes"),
    )


def shared_storage_groups(h) -> DataFrame:
    """Connected groups of pods and volumes linked by usage rows; id = smallest volume uid.

    Pods only serve as links: each ties its volumes to the smallest of them.
    """
    edges = usage(h).select("pod_uid", "pv_uid").distinct()
    first = edges.groupBy("pod_uid").agg(F.min("pv_uid").alias("first_uid"))
    links = edges.join(first, "pod_uid").select(F.col("pv_uid").alias("a"), F.col("first_uid").alias("b"))
    groups = connected_components(links).withColumnRenamed("node", "first_uid")
    return first.join(groups, "first_uid", "left").select("pod_uid", F.coalesce("component", "first_uid").alias("group_id"))


def unresolved_claim_references(h) -> DataFrame:
    """Claim names that pods mount but that match no usable claim, per pod namespace.

    An audit of misconfigured or orphaned workloads: mount rows left with a
    null claim uid, how many there are and how many distinct pods they span,
    with the first and last pod creation time.
    """
    m = h.pod_mount.filter(F.col("pvc_uid").isNull())
    pod = h.pod.select(F.col("uid").alias("pod_uid"), F.col("namespace").alias("pod_namespace"), "create_time")
    j = m.join(pod, "pod_uid")
    return j.groupBy("pod_namespace", "pvc_name").agg(
        F.count(F.lit(1)).alias("mounts"),
        F.countDistinct("pod_uid").alias("pods"),
        F.min("create_time").alias("first_pod_created"),
        F.max("create_time").alias("last_pod_created"),
    )


def orphan_bindings(h) -> DataFrame:
    """Volumes bound to claims that never appeared themselves (stub claims), with the volume's state."""
    stubs = h.pvc.filter(F.col("name").isNull() & F.col("create_time").isNull()).select(
        F.col("uid").alias("pvc_uid"), "pv_uid", "bind_time", F.col("delete_time").alias("claim_delete_time")
    )
    pv = h.pv.select(F.col("uid").alias("pv_uid"), F.col("name").alias("pv_name"), "storage",
                     F.col("delete_time").alias("pv_delete_time"))
    return stubs.join(pv, "pv_uid", "left").select(
        "pvc_uid", "pv_uid", "pv_name", "storage", "bind_time", "claim_delete_time", "pv_delete_time"
    )
