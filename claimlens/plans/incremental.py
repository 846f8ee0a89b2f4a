"""Stored history kept current by merging new slices of the log (upserts, not rebuilds).

State lives in Parquet folders under one root: the three folds, the published
tables, the mount requests, the keys of events already applied, and two indexes
by claim name. Each is split into buckets by a hash of its key. A merge:

1. decodes the new slice once into a stored table, quarantine included;
2. drops events applied before (so replaying a slice changes nothing), folds the
   rest per uid and merges those folds with the stored ones (every fold column is
   a first or last by log position, so merging is associative);
3. finds the pods whose mounts may change: those with new events, and, through
   the index of mounts by claim name, those that mount a name whose claims changed;
4. resolves the mounts of these pods anew, with the claims of their names from the
   other index.

Only buckets that hold a touched key are read or written. Written buckets go to
new folders; nothing is changed in place. At the end one small file, the
manifest, names the folder of every bucket of every table. It appears as a whole
or not at all, and readers go by the latest one, so all tables change together,
and a merge that stops half-way changes nothing. One merge may run at a time; any
number of readers may run beside it.

Folders that no manifest in use names stay until :meth:`HistoryStore.outdated` is
asked for them and someone deletes them.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import lifecycle as L
from claimlens.operators.backends import iscsi_backends, nfs_backends
from claimlens.operators.events import DEDUP_KEY, replay_dedup, resume_after_version
from claimlens.operators.flatten import pod_containers
from claimlens.operators.mounts import mount_requests, pod_mounts, resolve_mounts
from claimlens.operators.sweeps import materialize, shuffled, side_by_side
from claimlens.plans.history import NEEDED, TABLES, build_history
from claimlens.sources.decode import STATUS_COLUMNS, decode_events, decode_lines
from claimlens.sources.watch_log import POD, PV, PVC, WATCH_LOG_SCHEMA

#: Tables split into buckets, and the column whose hash decides.
KEYS = {
    "pods_fold": "uid",
    "pvs_fold": "uid",
    "claims_fold": "uid",
    "requests": "pod_uid",
    "mounts_by_claim_name": "pvc_name",
    "claims_by_name": "name",
    "keys": "uid",
    "closures": "uid",
    "pod": "uid",
    "pv": "uid",
    "pvc": "uid",
    "container": "pod_uid",
    "pod_mount": "pod_uid",
}
FOLDS = {POD: "pods_fold", PV: "pvs_fold", PVC: "claims_fold"}
MANIFEST = "buckets int, scope string, name string, part string, folder string"
POD_MOUNT = "pod_uid string, pvc_uid string, container_name string, pvc_name string, read_only boolean"
WHOLE = "all"


def store_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """Default folder for a job's stored tables.

    ``claimlens.store.dir`` if set, else ``spark.checkpoint.dir``, else the
    warehouse folder -- the shared locations a cluster configures -- with a
    subfolder per job and input. The same in every session.
    """
    conf = spark.conf
    base = conf.get("claimlens.store.dir", None) or conf.get("spark.checkpoint.dir", None) or conf.get("spark.sql.warehouse.dir")
    place = data_dir.rstrip("/") if ":/" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/claimlens/{job}/{tag}"


class HistoryStore:
    """The eight history tables plus merge state, stored under ``root``.

    An object reads the tables as they were published when it was made, or at its
    last :meth:`refresh`, build or merge.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None, scope: str = "name"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.scope = scope
        self._parts: dict[str, dict[str, str]] = {}
        self._next: dict[str, dict[str, str]] | None = None
        # One bucket per shuffle partition by default: each bucket is one file.
        # A store keeps the number that it was built with.
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(f"{self.root}/_checkpoints")
        nothing = spark.createDataFrame([], WATCH_LOG_SCHEMA)
        empty = build_history(nothing, scope=scope, persist=False)
        self._schemas = {name: df.schema for name, df in self._state_frames(empty).items()}
        self._schemas["pod_mount"] = spark.createDataFrame([], POD_MOUNT).schema
        self._decoded = decode_lines(nothing).schema
        self._schemas["quarantine"] = decode_lines(nothing).select(*STATUS_COLUMNS).schema
        self.refresh()

    # ---- folders and the manifest -------------------------------------------------------
    def _list(self, folder: str) -> list[str]:
        """Names in a folder; none if it doesn't exist."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []

    def _manifests(self) -> list[str]:
        """Folders of all published manifests, the latest first."""
        names = sorted((n for n in self._list(f"{self.root}/published") if n[:1].isdigit()), reverse=True)
        folders = (f"{self.root}/published/{n}" for n in names)
        return [f for f in folders if any(n.startswith("part-") for n in self._list(f))]

    def refresh(self) -> None:
        """Read the tables as they are published now."""
        self._parts, latest = {}, next(iter(self._manifests()), None)
        if latest:
            for row in self.spark.read.schema(MANIFEST).parquet(latest).collect():
                self.buckets = row["buckets"]
                self._parts.setdefault(row["name"], {})[row["part"]] = row["folder"]

    @property
    def published(self) -> bool:
        """Whether there are tables to read."""
        return bool(self._parts)

    def outdated(self, keep: int = 2) -> list[str]:
        """Folders that the latest ``keep`` manifests don't name. Nothing reads them any more, unless a merge is running."""
        rows = [self.spark.read.schema(MANIFEST).parquet(m).select("folder").distinct().collect() for m in self._manifests()[:keep]]
        used = {row["folder"] for found in rows for row in found}
        tables = [n for n in self._list(self.root) if n in self._schemas or n == "decoded"]
        return sorted(f"{self.root}/{t}/{v}" for t in tables for v in self._list(f"{self.root}/{t}") if f"{t}/{v}" not in used)

    @contextmanager
    def _change(self, afresh: bool = False) -> Iterator[None]:
        """Tables written inside are published together, when the block ends without an error."""
        number = len(self._list(f"{self.root}/published")) + 1
        self._version = f"{number:09d}-{uuid.uuid4().hex[:8]}"
        self._next = {} if afresh else {name: dict(parts) for name, parts in self._parts.items()}
        try:
            yield
            rows = [(self.buckets, self.scope, name, part, folder) for name, parts in self._next.items() for part, folder in parts.items()]
            rows = rows or [(self.buckets, self.scope, "", WHOLE, "")]
            self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.parquet(f"{self.root}/published/{self._version}")
            self._parts = self._next
        finally:
            self._next = None

    # ---- reading ------------------------------------------------------------------------
    def _bucket(self, col: str) -> Column:
        return F.pmod(F.xxhash64(F.col(col)), F.lit(self.buckets)).cast("int")

    def _buckets_of(self, keys: DataFrame) -> list[str]:
        """The buckets that hold any of the keys, the frame's only column: at most as many as there are."""
        return [str(row[0]) for row in keys.select(self._bucket(keys.columns[0])).distinct().collect()]

    def read(self, name: str, buckets: list[str] | None = None) -> DataFrame:
        """A stored table, or some of its buckets; inside a change, as it is then. Empty if never written."""
        parts = (self._parts if self._next is None else self._next).get(name, {})
        chosen = {b: parts[b] for b in (parts if buckets is None else buckets) if b in parts}
        reader = self.spark.read.schema(self._schemas[name])
        folders = {f"{self.root}/{folder}" for folder in chosen.values()}
        if not folders:
            return self.spark.createDataFrame([], self._schemas[name])
        if len(folders) == 1 and name in KEYS and len(chosen) == sum(n.startswith("_b=") for n in self._list(*folders)):
            # a whole folder is listed faster than its parts
            return shuffled(reader.parquet(*folders).select(*self._schemas[name].names))
        return shuffled(reader.parquet(*[f"{self.root}/{folder}/_b={b}" for b, folder in sorted(chosen.items())]))

    def table(self, name: str) -> DataFrame:
        """One of the eight published tables."""
        if name == "resource_version":
            return L.resource_version_rows(self.read("resource_version"))
        return self.read(name)

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in TABLES}

    def history(self):
        """The stored tables as an object with table attributes, for the reports."""
        store = self

        class _Stored:
            def __getattr__(self, name):
                if name in TABLES:
                    return store.table(name)
                raise AttributeError(name)

        return _Stored()

    def counts(self) -> DataFrame:
        """The number of rows of each of the eight tables."""
        rows = [(t, self.table(t).count()) for t in TABLES]
        return self.spark.createDataFrame(rows, "table string, rows long")

    # ---- writing ------------------------------------------------------------------------
    def _write(self, name: str, rows: DataFrame, replaced: list[str] | None = None) -> None:
        """Store the new content of the buckets ``replaced`` (by default, of the whole table)."""
        folder = f"{name}/{self._version}"
        bucket = self._bucket(KEYS[name]) if name in KEYS else F.lit(WHOLE)
        rows = rows.select(*self._schemas[name].names, bucket.alias("_b"))
        rows = rows.repartition(len(replaced or []) or self.buckets, "_b") if name in KEYS else rows
        rows.write.partitionBy("_b").parquet(f"{self.root}/{folder}")
        kept = {} if replaced is None else {b: f for b, f in self._next.get(name, {}).items() if b not in replaced}
        written = [n.removeprefix("_b=") for n in self._list(f"{self.root}/{folder}") if n.startswith("_b=")]
        self._next[name] = kept | dict.fromkeys(written, folder)

    def _upsert(self, name: str, touched: DataFrame, rows: DataFrame, buckets: list[str] | None = None) -> None:
        """Replace the rows whose key is in ``touched`` (one column); only their buckets are read and written."""
        key = KEYS[name]
        touched = touched.toDF(key)
        buckets = self._buckets_of(touched) if buckets is None else buckets
        if buckets:
            kept = self.read(name, buckets).join(touched, key, "left_anti")
            self._write(name, kept.unionByName(rows.select(*kept.columns)), buckets)

    def _decode(self, log: DataFrame) -> DataFrame:
        """The events of a slice that tables need; all lines are parsed once, and the others go to the quarantine.

        A slice's quarantine is filed under a digest of the slice, so that a replayed one replaces its own.
        """
        said = log.agg(F.count(F.lit(1)), F.sum(F.xxhash64("kind", "observed_at", "json").cast("decimal(38,0)"))).first()
        place = hashlib.sha1(str(tuple(said)).encode()).hexdigest()[:16]
        wanted = F.when(F.col("category").isNotNull(), place)
        for kind, types in NEEDED.items():
            wanted = wanted.when((F.col("kind") == kind) & F.col("type").isin(*types), kind)
        folder = f"decoded/{self._version}"
        lines = decode_lines(log).withColumn("_b", wanted).filter(F.col("_b").isNotNull())
        lines.write.partitionBy("_b").parquet(f"{self.root}/{folder}")
        written = self._list(f"{self.root}/{folder}")
        if f"_b={place}" in written:
            self._next.setdefault("quarantine", {})[place] = folder
        kinds = [f"{self.root}/{folder}/_b={kind}" for kind in NEEDED if f"_b={kind}" in written]
        return self.spark.read.schema(self._decoded).parquet(*kinds) if kinds else self.spark.createDataFrame([], self._decoded)

    # ---- full build ---------------------------------------------------------------------
    def _state_frames(self, h) -> dict[str, DataFrame]:
        """All stored tables but that of the resolved mounts, which takes several jobs to work out."""
        keys = [ev.select(*DEDUP_KEY) for ev in (h.pod_events, h.pv_events, h.pvc_events)]
        return {
            "pods_fold": h.pods,
            "pvs_fold": h.pvs,
            "claims_fold": h.claims,
            "requests": h.mounts,
            "mounts_by_claim_name": h.mounts.select("pvc_name", "pod_uid").distinct(),
            "claims_by_name": self._named(h.pvc),
            "keys": keys[0].unionByName(keys[1]).unionByName(keys[2]),
            "closures": h.pod.select("uid", F.col("delete_time").alias("closed_at")).limit(0),
            "pod": h.pod,
            "pv": h.pv,
            "pvc": h.pvc,
            "container": h.container,
            "nfs": h.nfs,
            "iscsi": h.iscsi,
            "resource_version": self._applied(h.pods, POD).unionByName(self._applied(h.pvs, PV)).unionByName(self._applied(h.claims, PVC)),
        }

    def _applied(self, fold: DataFrame, kind: str) -> DataFrame:
        """The last applied event of a fold's every bucket: resource, bucket, s."""
        return L.last_applied(fold, kind, self._bucket("uid").alias("bucket"))

    @staticmethod
    def _named(claims: DataFrame) -> DataFrame:
        """What resolving mounts needs of the claims."""
        return claims.filter(F.col("name").isNotNull()).select("name", "namespace", "uid", "create_time", "delete_time")

    def build(self, log: DataFrame) -> None:
        """Replace the store's tables with those of ``log``.

        What other tables build on is written first and read back, so no plan holds more than one step.
        """
        with self._change(afresh=True):
            h = build_history(log, scope=self.scope, persist=False, decoded=self._decode(log))

            def keep(events: str) -> None:
                setattr(h, events, materialize(getattr(h, events)))

            def store(name: str, attribute: str) -> None:
                self._write(name, getattr(h, attribute))
                setattr(h, attribute, self.read(name))

            def pods() -> None:
                store("pods_fold", "pods")
                store("requests", "mounts")

            def volumes_and_claims() -> None:
                side_by_side(self.spark, lambda: keep("pv_events"), lambda: keep("pvc_events"))
                side_by_side(self.spark, lambda: store("pvs_fold", "pvs"), claims)

            def claims() -> None:
                store("claims_fold", "claims")
                store("pvc", "pvc")

            def mounts() -> None:
                h.resolved = materialize(h.resolved)
                self._write("pod_mount", h.pod_mount)

            side_by_side(self.spark, pods, volumes_and_claims)
            done = ("pods_fold", "requests", "pvs_fold", "claims_fold", "pvc")
            rest = {name: df for name, df in self._state_frames(h).items() if name not in done}
            side_by_side(self.spark, mounts, *[partial(self._write, name, df) for name, df in rest.items()])

    # ---- merge --------------------------------------------------------------------------
    def _closed(self, rows: DataFrame, buckets: list[str]) -> DataFrame:
        """The rows with the closing times of vanished objects, unless the log has a deletion."""
        closed = rows.join(self.read("closures", buckets), "uid", "left")
        return closed.withColumn("delete_time", F.coalesce("delete_time", "closed_at")).select(*rows.columns)

    def _merge_fold(self, kind: str, new_fold: DataFrame, merge_fn) -> tuple[DataFrame, list[str]]:
        """The merged folds of all touched uids, and their buckets."""
        name, new_fold = FOLDS[kind], materialize(new_fold)
        buckets = self._buckets_of(new_fold.select("uid"))
        old = self.read(name, buckets).join(new_fold.select("uid"), "uid", "left_semi")
        merged = materialize(merge_fn(old.unionByName(new_fold.select(*old.columns))))
        self._upsert(name, new_fold.select("uid"), merged, buckets)
        return merged, buckets

    def merge(self, new_log: DataFrame) -> None:
        """Fold a new slice of the log into the store."""
        if not self.published:
            return self.build(new_log)
        with self._change():
            decoded = self._decode(new_log)
            touched = self._buckets_of(decoded.select("uid"))
            events = replay_dedup(decoded, deletion_text=False)
            events = materialize(events.join(self.read("keys", touched), DEDUP_KEY, "left_anti"))
            pod_ev, pv_ev, pvc_ev = (events.filter(F.col("kind") == kind) for kind in (POD, PV, PVC))

            def keys() -> None:
                if touched:
                    self._write("keys", self.read("keys", touched).unionByName(events.select(*DEDUP_KEY)), touched)

            def volumes() -> list[str]:
                pvs, buckets = self._merge_fold(PV, L.fold_volumes(pv_ev), L.merge_volume_folds)
                self._upsert("pv", pvs.select("uid"), self._closed(L.volume_history(pvs), buckets), buckets)
                self._merge_backends(pv_ev)
                return buckets

            def claims() -> tuple[DataFrame, list[str]]:
                folds, buckets = self._merge_fold(PVC, L.fold_claims(pvc_ev, L.bind_events(pv_ev)), L.merge_claim_folds)
                return self._merge_claims(folds, buckets), buckets

            (pods, in_pods), (names, in_claims), in_pvs, _ = side_by_side(self.spark, lambda: self._merge_pods(pod_ev), claims, volumes, keys)
            side_by_side(
                self.spark,
                lambda: self._resolve(self._affected(names).unionByName(pods.select(F.col("uid").alias("pod_uid")))),
                lambda: self._merge_applied({POD: in_pods, PV: in_pvs, PVC: in_claims}),
            )

    def _merge_pods(self, events: DataFrame) -> tuple[DataFrame, list[str]]:
        """Merge pod events into the tables made of pods alone; returns the folds of the pods and their buckets."""
        pods, buckets = self._merge_fold(POD, L.fold_pods(events), L.merge_pod_folds)
        first = pods.filter(F.col("add_seq").isNotNull()).select("uid", F.col("ins.spec").alias("spec"))

        def mounts() -> None:
            requests = materialize(mount_requests(pods))
            side_by_side(self.spark, lambda: self._upsert("requests", pods.select("uid"), requests, buckets), lambda: self._index_mounts(requests))

        side_by_side(
            self.spark,
            mounts,
            lambda: self._upsert("pod", pods.select("uid"), self._closed(L.pod_history(pods), buckets), buckets),
            lambda: self._upsert("container", pods.select("uid"), pod_containers(first), buckets),
        )
        return pods, buckets

    def _merge_applied(self, touched: dict[str, list[str]]) -> None:
        """Find the last applied event of the touched buckets anew, one row for each."""
        rows = self.read("resource_version")
        for kind, buckets in touched.items():
            rows = rows.filter((F.col("resource") != kind) | ~F.col("bucket").isin([int(b) for b in buckets]))
        for kind, buckets in touched.items():
            rows = rows.unionByName(self._applied(self.read(FOLDS[kind], buckets), kind))
        self._write("resource_version", rows.coalesce(1))

    def _index_mounts(self, requests: DataFrame) -> None:
        """File the pods under the claim names that they mount."""
        new = requests.select("pvc_name", "pod_uid")
        buckets = self._buckets_of(new.select("pvc_name"))
        if buckets:
            self._write("mounts_by_claim_name", self.read("mounts_by_claim_name", buckets).unionByName(new).distinct(), buckets)

    def _merge_claims(self, claims: DataFrame, buckets: list[str]) -> DataFrame:
        """Replace the touched claims in their table and in the index by name; returns the names concerned."""
        rows = materialize(self._closed(L.claim_history(claims), buckets))
        before = self.read("pvc", buckets).join(claims.select("uid"), "uid", "left_semi")
        names = materialize(before.select("name").unionByName(rows.select("name")).filter(F.col("name").isNotNull()).distinct())
        self._upsert("pvc", claims.select("uid"), rows, buckets)
        in_names = self._buckets_of(names)
        if in_names:
            others = self.read("claims_by_name", in_names).join(claims.select("uid"), "uid", "left_anti")
            self._write("claims_by_name", others.unionByName(self._named(rows)), in_names)
        return names

    def _affected(self, names: DataFrame) -> DataFrame:
        """Pods that mount a claim of one of the names."""
        mounting = self.read("mounts_by_claim_name", self._buckets_of(names))
        return mounting.join(names.toDF("pvc_name"), "pvc_name", "left_semi").select("pod_uid")

    def _resolve(self, pods: DataFrame) -> None:
        """Resolve all mounts of some pods anew."""
        pods = materialize(pods.distinct())
        buckets = self._buckets_of(pods)
        requests = materialize(self.read("requests", buckets).join(pods, "pod_uid", "left_semi"))
        names = requests.select(F.col("pvc_name").alias("name")).distinct()
        claims = self.read("claims_by_name", self._buckets_of(names)).join(names, "name", "left_semi")
        self._upsert("pod_mount", pods, pod_mounts(resolve_mounts(requests, claims, self.scope)), buckets)

    def _merge_backends(self, pv_events: DataFrame) -> None:
        for name, backends in (("nfs", nfs_backends), ("iscsi", iscsi_backends)):
            new = materialize(backends(pv_events).join(self.read(name), "id", "left_anti"))
            if not new.isEmpty():
                self._write(name, self.read(name).unionByName(new))

    def close(self, closures: DataFrame) -> None:
        """Write closing times (kind, uid, delete_time) into the tables and keep them for later merges."""
        with self._change():
            self._upsert("closures", closures.select("uid"), closures.select("uid", F.col("delete_time").alias("closed_at")))
            for kind, table in ((POD, "pod"), (PV, "pv"), (PVC, "pvc"), (PVC, "claims_by_name")):
                closed = closures.filter(F.col("kind") == kind).select("uid", F.col("delete_time").alias("closed_at"))
                if table == "claims_by_name":
                    names = self.read("pvc", self._buckets_of(closed.select("uid"))).join(closed, "uid", "left_semi").select("name")
                    buckets = self._buckets_of(names.filter(F.col("name").isNotNull()))
                else:
                    buckets = self._buckets_of(closed.select("uid"))
                if buckets:
                    rows = self.read(table, buckets).join(closed, "uid", "left")
                    self._write(table, rows.withColumn("delete_time", F.coalesce("closed_at", "delete_time")), buckets)


def close_vanished(store: HistoryStore, listing: DataFrame, listed_at) -> DataFrame:
    """Close stored objects missing from a complete listing; returns the closures written.

    The closures (see :func:`claimlens.plans.analytics.close_vanished_objects`)
    set ``delete_time`` in the pod, volume and claim tables; only the buckets
    holding closed uids are rewritten. They are kept beside the tables, so later
    events of a closed object don't open it again; its deletion, if it does
    arrive, replaces the time.
    """
    from claimlens.plans.analytics import close_vanished_objects

    closures = materialize(close_vanished_objects(store.history(), listing, listed_at))
    store.close(closures)
    return closures


def resume(store: HistoryStore, log: DataFrame, saved_versions: DataFrame, initialize: bool = False) -> DataFrame:
    """Fold the log's events after the saved resume points into the stored tables; returns those events."""
    events = resume_after_version(decode_events(log), saved_versions, initialize)
    store.merge(events.select(*log.columns))
    return events
