"""The eight storage-history tables, built lazily from a captured watch log.

``build_history(log)`` returns a :class:`HistoryTables` whose attributes are
DataFrames. A table is worked out when it is first asked for: what several
tables build on is computed and kept then, the rest when its rows are read. Each
stream kind is filtered before decoding (the filter reaches the Parquet
scan), so every line is parsed once, and pod MODIFIED lines -- most of the
log, and all of a crash-looping pod's -- are dropped before any shuffle as
no table uses them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property, reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators import lifecycle as L
from claimlens.operators.backends import iscsi_backends, nfs_backends
from claimlens.operators.events import replay_dedup
from claimlens.operators.flatten import pod_containers
from claimlens.operators.mounts import mount_requests, pod_mounts, resolve_mounts
from claimlens.operators.sweeps import materialize
from claimlens.sources.decode import EVENT_TYPES, decode_with_spec
from claimlens.sources.watch_log import POD, PV, PVC

TABLES = ("nfs", "iscsi", "pv", "pvc", "pod", "pod_mount", "container", "resource_version")


#: Changes of each kind that some table needs. Pods' MODIFIED events, most of a log, are in none.
NEEDED = {POD: ("ADDED", "DELETED"), PV: EVENT_TYPES, PVC: EVENT_TYPES}


def kind_lines(log: DataFrame, kind: str, types: tuple[str, ...] | None = None) -> DataFrame:
    """Decoded events of one stream kind with the parsed spec, redeliveries included."""
    lines = log.filter(F.col("kind") == kind)
    if types and set(types) != set(EVENT_TYPES):
        # a line of the type holds its name, unless that is written with escapes
        lines = lines.filter(reduce(or_, [F.contains("json", F.lit(t)) for t in (*types, "\\u")]))
    ev = decode_with_spec(lines)
    return ev.filter(F.col("type").isin(*types)) if types else ev


def kind_events(
    log: DataFrame, kind: str, types: tuple[str, ...] | None = None, deletion_text: bool = True
) -> DataFrame:
    """Deduplicated decoded events of one stream kind, with the parsed spec.

    Redeliveries are found by kind, uid, type and version, first within each task of
    the scan, so a line delivered a million times isn't sent on as often. The key
    spreads even the events of a single object. The per-uid folds that follow
    start in those tasks, so an object with a million updates sends each
    task's last one on.
    """
    return replay_dedup(kind_lines(log, kind, types), deletion_text)


@dataclass
class HistoryTables:
    """Lazily built history tables of one watch log.

    ``scope`` is how mounts match claims: by name alone across namespaces
    ('name', the default) or within the pod's namespace ('namespace'). Where the
    lines were decoded before, ``decoded`` holds the events that the tables need.
    """

    log: DataFrame
    scope: str = "name"
    persist: bool = True
    decoded: DataFrame | None = None
    _kept: list = field(default_factory=list, repr=False)

    def _keep(self, df: DataFrame) -> DataFrame:
        """Compute a frame that several tables and joins read, and hold it in memory as far as it fits.

        Without it each branch of a report would scan and parse the log again,
        and every plan would repeat the whole lineage once per branch, which takes
        the driver more time and memory than the rows take the tasks. What doesn't
        fit in memory is read from the materialized rows.
        """
        if not self.persist:
            return df
        df = materialize(df)
        self._kept.append(df if df.storageLevel.useMemory else df.persist(StorageLevel.MEMORY_ONLY))
        return self._kept[-1]

    def keep_again(self) -> None:
        """Persist the frames anew that were dropped when someone cleared the session's cache.

        Rows that were written to the checkpoint folder aren't written to disk a second time.
        """
        for df in self._kept:
            if not df.storageLevel.useMemory:
                stored = df.sparkSession.sparkContext.getCheckpointDir()
                df.persist(StorageLevel.MEMORY_ONLY if stored else StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        """Give back the storage of all persisted frames; they are computed again when needed."""
        while self._kept:
            self._kept.pop().unpersist()

    def _lines(self, kind: str, types: tuple[str, ...]) -> DataFrame:
        if self.decoded is None:
            return kind_lines(self.log, kind, types)
        return self.decoded.filter((F.col("kind") == kind) & F.col("type").isin(*types))

    def _events(self, kind: str) -> DataFrame:
        return replay_dedup(self._lines(kind, NEEDED[kind]), deletion_text=False)

    # -- deduplicated events per kind
    @cached_property
    def pod_events(self) -> DataFrame:
        return self._events(POD)

    @cached_property
    def pv_events(self) -> DataFrame:
        """Volume events, which four tables read."""
        events = self._events(PV)
        return materialize(events) if self.persist else events

    @cached_property
    def pvc_events(self) -> DataFrame:
        return self._events(PVC)

    # -- per-uid folds
    @cached_property
    def pods(self) -> DataFrame:
        """Only deletions lose their redeliveries first: the first ADDED is the same among copies.

        So the pods' text is shuffled once, by uid.
        """
        deleted = replay_dedup(self._lines(POD, ("DELETED",)), deletion_text=False)
        return self._keep(L.fold_pods(self._lines(POD, ("ADDED",)).unionByName(deleted)))

    @cached_property
    def pvs(self) -> DataFrame:
        return self._keep(L.fold_volumes(self.pv_events))

    @cached_property
    def claims(self) -> DataFrame:
        return self._keep(L.fold_claims(self.pvc_events, L.bind_events(self.pv_events)))

    # -- the eight tables
    @cached_property
    def pod(self) -> DataFrame:
        return L.pod_history(self.pods)

    @cached_property
    def pv(self) -> DataFrame:
        return L.volume_history(self.pvs)

    @cached_property
    def pvc(self) -> DataFrame:
        return L.claim_history(self.claims)

    @cached_property
    def container(self) -> DataFrame:
        first = self.pods.filter(F.col("add_seq").isNotNull()).select("uid", F.col("ins.spec").alias("spec"))
        return pod_containers(first)

    @cached_property
    def nfs(self) -> DataFrame:
        return nfs_backends(self.pv_events)

    @cached_property
    def iscsi(self) -> DataFrame:
        return iscsi_backends(self.pv_events)

    @cached_property
    def mounts(self) -> DataFrame:
        """Container claim mounts of recorded pods, before resolution."""
        return self._keep(mount_requests(self.pods))

    @cached_property
    def resolved(self) -> DataFrame:
        return self._keep(resolve_mounts(self.mounts, self.pvc, self.scope))

    @cached_property
    def pod_mount(self) -> DataFrame:
        return pod_mounts(self.resolved)

    @cached_property
    def resolved_arrival(self) -> DataFrame:
        """Mount requests resolved in arrival order (before the purge)."""
        from claimlens.operators.arrival import resolve_arrival_mounts

        return resolve_arrival_mounts(self.mounts, self.pods, self.claims, self.pvc, self.scope)

    @cached_property
    def pod_mount_arrival(self) -> DataFrame:
        """The pod_mount table in arrival mode."""
        from claimlens.operators.arrival import pod_mounts_arrival

        return pod_mounts_arrival(self.resolved_arrival)

    @cached_property
    def resource_version(self) -> DataFrame:
        return L.resource_versions(self.pods, self.pvs, self.claims)

    def table(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(name)
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in TABLES}


def build_history(log: DataFrame, scope: str = "name", persist: bool = True, decoded: DataFrame | None = None) -> HistoryTables:
    """History tables of a watch log (kind, observed_at, json)."""
    return HistoryTables(log=log, scope=scope, persist=persist, decoded=decoded)
