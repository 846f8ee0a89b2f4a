"""Build small literal watch logs for scenario tests.

The objects below are made up for the tests: short uids, names and times.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from claimlens.sources.watch_log import WATCH_LOG_SCHEMA

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def ts(sec: float) -> str:
    return (BASE + dt.timedelta(seconds=sec)).strftime("%Y-%m-%dT%H:%M:%SZ")


def at(sec: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=sec)


class LogBuilder:
    """Appends events in arrival order; each gets the next resource version."""

    def __init__(self):
        self.rows: list[tuple[str, dt.datetime, str]] = []
        self.rv = 100
        self.clock = 0.0

    def _add(self, kind, typ, obj, observed=None, rv=None):
        self.rv += 1
        obj["metadata"]["resourceVersion"] = str(self.rv if rv is None else rv)
        self.clock = max(self.clock + 1, observed or 0)
        when = at(observed if observed is not None else self.clock)
        self.rows.append((kind, when, json.dumps({"type": typ, "object": obj})))

    def raw(self, kind, line, observed):
        self.rows.append((kind, at(observed), line))

    def claim(self, typ, uid, name, created, ns="a", deleted=None, storage="1Gi", phase="Pending",
              modes=("ReadWriteOnce",), observed=None, rv=None):
        md = {"uid": uid, "name": name, "namespace": ns, "creationTimestamp": ts(created)}
        if deleted is not None:
            md["deletionTimestamp"] = ts(deleted)
        spec = {"accessModes": list(modes)}
        if storage is not None:
            spec["resources"] = {"requests": {"storage": storage}}
        obj = {"kind": "PersistentVolumeClaim", "metadata": md, "spec": spec, "status": {"phase": phase}}
        self._add("persistentvolumeclaims", typ, obj, observed, rv)

    def volume(self, typ, uid, name, created, claim=None, phase="Available", storage="8Gi",
               nfs=None, iscsi=None, deleted=None, modes=("ReadWriteOnce",), observed=None, rv=None):
        md = {"uid": uid, "name": name, "creationTimestamp": ts(created)}
        if deleted is not None:
            md["deletionTimestamp"] = ts(deleted)
        spec = {"capacity": {"storage": storage}, "accessModes": list(modes)}
        if nfs:
            spec["nfs"] = {"server": nfs[0], "path": nfs[1]}
        if iscsi:
            spec["iscsi"] = dict(zip(["targetPortal", "iqn", "lun", "fsType"], iscsi))
        if claim:
            spec["claimRef"] = {"uid": claim}
        obj = {"kind": "PersistentVolume", "metadata": md, "spec": spec, "status": {"phase": phase}}
        self._add("persistentvolumes", typ, obj, observed, rv)

    def pod(self, typ, uid, name, created, mounts=(), ns="a", deleted=None, containers=None, observed=None, rv=None):
        """``mounts`` is a list of claim names mounted by container 'main'."""
        md = {"uid": uid, "name": name, "namespace": ns, "creationTimestamp": ts(created)}
        if deleted is not None:
            md["deletionTimestamp"] = ts(deleted)
        vols = [{"name": f"v{i}", "persistentVolumeClaim": {"claimName": n}} for i, n in enumerate(mounts)]
        if containers is None:
            containers = [{"name": "main", "image": "busybox", "command": ["sleep", "60"],
                           "volumeMounts": [{"name": f"v{i}"} for i in range(len(mounts))]}]
        obj = {"kind": "Pod", "metadata": md, "spec": {"volumes": vols, "containers": containers},
               "status": {"phase": "Running"}}
        self._add("pods", typ, obj, observed, rv)

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, WATCH_LOG_SCHEMA)
