"""Arrival-order mounts equal a process that applies the events one at a time.

The logs are random but small: claims and pods over two names, with creation
times drawn independently of arrival order, so late claims, dead latest
claims, ties, backfills and purges all occur.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimlens import build_history
from tests.logs import LogBuilder

NAMES = ["x", "y"]

op = st.one_of(
    st.tuples(st.just("claim"), st.sampled_from(NAMES), st.integers(0, 12), st.one_of(st.none(), st.integers(0, 6))),
    st.tuples(st.just("pod"), st.lists(st.sampled_from(NAMES), min_size=1, max_size=2), st.integers(0, 12),
              st.one_of(st.none(), st.integers(0, 6))),
)


def replay(ops):
    """Build the log and, alongside, apply each event as a sequential process would."""
    b = LogBuilder()
    events = []
    for i, (kind, what, created, life) in enumerate(ops):
        uid = f"{kind[0]}{i}"
        deleted = None if life is None else created + life
        events.append(("add", kind, uid, what, created, deleted))
        if deleted is not None:
            events.append(("del", kind, uid, what, created, deleted))
    # deletions arrive some time after their ADDED, interleaved with later objects
    order = sorted(range(len(events)), key=lambda j: (j + (3 if events[j][0] == "del" else 0), j))
    claims, pods, rows = {}, {}, []
    for j in order:
        act, kind, uid, what, created, deleted = events[j]
        if kind == "claim":
            if act == "add":
                b.claim("ADDED", uid, what, created, ns="n" + uid)
                claims[uid] = {"name": what, "c": created, "d": None}
                for r in rows:
                    if r[2] == what and not pods[r[0]]["deleted"]:
                        r[3] = uid
            else:
                b.claim("DELETED", uid, what, created, ns="n" + uid, deleted=deleted)
                claims[uid]["d"] = deleted
        else:
            if act == "add":
                b.pod("ADDED", uid, "p", created, mounts=what)
                pods[uid] = {"deleted": False}
                for name in what:
                    live = [c for c in claims.values() if c["name"] == name and c["c"] <= created
                            and (c["d"] is None or c["d"] >= created)]
                    if live:
                        m = max(c["c"] for c in live)
                    else:
                        later = [c for c in claims.values() if c["name"] == name and c["c"] >= created
                                 and (c["d"] is None or c["d"] > created)]
                        m = min((c["c"] for c in later), default=None)
                    hits = [u for u, c in claims.items() if c["name"] == name and c["c"] == m] if m is not None else []
                    for u in hits or [None]:
                        rows.append([uid, "main", name, u])
            else:
                b.pod("DELETED", uid, "p", created, mounts=what, deleted=deleted)
                pods[uid]["deleted"] = True
                if any(r[0] == uid and r[3] is not None and claims[r[3]]["c"] > deleted for r in rows):
                    rows = [r for r in rows if r[0] != uid]
    return b, Counter(tuple(r) for r in rows)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(op, min_size=2, max_size=9))
def test_arrival_mode_equals_sequential_application(spark, ops):
    log, want = replay(ops)
    h = build_history(log.frame(spark))
    got = Counter((r.pod_uid, r.container_name, r.pvc_name, r.pvc_uid) for r in h.pod_mount_arrival.collect())
    assert got == want
