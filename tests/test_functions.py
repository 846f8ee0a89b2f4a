"""Column functions: quantities, joins of lists, IPv4 addresses, backend ids, dyadic blocks."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimlens.functions import backend_id, ipv4_to_long, join_access_modes, join_command, quantity_to_bytes
from claimlens.operators.intervals import AXIS_MAX, ancestors, dyadic_cover, ranked_ends, steps
from claimlens.operators.sweeps import latest


def test_quantities(spark):
    cases = {
        "8Gi": 8589934592,
        "7Gi": 7516192768,
        "1.5Gi": 1610612736,
        "100m": 1,
        "12e6": 12000000,
        "12000000": 12000000,
        "20G": 20000000000,
        "300M": 300000000,
        "4096Ki": 4194304,
        "1Ti": 1099511627776,
        "512Mi": 536870912,
        "1E": 10**18,
        "0.1k": 100,
        "1.0000001": 2,
        "0.3333333333Gi": 357913942,
        "1e-10": 1,
        "1e-60": 1,
        "0e99": 0,
        "2.5e3": 2500,
        "-1.5": -1,
        "1e2147483647k": None,
        "1e2000000000": None,
        "1e99999999999": None,
        "1e-99999999999Gi": 1,
        "0e2147483647": 0,
        "garbage": None,
        None: 0,
    }
    df = spark.createDataFrame([(k,) for k in cases], "q string")
    got = {r.q: r.b for r in df.select("q", quantity_to_bytes(F.col("q")).alias("b")).collect()}
    assert got == cases


def test_list_joins(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],), (None,)], "a array<string>")
    rows = df.select(join_access_modes(F.col("a")).alias("m"), join_command(F.col("a")).alias("c")).collect()
    assert [(r.m, r.c) for r in rows] == [("a,b", "a b"), ("", ""), ("", "")]


def test_ipv4(spark):
    df = spark.createDataFrame([("192.0.2.1",), ("nfs.example.com",), ("256.1.1.1",), ("10.0.0.255",)], "s string")
    got = [r.v for r in df.select(ipv4_to_long(F.col("s")).alias("v")).collect()]
    assert got == [3221225985, None, None, 167772415]


def test_backend_ids_are_nonzero_and_tell_tuples_apart(spark):
    df = spark.createDataFrame([("a", "b/c"), ("a|b", "c"), ("a", None), (None, "a")], "x string, y string")
    ids = [r.i for r in df.select(backend_id(F.col("x"), F.col("y")).alias("i")).collect()]
    assert len(set(ids)) == 4 and all(i != 0 for i in ids)


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2000), st.integers(0, 400), st.integers(0, 2100)), min_size=1, max_size=8
    )
)
def test_dyadic_blocks_cover_exactly(spark, spans):
    rows = [(lo, lo + width, p) for lo, width, p in spans] + [(0, AXIS_MAX, 5)]
    df = spark.createDataFrame(rows, "lo long, hi long, p long")
    out = ancestors(dyadic_cover(df, "lo", "hi"), "p", out="anc").collect()
    for r in out:
        blocks = {(b["level"], b["block"]) for b in r.blocks}
        assert sum(1 << lv for lv, _ in blocks) == r.hi - r.lo + 1
        for lv, b in blocks:
            assert r.lo <= b << lv and ((b + 1) << lv) - 1 <= r.hi
        hits = sum(1 for a in r.anc if (a["level"], a["block"]) in blocks)
        assert hits == (1 if r.lo <= r.p <= r.hi else 0)


def test_points_looked_up_in_steps(spark):
    rng = random.Random(5)
    spans = [(rng.choice("ab"), lo := rng.randrange(300), lo + rng.randrange(-3, 90), rng.randrange(9)) for _ in range(40)]
    points = [(key, t) for key in "abc" for t in range(0, 420, 7)]
    known = steps(spark.createDataFrame(spans, "k string, lo long, hi long, v long"), ["k"], "lo", "hi", "v", "max")
    rows = spark.createDataFrame(points, "k string, t long").withColumn("asked", F.lit(1)).unionByName(
        known.select("k", F.col("edge").alias("t"), F.struct("edge", "best").alias("last")), allowMissingColumns=True)
    found = latest(rows, ["k"], [F.col("t"), F.col("asked").asc_nulls_first()], F.floor(F.col("t") / 50), ["last"]).filter("asked = 1")
    got = {(r.k, r.t): r.best for r in found.select("k", "t", "last.best").collect()}
    assert got == {(k, t): max((v for key, lo, hi, v in spans if key == k and lo <= t <= hi), default=None) for k, t in points}


def test_steps_of_a_key_in_many_ranges(spark):
    """Ranges of a width of 16 split the edges of a key; shared and far edges count, too."""
    rng = random.Random(7)
    spans = [("a", lo := rng.randrange(300), lo + rng.randrange(-3, 200), rng.randrange(99)) for _ in range(60)]
    spans += [("a", 0, 40, 7), ("a", 0, AXIS_MAX, 0), ("b", 5, 5, 1)]
    known = steps(spark.createDataFrame(spans, "k string, lo long, hi long, v long"), ["k"], "lo", "hi", "v", "max", width=16)
    edges = {(k, t) for k, lo, hi, _ in spans if lo <= hi for t in (lo, hi + 1)}
    assert {(r.k, r.edge): r.best for r in known.collect()} == {
        (k, t): max((v for key, lo, hi, v in spans if key == k and lo <= t <= hi), default=None) for k, t in edges}


def test_edges_are_looked_up_on_as_many_levels_as_their_key_needs(spark):
    rows = spark.createDataFrame([("a", 10**15, 3 * 10**15, 1), ("b", 5, 9, 2), ("b", 7, 8, 3)], "k string, lo long, hi long, v long")
    ranks = {(r.k, r.edge): (r.rank, r.ends) for r in ranked_ends(rows, ["k"], "lo", "hi", "v").collect()}
    assert ranks == {("a", 10**15): (0, 2), ("a", 3 * 10**15 + 1): (1, 2),
                     ("b", 5): (0, 4), ("b", 7): (1, 4), ("b", 9): (2, 4), ("b", 10): (3, 4)}


def test_a_byte_count_is_a_short_expression(spark):
    plan = spark.range(1).select(quantity_to_bytes(F.col("id").cast("string")))._jdf.queryExecution().optimizedPlan().toString()
    assert len(plan) < 10_000
