"""Interval joins without pairs: stabbing queries over a dyadic decomposition.

The question "of the intervals of key k that contain point t, what is the
largest (or smallest) value?" is at the heart of the as-of mount resolution.
A plain equi-join on k followed by a range filter would emit every
(point, interval) pair of a key, which is quadratic for a hot key such as a
claim name used in every namespace. Instead:

* every interval [lo, hi] on an integer axis is cut into its canonical
  dyadic blocks (aligned blocks of size 2^level; at most two per level), and
  the value is aggregated per (key, level, block) -- one row per block;
* every point t is expanded to its ancestor blocks (t >> level for each
  level), one per level;
* an equi-join on (key, level, block) followed by an aggregate per point
  gives the answer.

Both sides grow linearly (a constant factor of the axis width in bits), the
build side has one row per join key, and the hot-key probe rows are spread
by block; adaptive execution can split what skew remains. Everything is
built-in column arithmetic and higher-order functions: no UDF.

Times map to the axis as microseconds since the epoch plus 2^56, which
covers the years 1 to 9999 exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.sweeps import materialize, running_total, shuffled

AXIS_BITS = 59
AXIS_OFFSET = 1 << 56
AXIS_MIN = 0
AXIS_MAX = (1 << AXIS_BITS) - 1


def time_axis(ts: Column) -> Column:
    """Axis position of a timestamp (microsecond resolution); null stays null."""
    return F.unix_micros(ts) + F.lit(AXIS_OFFSET)


_COVER_SQL = f"""
filter(
  flatten(transform(sequence(0, least({AXIS_BITS}, 1 + int(log2(greatest(1L, __hi - __lo + 1L))))), k -> array(
    if(shiftright(__lo + shiftleft(1L, k) - 1L, k) < shiftright(__hi + 1L, k)
         and pmod(shiftright(__lo + shiftleft(1L, k) - 1L, k), 2) = 1,
       named_struct('level', k, 'block', shiftright(__lo + shiftleft(1L, k) - 1L, k)), null),
    if(shiftright(__lo + shiftleft(1L, k) - 1L, k) < shiftright(__hi + 1L, k)
         and pmod(shiftright(__hi + 1L, k), 2) = 1,
       named_struct('level', k, 'block', shiftright(__hi + 1L, k) - 1L), null)))),
  b -> b is not null)
"""

_ANCESTORS_SQL = f"transform(sequence(0, {AXIS_BITS}), k -> named_struct('level', k, 'block', shiftright(__p, k)))"


def dyadic_cover(df: DataFrame, lo: str, hi: str, out: str = "blocks") -> DataFrame:
    """Adds ``out``: the canonical blocks covering [lo, hi], as array<struct<level, block>>.

    Bottom-up segment decomposition in closed form: at level k the remaining
    range is [ceil(lo / 2^k), floor((hi + 1) / 2^k)); an odd left end and an
    odd right end each contribute one block. No block is longer than the range.
    """
    tmp = df.withColumn("__lo", F.col(lo).cast("long")).withColumn("__hi", F.col(hi).cast("long"))
    return tmp.withColumn(out, F.expr(_COVER_SQL)).drop("__lo", "__hi")


def ancestors(df: DataFrame, point: str, out: str = "blocks") -> DataFrame:
    """Adds ``out``: the block containing ``point`` at every level."""
    tmp = df.withColumn("__p", F.col(point).cast("long"))
    return tmp.withColumn(out, F.expr(_ANCESTORS_SQL)).drop("__p")


#: Length of the ranges in which the edges of one key are ranked: an hour.
RANGE = 3_600_000_000


def ranked_ends(intervals: DataFrame, keys: list[str], lo: str, hi: str, value: str, width: int = RANGE) -> DataFrame:
    """Two rows per interval, one for each ``edge`` (``lo`` and ``hi`` + 1), with its ``rank`` among the key's edges.

    Equal edges have equal ranks; ``ends`` is the number of the key's rows. Edges are ranked
    in ranges of ``width``, side by side, each starting from the count of the earlier ones.
    """
    ends = intervals.select(*keys, F.col(lo).alias("lo"), F.col(hi).alias("hi"), F.col(value).alias("value"),
                            F.explode(F.array(F.col(lo), F.col(hi) + 1)).alias("edge"))
    ends = ends.withColumn("_bk", F.floor(F.col("edge") / F.lit(width)))
    whole = Window.partitionBy(*keys)
    before = F.sum("n").over(whole.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1))
    counts = ends.groupBy(*keys, "_bk").agg(F.count(F.lit(1)).alias("n")).select(
        *keys, "_bk", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("n").over(whole).alias("ends"))
    inside = F.rank().over(Window.partitionBy(*keys, "_bk").orderBy("edge"))
    ranked = ends.withColumn("_in", inside).join(shuffled(counts), [*keys, "_bk"])
    return ranked.select(*keys, "lo", "hi", "value", "edge", (F.col("_before") + F.col("_in") - 1).alias("rank"), "ends")


def steps(intervals: DataFrame, keys: list[str], lo: str, hi: str, value: str, agg: str, width: int = RANGE) -> DataFrame:
    """``agg`` of ``value`` over the intervals containing a point, as a step function of the point.

    One row per key and ``edge`` from which on the value is ``best``, null where no
    interval is. The number of rows depends on the intervals alone, however many
    points are looked up in them. Blocks are made of the ranks of a key's edges instead of
    their positions: a key with n edges needs log2(n) levels, one or two for most, and not
    one for each bit of the axis. A null key gives no rows.
    """
    fn = F.max if agg == "max" else F.min
    ends = materialize(ranked_ends(intervals.filter(F.col(lo) <= F.col(hi)), keys, lo, hi, value, width))
    iv = ends.groupBy(*keys, "lo", "hi").agg(F.min("rank").alias("_a"), (F.max("rank") - 1).alias("_b"), fn("value").alias("_v"))
    iv = dyadic_cover(iv, "_a", "_b").select(*keys, F.explode("blocks").alias("b"), "_v")
    iv = iv.groupBy(*keys, F.col("b.level").alias("level"), F.col("b.block").alias("block")).agg(fn("_v").alias("_v"))
    levels = F.transform(F.sequence(F.lit(0), F.floor(F.log2("ends")).cast("int")),
                         lambda k: F.struct(k.alias("level"), F.call_function("shiftright", F.col("rank"), k).alias("block")))
    points = ends.select(*keys, "edge", "rank", "ends").distinct().select(*keys, "edge", F.inline(levels))
    found = points.join(shuffled(iv), [*keys, "level", "block"], "left")
    return materialize(found.groupBy(*keys, "edge").agg(fn("_v").alias("best")))


def stab_before(
    intervals: DataFrame,
    points: DataFrame,
    keys: list[str],
    lo: str,
    hi: str,
    order: str,
    value: str,
    point: str,
    point_order: str,
    out: str,
    strict: bool,
    bucket_width: int,
) -> DataFrame:
    """Per distinct (keys, point, point_order): max of ``value`` over intervals that
    contain ``point`` and whose ``order`` is below ``point_order`` (``<`` when
    ``strict``, else ``<=``).

    The containment axis is cut into dyadic blocks; inside
    each (key, level, block) the order condition is a running maximum along
    ``order``, computed by :func:`claimlens.operators.sweeps.running_total`
    split into buckets of ``bucket_width``, so a hot key never lands in one
    task and no (point, interval) pairs are formed.
    """
    iv_rank, pt_rank = (1, 0) if strict else (0, 1)
    iv = dyadic_cover(intervals.filter(F.col(lo) <= F.col(hi)), lo, hi)
    iv = iv.select(
        *keys, F.explode("blocks").alias("b"), F.col(order).cast("long").alias("_o"),
        F.col(value).cast("long").alias("_v"), F.lit(iv_rank).alias("_r"),
        F.lit(None).cast("long").alias("_p"), F.lit(None).cast("long").alias("_q"),
    )
    pts = points.select(*keys, point, point_order).filter(
        F.col(point).isNotNull() & F.col(point_order).isNotNull()
    ).distinct()
    pe = ancestors(pts, point).select(
        *keys, F.explode("blocks").alias("b"), F.col(point_order).cast("long").alias("_o"),
        F.lit(None).cast("long").alias("_v"), F.lit(pt_rank).alias("_r"),
        F.col(point).cast("long").alias("_p"), F.col(point_order).cast("long").alias("_q"),
    )
    rows = iv.unionByName(pe).select(
        *keys, F.col("b.level").alias("level"), F.col("b.block").alias("block"), "_o", "_v", "_r", "_p", "_q"
    )
    bucket = F.floor(F.col("_o") / F.lit(bucket_width))
    rows = running_total(rows, [*keys, "level", "block"], [F.col("_o"), F.col("_r")], bucket, F.col("_v"),
                         how="max", out="_best")
    hits = rows.filter(F.col("_p").isNotNull())
    return hits.groupBy(*keys, F.col("_p").alias(point), F.col("_q").alias(point_order)).agg(
        F.max("_best").alias(out)
    )
