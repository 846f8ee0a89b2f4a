"""Running totals per key that stay parallel when one key is huge.

A window ``partitionBy(key).orderBy(t)`` puts every row of a key into one
task. Here the rows of a key are first split by a bucket of the ordering
value (a UTC day by default); the running total is then the total of all
earlier buckets -- computed from one aggregated row per (key, bucket), a
small table -- plus a running total inside the row's own bucket.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def shuffled(df: DataFrame) -> DataFrame:
    """The same rows, joined by shuffling them, however small their files are.

    For what grows with the log. Compressed files say little about the rows' size in
    memory, and a broadcast passes all of them through the driver; several at once
    fill it.
    """
    return df.hint("merge")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a frame that many later branches read, once.

    With a checkpoint folder configured on the session the rows are written
    there as Parquet and read back: later plans start at a plain scan of the
    columns they use, however long the lineage was, and a lost executor does
    not force recomputation. The files stay in that folder, like checkpoints.
    Without one, the frame is persisted (memory and disk) instead.
    """
    from pyspark import StorageLevel

    folder = df.sparkSession.sparkContext.getCheckpointDir()
    if not folder:
        return shuffled(df.persist(StorageLevel.MEMORY_AND_DISK))
    path = f"{folder}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return shuffled(df.sparkSession.read.schema(df.schema).parquet(path))


def side_by_side(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """What independent steps return, of which up to four run at once.

    A small job keeps few cores busy and waits for the driver in between, so
    several at once take little longer than one. An error is raised when all have ended.
    """
    with ThreadPoolExecutor(min(len(steps), 4)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]


def utc_day(ts: Column) -> Column:
    """Start of the UTC day of a timestamp, whatever the session time zone."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(DAY_MICROS)))


def utc_minute(ts: Column) -> Column:
    """Start of the minute, as epoch minutes: buckets for all events of a busy stream."""
    return F.floor(F.unix_micros(ts) / F.lit(60_000_000))


def lit_ts(value) -> Column:
    """A timestamp literal from a datetime, an ISO string or epoch microseconds."""
    if isinstance(value, Column):
        return value
    if isinstance(value, int):
        return F.timestamp_micros(F.lit(value))
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value).cast("timestamp")


def running_total(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    bucket: Column,
    value: Column,
    how: str = "sum",
    out: str = "running",
    include_current: bool = True,
) -> DataFrame:
    """Adds ``out``: the sum (or max) of ``value`` over the key's rows up to this one.

    ``order`` sorts rows within a bucket and must be consistent with
    ``bucket`` (rows of an earlier bucket come first).
    """
    fn = F.sum if how == "sum" else F.max
    d = df.withColumn("_bk", bucket).withColumn("_val", value)
    per_bucket = d.groupBy(*keys, "_bk").agg(fn("_val").alias("_bval"))
    # With no key the per-bucket table has one row per bucket (a calendar), small enough for one task.
    outer = Window.partitionBy(*keys) if keys else Window
    before = outer.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(*keys, "_bk", fn("_bval").over(before).alias("_pre"))
    end = 0 if include_current else -1
    inside = Window.partitionBy(*keys, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    d = d.withColumn("_in", fn("_val").over(inside)).join(shuffled(prefix), [*keys, "_bk"], "left")
    if how == "sum":
        total = F.coalesce(F.col("_pre"), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0))
    else:
        total = F.greatest(F.col("_pre"), F.col("_in"))
    return d.withColumn(out, total).drop("_bk", "_val", "_in", "_pre")


def latest(df: DataFrame, keys: list[str], order: list[Column], bucket: Column, values: list[str]) -> DataFrame:
    """The rows with each null of the columns ``values`` replaced by the key's last value before it.

    Later values have to be larger ones, which holds for a struct that starts with
    the position. Rows of a key are swept in ranges (``bucket``), side by side; each
    range starts with what the earlier ones end with, found from one row per range.
    """
    d = df.withColumn("_bk", bucket)
    ends = d.groupBy(*keys, "_bk").agg(*[F.max(v).alias(v) for v in values])
    before = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "_bk", *[F.max(v).over(before).alias(f"_before_{v}") for v in values])
    inside = Window.partitionBy(*keys, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    swept = d.select(*[c for c in d.columns if c not in values], *[F.max(v).over(inside).alias(v) for v in values])
    swept = swept.join(shuffled(carried), [*keys, "_bk"], "left")
    return swept.select(*[F.coalesce(c, f"_before_{c}").alias(c) if c in values else F.col(c) for c in df.columns])
