"""Reports on the captured log itself: line quality and relist epochs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.events import DEDUP_KEY
from claimlens.operators.sweeps import materialize, running_total, utc_minute
from claimlens.sources.decode import parse_lines, status_events


def log_quality_summary(log: DataFrame) -> DataFrame:
    """Per stream kind: lines, decoded events, redeliveries, control records, bad lines."""
    p = parse_lines(log)
    cls = F.col("line_class")
    code = F.coalesce(F.col("p.object.code"), F.col("p.code")).try_cast("int")
    counts = p.groupBy("kind").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(cls == "event").alias("events"),
        F.count_if(cls == "status").alias("status"),
        F.count_if(cls == "undecodable").alias("undecodable"),
        F.count_if((cls == "status") & (code == 410)).alias("expired"),
    )
    ev = p.filter(cls == "event").select(
        "kind",
        F.col("p.object.metadata.uid").alias("uid"),
        F.col("p.type").alias("type"),
        F.col("p.object.metadata.resourceVersion").try_cast("long").alias("rv"),
    )
    distinct = ev.groupBy(*DEDUP_KEY).agg(F.count(F.lit(1)).alias("copies"))
    dups = distinct.groupBy("kind").agg((F.sum("copies") - F.count(F.lit(1))).alias("duplicates"))
    j = counts.join(dups, "kind", "left")
    return j.select(
        "kind", "lines", "events", F.coalesce(F.col("duplicates"), F.lit(0)).cast("long").alias("duplicates"),
        "status", "undecodable", "expired",
    )


#: Up to so many expired resume points, the epochs between them are sent to all tasks.
MOST_MARKERS = 1000


def _with_epochs(events: DataFrame, marks: DataFrame) -> DataFrame:
    """Events with ``epoch``, the number of markers of their kind at or before their arrival.

    Markers are rare, so their times usually make a small table of epochs,
    which the events look up where they are. A log with more than
    ``MOST_MARKERS`` of them gets a running count over both, split by minute
    to stay parallel (see :func:`claimlens.operators.sweeps.running_total`).
    """
    marks = materialize(marks.filter("observed_at IS NOT NULL").groupBy("kind", "observed_at").agg(F.count(F.lit(1)).alias("m")))
    if len(marks.select("kind").take(MOST_MARKERS + 1)) <= MOST_MARKERS:
        w = Window.partitionBy("kind").orderBy("observed_at")
        epochs = marks.select(
            F.col("kind").alias("of"), F.col("observed_at").alias("since"),
            F.lead("observed_at").over(w).alias("until"), F.sum("m").over(w).alias("epoch"),
        )
        t = F.col("observed_at")
        within = (F.col("kind") == F.col("of")) & (t >= F.col("since")) & (F.col("until").isNull() | (t < F.col("until")))
        found = events.join(F.broadcast(epochs), within, "left")
        return found.withColumn("epoch", F.coalesce("epoch", F.lit(0))).drop("of", "since", "until")
    rows = marks.withColumn("order", F.lit(0)).unionByName(
        events.withColumn("order", F.lit(1)).withColumn("m", F.lit(0)), allowMissingColumns=True
    )
    rows = running_total(rows, ["kind"], [F.col("observed_at"), F.col("order")], utc_minute(F.col("observed_at")),
                         F.col("m"), out="epoch")
    return rows.filter(F.col("order") == 1).drop("order", "m")


def relist_recovery(log: DataFrame, events: DataFrame) -> DataFrame:
    """Per kind and relist epoch: events, relisted ADDED events, and newly seen objects.

    An epoch is the number of expired-resume-point markers (Status 410) of
    that kind at or before the event's arrival.
    ``events`` may hold redelivered copies; the earliest one counts.
    """
    marks = status_events(log).filter(F.col("code") == 410).select("kind", "observed_at")
    ev = events.groupBy(*DEDUP_KEY).agg(F.min("observed_at").alias("observed_at"))
    ev = _with_epochs(ev.select("kind", "observed_at", "uid", "type"), marks).withColumn("epoch", F.col("epoch").cast("int"))
    adds = ev.filter(F.col("type") == "ADDED")
    first = adds.groupBy("kind", "uid").agg(F.min("epoch").alias("first_epoch"))
    tagged = adds.join(first, ["kind", "uid"])
    relisted = tagged.groupBy("kind", "epoch").agg(
        F.count_if(F.col("epoch") > F.col("first_epoch")).alias("relisted")
    )
    new = first.groupBy("kind", F.col("first_epoch").alias("epoch")).agg(F.count(F.lit(1)).alias("new_objects"))
    per = ev.groupBy("kind", "epoch").agg(F.count(F.lit(1)).alias("events"))
    j = per.join(relisted, ["kind", "epoch"], "left").join(new, ["kind", "epoch"], "left")
    return j.select(
        "kind", "epoch", "events",
        F.coalesce(F.col("relisted"), F.lit(0)).cast("long").alias("relisted"),
        F.coalesce(F.col("new_objects"), F.lit(0)).cast("long").alias("new_objects"),
    )
