"""Groups of nodes that are connected by links, at any length of path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored(frame: DataFrame) -> DataFrame:
    """The same rows, written once to the checkpoint folder; Spark's warehouse has one if none is set."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(frame.sparkSession.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    return frame.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node that a path of links reaches; from links (a, b) in either direction.

    Each pass ties the larger neighbours of every node to its smallest one, then
    the smaller neighbours to their smallest. Paths shorten by half and more in
    a pass, so a chain of n nodes takes about log n passes. It runs until the
    links stay the same. Links of a node to itself and nulls are ignored.
    """
    down = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        down = stored(smaller.distinct())
        new = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
