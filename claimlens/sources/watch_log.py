"""Captured watch logs: one row per line a watch collector received.

A log row is ``kind, observed_at, json``: the stream the line came from
(``pods``, ``persistentvolumes`` or ``persistentvolumeclaims``), the time
the collector received it, and the raw line. Logs are read with an
explicit schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("pods", "persistentvolumes", "persistentvolumeclaims")
POD, PV, PVC = KINDS

WATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("json", T.StringType()),
    ]
)

CLUSTER_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("uid", T.StringType()),
        T.StructField("namespace", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("resource_version", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
    ]
)

SAVED_VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("resource", T.StringType()),
        T.StructField("namespace", T.StringType()),
        T.StructField("resource_version", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_watch_log(spark: SparkSession, path: str, spread: bool = False) -> DataFrame:
    """Captured log stored as Parquet (kind, observed_at, json).

    With ``spread`` the lines are dealt out to one partition per core first,
    for a log whose few files would otherwise be decoded by few tasks.
    """
    log = spark.read.schema(WATCH_LOG_SCHEMA).parquet(path)
    return log.repartition(spark.sparkContext.defaultParallelism) if spread else log


def read_cluster_listing(spark: SparkSession, path: str) -> DataFrame:
    """A complete listing of the live objects of a cluster."""
    return spark.read.schema(CLUSTER_LISTING_SCHEMA).parquet(path)


def read_saved_versions(spark: SparkSession, path: str) -> DataFrame:
    """Resume points left by an earlier run."""
    return spark.read.schema(SAVED_VERSIONS_SCHEMA).parquet(path)


def read_capture_files(spark: SparkSession, paths_by_kind: dict[str, str]) -> DataFrame:
    """Newline-delimited capture files, one folder or glob per stream kind.

    Each line becomes one row, kept byte for byte (empty and broken lines
    too). The arrival time of a line is the modification time of its file,
    the best a plain text capture records.
    """
    parts = []
    for kind, path in paths_by_kind.items():
        txt = spark.read.format("text").option("wholetext", "false").load(path)
        parts.append(
            txt.select(
                F.lit(kind).alias("kind"),
                F.col("_metadata.file_modification_time").alias("observed_at"),
                F.col("value").alias("json"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def watch_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured line of the folder's watch_log, values unchanged."""
    return read_watch_log(spark, table_path(data_dir, "watch_log"))
