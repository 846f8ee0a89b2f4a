"""Export the history tables to SQL databases, and expose them to SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Target DDL for an external SQL database (MySQL-compatible types).
EXPORT_DDL = {
    "nfs": "id BIGINT PRIMARY KEY, server TEXT, ip_addr BIGINT, path TEXT",
    "iscsi": "id BIGINT PRIMARY KEY, target_portal TEXT, iqn TEXT, lun INT, fs_type TEXT",
    "pv": "uid VARCHAR(64) PRIMARY KEY, name TEXT, create_time TIMESTAMP(6), delete_time TIMESTAMP(6) NULL, "
    "storage BIGINT, access_modes TEXT, json LONGTEXT, nfs_id BIGINT, iscsi_id BIGINT",
    "pvc": "uid VARCHAR(64) PRIMARY KEY, name TEXT, create_time TIMESTAMP(6) NULL, delete_time TIMESTAMP(6) NULL, "
    "bind_time TIMESTAMP(6) NULL, namespace TEXT, storage BIGINT, access_modes TEXT, json LONGTEXT, pv_uid VARCHAR(64)",
    "pod": "uid VARCHAR(64) PRIMARY KEY, name TEXT, create_time TIMESTAMP(6), delete_time TIMESTAMP(6) NULL, "
    "namespace TEXT, json LONGTEXT",
    "pod_mount": "pod_uid VARCHAR(64), pvc_uid VARCHAR(64) NULL, container_name TEXT, pvc_name TEXT, read_only BOOLEAN",
    "container": "pod_uid VARCHAR(64), name TEXT, image TEXT, command TEXT",
    "resource_version": "resource VARCHAR(64), namespace VARCHAR(255), resource_version VARCHAR(64)",
}


def export_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str], reset: bool = True) -> None:
    """Copy the tables into an external SQL database over JDBC.

    With ``reset`` each table is recreated, its key columns with the types of
    :data:`EXPORT_DDL`, otherwise rows are appended.
    The JDBC driver jar must be on the Spark classpath.
    """
    for name, df in tables.items():
        writer = df.write.format("jdbc").option("url", url).option("dbtable", name)
        for k, v in properties.items():
            writer = writer.option(k, v)
        if reset:
            if _column_types(name):
                writer = writer.option("createTableColumnTypes", _column_types(name))
            writer = writer.mode("overwrite")
        else:
            writer = writer.mode("append")
        writer.save()


def _column_types(name: str) -> str:
    """Types of the key columns; for the others the database's own default for long text or numbers fits."""
    columns = (col.split(" ")[:2] for col in EXPORT_DDL[name].split(", "))
    return ", ".join(f"{col} {kind}" for col, kind in columns if kind.startswith("VARCHAR"))


def _literal(col: str, dtype) -> "F.Column":
    from pyspark.sql import types as T

    c = F.col(col)
    if isinstance(dtype, T.StringType):
        txt = F.concat(F.lit("'"), F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''")), F.lit("'"))
    elif isinstance(dtype, T.TimestampType):
        txt = F.concat(F.lit("'"), F.date_format(F.to_utc_timestamp(c, "UTC"), "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("'"))
    elif isinstance(dtype, T.BooleanType):
        txt = F.when(c, F.lit("TRUE")).otherwise(F.lit("FALSE"))
    else:
        txt = c.cast("string")
    return F.when(c.isNull(), F.lit("NULL")).otherwise(txt)


def sql_script(tables: dict[str, DataFrame]) -> DataFrame:
    """The tables as SQL statements that reset a database's schema and load the rows.

    One row per statement (``table``, ``step``, ``statement``): ``DROP TABLE``
    and ``CREATE TABLE`` (step 0 and 1) then one ``INSERT`` per row (step 2),
    built on the executors. Write it out with ``write.text`` ordered by step,
    or feed it to any SQL client; :func:`export_jdbc` is the direct route when
    a JDBC driver is available.
    """
    parts = []
    spark = None
    for name, df in tables.items():
        spark = df.sparkSession
        cols = ", ".join(df.columns)
        values = F.concat_ws(", ", *[_literal(f.name, f.dataType) for f in df.schema.fields])
        inserts = df.select(
            F.lit(name).alias("table"), F.lit(2).alias("step"),
            F.concat(F.lit(f"INSERT INTO {name} ({cols}) VALUES ("), values, F.lit(");")).alias("statement"),
        )
        ddl = spark.createDataFrame(
            [(name, 0, f"DROP TABLE IF EXISTS {name};"), (name, 1, f"CREATE TABLE {name} ({EXPORT_DDL[name]});")],
            "table string, step int, statement string",
        )
        parts.append(ddl.unionByName(inserts))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_views(spark: SparkSession, tables: dict[str, DataFrame], prefix: str = "") -> list[str]:
    """Register the tables as temporary views for ad hoc SQL; returns the view names.

    Raw JSON stays queryable, e.g. ``try_variant_get(parse_json(json), '$.object.spec.nodeName', 'string')``.
    """
    names = []
    for name, df in tables.items():
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        names.append(view)
    return names


def adhoc_sql(spark: SparkSession, tables: dict[str, DataFrame], statement: str) -> DataFrame:
    """Run one user SQL statement over the history tables."""
    register_views(spark, tables)
    return spark.sql(statement)


def node_of_each_running_pod(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Example ad hoc query reading a field kept only in the raw JSON: the pod's node."""
    return adhoc_sql(
        spark,
        tables,
        "SELECT name, namespace, "
        "try_variant_get(try_parse_json(json), '$.object.spec.nodeName', 'string') AS node "
        "FROM pod WHERE delete_time IS NULL",
    )


__all__ = ["EXPORT_DDL", "adhoc_sql", "export_jdbc", "register_views", "sql_script"]
