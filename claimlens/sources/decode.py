"""Decode raw watch lines into typed change rows, and set aside the rest.

One superset schema covers pods, volumes, claims and ``Status`` control
records. Scalars are read as text and converted afterwards with ``try_``
casts, and a list or object of another shape becomes null, so that one odd
value never turns a whole line into a parse error. A line counts as JSON only
as a whole: it is parsed as a member of an object with an end mark behind it,
which text after the line's own object would break.
``object.status`` is an object on resources and a string on ``Status``, so
it is read as text and ``phase`` is taken from it with a JSON path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in fields.items()])


SPEC_SCHEMA = _struct(
    volumes=T.ArrayType(_struct(name=S, persistentVolumeClaim=_struct(claimName=S))),
    containers=T.ArrayType(
        _struct(
            name=S,
            image=S,
            command=T.ArrayType(S),
            volumeMounts=T.ArrayType(_struct(name=S, readOnly=S)),
        )
    ),
    accessModes=T.ArrayType(S),
    capacity=_struct(storage=S),
    nfs=_struct(server=S, path=S),
    iscsi=_struct(targetPortal=S, iqn=S, lun=S, fsType=S),
    claimRef=_struct(uid=S),
    resources=_struct(requests=_struct(storage=S)),
)

LINE_SCHEMA = _struct(
    type=S,
    kind=S,
    code=S,
    reason=S,
    object=_struct(
        kind=S,
        code=S,
        reason=S,
        status=S,
        metadata=_struct(
            uid=S,
            name=S,
            namespace=S,
            resourceVersion=S,
            creationTimestamp=S,
            deletionTimestamp=S,
        ),
        spec=SPEC_SCHEMA,
    ),
)

END = "end of the log line"
FRAMED_SCHEMA = _struct(line=LINE_SCHEMA, end=S, _corrupt=S)
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

EVENT_TYPES = ("ADDED", "MODIFIED", "DELETED")

DECODED_COLUMNS = [
    "kind",
    "type",
    "uid",
    "name",
    "namespace",
    "rv",
    "observed_at",
    "phase",
    "create_time",
    "delete_ts",
    "json",
]

STATUS_COLUMNS = ["kind", "observed_at", "category", "code", "reason", "json"]


def parse_lines(log: DataFrame) -> DataFrame:
    """Add the parsed line as struct column ``p`` and its classification ``line_class``.

    ``line_class`` is ``event`` (an ADDED, MODIFIED or DELETED change of an
    object with a uid), ``status`` (a Status record, wrapped under ERROR or
    bare) or ``undecodable`` (anything else).
    """
    framed = F.concat(F.lit('{"line":'), F.col("json"), F.lit(f',"end":"{END}"}}'))
    # What is also the only element of an array can't hold further members of the frame. This
    # tells fields of another shape from broken JSON, too, as the parser reports both.
    well_formed = F.json_array_length(F.concat(F.lit("["), F.col("json"), F.lit("]"))) == 1
    # As the only row of an array, the parsed line and its check are computed once; a filter on
    # plain columns would be pushed below them and parse the line for every mention.
    once = F.struct(F.from_json(framed, FRAMED_SCHEMA, JSON_OPTIONS).alias("frame"), well_formed.alias("well_formed"))
    parsed = log.select("*", F.explode(F.array(once)).alias("_f"))
    complete = F.coalesce((F.col("_f.frame.end") == END) & F.col("_f.well_formed"), F.lit(False))
    parsed = parsed.withColumn("p", F.when(complete, F.col("_f.frame.line"))).drop("_f")
    ok = F.col("p").isNotNull()
    obj_kind = F.col("p.object.kind")
    is_event = (
        ok
        & F.col("p.type").isin(*EVENT_TYPES)
        & (obj_kind.isNull() | (obj_kind != "Status"))
        & F.col("p.object.metadata.uid").isNotNull()
    )
    is_status = ok & (
        ((F.col("p.type") == "ERROR") & (obj_kind == "Status"))
        | (F.col("p.type").isNull() & F.col("p.object").isNull() & (F.col("p.kind") == "Status"))
    )
    cls = F.when(is_event, "event").when(is_status, "status").otherwise("undecodable")
    return parsed.withColumn("line_class", cls)


def type_rank(type_col: Column) -> Column:
    """Order of change types at one log position: ADDED, MODIFIED, DELETED."""
    return F.when(type_col == "ADDED", 0).when(type_col == "MODIFIED", 1).when(type_col == "DELETED", 2)


def _event_columns() -> list[Column]:
    md = "p.object.metadata"
    return [
        F.col("kind"),
        F.col("p.type").alias("type"),
        F.col(f"{md}.uid").alias("uid"),
        F.col(f"{md}.name").alias("name"),
        F.col(f"{md}.namespace").alias("namespace"),
        F.col(f"{md}.resourceVersion").try_cast("long").alias("rv"),
        F.col("observed_at"),
        F.get_json_object(F.col("p.object.status"), "$.phase").alias("phase"),
        F.try_to_timestamp(F.col(f"{md}.creationTimestamp")).alias("create_time"),
        F.try_to_timestamp(F.col(f"{md}.deletionTimestamp")).alias("delete_ts"),
        F.col("json"),
        F.col("p.object.spec").alias("spec"),
    ]


def _status_columns() -> list[Column]:
    wrapped = F.col("p.object").isNotNull()
    is_status = F.col("line_class") == "status"
    code = F.when(wrapped, F.col("p.object.code")).otherwise(F.col("p.code")).try_cast("int")
    reason = F.when(wrapped, F.col("p.object.reason")).otherwise(F.col("p.reason"))
    return [
        F.when(F.col("line_class") != "event", F.col("line_class")).alias("category"),
        F.when(is_status, code).alias("code"),
        F.when(is_status, reason).alias("reason"),
    ]


def decode_with_spec(log: DataFrame) -> DataFrame:
    """Decoded change rows plus the parsed ``spec`` struct used by later folds."""
    return parse_lines(log).filter(F.col("line_class") == "event").select(*_event_columns())


def decode_lines(log: DataFrame) -> DataFrame:
    """Every line, parsed once: the columns of events (with ``spec``) and of the quarantine.

    ``category`` is null for events, so it splits the log as :func:`decode_events`
    and :func:`status_events` do.
    """
    return parse_lines(log).select(*_event_columns(), *_status_columns())


def decode_events(log: DataFrame) -> DataFrame:
    """Typed change rows: one per line that is an ADDED, MODIFIED or DELETED event.

    Repeated lines give repeated rows; everything else goes to
    :func:`status_events`, so the two split the log exactly.
    """
    return decode_with_spec(log).select(*DECODED_COLUMNS)


def status_events(log: DataFrame) -> DataFrame:
    """Quarantine: Status records (with code and reason) and undecodable lines."""
    others = parse_lines(log).filter(F.col("line_class") != "event")
    return others.select("kind", "observed_at", "json", *_status_columns()).select(*STATUS_COLUMNS)
