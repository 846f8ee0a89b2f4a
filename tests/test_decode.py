"""Which lines count as events, and what odd values in them become."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from claimlens.sources.decode import decode_events, decode_with_spec, status_events
from claimlens.sources.watch_log import WATCH_LOG_SCHEMA, read_watch_log

from tests.logs import at


def line(kind: str, **spec) -> str:
    """An event made up for the test."""
    metadata = {"uid": "u", "name": "n", "resourceVersion": "7"}
    return json.dumps({"type": "ADDED", "object": {"kind": kind, "metadata": metadata, "spec": spec}})


POD = line("Pod", containers=[{"name": "a", "image": "busybox", "command": ["sh"]}])


def frame(spark, stream, lines):
    return spark.createDataFrame([(stream, at(0), x) for x in lines], WATCH_LOG_SCHEMA)


def test_only_whole_lines_are_events(spark):
    # lines corrupted on purpose
    bad = [POD + " stray", POD + "}", POD + "]", f"{POD},{POD}", f'{POD},"x":1', f'{POD},"line":{POD}', f'{POD}]] ,"line":[[{POD}', f'{POD}] ],"x":[[1', f'{POD}],[1', f'{POD}],null],"x":[[1', POD[:-2], POD.replace('"busybox"', "busy"), "", None]
    log = frame(spark, "pods", [POD, f"  {POD}\n", *bad])
    assert decode_with_spec(log).count() == 2
    assert status_events(log).groupBy("category").count().collect() == [("undecodable", len(bad))]


@pytest.mark.parametrize(
    ("stream", "odd", "field", "want"),
    [
        ("pods", line("Pod", containers=[{"name": "a", "command": "sh"}]), "spec.containers", [("a", None, None, None)]),
        ("persistentvolumes", line("PersistentVolume", accessModes="x", capacity={"storage": "1Gi"}), "spec.capacity.storage", "1Gi"),
        ("persistentvolumeclaims", line("PersistentVolumeClaim", accessModes=["x"], resources=[1]), "spec.accessModes", ["x"]),
    ],
)
def test_a_field_of_another_shape_is_null_and_the_rest_stays(spark, stream, odd, field, want):
    row = decode_with_spec(frame(spark, stream, [odd])).select("uid", "rv", F.col(field).alias("kept")).collect()
    assert row == [("u", 7, want)]


def test_a_line_is_checked_once_however_often_it_is_filtered(spark, sf0001):
    events = decode_events(read_watch_log(spark, f"{sf0001}/watch_log.parquet")).filter("type = 'ADDED'")
    assert events._jdf.queryExecution().optimizedPlan().toString().count("concat([, json") == 1
