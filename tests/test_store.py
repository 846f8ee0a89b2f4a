"""Exports to databases, checked without one."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType, VarcharType

from claimlens.sources.store import EXPORT_DDL, _column_types


@pytest.mark.parametrize("table", EXPORT_DDL)
def test_spark_accepts_the_column_types(spark, table):
    types = _column_types(table)
    if types:
        assert all(isinstance(f.dataType, VarcharType) for f in StructType.fromDDL(types))
