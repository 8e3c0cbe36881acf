"""Schemas of intermediate tables, and writing them to the shared folder, so lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gradeflow.session import stored

__all__ = ["schema_with", "stored"]


def schema_with(df: DataFrame, added: str) -> StructType:
    """The columns of ``df`` followed by those of a DDL string."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])
