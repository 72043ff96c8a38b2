"""Small literal tables (stage lists, arms, effect grids) built inside the JVM.

``inline(array(struct(...)))`` over a one-row range folds into a local relation, so a parameter
table never needs Python workers to scan it, unlike a DataFrame created from a Python list.
"""

from __future__ import annotations

from typing import Any, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def literal_array(rows: Sequence[Sequence[Any]], schema: str) -> Column:
    """``rows`` as an array of structs with the fields of the DDL ``schema``; ``F.inline`` of it
    adds those rows beside every row of a frame, e.g. every stage for every segment."""
    struct = StructType.fromDDL(schema)
    if not rows:
        raise ValueError("a literal array needs at least one row")
    return F.array(*[
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, struct.fields)])
        for row in rows
    ])


def literal_table(spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str) -> DataFrame:
    """A DataFrame of ``rows`` with the DDL ``schema``, e.g. "stage_order int, stage string"."""
    if not rows:
        struct = StructType.fromDDL(schema)
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])
    return spark.range(1).select(F.inline(literal_array(rows, schema)))
