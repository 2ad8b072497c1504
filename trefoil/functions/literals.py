"""Small parameter tables embedded in the query plan as literals to avoid joins and shuffles."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def literal_array(schema: str, rows: Iterable[Sequence]) -> Column:
    """Return `rows` as a constant array of structs."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return from_json(lit(json.dumps(records)), ArrayType(struct_type))


def explode_literals(schema: str, rows: Iterable[Sequence]) -> Column:
    """Return a generator expression that emits all of `rows`, as columns, for each input row."""
    return inline(literal_array(schema, rows))


def single_row(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns."""
    return spark.range(1, numPartitions=1).select()


def literal_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Build a DataFrame from literal rows; empty by default."""
    return single_row(spark).select(explode_literals(schema, rows))
