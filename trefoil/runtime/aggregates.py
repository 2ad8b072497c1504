"""Aggregation helpers that never shuffle a group of unbounded size into a single task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from trefoil.runtime.settings import SHUFFLE_PARTITIONS


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum every non-key column of `dfs` per key, treating missing values as 0.

    A single shuffle replaces a chain of null-safe outer joins. Pass a DataFrame with only the key
    columns to guarantee those keys appear. If `keys` is empty, the result has exactly one row.
    """
    combined = union_by_name(*dfs)
    measures = [column for column in combined.columns if column not in keys]
    return combined.groupBy(*keys).agg(
        *(expr(f"coalesce(sum({m}), 0) AS {m}") for m in measures)
    )


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by `keys` and compute one named SQL aggregate per keyword argument."""
    return rows.groupBy(*keys).agg(*(expr(f"{v} AS {k}") for k, v in measures.items()))


def repartition_for_collect(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` before collecting groups of bounded size into arrays.

    Map-side partial aggregation would not shrink this shuffle. Downstream work is expensive for its
    input size, so AQE may coalesce partitions only when there are more partitions than cores.
    """
    spark = rows.sparkSession
    num_partitions = SHUFFLE_PARTITIONS.get(spark)
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return rows.repartition(num_partitions, *keys)
    return rows.repartition(*keys)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group, with a 1-based row number in `place`.

    Spark also applies the window group limit map-side, so hot keys are truncated before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(f"place <= {n}")
