"""Apply NumPy functions to bounded-size blocks of integer rows."""

import inspect
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from trefoil.runtime.settings import BLOCK_ROWS
from trefoil.runtime.staging import Staged

# Below this many rows per task, task overhead outweighs the gain from extra parallelism.
_MIN_TASK_ROWS = 100_000


def num_blocks_for_table(table: Staged) -> int:
    """Return a partition count that fits each partition in a block; large tables use every core."""
    return num_blocks_for_rows(table.frame.sparkSession, table.rows)


def num_blocks_for_rows(spark: SparkSession, rows: int) -> int:
    """Return the number of blocks for a given row count. See `num_blocks_for_table`."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / _MIN_TASK_ROWS)
    )
    return max(1, parallelism, math.ceil(rows / BLOCK_ROWS.get(spark)))


def is_large(spark: SparkSession, rows: int) -> bool:
    """Return whether the row count exceeds one block and justifies the overhead of extra steps."""
    return rows > max(BLOCK_ROWS.get(spark), _MIN_TASK_ROWS)


def map_blocks(
    rows: DataFrame,
    func: Callable[..., np.ndarray],
    columns: Sequence[str],
    **options: int,
) -> DataFrame:
    """Call `func(block, **options)` on each block of each partition.

    Blocks and results are int64 arrays with one row per DataFrame column. The function's module is
    pickled by value, so executors need NumPy but not this package.
    """
    return _map_in_chunks(
        BLOCK_ROWS.get(rows.sparkSession), rows, func, columns, options
    )


def map_groups(
    rows: DataFrame, count: int, func: Callable[..., np.ndarray], columns: Sequence[str]
) -> DataFrame:
    """Like `map_blocks`, but co-locate rows with the same first-column value in one block.

    `count` is an upper bound on the row count. The caller must ensure each group fits in a block.
    """
    blocks = rows.repartition(
        num_blocks_for_rows(rows.sparkSession, count), rows.columns[0]
    )
    return map_partitions(blocks, func, columns)


def map_partitions(
    rows: DataFrame, func: Callable[..., np.ndarray], columns: Sequence[str]
) -> DataFrame:
    """Like `map_blocks`, for input that is already partitioned with one block per partition."""
    return _map_in_chunks(math.inf, rows, func, columns, {})


def _map_in_chunks(
    chunk_size: float,
    rows: DataFrame,
    func: Callable[..., np.ndarray],
    columns: Sequence[str],
    options: dict[str, int],
) -> DataFrame:
    cloudpickle.register_pickle_by_value(inspect.getmodule(func))
    column_names = list(columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def process_block(block: list[pa.RecordBatch]) -> pa.RecordBatch:
            arrays = [
                column.to_numpy() for column in pa.Table.from_batches(block).columns
            ]
            result = func(np.array(arrays, dtype=np.int64), **options)
            return pa.record_batch(list(result), names=column_names)

        block, num_rows = [], 0
        for batch in batches:
            block.append(batch)
            num_rows += batch.num_rows
            if num_rows >= chunk_size:
                yield process_block(block)
                block, num_rows = [], 0
        if num_rows:
            yield process_block(block)

    return rows.mapInArrow(
        process_partition, ", ".join(f"{name} bigint" for name in column_names)
    )
