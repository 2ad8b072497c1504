"""Shuffle integer columns as compressed messages, one per sender and block, instead of as rows."""

import inspect
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from trefoil.runtime.settings import BLOCK_ROWS

# Pickle by value: tasks call these helpers, but this package is not installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "sender": pa.int32(),
        "arrays": pa.list_(pa.binary()),
        "lowest": pa.int64(),
    }
)

# The `sender` value for messages that hold a block's own arrays.
SELF_SENDER = -1

_MESSAGES_PER_BATCH = 16


def bind_by_value(func: Callable, *args, **kwargs) -> Callable:
    """Partially apply `func`, pickling its module by value so executors need not import it."""
    cloudpickle.register_pickle_by_value(inspect.getmodule(func))
    return partial(func, *args, **kwargs)


def send(
    df: DataFrame, num_blocks: int, to_messages: Callable[..., Iterator[dict]]
) -> DataFrame:
    """Apply `to_messages` to each partition's batches and shuffle into `num_blocks` partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for messages in batched(to_messages(batches), _MESSAGES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(messages), MESSAGE_SCHEMA)

    return df.mapInArrow(run, from_arrow_schema(MESSAGE_SCHEMA)).repartitionById(
        num_blocks, "block"
    )


def send_rows(df: DataFrame, num_blocks: int, keys: int) -> DataFrame:
    """Shuffle non-null integer rows by their first column, a block ID below `num_blocks`.

    Each sender deduplicates its rows on the next `keys` columns.
    """
    return send(
        df,
        num_blocks,
        partial(_rows_to_messages, BLOCK_ROWS.get(df.sparkSession), keys),
    )


def receive_rows(messages: DataFrame, *column_names: str) -> DataFrame:
    """Decode `send_rows` messages into rows, omitting the block column without repartitioning."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                concat_message_columns([batch]), names=list(column_names)
            )

    return messages.mapInArrow(
        decode, ", ".join(f"{name} bigint" for name in column_names)
    )


def build_message(
    block: int, sender: int, arrays: Sequence[np.ndarray], lowest: int = 0
) -> dict:
    """Build a `MESSAGE_SCHEMA` row containing the compressed arrays."""
    compressed = [_compress_array(array) for array in arrays]
    return {
        "block": int(block),
        "sender": int(sender),
        "arrays": compressed,
        "lowest": lowest,
    }


def contents(
    messages: pa.Table | pa.RecordBatch, max_arrays: int | None = None
) -> Iterator[list]:
    """Yield each message's decompressed arrays, limited to the first `max_arrays` if given."""
    for arrays in messages["arrays"]:
        yield [_decompress_array(data) for data in arrays.as_py()[:max_arrays]]


def concat_message_columns(
    batches: Iterable[pa.Table | pa.RecordBatch],
) -> list[np.ndarray]:
    """Concatenate the arrays of all messages, column by column."""
    payloads = (payload for batch in batches for payload in contents(batch))
    return [np.concatenate(column) for column in zip(*payloads)]


def iter_chunks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[np.ndarray]:
    """Yield chunks of up to `limit` integer rows as arrays of shape `(columns, rows)`."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(
            np.array([column.to_numpy() for column in batch.columns], np.int64)
        )
        buffered_rows += batch.num_rows
        while buffered_rows >= limit:
            chunk, *buffer = np.hsplit(np.hstack(buffer), [limit])
            buffered_rows -= limit
            yield chunk
    if buffered_rows:
        yield np.hstack(buffer)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield `(value, slice)` for each run of consecutive equal values."""
    for start, stop in pairwise([*np.flatnonzero(is_run_start(values)), len(values)]):
        yield values[start], slice(start, stop)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return mask


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[starts[i], starts[i] + counts[i])` into one array."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def deduplicate_by_key(columns: Sequence[np.ndarray], keys: int) -> list[np.ndarray]:
    """Deduplicate rows on the first `keys` columns and return them in ascending key order."""
    order = np.lexsort(columns[:keys][::-1])
    unique_indices = order[is_run_start(*(column[order] for column in columns[:keys]))]
    return [column[unique_indices] for column in columns]


def distinct_rows(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows as columns, and each input row's index into them."""
    order = np.lexsort(columns[::-1])
    sorted_columns = [column[order] for column in columns]
    is_first = is_run_start(*sorted_columns)
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return [column[is_first] for column in sorted_columns], inverse


def sum_last_column_by_key(*columns: np.ndarray) -> list[np.ndarray]:
    """Sum the last column, grouped by the other columns, in ascending key order."""
    keys, inverse = distinct_rows(*columns[:-1])
    sums = np.zeros(len(keys[0]), np.int64)
    np.add.at(sums, inverse, columns[-1])
    return [*keys, sums]


def _rows_to_messages(
    limit: int, keys: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for chunk in iter_chunks(batches, limit):
        blocks, *columns = deduplicate_by_key(chunk, 1 + keys)
        for block, block_slice in iter_runs(blocks):
            yield build_message(
                block, SELF_SENDER, [column[block_slice] for column in columns]
            )


def _compress_array(array: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, delta-encoding sorted arrays first."""
    array = array.ravel().astype("<i8")
    is_sorted = bool((array[1:] >= array[:-1]).all())
    if is_sorted:
        array[1:] = np.diff(array)
    width = max(1, (int(array.view("<u8").max(initial=0)).bit_length() + 7) // 8)
    planes = array.view(np.uint8).reshape(-1, 8)[:, :width].T
    # Each byte plane has a different value distribution, so each gets its own zstd frame.
    frames = (pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes)
    return b"".join([bytes([is_sorted, width]), len(array).to_bytes(4), *frames])


def _decompress_array(data: bytes) -> np.ndarray:
    is_sorted = data[0]
    width = data[1]
    length = int.from_bytes(data[2:6])
    padded = np.zeros((length, 8), np.uint8)
    if length:
        planes = np.frombuffer(
            pa.decompress(data[6:], width * length, "zstd"), np.uint8
        )
        for byte_index, plane in enumerate(planes.reshape(width, length)):
            padded[:, byte_index] = plane
    array = padded.view("<i8").ravel()
    return np.cumsum(array) if is_sorted else array
