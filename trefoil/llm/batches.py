"""Running NumPy and Arrow steps inside tasks, on slabs of bounded size."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trefoil.llm.rows import named, non_conflicting_names

# Result columns by name, as Arrow arrays, NumPy arrays or lists.
Columns = Mapping[str, Any]

# Text per step. Working arrays are some twenty times larger and should stay near the CPU caches.
CHUNK_BYTES = 1 << 20


def map_partitions(
    rows: DataFrame,
    step: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    fields: str,
) -> DataFrame:
    """Call `step` with each partition's batches; it yields the columns declared in `fields`."""
    schema = _prepare_udf(fields)
    return rows.mapInArrow(
        lambda batches: (_to_record_batch(c, schema) for c in step(batches)), fields
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    step: Callable[[pa.Table], Columns],
    fields: str,
) -> DataFrame:
    """Call `step` with each group, which the caller has made small enough for memory."""
    schema = _prepare_udf(fields)
    return rows.groupBy(*keys).applyInArrow(
        lambda g: pa.table(_to_record_batch(step(g), schema)), fields
    )


def map_rows(
    rows: DataFrame,
    inputs: Sequence[str],
    step: Callable[..., Columns],
    fields: str,
    keep: Sequence[str],
    slab_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """The columns `keep`, then the `fields` that `step(*inputs)` computes for each slab of rows."""
    schema = _prepare_udf(fields)
    kept = non_conflicting_names(keep, schema.names)
    sent = [*kept, *(name for name in inputs if name not in kept)]
    source = rows.select(*map(named, sent))
    result = StructType(
        [*source.schema.fields[: len(kept)], *StructType.fromDDL(fields)]
    )
    places = [sent.index(name) for name in inputs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in split_batches(batches, places[0], slab_bytes):
            computed = _to_record_batch(
                step(*(slab[place] for place in places)), schema
            )
            yield pa.record_batch(
                slab.columns[: len(kept)] + computed.columns, result.names
            )

    return source.toDF(*(f"_{place}" for place in range(len(sent)))).mapInArrow(
        run, result
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: int | str, slab_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, after about `slab_bytes` of `column` if that holds text."""
    for batch in filter(len, batches):
        cuts = []
        if not pa.types.is_nested(batch[column].type):
            sizes = pc.binary_length(as_bytes(batch[column])).to_numpy()
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // slab_bytes)) + 1
        for start, end in pairwise([0, *cuts, len(batch)]):
            yield batch.slice(start, end - start)


def as_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    """The UTF-8 bytes of each text, none for a null."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def _prepare_udf(fields: str) -> pa.Schema:
    """Parse a result schema, and send steps by value so that executors need not import them."""
    cloudpickle.register_pickle_by_value(sys.modules["trefoil"])
    return to_arrow_schema(StructType.fromDDL(fields))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema
    )
