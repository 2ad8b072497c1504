"""Iterative joins between cells and their items that shuffle the join keys only once.

A cell contains items: an edge or triangle contains vertices, or a triangle contains edges. Cells
are cached in bounded-size blocks, and items are hash-partitioned across owner partitions. A block
and an owner store their shared items in the same order, so each step shuffles only compressed,
value-only messages (`parcels`), which are cogrouped with the cached side. Item keys are
deduplicated within each block, regardless of how many of its cells contain them.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from trefoil.runtime.aggregates import union_by_name
from trefoil.runtime.blocks import num_blocks_for_table
from trefoil.runtime.joins import block_id_sql
from trefoil.runtime.parcels import (
    SELF_SENDER,
    MESSAGE_SCHEMA,
    bind_by_value,
    iter_chunks,
    contents,
    distinct_rows,
    build_message,
    iter_runs,
    send,
)
from trefoil.runtime.settings import BLOCK_ROWS
from trefoil.runtime.staging import Staged


class Cells(NamedTuple):
    """A block's cells. `members` holds item indices in `[0, items)`, one row per member position."""

    members: np.ndarray
    items: int
    extras: list[np.ndarray]
    block: int


@dataclass(frozen=True)
class Incidence:
    """Lazy message-passing steps between cached cells and their items. All values are integers.

    The `offer` callback takes `Cells` and one array of per-item values for each set of incoming
    messages. It returns message columns: ascending item indices, followed by any value columns.
    The `rule` callback takes these columns for all messages received by an owner and reduces them
    to one value per item. Every item must receive a message.
    """

    cells: DataFrame
    owners: DataFrame
    count: int
    key_type: str

    def spread(self, values: DataFrame) -> DataFrame:
        """Build messages for the cell blocks from `(key, value)` rows, which must cover all items."""
        key, value = (f"bigint({name})" for name in values.columns)
        rows = values.selectExpr(
            f"{block_id_sql([key], self.count)} AS block",
            f"{key} AS key",
            f"{value} AS value",
        )
        return self._deliver(self.owners, rows, _scatter_item_values)

    def at_cells(
        self, offer: Callable, *parcels: DataFrame, **options: int
    ) -> DataFrame:
        """Apply `offer` to each cell block and return messages for the item owners."""
        handler = bind_by_value(_send_to_items, bind_by_value(offer, **options))
        if not parcels:
            grouped = self.cells.groupBy("block")
            return grouped.applyInArrow(
                lambda own: handler(own, None), from_arrow_schema(MESSAGE_SCHEMA)
            )
        tagged = union_by_name(
            *(df.withColumn("tag", lit(tag)) for tag, df in enumerate(parcels))
        )
        return self._deliver(self.cells, tagged, handler)

    def at_items(self, rule: Callable, parcels: DataFrame, **options: int) -> DataFrame:
        """Apply `rule` and return messages for the cell blocks; `lowest` is the sender's minimum."""
        return self._deliver(
            self.owners,
            parcels,
            bind_by_value(_reply_to_cells, bind_by_value(rule, **options)),
        )

    def finish(
        self, report: Callable, parcels: DataFrame, *names: str, keys: int = 1
    ) -> DataFrame:
        """Apply `report` to the messages and map item indices back to `keys` key columns."""
        schema = pa.schema(dict.fromkeys(names, pa.int64()))
        handler = bind_by_value(_emit_item_results, bind_by_value(report), schema, keys)
        rows = self._deliver(self.owners, parcels, handler, schema)
        return rows.select(
            *(col(n).cast(self.key_type) for n in names[:keys]), *names[keys:]
        )

    def _deliver(
        self,
        cached: DataFrame,
        rows: DataFrame,
        handler: Callable,
        schema: pa.Schema = MESSAGE_SCHEMA,
    ) -> DataFrame:
        grouped = rows.repartitionById(self.count, "block").groupBy("block")
        cogrouped = cached.toDF(*MESSAGE_SCHEMA.names).groupBy("block").cogroup(grouped)
        return cogrouped.applyInArrow(
            lambda own, incoming: (
                handler(own, incoming) if own and incoming else schema.empty_table()
            ),
            from_arrow_schema(schema),
        )


@contextmanager
def incidence(
    cells: Staged, members: Sequence[Sequence[str]], extras: Sequence[str] = ()
) -> Iterator[Incidence]:
    """Partition and cache `cells`, and yield an `Incidence` over them.

    Each entry in `members` lists the SQL expressions that form that member's key. They must
    evaluate to non-null integers.
    """
    spark = cells.frame.sparkSession
    num_blocks = num_blocks_for_table(cells)
    keys = [[f"bigint({expr})" for expr in member] for member in members]
    columns = [expr for key in keys for expr in (block_id_sql(key, num_blocks), *key)]
    shape = len(keys), 1 + len(keys[0])
    split_partition = bind_by_value(
        _split_into_blocks,
        BLOCK_ROWS.get(spark),
        num_blocks,
        spark.sparkContext.defaultParallelism,
        shape,
    )
    # Staged cells are read in a deterministic order, so a retried task builds the same blocks.
    rows = cells.frame.coalesce(num_blocks).selectExpr(
        *(f"{column} AS c{i}" for i, column in enumerate([*columns, *extras]))
    )
    schema = from_arrow_schema(MESSAGE_SCHEMA)
    partitioned = send(rows, num_blocks, split_partition)
    cached = [partitioned.persist()]
    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is materialised.
        partitioned.count()
        keys_by_owner = partitioned.where(f"sender != {SELF_SENDER}").groupBy("block")
        owners = keys_by_owner.applyInArrow(_index_items, schema).repartitionById(
            num_blocks, "block"
        )
        cached.append(owners.persist())
        owners.count()
        key_type = cells.frame.selectExpr(members[0][0]).dtypes[0][1]
        yield Incidence(
            partitioned.where(f"sender = {SELF_SENDER}"), owners, num_blocks, key_type
        )
    finally:
        for df in reversed(cached):
            df.unpersist()


def _split_into_blocks(
    limit: int,
    count: int,
    stride: int,
    shape: tuple[int, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    partition_id = TaskContext.get().partitionId()
    for chunk_idx, chunk in enumerate(iter_chunks(batches, limit)):
        block_id = chunk_idx * count + (partition_id + chunk_idx * stride) % count
        keys, extras = np.split(chunk, [shape[0] * shape[1]])
        (owners, *item_keys), members = distinct_rows(
            *np.hstack(list(keys.reshape(*shape, -1)))
        )
        offsets = np.searchsorted(owners, np.arange(count + 1))
        yield build_message(
            block_id, SELF_SENDER, [np.array(shape[:1]), offsets, members, *extras]
        )
        for owner, owner_slice in iter_runs(owners):
            yield build_message(
                owner, block_id, [column[owner_slice] for column in item_keys]
            )


def _index_items(named: pa.Table) -> pa.Table:
    senders, payloads = _open(named)
    keys, item_indices = distinct_rows(*map(np.concatenate, zip(*payloads)))
    offsets = np.cumsum([0, *(len(payload[0]) for payload in payloads)])
    owner_state = build_message(
        named["block"][0].as_py(), SELF_SENDER, [senders, offsets, item_indices, *keys]
    )
    return pa.Table.from_pylist([owner_state], MESSAGE_SCHEMA)


def _send_to_items(
    offer: Callable, own: pa.Table, parcels: pa.Table | None
) -> pa.Table:
    block_id, ((num_members,), offsets, members, *extras) = _unpack_block_state(own)
    values = []
    if parcels:
        tags = parcels["tag"].to_numpy()
        values = [
            np.hstack(_open(parcels.filter(tags == tag))[1])[0]
            for tag in np.unique(tags)
        ]
    item_indices, *columns = offer(
        Cells(members.reshape(num_members, -1), offsets[-1], extras, block_id), *values
    )
    bounds = np.searchsorted(item_indices, offsets)
    messages = []
    for owner in np.flatnonzero(np.diff(bounds)):
        owner_slice = slice(*bounds[owner : owner + 2])
        payload = [
            item_indices[owner_slice] - offsets[owner],
            *(column[owner_slice] for column in columns),
        ]
        messages.append(build_message(owner, block_id, payload))
    return pa.Table.from_pylist(messages, MESSAGE_SCHEMA)


def _scatter_item_values(own: pa.Table, rows: pa.Table) -> pa.Table:
    owner, (*routing_table, keys) = _unpack_block_state(own)
    rows = rows.sort_by("key")
    row_indices = np.searchsorted(rows["key"].to_numpy(), keys)
    return _send_to_cells(owner, *routing_table, rows["value"].to_numpy()[row_indices])


def _reply_to_cells(rule: Callable, own: pa.Table, parcels: pa.Table) -> pa.Table:
    owner, routing_table = _unpack_block_state(own, 3)
    return _send_to_cells(
        owner, *routing_table, rule(*_decode_received_messages(*routing_table, parcels))
    )


def _emit_item_results(
    report: Callable, schema: pa.Schema, keyed: int, own: pa.Table, parcels: pa.Table
) -> pa.Table:
    _, (block_ids, offsets, item_indices, *keys) = _unpack_block_state(own)
    first_column, *other_columns = report(
        *_decode_received_messages(block_ids, offsets, item_indices, parcels)
    )
    leading_columns = [key[first_column] for key in keys] if keyed else [first_column]
    return pa.table([*leading_columns, *other_columns], schema=schema)


def _send_to_cells(
    owner: int,
    block_ids: np.ndarray,
    offsets: np.ndarray,
    item_indices: np.ndarray,
    values: np.ndarray,
) -> pa.Table:
    payloads = np.split(values[item_indices], offsets[1:-1])
    min_value = int(values.min())
    messages = [
        build_message(block_id, owner, [payload], min_value)
        for block_id, payload in zip(block_ids, payloads)
    ]
    return pa.Table.from_pylist(messages, MESSAGE_SCHEMA)


def _decode_received_messages(
    block_ids: np.ndarray,
    offsets: np.ndarray,
    item_indices: np.ndarray,
    parcels: pa.Table,
) -> list[np.ndarray]:
    senders, payloads = _open(parcels)
    relative_indices, *columns = map(np.concatenate, zip(*payloads))
    base_offsets = np.repeat(
        offsets[np.searchsorted(block_ids, senders)],
        [len(payload[0]) for payload in payloads],
    )
    return [item_indices[base_offsets + relative_indices], *columns]


def _unpack_block_state(
    own: pa.Table, num_arrays: int | None = None
) -> tuple[int, list[np.ndarray]]:
    return own["block"][0].as_py(), next(contents(own, num_arrays))


def _open(parcels: pa.Table) -> tuple[np.ndarray, list[list[np.ndarray]]]:
    parcels = parcels.sort_by("sender")
    return parcels["sender"].to_numpy(), list(contents(parcels))
