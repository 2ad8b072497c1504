"""Iterative message passing along all edges, without reshuffling the edges in each superstep.

Vertices are hash-partitioned into blocks, and each block's edge endpoints are cached as arrays.
Each pair of blocks stores its shared edges in the same order, so a superstep shuffles only
value-only messages (`parcels`), which are cogrouped with the cached blocks. A hub vertex with too
many edges for one block is mirrored in its neighbours' blocks, and the mirrors exchange partial
aggregates of the values they receive.
"""

import inspect
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import from_arrow_schema

from trefoil.runtime.blocks import num_blocks_for_rows
from trefoil.runtime.joins import HotKeys, block_id_sql
from trefoil.runtime.settings import BLOCK_ROWS, HOT_KEY_ROWS


class Inbox(NamedTuple):
    """A block's incoming values. Receivers are indexed from 0, and each has at least one value."""

    receivers: np.ndarray
    values: np.ndarray
    weights: np.ndarray


class _Block(NamedTuple):
    """A block's edge endpoints as indices into `vertices`, in both send order and receive order.

    Endpoints in the slice `cuts[b]:cuts[b + 1]` belong to edges shared with block `b`.
    """

    vertices: np.ndarray
    mirrored: np.ndarray
    cuts: np.ndarray
    senders: np.ndarray
    receivers: np.ndarray
    weights: np.ndarray


_BLOCK_SCHEMA = pa.schema(
    [("block", pa.int32()), *((name, pa.binary()) for name in _Block._fields)]
)
_MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "sender": pa.int32(),
        "contents": pa.binary(),
        "size": pa.int64(),
        "hubs": pa.list_(pa.int64()),
        "hub_values": pa.list_(pa.float64()),
        "hub_weights": pa.list_(pa.float64()),
        "total": pa.float64(),
        "decrease": pa.float64(),
    }
)
_VALUE_SCHEMA = pa.schema({"vertex": pa.int64(), "value": pa.float64()})


@dataclass(frozen=True)
class Exchange:
    """Lazy supersteps over cached blocks. A `rule` reduces an `Inbox` to one value per receiver."""

    blocks: DataFrame
    count: int
    condense: Callable[[Inbox], Inbox]

    def start(self) -> DataFrame:
        """Return the initial messages, in which every vertex sends the value 1."""
        send = partial(_send_initial_messages, _pickle_by_value(self.condense))
        grouped = self.blocks.groupBy("block")
        return grouped.applyInArrow(
            lambda own: send(own), from_arrow_schema(_MESSAGE_SCHEMA)
        )

    def step(
        self, parcels: DataFrame, rule: Callable[..., np.ndarray], **options
    ) -> DataFrame:
        """Return the next messages; `decrease` is the drop in the sending block's sum of values."""
        rule = partial(_pickle_by_value(rule), **options)
        return self._deliver(
            parcels, partial(_run_superstep, rule, self.condense), _MESSAGE_SCHEMA
        )

    def finish(
        self, parcels: DataFrame, rule: Callable[..., np.ndarray], **options
    ) -> DataFrame:
        """Apply the final superstep and return `(vertex, value)` rows."""
        rule = partial(_pickle_by_value(rule), **options)
        return self._deliver(parcels, partial(_emit_vertex_values, rule), _VALUE_SCHEMA)

    def _deliver(
        self, parcels: DataFrame, handler: Callable, schema: pa.Schema
    ) -> DataFrame:
        blocks = self.blocks.toDF(*_BLOCK_SCHEMA.names).groupBy("block")
        cogrouped = blocks.cogroup(
            parcels.repartitionById(self.count, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda own, incoming: handler(own, incoming), from_arrow_schema(schema)
        )


@contextmanager
def exchange_along(
    edges: DataFrame, count: int, hot: HotKeys, condense: Callable[[Inbox], Inbox]
) -> Iterator[Exchange]:
    """Partition and cache `edges`, and yield an `Exchange` over them.

    Expects at most `count` distinct `(src, dst, weight)` edges with positive integer weights.
    `condense` is a combiner: it pre-aggregates part of an inbox without changing any rule's result.
    """
    spark = edges.sparkSession
    num_blocks = num_blocks_for_rows(spark, count)
    src_block, dst_block = (
        block_id_sql([f"bigint({endpoint})"], num_blocks) for endpoint in ("src", "dst")
    )
    if hot.count:
        salts_per_block = BLOCK_ROWS.get(spark) // HOT_KEY_ROWS.get(spark)
        hubs = hot.table.toDF("vertex", "salts").where(f"salts > {salts_per_block}")
        for endpoint in ("src", "dst"):
            hub_flags = hubs.selectExpr(
                f"vertex AS {endpoint}", f"true AS {endpoint}_hub"
            )
            edges = edges.join(broadcast(hub_flags), endpoint, "left").fillna(False)
    else:
        edges = edges.selectExpr("*", "false AS src_hub", "false AS dst_hub")
    edges_with_blocks = edges.selectExpr(
        "*",
        f"if(src_hub AND NOT dst_hub, {dst_block}, {src_block}) AS src_block",
        f"if(dst_hub, {src_block}, {dst_block}) AS dst_block",
    )
    endpoints = edges_with_blocks.selectExpr(
        "stack(2, src_block, dst_block, src, dst, src_hub, dst_block, src_block, dst, src, dst_hub)"
        " AS (block, peer, vertex, neighbor, hub)",
        "weight",
    )
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    grouped = endpoints.repartitionById(num_blocks, "block").groupBy("block")
    blocks = grouped.applyInArrow(
        lambda own: _build_block(own, num_blocks), from_arrow_schema(_BLOCK_SCHEMA)
    )
    cached = blocks.repartitionById(num_blocks, "block").persist()
    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is materialised.
        cached.count()
        yield Exchange(cached, num_blocks, condense)
    finally:
        cached.unpersist()


def _pickle_by_value(func: Callable) -> Callable:
    cloudpickle.register_pickle_by_value(inspect.getmodule(func))
    return func


def _build_block(endpoints: pa.Table, num_blocks: int) -> pa.Table:
    column_names = ("peer", "vertex", "neighbor", "hub", "weight")
    peer, vertex, neighbor, is_hub, weight = (
        endpoints[name].to_numpy() for name in column_names
    )
    vertices, first_idx, vertex_idx = np.unique(
        vertex, return_index=True, return_inverse=True
    )
    peer, vertex_idx, weight = (
        a.astype(np.min_scalar_type(a.max())) for a in (peer, vertex_idx, weight)
    )
    send_order = np.lexsort((neighbor, vertex_idx, peer))
    recv_order = np.lexsort((vertex_idx, neighbor, peer))
    offsets = np.searchsorted(peer[send_order], np.arange(num_blocks + 1))
    block = _Block(
        vertices,
        is_hub[first_idx],
        offsets,
        vertex_idx[send_order],
        vertex_idx[recv_order],
        weight[recv_order],
    )
    row = [endpoints["block"][0].as_py(), *map(_to_bytes, block)]
    return pa.table([[value] for value in row], schema=_BLOCK_SCHEMA)


def _send_initial_messages(condense: Callable, own: pa.Table) -> pa.Table:
    block_id, block = _open(own)
    return _send_messages(
        block_id, block, np.ones(len(block.vertices), np.uint8), condense, 0.0
    )


def _run_superstep(
    rule: Callable, condense: Callable, own: pa.Table, parcels: pa.Table
) -> pa.Table:
    if not own.num_rows:
        return _MESSAGE_SCHEMA.empty_table()
    block_id, block = _open(own)
    previous_total = parcels["total"][
        parcels["sender"].to_pylist().index(block_id)
    ].as_py()
    return _send_messages(
        block_id,
        block,
        rule(_receive_messages(block, parcels)),
        condense,
        previous_total,
    )


def _emit_vertex_values(rule: Callable, own: pa.Table, parcels: pa.Table) -> pa.Table:
    """Return a block's vertex values. Only the lowest-ID block mirroring a hub emits that hub."""
    if not own.num_rows:
        return _VALUE_SCHEMA.empty_table()
    block_id, block = _open(own)
    lower_block_messages = parcels.filter(parcels["sender"].to_numpy() < block_id)
    is_owned = ~np.isin(block.vertices, _flatten(lower_block_messages, "hubs"))
    values = rule(_receive_messages(block, parcels)).astype(np.float64)
    return pa.table([block.vertices[is_owned], values[is_owned]], schema=_VALUE_SCHEMA)


def _send_messages(
    block_id: int,
    block: _Block,
    values: np.ndarray,
    condense: Callable,
    previous_total: float,
) -> pa.Table:
    outgoing = values[block.senders]
    # A mirror's edges are all local to its block, so its incoming values are known before the shuffle.
    local_edges = slice(*block.cuts[block_id : block_id + 2])
    local_inbox = Inbox(
        block.receivers[local_edges], outgoing[local_edges], block.weights[local_edges]
    )
    hub_inbox = condense(
        Inbox(*(field[block.mirrored[local_inbox.receivers]] for field in local_inbox))
    )
    total = float(values.sum())
    common_fields = {
        "sender": block_id,
        "hubs": block.vertices[hub_inbox.receivers].astype(np.int64),
        "hub_values": hub_inbox.values.astype(np.float64),
        "hub_weights": hub_inbox.weights.astype(np.float64),
        "total": total,
        "decrease": previous_total - total,
    }
    messages = []
    for peer, payload in enumerate(np.split(outgoing, block.cuts[1:-1])):
        if len(payload) or len(hub_inbox.receivers) or peer == block_id:
            raw_bytes = _to_bytes(payload)
            compressed = pa.compress(raw_bytes, "zstd", asbytes=True)
            messages.append(
                {
                    "block": peer,
                    "contents": compressed,
                    "size": len(raw_bytes),
                    **common_fields,
                }
            )
    return pa.Table.from_pylist(messages, _MESSAGE_SCHEMA)


def _receive_messages(block: _Block, parcels: pa.Table) -> Inbox:
    parcels = parcels.sort_by("sender")
    compressed = zip(
        parcels["contents"].to_pylist(), parcels["size"].to_pylist(), strict=True
    )
    payloads = [
        _from_bytes(pa.decompress(*entry, "zstd", asbytes=True)) for entry in compressed
    ]
    direct_inbox = Inbox(
        block.receivers.astype(np.intp), np.concatenate(payloads), block.weights
    )
    if not block.mirrored.any():
        return direct_inbox
    hubs, values, weights = (
        _flatten(parcels, n) for n in ("hubs", "hub_values", "hub_weights")
    )
    hub_inbox = Inbox(np.searchsorted(block.vertices, hubs), values, weights)
    is_non_hub = ~block.mirrored[direct_inbox.receivers]
    is_local_hub = np.isin(hubs, block.vertices[block.mirrored])
    return Inbox(
        *(
            np.concatenate([a[is_non_hub], b[is_local_hub]])
            for a, b in zip(direct_inbox, hub_inbox)
        )
    )


def _open(own: pa.Table) -> tuple[int, _Block]:
    arrays = (_from_bytes(own[name][0].as_py()) for name in _Block._fields)
    return own["block"][0].as_py(), _Block(*arrays)


def _flatten(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy()


def _to_bytes(array: np.ndarray) -> bytes:
    return array.tobytes() + array.dtype.char.encode()


def _from_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(memoryview(data)[:-1], chr(data[-1]))
