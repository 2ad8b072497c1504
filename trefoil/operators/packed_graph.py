"""A `Graph` that shuffles its edges as compressed messages, for shuffle-heavy jobs.

It produces the same adjacency lists and triangles as `Graph`. Lists are hash-partitioned into
blocks by vertex. A list's suffix is sent once to each block that owns one of its vertices, and that
block checks which of the wedges close into triangles.
"""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trefoil.arguments import require_edges
from trefoil.operators.graph import CORNERS, EDGE_COUNT_SQL, SIDES, Graph, VertexRanking
from trefoil.runtime.blocks import num_blocks_for_rows, is_large
from trefoil.runtime.joins import block_id_sql
from trefoil.runtime.parcels import (
    SELF_SENDER,
    bind_by_value,
    concat_message_columns,
    contents,
    deduplicate_by_key,
    build_message,
    iter_runs,
    send,
    send_rows,
    spans,
    is_run_start,
)
from trefoil.runtime.settings import BLOCK_ROWS
from trefoil.runtime.staging import stage

# The `sender` ID for adjacency list suffixes, chosen to sort after a block's own lists.
_TAILS_SENDER = SELF_SENDER + 1


class PackedGraph(Graph):
    """A single unlabelled graph with optional integer edge values."""

    def fans(self) -> DataFrame:
        return self._fans().select("low", "mid", "closers")

    def triangles(self) -> DataFrame:
        exploded = self._fans().selectExpr("*", "posexplode(closers) AS (place, high)")
        sides = [f"{side}[place] AS {side}" for side in SIDES if self._has_values]
        return exploded.selectExpr(*CORNERS, *sides)

    def _fans(self) -> DataFrame:
        return find_triangle_fans(self.lists.frame, self.lists.totals["edges"])


def build_compact_graph(edges: DataFrame, value_col: str | None = None) -> Graph:
    """Build a `PackedGraph` if the edges exceed one block, or a plain `Graph` otherwise.

    `edges` should be cheap to count. If the integer column `value_col` is given as an edge payload,
    each edge must appear only once.
    """
    require_edges(edges)
    num_rows = edges.count()
    if not is_large(edges.sparkSession, num_rows):
        return (
            Graph.from_simple_edges(edges, value_col)
            if value_col
            else Graph.from_edges(edges)
        )
    valid_edges = edges.where("src != dst")
    ranking = VertexRanking(valid_edges, ())
    adjacency = build_adjacency_lists(valid_edges, num_rows, ranking, value_col)
    return PackedGraph(stage(adjacency, edges=EDGE_COUNT_SQL), (), ranking.hubs)


def build_adjacency_lists(
    edges: DataFrame,
    max_rows: int,
    ranking: VertexRanking,
    value_col: str | None = None,
) -> DataFrame:
    """Build `(low, highs[, payloads])` lists from up to `max_rows` edges with no self-loops."""
    blocks = num_blocks_for_rows(edges.sparkSession, max_rows)
    oriented = ranking.orient(edges)
    types = dict(oriented.dtypes)
    schema = {"low": types["low"], "highs": f"array<{types['high']}>"}
    if value_col:
        schema["payloads"] = f"array<{types[value_col]}>"
    block_sql = block_id_sql(["low"], blocks)
    value_cols = [value_col] if value_col else []
    routed = oriented.selectExpr(
        f"{block_sql} AS block", "low", "rank", "high", *value_cols
    )
    collect_lists = bind_by_value(_collect_adjacency_lists, list(schema))
    return _map_and_cast(send_rows(routed, blocks, keys=3), collect_lists, schema)


def find_triangle_fans(
    adjacency: DataFrame, num_edges: int, with_low: bool = True
) -> DataFrame:
    """Return triangle fans `(low, mid, closers[, *SIDES])` from adjacency lists.

    Each side column holds one value per closing vertex. If only counts are needed,
    `with_low=False` reduces the shuffle size by setting every `low` to 0.
    """
    spark = adjacency.sparkSession
    types = dict(adjacency.dtypes)
    blocks = num_blocks_for_rows(spark, num_edges)
    limit = BLOCK_ROWS.get(spark)
    schema = {"low": types["low"], "mid": types["low"], "closers": types["highs"]}
    if "payloads" in types:
        schema |= dict.fromkeys(SIDES, types["payloads"])
    messages = send(
        adjacency, blocks, bind_by_value(_lists_to_messages, blocks, limit, with_low)
    )
    close_wedges = bind_by_value(_close_wedges, limit, list(schema))
    return _map_and_cast(messages.sortWithinPartitions("sender"), close_wedges, schema)


def _map_and_cast(
    messages: DataFrame, func: Callable, schema: dict[str, str]
) -> DataFrame:
    """Apply `func` with `mapInArrow` and cast its 64-bit integer output to `schema`."""
    bigint_fields = (
        f"{n} {'array<bigint>' if 'array' in t else 'bigint'}"
        for n, t in schema.items()
    )
    rows = messages.mapInArrow(lambda batches: func(batches), ", ".join(bigint_fields))
    return rows.select(*(col(name).cast(sql_type) for name, sql_type in schema.items()))


def _collect_adjacency_lists(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if columns := concat_message_columns(batches):
        lows, _, *entries = deduplicate_by_key(columns, 3)
        starts = np.flatnonzero(is_run_start(lows))
        yield pa.record_batch(
            [lows[starts], *_to_list_arrays(starts, entries)], names=names
        )


def _to_list_arrays(
    starts: np.ndarray, columns: list[np.ndarray]
) -> list[pa.ListArray]:
    offsets = np.append(starts, len(columns[0])).astype(np.int32)
    return [pa.ListArray.from_arrays(offsets, column) for column in columns]


def _home(vertices: np.ndarray, blocks: int) -> np.ndarray:
    return (pd.util.hash_array(vertices) % np.uint64(blocks)).astype(np.int64)


def _lists_to_messages(
    blocks: int, limit: int, with_low: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for adjacency in _coalesce_batches(batches, limit):
        lows, *arrays = (
            column.combine_chunks() for column in adjacency.sort_by("low").columns
        )
        columns = (
            lows,
            arrays[0].value_lengths(),
            *(array.flatten() for array in arrays),
        )
        lows, sizes, *entries = (
            column.to_numpy().astype(np.int64) for column in columns
        )
        stops = np.cumsum(sizes)
        list_ids = np.repeat(np.arange(len(lows)), sizes)
        low_blocks = _home(lows, blocks)
        high_blocks = _home(entries[0], blocks)

        block_order = np.argsort(low_blocks, kind="stable")
        mid_idx = spans(stops - sizes, sizes - 1)
        suffix_starts = mid_idx[
            np.unique(
                high_blocks[mid_idx] * len(lows) + list_ids[mid_idx], return_index=True
            )[1]
        ]
        for sender, target_blocks, starts, low_ids in (
            (SELF_SENDER, low_blocks[block_order], (stops - sizes)[block_order], lows),
            (_TAILS_SENDER, high_blocks[suffix_starts], suffix_starts, lows * with_low),
        ):
            for block, run in iter_runs(target_blocks):
                list_idx = list_ids[starts[run]]
                lengths = stops[list_idx] - starts[run]
                entry_idx = spans(starts[run], lengths)
                yield build_message(
                    block,
                    sender,
                    [low_ids[list_idx], lengths, *(e[entry_idx] for e in entries)],
                )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.Table]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch["highs"].flatten())
        if num_edges >= limit:
            yield pa.Table.from_batches(buffer)
            buffer, num_edges = [], 0
    if num_edges:
        yield pa.Table.from_batches(buffer)


def _close_wedges(
    limit: int, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index local edges and probe them with incoming suffixes, about `limit` wedges at a time."""
    local_lists, edge_index = [], None
    message_batches = (
        zip(batch["sender"].to_pylist(), contents(batch)) for batch in batches
    )
    for sender, arrays in chain.from_iterable(message_batches):
        if sender == SELF_SENDER:
            local_lists.append(arrays)
        elif local_lists:
            edge_index = edge_index or _BlockEdgeIndex(
                *map(np.concatenate, zip(*local_lists))
            )
            for fans in edge_index.fans(limit, *arrays):
                yield pa.record_batch(fans, names=names)


class _BlockEdgeIndex:
    """An index of a block's edges, keyed by both endpoints."""

    def __init__(
        self,
        lows: np.ndarray,
        sizes: np.ndarray,
        highs: np.ndarray,
        *values: np.ndarray,
    ) -> None:
        high_codes, unique_highs = pd.factorize(highs)
        self._lows = pd.Index(lows)
        self._highs = pd.Index(unique_highs)
        self._values = values
        self._edges = pd.Index(
            self._key(np.repeat(np.arange(len(lows)), sizes), high_codes)
        )

    def fans(
        self, limit: int, lows: np.ndarray, sizes: np.ndarray, *entries: np.ndarray
    ) -> Iterator[list]:
        """Yield fan columns for wedges in the given list suffixes that an indexed edge closes."""
        suffixes, *values = entries
        mid_codes = self._lows.get_indexer(suffixes)
        high_codes = self._highs.get_indexer(suffixes)
        list_ids = np.repeat(np.arange(len(lows)), sizes)
        local_idx = np.flatnonzero(mid_codes >= 0)
        wedge_counts = np.cumsum(sizes)[list_ids[local_idx]] - local_idx - 1
        for _, run in iter_runs(np.cumsum(wedge_counts) // limit):
            mid_idx = np.repeat(local_idx[run], wedge_counts[run])
            high_idx = spans(local_idx[run] + 1, wedge_counts[run])
            edge_idx = self._edges.get_indexer(
                self._key(mid_codes[mid_idx], high_codes[high_idx])
            )
            mid_idx, high_idx, edge_idx = (
                column[edge_idx >= 0] for column in (mid_idx, high_idx, edge_idx)
            )
            if len(edge_idx):
                columns = [suffixes[high_idx]]
                for suffix_values, local_values in zip(values, self._values):
                    columns += [
                        suffix_values[mid_idx],
                        suffix_values[high_idx],
                        local_values[edge_idx],
                    ]
                starts = np.flatnonzero(is_run_start(mid_idx))
                yield [
                    lows[list_ids[mid_idx[starts]]],
                    suffixes[mid_idx[starts]],
                    *_to_list_arrays(starts, columns),
                ]

    def _key(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Encode each pair as an integer key. An unknown high endpoint (-1) matches no edge."""
        return lows * (len(self._highs) + 1) + highs
