"""Iteratively average vectors over neighbours without shuffling one vector per edge.

Vertices that share triangles tend to be assigned the same home block, where their arcs are cached.
Each step sends a vector once to each block that holds a neighbour. A hub's arcs are stored in its
neighbours' home blocks instead, and the blocks exchange their partial sums for that hub.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from trefoil.operators.edges import ENDPOINTS, both_directions
from trefoil.runtime.aggregates import aggregate, union_by_name
from trefoil.runtime.blocks import num_blocks_for_rows
from trefoil.runtime.joins import HotKeys, lookup_endpoints, block_id_sql, skew_join
from trefoil.runtime.parcels import (
    MESSAGE_SCHEMA,
    bind_by_value,
    concat_message_columns,
    distinct_rows,
    build_message,
    send_rows,
)
from trefoil.runtime.settings import BLOCK_ROWS
from trefoil.runtime.staging import Staged, materialize, stage

_SIGNS_PER_WORD = 32

# Maximum fraction of a block taken up by the arcs of vertices that share an anchor.
_GROUP_FRACTION = 1 / 4


def compute_smoothed_vectors(
    supports: Staged,
    degrees: Staged,
    hot_keys: HotKeys,
    sign_exprs: Sequence[str],
    steps: int,
    weigh: Callable[..., np.ndarray],
) -> DataFrame:
    """Return `(vertex, x0, x1, ...)` after `steps` rounds of neighbour averaging.

    Vectors are centred and normalised after every round except the last. `supports` has one row
    per edge, and `sign_exprs` holds the SQL expressions for the initial vector of a `neighbor`.
    `weigh` computes an arc's weight from its support, both degrees and whether it is a self-loop.
    """
    spark = supports.frame.sparkSession
    block_rows = BLOCK_ROWS.get(spark)
    num_blocks = num_blocks_for_rows(spark, 2 * supports.rows + degrees.rows)
    arcs = _build_partitioned_arcs(
        supports,
        _assign_vertex_blocks(supports, degrees, hot_keys, num_blocks),
        hot_keys,
        sign_exprs,
    )
    vector_cols = [f"x{axis}" for axis in range(len(sign_exprs))]
    fields = {"vertex": pa.int64(), **dict.fromkeys(vector_cols, pa.float32())}
    output_schema = pa.schema({**fields, "sums": pa.list_(pa.float64())})
    step_fn = bind_by_value(
        _run_smoothing_step,
        num_blocks,
        block_rows,
        len(vector_cols),
        bind_by_value(weigh),
    )

    def apply_step(parcels: DataFrame | None, schema: pa.Schema) -> DataFrame:
        blocks = cached.toDF(*MESSAGE_SCHEMA.names).groupBy("block")
        spark_schema = from_arrow_schema(schema)
        if parcels is None:
            return blocks.applyInArrow(
                lambda own: step_fn(schema, own, None), spark_schema
            )
        cogrouped = blocks.cogroup(
            parcels.repartitionById(num_blocks, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda own, received: step_fn(schema, own, received), spark_schema
        )

    cached = send_rows(arcs, num_blocks, keys=2).persist()
    try:
        # Spark only uses a cached table's partitioning once the cache is materialized.
        cached.count()
        messages = None
        for _ in range(steps - 1):
            messages = apply_step(messages, MESSAGE_SCHEMA)
        smoothed = materialize(apply_step(messages, output_schema))
    finally:
        cached.unpersist()
    averages = {
        x: f"float(sum(sums[{i}]) / sum(sums[{len(vector_cols)}]))"
        for i, x in enumerate(vector_cols)
    }
    hubs = aggregate(smoothed.where("size(sums) > 0"), ["vertex"], **averages)
    vertex_sql = f"cast(vertex AS {dict(degrees.frame.dtypes)['vertex']}) AS vertex"
    return (
        smoothed.where("size(sums) = 0")
        .drop("sums")
        .union(hubs)
        .selectExpr(vertex_sql, *vector_cols)
    )


def _assign_vertex_blocks(
    supports: Staged, degrees: Staged, hot_keys: HotKeys, count: int
) -> Staged:
    """Return `(vertex, degree, home)`, assigning each vertex a home block based on its anchor.

    The anchor is the lowest id among the vertex and the neighbours it shares a triangle with.
    High-degree vertices anchor only themselves.
    """
    max_degree = math.isqrt(
        int(BLOCK_ROWS.get(supports.frame.sparkSession) * _GROUP_FRACTION)
    )
    high_degree = stage(
        degrees.frame.where(f"degree > {max_degree}").selectExpr("vertex AS src")
    )
    triangle_edges = skew_join(
        supports.frame.where("support > 0"),
        high_degree,
        ["src"],
        "left_anti",
        hot=hot_keys,
    )
    candidates = union_by_name(
        degrees.frame, triangle_edges.selectExpr("dst AS vertex", "src AS partner")
    )
    anchor = f"if(max(degree) > {max_degree}, vertex, coalesce(min(partner), vertex))"
    return stage(
        aggregate(
            candidates,
            ["vertex"],
            degree="max(degree)",
            home=block_id_sql([anchor], count),
        )
    )


def _build_partitioned_arcs(
    supports: Staged,
    vertex_blocks: Staged,
    hot_keys: HotKeys,
    sign_exprs: Sequence[str],
) -> DataFrame:
    """Return two arcs per edge and a self-loop per vertex, with the columns `_ArcBlock` expects."""
    block_rows = BLOCK_ROWS.get(supports.frame.sparkSession)
    edges = lookup_endpoints(supports.frame, vertex_blocks, hot=hot_keys).selectExpr(
        *(
            f"struct({e} AS id, {e}_degree AS degree, {e}_home AS home) AS {e}"
            for e in ENDPOINTS
        ),
        "support",
    )
    vertex_struct = "struct(vertex AS id, degree, home)"
    self_loops = vertex_blocks.frame.selectExpr(
        f"{vertex_struct} AS vertex", f"{vertex_struct} AS neighbor", "0L AS support"
    )
    arcs = both_directions(edges).unionByName(self_loops)
    arcs = arcs.selectExpr(
        f"if(vertex.degree > {block_rows}, neighbor.home, vertex.home) AS block",
        "vertex.id AS vertex",
        "neighbor.id AS neighbor",
        "vertex.degree AS degree",
        "neighbor.degree AS neighbor_degree",
        "neighbor.home AS peer",
        "support",
    )
    packed_signs = (
        " + ".join(f"if({sign} > 0, {1 << bit}L, 0L)" for bit, sign in enumerate(word))
        for word in batched(sign_exprs, _SIGNS_PER_WORD)
    )
    return arcs.selectExpr(
        "*", *(f"{word} AS signs{n}" for n, word in enumerate(packed_signs))
    )


def _run_smoothing_step(
    count: int,
    limit: int,
    dimensions: int,
    weigh: Callable,
    schema: pa.Schema,
    own: pa.Table,
    parcels: pa.Table | None,
) -> pa.Table:
    if not own:
        return schema.empty_table()
    arcs = _ArcBlock(own, limit, dimensions, weigh)
    sums = arcs.first_sums() if parcels is None else arcs.next_sums(parcels)
    return (
        arcs.send(sums, count)
        if schema == MESSAGE_SCHEMA
        else arcs.report(sums, schema)
    )


class _ArcBlock:
    """The arcs of one block.

    Sum arrays have one row per vertex: the weighted sum for each dimension, then the total weight.
    """

    def __init__(
        self, own: pa.Table, limit: int, dimensions: int, weigh: Callable
    ) -> None:
        vertex, neighbor, degree, neighbor_degree, peer, support, *signs = (
            concat_message_columns([own])
        )
        self._block = own["block"][0].as_py()
        self._dimensions = dimensions
        self._neighbor = neighbor
        self._peer = peer
        self._signs = signs
        self._weights = weigh(support, degree, neighbor_degree, vertex == neighbor)
        self._vertices, self._receiver = np.unique(vertex, return_inverse=True)
        self._is_hub = np.bincount(self._receiver, degree > limit) > 0
        self._from_hub = neighbor_degree > limit

    def first_sums(self) -> np.ndarray:
        """Compute weighted sums of the neighbours' initial sign vectors."""
        bit_positions = (
            divmod(axis, _SIGNS_PER_WORD) for axis in range(self._dimensions)
        )
        return self._sums(
            2 * (self._signs[word] >> bit & 1) - 1 for word, bit in bit_positions
        )

    def next_sums(self, parcels: pa.Table) -> np.ndarray:
        """Centre and normalise the vectors received from all blocks, then compute weighted sums."""
        vectors, totals, hubs, partial_sums = concat_message_columns(
            [parcels.sort_by("sender")]
        )
        vectors = (
            vectors.astype(np.uint32).view(np.float32).reshape(-1, self._dimensions)
        )
        width = self._dimensions + 1
        totals, partial_sums = (
            a.view(np.float64).reshape(-1, width) for a in (totals, partial_sums)
        )
        hubs, hub_indices = np.unique(hubs, return_inverse=True)
        hub_sums = np.zeros((len(hubs), width))
        np.add.at(hub_sums, hub_indices, partial_sums)
        hub_vectors = _compute_weighted_averages(hub_sums)
        total = totals.sum(axis=0) + _total(hub_vectors)

        source_indices = np.empty_like(self._receiver)
        non_hub = ~self._from_hub
        source_indices[non_hub] = distinct_rows(
            self._peer[non_hub], self._neighbor[non_hub]
        )[1]
        source_indices[~non_hub] = len(vectors) + np.searchsorted(
            hubs, self._neighbor[~non_hub]
        )
        axes = np.vstack([vectors, hub_vectors]).T.copy()
        means = total[:-1] / total[-1]
        squared_norms = sum(
            (axis.astype(np.float64) - mean) ** 2 for axis, mean in zip(axes, means)
        )
        norms = np.maximum(np.sqrt(squared_norms), 1e-30)
        for axis, mean in zip(axes, means):
            axis[:] = (axis.astype(np.float64) - mean) / norms
        return self._sums(axis[source_indices] for axis in axes)

    def send(self, sums: np.ndarray, count: int) -> pa.Table:
        """Build a message per block with the vectors it needs, in vertex order, and the totals."""
        vectors = _compute_weighted_averages(sums)
        shared = (
            _total(vectors[~self._is_hub]),
            self._vertices[self._is_hub],
            sums[self._is_hub],
        )
        shared_payload = build_message(
            0, self._block, [array.view(np.int64) for array in shared]
        )["arrays"]
        non_hub = ~self._from_hub & ~self._is_hub[self._receiver]
        (peers, senders), _ = distinct_rows(
            self._peer[non_hub], self._receiver[non_hub]
        )
        indices_by_peer = np.split(senders, np.searchsorted(peers, np.arange(1, count)))
        messages = []
        for peer, indices in enumerate(indices_by_peer):
            messages.append(
                build_message(peer, self._block, [vectors[indices].view(np.uint32)])
            )
            messages[-1]["arrays"] += shared_payload
        return pa.Table.from_pylist(messages, MESSAGE_SCHEMA)

    def report(self, sums: np.ndarray, schema: pa.Schema) -> pa.Table:
        """Return each vertex's average, plus the sums for hubs, whose averages are only partial."""
        offsets = np.append(0, np.cumsum(self._is_hub) * sums.shape[1]).astype(np.int32)
        partial_sums = pa.ListArray.from_arrays(offsets, sums[self._is_hub].ravel())
        return pa.table(
            [self._vertices, *_compute_weighted_averages(sums).T.copy(), partial_sums],
            schema=schema,
        )

    def _sums(self, axes: Iterable[np.ndarray]) -> np.ndarray:
        weighted = (np.bincount(self._receiver, axis * self._weights) for axis in axes)
        return np.column_stack([*weighted, np.bincount(self._receiver, self._weights)])


def _compute_weighted_averages(sums: np.ndarray) -> np.ndarray:
    return (sums[:, :-1] / sums[:, -1:]).astype(np.float32)


def _total(vectors: np.ndarray) -> np.ndarray:
    """Return the element-wise sum of the vectors with the vector count appended."""
    return np.append(vectors.sum(axis=0, dtype=np.float64), len(vectors))
