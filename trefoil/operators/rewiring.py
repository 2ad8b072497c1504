"""Measure triangle count significance by comparing a graph with randomly rewired replicas.

Replicas follow the configuration model (Bollobas 1980): vertex degrees are preserved and stubs
(half-edges) are paired at random. To avoid a global sort, stubs are hashed into small buckets
(urns) and paired within each bucket. Unpaired stubs carry over to the next round. All stubs are
treated identically, so every pairing is equally likely.

Replicas of a large graph are never materialized: their stubs, pairs and adjacency lists stream
through successive shuffles as compressed messages, and only the counts are stored.
"""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from trefoil.arguments import require_positive
from trefoil.operators.edges import both_directions
from trefoil.operators.graph import Graph, VertexRanking
from trefoil.operators.packed_graph import (
    build_compact_graph,
    build_adjacency_lists,
    find_triangle_fans,
)
from trefoil.runtime.aggregates import (
    aggregate,
    repartition_for_collect,
    union_by_name,
    sum_by,
)
from trefoil.runtime.blocks import num_blocks_for_rows, is_large, map_partitions
from trefoil.runtime.parcels import receive_rows, send_rows, spans
from trefoil.runtime.staging import frees_intermediates, materialize

_BUCKET_KEY = ["replica", "urn"]

_PAIRS_EXPR = """inline(transform(
    sequence(1, size(ends) - 1, 2), i -> named_struct('src', ends[i - 1], 'dst', ends[i])))"""


@frees_intermediates
def triangle_significance(
    edges: DataFrame, replicas: int = 5, seed: int = 0
) -> DataFrame:
    """Return `(replica, rewired_edges, rewired_triangles, triangles, lift)` for each replica.

    Replica counts exclude self-loops and duplicate edges. `triangles` is the input graph's count,
    and `lift` is its ratio to the replica mean, or null if no replica has a triangle.
    """
    graph = build_compact_graph(edges)
    pairs = rewire(graph.edges(), replicas, seed)
    replica_ids = edges.sparkSession.range(replicas).selectExpr("int(id) AS replica")
    counts = sum_by(
        ["replica"],
        replica_ids,
        *_compute_replica_partial_counts(graph, pairs, replicas),
        graph.triangle_terms().withColumn("replica", lit(0)),
    )
    with_total = counts.withColumn("triangles", expr("sum(triangles) OVER ()"))
    return with_total.selectExpr(
        "*", "try_divide(triangles, avg(rewired_triangles) OVER ()) AS lift"
    )


def rewire(
    simple_edges: DataFrame, replicas: int, seed: int = 0, urn_size: int = 4096
) -> DataFrame:
    """Return independent random pairings of the stubs of distinct edges as `(replica, src, dst)`.

    Self-loops and duplicate edges are retained to preserve vertex degrees. The result depends
    only on the edges and the arguments, not on the order or partitioning of the input.
    """
    require_positive(replicas=replicas)
    if urn_size < 2:
        raise ValueError(f"urn_size must be at least 2, not {urn_size}")
    # `(vertex, label)` uniquely identifies a stub.
    stubs = both_directions(simple_edges).selectExpr("vertex", "neighbor AS label")
    num_edges = simple_edges.count()
    if is_large(simple_edges.sparkSession, num_edges):
        return union_by_name(
            *(
                _rewire_large_replica(stubs, 2 * num_edges, r, seed, urn_size)
                for r in range(replicas)
            )
        )
    stubs = stubs.selectExpr("*", f"explode(sequence(0, {replicas - 1})) AS replica")
    return union_by_name(
        *_run_pairing_rounds(
            stubs, max(2, 2 * num_edges), 0, seed, urn_size, materialize
        )
    )


def _compute_replica_partial_counts(
    graph: Graph, pairs: DataFrame, replicas: int
) -> list[DataFrame]:
    """Return partial counts that sum to each replica's `rewired_edges` and `rewired_triangles`."""
    num_edges = graph.lists.totals["edges"]
    if not is_large(pairs.sparkSession, num_edges):
        replica_graphs = Graph.from_edges(pairs, ["replica"])
        return [
            replica_graphs.edge_terms().toDF("replica", "rewired_edges"),
            replica_graphs.triangle_terms().toDF("replica", "rewired_triangles"),
        ]
    # Replicas have the same degrees as the input graph, so they can share one ranking.
    ranking = VertexRanking(graph.edges(), ())
    partial_counts = []
    for replica in range(replicas):
        adjacency = build_adjacency_lists(
            pairs.where(f"replica = {replica} AND src != dst"), num_edges, ranking
        )
        fans = find_triangle_fans(adjacency, num_edges, with_low=False)
        counts = sum_by(
            [],
            adjacency.selectExpr("size(highs) AS rewired_edges"),
            fans.selectExpr("size(closers) AS rewired_triangles"),
        )
        partial_counts.append(materialize(counts.withColumn("replica", lit(replica))))
    return partial_counts


def _random_sort_key(seed: int, round_index: int) -> Column:
    return xxhash64(lit(seed), lit(round_index), "replica", "vertex", "label")


def _run_pairing_rounds(
    stubs: DataFrame,
    max_unpaired: int,
    start_round: int,
    seed: int,
    urn_size: int,
    keep: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Pair up to `max_unpaired` stubs per replica; return each round's pairs from `start_round`."""
    pairs = []
    while max_unpaired > 1:
        num_buckets = math.ceil(max_unpaired / urn_size)
        hashed = stubs.select(
            "replica",
            "vertex",
            _random_sort_key(seed, start_round + len(pairs)).alias("draw"),
        )
        bucketed = repartition_for_collect(
            hashed.withColumn("urn", pmod("draw", lit(num_buckets))), _BUCKET_KEY
        )
        sorted_stubs_sql = "sort_array(collect_list(struct(draw, vertex))).vertex"
        buckets = keep(aggregate(bucketed, _BUCKET_KEY, ends=sorted_stubs_sql))
        pairs.append(buckets.where("size(ends) > 1").selectExpr("replica", _PAIRS_EXPR))
        odd_buckets = buckets.where("size(ends) % 2 = 1")
        stubs = odd_buckets.selectExpr(
            "element_at(ends, -1) AS vertex", "urn AS label", "replica"
        )
        max_unpaired = num_buckets
    return pairs


def _rewire_large_replica(
    stubs: DataFrame, num_stubs: int, replica: int, seed: int, urn_size: int
) -> DataFrame:
    """Return one replica's pairs without materializing them, running the first round in blocks."""
    num_buckets = math.ceil(num_stubs / urn_size)
    num_blocks = num_blocks_for_rows(stubs.sparkSession, num_stubs)
    sort_key = _random_sort_key(seed, 0)
    id_type = stubs.schema["vertex"].dataType
    bucket = pmod(sort_key, lit(num_buckets))
    replica_col = lit(replica).alias("replica")

    def restore_schema(df: DataFrame, *id_cols: str) -> DataFrame:
        return df.select("*", replica_col).withColumns(
            {c: col(c).cast(id_type) for c in id_cols}
        )

    routed = restore_schema(stubs).select(
        (bucket % num_blocks).alias("block"), "vertex", "label"
    )
    # Recompute the sort key after the shuffle, as it is larger than the label it derives from.
    shuffled = receive_rows(send_rows(routed, num_blocks, keys=2), "vertex", "label")
    bucketed = restore_schema(shuffled, "vertex", "label").select(
        bucket, sort_key, "vertex"
    )
    bucketed = bucketed.toDF("urn", "draw", "vertex")
    paired = restore_schema(
        map_partitions(bucketed, _pair_stubs, ["src", "dst", "odd_in"]), "src", "dst"
    )
    unpaired = paired.where("odd_in >= 0").selectExpr(
        "src AS vertex", "odd_in AS label", "replica"
    )
    remaining_pairs = _run_pairing_rounds(
        unpaired, num_buckets, 1, seed, urn_size, keep=lambda df: df
    )
    return union_by_name(paired.where("odd_in < 0"), *remaining_pairs).select(
        replica_col, "src", "dst"
    )


def _pair_stubs(thrown: np.ndarray) -> np.ndarray:
    """Pair consecutive stubs within each bucket, in sort key order.

    Returns `(src, dst, -1)` for each pair and `(vertex, vertex, bucket)` for each unpaired stub.
    """
    buckets, sort_keys, vertices = thrown
    order = np.argsort(sort_keys)
    if (np.diff(sort_keys[order]) == 0).any():
        order = np.lexsort((vertices, sort_keys))
    bucket_ids, bucket_index, sizes = np.unique(
        buckets[order], return_inverse=True, return_counts=True
    )
    stubs = vertices[
        order[
            np.argsort(
                bucket_index.astype(np.min_scalar_type(len(bucket_ids))), kind="stable"
            )
        ]
    ]
    end_offsets = np.cumsum(sizes)
    is_odd = sizes % 2 == 1
    src, dst = stubs[spans(end_offsets - sizes, sizes - is_odd)].reshape(-1, 2).T
    unpaired = stubs[end_offsets[is_odd] - 1]
    return np.hstack(
        [[src, dst, np.full_like(src, -1)], [unpaired, unpaired, bucket_ids[is_odd]]]
    )
