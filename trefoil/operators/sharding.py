"""Partition vertices into balanced shards, keeping most triangles within a single shard.

Label propagation (Raghavan, Albert and Kumara 2007) finds triangle-dense clusters. Vertices are
sorted by cluster and split into equal ranges, then moved to the shard where they complete the most
triangles, subject to its capacity. Vertices in no triangle fill the remaining capacity.

Triangles are enumerated once. Triangles and edges then stay in their cached partitions, and only
labels, shard assignments and counts are shuffled.
"""

from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    size,
)

from trefoil.arguments import require_positive
from trefoil.functions.measures import seeded_hash
from trefoil.operators.edges import ENDPOINTS
from trefoil.operators.graph import CORNERS
from trefoil.operators.packed_graph import build_compact_graph
from trefoil.operators.triangles import compute_partial_supports
from trefoil.runtime.aggregates import sum_by
from trefoil.runtime.incidence import Cells, Incidence, incidence
from trefoil.runtime.ordering import with_position
from trefoil.runtime.parcels import sum_last_column_by_key
from trefoil.runtime.staging import Staged, run_iteration, frees_intermediates, stage

# Materialize labels at this step interval to keep query plans short.
_STEPS_PER_JOB = 5


@frees_intermediates
def partition_vertices(
    edges: DataFrame,
    shards: int = 8,
    steps: int = 5,
    refinements: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return `(vertex, shard)` for every vertex with an edge. Shard sizes differ by at most one."""
    require_positive(shards=shards, steps=steps)
    graph = build_compact_graph(edges)
    degrees = stage(graph.degrees())
    quotas = [len(range(shard, degrees.rows, shards)) for shard in range(shards)]

    triangles = stage(graph.triangles())
    placed = _assign_shards_by_range(
        _cluster_vertices(triangles, degrees, steps, seed), shards
    )
    with incidence(triangles, [[corner] for corner in CORNERS]) as corners:
        for _ in range(refinements):
            placed = run_iteration(
                placed, partial(_move_to_better_shards, corners, quotas)
            )

    unassigned = degrees.frame.select("vertex").join(
        placed.frame, "vertex", "left_anti"
    )
    cumulative_capacity = lit(list(accumulate(_get_remaining_capacity(placed, quotas))))
    shard = size(F.filter(cumulative_capacity, lambda bound: bound < col("position")))
    return placed.frame.union(
        with_position(unassigned, [], ["vertex"]).select("vertex", shard)
    )


def _cluster_vertices(
    triangles: Staged, degrees: Staged, steps: int, seed: int
) -> Staged:
    """Run label propagation and return `(vertex, label)` for every vertex in a triangle."""
    supports = stage(sum_by(ENDPOINTS, compute_partial_supports(triangles.frame)))
    # Only label order matters, and increasing ids are more compact than hashes.
    permuted = degrees.frame.where("degree > 1").orderBy(seeded_hash(seed, "vertex"))
    initial = stage(permuted.withColumn("label", monotonically_increasing_id())).frame
    with incidence(
        supports, [[endpoint] for endpoint in ENDPOINTS], ["support"]
    ) as endpoints:
        endpoint_degrees = stage(
            endpoints.spread(initial.select("vertex", "degree"))
        ).frame
        votes = endpoints.at_cells(
            _compute_label_votes,
            endpoints.spread(initial.select("vertex", "label")),
            endpoint_degrees,
        )
        for step in range(1, steps):
            labels = endpoints.at_items(_select_labels, votes)
            if step % _STEPS_PER_JOB == 0:
                labels = stage(labels).frame
            votes = endpoints.at_cells(_compute_label_votes, labels, endpoint_degrees)
        return stage(
            endpoints.finish(
                _select_top_choices, votes, "vertex", "label", "votes"
            ).drop("votes")
        )


def _assign_shards_by_range(labels: Staged, shards: int) -> Staged:
    # The first `remainder` ranges each hold one extra vertex.
    base_size, remainder = divmod(labels.rows, shards)
    shard_sql = f"greatest((position - 1) div {base_size + 1}, (position - {1 + remainder}) div {max(base_size, 1)})"
    ranked = with_position(labels.frame, [], ["label", "vertex"])
    return stage(ranked.selectExpr("vertex", f"int({shard_sql}) AS shard"))


def _move_to_better_shards(
    corners: Incidence, quotas: list[int], placed: Staged
) -> Staged:
    counts = corners.at_cells(
        _count_triangles_by_candidate_shard, corners.spread(placed.frame)
    )
    candidates = stage(
        corners.finish(_compute_move_gains, counts, "vertex", "target", "gain")
    ).frame
    candidates = candidates.withColumn("target", expr("int(target)"))
    ranked = with_position(candidates, ["target"], [desc("gain"), "vertex"])
    moves = ranked.where(
        col("position") <= get(lit(_get_remaining_capacity(placed, quotas)), "target")
    )
    with_moves = placed.frame.join(moves, "vertex", "left")
    return stage(with_moves.selectExpr("vertex", "coalesce(target, shard) AS shard"))


def _get_remaining_capacity(placed: Staged, quotas: list[int]) -> list[int]:
    """Return the number of additional vertices each shard can hold."""
    sizes = dict(placed.frame.groupBy("shard").count().take(len(quotas)))
    return [quota - sizes.get(shard, 0) for shard, quota in enumerate(quotas)]


def _compute_label_votes(
    edges: Cells, labels: np.ndarray, degrees: np.ndarray
) -> list[np.ndarray]:
    """Sum each vertex's votes for its neighbours' labels, weighted by degree-normalised support."""
    src, dst = edges.members
    weights = edges.extras[0] / np.sqrt(degrees[src].astype(np.float64) * degrees[dst])
    # Integer votes make the totals independent of summation order.
    votes = np.ceil(weights * 1e6).astype(np.int64)
    return sum_last_column_by_key(
        edges.members.ravel(), labels[edges.members[::-1]].ravel(), np.tile(votes, 2)
    )


def _select_top_choices(
    vertices: np.ndarray, choices: np.ndarray, votes: np.ndarray
) -> list[np.ndarray]:
    """Return `(vertex, choice, votes)` for each vertex's top choice; ties go to the largest."""
    vertices, choices, votes = sum_last_column_by_key(vertices, choices, votes)
    top_indices = np.lexsort((votes, vertices))[np.diff(vertices, append=-1) != 0]
    return [vertices[top_indices], choices[top_indices], votes[top_indices]]


def _select_labels(*ballots: np.ndarray) -> np.ndarray:
    return _select_top_choices(*ballots)[1]


def _count_triangles_by_candidate_shard(
    triangles: Cells, shards: np.ndarray
) -> list[np.ndarray]:
    """Count, per vertex and shard, the triangles whose other two vertices are in that shard.

    Returns `(vertex, shard, at_home, triangles)`, where `at_home` flags the vertex's current shard.
    """
    current_shards = shards[triangles.members]
    targets = np.roll(current_shards, 1, axis=0)
    others_colocated = targets == np.roll(current_shards, 2, axis=0)
    columns = (
        triangles.members,
        targets,
        targets == current_shards,
        np.ones_like(current_shards),
    )
    return sum_last_column_by_key(*(column[others_colocated] for column in columns))


def _compute_move_gains(
    vertices: np.ndarray, shards: np.ndarray, at_home: np.ndarray, triangles: np.ndarray
) -> list[np.ndarray]:
    """Return `(vertex, target, gain)` for vertices that would complete more triangles if moved."""
    candidates, targets, max_counts = _select_top_choices(vertices, shards, triangles)
    gains = max_counts - sum_last_column_by_key(vertices, triangles * at_home)[1]
    return [column[gains > 0] for column in (candidates, targets, gains)]
