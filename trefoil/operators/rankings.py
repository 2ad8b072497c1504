"""Rankings of triangles, and triangle-based rankings of vertices and edges."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from trefoil.operators.edges import ENDPOINTS, both_directions
from trefoil.operators.graph import Graph
from trefoil.operators.triangles import (
    VERTICES,
    sort_corners_by_id,
    count_edge_triangles,
    compute_partial_vertex_triangles,
)
from trefoil.runtime.aggregates import aggregate, sum_by, top_n_per_group
from trefoil.runtime.exchange import Inbox, exchange_along
from trefoil.runtime.staging import frees_intermediates, materialize, stage

# Materialize PageRank messages at this step interval to keep query plans short.
_STEPS_PER_JOB = 16


def find_heaviest_triangles(edges: DataFrame, count: int = 100) -> DataFrame:
    """Return the top `count` triangles by minimum, then total, edge weight (rows per edge)."""
    weighted = sort_corners_by_id(
        Graph.from_edges(edges, value="count(*)").triangles()
    ).selectExpr(
        *VERTICES,
        "least(low_mid, low_high, mid_high) AS min_weight",
        "low_mid + low_high + mid_high AS total_weight",
    )
    sort_keys = [desc("min_weight"), desc("total_weight"), *VERTICES]
    rank = row_number().over(Window.orderBy(*sort_keys)).alias("place")
    return weighted.orderBy(*sort_keys).limit(count).select(rank, "*")


def get_top_vertices_per_segment(
    edges: DataFrame, profiles: DataFrame, count: int = 20
) -> DataFrame:
    """Return the top `count` vertices by triangle count in each segment.

    Vertices without a profile are grouped under a null segment.
    """
    vertices = sum_by(
        ["vertex"], compute_partial_vertex_triangles(Graph.from_edges(edges))
    )
    segmented = vertices.where("triangles > 0").join(
        profiles.select("vertex", "segment"), "vertex", "left"
    )
    top_vertices = top_n_per_group(
        segmented, ["segment"], [desc("triangles"), "vertex"], count
    )
    return top_vertices.select("segment", "place", "vertex", "triangles")


def extract_triangle_backbone(edges: DataFrame, picks: int = 3) -> DataFrame:
    """Return edges that rank in the top `picks` by triangle count for at least one endpoint."""
    arcs = both_directions(
        count_edge_triangles(Graph.from_edges(edges), keep_unsupported=False)
    )
    top_edges = top_n_per_group(
        arcs, ["vertex"], [desc("support"), "neighbor"], picks
    ).selectExpr(
        "least(vertex, neighbor) AS src", "greatest(vertex, neighbor) AS dst", "support"
    )
    return aggregate(top_edges, [*ENDPOINTS, "support"], picks="int(count(*))")


@frees_intermediates
def triangle_pagerank(
    edges: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return PageRank as `(vertex, score)`, weighting edges by triangle count. Scores sum to 1."""
    graph = Graph.from_edges(edges)
    weighted = count_edge_triangles(graph, keep_unsupported=False).withColumnRenamed(
        "support", "weight"
    )
    with exchange_along(
        weighted, graph.lists.totals["edges"], graph.hubs, _combine_contributions
    ) as exchange:
        # Ranks average 1 while iterating. The update is linear, so they are normalized at the end.
        # The first step uses a damping factor of 0 to initialize every rank to exactly 1.
        messages, step_damping = exchange.start(), 0.0
        for step in range(1, steps + 1):
            messages, step_damping = (
                exchange.step(messages, _compute_contributions, damping=step_damping),
                damping,
            )
            if step % _STEPS_PER_JOB == 0:
                messages = materialize(messages)
        ranks = stage(exchange.finish(messages, _compute_ranks, damping=step_damping))
    vertex = col("vertex").cast(weighted.schema["src"].dataType)
    return ranks.frame.select(vertex, expr(f"value / {max(ranks.rows, 1)} AS score"))


def _compute_ranks(inbox: Inbox, damping: float) -> np.ndarray:
    return (
        1
        - damping
        + damping * np.bincount(inbox.receivers, inbox.values * inbox.weights)
    )


def _compute_contributions(inbox: Inbox, damping: float) -> np.ndarray:
    """Return each vertex's rank contribution per unit of edge weight."""
    return _compute_ranks(inbox, damping) / np.bincount(inbox.receivers, inbox.weights)


def _combine_contributions(inbox: Inbox) -> Inbox:
    """Combine each receiver's messages into a weighted mean and a total weight."""
    receivers, inverse = np.unique(inbox.receivers, return_inverse=True)
    weights = np.bincount(inverse, inbox.weights)
    return Inbox(
        receivers, np.bincount(inverse, inbox.values * inbox.weights) / weights, weights
    )
