"""Vertex embeddings that place vertices close together if they share many triangles."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from trefoil.arguments import require_positive
from trefoil.operators.clustering import affinities
from trefoil.operators.packed_graph import build_compact_graph
from trefoil.operators.smoothing import compute_smoothed_vectors
from trefoil.operators.triangles import count_edge_triangles
from trefoil.runtime.aggregates import aggregate
from trefoil.runtime.blocks import is_large
from trefoil.runtime.joins import skew_join
from trefoil.runtime.staging import Staged, run_iteration, stage

# Added to each edge's triangle count, so vertices in no triangle still average their neighbours.
_BASE_EDGE_SUPPORT = 0.1
# Weight of a vertex's own vector in the average. An edge inside a clique has a weight of about 1.
_SELF_WEIGHT = 0.1


def vertex_embeddings(
    edges: DataFrame, dimensions: int = 16, steps: int = 3, seed: int = 0
) -> DataFrame:
    """Return `(vertex, embedding)`, with similar unit vectors for vertices sharing many triangles.

    Random vectors are repeatedly averaged over neighbours, weighted by shared triangles, then
    centred and normalised. This truncated power iteration (Lin and Cohen 2010) preserves the
    directions that separate triangle-dense regions.
    """
    require_positive(dimensions=dimensions, steps=steps)
    graph = build_compact_graph(edges)
    degrees = stage(graph.degrees())
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    mean_exprs = {c: f"coalesce(avg({c}), 0D)" for c in dim_cols}

    def normalise(vectors: Staged, key_col: str) -> Staged:
        centred = vectors.select(
            "vertex", *(f"{c} - {vectors.totals[c]}D AS {c}" for c in dim_cols)
        )
        norm_expr = f"greatest(sqrt({' + '.join(f'{c} * {c}' for c in dim_cols)}), 1e-30) AS length"
        scaled_exprs = (f"float({c} / length) AS {c}" for c in dim_cols)
        return centred.select("*", norm_expr).select(
            f"vertex AS {key_col}", *scaled_exprs
        )

    def average_neighbors(messages: DataFrame) -> Staged:
        avg_exprs = {c: f"float(sum({c} * weight) / sum(weight))" for c in dim_cols}
        return stage(aggregate(messages, ["vertex"], **avg_exprs), **mean_exprs)

    def smooth(vectors: Staged) -> Staged:
        neighbor_vectors = normalise(vectors, "neighbor")
        return average_neighbors(
            skew_join(arcs, neighbor_vectors, ["neighbor"], hot=graph.hubs)
        )

    init_exprs = [
        f"sign(xxhash64({seed}L, neighbor, {dim}))" for dim in range(dimensions)
    ]
    if is_large(edges.sparkSession, graph.lists.totals["edges"]):
        supports = stage(count_edge_triangles(graph))
        smoothed = compute_smoothed_vectors(
            supports, degrees, graph.hubs, init_exprs, steps, _weights
        )
        vectors = replace(
            degrees,
            frame=smoothed,
            totals=aggregate(smoothed, [], **mean_exprs).first().asDict(),
        )
    else:
        self_loop_exprs = ("vertex", "vertex AS neighbor", f"{_SELF_WEIGHT}D AS weight")
        adjusted_supports = count_edge_triangles(graph).withColumn(
            "support", col("support") + _BASE_EDGE_SUPPORT
        )
        arcs = affinities(adjusted_supports, degrees, graph).unionByName(
            degrees.frame.selectExpr(*self_loop_exprs)
        )
        vectors = average_neighbors(
            arcs.withColumns({c: F.expr(expr) for c, expr in zip(dim_cols, init_exprs)})
        )
        for _ in range(steps - 1):
            vectors = run_iteration(vectors, smooth)
    return normalise(vectors, "vertex").frame.select(
        "vertex", array(*dim_cols).alias("embedding")
    )


def _weights(
    support: np.ndarray,
    degree: np.ndarray,
    neighbor_degree: np.ndarray,
    is_loop: np.ndarray,
) -> np.ndarray:
    """Compute `affinities` for a block's arcs, with the base edge support added."""
    scale = np.sqrt(degree.astype(np.float64) * neighbor_degree)
    return np.where(is_loop, _SELF_WEIGHT, (support + _BASE_EDGE_SUPPORT) / scale)
