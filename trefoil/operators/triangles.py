"""List and count triangles: globally, per graph, per vertex and per edge."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from trefoil.functions.measures import sort_three
from trefoil.operators.edges import ENDPOINTS, drop_null_endpoints, simple_edges
from trefoil.operators.graph import CORNERS, SIDES, Graph
from trefoil.runtime.aggregates import sum_by
from trefoil.runtime.staging import materialize

# A triangle's vertex columns, in ascending id order.
VERTICES = ("v1", "v2", "v3")

# SQL expressions for the `ENDPOINTS` of a triangle's three sides.
SIDE_ENDPOINTS = [
    (f"least({a}, {b})", f"greatest({a}, {b})") for a, b in combinations(CORNERS, 2)
]


def list_triangles(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each triangle once, with `v1 < v2 < v3`."""
    return sort_corners_by_id(Graph.from_edges(edges, by).triangles())


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return one row with the exact count in `triangles`."""
    return sum_by([], Graph.from_edges(edges).triangle_terms())


def triangles_per_group(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the exact `triangles` count for each group.

    A group is included if it has any row with two non-null endpoints, even a self-loop.
    """
    graphs = drop_null_endpoints(edges).select(*by)
    return sum_by(by, Graph.from_edges(edges, by).triangle_terms(), graphs)


def sort_corners_by_id(triangles: DataFrame) -> DataFrame:
    """Replace the rank-ordered `CORNERS` with the id-ordered `VERTICES`."""
    sorted_vertices = dict(zip(VERTICES, sort_three(*CORNERS), strict=True))
    return triangles.withColumns(sorted_vertices).drop(*CORNERS)


def compute_partial_vertex_triangles(graph: Graph) -> DataFrame:
    """Return partial counts `(*by, vertex, triangles)` that sum to each vertex's triangle count."""
    vertex_sql = "explode(array(low, mid, high)) AS vertex"
    return graph.triangles().selectExpr(*graph.by, vertex_sql, "1 AS triangles")


def count_vertex_triangles(graph: Graph) -> DataFrame:
    """Return `(*by, vertex, degree, triangles)` for every vertex that has an edge."""
    return sum_by(
        [*graph.by, "vertex"],
        graph.degree_terms(),
        compute_partial_vertex_triangles(graph),
    )


def count_edge_triangles(graph: Graph, keep_unsupported: bool = True) -> DataFrame:
    """Count the triangles containing each edge, as `(*by, src, dst, support)`."""
    group_keys = [*graph.by, *ENDPOINTS]
    all_edges = [graph.edges().select(*group_keys)] if keep_unsupported else []
    return sum_by(
        group_keys, compute_partial_supports(graph.triangles(), graph.by), *all_edges
    )


def compute_partial_supports(triangles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return partial counts `(*by, src, dst, support)` that sum to each edge's triangle count."""
    endpoints_sql = "stack(3, low, mid, low, high, mid, high) AS (one, other)"
    return triangles.selectExpr(*by, endpoints_sql).selectExpr(
        *by, "least(one, other) AS src", "greatest(one, other) AS dst", "1 AS support"
    )


def assign_edge_ids(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate edges and materialize `(*by, src, dst, edge)`, with `edge` ids in sort order."""
    sorted_edges = simple_edges(edges, by).orderBy(*by, *ENDPOINTS)
    return materialize(
        sorted_edges.selectExpr("*", "monotonically_increasing_id() AS edge")
    )


def list_triangles_by_edge_id(
    edges: DataFrame, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the `assign_edge_ids` result, and each triangle as the edge ids of its `SIDES`."""
    edges_with_ids = assign_edge_ids(edges, by)
    graph = Graph.from_simple_edges(edges_with_ids, "edge", by)
    return edges_with_ids, graph.triangles().select(*SIDES)
