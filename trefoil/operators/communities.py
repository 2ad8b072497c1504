"""Triangle-based community detection."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from trefoil.functions.measures import WIDE_DECIMAL
from trefoil.operators.components import (
    components_of_small_graphs,
    connected_components,
    partial_components,
)
from trefoil.operators.edges import ENDPOINTS, both_directions, count_endpoints
from trefoil.operators.graph import CORNERS, Graph
from trefoil.operators.packed_graph import build_compact_graph
from trefoil.operators.triangles import SIDE_ENDPOINTS, count_edge_triangles
from trefoil.runtime.aggregates import aggregate, union_by_name, sum_by
from trefoil.runtime.joins import lookup_endpoints, skew_join
from trefoil.runtime.settings import BLOCK_ROWS
from trefoil.runtime.staging import (
    Staged,
    run_iteration,
    frees_intermediates,
    materialize,
    stage,
)


@frees_intermediates
def triangle_communities(edges: DataFrame) -> DataFrame:
    """Find overlapping communities of triangles connected by shared edges (Palla et al. 2005).

    Returns `(community_src, community_dst, vertex, triangles)`. A community is identified by its
    smallest edge, and `triangles` counts the community's triangles that contain the vertex.
    """
    triangles = stage(build_compact_graph(edges).triangles())
    sides, component_mapping = partial_components(triangles, SIDE_ENDPOINTS, ENDPOINTS)

    def with_component(df: DataFrame) -> DataFrame:
        joined = skew_join(df, component_mapping, ["piece"], "left")
        return joined.withColumn("component", coalesce("component", "piece"))

    min_edges = with_component(
        aggregate(sides, ["piece"], edge="min(struct(src, dst))")
    )
    min_edges = aggregate(min_edges, ["component"], edge="min(edge)")
    community_ids = stage(
        min_edges.selectExpr(
            "component", "edge.src community_src", "edge.dst community_dst"
        )
    )
    endpoints = sides.selectExpr("piece", "explode(array(src, dst)) AS vertex", "cells")
    endpoints = with_component(sum_by(["piece", "vertex"], endpoints))
    # Each triangle is counted twice per vertex, once for each incident edge.
    members = aggregate(
        endpoints, ["component", "vertex"], triangles="sum(cells) div 2"
    )
    labelled_members = skew_join(members, community_ids, ["component"])
    return labelled_members.select(
        "community_src", "community_dst", "vertex", "triangles"
    )


@frees_intermediates
def neighborhood_circles(edges: DataFrame) -> DataFrame:
    """Find the connected components (circles) of each vertex's neighbourhood, excluding the vertex.

    Returns `(vertex, circle_id, members, triangles)`. A circle is identified by its smallest
    member, and `triangles` counts the triangles formed by the vertex and two members. An isolated
    neighbour forms a singleton circle.

    A triangle connects two neighbours of each of its vertices (Epasto, Lattanzi and Paes Leme
    2017). A neighbourhood guaranteed to fit in a block is solved locally in one step. Hub
    neighbourhoods are combined into one graph of arcs for distributed connected components.
    """
    graph = Graph.from_edges(edges)
    max_local_degree = math.isqrt(BLOCK_ROWS.get(edges.sparkSession))
    hubs = stage(graph.degrees().where(f"degree > {max_local_degree}").select("vertex"))
    triangles = stage(graph.triangles())
    neighbor_edges = triangles.frame.selectExpr(
        "stack(3, low, mid, high, mid, low, high, high, low, mid) AS (vertex, src, dst)"
    )
    arcs = both_directions(graph.edges())

    with_self_loops = neighbor_edges.union(
        arcs.select("vertex", "neighbor", "neighbor")
    )
    components = components_of_small_graphs(
        skew_join(with_self_loops, hubs, ["vertex"], "left_anti"),
        count=3 * triangles.rows + 2 * graph.lists.totals["edges"],
    ).toDF("vertex", "circle_id", "members", "triangles")
    if hubs.rows:
        hub_inputs = (
            skew_join(df, hubs, ["vertex"], "left_semi")
            for df in (arcs, neighbor_edges)
        )
        components = components.unionByName(
            _distributed_neighborhood_components(*hub_inputs)
        )
    id_type = arcs.schema["vertex"].dataType
    return components.withColumns(
        {key: col(key).cast(id_type) for key in ("vertex", "circle_id")}
    )


def _distributed_neighborhood_components(
    arcs: DataFrame, neighbor_edges: DataFrame
) -> DataFrame:
    """Find the components of `(vertex, neighbor)` arcs connected by `(vertex, src, dst)` edges."""
    indexed_arcs = stage(arcs.withColumn("arc", monotonically_increasing_id()))
    neighbor_edges = lookup_endpoints(
        neighbor_edges, indexed_arcs, by=["vertex"]
    ).selectExpr("src_arc AS src", "dst_arc AS dst")
    arcs = indexed_arcs.frame
    neighbor_edges = materialize(neighbor_edges)
    components = connected_components(neighbor_edges).toDF("arc", "circle")
    members = aggregate(
        union_by_name(
            arcs, components, neighbor_edges.selectExpr("src AS arc", "1 AS triangles")
        ),
        ["arc"],
        vertex="max(vertex)",
        neighbor="max(neighbor)",
        circle="coalesce(max(circle), arc)",
        triangles="count(triangles)",
    )
    return aggregate(
        members,
        ["vertex", "circle"],
        circle_id="min(neighbor)",
        members="count(*)",
        triangles="sum(triangles)",
    ).drop("circle")


def structural_clusters(
    edges: DataFrame, similarity: Fraction = Fraction(1, 2), min_similar: int = 3
) -> DataFrame:
    """Cluster vertices by structural similarity using SCAN (Xu et al. 2007).

    Adjacent vertices are similar if the cosine similarity of their closed neighbourhoods is at
    least `similarity`. Returns `(vertex, standing, cluster_id)`: a 'core' is similar to at least
    `min_similar` neighbours, a 'border' to at least one core, and an 'outlier' to no core.
    """
    graph = Graph.from_edges(edges)
    degrees = stage(graph.degrees())
    squared_threshold = similarity**2
    is_similar = (
        f"cast(support + 2 AS {WIDE_DECIMAL}) * ((support + 2) * {squared_threshold.denominator})"
        f" >= cast(src_degree + 1 AS {WIDE_DECIMAL}) * ((dst_degree + 1) * {squared_threshold.numerator})"
    )
    edge_stats = lookup_endpoints(count_edge_triangles(graph), degrees, hot=graph.hubs)
    similar_edges = materialize(edge_stats.where(is_similar).select(*ENDPOINTS))
    cores = stage(
        count_endpoints(similar_edges)
        .where(f"degree >= {min_similar}")
        .select("vertex")
    )
    core_edges = (
        lookup_endpoints(similar_edges, cores)
        .select(*ENDPOINTS)
        .union(cores.frame.select("vertex", "vertex"))
    )
    clusters = stage(connected_components(core_edges))
    neighbor_clusters = lookup_endpoints(
        both_directions(similar_edges), clusters, ["neighbor"], hot=graph.hubs
    )
    return aggregate(
        union_by_name(
            degrees.frame.select("vertex"),
            clusters.frame,
            neighbor_clusters.drop("neighbor"),
        ),
        ["vertex"],
        standing="CASE WHEN count(component) > 0 THEN 'core'"
        " WHEN count(neighbor_component) > 0 THEN 'border' ELSE 'outlier' END",
        cluster_id="coalesce(min(component), min(neighbor_component))",
    )


def densest_subgraph(
    edges: DataFrame, epsilon: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Approximate the triangle-densest subgraph by iterative peeling (Tsourakakis 2015).

    Each pass drops the vertices with at most `1 + epsilon` times the mean triangle count, so the
    number of passes is logarithmic. Returns `(vertex, triangles, density)` for the densest set
    seen, whose density is within a factor of 3 * (1 + epsilon) of the optimum.
    """
    triangles = stage(Graph.from_edges(edges).triangles())
    best_members = members = _triangles_per_member(triangles)
    best_density = Fraction(0)
    while triangles.rows:
        density = Fraction(triangles.rows, members.rows)
        if density > best_density:
            best_members, best_density = members, density
        cutoff = math.floor(3 * (1 + epsilon) * density)
        if members.totals["most"] <= cutoff:
            break
        remaining_vertices = members.where(f"triangles > {cutoff}").select("vertex")
        triangles = _induced_triangles(triangles, remaining_vertices)
        members = _triangles_per_member(triangles, remaining_vertices.frame)
    return best_members.frame.withColumn("density", lit(float(best_density)))


def _induced_triangles(triangles: Staged, vertices: Staged) -> Staged:
    return run_iteration(
        triangles,
        lambda current: stage(lookup_endpoints(current.frame, vertices, CORNERS)),
    )


def _triangles_per_member(triangles: Staged, *extra_vertices: DataFrame) -> Staged:
    corners = triangles.frame.selectExpr(
        "explode(array(low, mid, high)) AS vertex", "1 AS triangles"
    )
    return stage(sum_by(["vertex"], corners, *extra_vertices), most="max(triangles)")
