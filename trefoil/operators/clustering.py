"""Clustering metrics per vertex, per edge, per degree and for the whole graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, log

from trefoil.functions.measures import choose_two, clustering, safe_divide
from trefoil.operators.edges import ENDPOINTS, both_directions
from trefoil.operators.graph import Graph
from trefoil.operators.triangles import (
    count_edge_triangles,
    compute_partial_vertex_triangles,
    count_vertex_triangles,
)
from trefoil.runtime.aggregates import aggregate, sum_by
from trefoil.runtime.joins import lookup_endpoints
from trefoil.runtime.ordering import flag_median_rows
from trefoil.runtime.staging import Staged, materialize, stage


def local_clustering(edges: DataFrame) -> DataFrame:
    """Return `(vertex, degree, triangles, clustering)` for every vertex that has an edge."""
    return count_vertex_triangles(Graph.from_edges(edges)).withColumn(
        "clustering", clustering()
    )


def global_clustering(edges: DataFrame) -> DataFrame:
    """Return one row with the transitivity, mean local clustering and underlying counts."""
    return aggregate(
        local_clustering(edges).withColumn("pairs", choose_two("degree")),
        [],
        vertices="count(*)",
        triangles="coalesce(sum(triangles) div 3, 0)",
        wedges="coalesce(sum(pairs), 0)",
        transitivity="try_divide(sum(triangles), sum(pairs))",
        average_clustering="avg(clustering)",
    )


def clustering_by_degree(edges: DataFrame) -> DataFrame:
    """Return total and triangle-free vertex counts and mean and median clustering per degree."""
    histogram = aggregate(
        local_clustering(edges), ["degree", "triangles"], alike="count(*)"
    )
    with_median_flag = flag_median_rows(histogram, ["degree"], "triangles", "alike")
    return aggregate(
        with_median_flag.withColumn("clustering", clustering()),
        ["degree"],
        vertices="sum(alike)",
        triangle_free="sum(if(triangles = 0, alike, 0))",
        mean_clustering="sum(clustering * alike) / sum(alike)",
        median_clustering="avg(if(middle, clustering, NULL))",
    )


def weighted_clustering(edges: DataFrame) -> DataFrame:
    """Compute local clustering with each edge weighted by its row count (Barrat et al. 2004)."""
    graph = Graph.from_edges(edges, value="count(*)")
    endpoint_terms = graph.edges().selectExpr(
        "explode(array(src, dst)) AS vertex", "1 AS degree", "value AS strength"
    )
    corner_terms = graph.triangles().selectExpr(
        "stack(3, low, low_mid + low_high, mid, low_mid + mid_high, high, low_high + mid_high)"
        " AS (vertex, closed)"
    )
    coefficient = safe_divide("closed", "strength * (degree - 1D)").alias(
        "weighted_clustering"
    )
    return sum_by(["vertex"], endpoint_terms, corner_terms).select(
        "vertex", "degree", "strength", coefficient
    )


def edge_support(edges: DataFrame) -> DataFrame:
    """Return each edge's triangle count (`support`) and neighbourhood `overlap`.

    The overlap is the Jaccard similarity of the two endpoints' other neighbours.
    """
    graph = Graph.from_edges(edges)
    overlap = safe_divide("support", "src_degree + dst_degree - 2 - support").alias(
        "overlap"
    )
    return with_endpoint_degrees(count_edge_triangles(graph), graph).select(
        *ENDPOINTS, "support", overlap
    )


def ego_networks(edges: DataFrame) -> DataFrame:
    """Count the members, internal edges and boundary edges of each vertex's ego network."""
    ego_stats = neighborhoods(Graph.from_edges(edges)).selectExpr(
        "vertex",
        "degree + 1 AS members",
        "degree + triangles AS inner_edges",
        "neighbor_degrees - degree - 2 * triangles AS outer_edges",
    )
    return ego_stats.withColumn(
        "outer_share", safe_divide("outer_edges", "2 * inner_edges + outer_edges")
    )


def degree_outliers(edges: DataFrame) -> DataFrame:
    """Fit triangle count as a power law of degree and return each vertex's `ratio` to the fit.

    A ratio far below 1 indicates a star, and far above 1 a near-clique (Akoglu et al. 2010).
    """
    vertices = stage(
        count_vertex_triangles(Graph.from_edges(edges)).where("degree >= 2"),
        slope="if(min(degree) < max(degree), regr_slope(log1p(triangles), ln(degree)), 0D)",
        mean_x="coalesce(avg(ln(degree)), 0D)",
        mean_y="coalesce(avg(log1p(triangles)), 0D)",
    )
    regression = vertices.totals
    fitted = exp(
        (log("degree") - regression["mean_x"]) * regression["slope"]
        + regression["mean_y"]
    )
    with_fit = vertices.frame.withColumn("fitted", fitted)
    return with_fit.selectExpr("*", "(1 + triangles) / fitted AS ratio")


def neighborhoods(graph: Graph) -> DataFrame:
    """Return each vertex's `degree`, `triangles`, and sums of neighbour degrees and log degrees."""
    arcs = with_endpoint_degrees(graph.edges(), graph).selectExpr(
        "stack(2, src, dst_degree, dst, src_degree) AS (vertex, other)"
    )
    degree_terms = arcs.selectExpr(
        "vertex",
        "1 AS degree",
        "other AS neighbor_degrees",
        "ln(other) AS neighbor_log_degrees",
    )
    return sum_by(["vertex"], degree_terms, compute_partial_vertex_triangles(graph))


def with_endpoint_degrees(edges: DataFrame, graph: Graph) -> DataFrame:
    """Add `src_degree` and `dst_degree` to distinct edges of the graph."""
    return lookup_endpoints(edges, stage(graph.degrees()), by=graph.by, hot=graph.hubs)


def affinities(supports: DataFrame, degrees: Staged, graph: Graph) -> DataFrame:
    """Return `(vertex, neighbor, weight)`, normalizing each edge's `support` by endpoint degrees.

    Unlike raw support, this weight is not biased towards hubs.
    """
    weight_expr = "support / sqrt(double(src_degree) * dst_degree) AS weight"
    weighted_edges = lookup_endpoints(supports, degrees, hot=graph.hubs).selectExpr(
        *ENDPOINTS, weight_expr
    )
    return both_directions(materialize(weighted_edges))
