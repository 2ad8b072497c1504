"""Community detection and cohesive subgraph jobs."""

from pyspark.sql import DataFrame, SparkSession

from trefoil.operators import (
    bipartite,
    cliques,
    communities,
    components,
    neighbors,
    peeling,
    sharding,
)
from trefoil.plans.inputs import SEED, graph_edges
from trefoil.sources.tables import load_table


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's core number, used to prune vertices that cannot be in large cliques."""
    return peeling.core_numbers(graph_edges(spark, data_dir))


def k_truss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 5-truss, the subgraph where every edge is in at least three triangles."""
    return peeling.k_truss(graph_edges(spark, data_dir), k=5)


def truss_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the truss number of every edge, per `graph_id`."""
    return peeling.truss_numbers(
        load_table(spark, data_dir, "subgraph_edges"), ["graph_id"]
    )


def component_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices, edges and triangles of each connected component."""
    return components.component_triangles(graph_edges(spark, data_dir))


def triangle_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping communities of triangles that share edges."""
    return communities.triangle_communities(graph_edges(spark, data_dir))


def maximal_cliques(spark: SparkSession, data_dir: str) -> DataFrame:
    """List maximal cliques of three or more vertices, such as close-knit teams or link farms."""
    return cliques.maximal_cliques(graph_edges(spark, data_dir))


def neighborhood_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each neighbourhood into connected components to find vertices that bridge groups."""
    return communities.neighborhood_circles(graph_edges(spark, data_dir))


def structural_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vertices by neighbourhood similarity and flag unclustered vertices."""
    return communities.structural_clusters(graph_edges(spark, data_dir))


def triangle_densest_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a subgraph with high triangle density (triangles per vertex)."""
    return communities.densest_subgraph(graph_edges(spark, data_dir))


def triangle_preserving_partition(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Partition the vertices into eight balanced shards with few cross-shard triangles."""
    return sharding.partition_vertices(
        graph_edges(spark, data_dir), shards=8, seed=seed
    )


def group_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user group by the edges and triangles in its induced subgraph."""
    members = load_table(spark, data_dir, "group_members")
    return neighbors.group_cohesion(graph_edges(spark, data_dir), members)


def membership_butterflies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each group's butterflies (4-cycles) in the bipartite membership graph."""
    return bipartite.butterflies_per_group(load_table(spark, data_dir, "group_members"))
