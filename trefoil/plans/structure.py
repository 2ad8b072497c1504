"""Triangle-based graph structure jobs: clustering, censuses and rankings."""

from pyspark.sql import DataFrame, SparkSession

from trefoil.operators import census, clustering, motifs, rankings, rewiring
from trefoil.plans.inputs import SEED, graph_edges
from trefoil.sources.tables import load_table


def local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triangle count and local clustering coefficient of each vertex."""
    return clustering.local_clustering(graph_edges(spark, data_dir))


def global_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute graph-level clustering statistics."""
    return clustering.global_clustering(graph_edges(spark, data_dir))


def triangle_significance(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compare the triangle count against five random graphs with the same degree sequence."""
    return rewiring.triangle_significance(
        graph_edges(spark, data_dir), replicas=5, seed=seed
    )


def clustering_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution with clustering statistics for each degree."""
    return clustering.clustering_by_degree(graph_edges(spark, data_dir))


def weighted_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clustering coefficients with edges weighted by occurrence count."""
    return clustering.weighted_clustering(graph_edges(spark, data_dir))


def edge_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-edge triangle support and overlap to distinguish embedded edges from bridges."""
    return clustering.edge_support(graph_edges(spark, data_dir))


def ego_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the internal and boundary edges of each vertex's ego network."""
    return clustering.ego_networks(graph_edges(spark, data_dir))


def triangle_degree_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stars and near-cliques by deviation from a log-log fit of triangle count to degree."""
    return clustering.degree_outliers(graph_edges(spark, data_dir))


def triad_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all vertex triples by their number of edges."""
    return census.triad_census(graph_edges(spark, data_dir))


def directed_triangle_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles by the direction and reciprocity of their edges."""
    return census.directed_census(graph_edges(spark, data_dir))


def triangles_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per combination of vertex segments to measure segment mixing."""
    profiles = load_table(spark, data_dir, "vertex_profiles")
    return census.triangles_by_segment(graph_edges(spark, data_dir), profiles)


def triangles_without_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles with and without hub vertices at several degree thresholds."""
    return census.hub_dependence(
        graph_edges(spark, data_dir), (10, 100, 1000, 10_000, 100_000)
    )


def four_cliques_per_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 4-cliques containing each vertex to identify densely connected groups."""
    return motifs.count_four_cliques_per_vertex(graph_edges(spark, data_dir))


def four_vertex_motif_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of all six connected four-vertex motifs."""
    return motifs.count_four_vertex_motifs(graph_edges(spark, data_dir))


def heaviest_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 triangles by minimum edge weight (occurrence count)."""
    return rankings.find_heaviest_triangles(graph_edges(spark, data_dir), count=100)


def top_triangle_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 vertices by triangle count in each segment."""
    profiles = load_table(spark, data_dir, "vertex_profiles")
    return rankings.get_top_vertices_per_segment(
        graph_edges(spark, data_dir), profiles, count=20
    )


def triangle_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparsify the graph to each vertex's top three edges by triangle support."""
    return rankings.extract_triangle_backbone(graph_edges(spark, data_dir), picks=3)


def triangle_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten PageRank iterations with edges weighted by triangle support."""
    return rankings.triangle_pagerank(graph_edges(spark, data_dir), steps=10)
