"""Exact triangle counting and listing jobs, over the whole graph or partitioned by colour."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from trefoil.operators import bipartite, colors, triangles
from trefoil.operators.resumable import resume_exact_count
from trefoil.plans.inputs import FIXED_COLORING, graph_edges, resolve_output_dir
from trefoil.sources.tables import load_table


def count_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles in the graph."""
    return triangles.count_triangles(graph_edges(spark, data_dir))


def list_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct triangles in the graph."""
    return triangles.list_triangles(graph_edges(spark, data_dir))


def triangles_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles per `graph_id`."""
    edges = load_table(spark, data_dir, "subgraph_edges")
    return triangles.triangles_per_group(edges, ["graph_id"])


def copurchase_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles in the product co-purchase graph."""
    line_items = load_table(spark, data_dir, "lineitem")
    return bipartite.projected_triangles(
        line_items, basket="l_orderkey", item="l_partkey"
    )


def color_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vertex a colour by hashing its ID."""
    return colors.color_vertices(graph_edges(spark, data_dir), FIXED_COLORING)


def monochromatic_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to the edge rows whose endpoints have the same colour."""
    return colors.monochromatic_edges(graph_edges(spark, data_dir), FIXED_COLORING)


def replicate_by_color_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate each edge row to every colour triple that contains its endpoint colours."""
    return colors.replicate_by_color_triple(
        graph_edges(spark, data_dir), FIXED_COLORING
    )


def triangles_per_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the monochromatic triangles per colour."""
    return colors.triangles_per_color(graph_edges(spark, data_dir), FIXED_COLORING)


def triangles_per_color_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles per sorted colour triple."""
    return colors.triangles_per_color_triple(
        graph_edges(spark, data_dir), FIXED_COLORING
    )


def exact_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles by summing over all colour triples."""
    return colors.exact_triangle_count(graph_edges(spark, data_dir), FIXED_COLORING)


def color_triple_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition sizes for the exact and approximate methods with 2, 4, 8 and 16 colours."""
    colorings = [
        replace(FIXED_COLORING, colors=num_colors) for num_colors in (2, 4, 8, 16)
    ]
    return colors.color_loads(graph_edges(spark, data_dir), colorings)


def resumable_exact_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count triangles in ten checkpointed partitions, stopping halfway and then resuming."""
    edges = graph_edges(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    coloring = replace(FIXED_COLORING, colors=3)
    resume_exact_count(edges, coloring, output_dir, max_steps=1)
    return resume_exact_count(edges, coloring, output_dir)
