"""Jobs that load, clean, reshape and export edge tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from trefoil.operators import edges
from trefoil.plans.inputs import edge_files, graph_edges, resolve_output_dir
from trefoil.runtime.aggregates import union_by_name
from trefoil.runtime.folders import get_session_dir
from trefoil.sources.datasets import load_with_quarantine, read_datasets
from trefoil.sources.edge_list import edge_list_writer
from trefoil.sources.tables import load_table, save_table

logger = logging.getLogger(__name__)


def read_edge_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse text files into edges, rejecting any dataset that contains a malformed line.

    Each rejection is logged as an error with the offending line and written as `(dataset, error)`
    to a new table, `<output>/refused`. `trefoil.read_edge_list` reads one dataset and raises instead.
    """
    valid_edges, rejections = read_datasets(spark, edge_files(spark, data_dir))
    saved_rejections = save_table(
        rejections, f"{resolve_output_dir(spark, output)}/refused"
    )
    for dataset, error in saved_rejections.toLocalIterator():
        logger.error("Refused dataset %r. %s", dataset, error)
    return valid_edges


def ingest_edges_with_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load lines into an edge table, quarantine malformed ones, and return the union of both."""
    output_dir = resolve_output_dir(spark, output)
    valid_edges, quarantined_lines = load_with_quarantine(
        load_table(spark, data_dir, "edge_lines"),
        f"{output_dir}/edges",
        f"{output_dir}/quarantine",
    )
    return union_by_name(valid_edges, quarantined_lines.drop("line"))


def export_edge_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned graph as edge-list text and return the lines read back.

    `output` must be a new directory, so caller data is never overwritten; it outlives the session.
    If omitted, the export goes to a session directory per `data_dir`, overwriting any earlier one.
    """
    output_dir = output or get_session_dir(spark, "edge-list", data_dir)
    writer = edge_list_writer(simple_edges(spark, data_dir))
    writer.mode("errorifexists" if output else "overwrite").save(output_dir)
    return spark.read.text(output_dir).toDF("line")


def simple_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the raw edges into a simple undirected graph."""
    return edges.simple_edges(graph_edges(spark, data_dir))


def reverse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap `src` and `dst` in every raw edge row."""
    return edges.reverse_edges(graph_edges(spark, data_dir))


def stage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evenly repartition and cache the raw edges for repeated counts. The caller must unpersist."""
    return edges.stage_edges(graph_edges(spark, data_dir))


def count_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw edge rows, including nulls, self-loops and duplicates."""
    return edges.count_edges(graph_edges(spark, data_dir))


def edge_list_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw edge table's size, data quality and maximum degree before counting."""
    return edges.profile_edges(graph_edges(spark, data_dir))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vertex's sorted adjacency list in slices of 1000 neighbours."""
    return edges.adjacency(graph_edges(spark, data_dir), slice_size=1000)


def renumber_by_degree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign contiguous vertex IDs in degree order, and save the mapping and renumbered edges."""
    output_dir = resolve_output_dir(spark, output)
    mapping, renumbered = edges.renumber_by_degree(graph_edges(spark, data_dir))
    save_table(mapping, f"{output_dir}/mapping")
    return save_table(renumbered, f"{output_dir}/edges")
