"""Inputs and parameters shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from trefoil.functions.coloring import Coloring
from trefoil.runtime.folders import new_scratch_dir
from trefoil.sources.datasets import write_line_files
from trefoil.sources.tables import load_table

COLORS = 4
SEED = 42
# Shared by the jobs that use a single, fixed colouring.
FIXED_COLORING = Coloring(COLORS, a=1237, b=4099)


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the graph snapshot as raw edge rows."""
    return load_table(spark, data_dir, "graph_edges")


def edge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edge change feed."""
    return load_table(spark, data_dir, "edge_events")


def edge_files(spark: SparkSession, data_dir: str) -> str:
    """Write `edge_lines` as text files, one directory per dataset, and return the root path."""
    root_dir = new_scratch_dir(spark, "edge-files")
    write_line_files(load_table(spark, data_dir, "edge_lines"), root_dir)
    return root_dir


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return `output` if provided, otherwise a new shared scratch directory."""
    return output or new_scratch_dir(spark, "output")
