"""End-to-end triangle counting jobs that produce reports."""

from pyspark.sql import DataFrame, SparkSession

from trefoil.operators import reports
from trefoil.operators.requests import process_requests
from trefoil.operators.trials import APPROXIMATE, EXACT
from trefoil.plans.inputs import (
    COLORS,
    SEED,
    edge_files,
    graph_edges,
    resolve_output_dir,
)
from trefoil.sources.tables import load_colorings, load_table, save_table


def approx_triangle_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read each dataset's text files and save its edge count and median triangle estimate."""
    colorings = load_colorings(spark, data_dir, COLORS)
    report = reports.report_datasets(
        spark,
        edge_files(spark, data_dir),
        COLORS,
        len(colorings),
        APPROXIMATE,
        draws=colorings,
    )
    return save_table(report, resolve_output_dir(spark, output))


def exact_triangle_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read each dataset's text files and save its edge count and exact triangle count."""
    report = reports.report_datasets(
        spark, edge_files(spark, data_dir), COLORS, repetitions=3, method=EXACT
    )
    return save_table(report, resolve_output_dir(spark, output))


def single_file_exact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles per text file, treating each as a separate graph with reversed edges.

    All files are processed in one Spark job. For a single file, use `reports.report_file`, which
    rejects a missing file.
    """
    return reports.report_files(spark, edge_files(spark, data_dir))


def run_requested_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and process all counting requests in `run_requests`, and save the results."""
    results = process_requests(
        load_table(spark, data_dir, "run_requests"),
        load_table(spark, data_dir, "edge_lines"),
        load_colorings(spark, data_dir, COLORS),
    )
    return save_table(results, resolve_output_dir(spark, output))


def triangle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the edge count and the median of three estimates for the `graph_edges` table."""
    return reports.triangle_report(
        graph_edges(spark, data_dir),
        COLORS,
        repetitions=3,
        seed=SEED,
        dataset="graph_edges",
    )
