"""Streaming jobs that replay the stored change feed or files to completion."""

from pyspark.sql import DataFrame, SparkSession

from trefoil.plans.inputs import COLORS, SEED, edge_events, resolve_output_dir
from trefoil.sources.tables import load_colorings, load_table
from trefoil.streaming.estimates import ColorEstimates, ReservoirEstimates
from trefoil.streaming.exact import ClosedTriangles, DailyTriangles, LiveVertexTriangles
from trefoil.streaming.ingest import DistinctEdges, EdgeFileIngest
from trefoil.streaming.replay import replay_events, replay_files


def stream_edge_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest text files as they arrive, keeping running totals per dataset."""
    job = EdgeFileIngest(spark, resolve_output_dir(spark, output))
    return replay_files(job, load_table(spark, data_dir, "edge_lines"))


def stream_distinct_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate add events into a table of distinct undirected edges."""
    job = DistinctEdges(spark, resolve_output_dir(spark, output))
    return replay_events(job, edge_events(spark, data_dir))


def stream_closed_triangles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit each triangle once, as soon as its closing edge is added."""
    job = ClosedTriangles(spark, resolve_output_dir(spark, output))
    return replay_events(job, edge_events(spark, data_dir))


def stream_daily_triangles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count triangles per day, tracking events more than 24 hours late separately."""
    job = DailyTriangles(spark, resolve_output_dir(spark, output))
    return replay_events(job, edge_events(spark, data_dir))


def stream_live_vertex_triangles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each vertex's degree and exact triangle count as events arrive."""
    job = LiveVertexTriangles(spark, resolve_output_dir(spark, output))
    return replay_events(job, edge_events(spark, data_dir))


def stream_triangle_estimate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain an estimate for each stored trial, keeping only monochromatic edges in state."""
    colorings = load_colorings(spark, data_dir, COLORS)
    job = ColorEstimates(spark, resolve_output_dir(spark, output), colorings)
    return replay_events(job, edge_events(spark, data_dir))


def stream_reservoir_estimate(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Estimate the triangle count from reservoir samples of 5,000, 50,000 and 500,000 edges."""
    job = ReservoirEstimates(
        spark, resolve_output_dir(spark, output), (5000, 50_000, 500_000), seed
    )
    return replay_events(job, edge_events(spark, data_dir))
