"""Batch jobs over the edge change feed."""

from pyspark.sql import DataFrame, SparkSession

from trefoil.operators import changes, temporal_motifs, timelines
from trefoil.operators.edges import simple_edges
from trefoil.operators.stores import EdgeStore, VertexCountStore
from trefoil.plans.inputs import edge_events, graph_edges, resolve_output_dir
from trefoil.streaming.replay import split_by_arrival_time


def merge_edge_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the graph snapshot, merge the change feed in arrival order, and return the edges."""
    store = EdgeStore(spark, resolve_output_dir(spark, output))
    store.load_snapshot(simple_edges(graph_edges(spark, data_dir)))
    for batch_id, events in enumerate(
        split_by_arrival_time(edge_events(spark, data_dir)), start=1
    ):
        store.merge(batch_id, events)
    return store.edges()


def update_vertex_triangles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store per-vertex triangle counts, apply the change feed, and return the gains and losses."""
    store = VertexCountStore(spark, resolve_output_dir(spark, output))
    store.load_snapshot(graph_edges(spark, data_dir))
    store.apply(1, edge_events(spark, data_dir))
    return store.last_change()


def changed_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the triangles that the change feed adds or removes."""
    return changes.changed_triangles(
        graph_edges(spark, data_dir), edge_events(spark, data_dir)
    )


def daily_snapshot_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the graph's edges and triangles at the end of each day in the change feed."""
    return timelines.compute_daily_snapshots(
        graph_edges(spark, data_dir), edge_events(spark, data_dir)
    )


def sliding_week_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles among the edges added in each trailing seven-day window."""
    return timelines.compute_sliding_window_counts(edge_events(spark, data_dir), days=7)


def temporal_triangle_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles formed within an hour, by the order and direction of their events."""
    return temporal_motifs.temporal_triangle_motifs(edge_events(spark, data_dir))


def triangle_closure_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily triangle closure counts and closure delay statistics."""
    return timelines.compute_closure_delays(edge_events(spark, data_dir))
