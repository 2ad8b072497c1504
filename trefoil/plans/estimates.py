"""Jobs that estimate triangle counts and evaluate the accuracy of those estimates."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from trefoil.functions.coloring import draw_colorings
from trefoil.operators import accuracy, sampling, trials
from trefoil.operators.resumable import resume_trials
from trefoil.plans.inputs import (
    COLORS,
    FIXED_COLORING,
    SEED,
    edge_events,
    graph_edges,
    resolve_output_dir,
)
from trefoil.runtime.staging import materialize, temporary_tables
from trefoil.sources.edge_list import parse_lines
from trefoil.sources.tables import load_colorings, load_table


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count from a single colouring."""
    return trials.approx_triangle_count(graph_edges(spark, data_dir), FIXED_COLORING)


def triangle_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count for each stored trial colouring."""
    colorings = load_colorings(spark, data_dir, COLORS)
    return trials.triangle_trials(graph_edges(spark, data_dir), colorings)


def summarize_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median estimate across the stored trials."""
    return trials.summarize_trials(triangle_trials(spark, data_dir))


def seeded_color_estimate(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return per-trial estimates and their median for nine seeded random colourings."""
    colorings = draw_colorings(COLORS, repetitions=9, seed=seed)
    return trials.estimate_per_trial(graph_edges(spark, data_dir), colorings)


def resumable_triangle_trials(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Checkpoint each trial's estimate, stopping halfway and then resuming."""
    edges = graph_edges(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    colorings = load_colorings(spark, data_dir, COLORS)
    batch_size = (len(colorings) + 1) // 2
    pool = trials.SamplePool(edges, colorings)
    with temporary_tables():
        resume_trials(
            edges,
            colorings,
            output_dir,
            trials_per_step=batch_size,
            max_steps=1,
            pool=pool,
        )
        return resume_trials(
            edges, colorings, output_dir, trials_per_step=batch_size, pool=pool
        )


def trials_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run eight-colour trials, stopping early once the relative standard error is at most 2%."""
    colorings = load_colorings(spark, data_dir, colors=8)
    return accuracy.trials_until_stable(graph_edges(spark, data_dir), colorings)


def estimate_accuracy_by_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the estimates for 2, 4, 8 and 16 colours against the exact count."""
    base_colorings = load_colorings(spark, data_dir, COLORS)
    colorings = [
        replace(base, colors=num_colors)
        for num_colors in (2, 4, 8, 16)
        for base in base_colorings
    ]
    return accuracy.accuracy_by_colors(graph_edges(spark, data_dir), colorings)


def color_error_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the single-trial standard error for 2 to 64 colours without running any trials."""
    return accuracy.forecast_error(graph_edges(spark, data_dir), (2, 4, 8, 16, 32, 64))


def coloring_bias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each dataset for vertex ID patterns that bias the estimate."""
    parsed_lines = parse_lines(load_table(spark, data_dir, "edge_lines"))
    edges = materialize(parsed_lines.select("dataset", "src", "dst"))
    return accuracy.audit_coloring_bias(
        edges, load_colorings(spark, data_dir, COLORS), ["dataset"]
    )


def estimate_triangles_per_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count per vertex, averaged over the stored trials."""
    colorings = load_colorings(spark, data_dir, COLORS)
    return trials.estimate_per_vertex(graph_edges(spark, data_dir), colorings)


def estimate_triangles_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count per `graph_id` from two-colour trials."""
    edges = load_table(spark, data_dir, "subgraph_edges")
    return trials.compute_estimate_range(
        edges, load_colorings(spark, data_dir, colors=2), ["graph_id"]
    )


def edge_sample_estimate(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Estimate the triangle count from a 25% Bernoulli sample of the edges."""
    return sampling.edge_sample_estimate(
        graph_edges(spark, data_dir), one_in=4, seed=seed
    )


def wedge_sample_clustering(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Estimate the clustering coefficient per degree bucket using wedge sampling."""
    return sampling.wedge_sample_clustering(graph_edges(spark, data_dir), seed=seed)


def sample_triangles(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sample 2000 triangles uniformly for inspection."""
    return sampling.sample_triangles(graph_edges(spark, data_dir), size=2000, seed=seed)


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct vertex and edge counts in the change feed."""
    return sampling.approx_graph_size(edge_events(spark, data_dir))


def approx_edge_overlap(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Estimate each edge's triangle count from sketches of its endpoints' neighbourhoods."""
    return sampling.approx_edge_overlap(graph_edges(spark, data_dir), seed=seed)
