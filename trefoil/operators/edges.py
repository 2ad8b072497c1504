"""Cleaning, profiling and reshaping edge tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least

from trefoil.arguments import require_edges, require_positive
from trefoil.runtime.aggregates import aggregate, repartition_for_collect
from trefoil.runtime.joins import (
    HotKeys,
    lookup_endpoints,
    skew_join,
    stage_with_hot_keys,
)
from trefoil.runtime.ordering import with_position
from trefoil.runtime.settings import SHUFFLE_PARTITIONS
from trefoil.runtime.staging import Staged, materialize, stage

ENDPOINTS = ("src", "dst")


def drop_null_endpoints(edges: DataFrame) -> DataFrame:
    """Drop rows with a null endpoint, keeping duplicates and self-loops."""
    require_edges(edges)
    return edges.where("src IS NOT NULL AND dst IS NOT NULL")


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges as `src < dst`, dropping self-loops and null endpoints but keeping duplicates."""
    require_edges(edges)
    return edges.where("src != dst").withColumns(
        {"src": least(*ENDPOINTS), "dst": greatest(*ENDPOINTS)}
    )


def simple_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated undirected edges with `src < dst`."""
    return canonicalize_edges(edges).select(*by, *ENDPOINTS).distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap `src` and `dst` in every row."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def both_directions(edges: DataFrame) -> DataFrame:
    """Expand each edge into two `(vertex, neighbor)` rows, preserving other columns."""
    arcs_expr = "stack(2, src, dst, dst, src) AS (vertex, neighbor)"
    return edges.selectExpr("*", arcs_expr).drop(*ENDPOINTS)


def count_endpoints(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count endpoint occurrences per vertex as `degree`, the true degree for a simple graph."""
    endpoints = edges.selectExpr(*by, "explode(array(src, dst)) AS vertex")
    return aggregate(endpoints, [*by, "vertex"], degree="count(*)")


def stage_degrees(unique_edges: DataFrame) -> tuple[Staged, HotKeys]:
    """Return a simple graph's staged `(vertex, degree)` table and its hub vertices."""
    return stage_with_hot_keys(count_endpoints(unique_edges), ["vertex"], "degree")


def stage_edges(edges: DataFrame, partitions: int | None = None) -> DataFrame:
    """Repartition the edges evenly and cache them for reuse. The caller must unpersist the result.

    `partitions` defaults to the number of shuffle partitions, with a minimum of 32.
    """
    if partitions is None:
        partitions = max(32, SHUFFLE_PARTITIONS.get(edges.sparkSession))
    require_positive(partitions=partitions)
    return edges.repartition(partitions).persist()


def count_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the raw rows as `edges`, including duplicates, reversed edges and self-loops."""
    return aggregate(edges, by, edges="count(*)")


def profile_edges(edges: DataFrame) -> DataFrame:
    """Return one row with a raw table's size, data quality metrics and maximum degree, in one scan."""
    canonical = edges.selectExpr(
        "if(src != dst, least(src, dst), NULL) AS smaller",
        "if(src != dst, greatest(src, dst), NULL) AS larger",
        "src = dst AS is_loop",
        "src < dst AS ascending",
    )
    pair_stats = aggregate(
        canonical,
        ["smaller", "larger"],
        copies="count(*)",
        loops="count_if(is_loop)",
        mutual="min(ascending) != max(ascending)",
    )
    # Each pair is counted at both endpoints. Self-loops and null rows are grouped under a null vertex.
    vertex_stats = aggregate(
        pair_stats.selectExpr("*", "explode(array(smaller, larger)) AS vertex"),
        ["vertex"],
        degree="count(vertex)",
        copies="sum(copies)",
        loops="sum(loops)",
        mutual="count_if(mutual)",
    )
    return vertex_stats.selectExpr(
        "sum(copies) div 2 AS input_rows",
        "sum(if(vertex IS NULL, copies - loops, 0)) div 2 AS null_rows",
        "sum(loops) div 2 AS loop_rows",
        "sum(degree) div 2 AS edges",
        "sum(if(vertex IS NULL, 0, copies - degree)) div 2 AS repeated_rows",
        "sum(mutual) div 2 AS mutual_edges",
        "count(vertex) AS vertices",
        "max(degree) AS max_degree",
    ).fillna(0)


def adjacency(
    edges: DataFrame, by: Sequence[str] = (), slice_size: int = 1000
) -> DataFrame:
    """Return each vertex's sorted `neighbors` in consecutive slices with a zero-based `slice_no`.

    A self-loop makes a vertex its own neighbour. Only vertices with multiple slices incur the
    cost of distributed row numbering.
    """
    require_positive(slice_size=slice_size)
    key_cols = [*by, "vertex"]
    pairs = drop_null_endpoints(edges).selectExpr(
        *by, "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    pairs = materialize(pairs.distinct())
    self_loops = pairs.where("src = dst").selectExpr(
        *by, "src AS vertex", "dst AS neighbor"
    )
    arcs = both_directions(pairs.where("src != dst")).unionByName(self_loops)
    high_degree_df = count_endpoints(pairs, by).where(f"degree > {slice_size}")
    high_degree, hubs = stage_with_hot_keys(high_degree_df, key_cols, "degree")

    neighbors_expr = "sort_array(collect_list(neighbor))"
    low_degree_arcs = repartition_for_collect(
        skew_join(arcs, high_degree, ["vertex"], "left_anti", by, hubs), key_cols
    )
    single_slices = aggregate(
        low_degree_arcs, key_cols, slice_no="0", neighbors=neighbors_expr
    )
    if not high_degree.rows:
        return single_slices
    high_degree_arcs = skew_join(arcs, high_degree, ["vertex"], "left_semi", by, hubs)
    slice_no = expr(f"int((position - 1) div {slice_size})")
    numbered = with_position(high_degree_arcs, key_cols, ["neighbor"]).withColumn(
        "slice_no", slice_no
    )
    return single_slices.unionByName(
        aggregate(numbered, [*key_cols, "slice_no"], neighbors=neighbors_expr)
    )


def renumber_by_degree(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Renumber the vertices 0..n-1 by ascending degree, breaking ties by id.

    Returns the `(vertex, number)` mapping and the edges `(src, dst, src_vertex, dst_vertex)`,
    where `src < dst` are the new ids and the other two columns are the original ids.
    """
    unique_edges = materialize(simple_edges(edges))
    ranked = with_position(count_endpoints(unique_edges), [], ["degree", "vertex"])
    mapping = stage(ranked.selectExpr("vertex", "position - 1 AS number"))
    renumbered = lookup_endpoints(unique_edges, mapping).selectExpr(
        "least(src_number, dst_number) AS src",
        "greatest(src_number, dst_number) AS dst",
        "if(src_number < dst_number, src, dst) AS src_vertex",
        "if(src_number < dst_number, dst, src) AS dst_vertex",
    )
    return mapping.frame, renumbered
