"""Triad census and triangle counts by edge direction, segment and hub degree."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col, expr, lit, when

from trefoil.functions.literals import explode_literals, literal_table
from trefoil.functions.measures import (
    WIDE_DECIMAL,
    choose_three,
    choose_two,
    sort_three,
)
from trefoil.operators.graph import CORNERS, Graph
from trefoil.runtime.aggregates import aggregate, sum_by
from trefoil.runtime.joins import NO_HOT_KEYS, lookup_endpoints
from trefoil.runtime.staging import stage

# The seven types of directed triangle, ordered by number of mutual edges.
DIRECTED_PATTERNS = (
    "cycle",
    "transitive",
    "third_sends",
    "third_receives",
    "third_relays",
    "two_mutual",
    "all_mutual",
)
UNKNOWN_SEGMENT = "unknown"


def triad_census(edges: DataFrame) -> DataFrame:
    """Count the vertex triples with 0, 1, 2 and 3 edges, returning `(linked_pairs, triples)`.

    Only triangles require a search; the other three counts are derived using the degrees.
    """
    graph = Graph.from_edges(edges)
    vertex_terms = graph.degrees().select(
        lit(1).alias("vertices"),
        "degree",
        choose_two("degree", WIDE_DECIMAL).alias("wedges"),
    )
    totals = sum_by([], vertex_terms, graph.triangle_terms()).withColumns(
        {
            "all_triples": choose_three("vertices"),
            "edge_triples": expr(
                f"cast(degree div 2 AS {WIDE_DECIMAL}) * (vertices - 2)"
            ),
            "triangles": col("triangles").cast(WIDE_DECIMAL),
        }
    )
    return totals.selectExpr("""stack(4,
            0, all_triples - edge_triples + wedges - triangles,
            1, edge_triples - 2 * wedges + 3 * triangles,
            2, wedges - 3 * triangles,
            3, triangles
        ) AS (linked_pairs, triples)""")


def directed_census(arcs: DataFrame) -> DataFrame:
    """Return `(pattern, triangles)` for each of `DIRECTED_PATTERNS`, given `src -> dst` rows."""
    # An edge's value is 1 if it points only to the larger id, -1 if only to the smaller, 0 if both.
    signed_arcs = arcs.withColumn("sign", expr("if(src < dst, 1, -1)"))
    graph = Graph.from_edges(signed_arcs, value="(min(sign) + max(sign)) div 2")
    # Express each direction relative to the cycle low -> mid -> high -> low.
    directions = graph.triangles().selectExpr(
        "if(low < mid, low_mid, -low_mid) AS f1",
        "if(mid < high, mid_high, -mid_high) AS f2",
        "if(high < low, low_high, -low_high) AS f3",
    )
    pattern_expr = """CASE abs(f1) + abs(f2) + abs(f3)
        WHEN 0 THEN 'all_mutual'
        WHEN 1 THEN 'two_mutual'
        WHEN 2 THEN CASE
            WHEN f1 + f2 + f3 != 0 THEN 'third_relays'
            WHEN CASE 0 WHEN f1 THEN f2 WHEN f2 THEN f3 ELSE f1 END = 1 THEN 'third_receives'
            ELSE 'third_sends' END
        ELSE if(f1 = f2 AND f2 = f3, 'cycle', 'transitive')
    END AS pattern"""
    counts = aggregate(directions, directions.columns, triangles="count(*)").selectExpr(
        pattern_expr, "triangles"
    )
    all_patterns = literal_table(
        arcs.sparkSession, "pattern string", zip(DIRECTED_PATTERNS)
    )
    return sum_by(["pattern"], counts, all_patterns)


def triangles_by_segment(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count triangles by their vertices' sorted segments, given `(vertex, segment)` profiles."""
    segments = stage(
        profiles.where("segment IS NOT NULL").selectExpr("vertex", "segment AS label")
    )
    label_columns = [f"{corner}_label" for corner in CORNERS]
    triangles = Graph.from_edges(edges).labelled(segments).triangles()
    partial_counts = aggregate(
        triangles, ["low_label", "mid_label", "high"], triangles="count(*)"
    )
    labelled = lookup_endpoints(partial_counts, segments, ["high"], "left")
    counts = aggregate(labelled, label_columns, triangles="sum(triangles)").fillna(
        UNKNOWN_SEGMENT
    )
    group_keys = ["segment1", "segment2", "segment3"]
    return sum_by(
        group_keys,
        counts.select(*sort_three(*label_columns), "triangles").toDF(
            *group_keys, "triangles"
        ),
    )


def hub_dependence(edges: DataFrame, degree_limits: Sequence[int]) -> DataFrame:
    """Count the hubs above each degree limit, and the edges and triangles left without them."""
    graph = Graph.from_edges(edges)
    # Degrees between two limits are equivalent here, so bucket them by the range's lowest degree.
    lower_bounds = (when(col("degree") > limit, limit + 1) for limit in degree_limits)
    bucket = array_max(array(*lower_bounds)).alias("label")
    degree_buckets = stage(graph.degrees().select("vertex", bucket).dropna())

    graph = graph.labelled(degree_buckets)
    partial_counts = sum_by(
        ["high", "degree"],
        graph.lists.frame.selectExpr(
            "explode(highs) AS high", "low_label AS degree", "1 AS edges"
        ),
        graph.triangles().selectExpr(
            "high", "greatest(low_label, mid_label) AS degree", "1 AS triangles"
        ),
    )
    labelled = lookup_endpoints(
        partial_counts, degree_buckets, ["high"], "left", hot=NO_HOT_KEYS
    )
    histogram = sum_by(
        ["degree"],
        degree_buckets.frame.selectExpr("label AS degree", "1 AS vertices"),
        labelled.selectExpr(
            "greatest(0, degree, high_label) AS degree", "edges", "triangles"
        ),
    )
    limit_literals = ("degree_limit int", list(zip(degree_limits)))
    terms = histogram.select("*", explode_literals(*limit_literals)).selectExpr(
        "degree_limit",
        "if(degree > degree_limit, vertices, 0) AS hubs",
        "if(degree > degree_limit, 0, edges) AS edges_without",
        "if(degree > degree_limit, 0, triangles) AS triangles_without",
        "if(degree > degree_limit, triangles, 0) AS triangles_with",
    )
    return sum_by(
        ["degree_limit"], terms, literal_table(edges.sparkSession, *limit_literals)
    )
