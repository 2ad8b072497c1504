"""Four-vertex motif counting.

Only 4-cliques and 4-cycles require a graph search, both in degree order. The other motif counts
are derived from degrees and triangle counts (Pinar, Seshadhri and Vishal 2017).
"""

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from trefoil.functions.literals import single_row
from trefoil.functions.measures import WIDE_DECIMAL, choose_three, choose_two
from trefoil.operators.edges import ENDPOINTS
from trefoil.operators.graph import Graph
from trefoil.operators.packed_graph import build_compact_graph
from trefoil.operators.triangles import compute_partial_supports
from trefoil.runtime.aggregates import aggregate, sum_by
from trefoil.runtime.blocks import num_blocks_for_table, num_blocks_for_rows
from trefoil.runtime.joins import (
    BLOCK,
    lookup_endpoints,
    repartition_by_block,
    many_to_many_join,
)
from trefoil.runtime.settings import BLOCK_ROWS
from trefoil.runtime.staging import Staged, materialize, stage

_ARCS_EXPR = (
    "stack(2, src, src_degree, dst, dst_degree, dst, dst_degree, src, src_degree)"
    " AS (center, center_degree, tip, tip_degree)"
)


def count_four_cliques_per_vertex(edges: DataFrame) -> DataFrame:
    """Return `(vertex, cliques)` for each vertex in at least one 4-clique."""
    cliques = Graph.from_edges(edges).four_cliques()
    members = cliques.selectExpr("explode(array(low, mid, high, top)) AS vertex")
    return aggregate(members, ["vertex"], cliques="count(*)")


def count_four_vertex_motifs(edges: DataFrame) -> DataFrame:
    """Return induced subgraph counts `(motif, occurrences)` for each connected four-vertex motif."""
    graph = build_compact_graph(edges)
    non_leaves, vertex_sums = _observe_sums(
        graph.degrees().where("degree > 1"), stars=choose_three("degree")
    )
    degrees = stage(non_leaves)
    fans = materialize(graph.fans())
    partial_supports = compute_partial_supports(
        fans.selectExpr("low", "mid", "explode(closers) AS high")
    )
    # Edges to leaves are never in a cycle or the middle of a path, so the join can drop them.
    edge_supports, edge_sums = _observe_sums(
        lookup_endpoints(
            sum_by(ENDPOINTS, partial_supports, graph.edges()), degrees, hot=graph.hubs
        ),
        paths=expr(
            f"cast(src_degree - 1 AS {WIDE_DECIMAL}) * (dst_degree - 1) - support"
        ),
        double_tails=expr(
            f"cast(support AS {WIDE_DECIMAL}) * (src_degree + dst_degree - 4)"
        ),
        diamonds=choose_two("support", WIDE_DECIMAL),
    )
    inner_edges = stage(
        edge_supports.drop("support"),
        wedges="coalesce(sum(least(src_degree, dst_degree) - 1), 0)",
    )
    sum_cols = {
        name: lit(n).cast(WIDE_DECIMAL)
        for name, n in (vertex_sums.get | edge_sums.get).items()
    }
    wedge_counts = _routes(
        inner_edges.repeat(2, lambda df: df.selectExpr(_ARCS_EXPR)),
        inner_edges.totals["wedges"],
    )
    non_induced_counts = sum_by(
        [],
        single_row(edges.sparkSession).withColumns(sum_cols),
        wedge_counts.where("routes > 1").select(
            choose_two("routes", WIDE_DECIMAL).alias("cycles")
        ),
        graph.four_cliques(fans).selectExpr("1 AS cliques"),
    )
    # Convert to induced counts by subtracting the occurrences contained in denser motifs.
    return non_induced_counts.selectExpr(f"""stack(6,
            'path', paths - double_tails - 4 * cycles + 6 * diamonds - 12 * cliques,
            'star', stars - cast(double_tails / 2 AS {WIDE_DECIMAL}) + 2 * diamonds - 4 * cliques,
            'cycle', cycles - diamonds + 3 * cliques,
            'tailed_triangle', cast(double_tails / 2 AS {WIDE_DECIMAL}) - 4 * diamonds + 12 * cliques,
            'diamond', diamonds - 6 * cliques,
            'clique', cast(cliques AS {WIDE_DECIMAL})
        ) AS (motif, occurrences)""")


def list_degree_ordered_wedges(
    arcs: Staged, tie_break_expr: str = "tip > center", degrees: bool = False
) -> DataFrame:
    """Return the wedges `top - center - other` in which `top` has the highest (degree, id).

    `arcs` holds `(center, center_degree, tip, tip_degree)`. Each 4-cycle is one pair of wedges
    with the same endpoints, and a hub is a centre only for the few vertices that outrank it.
    If `degrees` is true, the result also includes `top_degree`.
    """
    tip_ranks_higher = (
        f"tip_degree > center_degree OR tip_degree = center_degree AND {tie_break_expr}"
    )
    top_arcs = arcs.where(tip_ranks_higher).select(
        "center", "tip AS top", "tip_degree AS top_degree"
    )
    other_arcs = arcs.select("center", "tip AS other", "tip_degree AS other_degree")
    wedges = many_to_many_join(top_arcs, other_arcs, ["center"])
    other_ranks_lower = (
        "other_degree < top_degree OR other_degree = top_degree AND other < top"
    )
    degree_cols = ["top_degree"] if degrees else []
    return wedges.where(other_ranks_lower).select(
        "top", "center", "other", *degree_cols
    )


def _observe_sums(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an `Observation` that sums `metrics` as it is staged.

    Spark counts each write task once, even if it is retried, so the sums are exact.
    """
    observation = Observation()
    return (
        df.observe(
            observation,
            *(F.sum(metric).alias(name) for name, metric in metrics.items()),
        ),
        observation,
    )


def _routes(arcs: Staged, max_wedges: int) -> DataFrame:
    """Count degree-ordered wedges per `(top, other)` pair; `max_wedges` bounds the total.

    A non-hub centre emits one array of opposite endpoints per `top`. The arrays are exploded and
    counted only after the shuffle, in blocks small enough to avoid spilling.
    """
    spark = arcs.frame.sparkSession
    hub_threshold = math.isqrt(BLOCK_ROWS.get(spark))
    tip_ranks_higher = "(tip_degree > center_degree OR tip_degree = center_degree AND tip > center) AS uphill"
    non_hub_arcs = arcs.frame.where(f"center_degree <= {hub_threshold}")
    non_hub_arcs = non_hub_arcs.selectExpr(
        "center", "tip_degree", "tip", tip_ranks_higher
    )
    adj_lists = aggregate(
        non_hub_arcs.repartition(num_blocks_for_table(arcs), "center"),
        ["center"],
        tips="sort_array(collect_list(struct(tip_degree, tip, uphill)))",
    )
    neighbors = adj_lists.selectExpr("tips.tip AS ids", "tips")
    neighbors = neighbors.selectExpr("ids", "posexplode(tips) AS (place, entry)")
    wedge_lists = neighbors.where("entry.uphill AND place > 0").selectExpr(
        "entry.tip AS top",
        "entry.tip_degree AS top_degree",
        "slice(ids, 1, place) AS others",
    )
    hub_wedges = list_degree_ordered_wedges(
        stage(arcs.frame.where(f"center_degree > {hub_threshold}")), degrees=True
    )
    wedge_lists = wedge_lists.union(
        hub_wedges.selectExpr("top", "top_degree", "array(other)")
    )

    # Each `top` has at most degree^2 wedges. For hubs, also partition by `other` to avoid skew.
    is_hub = f"top_degree > {hub_threshold}"
    split_expr = f"explode(if({is_hub}, transform(others, other -> array(other)), array(others)))"
    wedge_lists = wedge_lists.selectExpr(
        "top", f"{is_hub} AS spread", f"{split_expr} AS others"
    )
    partitioned = repartition_by_block(
        wedge_lists,
        ["top", "if(spread, others[0], NULL)"],
        num_blocks_for_rows(spark, max_wedges),
    )
    endpoints = partitioned.selectExpr(BLOCK, "top", "explode(others) AS other")
    return aggregate(endpoints, [BLOCK, "top", "other"], routes="count(*)")
