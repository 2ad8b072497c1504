"""Estimate graph statistics from samples and sketches.

All randomness comes from hashing a seed with the data, so results are independent of row order
and task retries, and duplicate rows do not increase an edge's sampling probability.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, floor, pmod

from trefoil.arguments import require_positive
from trefoil.functions.measures import (
    choose_two,
    seeded_hash,
    safe_divide,
    seeded_uniform,
)
from trefoil.operators.changes import added_links
from trefoil.operators.edges import (
    ENDPOINTS,
    both_directions,
    count_endpoints,
    simple_edges,
    canonicalize_edges,
)
from trefoil.operators.graph import Graph
from trefoil.operators.triangles import VERTICES, list_triangles
from trefoil.runtime.aggregates import aggregate, sum_by, top_n_per_group
from trefoil.runtime.joins import lookup_endpoints, skew_join
from trefoil.runtime.ordering import with_position
from trefoil.runtime.staging import materialize, stage

# HyperLogLog sketches with 2^15 registers have a standard error of about 0.6%.
_SKETCH_PRECISION = 15


def edge_sample_estimate(edges: DataFrame, one_in: int = 4, seed: int = 0) -> DataFrame:
    """Estimate the triangle count by sampling edges independently with probability 1/`one_in`.

    Unlike colour sampling, this cannot be biased by vertex numbering (Tsourakakis et al. 2009).
    """
    require_positive(one_in=one_in)
    graph = Graph.from_edges(
        canonicalize_edges(edges).where(seeded_uniform(seed, *ENDPOINTS) < 1 / one_in)
    )
    return sum_by([], graph.edge_terms(), graph.triangle_terms()).selectExpr(
        "edges AS kept_edges",
        "triangles AS kept_triangles",
        f"triangles * {one_in**3} AS estimate",
    )


def sample_triangles(edges: DataFrame, size: int = 2000, seed: int = 0) -> DataFrame:
    """Return a uniform sample of `size` distinct triangles, or all of them if there are fewer."""
    return (
        list_triangles(edges)
        .orderBy(seeded_hash(seed, *VERTICES), *VERTICES)
        .limit(size)
    )


def wedge_sample_clustering(
    edges: DataFrame, samples: int = 16_000, seed: int = 0
) -> DataFrame:
    """Estimate the fraction of closed wedges per power-of-two degree bin (Seshadhri et al. 2013).

    About `samples` wedges are sampled per bin regardless of graph size. With the default, an
    error of 0.02 corresponds to five standard deviations.
    """
    unique_edges = materialize(simple_edges(edges))
    centers = materialize(
        count_endpoints(unique_edges)
        .where("degree >= 2")
        .withColumn("min_degree", expr("shiftleft(1L, length(bin(degree)) - 1)"))
        .withColumn("wedges", choose_two("degree"))
    )
    bins = stage(
        aggregate(centers, ["min_degree"], vertices="count(*)", total="sum(wedges)")
    )
    sampled = stage(
        _sample_wedges(skew_join(centers, bins, ["min_degree"]), samples, seed)
    )

    neighbors = skew_join(
        both_directions(unique_edges), sampled.select("vertex"), ["vertex"], "semi"
    )
    indexed_neighbors = with_position(neighbors, ["vertex"], ["neighbor"])
    endpoints = skew_join(indexed_neighbors, sampled, ["vertex", "position"])
    endpoint_pairs = aggregate(
        endpoints,
        ["min_degree", "vertex", "draw"],
        src="min(neighbor)",
        dst="max(neighbor)",
    )
    wedges = stage(endpoint_pairs.select("min_degree", *ENDPOINTS))
    totals = sum_by(
        ["min_degree"],
        bins.frame,
        wedges.frame.selectExpr("min_degree", "1 AS drawn"),
        skew_join(unique_edges, wedges, ENDPOINTS).selectExpr(
            "min_degree", "1 AS closed"
        ),
    )
    closed_share = safe_divide("closed", "drawn").alias("closed_share")
    return totals.select(
        "min_degree", "vertices", col("total").alias("wedges"), closed_share
    )


def approx_graph_size(events: DataFrame) -> DataFrame:
    """Return approximate daily and cumulative distinct counts of added vertices and edges."""
    endpoints = added_links(events).selectExpr(
        "date(event_time) AS event_date",
        "explode(array(src, dst)) AS vertex",
        "xxhash64(src, dst) AS edge",
    )
    daily = aggregate(
        endpoints,
        ["event_date"],
        vertex_sketch=f"hll_sketch_agg(vertex, {_SKETCH_PRECISION})",
        edge_sketch=f"hll_sketch_agg(edge, {_SKETCH_PRECISION})",
    )
    # The window is unpartitioned, but its input has only one row per calendar day.
    cumulative_window = "OVER (ORDER BY event_date)"
    return daily.selectExpr(
        "event_date",
        "hll_sketch_estimate(vertex_sketch) AS vertices",
        "hll_sketch_estimate(edge_sketch) AS edges",
        f"hll_sketch_estimate(hll_union_agg(vertex_sketch) {cumulative_window}) AS vertices_so_far",
        f"hll_sketch_estimate(hll_union_agg(edge_sketch) {cumulative_window}) AS edges_so_far",
    )


def approx_edge_overlap(
    edges: DataFrame, sketch_size: int = 128, seed: int = 0
) -> DataFrame:
    """Estimate each edge's neighbourhood Jaccard `similarity` and triangle count using MinHash.

    Each vertex keeps its `sketch_size` lowest neighbour hashes (Broder 1997). The estimate is
    exact if neither endpoint has more neighbours than that, and otherwise has a standard error
    under 0.5 / sqrt(sketch_size). Only the lower-degree endpoint's sketch is shuffled per edge.
    """

    def build_hashes_sql(neighbors: str) -> str:
        return f"transform({neighbors}, neighbor -> xxhash64({seed}L, neighbor))"

    graph = Graph.from_edges(edges)
    sketches = stage(_build_neighbor_sketches(graph, sketch_size, seed))
    edge_sketches = sketches.frame.selectExpr(
        "vertex", "degree", "sketch", "explode(highs) AS high"
    )
    sketch_lookup = sketches.select("vertex", "degree", "sketch")
    joined = lookup_endpoints(
        edge_sketches, sketch_lookup, ["high"], hot=graph.hubs
    ).selectExpr(
        "*",
        "least(vertex, high) AS src",
        "greatest(vertex, high) AS dst",
        "degree + high_degree AS degree_sum",
        "array_intersect(sketch, high_sketch) AS shared",
    )
    union_hashes = build_hashes_sql("array_union(sketch, high_sketch)")
    union_sketch = f"slice(sort_array({union_hashes}), 1, {sketch_size})"
    similarity = f"""CASE
        WHEN size(shared) = 0 OR greatest(degree, high_degree) <= {sketch_size}
        THEN size(shared) / (degree_sum - size(shared))
        ELSE size(array_intersect({build_hashes_sql("shared")}, {union_sketch})) / {sketch_size}
    END AS similarity"""
    estimate = "degree_sum * similarity / (1 + similarity) AS support_estimate"
    return joined.selectExpr(*ENDPOINTS, "degree_sum", similarity).selectExpr(
        "*", estimate
    )


def _build_neighbor_sketches(graph: Graph, size: int, seed: int) -> DataFrame:
    """Return `(vertex, degree, highs, sketch)`.

    Sketches store neighbour ids, which compress better than hashes.
    """
    adjacency = graph.lists.frame.withColumnRenamed("low", "vertex")
    reversed_edges = adjacency.selectExpr(
        "vertex AS neighbor", "explode(highs) AS vertex"
    )
    min_hash_edges = top_n_per_group(
        reversed_edges, ["vertex"], [seeded_hash(seed, "neighbor")], size
    )
    low_neighbors = aggregate(min_hash_edges, ["vertex"], lows="collect_list(neighbor)")
    candidates = "concat(coalesce(lows, array()), coalesce(highs, array()))"
    by_hash = f"sort_array(transform({candidates}, id -> struct(xxhash64({seed}L, id) AS hash, id)))"
    sketch = (
        f"if(degree <= {size}, {candidates}, slice({by_hash}, 1, {size}).id) AS sketch"
    )
    joined = (
        graph.degrees()
        .join(low_neighbors, "vertex", "left")
        .join(adjacency, "vertex", "left")
    )
    return joined.selectExpr("vertex", "degree", "highs", sketch)


def _sample_wedges(centers: DataFrame, samples: int, seed: int) -> DataFrame:
    """Return two rows per sampled wedge: each endpoint's position among the centre's neighbours."""
    # Stochastic rounding keeps each centre's expected sample count unbiased.
    quota = floor(expr(f"wedges / total * {samples}") + seeded_uniform(seed, "vertex"))
    sampled_centers = centers.withColumn("quota", quota).where("quota > 0")
    draws = sampled_centers.selectExpr("*", "explode(sequence(1L, quota)) AS draw")
    first_index = pmod(seeded_hash(seed, "vertex", "draw", "1"), "degree")
    offset = pmod(seeded_hash(seed, "vertex", "draw", "2"), expr("degree - 1")) + 1
    positions = array(first_index + 1, pmod(first_index + offset, "degree") + 1)
    return draws.select(
        "min_degree", "vertex", "draw", explode(positions).alias("position")
    )
