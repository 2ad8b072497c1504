"""Neighbourhood overlap and shared group membership for vertex pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trefoil.functions.measures import safe_divide
from trefoil.operators.edges import (
    ENDPOINTS,
    both_directions,
    count_endpoints,
    simple_edges,
    canonicalize_edges,
)
from trefoil.operators.graph import Graph
from trefoil.operators.triangles import count_vertex_triangles
from trefoil.runtime.aggregates import aggregate, union_by_name, sum_by
from trefoil.runtime.joins import lookup_endpoints, many_to_many_join, skew_join
from trefoil.runtime.ordering import with_position
from trefoil.runtime.staging import Staged, frees_intermediates, materialize, stage

# Columns for the endpoint whose set is scanned and the endpoint whose set is probed for matches.
_ROLES = ("walked", "probed")
_ORDERED_ENDS = ("least(walked, probed) AS src", "greatest(walked, probed) AS dst")

# Compare sets in chunks of this size to avoid collecting a large set into a single row.
_CHUNK_ITEMS = 256


def group_identical_sets(sets: DataFrame) -> DataFrame:
    """Return `(owner, class)`, where `class` is the lowest owner with an identical item set.

    `sets` must contain distinct `(owner, item)` rows. Each chunk of a sorted set is replaced by an
    ID: the lowest owner with the same chunk at the same position. This is repeated on the chunk IDs
    until each set is reduced to a single ID.
    """
    rows = with_position(sets, ["owner"], ["item"]).selectExpr(
        "owner", "position_total AS size", "position - 1 AS place", "item"
    )
    chunk_keys = ["size", "chunk", "items"]
    while True:
        chunked = rows.withColumn("chunk", expr(f"place div {_CHUNK_ITEMS}"))
        items_sql = "sort_array(collect_list(struct(place, item))).item"
        chunks = stage(
            aggregate(chunked, ["owner", "size", "chunk"], items=items_sql),
            last="max(chunk)",
        )
        chunk_ids = stage(aggregate(chunks.frame, chunk_keys, item="min(owner)"))
        rows = skew_join(chunks.frame, chunk_ids, chunk_keys).withColumnRenamed(
            "chunk", "place"
        )
        if not chunks.totals["last"]:
            return rows.selectExpr("owner", "item AS class")


def find_common_items(
    pairs: DataFrame, sets: Staged, sizes: Staged | None = None
) -> DataFrame:
    """Return `(src, dst, item)` for each item in the intersection of a pair's two sets.

    `pairs` must be distinct, and `sets` must contain distinct `(owner, item)` rows. `sizes` can
    supply precomputed `(owner, size)` rows. Only the smaller set of each pair is scanned, so a hub
    at one endpoint adds no cost.
    """
    sizes = sizes or stage(aggregate(sets.frame, ["owner"], size="count(*)"))
    oriented = stage(
        orient_by_smaller_endpoint(
            lookup_endpoints(pairs.select(*ENDPOINTS), sizes), "size"
        ).select(*_ROLES)
    )
    candidates = many_to_many_join(
        oriented, sets.select("owner AS walked", "item"), ["walked"]
    )
    matches = skew_join(
        candidates, sets.select("owner AS probed", "item"), ["probed", "item"]
    )
    return matches.selectExpr(*_ORDERED_ENDS, "item")


@frees_intermediates
def pair_structure(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute neighbourhood metrics for each row of `pairs` with two distinct endpoints.

    Orders the endpoints so that `src < dst`, and adds `src_degree`, `dst_degree`, `adjacent`,
    `common_neighbors`, `jaccard` and `adamic_adar`. Metrics are computed once per distinct pair by
    scanning the neighbours of the lower-degree endpoint.
    """
    unique_edges = stage(simple_edges(edges))
    degrees = stage(count_endpoints(unique_edges.frame))
    pair_degrees = lookup_endpoints(simple_edges(pairs), degrees, how="left").fillna(0)
    oriented = stage(orient_by_smaller_endpoint(pair_degrees, "degree"))

    arcs = unique_edges.repeat(2, both_directions).select(
        "vertex AS walked", "neighbor AS item"
    )
    neighbors = many_to_many_join(oriented.select(*_ROLES), arcs, ["walked"])
    # If the neighbour is the other endpoint, the pair is adjacent, so look up the pair's own edge.
    candidates = neighbors.selectExpr(
        "*", "probed AS src", "if(item = probed, walked, item) AS dst"
    )
    matches = skew_join(canonicalize_edges(candidates), unique_edges, ENDPOINTS).drop(
        *ENDPOINTS
    )
    score_terms = lookup_endpoints(matches, degrees, ["item"]).selectExpr(
        *_ORDERED_ENDS,
        "int(item = probed) AS links",
        "int(item != probed) AS common_neighbors",
        "if(item = probed, 0D, 1 / ln(item_degree)) AS adamic_adar",
    )
    metrics = sum_by(ENDPOINTS, score_terms, oriented.frame.drop(*_ROLES)).withColumns(
        {
            "adjacent": expr("links > 0"),
            "jaccard": safe_divide(
                "common_neighbors", "src_degree + dst_degree - common_neighbors"
            ),
        }
    )
    return skew_join(canonicalize_edges(pairs), stage(metrics.drop("links")), ENDPOINTS)


def score_pairs(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return common-neighbour scores per `pair_id`, with nulls for equal or missing endpoints."""
    scored = pair_structure(edges, pairs.select("pair_id", *ENDPOINTS))
    invalid_pairs = pairs.where("NOT coalesce(src != dst, false)").select("pair_id")
    scores = scored.select(
        "pair_id", "adjacent", "common_neighbors", "jaccard", "adamic_adar"
    )
    return union_by_name(scores, invalid_pairs)


@frees_intermediates
def group_cohesion(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Count each group's members, internal edges and triangles from `(group_id, vertex)` rows."""
    vertex_groups = members.selectExpr("vertex AS owner", "group_id AS item")
    memberships = stage(vertex_groups.dropna().distinct())
    internal_edges = find_common_items(
        simple_edges(edges), memberships
    ).withColumnRenamed("item", "group_id")
    graph = Graph.from_edges(materialize(internal_edges), ["group_id"])
    totals = sum_by(
        ["group_id"],
        memberships.frame.selectExpr("item AS group_id", "1 AS members"),
        count_vertex_triangles(graph).selectExpr(
            "group_id",
            "degree",
            "triangles",
            "int(triangles > 0) AS members_in_triangles",
        ),
    )
    return totals.selectExpr(
        "group_id",
        "members",
        "degree div 2 AS edges",
        "triangles div 3 AS triangles",
        "members_in_triangles",
    )


def orient_by_smaller_endpoint(pairs: DataFrame, metric: str) -> DataFrame:
    """Add the endpoint with the smaller `metric` as `walked` and the other as `probed`."""
    src_is_smaller = f"src_{metric} <= dst_{metric}"
    return pairs.selectExpr(
        "*",
        f"if({src_is_smaller}, src, dst) AS walked",
        f"if({src_is_smaller}, dst, src) AS probed",
    )
