"""Link prediction: suggest the missing edges that would close the most triangles.

Generating all pairs of a hub's neighbours is quadratic, so candidates come from three sources
that together contain every vertex's exact top suggestions:

* Pairs that share a non-hub neighbour, whose degree is bounded.
* Pairs that share only hubs. All vertices adjacent to the same hub set tie on that set, and ties
  are broken by lowest id, so a vertex needs only the first few members of each of its hub sets.
* Pairs with a vertex that has too many hubs to enumerate their subsets. Vertices with identical
  hub sets form an equivalence class. Classes are compared by prefix filtering (Chaudhuri, Ganti
  and Kaushik 2006), and a vertex needs only the first few members of the most similar classes.

The number of candidates a vertex gets through hubs is therefore independent of the hubs' degrees.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr

from trefoil.arguments import require_positive
from trefoil.operators.edges import (
    ENDPOINTS,
    both_directions,
    simple_edges,
    stage_degrees,
    canonicalize_edges,
)
from trefoil.operators.neighbors import group_identical_sets, find_common_items
from trefoil.runtime.aggregates import (
    aggregate,
    repartition_for_collect,
    union_by_name,
    sum_by,
    top_n_per_group,
)
from trefoil.runtime.joins import (
    NO_HOT_KEYS,
    HotKeys,
    lookup_endpoints,
    fits_broadcast,
    many_to_many_join,
    skew_join,
)
from trefoil.runtime.ordering import with_position
from trefoil.runtime.staging import Staged, frees_intermediates, materialize, stage

# Longer position ranges are split into chunks of this size to spread them across tasks.
_PLACES_PER_ROW = 4096

# Hub sets up to this size are attached to each candidate pair as an array column.
_CARRIED_HUBS = 8


@frees_intermediates
def suggest_closing_edges(
    edges: DataFrame,
    count: int = 5,
    min_common: int = 3,
    hub_degree: int = 256,
    max_listed_hubs: int = 8,
) -> DataFrame:
    """Find each vertex's top `count` non-neighbours with at least `min_common` common neighbours.

    Returns `(vertex, place, suggested, common_neighbors)`. `hub_degree` and `max_listed_hubs`
    only move work between the candidate sources; they never change the result.
    """
    require_positive(count=count, min_common=min_common)
    unique_edges = materialize(simple_edges(edges))
    degrees, hot_keys = stage_degrees(unique_edges)
    hubs = stage(degrees.frame.where(f"degree > {hub_degree}"))
    arcs = lookup_endpoints(
        both_directions(unique_edges), hubs, ["neighbor"], "left", hot=hot_keys
    )
    arcs = lookup_endpoints(
        arcs, degrees.where(f"degree >= {min_common}"), ["vertex"], hot=hot_keys
    )
    to_hubs = stage(arcs.where("neighbor_degree IS NOT NULL"))
    hub_counts = stage(
        aggregate(to_hubs.frame, ["vertex"], hubs="count(*)"), most="max(hubs)"
    )
    max_hub_count = hub_counts.totals["most"] or 0

    to_non_hubs = arcs.where("neighbor_degree IS NULL")
    to_non_hubs = lookup_endpoints(
        to_non_hubs, hub_counts, ["vertex"], "left", hot=hot_keys
    ).fillna(0)
    sources = [_count_common_non_hub_neighbors(to_non_hubs, min_common, hub_degree)]
    eligible_arcs = lookup_endpoints(
        to_hubs.frame, hub_counts.where(f"hubs >= {min_common}"), ["vertex"]
    )
    if max_hub_count > max_listed_hubs:
        eligible_arcs = materialize(eligible_arcs)
    if max_hub_count >= min_common:
        small_set_arcs = eligible_arcs.where(f"vertex_hubs <= {max_listed_hubs}")
        sources.append(
            _generate_hub_subset_candidates(small_set_arcs, count, min_common)
        )
    if max_hub_count > max_listed_hubs:
        sources.append(
            _first_of_closest_classes(eligible_arcs, count, min_common, max_listed_hubs)
        )

    hub_edges = to_hubs.frame.selectExpr(
        "vertex AS src", "neighbor AS dst", "1 AS links"
    )
    non_edges = sum_by(ENDPOINTS, *sources, canonicalize_edges(hub_edges)).where(
        "links = 0"
    )
    scored = _with_common_hubs(non_edges.drop("links"), to_hubs, hub_counts, min_common)
    candidates = both_directions(scored.where(f"common >= {min_common}"))
    suggestions = top_n_per_group(
        candidates, ["vertex"], [desc("common"), "neighbor"], count
    )
    return suggestions.selectExpr(
        "vertex", "place", "neighbor AS suggested", "common AS common_neighbors"
    )


def _with_common_hubs(
    pairs: DataFrame, to_hubs: Staged, hub_counts: Staged, min_common: int
) -> DataFrame:
    """Add each pair's shared hub count to `common`; pairs below `min_common` may be dropped.

    Small hub sets are attached to the pair as arrays and intersected within the row. Only pairs
    with a larger set need a join on individual hubs.
    """
    small_set_arcs = lookup_endpoints(
        to_hubs.frame, hub_counts.where(f"hubs <= {_CARRIED_HUBS}"), ["vertex"]
    )
    hub_arrays = aggregate(
        small_set_arcs, ["vertex"], hubs="count(*)", ids="collect_list(neighbor)"
    )
    hub_lookup = stage(
        union_by_name(hub_arrays, hub_counts.frame.where(f"hubs > {_CARRIED_HUBS}"))
    )
    hot_keys = NO_HOT_KEYS
    if not fits_broadcast(hub_lookup):
        staged = stage(pairs)
        pairs = staged.frame
        hot_keys = HotKeys.detect(staged.repeat(2, both_directions), ["vertex"])

    upper_bound_sql = "least(coalesce(src_hubs, 0), coalesce(dst_hubs, 0))"
    partial_scores = lookup_endpoints(
        pairs, hub_lookup, how="left", hot=hot_keys
    ).selectExpr(
        *ENDPOINTS,
        "common + coalesce(array_size(array_intersect(src_ids, dst_ids)), 0) AS common",
        f"if(src_ids IS NULL OR dst_ids IS NULL, {upper_bound_sql}, 0) AS unchecked",
    )
    candidates = stage(
        partial_scores.where(f"common + unchecked >= {min_common}"),
        pending="count_if(unchecked > 0)",
    )
    resolved = candidates.frame.where("unchecked = 0").drop("unchecked")
    if not candidates.totals["pending"]:
        return resolved
    pending = candidates.frame.where("unchecked > 0").drop("unchecked")
    # Materialize only if one write and two reads of these pairs cost less than the scan saved.
    if 3 * candidates.totals["pending"] < candidates.rows:
        pending = materialize(pending)
    hub_sets = to_hubs.select("vertex AS owner", "neighbor AS item")
    common_hubs = find_common_items(
        pending, hub_sets, hub_counts.select("vertex", "hubs AS size")
    )
    return resolved.unionByName(
        sum_by(ENDPOINTS, pending, common_hubs.selectExpr(*ENDPOINTS, "1 AS common"))
    )


def _count_common_non_hub_neighbors(
    arcs: DataFrame, min_common: int, hub_degree: int
) -> DataFrame:
    """Return partial counts `(src, dst, common, links)` of each pair's common non-hub neighbours.

    Most pairs cannot reach `min_common` even if all hubs of one endpoint are shared. A non-hub
    vertex has few enough candidates to sort in an array, which prunes those pairs before they are
    shuffled, along with its own non-hub neighbours. If it has enough hubs to get candidates from
    another source, those neighbours are also emitted, as `links`. A hub's pairs are not pruned.
    """
    # Assign each pair to the endpoint with fewer hubs to maximise pruning. Hubs sort last, so a
    # hub is assigned only its pairs with other hubs.
    adjacency_lists = aggregate(
        repartition_for_collect(
            arcs.selectExpr("*", f"vertex_degree > {hub_degree} AS is_hub"),
            ["neighbor"],
        ),
        ["neighbor"],
        members="sort_array(collect_list(struct(is_hub, vertex_hubs, vertex)))",
    )
    wedge_lists = (
        materialize(adjacency_lists)
        .selectExpr("*", "members.vertex AS roster")
        .selectExpr("neighbor", "roster", "posexplode(members) AS (place, member)")
        .selectExpr(
            "neighbor", "member.*", "slice(roster, place + 2, size(roster)) AS partners"
        )
    )
    unpruned_pairs = wedge_lists.where(
        f"is_hub OR vertex_hubs >= {min_common}"
    ).selectExpr(
        "vertex AS src",
        "explode(if(is_hub, partners, array(neighbor))) AS dst",
        "int(is_hub) AS common",
        "int(NOT is_hub) AS links",
    )
    candidate_lists = aggregate(
        repartition_for_collect(wedge_lists.where("NOT is_hub"), ["vertex"]),
        ["vertex", "vertex_hubs"],
        met="sort_array(flatten(collect_list(partners)))",
        linked="collect_list(neighbor)",
    ).selectExpr("*", f"int(greatest({min_common} - vertex_hubs, 1)) AS needed")
    # In a run of equal candidates, the entry that reaches `needed` also counts the earlier ones.
    frequent_pairs = (
        candidate_lists.selectExpr("*", "posexplode(met) AS (place, dst)")
        .where("get(met, place - needed + 1) = dst AND NOT array_contains(linked, dst)")
        .selectExpr(
            "vertex AS src",
            "dst",
            "if(get(met, place - needed) = dst, 1, needed) AS common",
        )
    )
    return canonicalize_edges(union_by_name(frequent_pairs, unpruned_pairs))


def _generate_hub_subset_candidates(
    to_hubs: DataFrame, count: int, min_common: int
) -> DataFrame:
    """For each subset of a vertex's hubs, pair the vertex with the lowest ids that share it."""
    hub_sets = aggregate(
        to_hubs, ["vertex", "vertex_degree"], hubs="sort_array(collect_list(neighbor))"
    )
    subsets = (
        hub_sets.selectExpr(
            "*", "explode(sequence(1, shiftleft(1, size(hubs)) - 1)) AS mask"
        )
        .where(f"bit_count(mask) >= {min_common}")
        .selectExpr(
            "filter(hubs, (hub, bit) -> getbit(mask, bit) = 1) AS queue",
            "vertex",
            _search_depth_sql(count),
        )
    )
    ranked_members = stage(with_position(subsets, ["queue"], ["vertex"]))
    requests = ranked_members.frame.selectExpr(
        "queue", "vertex", "least(depth, position_total) AS depth"
    )
    return _pair_with_top_candidates(requests, ranked_members)


def _first_of_closest_classes(
    to_hubs: DataFrame, count: int, min_common: int, max_listed_hubs: int
) -> DataFrame:
    """Pair each vertex with the vertices that share the most hubs with it.

    Covers only pairs in which at least one endpoint has more than `max_listed_hubs` hubs.
    """
    classes = group_identical_sets(
        to_hubs.selectExpr("vertex AS owner", "neighbor AS item")
    )
    members = to_hubs.selectExpr("vertex", _search_depth_sql(count)).distinct()
    members = materialize(members.join(classes.toDF("vertex", "queue"), "vertex"))
    ranked_members = stage(with_position(members, ["queue"], ["vertex"]))
    class_stats = stage(
        aggregate(members, ["queue"], depth="max(depth)", size="count(*)")
    )

    representative_arcs = stage(
        skew_join(
            to_hubs, class_stats.select("queue AS vertex"), ["vertex"], "left_semi"
        )
    )
    overlaps = materialize(
        _find_class_overlaps(representative_arcs, min_common, max_listed_hubs)
    )
    ranked_overlaps = with_position(overlaps, ["vertex"], [desc("common"), "neighbor"])
    # A class id is its lowest member id, so each higher-ranked class takes at least one position.
    class_requests = (
        lookup_endpoints(ranked_overlaps, class_stats, ["vertex", "neighbor"])
        .where("position <= vertex_depth")
        .selectExpr(
            "vertex AS asking",
            "common",
            "neighbor AS queue",
            "least(vertex_depth - position + 1, neighbor_size) AS depth",
        )
    )
    candidates = _join_top_candidates(class_requests, ranked_members).selectExpr(
        "asking AS queue", "common", "leader AS vertex"
    )
    ranked_candidates = with_position(
        materialize(candidates), ["queue"], [desc("common"), "vertex"]
    )
    return _pair_with_top_candidates(members, stage(ranked_candidates))


def _find_class_overlaps(
    to_hubs: Staged, min_common: int, max_listed_hubs: int
) -> DataFrame:
    """Return `(vertex, neighbor, common)` for class pairs sharing at least `min_common` hubs.

    At least one class in each pair has more than `max_listed_hubs` hubs. Prefix filtering is safe
    because such a pair must share a hub outside both sides' `min_common - 1` highest-degree hubs.
    """
    is_large_set = f"vertex_hubs > {max_listed_hubs}"
    join_keys = ["vertex", "neighbor"]
    degree_order = [desc("neighbor_degree"), "neighbor"]
    top_hubs = top_n_per_group(to_hubs.frame, ["vertex"], degree_order, min_common - 1)
    prefixes = stage(
        to_hubs.frame.join(top_hubs.select(*join_keys), join_keys, "left_anti")
    )
    large_set_prefixes = prefixes.where(is_large_set).select(
        "neighbor", "vertex AS src"
    )
    pairs = many_to_many_join(
        large_set_prefixes, prefixes.select("neighbor", "vertex AS dst"), ["neighbor"]
    )

    hub_sets = to_hubs.select("vertex AS owner", "neighbor AS item")
    overlap_counts = aggregate(
        find_common_items(simple_edges(pairs), hub_sets), ENDPOINTS, common="count(*)"
    )
    self_overlaps = aggregate(
        to_hubs.frame.where(is_large_set), ["vertex"], common="count(*)"
    )
    cross_overlaps = both_directions(overlap_counts.where(f"common >= {min_common}"))
    return cross_overlaps.unionByName(
        self_overlaps.withColumn("neighbor", col("vertex"))
    )


def _search_depth_sql(count: int) -> str:
    """Return SQL for how many candidates to fetch; the vertex and its neighbours may rank first."""
    return f"{count} + 1 + vertex_degree AS depth"


def _pair_with_top_candidates(
    requests: DataFrame, ranked_candidates: Staged
) -> DataFrame:
    return canonicalize_edges(
        _join_top_candidates(requests, ranked_candidates).selectExpr(
            "vertex AS src", "leader AS dst"
        )
    )


def _join_top_candidates(requests: DataFrame, ranked_candidates: Staged) -> DataFrame:
    """Join each row to the top `depth` vertices of its `queue`, returned as `leader`."""
    chunks = requests.selectExpr(
        "*", f"explode(sequence(1L, depth, {_PLACES_PER_ROW}L)) AS start"
    )
    positions_sql = f"sequence(start, least(start + {_PLACES_PER_ROW - 1}, depth))"
    requested_positions = repartition_for_collect(chunks, chunks.columns).withColumn(
        "position", explode(expr(positions_sql))
    )
    candidate_lookup = ranked_candidates.select("queue", "position", "vertex AS leader")
    return skew_join(requested_positions, candidate_lookup, ["queue", "position"])
