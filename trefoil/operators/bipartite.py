"""Butterfly (4-cycle) counts of bipartite graphs and triangle counts of one-mode projections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from trefoil.functions.measures import choose_three, choose_two
from trefoil.operators.edges import ENDPOINTS, both_directions, canonicalize_edges
from trefoil.operators.graph import CORNERS, Graph
from trefoil.operators.motifs import list_degree_ordered_wedges
from trefoil.operators.neighbors import group_identical_sets, find_common_items
from trefoil.runtime.aggregates import aggregate, repartition_for_collect, sum_by
from trefoil.runtime.joins import lookup_endpoints, many_to_many_join, skew_join
from trefoil.runtime.staging import frees_intermediates, materialize, stage


def butterflies_per_group(members: DataFrame) -> DataFrame:
    """Count the butterflies of each group, returning `(group_id, members, butterflies)`.

    A butterfly is a pair of members shared by two groups. Each is found from its highest-degree
    node, whether a group or a vertex (Wang et al. 2019), which avoids enumerating all pairs for
    a very large group or a member of many groups.
    """
    memberships = materialize(members.select("group_id", "vertex").dropna().distinct())
    group_sizes = stage(aggregate(memberships, ["group_id"], degree="count(*)"))
    vertex_degrees = stage(
        aggregate(memberships, ["vertex"], degree="count(*)").where("degree > 1")
    )
    arcs = stage(
        lookup_endpoints(
            lookup_endpoints(memberships, vertex_degrees, ["vertex"]),
            group_sizes,
            ["group_id"],
        )
    )

    def list_wedges(center: str, tip: str, tip_wins_tie: str) -> DataFrame:
        center_exprs = (f"{center} AS center", f"{center}_degree AS center_degree")
        return list_degree_ordered_wedges(
            arcs.select(*center_exprs, f"{tip} AS tip", f"{tip}_degree AS tip_degree"),
            tip_wins_tie,
        )

    def find_multi_wedge_pairs(wedges: DataFrame) -> DataFrame:
        return aggregate(wedges, ["top", "other"], routes="count(*)").where(
            "routes > 1"
        )

    group_anchored = find_multi_wedge_pairs(
        list_wedges("vertex", "group_id", "true")
    ).select(
        expr("explode(array(top, other)) AS group_id"),
        choose_two("routes").alias("butterflies"),
    )
    group_wedges = materialize(list_wedges("group_id", "vertex", "false"))
    vertex_anchored = skew_join(
        group_wedges, stage(find_multi_wedge_pairs(group_wedges)), ["top", "other"]
    )
    return sum_by(
        ["group_id"],
        group_sizes.frame.toDF("group_id", "members"),
        group_anchored,
        vertex_anchored.selectExpr("center AS group_id", "routes - 1 AS butterflies"),
    )


@frees_intermediates
def projected_triangles(
    rows: DataFrame, basket: str, item: str, large_basket: int = 128
) -> DataFrame:
    """Count `(vertices, edges, triangles)` in the basket co-occurrence graph of integer items.

    Only baskets of up to `large_basket` rows are expanded into edges. The cliques of larger
    baskets are counted in closed form. The threshold never changes the result.
    """
    contents = rows.select(basket, item).toDF("basket", "item").dropna()
    large_baskets = stage(
        contents.groupBy("basket").count().where(f"count > {large_basket}")
    )
    small_basket_rows = repartition_for_collect(
        skew_join(contents, large_baskets, ["basket"], "left_anti"), ["basket"]
    )
    item_sets = aggregate(
        small_basket_rows, ["basket"], items="sort_array(collect_set(item))"
    )
    small_baskets = materialize(item_sets.where("size(items) > 1").select("items"))
    connected_items = small_baskets.selectExpr("explode(items) AS item")
    edges = small_baskets.selectExpr(
        "items", "posexplode(items) AS (place, src)"
    ).selectExpr("src", "explode(slice(items, place + 2, size(items))) AS dst")

    clique_terms = []
    if large_baskets.rows:
        cliques = _Cliques(skew_join(contents, large_baskets, ["basket"], "left_semi"))
        edges = materialize(cliques.uncovered(edges.distinct()))
        connected_items = connected_items.union(cliques.classes.frame.select("item"))
        clique_terms = [*cliques.own_terms(), *cliques.mixed_terms(edges)]
    graph = Graph.from_edges(edges)
    vertices = connected_items.distinct().selectExpr("1 AS vertices")
    return sum_by(
        [], vertices, graph.edge_terms(), graph.triangle_terms(), *clique_terms
    )


class _Cliques:
    """The cliques of large baskets, compressed to edges between equivalence classes of items.

    Items in exactly the same large baskets form a class, identified by its smallest item. Each
    class is a clique and is fully connected to every class with which it shares a basket.
    """

    def __init__(self, contents: DataFrame) -> None:
        baskets = aggregate(contents, ["basket"], varied="min(item) < max(item)")
        multi_item_baskets = stage(baskets.where("varied"))
        contents = materialize(
            skew_join(contents.distinct(), multi_item_baskets, ["basket"], "left_semi")
        )
        signatures = contents.selectExpr("item AS owner", "basket AS item")
        self.classes = stage(group_identical_sets(signatures).toDF("item", "class"))
        self._sizes = stage(aggregate(self.classes.frame, ["class"], size="count(*)"))
        representatives = stage(
            skew_join(contents, self._sizes.select("class AS item"), ["item"])
        )
        class_pairs = many_to_many_join(
            representatives.select("basket", "item AS src"),
            representatives.select("basket", "item AS dst"),
            ["basket"],
        )
        self._links = stage(
            class_pairs.where("src < dst").select(*ENDPOINTS).distinct()
        )

    def uncovered(self, edges: DataFrame) -> DataFrame:
        """Return the edges whose endpoints do not share a large basket."""
        candidate_edges = lookup_endpoints(edges, self.classes, how="left").where(
            "NOT coalesce(src_class = dst_class, false)"
        )
        class_arcs = stage(
            both_directions(self._links.frame).toDF("src_class", "dst_class")
        )
        return skew_join(
            candidate_edges, class_arcs, ["src_class", "dst_class"], "left_anti"
        ).select(*ENDPOINTS)

    def own_terms(self) -> list[DataFrame]:
        """Count edges and triangles from large baskets alone, across one, two or three classes."""
        intra_class = self._sizes.frame.select(
            choose_two("size").alias("edges"),
            choose_three("size").cast("long").alias("triangles"),
        )
        two_in_src = choose_two("src_size") * col("dst_size")
        two_in_dst = choose_two("dst_size") * col("src_size")
        inter_class = lookup_endpoints(self._links.frame, self._sizes).select(
            expr("src_size * dst_size AS edges"),
            (two_in_src + two_in_dst).alias("triangles"),
        )
        triples = lookup_endpoints(
            Graph.from_edges(self._links.frame).triangles(), self._sizes, CORNERS
        )
        return [
            intra_class,
            inter_class,
            triples.selectExpr("low_size * mid_size * high_size AS triangles"),
        ]

    def mixed_terms(self, edges: DataFrame) -> list[DataFrame]:
        """Count the triangles that have exactly one or two sides among the uncovered `edges`."""
        class_pairs = lookup_endpoints(edges, self.classes).selectExpr(
            "src_class AS src", "dst_class AS dst"
        )
        pair_counts = stage(
            aggregate(canonicalize_edges(class_pairs), ENDPOINTS, edges="count(*)")
        )
        class_neighbors = stage(
            both_directions(self._links.frame).toDF("owner", "item")
        )
        apexes = skew_join(
            find_common_items(pair_counts.frame, class_neighbors),
            pair_counts,
            ENDPOINTS,
        )
        one_side_terms = lookup_endpoints(apexes, self._sizes, ["item"]).selectExpr(
            "edges * item_size AS triangles"
        )

        arcs_with_class = lookup_endpoints(
            both_directions(edges), self.classes, ["neighbor"]
        )
        neighbor_counts = stage(
            aggregate(arcs_with_class, ["neighbor_class", "vertex"], edges="count(*)")
        )
        wedges = find_common_items(
            self._links.frame,
            neighbor_counts.select("neighbor_class AS owner", "vertex AS item"),
        )
        for endpoint in ENDPOINTS:
            endpoint_counts = neighbor_counts.select(
                f"neighbor_class AS {endpoint}",
                "vertex AS item",
                f"edges AS {endpoint}_edges",
            )
            wedges = skew_join(wedges, endpoint_counts, [endpoint, "item"])
        return [
            one_side_terms,
            neighbor_counts.frame.select(choose_two("edges").alias("triangles")),
            wedges.selectExpr("src_edges * dst_edges AS triangles"),
        ]
