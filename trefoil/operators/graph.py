"""Degree-ordered graph representation used by all triangle operators.

Each edge is stored once, in the adjacency list of its lower-degree endpoint. A hub therefore has
a short list regardless of its degree: with m input rows no list is longer than
max(UNRANKED_DEGREE, sqrt(2m)). Each triangle is found once, by intersecting the lists of its two
lowest-ranked vertices (Chiba and Nishizeki 1985; Suri and Vassilvitskii 2011).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size

from trefoil.arguments import require_edges
from trefoil.operators.edges import (
    ENDPOINTS,
    count_endpoints,
    simple_edges,
    canonicalize_edges,
)
from trefoil.runtime.aggregates import aggregate, repartition_for_collect, sum_by
from trefoil.runtime.blocks import num_blocks_for_rows
from trefoil.runtime.joins import (
    BLOCK,
    NO_HOT_KEYS,
    HotKeys,
    lookup_endpoints,
    block_id_sql,
    repartition_by_block,
    fits_broadcast,
    join_on,
    skew_join,
    stage_with_hot_keys,
)
from trefoil.runtime.settings import BROADCAST_BYTES
from trefoil.runtime.staging import Staged, stage

# Vertices in at most this many rows share the lowest rank, which keeps the rank table small.
UNRANKED_DEGREE = 64

# Column names for a triangle's vertices in rank order, and for its edge values.
CORNERS = ("low", "mid", "high")
SIDES = ("low_mid", "low_high", "mid_high")

# Up to this length, scanning a list is faster than hashing it.
_MAX_SHORT_LIST_SIZE = 64
_IS_LONG_LIST_SQL = f"size(highs) > {_MAX_SHORT_LIST_SIZE}"

EDGE_COUNT_SQL = "coalesce(sum(size(highs)), 0)"


@dataclass(frozen=True)
class Graph:
    """Staged adjacency lists `(*by, low, highs[, payloads])`, each sorted by ascending rank."""

    lists: Staged
    by: tuple[str, ...]
    hubs: HotKeys

    @classmethod
    def from_edges(
        cls, edges: DataFrame, by: Sequence[str] = (), value: str | None = None
    ) -> "Graph":
        """Build a graph from raw edges. The input is scanned twice.

        `value` is a SQL aggregate over each edge's rows, such as `count(*)`, and must not reference
        the endpoints. Its result is stored as the edge value, returned by `edges` and `triangles`.
        """
        require_edges(edges)
        valid_edges = edges.where("src != dst")
        ranking = VertexRanking(valid_edges, by)
        if ranking.takes_repeats:
            oriented = ranking.gather_at_low_end(valid_edges)
            if value:
                oriented = aggregate(
                    oriented, ["low", "high", "rank", *by], value=value
                )
        elif value:
            merged = aggregate(
                canonicalize_edges(valid_edges), [*ENDPOINTS, *by], value=value
            )
            oriented = ranking.gather_at_low_end(merged)
        else:
            oriented = ranking.gather_at_low_end(simple_edges(valid_edges, by))
        return cls(
            _stage_adjacency_lists(oriented, by, with_values=bool(value)),
            tuple(by),
            ranking.hubs,
        )

    @classmethod
    def from_simple_edges(
        cls, edges: DataFrame, value: str, by: Sequence[str] = ()
    ) -> "Graph":
        """Build a graph from deduplicated edges; `value` names the edge value column."""
        ranking = VertexRanking(edges, by)
        oriented = ranking.gather_at_low_end(edges.withColumn("value", col(value)))
        return cls(
            _stage_adjacency_lists(oriented, by, with_values=True),
            tuple(by),
            ranking.hubs,
        )

    def labelled(self, labels: Staged) -> "Graph":
        """Join `(*by, vertex, label)` onto the adjacency lists as `low_label`, null if unmatched.

        `triangles` then includes `low_label` and `mid_label` without an extra shuffle.
        """
        adj_lists = lookup_endpoints(
            self.lists.frame, labels, ["low"], "left", self.by, NO_HOT_KEYS
        )
        return replace(self, lists=stage(adj_lists, edges=EDGE_COUNT_SQL))

    def edges(self) -> DataFrame:
        """Return one row per edge: `(*by, src, dst[, value])` with `src < dst`."""
        value_exprs = ["payloads[place] AS value"] if self._has_values else []
        exploded = self.lists.frame.selectExpr(
            "*", "posexplode(highs) AS (place, high)"
        )
        return exploded.selectExpr(
            *self.by,
            "least(low, high) AS src",
            "greatest(low, high) AS dst",
            *value_exprs,
        )

    def edge_terms(self) -> DataFrame:
        """Return partial counts `(*by, edges)` that sum to the number of edges."""
        return self.lists.frame.selectExpr(*self.by, "size(highs) AS edges")

    def triangle_terms(self) -> DataFrame:
        """Return partial counts `(*by, triangles)` that sum to the number of triangles."""
        return self.triangles().selectExpr(*self.by, "1 AS triangles")

    def degree_terms(self) -> DataFrame:
        """Return partial counts `(*by, vertex, degree)` that sum to each vertex's degree."""
        vertices_expr = "posexplode(concat(array(low), highs)) AS (place, vertex)"
        return self.lists.frame.selectExpr(
            *self.by, "size(highs) AS length", vertices_expr
        ).selectExpr(*self.by, "vertex", "if(place = 0, length, 1) AS degree")

    def degrees(self) -> DataFrame:
        """Return `(*by, vertex, degree)` for each vertex with at least one edge."""
        return sum_by([*self.by, "vertex"], self.degree_terms())

    def triangles(self) -> DataFrame:
        """Return one row per triangle: `by`, `CORNERS` and, if the edges have values, `SIDES`."""
        triangles = _explode_closing_vertices(self._list_pairs(), "high")
        label_cols = (
            ["low_label", "mid_label"]
            if "low_label" in self.lists.frame.columns
            else []
        )
        if not self._has_values:
            return triangles.select(*self.by, *CORNERS, *label_cols)
        return triangles.selectExpr(
            *self.by,
            *CORNERS,
            *label_cols,
            "low_mid",
            f"rest_payloads[if({_IS_LONG_LIST_SQL}, array_position(rest, high) - 1, offer)] AS low_high",
            "payloads[array_position(highs, high) - 1] AS mid_high",
        )

    def fans(self) -> DataFrame:
        """Return triangles grouped by their lowest-ranked edge: `(*by, low, mid, closers)`.

        `closers` lists the third vertex of each triangle, in rank order.
        """
        # With a plain projection, predicate pushdown would make Spark intersect the lists twice.
        closers_expr = "explode(array(array_intersect(rest, highs))) AS closers"
        fans = self._list_pairs().selectExpr(*self.by, "low", "mid", closers_expr)
        return fans.where("size(closers) > 0")

    def four_cliques(self, fans: DataFrame | None = None) -> DataFrame:
        """Return one row per 4-clique: `by`, `CORNERS` and the highest-ranked vertex, `top`.

        `top` is a closing vertex in two fans of `low`, so only fans are shuffled, and few of them
        are keyed by a hub. Pass `fans` if they are already materialized to avoid recomputing them.
        """
        num_blocks = num_blocks_for_rows(
            self.lists.frame.sparkSession, self.lists.totals["edges"]
        )
        fans = self.fans() if fans is None else fans
        # Apply the join's inferred filters up front so that both sides reuse one shuffle.
        non_null_fans = fans.where(
            "low IS NOT NULL AND mid IS NOT NULL AND closers IS NOT NULL"
        )
        fans = repartition_by_block(
            non_null_fans.where("size(closers) > 0"), [*self.by, "low"], num_blocks
        )
        # Both sides must also read the same columns, so reference `mid` to prevent column pruning.
        probes = _explode_with_tail(fans, "closers", "high").where("high != mid")
        probes = probes.select(*self.by, BLOCK, *CORNERS, "rest")
        high_fans = fans.withColumnsRenamed({"mid": "high", "closers": "highs"}).hint(
            "merge"
        )
        list_pairs = join_on(probes, high_fans, ["low", "high", BLOCK], by=self.by)
        return _explode_closing_vertices(list_pairs, "top").select(
            *self.by, *CORNERS, "top"
        )

    def hot_corners(self, lookup_table: Staged) -> HotKeys:
        """Return the hot keys to salt when joining each triangle's vertices to `lookup_table`.

        A vertex with few edges can belong to many triangles, so `hubs` does not capture this skew.
        """
        if fits_broadcast(lookup_table):
            return HotKeys()
        key_cols = [*self.by, "vertex"]
        vertices = self.triangles().selectExpr(
            *self.by, "explode(array(low, mid, high)) AS vertex"
        )
        return HotKeys.from_loads(
            aggregate(vertices, key_cols, triangles="count(*)"), "triangles"
        )

    @property
    def _has_values(self) -> bool:
        return "payloads" in self.lists.frame.columns

    def _list_pairs(self) -> DataFrame:
        """For each edge, join the tail (`rest`) of `low`'s adjacency list to `mid`'s list."""
        mid_lists = self.lists.frame.withColumnsRenamed(
            {"low": "mid", "low_label": "mid_label"}
        )
        num_blocks = self._blocks_for_long_lists()
        if not num_blocks:
            probes = self._probes(self.lists.frame)
            lookup_table = replace(self.lists, frame=mid_lists)
            return skew_join(probes, lookup_table, ["mid"], by=self.by, hot=self.hubs)
        join_keys = [*self.by, "mid"]
        probes = self._probes(self._copies(num_blocks)).where(
            f"{block_id_sql(join_keys, num_blocks)} = {BLOCK}"
        )
        build_side = repartition_by_block(mid_lists, join_keys, num_blocks).hint(
            "shuffle_hash"
        )
        return join_on(probes, build_side, [BLOCK, "mid"], by=self.by).drop(BLOCK)

    def _blocks_for_long_lists(self) -> int:
        """Return the block count for a block-partitioned join, or 0 if the lists would not benefit.

        A hub appears at most once per list, so its load is at most twice the average block size.
        """
        spark = self.lists.frame.sparkSession
        if fits_broadcast(self.lists) or not self.lists.rows:
            return 0
        min_blocks = math.ceil(
            self.lists.size_bytes / max(BROADCAST_BYTES.get(spark), 1)
        )
        num_blocks = max(min_blocks, spark.sparkContext.defaultParallelism)
        return (
            num_blocks
            if num_blocks * self.lists.rows <= 2 * self.lists.totals["edges"]
            else 0
        )

    def _copies(self, num_blocks: int) -> DataFrame:
        """Replicate each list to its vertices' blocks, starting at its first vertex in each block."""
        block_expr = block_id_sql([*self.by, "_mid"], num_blocks)
        block_ids_expr = f"transform(slice(highs, 1, size(highs) - 1), _mid -> {block_expr}) AS _routes"
        replicated = self.lists.frame.selectExpr("*", block_ids_expr).selectExpr(
            "*", f"explode(array_distinct(_routes)) AS {BLOCK}"
        )
        start = expr(f"int(array_position(_routes, {BLOCK}))")
        array_cols = ["highs", "payloads"] if self._has_values else ["highs"]
        tails = {name: F.slice(name, start, size(name)) for name in array_cols}
        return (
            replicated.withColumns(tails)
            .drop("_routes")
            .repartitionById(num_blocks, BLOCK)
        )

    def _probes(self, adj_lists: DataFrame) -> DataFrame:
        """Explode lists into probe rows: each `mid`, the `rest` after it and any edge values."""
        probes = _explode_with_tail(adj_lists, "highs", "mid")
        if self._has_values:
            probes = probes.selectExpr(
                "*",
                "payloads[place] AS low_mid",
                "slice(payloads, place + 2, size(payloads)) AS rest_payloads",
            )
        return probes.drop("highs", "payloads", "place")


class VertexRanking:
    """Ranks vertices by input row count, breaking ties by id."""

    def __init__(self, rows: DataFrame, by: Sequence[str]) -> None:
        high_degree = count_endpoints(rows, by).where(f"degree > {UNRANKED_DEGREE}")
        ranks, self.hubs = stage_with_hot_keys(
            high_degree, [*by, "vertex"], "degree", ends="sum(degree)"
        )
        self._ranks = _limit_ranks_for_broadcast(ranks)
        self._by = by

    @property
    def takes_repeats(self) -> bool:
        """Whether deduplication can be deferred to the shuffle that builds the adjacency lists.

        False if an edge could be a hot key, which requires two hubs, or if the rank lookup
        would shuffle the duplicates first.
        """
        return self.hubs.count < 2 and fits_broadcast(self._ranks)

    def gather_at_low_end(self, rows: DataFrame) -> DataFrame:
        """Orient the edges and repartition them by `low`."""
        return repartition_for_collect(self.orient(rows), ["low", *self._by])

    def orient(self, rows: DataFrame) -> DataFrame:
        """Add each edge's endpoints in rank order as `low` and `high`, plus the `rank` of `high`."""
        ranked = lookup_endpoints(
            rows, self._ranks, ENDPOINTS, "left", self._by, self.hubs
        )
        src_rank = "coalesce(src_degree, 0)"
        dst_rank = "coalesce(dst_degree, 0)"
        src_is_low = f"if(src < dst, {src_rank} <= {dst_rank}, {src_rank} < {dst_rank})"
        oriented_cols = {
            "low": expr(f"if({src_is_low}, src, dst)"),
            "high": expr(f"if({src_is_low}, dst, src)"),
            "rank": expr(f"greatest({src_rank}, {dst_rank})"),
        }
        return ranked.withColumns(oriented_cols)


def _limit_ranks_for_broadcast(ranks: Staged) -> Staged:
    """Trim the rank table to the broadcast threshold, provided the list length bound still holds."""
    if fits_broadcast(ranks) or not ranks.rows:
        return ranks
    max_rows = (
        ranks.rows * BROADCAST_BYTES.get(ranks.frame.sparkSession) // ranks.size_bytes
    )
    if max_rows <= math.isqrt(ranks.totals["ends"]):
        return ranks
    return stage(ranks.frame.where(f"degree > {ranks.totals['ends'] // max_rows}"))


def _stage_adjacency_lists(
    oriented: DataFrame, by: Sequence[str], with_values: bool
) -> Staged:
    entry_expr = "struct(rank, high, value)" if with_values else "struct(rank, high)"
    grouped = aggregate(
        oriented, ["low", *by], entries=f"sort_array(collect_set({entry_expr}))"
    )
    payload_exprs = ["entries.value AS payloads"] if with_values else []
    adj_lists = grouped.selectExpr(*by, "low", "entries.high AS highs", *payload_exprs)
    return stage(adj_lists, edges=EDGE_COUNT_SQL)


def _explode_with_tail(rows: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode all but the last element, adding its index (`place`) and the tail after it (`rest`)."""
    exploded = rows.selectExpr("*", f"posexplode({array_col}) AS (place, {output_col})")
    with_tail = exploded.where(f"place + 1 < size({array_col})")
    return with_tail.selectExpr(
        "*", f"slice({array_col}, place + 2, size({array_col})) AS rest"
    )


def _explode_closing_vertices(list_pairs: DataFrame, output_col: str) -> DataFrame:
    """Explode the intersection of `rest` and `highs`. For short lists, `offer` indexes `rest`."""
    candidates_expr = f"posexplode(if({_IS_LONG_LIST_SQL}, array_intersect(rest, highs), rest)) AS (offer, {output_col})"
    return list_pairs.selectExpr("*", candidates_expr).where(
        f"{_IS_LONG_LIST_SQL} OR array_contains(highs, {output_col})"
    )
