"""K-core and k-truss decomposition by iterative peeling.

Both are instances of the same problem (Sariyüce, Seshadhri and Pinar 2018), in which items belong
to cells: vertices to edges for cores, and edges to triangles for trusses. A cell's floor is the
minimum level of its members. An item's level is the largest k such that k of its cells have a floor
of at least k. Its slack (the `spare` column) is how many of those cells it can lose before its
level decreases.

Floors start as upper bounds and are lowered iteratively until convergence. Cells whose floor is
final are excluded from later iterations. Within an iteration, each task also propagates decreases
through its own block of cells. Chains of zero-slack items can span any number of blocks, so they
are contracted into connected components and lowered together.

A single k-truss has only one floor, so no cells can be finalized early. Full iterations run while
many cells are being removed. Once the removed items are few enough to broadcast, only their
removals are propagated, which avoids shuffling or writing the remaining cells.

Core decomposition of a large graph takes many iterations, so vertices instead exchange levels by
message passing (Montresor, De Pellegrini and Miorandi 2013), which avoids shuffling edges. Full
iterations are only used for long chains that have not converged by the end. Similarly, a single
k-truss of a large graph keeps its triangles cached and exchanges counts with their edges.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from trefoil.operators.components import connected_components
from trefoil.operators.edges import ENDPOINTS, count_endpoints, simple_edges
from trefoil.operators.graph import SIDES, Graph
from trefoil.operators.packed_graph import build_compact_graph
from trefoil.operators.triangles import (
    SIDE_ENDPOINTS,
    assign_edge_ids,
    list_triangles_by_edge_id,
)
from trefoil.runtime.aggregates import aggregate, union_by_name
from trefoil.runtime.blocks import (
    num_blocks_for_table,
    is_large,
    map_blocks,
    map_groups,
)
from trefoil.runtime.exchange import Inbox, exchange_along
from trefoil.runtime.incidence import Cells, incidence
from trefoil.runtime.joins import (
    NO_HOT_KEYS,
    HotKeys,
    lookup_endpoints,
    fits_broadcast,
    skew_join,
    stage_with_hot_keys,
)
from trefoil.runtime.parcels import spans
from trefoil.runtime.settings import BLOCK_ROWS, HOT_KEY_ROWS
from trefoil.runtime.staging import (
    Staged,
    run_iteration,
    frees_intermediates,
    materialize,
    stage,
)

_UNBOUNDED = 2**31 - 1

# Chain contraction costs about as much as a few iterations, so it only runs at this interval.
_PASSES_PER_CONTRACTION = 5

# Propagate removals incrementally when they affect at most this fraction of the cells.
_FRONTIER_SHARE = 1 / 64

# Below this edge count, the fixed per-step overhead of message passing outweighs its savings.
_MIN_EXCHANGE_EDGES = 100_000

# Maximum number of Spark jobs for message passing, and the number of steps in each job.
_EXCHANGE_JOBS = 32
_STEPS_PER_JOB = 8

# Statuses an edge sends to its triangles: insufficient, zero or sufficient support.
_FALLING, _FALLEN, _STANDING = range(3)


@frees_intermediates
def core_numbers(edges: DataFrame) -> DataFrame:
    """Return `(vertex, core)` with the largest k for which each vertex is in the k-core."""
    unique_edges = stage(simple_edges(edges))
    if unique_edges.rows > max(BLOCK_ROWS.get(edges.sparkSession), _MIN_EXCHANGE_EDGES):
        levels = _compute_levels_by_message_passing(unique_edges)
    else:
        levels = _compute_final_levels(unique_edges.frame)
    return levels.selectExpr("item AS vertex", "int(level) AS core")


@frees_intermediates
def truss_numbers(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `(*by, src, dst, truss)` with the largest k whose k-truss contains each edge."""
    indexed_edges = assign_edge_ids(edges, by)
    triangles = Graph.from_simple_edges(indexed_edges, "edge", by).triangles()
    if by:
        # Hash collisions are safe: the graphs share a block, but their edge IDs are distinct.
        levels = _compute_levels_per_graph(
            stage(triangles.select(xxhash64(*by).alias("graph"), *SIDES))
        )
    else:
        levels = _compute_final_levels(triangles.select(*SIDES))
    levels = levels.withColumnRenamed("item", "edge")
    truss_sql = "int(coalesce(level, 0) + 2) AS truss"
    return indexed_edges.join(levels, "edge", "left").selectExpr(
        *by, *ENDPOINTS, truss_sql
    )


@frees_intermediates
def k_truss(edges: DataFrame, k: int) -> DataFrame:
    """Return the largest subgraph whose edges each lie in at least k-2 triangles, with `support`."""
    if k < 3:
        raise ValueError(f"k must be at least 3, not {k}")
    if is_large(edges.sparkSession, edges.count()):
        remaining_edges = _prune_edges_by_message_passing(edges, k - 2)
        if not remaining_edges.totals["falling"]:
            return remaining_edges.frame
        edges = remaining_edges.frame
    indexed_edges, triangles = list_triangles_by_edge_id(edges)
    supports = _compute_final_supports(triangles, k - 2).selectExpr(
        "item AS edge", "cells AS support"
    )
    return indexed_edges.join(supports, "edge").select(*ENDPOINTS, "support")


def _prune_edges_by_message_passing(edges: DataFrame, need: int) -> Staged:
    """Prune edges until convergence or the job limit; return the rest as `(src, dst, support)`."""
    with incidence(
        stage(build_compact_graph(edges).triangles()), SIDE_ENDPOINTS
    ) as sides:

        def run_pruning_job(*verdicts: DataFrame) -> Staged:
            for _ in range(_STEPS_PER_JOB // 2):
                counts = sides.at_cells(_count_active_cells, *verdicts)
                verdicts = [sides.at_items(_classify_items, counts, need=need)]
            return stage(*verdicts, falling=f"min(lowest) = {_FALLING}")

        messages = run_pruning_job()
        for _ in range(_EXCHANGE_JOBS - 1):
            if not messages.totals["falling"]:
                break
            messages = run_iteration(
                messages, lambda previous: run_pruning_job(previous.frame)
            )
        counts = sides.at_cells(_count_active_cells, messages.frame)
        supports = sides.finish(_count_supports, counts, *ENDPOINTS, "support", keys=2)
        return stage(supports, falling=f"count_if(support < {need})")


def _compute_final_supports(cells: DataFrame, need: int) -> DataFrame:
    """Prune until every item is in at least `need` cells; return items with their `cells` count."""

    def stage_supports(supports: DataFrame) -> tuple[Staged, HotKeys]:
        level_sql = f"least(cells, {need}) AS level"
        slack_sql = f"greatest(cells - {need}, 0) AS spare"
        frontier_size_sql = f"coalesce(sum(if(cells < {need}, cells, 0)), 0)"
        with_levels = supports.selectExpr("item", "cells", level_sql, slack_sql)
        return stage_with_hot_keys(
            with_levels, ["item"], "cells", falling=frontier_size_sql
        )

    members = cells.columns
    state = stage(cells.selectExpr("*", f"{need}L AS floor"))
    for iteration in count(1):
        levels, hot = stage_supports(_count_cells_per_item(state.frame, members))
        is_small_frontier = 0 < levels.totals["falling"] <= _FRONTIER_SHARE * state.rows
        if is_small_frontier and fits_broadcast(
            removed_items := _stage_removed_items(levels.frame, need)
        ):
            state, supports = _propagate_removals(state, levels, removed_items, need)
            previous_levels, (levels, hot) = levels, stage_supports(supports)
            previous_levels.discard()
        if not levels.totals["falling"]:
            return levels.frame

        order = _get_range_partition_keys(state, members, uniform=True)
        contract = (
            is_small_frontier or iteration % _PASSES_PER_CONTRACTION == 0
        ) and num_blocks_for_table(state) > 1
        state = run_iteration(
            state, partial(_lower_floors, levels, hot, order, need, contract)
        )
        levels.discard()


def _propagate_removals(
    cells: Staged, levels: Staged, removed_items: Staged, need: int
) -> tuple[Staged, DataFrame]:
    """Propagate removals for a bounded number of steps; return remaining cells and item supports.

    Each step scans the staged tables and writes only the items that have lost a cell. The step
    limit is enough for a frontier that keeps halving; one that lasts longer is following chains.
    """
    members = cells.frame.columns[:-1]
    is_removed = f"coalesce({', '.join(f'{member}_fell' for member in members)}, false)"
    for _ in range(removed_items.rows.bit_length() + 1):
        flagged_cells = lookup_endpoints(cells.frame, removed_items, members, "left")
        decrements = stage(
            _count_cells_per_item(flagged_cells.where(is_removed), members).toDF(
                "item", "lost"
            )
        )
        supports = skew_join(
            levels.frame, decrements, ["item"], "left", hot=NO_HOT_KEYS
        )
        supports = supports.selectExpr("item", "cells - coalesce(lost, 0) AS cells")
        previous_count = removed_items.rows
        removed_items = _stage_removed_items(supports, need)
        if removed_items.rows == previous_count or not fits_broadcast(decrements):
            break
    remaining_cells = flagged_cells.where(f"NOT {is_removed}").select(
        cells.frame.columns
    )
    return replace(cells, frame=remaining_cells), supports.where("cells > 0")


def _stage_removed_items(supports: DataFrame, need: int) -> Staged:
    return stage(supports.where(f"cells < {need}").selectExpr("item", "true AS fell"))


def _count_cells_per_item(cells: DataFrame, members: Sequence[str]) -> DataFrame:
    memberships = cells.select(explode(array(*members)).alias("item"))
    return aggregate(memberships, ["item"], cells="count(*)")


def _compute_levels_per_graph(cells: Staged) -> DataFrame:
    """Return `(item, level)`. A `graph` that fits in one block is peeled locally in one task."""
    limit = BLOCK_ROWS.get(cells.frame.sparkSession)
    sizes = aggregate(cells.frame, ["graph"], cells="count(*)")
    large_graphs, hot = stage_with_hot_keys(
        sizes.where(f"cells > {limit}"), ["graph"], "cells"
    )
    small_graph_cells = skew_join(
        cells.frame, large_graphs, ["graph"], "left_anti", hot=hot
    )
    levels = map_groups(
        small_graph_cells, cells.rows, _peel_whole_graphs, ["item", "level"]
    )
    if not large_graphs.rows:
        return levels
    large_graph_cells = skew_join(
        cells.frame, large_graphs, ["graph"], "left_semi", hot=hot
    )
    return levels.union(
        _compute_final_levels(large_graph_cells.drop("graph")).select("item", "level")
    )


def _compute_final_levels(cells: DataFrame) -> DataFrame:
    """Return the converged `_levels` for `cells`, which has one column per member."""
    return _iterate_until_converged(
        stage(cells.selectExpr("*", f"{_UNBOUNDED}L AS floor")), None
    )


def _compute_levels_by_message_passing(edges: Staged) -> DataFrame:
    """Return `(item, level)` per vertex, starting from its degree. `edges` must be distinct."""
    limit = HOT_KEY_ROWS.get(edges.frame.sparkSession)
    _, hot = stage_with_hot_keys(
        count_endpoints(edges.frame).where(f"degree > {limit}"), ["vertex"], "degree"
    )
    weighted = edges.frame.selectExpr("*", "1 AS weight")
    with exchange_along(weighted, edges.rows, hot, _combine_level_messages) as exchange:

        def run_exchange_job(messages: DataFrame) -> Staged:
            for _ in range(_STEPS_PER_JOB):
                messages = exchange.step(messages, _compute_h_index)
            return stage(messages, falling="max(decrease) > 0")

        highest = math.isqrt(2 * edges.rows)
        state = run_exchange_job(
            exchange.step(exchange.start(), _compute_initial_levels, highest=highest)
        )
        for _ in range(_EXCHANGE_JOBS - 1):
            if not state.totals["falling"]:
                break
            state = run_iteration(
                state, lambda previous: run_exchange_job(previous.frame)
            )
        vertex_levels = exchange.finish(state.frame, _compute_h_index)
        levels = stage(
            vertex_levels.selectExpr("vertex AS item", "bigint(value) AS level")
        )
    if not state.totals["falling"]:
        return levels.frame
    floor_sql = "least(src_level, dst_level) AS floor"
    cells = stage(
        lookup_endpoints(edges.frame, levels, hot=hot).selectExpr(*ENDPOINTS, floor_sql)
    )
    return _iterate_until_converged(cells, levels.select("item", "0L AS base"))


def _iterate_until_converged(state: Staged, lower_bounds: Staged | None) -> DataFrame:
    """Lower cell floors until their `_levels` converge. Initial floors must be upper bounds."""
    members = state.frame.columns[:-1]
    for iteration in count(1):
        uniform = lower_bounds is None
        levels, hot = stage_with_hot_keys(
            _levels(state.frame, members, None if uniform else lower_bounds.frame),
            ["item"],
            "cells",
            lowest="min(if(top_floor > level, level, NULL))",
            highest="max(if(top_floor > level, top_floor, NULL))",
        )
        if lower_bounds:
            lower_bounds.discard()
        lowest = levels.totals["lowest"]
        highest = levels.totals["highest"]
        if lowest is None:
            return levels.frame
        # Floors outside the range of the unconverged items are final: all members support them.
        base_sql = (
            f"if(level > {highest}, level, greatest(base, least(level, {lowest})))"
        )
        lower_bounds = levels.select("item", f"{base_sql} AS base")
        state = state.where(f"floor > {lowest} AND floor <= {highest}")

        order = _get_range_partition_keys(state, members, uniform)
        contract = (
            iteration % _PASSES_PER_CONTRACTION == 0 and num_blocks_for_table(state) > 1
        )
        state = run_iteration(
            state, partial(_lower_floors, levels, hot, order, 1, contract)
        )


def _levels(
    cells: DataFrame, members: Sequence[str], lower_bounds: DataFrame | None
) -> DataFrame:
    """Return `(item, level, spare, base, cells, top_floor)` for each item.

    `spare` is the number of cells an item can lose without lowering its level. `lower_bounds` holds
    the `base` level that finalized cells guarantee for each item. If it is None, all floors must be
    equal, which saves a shuffle.
    """
    memberships = cells.selectExpr(
        f"explode(array({', '.join(members)})) AS item", "floor"
    )
    if lower_bounds is None:
        counts = aggregate(
            memberships, ["item"], floor="max(floor)", at_least="count(*)", base="0L"
        )
    else:
        # Window partitions stay small: even an item with many cells has few distinct floors.
        memberships = union_by_name(
            memberships, lower_bounds.withColumn("floor", lit(0))
        )
        counts = aggregate(
            memberships, ["item", "floor"], cells="count(*)", base="max(base)"
        )
        running_total_sql = (
            "sum(cells) OVER (PARTITION BY item ORDER BY floor DESC) AS at_least"
        )
        counts = counts.selectExpr("item", "floor", "base", running_total_sql)
    level_sql = "max(least(floor, at_least))"
    support_filter = "FILTER (WHERE at_least >= floor)"
    return aggregate(
        counts,
        ["item"],
        level=f"greatest({level_sql}, max(base))",
        spare=f"""CASE WHEN max(base) >= {level_sql} THEN {_UNBOUNDED}
                       WHEN max(floor) {support_filter} = {level_sql} THEN min(at_least - floor) {support_filter}
                       ELSE 0 END""",
        base="max(base)",
        cells="max(at_least)",
        top_floor="max(floor)",
    )


def _get_range_partition_keys(
    cells: Staged, members: Sequence[str], uniform: bool
) -> list[Column]:
    """Return keys that partition by floor, splitting a floor if it is oversized or the only one."""
    should_split = lit(uniform)
    limit = BLOCK_ROWS.get(cells.frame.sparkSession)
    if not uniform and cells.rows > limit:
        oversized = cells.frame.groupBy("floor").count().where(f"count > {limit}")
        should_split = col("floor").isin(
            [row.floor for row in oversized.take(cells.rows // limit)]
        )
    # Within a floor, decreases mostly propagate through members with zero slack.
    has_zero_slack = least(*(f"{member}_spare" for member in members)) == 0
    secondary_keys = [has_zero_slack, least(*members), greatest(*members)]
    return [col("floor"), *(when(should_split, key) for key in secondary_keys)]


def _lower_floors(
    levels: Staged,
    hot: HotKeys,
    order: Sequence[Column],
    lowest: int,
    contract: bool,
    cells: Staged,
) -> Staged:
    *members, floor_col = cells.frame.columns
    levels = levels.select("item", "level", "spare")
    cells_with_levels = lookup_endpoints(cells.frame, levels, members, hot=hot)
    if contract:
        cells_with_levels = lookup_endpoints(
            cells.frame,
            _lower_fragile_chains(cells_with_levels, members, levels),
            members,
            hot=hot,
        )
    input_cols = [
        f"{member}{suffix}" for suffix in ("", "_level", "_spare") for member in members
    ]
    blocks = cells_with_levels.repartitionByRange(
        num_blocks_for_table(cells), *order
    ).select(*input_cols, floor_col)
    return stage(
        map_blocks(blocks, _lower_block_levels, [*members, floor_col], lowest=lowest)
    )


def _lower_fragile_chains(
    cells_with_levels: DataFrame, members: Sequence[str], levels: Staged
) -> Staged:
    """Decrement the level of each zero-slack chain in which an item is about to lose a cell.

    Losing any supporting cell lowers a zero-slack item's level, which in turn lowers its other
    cells. Zero-slack items that have the same level and share a cell therefore decrease together.
    """
    new_floor_sql = (
        f"least(floor, {', '.join(f'{member}_level' for member in members)})"
    )

    def zero_slack_members_sql(condition: str) -> str:
        member_exprs = (
            f"if({m}_spare = 0 AND {m}_level {condition}, {m}, NULL)" for m in members
        )
        return f"array_compact(array({', '.join(member_exprs)}))"

    cells = cells_with_levels.selectExpr(
        zero_slack_members_sql(f"= {new_floor_sql}") + " AS tied",
        zero_slack_members_sql(f"BETWEEN {new_floor_sql} + 1 AND floor") + " AS losing",
    )
    cells = materialize(cells.where("size(tied) > 1 OR size(losing) > 0"))
    chain_edges = cells.selectExpr(
        "get(tied, 0) AS src", "explode(slice(tied, 2, size(tied))) AS dst"
    )
    chains = materialize(connected_components(chain_edges).toDF("item", "chain"))
    affected_items = cells.selectExpr("explode(losing) AS item").distinct()
    affected_chains = stage(
        chains.join(affected_items, "item").select("chain").distinct()
    )
    lowered_items = skew_join(chains, affected_chains, ["chain"], "left_semi")
    return stage(
        levels.frame.join(lowered_items, "item", "left").selectExpr(
            "item",
            "if(chain IS NULL, level, level - 1) AS level",
            f"if(chain IS NULL, spare, {_UNBOUNDED}) AS spare",
        )
    )


def _count_active_cells(
    cells: Cells, verdicts: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return each item with its count of cells whose members all have sufficient support."""
    members = cells.members
    if verdicts is not None:
        members = members[:, (verdicts == _STANDING)[members].all(axis=0)]
    return [np.arange(cells.items), np.bincount(members.ravel(), minlength=cells.items)]


def _classify_items(items: np.ndarray, cells: np.ndarray, need: int) -> np.ndarray:
    supports = np.bincount(items, cells)
    return np.select([supports >= need, supports > 0], [_STANDING, _FALLING], _FALLEN)


def _count_supports(items: np.ndarray, cells: np.ndarray) -> list[np.ndarray]:
    supports = np.bincount(items, cells).astype(np.int64)
    return [np.flatnonzero(supports), supports[supports > 0]]


def _compute_initial_levels(inbox: Inbox, highest: int) -> np.ndarray:
    return np.minimum(np.bincount(inbox.receivers, inbox.weights), highest).astype(
        np.uint32
    )


def _compute_h_index(inbox: Inbox) -> np.ndarray:
    """Return the largest k per vertex such that k of its neighbours have a level of at least k."""
    levels = inbox.values.astype(np.intp)
    upper_bounds = _compute_initial_levels(inbox, levels.max()).astype(np.intp)
    # Each vertex has one histogram bin per level, from its upper bound down to 1.
    stops = np.cumsum(upper_bounds)
    starts = stops - upper_bounds
    bins = np.maximum(stops[inbox.receivers] - levels, starts[inbox.receivers])
    counts = np.bincount(bins, inbox.weights, minlength=stops[-1])
    cumulative_counts = np.cumsum(counts)
    cumulative_counts -= np.repeat(
        cumulative_counts[starts] - counts[starts], upper_bounds
    )
    bin_levels = np.repeat(stops, upper_bounds) - np.arange(stops[-1])
    h_index = np.maximum.reduceat(np.minimum(cumulative_counts, bin_levels), starts)
    return h_index.astype(np.min_scalar_type(int(h_index.max())))


def _combine_level_messages(inbox: Inbox) -> Inbox:
    """Sum message weights by receiver and level."""
    keys = inbox.receivers.astype(np.int64) * _UNBOUNDED + inbox.values
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return Inbox(
        *np.divmod(unique_keys, _UNBOUNDED), np.bincount(inverse, inbox.weights)
    )


def _peel_whole_graphs(block: np.ndarray) -> np.ndarray:
    """Return each item with its level. The block must contain every cell of its items."""
    items, members, counts = np.unique(
        block[1:].ravel(), return_inverse=True, return_counts=True
    )
    cells_by_item = np.argsort(members) % block.shape[1]
    starts = np.cumsum(counts) - counts
    members = members.reshape(-1, block.shape[1])
    supports = counts.copy()
    levels = np.zeros_like(counts)
    is_active = np.ones(block.shape[1], bool)
    remaining_items = np.arange(len(items))
    while len(remaining_items):
        level = supports[remaining_items].min()
        frontier = remaining_items[supports[remaining_items] == level]
        while len(frontier):
            levels[frontier] = level
            removed_cells = cells_by_item[spans(starts[frontier], counts[frontier])]
            removed_cells = np.unique(removed_cells[is_active[removed_cells]])
            is_active[removed_cells] = False
            affected_items, decrements = np.unique(
                members[:, removed_cells], return_counts=True
            )
            supports[affected_items] -= decrements
            frontier = affected_items[
                (levels[affected_items] == 0) & (supports[affected_items] <= level)
            ]
        remaining_items = remaining_items[levels[remaining_items] == 0]
    return np.array([items, levels])


def _lower_block_levels(block: np.ndarray, lowest: int) -> np.ndarray:
    items, levels, slack = np.split(block[:-1], 3)
    floors = _PeelingCascade(items, levels, slack, floors=block[-1]).run()
    return np.vstack([items, floors])[:, floors >= lowest]


class _PeelingCascade:
    """Propagates level decreases within a block. Arrays are indexed by member, then by cell.

    A `prop` is one cell's support for one member's level. When an item loses more support than its
    slack allows, its level decreases by one, which may in turn lower the floors of its other cells.
    """

    def __init__(
        self,
        items: np.ndarray,
        levels: np.ndarray,
        slack: np.ndarray,
        floors: np.ndarray,
    ) -> None:
        self._levels, self._floors = levels, floors
        member_idx, cell_idx = np.nonzero(floors >= levels)
        item_order = np.argsort(items[member_idx, cell_idx])
        member_idx = member_idx[item_order]
        self._prop_cell = cell_idx[item_order]
        sorted_items = items[member_idx, self._prop_cell]
        _, self._first_prop, item_idx, self._prop_count = np.unique(
            sorted_items, return_index=True, return_inverse=True, return_counts=True
        )
        # Index of the item supported at each (member, cell), or -1 if support is absent or removed.
        self._propped = np.full(items.shape, -1)
        self._propped[member_idx, self._prop_cell] = item_idx
        first_idx = member_idx[self._first_prop], self._prop_cell[self._first_prop]
        self._item_level = levels[first_idx]
        self._spare = slack[first_idx]

    def run(self) -> np.ndarray:
        """Return the floors after applying every decrease derivable from this block alone."""
        min_levels = self._levels.min(axis=0)
        lowered_cells = np.flatnonzero(min_levels < self._floors)
        self._floors = np.minimum(min_levels, self._floors)
        while len(lowered_cells):
            lowered_cells = self._sink_cells_of(self._withdraw_props(lowered_cells))
        return self._floors

    def _withdraw_props(self, lowered_cells: np.ndarray) -> np.ndarray:
        """Remove the support lost from lowered cells and return items whose level now decreases."""
        is_lost = (self._propped[:, lowered_cells] >= 0) & (
            self._levels[:, lowered_cells] > self._floors[lowered_cells]
        )
        member_idx, lowered_idx = np.nonzero(is_lost)
        affected_items, decrements = np.unique(
            self._propped[member_idx, lowered_cells[lowered_idx]], return_counts=True
        )
        self._propped[member_idx, lowered_cells[lowered_idx]] = -1
        was_supported = self._spare[affected_items] >= 0
        self._spare[affected_items] -= decrements
        return affected_items[was_supported & (self._spare[affected_items] < 0)]

    def _sink_cells_of(self, lowered_items: np.ndarray) -> np.ndarray:
        """Cap the floors of each item's cells at its new level and return those cells."""
        counts = self._prop_count[lowered_items]
        cells = self._prop_cell[spans(self._first_prop[lowered_items], counts)]
        np.minimum.at(
            self._floors, cells, np.repeat(self._item_level[lowered_items] - 1, counts)
        )
        return np.unique(cells)
