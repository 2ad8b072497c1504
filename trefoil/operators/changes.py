"""Apply an edge change feed and find the triangles that it creates or removes.

A feed has the columns `(event_id, event_time, op, src, dst)`. For each unordered pair, the latest
usable event, ordered by time and then id, determines whether the edge exists.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from trefoil.functions.measures import sort_three
from trefoil.operators.edges import (
    ENDPOINTS,
    both_directions,
    count_endpoints,
    canonicalize_edges,
)
from trefoil.operators.graph import SIDES, Graph
from trefoil.operators.neighbors import orient_by_smaller_endpoint
from trefoil.operators.packed_graph import build_compact_graph
from trefoil.operators.triangles import VERTICES, sort_corners_by_id
from trefoil.runtime.aggregates import aggregate, union_by_name
from trefoil.runtime.joins import (
    NO_HOT_KEYS,
    lookup_endpoints,
    many_to_many_join,
    skew_join,
)
from trefoil.runtime.staging import Staged, frees_intermediates, materialize, stage

# The two values of `op` that change a graph; any other value is ignored.
ADD = "add"
REMOVE = "remove"

# Use a full search when the number of changed pairs exceeds this fraction of the graph's rows.
_SWEEPING_SHARE = 1 / 32


def is_usable(ops: Sequence[str]) -> Column:
    """Return whether an event has one of `ops`, a non-null time and two distinct endpoints."""
    return col("op").isin(*ops) & expr("event_time IS NOT NULL AND src != dst")


def filter_usable_events(
    events: DataFrame, ops: Sequence[str] = (ADD, REMOVE)
) -> DataFrame:
    """Return the usable events, canonicalized so that `src < dst`."""
    return canonicalize_edges(events.where(is_usable(ops)))


def added_links(events: DataFrame) -> DataFrame:
    """Return the usable add events, canonicalized so that `src < dst`."""
    return filter_usable_events(events, [ADD])


def latest_edge_events(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each pair's latest usable event: `(*by, src, dst, event_time, event_id, present)`."""
    latest_expr = f"max(struct(event_time, event_id, op = '{ADD}' AS present))"
    group_keys = [*by, *ENDPOINTS]
    return aggregate(
        filter_usable_events(events), group_keys, latest=latest_expr
    ).select(*group_keys, "latest.*")


@dataclass(frozen=True)
class GraphChange:
    """A graph before and after a change, with any number of `rows` per pair and `src < dst`.

    `before` and `after` are SQL aggregates over a pair's rows that indicate whether the edge exists.
    An edge's `step` is 1 if added, -1 if removed and 0 if unchanged. `by` columns are never null.

    For a small change the rows are only scanned, and the shuffle and search are driven by the
    changed edges. A large change has more wedges than the graph has edges, so it instead runs one
    full triangle search over both graphs together, using the steps as edge values.
    """

    rows: DataFrame
    before: str
    after: str
    by: Sequence[str] = ()

    def changed_edges(self, pairs: Staged) -> Staged:
        """Return `(*by, src, dst, step)` for added and removed edges; all must be in `pairs`."""
        if self._is_sweeping(pairs):
            return stage(self._every_step.where("step != 0"))
        return stage(
            self._steps(self.rows, pairs, ENDPOINTS, ENDPOINTS).where("step != 0")
        )

    def wedges(self, edge_changes: Staged) -> Staged:
        """Return the wedges at each changed edge's lower-degree endpoint, with their closing pairs.

        A hub at the other endpoint adds no cost. To avoid duplicates, a triangle should be reported
        only by whichever of its changed edges has the smallest opposite vertex.
        """
        by = list(self.by)
        endpoints = edge_changes.repeat(2, lambda edges: count_endpoints(edges, by))
        degrees = count_endpoints(self.rows, by)
        degrees = stage(
            skew_join(degrees, endpoints, [*by, "vertex"], "left_semi", hot=NO_HOT_KEYS)
        )
        oriented = orient_by_smaller_endpoint(
            lookup_endpoints(edge_changes.frame, degrees, by=by), "degree"
        )
        oriented = stage(oriented.selectExpr(*by, "walked AS vertex", "probed", "step"))

        arcs = both_directions(self.rows)
        incident_edges = self._steps(arcs, oriented, ["vertex"], ["vertex", "neighbor"])
        incident_edges = stage(incident_edges.withColumnRenamed("step", "spoke_step"))
        # A triangle with both an added and a removed edge exists neither before nor after.
        wedges = many_to_many_join(oriented, incident_edges, [*by, "vertex"]).where(
            "spoke_step = 0 OR spoke_step = step AND neighbor < probed"
        )
        return stage(
            canonicalize_edges(
                wedges.selectExpr("*", "probed AS src", "neighbor AS dst")
            )
        )

    def changed_triangles(self, edge_changes: Staged) -> DataFrame:
        """Return created (`step` 1) and removed (-1) triangles with their `changed_edges` count."""
        if self._is_sweeping(edge_changes):
            return self._search_everywhere()
        return self._search_from(edge_changes)

    def _is_sweeping(self, pairs: Staged) -> bool:
        return pairs.rows > _SWEEPING_SHARE * self._row_count

    @cached_property
    def _row_count(self) -> int:
        return self.rows.count()

    @cached_property
    def _every_step(self) -> DataFrame:
        return materialize(self._steps_of(self.rows, ENDPOINTS))

    def _search_everywhere(self) -> DataFrame:
        edge_steps = self._every_step.withColumn("step", expr("tinyint(step)"))
        if self.by:
            graph = Graph.from_simple_edges(edge_steps, "step", self.by)
        else:
            graph = build_compact_graph(edge_steps, "step")
        triangles = sort_corners_by_id(graph.triangles())
        # Evaluates to 0 if no edge changed, or if one was added and another removed.
        step_expr = f"int(sign(greatest({', '.join(SIDES)}) + least({', '.join(SIDES)}))) AS step"
        count_expr = f"int(abs({' + '.join(SIDES)})) AS changed_edges"
        return triangles.selectExpr(*self.by, *VERTICES, step_expr, count_expr).where(
            "step != 0"
        )

    def _search_from(self, edge_changes: Staged) -> DataFrame:
        wedges = self.wedges(edge_changes)
        closing_edges = self._steps(
            self.rows, wedges, ENDPOINTS, ENDPOINTS
        ).withColumnRenamed("step", "last_step")
        closed_wedges = skew_join(
            wedges.frame, stage(closing_edges), [*self.by, *ENDPOINTS]
        )
        sorted_vertices = zip(sort_three("vertex", *ENDPOINTS), VERTICES, strict=True)
        return closed_wedges.where(
            "last_step = 0 OR last_step = step AND neighbor < vertex"
        ).select(
            *self.by,
            *(vertex.alias(name) for vertex, name in sorted_vertices),
            "step",
            expr("abs(step + spoke_step + last_step) AS changed_edges"),
        )

    def _steps(
        self,
        rows: DataFrame,
        filter_rows: Staged,
        on: Sequence[str],
        ends: Sequence[str],
    ) -> DataFrame:
        """Return the `step` of each edge in either graph that matches `filter_rows` on the keys."""
        join_keys = [*self.by, *on]
        distinct_keys = filter_rows.repeat(
            1, lambda df: df.select(*join_keys).distinct()
        )
        return self._steps_of(
            skew_join(rows, distinct_keys, join_keys, "left_semi"), ends
        )

    def _steps_of(self, rows: DataFrame, ends: Sequence[str]) -> DataFrame:
        edge_states = aggregate(
            rows,
            [*self.by, *ends],
            before=f"coalesce({self.before}, false)",
            after=f"coalesce({self.after}, false)",
        )
        step_expr = "int(after) - int(before) AS step"
        return edge_states.where("before OR after").selectExpr(
            *self.by, *ends, step_expr
        )


@frees_intermediates
def changed_triangles(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return the triangles 'gained' or 'lost' by applying the change feed to `edges`."""
    latest_states = stage(latest_edge_events(events).select(*ENDPOINTS, "present"))
    original_edges = canonicalize_edges(
        edges.selectExpr(*ENDPOINTS, "true AS original")
    )
    change = GraphChange(
        union_by_name(original_edges, latest_states.frame),
        before="max(original)",
        after="coalesce(max(present), true)",
    )
    triangles = change.changed_triangles(change.changed_edges(latest_states))
    outcome_expr = "if(step > 0, 'gained', 'lost') AS outcome"
    return triangles.selectExpr(*VERTICES, outcome_expr, "changed_edges")
