"""Persistent graph stores that are updated incrementally in batches.

Batch ids must increase. Each batch stores only its changes, and small batches search for triangles
only from the changed edges. Replaying a batch, in full or in part, is idempotent.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from trefoil.operators.changes import GraphChange, latest_edge_events
from trefoil.operators.edges import ENDPOINTS
from trefoil.operators.packed_graph import build_compact_graph
from trefoil.operators.triangles import VERTICES, count_vertex_triangles
from trefoil.runtime.aggregates import union_by_name, sum_by
from trefoil.runtime.staging import stage
from trefoil.sources.batch_tables import KeyedTable


class EdgeStore:
    """An edge table that handles late, duplicate and out-of-order add and remove events.

    The latest event is stored for each edge, with removes kept as tombstones, so an older event
    can never overwrite it. `by` maps the columns that identify independent graphs to SQL types.
    """

    def __init__(
        self, spark: SparkSession, path: str, by: Mapping[str, str] | None = None
    ) -> None:
        self._by = list(by or {})
        schema = f"{_build_pair_schema(by)}, event_time timestamp_ntz, event_id bigint, present boolean"
        self._table = KeyedTable(
            spark,
            path,
            schema,
            [*self._by, *ENDPOINTS],
            newest=["event_time", "event_id"],
        )

    def load_snapshot(self, simple_edges: DataFrame) -> None:
        """Load distinct edges with `src < dst` as batch 0, preceding all events."""
        self._table.upsert(
            0, simple_edges.selectExpr(*self._by, *ENDPOINTS, "true AS present")
        )

    def merge(self, batch_id: int, events: DataFrame) -> DataFrame:
        """Merge a batch of raw events and return the vertex pairs it references."""
        return self._table.upsert(batch_id, latest_edge_events(events, self._by))

    def merge_with_steps(
        self, batch_id: int, events: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Merge a batch and return the changed edges and triangles, each with a `step` delta."""
        upserted = stage(self.merge(batch_id, events))
        event_struct = "struct(event_time, event_id, present)"
        change = GraphChange(
            self._table.versions(batch_id),
            before=f"max(if(batch < {batch_id}, {event_struct}, NULL)).present",
            after=f"max({event_struct}).present",
            by=self._by,
        )
        changed_edges = change.changed_edges(upserted)
        return changed_edges.frame, change.changed_triangles(changed_edges)

    def edges(self) -> DataFrame:
        """Return the current edges, with the latest add event's time, if any, in `changed_at`."""
        existing = self._table.read().where("present")
        return existing.selectExpr(*self._by, *ENDPOINTS, "event_time AS changed_at")


class AppendOnlyGraphStore:
    """An append-only edge table that reports the triangles closed by each batch."""

    def __init__(
        self, spark: SparkSession, path: str, by: Mapping[str, str] | None = None
    ) -> None:
        self._by = list(by or {})
        self._table = KeyedTable(
            spark, path, _build_pair_schema(by), [*self._by, *ENDPOINTS]
        )

    def add(self, batch_id: int, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Add edges with `src < dst` and return the new edges and the triangles they close."""
        incoming = stage(edges.select(*self._by, *ENDPOINTS).distinct())
        all_edges = union_by_name(self._table.versions_before(batch_id), incoming.frame)
        change = GraphChange(
            all_edges, before="count(batch) > 0", after="true", by=self._by
        )
        new_edges = change.changed_edges(incoming)
        new_triangles = change.changed_triangles(new_edges).select(*self._by, *VERTICES)
        return self._table.upsert(batch_id, new_edges.frame), new_triangles


class VertexCountStore:
    """An `EdgeStore` together with every vertex's degree and triangle count."""

    _SCHEMA = (
        "vertex bigint, degree bigint, triangles bigint, gained bigint, lost bigint"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._edges = EdgeStore(spark, f"{path}/edges")
        self._counts = KeyedTable(
            spark, f"{path}/vertices", self._SCHEMA, ["vertex"], deleted="degree = 0"
        )

    def load_snapshot(self, edges: DataFrame) -> None:
        """Store a raw edge table and its counts as batch 0."""
        graph = build_compact_graph(edges)
        self._edges.load_snapshot(graph.edges())
        self._counts.upsert(
            0, count_vertex_triangles(graph).selectExpr("*", "0 AS gained", "0 AS lost")
        )

    def apply(self, batch_id: int, events: DataFrame) -> None:
        """Merge raw events, upsert the affected vertices and delete those left without edges."""
        edges, triangles = self._edges.merge_with_steps(batch_id, events)
        degree_deltas = edges.selectExpr(
            "explode(array(src, dst)) AS vertex", "step AS degree"
        )
        triangle_deltas = triangles.selectExpr(
            "explode(array(v1, v2, v3)) AS vertex",
            "step AS triangles",
            "int(step > 0) AS gained",
            "int(step < 0) AS lost",
        )
        self._counts.increment(
            batch_id,
            sum_by(["vertex"], degree_deltas, triangle_deltas),
            ["degree", "triangles"],
        )

    def counts(self) -> DataFrame:
        """Return `(vertex, degree, triangles)` for every vertex with an edge."""
        return self._counts.read().select("vertex", "degree", "triangles")

    def last_change(self) -> DataFrame:
        """Return the latest batch's count changes for vertices in a triangle before or after it."""
        changes = sum_by(
            ["vertex"],
            self.counts().selectExpr("vertex", "triangles AS triangles_after"),
            self._counts.last_upsert().select("vertex", "gained", "lost"),
        )
        before_sql = "triangles_after - gained + lost AS triangles_before"
        triangle_vertices = changes.where("triangles_after + lost > 0")
        return triangle_vertices.selectExpr(
            "vertex", before_sql, "gained", "lost", "triangles_after"
        )


def _build_pair_schema(by: Mapping[str, str] | None) -> str:
    columns = {**(by or {}), "src": "bigint", "dst": "bigint"}
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
