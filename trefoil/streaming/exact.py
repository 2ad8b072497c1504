"""Streaming jobs that maintain exact triangle results.

For a small batch, the triangle search starts from the batch's edges.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from trefoil.operators.changes import ADD, added_links, is_usable, filter_usable_events
from trefoil.operators.edges import ENDPOINTS, canonicalize_edges
from trefoil.operators.stores import AppendOnlyGraphStore, VertexCountStore
from trefoil.runtime.aggregates import sum_by
from trefoil.sources.batch_tables import BatchLog, KeyedTable
from trefoil.sources.tables import SCHEMAS
from trefoil.streaming.job import StreamJob, deduplicate_stream

_DAY_KEY = ("event_date",)


class ClosedTriangles(StreamJob):
    """Appends each triangle to `triangles` once, in the batch that adds its last edge."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.triangles = BatchLog(
            spark, f"{folder}/triangles", "v1 bigint, v2 bigint, v3 bigint"
        )
        self._graph = AppendOnlyGraphStore(spark, f"{folder}/edges")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return added_links(stream_df).select(*ENDPOINTS)

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        _, new_triangles_df = self._graph.add(batch_id, batch_df)
        self.triangles.append(batch_id, new_triangles_df)

    def result(self) -> DataFrame:
        return self.triangles.read().drop("batch")


class DailyTriangles(StreamJob):
    """Counts each day's added edges and their triangles; late events go to `late_events`.

    An event is late if `received_at - event_time` exceeds `allowed_delay`. A watermark would make
    lateness depend on how the events are batched.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_delay: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, folder)
        counts_schema = (
            "on_time_events bigint, late_events bigint, edges bigint, triangles bigint"
        )
        self.late_events = BatchLog(
            spark, f"{folder}/late_events", SCHEMAS["edge_events"]
        )
        self._graphs = AppendOnlyGraphStore(
            spark, f"{folder}/edges", {"event_date": "date"}
        )
        self._days = KeyedTable(
            spark, f"{folder}/days", f"event_date date, {counts_schema}", _DAY_KEY
        )
        self._allowed_delay = allowed_delay

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df.where(is_usable([ADD])), ["event_id"])

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        events_df = batch_df.withColumn("event_date", expr("date(event_time)"))
        is_late = expr("received_at - event_time") > lit(self._allowed_delay)
        on_time_df = events_df.where(~is_late)
        late_df = events_df.where(is_late)
        self.late_events.append(batch_id, late_df)
        new_edges_df, new_triangles_df = self._graphs.add(
            batch_id, canonicalize_edges(on_time_df)
        )
        counts_df = sum_by(
            _DAY_KEY,
            on_time_df.selectExpr("event_date", "1 AS on_time_events"),
            late_df.selectExpr("event_date", "1 AS late_events"),
            new_edges_df.selectExpr("event_date", "1 AS edges"),
            new_triangles_df.selectExpr("event_date", "1 AS triangles"),
        )
        self._days.increment(batch_id, counts_df, counts_df.columns[1:])

    def result(self) -> DataFrame:
        return self._days.read().drop("batch")


class LiveVertexTriangles(StreamJob):
    """Maintains each vertex's degree and triangle count as edges are added and removed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._store = VertexCountStore(spark, folder)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_usable_events(stream_df).drop("received_at")

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        self._store.apply(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._store.counts()
