"""Streaming jobs that ingest raw files and events into edge tables."""

from pyspark.sql import DataFrame, SparkSession

from trefoil.operators.changes import added_links
from trefoil.operators.edges import ENDPOINTS, canonicalize_edges
from trefoil.runtime.aggregates import aggregate, union_by_name
from trefoil.sources.batch_tables import BatchLog, KeyedTable
from trefoil.sources.datasets import FILE_KEY, restore_original_names
from trefoil.sources.edge_list import parse_lines
from trefoil.streaming.job import StreamJob, deduplicate_stream


class EdgeFileIngest(StreamJob):
    """Loads lines from `stream_line_files` into `edges` or `quarantine`, and keeps running totals.

    `inbox` is the root directory for incoming files, by default `<folder>/inbox`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, inbox: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self._inbox = inbox or f"{folder}/inbox"
        file_schema = "dataset string, file_name string"
        edge_schema = "src bigint, dst bigint"
        error_schema = "line string, problem string"
        counts_schema = "good_lines bigint, bad_lines bigint, edges bigint"
        self.edges = BatchLog(spark, f"{folder}/edges", f"{file_schema}, {edge_schema}")
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", f"{file_schema}, {error_schema}"
        )
        self._ledger = KeyedTable(
            spark, f"{folder}/ledger", f"{file_schema}, {counts_schema}", FILE_KEY
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Return all parsed lines, plus a row flagged `is_new` for each edge new to its dataset."""
        invalid_line_expr = "if(problem IS NULL, NULL, line) AS line"
        lines_df = parse_lines(stream_df).selectExpr(
            *FILE_KEY, *ENDPOINTS, "problem", invalid_line_expr
        )
        edges_df = canonicalize_edges(lines_df.select("dataset", *ENDPOINTS))
        # Count new edges under an empty file name, which cannot collide with any file's directory.
        new_edges_df = deduplicate_stream(edges_df, edges_df.columns).selectExpr(
            "*", "'' AS file_name", "true is_new"
        )
        return union_by_name(lines_df.selectExpr("*", "false AS is_new"), new_edges_df)

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        lines_df = restore_original_names(batch_df.where("NOT is_new"), self._inbox)
        self.edges.append(batch_id, lines_df.where("problem IS NULL"))
        self.quarantine.append(batch_id, lines_df.where("problem IS NOT NULL"))
        count_exprs = {
            "good_lines": "count_if(problem IS NULL AND NOT is_new)",
            "bad_lines": "count(problem)",
            "edges": "count_if(is_new)",
        }
        self._ledger.increment(
            batch_id, aggregate(batch_df, FILE_KEY, **count_exprs), list(count_exprs)
        )

    def result(self) -> DataFrame:
        """Count each dataset's files, valid and invalid lines, and distinct undirected edges."""
        totals_df = aggregate(
            self._ledger.read(),
            ["dataset"],
            files="count_if(file_name != '')",
            good_lines="sum(good_lines)",
            bad_lines="sum(bad_lines)",
            edges="sum(edges)",
        )
        return restore_original_names(totals_df, self._inbox, ["dataset"])


class DistinctEdges(StreamJob):
    """Maintains one row per added edge, with its first and last add times and its add count.

    Events are counted however late they arrive, so event IDs are retained indefinitely in Spark's
    state store for deduplication.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        edge_schema = "src bigint, dst bigint"
        summary_schema = (
            "first_added timestamp_ntz, last_added timestamp_ntz, adds bigint"
        )
        self._edges = KeyedTable(
            spark, f"{folder}/edges", f"{edge_schema}, {summary_schema}", ENDPOINTS
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        add_events_df = added_links(stream_df).select(
            *ENDPOINTS, "event_id", "event_time"
        )
        return deduplicate_stream(add_events_df, ["event_id"])

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        updates_df = batch_df.selectExpr(
            *ENDPOINTS,
            "event_time AS first_added",
            "event_time AS last_added",
            "1 AS adds",
        )
        self._edges.combine(batch_id, _summarize_adds(updates_df), _summarize_adds)

    def result(self) -> DataFrame:
        return self._edges.read().drop("batch")


def _summarize_adds(*parts: DataFrame) -> DataFrame:
    return aggregate(
        union_by_name(*parts),
        ENDPOINTS,
        first_added="min(first_added)",
        last_added="max(last_added)",
        adds="sum(adds)",
    )
