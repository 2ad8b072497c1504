"""End-to-end jobs that read edge lists and report exact or estimated triangle counts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trefoil.arguments import require_positive
from trefoil.functions.coloring import DEFAULT_PRIME, Coloring, draw_colorings
from trefoil.operators.edges import ENDPOINTS, count_edges, reverse_edges
from trefoil.operators.trials import (
    APPROXIMATE,
    EXACT,
    validate_method,
    validate_colorings,
    summarize_trials,
    triangle_trials,
)
from trefoil.runtime.aggregates import aggregate, union_by_name
from trefoil.runtime.joins import skew_join
from trefoil.runtime.staging import Staged, materialize, stage
from trefoil.sources.datasets import FILE_KEY, is_single_file, read_line_files
from trefoil.sources.edge_list import parse_lines, read_edge_list


@dataclass(frozen=True)
class _Counting:
    """Validated configuration for a triangle counting job."""

    method: str
    colorings: Sequence[Coloring]

    @classmethod
    def of(
        cls,
        colors: int,
        repetitions: int,
        method: str,
        seed: int | None = None,
        draws: Sequence[Coloring] | None = None,
        prime: int = DEFAULT_PRIME,
    ) -> "_Counting":
        require_positive(colors=colors, repetitions=repetitions)
        validate_method(method)
        if draws is None:
            draws = draw_colorings(colors, repetitions, seed, prime)
        elif len(draws) < repetitions or any(
            coloring.colors != colors for coloring in draws
        ):
            raise ValueError(
                f"draws must hold {repetitions} colourings with {colors} colours"
            )
        if method == APPROXIMATE:
            validate_colorings(draws)
        return cls(method, draws[:repetitions])

    def report(
        self, edges: DataFrame, edge_counts: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per graph with its edge count, job parameters and triangle count."""
        valid_graphs = edge_counts.where("edges IS NOT NULL").select(*by)
        trials = triangle_trials(
            edges, self.colorings, self.method, by, graphs=valid_graphs
        )
        return aggregate(
            union_by_name(edge_counts, summarize_trials(trials, self.method, by)),
            by,
            edges="max(edges)",
            colors=str(self.colorings[0].colors),
            repetitions=str(len(self.colorings)),
            triangles="max(triangles)",
        )


def triangle_report(
    edges: DataFrame,
    colors: int,
    repetitions: int,
    method: str = APPROXIMATE,
    seed: int | None = None,
    dataset: str | None = None,
    prime: int = DEFAULT_PRIME,
) -> DataFrame:
    """Return a one-row report `(dataset, method, edges, colors, repetitions, triangles)`.

    `edges` is the raw row count. `triangles` is the median estimate or the exact count. IDs that
    are equal modulo `prime` always share a colour, so use a large prime for large graphs.
    """
    job = _Counting.of(colors, repetitions, method, seed, prime=prime)
    return _with_report_labels(job.report(edges, count_edges(edges)), dataset, method)


def report_edge_list(
    spark: SparkSession,
    path: str,
    colors: int,
    repetitions: int,
    method: str = APPROXIMATE,
    seed: int | None = None,
    prime: int = DEFAULT_PRIME,
) -> DataFrame:
    """Parse the edge list at `path` once and return its `triangle_report`.

    Raises an error if any line is malformed.
    """
    job = _Counting.of(colors, repetitions, method, seed, prime=prime)
    edges = materialize(read_edge_list(spark, path))
    return _with_report_labels(job.report(edges, count_edges(edges)), path, method)


def report_file(
    spark: SparkSession, path: str, colors: int = 1, repetitions: int = 1
) -> DataFrame:
    """Report the exact triangle count of one existing file, reversing its edges on load."""
    job = _Counting.of(colors, repetitions, EXACT)
    if not is_single_file(spark, path):
        raise FileNotFoundError(f"Not a file: {path}")
    edges = materialize(reverse_edges(read_edge_list(spark, path)))
    return _with_report_labels(job.report(edges, count_edges(edges)), path, EXACT)


def report_datasets(
    spark: SparkSession,
    root: str,
    colors: int,
    repetitions: int,
    method: str = APPROXIMATE,
    seed: int | None = None,
    draws: Sequence[Coloring] | None = None,
    prime: int = DEFAULT_PRIME,
) -> DataFrame:
    """Report on every dataset under `root` in one job, with colourings from `draws` or `seed`.

    Datasets with a malformed line get `status` 'malformed' and null counts; the rest get 'ok'.
    """
    job = _Counting.of(colors, repetitions, method, seed, draws, prime)
    return _build_graph_reports(
        parse_lines(read_line_files(spark, root)), ["dataset"], job
    )


def report_files(spark: SparkSession, root: str) -> DataFrame:
    """Compute the `report_file` counts and a `status` for every file under `root` in one job."""
    reversed_edges = reverse_edges(parse_lines(read_line_files(spark, root)))
    report = _build_graph_reports(reversed_edges, FILE_KEY, _Counting.of(1, 1, EXACT))
    return report.drop("colors", "repetitions")


def count_edges_if_valid(parsed: DataFrame, by: Sequence[str]) -> Staged:
    """Return each graph's parsed line count as `edges`, or null if any line is malformed."""
    return stage(
        aggregate(parsed, by, edges="if(count(src) = count(*), count(*), NULL)")
    )


def _build_graph_reports(
    lines: DataFrame, by: Sequence[str], job: _Counting
) -> DataFrame:
    parsed = materialize(lines.select(*by, *ENDPOINTS))
    edge_counts = count_edges_if_valid(parsed, by)
    valid_edges = skew_join(parsed, edge_counts.where("edges IS NULL"), by, "left_anti")
    status_sql = "if(edges IS NULL, 'malformed', 'ok') AS status"
    report = job.report(valid_edges, edge_counts.frame, by)
    return report.selectExpr(
        *by, status_sql, "edges", "colors", "repetitions", "triangles"
    )


def _with_report_labels(
    report: DataFrame, dataset: str | None, method: str
) -> DataFrame:
    dataset_col = lit(dataset).cast("string").alias("dataset")
    return report.select(dataset_col, lit(method).alias("method"), "*")
