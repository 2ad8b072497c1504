"""Process a table of triangle count requests in a single job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trefoil.functions.coloring import (
    Coloring,
    is_monochromatic,
    is_monochromatic_in_any,
)
from trefoil.functions.literals import explode_literals
from trefoil.operators.edges import ENDPOINTS
from trefoil.operators.graph import CORNERS, Graph
from trefoil.operators.reports import count_edges_if_valid
from trefoil.operators.trials import validate_colorings
from trefoil.runtime.aggregates import aggregate
from trefoil.runtime.joins import skew_join
from trefoil.runtime.staging import Staged, materialize, stage
from trefoil.sources.edge_list import parse_lines

_RUN_KEY = ("dataset", "colors", "a", "b")


def process_requests(
    requests: DataFrame, lines: DataFrame, colorings: Sequence[Coloring]
) -> DataFrame:
    """Validate and process requests `(request_id, colors, repetitions, mode_flag, dataset)`.

    A request for n repetitions uses `a` and `b` of the first n `colorings`. Returns
    `(request_id, status, edges, triangles)`; a failed request reports the reason in its status
    and does not affect the others. Each dataset is parsed and searched once, and only if a
    request with valid arguments references it.
    """
    validate_colorings(colorings)
    prime = colorings[0].prime
    validated = stage(_validate_arguments(requests, len(colorings), prime))
    requested_lines = skew_join(
        lines.select("dataset", "line"),
        validated.where("fault IS NULL"),
        ["dataset"],
        "left_semi",
    )
    parsed = materialize(parse_lines(requested_lines).select("dataset", *ENDPOINTS))
    edge_counts = count_edges_if_valid(parsed, ["dataset"]).select("*", "true AS found")
    status = expr(
        "coalesce(fault, CASE WHEN found IS NULL THEN 'no_dataset'"
        " WHEN edges IS NULL THEN 'malformed' ELSE 'ok' END)"
    )
    with_status = skew_join(
        validated.frame, edge_counts, ["dataset"], "left"
    ).withColumn("status", status)

    runs = _expand_to_runs(with_status.where("status = 'ok'"), colorings)
    counts = _count_monochromatic_triangles(
        parsed, runs.select(*_RUN_KEY).distinct(), prime
    )
    results = aggregate(
        skew_join(runs, counts, _RUN_KEY, "left"),
        ["request_id", "status", "edges"],
        triangles="median(coalesce(triangles, 0) * colors * colors)",
    )
    failures = with_status.where("status != 'ok'").select("request_id", "status")
    return results.unionByName(failures, allowMissingColumns=True)


def _validate_arguments(requests: DataFrame, max_trials: int, prime: int) -> DataFrame:
    error_sql = f"""CASE
        WHEN colors IS NULL OR colors < 1 OR colors > {prime} AND mode_flag = 0 THEN 'bad_colors'
        WHEN repetitions IS NULL OR repetitions NOT BETWEEN 1 AND {max_trials} THEN 'bad_repetitions'
        WHEN mode_flag IS NULL OR mode_flag NOT IN (0, 1) THEN 'bad_mode'
    END"""
    return requests.withColumn("fault", expr(error_sql))


def _expand_to_runs(requests: DataFrame, colorings: Sequence[Coloring]) -> DataFrame:
    """Return one row per request and trial. An exact count is one trial with a single colour."""
    normalized = requests.withColumns(
        {
            name: expr(f"if(mode_flag = 1, 1, {name})")
            for name in ("colors", "repetitions")
        }
    )
    hash_params = [
        (index, coloring.a, coloring.b)
        for index, coloring in enumerate(colorings, start=1)
    ]
    trials = normalized.select(
        "*", explode_literals("place int, a bigint, b bigint", hash_params)
    )
    return trials.where("place <= repetitions")


def _count_monochromatic_triangles(
    edges: DataFrame, runs: DataFrame, prime: int
) -> Staged:
    # Colourings with fewer colours match more edges, so check them first to short-circuit.
    colorings_sql = "sort_array(collect_list(struct(colors, a, b)))"
    colorings = stage(aggregate(runs, ["dataset"], draws=colorings_sql))
    sample = skew_join(edges, colorings, ["dataset"]).where(
        is_monochromatic_in_any(ENDPOINTS, "draws", prime)
    )
    triangles = Graph.from_edges(sample.drop("draws"), ["dataset"]).triangles()
    candidates = skew_join(triangles, colorings, ["dataset"]).selectExpr(
        "*", "inline(draws)"
    )
    monochromatic = candidates.where(is_monochromatic(CORNERS, prime))
    return stage(aggregate(monochromatic, _RUN_KEY, triangles="count(*)"))
