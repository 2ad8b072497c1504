"""Accuracy and convergence analysis for colour-sampling triangle count estimates."""

import statistics
from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when

from trefoil.functions.coloring import Coloring, is_monochromatic
from trefoil.functions.literals import explode_literals, literal_table
from trefoil.operators.graph import Graph
from trefoil.operators.trials import (
    TRIAL_KEY,
    TRIAL_SCALE,
    explode_trials,
    validate_colorings,
    create_trials_df,
    triangle_trials,
)
from trefoil.operators.triangles import VERTICES, count_edge_triangles, list_triangles
from trefoil.runtime.aggregates import aggregate, sum_by
from trefoil.runtime.staging import temporary_tables


def accuracy_by_colors(edges: DataFrame, colorings: Sequence[Coloring]) -> DataFrame:
    """Return the min, median and max estimate and the median's relative error per colour count."""
    colorings = [
        replace(coloring, trial=index) for index, coloring in enumerate(colorings)
    ]
    validate_colorings(colorings)
    trial_rows = list_triangles(edges).select("*", explode_trials(colorings))
    contributions = trial_rows.select(
        *TRIAL_KEY, _estimate_contribution(colorings), lit(1).alias("triangles")
    )
    all_trials = create_trials_df(edges.sparkSession, colorings).select(*TRIAL_KEY)
    summary = aggregate(
        sum_by(TRIAL_KEY, contributions, all_trials),
        ["colors"],
        min_estimate="min(estimate)",
        median_estimate="median(estimate)",
        max_estimate="max(estimate)",
        triangles="max(triangles)",
    )
    relative_error = (
        "try_divide(median_estimate - triangles, triangles) AS relative_error"
    )
    return summary.selectExpr("*", relative_error)


def forecast_error(edges: DataFrame, color_counts: Sequence[int]) -> DataFrame:
    """Return a single trial's expected sample size and standard error for each colour count C.

    With independent colours, T triangles and K pairs of triangles sharing an edge, the variance is
    T * (C^2 - 1) + 2K * (C - 1).
    """
    edge_support = count_edge_triangles(Graph.from_edges(edges))
    totals = sum_by(
        [],
        edge_support.selectExpr(
            "1 AS edges", "support", "support * (support - 1D) AS pairs"
        ),
    )
    variance = "support div 3 * (pow(colors, 2) - 1) + pairs * (colors - 1)"
    return totals.select(
        "*", explode_literals("colors int", zip(color_counts))
    ).selectExpr(
        "colors",
        "edges / colors AS expected_edges",
        f"sqrt({variance}) AS standard_error",
        f"try_divide(sqrt({variance}), support div 3) AS relative_error",
    )


def audit_coloring_bias(
    edges: DataFrame, colorings: Sequence[Coloring], by: Sequence[str]
) -> DataFrame:
    """Per graph, count triangles whose ids bias the hash and compare estimates to the exact count."""
    validate_colorings(colorings)
    r1, r2, r3 = (f"pmod({vertex}, {colorings[0].prime})" for vertex in VERTICES)
    # Both id differences of an evenly spaced triangle fit in 64 bits, so an overflow rules it out.
    count_exprs = {
        "triangles": "1",
        "congruent_triangles": f"int({r1} = {r2} OR {r2} = {r3} OR {r1} = {r3})",
        "evenly_spaced_triangles": "int(try_subtract(v2, v1) = try_subtract(v3, v2))",
    }
    flagged = list_triangles(edges, by).withColumns(
        {k: expr(v) for k, v in count_exprs.items()}
    )
    group_keys = [*by, *TRIAL_KEY]
    contributions = flagged.select("*", explode_trials(colorings)).select(
        *group_keys, *count_exprs, _estimate_contribution(colorings)
    )
    all_trials = (
        edges.select(*by)
        .distinct()
        .select(*by, explode_trials(colorings))
        .select(*group_keys)
    )
    summary = aggregate(
        sum_by(group_keys, contributions, all_trials),
        by,
        **{name: f"max({name})" for name in count_exprs},
        mean_estimate="avg(estimate)",
        median_estimate="median(estimate)",
    )
    return summary.selectExpr("*", "try_divide(median_estimate, triangles) AS ratio")


def trials_until_stable(
    edges: DataFrame,
    colorings: Sequence[Coloring],
    tolerance: Fraction = Fraction(2, 100),
    min_trials: int = 3,
) -> DataFrame:
    """Run trials in order until the relative standard error of the mean is at most `tolerance`.

    Each batch of trials doubles the total, so the edges are scanned a logarithmic number of
    times. Returns `(trial, estimate, running_median, stable)` up to the first stable trial.
    """
    if min_trials < 2:
        raise ValueError("A standard error needs at least two trials")
    estimates: list[int] = []
    history = []
    stable = False
    while not stable and len(estimates) < len(colorings):
        batch = colorings[len(estimates) : max(min_trials, 2 * len(estimates))]
        with temporary_tables():
            estimates_by_trial = dict(triangle_trials(edges, batch).take(len(batch)))
        for coloring in batch:
            estimates.append(estimates_by_trial[coloring.trial])
            stable = len(estimates) >= min_trials and _has_converged(
                estimates, tolerance
            )
            history.append(
                (coloring.trial, estimates[-1], statistics.median(estimates), stable)
            )
            if stable:
                break
    schema = "trial bigint, estimate bigint, running_median double, stable boolean"
    return literal_table(edges.sparkSession, schema, history)


def _has_converged(estimates: Sequence[int], tolerance: Fraction) -> bool:
    values = [Fraction(estimate) for estimate in estimates]
    return (
        statistics.variance(values) / len(values)
        <= (tolerance * statistics.mean(values)) ** 2
    )


def _estimate_contribution(colorings: Sequence[Coloring]) -> Column:
    """Return each (triangle, trial) row's contribution to that trial's estimate."""
    return when(
        is_monochromatic(VERTICES, colorings[0].prime), expr(TRIAL_SCALE)
    ).alias("estimate")
