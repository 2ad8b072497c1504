"""Estimate triangle counts from repeated colour-sampling trials.

A trial samples the edges whose endpoints share a colour and scales their triangle count by
colors^2. All trials of a job run in one Spark plan, and together cost at most about one exact
count.

The linear hash is only pairwise independent. Triangles whose ids are evenly spaced or equal
modulo the prime are overestimated; `accuracy.audit_coloring_bias` detects such graphs.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, explode, expr, inline

from trefoil.functions.coloring import (
    Coloring,
    row_color_sql,
    is_monochromatic,
    is_monochromatic_in_any,
)
from trefoil.functions.literals import literal_array, single_row
from trefoil.operators.colors import monochromatic_edges
from trefoil.operators.edges import ENDPOINTS, drop_null_endpoints
from trefoil.operators.graph import CORNERS, Graph
from trefoil.operators.triangles import count_triangles
from trefoil.runtime.aggregates import aggregate, sum_by
from trefoil.runtime.joins import HotKeys

APPROXIMATE = "approximate"
EXACT = "exact"
# The methods in the order of their numeric mode flags: 0 approximate, 1 exact.
METHODS = (APPROXIMATE, EXACT)

TRIAL_KEY = ("colors", "trial")
# Scale factor applied to each sampled triangle.
TRIAL_SCALE = "bigint(colors) * colors"

# Assumed cost of searching a graph's wedges, relative to building its adjacency lists.
_SEARCH_COST = 2


def validate_method(method: str) -> None:
    """Raise `ValueError` if `method` is not one of `METHODS`."""
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}, not {method!r}")


def validate_colorings(colorings: Sequence[Coloring]) -> None:
    """Raise `ValueError` if the colourings cannot produce valid estimates."""
    if len({coloring.prime for coloring in colorings}) != 1:
        raise ValueError(
            "Trials need at least one colouring, and all with the same prime"
        )
    if len({coloring.trial for coloring in colorings}) < len(colorings):
        raise ValueError("Every colouring needs a trial number of its own")
    if any(coloring.colors > coloring.prime for coloring in colorings):
        raise ValueError(f"An estimate can use at most {colorings[0].prime} colours")


def build_trial_array(colorings: Sequence[Coloring]) -> Column:
    """Build a literal array of `(trial, colors, a, b)` structs."""
    trial_params = [(c.trial, c.colors, c.a, c.b) for c in colorings]
    return literal_array("trial bigint, colors int, a bigint, b bigint", trial_params)


def explode_trials(colorings: Sequence[Coloring]) -> Column:
    """Return a generator expression for the columns `trial`, `colors`, `a` and `b`."""
    return inline(build_trial_array(colorings))


def create_trials_df(spark: SparkSession, colorings: Sequence[Coloring]) -> DataFrame:
    """Create a DataFrame with one row `(trial, colors, a, b)` per colouring."""
    return single_row(spark).select(explode_trials(colorings))


def explode_monochromatic_trials(
    df: DataFrame, colorings: Sequence[Coloring], vertex_cols: Sequence[str]
) -> DataFrame:
    """Emit each row once per trial in which all of its `vertex_cols` have the same colour."""
    is_sampled = is_monochromatic(vertex_cols, colorings[0].prime)
    return df.select("*", explode_trials(colorings)).where(is_sampled).drop("a", "b")


def is_separate_search_cheaper(colorings: Sequence[Coloring]) -> bool:
    """Return whether searching each trial's sample costs less than searching their union once.

    A sample with a fraction s of the edges contains a fraction s^2 of the wedges.
    """
    fractions = [1 / coloring.colors for coloring in colorings]
    union_fraction = 1 - math.prod(1 - fraction for fraction in fractions)
    return (
        sum(s + _SEARCH_COST * s**2 for s in fractions)
        <= union_fraction + _SEARCH_COST * union_fraction**2
    )


class SamplePool:
    """A graph shared across small batches of trials, built lazily from the raw edges.

    Trial results are not cached. Sharing is worthwhile with few colours, where samples overlap.
    """

    def __init__(self, edges: DataFrame, colorings: Sequence[Coloring]) -> None:
        self._edges = edges
        self._colorings = colorings
        self._graph: Graph | None = None

    def graph_for(self, colorings: Sequence[Coloring]) -> Graph:
        """Return a graph containing every edge sampled by any of the given trials."""
        if not set(colorings) <= set(self._colorings):
            raise ValueError("A pool serves only the colourings that it was made for")
        if self._graph is None:
            edge_rows = self._edges.select(*ENDPOINTS)
            # Unless separate searches are cheaper, the filter drops too few edges to be worthwhile.
            if is_separate_search_cheaper(self._colorings):
                predicates = [c.color("src") == c.color("dst") for c in self._colorings]
                edge_rows = edge_rows.where(array_contains(array(*predicates), True))
            self._graph = Graph.from_edges(edge_rows)
        return self._graph


def _build_sample_graphs(graph: Graph, colorings: Sequence[Coloring]) -> Graph:
    """Build one subgraph per trial. Filtering preserves adjacency list order and partitioning."""
    trials = explode_trials(colorings)
    prime = colorings[0].prime

    def split_by_trial(adjacency_lists: DataFrame) -> DataFrame:
        colored_lists = adjacency_lists.select("*", trials).withColumn(
            "color", expr(row_color_sql("low", prime))
        )
        sampled_neighbors = expr(
            f"filter(highs, high -> {row_color_sql('high', prime)} = color)"
        )
        return _filter_adjacency_lists(colored_lists, sampled_neighbors, TRIAL_KEY)

    hubs = graph.hubs
    if hubs.count:
        salts = hubs.table.select("*", trials).select(*TRIAL_KEY, *hubs.table.columns)
        hubs = HotKeys(salts, hubs.count * len(colorings))
    return Graph(graph.lists.repeat(len(colorings), split_by_trial), TRIAL_KEY, hubs)


def _union_samples(graph: Graph, colorings: Sequence[Coloring]) -> Graph:
    """Return the subgraph of edges sampled by at least one trial."""
    trial_params = build_trial_array(colorings)
    prime = colorings[0].prime
    sampled_neighbors = F.filter(
        "highs",
        lambda high: is_monochromatic_in_any(["low", high], trial_params, prime),
    )
    return replace(
        graph,
        lists=replace(
            graph.lists,
            frame=_filter_adjacency_lists(graph.lists.frame, sampled_neighbors),
        ),
    )


def _filter_adjacency_lists(
    adjacency_lists: DataFrame, sampled_neighbors: Column, by: Sequence[str] = ()
) -> DataFrame:
    # Use explode: Spark would push the filter below a plain projection and compute colours twice.
    highs = explode(array(sampled_neighbors)).alias("highs")
    return adjacency_lists.select(*by, "low", highs).where("size(highs) > 0")


class _TrialSamples:
    """The monochromatic edges and triangles of several trials, tagged with `trial` and `colors`.

    Each sample is searched as a separate graph, unless the samples overlap so much that it is
    cheaper to search their union once and assign the results to trials afterwards. Given a single
    prebuilt `Graph`, samples are taken by filtering its adjacency lists, without a shuffle.
    """

    def __init__(
        self,
        edges: DataFrame | Graph,
        colorings: Sequence[Coloring],
        by: Sequence[str] = (),
    ) -> None:
        validate_colorings(colorings)
        self._source = edges
        self._colorings = colorings
        self._apart = is_separate_search_cheaper(colorings)
        if isinstance(edges, Graph):
            build_samples = _build_sample_graphs if self._apart else _union_samples
            self._graph = build_samples(edges, colorings)
            return
        edge_rows = edges.select(*by, *ENDPOINTS)
        if self._apart:
            edge_rows = explode_monochromatic_trials(edge_rows, colorings, ENDPOINTS)
            by = [*by, *TRIAL_KEY]
        else:
            edge_rows = edge_rows.where(
                is_monochromatic_in_any(
                    ENDPOINTS, build_trial_array(colorings), colorings[0].prime
                )
            )
        self._graph = Graph.from_edges(edge_rows, by)

    def edges(self) -> DataFrame:
        if isinstance(self._source, Graph):
            return explode_monochromatic_trials(
                self._source.edges(), self._colorings, ENDPOINTS
            )
        return self._per_trial(self._graph.edges(), ENDPOINTS)

    def triangles(self) -> DataFrame:
        """Return the sampled triangles, each with its contribution to its trial's `estimate`."""
        triangles = self._per_trial(self._graph.triangles(), CORNERS)
        return triangles.withColumn("estimate", expr(TRIAL_SCALE))

    def _per_trial(self, df: DataFrame, vertex_cols: Sequence[str]) -> DataFrame:
        return (
            df
            if self._apart
            else explode_monochromatic_trials(df, self._colorings, vertex_cols)
        )


def approx_triangle_count(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Return one row with a single trial's estimate in `triangles`."""
    validate_colorings([coloring])
    counts = count_triangles(monochromatic_edges(edges, coloring))
    return counts.selectExpr(f"triangles * {coloring.colors**2}L AS triangles")


def triangle_trials(
    edges: DataFrame,
    colorings: Sequence[Coloring],
    method: str = APPROXIMATE,
    by: Sequence[str] = (),
    graphs: DataFrame | None = None,
) -> DataFrame:
    """Return `(*by, trial, triangles)` per graph and colouring, with 0 if a trial finds none.

    Passing the distinct `by` values as `graphs` saves a scan. The exact count does not depend on
    the colouring, so it is computed once for all trials.
    """
    validate_method(method)
    if not by:
        graphs = single_row(edges.sparkSession)
    elif graphs is None:
        graphs = drop_null_endpoints(edges).select(*by).distinct()
    if method == EXACT:
        counts = sum_by(by, Graph.from_edges(edges, by).triangle_terms(), graphs)
        return counts.select("*", explode_trials(colorings)).select(
            *by, "trial", "triangles"
        )
    group_keys = [*by, "trial"]
    partial_estimates = (
        _TrialSamples(edges, colorings, by)
        .triangles()
        .selectExpr(*group_keys, "estimate AS triangles")
    )
    return sum_by(
        group_keys,
        partial_estimates,
        graphs.select(*by, explode_trials(colorings)).select(*group_keys),
    )


def summarize_trials(
    trials: DataFrame, method: str = APPROXIMATE, by: Sequence[str] = ()
) -> DataFrame:
    """Return each graph's count: the median of approximate trials, or the last exact trial."""
    validate_method(method)
    agg_sql = (
        "median(triangles)" if method == APPROXIMATE else "max_by(triangles, trial)"
    )
    return aggregate(trials, by, triangles=agg_sql)


def with_median_estimate(trials: DataFrame) -> DataFrame:
    """Add `median_estimate`, the median of `estimate` across one graph's trials, to each row."""
    summary = aggregate(
        trials, [], trials="collect_list(struct(*))", median_estimate="median(estimate)"
    )
    return summary.selectExpr("inline(trials)", "median_estimate")


def estimate_per_trial(edges: DataFrame, colorings: Sequence[Coloring]) -> DataFrame:
    """Return `(trial, a, b, estimate, median_estimate)` for reproducing and checking each trial."""
    trial_params = create_trials_df(edges.sparkSession, colorings)
    estimates = trial_params.join(triangle_trials(edges, colorings), "trial")
    return with_median_estimate(
        estimates.selectExpr("int(trial) AS trial", "a", "b", "triangles AS estimate")
    )


def compute_sample_statistics(
    edges: DataFrame | Graph, colorings: Sequence[Coloring]
) -> DataFrame:
    """Return each trial's sample size and estimate as `(trial, kept_edges, triangles)`."""
    samples = _TrialSamples(edges, colorings)
    sampled_edges = samples.edges().selectExpr("trial", "1 AS kept_edges")
    return sum_by(
        ["trial"],
        sampled_edges,
        samples.triangles().selectExpr("trial", "estimate AS triangles"),
        create_trials_df(sampled_edges.sparkSession, colorings).select("trial"),
    )


def compute_estimate_range(
    edges: DataFrame, colorings: Sequence[Coloring], by: Sequence[str]
) -> DataFrame:
    """Return the minimum, median and maximum estimate for each graph."""
    return aggregate(
        triangle_trials(edges, colorings, APPROXIMATE, by),
        by,
        min_estimate="min(triangles)",
        median_estimate="median(triangles)",
        max_estimate="max(triangles)",
    )


def estimate_per_vertex(edges: DataFrame, colorings: Sequence[Coloring]) -> DataFrame:
    """Return each vertex's mean estimate as `(vertex, estimate, trials_hit)`.

    `trials_hit` is the number of trials that sampled a triangle containing the vertex.
    """
    triangles = _TrialSamples(edges, colorings).triangles()
    partial_estimates = triangles.selectExpr(
        "explode(array(low, mid, high)) AS vertex", "trial", "estimate"
    )
    vertices = edges.where("src != dst").selectExpr(
        "explode(array(src, dst)) AS vertex"
    )
    return aggregate(
        sum_by(["vertex", "trial"], partial_estimates, vertices),
        ["vertex"],
        estimate=f"sum(estimate) / {len(colorings)}",
        trials_hit="int(count(trial))",
    )
