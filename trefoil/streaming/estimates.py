"""Streaming jobs that estimate the triangle count from a sample of the edges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trefoil.arguments import require_positive
from trefoil.functions.coloring import Coloring
from trefoil.functions.literals import explode_literals, literal_table
from trefoil.functions.measures import seeded_uniform
from trefoil.operators.changes import added_links, filter_usable_events
from trefoil.operators.edges import ENDPOINTS
from trefoil.operators.graph import Graph
from trefoil.operators.stores import EdgeStore
from trefoil.operators.trials import (
    explode_monochromatic_trials,
    validate_colorings,
    with_median_estimate,
)
from trefoil.runtime.aggregates import sum_by
from trefoil.runtime.ordering import with_position
from trefoil.runtime.staging import stage
from trefoil.sources.batch_tables import BatchLog, SnapshotTable
from trefoil.streaming.job import StreamJob


class ColorEstimates(StreamJob):
    """Maintains each trial's color-sampling estimate as edges are added and removed.

    A trial stores only its monochromatic edges. Each batch appends a row per trial to `estimates`.
    """

    _TRIAL = {"trial": "bigint", "colors": "int"}

    def __init__(
        self, spark: SparkSession, folder: str, colorings: Sequence[Coloring]
    ) -> None:
        super().__init__(spark, folder)
        validate_colorings(colorings)
        schema = (
            "trial bigint, kept_edges bigint, estimate bigint, median_estimate double"
        )
        self.estimates = BatchLog(spark, f"{folder}/estimates", schema)
        self.samples = EdgeStore(spark, f"{folder}/samples", self._TRIAL)
        self._colorings = colorings

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return explode_monochromatic_trials(
            filter_usable_events(stream_df).drop("received_at"),
            self._colorings,
            ENDPOINTS,
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        edge_deltas_df, triangle_deltas_df = self.samples.merge_with_steps(
            batch_id, batch_df
        )
        totals_df = sum_by(
            ["trial"],
            literal_table(
                self.spark, "trial bigint", [(c.trial,) for c in self._colorings]
            ),
            self.estimates.latest(before=batch_id).drop("median_estimate"),
            edge_deltas_df.selectExpr("trial", "step AS kept_edges"),
            triangle_deltas_df.selectExpr(
                "trial", "bigint(step) * colors * colors AS estimate"
            ),
        )
        self.estimates.append(batch_id, with_median_estimate(totals_df))

    def result(self) -> DataFrame:
        return self.estimates.latest()


class ReservoirEstimates(StreamJob):
    """Estimates the triangle count over all added edges from fixed-size samples.

    Each edge has a hash-based priority, and each budget keeps the edges with the lowest values.
    The sample is uniform regardless of duplicates. Only the largest budget's `sample` is stored,
    since the smaller ones are prefixes of it. If the lowest rejected priority is t, a triangle is
    sampled with probability t^3 (Duffield, Lund and Thorup 2007).
    """

    def __init__(
        self, spark: SparkSession, folder: str, budgets: Sequence[int], seed: int = 0
    ) -> None:
        super().__init__(spark, folder)
        require_positive(budget=min(budgets))
        estimates_schema = (
            "budget int, threshold double, kept_edges bigint, estimate double"
        )
        self.estimates = BatchLog(spark, f"{folder}/estimates", estimates_schema)
        sample_schema = "src bigint, dst bigint, priority double"
        self.sample = SnapshotTable(spark, f"{folder}/sample", sample_schema)
        self._budgets = sorted(set(budgets))
        self._seed = seed

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return added_links(stream_df).select(
            *ENDPOINTS, seeded_uniform(self._seed, *ENDPOINTS).alias("priority")
        )

    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        # The sample is written last, so its presence marks the batch as committed.
        if self.sample.has(batch_id):
            return
        max_budget = self._budgets[-1]
        previous_df = self.estimates.latest(before=batch_id).select(
            "budget", "threshold"
        )
        thresholds = dict.fromkeys(self._budgets, 1.0) | dict(
            previous_df.take(len(self._budgets))
        )
        candidates_df = batch_df.where(col("priority") < thresholds[max_budget])
        ranked_df = with_position(
            self.sample.read().unionByName(candidates_df).distinct(),
            [],
            ["priority", *ENDPOINTS],
        )
        threshold_exprs = {
            f"at{b}": f"max(if(position = {b + 1}, priority, NULL))"
            for b in self._budgets
        }
        staged = stage(
            ranked_df.where(f"position <= {max_budget + 1}"), **threshold_exprs
        )
        for budget in self._budgets:
            thresholds[budget] = staged.totals[f"at{budget}"] or thresholds[budget]

        sample_df = staged.frame.where(f"position <= {max_budget}")
        self.estimates.append(
            batch_id, self._estimate(sample_df, staged.rows, thresholds)
        )
        self.sample.replace(batch_id, sample_df)

    def result(self) -> DataFrame:
        return self.estimates.latest().drop("threshold")

    def _estimate(
        self, sample_df: DataFrame, num_edges: int, thresholds: dict[int, float]
    ) -> DataFrame:
        schema = "budget int, threshold double, kept_edges bigint"
        budget_rows = [
            (budget, thresholds[budget], min(budget, num_edges))
            for budget in self._budgets
        ]
        graph = Graph.from_simple_edges(sample_df, "position")
        triangles_df = graph.triangles().select(
            "*", explode_literals(schema, budget_rows)
        )
        budgets_df = literal_table(self.spark, schema, budget_rows)
        key_cols = budgets_df.columns
        within_budget_df = triangles_df.where(
            "greatest(low_mid, low_high, mid_high) <= budget"
        )
        counts_df = sum_by(
            key_cols,
            within_budget_df.selectExpr(*key_cols, "1 AS triangles"),
            budgets_df,
        )
        return counts_df.selectExpr(
            *key_cols, "triangles / pow(threshold, 3) AS estimate"
        )
