"""Long-running triangle counts that checkpoint partial results so interrupted runs can resume.

A results directory belongs to one input graph. Partial results are stored with their colouring,
and results for any other colouring are neither reused nor reported.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import batched, combinations, combinations_with_replacement, islice
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit

from trefoil.arguments import require_positive
from trefoil.functions.coloring import Coloring
from trefoil.functions.literals import literal_table
from trefoil.operators.colors import (
    TRIPLE_COLUMNS,
    triangles_per_triple,
    rows_per_triple,
)
from trefoil.operators.graph import Graph
from trefoil.operators.trials import (
    SamplePool,
    validate_colorings,
    compute_sample_statistics,
)
from trefoil.runtime.aggregates import sum_by
from trefoil.runtime.staging import temporary_tables
from trefoil.sources.batch_tables import BatchLog

_TRIPLE_SCHEMA = "c1 int, c2 int, c3 int"


def resume_trials(
    edges: DataFrame,
    colorings: Sequence[Coloring],
    path: str,
    trials_per_step: int = 5,
    max_steps: int | None = None,
    pool: SamplePool | None = None,
) -> DataFrame:
    """Run the trials missing from the table at `path`, stopping after `max_steps` if given.

    Returns `(trial, kept_edges, triangles)` for the trials stored so far. Given a `pool` built
    from the same edges, each step samples from the pool instead of rescanning the raw rows.
    """
    validate_colorings(colorings)
    spark = edges.sparkSession
    schema = "coloring string, trial bigint, kept_edges bigint, triangles bigint"
    log = BatchLog(spark, path, schema)
    by_name = {_name(coloring): coloring for coloring in colorings}

    def read_results() -> DataFrame:
        return log.read().where(col("coloring").isin(*by_name))

    completed = {row.coloring for row in read_results().take(len(by_name))}
    pending = [name for name in by_name if name not in completed]
    # Each step drops the tables it stages, so populate the pool before the first step.
    source = pool.graph_for(colorings) if pool and pending else edges

    def compute_batch(names: Sequence[str]) -> DataFrame:
        labels = [(by_name[name].trial, name) for name in names]
        results = compute_sample_statistics(source, [by_name[name] for name in names])
        return results.join(
            literal_table(spark, "trial bigint, coloring string", labels), "trial"
        )

    _run_steps(log, pending, compute_batch, trials_per_step, max_steps)
    return read_results().select("trial", "kept_edges", "triangles")


def resume_exact_count(
    edges: DataFrame,
    coloring: Coloring,
    path: str,
    triples_per_step: int = 5,
    max_steps: int | None = None,
) -> DataFrame:
    """Compute counts for the colour triples missing from `path`, stopping after `max_steps`.

    Returns `(c1, c2, c3, edges, triangles, total_triangles)` for the triples stored so far.
    The total is null until every triple is stored.
    """
    schema = f"coloring string, {_TRIPLE_SCHEMA}, edges bigint, triangles bigint"
    log = BatchLog(edges.sparkSession, path, schema)

    def read_results() -> DataFrame:
        results = log.read().where(col("coloring") == _name(coloring))
        return results.select(*TRIPLE_COLUMNS, "edges", "triangles")

    def compute_batch(batch_triples: Sequence[tuple[int, ...]]) -> DataFrame:
        counts = _count_triples(edges, coloring, batch_triples)
        return counts.withColumn("coloring", lit(_name(coloring)))

    # Steps are committed atomically and in order, so the stored triples form a prefix.
    triples = combinations_with_replacement(range(coloring.colors), 3)
    _run_steps(
        log,
        islice(triples, read_results().count(), None),
        compute_batch,
        triples_per_step,
        max_steps,
    )
    is_complete = f"count(*) = {comb(coloring.colors + 2, 3)}"
    total = read_results().selectExpr(f"if({is_complete}, sum(triangles), NULL)")
    return read_results().withColumn("total_triangles", total.scalar())


def _run_steps(
    log: BatchLog,
    pending: Iterable,
    compute_batch: Callable[[Sequence], DataFrame],
    step_size: int,
    max_steps: int | None,
) -> None:
    """Process pending items in batches, appending each batch's results to `log` atomically."""
    require_positive(step_size=step_size)
    for batch in islice(batched(pending, step_size), max_steps):
        with temporary_tables():
            log.append(log.next_batch(), compute_batch(batch))


def _count_triples(
    edges: DataFrame, coloring: Coloring, triples: Sequence[tuple[int, ...]]
) -> DataFrame:
    """Count edges and triangles for the given colour triples, using only the relevant edges."""
    color_pairs = {pair for triple in triples for pair in combinations(triple, 2)}
    src_color = coloring.color("src")
    dst_color = coloring.color("dst")
    pair_key = least(src_color, dst_color).cast("long") * coloring.colors + greatest(
        src_color, dst_color
    )
    is_relevant = pair_key.isin(
        [low * coloring.colors + high for low, high in color_pairs]
    )
    graph = Graph.from_edges(edges.where(is_relevant))
    requested = literal_table(edges.sparkSession, _TRIPLE_SCHEMA, triples).selectExpr(
        "*", "1 AS wanted"
    )
    counts = sum_by(
        TRIPLE_COLUMNS,
        requested,
        rows_per_triple(graph.edges(), coloring),
        triangles_per_triple(graph, coloring),
    )
    return counts.where("wanted = 1").drop("wanted")


def _name(coloring: Coloring) -> str:
    formula = (
        f"({coloring.a}x + {coloring.b}) mod {coloring.prime} mod {coloring.colors}"
    )
    return f"trial {coloring.trial}: {formula}"
