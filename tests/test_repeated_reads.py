"""Tests that operators limit repeated scans of large tables and still handle dirty input."""

import random
import re
from itertools import combinations
from math import comb

import pytest
from pyarrow.dataset import dataset

from tests import brute_force
from tests.support import (
    TINY_LIMITS,
    assert_same_rows,
    frame,
    collect_sorted,
    session_settings,
)
from trefoil.functions.coloring import draw_colorings
from trefoil.functions.measures import choose_three
from trefoil.operators.graph import Graph
from trefoil.operators.motifs import _observe_sums, count_four_vertex_motifs
from trefoil.operators.resumable import resume_trials
from trefoil.operators.suggestions import suggest_closing_edges
from trefoil.operators.trials import SamplePool
from trefoil.plans.estimates import resumable_triangle_trials
from trefoil.runtime.staging import Staged, materialize
from trefoil.sources.tables import SCHEMAS

INVALID_EDGES = [(None, None), (None, 1), (2, None), (3, 3), (3, 3)]


def with_dirty_rows(rows):
    return [*rows, *rows[::3], *(row[::-1] for row in rows[::2]), *INVALID_EDGES]


@pytest.fixture
def on_disk(spark, tmp_path):
    """Return a helper that writes rows to Parquet so that every read counts as a file scan."""

    def create_table(rows, name="graph_edges", schema="src bigint, dst bigint"):
        frame(spark, rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return spark.read.parquet(f"{tmp_path}/{name}.parquet")

    return create_table


@pytest.fixture
def measured(spark, monkeypatch, capsys):
    """Return a job runner that reports the result and total rows across the plans' file scans."""
    df_class = type(spark.range(0))

    def with_explain(action):
        def wrapper(df):
            df.explain("formatted")
            return action(df)

        return wrapper

    def run_and_measure(job):
        with monkeypatch.context() as patch:
            patch.setattr(
                df_class, "write", property(with_explain(df_class.write.fget))
            )
            patch.setattr(df_class, "count", with_explain(df_class.count))
            patch.setattr(df_class, "collect", with_explain(df_class.collect))
            result = collect_sorted(job())
        scanned_paths = re.findall(
            r"Location: \w+ \[file:([^,\]]+)", capsys.readouterr().out
        )
        return result, sum(dataset(path).count_rows() for path in scanned_paths)

    # Disable cleanup of staged tables so their rows can be counted after the job finishes.
    monkeypatch.setattr(Staged, "discard", lambda table: None)
    return run_and_measure


def test_suggestions_scan_cleaned_edges_only_three_times(on_disk, measured):
    rows = [
        pair for start in (0, 60) for pair in combinations(range(start, start + 60), 2)
    ]
    edges = on_disk(rows)
    suggestions, rows_scanned = measured(lambda: suggest_closing_edges(edges))
    assert not suggestions
    assert len(rows) < rows_scanned < 5 * len(rows)


def test_suggestions_scan_candidates_only_twice(on_disk, measured):
    rows = [
        (common_neighbor, vertex)
        for common_neighbor in (-1, -2)
        for vertex in range(200)
    ]
    rows += [(-3, vertex) for vertex in range(210)]
    # Vertex 0 has too many adjacent hubs to store inline, so its pairs need a second lookup.
    rows += [
        (hub, 1000 * leaf + hub) for hub in range(300, 309) for leaf in range(1, 202)
    ]
    rows += [(0, hub) for hub in range(300, 309)]
    edges = on_disk(rows)
    suggestions, rows_scanned = measured(
        lambda: suggest_closing_edges(edges, hub_degree=200)
    )
    assert suggestions == sorted(brute_force.link_recommendations(rows, 5, 3))
    assert rows_scanned < 2 * comb(200, 2) + 15 * len(rows)


@pytest.mark.parametrize(
    ("hub_degree", "min_common", "limits"),
    [(20, 3, {}), (12, 1, {}), (16, 4, TINY_LIMITS)],
)
def test_suggestions_exclude_existing_edges(spark, hub_degree, min_common, limits):
    rng = random.Random(7)
    rows = [
        (hub, n) for hub in range(11) for n in range(60) if rng.random() < (n % 6) / 6
    ]
    rows = with_dirty_rows(
        rows + [tuple(rng.sample(range(11, 70), 2)) for _ in range(200)]
    )
    with session_settings(spark, limits):
        suggestions = suggest_closing_edges(
            frame(spark, rows), 70, min_common, hub_degree
        )
        assert_same_rows(
            suggestions, brute_force.link_recommendations(rows, 70, min_common)
        )


@pytest.mark.parametrize("rows", [[], INVALID_EDGES])
def test_suggestions_are_empty_without_valid_edges(spark, rows):
    assert suggest_closing_edges(frame(spark, rows)).isEmpty()


def test_motif_sums_require_no_extra_scans(on_disk, measured):
    rows = [(left, right) for left in range(40) for right in range(40, 80)]
    edges = on_disk(rows)
    counts, rows_scanned = measured(lambda: count_four_vertex_motifs(edges))
    assert {motif: n for motif, n in counts if n} == {
        "star": 80 * comb(40, 3),
        "cycle": comb(40, 2) ** 2,
    }
    assert len(rows) < rows_scanned < 6 * len(rows)


def test_observed_sums_are_exact_beyond_64_bits(spark):
    degrees = [10**12 + 1, 10**12 + 2, 2]
    degrees_df = frame(spark, [(n,) for n in degrees], "degree bigint")
    observed_df, observation = _observe_sums(degrees_df, stars=choose_three("degree"))
    assert materialize(observed_df).columns == ["degree"]
    assert observation.get == {"stars": sum(comb(n, 3) for n in degrees)}


def test_four_clique_count_reuses_shuffle_exchange(spark):
    graph = Graph.from_edges(frame(spark, combinations(range(8), 2)))
    count_df = graph.four_cliques(materialize(graph.fans())).selectExpr("count(*)")
    assert collect_sorted(count_df) == [(comb(8, 4),)]
    assert "ReusedExchange" in count_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "rows",
    [
        [],
        INVALID_EDGES,
        with_dirty_rows([(0, leaf) for leaf in range(1, 6)]),
        with_dirty_rows(
            random.Random(3).sample(list(combinations(range(-6, 6), 2)), 38)
        ),
    ],
)
def test_motifs_ignore_duplicates_self_loops_and_null_endpoints(spark, rows):
    assert_same_rows(
        count_four_vertex_motifs(frame(spark, rows)),
        brute_force.four_vertex_motifs(rows),
    )


def expected_trials(rows, colorings):
    for coloring in colorings:
        endpoint_colors = [
            {brute_force.vertex_color(coloring, v) for v in edge}
            for edge in brute_force.simple(rows)
        ]
        yield coloring.trial, sum(
            len(colors) == 1 for colors in endpoint_colors
        ), brute_force.estimate(rows, coloring)


def test_resumable_trials_build_edge_list_once_and_only_if_needed(
    spark, on_disk, measured, tmp_path
):
    rows = with_dirty_rows(list(combinations(range(60), 2)))
    colorings = draw_colorings(4, 10, seed=1)
    on_disk(rows)
    on_disk(
        [(c.trial, c.a, c.b) for c in colorings],
        "trial_colorings",
        SCHEMAS["trial_colorings"],
    )
    for expected_scans in (2, 0):
        result, rows_scanned = measured(
            lambda: resumable_triangle_trials(
                spark, str(tmp_path), f"{tmp_path}/results"
            )
        )
        assert result == list(expected_trials(rows, colorings))
        assert rows_scanned // len(rows) == expected_scans


@pytest.mark.parametrize("limits", [{}, TINY_LIMITS])
@pytest.mark.parametrize("colors", [2, 4])
def test_pooled_trials_ignore_duplicates_self_loops_and_null_endpoints(
    spark, tmp_path, colors, limits
):
    vertex_ids = [-(2**63), 2**63 - 1, *range(-14, 14)]
    rows = with_dirty_rows(
        random.Random(5).sample(list(combinations(vertex_ids, 2)), 300)
    )
    edges = frame(spark, rows)
    colorings = draw_colorings(colors, 4, seed=2)
    with session_settings(spark, limits):
        result = resume_trials(
            edges, colorings, str(tmp_path), 3, pool=SamplePool(edges, colorings)
        )
    assert_same_rows(result, expected_trials(rows, colorings))


@pytest.mark.parametrize("rows", [[], INVALID_EDGES])
def test_pooled_restart_computes_only_missing_trials(spark, tmp_path, rows):
    clique = list(combinations(range(20), 2))
    colorings = draw_colorings(4, 3, seed=1)
    for edges in (frame(spark, clique), frame(spark, rows)):
        result = resume_trials(
            edges, colorings, str(tmp_path), 2, 1, SamplePool(edges, colorings)
        )
    assert_same_rows(result, [*expected_trials(clique, colorings[:2]), (2, 0, 0)])


def test_sample_pool_rejects_unknown_colorings(spark):
    colorings = draw_colorings(4, 2, seed=1)
    with pytest.raises(ValueError, match="only the colourings"):
        SamplePool(frame(spark, []), colorings[:1]).graph_for(colorings)
