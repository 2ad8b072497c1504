"""Test the counting API on small graphs with known results, random graphs and skewed graphs."""

from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import size

import trefoil
from tests import brute_force
from tests.odd_tables import LARGEST, SMALLEST, make_edge_case_edges
from tests.support import frame, collect_sorted
from trefoil import Coloring, Graph
from trefoil.functions.coloring import is_monochromatic_in_any
from trefoil.operators.accuracy import trials_until_stable
from trefoil.operators.trials import is_separate_search_cheaper, build_trial_array

PARITY_COLORING = Coloring(colors=2, a=1, b=0)


def clique(*vertices):
    return list(combinations(vertices, 2))


@pytest.mark.parametrize(
    ("rows", "triangles", "estimate"),
    [
        pytest.param([], 0, 0, id="empty"),
        pytest.param([(0, 1), (1, 2), (2, 3), (3, 0)], 0, 0, id="square"),
        pytest.param(clique(*range(6)), 20, 8, id="six-clique"),
        pytest.param(clique(0, 1, 2) + clique(2, 4, 6), 2, 4, id="bowtie"),
        pytest.param(
            [(1, 2), (2, 1), (1, 2), (2, 3), (3, 1), (3, 3)], 1, 0, id="dirty"
        ),
        pytest.param(clique(-5, -3, -1), 1, 4, id="negative"),
        pytest.param(clique(0, 8191, 16382), 1, 4, id="congruent"),
        pytest.param(clique(LARGEST, LARGEST - 2, LARGEST - 4), 1, 4, id="wide"),
        pytest.param(clique(*range(80)), 82_160, 79_040, id="long lists"),
    ],
)
def test_small_graphs(spark, rows, triangles, estimate):
    edges = frame(spark, rows)
    assert collect_sorted(trefoil.count_edges(edges)) == [(len(rows),)]
    assert collect_sorted(trefoil.count_triangles(edges)) == [(triangles,)]
    assert collect_sorted(trefoil.approx_triangle_count(edges, PARITY_COLORING)) == [
        (estimate,)
    ]


ends = st.sampled_from([None, SMALLEST, LARGEST, -1, 0, 1, 2, 8191])
colorings = st.builds(
    Coloring, st.integers(1, 4), st.integers(1, 8190), st.integers(0, 8190)
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(st.tuples(ends, ends), min_size=25, max_size=60), coloring=colorings
)
def test_random_graphs(spark, rows, coloring):
    edges = frame(spark, rows)
    expected = brute_force.triangles(rows)
    assert collect_sorted(
        trefoil.list_triangles(trefoil.reverse_edges(edges))
    ) == sorted(expected)
    assert trefoil.exact_triangle_count(edges, coloring).first()[0] == len(expected)
    assert trefoil.approx_triangle_count(edges, coloring).first()[
        0
    ] == brute_force.estimate(rows, coloring)


def test_replicated_subgraphs_contain_triangles_of_their_color_triple(spark):
    edges = frame(spark, make_edge_case_edges())
    coloring = Coloring(3, 1237, 4099)
    replicated_edges = trefoil.replicate_by_color_triple(edges, coloring)
    expected_counts = Counter(
        row[:3]
        for row in collect_sorted(
            trefoil.list_triangles(replicated_edges, by=["c1", "c2", "c3"])
        )
        if list(row[:3])
        == sorted(brute_force.vertex_color(coloring, vertex) for vertex in row[3:])
    )
    counts = collect_sorted(trefoil.triangles_per_color_triple(edges, coloring))
    assert {row[:3]: row[3] for row in counts if row[3]} == expected_counts


def test_color_with_only_self_loop_has_zero_count(spark):
    assert collect_sorted(
        trefoil.triangles_per_color(frame(spark, [(3, 3), (0, 1)]), PARITY_COLORING)
    ) == [(1, 0)]


def test_int32_ids_with_large_prime_do_not_overflow(spark):
    coloring = Coloring(5, a=2**31 - 2, b=2**31 - 2, prime=2**31 - 1)
    colored = trefoil.color_vertices(
        frame(spark, [(300_000, -7)], "src int, dst int"), coloring
    )
    assert collect_sorted(colored) == [
        (v, brute_force.vertex_color(coloring, v)) for v in (-7, 300_000)
    ]


def test_extra_columns_do_not_affect_count(spark):
    rows = [(*edge, 1, 2, 3) for edge in clique(1, 2, 3)]
    edges = frame(spark, rows, "src int, dst int, rank int, low int, value int")
    assert collect_sorted(trefoil.count_triangles(edges)) == [(1,)]


def test_exact_trials_all_return_exact_count(spark):
    trial_colorings = trefoil.draw_colorings(colors=9000, repetitions=3, seed=1)
    trials = trefoil.triangle_trials(
        frame(spark, clique(1, 2, 3, 4)), trial_colorings, "exact"
    )
    assert collect_sorted(trials) == [(0, 4), (1, 4), (2, 4)]


@pytest.mark.parametrize(("colors", "repetitions"), [(3, 3), (3, 4), (40, 300)])
def test_per_trial_estimates_match_brute_force(spark, colors, repetitions):
    rows = make_edge_case_edges()
    trial_colorings = trefoil.draw_colorings(colors, repetitions, seed=2)
    expected = [
        (coloring.trial, brute_force.estimate(rows, coloring))
        for coloring in trial_colorings
    ]
    assert (
        collect_sorted(trefoil.triangle_trials(frame(spark, rows), trial_colorings))
        == expected
    )


@pytest.mark.parametrize(
    ("colors", "repetitions", "apart"), [(16, 3, True), (16, 20, True), (4, 10, False)]
)
def test_samples_are_searched_separately_when_cheaper(colors, repetitions, apart):
    assert (
        is_separate_search_cheaper(trefoil.draw_colorings(colors, repetitions)) == apart
    )


def test_sample_union_predicate_does_not_repeat_hash_per_trial(spark):
    condition = is_monochromatic_in_any(
        ["src", "dst"], build_trial_array(trefoil.draw_colorings(4, 300)), 31
    )
    assert str(condition).count("pmod") == 2


def test_summary_uses_exact_median_or_last_trial_by_mode(spark):
    trials = frame(spark, [(1, 16), (0, 48)], "trial int, triangles bigint")
    assert collect_sorted(trefoil.summarize_trials(trials, "approximate")) == [(32.0,)]
    assert collect_sorted(trefoil.summarize_trials(trials, "exact")) == [(16,)]


def test_trials_stop_early_on_convergence(spark):
    history = trials_until_stable(
        frame(spark, clique(1, 2, 3)), trefoil.draw_colorings(1, 20)
    )
    assert collect_sorted(history) == [
        (0, 1, 1.0, False),
        (1, 1, 1.0, False),
        (2, 1, 1.0, True),
    ]


def test_seeded_colorings_are_deterministic():
    assert trefoil.draw_colorings(4, 5, seed=1) == trefoil.draw_colorings(4, 5, seed=1)
    assert trefoil.draw_colorings(4, 5, seed=1) != trefoil.draw_colorings(4, 5, seed=2)


@pytest.mark.parametrize(
    "arguments",
    [
        (0, 1, "exact"),
        (1, 0, "exact"),
        (-1, 1, "exact"),
        (8192, 1, "approximate"),
        (1, 1, ""),
    ],
)
def test_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        trefoil.triangle_report(frame(spark, []), *arguments)


def test_rejects_non_integer_endpoints(spark):
    with pytest.raises(ValueError, match="dst"):
        trefoil.count_triangles(frame(spark, [(1, "2")], "src int, dst string"))


def test_adjacency_slices_are_consecutive(spark, tiny_limits):
    rows = [(None, 0, leaf) for leaf in range(-5, 6)] + [
        (1, 0, 9),
        (1, 9, 0),
        (1, 0, None),
    ]
    adjacency_lists = trefoil.adjacency(
        frame(spark, rows, "g int, src int, dst int"), ["g"], slice_size=4
    )
    assert collect_sorted(adjacency_lists.where("vertex = 0")) == [
        (None, 0, 0, [-5, -4, -3, -2]),
        (None, 0, 1, [-1, 0, 1, 2]),
        (None, 0, 2, [3, 4, 5]),
        (1, 0, 0, [9]),
    ]


def test_oriented_adjacency_lists_stay_short_for_hubs(spark):
    num_spokes = 50_000
    rim = spark.range(1, num_spokes + 1)
    wheel_edges = rim.selectExpr(
        "id AS src", f"explode(array(0, id % {num_spokes} + 1)) AS dst"
    )
    graph = Graph.from_edges(wheel_edges)
    assert graph.lists.frame.select(F.max(size("highs"))).first()[0] <= 3
    assert graph.triangles().count() == num_spokes


def test_query_plan_has_no_python_udfs_or_cross_joins(spark, tiny_limits, capsys):
    trefoil.triangle_trials(
        frame(spark, make_edge_case_edges()), trefoil.draw_colorings(2, 3, 1)
    ).explain()
    plan = capsys.readouterr().out
    assert "_salt" in plan
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
