"""Tests that seeded estimators stay within error bounds and ignore row order and duplicates."""

from collections import Counter
from math import comb, sqrt
from statistics import mean, median

import pytest

from tests import brute_force
from tests.odd_tables import make_edge_case_edges
from tests.support import frame, collect_sorted, read_table_rows
from trefoil import Coloring
from trefoil.operators import sampling
from trefoil.plans import estimates


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows(folder):
    return read_table_rows(folder, "graph_edges")


def test_seeded_color_estimate(spark, folder, rows):
    trials = collect_sorted(estimates.seeded_color_estimate(spark, folder))
    expected = [
        brute_force.estimate(rows, Coloring(4, a, b)) for _, a, b, _, _ in trials
    ]
    assert [row[0] for row in trials] == list(range(9))
    assert [row[3:] for row in trials] == [
        (estimate, median(expected)) for estimate in expected
    ]


def test_edge_sample_estimate(spark, folder, rows):
    supports = brute_force.edge_supports(rows).values()
    num_triangles = sum(supports) / 3
    num_overlaps = sum(comb(support, 2) for support in supports)
    sampled_edges, sampled_triangles, estimate = estimates.edge_sample_estimate(
        spark, folder
    ).first()
    assert abs(sampled_edges - len(supports) / 4) <= 3 * sqrt(len(supports))
    assert estimate == 64 * sampled_triangles
    assert abs(estimate - num_triangles) <= 4 * sqrt(
        63 * num_triangles + 6 * num_overlaps
    )


def test_sample_triangles(spark, folder, rows):
    triangles = brute_force.triangles(rows)
    adjacency = brute_force.adjacency_sets(rows)
    sample = collect_sorted(estimates.sample_triangles(spark, folder))
    assert (
        len(sample) == len(triangles.intersection(sample)) == min(2000, len(triangles))
    )
    for hub in sorted(adjacency, key=lambda vertex: -len(adjacency[vertex]))[:3]:
        assert (
            abs(mean(hub in t for t in sample) - mean(hub in t for t in triangles))
            <= 0.04
        )


def test_wedge_sample_clustering(spark, folder, rows):
    triangle_counts = Counter(
        vertex for triangle in brute_force.triangles(rows) for vertex in triangle
    )
    degrees = {
        v: len(neighbors)
        for v, neighbors in brute_force.adjacency_sets(rows).items()
        if len(neighbors) > 1
    }
    degree_buckets = collect_sorted(estimates.wedge_sample_clustering(spark, folder))
    assert sum(bucket[1] for bucket in degree_buckets) == len(degrees)
    for min_degree, num_vertices, num_wedges, closed_fraction in degree_buckets:
        members = [
            vertex
            for vertex, degree in degrees.items()
            if min_degree <= degree < 2 * min_degree
        ]
        assert (num_vertices, num_wedges) == (
            len(members),
            sum(comb(degrees[v], 2) for v in members),
        )
        assert (
            abs(
                closed_fraction
                - sum(triangle_counts[vertex] for vertex in members) / num_wedges
            )
            <= 0.02
        )


def test_approx_edge_overlap(spark, folder, rows):
    supports = brute_force.edge_supports(rows)
    adjacency = brute_force.adjacency_sets(rows)
    result = collect_sorted(estimates.approx_edge_overlap(spark, folder))
    assert [row[:2] for row in result] == sorted(supports)
    for src, dst, degree_sum, similarity, support_estimate in result:
        assert degree_sum == len(adjacency[src]) + len(adjacency[dst])
        assert (
            abs(similarity - supports[src, dst] / len(adjacency[src] | adjacency[dst]))
            <= 0.15
        )
        if degree_sum <= 128:
            assert support_estimate == pytest.approx(supports[src, dst])


def test_approx_graph_size(spark, folder):
    add_events = [
        (event_time.date(), pair)
        for _, event_time, _, op, *endpoints in read_table_rows(folder, "edge_events")
        if op == "add" and event_time
        for pair in brute_force.simple([endpoints])
    ]
    result = collect_sorted(estimates.approx_graph_size(spark, folder))
    assert [row[0] for row in result] == sorted({day for day, _ in add_events})
    for date, *approx_counts in result:
        daily_edges = {pair for day, pair in add_events if day == date}
        cumulative_edges = {pair for day, pair in add_events if day <= date}
        expected = [
            len(set().union(*daily_edges)),
            len(daily_edges),
            len(set().union(*cumulative_edges)),
            len(cumulative_edges),
        ]
        assert approx_counts == pytest.approx(expected, rel=0.03, abs=1)


@pytest.mark.parametrize(
    ("estimator", "size"),
    [
        (sampling.edge_sample_estimate, 2),
        (sampling.sample_triangles, 20),
        (sampling.wedge_sample_clustering, 50),
        (sampling.approx_edge_overlap, 4),
    ],
)
def test_estimators_ignore_row_order_and_duplicates(
    spark, tiny_limits, estimator, size
):
    rows = make_edge_case_edges()
    dirty_rows = [row[::-1] for row in reversed(rows)] + rows[:50]
    baseline, result = (
        estimator(frame(spark, edges), size, seed=7) for edges in (rows, dirty_rows)
    )
    assert collect_sorted(baseline) == collect_sorted(result)
