"""Small test cases with hand-computed results, independent of the SQL implementations."""

import random
import statistics
from datetime import date, datetime
from itertools import combinations
from math import sqrt

import pytest

from tests import brute_force
from tests.support import assert_same_rows, frame, collect_sorted
from trefoil import draw_colorings
from trefoil.operators import accuracy, census, clustering, rankings, timelines
from trefoil.sources.tables import SCHEMAS

TAILED_TRIANGLE = [(1, 2), (2, 3), (1, 3), (3, 4)]
DIAMOND = [(1, 2), (1, 3), (2, 3), (2, 4), (3, 4)]


def feed(spark, *events):
    """Build an events DataFrame from `(day of January, op, src, dst)`, timestamped at noon."""
    rows = [
        (n, *[datetime(2025, 1, day, 12)] * 2, *rest)
        for n, (day, *rest) in enumerate(events)
    ]
    return frame(spark, rows, SCHEMAS["edge_events"])


def with_dates(*rows):
    return [(date(2025, 1, day), *rest) for day, *rest in rows]


def test_triad_census(spark):
    # Triad {1,2,4} has one edge, {1,3,4} and {2,3,4} have two, and {1,2,3} has three.
    counts = census.triad_census(frame(spark, TAILED_TRIANGLE))
    assert collect_sorted(counts) == [(0, 0), (1, 1), (2, 2), (3, 1)]


def test_directed_census(spark):
    triads = {
        "cycle": [(0, 1), (1, 2), (2, 0)],
        "transitive": [(0, 1), (1, 2), (0, 2)],
        "third_sends": [(0, 1), (1, 0), (2, 0), (2, 1)],
        "third_receives": [(0, 1), (1, 0), (0, 2), (1, 2)],
        "third_relays": [(0, 1), (1, 0), (0, 2), (2, 1)],
        "two_mutual": [(0, 1), (1, 0), (1, 2), (2, 1), (0, 2)],
        "all_mutual": [(0, 1), (1, 0), (1, 2), (2, 1), (0, 2), (2, 0)],
    }
    # Give each triad type a distinct number of copies, rotating the vertices between copies.
    expected = {name: count for count, name in enumerate(triads, start=1)}
    copies = [triads[name] for name, count in expected.items() for _ in range(count)]
    rows = [
        [3 * n + (v + n) % 3 for v in arc]
        for n, arcs in enumerate(copies)
        for arc in arcs
    ]
    assert dict(collect_sorted(census.directed_census(frame(spark, rows)))) == expected


def test_weighted_clustering(spark):
    # Edge 1-3 has weight 3. Vertex 3 has strength 5, with 4 in its only closed wedge: 4 / (5 * 2).
    result = clustering.weighted_clustering(
        frame(spark, [*TAILED_TRIANGLE, (3, 1), (1, 3)])
    )
    assert_same_rows(
        result, [(1, 2, 4, 1.0), (2, 2, 2, 1.0), (3, 3, 5, 0.4), (4, 1, 1, 0.0)]
    )


def test_triangle_pagerank_single_iteration(spark):
    # The shared edge has weight 2, so an outer vertex gets 1/4 of each inner vertex's rank of 1/4.
    outer_rank = 0.15 / 4 + 0.85 * 2 / 16
    result = rankings.triangle_pagerank(frame(spark, [*DIAMOND, (4, 5)]), steps=1)
    assert_same_rows(
        result,
        [
            (1, outer_rank),
            (2, 0.5 - outer_rank),
            (3, 0.5 - outer_rank),
            (4, outer_rank),
        ],
    )


def test_daily_snapshots(spark):
    events = feed(
        spark, (1, "add", 4, 2), (2, "remove", 2, 3), (5, "add", 1, 4), (5, "add", 3, 2)
    )
    result = timelines.compute_daily_snapshots(frame(spark, TAILED_TRIANGLE), events)
    assert collect_sorted(result) == with_dates((1, 5, 2), (2, 4, 0), (5, 6, 4))


def test_edge_expires_from_sliding_window_on_eighth_day(spark):
    events = feed(
        spark, (1, "add", 1, 2), (3, "add", 2, 3), (7, "add", 1, 3), (8, "add", 3, 4)
    )
    result = timelines.compute_sliding_window_counts(events)
    assert collect_sorted(result) == with_dates(
        (1, 1, 0), (3, 2, 0), (7, 3, 1), (8, 3, 0)
    )


def test_closure_delays(spark):
    # The shared edge closes both triangles on day 9; their wedges formed on days 2 and 6.
    events = feed(
        spark, *((day, "add", *edge) for day, edge in zip((1, 2, 9, 3, 6), DIAMOND))
    )
    assert collect_sorted(timelines.compute_closure_delays(events)) == with_dates(
        (9, 2, 2, 5 * 86_400, 7 * 86_400)
    )


def test_error_forecast_for_diamond_graph(spark):
    # With two colors the estimate is 8, 4 or 0 with probability 1/8, 1/4 and 5/8: variance 12 - 4.
    forecast = accuracy.forecast_error(frame(spark, DIAMOND), [2])
    assert_same_rows(forecast, [(2, 2.5, sqrt(8), sqrt(8) / 2)])


def test_error_forecast_matches_empirical_standard_deviation(spark):
    rng = random.Random(3)
    rows = [
        pair
        for pair in combinations(rng.sample(range(8191), 30), 2)
        if rng.random() < 0.4
    ]
    estimates = [brute_force.estimate(rows, c) for c in draw_colorings(3, 1000, seed=1)]
    forecast = accuracy.forecast_error(frame(spark, rows), [3]).first()
    assert forecast.standard_error == pytest.approx(
        statistics.stdev(estimates), rel=0.15
    )
