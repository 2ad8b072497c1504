"""Tests that random rewiring preserves degrees, samples pairings uniformly and has exact counts."""

from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean

import pytest

from tests import brute_force
from tests.support import assert_same_rows, frame, collect_sorted, read_table_rows
from trefoil.operators.rewiring import rewire, triangle_significance
from trefoil.plans import structure
from trefoil.plans.inputs import SEED


def rewired_replicas(spark, edges, num_replicas, **options):
    edges_by_replica = defaultdict(list)
    for replica_id, *pair in rewire(
        frame(spark, edges), num_replicas, **options
    ).collect():
        edges_by_replica[replica_id].append(tuple(pair))
    return [edges_by_replica[replica_id] for replica_id in range(num_replicas)]


def count_degrees(edges):
    return Counter(vertex for edge in edges for vertex in edge)


@pytest.mark.parametrize("urn_size", [5, 4096])
def test_rewiring_preserves_vertex_degrees(spark, urn_size):
    edges = [*combinations(range(8), 2), *((-1, leaf) for leaf in range(200))]
    replicas = rewired_replicas(spark, edges, 3, urn_size=urn_size)
    assert [count_degrees(replica) for replica in replicas] == [
        count_degrees(edges)
    ] * 3
    assert len({frozenset(replica) for replica in replicas}) == 3


def test_pairings_are_uniformly_distributed(spark):
    replicas = rewired_replicas(spark, [(1, 2), (3, 4), (5, 6)], 6000, urn_size=2)
    pairing_counts = Counter(frozenset(map(frozenset, replica)) for replica in replicas)
    # Six endpoints have 15 pairings. Chi-squared cutoff: 36.1 (14 degrees of freedom, p = 0.001).
    assert len(pairing_counts) == 15
    assert (
        sum((observed - 400) ** 2 / 400 for observed in pairing_counts.values()) < 36.1
    )


def test_significance_matches_brute_force_replica_counts(spark, folder):
    edges = brute_force.simple(read_table_rows(folder, "graph_edges"))
    replicas = rewired_replicas(spark, edges, 5, seed=SEED)
    null_model_counts = [len(brute_force.triangles(replica)) for replica in replicas]
    num_triangles = len(brute_force.triangles(edges))
    lift = num_triangles / mean(null_model_counts) if any(null_model_counts) else None
    expected = [
        (
            replica_id,
            len(brute_force.simple(replica)),
            null_model_counts[replica_id],
            num_triangles,
            lift,
        )
        for replica_id, replica in enumerate(replicas)
    ]
    assert_same_rows(structure.triangle_significance(spark, folder), expected)


def test_significance_is_deterministic_for_given_seed(spark):
    rows = [
        pair
        for start in range(0, 90, 6)
        for pair in combinations(range(start, start + 6), 2)
    ]
    dirty_rows = [
        *(pair[::-1] for pair in reversed(rows)),
        *rows[:20],
        (4, 4),
        (None, 4),
    ]
    baseline = collect_sorted(triangle_significance(frame(spark, rows), seed=1))
    assert baseline == collect_sorted(
        triangle_significance(frame(spark, dirty_rows).repartition(5), seed=1)
    )
    assert baseline != collect_sorted(triangle_significance(frame(spark, rows), seed=2))
    assert all(
        num_triangles == 300 and lift > 10 for *_, num_triangles, lift in baseline
    )
