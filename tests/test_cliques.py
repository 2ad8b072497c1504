"""Test maximal cliques and neighborhood components against brute force and known results."""

import random
from itertools import combinations, pairwise

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    frame,
    collect_sorted,
    session_settings,
    read_table_rows,
)
from trefoil.operators.cliques import maximal_cliques
from trefoil.operators.communities import neighborhood_circles
from trefoil.operators.graph import Graph
from trefoil.plans import communities
from trefoil.runtime.settings import BLOCK_ROWS


def with_sizes(cliques):
    return [(sorted(clique), len(clique)) for clique in cliques]


def test_maximal_cliques(spark, folder):
    expected = brute_force.maximal_cliques(read_table_rows(folder, "graph_edges"))
    assert_same_rows(communities.maximal_cliques(spark, folder), with_sizes(expected))


@pytest.mark.parametrize("min_size", [3, 6])
def test_finds_overlapping_cliques_in_dense_graph(spark, min_size):
    rng = random.Random(1)
    rows = [pair for pair in combinations(range(-15, 15), 2) if rng.random() < 0.6]
    expected = [
        clique
        for clique in brute_force.maximal_cliques(rows)
        if len(clique) >= min_size
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        result = maximal_cliques(frame(spark, rows, "src int, dst int"), min_size)
        assert_same_rows(result, with_sizes(expected))
    assert expected


def test_large_clique_returns_single_row(spark):
    members = [2**62 + offset for offset in range(150)]
    assert collect_sorted(maximal_cliques(frame(spark, combinations(members, 2)))) == [
        (members, 150)
    ]


def test_extends_hub_clique_without_collecting_hub_neighbors(spark):
    hubs, neighbors = [-3, -2, -1], range(2000)
    rows = [
        *combinations(hubs, 2),
        *((hub, neighbor) for hub in hubs for neighbor in neighbors),
    ]
    edges = frame(spark, rows)
    assert_same_rows(
        maximal_cliques(edges), with_sizes([*hubs, neighbor] for neighbor in neighbors)
    )
    assert (
        Graph.from_edges(edges)
        .fans()
        .groupBy("low")
        .count()
        .where("count > 2")
        .isEmpty()
    )


def test_rejects_min_size_below_three(spark):
    with pytest.raises(ValueError, match="min_size"):
        maximal_cliques(frame(spark, []), min_size=2)


def test_neighborhood_circles(spark, folder):
    expected = brute_force.neighborhood_components(
        read_table_rows(folder, "graph_edges")
    )
    assert_same_rows(communities.neighborhood_circles(spark, folder), expected)


def test_long_path_of_neighbors_forms_one_component(spark):
    path = random.Random(0).sample(range(10, 10**9), 600)
    rows = [
        *pairwise(path),
        (-5, 3),
        *((0, neighbor) for neighbor in (*path, -5, 3, 7)),
    ]
    with session_settings(spark, {BLOCK_ROWS.key: 200}):
        components = neighborhood_circles(frame(spark, rows)).where("vertex = 0")
    assert collect_sorted(components) == [
        (0, -5, 2, 1),
        (0, 7, 1, 0),
        (0, min(path), 600, 599),
    ]
