"""Test that graphs partitioned into multiple blocks give the same results without repeated shuffles."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    TINY_LIMITS,
    assert_same_rows,
    frame,
    collect_sorted,
    session_settings,
)
from tests.test_data_volume import feed
from trefoil.operators import peeling
from trefoil.operators.changes import changed_triangles
from trefoil.operators.communities import triangle_communities
from trefoil.operators.embeddings import vertex_embeddings
from trefoil.operators.motifs import count_four_vertex_motifs
from trefoil.operators.rewiring import rewire, triangle_significance
from trefoil.operators.sharding import partition_vertices
from trefoil.operators.stores import VertexCountStore
from trefoil.runtime import blocks
from trefoil.runtime.joins import HotKeys
from trefoil.runtime.settings import BROADCAST_BYTES


@pytest.fixture
def rows():
    """Return four dense clusters, random edges, and two adjacent hubs whose degrees exceed the block size."""
    rng = random.Random(4)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**12), 10**12), 108)]
    clusters = [combinations(ids[start : start + 8], 2) for start in range(0, 32, 8)]
    edges = [pair for cluster in clusters for pair in cluster if rng.random() < 0.7]
    edges += [tuple(rng.sample(ids, 2)) for _ in range(25)]
    edges += [(hub, neighbor) for hub in (-5, 7) for neighbor in rng.sample(ids, 102)]
    return [
        *edges,
        (-5, 7),
        (7, -5),
        (7, 7),
        (None, 7),
        *combinations(range(20, 25), 2),
    ]


@pytest.fixture
def in_blocks(spark, monkeypatch):
    """Run a job on the large-graph code path; return its result and each shuffle join's input row count."""

    def run(job):
        join_sizes, original_join = [], HotKeys.join

        def join_spy(hot_keys, left_df, *args):
            join_sizes.append(left_df.count())
            return original_join(hot_keys, left_df, *args)

        # The broadcast threshold is only large enough for a few hubs.
        limits = session_settings(spark, TINY_LIMITS | {BROADCAST_BYTES.key: 500})
        with limits, monkeypatch.context() as patch:
            patch.setattr(blocks, "_MIN_TASK_ROWS", 100)
            patch.setattr(HotKeys, "join", join_spy)
            result = job()
            return spark.createDataFrame(result.toArrow()), join_sizes

    return run


def test_sharding_does_not_join_edges_or_triangles_per_iteration(
    spark, rows, in_blocks
):
    edges = frame(spark, rows)
    shards, join_sizes = in_blocks(lambda: partition_vertices(edges, shards=3))
    assert collect_sorted(shards) == collect_sorted(partition_vertices(edges, shards=3))
    assert not join_sizes


def test_motif_count_shuffles_only_edges_for_lookups(spark, rows, in_blocks):
    counts, join_sizes = in_blocks(lambda: count_four_vertex_motifs(frame(spark, rows)))
    assert collect_sorted(counts) == collect_sorted(
        count_four_vertex_motifs(frame(spark, rows))
    )
    assert len(join_sizes) == 2 and max(join_sizes) <= len(rows)


@pytest.mark.parametrize("dimensions, steps", [(4, 3), (33, 1)])
def test_embeddings_do_not_join_vectors_per_edge(
    spark, rows, in_blocks, dimensions, steps
):
    edges = frame(spark, rows)
    vectors, join_sizes = in_blocks(lambda: vertex_embeddings(edges, dimensions, steps))
    actual = dict(collect_sorted(vectors))
    expected = dict(collect_sorted(vertex_embeddings(edges, dimensions, steps)))
    assert list(actual) == list(expected) and vectors.count() == len(expected)
    np.testing.assert_allclose(
        list(actual.values()), list(expected.values()), atol=1e-6
    )
    assert len(join_sizes) <= 3 and max(join_sizes) <= len(rows)


@pytest.mark.parametrize("id_type", ["int", "bigint"])
def test_rewiring_is_independent_of_block_partitioning(spark, in_blocks, id_type):
    edges = frame(spark, combinations(range(-8, 9), 2), f"src {id_type}, dst {id_type}")
    pairs, _ = in_blocks(lambda: rewire(edges, 2, seed=3, urn_size=12))
    assert collect_sorted(pairs) == collect_sorted(
        rewire(edges, 2, seed=3, urn_size=12)
    )


def test_triangle_significance_does_not_join_rewired_replicas(spark, rows, in_blocks):
    counts, join_sizes = in_blocks(
        lambda: triangle_significance(frame(spark, rows), replicas=2)
    )
    assert collect_sorted(counts) == collect_sorted(
        triangle_significance(frame(spark, rows), replicas=2)
    )
    assert not join_sizes


def test_k_truss_peeling_does_not_join_triangles(spark, rows, in_blocks):
    truss, join_sizes = in_blocks(lambda: peeling.k_truss(frame(spark, rows), 5))
    assert_same_rows(
        truss, [(*edge, n) for edge, n in brute_force.k_truss(rows, 5).items()]
    )
    assert not join_sizes


def test_k_truss_falls_back_to_joins_after_exchange_limit(
    spark, in_blocks, monkeypatch
):
    monkeypatch.setattr(peeling, "_EXCHANGE_JOBS", 1)
    path = list(range(100, 160))
    clique = list(combinations(range(5), 2))
    lattice_edges = [*pairwise(path), *zip(path, path[4:]), *zip(path, path[5:])]
    truss, join_sizes = in_blocks(
        lambda: peeling.k_truss(frame(spark, [*clique, *lattice_edges]), 4)
    )
    assert collect_sorted(truss) == [(*edge, 3) for edge in clique]
    assert join_sizes


def test_large_change_feed_does_not_join_adjacency_lists(spark, rows, in_blocks):
    edges = sorted(brute_force.simple(rows))
    added, removed = edges[::7], edges[1::7]
    old = set(edges) - set(added)
    new = set(edges) - set(removed)
    events = feed(spark, "add", added).union(feed(spark, "remove", removed))
    actual, join_sizes = in_blocks(lambda: changed_triangles(frame(spark, old), events))
    expected = [
        (*triangle, change_type, num_changed_edges)
        for change_type, snapshot, other_snapshot in (
            ("gained", new, old),
            ("lost", old, new),
        )
        for triangle in brute_force.triangles(snapshot)
        if (num_changed_edges := len(set(combinations(triangle, 2)) - other_snapshot))
    ]
    assert_same_rows(actual, expected)
    assert not join_sizes


def test_count_store_update_does_not_join_adjacency_lists(
    spark, rows, in_blocks, tmp_path
):
    def update_counts():
        store = VertexCountStore(spark, str(tmp_path))
        store.load_snapshot(frame(spark, rows))
        store.apply(1, feed(spark, "remove", rows[:30]))
        return store.counts()

    counts, join_sizes = in_blocks(update_counts)
    remaining_edges = set(brute_force.simple(rows)) - set(brute_force.simple(rows[:30]))
    triangle_vertices = [
        vertex
        for triangle in brute_force.triangles(remaining_edges)
        for vertex in triangle
    ]
    adjacency = brute_force.adjacency_sets(remaining_edges)
    assert_same_rows(
        counts, [(v, len(adjacency[v]), triangle_vertices.count(v)) for v in adjacency]
    )
    assert sum(join_sizes) <= len(brute_force.adjacency_sets(rows))


def test_communities_are_merged_without_joining_triangles(spark, rows, in_blocks):
    strip_vertices = range(1000, 1080)
    rows = [*rows, *pairwise(strip_vertices), *zip(strip_vertices, strip_vertices[2:])]
    actual, join_sizes = in_blocks(lambda: triangle_communities(frame(spark, rows)))
    assert_same_rows(actual, brute_force.triangle_communities(rows))
    assert sum(join_sizes) < len(rows)
