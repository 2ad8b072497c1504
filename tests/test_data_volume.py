"""Test how much data operators shuffle and stage when tables are too large to broadcast."""

import random
from collections import Counter
from datetime import datetime
from itertools import combinations, pairwise
from math import comb

import pytest

from tests import brute_force
from tests.support import assert_same_rows, frame, collect_sorted, session_settings
from trefoil.operators import census, changes
from trefoil.operators.bipartite import projected_triangles
from trefoil.operators.communities import neighborhood_circles
from trefoil.operators.graph import Graph
from trefoil.operators.motifs import count_four_cliques_per_vertex
from trefoil.operators.rankings import triangle_pagerank
from trefoil.operators.sampling import approx_edge_overlap
from trefoil.operators.stores import VertexCountStore
from trefoil.operators.suggestions import suggest_closing_edges
from trefoil.runtime import staging
from trefoil.runtime.joins import HotKeys
from trefoil.runtime.settings import BLOCK_ROWS, BROADCAST_BYTES
from trefoil.streaming.exact import LiveVertexTriangles


def feed(spark, op, pairs):
    events = [
        (event_id, datetime(2025, 1, 1), op, *pair)
        for event_id, pair in enumerate(pairs)
    ]
    schema = (
        "event_id bigint, event_time timestamp_ntz, op string, src bigint, dst bigint"
    )
    return frame(spark, events, schema)


@pytest.fixture
def shipped(spark, monkeypatch):
    """Record the number of array elements in each DataFrame shuffled for a lookup."""
    element_counts = []

    def spy_on(cls, method_name, arg_index):
        original = getattr(cls, method_name)

        def spy(*args):
            df = args[arg_index]
            size_exprs = [
                f"size({name})"
                for name, dtype in df.dtypes
                if dtype.startswith("array")
            ]
            total_expr = f"sum({' + '.join(size_exprs)})"
            element_counts.append(
                df.selectExpr(total_expr).first()[0] if size_exprs else 0
            )
            return original(*args)

        monkeypatch.setattr(cls, method_name, spy)

    spy_on(HotKeys, "join", 1)
    spy_on(type(spark.range(0)), "repartitionById", 0)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    return element_counts


@pytest.fixture
def joined(monkeypatch):
    """Record the row count of each DataFrame shuffled for a lookup join."""
    row_counts, original_join = [], HotKeys.join

    def join_spy(hot_keys, left_df, *args):
        row_counts.append(left_df.count())
        return original_join(hot_keys, left_df, *args)

    monkeypatch.setattr(HotKeys, "join", join_spy)
    return row_counts


@pytest.fixture
def stored(monkeypatch):
    """Record the row count of each staged table, keyed by folder."""
    row_counts, original_track = {}, staging._track

    def track_spy(*tables):
        row_counts.update({table.folder: table.rows for table in tables})
        original_track(*tables)

    monkeypatch.setattr(staging, "_track", track_spy)
    return row_counts


@pytest.fixture
def no_broadcasts(spark):
    with session_settings(spark, {BROADCAST_BYTES.key: -1}):
        yield


def test_long_adjacency_list_is_shuffled_once_per_block_not_per_edge(spark, shipped):
    df = frame(spark, [(0, item) for item in range(100)])
    with session_settings(spark, {BROADCAST_BYTES.key: 20_000}):
        counts = collect_sorted(projected_triangles(df, "src", "dst"))
    assert counts == [(100, comb(100, 2), comb(100, 3))]
    assert 0 < sum(shipped) <= 5 * comb(100, 2)


def test_block_join_preserves_graph_keys_and_edge_values(spark, shipped):
    rows = [(g, a, b, a + b) for g in (1, None) for a, b in combinations(range(30), 2)]
    edges = frame(spark, rows, "g int, src int, dst int, total int")
    with session_settings(spark, {BROADCAST_BYTES.key: 8000}):
        actual = collect_sorted(
            Graph.from_simple_edges(edges, "total", ["g"]).triangles()
        )
    triples = list(combinations(range(30), 3))
    assert actual == [
        (g, a, b, c, a + b, a + c, b + c) for g in (None, 1) for a, b, c in triples
    ]
    assert 0 < sum(shipped) <= 10 * len(rows)


def test_rank_lookup_avoids_shuffle_for_many_medium_degree_vertices(spark, shipped):
    ring = [(n, (n + offset) % 400) for n in range(400) for offset in range(1, 34)]
    with session_settings(spark, {BROADCAST_BYTES.key: 20_000}):
        graph = Graph.from_edges(frame(spark, ring))
        assert not shipped
        assert graph.triangles().count() == 400 * comb(33, 2)


def test_only_hub_neighborhood_components_are_merged_across_tasks(spark, stored):
    cliques = [range(start, start + 20) for start in range(0, 100, 20)]
    rows = [pair for clique in cliques for pair in combinations(clique, 2)]
    rows += [(-1, neighbor) for neighbor in range(0, 300, 4)]
    with session_settings(spark, {BLOCK_ROWS.key: 2500}):
        components = neighborhood_circles(frame(spark, rows))
    assert_same_rows(components, brute_force.neighborhood_components(rows))
    assert sum(stored.values()) < 2 * len(cliques) * comb(20, 3)


def test_candidate_edges_are_staged_only_twice(spark, stored, no_broadcasts):
    rows = [
        (common_neighbor, vertex)
        for common_neighbor in (-1, -2)
        for vertex in range(90)
    ]
    rows += [(-3, vertex) for vertex in range(120)]
    suggestions = suggest_closing_edges(frame(spark, rows), hub_degree=100)
    assert_same_rows(suggestions, brute_force.link_recommendations(rows, 5, 3))
    assert sum(size >= comb(90, 2) for size in stored.values()) == 2


@pytest.mark.parametrize("sweeping", [True, False])
def test_only_incremental_search_stages_wedges(
    spark, stored, tiny_limits, monkeypatch, sweeping
):
    if not sweeping:
        monkeypatch.setattr(changes, "_SWEEPING_SHARE", 1)
    rng, rows, expected = random.Random(2), [], []
    for graph_id in range(2):
        old, new = (
            set(rng.sample(list(combinations(range(16), 2)), 90)) for _ in range(2)
        )
        rows += [(graph_id, *pair, pair in old, pair in new) for pair in old | new]
        for delta, snapshot, other_snapshot in ((1, new, old), (-1, old, new)):
            for triple in combinations(range(16), 3):
                triangle_edges = set(combinations(triple, 2))
                if triangle_edges <= snapshot and triangle_edges - other_snapshot:
                    expected.append(
                        (graph_id, *triple, delta, len(triangle_edges - other_snapshot))
                    )
    pairs = staging.stage(
        frame(spark, rows, "g int, src int, dst int, old boolean, new boolean")
    )
    change = changes.GraphChange(pairs.frame, "max(old)", "max(new)", ["g"])
    assert_same_rows(change.changed_triangles(change.changed_edges(pairs)), expected)
    assert (max(stored.values()) <= len(rows)) == sweeping


def test_degrees_are_not_joined_per_triangle(spark, joined, no_broadcasts):
    rows = [*combinations(range(20), 2), (5, 100)]
    assert collect_sorted(census.hub_dependence(frame(spark, rows), (20, 1, 19))) == [
        (1, 20, 0, 0, comb(20, 3)),
        (19, 1, comb(19, 2), comb(19, 3), comb(19, 2)),
        (20, 0, len(rows), comb(20, 3), 0),
    ]
    assert max(joined) <= len(rows)


def test_segment_lookup_does_not_stage_triangles(spark, stored, no_broadcasts):
    profiles = [(vertex, "north" if vertex % 2 else None) for vertex in range(20)]
    counts = census.triangles_by_segment(
        frame(spark, combinations(range(22), 2)),
        frame(spark, profiles, "vertex bigint, segment string"),
    )
    assert collect_sorted(counts) == [
        (*["north"] * n, *["unknown"] * (3 - n), comb(10, n) * comb(12, 3 - n))
        for n in (3, 2, 1, 0)
    ]
    assert max(stored.values()) <= comb(22, 2)


def test_hub_sketch_is_not_shuffled_per_edge(spark, shipped, no_broadcasts):
    star = [(-1, leaf) for leaf in range(300)]
    overlaps = approx_edge_overlap(frame(spark, star))
    assert collect_sorted(overlaps) == [(*edge, 301, 0.0, 0.0) for edge in star]
    assert sum(shipped) == len(star)


def test_four_clique_count_does_not_shuffle_candidates(spark, shipped, no_broadcasts):
    counts = count_four_cliques_per_vertex(frame(spark, combinations(range(30), 2)))
    assert collect_sorted(counts) == [(vertex, comb(29, 3)) for vertex in range(30)]
    assert sum(shipped) <= 2 * comb(30, 3)


@pytest.mark.parametrize("steps", [0, 4])
def test_pagerank_does_not_join_edges_per_iteration(spark, joined, tiny_limits, steps):
    rows = [(-2, -1), *pairwise(range(150)), *combinations(range(6), 2)]
    rows += [(hub, neighbor) for hub in (-1, -2) for neighbor in range(130 + 10 * hub)]
    edge_weights = {
        edge[::direction]: n
        for edge, n in brute_force.edge_supports(rows).items()
        for direction in (1, -1)
    }
    weighted_degrees = Counter(
        vertex for (vertex, _), n in edge_weights.items() for _ in range(n)
    )
    scores = dict.fromkeys(weighted_degrees, 1 / len(weighted_degrees))
    for _ in range(steps):
        previous_scores = scores
        scores = dict.fromkeys(scores, 0.15 / len(scores))
        for (vertex, neighbor), n in edge_weights.items():
            if n:
                scores[vertex] += (
                    0.85 * previous_scores[neighbor] * n / weighted_degrees[neighbor]
                )
    assert_same_rows(triangle_pagerank(frame(spark, rows), steps), scores.items())
    # Triangle enumeration needs two rank lookups and one adjacency list lookup.
    assert len(joined) == 3


def test_large_count_store_update_does_not_stage_wedges(
    spark, stored, no_broadcasts, tmp_path
):
    store = VertexCountStore(spark, str(tmp_path))
    store.load_snapshot(frame(spark, combinations(range(10), 2)))
    store.apply(1, feed(spark, "add", combinations(range(14), 2)))
    assert collect_sorted(store.counts()) == [
        (vertex, 13, comb(13, 2)) for vertex in range(14)
    ]
    assert max(stored.values()) <= comb(14, 2)


def test_large_change_feed_stages_no_table_larger_than_graph(
    spark, stored, no_broadcasts
):
    removals = feed(spark, "remove", [(0, neighbor) for neighbor in range(1, 12)])
    lost_triangles = changes.changed_triangles(
        frame(spark, combinations(range(12), 2)), removals
    )
    assert collect_sorted(lost_triangles) == [
        (0, *pair, "lost", 2) for pair in combinations(range(1, 12), 2)
    ]
    assert max(stored.values()) <= comb(12, 2)


def test_large_micro_batch_stages_few_tables(spark, stored, no_broadcasts, tmp_path):
    job = LiveVertexTriangles(spark, str(tmp_path))
    job.apply(0, feed(spark, "add", combinations(range(8), 2)))
    assert collect_sorted(job.result()) == [
        (vertex, 7, comb(7, 2)) for vertex in range(8)
    ]
    assert len(stored) <= 5
