"""Compare exact operators with brute force when they have no SQL form or multiple code paths."""

import random
from collections import defaultdict
from itertools import combinations, pairwise
from math import comb

import pytest

from tests import brute_force, odd_tables
from tests.support import (
    TINY_LIMITS,
    assert_same_rows,
    frame,
    collect_sorted,
    run_sql,
    session_settings,
    read_table_rows,
)
from trefoil.operators import bipartite, components, neighbors, peeling, suggestions
from trefoil.operators.suggestions import suggest_closing_edges
from trefoil.operators.temporal_motifs import temporal_triangle_motifs
from trefoil.plans import communities, structure
from trefoil.plans.changes_sql import TEMPORAL_TRIANGLE_MOTIFS
from trefoil.runtime.settings import BLOCK_ROWS
from trefoil.sources.tables import load_table


@pytest.fixture
def rows(folder):
    return read_table_rows(folder, "graph_edges")


def shuffled_ids(count):
    return random.Random(0).sample(range(-(10**9), 10**9), count)


def test_core_numbers(spark, folder, rows):
    expected = brute_force.core_numbers(rows).items()
    assert_same_rows(communities.core_numbers(spark, folder), expected)


def test_k_truss(spark, folder, rows):
    expected = [
        (*edge, support) for edge, support in brute_force.k_truss(rows, 5).items()
    ]
    assert_same_rows(communities.k_truss(spark, folder), expected)


def test_truss_numbers(spark, folder):
    graphs = defaultdict(list)
    for graph_id, *edge in read_table_rows(folder, "subgraph_edges"):
        graphs[graph_id].append(edge)
    expected = [
        (graph_id, *edge, truss)
        for graph_id, edges in graphs.items()
        for edge, truss in brute_force.truss_numbers(edges).items()
    ]
    assert_same_rows(communities.truss_numbers(spark, folder), expected)


@pytest.fixture
def rewritten(monkeypatch):
    """Record the number of rows written by each peeling pass."""
    row_counts, original = [], peeling._lower_floors

    def spy(*args):
        staged = original(*args)
        row_counts.append(staged.rows)
        return staged

    monkeypatch.setattr(peeling, "_lower_floors", spy)
    return row_counts


@pytest.mark.parametrize("block_rows", [100, 1_000_000])
def test_peeling_converges_in_few_passes_on_long_cascade(spark, rewritten, block_rows):
    chain = shuffled_ids(1500)
    strip = [*pairwise(chain), *zip(chain, chain[2:])]
    # Each interior edge of the tube is in two triangles, so removals cascade from its open ends.
    tube = [*pairwise(chain), *zip(chain, chain[4:]), *zip(chain, chain[5:])]
    with session_settings(spark, {BLOCK_ROWS.key: block_rows}):
        cores = peeling.core_numbers(frame(spark, pairwise(chain)))
        assert collect_sorted(cores) == [(vertex, 1) for vertex in sorted(chain)]
        assert len(rewritten) <= 5
        assert peeling.k_truss(frame(spark, strip), 4).count() == 0
        assert peeling.k_truss(frame(spark, tube), 4).count() == 0
    assert len(rewritten) <= 11


def test_peeling_passes_only_process_graphs_larger_than_a_block(spark, rewritten):
    rng = random.Random(3)
    graphs = {
        g: rng.sample(list(combinations(range(9), 2)), 25) for g in (None, *range(12))
    }
    graphs[99] = [*combinations(range(10), 2), (0, 10), (1, 10)]
    rows = [(graph_id, *edge) for graph_id, edges in graphs.items() for edge in edges]
    with session_settings(spark, {BLOCK_ROWS.key: 100}):
        result = peeling.truss_numbers(
            frame(spark, rows, "g int, src int, dst int"), ["g"]
        )
    trusses = {
        graph_id: brute_force.truss_numbers(edges) for graph_id, edges in graphs.items()
    }
    assert_same_rows(
        result, [(g, src, dst, trusses[g][src, dst]) for g, src, dst in rows]
    )
    assert max(rewritten) <= comb(10, 3) + 1


def test_core_numbers_on_large_graph_do_not_rewrite_edges(
    spark, rewritten, tiny_limits, monkeypatch
):
    monkeypatch.setattr(peeling, "_MIN_EXCHANGE_EDGES", 0)
    rng, ids = random.Random(6), shuffled_ids(150)
    rows = [tuple(rng.sample(ids, 2)) for _ in range(200)] + list(
        combinations(ids[:9], 2)
    )
    rows += [(hub, follower) for hub in ids[:2] for follower in rng.sample(ids, 125)]
    cores = peeling.core_numbers(frame(spark, rows))
    assert_same_rows(cores, brute_force.core_numbers(rows).items())
    assert not rewritten


def test_falls_back_to_peeling_passes_after_exchange_job_limit(
    spark, rewritten, monkeypatch
):
    monkeypatch.setattr(peeling, "_MIN_EXCHANGE_EDGES", 0)
    monkeypatch.setattr(peeling, "_EXCHANGE_JOBS", 1)
    rows = [*combinations(range(12), 2), *pairwise([0, *shuffled_ids(60)])]
    with session_settings(spark, {BLOCK_ROWS.key: 100}):
        cores = peeling.core_numbers(frame(spark, rows, "src int, dst int"))
    assert_same_rows(cores, brute_force.core_numbers(rows).items())
    assert 0 < max(rewritten) < 60


def test_converged_rows_are_not_rewritten(spark, rewritten):
    # The ring (core number 4) converges immediately, while the attached chain does not.
    ring = [(n, (n + step) % 500) for n in range(500) for step in (1, 2)]
    rows = [*ring, *pairwise([0, *shuffled_ids(300)])]
    with session_settings(spark, {BLOCK_ROWS.key: 100}):
        cores = peeling.core_numbers(frame(spark, rows))
    assert_same_rows(cores, brute_force.core_numbers(rows).items())
    assert rewritten[0] == len(rows) and rewritten[-1] <= 300


@pytest.mark.parametrize("broadcasts", [True, False])
def test_k_truss_skips_peeling_passes_if_removed_edges_fit_broadcast(
    spark, rewritten, broadcasts
):
    # A few triangles are attached to a dense graph; inner ones are peeled only after outer ones.
    periphery = [
        (0, 100),
        (1, 100),
        (2, 100),
        (100, 101),
        (0, 101),
        (101, 102),
        (100, 102),
    ]
    rows = [
        *(pair for pair in combinations(range(22), 2) if pair != (0, 2)),
        *periphery,
    ]
    expected = [
        (*edge, support) for edge, support in brute_force.k_truss(rows, 4).items()
    ]
    with session_settings(spark, {} if broadcasts else TINY_LIMITS):
        assert_same_rows(peeling.k_truss(frame(spark, rows), 4), expected)
    assert len(expected) == len(rows) - len(periphery)
    assert (not rewritten) == broadcasts


def test_k_truss_is_preserved_when_attached_chain_exceeds_frontier_step_limit(
    spark, rewritten
):
    chain = [*range(5), *shuffled_ids(1000)]
    tube = [*pairwise(chain), *zip(chain, chain[4:]), *zip(chain, chain[5:])]
    clique = list(combinations(range(8), 2))
    with session_settings(spark, {BLOCK_ROWS.key: 500}):
        truss = peeling.k_truss(frame(spark, [*clique, *tube]), 4)
    # The first tube vertex outside the clique has three edges into it, so it stays in the truss.
    expected = brute_force.edge_supports(
        [*clique, *((vertex, chain[5]) for vertex in (0, 1, 4))]
    )
    assert_same_rows(truss, [(*edge, support) for edge, support in expected.items()])
    assert len(rewritten) == 1


def test_component_triangles(spark, folder, rows):
    edges = brute_force.simple(rows)
    labels = brute_force.components(edges)
    cliques_by_size = (zip(labels), edges, brute_force.triangles(rows))
    labels_by_size = [
        [labels[clique[0]] for clique in cliques] for cliques in cliques_by_size
    ]
    expected = [
        (c, *(ids.count(c) for ids in labels_by_size)) for c in set(labels.values())
    ]
    assert_same_rows(communities.component_triangles(spark, folder), expected)


def test_long_path_across_many_blocks_is_one_component(spark, tiny_limits):
    edges = frame(spark, pairwise(range(1500))).repartition(15)
    assert collect_sorted(components.connected_components(edges)) == [
        (v, 0) for v in range(1500)
    ]


def test_triangle_communities(spark, folder, rows):
    expected = brute_force.triangle_communities(rows)
    assert_same_rows(communities.triangle_communities(spark, folder), expected)


def test_structural_clusters(spark, folder, rows):
    expected = brute_force.structural_clusters(rows)
    assert_same_rows(communities.structural_clusters(spark, folder), expected)


def test_densest_subgraph(spark, folder, rows):
    expected = brute_force.densest_subgraph(rows)
    assert_same_rows(communities.triangle_densest_subgraph(spark, folder), expected)


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"], indirect=True)
def test_four_vertex_motifs(spark, folder, rows):
    expected = brute_force.four_vertex_motifs(rows)
    assert_same_rows(structure.four_vertex_motif_counts(spark, folder), expected)


@pytest.mark.parametrize(
    ("hub_degree", "max_listed_hubs"), [(15, 8), (15, 3), (6, 4), (0, 0)]
)
def test_suggestions_are_independent_of_hub_thresholds(
    spark, hub_degree, max_listed_hubs
):
    rng = random.Random(4)
    rows = [
        (hub, vertex) for hub in range(5) for vertex in range(60) if rng.random() < 0.7
    ]
    rows += [(rng.randrange(5, 25), rng.randrange(5, 60)) for _ in range(110)] + [
        (None, 1)
    ]
    result = suggest_closing_edges(
        frame(spark, rows), 5, 3, hub_degree, max_listed_hubs
    )
    assert_same_rows(result, brute_force.link_recommendations(rows, 5, 3))


def test_suggestions_scale_when_all_vertices_share_three_hubs(spark):
    followers = 10_000
    edges = spark.range(followers).selectExpr(
        "id AS src", "explode(array(-1, -2, -3)) AS dst"
    )
    assert suggest_closing_edges(edges).count() == 5 * followers + 6


@pytest.mark.parametrize("hubs", [9, 20])
def test_candidate_count_is_linear_in_followers_with_many_hubs(
    spark, monkeypatch, hubs
):
    row_counts = []
    original = suggestions._first_of_closest_classes

    def spy(*args):
        # Count here because the candidates' backing tables are released when the operator returns.
        candidates = original(*args)
        row_counts.append(candidates.count())
        return candidates

    monkeypatch.setattr(suggestions, "_first_of_closest_classes", spy)
    followers = 10_000
    edges = spark.range(followers).selectExpr(
        "id AS src", f"explode(sequence(-{hubs}, -1)) AS dst"
    )
    assert suggest_closing_edges(edges).count() == 5 * (followers + hubs)
    assert row_counts[0] <= (5 + 1 + hubs) * followers


def test_sets_of_any_length_are_compared_exactly(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "_CHUNK_ITEMS", 3)
    sets = [
        range(20),
        range(20),
        range(19),
        [*range(19), 99],
        [-1, *range(1, 20)],
        [5],
        [5],
    ]
    rows = [(owner, item) for owner, items in enumerate(sets) for item in items]
    classes = neighbors.group_identical_sets(frame(spark, rows, "owner int, item int"))
    assert collect_sorted(classes) == list(enumerate([0, 0, 2, 3, 4, 5, 5]))


@pytest.mark.parametrize("quiet_events", [0, 4, 12])
def test_temporal_motifs_are_independent_of_hot_pair_threshold(
    spark, tmp_path, tiny_limits, quiet_events
):
    tables = odd_tables.write(
        tmp_path, {"edge_events": odd_tables.make_edge_case_events(crowd=4)}
    )
    events = load_table(spark, tables, "edge_events")
    expected = run_sql(tables, TEMPORAL_TRIANGLE_MOTIFS).fetchall()
    assert len(expected) == 8
    assert_same_rows(
        temporal_triangle_motifs(events, quiet_events=quiet_events), expected
    )


def test_event_burst_is_counted_without_enumerating_triples(spark):
    events = spark.range(3 * 5000).selectExpr(
        "id AS event_id",
        "TIMESTAMP_NTZ '2025-01-01' AS event_time",
        "'add' AS op",
        "id % 3 AS src",
        "(id + 1) % 3 AS dst",
    )
    assert (
        sum(row[2] for row in collect_sorted(temporal_triangle_motifs(events)))
        == 5000**3
    )


@pytest.mark.parametrize("large_basket", [0, 3, 9])
def test_projection_is_independent_of_large_basket_threshold(spark, large_basket):
    rng = random.Random(5)
    sizes = (25, 18, 12, 8, 6, *[3] * 30, *[2] * 30)
    baskets = [rng.choices(range(70), k=size) for size in sizes] + [
        [500] * 20,
        [501, None],
    ]
    edges = brute_force.simple(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    counts = bipartite.projected_triangles(
        frame(spark, rows), "src", "dst", large_basket
    )
    expected = (
        len(brute_force.adjacency_sets(edges)),
        len(edges),
        len(brute_force.triangles(edges)),
    )
    assert collect_sorted(counts) == [expected]


@pytest.mark.parametrize("copies", [1, 70])
def test_large_baskets_are_counted_without_enumerating_pairs(spark, copies):
    size = 30_000
    df = spark.range(size).selectExpr(
        f"explode(sequence(1, {copies})) AS basket", "id AS item"
    )
    counts = bipartite.projected_triangles(df, "basket", "item")
    assert collect_sorted(counts) == [(size, comb(size, 2), comb(size, 3))]
