"""Tests for model accuracy on held-out labels, label leakage and missing training labels."""

import os
import random
from collections import Counter
from itertools import combinations
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tests import brute_force
from tests.support import frame, collect_sorted, read_table_rows
from trefoil.operators import embeddings, learning, sharding
from trefoil.plans import communities, predictions
from trefoil.sources.tables import load_table


@pytest.fixture(scope="module")
def labelled_dir():
    """Return the directory of a dataset with enough held-out labels to measure accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize(
    ("model", "table", "label", "quality"),
    [
        (learning.spam_scores, "vertex_profiles", "is_spam", 0.75),
        (learning.link_scores, "candidate_pairs", "linked", 0.70),
    ],
)
def test_scores_meet_auc_threshold_without_leakage(
    spark, labelled_dir, model, table, label, quality
):
    edges, labels = (
        load_table(spark, labelled_dir, name) for name in ("graph_edges", table)
    )
    scores = dict(collect_sorted(model(edges, labels)))
    assert all(0 <= score <= 1 for score in scores.values())
    held_out = [row for row in labels.where("held_out").collect() if row[0] in scores]
    class_scores = (
        [scores[row[0]] for row in held_out if row[label] is flag]
        for flag in (True, False)
    )
    assert brute_force.roc_auc(*class_scores) >= quality

    flipped_labels = labels.withColumn(label, col(label) != col("held_out"))
    assert dict(collect_sorted(model(edges, flipped_labels))) == pytest.approx(
        scores, abs=1e-9
    )


def test_graph_classification_is_accurate_without_leakage(spark, labelled_dir):
    edges, labels = (
        load_table(spark, labelled_dir, f"subgraph_{n}") for n in ("edges", "labels")
    )
    masked_labels = labels.withColumn("kind", expr("if(held_out, 'leaked', kind)"))
    predicted = dict(collect_sorted(learning.classify_graphs(edges, masked_labels)))
    assert "leaked" not in predicted.values()
    held_out = collect_sorted(labels.where("held_out AND kind IS NOT NULL"))
    assert (
        mean(predicted[g] == kind for g, kind, _ in held_out if g in predicted) >= 0.75
    )


def test_all_valid_edge_case_rows_are_scored(spark, odd_dir):
    pairs = read_table_rows(odd_dir, "candidate_pairs")
    expected_keys = {
        predictions.link_prediction: [
            row[0] for row in pairs if brute_force.simple([row[1:3]])
        ],
        predictions.spam_vertex_scores: [
            row[0] for row in read_table_rows(odd_dir, "vertex_profiles")
        ],
    }
    for job, keys in expected_keys.items():
        scores = collect_sorted(job(spark, odd_dir))
        assert [key for key, score in scores if 0 <= score <= 1] == sorted(keys)
    assert collect_sorted(predictions.classify_subgraphs(spark, odd_dir)) == [
        (-2, "mesh"),
        (1, "mesh"),
    ]


def test_models_return_defaults_without_training_labels(spark, odd_dir):
    def load_as_held_out(name):
        return load_table(spark, odd_dir, name).withColumn("held_out", lit(True))

    scores = learning.spam_scores(
        load_as_held_out("graph_edges"), load_as_held_out("vertex_profiles")
    )
    assert {score for _, score in collect_sorted(scores)} == {0.5}
    predicted = learning.classify_graphs(
        load_as_held_out("subgraph_edges"), load_as_held_out("subgraph_labels")
    )
    assert collect_sorted(predicted) == [(-2, None), (1, None)]


@pytest.mark.parametrize(
    "job",
    [
        predictions.spam_vertex_scores,
        predictions.link_prediction,
        predictions.classify_subgraphs,
        predictions.vertex_roles,
        predictions.triangle_vertex_embeddings,
        communities.triangle_preserving_partition,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_role_clusters_have_low_variance_and_are_deterministic(spark, data_dir):
    result = collect_sorted(predictions.vertex_roles(spark, data_dir))
    degree, triangles, role = np.array([row[1:] for row in result]).T
    clustering_coeff = 2 * triangles / np.maximum(degree * (degree - 1), 1)
    features = np.column_stack(
        [np.log1p(degree), np.log1p(triangles), clustering_coeff]
    )
    features /= features.std(axis=0)
    within_cluster_var = sum(
        features[role == r].var(axis=0).sum() * (role == r).mean() for r in range(5)
    )
    assert within_cluster_var <= 0.15 * 3
    reordered_edges = frame(spark, read_table_rows(data_dir, "graph_edges")[::-1])
    assert (
        collect_sorted(learning.vertex_roles(reordered_edges, seed=predictions.SEED))
        == result
    )


def test_vertices_with_identical_features_get_same_role(spark):
    roles = learning.vertex_roles(frame(spark, [(1, 2), (2, 3), (3, 1), (4, 4)]))
    assert collect_sorted(roles) == [(1, 2, 1, 0), (2, 2, 1, 0), (3, 2, 1, 0)]


def test_embeddings_rank_held_out_triangle_edges_above_random_pairs(spark, data_dir):
    rng = random.Random(0)
    supports = brute_force.edge_supports(read_table_rows(data_dir, "graph_edges"))
    held_out = rng.sample(
        sorted(edge for edge, support in supports.items() if support >= 3), 200
    )
    rows = [*(supports.keys() - held_out), (None, 1), (2, 2)]
    vectors = dict(collect_sorted(embeddings.vertex_embeddings(frame(spark, rows))))
    assert vectors.keys() == brute_force.adjacency_sets(rows).keys()
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-5)
    random_pairs = [rng.sample(sorted(vectors), 2) for _ in range(200)]
    similarities = (
        [np.dot(vectors[a], vectors[b]) for a, b in pairs]
        for pairs in (held_out, random_pairs)
    )
    assert brute_force.roc_auc(*similarities) >= 0.9


def test_shards_are_balanced_and_preserve_most_triangles(spark, labelled_dir):
    rows = read_table_rows(labelled_dir, "graph_edges")
    shard_ids = dict(
        collect_sorted(communities.triangle_preserving_partition(spark, labelled_dir))
    )
    assert shard_ids.keys() == brute_force.adjacency_sets(rows).keys()
    sizes = Counter(shard_ids.values())
    assert (
        sorted(sizes) == list(range(8))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert (
        mean(
            shard_ids[a] == shard_ids[b] == shard_ids[c]
            for a, b, c in brute_force.triangles(rows)
        )
        >= 0.7
    )


def test_disjoint_cliques_are_assigned_to_separate_shards(spark, tiny_limits):
    cliques = [range(start, 18, 3) for start in range(3)]
    rows = [edge for members in cliques for edge in combinations(members, 2)] + [
        (None, 1),
        (2, 2),
    ]
    shard_ids = dict(
        collect_sorted(
            sharding.partition_vertices(frame(spark, rows), shards=3, steps=2)
        )
    )
    assert sorted([shard_ids[v] for v in members] for members in cliques) == [
        [s] * 6 for s in range(3)
    ]
