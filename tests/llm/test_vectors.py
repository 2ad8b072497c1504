"""Test embedding near-duplicate detection against all-pairs cosine similarity."""

import numpy as np

from tests.llm.support import read_stored_rows, table, with_conflicting_columns
from tests.support import assert_same_rows
from trefoil.llm import jobs
from trefoil.llm.vectors import near_duplicate_vectors, find_candidate_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(rows, threshold=0.9):
    ids, vectors = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    components = ids
    for _ in ids:
        components = np.where(adjacency, components, ids.max()).min(axis=1)
    return list(zip(ids, adjacency.sum(axis=1) - 1, components, ids == components))


def test_stored_embeddings_match_brute_force(spark, data_dir):
    rows = read_stored_rows(data_dir, "embeddings", "vec_id", "embedding")
    assert_same_rows(jobs.embedding_dedup(spark, data_dir), brute_force(rows))


def test_clusters_chains_and_duplicates_across_tiles(spark, tiny_limits):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(30, 12)) * np.geomspace(3, 0.7, 12)
    clusters = centroids[rng.integers(30, size=400)] + 0.5 * rng.normal(size=(400, 12))
    angles = np.arange(8) * 0.44
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (10, 0)))
    vectors = np.vstack([clusters, chain, [clusters[0]] * 200, 3 * clusters[:5]])
    rows = list(zip((rng.permutation(len(vectors)) - 50).tolist(), vectors.tolist()))
    result = near_duplicate_vectors(table(spark, rows, SCHEMA), tile_bytes=20 * 12 * 8)
    assert_same_rows(result, brute_force(rows))


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    def make_unit_vector(cosine):
        return [cosine, np.sqrt(1 - cosine**2).item()]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [(100 + n, vector) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 0.0]),
        (2, make_unit_vector(0.9 + 1e-12)),
        (3, [0.9 - 1e-12, -make_unit_vector(0.9 - 1e-12)[1]]),
    ]
    rows += [(4, [0.0, 0.0, 1e300]), (None, [0.0, 0.0, 1e-300])]
    rows += [(5, [1.0]), (5, [1.0]), (None, None)]
    expected = [(100 + n, 0, 100 + n, True) for n in range(len(invalid_vectors))]
    expected += [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 1, 4, True)]
    expected += [
        (None, 1, 4, False),
        (5, 1, 5, True),
        (5, 1, 5, True),
        (None, 0, None, True),
    ]
    assert_same_rows(
        near_duplicate_vectors(with_conflicting_columns(table(spark, rows, SCHEMA))),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(table(spark, [], SCHEMA)).count() == 0


def test_candidate_filter_has_full_recall_and_few_false_positives():
    vectors = np.random.default_rng(4).normal(size=(600, 10)).astype(np.float32)
    left, right = np.split(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 2)
    cosines = left @ right.T
    for candidates, max_cosines in zip(
        find_candidate_rows(left, right, 0.9), (cosines.max(1), cosines.max(0))
    ):
        assert (
            {*np.flatnonzero(max_cosines >= 0.9)}
            <= {*candidates}
            <= {*np.flatnonzero(max_cosines >= 0.898)}
        )
        assert 0 < len(candidates) < 100
