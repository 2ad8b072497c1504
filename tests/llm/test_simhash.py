"""Test SimHash grouping against brute-force pairwise Hamming distances."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    read_stored_rows,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows
from trefoil.llm import jobs, simhash


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(1, len(words) - 2) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + 3]).encode(), 42) for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_adjacency(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def min_component_ids(labels, adjacency):
    labels = np.array(labels)
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def brute_force(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [fingerprint(text) for _, text in rows]
    return list(
        zip(
            ids,
            fingerprints,
            min_component_ids(ids, hamming_adjacency(fingerprints, 2)),
        )
    )


def test_sample_documents_match_reference(spark, data_dir):
    expected = brute_force(read_stored_rows(data_dir, "documents", "doc_id", "text"))
    expected_hex = [
        (doc_id, f"{bits:016x}", component) for doc_id, bits, component in expected
    ]
    assert_same_rows(jobs.simhash_dedup(spark, data_dir), expected_hex)


def test_groups_near_duplicates_and_edge_case_texts(spark, tiny_limits):
    texts = [f"{prose(1, 400)} {prose(n, 1 + n % 4)}" for n in range(60)]
    texts += (
        [prose(2, 50), prose(2, 50).upper()] * 20 + EDGE_CASE_TEXTS + [prose(3, 70_000)]
    )
    rows = [(100 - n, text) for n, text in enumerate(texts)]
    result = simhash.near_duplicate_groups(
        with_conflicting_columns(table(spark, rows)), bucket_size=32
    )
    actual = [
        (doc_id, bits % 2**64, component)
        for doc_id, bits, component in result.collect()
    ]
    assert sorted(actual) == sorted(brute_force(rows))
    assert len({row[1] for row in actual}) > len({row[2] for row in actual}) + 10


@pytest.mark.parametrize(("max_distance", "bucket_size"), [(2, 48), (3, 512), (0, 1)])
def test_skewed_buckets_preserve_connected_components(spark, max_distance, bucket_size):
    rng = random.Random(6)
    base_hash = rng.getrandbits(63)
    bit_flips = (rng.sample(range(0, 64, 3), rng.randint(1, 6)) for _ in range(400))
    fingerprints = sorted(
        {base_hash ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )
    signed_rows = [
        (value,) for value in np.array(fingerprints, np.uint64).view(np.int64).tolist()
    ]
    fingerprints_df = table(spark, signed_rows, "fingerprint bigint")

    adjacency = np.eye(len(fingerprints), dtype=bool)
    for edge in simhash.spanning_links(
        fingerprints_df, max_distance, bucket_size
    ).collect():
        src, dst = (fingerprints.index(endpoint % 2**64) for endpoint in edge)
        adjacency[src, dst] = adjacency[dst, src] = True
    expected = min_component_ids(
        range(len(fingerprints)), hamming_adjacency(fingerprints, max_distance)
    )
    assert min_component_ids(range(len(fingerprints)), adjacency) == expected


def test_handles_null_and_duplicate_ids(spark):
    text_a, text_b, text_c, text_d = (prose(seed, 40) for seed in range(4))
    rows = [
        (5, text_a),
        (5, text_a),
        (9, text_a),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_c),
    ]
    rows += [(7, text_d), (7, text_d.upper())]
    docs = with_conflicting_columns(table(spark, rows))
    expected = [(5, 5), (5, 5), (9, 5), (None, 5), (5, 5), *[(None, None), (7, 7)] * 2]
    assert_same_rows(simhash.near_duplicate_groups(docs).drop("fingerprint"), expected)

    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected_deduped = [(5, text_a), (5, text_b), (None, text_c), (7, text_d)]
    assert_same_rows(deduped_df.selectExpr("doc_id", "lower(text)"), expected_deduped)


def test_handles_empty_input(spark):
    assert simhash.near_duplicate_groups(table(spark, [])).count() == 0
