"""Test substring deduplication against a brute-force reference, and suffix group balance."""

import random

import numpy as np
import pyarrow.compute as pc
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows
from trefoil.llm.rows import doc_key
from trefoil.llm.substrings import SuffixTree, remove_repeated_passages
from trefoil.llm.suffix_groups import deserialize_suffixes, plan_partition


def brute_force(rows, window=20):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        retained_words = [
            word for index, word in enumerate(words) if index not in removed
        ]
        starts = [index for index in sorted(removed) if index - 1 not in removed]
        ends = [index + 1 for index in sorted(removed) if index + 1 not in removed]
        result.append(
            (doc_id, retained_words, len(words), len(removed), list(zip(starts, ends)))
        )
    return result


def cut(spark, rows, **options):
    result = remove_repeated_passages(
        with_conflicting_columns(table(spark, rows)), **options
    ).collect()
    return sorted((doc_id, split_words(text), *rest) for doc_id, text, *rest in result)


def make_overlapping_texts(seed, num_documents):
    """Generate texts with roughly window-length passages repeated within and across documents."""
    rng = random.Random(seed)
    word_pool = prose(seed, 200, "ab").split()
    rows = []
    for doc_id in rng.sample(range(-500, 500), num_documents):
        words = []
        for _ in range(rng.randint(0, 5)):
            start = rng.randrange(len(word_pool))
            words += (
                word_pool[start : start + rng.randint(17, 30)]
                + prose(rng.random(), 3).split()
            )
        word_pool += words
        rows.append(
            (doc_id, "".join(word + rng.choice([" ", "\n", " \t"]) for word in words))
        )
    return rows


@pytest.mark.parametrize(
    "options", [{}, {"group_windows": 40}, {"anchor_words": 1}, {"anchor_words": 20}]
)
def test_result_is_independent_of_suffix_grouping(spark, options):
    rows = make_overlapping_texts(1, 80) + [
        (1000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (2000 + n, f"{prose(n, 5)} {prose(9, 26)} to and fro " * 3) for n in range(30)
    ]
    rows += [(3000, "to and fro " * 40)]
    assert cut(spark, rows, **options) == brute_force(rows)


@pytest.mark.parametrize("window", [1, 7])
def test_custom_window_sizes_with_small_vocabulary(spark, tiny_limits, window):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(60)))) for n in range(40)]
    assert cut(spark, rows, window=window, group_windows=100) == brute_force(
        rows, window
    )


def test_finds_duplicates_at_end_of_long_text(spark):
    rows = [(1, f"{prose(1, 800_000)} {prose(1, 20)}"), (2, prose(1, 800_000)[-500:])]
    assert cut(spark, rows) == brute_force(rows)


def test_handles_whitespace_nulls_and_duplicate_rows(spark, tiny_limits):
    passage = prose(1, 20)
    rows = [(1, f" {passage}\n")] * 12 + [
        (2, f"a\n{passage} b\tc"),
        (3, f"\td \n{passage}\n"),
    ]
    rows += [(4, f" {passage} "), (None, f"{passage}\ne"), (5, None), (5, "  ")]
    result = remove_repeated_passages(table(spark, rows)).select(
        "doc_id", "text", "n_removed"
    )
    expected = [(1, f" {passage}\n", 0)] * 12 + [
        (2, "a\nb\tc", 20),
        (3, "\td", 20),
        (4, "", 20),
    ]
    assert_same_rows(result, expected + [(None, "e", 20), (5, None, 0), (5, "  ", 0)])


def test_handles_duplicate_doc_ids_and_empty_input(spark):
    rows = [
        (1, f"{prose(1, 25)} x"),
        (1, f"{prose(1, 25)} y"),
        *[(2, prose(2, 30))] * 2,
    ]
    assert sorted(row[3] for row in cut(spark, rows)) == [0, 0, 0, 25]
    assert cut(spark, []) == []


def test_group_size_is_bounded_on_skewed_corpus(spark):
    rows = [(n, f"{prose(n, 70)} {prose(0, 30)} {'again ' * 100}") for n in range(400)]
    docs = table(spark, rows).select(*doc_key(), "text")
    chunks = plan_partition(docs, 20, 4, group_windows=1000).split(docs).toArrow()
    groups = (
        chunks.filter(pc.field("group") == group) for group in chunks["group"].unique()
    )
    window_counts = [
        deserialize_suffixes(group)[0]["windows"].sum() for group in groups
    ]
    assert sum(window_counts) == 400 * 181 and max(window_counts) < 3000


def test_suffix_tree_groups_suffixes_by_common_prefix():
    symbols = np.frombuffer(b"banana", np.uint8)
    starts = np.arange(6)
    tree = SuffixTree.build(symbols, starts, 6 - starts)

    def get_internal_nodes(depth):
        nodes = tree.nodes(depth)
        return sorted(starts[nodes == node].tolist() for node in set(nodes) - {-1})

    expected = [[[1, 3, 5], [2, 4]], [[1, 3], [2, 4]], [[1, 3]], []]
    assert [get_internal_nodes(depth) for depth in (1, 2, 3, 4)] == expected
