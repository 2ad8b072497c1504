"""Test entropy balancing: source targets, optimality conditions and rounding."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    read_stored_rows,
    table,
    with_conflicting_columns,
    split_words,
)
from trefoil.llm import jobs
from trefoil.llm.mixing import mix_rates, mix_sources

SCHEMA = "doc_id bigint, text string, source string"


def expected_source_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        scale = (sizes.total() - sum(capped_targets.values())) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_mix(rows, result):
    """Check the mixing invariants for `result`, a list of `(source, output_row)` pairs."""
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    for source, row in result:
        rows_by_source[source].append(row)
    input_counts = Counter((doc_id, len(split_words(text))) for doc_id, text, _ in rows)
    assert Counter((row.doc_id, row.size) for _, row in result) == input_counts

    for source, target in expected_source_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(
            int(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in source_rows
        )
        assert all(row.taken == row.copies * row.size for row in source_rows)
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, abs=0.5
        )
        rounding_error = abs(sum(row.taken for row in source_rows) - target)
        assert rounding_error <= max(row.size for row in source_rows) / 2
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if 1e-300 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def make_edge_case_rows():
    rng = random.Random(5)
    sources = ["hot"] * 6 + [None, "", "Zed", "é", "\N{REPLACEMENT CHARACTER}", "😀"]
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1.2)), rng.choice(sources))
        for n in range(300)
    ]
    rows += [(None, "one of many equal rows", "twins")] * 600
    return rows + [
        (7, None, "mute"),
        (7, " ", "mute"),
        (8, "a b", "tiny"),
        (9, "w " * 9000, "hot"),
    ]


def test_sample_documents_produce_valid_mix(spark, data_dir):
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text", "source")
    sources = {doc_id: source for doc_id, _, source in rows}
    result = jobs.source_mix(spark, data_dir).collect()
    assert_valid_mix(rows, [(sources[row.doc_id], row) for row in result])


def test_edge_case_mix_is_deterministic_across_plans(spark, request):
    rows = make_edge_case_rows()
    result = mix_rates(
        table(spark, rows, SCHEMA), (1, 2, 3), keep=["doc_id", "source"]
    ).collect()
    assert_valid_mix(rows, [(row.source, row) for row in result])

    request.getfixturevalue("tiny_limits")
    docs = with_conflicting_columns(table(spark, rows[::-1], SCHEMA))
    mixed_df = mix_sources(docs, (1, 2, 3))
    assert mixed_df.columns == docs.columns
    expected = Counter(
        (row.doc_id, row.source) for row in result for _ in range(row.copies)
    )
    assert Counter((row.doc_id, row.source) for row in mixed_df.collect()) == expected


def test_applies_named_weights_and_rejects_negative_weights(spark):
    rows = [
        (n, "w " * 10, source)
        for n, source in enumerate(["a", "b", None, "left out"] * 10)
    ]
    mixed_df = mix_sources(
        table(spark, rows, SCHEMA), {"a": 1, "b": 50, None: 1, "absent": 9}, 2
    )
    assert Counter(row.source for row in mixed_df.collect()) == {
        "a": 10,
        "b": 20,
        None: 10,
    }
    with pytest.raises(ValueError, match="negative"):
        mix_rates(table(spark, rows, SCHEMA), [1, -1])


def test_handles_empty_input_and_null_text(spark):
    assert mix_rates(table(spark, [], SCHEMA), (1, 2, 3)).count() == 0
    rates_df = mix_rates(table(spark, [(1, None, None)], SCHEMA), (1, 2, 3))
    assert list(map(tuple, rates_df.collect())) == [(1, 0, 0, 0.0, 0, 0.0, 0)]
