"""Test repetition coverage against a brute-force reference implementation."""

from collections import Counter

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    prose,
    read_stored_rows,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows
from trefoil.llm import jobs
from trefoil.llm.repetition import (
    drop_repetitive_documents,
    duplicated_ngrams,
    measure_repetition,
)
from trefoil.llm.words import Words


def repeated_positions(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(n)
    }


def expected_row(doc_id, text):
    words = split_words(text)
    n_chars = sum(map(len, words))
    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    n_dup_words = len(repeated_positions(words, 8))
    base_failed = len(words) < 20 or 100 * n_dup_words > 30 * len(words)
    dup_char_counts = [
        sum(
            len("".join(split_words(line))) * (n - 1) for line, n in line_counts.items()
        )
    ]
    dup_char_counts += [
        sum(len(words[i]) for i in repeated_positions(words, n)) for n in (3, 5, 7, 10)
    ]
    ratios = [count / max(n_chars, 1) for count in dup_char_counts]
    passed = not base_failed and all(
        ratio <= limit for ratio, limit in zip(ratios, (0.2, 0.7, 0.4, 0.35, 0.3))
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_dup_lines = line_counts.total() - len(line_counts)
    return (
        doc_id,
        len(words),
        n_chars,
        n_symbols,
        n_dup_lines,
        n_dup_words,
        base_failed,
        passed,
        *ratios,
    )


def test_sample_documents_match_reference_without_shuffle(spark, data_dir):
    result = jobs.quality_rules(spark, data_dir)
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text")
    assert_same_rows(result, [expected_row(*row) for row in rows])
    assert "Exchange" not in get_executed_plan(result)


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = f"{prose(1, 250_000)}\n{prose(1, 900)}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(2, 30)),
        (50, long_text),
        *[(51, prose(3, 25))] * 2,
    ]
    result = measure_repetition(with_conflicting_columns(table(spark, rows)))
    assert_same_rows(result, [expected_row(*row) for row in rows])
    assert measure_repetition(table(spark, [])).count() == 0


def test_thresholds_are_inclusive_and_coverage_is_stricter_than_base_rules(spark):
    rows = [
        (0, prose(0, 19)),
        (1, prose(0, 20)),
        (2, f"{prose(1, 15)} {prose(2, 70)} {prose(1, 15)}"),
        (3, f"{prose(1, 15)} {prose(2, 69)} {prose(1, 15)}"),
        (4, "\n".join(f"{prose(seed, 4)}\nclick here for more" for seed in range(20))),
        (
            5,
            " ".join(
                f"{prose(seed, 3)} the very same five words" for seed in range(20)
            ),
        ),
    ]
    result = measure_repetition(table(spark, rows)).orderBy("doc_id").collect()
    assert [row.base_failed for row in result] == [
        True,
        False,
        False,
        True,
        False,
        False,
    ]
    assert [row.doc_id for row in result if row.kept and row.doc_id != 2] == [1]


def test_filter_returns_passing_rows_unchanged(spark):
    docs = with_conflicting_columns(
        table(spark, [(1, prose(1, 40)), (2, None), (3, "again " * 40)])
    )
    assert (
        drop_repetitive_documents(docs).collect() == docs.where("doc_id = 1").collect()
    )
    assert drop_repetitive_documents(docs).columns == docs.columns


@given(st.lists(st.text("ab \n", max_size=40), min_size=1, max_size=4))
def test_ngrams_never_match_across_texts(texts):
    words = Words(pa.array(texts))
    for n, duplicate_mask in duplicated_ngrams(words, (1, 2, 4)):
        expected = [len(repeated_positions(split_words(text), n)) for text in texts]
        assert words.per_text(duplicate_mask).tolist() == expected
