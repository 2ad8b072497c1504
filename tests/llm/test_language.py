"""Test language identification: held-out accuracy, spans, and Viterbi against exhaustive search."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    prose,
    read_stored_rows,
    table,
    with_conflicting_columns,
)
from trefoil.llm import jobs
from trefoil.llm.language import identify_languages, fit_language_model, viterbi

# Each synthetic language consists of random words drawn from one of these alphabets.
ALPHABETS = {
    "first": "aeibcdfg",
    "second": "aeoustrn",
    "cyrillic": "абвгдежз",
    "han": "山川日月水火",
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose(n, 300, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(5)
    ]
    rows += [(None, "first"), ("12 34", "letterless"), (prose(1, 50, "xyz"), None)]
    return fit_language_model(
        with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA))
    )


def labelled(spark, model, texts):
    docs = with_conflicting_columns(table(spark, list(enumerate(texts))))
    return identify_languages(docs, model).orderBy("doc_id").collect()


def test_held_out_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text", "lang")
    held_out_labels = {
        doc_id: lang for doc_id, _, lang in rows if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    masked_rows = [
        (i, text, "leak" if i in held_out_labels else lang, None, None)
        for i, text, lang in rows
    ]
    masked_rows.append((None, "leak leak", "leak", None, None))
    table(spark, masked_rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    result = jobs.language_id(spark, str(tmp_path)).collect()
    assert len(result) == len(masked_rows)
    assert all(
        row.held_out == (row.doc_id in held_out_labels) and 0 <= row.score <= 1
        for row in result
    )
    assert "leak" not in {row.lang_pred for row in result}
    assert (
        np.mean(
            [
                row.lang_pred == held_out_labels[row.doc_id]
                for row in result
                if row.held_out
            ]
        )
        > 0.95
    )


def test_detects_spans_in_multilingual_text(spark, model):
    segments = [("first", 30), ("cyrillic", 2), ("second", 60), ("han", 1)]
    mixed_text = " ".join(
        prose(99, n_words, ALPHABETS[lang]) for lang, n_words in segments
    )
    noisy_text = (
        f"{prose(7, 20, ALPHABETS['first'])} trounos {prose(8, 20, ALPHABETS['first'])}"
    )
    mixed_row, noisy_row = labelled(spark, model, [mixed_text, noisy_text])
    expected = [
        (0, 30, "first"),
        (30, 32, "cyrillic"),
        (32, 92, "second"),
        (92, 93, "han"),
    ]
    assert list(map(tuple, mixed_row.spans)) == expected
    assert mixed_row.lang_pred == "second" and 0.55 < mixed_row.score < 0.75
    assert list(map(tuple, noisy_row.spans)) == [(0, 41, "first")]


def test_unseen_letters_fall_back_to_script(spark, model):
    assert model.languages == ("cyrillic", "first", "han", "second")
    result = labelled(spark, model, ["юя щы", "森林", "αβγ"])
    expected = [("cyrillic", 1.0), ("han", 1.0), ("cyrillic", 0.25)]
    assert [(row.lang_pred, row.score) for row in result] == expected


def test_handles_edge_case_and_long_texts(spark, model):
    long_text = prose(3, 60_000, ALPHABETS["second"])
    result = labelled(
        spark, model, [None, "", " \n", "12 + 3 😀", "(42) BADGE!", long_text]
    )
    assert [tuple(row)[1:] for row in result[:4]] == [("und", 0.0, [])] * 4
    assert [row.lang_pred for row in result[4:]] == ["first", "second"]
    assert labelled(spark, model, [None])[0].lang_pred == "und"
    assert labelled(spark, model, []) == []


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert tuple(labelled(spark, empty_model, ["some words"])[0]) == (0, "und", 0.0, [])


@pytest.mark.parametrize("penalty", [0.0, 0.7, 3.0])
def test_viterbi_matches_exhaustive_search(penalty):
    lengths = np.array([3, 0, 6, 1, 6, 2])
    scores = np.random.default_rng(1).normal(size=(lengths.sum(), 3))
    offsets = lengths.cumsum()[:-1]

    def score_path(emissions, path):
        n_switches = sum(previous != current for previous, current in pairwise(path))
        return (
            sum(row[state] for row, state in zip(emissions, path))
            - penalty * n_switches
        )

    paths = np.split(viterbi(scores, lengths, penalty), offsets)
    for emissions, path in zip(np.split(scores, offsets), paths):
        best_score = max(
            score_path(emissions, candidate)
            for candidate in product(range(3), repeat=len(emissions))
        )
        assert score_path(emissions, path) == pytest.approx(best_score)
