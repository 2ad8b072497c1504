"""Test BPE encoding and decoding against the `tokenizers` library."""

import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    prose,
    read_stored_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from trefoil.llm import bpe, jobs

TRICKY_TEXTS = [
    "It's I'LL we'd've ''s 'x' don't 3.14159 ½ ²",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT} <|endoftext|≯ \N{OHM SIGN} ẞ ǅ",
    " ".join("a" * n + " " + "!" * n + " " + "ha" * n for n in range(1, 40)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_sample_documents_match_reference_without_shuffle(spark, data_dir, library):
    expected = []
    for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text"):
        ids = reference_token_ids(library, text)
        checksum_inputs = (
            " ".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        checksums = (
            hashlib.sha256(text.encode()).hexdigest() for text in checksum_inputs
        )
        expected.append((doc_id, len(ids), *checksums))
    result = jobs.bpe_round_trip(spark, data_dir)
    assert_same_rows(result, expected)
    assert "Exchange" not in get_executed_plan(result)


def test_handles_edge_case_long_and_duplicate_rows(spark, vocabulary, library):
    long_texts = [prose(1, 50_000), prose(2, 20_000).replace(" ", ""), "z" * 100_001]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + TRICKY_TEXTS + long_texts),
        *[(None, "twin")] * 2,
    ]
    encoded_df = bpe.encode(with_conflicting_columns(table(spark, rows)), vocabulary)
    result = bpe.decode(encoded_df, vocabulary, keep=encoded_df.columns)
    expected = [(doc_id, reference_token_ids(library, text)) for doc_id, text in rows]
    assert_same_rows(
        result,
        [
            (doc_id, ids, len(ids), library.decode(ids, False))
            for doc_id, ids in expected
        ],
    )
    assert bpe.round_trip(table(spark, []), vocabulary).count() == 0


def test_decode_skips_invalid_token_ids(spark, vocabulary, library):
    rows = [(1, None), (2, []), (3, [320, None, -5, 10**6, 49407])]
    result = bpe.decode(table(spark, rows, "doc_id bigint, ids array<int>"), vocabulary)
    assert_same_rows(
        result, [(1, ""), (2, ""), (3, library.decode([320, 10**6, 49407], False))]
    )


def test_encode_matches_reference_for_all_latin_path_characters(vocabulary, library):
    texts = [f"a{char}b {char}{char}! 1{char}" for char in map(chr, range(0x400))]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(library, t) for t in texts
    ]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text("aeht' .<|"), min_size=1, max_size=20))
def test_encode_matches_reference_for_arbitrary_text(vocabulary, library, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(library, t) for t in texts
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary.load("byte_bpe_50k.json")
