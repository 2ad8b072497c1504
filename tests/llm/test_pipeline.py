"""Test the pipeline end to end on a synthetic corpus with a case targeting each stage."""

import os
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)
from trefoil.llm.jobs import TOKENIZER_FILE


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean = {n: f"{prose(n, 40)}\n{prose(-n - 1000, 30)} " for n in range(60)}
    clean |= {60: prose(60, 30_000), None: prose(61, 50)}
    low_quality = {100: None, 101: "", 102: "too short", 103: "again " * 60}
    duplicates = {110: clean[1], 111: clean[2].upper(), 112: clean[60] + " more"}
    overlapping = {
        120: f"{prose(70, 90)} {clean[3]}{prose(71, 90)}",
        121: prose(60, 100),
    }
    texts = clean | low_quality | duplicates | overlapping
    sources = {n: "long" if n == 60 else ["a", "b", None][(n or 0) % 3] for n in texts}
    rows = [(n, text, None, sources[n], len(text or "")) for n, text in texts.items()]
    docs = with_conflicting_columns(table(spark, rows + rows[:1], DOCUMENT_SCHEMA))
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    encoded = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    filtered, simhash_deduped, substring_deduped, mixed = (
        df.collect() for df in stage_dfs[:-1]
    )

    assert Counter(row.doc_id for row in filtered) == Counter(
        [0, *clean, *duplicates, *overlapping]
    )
    assert Counter(row.doc_id for row in simhash_deduped) == Counter(
        [*clean, *overlapping]
    )
    expected = clean | {120: f"{prose(70, 90)} {prose(71, 90)}"}
    assert {row.doc_id: row.text for row in substring_deduped} == expected and len(
        substring_deduped
    ) == len(expected)
    assert all(row.n_chars == len(row.text) for row in substring_deduped)

    # Small sources are capped at three copies, and the long document's rate rounds to one copy.
    assert Counter(row.doc_id for row in mixed) == dict.fromkeys(expected, 3) | {60: 1}
    assert all(
        split_words(row.text) == split_words(expected[row.doc_id]) for row in mixed
    )

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.ids == tokenizer.encode(expected[row.doc_id]).ids for row in encoded)


def test_handles_empty_corpus(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "lang", "source", "ids", "n_tokens"]
        and result.isEmpty()
    )
