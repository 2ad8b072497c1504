"""Quality filters on repetition coverage: the fraction of a text in duplicate n-grams and lines.

The metrics follow the repetition filters of Rae et al. (2021). Documents are processed
independently, so the plan is a single scan with no shuffle.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trefoil.arguments import require_positive
from trefoil.llm.batches import Columns, map_rows
from trefoil.llm.rows import DOC_ID, pack_columns, unpack_columns
from trefoil.llm.words import RollingHash, Words, range_mask, sizes_to_offsets, mix64

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for rejecting a document.

    A document fails the base rules if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of them are in duplicated windows of `window` words. It fails the coverage
    rules if the fraction of its word characters in duplicated n-grams exceeds
    `max_ngram_coverage[n]`, or the fraction in lines that duplicate an earlier line exceeds
    `max_line_coverage`. An n-gram's first occurrence also counts, so a copied passage that makes
    up 10% of a text gives 20% coverage.
    """

    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.7, 5: 0.4, 7: 0.35, 10: 0.3}
    )
    max_line_coverage: float = 0.2

    def __post_init__(self) -> None:
        require_positive(
            window=self.window, ngram_length=min(self.max_ngram_coverage, default=1)
        )


def measure_repetition(
    docs: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    keep: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Compute repetition metrics for each `text` and evaluate them against `rules`.

    Returns `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank
    lines that duplicate an earlier line), `n_repeat_words`, `base_failed`, `kept`, `line_coverage`
    and one `ngram_coverage_<n>` per length. Null or blank text gets 0 for every metric and fails
    the base rules. Rows are evaluated independently, so null or duplicate ids have no effect.
    """
    coverage_columns = [
        "line_coverage",
        *(f"ngram_coverage_{n}" for n in sorted(rules.max_ngram_coverage)),
    ]
    schema = (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
        " n_repeat_words bigint, base_failed boolean, kept boolean, "
    ) + ", ".join(f"{column} double" for column in coverage_columns)
    return map_rows(docs, ["text"], partial(_apply_rules, rules), schema, keep)


def drop_repetitive_documents(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows of `docs` that pass `rules`, unchanged."""
    metrics = measure_repetition(
        docs.select(pack_columns(docs.columns), "text"), rules, ["_kept"]
    )
    return unpack_columns(metrics.where("kept"), docs.columns)


def duplicated_ngrams(
    words: Words, lengths: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, yield a mask of the words in n-grams duplicated within their text.

    A duplicated n-gram must start with a shorter duplicated one, so each length sorts fewer hashes.
    """
    rolling_hash = RollingHash(
        mix64(words.owners.astype(np.int64) << 32 | words.symbols)
    )
    starts = np.arange(len(words))
    remaining_words = words.room()
    for length in sorted(lengths):
        starts = starts[remaining_words[starts] >= length]
        starts = starts[_duplicate_mask(rolling_hash.at(starts, length))]
        yield length, range_mask(len(words), starts, starts + length)


def duplicated_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines that duplicate an earlier line, and their word characters."""
    lines_by_doc = pc.split_pattern(words.texts, b"\n")
    lines = lines_by_doc.flatten()
    doc_indices = lines_by_doc.value_parent_indices().to_numpy()
    line_feeds_before = np.arange(len(lines)) - doc_indices
    line_starts = (
        sizes_to_offsets(pc.binary_length(lines).to_numpy())[:-1] + line_feeds_before
    )
    word_bounds = np.append(np.searchsorted(words.starts, line_starts), len(words))
    char_counts = np.diff(sizes_to_offsets(words.chars)[word_bounds])

    doc_line_keys = doc_indices << 32 | lines.dictionary_encode().indices.to_numpy()
    char_counts[np.unique(doc_line_keys, return_index=True)[1]] = 0
    sum_per_text = partial(np.bincount, minlength=len(words.texts))
    return sum_per_text(doc_indices[char_counts > 0]), sum_per_text(
        doc_indices, char_counts
    )


def _apply_rules(rules: RepetitionRules, texts: pa.Array) -> Columns:
    words = Words(texts)
    word_chars = words.per_text(words.chars)
    denominator = np.maximum(word_chars, 1)
    duplicate_masks = dict(
        duplicated_ngrams(words, {rules.window, *rules.max_ngram_coverage})
    )
    dup_lines, dup_line_chars = duplicated_lines(words)

    repeat_words = words.per_text(duplicate_masks[rules.window])
    base_failed = words.counts < rules.min_words
    base_failed |= 100 * repeat_words > rules.max_repeat_percent * words.counts

    coverages = {"line_coverage": dup_line_chars / denominator}
    passes_rules = ~base_failed & (
        coverages["line_coverage"] <= rules.max_line_coverage
    )
    for length, threshold in rules.max_ngram_coverage.items():
        coverage = words.per_text(words.chars * duplicate_masks[length]) / denominator
        coverages[f"ngram_coverage_{length}"] = coverage
        passes_rules &= coverage <= threshold
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": words.count_bytes(SYMBOLS),
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeat_words,
        "base_failed": base_failed,
        "kept": passes_rules,
        **coverages,
    }


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    duplicate_indices = np.flatnonzero(np.diff(values[order]) == 0)
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices + 1]] = True
    return mask
