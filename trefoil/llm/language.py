"""Language identification that labels the spans of mixed-language text.

A word's script restricts its candidates to the languages that use that script. The candidates are
scored by naive Bayes on character n-grams. Viterbi decoding then finds the best language sequence
for each text, with a penalty for every language switch.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trefoil.llm.batches import Columns, map_partitions, map_rows, split_batches
from trefoil.llm.rows import DOC_ID
from trefoil.llm.words import Words, sizes_to_offsets, mix64
from trefoil.runtime.aggregates import sum_by

UNDETERMINED = "und"

# The main Unicode blocks of common scripts. All other letters share one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 1

# A language uses a script if it covers at least this fraction of the language's training letters.
_MIN_SCRIPT_FRACTION = 0.02

_MAX_NGRAM_LENGTH = 4

# N-grams are hashed into buckets. With many languages, fewer buckets are used to cap model size.
_BUCKETS = 1 << 18
_MODEL_CELLS = 1 << 23

# Interpolation weight of the pooled n-gram distribution in each language's distribution.
_SMOOTHING = 0.01

# Maximum penalty per word for a candidate, in nats, so an isolated name does not start a new span.
_WORD_EVIDENCE = 6.0

_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Per-language `scripts` bitmasks and n-gram `log_odds`, indexed by hash bucket."""

    languages: tuple[str, ...]
    scripts: np.ndarray
    log_odds: np.ndarray

    def score(self, spelling: "Spelling") -> np.ndarray:
        """Return each word's log-likelihood under each language, relative to its best candidate."""
        scores = np.zeros((len(spelling.letters), len(self.languages)), np.float32)
        for word_ids, bucket_ids in spelling.ngrams(len(self.log_odds)):
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            scores[word_ids[starts]] += np.add.reduceat(
                self.log_odds.take(bucket_ids, axis=0), starts
            )
        excluded = spelling.scripts[:, None] & self.scripts == 0
        excluded[excluded.all(axis=1)] = False
        best_scores = scores.max(
            axis=1, keepdims=True, where=~excluded, initial=-np.inf
        )
        # N-grams of all lengths cover the same letters, so average their scores.
        scores = np.maximum((scores - best_scores) / _MAX_NGRAM_LENGTH, -_WORD_EVIDENCE)
        return np.where(excluded, -np.inf, scores)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit script and n-gram frequencies on the `(text, lang)` rows that have a label and a letter.

    Tasks emit pre-aggregated counts, and the model size does not depend on the row count.
    """
    labeled = docs.select("text", col("lang").cast("string").alias("lang")).dropna()
    languages = sorted(labeled.select("lang").distinct().toArrow()["lang"].to_pylist())
    num_buckets = max(1, min(_BUCKETS, _MODEL_CELLS // max(1, len(languages))))
    partial_counts = map_partitions(
        labeled,
        partial(_count_features, languages, num_buckets),
        "cell bigint, n bigint",
    )
    cell_counts = sum_by(["cell"], partial_counts).toArrow()
    counts = np.zeros((len(languages), _NUM_SCRIPTS + num_buckets))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()

    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    script_counts, ngram_counts = np.hsplit(counts[nonzero_rows], [_NUM_SCRIPTS])
    uses_script = script_counts >= _MIN_SCRIPT_FRACTION * script_counts.sum(
        axis=1, keepdims=True
    )
    probs = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    pooled_probs = probs.sum(axis=0) / max(1, len(nonzero_rows))
    odds = np.divide(
        probs, pooled_probs, out=np.ones_like(probs), where=pooled_probs > 0
    )
    return LanguageModel(
        tuple(languages[row] for row in nonzero_rows),
        uses_script @ (1 << np.arange(_NUM_SCRIPTS)),
        np.log((1 - _SMOOTHING) * odds + _SMOOTHING).T.astype(np.float32, order="C"),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 10.0,
    keep: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Predict each row's language from `text` alone, in one scan without a shuffle.

    `spans` lists the single-language runs as zero-based, end-exclusive word positions. `lang_pred`
    is the language covering the most letters, with ties broken by name. `score` is its fraction of
    the letters times its posterior probability on those words. If the text is null or has no
    letters, or the model has no languages, the result is `und` with score 0 and no spans.
    """
    if not 0 <= switch_penalty < np.inf:
        raise ValueError("switch_penalty must be finite and not negative")
    schema = "lang_pred string, score double, spans array<struct<start:int, end:int, lang:string>>"
    # Each word stores one score per language, so use smaller chunks when there are many languages.
    chunk_bytes = max(1, _CHUNK_BYTES * 8 // max(8, len(model.languages)))
    label_batch = partial(_label, model, switch_penalty)
    return map_rows(docs, ["text"], label_batch, schema, keep, chunk_bytes)


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Return the best state for each row of `scores`, a concatenation of sequences of `lengths`.

    All sequences are decoded together. Rows are packed in time-major order, longest sequence first,
    so that each time step is one contiguous slice.
    """
    sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
    time_steps = np.arange(len(sequence_ids)) - sizes_to_offsets(lengths)[sequence_ids]
    batch_sizes = np.bincount(time_steps)
    offsets = sizes_to_offsets(batch_sizes)
    packed_indices = (
        offsets[time_steps] + np.argsort(np.argsort(-lengths))[sequence_ids]
    )
    steps = list(
        zip(offsets[:-2].tolist(), offsets[1:-1].tolist(), batch_sizes[1:].tolist())
    )

    path_scores = np.empty(scores.shape[::-1])
    path_scores[:, packed_indices] = scores.T
    for prev_start, start, count in steps:
        prev_scores = path_scores[:, prev_start : prev_start + count]
        path_scores[:, start : start + count] += np.maximum(
            prev_scores, prev_scores.max(axis=0) - penalty
        )

    states = path_scores.argmax(axis=0)
    keeps_state = path_scores >= path_scores.max(axis=0) - penalty
    rows = np.arange(len(states))
    for prev_start, start, count in reversed(steps):
        next_states = states[start : start + count]
        prev_slice = slice(prev_start, prev_start + count)
        np.copyto(
            states[prev_slice],
            next_states,
            where=keeps_state[next_states, rows[prev_slice]],
        )
    return states[packed_indices]


class Spelling:
    """Character features of lowercased words, with a `letters` count and `scripts` bitmask each."""

    def __init__(self, vocabulary: pa.Array) -> None:
        text = b" ".join([b"", *vocabulary.to_numpy(zero_copy_only=False), b""])
        code_points = np.frombuffer(
            text.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
        )
        starts = np.flatnonzero(code_points == ord(" "))
        self._owners = np.cumsum(code_points == ord(" ")) - 1
        self._scripts = _script_indices(code_points)
        self._is_letter = self._scripts >= 0
        self._points = code_points * self._is_letter
        self.letters = np.diff(sizes_to_offsets(self._is_letter)[starts])
        script_bits = self._is_letter.astype(np.int64) << np.maximum(self._scripts, 0)
        self.scripts = np.bitwise_or.reduceat(script_bits, starts[:-1])

    def letter_scripts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and script index of every letter."""
        return self._owners[self._is_letter], self._scripts[self._is_letter]

    def ngrams(self, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word and bucket ids per n-gram length. Only an n-gram's ends may be non-letters."""
        hashes = mix64(self._points)
        valid = self._is_letter
        interior_valid = np.ones(len(valid), bool)
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            if length > 1:
                hashes = mix64(hashes[:-1] + self._points[length - 1 :])
                valid = (
                    interior_valid[:-1]
                    & (self._is_letter[:-1] | self._is_letter[1:])[: len(hashes)]
                )
                interior_valid = interior_valid[:-1] & self._is_letter[length - 1 :]
            positions = np.flatnonzero(valid)
            yield self._owners[positions], (
                (hashes[positions] >> 32) * buckets >> 32
            ).view(np.int64)


def _script_indices(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's script index in `SCRIPT_RANGES`, or -1 for non-letters."""
    distinct_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.full(distinct_points[-1] + 1, _NUM_SCRIPTS - 1, np.int8)
    for script, ranges in enumerate(SCRIPT_RANGES.values()):
        for first, last in ranges:
            lookup[first : last + 1] = script
    lookup[
        [point for point in distinct_points.tolist() if not chr(point).isalpha()]
    ] = -1
    return lookup[code_points]


def _count_features(
    languages: Sequence[str], buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros((len(languages), _NUM_SCRIPTS + buckets))
    lang_counts = dict(zip(languages, counts))
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        for language in chunk["lang"].unique().to_pylist():
            words = Words(chunk["text"].filter(pc.equal(chunk["lang"], language)))
            spelling = Spelling(words.vocabulary)
            word_freqs = np.bincount(words.symbols)
            word_ids, scripts = spelling.letter_scripts()
            lang_counts[language][:_NUM_SCRIPTS] += np.bincount(
                scripts, word_freqs[word_ids], _NUM_SCRIPTS
            )
            for word_ids, bucket_ids in spelling.ngrams(buckets):
                lang_counts[language][_NUM_SCRIPTS:] += np.bincount(
                    bucket_ids, word_freqs[word_ids], buckets
                )
    cells = np.flatnonzero(counts)
    yield {"cell": cells, "n": counts.flat[cells]}


def _label(model: LanguageModel, penalty: float, texts: pa.Array) -> Columns:
    num_docs = len(texts)
    num_langs = len(model.languages)
    if not num_langs:
        return {
            "lang_pred": [UNDETERMINED] * num_docs,
            "score": [0.0] * num_docs,
            "spans": [[]] * num_docs,
        }
    words = Words(texts)
    spelling = Spelling(words.vocabulary)
    scores = model.score(spelling).take(words.symbols, axis=0)
    path = viterbi(scores, words.counts, penalty)

    cells = words.owners.astype(np.int64) * num_langs + path
    letter_counts = np.bincount(
        cells, spelling.letters[words.symbols], num_docs * num_langs
    ).reshape(num_docs, num_langs)
    predictions = letter_counts.argmax(axis=1)
    has_letter = letter_counts.any(axis=1)
    matches_pred = path == predictions[words.owners]
    doc_scores = np.array(
        [
            np.bincount(words.owners, np.where(matches_pred, s, 0), num_docs)
            for s in scores.T
        ]
    )
    likelihoods = np.exp(doc_scores - doc_scores.max(axis=0))
    posterior = likelihoods[predictions, np.arange(num_docs)] / likelihoods.sum(axis=0)

    run_starts = np.flatnonzero(np.diff(cells, prepend=-1))
    runs = np.array([run_starts, run_starts + np.diff(run_starts, append=len(words))])
    runs = runs[:, has_letter[words.owners[run_starts]]]
    doc_indices = words.owners[runs[0]]
    labels = pa.array([*model.languages, UNDETERMINED])
    spans = pa.StructArray.from_arrays(
        [*(runs - words.bounds[doc_indices]), labels.take(path[runs[0]])],
        ["start", "end", "lang"],
    )
    return {
        "lang_pred": labels.take(np.where(has_letter, predictions, num_langs)),
        "score": posterior
        * letter_counts.max(axis=1)
        / np.maximum(letter_counts.sum(axis=1), 1),
        "spans": pa.LargeListArray.from_arrays(
            np.searchsorted(doc_indices, np.arange(num_docs + 1)), spans
        ),
    }
