"""Exact substring deduplication across a corpus, using prefix-partitioned suffix trees.

`suffix_groups` partitions the word suffixes into groups that fit in memory. This module builds
each group's subtree from the actual words. A deep internal node is a right-maximal repeat;
extending its leaves to the left, using a tree of the preceding words, makes it maximal. When
such a repeat spans a full window, every occurrence except the first is removed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from trefoil.arguments import require_positive
from trefoil.llm.batches import Columns, map_groups, map_rows
from trefoil.llm.rows import (
    DOC_ID,
    DOC_KEY,
    doc_key,
    has_hot_key,
    lookup_join,
    pack_columns,
    unpack_columns,
)
from trefoil.llm.suffix_groups import deserialize_suffixes, plan_partition
from trefoil.llm.words import Words, range_mask, from_flat_bytes, sizes_to_offsets
from trefoil.runtime.aggregates import aggregate, repartition_for_collect, union_by_name
from trefoil.runtime.staging import Staged, stage

# Each match is a run of windows covering the words in `[start, end)`. If `words` is set, it is a
# single window that occurs first within its group but may have duplicates in other groups.
_MATCH_SCHEMA = "_id bigint, _text_hash bigint, start int, end int, words binary"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    anchor_words: int = 4,
    group_windows: int = 250_000,
    keep: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Remove from `(doc_id, text)` every sequence of `window` words that also occurs earlier.

    Occurrences are ordered by id, then start position, and are matched against the original input.
    Returns the remaining `text` with its whitespace preserved, the original `n_words`,
    `n_removed`, and the maximal `removed` spans as zero-based, end-exclusive word positions.

    Text with nothing to remove is unchanged, and null stays null. Null ids sort last. Rows with
    the same id and text count as one document and get the same result; different texts with the
    same id are ordered by hash. The two tuning parameters do not affect the result: each task
    holds about `group_windows` windows, and raising `anchor_words` selects more suffixes, up to
    one per word when it equals `window`.
    """
    require_positive(
        window=window, anchor_words=anchor_words, group_windows=group_windows
    )
    keep = [name for name in keep if name != "text"]
    keyed_docs = docs.select(
        pack_columns(keep), *doc_key(), col("text").cast("string").alias("text")
    )
    spans = _repeated_spans(
        keyed_docs.drop("_kept"), window, min(anchor_words, window), group_windows
    )
    docs_with_spans = lookup_join(keyed_docs, spans, DOC_KEY).withColumn(
        "removed", expr("nvl(removed, array())")
    )
    schema = "text string, n_words bigint, n_removed bigint"
    deduplicated = map_rows(
        docs_with_spans,
        ["text", "removed"],
        _remove_spans,
        schema,
        ["_kept", "removed"],
    )
    return unpack_columns(deduplicated, keep, "text", "n_words", "n_removed", "removed")


@dataclass(frozen=True)
class SuffixTree:
    """A compact tree over strings of symbols, stored as an enhanced suffix array.

    `leaves` lists the strings in depth-first order. `forks` is the LCP array: `forks[i]` is the
    length of the longest common prefix of leaves `i - 1` and `i`. A node of depth `d` is a run of
    leaves with no LCP below `d` between them (Abouelhoda, Kurtz and Ohlebusch 2004).
    """

    leaves: np.ndarray
    forks: np.ndarray

    @classmethod
    def build(
        cls,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        direction: int = 1,
    ) -> "SuffixTree":
        """Build a tree of the strings at `starts`, read forwards (1) or backwards (-1)."""
        depths = range(lengths.max(initial=0) + 1)
        paths = np.zeros((len(starts), len(depths)), np.int32)
        for depth in depths:
            in_bounds = lengths > depth
            paths[in_bounds, depth] = symbols[starts[in_bounds] + direction * depth] + 1
        leaves = np.argsort(paths.view(f"V{paths.itemsize * len(depths)}").ravel())
        paths = paths[leaves]
        lcp = np.zeros(len(starts), np.int64)
        lcp[1:] = ((paths[1:] != paths[:-1]) | (paths[1:] == 0)).argmax(axis=1)
        return cls(leaves, lcp)

    def nodes(self, min_depth: int) -> np.ndarray:
        """Return the id of each string's shallowest internal node at `min_depth` or deeper, else -1."""
        subtree_ids = np.cumsum(self.forks < min_depth)
        node_ids = np.empty_like(subtree_ids)
        node_ids[self.leaves] = np.where(
            np.bincount(subtree_ids)[subtree_ids] > 1, subtree_ids, -1
        )
        return node_ids


def _repeated_spans(
    docs: DataFrame, window: int, anchor_words: int, group_windows: int
) -> Staged:
    """Compute the `removed` spans per document, omitting documents that have none."""
    if has_hot_key(docs, ["_id"]):
        # Identical rows hash to the same groups, so no later step could fix their skew.
        docs = docs.dropDuplicates(list(DOC_KEY))
    suffix_groups = plan_partition(docs, window, anchor_words, group_windows).split(
        docs
    )
    search = partial(_search_subtree, window, anchor_words)
    matches = stage(
        map_groups(
            repartition_for_collect(suffix_groups, ["group"]),
            ["group"],
            search,
            _MATCH_SCHEMA,
        )
    )

    # Each word window has at most one first-occurrence candidate per group it was assigned to.
    occurrence_rank = row_number().over(
        Window.partitionBy("words").orderBy(*DOC_KEY, "start")
    )
    candidates = matches.frame.where("words IS NOT NULL").withColumn(
        "arrival", occurrence_rank
    )
    duplicate_runs = union_by_name(
        matches.frame.where("words IS NULL"), candidates.where("arrival > 1")
    )
    runs_by_doc = aggregate(
        repartition_for_collect(duplicate_runs, DOC_KEY),
        DOC_KEY,
        starts="sort_array(collect_list(start))",
        ends="sort_array(collect_list(`end`))",
    )
    merged_spans_expr = """zip_with(
        filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1)),
        filter(ends, (stop, i) -> i = size(ends) - 1 OR stop < get(starts, i + 1)),
        (start, stop) -> named_struct('start', start, 'end', stop))"""
    spans = stage(runs_by_doc.selectExpr(*DOC_KEY, f"{merged_spans_expr} AS removed"))
    matches.discard()
    return spans


def _search_subtree(window: int, anchor_words: int, parcels: pa.Table) -> Columns:
    suffixes, words = deserialize_suffixes(parcels)
    word_offsets = sizes_to_offsets(suffixes["windows"] + window - 1)[:-1]
    order = _corpus_order(suffixes)
    suffixes, word_offsets = suffixes[order], word_offsets[order]

    # One flag per window, with a sentinel before each suffix so that runs cannot span suffixes.
    flag_offsets = sizes_to_offsets(suffixes["windows"] + 1) + 1
    is_duplicate = np.zeros(flag_offsets[-1], bool)
    for matched, window_offsets in _later_occurrences(
        suffixes, word_offsets, words.symbols, window, anchor_words
    ):
        is_duplicate[flag_offsets[matched] + window_offsets] = True
    salted = np.flatnonzero(suffixes["dealt"])
    candidates = np.flatnonzero(
        range_mask(flag_offsets[-1], flag_offsets[salted], flag_offsets[salted + 1] - 1)
        & ~is_duplicate
    )

    run_starts, run_ends = (np.flatnonzero(np.diff(is_duplicate)) + 1).reshape(-1, 2).T
    flag_starts = np.append(run_starts, candidates)
    flag_ends = np.append(run_ends, candidates + 1)
    suffix_indices = np.searchsorted(flag_offsets, flag_starts, "right") - 1
    window_offsets = flag_starts - flag_offsets[suffix_indices]
    starts = suffixes["start"][suffix_indices] + window_offsets
    candidate_starts = (word_offsets[suffix_indices] + window_offsets)[
        len(run_starts) :
    ]
    candidate_texts = [
        b" ".join(passage.split())
        for passage in words.passages(candidate_starts, candidate_starts + window)
    ]
    return {
        **{name: suffixes[name][suffix_indices] for name in DOC_KEY},
        "start": starts,
        "end": starts + (flag_ends - flag_starts) + window - 1,
        "words": [None] * len(run_starts) + candidate_texts,
    }


def _corpus_order(suffixes: np.ndarray) -> np.ndarray:
    """Return suffix indices sorted and deduplicated by document key and position."""
    keys = np.array([suffixes[name] for name in (*DOC_KEY, "start")])
    order = np.lexsort(keys[::-1])
    return order[np.append(True, np.diff(keys[:, order]).any(axis=0))]


def _later_occurrences(
    suffixes: np.ndarray,
    word_offsets: np.ndarray,
    symbols: np.ndarray,
    window: int,
    anchor_words: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield `(suffix indices, window offsets)` for windows that also occur in an earlier suffix."""
    anchor_offsets = suffixes["lead"]
    window_counts = suffixes["windows"]
    anchors = word_offsets + anchor_offsets
    right_tree = SuffixTree.build(
        symbols, anchors, window_counts + window - 1 - anchor_offsets
    )
    anchor_matches = np.flatnonzero(right_tree.nodes(anchor_words) >= 0)
    left_tree = SuffixTree.build(
        symbols,
        anchors[anchor_matches] - 1,
        anchor_offsets[anchor_matches],
        direction=-1,
    )

    for left_depth in range(window - anchor_words + 1):
        right = right_tree.nodes(window - left_depth)[anchor_matches]
        left = left_tree.nodes(left_depth)
        window_offsets = anchor_offsets[anchor_matches] - left_depth
        window_matches = np.flatnonzero(
            (right >= 0)
            & (left >= 0)
            & (window_offsets < window_counts[anchor_matches])
        )
        first_occurrences = np.unique(
            right[window_matches] << 32 | left[window_matches], return_index=True
        )[1]
        duplicates = np.delete(window_matches, first_occurrences)
        yield anchor_matches[duplicates], window_offsets[duplicates]


def _remove_spans(texts: pa.Array, removed: pa.ListArray) -> Columns:
    """Remove each span and its trailing whitespace, plus leading whitespace if no word follows."""
    words, spans = Words(texts), removed.flatten()
    span_counts = removed.value_lengths().to_numpy()
    doc_indices = np.repeat(np.arange(len(texts)), span_counts)
    span_starts, span_ends = (
        words.bounds[doc_indices] + spans.field(f).to_numpy() for f in ("start", "end")
    )

    byte_starts = words.starts[span_starts]
    byte_ends = words.offsets[doc_indices + 1]
    has_next_word = span_ends < words.bounds[doc_indices + 1]
    byte_ends[has_next_word] = words.starts[span_ends[has_next_word]]
    previous_ends = np.insert(words.ends, 0, 0)[span_starts]
    byte_starts[~has_next_word] = np.maximum(previous_ends, words.offsets[doc_indices])[
        ~has_next_word
    ]

    span_bounds = sizes_to_offsets(span_counts)
    remaining_texts = from_flat_bytes(
        words.data[~range_mask(len(words.data), byte_starts, byte_ends)],
        words.offsets - sizes_to_offsets(byte_ends - byte_starts)[span_bounds],
    )
    nullable_indices = pa.array(
        np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    return {
        "text": remaining_texts.view(pa.large_string()).take(nullable_indices),
        "n_words": words.counts,
        "n_removed": np.diff(sizes_to_offsets(span_ends - span_starts)[span_bounds]),
    }
