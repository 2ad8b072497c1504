"""Partition a corpus's word suffixes into groups that fit in memory, by variable-length prefix.

Shuffling every suffix would move each word once per window that contains it, so suffixes are
sampled sparsely. Each window selects an anchor based only on its content (winnowing, Schleimer et
al. 2003), and only the suffix at that anchor is shuffled, along with the words of the windows that
selected it. Identical windows select the same anchor, so their suffixes share a prefix and are
assigned to the same group.

A prefix starts at one word and doubles in length while it is too frequent for one group
(Phoophakdee and Zaki 2007). Once it reaches the end of its window, it extends to the left instead.
A full window that is still too frequent is salted across several groups. Hashes are used only for
partitioning, never to determine a match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from trefoil.llm.batches import Columns, map_partitions, split_batches
from trefoil.llm.words import RollingHash, Words, mix64
from trefoil.runtime.aggregates import aggregate
from trefoil.runtime.staging import stage

# Metadata shuffled with each suffix's words. `_id` and `_text_hash` identify the document,
# `windows` counts the consecutive windows from word `start` that selected the suffix, `lead` counts
# the words before the anchor, and `dealt` marks salted windows, which have copies in other groups.
SUFFIX_DTYPE = np.dtype(
    [
        ("_id", "<i8"),
        ("_text_hash", "<i8"),
        ("start", "<i4"),
        ("windows", "<i4"),
        ("lead", "<i4"),
        ("dealt", "?"),
    ]
)

_CHUNK_BYTES = 4 << 20

# A prefix is hot, and gets extended, when it alone would fill this fraction of a group.
_HOT_PREFIX_FRACTION = 1 / 4

# Prefix counts are estimated from a sample of windows. The sampling rate is chosen so that a prefix
# at the hot threshold is sampled about this many times.
_SAMPLES_PER_HOT_PREFIX = 64

# Caps the list of hot prefixes sent to tasks. Beyond this limit, groups get larger instead.
_MAX_HOT_PREFIXES = 4_000_000


class Windows:
    """All sliding windows in a batch of `(_id, _text_hash, text)` rows, with their anchors."""

    def __init__(self, batch: pa.RecordBatch, length: int, anchor_words: int) -> None:
        self.length = length
        self.words = Words(batch["text"])
        self.ids = batch["_id"].to_numpy()
        self.text_hashes = batch["_text_hash"].to_numpy()
        self.starts = np.flatnonzero(self.words.room() >= length)
        self._rolling = RollingHash(self.words.hashes())
        self.anchors = self._winnow(anchor_words)

    def prefixes(self, indices: np.ndarray, num_words: int) -> np.ndarray:
        """Hash `num_words` words from each selected window's anchor, shifted left to fit the window."""
        prefix_starts = np.minimum(
            self.anchors[indices], self.starts[indices] + self.length - num_words
        )
        return self._rolling.at(prefix_starts, num_words).view(np.int64)

    def places(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each selected window's text index and its starting word offset in that text."""
        text_indices = self.words.owners[self.starts[indices]]
        return text_indices, self.starts[indices] - self.words.bounds[text_indices]

    def lots(self, indices: np.ndarray) -> np.ndarray:
        """Return a pseudorandom number for each selected window, stable across task retries."""
        text_indices, starts = self.places(indices)
        seeds = mix64(self.ids).view(np.int64) ^ self.text_hashes
        return mix64(seeds[text_indices] + starts).view(np.int64)

    def _winnow(self, anchor_words: int) -> np.ndarray:
        """Return the start of each window's leftmost minimum-hash n-gram of `anchor_words` words."""
        positions = np.arange(len(self.words) - anchor_words + 1)
        minima = (self._rolling.at(positions, anchor_words) >> 32 << 32).view(
            np.int64
        ) | positions
        span = 1
        num_candidates = self.length - anchor_words + 1
        while span < num_candidates:
            shift = min(span, num_candidates - span)
            minima = np.minimum(minima[:-shift], minima[shift:])
            span += shift
        return minima[self.starts] & 0xFFFFFFFF


@dataclass(frozen=True)
class PrefixPartition:
    """A partitioning plan that assigns each suffix to a group.

    `crowded` holds the sorted hot prefix hashes, and `parts` the number of salt buckets for each.
    """

    window: int
    anchor_words: int
    groups: int
    crowded: np.ndarray
    parts: np.ndarray

    def split(self, docs: DataFrame) -> DataFrame:
        """Serialize suffixes to one compressed `(group, suffixes, words)` row per chunk and group."""

        def serialize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for chunk in split_batches(batches, "text", _CHUNK_BYTES):
                yield self._parcels(Windows(chunk, self.window, self.anchor_words))

        return map_partitions(
            docs, serialize_partition, "group bigint, suffixes binary, words binary"
        )

    def _route(self, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's group and whether the window is salted across several groups."""
        keys = np.empty(len(windows.starts), np.int64)
        pending = np.arange(len(windows.starts))
        for num_words in _prefix_lengths(self.window):
            keys[pending] = prefixes = windows.prefixes(pending, num_words)
            bucket_counts = self._parts_of(prefixes)
            pending = pending[bucket_counts > 1]
            bucket_counts = bucket_counts[bucket_counts > 1]
        keys[pending] += windows.lots(pending) % bucket_counts
        is_salted = np.zeros(len(keys), bool)
        is_salted[pending] = True
        return (mix64(keys) % self.groups).view(np.int64), is_salted

    def _parts_of(self, prefixes: np.ndarray) -> np.ndarray:
        if not len(self.crowded):
            return np.ones_like(prefixes)
        indices = np.searchsorted(self.crowded[:-1], prefixes)
        return np.where(self.crowded[indices] == prefixes, self.parts[indices], 1)

    def _parcels(self, windows: Windows) -> Columns:
        groups, is_salted = self._route(windows)
        changes = np.diff(windows.anchors, prepend=-1) | np.diff(
            2 * groups + is_salted, prepend=-1
        )
        run_starts = np.flatnonzero(changes)
        order = np.argsort(groups[run_starts], kind="stable")
        run_starts, run_lengths = (
            run_starts[order],
            np.diff(run_starts, append=len(groups))[order],
        )

        suffixes = np.empty(len(run_starts), SUFFIX_DTYPE)
        starts = windows.starts[run_starts]
        text_indices, suffixes["start"] = windows.places(run_starts)
        suffixes["_id"], suffixes["_text_hash"] = (
            windows.ids[text_indices],
            windows.text_hashes[text_indices],
        )
        suffixes["windows"], suffixes["dealt"] = run_lengths, is_salted[run_starts]
        suffixes["lead"] = windows.anchors[run_starts] - starts
        passages = windows.words.passages(
            starts, starts + run_lengths + self.window - 1
        )

        group_ids, group_starts = np.unique(groups[run_starts], return_index=True)
        group_slices = [
            slice(*bounds)
            for bounds in pairwise([*group_starts.tolist(), len(run_starts)])
        ]
        # Transpose the records into byte planes, since similar bytes compress better together.
        byte_planes = suffixes.view(np.uint8).reshape(-1, SUFFIX_DTYPE.itemsize).T
        compress = zstandard.ZstdCompressor(level=1).compress
        return {
            "group": group_ids,
            "suffixes": [
                compress(byte_planes[:, rows].tobytes()) for rows in group_slices
            ],
            "words": [compress(b" ".join(passages[rows])) for rows in group_slices],
        }


def plan_partition(
    docs: DataFrame, window: int, anchor_words: int, group_windows: int
) -> PrefixPartition:
    """Estimate prefix counts in one pass and plan groups of about `group_windows` windows."""
    hot_threshold = math.ceil(group_windows * _HOT_PREFIX_FRACTION)
    stride = max(1, hot_threshold // _SAMPLES_PER_HOT_PREFIX)
    samples = map_partitions(
        docs, partial(_sample_prefixes, window, anchor_words, stride), "prefix bigint"
    )
    prefix_counts = stage(
        aggregate(samples, ["prefix"], load=f"count(*) * {stride}"), total="sum(load)"
    )
    while (
        hot_prefixes := prefix_counts.frame.where(f"load > {hot_threshold}")
    ).count() > _MAX_HOT_PREFIXES:
        hot_threshold *= 2
    table = (
        hot_prefixes.selectExpr("prefix", f"ceil(load / {hot_threshold})")
        .toArrow()
        .sort_by("prefix")
    )
    prefix_counts.discard()

    num_windows = (prefix_counts.totals["total"] or 0) / len(_prefix_lengths(window))
    num_groups = max(1, math.ceil(num_windows / group_windows))
    return PrefixPartition(
        window, anchor_words, num_groups, *(c.to_numpy() for c in table.columns)
    )


def deserialize_suffixes(serialized: pa.Table) -> tuple[np.ndarray, Words]:
    """Decode a group's `SUFFIX_DTYPE` records and their concatenated words."""
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(compressed), np.uint8).reshape(
            SUFFIX_DTYPE.itemsize, -1
        )
        for compressed in serialized["suffixes"].to_pylist()
    ]
    text = b" ".join(map(decompress, serialized["words"].to_pylist()))
    return np.frombuffer(np.hstack(byte_planes).T.tobytes(), SUFFIX_DTYPE), Words(
        pa.array([text])
    )


def _prefix_lengths(window: int) -> list[int]:
    return [*(1 << power for power in range((window - 1).bit_length())), window]


def _sample_prefixes(
    window: int, anchor_words: int, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in split_batches(batches, "text"):
        windows = Windows(chunk, window, anchor_words)
        sampled = np.flatnonzero(
            windows.lots(np.arange(len(windows.starts))) % stride == 0
        )
        prefixes = [
            windows.prefixes(sampled, num_words)
            for num_words in _prefix_lengths(window)
        ]
        yield {"prefix": np.concatenate(prefixes)}
