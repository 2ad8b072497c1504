"""Tokenize batches of texts into flat word arrays and compute rolling hashes over them."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim

from trefoil.llm.batches import as_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# SplitMix64 constants: the odd increment and the two multipliers.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def word_count(text: Column | str) -> Column:
    """Count the words in a text column."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word `w` is `data[starts[w]:ends[w]]`. Text `t` starts at byte `offsets[t]` and contains the
    words from `bounds[t]` up to, but not including, `bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.texts = as_bytes(texts)
        self.data, self.offsets = flat_bytes(self.texts)
        self._solid = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        word_before = np.insert(self._solid, 0, False)
        word_after = np.append(self._solid, False)
        is_boundary = word_before != word_after
        is_boundary[self.offsets] = True
        self.starts = np.flatnonzero(is_boundary & word_after)
        self.ends = np.flatnonzero(is_boundary & word_before)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @property
    def vocabulary(self) -> pa.LargeBinaryArray:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def symbols(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def chars(self) -> np.ndarray:
        """The length of each word in code points."""
        return pc.utf8_length(self.vocabulary.view(pa.large_string())).to_numpy()[
            self.symbols
        ]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.symbols]

    def room(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values within each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])

    def count_bytes(self, target_bytes: bytes) -> np.ndarray:
        """Count the bytes in each text that appear in `target_bytes`."""
        lookup_table = bytes(value in target_bytes for value in range(256))
        positions = np.flatnonzero(
            np.frombuffer(self.data.tobytes().translate(lookup_table), bool)
        )
        return np.diff(np.searchsorted(positions, self.offsets))

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes of each word range `[start, end)`, preserving internal whitespace."""
        data = self.data.tobytes()
        return [
            data[a:b]
            for a, b in zip(self.starts[starts].tolist(), self.ends[ends - 1].tolist())
        ]

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        offsets = sizes_to_offsets(self.ends - self.starts)
        return from_flat_bytes(self.data[self._solid], offsets).dictionary_encode()


class RollingHash:
    """A polynomial rolling hash modulo 2^64 that hashes any contiguous range in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.full(len(values), _GOLDEN_GAMMA, np.uint64).cumprod()
        self._sums = np.insert(np.cumsum(values * powers), 0, 0)
        self._inverse_powers = np.full(
            len(values), pow(_GOLDEN_GAMMA, -1, 2**64), np.uint64
        ).cumprod()

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash the `length` values beginning at each index in `starts`."""
        return (
            self._sums[starts + length] - self._sums[starts]
        ) * self._inverse_powers[starts]


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to pseudorandom 64-bit values using SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN_GAMMA)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return mixed ^ (mixed >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` that is true within any `[start, end)` range.

    Both `starts` and `ends` must be sorted in ascending order.
    """
    boundaries = np.column_stack([starts, ends]).ravel()
    run_lengths = np.diff(np.maximum.accumulate(boundaries), prepend=0, append=size)
    return np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)


def flat_bytes(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's bytes and each value's offset into it."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets; the inverse of `flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
