"""Partition-level byte-pair encoding (Sennrich et al. 2016) using a pair occurrence index.

Instead of merging word by word, a task packs all distinct words from a large chunk of its
partition into one array and maps each adjacent pair to all its positions. It applies the matching
merges in ascending rank order, each to all its positions at once, and indexes the newly created
pairs by rank. No shuffle is required.
"""

import heapq
import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame

from trefoil.llm.batches import Columns, map_rows
from trefoil.llm.rows import DOC_ID
from trefoil.llm.words import Words, flat_bytes, sizes_to_offsets

# Tokenizer file settings that this encoder supports.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT = {"type": "Split", "behavior": "Removed", "invert": True}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}
_UNSET_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSET_TOKEN_OPTIONS = ("single_word", "normalized")

# Below this code point NFC is a no-op, and all Unicode versions agree on letters and case.
_FIRST_COMBINING_MARK = chr(0x0300)

# Each rank needs a fixed number of array calls, so use large chunks to amortize the overhead.
_CHUNK_BYTES = 8 << 20

_TOMBSTONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """A lowercasing, byte-level BPE tokenizer with end-of-word markers.

    `merges` holds `(left, right, merged)` ids by rank. `byte_ids[1, b]` is the id of byte `b` at
    the end of a word, and `byte_ids[0, b]` is its id elsewhere.
    """

    tokens: pa.LargeStringArray
    merges: np.ndarray
    byte_ids: np.ndarray
    special_ids: dict[str, int]
    split_pattern: str

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> "Vocabulary":
        """Load a `tokenizers` JSON file from `folder`, which defaults to `$TOKENIZER_DIR`.

        The lookup tables are serialized with the tasks, so executors need no access to the file.
        """
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        spec = json.loads(path.read_text(encoding="utf-8"))
        if not _is_supported(spec):
            raise ValueError(
                f"{path} is not a lower-casing byte-level BPE with word ends"
            )
        model = spec["model"]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ids = model["vocab"] | special_ids
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64
        ).reshape(-1, 3)

        id_to_token = {token_id: token for token, token_id in ids.items()}
        ranks = np.arange(len(merges))
        creation_ranks = np.full(max(id_to_token) + 1, -1)
        creation_ranks[merges[:, 2]] = ranks
        if (creation_ranks[merges[:, :2]] >= ranks[:, None]).any():
            raise ValueError(f"{path} merges a token before the rank that makes it")
        suffixes = ("", model["end_of_word_suffix"] or "")
        return cls(
            pa.array(
                map(id_to_token.get, range(len(creation_ranks))), pa.large_string()
            ),
            merges,
            np.array(
                [
                    [ids[char + suffix] for char in _byte_alphabet()]
                    for suffix in suffixes
                ]
            ),
            special_ids,
            spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
        )

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return each text's token ids, encoding each distinct word and pre-token only once."""
        words = Words(texts)
        pretokens = self._split(words.vocabulary)
        dict_encoded = pretokens.flatten().dictionary_encode()
        pretoken_ids = self._merge(dict_encoded.dictionary)
        word_ids = _concatenate(pretoken_ids, dict_encoded.indices, pretokens.offsets)
        return _concatenate(word_ids, words.symbols, words.bounds)

    def decode(self, ids: pa.Array) -> pa.LargeStringArray:
        """Decode each list of ids to space-separated tokens, skipping null and unknown ids."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat, mask=(flat < 0) | (flat >= len(self.tokens)))
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens.drop_null())
        return pc.binary_join(token_lists, pa.scalar(" ", pa.large_string()))

    def _split(self, words: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Split each word into normalized pre-tokens. Merges never cross pre-token boundaries."""
        special_patterns = sorted(
            map(regex.escape, self.special_ids), key=len, reverse=True
        )
        split_on_special = regex.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split
        find_pretokens = regex.compile(self.split_pattern).findall
        # For non-Latin text, matching the tokenizers library requires its own Unicode tables.
        steps = [tokenizers.normalizers.NFC(), tokenizers.normalizers.Lowercase()]
        normalize = tokenizers.normalizers.Sequence(steps).normalize_str
        pattern = tokenizers.Regex(self.split_pattern)
        pretokenize = tokenizers.pre_tokenizers.Split(
            pattern, "removed", invert=True
        ).pre_tokenize_str

        def split_segment(segment: str) -> list[str]:
            if segment in self.special_ids:
                return [segment]
            if segment.isascii() or max(segment) < _FIRST_COMBINING_MARK:
                return find_pretokens(segment.lower())
            return [pretoken for pretoken, _ in pretokenize(normalize(segment))]

        special_mask = np.zeros(len(words), bool)
        for special_token in self.special_ids:
            special_mask |= pc.match_substring(words, special_token).to_numpy(
                zero_copy_only=False
            )
        pretokens, offsets = [], [0]
        for word, has_special in zip(
            words.to_numpy(zero_copy_only=False), special_mask.tolist()
        ):
            word = word.decode(errors="replace")
            for segment in split_on_special(word) if has_special else (word,):
                pretokens += split_segment(segment)
            offsets.append(len(pretokens))
        return pa.LargeListArray.from_arrays(
            offsets, pa.array(pretokens, pa.large_binary())
        )

    def _merge(self, pretokens: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Apply the BPE merges and return the token ids of each pre-token."""
        data, offsets = flat_bytes(pretokens)
        symbols = self.byte_ids[0, data]
        symbols[offsets[1:] - 1] = self.byte_ids[1, data[offsets[1:] - 1]]
        # Surround each pre-token with tombstones so that no pair spans two pre-tokens.
        symbols = np.insert(symbols, offsets, _TOMBSTONE)
        boundaries = offsets + np.arange(len(offsets))
        for special_token, token_id in self.special_ids.items():
            if (index := pretokens.index(special_token.encode()).as_py()) >= 0:
                symbols[boundaries[index] : boundaries[index + 1]] = _TOMBSTONE
                symbols[boundaries[index] + 1] = token_id
        PairIndex(symbols, self.merges).merge_all()
        is_token = symbols != _TOMBSTONE
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(is_token)[boundaries], symbols[is_token].astype(np.int32)
        )


class PairIndex:
    """An index from merge rank to the positions of that pair in an array of symbols.

    Symbols form a linked list and are merged in place. Deletion is lazy: an entry stays in the
    index when a neighboring symbol changes, and is discarded as stale when its rank is processed.
    """

    def __init__(self, symbols: np.ndarray, merges: np.ndarray) -> None:
        self._symbols, self._merges = symbols, merges
        self._next = np.arange(1, len(symbols) + 1)
        self._previous = np.arange(-1, len(symbols) - 1)
        pairs = merges[:, 0] << 32 | merges[:, 1]
        self._ranks = np.argsort(pairs)
        self._pairs = np.append(pairs[self._ranks], np.iinfo(np.int64).max)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._file(np.arange(len(symbols) - 1))

    def merge_all(self) -> None:
        """Apply pending merges in ascending rank order until none remain."""
        symbols = self._symbols
        next_pos = self._next
        prev_pos = self._previous
        while self._active:
            rank = heapq.heappop(self._active)
            left, right, merged = self._merges[rank].tolist()
            positions = np.concatenate(self._positions.pop(rank))
            positions = positions[
                (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = self._every_other(np.unique(positions))
            right_positions = next_pos[positions]
            symbols[positions], symbols[right_positions] = merged, _TOMBSTONE
            next_pos[positions] = next_pos[right_positions]
            prev_pos[next_pos[positions]] = positions
            self._file(np.concatenate([prev_pos[positions], positions]))

    def _file(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at `positions` by merge rank."""
        pairs = self._symbols[positions] << 32 | self._symbols[self._next[positions]]
        order = pairs.argsort()
        pairs, positions = pairs[order], positions[order]
        starts = np.flatnonzero(np.diff(pairs, prepend=pairs[:1] - 1))
        distinct_pairs = pairs[starts]
        indices = self._pairs.searchsorted(distinct_pairs)
        matched = self._pairs[indices] == distinct_pairs
        ends = np.append(starts, len(pairs))[1:]
        ranks = self._ranks[indices[matched]]
        for rank, start, end in zip(
            ranks.tolist(), starts[matched].tolist(), ends[matched].tolist()
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:end])

    def _every_other(self, positions: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs, left to right, within each run of a repeated symbol."""
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self._next[positions[:-1]] == positions[1:]
        )
        run_starts = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
        return positions[(indices - run_starts) % 2 == 0]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = DOC_ID
) -> DataFrame:
    """Tokenize `text` into `ids` and `n_tokens`, matching the tokenizers library exactly.

    No special tokens are added, but any that appear in the text map to their ids. Null or blank
    text has no tokens. Rows are encoded independently, so null or duplicate ids have no effect.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        ids = vocabulary.encode(texts)
        return {"ids": ids, "n_tokens": ids.value_lengths()}

    return map_rows(
        docs,
        ["text"],
        encode_batch,
        "ids array<int>, n_tokens bigint",
        keep,
        _CHUNK_BYTES,
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = DOC_ID
) -> DataFrame:
    """Decode `ids` into a `decoded` column of space-separated tokens, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """

    def decode_batch(ids: pa.Array) -> Columns:
        return {"decoded": vocabulary.decode(ids)}

    return map_rows(encoded, ["ids"], decode_batch, "decoded string", keep)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = DOC_ID
) -> DataFrame:
    """Encode and decode `text` in a single pass, returning `ids`, `n_tokens` and `decoded`."""

    def round_trip_batch(texts: pa.Array) -> Columns:
        ids = vocabulary.encode(texts)
        return {
            "ids": ids,
            "n_tokens": ids.value_lengths(),
            "decoded": vocabulary.decode(ids),
        }

    schema = "ids array<int>, n_tokens bigint, decoded string"
    return map_rows(docs, ["text"], round_trip_batch, schema, keep, _CHUNK_BYTES)


def _concatenate(
    lists: pa.LargeListArray, indices: Sequence[int], offsets: Sequence[int]
) -> pa.LargeListArray:
    """Concatenate the lists at `indices[offsets[i]:offsets[i + 1]]` into output list `i`."""
    selected = lists.take(indices)
    return pa.LargeListArray.from_arrays(
        selected.offsets.take(offsets), selected.values
    )


def _byte_alphabet() -> list[str]:
    """Map visible Latin-1 bytes to themselves and other bytes to characters starting at U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    pretokenizers = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        model["type"] == "BPE"
        and spec["decoder"] is None
        and (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and len(pretokenizers) == 2
        and _SPLIT.items() <= pretokenizers[0].items()
        and _BYTE_LEVEL.items() <= pretokenizers[1].items()
        and not any(map(model.get, _UNSET_MODEL_OPTIONS))
        and not any(
            token[option] for token in added_tokens for option in _UNSET_TOKEN_OPTIONS
        )
        and all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
    )
