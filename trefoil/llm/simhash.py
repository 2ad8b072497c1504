"""Near-duplicate detection with SimHash (Charikar 2002) and pigeonhole blocks (Manku et al. 2007).

When the 64 bits are split into `d + 1` blocks, fingerprints that differ in at most `d` bits match
on at least one block. Distinct fingerprints are therefore bucketed by block, and the Hamming
distance is verified within each bucket. Members of an oversized bucket can only differ in the
remaining bits, which are split into `d + 1` blocks again. This bounds the bucket size without
missing any match.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    md5,
    monotonically_increasing_id,
    struct,
    to_json,
)

from trefoil.arguments import require_positive
from trefoil.llm.batches import Columns, as_bytes, map_partitions, map_rows
from trefoil.llm.rows import (
    DOC_ID,
    DOC_KEY,
    doc_key,
    lookup_join,
    pack_columns,
    unpack_columns,
)
from trefoil.operators.components import connected_components, merge_groups
from trefoil.runtime.aggregates import aggregate, union_by_name, top_n_per_group
from trefoil.runtime.joins import NO_HOT_KEYS, skew_join, stage_with_hot_keys
from trefoil.runtime.staging import materialize, stage

_BITS = 64

# Matches the seed of Spark's xxhash64, so that fingerprints can be reproduced in SQL.
_HASH_SEED = 42

# Shingle hashes unpacked per batch, limited so that per-bit votes fit in 16-bit counters.
_VOTE_BATCH_SIZE = 2**16 - 1


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = 3, keep: Sequence[str] = DOC_ID
) -> DataFrame:
    """Compute the 64-bit SimHash `fingerprint` of each `text` as a signed integer.

    A-Z are lower-cased, and each shingle of `shingle_words` words is hashed with XXH64. A bit is
    set if it is set in more than half of the hashes. A shorter text forms a single shingle, and a
    text with no words has fingerprint 0.
    """
    require_positive(shingle_words=shingle_words)

    def fingerprint_batch(texts: pa.Array) -> Columns:
        return {
            "fingerprint": [
                _simhash(t, shingle_words) for t in as_bytes(texts).to_pylist()
            ]
        }

    return map_rows(docs, ["text"], fingerprint_batch, "fingerprint bigint", keep)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 512,
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for each `(doc_id, text)` row.

    Fingerprints are linked if they differ in at most `max_distance` bits, and `component_id` is
    the smallest id in the connected component. Null and blank texts share fingerprint 0 and are
    grouped together. Rows are linked only by text, never by a duplicate id. A group with only null
    ids has a null `component_id`. `bucket_size` affects how work is partitioned, not the result.
    """
    fingerprints = compute_fingerprints(docs, shingle_words)
    grouped = _with_group_minimum(fingerprints, "doc_id", max_distance, bucket_size)
    return grouped.selectExpr(
        "doc_id", "fingerprint", "coalesce(minimum, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 512,
) -> DataFrame:
    """Deduplicate `docs` to exactly one unchanged row per group from `near_duplicate_groups`.

    Keeps the row with the smallest id, with nulls sorting last. Content hashes break ties.
    """
    fingerprints = compute_fingerprints(
        docs.select(*doc_key(), "text"), shingle_words, DOC_KEY
    )
    fingerprints = fingerprints.select(struct(*DOC_KEY).alias("doc"), "fingerprint")
    grouped = _with_group_minimum(fingerprints, "doc", max_distance, bucket_size)
    key_counts = aggregate(
        grouped.where("minimum IS NOT NULL").selectExpr(
            "doc.*", "doc = minimum AS stays"
        ),
        [*DOC_KEY, "stays"],
        copies="count(*)",
    )
    duplicate_keys = stage(
        key_counts.where("copies > 1 OR NOT stays"), tied="count_if(stays)"
    )

    keyed_docs = docs.select(pack_columns(docs.columns), *doc_key())
    deduplicated = lookup_join(
        keyed_docs, duplicate_keys.select(*DOC_KEY), DOC_KEY, "left_anti"
    )
    if duplicate_keys.totals["tied"]:
        tied_docs = lookup_join(
            keyed_docs,
            duplicate_keys.where("stays").select(*DOC_KEY),
            DOC_KEY,
            "left_semi",
        )
        deduplicated = union_by_name(
            deduplicated,
            top_n_per_group(tied_docs, DOC_KEY, [md5(to_json("_kept"))], 1),
        )
    return unpack_columns(deduplicated, docs.columns)


def spanning_links(
    distinct_fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return `(src, dst)` edges with the same connected components as all pairs within `max_distance`.

    Each bucket emits fewer edges than it has members, regardless of how many pairs match.
    """
    if max_distance < 0 or bucket_size < 2**max_distance:
        raise ValueError(
            "max_distance must be at least 0, and bucket_size 2 ** max_distance"
        )
    bucket_key, buckets = ["mask", "block"], []
    pending = distinct_fingerprints.selectExpr("fingerprint", "0L AS mask")
    masks = [0]
    while masks:
        exploded = _explode_bit_blocks(pending, masks, max_distance + 1)
        candidate_buckets = aggregate(exploded, bucket_key, members="count(*)").where(
            "members > 1"
        )
        oversized_masks_expr = f"collect_set(IF(members > {bucket_size}, mask, NULL))"
        sizes, hot_keys = stage_with_hot_keys(
            candidate_buckets, bucket_key, "members", masks=oversized_masks_expr
        )
        joined = skew_join(exploded, sizes, bucket_key, hot=hot_keys)
        if masks := sorted(sizes.totals["masks"]):
            joined = materialize(joined)
            pending = joined.where(f"members > {bucket_size}")
        small_bucket_rows = joined.where(f"members <= {bucket_size}")
        buckets.append(
            aggregate(
                small_bucket_rows,
                bucket_key,
                prints="sort_array(collect_list(fingerprint))",
            )
        )
    verify = partial(_verify_buckets, max_distance)
    return map_partitions(
        union_by_name(*buckets).select("prints"), verify, "src bigint, dst bigint"
    )


def _with_group_minimum(
    fingerprints: DataFrame, column: str, max_distance: int, bucket_size: int
) -> DataFrame:
    """Add the `minimum` of `column` over each near-duplicate group; null for singleton groups."""
    # Materialize a row id so that even identical rows can be assigned different salts.
    fingerprints = materialize(
        fingerprints.withColumn("place", monotonically_increasing_id())
    )
    fingerprint_stats = aggregate(
        fingerprints, ["fingerprint"], copies="count(*)", lowest=f"min({column})"
    )
    distinct_fingerprints, hot_keys = stage_with_hot_keys(
        fingerprint_stats, ["fingerprint"], "copies"
    )
    edges = spanning_links(distinct_fingerprints.frame, max_distance, bucket_size)
    components = stage(connected_components(edges).toDF("fingerprint", "component"))

    members = skew_join(
        distinct_fingerprints.frame,
        components,
        ["fingerprint"],
        "left",
        hot=NO_HOT_KEYS,
    )
    members = members.where("copies > 1 OR component IS NOT NULL").selectExpr(
        "fingerprint", "lowest", "coalesce(component, fingerprint) AS component"
    )
    minima = stage(aggregate(members, ["component"], minimum="min(lowest)"))
    labels = stage(
        skew_join(members, minima, ["component"]).select("fingerprint", "minimum")
    )
    return skew_join(fingerprints, labels, ["fingerprint"], "left", hot=hot_keys)


def _explode_bit_blocks(
    df: DataFrame, masks: Sequence[int], n_blocks: int
) -> DataFrame:
    """Explode each row into one row per block of unmasked bits, adding that block to its `mask`."""
    map_entries = []
    for mask in masks:
        free_bits = [1 << bit for bit in range(_BITS) if not mask >> bit & 1]
        bounds = [len(free_bits) * block // n_blocks for block in range(n_blocks + 1)]
        mask_literals = (
            f"{_to_int64(mask | sum(free_bits[start:end]))}L"
            for start, end in pairwise(bounds)
        )
        map_entries.append(f"{mask}L, array({', '.join(mask_literals)})")
    exploded = df.selectExpr(
        "fingerprint", f"explode(map({', '.join(map_entries)})[mask]) AS mask"
    )
    return exploded.withColumn("block", expr("fingerprint & mask"))


def _verify_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Check pairwise Hamming distances within buckets, vectorised across buckets for each offset."""
    for batch in batches:
        fingerprints = batch["prints"].flatten().to_numpy()
        sizes = batch["prints"].value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        bits = fingerprints.view(np.uint64)
        roots = np.arange(len(fingerprints))
        active = np.arange(len(fingerprints))
        for offset in range(1, sizes.max(initial=0)):
            active = active[active + offset < bucket_ends[active]]
            matches = active[
                np.bitwise_count(bits[active] ^ bits[active + offset]) <= max_distance
            ]
            roots = merge_groups(roots, matches, matches + offset)
        is_non_root = fingerprints[roots] != fingerprints
        yield {
            "src": fingerprints[roots[is_non_root]],
            "dst": fingerprints[is_non_root],
        }


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
    )
    votes = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), signed=True)


def _to_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63
