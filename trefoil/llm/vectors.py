"""Exact near-duplicate search over embeddings using PCA-ordered tiled comparison.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and
concentrates most of each vector's norm in its leading coordinates. Dot products are accumulated
from the leading coordinates onward. By Cauchy-Schwarz, the remaining coordinates add at most the
product of the two suffix norms, so a comparison is pruned as soon as it cannot reach the threshold.
The remaining candidates are verified in double precision.

Vectors are range-partitioned into tiles along the first axis, and only tiles close enough on that
axis to contain a match are compared. The savings depend on the data: without a dominant axis,
nearly all tile pairs are compared.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from trefoil.arguments import require_positive
from trefoil.llm.batches import Columns, map_groups, map_partitions, map_rows
from trefoil.operators.components import connected_components, merge_groups
from trefoil.runtime.aggregates import (
    aggregate,
    repartition_for_collect,
    union_by_name,
    sum_by,
)
from trefoil.runtime.joins import NO_HOT_KEYS, skew_join, stage_with_hot_keys
from trefoil.runtime.ordering import with_running_sums, with_position
from trefoil.runtime.staging import materialize, stage

# Each distinct vector is identified by a 128-bit hash.
_DIGEST_COLUMNS = ["digest_high", "digest_low"]

_LINKS_SCHEMA = "vector bigint, links bigint, root bigint"

# Fractions of the dimensions after which the upper bound is checked.
_PRUNING_FRACTIONS = (1 / 4, 1 / 2, 3 / 4, 1)

# Bounds are computed in single precision; this tolerance covers the rounding error.
_PRUNING_TOLERANCE = 1e-3

# Rows on each side of one matrix product, small enough to fit in the CPU cache.
_BLOCK_ROWS = 512

# Only this many leading dimensions are rotated, to limit the size of the rotation matrix.
_MAX_ROTATED_DIMS = 2048


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.9, tile_bytes: int = 16 << 20
) -> DataFrame:
    """Return `(vec_id, n_links, component_id, kept)` for each `(vec_id, embedding)` row.

    Two rows are linked if their cosine similarity is at least `threshold`; there are no false
    negatives. `n_links` counts a row's direct links, `component_id` is the smallest id in its
    connected component, and `kept` is true if the row has that id. Identical vectors are
    deduplicated before comparison, and the list of pairs is never materialized.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. Duplicate rows count as separate vectors. A
    component with only null ids has a null `component_id`. Each task holds two tiles of
    `tile_bytes` in memory.
    """
    require_positive(tile_bytes=tile_bytes)
    if not -1 <= threshold <= 1:
        raise ValueError(f"threshold must lie between -1 and 1, not {threshold}")
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    rows = embeddings.selectExpr(
        "vec_id", f"IF({is_valid}, embedding, NULL) AS embedding"
    )
    digest = {
        name: xxhash64(lit(seed), "embedding")
        for seed, name in enumerate(_DIGEST_COLUMNS)
    }
    rows = materialize(
        rows.withColumns({**digest, "place": monotonically_increasing_id()})
    )

    deduplicated = aggregate(
        rows.where("embedding IS NOT NULL"),
        [*_DIGEST_COLUMNS, "embedding"],
        vector="min(place)",
        copies="count(*)",
        lowest="min(vec_id)",
    )
    distinct, hot_keys = stage_with_hot_keys(deduplicated, _DIGEST_COLUMNS, "copies")
    # Safe to collect: the number of distinct dimensions is at most the longest vector's length.
    dim_counts = (
        distinct.frame.groupBy(size("embedding")).count().where("count > 1").collect()
    )
    link_dfs = [embeddings.sparkSession.createDataFrame([], _LINKS_SCHEMA).limit(0)]
    for dim, num_vectors in dim_counts:
        vectors = distinct.frame.where(size("embedding") == dim)
        link_dfs.append(
            _find_similar_vectors(vectors, dim, num_vectors, threshold, tile_bytes)
        )

    labels = stage(_label(distinct.frame, materialize(union_by_name(*link_dfs))))
    return skew_join(
        rows.drop("embedding"), labels, _DIGEST_COLUMNS, "left", hot=hot_keys
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "CAST(coalesce(component_id, vec_id) AS bigint) AS component_id",
        "coalesce(component_id, vec_id) <=> vec_id AS kept",
    )


def find_candidate_rows(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in each block of rotated unit vectors that may match the other block."""
    dim = left.shape[1]
    rows = np.arange(len(left))
    columns = np.arange(len(right))
    dot_products = np.zeros((len(left), len(right)), np.float32)
    for start, end in pairwise(
        sorted({0, *(math.ceil(dim * frac) for frac in _PRUNING_FRACTIONS)})
    ):
        dot_products += left[:, start:end] @ right[:, start:end].T
        upper_bound = np.outer(
            *(np.linalg.norm(side[:, end:], axis=1) for side in (left, right))
        )
        upper_bound += dot_products
        is_candidate = upper_bound >= threshold - _PRUNING_TOLERANCE
        row_mask = is_candidate.any(axis=1)
        col_mask = is_candidate.any(axis=0)
        if not (row_mask.all() and col_mask.all()):
            left, rows, right, columns = (
                left[row_mask],
                rows[row_mask],
                right[col_mask],
                columns[col_mask],
            )
            dot_products = dot_products[row_mask].compress(col_mask, axis=1)
        if not len(rows):
            break
    return rows, columns


def _find_similar_vectors(
    vectors: DataFrame, dim: int, num_vectors: int, threshold: float, tile_bytes: int
) -> DataFrame:
    """Return each linked vector's linked row count and local component root, per tile pair."""
    axes = _principal_axes(vectors, min(dim, _MAX_ROTATED_DIMS))
    tiles_for_parallelism = (
        math.isqrt(2 * vectors.sparkSession.sparkContext.defaultParallelism) + 1
    )
    tile_rows = max(
        1, min(tile_bytes // (8 * dim), math.ceil(num_vectors / tiles_for_parallelism))
    )

    def project(embeddings: pa.ListArray) -> Columns:
        return {
            "lead": _l2_normalize(_to_scaled_matrix(embeddings))[:, : len(axes)]
            @ axes[:, 0]
        }

    columns = ["vector", "copies", "embedding"]
    ranked = with_position(
        map_rows(vectors, ["embedding"], project, "lead double", columns),
        [],
        ["lead", "vector"],
    )
    tiled = materialize(
        ranked.selectExpr(*columns, "lead", f"(position - 1) div {tile_rows} tile")
    )
    tile_ranges = stage(
        _candidate_tile_ranges(tiled, math.sqrt(2 - 2 * threshold) + _PRUNING_TOLERANCE)
    )
    paired = skew_join(tiled, tile_ranges, ["tile"], hot=NO_HOT_KEYS).selectExpr(
        *columns, "lead", "tile", "explode(sequence(first, last)) AS partner"
    )
    pair_key = {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
    tile_pairs = repartition_for_collect(
        paired.withColumns(pair_key).drop("partner"), list(pair_key)
    )
    return map_groups(
        tile_pairs,
        list(pair_key),
        partial(_compare_tiles, axes, threshold),
        _LINKS_SCHEMA,
    )


def _principal_axes(vectors: DataFrame, dim: int) -> np.ndarray:
    """Return the eigenvectors of the unit vectors' second-moment matrix, by descending eigenvalue.

    The moments are computed from all rows. They are not centred, since only a pure rotation
    preserves cosine similarity.
    """

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros((dim, dim))
        for batch in filter(len, batches):
            normalized = _l2_normalize(_to_scaled_matrix(batch["embedding"]))[:, :dim]
            total += normalized.T @ normalized
        cells = np.flatnonzero(np.tril(total))
        yield {"cell": cells, "moment": total.flat[cells]}

    partial_sums = map_partitions(
        vectors.select("embedding"), compute_moments, "cell bigint, moment double"
    )
    cells = sum_by(["cell"], partial_sums).toArrow()
    matrix = np.zeros((dim, dim))
    matrix.flat[cells["cell"].to_numpy()] = cells["moment"].to_numpy()
    return np.linalg.eigh(matrix).eigenvectors[:, ::-1].copy()


def _candidate_tile_ranges(tiled: DataFrame, max_distance: float) -> DataFrame:
    """Sweep the first axis to find the `first` and `last` tile within `max_distance` of each tile."""
    extents = aggregate(
        tiled, ["tile"], opens="min(lead)", closes=f"max(lead) + {max_distance}D"
    )
    events = extents.selectExpr(
        "tile", "stack(2, opens, 0, closes, 1) AS (lead, closing)"
    )
    running_counts = with_running_sums(
        events, [], ["lead", "closing", "tile"], opened="1 - closing", closed="closing"
    )
    return aggregate(
        running_counts, ["tile"], first="min(closed)", last="max(opened) - 1"
    )


def _compare_tiles(axes: np.ndarray, threshold: float, tiles: pa.Table) -> Columns:
    tiles = tiles.sort_by([("tile", "ascending"), ("lead", "ascending")])
    vector_ids, copies, tile_ids = (
        tiles[name].to_numpy() for name in ("vector", "copies", "tile")
    )
    matrix = _to_scaled_matrix(tiles["embedding"].combine_chunks())
    norms = np.linalg.norm(matrix, axis=1)
    rotated = _l2_normalize(matrix).astype(np.float32)
    rotated[:, : len(axes)] @= axes.astype(np.float32)

    def split_tile(tile_id: int) -> list[slice]:
        start, end = np.searchsorted(tile_ids, [tile_id, tile_id + 1])
        return [
            slice(*bounds)
            for bounds in pairwise([*range(start, end, _BLOCK_ROWS), end])
        ]

    link_counts = np.zeros(len(vector_ids), np.int64)
    roots = np.arange(len(vector_ids))
    for left, right in product(
        split_tile(tiles["low"][0].as_py()), split_tile(tiles["high"][0].as_py())
    ):
        if left.start > right.start:
            continue
        rows, columns = find_candidate_rows(rotated[left], rotated[right], threshold)
        rows = rows + left.start
        columns = columns + right.start
        cosines = (
            matrix[rows] @ matrix[columns].T / np.outer(norms[rows], norms[columns])
        )
        is_linked = (cosines >= threshold) & (rows[:, None] < columns)
        link_counts[rows] += is_linked @ copies[columns]
        link_counts[columns] += copies[rows] @ is_linked
        row_indices, col_indices = np.nonzero(
            is_linked & (roots[rows, None] != roots[columns])
        )
        roots = merge_groups(roots, rows[row_indices], columns[col_indices])
    has_links = link_counts > 0
    return {
        "vector": vector_ids[has_links],
        "links": link_counts[has_links],
        "root": vector_ids[roots[has_links]],
    }


def _label(distinct: DataFrame, links: DataFrame) -> DataFrame:
    """Compute `n_links` and `component_id` for each distinct vector with a link or a duplicate."""
    components = connected_components(links.selectExpr("vector AS src", "root AS dst"))
    link_totals = sum_by(
        ["vector"], links.drop("root"), components.toDF("vector", "component")
    )
    members = distinct.drop("embedding").join(link_totals, "vector", "left")
    members = materialize(
        members.selectExpr(
            *_DIGEST_COLUMNS,
            "lowest",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component, vector) AS component",
        ).where("n_links > 0")
    )
    component_ids = stage(aggregate(members, ["component"], component_id="min(lowest)"))
    return skew_join(members, component_ids, ["component"]).select(
        *_DIGEST_COLUMNS, "n_links", "component_id"
    )


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Stack vectors as rows, each scaled by a power of two so squares don't overflow or underflow."""
    values = embeddings.flatten().cast(pa.float64(), safe=False).to_numpy()
    matrix = values.reshape(len(embeddings), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
