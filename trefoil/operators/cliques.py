"""Maximal clique enumeration over each vertex's adjacency list of higher-ranked neighbours.

Each vertex emits the candidate cliques in which it ranks lowest and that no higher-ranked vertex
extends (Eppstein, Löffler and Strash 2010). This needs only the triangles in its own list, so a
hub costs no more than any other vertex. If lower-ranked vertices extend a candidate, the highest
of them emits exactly that clique plus itself. Each candidate therefore marks the clique of its
other members as non-maximal, and one aggregation selects the maximal cliques without collecting
any vertex's lower-ranked neighbours.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import batched, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from trefoil.operators.graph import Graph
from trefoil.runtime.aggregates import aggregate, repartition_for_collect

# An edge's low and mid endpoints, and the higher-ranked vertices that form a triangle with it.
_Fan = tuple[int, int, list[int]]

# Maximum number of cliques that a task buffers before emitting a record batch.
_CLIQUE_BATCH_SIZE = 4096


def maximal_cliques(edges: DataFrame, min_size: int = 3) -> DataFrame:
    """Return `(members, size)` for each maximal clique, with members sorted by ascending id.

    Cliques with fewer than `min_size` vertices are excluded. A task stores one bit per vertex pair
    of one adjacency list, and its run time scales with the number of cliques that it finds.
    """
    if min_size < 3:
        raise ValueError(f"min_size must be at least 3, not {min_size}")
    fans = repartition_for_collect(
        Graph.from_edges(edges).fans(), ["low"]
    ).sortWithinPartitions("low")
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    candidates = fans.mapInArrow(_find_cliques, "low bigint, others array<bigint>")
    flagged_cliques = candidates.selectExpr(
        "stack(2, array_append(others, low), false, others, true) AS (clique, veto)"
    ).where(f"size(clique) >= {min_size}")
    canonical_cliques = flagged_cliques.selectExpr(
        "sort_array(clique) AS members", "veto"
    )
    distinct_cliques = aggregate(canonical_cliques, ["members"], vetoed="max(veto)")
    return distinct_cliques.where("NOT vetoed").selectExpr(
        "members", "size(members) AS size"
    )


def _find_cliques(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("low", pa.int64()), ("others", pa.list_(pa.int64()))])
    candidates = (
        (low, others)
        for low, fans in groupby(_iter_fans(batches), itemgetter(0))
        for others in _cliques_for_low_vertex(fans)
    )
    for chunk in batched(candidates, _CLIQUE_BATCH_SIZE):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def _iter_fans(batches: Iterator[pa.RecordBatch]) -> Iterator[_Fan]:
    for batch in batches:
        closing_vertices = batch["closers"].values.to_numpy()
        offsets = batch["closers"].offsets.to_numpy()
        endpoints = (batch[column].to_numpy().tolist() for column in ("low", "mid"))
        for low, mid, start, stop in zip(*endpoints, offsets, offsets[1:]):
            yield low, mid, closing_vertices[start:stop].tolist()


def _cliques_for_low_vertex(fans: Iterable[_Fan]) -> Iterator[list[int]]:
    """Yield the maximal cliques among the higher-ranked vertices of one low vertex's triangles."""
    vertex_indices = defaultdict(count().__next__)
    adjacency = defaultdict(int)
    for _, mid, closing_vertices in fans:
        mid_index = vertex_indices[mid]
        for high_index in map(vertex_indices.__getitem__, closing_vertices):
            adjacency[mid_index] |= 1 << high_index
            adjacency[high_index] |= 1 << mid_index
    vertices = list(vertex_indices)
    for clique in _bron_kerbosch(adjacency):
        yield [vertices[index] for index in _iter_set_bits(clique)]


def _bron_kerbosch(adjacency: Mapping[int, int]) -> Iterator[int]:
    """Run Bron-Kerbosch on bitsets, with the pivot rule of Tomita, Tanaka and Takahashi (2006)."""
    stack = [(0, (1 << len(adjacency)) - 1, 0)]
    while stack:
        clique, candidates, excluded = stack.pop()
        if not candidates:
            if not excluded:
                yield clique
            continue
        degrees = {
            i: (adjacency[i] & candidates).bit_count()
            for i in _iter_set_bits(candidates | excluded)
        }
        full_degree = candidates.bit_count() - 1
        # Add all candidates adjacent to every other one at once, so a large clique takes one step.
        if universal_vertices := [
            index
            for index in _iter_set_bits(candidates)
            if degrees[index] == full_degree
        ]:
            for index in universal_vertices:
                clique |= 1 << index
                excluded &= adjacency[index]
            stack.append((clique, candidates & ~clique, excluded))
            continue
        for index in _iter_set_bits(
            candidates & ~adjacency[max(degrees, key=degrees.get)]
        ):
            bit = 1 << index
            stack.append(
                (
                    clique | bit,
                    candidates & adjacency[index],
                    excluded & adjacency[index],
                )
            )
            candidates, excluded = candidates ^ bit, excluded | bit


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        index = bits.bit_length() - 1
        yield index
        bits ^= 1 << index
