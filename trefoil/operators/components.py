"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020).

In each iteration, every task computes the local components of its block of edges, and each
vertex is assigned to the group with the lowest random priority. The edges between groups form
the next iteration's graph. The number of iterations is logarithmic, regardless of graph diameter.
"""

import random
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from trefoil.operators.edges import ENDPOINTS, simple_edges
from trefoil.operators.graph import Graph
from trefoil.runtime.aggregates import aggregate, repartition_for_collect, sum_by
from trefoil.runtime.blocks import num_blocks_for_table, map_blocks, map_groups
from trefoil.runtime.incidence import Cells, incidence
from trefoil.runtime.joins import lookup_endpoints, skew_join
from trefoil.runtime.parcels import distinct_rows
from trefoil.runtime.staging import Staged, frees_intermediates, materialize, stage

# Label propagation iterations to run on cached cells before contracting the remaining labels.
_LABEL_STEPS = 2


@frees_intermediates
def connected_components(links: DataFrame) -> DataFrame:
    """Return `(vertex, component)`, identifying each component by its smallest vertex id.

    `links` must contain non-null `(src, dst)`. Use a self-loop to include an isolated vertex.
    """
    # Materializing the edges fixes their read order, so a retried task builds the same blocks.
    levels = [_contract(materialize(links.select(*ENDPOINTS)), seed=0)]
    while levels[-1].totals["split"]:
        group_edges = _links_between_groups(levels[-1])
        levels.append(
            _contract(
                group_edges.frame.coalesce(num_blocks_for_table(group_edges)),
                len(levels),
            )
        )
        group_edges.discard()

    labels = levels.pop().select("vertex", "parent")
    for level in reversed(levels):
        joined = lookup_endpoints(
            level.frame.select("vertex", "parent"), labels, ["parent"], "left"
        )
        labels = stage(
            joined.selectExpr("vertex", "coalesce(parent_parent, parent) AS parent")
        )
    component_ids = stage(aggregate(labels.frame, ["parent"], component="min(vertex)"))
    return skew_join(labels.frame, component_ids, ["parent"]).select(
        "vertex", "component"
    )


def partial_components(
    cells: Staged, members: Sequence[Sequence[str]], key: Sequence[str]
) -> tuple[DataFrame, Staged]:
    """Group items connected through shared cells into partial components (`piece`).

    Returns `(*key, piece, cells)` and a `(piece, component)` mapping, which omits pieces that are
    already complete components. Label propagation reduces most of a component to a few pieces
    without shuffling the cells, so only the edges between pieces need to be contracted.
    """
    with incidence(cells, members) as cached:
        messages = cached.at_cells(_propagate_labels)
        for _ in range(_LABEL_STEPS):
            messages = cached.at_cells(
                _propagate_labels, cached.at_items(_min_labels, messages)
            )
        messages = materialize(messages)
        items = materialize(
            cached.finish(_pieces, messages, *key, "piece", "cells", keys=len(key))
        )
        links = materialize(
            cached.finish(_label_links, messages, *ENDPOINTS, keys=0).distinct()
        )
    return items, stage(connected_components(links).toDF("piece", "component"))


def components_of_small_graphs(links: DataFrame, count: int) -> DataFrame:
    """Return `(graph, component, vertices, links)` for up to `count` rows of `(graph, src, dst)`.

    Each graph must fit in one block. A self-loop adds its vertex but is not counted as an edge.
    """
    return map_groups(
        links, count, _component_sizes, ["graph", "component", "vertices", "links"]
    )


def component_triangles(edges: DataFrame) -> DataFrame:
    """Return `(component, vertices, edges, triangles)` for each connected component."""
    graph = Graph.from_edges(edges)
    vertex_counts = sum_by(
        ["vertex"],
        graph.lists.frame.selectExpr("low AS vertex", "size(highs) AS edges"),
        graph.triangles().selectExpr("low AS vertex", "1 AS triangles"),
    )
    labelled = connected_components(graph.edges()).join(vertex_counts, "vertex", "left")
    partial_counts = labelled.selectExpr(
        "component", "1 AS vertices", "edges", "triangles"
    )
    return sum_by(["component"], partial_counts)


def merge_groups(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the sets containing `src[i]` and `dst[i]` using vectorised union-find.

    `roots` maps each index to the smallest index in its set. Returns the updated mapping.
    """
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract(links: DataFrame, seed: int) -> Staged:
    """Compute each vertex's `parent` and local component `roots` (at most one per edge block)."""
    local_roots = map_blocks(
        links, _local_components, ["vertex", "root", "priority"], seed=seed
    )
    level = aggregate(
        repartition_for_collect(local_roots, ["vertex"]),
        ["vertex"],
        parent="min_by(root, priority)",
        roots="collect_set(root)",
    )
    return stage(level, split="count_if(size(roots) > 1)")


def _links_between_groups(level: Staged) -> Staged:
    """Build edges from each vertex's parent to the parent of every root it was merged with."""
    root_edges = level.frame.selectExpr(
        "parent AS src", "explode(roots) AS root"
    ).distinct()
    parents = level.where("array_contains(roots, vertex)").select("vertex", "parent")
    group_edges = lookup_endpoints(root_edges, parents, ["root"]).selectExpr(
        "src", "root_parent AS dst"
    )
    return stage(simple_edges(group_edges))


def _local_components(links: np.ndarray, seed: int) -> np.ndarray:
    """Return each vertex in a block, its lowest-priority connected vertex and that priority."""
    # An odd multiplier permutes the 64-bit integers, so priorities never tie.
    multiplier = np.uint64(random.Random(seed).getrandbits(64) | 1)
    hashed_ids = (links.view(np.uint64) * multiplier).view(np.int64)
    priorities, indices = np.unique(hashed_ids.ravel(), return_inverse=True)
    vertices = np.empty_like(priorities)
    vertices[indices] = links.ravel()

    roots = merge_groups(np.arange(len(vertices)), *indices.reshape(links.shape))
    return np.array([vertices, vertices[roots], priorities[roots]])


def _component_sizes(links: np.ndarray) -> np.ndarray:
    graph_ids, graph_idx = np.unique(links[0], return_inverse=True)
    vertex_ids, endpoints = np.unique(links[1:], return_inverse=True)
    vertices, endpoints = np.unique(
        graph_idx * len(vertex_ids) + endpoints.reshape(2, -1), return_inverse=True
    )
    src, dst = endpoints.reshape(2, -1)

    roots = merge_groups(np.arange(len(vertices)), src, dst)
    root_idx = np.flatnonzero(roots == np.arange(len(vertices)))
    edge_counts = np.bincount(roots[src[src != dst]], minlength=len(vertices))
    root_graph, root_vertex = np.divmod(vertices[root_idx], len(vertex_ids))
    return np.array(
        [
            graph_ids[root_graph],
            vertex_ids[root_vertex],
            np.bincount(roots)[root_idx],
            edge_counts[root_idx],
        ]
    )


def _propagate_labels(
    cells: Cells, labels: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return each item, the minimum label in its block-local component and its cell count."""
    items, (first, *others) = np.arange(cells.items), cells.members
    roots = merge_groups(items, np.tile(first, len(others)), np.concatenate(others))
    if labels is None:
        min_labels = (cells.block << 32) + np.cumsum(roots == items)
    else:
        min_labels = labels.copy()
        np.minimum.at(min_labels, roots, labels)
    return [items, min_labels[roots], np.bincount(cells.members.ravel())]


def _min_labels(
    items: np.ndarray, labels: np.ndarray, _cells: np.ndarray
) -> np.ndarray:
    min_labels = np.full(items.max() + 1, labels.max())
    np.minimum.at(min_labels, items, labels)
    return min_labels


def _pieces(
    items: np.ndarray, labels: np.ndarray, cells: np.ndarray
) -> list[np.ndarray]:
    min_labels = _min_labels(items, labels, cells)
    return [
        np.arange(len(min_labels)),
        min_labels,
        np.bincount(items, cells).astype(np.int64),
    ]


def _label_links(
    items: np.ndarray, labels: np.ndarray, cells: np.ndarray
) -> list[np.ndarray]:
    """Return distinct edges from each item's minimum label to the other labels it received."""
    min_labels = _min_labels(items, labels, cells)[items]
    differs = min_labels != labels
    return distinct_rows(min_labels[differs], labels[differs])[0]
