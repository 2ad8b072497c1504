"""Brute-force reference implementations used to verify the distributed graph algorithms."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def simple(edges):
    return {
        tuple(sorted(edge)) for edge in edges if None not in edge and edge[0] != edge[1]
    }


def adjacency_sets(edges):
    adjacency = defaultdict(set)
    for edge in simple(edges):
        for vertex, neighbor in (edge, edge[::-1]):
            adjacency[vertex].add(neighbor)
    return dict(adjacency)


def triangles(edges):
    adjacency = adjacency_sets(edges)
    return {
        tuple(sorted((a, b, c)))
        for a, b in simple(edges)
        for c in adjacency[a] & adjacency[b]
    }


def edge_supports(edges):
    adjacency = adjacency_sets(edges)
    return {(a, b): len(adjacency[a] & adjacency[b]) for a, b in simple(edges)}


def vertex_color(coloring, vertex):
    return (coloring.a * vertex + coloring.b) % coloring.prime % coloring.colors


def estimate(edges, coloring):
    color_sets = [
        {vertex_color(coloring, vertex) for vertex in triangle}
        for triangle in triangles(edges)
    ]
    return coloring.colors**2 * sum(len(color_set) == 1 for color_set in color_sets)


def components(groups):
    """Map each item to the minimum of its connected component. Items in a group are connected."""
    component_by_item = {}
    for group in groups:
        merged = set(group).union(*(component_by_item.get(item, ()) for item in group))
        component_by_item.update(dict.fromkeys(merged, merged))
    return {item: min(members) for item, members in component_by_item.items()}


def maximal_cliques(edges):
    """Find maximal cliques by extending each triangle with one higher-ID vertex at a time."""
    adjacency = adjacency_sets(edges)
    stack = list(triangles(edges))
    maximal = []
    while stack:
        clique = stack.pop()
        common = set.intersection(*(adjacency[member] for member in clique))
        candidates = {vertex for vertex in common if vertex > clique[-1]}
        if not common:
            maximal.append(clique)
        # Prune if an excluded vertex is adjacent to all candidates: no extension could be maximal.
        elif not any(
            candidates <= adjacency[excluded] for excluded in common - candidates
        ):
            stack.extend((*clique, vertex) for vertex in candidates)
    return maximal


def neighborhood_components(edges):
    adjacency = adjacency_sets(edges)
    component_rows = []
    for vertex, neighbors in adjacency.items():
        unvisited = set(neighbors)
        while unvisited:
            members = [unvisited.pop()]
            for member in members:
                members.extend(discovered := adjacency[member] & unvisited)
                unvisited -= discovered
            degree_sum = sum(len(adjacency[member] & neighbors) for member in members)
            component_rows.append((vertex, min(members), len(members), degree_sum // 2))
    return component_rows


def core_numbers(edges):
    adjacency = adjacency_sets(edges)
    cores = {}
    core_number = 0
    while adjacency:
        vertex = min(adjacency, key=lambda candidate: len(adjacency[candidate]))
        cores[vertex] = core_number = max(core_number, len(adjacency[vertex]))
        for neighbor in adjacency.pop(vertex):
            adjacency[neighbor].remove(vertex)
    return cores


def k_truss(edges, k):
    supports = edge_supports(edges)
    while min(supports.values(), default=k) < k - 2:
        supports = edge_supports(
            [edge for edge, support in supports.items() if support >= k - 2]
        )
    return supports


def truss_numbers(edges):
    trussness, k = {}, 2
    while edges := k_truss(edges, k):
        trussness.update(dict.fromkeys(edges, k))
        k += 1
    return trussness


def triangle_communities(edges):
    all_triangles = triangles(edges)
    labels = components([list(combinations(triangle, 2)) for triangle in all_triangles])
    counts = Counter(
        (*labels[triangle[:2]], vertex)
        for triangle in all_triangles
        for vertex in triangle
    )
    return [(*key, count) for key, count in counts.items()]


def structural_clusters(edges):
    adjacency = adjacency_sets(edges)
    similar_neighbors = adjacency_sets(
        (a, b)
        for (a, b), support in edge_supports(edges).items()
        if 4 * (support + 2) ** 2 >= (len(adjacency[a]) + 1) * (len(adjacency[b]) + 1)
    )
    cores = {
        vertex for vertex, neighbors in similar_neighbors.items() if len(neighbors) >= 3
    }
    labels = components([{core} | (similar_neighbors[core] & cores) for core in cores])
    for vertex in adjacency:
        core_labels = [
            labels[core] for core in similar_neighbors.get(vertex, set()) & cores
        ]
        if vertex in cores:
            yield vertex, "core", labels[vertex]
        else:
            yield vertex, "border" if core_labels else "outlier", min(
                core_labels, default=None
            )


def densest_subgraph(edges):
    active_triangles = triangles(edges)
    vertices, best_rows, best_density = set().union(*active_triangles), [], 0
    while vertices:
        active_triangles = [
            triangle for triangle in active_triangles if vertices.issuperset(triangle)
        ]
        counts = Counter(vertex for triangle in active_triangles for vertex in triangle)
        density = Fraction(len(active_triangles), len(vertices))
        if density > best_density:
            best_rows = [(v, counts[v], float(density)) for v in vertices]
            best_density = density
        vertices = {vertex for vertex in vertices if 10 * counts[vertex] > 33 * density}
    return best_rows


def four_vertex_motifs(edges):
    # Identify each connected motif by its sorted degree sequence.
    motif_by_degrees = {
        (1, 1, 2, 2): "path",
        (1, 1, 1, 3): "star",
        (2, 2, 2, 2): "cycle",
        (1, 2, 2, 3): "tailed_triangle",
        (2, 2, 3, 3): "diamond",
        (3, 3, 3, 3): "clique",
    }
    adjacency = adjacency_sets(edges)
    counts = Counter(
        tuple(sorted(len(adjacency[vertex].intersection(subset)) for vertex in subset))
        for subset in combinations(adjacency, 4)
    )
    return [(name, counts[degrees]) for degrees, name in motif_by_degrees.items()]


def link_recommendations(edges, top_k, min_common):
    adjacency = adjacency_sets(edges)
    for vertex, neighbors in adjacency.items():
        ranked = sorted(
            (-len(neighbors & adjacency[v]), v)
            for v in adjacency.keys() - neighbors - {vertex}
        )
        for rank, (negated_score, candidate) in enumerate(ranked[:top_k], start=1):
            if -negated_score >= min_common:
                yield vertex, rank, candidate, -negated_score


def roc_auc(positives, negatives):
    """Return the fraction of correctly ranked (positive, negative) score pairs. Ties count 0.5."""
    concordant_pairs = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return concordant_pairs / (len(positives) * len(negatives))
