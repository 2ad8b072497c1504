"""Graph sampling and partitioning based on a vertex colouring.

Sampling the monochromatic edges gives a triangle count estimate (Pagh and Tsourakakis 2012).
Assigning each triangle to the sorted triple of its colours partitions the exact count.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from trefoil.functions.coloring import Coloring
from trefoil.functions.literals import literal_table
from trefoil.functions.measures import sort_three
from trefoil.operators.edges import ENDPOINTS, drop_null_endpoints
from trefoil.operators.graph import CORNERS, Graph
from trefoil.runtime.aggregates import aggregate, sum_by

TRIPLE_COLUMNS = ("c1", "c2", "c3")


def color_vertices(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Return `(vertex, color)` for every vertex, ignoring rows with a null endpoint."""
    vertices = (
        drop_null_endpoints(edges)
        .selectExpr("explode(array(src, dst)) AS vertex")
        .distinct()
    )
    return vertices.withColumn("color", coloring.color("vertex"))


def monochromatic_edges(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Return the rows whose endpoints share a `color`, keeping duplicates and self-loops."""
    sample = drop_null_endpoints(edges).where(
        coloring.color("src") == coloring.color("dst")
    )
    return sample.select(coloring.color("src").alias("color"), *ENDPOINTS)


def replicate_by_color_triple(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Replicate each row to the `colors` sorted triples that contain both endpoint colours."""
    colored_edges = _with_endpoint_colors(drop_null_endpoints(edges), coloring)
    return _replicate_to_triples(colored_edges, coloring.colors).select(
        *TRIPLE_COLUMNS, *ENDPOINTS
    )


def triangles_per_color(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Return `(color, triangles)` for every colour with at least one monochromatic row."""
    sample = monochromatic_edges(edges, coloring)
    # Colour classes are vertex-disjoint, so they can be searched as one graph.
    triangles = Graph.from_edges(sample).triangles()
    counts = triangles.select(
        coloring.color("low").alias("color"), lit(1).alias("triangles")
    )
    return sum_by(["color"], counts, sample.select("color"))


def triangles_per_color_triple(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Return `(c1, c2, c3, triangles)` for every triple that at least one row maps to.

    Each triangle is found once and assigned to its colour triple. This gives the same counts as
    searching each replicated subgraph while reducing the shuffle by a factor of `colors`.
    """
    nonempty_triples = rows_per_triple(drop_null_endpoints(edges), coloring).select(
        *TRIPLE_COLUMNS
    )
    return sum_by(
        TRIPLE_COLUMNS,
        triangles_per_triple(Graph.from_edges(edges), coloring),
        nonempty_triples,
    )


def exact_triangle_count(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Return one row with the total over all colour triples, which is the same for any colouring."""
    triple_counts = sum_by(
        TRIPLE_COLUMNS, triangles_per_triple(Graph.from_edges(edges), coloring)
    )
    return sum_by([], triple_counts.select("triangles"))


def triangles_per_triple(graph: Graph, coloring: Coloring) -> DataFrame:
    """Return partial counts `(c1, c2, c3, triangles)` that sum to each triple's triangle count."""
    corner_colors = graph.triangles().select(
        *(coloring.color(corner).alias(corner) for corner in CORNERS)
    )
    return _with_sorted_triple(corner_colors, *CORNERS).selectExpr(
        *TRIPLE_COLUMNS, "1 AS triangles"
    )


def rows_per_triple(edges: DataFrame, coloring: Coloring) -> DataFrame:
    """Return partial row counts `(c1, c2, c3, edges)` per triple without replicating the edges."""
    colored_edges = _with_endpoint_colors(edges, coloring)
    pair_counts = aggregate(colored_edges, ["src_color", "dst_color"], edges="count(*)")
    return _replicate_to_triples(pair_counts, coloring.colors).select(
        *TRIPLE_COLUMNS, "edges"
    )


def color_loads(edges: DataFrame, colorings: list[Coloring]) -> DataFrame:
    """Return each counting method's total rows and largest partition, per number of colours."""
    valid_edges = drop_null_endpoints(edges)
    color_structs = [
        struct(
            lit(coloring.colors).alias("colors"),
            *(
                coloring.color(endpoint).alias(f"{endpoint}_color")
                for endpoint in ENDPOINTS
            ),
        )
        for coloring in colorings
    ]
    colored_edges = valid_edges.select(inline(array(*color_structs)))
    pair_counts = aggregate(colored_edges, colored_edges.columns, edges="count(*)")
    all_color_counts = literal_table(
        edges.sparkSession, "colors int", [[c.colors] for c in colorings]
    )
    group_keys = ["colors", *TRIPLE_COLUMNS]
    loads = sum_by(
        group_keys,
        _replicate_to_triples(pair_counts, "colors").select(*group_keys, "edges"),
        all_color_counts,
    )
    # A monochromatic triple contains exactly that colour's sample.
    return aggregate(
        loads,
        ["colors"],
        triples="count(c1)",
        replicated_rows="sum(edges)",
        largest_triple_rows="max(edges)",
        sampled_rows="sum(if(c1 = c3, edges, 0))",
        largest_color_rows="max(if(c1 = c3, edges, 0))",
    )


def _with_endpoint_colors(edges: DataFrame, coloring: Coloring) -> DataFrame:
    return edges.withColumns(
        {f"{endpoint}_color": coloring.color(endpoint) for endpoint in ENDPOINTS}
    )


def _replicate_to_triples(df: DataFrame, num_colors: int | str) -> DataFrame:
    replicated = df.selectExpr(
        "*", f"explode(sequence(0, {num_colors} - 1)) AS third_color"
    )
    return _with_sorted_triple(replicated, "src_color", "dst_color", "third_color")


def _with_sorted_triple(df: DataFrame, *color_columns: str) -> DataFrame:
    return df.withColumns(
        dict(zip(TRIPLE_COLUMNS, sort_three(*color_columns), strict=True))
    )
