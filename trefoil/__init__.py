"""Trefoil: exact and approximate triangle analytics for large graphs, on PySpark.

The core counting API is exported here. Further analyses are in `trefoil.operators`, streaming
jobs in `trefoil.streaming`, and prebuilt jobs over Parquet tables in `trefoil.plans`.
"""

from trefoil.functions.coloring import Coloring, draw_colorings
from trefoil.operators.colors import (
    color_vertices,
    exact_triangle_count,
    monochromatic_edges,
    replicate_by_color_triple,
    triangles_per_color,
    triangles_per_color_triple,
)
from trefoil.operators.edges import (
    adjacency,
    count_edges,
    reverse_edges,
    simple_edges,
    stage_edges,
)
from trefoil.operators.graph import Graph
from trefoil.operators.reports import report_edge_list, report_file, triangle_report
from trefoil.operators.triangles import (
    count_triangles,
    list_triangles,
    triangles_per_group,
)
from trefoil.operators.trials import (
    approx_triangle_count,
    summarize_trials,
    triangle_trials,
)
from trefoil.runtime.staging import temporary_tables
from trefoil.session import build_session
from trefoil.sources.edge_list import edge_list_writer, read_edge_list

__all__ = [
    "Coloring",
    "Graph",
    "adjacency",
    "approx_triangle_count",
    "build_session",
    "color_vertices",
    "count_edges",
    "count_triangles",
    "draw_colorings",
    "edge_list_writer",
    "exact_triangle_count",
    "list_triangles",
    "monochromatic_edges",
    "read_edge_list",
    "replicate_by_color_triple",
    "report_edge_list",
    "report_file",
    "reverse_edges",
    "simple_edges",
    "stage_edges",
    "summarize_trials",
    "temporary_tables",
    "triangle_report",
    "triangle_trials",
    "triangles_per_color",
    "triangles_per_color_triple",
    "triangles_per_group",
]
