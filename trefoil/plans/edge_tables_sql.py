"""DuckDB reference queries for the jobs in `edge_tables`."""

from trefoil.plans.inputs_sql import COMPLETE_ROWS_CTE, NETWORK_CTES, PARSED_LINES_CTES

READ_EDGE_LIST = f"""
WITH {PARSED_LINES_CTES}
SELECT dataset, src, dst FROM parsed QUALIFY count(problem) OVER (PARTITION BY dataset) = 0
"""

INGEST_EDGES_WITH_QUARANTINE = f"""
WITH {PARSED_LINES_CTES} SELECT dataset, file_name, line_no, src, dst, problem FROM parsed
"""

EXPORT_EDGE_LIST = f"WITH {NETWORK_CTES} SELECT src || ',' || dst AS line FROM edge"

SIMPLE_EDGES = f"WITH {NETWORK_CTES} SELECT src, dst FROM edge"

REVERSE_EDGES = "SELECT e.dst AS src, e.src AS dst FROM graph_edges e"

STAGE_EDGES = "SELECT src, dst FROM graph_edges"

COUNT_EDGES = "SELECT count(*) AS edges FROM graph_edges"

EDGE_LIST_PROFILE = f"""
WITH {NETWORK_CTES}
SELECT count(*) AS input_rows,
       count(*) FILTER (src IS NULL OR dst IS NULL) AS null_rows,
       count(*) FILTER (src = dst) AS loop_rows,
       (SELECT count(*) FROM edge) AS edges,
       count(*) FILTER (src <> dst) - (SELECT count(*) FROM edge) AS repeated_rows,
       count(DISTINCT (src, dst)) FILTER (src <> dst) - (SELECT count(*) FROM edge) AS mutual_edges,
       (SELECT count(*) FROM vertex_stats) AS vertices,
       (SELECT coalesce(max(degree), 0) FROM vertex_stats) AS max_degree
FROM graph_edges
"""

ADJACENCY_LISTS = f"""
WITH {COMPLETE_ROWS_CTE},
    arcs(vertex, neighbor) AS (SELECT src, dst FROM complete UNION SELECT dst, src FROM complete),
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY vertex ORDER BY neighbor) - 1 AS place FROM arcs)
SELECT vertex, (place // 1000)::INT AS slice_no, list(neighbor ORDER BY neighbor) AS neighbors
FROM numbered GROUP BY ALL
"""

RENUMBER_BY_DEGREE = f"""
WITH {NETWORK_CTES},
    mapping AS (
        SELECT vertex, row_number() OVER (ORDER BY degree, vertex) - 1 AS number FROM vertex_stats)
SELECT x.number AS src, y.number AS dst, x.vertex AS src_vertex, y.vertex AS dst_vertex
FROM arc JOIN mapping x USING (vertex) JOIN mapping y ON y.vertex = neighbor
WHERE x.number < y.number
"""
