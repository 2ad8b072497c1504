"""DuckDB reference queries for the jobs in `counting`."""

from trefoil.plans.inputs_sql import COMPLETE_ROWS_CTE, NETWORK_CTES, color, graph_ctes

_TRIPLE_COLUMNS = "triple[1] AS c1, triple[2] AS c2, triple[3] AS c3"


def _copies(source: str, colors: int | str) -> str:
    endpoint_colors = f"{color('src', colors=colors)}, {color('dst', colors=colors)}"
    third_color = f"unnest(range({colors}))::INT"
    return f"copies AS (SELECT *, list_sort([{endpoint_colors}, {third_color}]) AS triple FROM {source})"


def _owners(colors: int) -> str:
    vertex_colors = ", ".join(
        color(vertex, colors=colors) for vertex in ("v1", "v2", "v3")
    )
    return (
        f"owners AS (SELECT list_sort([{vertex_colors}]) AS triple, v1 FROM triangle)"
    )


COUNT_TRIANGLES = f"WITH {NETWORK_CTES} SELECT count(*) AS triangles FROM triangle"

EXACT_TRIANGLE_COUNT = COUNT_TRIANGLES

LIST_TRIANGLES = f"WITH {NETWORK_CTES} SELECT v1, v2, v3 FROM triangle"

TRIANGLES_PER_GROUP = f"""
WITH {graph_ctes("subgraph_edges", "graph_id")}
SELECT graph_id, count(v1) AS triangles
FROM (SELECT graph_id, v1 FROM triangle UNION ALL
      SELECT graph_id, NULL FROM subgraph_edges WHERE src IS NOT NULL AND dst IS NOT NULL)
GROUP BY ALL
"""

COPURCHASE_TRIANGLES = f"""
WITH together AS (
        SELECT x.l_partkey AS src, y.l_partkey AS dst
        FROM lineitem x JOIN lineitem y USING (l_orderkey)),
    {graph_ctes("together")}
SELECT (SELECT count(DISTINCT vertex) FROM arc) AS vertices, (SELECT count(*) FROM edge) AS edges,
       (SELECT count(*) FROM triangle) AS triangles
"""

COLOR_VERTICES = f"""
WITH {COMPLETE_ROWS_CTE}
SELECT DISTINCT vertex, {color("vertex")} AS color
FROM (SELECT unnest([src, dst]) AS vertex FROM complete)
"""

MONOCHROMATIC_EDGES = f"""
SELECT {color("src")} AS color, src, dst FROM graph_edges WHERE color = {color("dst")}
"""

REPLICATE_BY_COLOR_TRIPLE = f"""
WITH {COMPLETE_ROWS_CTE}, {_copies("complete", 4)} SELECT {_TRIPLE_COLUMNS}, src, dst FROM copies
"""

TRIANGLES_PER_COLOR = f"""
WITH kept AS ({MONOCHROMATIC_EDGES}), {graph_ctes("kept", "color")}
SELECT color, count(v1) AS triangles
FROM (SELECT DISTINCT color FROM kept) LEFT JOIN triangle USING (color) GROUP BY ALL
"""

TRIANGLES_PER_COLOR_TRIPLE = f"""
WITH {NETWORK_CTES}, {COMPLETE_ROWS_CTE}, {_copies("complete", 4)}, {_owners(4)}
SELECT {_TRIPLE_COLUMNS}, count(v1) AS triangles
FROM (SELECT DISTINCT triple FROM copies) LEFT JOIN owners USING (triple) GROUP BY ALL
"""

COLOR_TRIPLE_LOAD = f"""
WITH {COMPLETE_ROWS_CTE}, choices(colors) AS (VALUES (2), (4), (8), (16)),
    {_copies("complete, choices", "colors")},
    loads AS (
        SELECT colors, count(*) AS copied, NULL AS sampled FROM copies GROUP BY colors, triple
        UNION ALL
        SELECT colors, NULL, count(*) FROM complete, choices
        WHERE {color("src", colors="colors")} = {color("dst", colors="colors")}
        GROUP BY colors, {color("src", colors="colors")})
SELECT colors, count(copied) AS triples,
       coalesce(sum(copied), 0)::BIGINT AS replicated_rows,
       coalesce(max(copied), 0) AS largest_triple_rows,
       coalesce(sum(sampled), 0)::BIGINT AS sampled_rows,
       coalesce(max(sampled), 0) AS largest_color_rows
FROM choices LEFT JOIN loads USING (colors) GROUP BY ALL
"""

RESUMABLE_EXACT_COUNT = f"""
WITH {NETWORK_CTES}, {_copies("edge", 3)}, {_owners(3)},
    triples AS (
        SELECT DISTINCT list_sort([x, y, z])::INT[] AS triple
        FROM range(3) r(x), range(3) s(y), range(3) t(z)),
    pieces AS (
        SELECT {_TRIPLE_COLUMNS},
               (SELECT count(*) FROM copies c WHERE c.triple = t.triple) AS edges,
               (SELECT count(*) FROM owners o WHERE o.triple = t.triple) AS triangles
        FROM triples t)
SELECT *, (sum(triangles) OVER ())::BIGINT AS total_triangles FROM pieces
"""
