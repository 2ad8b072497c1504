"""DuckDB reference queries for the jobs in `predictions` that do not train a model."""

from trefoil.plans.inputs_sql import NETWORK_CTES

PAIR_COMMON_NEIGHBORS = f"""
WITH {NETWORK_CTES},
    common AS (
        SELECT pair_id, count(*) AS shared, sum(1 / ln(degree)) AS weight
        FROM candidate_pairs
        JOIN arc x ON x.vertex = src JOIN arc y ON y.vertex = dst AND y.neighbor = x.neighbor
        JOIN vertex_stats s ON s.vertex = x.neighbor
        WHERE src <> dst GROUP BY ALL),
    scored AS (
        SELECT pair_id, arc.vertex IS NOT NULL AS adjacent, coalesce(shared, 0) AS common_neighbors,
               coalesce(shared / (x.degree + y.degree - shared), 0) AS jaccard,
               coalesce(weight, 0) AS adamic_adar
        FROM candidate_pairs LEFT JOIN common USING (pair_id)
        LEFT JOIN arc ON arc.vertex = src AND arc.neighbor = dst
        LEFT JOIN vertex_stats x ON x.vertex = src LEFT JOIN vertex_stats y ON y.vertex = dst
        WHERE src <> dst)
FROM (SELECT pair_id FROM candidate_pairs) LEFT JOIN scored USING (pair_id)
"""

SUGGEST_CLOSING_EDGES = f"""
WITH {NETWORK_CTES},
    common AS (
        SELECT x.vertex, y.vertex AS suggested, count(*) AS common_neighbors
        FROM arc x JOIN arc y USING (neighbor) WHERE x.vertex <> y.vertex
        GROUP BY ALL HAVING count(*) >= 3)
SELECT c.vertex,
       row_number() OVER (PARTITION BY c.vertex ORDER BY common_neighbors DESC, suggested)::INT
           AS place,
       suggested, common_neighbors
FROM common c ANTI JOIN arc ON arc.vertex = c.vertex AND neighbor = suggested QUALIFY place <= 5
"""
