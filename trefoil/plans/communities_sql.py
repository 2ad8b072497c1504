"""DuckDB reference queries for the non-iterative jobs in `communities`."""

from trefoil.plans.inputs_sql import NETWORK_CTES, graph_ctes

_MEMBERS_CTE = """
    member AS (
        SELECT DISTINCT * FROM group_members WHERE group_id IS NOT NULL AND vertex IS NOT NULL)"""

GROUP_COHESION = f"""
WITH {NETWORK_CTES}, {_MEMBERS_CTE},
    inside AS (
        SELECT x.group_id, src, dst FROM edge
        JOIN member x ON x.vertex = src
        JOIN member y ON y.vertex = dst AND y.group_id = x.group_id),
    {graph_ctes("inside", "group_id", name="group_")}
SELECT group_id, count(*) AS members, (coalesce(sum(degree), 0) // 2)::BIGINT AS edges,
       (coalesce(sum(s.triangles), 0) // 3)::BIGINT AS triangles,
       count(*) FILTER (s.triangles > 0) AS members_in_triangles
FROM member LEFT JOIN group_vertex_stats s USING (group_id, vertex) GROUP BY group_id
"""

MEMBERSHIP_BUTTERFLIES = f"""
WITH {_MEMBERS_CTE},
    sizes AS (SELECT group_id, count(*) AS members FROM member GROUP BY ALL),
    shared AS (
        SELECT x.group_id, count(*) AS s FROM member x JOIN member y USING (vertex)
        WHERE x.group_id <> y.group_id GROUP BY x.group_id, y.group_id)
SELECT group_id, members, coalesce(sum(s * (s - 1) // 2), 0)::BIGINT AS butterflies
FROM sizes LEFT JOIN shared USING (group_id) GROUP BY ALL
"""
