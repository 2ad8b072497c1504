"""DuckDB reference queries for the jobs in `changes`."""

from trefoil.plans.inputs_sql import (
    EVENTS_CTES,
    NETWORK_CTES,
    final_edge_cte,
    graph_ctes,
)

_BEFORE_AND_AFTER_CTES = f"""{NETWORK_CTES}, {EVENTS_CTES}, {final_edge_cte("edge")},
    {graph_ctes("final_edge", name="new_")},
    compared AS (
        SELECT v1, v2, v3, x.v1 IS NOT NULL AS was, y.v1 IS NOT NULL AS stays
        FROM triangle x FULL JOIN new_triangle y USING (v1, v2, v3))"""

MERGE_EDGE_CHANGES = (
    f"WITH {NETWORK_CTES}, {EVENTS_CTES}, {final_edge_cte('edge')} FROM final_edge"
)

UPDATE_VERTEX_TRIANGLES = f"""
WITH {_BEFORE_AND_AFTER_CTES}
SELECT vertex, count(*) FILTER (was) AS triangles_before, count(*) FILTER (NOT was) AS gained,
       count(*) FILTER (NOT stays) AS lost, count(*) FILTER (stays) AS triangles_after
FROM (SELECT was, stays, unnest([v1, v2, v3]) AS vertex FROM compared) GROUP BY ALL
"""

CHANGED_TRIANGLES = f"""
WITH {_BEFORE_AND_AFTER_CTES}
SELECT v1, v2, v3, if(stays, 'gained', 'lost') AS outcome, count(*)::INT AS changed_edges
FROM (SELECT *, unnest([v1, v1, v2]) AS src, unnest([v2, v3, v3]) AS dst FROM compared)
ANTI JOIN (FROM edge INTERSECT FROM new_edge) USING (src, dst) GROUP BY ALL
"""

DAILY_SNAPSHOT_TRIANGLES = f"""
WITH {NETWORK_CTES}, {EVENTS_CTES},
    dates AS (SELECT DISTINCT event_date FROM usable),
    history AS (
        SELECT src, dst, event_time, event_id, op FROM usable
        UNION ALL SELECT src, dst, '-infinity', 0, 'add' FROM edge),
    live AS (
        SELECT event_date, src, dst FROM dates JOIN history ON event_time::DATE <= event_date
        GROUP BY ALL HAVING arg_max(op, (event_time, event_id)) = 'add'),
    {graph_ctes("history", name="ever_")},
    whole AS (
        SELECT event_date
        FROM (SELECT *, unnest([v1, v1, v2]) AS src, unnest([v2, v3, v3]) AS dst FROM ever_triangle)
        JOIN live USING (src, dst) GROUP BY event_date, v1, v2, v3 HAVING count(*) = 3)
SELECT event_date, (SELECT count(*) FROM live l WHERE l.event_date = d.event_date) AS edges,
       (SELECT count(*) FROM whole w WHERE w.event_date = d.event_date) AS triangles
FROM dates d
"""

SLIDING_WEEK_TRIANGLES = f"""
WITH {EVENTS_CTES},
    windows AS (
        SELECT end_date, src, dst FROM (SELECT DISTINCT event_date AS end_date FROM added)
        JOIN added ON event_date BETWEEN end_date - 6 AND end_date),
    {graph_ctes("windows", "end_date")}
SELECT end_date, (sum(degree) // 2)::BIGINT AS edges, (sum(triangles) // 3)::BIGINT AS triangles
FROM vertex_stats GROUP BY ALL
"""

TEMPORAL_TRIANGLE_MOTIFS = f"""
WITH {EVENTS_CTES}, {graph_ctes("added")},
    timed AS (SELECT src, dst, struct_pack(event_time, event_id, sender, receiver) e FROM added),
    triples AS (
        SELECT list_sort([x.e, y.e, z.e]) AS e FROM triangle
        JOIN timed x ON x.src = v1 AND x.dst = v2
        JOIN timed y ON y.src = v1 AND y.dst = v3
        JOIN timed z ON z.src = v2 AND z.dst = v3),
    spelled AS (
        SELECT [CASE v WHEN e[1].sender THEN 'a' WHEN e[1].receiver THEN 'b' ELSE 'c' END
                FOR v IN [e[2].sender, e[2].receiver, e[3].sender, e[3].receiver]] AS letters
        FROM triples WHERE e[3].event_time <= e[1].event_time + INTERVAL 1 HOUR)
SELECT letters[1] || letters[2] AS second_arc, letters[3] || letters[4] AS third_arc,
       count(*) AS instances
FROM spelled GROUP BY ALL
"""

TRIANGLE_CLOSURE_DELAYS = f"""
WITH {EVENTS_CTES}, {graph_ctes("added")},
    timed AS (SELECT src, dst, min(event_time) AS t FROM added GROUP BY ALL),
    closings AS (
        SELECT list_sort([x.t, y.t, z.t]) AS times, times[3]::DATE AS close_date,
               (epoch_us(times[3]) - epoch_us(times[2])) / 1e6 AS delay
        FROM triangle
        JOIN timed x ON x.src = v1 AND x.dst = v2
        JOIN timed y ON y.src = v1 AND y.dst = v3
        JOIN timed z ON z.src = v2 AND z.dst = v3)
SELECT close_date, count(*) AS triangles,
       (sum(count(*)) OVER (ORDER BY close_date))::BIGINT AS triangles_so_far,
       median(delay) AS median_delay, max(delay) AS max_delay
FROM closings GROUP BY close_date
"""
