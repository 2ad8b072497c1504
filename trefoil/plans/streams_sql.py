"""DuckDB reference queries for the final output of the `streams` jobs without random sampling."""

from trefoil.plans.inputs_sql import (
    EVENTS_CTES,
    PARSED_LINES_CTES,
    final_edge_cte,
    graph_ctes,
    same_color_sql,
)

_LIVE_GRAPH_CTES = f"{EVENTS_CTES}, {final_edge_cte('(FROM usable LIMIT 0)')}, {graph_ctes('final_edge')}"

STREAM_EDGE_FILES = f"""
WITH {PARSED_LINES_CTES}
SELECT dataset, count(DISTINCT file_name) AS files, count(src) AS good_lines,
       count(problem) AS bad_lines,
       count(DISTINCT (least(src, dst), greatest(src, dst))) FILTER (src <> dst) AS edges
FROM parsed GROUP BY ALL
"""

STREAM_DISTINCT_EDGES = f"""
WITH {EVENTS_CTES}
SELECT src, dst, min(event_time) AS first_added, max(event_time) AS last_added, count(*) AS adds
FROM added GROUP BY ALL
"""

STREAM_CLOSED_TRIANGLES = (
    f"WITH {EVENTS_CTES}, {graph_ctes('added')} SELECT v1, v2, v3 FROM triangle"
)

STREAM_DAILY_TRIANGLES = f"""
WITH {EVENTS_CTES},
    judged AS (SELECT *, received_at > event_time + INTERVAL 24 HOURS AS late FROM added),
    {graph_ctes("(FROM judged WHERE NOT late)", "event_date")}
SELECT event_date, count(*) FILTER (NOT late) AS on_time_events,
       count(*) FILTER (late) AS late_events,
       (SELECT count(*) FROM edge e WHERE e.event_date = j.event_date) AS edges,
       (SELECT count(*) FROM triangle t WHERE t.event_date = j.event_date) AS triangles
FROM judged j GROUP BY event_date
"""

STREAM_LIVE_VERTEX_TRIANGLES = f"""
WITH {_LIVE_GRAPH_CTES} SELECT vertex, degree, triangles FROM vertex_stats
"""

STREAM_TRIANGLE_ESTIMATE = f"""
WITH {_LIVE_GRAPH_CTES}
SELECT *, median(estimate) OVER () AS median_estimate
FROM (SELECT trial, (SELECT count(*) FROM edge WHERE {same_color_sql(4, "src", "dst")}) AS kept_edges,
             (SELECT 16 * count(*) FROM triangle WHERE {same_color_sql(4)}) AS estimate
      FROM trial_colorings)
"""
