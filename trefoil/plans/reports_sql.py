"""DuckDB reference queries for the jobs in `reports`."""

from trefoil.functions.coloring import draw_colorings
from trefoil.plans.inputs import COLORS, SEED
from trefoil.plans.inputs_sql import (
    NETWORK_CTES,
    PARSED_LINES_CTES,
    graph_ctes,
    same_color_sql,
)

_STATUS_AND_SIZE_EXPRS = "if(count(problem) = 0, 'ok', 'malformed') AS status, if(status = 'ok', count(*), NULL)"
_DATASETS_CTES = f"""{PARSED_LINES_CTES}, {graph_ctes("parsed", "dataset")},
    sizes AS (SELECT dataset, {_STATUS_AND_SIZE_EXPRS} AS edges FROM parsed GROUP BY dataset)"""

APPROX_TRIANGLE_REPORT = f"""
WITH {_DATASETS_CTES},
    estimates AS (
        SELECT s.dataset, trial, 16 * count(*) FILTER ({same_color_sql(4)}) AS estimate
        FROM trial_colorings, sizes s LEFT JOIN triangle USING (dataset) GROUP BY ALL)
SELECT dataset, status, edges, 4 AS colors, count(*)::INT AS repetitions,
       if(status = 'ok', median(estimate), NULL) AS triangles
FROM sizes JOIN estimates USING (dataset) GROUP BY dataset, status, edges
"""

EXACT_TRIANGLE_REPORT = f"""
WITH {_DATASETS_CTES}
SELECT dataset, status, edges, 4 AS colors, 3 AS repetitions,
       if(status = 'ok', count(v1), NULL) AS triangles
FROM sizes LEFT JOIN triangle USING (dataset) GROUP BY dataset, status, edges
"""

SINGLE_FILE_EXACT_REPORT = f"""
WITH {PARSED_LINES_CTES}, {graph_ctes("parsed", "dataset", "file_name")},
    sizes AS (SELECT dataset, file_name, {_STATUS_AND_SIZE_EXPRS} AS edges FROM parsed GROUP BY dataset, file_name)
SELECT dataset, file_name, status, edges, if(status = 'ok', count(v1), NULL) AS triangles
FROM sizes LEFT JOIN triangle USING (dataset, file_name) GROUP BY dataset, file_name, status, edges
"""

RUN_REQUESTED_REPORTS = f"""
WITH {_DATASETS_CTES},
    draws AS (SELECT *, row_number() OVER (ORDER BY trial) AS place FROM trial_colorings),
    judged AS (
        SELECT r.*, edges, CASE
            WHEN coalesce(colors, 0) < 1 OR (colors > 8191 AND mode_flag = 0) THEN 'bad_colors'
            WHEN coalesce(repetitions, 0) NOT BETWEEN 1 AND (SELECT count(*) FROM draws)
                THEN 'bad_repetitions'
            WHEN coalesce(mode_flag, 2) NOT IN (0, 1) THEN 'bad_mode'
            ELSE coalesce(sizes.status, 'no_dataset') END AS status
        FROM run_requests r LEFT JOIN sizes USING (dataset)),
    runs AS (
        SELECT request_id, trial, coalesce(sum(CASE
            WHEN v1 IS NULL THEN 0
            WHEN mode_flag = 1 THEN 1
            WHEN {same_color_sql("colors")} THEN colors * colors END), 0)::BIGINT AS answer
        FROM judged JOIN draws ON place <= repetitions LEFT JOIN triangle USING (dataset)
        WHERE status = 'ok' GROUP BY ALL)
SELECT request_id, status, if(status = 'ok', edges, NULL) AS edges, median(answer) AS triangles
FROM judged LEFT JOIN runs USING (request_id) GROUP BY ALL
"""

_SEEDED_COLORING_VALUES = ", ".join(
    f"({c.trial}, {c.a}, {c.b})" for c in draw_colorings(COLORS, 3, SEED)
)

TRIANGLE_REPORT = f"""
WITH {NETWORK_CTES},
    draws(trial, a, b) AS (VALUES {_SEEDED_COLORING_VALUES})
SELECT 'graph_edges' AS dataset, 'approximate' AS method,
       (SELECT count(*) FROM graph_edges) AS edges, 4 AS colors, 3 AS repetitions,
       median((SELECT 16 * count(*) FROM triangle WHERE {same_color_sql(4)})) AS triangles
FROM draws
"""
