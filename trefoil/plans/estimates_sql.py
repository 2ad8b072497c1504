"""DuckDB reference queries for the jobs in `estimates` that use fixed colourings."""

from trefoil.plans.inputs_sql import (
    NETWORK_CTES,
    PARSED_LINES_CTES,
    SUPPORTS_CTE,
    graph_ctes,
    same_color_sql,
)


def _estimate(colors: int | str) -> str:
    return f"{colors} * {colors} * (SELECT count(*) FROM triangle WHERE {same_color_sql(colors)})"


APPROX_TRIANGLE_COUNT = f"""
WITH {NETWORK_CTES} SELECT {_estimate(4)} AS triangles FROM (VALUES (1237, 4099)) draw(a, b)
"""

TRIANGLE_TRIALS = f"WITH {NETWORK_CTES} SELECT trial, {_estimate(4)} AS triangles FROM trial_colorings"

SUMMARIZE_TRIALS = f"SELECT median(triangles) AS triangles FROM ({TRIANGLE_TRIALS})"

RESUMABLE_TRIANGLE_TRIALS = f"""
WITH {NETWORK_CTES}
SELECT trial, (SELECT count(*) FROM edge WHERE {same_color_sql(4, "src", "dst")}) AS kept_edges,
       {_estimate(4)} AS triangles
FROM trial_colorings
"""

TRIALS_UNTIL_STABLE = f"""
WITH {NETWORK_CTES},
    history AS (
        SELECT trial, estimate, median(estimate) OVER so_far AS running_median,
               count(*) OVER so_far >= 3
               AND stddev_samp(estimate) OVER so_far / sqrt(count(*) OVER so_far)
                   <= 0.02 * avg(estimate) OVER so_far AS stable
        FROM (SELECT trial, {_estimate(8)} AS estimate FROM trial_colorings)
        WINDOW so_far AS (ORDER BY trial))
FROM history QUALIFY trial <= coalesce(min(if(stable, trial, NULL)) OVER (), trial)
"""

ESTIMATE_ACCURACY_BY_COLORS = f"""
WITH {NETWORK_CTES},
    runs AS (
        SELECT colors, {_estimate("colors")} AS estimate,
               (SELECT count(*) FROM triangle) AS triangles
        FROM trial_colorings, (VALUES (2), (4), (8), (16)) choices(colors))
SELECT colors, min(estimate) AS min_estimate, median(estimate) AS median_estimate,
       max(estimate) AS max_estimate, triangles,
       (median_estimate - triangles) / nullif(triangles, 0) AS relative_error
FROM runs GROUP BY colors, triangles
"""

COLOR_ERROR_FORECAST = f"""
WITH {NETWORK_CTES}, {SUPPORTS_CTE},
    totals AS (
        SELECT count(*) AS m, (SELECT count(*) FROM triangle) AS t,
               coalesce(sum(support * (support - 1) / 2), 0) AS k
        FROM supported)
SELECT colors, m / colors AS expected_edges,
       sqrt(t * (colors * colors - 1) + 2 * k * (colors - 1)) AS standard_error,
       standard_error / nullif(t, 0) AS relative_error
FROM totals, (VALUES (2), (4), (8), (16), (32), (64)) choices(colors)
"""

COLORING_BIAS_AUDIT = f"""
WITH {PARSED_LINES_CTES}, {graph_ctes("parsed", "dataset")},
    gaps AS (SELECT *, v2::HUGEINT - v1 AS gap1, v3::HUGEINT - v2 AS gap2 FROM triangle),
    runs AS (
        SELECT dataset, trial, count(v1) AS triangles,
               count(*) FILTER (0 IN (gap1 % 8191, gap2 % 8191, (gap1 + gap2) % 8191)) AS congruent,
               count(*) FILTER (gap1 = gap2) AS evenly_spaced,
               16 * count(*) FILTER ({same_color_sql(4)}) AS estimate
        FROM trial_colorings, (SELECT DISTINCT dataset FROM parsed) LEFT JOIN gaps USING (dataset)
        GROUP BY ALL)
SELECT dataset, triangles, congruent AS congruent_triangles,
       evenly_spaced AS evenly_spaced_triangles, avg(estimate) AS mean_estimate,
       median(estimate) AS median_estimate, median_estimate / nullif(triangles, 0) AS ratio
FROM runs GROUP BY dataset, triangles, congruent, evenly_spaced
"""

ESTIMATE_TRIANGLES_PER_VERTEX = f"""
WITH {NETWORK_CTES},
    hits AS (
        SELECT trial, unnest([v1, v2, v3]) AS vertex FROM triangle, trial_colorings
        WHERE {same_color_sql(4)})
SELECT vertex, 16 * count(trial) / (SELECT count(*) FROM trial_colorings) AS estimate,
       count(DISTINCT trial)::INT AS trials_hit
FROM vertex_stats LEFT JOIN hits USING (vertex) GROUP BY vertex
"""

ESTIMATE_TRIANGLES_PER_GROUP = f"""
WITH {graph_ctes("subgraph_edges", "graph_id")},
    graphs AS (
        SELECT DISTINCT graph_id FROM subgraph_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
    runs AS (
        SELECT graph_id, trial, 4 * count(*) FILTER ({same_color_sql(2)}) AS estimate
        FROM (FROM triangle UNION ALL BY NAME FROM graphs), trial_colorings GROUP BY ALL)
SELECT graph_id, min(estimate) AS min_estimate, median(estimate) AS median_estimate,
       max(estimate) AS max_estimate
FROM runs GROUP BY ALL
"""
