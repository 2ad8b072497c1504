"""Equivalent DuckDB SQL queries for the jobs in `structure`."""

from trefoil.plans.inputs_sql import NETWORK_CTES, SUPPORTS_CTE

_WEIGHTS_CTES = """
    weight AS (
        SELECT least(src, dst) AS u, greatest(src, dst) AS v, count(*) AS w
        FROM graph_edges WHERE src <> dst GROUP BY ALL),
    weighted AS (
        SELECT v1, v2, v3, x.w AS w12, y.w AS w13, z.w AS w23 FROM triangle
        JOIN weight x ON x.u = v1 AND x.v = v2
        JOIN weight y ON y.u = v1 AND y.v = v3
        JOIN weight z ON z.u = v2 AND z.v = v3)"""

LOCAL_CLUSTERING = f"WITH {NETWORK_CTES} SELECT vertex, degree, triangles, clustering FROM vertex_stats"

GLOBAL_CLUSTERING = f"""
WITH {NETWORK_CTES}
SELECT count(*) AS vertices, (SELECT count(*) FROM triangle) AS triangles,
       coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT AS wedges,
       sum(s.triangles) / nullif(wedges, 0) AS transitivity, avg(clustering) AS average_clustering
FROM vertex_stats s
"""

CLUSTERING_BY_DEGREE = f"""
WITH {NETWORK_CTES}
SELECT degree, count(*) AS vertices, count(*) FILTER (triangles = 0) AS triangle_free,
       avg(clustering) AS mean_clustering, median(clustering) AS median_clustering
FROM vertex_stats GROUP BY ALL
"""

WEIGHTED_CLUSTERING = f"""
WITH {NETWORK_CTES}, {_WEIGHTS_CTES}
SELECT vertex, count(w) AS degree, sum(w)::BIGINT AS strength,
       coalesce(sum(closed) / nullif(strength * (degree - 1), 0), 0) AS weighted_clustering
FROM (SELECT unnest([u, v]) AS vertex, w, 0 AS closed FROM weight UNION ALL
      SELECT unnest([v1, v2, v3]), NULL, unnest([w12 + w13, w12 + w23, w13 + w23]) FROM weighted)
GROUP BY vertex
"""

EDGE_SUPPORT = f"""
WITH {NETWORK_CTES}, {SUPPORTS_CTE}
SELECT src, dst, support,
       coalesce(support / nullif(x.degree + y.degree - 2 - support, 0), 0) AS overlap
FROM supported JOIN vertex_stats x ON x.vertex = src JOIN vertex_stats y ON y.vertex = dst
"""

EGO_NETWORK_SUMMARY = f"""
WITH {NETWORK_CTES}
SELECT x.vertex, x.degree + 1 AS members, x.degree + x.triangles AS inner_edges,
       (x.degree + sum(y.degree) - 2 * inner_edges)::BIGINT AS outer_edges,
       outer_edges / (2 * inner_edges + outer_edges) AS outer_share
FROM arc JOIN vertex_stats x USING (vertex) JOIN vertex_stats y ON y.vertex = neighbor
GROUP BY x.vertex, x.degree, x.triangles
"""

TRIANGLE_DEGREE_OUTLIERS = f"""
WITH {NETWORK_CTES},
    points AS (
        SELECT *, ln(degree) AS x, ln(1 + triangles) AS y FROM vertex_stats WHERE degree >= 2),
    line AS (
        SELECT if(count(DISTINCT degree) > 1, regr_slope(y, x), 0) AS slope,
               avg(y) - slope * avg(x) AS intercept
        FROM points)
SELECT vertex, degree, triangles, exp(intercept + slope * x) AS fitted,
       (1 + triangles) / fitted AS ratio
FROM points, line
"""

TRIAD_CENSUS = f"""
WITH {NETWORK_CTES}, {SUPPORTS_CTE},
    size AS (SELECT count(*)::HUGEINT AS n FROM vertex_stats),
    linked AS (
        SELECT coalesce(sum(n - x.degree - y.degree + support), 0) AS one,
               coalesce(sum(x.degree + y.degree - 2 - 2 * support), 0) // 2 AS two,
               coalesce(sum(support), 0) // 3 AS three
        FROM size, supported
        JOIN vertex_stats x ON x.vertex = src JOIN vertex_stats y ON y.vertex = dst)
SELECT unnest([0, 1, 2, 3]) AS linked_pairs,
       unnest([n * (n - 1) * (n - 2) // 6 - one - two - three, one, two, three])::DECIMAL(38, 0)
           AS triples
FROM size, linked
"""

DIRECTED_TRIANGLE_CENSUS = f"""
WITH {NETWORK_CTES},
    directed AS (SELECT DISTINCT src, dst FROM graph_edges WHERE src <> dst),
    one_way AS (FROM directed EXCEPT SELECT dst, src FROM directed),
    sides AS (
        SELECT *, unnest([v1, v2, v1, v3, v2, v3]) AS src, unnest([v2, v1, v3, v1, v3, v2]) AS dst
        FROM triangle),
    shapes AS (
        SELECT [count(o.src), count(DISTINCT o.src), count(DISTINCT o.dst)] AS shape, v1
        FROM sides LEFT JOIN one_way o USING (src, dst) GROUP BY v1, v2, v3),
    patterns(shape, pattern) AS (VALUES
        ([3, 3, 3], 'cycle'), ([3, 2, 2], 'transitive'), ([2, 1, 2], 'third_sends'),
        ([2, 2, 1], 'third_receives'), ([2, 2, 2], 'third_relays'), ([1, 1, 1], 'two_mutual'),
        ([0, 0, 0], 'all_mutual'))
SELECT pattern, count(v1) AS triangles FROM patterns LEFT JOIN shapes USING (shape) GROUP BY ALL
"""

TRIANGLES_BY_SEGMENT = f"""
WITH {NETWORK_CTES},
    labelled AS (
        SELECT list_sort(list(coalesce(segment, 'unknown'))) AS s
        FROM (SELECT *, unnest([v1, v2, v3]) AS vertex FROM triangle)
        LEFT JOIN vertex_profiles USING (vertex) GROUP BY v1, v2, v3)
SELECT s[1] AS segment1, s[2] AS segment2, s[3] AS segment3, count(*) AS triangles
FROM labelled GROUP BY ALL
"""

TRIANGLES_WITHOUT_HUBS = f"""
WITH {NETWORK_CTES},
    edge_top AS (
        SELECT max(degree) AS degree FROM (SELECT *, unnest([src, dst]) AS vertex FROM edge)
        JOIN vertex_stats USING (vertex) GROUP BY src, dst),
    triangle_top AS (
        SELECT max(degree) AS degree FROM (SELECT *, unnest([v1, v2, v3]) AS vertex FROM triangle)
        JOIN vertex_stats USING (vertex) GROUP BY v1, v2, v3)
SELECT degree_limit,
       (SELECT count(*) FROM vertex_stats WHERE degree > degree_limit) AS hubs,
       (SELECT count(*) FROM edge_top WHERE degree <= degree_limit) AS edges_without,
       (SELECT count(*) FROM triangle_top WHERE degree <= degree_limit) AS triangles_without,
       (SELECT count(*) FROM triangle_top WHERE degree > degree_limit) AS triangles_with
FROM (VALUES (10), (100), (1000), (10000), (100000)) limits(degree_limit)
"""

FOUR_CLIQUES_PER_VERTEX = f"""
WITH {NETWORK_CTES}
SELECT vertex, count(*) AS cliques
FROM (SELECT unnest([v1, v2, x.v3, y.v3]) AS vertex
      FROM triangle x JOIN triangle y USING (v1, v2) JOIN edge ON src = x.v3 AND dst = y.v3)
GROUP BY ALL
"""

HEAVIEST_TRIANGLES = f"""
WITH {NETWORK_CTES}, {_WEIGHTS_CTES}
SELECT row_number() OVER (ORDER BY min_weight DESC, total_weight DESC, v1, v2, v3)::INT AS place, *
FROM (SELECT v1, v2, v3, least(w12, w13, w23) AS min_weight, w12 + w13 + w23 AS total_weight
      FROM weighted)
QUALIFY place <= 100
"""

TOP_TRIANGLE_VERTICES = f"""
WITH {NETWORK_CTES}
SELECT segment,
       row_number() OVER (PARTITION BY segment ORDER BY triangles DESC, vertex)::INT AS place,
       vertex, triangles
FROM vertex_stats LEFT JOIN vertex_profiles USING (vertex) WHERE triangles > 0 QUALIFY place <= 20
"""

TRIANGLE_BACKBONE = f"""
WITH {NETWORK_CTES}, {SUPPORTS_CTE},
    ends AS (
        SELECT *, unnest([src, dst]) AS vertex, unnest([dst, src]) AS neighbor
        FROM supported WHERE support > 0)
SELECT src, dst, support, count(*)::INT AS picks
FROM (FROM ends QUALIFY row_number() OVER (PARTITION BY vertex ORDER BY support DESC, neighbor) < 4)
GROUP BY ALL
"""

TRIANGLE_PAGERANK = f"""
WITH RECURSIVE {NETWORK_CTES}, {SUPPORTS_CTE},
    moves AS (
        SELECT giver, taker, support / sum(support) OVER (PARTITION BY giver) AS chance
        FROM (SELECT support, unnest([src, dst]) AS giver, unnest([dst, src]) AS taker
              FROM supported WHERE support > 0)),
    walk(step, n, vertex, score) AS (
        SELECT 0, count(*) OVER (), vertex, 1 / count(*) OVER ()
        FROM vertex_stats WHERE triangles > 0
        UNION ALL
        SELECT step + 1, n, taker, 0.15::DOUBLE / n + 0.85::DOUBLE * sum(score * chance)
        FROM walk JOIN moves ON giver = vertex WHERE step < 10 GROUP BY step, n, taker)
SELECT vertex, score FROM walk WHERE step = 10
"""
