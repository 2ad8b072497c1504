"""SQL fragments shared by the DuckDB reference queries."""


def color(vertex: str, a: str = "1237", b: str = "4099", colors: int | str = 4) -> str:
    return f"(((({a}::HUGEINT * {vertex} + {b}) % 8191 + 8191) % 8191) % {colors})::INT"


def same_color_sql(colors: int | str, *vertices: str) -> str:
    """Build a same-colour predicate for `vertices` (default v1, v2, v3) using the row's a and b."""
    first, *others = (
        color(vertex, "a", "b", colors) for vertex in vertices or ("v1", "v2", "v3")
    )
    return " AND ".join(f"{first} = {other}" for other in others)


def graph_ctes(source: str, *group_keys: str, name: str = "") -> str:
    """Build `edge`, `arc`, `triangle` and `vertex_stats` CTEs from raw edges, prefixed by `name`."""
    keys_sql = "".join(f"{key}, " for key in group_keys)
    join_conditions = {
        alias: "".join(
            f" AND {alias}.{key} IS NOT DISTINCT FROM x.{key}" for key in group_keys
        )
        for alias in "yz"
    }
    return f"""
    {name}edge AS (
        SELECT DISTINCT {keys_sql}least(src, dst) AS src, greatest(src, dst) AS dst
        FROM {source} WHERE src <> dst),
    {name}arc AS (
        SELECT {keys_sql}src AS vertex, dst AS neighbor FROM {name}edge
        UNION ALL SELECT {keys_sql}dst, src FROM {name}edge),
    {name}triangle AS (
        SELECT {"".join(f"x.{key}, " for key in group_keys)}x.src AS v1, x.dst AS v2, y.dst AS v3
        FROM {name}edge x
        JOIN {name}edge y ON y.src = x.dst{join_conditions["y"]}
        JOIN {name}edge z ON z.src = x.src AND z.dst = y.dst{join_conditions["z"]}),
    {name}vertex_stats AS (
        SELECT {keys_sql}vertex, sum(d)::BIGINT AS degree, sum(t)::BIGINT AS triangles,
               coalesce(2 * triangles / nullif(degree * (degree - 1), 0), 0) AS clustering
        FROM (SELECT {keys_sql}vertex, 1 AS d, 0 AS t FROM {name}arc
              UNION ALL SELECT {keys_sql}unnest([v1, v2, v3]), 0, 1 FROM {name}triangle)
        GROUP BY {keys_sql}vertex)"""


def final_edge_cte(initial_edges: str) -> str:
    """Build the `final_edge` CTE, which applies all `usable` events to `initial_edges`."""
    return f"""
    final_edge AS (
        SELECT src, dst, event_time AS changed_at
        FROM (SELECT src, dst, event_time, event_id, op FROM usable
              UNION ALL SELECT src, dst, NULL, NULL, 'add' FROM {initial_edges})
        QUALIFY op = 'add' AND 1 = row_number() OVER (
            PARTITION BY src, dst ORDER BY event_time DESC NULLS LAST, event_id DESC))"""


NETWORK_CTES = graph_ctes("graph_edges")

COMPLETE_ROWS_CTE = (
    "complete AS (FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"
)

SUPPORTS_CTE = """
    supported AS (
        SELECT src, dst, count(*) - 1 AS support
        FROM (FROM edge UNION ALL SELECT unnest([v1, v1, v2]), unnest([v2, v3, v3]) FROM triangle)
        GROUP BY ALL)"""

EVENTS_CTES = """
    usable AS (
        SELECT DISTINCT event_id, event_time, received_at, op, event_time::DATE AS event_date,
               e.src AS sender, e.dst AS receiver,
               least(e.src, e.dst) AS src, greatest(e.src, e.dst) AS dst
        FROM edge_events e
        WHERE op IN ('add', 'remove') AND event_time IS NOT NULL AND e.src <> e.dst),
    added AS (FROM usable WHERE op = 'add')"""

_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]*"
_EDGE_LINE_PATTERN = f"{_WHITESPACE_PATTERN}([+-]?[0-9]+){_WHITESPACE_PATTERN},{_WHITESPACE_PATTERN}([+-]?[0-9]+){_WHITESPACE_PATTERN}"

PARSED_LINES_CTES = f"""
    fields AS (
        SELECT *, TRY_CAST(regexp_extract(line, '{_EDGE_LINE_PATTERN}', 1) AS BIGINT) AS one,
                  TRY_CAST(regexp_extract(line, '{_EDGE_LINE_PATTERN}', 2) AS BIGINT) AS other
        FROM edge_lines),
    parsed AS (
        SELECT dataset, file_name, line_no,
               CASE WHEN regexp_full_match(line, '{_WHITESPACE_PATTERN}') THEN 'blank'
                    WHEN len(string_split(line, ',')) <> 2 THEN 'field_count'
                    WHEN NOT regexp_full_match(line, '{_EDGE_LINE_PATTERN}') THEN 'not_integer'
                    WHEN one IS NULL OR other IS NULL THEN 'out_of_range' END AS problem,
               if(problem IS NULL, one, NULL) AS src, if(problem IS NULL, other, NULL) AS dst
        FROM fields)"""
