"""Triangle counts over time.

Triangles are enumerated once, not once per day. Each edge stores the days on which it is added
and removed, and a triangle exists while all three of its edges do. The final window functions
are unpartitioned, but process only one row per calendar day.
"""

from pyspark.sql import DataFrame

from trefoil.arguments import require_positive
from trefoil.functions.measures import sort_three
from trefoil.operators.changes import (
    added_links,
    latest_edge_events,
    filter_usable_events,
)
from trefoil.operators.edges import ENDPOINTS, simple_edges
from trefoil.operators.graph import SIDES, Graph
from trefoil.runtime.aggregates import aggregate, sum_by
from trefoil.runtime.ordering import flag_median_rows
from trefoil.runtime.staging import materialize

# Days are counted from 1970-01-01; the min and max are sentinels outside the valid date range.
_DAY_EXPR = "unix_date(date(event_time)) AS day"
_MIN_DAY = -(2**31 - 1)
_MAX_DAY = 2**31 - 1


def compute_daily_snapshots(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return end-of-day counts `(event_date, edges, triangles)` for each day with an event."""
    daily_states = latest_edge_events(events.selectExpr("*", _DAY_EXPR), ["day"])
    histories = aggregate(
        daily_states, ENDPOINTS, days="sort_array(collect_list(struct(day, present)))"
    )
    edge_histories = (
        simple_edges(edges)
        .selectExpr("*", "true AS original")
        .join(histories, list(ENDPOINTS), "full")
    )
    initial_state_sql = f"if(original, array({_MIN_DAY}), array())"
    previous_state_sql = "coalesce(get(days, i - 1).present, original, false)"
    transitions_sql = f"filter(days, (d, i) -> d.present != {previous_state_sql})"
    timelines = edge_histories.selectExpr(
        *ENDPOINTS,
        f"concat({initial_state_sql}, coalesce({transitions_sql}.day, array())) AS value",
    )
    return _compute_daily_counts(timelines, filter_usable_events(events), "event_date")


def compute_sliding_window_counts(events: DataFrame, days: int = 7) -> DataFrame:
    """Return `(end_date, edges, triangles)` for edges added in each trailing `days`-day window."""
    require_positive(days=days)
    add_events = added_links(events)
    edge_days = aggregate(
        add_events.selectExpr(*ENDPOINTS, _DAY_EXPR),
        ENDPOINTS,
        seen="sort_array(collect_set(day))",
    )
    first_seen_sql = (
        f"filter(seen, (d, i) -> coalesce(d - get(seen, i - 1) > {days}, true))"
    )
    last_seen_sql = (
        f"filter(seen, (d, i) -> coalesce(get(seen, i + 1) - d > {days}, true))"
    )
    transitions_sql = f"sort_array(concat({first_seen_sql}, transform({last_seen_sql}, d -> d + {days})))"
    return _compute_daily_counts(
        edge_days.selectExpr(*ENDPOINTS, f"{transitions_sql} AS value"),
        add_events,
        "end_date",
    )


def compute_closure_delays(events: DataFrame) -> DataFrame:
    """Return daily triangle closure counts and delays (seconds from second edge to third)."""
    triangles = Graph.from_edges(
        added_links(events), value="min(event_time)"
    ).triangles()
    _, opened_at, closed_at = sort_three(*SIDES)
    closures = triangles.select(
        closed_at.cast("date").alias("close_date"),
        (closed_at - opened_at).cast("decimal(18, 6)").cast("double").alias("delay"),
    )
    delay_counts = aggregate(closures, ["close_date", "delay"], alike="count(*)")
    daily_stats = aggregate(
        flag_median_rows(delay_counts, ["close_date"], "delay", "alike"),
        ["close_date"],
        triangles="sum(alike)",
        median_delay="avg(if(middle, delay, NULL))",
        max_delay="max(delay)",
    )
    running_total_sql = "sum(triangles) OVER (ORDER BY close_date) AS triangles_so_far"
    return daily_stats.selectExpr(
        "close_date", "triangles", running_total_sql, "median_delay", "max_delay"
    )


def _compute_daily_counts(
    timelines: DataFrame, events: DataFrame, date_column: str
) -> DataFrame:
    """Count the active edges and triangles on each day in `events`.

    Each edge's `value` alternates between the start and end days of its active intervals.
    """
    graph = Graph.from_simple_edges(materialize(timelines), "value")
    daily_deltas = sum_by(
        ["day"],
        _steps(graph.edges().select("value"), "edges"),
        _steps(graph.triangles().select(*SIDES), "triangles"),
        events.selectExpr(_DAY_EXPR, "1 AS events"),
    )
    running_totals = daily_deltas.selectExpr(
        "day",
        "events",
        "sum(edges) OVER (ORDER BY day) AS edges",
        "sum(triangles) OVER (ORDER BY day) AS triangles",
    )
    event_day_totals = running_totals.where("events > 0")
    return event_day_totals.selectExpr(
        f"date_from_unix_date(day) AS {date_column}", "edges", "triangles"
    )


def _steps(timelines: DataFrame, delta_column: str) -> DataFrame:
    """Emit +1 at the start and -1 at the end of each interval where a row's timelines overlap."""
    intervals = timelines.selectExpr(
        "*", f"{_MIN_DAY} AS since", f"{_MAX_DAY} AS until"
    )
    for timeline_column in timelines.columns:
        intervals = (
            intervals.selectExpr("*", f"posexplode({timeline_column}) AS (place, flip)")
            .where("place % 2 = 0")
            .selectExpr(
                *timelines.columns,
                "greatest(since, flip) AS since",
                f"least(until, get({timeline_column}, place + 1)) AS until",
            )
            .where("since < until")
        )
    boundaries = intervals.selectExpr("posexplode(array(since, until)) AS (place, day)")
    return boundaries.selectExpr("day", f"if(place = 0, 1, -1) AS {delta_column}")
