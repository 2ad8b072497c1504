"""Count temporal motifs: triples of events that form a triangle within a time window.

Triangles whose edges all have few events are handled by enumerating their triples. The number of
triples is cubic in the events per edge, so triangles with a high-activity edge are counted without
enumeration (Paranjape, Benson and Leskovec 2017). The edge with the most events is the base, and
the other two are the wings. Base events are only counted, using running sums shared by all
triangles on that base. A second running sum over the wing events then counts the triples for all
orderings at once.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from trefoil.operators.changes import added_links
from trefoil.operators.edges import ENDPOINTS
from trefoil.operators.graph import Graph
from trefoil.runtime.aggregates import aggregate, union_by_name, sum_by
from trefoil.runtime.joins import many_to_many_join, skew_join
from trefoil.runtime.ordering import with_running_sums
from trefoil.runtime.staging import Staged, stage

# Rows are ordered by time, then `tie`, then event id. Events have tie 0; a marker with tie -1
# or 1 sorts before or after all events with the same timestamp.
_EVENT_ORDER = ("moment", "tie", "event_id")
_TRIANGLE_KEY = ("a", "b", "c")


def temporal_triangle_motifs(
    events: DataFrame, window: timedelta = timedelta(hours=1), quiet_events: int = 32
) -> DataFrame:
    """Count the triples of add events that form a triangle within `window`, per motif.

    Returns `(second_arc, third_arc, instances)`. The first event goes from a to b and the third
    vertex is c; the later two events are labelled by sender and receiver, such as 'ca'. Edges with
    more than `quiet_events` events use running sums; this threshold never changes the result.
    """
    interval_sql = f"INTERVAL {window // timedelta(microseconds=1)} MICROSECONDS"
    directed_events = added_links(
        events.selectExpr("*", "src AS sender", "dst AS receiver")
    )
    add_events = stage(
        directed_events.select(
            *ENDPOINTS, "sender", "receiver", "event_time", "event_id"
        ).distinct()
    )
    high_activity_edges = stage(
        add_events.frame.groupBy(*ENDPOINTS).count().where(f"count > {quiet_events}")
    )
    orderings = _count_orderings_by_enumeration(
        skew_join(add_events.frame, high_activity_edges, ENDPOINTS, "left_anti"),
        interval_sql,
    )
    if high_activity_edges.rows:
        wing_edges = stage(
            _find_wing_edges(add_events.frame, interval_sql, quiet_events)
        )
        orderings = orderings.unionByName(
            _count_orderings_by_running_sums(
                _with_base_counts(wing_edges, add_events, interval_sql), interval_sql
            )
        )
    # Relabel the vertices so that the first event always goes from a to b.
    relabel_args = "concat(first, translate('abc', first, '')), 'abc'"
    motifs = orderings.selectExpr(
        f"translate(second, {relabel_args}) AS second_arc",
        f"translate(third, {relabel_args}) AS third_arc",
        "instances",
    )
    return sum_by(["second_arc", "third_arc"], motifs).where("instances > 0")


def _count_orderings_by_enumeration(
    low_activity_events: DataFrame, interval_sql: str
) -> DataFrame:
    """Enumerate triples and return `(first, second, third, instances)`, with arcs in time order."""
    history_sql = "collect_list(struct(event_time, event_id, sender))"
    triples = (
        Graph.from_edges(low_activity_events, value=history_sql)
        .triangles()
        .selectExpr("*", "explode(low_mid) AS x")
        .selectExpr("*", "explode(low_high) AS y")
        .where(
            f"y.event_time BETWEEN x.event_time - {interval_sql} AND x.event_time + {interval_sql}"
        )
        .selectExpr("*", "explode(mid_high) AS z")
        .where(
            "greatest(x.event_time, y.event_time, z.event_time)"
            f" <= least(x.event_time, y.event_time, z.event_time) + {interval_sql}"
        )
    )
    arc_sequences = triples.selectExpr("""sort_array(array(
            struct(x.event_time, x.event_id, if(x.sender = low, 'ab', 'ba') AS arc),
            struct(y.event_time, y.event_id, if(y.sender = low, 'ac', 'ca') AS arc),
            struct(z.event_time, z.event_id, if(z.sender = mid, 'bc', 'cb') AS arc)
        )).arc AS arcs""")
    counts = aggregate(arc_sequences, ["arcs"], instances="count(*)")
    return counts.selectExpr(
        "arcs[0] AS first", "arcs[1] AS second", "arcs[2] AS third", "instances"
    )


def _find_wing_edges(
    add_events: DataFrame, interval_sql: str, quiet_events: int
) -> DataFrame:
    """Return the wing edges `(src, dst)` of high-activity triangles, once per base direction.

    Triangles are pruned if their edges' time ranges are too far apart to contain a triple.
    """
    activity_sql = (
        "struct(count(*) AS events, min(event_time) AS since, max(event_time) AS until)"
    )
    max_events_sql = "greatest(low_mid.events, low_high.events, mid_high.events)"
    base_first_sql = f"""CASE {max_events_sql}
        WHEN mid_high.events THEN array(mid, high, low)
        WHEN low_high.events THEN array(low, high, mid)
        ELSE array(low, mid, high)
    END AS corners"""
    return (
        Graph.from_edges(add_events, value=activity_sql)
        .triangles()
        .where(f"{max_events_sql} > {quiet_events}")
        .where(
            "greatest(low_mid.since, low_high.since, mid_high.since)"
            f" <= least(low_mid.until, low_high.until, mid_high.until) + {interval_sql}"
        )
        .selectExpr(base_first_sql, "explode(array(0, 1)) AS turn")
        .selectExpr("corners[turn] AS a", "corners[1 - turn] AS b", "corners[2] AS c")
        .selectExpr("*", "explode(array(a, b)) AS corner")
        .selectExpr(
            *_TRIANGLE_KEY, "least(corner, c) AS src", "greatest(corner, c) AS dst"
        )
    )


def _with_base_counts(
    wing_edges: Staged, add_events: Staged, interval_sql: str
) -> DataFrame:
    """Return each wing event with its `arc` and three running counts of events from a to b.

    `too_old` counts those more than one window before it, `earlier` all those before it, and
    `in_reach` those no later than one window after it.
    """
    event_cols = [*_TRIANGLE_KEY, "arc", "event_time", "event_id"]
    arc_sql = "decode(sender, a, 'a', b, 'b', 'c') || decode(receiver, a, 'a', b, 'b', 'c') AS arc"
    markers = (
        many_to_many_join(wing_edges, add_events, ENDPOINTS)
        .selectExpr("*", arc_sql, "explode(array(-1, 0, 1)) AS tie")
        .selectExpr(*event_cols, "tie", f"event_time + tie * {interval_sql} AS moment")
    )
    directed_events = add_events.frame.selectExpr(
        "sender AS a", "receiver AS b", "event_time AS moment", "0 AS tie", "event_id"
    )
    base_events = skew_join(
        directed_events, stage(wing_edges.frame.select("a", "b").distinct()), ["a", "b"]
    )
    running_counts = with_running_sums(
        union_by_name(markers, base_events),
        ["a", "b"],
        _EVENT_ORDER,
        seen="int(c IS NULL)",
    )
    return aggregate(
        running_counts.where("c IS NOT NULL"),
        event_cols,
        too_old="min(seen)",
        earlier="max(if(tie = 0, seen, NULL))",
        in_reach="max(seen)",
    )


def _count_orderings_by_running_sums(
    wing_events: DataFrame, interval_sql: str
) -> DataFrame:
    """Return triple counts `(first, second, third, instances)`, with arcs in time order.

    A wing event is added to its arc's running sums and subtracted one window later. Each event
    on the other wing reads those sums, which cover all of its predecessors within the window.
    """
    deltas = wing_events.selectExpr(
        "*",
        f"""stack(4,
            arc, event_time, 0, 1,
            arc, event_time + {interval_sql}, 1, -1,
            translate(arc, 'ab', 'ba'), event_time, 0, 0,
            reverse(translate(arc, 'ab', 'ba')), event_time, 0, 0
        ) AS (prior_arc, moment, tie, sign)""",
    )
    running_sums = with_running_sums(
        deltas,
        [*_TRIANGLE_KEY, "prior_arc"],
        _EVENT_ORDER,
        priors="sign",
        prior_earlier="sign * earlier",
        prior_in_reach="sign * in_reach",
    )
    totals = aggregate(
        running_sums.where("sign = 0"),
        ["prior_arc", "arc"],
        base_first="sum(prior_earlier - priors * too_old)",
        base_second="sum(priors * earlier - prior_earlier)",
        base_third="sum(prior_in_reach - priors * earlier)",
    )
    return totals.selectExpr("""stack(3,
            'ab', prior_arc, arc, base_first,
            prior_arc, 'ab', arc, base_second,
            prior_arc, arc, 'ab', base_third
        ) AS (first, second, third, instances)""")
