"""Small edge-case tables for tests. All data, including the malformed lines, is synthetic."""

import random
from datetime import datetime, timedelta
from itertools import combinations

import pyarrow.parquet as pq

from tests.support import arrow_table
from trefoil.sources.tables import SCHEMAS

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
HUBS = [0, LARGEST]
VERTICES = [
    SMALLEST,
    SMALLEST + 1,
    -8191,
    8191,
    16382,
    2**53 + 1,
    *range(-20, 0),
    *range(1, 25),
]

MALFORMED_LINES = {
    "": "blank",
    " \t\r": "blank",
    "7": "field_count",
    "1,2,3": "field_count",
    "1;2": "field_count",
    "src,dst": "not_integer",
    "1,": "not_integer",
    '"1","2"': "not_integer",
    "1_0,2": "not_integer",
    "1.0,2": "not_integer",
    "+-1,2": "not_integer",
    "1,\N{FULLWIDTH DIGIT TWO}": "not_integer",
    "1,\N{NO-BREAK SPACE}2": "not_integer",
    "1,2\N{LINE SEPARATOR}": "not_integer",
    "\N{BYTE ORDER MARK}1,2": "not_integer",
    f"{LARGEST + 1},x": "not_integer",
    f"{LARGEST + 1},1": "out_of_range",
    f"1,{SMALLEST - 1}": "out_of_range",
}


def make_edge_case_edges(seed=1):
    """Generate two hubs, cliques, a path and an isolated triangle, plus duplicates, self-loops and nulls."""
    rng = random.Random(seed)
    edges = [(hub, vertex) for hub in HUBS for vertex in rng.sample(VERTICES, 36)] * 2
    edges += [tuple(HUBS)] * 30
    for size in (7, 6, 5, 5):
        edges += combinations(rng.sample(VERTICES, size), 2)
    edges += [tuple(rng.sample(VERTICES, 2)) for _ in range(40)]
    edges += [(vertex, vertex + 1) for vertex in range(24, 34)]
    edges += [(100, 101), (101, 102), (102, 100)]
    edges += [(dst, src) for src, dst in rng.sample(edges, 90)]
    return edges + [(5, 5), (777, 777), (None, 3), (888, None), (None, None)]


def make_edge_case_events(seed=2, crowd=9):
    """Generate event bursts across a DST change, with timestamp ties and late, duplicate and invalid rows."""
    rng = random.Random(seed)
    vertex_ids = [*HUBS, *VERTICES[:crowd], None]
    events = []
    for event_id in rng.sample(range(10_000), 400):
        offset = timedelta(
            days=rng.choice((-1, 0, 0, 1, 7, 8, 20)), minutes=30 * rng.randrange(9)
        )
        occurred_at = (
            datetime(2025, 3, 9)
            + offset
            + timedelta(microseconds=rng.choice((0, 0, 1)))
        )
        received_at = occurred_at + timedelta(
            hours=rng.choice((-1, 0, 0, 0, 24, 24.5, 300))
        )
        op = rng.choice(["add"] * 8 + ["remove"] * 4 + ["ADD", "remove ", None])
        event_time = occurred_at if rng.random() > 0.03 else None
        events.append(
            (
                event_id,
                event_time,
                received_at,
                op,
                rng.choice(vertex_ids),
                rng.choice(vertex_ids),
            )
        )
    return events + rng.sample(events, 30)


def build():
    """Return rows for every input table, keyed by table name."""
    rng = random.Random(3)
    vertex_ids = [*HUBS, *VERTICES, 999, None]
    hot_keys = [*vertex_ids[:4], None]
    segments = ("a", "A", "a ", "", "é", "unknown", None)
    flags = (True, False, None)
    graph_ids = (1, -2, None)
    return {
        "graph_edges": make_edge_case_edges(),
        "edge_events": make_edge_case_events(),
        "edge_lines": _make_raw_lines(rng),
        "subgraph_edges": [
            *(
                (rng.choice(graph_ids), rng.randrange(9), rng.randrange(9))
                for _ in range(130)
            ),
            *((None, 0, leaf) for leaf in range(1, 80)),
            (7, 1, 1),
            (8, None, 1),
        ],
        "subgraph_labels": [
            (1, "mesh", False),
            (-2, None, False),
            (99, "thread", True),
        ],
        "vertex_profiles": [
            (v, rng.choice(segments), rng.choice(flags), v % 3 == 0)
            for v in vertex_ids[1:-1]
        ],
        "group_members": [
            *((0, vertex) for vertex in vertex_ids),
            *((group, hub) for group in range(12) for hub in HUBS),
            *(
                (rng.choice((*range(8), None)), rng.choice(vertex_ids))
                for _ in range(120)
            ),
            (50, None),
        ],
        "candidate_pairs": [
            (
                pair_id,
                rng.choice(hot_keys),
                rng.choice(vertex_ids),
                rng.choice(flags),
                pair_id < 20,
            )
            for pair_id in range(120)
        ],
        "trial_colorings": [
            (9, 8190, 8190),
            (-2, 1, 0),
            (4, 5501, 17),
            (2**40, 3079, 7001),
        ],
        "run_requests": [
            (request_id, *arguments)
            for request_id, arguments in enumerate(
                (colors, repetitions, mode, dataset)
                for colors in (None, 0, 1, 2, 8191, 9000)
                for repetitions in (None, 0, 2, 3, 5)
                for mode in (None, 0, 1, 2)
                for dataset in ("a/b=c %é+", "007", "7", "broken", "", None)
            )
        ],
        "lineitem": [
            (rng.randrange(25), rng.choice([*range(20), None])) for _ in range(90)
        ],
    }


def write(folder, tables):
    """Write the tables as Parquet and return the folder path. Missing tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _make_raw_lines(rng):
    line_formats = ("{},{}", " {} ,\t{}\r", "{:+},{:+025}", "\f{}\v,{}")
    valid_lines = [
        rng.choice(line_formats).format(*edge)
        for edge in make_edge_case_edges()
        if None not in edge
    ]
    files = {
        ("a/b=c %é+", "one.txt"): valid_lines[:220],
        ("a/b=c %é+", "_two.txt"): valid_lines[220:],
        ("007", "one.txt"): ["0,8191", "8191,16382", "16382,0"],
        ("", "loop"): ["4,4"],
        ("図" * 100, "辺" * 100): valid_lines[:40],
        ("図" * 100, ""): valid_lines[30:60],
        ("broken", "one.txt"): valid_lines[150:230],
        ("broken", "two.txt"): list(MALFORMED_LINES),
        ("marked", "one.txt"): ["\N{BYTE ORDER MARK}1,2"],
    }
    return [
        (*file, *line)
        for file, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
