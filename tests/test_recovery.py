"""Tests for crash recovery, idempotency and batching invariance of stored and streaming results."""

from functools import partial
from itertools import count
from math import comb, sqrt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, lit

from tests import brute_force
from tests.odd_tables import make_edge_case_edges, make_edge_case_events
from tests.support import (
    assert_same_rows,
    frame,
    collect_sorted,
    run_sql,
    read_table_rows,
)
from trefoil import Coloring, draw_colorings, simple_edges
from trefoil.operators.changes import GraphChange
from trefoil.operators.resumable import resume_exact_count, resume_trials
from trefoil.operators.stores import EdgeStore, VertexCountStore
from trefoil.plans import changes_sql, streams, streams_sql
from trefoil.runtime import folders
from trefoil.runtime.staging import stage
from trefoil.sources.batch_tables import BatchLog, KeyedTable, SnapshotTable
from trefoil.sources.datasets import stream_line_files, write_line_files
from trefoil.sources.tables import SCHEMAS, load_colorings, load_table
from trefoil.streaming.estimates import ColorEstimates, ReservoirEstimates
from trefoil.streaming.exact import ClosedTriangles, DailyTriangles, LiveVertexTriangles
from trefoil.streaming.ingest import DistinctEdges, EdgeFileIngest
from trefoil.streaming.job import stream_events
from trefoil.streaming.replay import replay_events


def make_events_df(spark, events):
    return frame(spark, events, SCHEMAS["edge_events"])


@pytest.fixture
def event_stream(spark, tmp_path):
    """Stream the edge-case events in two unordered batches, with some duplicated across both."""
    input_dir = str(tmp_path / "inbox")
    events = make_edge_case_events()
    for batch_events in (events[:150], events[120:]):
        make_events_df(spark, batch_events).coalesce(1).write.mode("append").parquet(
            input_dir
        )
    return stream_events(spark, input_dir, maxFilesPerTrigger="1")


@pytest.fixture
def restarted(spark, tmp_path, monkeypatch):
    """Return a helper that crashes a job in its second batch and resumes with a new instance."""
    original_append = BatchLog.append

    def crash_and_restart(stream, job_class, *job_args, writes=1):
        write_counter = count(1)

        def failing_append(log, batch, rows):
            stored = original_append(log, batch, rows)
            if batch == 1 and next(write_counter) == writes:
                raise RuntimeError("stopped by the test")
            return stored

        with monkeypatch.context() as patch:
            patch.setattr(BatchLog, "append", failing_append)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job_class(spark, str(tmp_path), *job_args).catch_up(stream)
        job = job_class(spark, str(tmp_path), *job_args)
        job.catch_up(stream)
        return job

    return crash_and_restart


@pytest.mark.parametrize(
    ("job_class", "statement", "writes"),
    [
        (DistinctEdges, streams_sql.STREAM_DISTINCT_EDGES, 1),
        (ClosedTriangles, streams_sql.STREAM_CLOSED_TRIANGLES, 1),
        (LiveVertexTriangles, streams_sql.STREAM_LIVE_VERTEX_TRIANGLES, 1),
        (LiveVertexTriangles, streams_sql.STREAM_LIVE_VERTEX_TRIANGLES, 2),
    ],
    ids=[
        "distinct edges",
        "closed triangles",
        "live counts",
        "live counts after the last write",
    ],
)
def test_stream_recovers_from_crash(
    odd_dir, event_stream, restarted, job_class, statement, writes
):
    job = restarted(event_stream, job_class, writes=writes)
    assert_same_rows(job.result(), run_sql(odd_dir, statement).fetchall())


def test_late_events_are_recorded_exactly_once(odd_dir, event_stream, restarted):
    job = restarted(event_stream, DailyTriangles, writes=3)
    expected = run_sql(odd_dir, streams_sql.STREAM_DAILY_TRIANGLES).fetchall()
    assert_same_rows(job.result(), expected)
    late_rows = collect_sorted(job.late_events.read().drop("batch"))
    assert (
        len(late_rows)
        == len(set(late_rows) & set(make_edge_case_events()))
        == sum(row[2] for row in expected)
        > 0
    )


def test_trials_store_only_monochromatic_edges(spark, odd_dir, event_stream, restarted):
    colorings = load_colorings(spark, odd_dir, 4)
    job = restarted(event_stream, ColorEstimates, colorings)
    expected = run_sql(odd_dir, streams_sql.STREAM_TRIANGLE_ESTIMATE).fetchall()
    assert_same_rows(job.result(), expected)
    assert job.estimates.batches() == [0, 1]
    coloring_by_trial = {coloring.trial: coloring for coloring in colorings}
    for row in job.samples.edges().collect():
        assert (
            len(
                {
                    brute_force.vertex_color(coloring_by_trial[row.trial], v)
                    for v in (row.src, row.dst)
                }
            )
            == 1
        )


def test_files_are_ingested_exactly_once(spark, odd_dir, tmp_path, restarted):
    lines = load_table(spark, odd_dir, "edge_lines")
    input_dir = str(tmp_path / "inbox")
    write_line_files(lines, input_dir)
    stream = stream_line_files(spark, input_dir, maxFilesPerTrigger="4")
    job = restarted(stream, EdgeFileIngest, writes=3)
    assert_same_rows(
        job.result(), run_sql(odd_dir, streams_sql.STREAM_EDGE_FILES).fetchall()
    )
    assert job.edges.read().count() + job.quarantine.read().count() == lines.count()
    assert job.quarantine.read().select("line").subtract(lines.select("line")).isEmpty()


def test_reservoir_estimate_is_exact_when_all_edges_fit(event_stream, restarted):
    added_edges = [
        event[4:] for event in make_edge_case_events() if event[3] == "add" and event[1]
    ]
    num_edges = len(brute_force.simple(added_edges))
    num_triangles = len(brute_force.triangles(added_edges))
    job = restarted(event_stream, ReservoirEstimates, [num_edges, 1000])
    assert collect_sorted(job.result()) == [
        (num_edges, num_edges, num_triangles),
        (1000, num_edges, num_triangles),
    ]


def test_reservoir_respects_capacity_regardless_of_batching(spark, data_dir, tmp_path):
    rows = read_table_rows(data_dir, "graph_edges")
    timestamp = make_edge_case_events()[0][2]
    events = make_events_df(
        spark, [(n, timestamp, timestamp, "add", *row) for n, row in enumerate(rows)]
    )
    staggered_events = events.withColumn(
        "received_at", expr("event_time + event_id * INTERVAL 1 HOUR")
    )
    job = ReservoirEstimates(spark, str(tmp_path / "three"), [1000, 2000])
    result = collect_sorted(replay_events(job, staggered_events))
    assert job.sample.read().count() == 2000
    single_batch_job = ReservoirEstimates(spark, str(tmp_path / "one"), [1000, 2000])
    assert (
        collect_sorted(replay_events(single_batch_job, events, deliveries=1)) == result
    )

    supports = brute_force.edge_supports(rows).values()
    num_triangles = sum(supports) / 3
    num_overlaps = sum(comb(support, 2) for support in supports)
    for capacity, sampled_edges, estimate in result:
        ratio = len(supports) / capacity
        stddev = sqrt(num_triangles * (ratio**3 - 1) + 2 * num_overlaps * (ratio - 1))
        assert sampled_edges == capacity and abs(estimate - num_triangles) <= 4 * stddev


def test_empty_stream_produces_empty_reservoirs(spark, empty_dir):
    result = streams.stream_reservoir_estimate(spark, empty_dir)
    assert collect_sorted(result) == [(5000, 0, 0), (50_000, 0, 0), (500_000, 0, 0)]


def test_merge_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    store = EdgeStore(spark, str(tmp_path))
    store.load_snapshot(simple_edges(frame(spark, make_edge_case_edges())))
    newest_first = sorted(
        make_edge_case_events(), key=lambda event: event[2], reverse=True
    )
    newer_events = newest_first[:200]
    older_events = newest_first[200:]
    for batch, events in (
        (1, newer_events),
        (2, older_events),
        (2, older_events),
        (3, older_events),
    ):
        store.merge(batch, make_events_df(spark, events))
    assert_same_rows(
        store.edges(), run_sql(odd_dir, changes_sql.MERGE_EDGE_CHANGES).fetchall()
    )


def test_vertex_count_updates_are_idempotent(spark, tmp_path):
    store = VertexCountStore(spark, str(tmp_path))
    events = make_events_df(spark, make_edge_case_events())
    store.load_snapshot(frame(spark, make_edge_case_edges()))
    store.apply(1, events)
    counts = collect_sorted(store.counts())
    store.apply(2, events)
    assert collect_sorted(store.counts()) == counts


def test_compaction_preserves_vertex_counts(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "trefoil.operators.stores.KeyedTable", partial(KeyedTable, compact_every=1)
    )
    store = VertexCountStore(spark, str(tmp_path))
    events = make_edge_case_events()
    for batch, batch_events in enumerate((events[:150], events[150:300], events[300:])):
        store.apply(batch, make_events_df(spark, batch_events))
    expected = run_sql(odd_dir, streams_sql.STREAM_LIVE_VERTEX_TRIANGLES).fetchall()
    assert_same_rows(store.counts(), expected)


def test_compaction_preserves_counters(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k int, n bigint", ["k"], compact_every=2)
    for batch in (0, 1, 1, 2, 3, 4):
        table.increment(
            batch, frame(spark, [(-1, 1), (batch, 5)], "k int, n bigint"), ["n"]
        )
    assert collect_sorted(table.read().select("k", "n")) == [
        (-1, 5),
        *((k, 5) for k in range(5)),
    ]
    assert table.versions().where("k = -1").count() == 2


def test_state_directory_count_is_bounded_across_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, n int", ["id"])
    for batch in range(40):
        table.upsert(batch, spark.range(1, numPartitions=1).withColumn("n", lit(batch)))
        assert len(list(tmp_path.glob("*/batch-*"))) <= 18
    assert collect_sorted(table.read().select("id", "n")) == [(0, 39)]


def test_superseded_snapshot_from_previous_process_is_listed_but_not_read_or_deleted(
    spark, tmp_path, monkeypatch
):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    table.replace(0, spark.range(5))
    (old_snapshot_dir,) = map(str, tmp_path.iterdir())
    monkeypatch.setattr(folders, "_own_folders", set())
    for batch in (1, 2, 2):
        table.replace(batch, spark.range(batch))
    assert collect_sorted(table.read()) == [(0,), (1,)]
    assert (
        table.superseded() == [old_snapshot_dir] and len(list(tmp_path.iterdir())) == 2
    )


@pytest.mark.parametrize("spokes", [50, 50_000])
def test_wedge_count_for_new_edges_is_independent_of_hub_degree(spark, spokes):
    old_edges = (
        spark.range(1, spokes)
        .selectExpr("0L AS src", "id AS dst")
        .union(frame(spark, [(-2, 7)]))
    )
    new_edges = stage(frame(spark, [(-1, 0), (-2, 0)]))
    all_edges = old_edges.selectExpr("*", "true AS old").union(
        new_edges.frame.selectExpr("*", "false")
    )
    change = GraphChange(all_edges, before="max(old)", after="true")
    changed_edges = change.changed_edges(new_edges)
    assert change.wedges(changed_edges).rows == 1
    assert collect_sorted(change.changed_triangles(changed_edges)) == [(-2, 0, 7, 1, 1)]


def test_failed_write_is_not_committed(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('stopped by the test')) AS id"
    )
    with pytest.raises(Exception, match="stopped by the test"):
        log.append(0, failing_df)
    assert log.batches() == []
    assert collect_sorted(log.append(0, spark.range(2))) == [(0,), (1,)]


def test_restart_computes_only_missing_trials(spark, tmp_path):
    rows = make_edge_case_edges()
    colorings = draw_colorings(2, 4, seed=1)
    first_run = collect_sorted(
        resume_trials(frame(spark, rows), colorings, str(tmp_path), 2, max_steps=1)
    )
    assert [row[2] for row in first_run] == [
        brute_force.estimate(rows, coloring) for coloring in colorings[:2]
    ]
    # Restart with empty input so that any recomputed trial would return zeros.
    resumed_run = resume_trials(frame(spark, []), colorings, str(tmp_path), 2)
    assert collect_sorted(resumed_run) == [*first_run, (2, 0, 0), (3, 0, 0)]


def test_exact_total_requires_all_color_triples_and_reuses_stored_counts(
    spark, tmp_path
):
    coloring = Coloring(2, 1237, 4099)
    path = str(tmp_path)
    first_run = collect_sorted(
        resume_exact_count(
            frame(spark, make_edge_case_edges()), coloring, path, 2, max_steps=1
        )
    )
    assert [row[5] for row in first_run] == [None, None]
    resumed_run = collect_sorted(
        resume_exact_count(frame(spark, []), coloring, path, 2)
    )
    assert [row[:5] for row in resumed_run[:2]] == [row[:5] for row in first_run]
    assert [row[5] for row in resumed_run] == [first_run[0][4] + first_run[1][4]] * 4
    assert resume_exact_count(
        frame(spark, []), Coloring(2, 5, 6), path, max_steps=0
    ).isEmpty()


def test_resumable_count_supports_large_number_of_colors(spark, tmp_path):
    edges = frame(spark, [(0, 1000), (1000, 1), (1, 0)])
    partial_counts = resume_exact_count(
        edges, Coloring(1000, 1, 0), str(tmp_path), 2, max_steps=1
    )
    assert collect_sorted(partial_counts) == [
        (0, 0, 0, 1, 0, None),
        (0, 0, 1, 3, 1, None),
    ]
