"""Tests for staging, salted joins and partitioned running sums."""

import os
import random
import statistics
from collections import Counter
from itertools import combinations
from math import comb

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import frame, collect_sorted, session_settings
from trefoil import Graph, stage_edges
from trefoil.functions.measures import WIDE_DECIMAL, choose_three, choose_two
from trefoil.runtime import folders, joins
from trefoil.runtime.joins import HotKeys, join_on, many_to_many_join, skew_join
from trefoil.runtime.ordering import flag_median_rows, with_running_sums
from trefoil.runtime.settings import HOT_KEY_ROWS
from trefoil.runtime.staging import (
    run_iteration,
    frees_intermediates,
    stage,
    temporary_tables,
)


@pytest.fixture
def skewed(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice((1, None)), rng.choice((7, 7, 7, 8, 9, None)), n)
        for n in range(200)
    ]
    return frame(spark, rows, "g int, k int, n int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, tiny_limits, how):
    right = frame(
        spark, [(1, 7, 1), (1, 7, 2), (None, 8, 3), (1, None, 4)], "g int, k int, r int"
    )
    joined_df = skew_join(skewed.drop("n"), stage(right), ["k"], how, by=["g"])
    assert collect_sorted(joined_df) == collect_sorted(
        join_on(skewed.drop("n"), right, ["k"], how, by=["g"])
    )


def test_salting_splits_hot_key(skewed, tiny_limits):
    non_null_df = skewed.where("k IS NOT NULL")
    hot_keys = HotKeys.from_loads(non_null_df.groupBy("k").count(), "count")
    bucket_sizes = Counter(
        collect_sorted(hot_keys.scatter(non_null_df, ["k"]).select("k", hot_keys.salt))
    )
    assert max(bucket_sizes.values()) <= 16 < non_null_df.where("k = 7").count()


def test_exceeding_max_hot_keys_increases_threshold_for_all_keys(
    spark, tiny_limits, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 10)
    key_counts = frame(spark, enumerate([1000] * 3 + [10] * 50), "k int, n int")
    assert collect_sorted(HotKeys.from_loads(key_counts, "n").table) == [
        (k, 125) for k in range(3)
    ]


def test_triangle_rows_are_salted_by_triangle_count_not_degree(spark, tiny_limits):
    with session_settings(spark, {HOT_KEY_ROWS.key: 50}):
        graph = Graph.from_edges(frame(spark, combinations(range(30), 2)))
        hot_keys = graph.hot_corners(graph.lists)
        bucket_sizes = Counter(
            collect_sorted(
                hot_keys.scatter(graph.triangles(), ["high"]).select(
                    "high", hot_keys.salt
                )
            )
        )
        assert graph.four_cliques().count() == comb(30, 4)
    assert graph.hubs.count == 0 and max(bucket_sizes.values()) < 75 < comb(29, 2)


def test_staged_edges_are_evenly_partitioned_and_cached(spark):
    skewed_edges = (
        spark.range(9000, numPartitions=3)
        .where("id < 3200")
        .selectExpr("0 src", "id dst")
    )
    staged = stage_edges(skewed_edges)
    try:
        partition_sizes = Counter(collect_sorted(staged.select(spark_partition_id())))
        assert len(partition_sizes) == 32 and all(
            98 <= size <= 102 for size in partition_sizes.values()
        )
        assert staged.storageLevel.useMemory and staged.storageLevel.useDisk
    finally:
        staged.unpersist()


def test_many_to_many_join_matches_regular_join(skewed, tiny_limits):
    left = skewed.select("k", "n")
    right = skewed.where("k < 9").selectExpr("k", "n AS m")
    joined_df = many_to_many_join(stage(left), stage(right), ["k"])
    assert collect_sorted(joined_df.select("k", "n", "m")) == collect_sorted(
        left.join(right, "k")
    )


def test_partitioned_running_sums_match_window_function(skewed, tiny_limits):
    window = Window.partitionBy("k")
    expected = skewed.select(
        "*", F.sum("n").over(window.orderBy("n")), F.sum("n").over(window)
    )
    assert collect_sorted(
        with_running_sums(skewed, ["k"], ["n"], so_far="n")
    ) == collect_sorted(expected)


def test_flagged_rows_average_to_exact_median(spark, tiny_limits):
    groups = {1: [5], 2: [1, 9], 3: [1, 1, 2, 8], 4: [1, 2, 2, 3], 5: [0, 0, 0, 4, 6]}
    rows = [
        (g, *value_count)
        for g, values in groups.items()
        for value_count in Counter(values).items()
    ]
    flagged_df = flag_median_rows(
        frame(spark, rows, "g int, v int, w int"), ["g"], "v", "w"
    )
    medians = flagged_df.where("middle").groupBy("g").avg("v")
    assert dict(collect_sorted(medians)) == {
        g: statistics.median(values) for g, values in groups.items()
    }


def test_staging_collects_table_stats_and_uses_checkpoint_dir(spark):
    staged = stage(
        frame(spark, [("x" * 1000,), (None,)], "text string"), filled="count(text)"
    )
    assert (staged.rows, staged.totals) == (2, {"filled": 1})
    assert staged.size_bytes > 1000
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert staged.folder.startswith(checkpoint_dir)


def test_table_size_includes_nested_values(spark):
    nested_expr = (
        "array(array_repeat(struct(id, repeat('x', 100) AS text), 50), NULL) AS lists"
    )
    assert (
        10 * 50 * 100
        < stage(spark.range(10).selectExpr(nested_expr)).size_bytes
        < 10 * 50 * 200
    )


def test_iteration_retains_only_latest_state(spark):
    staged_tables = []

    def step(state):
        staged_tables.append(stage(state.frame.selectExpr("id + 1 AS id")))
        return stage(staged_tables[-1].frame)

    with temporary_tables():
        initial_state = stage(spark.range(1))
        final_state = run_iteration(initial_state, step)
        assert collect_sorted(final_state.frame) == [(1,)]
        assert not any(
            folders.exists(spark, table.folder)
            for table in (initial_state, *staged_tables)
        )
    assert not folders.exists(spark, final_state.folder)


@pytest.mark.parametrize("rows", [0, 2])
def test_operator_retains_only_tables_referenced_by_result(spark, rows):
    staged_tables = []

    @frees_intermediates
    def operator():
        staged_tables.append(stage(spark.range(rows)))
        staged_tables.append(stage(staged_tables[0].frame))
        return staged_tables[1].frame

    with temporary_tables():
        assert operator().count() == rows
        assert [folders.exists(spark, table.folder) for table in staged_tables] == [
            False,
            True,
        ]
    assert not folders.exists(spark, staged_tables[1].folder)


def test_local_warehouse_fallback_requires_local_master(spark, monkeypatch):
    warehouse_dir = f"{spark.conf.get(folders.CHECKPOINT_SETTING)}/warehouse"
    settings = {folders.WAREHOUSE_SETTING: warehouse_dir}
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, key, default=None: settings.get(key)
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert "/warehouse/" in folders.new_scratch_dir(spark, "table")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.new_scratch_dir(spark, "table")


def test_unowned_directories_are_not_deleted(spark, tmp_path):
    folders.remove_if_owned(spark, str(tmp_path))
    assert os.path.isdir(tmp_path)


def test_binomials_are_exact_beyond_64_bits(spark):
    counts = [*range(8), 10**12 + 1]
    counts_df = frame(spark, zip(counts), "n bigint")
    results = counts_df.select("n", choose_two("n", WIDE_DECIMAL), choose_three("n"))
    assert collect_sorted(results) == [(n, comb(n, 2), comb(n, 3)) for n in counts]
