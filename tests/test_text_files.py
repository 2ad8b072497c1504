"""Tests for reading, writing and reporting on edge-list files. Malformed lines are synthetic."""

import json

import pytest
from pyspark.errors import PySparkException

import trefoil
from tests import odd_tables
from tests.odd_tables import LARGEST, MALFORMED_LINES, SMALLEST
from tests.support import assert_same_rows, frame, collect_sorted, run_sql
from trefoil.__main__ import main
from trefoil.plans import edge_tables_sql
from trefoil.plans.edge_tables import export_edge_list, read_edge_list
from trefoil.sources.datasets import (
    load_with_quarantine,
    read_datasets,
    write_line_files,
)
from trefoil.sources.tables import SCHEMAS


@pytest.fixture
def edge_file(tmp_path):
    path = tmp_path / "edges.txt"
    path.write_bytes(b"1,2\r\n 2 ,\t+3\n003,1\n1,2\n4,4\n")
    return str(path)


def test_reads_one_row_per_line(spark, edge_file):
    expected = [(1, 2), (1, 2), (2, 3), (3, 1), (4, 4)]
    assert collect_sorted(trefoil.read_edge_list(spark, edge_file)) == expected


def test_empty_file_returns_no_rows(spark, tmp_path):
    (tmp_path / "empty.txt").touch()
    assert trefoil.read_edge_list(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("action", ["collect", "count"])
@pytest.mark.parametrize(
    "line", ["", "src,dst", "1,2,3", '"1","2"', f"1,{LARGEST + 1}"]
)
def test_read_raises_error_containing_malformed_line(spark, tmp_path, line, action):
    (tmp_path / "edges.txt").write_text(f"1,2\n{line}\n")
    with pytest.raises(PySparkException, match=f"Malformed edge line .*'{line}'"):
        getattr(trefoil.read_edge_list(spark, str(tmp_path)), action)()


def test_malformed_line_rejects_only_its_dataset(spark, tmp_path):
    lines = [("good", "f", 1, "1,2"), ("bad", "f", 1, "3,4"), ("bad", "g", 1, "3;4")]
    write_line_files(frame(spark, lines, SCHEMAS["edge_lines"]), str(tmp_path))
    edges, rejected = read_datasets(spark, str(tmp_path))
    assert collect_sorted(edges) == [("good", 1, 2)]
    assert collect_sorted(rejected) == [
        ("bad", "Malformed edge line (field_count): '3;4'")
    ]
    assert collect_sorted(
        trefoil.read_edge_list(spark, f"{tmp_path}/dataset=good")
    ) == [(1, 2)]
    assert (
        trefoil.report_file(spark, f"{tmp_path}/dataset=bad/file_name=f").first().edges
        == 1
    )


def test_all_dataset_rejections_are_stored_and_logged(spark, tmp_path, caplog):
    lines = [(f"bad{n}", "f", 1, f"oops {n}") for n in range(25)] + [
        ("good", "f", 1, "1,2")
    ]
    tables = odd_tables.write(tmp_path, {"edge_lines": lines})
    assert collect_sorted(read_edge_list(spark, tables, f"{tmp_path}/out")) == [
        ("good", 1, 2)
    ]
    errors = [
        (f"bad{n}", f"Malformed edge line (field_count): 'oops {n}'") for n in range(25)
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/refused"), errors)
    assert all(error in caplog.text for _, error in errors)


def test_edge_list_round_trip(spark, tmp_path):
    rows = [(SMALLEST, LARGEST), (0, -1)]
    trefoil.edge_list_writer(frame(spark, [*rows, (1, None)])).save(
        str(tmp_path / "out")
    )
    assert collect_sorted(trefoil.read_edge_list(spark, str(tmp_path / "out"))) == rows


def test_second_export_overwrites_first(spark, odd_dir):
    first = export_edge_list(spark, odd_dir)
    lines = collect_sorted(first)
    files = first.inputFiles()
    second = export_edge_list(spark, odd_dir)
    assert collect_sorted(second) == lines
    assert len({file.rpartition("/")[0] for file in files + second.inputFiles()}) == 1


def test_export_to_explicit_path_is_readable_and_not_overwritten(
    spark, odd_dir, tmp_path
):
    export_edge_list(spark, odd_dir, f"{tmp_path}/out")
    expected = run_sql(odd_dir, edge_tables_sql.SIMPLE_EDGES).fetchall()
    with pytest.raises(PySparkException, match="already exists"):
        export_edge_list(spark, odd_dir, f"{tmp_path}/out")
    assert_same_rows(trefoil.read_edge_list(spark, f"{tmp_path}/out"), expected)


def test_quarantine_preserves_raw_lines_and_reload_adds_no_duplicates(spark, tmp_path):
    lines = [
        ("d", "f", number, line)
        for number, line in enumerate(["1,2", *MALFORMED_LINES], 1)
    ]
    paths = str(tmp_path / "edges"), str(tmp_path / "quarantine")
    for batch in (lines[:5], lines):
        valid, invalid = load_with_quarantine(
            frame(spark, batch, SCHEMAS["edge_lines"]), *paths
        )
    assert collect_sorted(valid) == [("d", "f", 1, 1, 2)]
    assert collect_sorted(invalid.select("line", "problem")) == sorted(
        MALFORMED_LINES.items()
    )
    assert (tmp_path / "edges" / "dataset=d").is_dir()


def test_report_file_accepts_only_a_single_file(spark, edge_file, tmp_path):
    report = trefoil.report_file(spark, edge_file, colors=4, repetitions=2)
    assert collect_sorted(report) == [(edge_file, "exact", 5, 4, 2, 1)]
    for path in (tmp_path, tmp_path / "missing.txt"):
        with pytest.raises(FileNotFoundError):
            trefoil.report_file(spark, str(path))


@pytest.mark.parametrize(("mode", "method"), [("0", "approximate"), ("1", "exact")])
def test_cli_prints_and_saves_report(
    spark, edge_file, tmp_path, capsys, monkeypatch, mode, method
):
    monkeypatch.setattr("trefoil.__main__.build_session", lambda: spark)
    main(["1", "3", mode, edge_file, "--output", str(tmp_path / "report")])
    report = json.loads(capsys.readouterr().out)
    assert (report["method"], report["edges"], report["triangles"]) == (method, 5, 1)
    assert spark.read.parquet(str(tmp_path / "report")).count() == 1


def test_larger_prime_avoids_hash_collisions_of_congruent_ids(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr("trefoil.__main__.build_session", lambda: spark)
    path = tmp_path / "edges.txt"
    path.write_text("0,8191\n8191,16382\n16382,0\n")
    edges = trefoil.read_edge_list(spark, str(path))
    assert trefoil.triangle_report(edges, 1000, 1, seed=1).first().triangles == 1000**2
    assert (
        trefoil.triangle_report(edges, 1000, 1, seed=1, prime=2**31 - 1)
        .first()
        .triangles
        == 0
    )
    main(["9000", "1", "0", str(path), "--seed", "1", "--prime", str(2**31 - 1)])
    assert json.loads(capsys.readouterr().out)["triangles"] == 0
    with pytest.raises(ValueError, match="prime number"):
        trefoil.triangle_report(edges, 4, 1, prime=8192)


@pytest.mark.parametrize("arguments", ["0 1 0 path", "1 x 0 path", "1 1 2 path"])
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())
