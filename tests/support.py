"""Helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager

import duckdb
import pyarrow as pa

from trefoil.runtime import settings
from trefoil.sources.tables import SCHEMAS

# Force large-input code paths on small data: no broadcast, many hot keys, many slices and blocks.
TINY_LIMITS = {
    settings.BROADCAST_BYTES.key: -1,
    settings.HOT_KEY_ROWS.key: 8,
    settings.BLOCK_ROWS.key: 100,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(rows, schema):
    fields = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, rows, schema="src bigint, dst bigint"):
    return spark.createDataFrame(arrow_table(rows, schema), schema).coalesce(2)


def run_sql(folder, statement):
    """Run DuckDB SQL over a folder of tables."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection.sql(statement)


def read_table_rows(folder, table_name):
    return run_sql(folder, f"FROM {table_name}").fetchall()


def collect_sorted(df):
    return sort_rows(df.collect())


def sort_rows(rows):
    def nulls_first_key(value):
        return (0, 0) if value is None else (1, value)

    return sorted(
        map(tuple, rows), key=lambda row: [nulls_first_key(value) for value in row]
    )


def assert_same_rows(df, expected):
    """Assert that a DataFrame has the expected rows in any order, within floating-point tolerance."""
    actual = collect_sorted(df)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"{actual_row} instead of {expected_row}"


@contextmanager
def session_settings(spark, values):
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
