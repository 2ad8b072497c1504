"""Test corpus jobs against their reference SQL queries, where available."""

import duckdb
import pytest

from tests.support import assert_same_rows
from trefoil.llm import jobs, jobs_sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            jobs.substring_dedup, jobs_sql.SUBSTRING_DEDUP, id="substring_dedup"
        ),
        pytest.param(
            jobs.warc_round_trip, jobs_sql.WARC_ROUND_TRIP, id="warc_round_trip"
        ),
    ],
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    connection = duckdb.connect()
    for table_name in ("documents", "pages"):
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    expected = connection.sql(statement)
    result = job(spark, data_dir)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())
