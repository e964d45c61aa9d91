"""Helpers for reading tables without Spark and comparing rows regardless of order."""

import math

import duckdb
import pyarrow.parquet as pq

from flowsieve.plans import sql
from flowsieve.sources.tables import SCHEMAS, table_path


def read_table_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def run_job_sql(job, data_dir):
    """Run a job's SQL in DuckDB and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(table_path(data_dir, name)))
        result = connection.sql(sql.build_job_sql(job))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that dict or tuple rows match in any order. Dicts must share column names and order."""
    if actual and expected and isinstance(expected[0], dict):
        assert list(actual[0]) == list(expected[0])
    actual, expected = (
        sorted(map(_values, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _is_close(got, wanted), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values(row):
    return tuple(row.values() if isinstance(row, dict) else row)


def _sort_key(value):
    if isinstance(value, list | tuple):
        return (True, tuple(map(_sort_key, value)))
    return (value is not None, round(value, 6) if isinstance(value, float) else value)


def _is_close(got, wanted):
    if isinstance(got, list | tuple) and wanted is not None:
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return got == wanted
