"""Assertions and helpers for inspecting query results, plans and files."""

import re
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from math import sqrt
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame

from orderloom.definitions import load_sql_definition
from orderloom.model.tables import FEEDS, STORED_TABLES
from orderloom.sources.warehouse import Warehouse

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def _connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the export."""
    connection = duckdb.connect()
    for table in (*STORED_TABLES, *FEEDS):
        path = Path(folder) / f"{table.name}.parquet"
        connection.sql(
            f"CREATE VIEW {table.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch(folder: str, sql: str) -> list[tuple]:
    with _connect(folder) as connection:
        return connection.sql(sql).fetchall()


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, comparing floats approximately and other values exactly."""
    approx_expected = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in _sort_rows(expected)
    ]
    assert _sort_rows(actual) == approx_expected


def assert_matches_reference_query(df: DataFrame, query_name: str, folder: str) -> None:
    statement = load_sql_definition(query_name)
    columns = [
        (column, dtype.lower())
        for column, dtype, *_ in fetch(folder, f"DESCRIBE {statement}")
    ]
    assert df.dtypes == [
        (column, _SPARK_TYPE_NAMES.get(dtype, dtype)) for column, dtype in columns
    ]
    assert_same_rows(df.collect(), fetch(folder, statement))


def assert_within_sampling_error(count: int, trials: int, probability: float) -> None:
    """Assert that a binomial count is within five standard errors of its expected value."""
    assert abs(count - trials * probability) <= 5 * sqrt(
        trials * probability * (1 - probability)
    )


def text(df: DataFrame) -> list[str]:
    """Collect rows as space-separated strings, preserving row order."""
    return [" ".join(map(str, row)) for row in df.collect()]


def collect_sorted_strings(df: DataFrame) -> list[str]:
    return sorted(text(df))


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def measure_shuffle_rows(df: DataFrame) -> list[float]:
    """Run a query and return the row count of each shuffle stage, to three significant digits."""
    df.collect()
    stages = re.findall(
        r"ShuffleQueryStage \((\d+)\).*rowCount=([\d.E+]+)",
        get_query_plan(df, "formatted"),
    )
    return [float(row_count) for row_count in dict(stages).values()]


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def killed_at_publish(number: int = 1, afterwards: bool = False):
    """Inject a failure at publish call `number` (1-based) and assert that the block raises it.

    The data files are already written at that point. The job fails before they become visible,
    or just after if `afterwards` is true.
    """
    original_publish, calls = Warehouse._publish, []

    def publish_with_failure(warehouse, manifest):
        calls.append(manifest)
        if len(calls) < number or afterwards:
            original_publish(warehouse, manifest)
        if len(calls) >= number:
            raise SimulatedJobFailure("killed for the test")

    with patch.object(Warehouse, "_publish", publish_with_failure), pytest.raises(
        Exception, match="killed for the test"
    ):
        yield
