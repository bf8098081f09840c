"""Compare results ignoring row order, with a tolerance for floating-point summation error."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from saleslens import sql

TABLES = (
    "payment_messages",
    "live_messages",
    "payment_file_lines",
    "payment_history",
    "offset_commits",
)

Result = DataFrame | pa.Table


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create(name)
        return connection.sql(statement).to_arrow_table()


def select(data_dir: str, statement: str) -> list[tuple]:
    """Return the rows of a query that may reference the tables and the library's ``.sql`` files."""
    return collect_rows(run_sql(data_dir, sql.expand_statement(statement)))


def collect_rows(result: Result) -> list[tuple]:
    """Collect the rows as tuples, in order, with timezone-aware timestamps."""
    return list(
        zip(*(column.to_pylist() for column in _to_arrow(result).columns), strict=True)
    )


def printed_rows(output: str) -> list[list[str]]:
    """Parse the tables in Spark's console output into rows of cells, including headers."""
    lines = [line for line in output.splitlines() if line.startswith("|")]
    return [[cell.strip() for cell in line.split("|")[1:-1]] for line in lines]


def assert_rows(
    actual: Result | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, Result) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, other in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} is not {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: Result, data_dir: str, name: str) -> None:
    """Assert that a result matches the schema and rows of the named SQL statement."""
    actual = _to_arrow(result)
    expected = run_sql(data_dir, sql.load_statement(name))
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} is not {expected.schema}"
    assert_rows(actual, collect_rows(expected))


def _to_arrow(result: Result) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that rounding rarely changes which rows are paired."""
    rounded = [f"{value + 0.0:.7e}" for value in row if isinstance(value, float)]
    return list(map(_exact_text, row)), rounded


def _exact_text(value: object) -> str:
    if isinstance(value, float):
        return "float"
    return repr(value.timestamp() if isinstance(value, datetime) else value)
