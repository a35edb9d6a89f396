"""Compare Spark results with DuckDB results computed from the same files."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from coverdesk.sources.schemas import SCHEMAS
from coverdesk.sources.tables import get_table_path


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run DuckDB SQL over views of the tables in an input folder."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(get_table_path(input_dir, table))
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        value if isinstance(value, float) else -math.inf for value in row
    ]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(
        *(map(_normalize_value, column.to_pylist()) for column in table.columns),
        strict=True,
    )
    return sorted(rows, key=_sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-9)
    return actual == expected


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column order, types and rows match, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that the DataFrame matches the DuckDB query result for the same input folder."""
    assert_same_table(result_df.toArrow(), run_sql(sql, input_dir))
