"""Helpers for comparing Spark results with expected rows or DuckDB output, and for inspecting query plans."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares non-float values first, so rounding errors rarely affect row order."""
    exact_values = [
        (value is None, 0 if isinstance(value, float) else value) for value in row
    ]
    return exact_values, [f"{value:.9e}" for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` contains exactly the expected rows, including duplicates, in any order."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: Path | str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the result of running ``sql`` in DuckDB."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        actual_schema = [
            (name, _DUCKDB_TYPES[data_type]) for name, data_type in df.dtypes
        ]
        expected_schema = list(zip(result.columns, map(str, result.types)))
        assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
        assert_rows_equal(df, result.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def read_folder_text(folder: Path | str) -> str:
    """Return the contents of a folder's data files, concatenated in filename order."""
    return "".join(
        part_file.read_bytes().decode()
        for part_file in sorted(Path(folder).glob("[!_.]*"))
    )
