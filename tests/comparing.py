"""Shared assertions. Comparisons ignore row order but count duplicates."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.sources.files import INPUT_TABLES


def run_sql(sql: str, data_dir: str) -> list[dict]:
    return _run(sql, data_dir).to_pylist()


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, converting timestamps to naive UTC to match the DuckDB results."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = _run(sql, data_dir)
    assert actual_df.columns == expected.column_names
    assert_same_records(records(actual_df), expected.to_pylist())


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert_same_records(
        records(actual_df.select(expected_df.columns)), records(expected_df)
    )


def assert_same_records(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert row.keys() == expected_row.keys()
        assert all(
            _values_match(row[name], expected_row[name]) for name in expected_row
        ), f"{row} != {expected_row}"


def assert_state_updated_once(query: StreamingQuery) -> None:
    for progress in query.recentProgress:
        for operator in progress.stateOperators:
            assert operator.numStateStoreInstances == operator.numShufflePartitions


def _run(sql: str, data_dir: str):
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: dict) -> tuple:
    """Sort by non-float values first, since floats may differ in their last digits."""
    values = [value for _, value in sorted(row.items())]
    exact_values = ["" if isinstance(value, float) else repr(value) for value in values]
    return exact_values, [
        f"{value:.6e}" for value in values if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
