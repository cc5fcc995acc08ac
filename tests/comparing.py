"""Helpers for comparing results as multisets of rows."""

from collections import Counter
from datetime import UTC, datetime

from pyspark.sql import DataFrame


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected = df.select(*columns) if columns else df
    return sort_rows(map(tuple, selected.collect()))


def sort_rows(tuples) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(result: DataFrame, duck, sql: str) -> None:
    expected = duck.sql(sql)
    assert result.columns == expected.columns
    actual_rows, expected_rows = (
        Counter(map(_normalize_row, records))
        for records in (result.collect(), expected.fetchall())
    )
    assert expected_rows, "the definition gives no row, so it proves nothing"
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (unexpected[:5], missing[:5]) == ([], [])


def _normalize_row(row) -> tuple:
    def normalize_value(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC)
        return float(f"{value:.10g}") if isinstance(value, float) else value

    return tuple(map(normalize_value, row))
