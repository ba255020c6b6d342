"""Compare results regardless of row order, with a floating-point tolerance."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "**" / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.execute(sql)
        assert result_df.columns == [column[0] for column in expected.description]
        assert_same_rows(result_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float, non-list values first, so floating-point error cannot reorder them."""

    def sort_key(row: tuple) -> tuple[str, str]:
        exact_values = [
            None if isinstance(value, (float, list)) else value for value in row
        ]
        return repr(exact_values), repr(_round_for_sort(row))

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _round_for_sort(value: object) -> object:
    if isinstance(value, (list, tuple)):
        return [_round_for_sort(item) for item in value]
    return f"{value + 0.0:.6g}" if isinstance(value, float) else value


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
