"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same tables."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.schemas import INPUT_TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir, f"{table.name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def _to_hashable(row) -> tuple:
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)


def _mask_floats(row: tuple) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)


def _floats_by_key(rows: list[tuple]) -> dict[tuple, list[list[float]]]:
    floats: dict[tuple, list[list[float]]] = {}
    for row in rows:
        floats.setdefault(_mask_floats(row), []).append(
            [v for v in row if isinstance(v, float)]
        )
    return floats


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual = list(map(_to_hashable, actual))
    expected = list(map(_to_hashable, expected))
    got = Counter(map(_mask_floats, actual))
    want = Counter(map(_mask_floats, expected))
    extra = list(got - want)
    missing = list(want - got)
    assert not (
        extra or missing
    ), f"{len(extra)} extra, such as {extra[:3]}; {len(missing)} missing, such as {missing[:3]}"
    expected_floats = _floats_by_key(expected)
    for key, rows in _floats_by_key(actual).items():
        for row, expected_row in zip(
            sorted(rows), sorted(expected_floats[key]), strict=True
        ):
            for a, b in zip(row, expected_row, strict=True):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (
                    key,
                    row,
                    expected_row,
                )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.execute(sql)
        assert result.columns == [column[0] for column in expected.description]
        columns = (column.to_pylist() for column in result.toArrow().columns)
        assert_same_rows(zip(*columns, strict=True), expected.fetchall())
