"""Helpers for building test DataFrames and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from oddsmith.operators.frames import create_local_df
from oddsmith.schema import SOURCES, TABLES
from oddsmith.settings import FRESHNESS_THRESHOLD


def make_input_table(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build an input table from partial rows, filling unspecified columns with null."""
    schema = TABLES[table_name]
    return create_local_df(
        spark, [[row.get(column) for column in schema] for row in rows], schema
    )


def make_delivery_files(
    drop_id: int, delivered_at: datetime, league: str = "l"
) -> dict[str, dict]:
    """Build synthetic delivery files, keyed by source, that just pass the data quality gate."""
    return {
        source: {
            "file_id": 10 * drop_id + i,
            "drop_id": drop_id,
            "file_name": f"{source}.csv",
            "extracted_at": delivered_at - FRESHNESS_THRESHOLD,
            "delivered_at": delivered_at,
            "content": "{}\n{}\n".format(
                ",".join(schema),
                ",".join(league if column == "league" else "1" for column in schema),
            ),
        }
        for i, (source, schema) in enumerate(SOURCES.items())
    }


def collect_column(df: DataFrame, column: str, order_by: str | None = None) -> list:
    """Collect a column's values into a list, optionally sorted by another column."""
    return [row[column] for row in (df.orderBy(order_by) if order_by else df).collect()]


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table_name in TABLES:
        path = Path(data_dir, f"{table_name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'")
    return connection


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_float_key, tuple(
        repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)
    )


def _values_equal(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order and comparing doubles to nine digits."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names, [
        t.column_names for t in tables
    ]
    actual_rows, expected_rows = (
        sorted(zip(*t.to_pydict().values()), key=_sort_key) for t in tables
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
