"""Helpers shared by the tests: building small tables, running DuckDB and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cropmart.tables import Table

START = datetime(2025, 11, 3, tzinfo=UTC)

Rows = Iterable[tuple | Mapping[str, Any]]


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def arrow_table(schema: Table | str, rows: Rows) -> pa.Table:
    """Build an Arrow table from dicts or from tuples of the leading columns. Omitted columns are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema.schema if isinstance(schema, Table) else schema)
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=False))
        )
        for row in rows
    ]

    def build_column(field: pa.Field) -> pa.Array:
        values = [record.get(field.name) for record in records]
        if pa.types.is_decimal(field.type) or pa.types.is_date(field.type):
            return pa.array(
                [None if value is None else str(value) for value in values], pa.string()
            ).cast(field.type)
        return pa.array(values, field.type)

    return pa.table(
        [build_column(field) for field in arrow_schema], schema=arrow_schema
    )


def frame(spark: SparkSession, schema: Table | str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_inputs(input_dir: Path, rows_by_table: Mapping[Table, Rows]) -> str:
    """Write each table as a Parquet file in the input directory and return the directory path."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in rows_by_table.items():
        pq.write_table(arrow_table(table, rows), input_dir / f"{table.name}.parquet")
    return str(input_dir)


def read_records(input_dir: str, table: Table) -> list[dict[str, Any]]:
    return pq.read_table(f"{input_dir}/{table.name}.parquet").to_pylist()


def run_sql(input_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def to_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order, with decimals as floats and timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[column].to_pylist() for column in columns or table.column_names]
    return [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row)
        for row in zip(*values, strict=True)
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first, so that floating-point error cannot change which rows are compared."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0, 0) if value is None else (1, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def to_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    return sort_rows(to_tuples(result, *columns))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: pa.Table | Iterable[tuple],
    tolerance: float = 1e-9,
):
    """Assert that the rows are equal as multisets, with a relative tolerance for floats."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pa.Table):
        assert (
            actual.column_names == expected.column_names
        ), f"{actual.column_names} != {expected.column_names}"
        expected = to_tuples(expected)
    actual_rows = to_sorted_tuples(actual)
    expected_rows = sort_rows(expected)

    def values_match(actual_value: Any, expected_value: Any) -> bool:
        if isinstance(actual_value, float) and expected_value is not None:
            return math.isclose(
                actual_value, expected_value, rel_tol=tolerance, abs_tol=1e-12
            )
        return actual_value == expected_value

    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} ({len(actual_rows)} rows, expected {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
