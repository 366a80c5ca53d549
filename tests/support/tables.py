"""Helpers for writing small test exports and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import SCHEMAS

START = datetime(2025, 7, 1, tzinfo=UTC)


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after the log start time, `START`."""
    return START + timedelta(minutes=minutes)


def to_arrow_table(schema: str, records: Iterable[Sequence]) -> pa.Table:
    """Convert tuples to an Arrow table using a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in records],
        arrow_schema,
    )


def write_table(path: Path, table_name: str, records: Iterable[Sequence]) -> None:
    """Write tuples to a single Parquet file using the named store table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(SCHEMAS[table_name], records), path)


def write_export(export_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write a full export and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            export_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(export_dir)


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, repr(value) if isinstance(value, list | dict) else value)
        for value in row
    ]


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the result as sorted tuples, optionally selecting `columns` from a DataFrame."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    return sorted(
        zip(*[map(_normalize_value, column.to_pylist()) for column in result.columns]),
        key=_sort_key,
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order. Floats use a tolerance because summation order affects rounding."""

    def non_float_sort_key(row: tuple) -> list:
        return _sort_key(
            tuple(None if isinstance(value, float) else value for value in row)
        )

    actual = sorted(actual, key=non_float_sort_key)
    expected = sorted(expected, key=non_float_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            assert a == b or (
                both_floats and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(export_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables of an export."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            connection.read_parquet(f"{export_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(statement).to_arrow_table()
