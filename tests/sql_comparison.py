"""Helpers for comparing a DataFrame with a DuckDB query result over the same tables."""

import math
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from changestream import schemas


def open_tables(data_dir) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        path = data_dir / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_same_result(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats use a small relative tolerance."""
    actual_table = _strip_time_zones(actual.toArrow())
    expected_table = _strip_time_zones(expected.to_arrow_table())
    assert list(zip(actual_table.schema.names, actual_table.schema.types)) == list(
        zip(expected_table.schema.names, expected_table.schema.types)
    )

    float_columns = [
        field.name for field in actual_table.schema if pa.types.is_floating(field.type)
    ]
    actual_rows, expected_rows = (
        _rows(table.drop_columns(float_columns))
        for table in (actual_table, expected_table)
    )
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )

    sort_keys = [
        (name, "ascending")
        for name in sorted(actual_table.schema.names, key=float_columns.__contains__)
    ]
    for name in float_columns:
        for actual_value, expected_value in zip(
            *(
                table.sort_by(sort_keys)[name].to_pylist()
                for table in (actual_table, expected_table)
            )
        ):
            assert actual_value == expected_value or math.isclose(
                actual_value, expected_value, rel_tol=1e-12
            ), name


def _strip_time_zones(table: pa.Table) -> pa.Table:
    """Drop time zone metadata from timestamp columns. The underlying instants are unchanged."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(list(zip(table.schema.names, types))))


def _rows(table: pa.Table) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in table.columns)))
