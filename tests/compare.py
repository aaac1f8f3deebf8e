"""Helpers for comparing Spark results with DuckDB results or expected rows."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meteospark.schema import INPUT_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_sql(data_dir: str, statement: str, **tables: pa.Table) -> pa.Table:
    with connect(data_dir) as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual = _as_arrow(actual)
    if isinstance(expected, list):
        rows = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(rows, actual.schema)
    actual, expected = _sort_table(actual), _sort_table(_as_arrow(expected))
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        matches = _get_match_mask(actual[name], expected[name])
        if not matches.all():
            first_diff = int(np.argmin(matches))
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} of {len(matches)} rows, first:\n"
                f"actual   {actual.slice(first_diff, 1).to_pylist()}\nexpected {expected.slice(first_diff, 1).to_pylist()}"
            )


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps, matching the SQL statements."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _get_match_mask(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if not pa.types.is_floating(actual.type):
        if actual.equals(expected):
            return np.ones(len(actual), bool)
        return np.array(
            [a == b for a, b in zip(actual.to_pylist(), expected.to_pylist())]
        )
    is_close = np.isclose(
        actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
    )
    return is_close & (actual.is_null().to_numpy() == expected.is_null().to_numpy())
