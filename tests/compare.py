"""Helpers that compare Spark and DuckDB results, ignoring row order and with float tolerance."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapeline.sources.tables import SCHEMAS

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-12


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the input tables in ``data_dir`` loaded."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE TABLE {name} AS FROM '{pattern}'")
    return connection


def _canonicalize(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        pa.field(
            f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        )
        for f in table.schema
    ]
    sortable_fields = [f for f in fields if not pa.types.is_nested(f.type)]
    sort_keys = sorted(sortable_fields, key=lambda f: pa.types.is_floating(f.type))
    return table.cast(pa.schema(fields)).sort_by(
        [(f.name, "ascending") for f in sort_keys]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both have the same column names, column types and rows, ignoring row order."""
    actual = _canonicalize(actual)
    expected = _canonicalize(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        left, right = actual[name], expected[name]
        is_equal = left.is_null().to_numpy() == right.is_null().to_numpy()
        if pa.types.is_floating(left.type):
            tolerances = (RELATIVE_TOLERANCE, ABSOLUTE_TOLERANCE)
            is_equal &= np.isclose(
                left.to_numpy(), right.to_numpy(), *tolerances, equal_nan=True
            )
        elif not left.equals(right):
            is_equal &= [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
        mismatches = np.flatnonzero(~is_equal)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as\n"
            f"{actual.take(mismatches[:2]).to_pylist()}\nfor\n{expected.take(mismatches[:2]).to_pylist()}"
        )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``actual`` matches the DuckDB result of ``sql`` on the tables in ``data_dir``."""
    assert_same_rows(actual, connect_duckdb(data_dir).sql(sql).to_arrow_table())
