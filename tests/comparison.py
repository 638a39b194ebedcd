"""Helpers for comparing a job's output with a DuckDB query over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RELATIVE_TOLERANCE = 1e-6
ABSOLUTE_TOLERANCE = 1e-9


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a SQL query against the tables in ``data_dir`` and return the result."""
    with connect(data_dir) as connection:
        return pa.table(connection.sql(query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and allowing float tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.schema.names if name not in float_cols]
    actual, expected = (
        _sort_table(table, exact_cols, float_cols) for table in (actual, expected)
    )
    for name in actual.schema.names:
        left, right = actual[name], expected[name]
        if name in float_cols:
            equal = np.isclose(left, right, RELATIVE_TOLERANCE, ABSOLUTE_TOLERANCE)
        else:
            equal = pc.equal(left, right).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(equal | pc.and_(left.is_null(), right.is_null()).to_numpy())
        )
        assert not len(mismatches), (
            f"{len(mismatches)} rows differ in {name}, the first being "
            f"{actual.take(mismatches[:1]).to_pylist()} and "
            f"{expected.take(mismatches[:1]).to_pylist()}"
        )


def _sort_table(
    table: pa.Table, exact_cols: list[str], float_cols: list[str]
) -> pa.Table:
    """Sort by ``exact_cols``, breaking ties with ``float_cols`` rounded to float32."""
    rounded = {name: table[name].cast(pa.float32(), safe=False) for name in float_cols}
    keys = pa.table({name: table[name] for name in exact_cols} | rounded)
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.schema.names])
    )
