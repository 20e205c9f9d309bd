"""Helpers for querying a data folder with DuckDB and comparing tables regardless of row order."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.schemas import TABLE_SCHEMAS

# The two engines may break rounding ties in a score in opposite directions.
_PREDICTION_TOLERANCE = 1.0001e-6


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return conn


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, within floating-point tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        assert all(
            _values_match(col, row[col], expected_row[col]) for col in expected_row
        ), f"{row} != {expected_row}"


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(column: str, actual: object, expected: object) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    atol = _PREDICTION_TOLERANCE if column.endswith("probability") else 1e-12
    return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=atol) or (
        math.isnan(actual) and math.isnan(expected)
    )
