"""Small helpers for writing Spark SQL expressions."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def named_columns(**expressions: str) -> list[Column]:
    """Build one column per SQL expression, aliased to its keyword."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def with_expressions(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns from SQL expressions, like ``withColumns``."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def with_expensive_expressions(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add columns that are computed once per row, even when later filters use them.

    Catalyst inlines a projected expression into every filter that references it, which would repeat expensive
    parsing. Generator output is never inlined this way.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"struct({fields}) AS _once").selectExpr(
        "* EXCEPT (_once)", "inline(array(_once))"
    )


def is_in(column: str, constants: Iterable[int | str]) -> str:
    """Build an ``IN`` predicate over a short list of integers or simple strings."""
    return f"{column} IN ({', '.join(map(repr, constants))})"


def double(value: float | None) -> str:
    """Format ``value`` as a double literal without losing precision."""
    if value is None:
        return "double(NULL)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def array(elements: Iterable[object]) -> str:
    """Build an array from the given SQL expressions."""
    return f"array({', '.join(map(str, elements))})"


def stack(entries: Mapping[str, str], *columns: str) -> str:
    """Build a ``stack`` generator with one row per entry: its name, then its comma-separated expressions."""
    values = ", ".join(
        f"{name!r}, {expressions}" for name, expressions in entries.items()
    )
    return f"stack({len(entries)}, {values}) AS ({', '.join(columns)})"


def clip(value: str, low: float, high: float) -> str:
    """Clip ``value`` to ``[low, high]``."""
    return f"least(greatest({value}, {double(low)}), {double(high)})"


def is_finite(value: str) -> str:
    """Check that ``value`` is not null, NaN or infinite."""
    return f"abs({value}) < double('inf')"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or either one is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def week_start(timestamp: str) -> str:
    """Truncate a ``timestamp_ntz`` to the Monday of its week, regardless of the session time zone."""
    return f"trunc(to_date({timestamp}), 'week')"


def hour_start(timestamp: str) -> str:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert it through the session time zone."""
    return f"CAST(to_date({timestamp}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"
