"""Helpers for formatting SQL literals and building columns from named SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def double(value: float) -> str:
    """Format a SQL double literal. Without the suffix, Spark would parse 0.95 as a decimal."""
    return f"{float(value)!r}D"


def double_array(values: Iterable[float]) -> str:
    return f"array({', '.join(map(double, values))})"


def string(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def with_expr_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the original input columns."""
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in expressions.items()]
