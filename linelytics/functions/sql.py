"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_columns(*exprs: str) -> list[Column]:
    """Convert SQL expression strings to Columns for DataFrame methods that require them, such as `agg`."""
    return [F.expr(expr) for expr in exprs]


def literal(value: str | int | float | date | datetime) -> str:
    """Render a Python value as a typed, safely quoted SQL literal."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_LTZ '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value!r}D" if isinstance(value, float) else f"{value:d}L"


def is_in(value: str, choices: Iterable) -> str:
    """Build a `value IN (choices)` predicate, or `false` if `choices` is empty."""
    in_list = ", ".join(literal(choice) for choice in choices)
    return f"({value} IN ({in_list}))" if in_list else "false"


def value_if(condition: str, value: str) -> str:
    """Return `value` where `condition` is true, otherwise null."""
    return f"IF({condition}, {value}, NULL)"


def sum_exprs(*columns: str) -> list[str]:
    """Build a sum aggregate for each column, aliased to the column's name."""
    return [f"sum({column}) AS {column}" for column in columns]


def zero_fill_exprs(*columns: str) -> list[str]:
    """Build projections that replace nulls with 0 in each column."""
    return [f"coalesce({column}, 0) AS {column}" for column in columns]
