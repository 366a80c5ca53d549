"""Aggregation and validation expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value`, optionally filtered by `where`. Return 0 if there are no non-null values."""
    column = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(column if where is None else F.when(where, column)), F.lit(0)
    )


def first_error_message(*rules: tuple[Column, Column | str]) -> Column:
    """Return the message of the first matching `(condition, message)` rule, or null if none matches."""
    (condition, message), *remaining_rules = rules
    case_expr = F.when(condition, message)
    for condition, message in remaining_rules:
        case_expr = case_expr.when(condition, message)
    return case_expr
