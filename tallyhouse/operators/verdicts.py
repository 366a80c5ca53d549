"""Validation result helpers. Validators never raise on bad input; they add a `message`, null for accepted rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows without an error message."""
    return validated.filter(F.col("message").isNull())


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows with an error message."""
    return validated.filter(F.col("message").isNotNull())


def if_accepted(value: Column | str) -> Column:
    """Return `value` for accepted rows and null otherwise. A column passed by name keeps that name."""
    if isinstance(value, str):
        return if_accepted(F.col(value)).alias(value)
    return F.when(F.col("message").isNull(), value)


def first_error(order_col: str) -> Column:
    """Aggregate to the message of the group's first rejected row by `order_col`, or null if all rows pass."""
    return F.min_by("message", F.when(F.col("message").isNotNull(), F.col(order_col)))
