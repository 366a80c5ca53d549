"""Trailing windows computed by aggregation, avoiding a sliding window that would run in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.frames import union_all


def explode_trailing_window(
    daily: DataFrame, date_col: str, days: int, output_col: str
) -> DataFrame:
    """Emit each daily row once per trailing `days`-day window containing it, with the end date in `output_col`.

    Every date from the table's first to its last also gets a null-padded row, so the output has no gaps.
    """
    bounds = daily.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    date_spine = bounds.select(F.explode(F.sequence("first", "last")).alias(output_col))
    last_window_end = F.least(
        F.date_add(date_col, days - 1), bounds.select("last").scalar()
    )
    exploded = daily.withColumn(output_col, last_window_end).withColumn(
        output_col, F.explode(F.sequence(date_col, output_col))
    )
    return union_all([date_spine, exploded])
