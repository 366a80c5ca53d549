"""Skew-resistant row numbers, running sums and previous values.

A window function sorts each group in a single task, which fails for a global ranking or for a hot key
such as a customer with a third of all rows. These helpers range-partition rows by group and sort key,
so a large group spans many partitions. Windows run within each partition (`_slice`), and a group's
state is carried forward as a single summary row per partition.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.plans.scratch import materialize, materialize_with_metric

Ordering = Sequence[Column | str]


def _materialize_range_partitions(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize each row's partition id as `_slice`, since range boundaries are resampled on every evaluation."""
    partitioned, max_id = materialize_with_metric(
        df.withColumn("_slice", F.spark_partition_id()), F.max("_slice")
    )
    return partitioned, (max_id or 0) + 1


def with_global_row_number(
    df: DataFrame, order_by: Ordering, output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers in global sort order, starting at `first`. The result is cheap to read again."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned, num_partitions = _materialize_range_partitions(
        sorted_df.withColumn("_row", F.monotonically_increasing_id())
    )

    # `_row` is consecutive within a partition, so one offset per partition converts it to a global row number.
    offsets = [first] * num_partitions
    if num_partitions > 1:
        position = first
        for partition_id, first_row, row_count in sorted(
            partitioned.groupBy("_slice").agg(F.min("_row"), F.count("*")).collect()
        ):
            offsets[partition_id] = position - first_row
            position += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        F.col("_slice")
    ]
    return partitioned.withColumn(output_col, F.col("_row") + offset).drop(
        "_slice", "_row"
    )


class _Accumulator(NamedTuple):
    """Defines how a prefix scan accumulates a value within a group."""

    over_rows: Callable[[str], Column]  # The window function.
    last_row: int  # Upper bound of the window frame, relative to the current row.
    of_slice: Callable[
        [str], Column
    ]  # Per-partition aggregate carried into later partitions.
    merge: Callable[
        [Column, Column], Column
    ]  # Combines the carry from earlier partitions with the local result.


def _prefix_scan(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    values: dict[str, Column],
    accumulator: _Accumulator,
) -> DataFrame:
    range_partitioned = df.withColumns(values).repartitionByRange(*group_by, *order_by)
    partitioned, num_partitions = _materialize_range_partitions(
        range_partitioned.withColumn("_group", F.struct(*(group_by or [F.lit(0)])))
    )

    window_keys = ["_slice", "_group"]
    local_window = (
        Window.partitionBy(*window_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, accumulator.last_row)
    )
    repartitioned = partitioned.repartitionById(num_partitions, "_slice")
    local_scan = repartitioned.withColumns(
        {name: accumulator.over_rows(name).over(local_window) for name in values}
    )
    if num_partitions == 1:
        return local_scan.drop(*window_keys)

    # Only a partition's first and last group can extend beyond it, so both broadcasts have at most two rows per partition.
    group_bounds = F.array(F.min("_group"), F.max("_group"))
    boundary_groups = (
        partitioned.groupBy("_slice")
        .agg(group_bounds.alias("ends"))
        .select("_slice", F.explode("ends").alias("_group"))
    )
    partial_aggs = (
        partitioned.join(F.broadcast(boundary_groups), window_keys, "left_semi")
        .groupBy(*window_keys)
        .agg(*[accumulator.of_slice(name).alias(name) for name in values])
    )
    carry_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = F.struct(
        *[accumulator.over_rows(name).over(carry_window).alias(name) for name in values]
    )
    return (
        local_scan.join(
            F.broadcast(partial_aggs.select(*window_keys, carry.alias("_carried"))),
            window_keys,
            "left",
        )
        .withColumns(
            {
                name: accumulator.merge(F.col("_carried")[name], F.col(name))
                for name in values
            }
        )
        .drop(*window_keys, "_carried")
    )


def with_running_sums(
    df: DataFrame, group_by: Sequence[str], order_by: Ordering, **values: Column
) -> DataFrame:
    """Add a per-group running sum of each named value, including the current row. Values must not be null."""
    accumulator = _Accumulator(
        F.sum,
        Window.currentRow,
        F.sum,
        lambda carry, local: F.coalesce(carry + local, local),
    )
    return _prefix_scan(df, group_by, order_by, values, accumulator)


def with_group_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Ordering, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_sums(df, group_by, order_by, **{output_col: F.lit(1)})


def with_previous_non_null(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add a column per named expression with its latest non-null value among the group's preceding rows.

    Applied to the union of two logs, this is an as-of join that avoids a per-group Cartesian product.
    """
    accumulator = _Accumulator(
        over_rows=lambda name: F.last(name, ignorenulls=True),
        last_row=-1,
        of_slice=lambda name: F.max_by(
            name, F.when(F.col(name).isNotNull(), F.struct(*order_by))
        ),
        merge=lambda carry, local: F.coalesce(local, carry),
    )
    return _prefix_scan(df, group_by, order_by, values, accumulator)


def with_page_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    page_size: int,
    output_col: str,
) -> DataFrame:
    """Add a 0-based page number that splits each ordered group into pages of `page_size` rows.

    Only groups that exceed one page are sorted. The group columns must not be null.
    """
    keys = list(group_by)
    rows = materialize(df.withColumn(output_col, F.lit(0)))
    large_groups, large_group_count = materialize_with_metric(
        rows.groupBy(*keys).count().filter(F.col("count") > page_size)
    )
    if large_group_count == 0:
        return rows
    ranked = with_group_row_number(
        rows.join(large_groups, keys, "left_semi"), keys, order_by, output_col
    )
    paged = ranked.withColumn(
        output_col,
        F.call_function("div", F.col(output_col) - 1, F.lit(page_size)).cast("int"),
    )
    return rows.join(large_groups, keys, "left_anti").unionByName(paged)
