"""Helpers for combining DataFrames and controlling how Spark executes them."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns behind an optimizer barrier so that each is evaluated once.

    Predicate pushdown inlines a plain projection into every filter that uses it, which would parse a
    request body or normalize a name several times. Generator output is not inlined.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    struct_col = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(*passthrough_cols, F.inline(F.array(struct_col)))


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that a hot key in `left` is split across many tasks.

    Adaptive query execution splits a skewed partition only when both sides come directly from a shuffle.
    If one side was just aggregated by the join key, Spark reuses its partitioning and the hot key stays
    in one task. Projecting the join keys as new columns forces a separate shuffle for that side.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return left.join(
        with_columns_once(right, **{key: F.col(key) for key in join_keys}),
        join_keys,
        how,
    )


def semi_join(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Return the rows of `df` whose join key occurs in `keys`. Handles skew on either side."""
    return skew_join(df, keys.select(on).distinct(), on, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Return the rows of `df` whose join key does not occur in `keys`."""
    return skew_join(df, keys.select(on).distinct(), on, "left_anti")


def hash_to_bitmask(value: Column | str) -> Column:
    """Return a 64-bit mask with a single bit set, selected by the value's hash."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.pmod(F.xxhash64(value), F.lit(64)).cast("int"),
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a fan-out step.

    Spark sizes tasks by their input and would otherwise coalesce these small partitions into a few slow tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
