"""Helpers for reading tables and adding output columns to a DataFrame without affecting its other columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.scratch import materialize_with_metric
from tallyhouse.session import JOB_SETTINGS, apply_defaults

BROADCAST_THRESHOLD_BYTES = 32 * 2**20


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    apply_defaults(spark, JOB_SETTINGS)
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing any columns with the same names."""
    temp_col = unused_column_name(df, "record")
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in fields})
        .drop(temp_col)
    )


def filter_by_derived_columns(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter by a condition on the columns that `transform` adds or replaces, returning the original rows unchanged."""
    original_row_col = unused_column_name(df, "row")
    return (
        transform(df.withColumn(original_row_col, F.struct("*")))
        .filter(condition)
        .select(f"{original_row_col}.*")
    )


def text_or_empty(col_name: str) -> Column:
    """Cast a column to a string Python can decode: null becomes empty, invalid UTF-8 becomes replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if `size_bytes` is at most `BROADCAST_THRESHOLD_BYTES`.

    Larger DataFrames use a shuffle join, where adaptive query execution splits skewed partitions on the other side.
    """
    apply_defaults(df.sparkSession, JOB_SETTINGS)
    return F.broadcast(df) if size_bytes <= BROADCAST_THRESHOLD_BYTES else df


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a lookup table, estimate its size and apply `broadcast_if_small`."""
    lookup_df, size_bytes = materialize_with_metric(
        df, F.sum(F.octet_length(F.to_json(F.struct(*df.columns))) + 32)
    )
    return broadcast_if_small(lookup_df, size_bytes or 0)
