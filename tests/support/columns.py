"""Helper for checking each job's output schema contract."""

from pyspark.sql import DataFrame


def get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
