"""Spark session setup and the settings that jobs rely on."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # Split skewed join keys across tasks, even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow request bodies with duplicate keys to be parsed; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings for sessions created by the library. They do not affect results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The next three reduce planning and codegen overhead, which iterative jobs incur on every iteration.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Check whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session and return their names."""
    unset = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, settings[name])
    return unset


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Call `apply_defaults` on entering a `with` block and unset the applied settings on exit."""
    applied = apply_defaults(spark, settings)
    try:
        yield
    finally:
        for name in applied:
            spark.conf.unset(name)
