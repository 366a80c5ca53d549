"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the
optimizer accurate size statistics, so Spark broadcasts it only when it is actually small.
"""

import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import is_local
from tallyhouse.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
    )


@cache
def _get_session_folder(spark: SparkSession, shared: str) -> TemporaryFolder:
    return TemporaryFolder(spark, shared)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up with the current `scratch_scope`, or otherwise on application exit."""
    folder = _scope_folder.get() or _get_session_folder(spark, shared_folder(spark))
    return f"{folder.uri}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a `with` block's intermediate tables on exit, so long-running jobs do not fill the disk."""
    folder = TemporaryFolder(spark, shared_folder(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def union_materialized(tables: Sequence[DataFrame]) -> DataFrame:
    """Union materialized tables with the same schema in a single scan to keep the query plan small."""
    files = [unquote(file) for table in tables for file in table.inputFiles()]
    return tables[0].sparkSession.read.schema(tables[0].schema).parquet(*files)


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a scratch path and read it back, using the `reader` session if given."""
    spark = reader or df.sparkSession
    path = new_scratch_path(spark)
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(
    df: DataFrame, metric: Column | None = None, reader: SparkSession | None = None
) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and compute an aggregate metric (the row count by default) in the same pass.

    The metric may be a number or an array of numbers.
    """
    observation = Observation()
    aggregate = F.count(F.lit(1)) if metric is None else metric
    table = materialize(
        df.observe(observation, F.to_json(F.array(aggregate)).alias("value")), reader
    )
    return table, json.loads(observation.get["value"])[0]
