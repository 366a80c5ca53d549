"""Helpers for running numpy code in Spark tasks on size-bounded chunks of text."""

import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.frames import text_or_empty, with_struct_fields
from tallyhouse.plans.scratch import shared_folder
from tallyhouse.session import JOB_SETTINGS, apply_defaults
from tallyhouse.sources.filesystem import TemporaryFolder

CHUNK_BYTES = 2**20
# Per-row overhead added to the text size, which caps a chunk of very short texts at 2,048 rows.
ROW_BYTES = 512
# Spark's default 64 MB Arrow batches are buffered several times in off-heap memory during transfer to Python.
WORKER_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES)}

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size for Python workers and make this package importable on them."""
    apply_defaults(spark, JOB_SETTINGS | WORKER_SETTINGS)
    package_dir = Path(__file__).parents[1]
    if (
        spark.sparkContext in _prepared_contexts or not package_dir.is_dir()
    ):  # Archive already shipped via --py-files.
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for file in package_dir.rglob("*.py"):
            archive.write(file, file.relative_to(package_dir.parent))
    location = (
        TemporaryFolder(spark, shared_folder(spark))
        / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    location.create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(location.uri)
    _prepared_contexts.add(spark.sparkContext)


def chunk_slices(sizes: np.ndarray) -> list[slice]:
    """Return slices that group rows of the given byte sizes into chunks of about `CHUNK_BYTES`. No row is split."""
    padded_sizes = sizes.astype(np.int64) + ROW_BYTES
    chunk_ids = (np.cumsum(padded_sizes) - padded_sizes) // CHUNK_BYTES
    offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    return [slice(start, end) for start, end in pairwise(offsets)]


def byte_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of their `text` column, which must be non-null."""
    for batch in batches:
        if batch.num_rows:
            yield from (batch[rows] for rows in chunk_slices(byte_sizes(batch["text"])))


def with_text_metrics(
    df: DataFrame,
    text_col: str,
    metrics_fn: Callable[..., dict],
    schema: pa.Schema,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in `schema` by applying `metrics_fn` to each chunk of texts.

    Only the texts and `extra_cols` are sent to Python. `metrics_fn` receives `extra_cols` as additional arguments.
    """
    prepare_workers(df.sparkSession)

    @F.arrow_udf(from_arrow_schema(schema))
    def compute_metrics(*columns: pa.Array) -> pa.Array:
        slices = chunk_slices(byte_sizes(columns[0]))
        chunks = [
            pa.record_batch(
                metrics_fn(*(column[rows] for column in columns)), schema=schema
            )
            for rows in slices
        ]
        return pa.concat_batches(chunks).to_struct_array()

    # Mark the UDF nondeterministic, or the optimizer would inline it into filters on its result and run it twice.
    return with_struct_fields(
        df,
        compute_metrics.asNondeterministic()(text_or_empty(text_col), *extra_cols),
        schema.names,
    )
