"""Read and write a corpus as a folder of bit-packed token shards, ordered by `doc_id`.

Each task attempt writes its shards under unique file names. Spark then commits a manifest that lists
the files from successful attempts, so a lost executor can only leave orphan files that are never read.
"""

import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.frames import text_or_empty
from tallyhouse.llm.token_shards import ShardReader, ShardWriter
from tallyhouse.llm.tokenizer import Tokenizer
from tallyhouse.llm.workers import prepare_workers, iter_text_chunks
from tallyhouse.plans.frames import repartition_for_fanout
from tallyhouse.plans.ordered import with_running_sums
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.filesystem import Location

MANIFEST = "manifest"

_SHARD_INT_COLUMNS = (
    "slice",
    "shard",
    "n_documents",
    "n_tokens",
    "first_doc_id",
    "last_doc_id",
)
_SHARD_SCHEMA = pa.schema(
    {"file": pa.string()} | dict.fromkeys(_SHARD_INT_COLUMNS, pa.int64())
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def ids_as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the token ids between consecutive offsets as little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _resolve_file_system(hadoop_uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(hadoop_uri.replace("s3a://", "s3://", 1), safe="/:@")
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int,
    shard_tokens: int = 2**27,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the ids at the vocabulary's minimum bit width.

    `folder` must be accessible to all executors and must not already contain a corpus. A shard is closed after
    the first block that brings it to `shard_tokens`; documents are never split across shards. A null text is
    treated as empty and produces only `end_id`. Rows with a null `doc_id` sort first, and rows with a duplicate
    `doc_id` are all written, ordered by text. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    target = Location(spark, folder)
    if (target / MANIFEST).exists():
        raise FileExistsError(f"{target.uri} already holds a corpus.")
    target.make_folder()
    prepare_workers(spark)
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    uri = target.uri
    width = max(tokenizer.size - 1, end_id, 1).bit_length()

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_file_system(uri)
        chunks = iter_text_chunks(batches)
        partition_id = TaskContext.get().partitionId()
        for shard_idx, first_chunk in enumerate(chunks):
            file_name = f"{partition_id:06d}-{shard_idx:04d}-{uuid.uuid4().hex}.tokens"
            with fs.open_output_stream(f"{path}/{file_name}") as file:
                writer = ShardWriter(file, width)
                for chunk in chain([first_chunk], chunks):
                    writer.add_block(
                        chunk["doc_id"],
                        *tokenizer_bc.value.encode_documents(chunk["text"], end_id),
                    )
                    if writer.n_tokens >= shard_tokens:
                        break
                shard_metadata = {
                    "file": file_name,
                    "slice": partition_id,
                    "shard": shard_idx,
                } | writer.finish()
            yield pa.RecordBatch.from_pylist([shard_metadata], _SHARD_SCHEMA)

    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards = materialize(
        sorted_texts.mapInArrow(write_shards, from_arrow_schema(_SHARD_SCHEMA))
    )
    manifest = with_running_sums(
        shards, [], ["slice", "shard"], start=F.col("n_tokens")
    )
    manifest.withColumn("start", F.col("start") - F.col("n_tokens")).write.parquet(
        (target / MANIFEST).uri
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) for each stored document, where `start` is its global token offset.

    `ids` contains little-endian unsigned 32-bit integers.
    """
    prepare_workers(spark)
    uri = Location(spark, folder).uri

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_file_system(uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{shard['file']}") as file:
                for doc_ids, offsets, ids in ShardReader(file).blocks():
                    binary_ids = ids_as_binary(ids, offsets - offsets[0])
                    columns = [
                        doc_ids,
                        shard["start"] + offsets[:-1],
                        np.diff(offsets),
                        binary_ids,
                    ]
                    yield pa.record_batch(columns, schema=_DOCUMENT_SCHEMA)

    shards = spark.read.parquet(f"{uri}/{MANIFEST}").select("file", "start")
    return repartition_for_fanout(shards, "file").mapInArrow(
        read_shards, from_arrow_schema(_DOCUMENT_SCHEMA)
    )
