"""Exact token counts using a two-tier, map-side lookup.

The first tier is a broadcast table of token counts for frequent pre-tokens. The second is a per-worker
cache, which calls the tokenizer for pre-tokens missing from the table. Pre-tokens are never shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.frames import text_or_empty
from tallyhouse.llm.piece_table import KEY_BYTES, PieceHashTable, build_piece_keys
from tallyhouse.llm.spans import Spans, segment_sums
from tallyhouse.llm.tokenizer import Tokenizer
from tallyhouse.llm.workers import (
    byte_sizes,
    prepare_workers,
    iter_text_chunks,
    with_text_metrics,
)
from tallyhouse.plans.scratch import materialize_with_metric

# Number of pre-token frequency summaries merged per task.
FAN_IN = 64

TOKEN_COUNT_SCHEMA = pa.schema({"n_bytes": pa.int64(), "n_tokens": pa.int64()})
_FREQUENCY_SCHEMA = pa.schema({"values": pa.string(), "counts": pa.int64()})


@dataclass(frozen=True)
class FrequentLengths:
    """A fixed-size lookup table from pre-token to token count, using at most 41 bytes per entry."""

    table: PieceHashTable
    lengths: np.ndarray

    @classmethod
    def of(cls, pre_tokens: pa.Array, tokenizer: Tokenizer) -> "FrequentLengths":
        pieces = Spans.of(pre_tokens)
        table = PieceHashTable(len(pieces))
        table.add(build_piece_keys(pieces))
        lengths = np.append(
            tokenizer.count(pieces), 0
        )  # Trailing sentinel for lookup misses (index -1).
        return cls(table, lengths.astype(np.min_scalar_type(lengths.max())))

    def count(self, texts: pa.Array, tokenizer: Tokenizer) -> np.ndarray:
        pieces, bounds = tokenizer.pre_tokens(texts)
        indices = self.table.find(build_piece_keys(pieces))
        lengths = self.lengths[indices].astype(np.int64)
        misses = np.flatnonzero(indices < 0)
        lengths[misses] = tokenizer.count(pieces[misses])
        return segment_sums(lengths, bounds)


def _get_most_frequent(freqs: pa.Table, entries: int) -> pa.Table:
    totals = (
        freqs.group_by("values", use_threads=False)
        .aggregate([("counts", "sum")])
        .rename_columns(_FREQUENCY_SCHEMA.names)
    )
    return totals.take(
        pc.array_sort_indices(totals["counts"].combine_chunks(), order="descending")[
            :entries
        ]
    )


def _merge_top_counts(
    batches: Iterable[pa.RecordBatch], entries: int
) -> Iterator[pa.RecordBatch]:
    """Merge frequency counts in bounded memory, evicting the least frequent pre-tokens when the buffer is full."""
    buffer = _FREQUENCY_SCHEMA.empty_table()
    for batch in batches:
        buffer = pa.concat_tables([buffer, pa.table(batch).cast(_FREQUENCY_SCHEMA)])
        if buffer.num_rows > 2 * entries:
            buffer = _get_most_frequent(buffer, entries)
    yield from _get_most_frequent(buffer, entries).to_batches()


def build_frequent_lengths(
    docs: DataFrame, tokenizer: Tokenizer, text: str = "text", entries: int = 250_000
) -> FrequentLengths:
    """Build the first-tier lookup table from all texts.

    Each task keeps counts for at most `entries` pre-tokens, and these summaries are merged by tree reduction
    without a shuffle. The selected entries affect only which tier serves a pre-token, never the token counts.
    """
    prepare_workers(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = from_arrow_schema(_FREQUENCY_SCHEMA)

    def count_pre_tokens(chunk: pa.RecordBatch) -> pa.RecordBatch:
        pieces, _ = broadcast_tokenizer.value.pre_tokens(chunk["text"])
        return pa.RecordBatch.from_struct_array(
            pieces[pieces.lengths < KEY_BYTES].strings().value_counts()
        )

    texts = docs.select(text_or_empty(text).alias("text"))
    summaries, n_rows = materialize_with_metric(
        texts.mapInArrow(
            lambda batches: _merge_top_counts(
                map(count_pre_tokens, iter_text_chunks(batches)), entries
            ),
            schema,
        )
    )
    while n_rows > entries:
        coalesced = summaries.coalesce(math.ceil(n_rows / (FAN_IN * entries)))
        summaries, n_rows = materialize_with_metric(
            coalesced.mapInArrow(
                lambda batches: _merge_top_counts(batches, entries), schema
            )
        )
    return FrequentLengths.of(
        summaries.select("values").toArrow()["values"].combine_chunks(), tokenizer
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text: str = "text",
    lookup: FrequentLengths | None = None,
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens`, the tokenizer library's count for the whole text without special tokens.

    Pass `lookup` to reuse one table across inputs, or for a streaming DataFrame. A null text is treated as empty
    and has no tokens. Every row is counted, including duplicates, and empty input gives empty output. Other
    columns are preserved unless they share a name with an output column.
    """
    broadcast_tiers = docs.sparkSession.sparkContext.broadcast(
        (lookup or build_frequent_lengths(docs, tokenizer, text), tokenizer)
    )

    def count_batch(texts: pa.Array) -> dict:
        table, cached_tokenizer = broadcast_tiers.value
        return {
            "n_bytes": byte_sizes(texts),
            "n_tokens": table.count(texts, cached_tokenizer),
        }

    return with_text_metrics(docs, text, count_batch, TOKEN_COUNT_SCHEMA)
