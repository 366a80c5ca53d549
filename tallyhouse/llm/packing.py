"""Hierarchical best-fit bin packing of documents into training sequences.

Groups of bounded size are packed in parallel, and their nearly full bins are finalized. The remaining bins
become the next round's items and are repacked with those of other groups, as in a tree reduction, until one is left.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.frames import broadcast_if_small, unused_column_name, text_or_empty
from tallyhouse.llm.spans import concat_ranges
from tallyhouse.llm.token_files import ids_as_binary
from tallyhouse.llm.tokenizer import Tokenizer
from tallyhouse.llm.workers import prepare_workers, iter_text_chunks
from tallyhouse.plans.scratch import materialize_with_metric

# Estimated size of one piece's placement row in a broadcast table.
PLACE_BYTES = 128

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, eos_token_id: int, capacity: int
) -> DataFrame:
    """Tokenize each `text`, append `eos_token_id` and split the result only if it exceeds `capacity` tokens.

    Returns (doc_id, piece, start, length, ids), where `ids` holds little-endian unsigned 32-bit integers.
    Null text is treated as empty and yields a piece with only the EOS token. Rows with a null or duplicate
    `doc_id` are processed normally. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            ids, doc_offsets = broadcast_tokenizer.value.encode_documents(
                chunk["text"], eos_token_id
            )
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            row = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece = concat_ranges(0, piece_counts)
            offsets = np.append(doc_offsets[row] + piece * capacity, len(ids))
            columns = [
                chunk["doc_id"].take(row),
                piece,
                piece * capacity,
                np.diff(offsets),
                ids_as_binary(ids, offsets),
            ]
            yield pa.record_batch(columns, schema=_PIECE_SCHEMA)

    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    return texts.mapInArrow(tokenize_batches, from_arrow_schema(_PIECE_SCHEMA))


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin with enough free space.

    Returns each item's bin id and its offset within that bin. A bin's id is the index of its first item.
    """
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_spaces: list[int] = []  # Distinct amounts of free space, sorted ascending.
    bins, offsets = [], []
    for item_index, length in enumerate(lengths):
        best_fit_index = bisect_left(free_spaces, length)
        if best_fit_index == len(free_spaces):
            bin_id, free_space = item_index, capacity
        else:
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bins, offsets


def _pack_groups(items: DataFrame, n_groups: int, capacity: int) -> DataFrame:
    """Hash (item, length) rows into groups, pack each by best-fit decreasing and return (item, bin, offset, fill)."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        item_ids = group["item"].to_numpy()
        lengths = group["length"].to_numpy()
        bins, offsets = pack_best_fit(lengths.tolist(), capacity)
        bin_loads = np.bincount(bins, lengths).astype(np.int64)
        return pa.table(
            {
                "item": item_ids,
                "bin": item_ids[bins],
                "offset": offsets,
                "fill": bin_loads[bins],
            }
        )

    grouped = items.withColumn(
        "group", F.pmod(F.xxhash64("item"), F.lit(n_groups))
    ).groupBy("group")
    return grouped.applyInArrow(
        pack_group, "item bigint, bin bigint, offset bigint, fill bigint"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    fill_threshold: float = 0.998,
    group_items: int = 50_000,
    fan_in: int = 16,
) -> DataFrame:
    """Add `sequence_id` and a contiguous `offset` to rows with a `length`, so that no sequence exceeds `capacity`.

    A bin is finalized once its fill ratio reaches `fill_threshold`. Each round divides the number of groups by
    `fan_in`, while limiting each group to roughly `group_items` items. Packing therefore also stops when the number
    of open bins no longer decreases, e.g. when all are over half full. Only ids and lengths are shuffled in each round.

    Every row is placed exactly once, including duplicates; ties in length are broken by read order. A null length
    is treated as 0, and a length that is negative or exceeds `capacity` raises ValueError. Empty input produces
    empty output. Other columns are preserved unless they share a name with an output column.
    """
    prepare_workers(pieces.sparkSession)
    join_key = unused_column_name(pieces, "item")
    length = F.coalesce(F.col("length").cast("bigint"), F.lit(0))
    pieces_with_id, (n_pieces, n_invalid) = materialize_with_metric(
        pieces.drop("sequence_id", "offset").withColumn(
            join_key, F.monotonically_increasing_id()
        ),
        F.array(F.count("*"), F.count_if(~length.between(0, capacity))),
    )
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have a length outside 0 to {capacity}.")

    is_open_bin = (F.col("item") == F.col("bin")) & (
        F.col("fill") < fill_threshold * capacity
    )
    items = pieces_with_id.select(F.col(join_key).alias("item"), length.alias("length"))
    n_groups = max(math.ceil(n_pieces / group_items), 1)
    rounds = []
    while True:
        packed, n_items = materialize_with_metric(
            _pack_groups(items, n_groups, capacity), F.count_if(is_open_bin)
        )
        rounds.append(packed.drop("fill"))
        next_n_groups = max(
            math.ceil(n_groups / fan_in), math.ceil(n_items / group_items)
        )
        if n_items < 2 or next_n_groups > 0.9 * n_groups:
            break
        items = packed.where(is_open_bin).select("item", F.col("fill").alias("length"))
        n_groups = next_n_groups

    # Resolve placements from the last round back to the first, so that only the final join is large.
    placements = rounds.pop()
    for previous_round in reversed(rounds):
        placements = previous_round.join(
            placements.toDF("bin", "merged_into", "shift"), "bin", "left"
        ).select(
            "item",
            F.coalesce("merged_into", "bin"),
            F.col("offset") + F.coalesce("shift", F.lit(0)),
        )
    placements = broadcast_if_small(
        placements.toDF(join_key, "sequence_id", "offset"), n_pieces * PLACE_BYTES
    )
    return pieces_with_id.join(placements, join_key).drop(join_key)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into (sequence_id, length, ids, pieces); `pieces` holds attention mask boundaries."""
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"])
            ).alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )
