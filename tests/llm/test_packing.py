"""Tests for sequence packing: each token is placed once, without gaps, in a near-optimal number of sequences."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.jobs import packed_pieces
from tallyhouse.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from tallyhouse.llm.tokenizer import load_tokenizer
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, checksum, create_df
from tests.support.tables import rows


def count_gapless_sequences(packed, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed.fillna(0, "length"), "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_best_fit_selects_fullest_bin_that_fits():
    lengths = [random.Random(seed).randint(0, 100) for seed in range(500)]
    loads = {}
    for length, bin_id, offset in zip(lengths, *pack_best_fit(lengths, 100)):
        assert (
            offset
            == loads.get(bin_id, 0)
            == max((load for load in loads.values() if load + length <= 100), default=0)
        )
        loads[bin_id] = offset + length


def test_merging_open_bins_across_small_groups_is_near_optimal(scattered):
    lengths = [
        min(int(random.Random(seed).expovariate(1 / 150)) + 1, 1000)
        for seed in range(2000)
    ]
    packed = pack_pieces(
        create_df(scattered, "length int", zip(lengths)), 1000, group_items=40, fan_in=4
    )
    assert rows(packed, "length") == sorted(zip(lengths))
    assert count_gapless_sequences(packed, 1000) <= 1.03 * sum(lengths) / 1000


def test_terminates_when_no_items_can_share_a_bin(spark):
    assert (
        count_gapless_sequences(
            pack_pieces(
                create_df(spark, "length int", [(6,)] * 200), 10, group_items=20
            ),
            10,
        )
        == 200
    )


def test_sequences_preserve_all_token_ids_for_edge_case_rows(spark):
    tokenizer = load_tokenizer("word_bpe_49k.json")
    docs = [*enumerate(EDGE_CASE_TEXTS), (None, "a " * 15), (4, "one")]
    pieces = tokenize_into_pieces(
        create_df(spark, f"{DOCS_SCHEMA}, length int", [(*doc, 99) for doc in docs]),
        tokenizer,
        1,
        16,
    )
    actual = []
    for sequence in assemble_sequences(pack_pieces(pieces, 16)).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        actual += [
            (span.doc_id, span.piece, ids[span.offset : span.offset + span.length])
            for span in sequence.pieces
        ]
    encoded = [
        (doc_id, [*tokenizer.encode_whole(text or ""), 1]) for doc_id, text in docs
    ]
    expected = [
        (doc_id, i // 16, ids[i : i + 16])
        for doc_id, ids in encoded
        for i in range(0, len(ids), 16)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_handles_null_lengths_column_collisions_oversized_items_and_empty_input(spark):
    packed = pack_pieces(
        create_df(
            spark,
            "length int, offset string, _item int",
            [(None, "old", 1), (5, "old", 2)],
        ),
        5,
    )
    assert count_gapless_sequences(packed, 5) == 1 and rows(
        packed, "_item", "offset"
    ) == [(1, 5), (2, 0)]
    assert rows(pack_pieces(create_df(spark, "length int", []), 5)) == []
    with pytest.raises(ValueError, match="outside"):
        pack_pieces(create_df(spark, "length int", [(6,)]), 5)


def test_job_splits_only_long_documents_and_minimizes_sequence_count(
    spark, data_folder
):
    source = str(data_folder / "sf0.001")
    tokenizer = load_tokenizer("word_bpe_49k.json")
    expected = []
    for doc in pq.read_table(f"{source}/documents.parquet").to_pylist():
        ids = [*tokenizer.encode_whole(doc["text"]), 1]
        pieces = [ids[start : start + 4096] for start in range(0, len(ids), 4096)]
        expected += [
            (doc["doc_id"], i, i * 4096, len(piece), checksum(piece))
            for i, piece in enumerate(pieces)
        ]
    packed = packed_pieces(spark, source)
    assert {name for name, dtype in packed.dtypes if dtype != "bigint"} == {"piece"}
    assert rows(packed, "doc_id", "piece", "start", "length", "ids_crc32") == sorted(
        expected
    )
    assert count_gapless_sequences(packed, 4096) == math.ceil(
        sum(piece[3] for piece in expected) / 4096
    )
