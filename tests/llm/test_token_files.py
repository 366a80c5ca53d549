"""Tests for bit-packed token files: lossless round trips, ordering and random access."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.jobs import token_files
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.token_shards import ShardReader, ShardWriter, pack_ids, unpack_ids
from tallyhouse.llm.tokenizer import load_tokenizer
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, checksum, create_df
from tests.support.tables import rows


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer("word_bpe_49k.json")


@pytest.mark.parametrize("width", [1, 7, 15, 16, 17, 31, 32])
def test_pack_ids_uses_exact_bit_width(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 150, np.uint32)
    packed = pack_ids(ids, width)
    assert len(packed) == 192 * width // 8
    assert int.from_bytes(packed, "little") == sum(
        value << index * width for index, value in enumerate(ids.tolist())
    )
    assert unpack_ids(packed, width)[:150].tolist() == ids.tolist()


def test_shard_supports_random_access_by_token_range_and_document():
    ids = np.arange(300, dtype=np.uint32)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, 9)
    writer.add_block(pa.array([None, 4]), ids[:70], np.array([0, 1, 70]))
    writer.add_block(pa.array([6, 9]), ids[70:], np.array([0, 200, 230]))
    writer.finish()
    content = sink.getvalue()
    reader = ShardReader(pa.BufferReader(content))
    for start, stop in [(0, 300), (63, 65), (69, 71), (134, 135), (300, 300)]:
        assert reader.tokens(start, stop).tolist() == list(range(start, stop))
    assert reader.document(9).tolist() == list(range(270, 300))
    with pytest.raises(KeyError):
        reader.document(5)
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(content[:-1]))


def test_token_files_job_reports_offsets_and_checksums(
    scattered, data_folder, target, tokenizer
):
    source = str(data_folder / "sf0.001")
    docs = pq.read_table(f"{source}/documents.parquet").sort_by("doc_id").to_pydict()
    ids = [[*tokenizer.encode_whole(text), 1] for text in docs["text"]]
    expected = zip(
        docs["doc_id"],
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(checksum, ids),
    )
    report_df = token_files(scattered, source, target)
    assert (
        report_df.schema.simpleString()
        == "struct<doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint>"
    )
    assert rows(report_df) == list(expected)
    shards = list(Path(target).glob("*.tokens"))
    assert len(shards) == 3 and sum(
        shard.stat().st_size for shard in shards
    ) < 2.05 * sum(map(len, ids))


def test_edge_case_rows_round_trip_in_order_and_orphan_files_are_ignored(
    spark, tmp_path, tokenizer
):
    output_dir = tmp_path / "a folder%20"
    sorted_docs = [
        (None, "no id"),
        (-5, "long words " * 120_000),
        *enumerate(EDGE_CASE_TEXTS),
        (99, "a"),
        (99, "a"),
        (99, "b"),
    ]
    docs_df = create_df(
        spark, f"{DOCS_SCHEMA}, start int", [(*doc, 7) for doc in reversed(sorted_docs)]
    )
    write_token_files(
        docs_df, str(output_dir), tokenizer, end_id=70_000, shard_tokens=1000
    )
    assert len(list(output_dir.glob("*.tokens"))) > 1
    (output_dir / "000000-0000-lost.tokens").write_bytes(b"left by a failed attempt")

    stored_rows = rows(
        read_token_files(spark, str(output_dir)), "start", "doc_id", "ids"
    )
    ids = [[*tokenizer.encode_whole(text or ""), 70_000] for _, text in sorted_docs]
    assert [np.frombuffer(row[2], "<u4").tolist() for row in stored_rows] == ids
    assert [row[:2] for row in stored_rows] == list(
        zip(accumulate(map(len, ids), initial=0), (doc[0] for doc in sorted_docs))
    )


def test_empty_corpus_is_readable_and_not_overwritten(spark, target, tokenizer):
    write_token_files(create_df(spark, DOCS_SCHEMA, []), target, tokenizer, 1)
    assert rows(read_token_files(spark, target)) == []
    with pytest.raises(FileExistsError):
        write_token_files(create_df(spark, DOCS_SCHEMA, []), target, tokenizer, 1)
