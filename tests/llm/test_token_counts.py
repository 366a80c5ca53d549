"""Tests for token counts against the reference tokenizer libraries."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

from tallyhouse.llm.jobs import token_counts
from tallyhouse.llm.token_counts import (
    FrequentLengths,
    count_tokens,
    build_frequent_lengths,
)
from tallyhouse.llm.tokenizer import load_tokenizer
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    get_executed_plan,
    prose,
)
from tests.support.tables import rows


def test_job_matches_sentencepiece_without_shuffle(spark, sample):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    sizes = [
        (doc["doc_id"], len(doc["text"].encode()), len(processor.encode(doc["text"])))
        for doc in docs
    ]
    counts_df = token_counts(spark, sample)
    assert (
        counts_df.schema.simpleString()
        == "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    assert rows(counts_df) == sorted((*size, size[2] > 4096) for size in sizes)
    assert "Exchange" not in get_executed_plan(counts_df)


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "word_bpe_49k.json"])
def test_counts_tokens_for_edge_case_rows_and_preserves_other_columns(spark, name):
    tokenizer = load_tokenizer(name)
    texts = [*EDGE_CASE_TEXTS, "one", "long words " * 120_000]
    docs = create_df(
        spark,
        f"{DOCS_SCHEMA}, n_tokens string, _record int",
        [(None, text, "old", 7) for text in texts],
    )
    expected = [
        (7, len((text or "").encode()), len(tokenizer.encode_whole(text or "")))
        for text in texts
    ]
    assert rows(
        count_tokens(docs, tokenizer), "_record", "n_bytes", "n_tokens"
    ) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            count_tokens(
                create_df(spark, DOCS_SCHEMA, []), load_tokenizer("piece_bpe_32k.model")
            )
        )
        == []
    )


def test_length_cache_is_bounded_and_serves_frequent_words(spark):
    tokenizer = load_tokenizer("piece_bpe_32k.model")
    cache = build_frequent_lengths(
        create_df(spark, DOCS_SCHEMA, [(1, prose(1, 3000))]), tokenizer, entries=12
    )
    assert cache.table.size == 12
    sentinel_cache = FrequentLengths(cache.table, cache.lengths * 0 + 100)
    assert sentinel_cache.count(pa.array(["ba the de"]), tokenizer).tolist() == [201]


def test_length_cache_is_built_from_all_documents_across_merge_rounds(
    spark, monkeypatch
):
    monkeypatch.setattr("tallyhouse.llm.token_counts.FAN_IN", 2)
    tokenizer = load_tokenizer("piece_bpe_32k.model")
    texts = [f"w{i}" for i in range(50_000)]
    texts[::10_000] = [
        f"{word} " * 500 for word in ("one", "two", "three", "four", "five")
    ]
    cache = build_frequent_lengths(
        create_df(spark, DOCS_SCHEMA, list(enumerate(texts))).repartition(8),
        tokenizer,
        entries=5,
    )
    sentinel_cache = FrequentLengths(cache.table, cache.lengths * 0 + 100)
    assert sentinel_cache.count(
        pa.array(["one two three four five"]), tokenizer
    ).tolist() == [500]


def test_invalid_utf8_counts_as_replacement_characters(spark):
    tokenizer = load_tokenizer("piece_bpe_32k.model")
    counts_df = count_tokens(
        spark.sql("SELECT string(X'61FF') AS text"), tokenizer
    )  # Deliberately invalid UTF-8.
    assert rows(counts_df, "n_tokens") == [(len(tokenizer.encode_whole("a\ufffd")),)]
