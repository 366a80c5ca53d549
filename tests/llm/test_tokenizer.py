"""Tests that cached encoding matches the tokenizer libraries."""

import json
import pickle

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import tokenizer as caching
from tallyhouse.llm.piece_table import PieceHashTable, build_piece_keys
from tallyhouse.llm.spans import Spans
from tallyhouse.llm.tokenizer import JsonTokenizer, load_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, prose

FRAGMENTS = [
    *"ab Z9.,'\n\r\t\x00\x85\u00a0\u0301\u2003\u2581\u3000é你🎁",
    "  ",
    " the",
    "'s",
    "<|endoftext|>",
    "<s>",
]


@pytest.fixture(
    scope="module",
    params=["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"],
)
def tokenizer(request):
    return load_tokenizer(request.param)


def assert_matches_library(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    encoded = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert encoded == [tokenizer.encode_whole(text) for text in texts]


def test_encoding_matches_library_on_edge_case_texts(tokenizer):
    assert_matches_library(tokenizer, EDGE_CASE_TEXTS[1:] * 2)
    assert len(tokenizer.pre_tokens(pa.array(["cut into\nthree"]))[0]) == 3


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=4,
    )
)
def test_encoding_matches_library_on_arbitrary_texts(tokenizer, texts):
    assert_matches_library(tokenizer, texts)


def test_cache_resets_when_full(tokenizer, monkeypatch):
    for name, limit in {
        "CACHE_PIECES": 256,
        "CACHE_IDS": 512,
        "LOOKUP_STEP": 100,
        "ENCODE_STEP": 30,
    }.items():
        monkeypatch.setattr(caching, name, limit)
    assert_matches_library(
        pickle.loads(pickle.dumps(tokenizer)),
        [prose(1, 2000), EDGE_CASE_TEXTS[-1], prose(2, 2000)],
    )


def test_texts_are_not_split_when_tokenizer_merges_across_spaces():
    model = {"type": "BPE", "vocab": {"a": 0, " ": 1, "a ": 2}, "merges": [["a", " "]]}
    config = {
        "version": "1.0",
        "added_tokens": [],
        "pre_tokenizer": None,
        "model": model,
    }
    ids, _ = JsonTokenizer(json.dumps(config).encode()).encode(pa.array(["a a", ""]))
    assert ids.tolist() == [2, 0]


def test_hash_table_distinguishes_pieces_differing_only_in_length_or_past_key_width():
    def build_keys(*pieces):
        return build_piece_keys(Spans.of(pa.array(pieces)))

    table = PieceHashTable(4)
    table.add(build_keys("a", "a\0", "x" * 23, "x" * 24))
    assert table.find(
        build_keys("a\0", "a", "", "x" * 23, "x" * 24, "x" * 25)
    ).tolist() == [1, 0, -1, 2, -1, -1]


def test_span_hashes_depend_on_every_byte_and_its_position():
    texts = [
        "",
        "\0",
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        *("x" * n + "y" for n in range(40)),
    ]
    hashes = Spans.of(pa.array(texts * 2)).hashes()
    assert len(np.unique(hashes)) == len(texts)
