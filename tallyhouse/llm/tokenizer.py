"""Caching tokenizers that match the underlying library's ids but encode each distinct pre-token once per worker.

A pre-token (or piece) is a word with its leading whitespace, or the punctuation after a word. Common tokenizers
never merge across these boundaries, so a text's token ids are the concatenated ids of its pre-tokens.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tallyhouse.llm.piece_table import PieceHashTable, build_piece_keys
from tallyhouse.llm.spans import Spans, prefix_sums, concat_ranges, to_padded_bytes

# A worker's cache is cleared when it reaches either limit, at about 120 MB.
CACHE_PIECES = 2_000_000
CACHE_IDS = 10_000_000
# Batch sizes, in pre-tokens, for cache lookups and for calls to the tokenizer library.
LOOKUP_STEP = 2**16
ENCODE_STEP = 2**10

# Encoding by pre-token must match the library's output on these texts, or pre-tokenization is disabled.
_PROBE_TEXTS = [
    "a",
    " one of the  words,   it's 12 3.\nNext \n\n line\r\n\tÉ \u0301\u00a0 \u2581 x ",
    "",
    "in the\n",
]
# The serialized protobuf `normalizer_spec { add_dummy_prefix: false }`. Appending it to a model overrides that field.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


class Tokenizer(ABC):
    """A tokenizer built from a vocabulary file's bytes. Broadcast it so each worker reuses its cache across tasks."""

    def __init__(self, model: bytes):
        self._model = model
        self._table: PieceHashTable | None = None

    def __reduce__(self) -> tuple:
        return type(self), (self._model,)

    @property
    @abstractmethod
    def size(self) -> int:
        """The vocabulary size."""

    @abstractmethod
    def encode_whole(self, text: str) -> list[int]:
        """Encode a text directly with the library, without added special tokens, truncation or padding."""

    @abstractmethod
    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the pre-tokens and the token count of each."""

    @abstractmethod
    def _respects_cuts(self) -> bool:
        """Return whether the vocabulary and its config guarantee that no token spans two pre-tokens."""

    def _prepared(self, texts: pa.Array) -> pa.Array:
        return texts

    @cached_property
    def _is_cuttable(self) -> bool:
        pieces, _ = _pretokenize(self._prepared(pa.array(_PROBE_TEXTS)))
        ids = np.concatenate(
            [self._encode_pieces([piece])[0] for piece in pieces.strings().to_pylist()]
        )
        return self._respects_cuts() and ids.tolist() == [
            *chain.from_iterable(map(self.encode_whole, _PROBE_TEXTS))
        ]

    def pre_tokens(self, texts: pa.Array) -> tuple[Spans, np.ndarray]:
        """Split non-null texts into pre-tokens, and return them with the offsets that delimit each text."""
        if self._is_cuttable:
            return _pretokenize(self._prepared(texts))
        return Spans.of(texts), np.arange(len(texts) + 1)

    def count(self, pieces: Spans) -> np.ndarray:
        """Return the token count of each pre-token."""
        return np.concatenate([counts for _, counts in self._cached(pieces)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into a flat array of token ids and the offsets that delimit each text."""
        pieces, offsets = self.pre_tokens(texts)
        ids, counts = zip(
            *[
                (self._ids[concat_ranges(starts, counts)], counts)
                for starts, counts in self._cached(pieces)
            ]
        )
        return np.concatenate(ids), prefix_sums(np.concatenate(counts))[offsets]

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `encode`, but append `end_id` to each text."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _cached(self, pieces: Spans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the cache offsets and token counts for each batch of pieces, encoding any cache misses."""
        for batch_start in range(0, max(len(pieces), 1), LOOKUP_STEP):
            batch = pieces[batch_start : batch_start + LOOKUP_STEP]
            if (
                self._table is None
                or self._table.size + len(batch) > CACHE_PIECES
                or len(self._ids) > CACHE_IDS
            ):
                self._table = PieceHashTable(CACHE_PIECES)
                self._bounds = np.zeros(CACHE_PIECES + 1, np.int64)
                self._ids = np.zeros(CACHE_IDS, "<u4")
            keys = build_piece_keys(batch)
            entries = self._table.find(keys)
            misses = np.flatnonzero(entries < 0)
            if len(misses):
                entries[misses] = self._learn(batch[misses], keys[misses])
            starts = self._bounds[entries]
            yield starts, self._bounds[entries + 1] - starts

    def _learn(self, pieces: Spans, keys: np.ndarray) -> np.ndarray:
        """Deduplicate, encode and cache new pieces, and return the cache entry index of each input piece."""
        encoded = pieces.strings().dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        inverse = encoded.indices.to_numpy()
        batches = [
            self._encode_new(distinct[i : i + ENCODE_STEP])
            for i in range(0, len(distinct), ENCODE_STEP)
        ]
        ids, counts = map(np.concatenate, zip(*batches))

        cache_end = self._bounds[self._table.size]
        if cache_end + len(ids) > len(self._ids):
            self._ids = np.resize(self._ids, cache_end + len(ids))
        self._ids[cache_end : cache_end + len(ids)] = ids
        distinct_keys = np.empty((len(distinct), 3), np.uint64)
        distinct_keys[inverse] = keys
        entries = self._table.add(distinct_keys)
        self._bounds[entries + 1] = cache_end + np.cumsum(counts)
        return entries[inverse]

    def _encode_new(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._encode_pieces(pieces)
            if self._is_cuttable
            else _flatten([*map(self.encode_whole, pieces)])
        )


class JsonTokenizer(Tokenizer):
    """A tokenizer backed by a Hugging Face tokenizers `.json` file."""

    @cached_property
    def library(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self._model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def size(self) -> int:
        return max(self.library.get_vocab().values()) + 1

    def encode_whole(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self.library.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4"), np.bincount(
            np.array(encoding.word_ids, int), minlength=len(pieces)
        )

    def _respects_cuts(self) -> bool:
        config = json.loads(self._model)
        spanning_tokens = [
            token
            for token in config["added_tokens"]
            if token["rstrip"] or _has_split_point(token["content"])
        ]
        if spanning_tokens or config["pre_tokenizer"] is None:
            return False
        splits = self.library.pre_tokenizer.pre_tokenize_str(_PROBE_TEXTS[1])
        return not any(
            _has_split_point(_PROBE_TEXTS[1][start:end]) for _, (start, end) in splits
        )


class SentencePieceTokenizer(Tokenizer):
    """A tokenizer backed by a SentencePiece `.model` file."""

    @cached_property
    def library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _without_prefix(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(
            model_proto=self._model + _NO_DUMMY_PREFIX
        )

    @property
    def size(self) -> int:
        return self.library.vocab_size()

    def encode_whole(self, text: str) -> list[int]:
        return self.library.encode(text)

    def _prepared(self, texts: pa.Array) -> pa.Array:
        """Prepend SentencePiece's dummy prefix space, which belongs before each non-empty text, not each pre-token."""
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        return pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flatten(self._without_prefix.encode(pieces, num_threads=1))

    def _respects_cuts(self) -> bool:
        pieces = self.library.id_to_piece(list(range(self.size)))
        return not any(
            _has_split_point(piece.replace("\u2581", " ")) for piece in pieces
        )


def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load a `.json` or `.model` tokenizer. A bare file name is resolved in `folder` (default: `$TOKENIZER_DIR`)."""
    path = (
        Path(name)
        if os.path.dirname(name)
        else Path(folder or os.environ["TOKENIZER_DIR"], name)
    )
    class_by_suffix = {".json": JsonTokenizer, ".model": SentencePieceTokenizer}
    if path.suffix not in class_by_suffix:
        raise ValueError(
            f"{path.name} is neither a tokenizers .json file nor a sentencepiece .model file."
        )
    return class_by_suffix[path.suffix](path.read_bytes())


def _flatten(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), "<u4"), np.fromiter(
        map(len, id_lists), np.int64
    )


def _has_split_point(text: str) -> bool:
    return re.search(r"\S[ \n]|[A-Za-z][.,]", text) is not None


def _pretokenize(texts: pa.Array) -> tuple[Spans, np.ndarray]:
    """Split where a space or newline starts a run of whitespace, and between a letter and a period or comma."""
    data, offsets = to_padded_bytes(texts)
    is_split = (data == 0x20) | (data == 0x0A)
    is_split[1:] &= data[:-1] > 0x20
    # Non-ASCII whitespace and SentencePiece's space marker have a UTF-8 lead byte of C2, or E1 to E3.
    is_split[2:] &= data[:-2] != 0xC2
    is_split[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    follows_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
    is_split[1:] |= follows_letter & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_split[offsets] = True
    split_points = np.flatnonzero(is_split)
    return Spans(data, split_points[:-1], np.diff(split_points)), np.searchsorted(
        split_points, offsets
    )
