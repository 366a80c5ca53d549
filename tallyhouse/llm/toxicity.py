"""Toxicity classification based on compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary (non-toxic) text. Each window of a
document is compressed with both. Its gain is the number of bytes the toxic dictionary saves over the
ordinary one. A document is scored from the counts of windows whose gain exceeds calibrated thresholds.

Toxic documents consist mostly of ordinary words, so the signal is weak. Two design choices amplify it:

- zstandard's built-in trainer keeps the most frequent segments, which are the same in both classes.
  Instead, the toxic dictionary is built from words that are discriminative for toxic text, and the
  ordinary dictionary from similar non-toxic words that would otherwise cause false positives.
- Each word is followed by its checksum. A match costs about three bytes, so a short word alone would
  save no more than a random substring match.
"""

import math
import pickle
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import text_or_empty
from tallyhouse.llm.spans import (
    Spans,
    salt_hashes_by_text,
    split_normalized_words,
    prefix_sums,
    concat_ranges,
    segment_ids,
    segment_sums,
    mix64,
)
from tallyhouse.llm.workers import (
    byte_sizes,
    chunk_slices,
    prepare_workers,
    with_text_metrics,
)
from tallyhouse.plans.frames import union_all
from tallyhouse.plans.scratch import materialize, materialize_with_metric

WINDOW_WORDS = 8
STEM_BYTES = 6
DICTIONARY_WORDS = 2000
# A word or stem is discriminative only if its toxic-to-ordinary frequency ratio exceeds this value.
MIN_RATE_RATIO = 8
# Look-alikes are the most frequent ordinary words that gain at least `LOOK_ALIKE_GAIN` from the toxic dictionary.
LOOK_ALIKE_CANDIDATES = 60_000
LOOK_ALIKE_GAIN = 5
# The gain thresholds are calibrated to these false positive rates on held-out ordinary windows.
FALSE_POSITIVE_RATES = np.array([3e-2, 1e-2, 3e-3, 1e-3, 3e-4, 1e-4])
NUM_FOLDS = 5

SCORE_SCHEMA = pa.schema({"score": pa.float64(), "predicted": pa.int32()})

_CHECKSUM_BYTES = 8
# zstandard leaves a window uncompressed unless it can save several bytes. This zero padding ensures it always can.
_FILLER_BYTES = 24


def _encode_windows(
    words: Spans, offsets: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Serialize windows of `WINDOW_WORDS` words for compression, and return them with each text's window offsets."""
    counts = -(-np.diff(offsets) // WINDOW_WORDS)
    window_offsets = np.append(
        np.repeat(offsets[:-1], counts) + WINDOW_WORDS * concat_ranges(0, counts),
        len(words),
    )
    encoded_sizes = words.lengths + 2 + _CHECKSUM_BYTES
    encoded_sizes[window_offsets[1:] - 1] += _FILLER_BYTES
    byte_offsets = prefix_sums(encoded_sizes)
    word_ends = byte_offsets[:-1] + 1 + words.lengths

    buffer = np.zeros(byte_offsets[-1] + _CHECKSUM_BYTES, np.uint8)
    buffer[byte_offsets[:-1]] = buffer[word_ends] = ord(" ")
    buffer[concat_ranges(byte_offsets[:-1] + 1, words.lengths)] = words.data[
        concat_ranges(words.starts, words.lengths)
    ]
    np.ndarray(byte_offsets[-1], "<u8", buffer, strides=(1,))[word_ends + 1] = (
        words.hashes()
    )
    content = buffer.tobytes()
    return [
        content[start:end]
        for start, end in pairwise(byte_offsets[window_offsets].tolist())
    ], prefix_sums(counts)


def _encode_single_word_windows(words: Spans) -> list[bytes]:
    return _encode_windows(words, np.arange(len(words) + 1))[0]


@dataclass
class CompressionDictionaries:
    """The contents of the two zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes = b""

    def __reduce__(self) -> tuple:
        return type(self), (self.toxic, self.ordinary)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=STEM_BYTES,
            window_log=18,
            hash_log=16,
            chain_log=16,
            search_log=5,
            write_content_size=False,
        )
        contents = (
            b"\1" * 8 + content + b"\1" * 8 for content in (self.toxic, self.ordinary)
        )
        dictionaries = (
            zstandard.ZstdCompressionDict(data, zstandard.DICT_TYPE_RAWCONTENT)
            for data in contents
        )
        return [
            zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)
            for zstd_dict in dictionaries
        ]

    def gains(self, windows: list[bytes]) -> np.ndarray:
        toxic_sizes, ordinary_sizes = (
            np.fromiter(map(len, map(c.compress, windows)), np.int64)
            for c in self._compressors
        )
        return ordinary_sizes - toxic_sizes

    def text_gains(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the compression gain of every window and the window count of each text."""
        chunks = (
            _encode_windows(*split_normalized_words(texts[rows]))
            for rows in chunk_slices(byte_sizes(texts))
        )
        gains, counts = zip(
            *((self.gains(windows), np.diff(offsets)) for windows, offsets in chunks)
        )
        return np.concatenate(gains), np.concatenate(counts)


def _build_features(
    gains: np.ndarray, counts: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    counts_above_threshold = [
        segment_sums(gains > threshold, prefix_sums(counts)) for threshold in thresholds
    ]
    return np.column_stack(
        [*np.log1p(counts_above_threshold), np.log1p(counts), np.ones(len(counts))]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: two dictionaries of up to `DICTIONARY_WORDS` words, gain thresholds and regression weights."""

    dictionaries: CompressionDictionaries
    thresholds: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        gains, counts = self.dictionaries.text_gains(texts)
        return _sigmoid(
            _build_features(gains, counts, self.thresholds) @ self.weights
        ) * (counts > 0)


class _WordOccurrences:
    """An index of the words that occur in each training text.

    Occurrences are deduplicated within each text, then by (class, previous word, word), so duplicate
    documents and shared passages count as a single text.
    """

    def __init__(self, texts: pa.Array, is_toxic: np.ndarray):
        word_strings, rows, bigram_hashes = [], [], []
        for chunk in chunk_slices(byte_sizes(texts)):
            words, offsets = split_normalized_words(texts[chunk])
            hashes = words.hashes()
            row_indices = segment_ids(offsets) + chunk.start
            is_first_in_text = ~pd.Index(
                salt_hashes_by_text(hashes, row_indices)
            ).duplicated()
            word_strings.append(words[is_first_in_text].strings())
            rows.append(row_indices[is_first_in_text].astype(np.int32))
            bigram_hashes.append(
                (mix64(np.roll(hashes, 1)) + hashes + is_toxic[row_indices])[
                    is_first_in_text
                ]
            )
        is_new_bigram = ~pd.Index(np.concatenate(bigram_hashes)).duplicated()
        encoded = (
            pa.chunked_array(word_strings)
            .filter(is_new_bigram)
            .combine_chunks()
            .dictionary_encode()
        )
        self._words = encoded.indices.to_numpy()
        self._rows = np.concatenate(rows)[is_new_bigram]
        self._is_toxic = is_toxic
        self._vocabulary = Spans.of(encoded.dictionary)
        stems = replace(
            self._vocabulary, lengths=np.minimum(self._vocabulary.lengths, STEM_BYTES)
        )
        self._stems, _ = pd.factorize(stems.hashes())

    def train(self, train_mask: np.ndarray) -> CompressionDictionaries:
        """Build the compression dictionaries from the texts selected by `train_mask`."""
        toxic_counts, ordinary_counts = (
            np.bincount(
                self._words[(train_mask & class_mask)[self._rows]],
                minlength=len(self._vocabulary),
            )
            for class_mask in (self._is_toxic, ~self._is_toxic)
        )
        if not toxic_counts.any() or not ordinary_counts.any():
            return CompressionDictionaries(b"")
        word_llr = _log_likelihood_ratio(toxic_counts, ordinary_counts)
        stem_llr = _log_likelihood_ratio(
            np.bincount(self._stems, toxic_counts),
            np.bincount(self._stems, ordinary_counts),
        )[self._stems]
        # Correct for multiple testing: the threshold grows with the vocabulary size, so few words pass by chance.
        is_discriminative = (word_llr > 0) & (
            np.maximum(word_llr, stem_llr) > math.log(len(word_llr)) - 2
        )
        toxic_words = _top_positive_indices(
            word_llr * is_discriminative, DICTIONARY_WORDS
        )

        candidates = _top_positive_indices(
            ordinary_counts * ~is_discriminative, LOOK_ALIKE_CANDIDATES
        )
        gains = CompressionDictionaries(self._content(toxic_words)).gains(
            _encode_single_word_windows(self._vocabulary[candidates])
        )
        look_alikes = candidates[gains >= LOOK_ALIKE_GAIN][:DICTIONARY_WORDS]
        return CompressionDictionaries(
            self._content(toxic_words), self._content(look_alikes)
        )

    def _content(self, word_ids: np.ndarray) -> bytes:
        return b"\1".join(
            window[:-_FILLER_BYTES]
            for window in _encode_single_word_windows(self._vocabulary[word_ids])
        )


def _top_positive_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` positive values."""
    return np.argsort(-values, kind="stable")[: min(k, np.count_nonzero(values))]


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, ordinary_counts: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood ratio against equal class rates, or 0 where `MIN_RATE_RATIO` is not exceeded."""
    toxic_share = toxic_counts.sum() / (toxic_counts.sum() + ordinary_counts.sum())
    totals = np.maximum(toxic_counts + ordinary_counts, 1)
    llr = toxic_counts * np.log(np.maximum(toxic_counts, 1) / (totals * toxic_share))
    llr += ordinary_counts * np.log(
        np.maximum(ordinary_counts, 1) / (totals * (1 - toxic_share))
    )
    return np.where(
        toxic_counts / toxic_share
        > MIN_RATE_RATIO * ordinary_counts / (1 - toxic_share),
        llr,
        0,
    )


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression using damped Newton steps, with a weak prior that a text is not toxic."""
    prior = np.append(np.zeros(features.shape[1] - 1), -2)
    l2_penalty = 0.1
    weights = prior.copy()
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (is_toxic - probs)) - l2_penalty * (
            weights - prior
        )
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max())
    return weights


def train_toxicity(
    texts: pa.Array, is_toxic: np.ndarray, toxic_share: float
) -> ToxicityModel:
    """Train a model on in-memory texts, given the fraction `toxic_share` of toxic documents in the corpus.

    Thresholds and weights are calibrated on out-of-fold gains, from dictionaries trained without the scored text.
    """
    occurrences = _WordOccurrences(texts, is_toxic)
    folds = np.arange(len(texts)) % NUM_FOLDS
    held_out = [
        occurrences.train(folds != fold).text_gains(texts.filter(folds == fold))
        for fold in range(NUM_FOLDS)
    ]
    gains, counts = map(np.concatenate, zip(*held_out))
    labels = is_toxic[np.argsort(folds, kind="stable")]

    ordinary_gains = np.append(gains[np.repeat(~labels, counts)], 0)
    thresholds = np.quantile(ordinary_gains, 1 - FALSE_POSITIVE_RATES, method="higher")
    class_weights = (
        len(labels)
        * np.array([1 - toxic_share, toxic_share])
        / np.bincount(labels, minlength=2).clip(1)
    )
    weights = _fit_logistic_regression(
        _build_features(gains, counts, thresholds),
        labels,
        class_weights[labels.astype(int)],
    )
    return ToxicityModel(
        occurrences.train(np.ones(len(texts), bool)), thresholds, weights
    )


def sample_training_data(
    docs: DataFrame, labels: DataFrame, sample_documents: int, sample_bytes: int
) -> tuple[DataFrame, float]:
    """Return a stratified sample of (toxic, lot, text) rows and the toxic fraction of all labelled documents.

    Each class contributes at most `sample_documents` whole texts and `sample_bytes` bytes, selected in order
    of `lot`, a hash of `doc_id`. Texts larger than a tenth of `sample_bytes` are excluded. Rows with a null
    id or label are ignored, and an id with conflicting labels is treated as toxic.
    """
    doc_labels = (
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    doc_labels, (n_labelled, n_toxic) = materialize_with_metric(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn(
            "lot", F.xxhash64("doc_id")
        ),
        F.array(F.count("*"), F.count_if(F.col("toxic") == 1)),
    )
    sampled_labels = union_all(
        doc_labels.where(F.col("toxic") == label).orderBy("lot").limit(sample_documents)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    text_bytes = F.octet_length("text")
    candidates = materialize(
        texts.where(text_bytes <= sample_bytes // 10)
        .groupBy("toxic", "lot")
        .agg(F.min("text").alias("text"))
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("lot"))
    sizes = candidates.select("toxic", "lot", text_bytes.alias("size")).withColumn(
        "used", cumulative_bytes
    )
    sample = candidates.join(
        F.broadcast(sizes.where(F.col("used") <= sample_bytes)),
        ["toxic", "lot"],
        "left_semi",
    )
    return sample, n_toxic / max(n_labelled, 1)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 4000,
    sample_bytes: int = 8 * 2**20,
) -> ToxicityModel:
    """Fit a model to the 0/1 `labels` (doc_id, toxic) in a single task, on a sample from `sample_training_data`.

    If a class has no examples, only the base rate is learned. With no examples at all, no text is predicted toxic.
    """
    prepare_workers(docs.sparkSession)
    sample, toxic_share = sample_training_data(
        docs, labels, sample_documents, sample_bytes
    )

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by("lot")
        model = train_toxicity(
            table["text"].combine_chunks(), table["toxic"].to_numpy() == 1, toxic_share
        )
        return pa.table({"model": [pickle.dumps(model)]})

    model_rows = sample.groupBy().applyInArrow(train, "model binary").collect()
    if not model_rows:
        return train_toxicity(pa.array([], pa.string()), np.zeros(0, bool), toxic_share)
    return pickle.loads(model_rows[0].model)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score`, the probability that the whole text is toxic, and `predicted`, which is 1 if `score` >= 0.5.

    Null texts and texts without words score 0. Rows are scored independently, so duplicates get the same score,
    and empty input produces empty output. Other columns are preserved unless they share an output column's name.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> dict:
        scores = model_bc.value.scores(texts)
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return with_text_metrics(docs, text_col, score_texts, SCORE_SCHEMA)
