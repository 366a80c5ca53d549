"""Text quality filters based on length, repetition, and similarity to one of the corpus's languages.

Language similarity is the Jensen-Shannon distance between two histograms and the language's reference
distributions. The character class histogram detects excessive uppercase and symbols, and the common word
histogram detects menus and keyword lists.
"""

import math
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.frames import text_or_empty
from tallyhouse.llm.spans import (
    Spans,
    salt_hashes_by_text,
    split_normalized_words,
    concat_ranges,
    segment_ids,
    segment_sums,
    split_words,
    to_padded_bytes,
    window_hashes,
)
from tallyhouse.llm.workers import prepare_workers, iter_text_chunks, with_text_metrics
from tallyhouse.plans.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = "#*$%&|<>"
# Minimum share of a language's word occurrences for a word to count as common.
COMMON_WORD_MIN_SHARE = 1e-3

BASE_METRICS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        pa.int64(),
    )
    | {"base_failed": pa.bool_()}
)
_DIVERGENCE_FIELDS = {
    "closest_lang": pa.string(),
    "char_distance": pa.float64(),
    "word_distance": pa.float64(),
}
QUALITY_SCHEMA = pa.schema(
    [*BASE_METRICS_SCHEMA, *_DIVERGENCE_FIELDS.items(), ("kept", pa.bool_())]
)

Kind = IntEnum(
    "Kind",
    "LOWER UPPER UNCASED DIGIT SPACE LINE_FEED PUNCTUATION SYMBOL OTHER",
    start=0,
)
_KIND_OF_CATEGORY = {
    "Ll": Kind.LOWER,
    "Lu": Kind.UPPER,
    "L": Kind.UNCASED,
    "M": Kind.UNCASED,
    "N": Kind.DIGIT,
    "P": Kind.PUNCTUATION,
}
# Sentinels in the `what` column for per-word and total word counts. Non-negative values are character classes.
_WORD, _ALL_WORDS = -1, -2
_FREQUENCY_SCHEMA = pa.schema(
    dict.fromkeys(["language", "what", "value", "count", "texts"], pa.int64())
)


@dataclass(frozen=True)
class QualityThresholds:
    """The maximum Euclidean norm of the two distances, and the minimum text length for each to be reliable."""

    distance: float = 0.25
    min_chars: int = 200
    min_words: int = 60


@dataclass(frozen=True)
class LanguageReference:
    """A language's reference distributions over character classes (`Kind`) and common words.

    The last word share covers all other words. If `lang` is None, this is the fallback reference for
    documents whose language is null or has no reference of its own.
    """

    lang: str | None
    char_shares: np.ndarray
    word_hashes: np.ndarray
    word_shares: np.ndarray


@cache
def _classify_char(utf8: int) -> Kind:
    """Classify a character, given its UTF-8 bytes packed into a little-endian integer."""
    char = utf8.to_bytes(4, "little").decode(errors="replace")[0]
    if char in " \t\n\v\f\r":
        return Kind.LINE_FEED if char == "\n" else Kind.SPACE
    if char in SYMBOLS:
        return Kind.SYMBOL
    category = unicodedata.category(char)
    return _KIND_OF_CATEGORY.get(
        category, _KIND_OF_CATEGORY.get(category[0], Kind.OTHER)
    )


def char_histograms(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the code points of each `Kind` per text, excluding the terminating line feed."""
    continuation_bin = len(Kind)
    kinds = np.array(
        [*map(_classify_char, range(0x80)), *[continuation_bin] * 0x80], np.uint8
    ).take(data[: bounds[-1]])
    lead_offsets = np.flatnonzero(data >= 0xC0)
    unused_bits = (
        16 - 8 * (data[lead_offsets] >= 0xE0) - 8 * (data[lead_offsets] >= 0xF0)
    ).astype(np.uint32)
    packed_bytes = np.ndarray(bounds[-1], "<u4", data, strides=(1,))[lead_offsets]
    char_ids, unique_chars = pd.factorize(packed_bytes << unused_bits >> unused_bits)
    kinds[lead_offsets] = np.array(
        [*map(_classify_char, unique_chars.tolist())], np.uint8
    )[char_ids]
    counts = _build_histograms(bounds, kinds, continuation_bin + 1)[
        :, :continuation_bin
    ]
    counts[:, Kind.LINE_FEED] -= 1
    return counts


def _build_histograms(
    bounds: np.ndarray, bin_ids: np.ndarray, n_bins: int
) -> np.ndarray:
    return np.bincount(
        segment_ids(bounds) * n_bins + bin_ids, minlength=(len(bounds) - 1) * n_bins
    ).reshape(-1, n_bins)


def _count_duplicate_lines(words: Spans, text_bounds: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(words.data == 0x0A)
    starts = np.append(0, ends + 1)
    lines = Spans(words.data, starts[:-1], ends - starts[:-1])[
        np.diff(np.searchsorted(words.starts, starts)) > 0
    ]
    bounds = np.searchsorted(lines.starts, text_bounds)
    return segment_sums(
        pd.Index(salt_hashes_by_text(lines.hashes(), segment_ids(bounds))).duplicated(),
        bounds,
    )


def _count_repeated_words(words: Spans, word_bounds: np.ndarray) -> np.ndarray:
    ngram_hashes, ngram_bounds = window_hashes(words, word_bounds, REPEAT_WINDOW)
    is_repeated = pd.Index(
        salt_hashes_by_text(ngram_hashes, segment_ids(ngram_bounds))
    ).duplicated(keep=False)
    repeat_starts = concat_ranges(word_bounds[:-1], np.diff(ngram_bounds))[is_repeated]
    in_repeated_ngram = np.zeros(len(words), bool)
    in_repeated_ngram[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(in_repeated_ngram, word_bounds)


def _compute_base_metrics(texts: pa.Array) -> tuple[dict, np.ndarray]:
    """Return the `BASE_METRICS_SCHEMA` columns and the character histograms.

    Lines and n-grams are compared by 64-bit hash.
    """
    data, text_bounds = to_padded_bytes(texts, "\n")
    words, word_bounds = split_words(data, text_bounds)
    char_counts = char_histograms(data, text_bounds)
    n_words = np.diff(word_bounds)
    n_repeat_words = _count_repeated_words(words, word_bounds)
    metrics = {
        "n_words": n_words,
        "word_chars": char_counts.sum(axis=1)
        - char_counts[:, Kind.SPACE]
        - char_counts[:, Kind.LINE_FEED],
        "n_symbols": char_counts[:, Kind.SYMBOL],
        "n_dup_lines": _count_duplicate_lines(words, text_bounds),
        "n_repeat_words": n_repeat_words,
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
    }
    return metrics, char_counts


def with_base_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the metrics that need no language reference. Words are split on ASCII whitespace; a null text has none.

    `word_chars` counts the code points in words, `n_symbols` the characters in `SYMBOLS`, `n_dup_lines` the
    non-blank lines that duplicate an earlier line, and `n_repeat_words` the words in trigrams that occur
    more than once. `base_failed` flags texts under `MIN_WORDS` words or over `MAX_REPEAT_PERCENT` repeated words.
    """
    return with_text_metrics(
        docs, text, lambda texts: _compute_base_metrics(texts)[0], BASE_METRICS_SCHEMA
    )


def js_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the bias-corrected Jensen-Shannon distance (0 to 1) of each row of counts from `expected`.

    A sample of size n drawn from `expected` itself over k bins has a divergence of about
    (k - 1) / (8 n ln 2) bits, so this sampling bias is subtracted.
    """

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    sample_sizes = np.maximum(counts.sum(axis=1), 1)
    observed = counts / sample_sizes[:, None]
    divergence = (
        entropy((observed + expected) / 2) - (entropy(observed) + entropy(expected)) / 2
    )
    bias = (np.count_nonzero(expected) - 1) / (8 * math.log(2) * sample_sizes)
    return np.sqrt(np.clip(divergence - bias, 0, 1))


def _count_chunk_frequencies(
    texts: pa.Array, char_counts: np.ndarray, candidates: np.ndarray | None
) -> Iterator[tuple]:
    """Yield (what, value, count, texts) columns that count texts by per-mille share of each `Kind`, and words by hash.

    Words are restricted to the sorted `candidates` if given, and otherwise to those that reach half of
    `COMMON_WORD_MIN_SHARE` in this chunk.
    """
    per_mille = np.rint(
        1000 * char_counts / char_counts.sum(axis=1, keepdims=True)
    ).astype(np.int64)
    for kind in Kind:
        shares, counts = np.unique(per_mille[:, kind], return_counts=True)
        yield kind, shares, counts, counts

    words, bounds = split_normalized_words(texts)
    word_ids, hashes = pd.factorize(words.hashes().view(np.int64))
    counts = np.bincount(word_ids)
    if candidates is None:
        is_candidate = counts >= COMMON_WORD_MIN_SHARE / 2 * len(words)
    else:
        is_candidate = candidates.searchsorted(
            hashes, "right"
        ) > candidates.searchsorted(hashes)
    doc_word_ids = pd.unique(
        (word_ids * len(texts) + segment_ids(bounds))[is_candidate[word_ids]]
    ) // len(texts)
    yield _WORD, hashes[is_candidate], counts[is_candidate], np.bincount(
        doc_word_ids, minlength=len(hashes)
    )[is_candidate]
    yield _ALL_WORDS, [0], [len(words)], [len(texts)]


def _aggregate_frequencies(
    texts: DataFrame, candidates: np.ndarray | None = None
) -> DataFrame:
    """Aggregate (language, text) rows that pass the base rules into `_FREQUENCY_SCHEMA`, plus per-language totals."""
    broadcast_candidates = texts.sparkSession.sparkContext.broadcast(candidates)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            metrics, char_counts = _compute_base_metrics(chunk["text"])
            languages = chunk["language"].to_numpy()
            passes_base_rules = ~metrics["base_failed"]
            for language in np.unique(languages[passes_base_rules]):
                mask = passes_base_rules & (languages == language)
                freqs = _count_chunk_frequencies(
                    chunk["text"].filter(mask),
                    char_counts[mask],
                    broadcast_candidates.value,
                )
                columns = np.hstack(
                    [np.broadcast_arrays(language, *freq) for freq in freqs]
                )
                yield pa.record_batch(list(columns), schema=_FREQUENCY_SCHEMA)

    aggregated = materialize(
        texts.mapInArrow(count_partition, from_arrow_schema(_FREQUENCY_SCHEMA))
        .groupBy("language", "what", "value")
        .agg(F.sum("count").alias("count"), F.sum("texts").alias("texts"))
    )
    totals = aggregated.where(F.col("what") == _ALL_WORDS).select(
        "language", "count", "texts"
    )
    return aggregated.join(
        F.broadcast(totals.toDF("language", "all_words", "all_texts")), "language"
    )


def _find_common_word_candidates(texts: DataFrame) -> np.ndarray:
    """Return the sorted hashes of all words that could reach `COMMON_WORD_MIN_SHARE`.

    There are at most 2 / `COMMON_WORD_MIN_SHARE` candidates per language. No common word is missed: the chunks
    that omit it contribute less than half the minimum share, so the other chunks must contribute at least half.
    """
    is_candidate = (F.col("what") == _WORD) & (
        F.col("count") >= COMMON_WORD_MIN_SHARE / 2 * F.col("all_words")
    )
    return np.unique(
        _aggregate_frequencies(texts)
        .where(is_candidate)
        .select("value")
        .toArrow()["value"]
        .to_numpy()
    )


def _language_label(lang: str) -> Column:
    return F.make_valid_utf8(F.col(lang).cast("string"))


def fit_references(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_common_words: int = 16,
    min_documents: int = 10,
) -> list[LanguageReference]:
    """Fit per-language reference distributions on all documents that pass the base rules.

    Every language with at least `min_documents` gets a reference, with no limit on the number of languages. All
    other documents, including those with a null language, share a fallback reference. Character shares are
    medians over documents, and a common word must occur in at least half of them, so references are robust
    even to a large group of low-quality documents.

    The first pass finds candidate words and the second counts them exactly, so rare words are never shuffled
    and the references do not depend on how the documents are partitioned.
    """
    prepare_workers(docs.sparkSession)
    labelled = docs.select(
        _language_label(lang).alias("lang"), text_or_empty(text).alias("text")
    )
    doc_counts = (
        labelled.groupBy("lang").count().where(F.col("count") >= min_documents).dropna()
    )
    lang_names = doc_counts.toArrow().sort_by(
        [("count", "descending"), ("lang", "ascending")]
    )["lang"]
    lang_ids = docs.sparkSession.createDataFrame(
        pa.table({"lang": lang_names, "language": np.arange(len(lang_names)) + 1})
    )
    texts = (
        labelled.join(F.broadcast(lang_ids), "lang", "left")
        .select("language", "text")
        .fillna({"language": 0})
    )
    freqs = _aggregate_frequencies(texts, _find_common_word_candidates(texts))
    median = F.percentile("value", 0.5, F.col("count")).alias("count")
    char_medians = (
        freqs.where(F.col("what") >= 0)
        .groupBy("language", "what")
        .agg(F.lit(0).alias("value"), median)
    )
    rank = F.row_number().over(
        Window.partitionBy("language", "what").orderBy(F.desc("count"), "value")
    )
    is_common = (F.col("count") >= COMMON_WORD_MIN_SHARE * F.col("all_words")) & (
        2 * F.col("texts") >= F.col("all_texts")
    )
    top_words = (
        freqs.where((F.col("what") < 0) & is_common)
        .withColumn("rank", rank)
        .where(F.col("rank") <= max_common_words)
    )
    summary = (
        char_medians.unionByName(top_words.select(char_medians.columns))
        .toArrow()
        .to_pandas()
        .sort_values(["what", "value"])
    )
    langs = [None, *lang_names.to_pylist()]
    return [
        _build_language_reference(langs[lang_id], rows)
        for lang_id, rows in summary.groupby("language")
    ]


def _build_language_reference(
    lang: str | None, summary: pd.DataFrame
) -> LanguageReference:
    row_types = summary["what"].to_numpy()
    counts = summary["count"].to_numpy()
    char_medians = counts[row_types >= 0]
    shares = counts[row_types == _WORD] / counts[row_types == _ALL_WORDS]
    hashes = summary["value"].to_numpy()[row_types == _WORD].view(np.uint64)
    return LanguageReference(
        lang,
        char_medians / max(char_medians.sum(), 1),
        hashes,
        np.append(shares, max(1 - shares.sum(), 0)),
    )


def _is_discriminative(
    reference: LanguageReference, thresholds: QualityThresholds
) -> bool:
    """Return whether a reference is language-specific and would reject a long text with none of its common words."""
    no_common_words = np.append(np.zeros(len(reference.word_hashes)), 1e9)[None]
    return (
        reference.lang is not None
        and js_distance(no_common_words, reference.word_shares)[0] > thresholds.distance
    )


def _word_histograms(
    words: Spans, bounds: np.ndarray, references: list[LanguageReference]
) -> Iterator[np.ndarray]:
    """Yield per-text counts of each reference's common words, with a final bin for all other words."""
    vocabulary = np.unique(
        np.concatenate([reference.word_hashes for reference in references])
    )
    word_ids = pd.Index(vocabulary).get_indexer(words.hashes())
    lengths, in_vocab = np.diff(bounds), word_ids >= 0
    keys, counts = np.unique(
        word_ids[in_vocab] * len(lengths) + segment_ids(bounds)[in_vocab],
        return_counts=True,
    )
    starts = keys.searchsorted(np.arange(len(vocabulary) + 1) * len(lengths))
    for reference in references:
        common_ids = vocabulary.searchsorted(reference.word_hashes)
        doc_freqs = starts[common_ids + 1] - starts[common_ids]
        indices = concat_ranges(starts[common_ids], doc_freqs)
        common_counts = np.zeros((len(lengths), len(common_ids)), np.int64)
        common_counts[
            keys[indices] % len(lengths), np.arange(len(common_ids)).repeat(doc_freqs)
        ] = counts[indices]
        yield np.column_stack([common_counts, lengths - common_counts.sum(axis=1)])


def _find_closest_reference(
    texts: pa.Array,
    char_counts: np.ndarray,
    references: list[LanguageReference],
    eligible_rows: Iterable[np.ndarray],
    thresholds: QualityThresholds,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each text's closest applicable reference, and the (character, word) distances to it.

    `eligible_rows` holds the row indices that each reference applies to. A distance is NaN if no reference
    applies or the text is too short for a reliable estimate.
    """
    words, bounds = split_normalized_words(texts)
    too_short = np.array(
        [
            char_counts.sum(axis=1) < thresholds.min_chars,
            np.diff(bounds) < thresholds.min_words,
        ]
    )
    closest = np.zeros(len(texts), np.int64)
    min_norms = np.full(len(texts), np.inf)
    distances = np.full((2, len(texts)), np.nan)
    histograms = _word_histograms(words, bounds, references)
    for i, (reference, rows, word_counts) in enumerate(
        zip(references, eligible_rows, histograms)
    ):
        raw_dists = [
            js_distance(char_counts[rows], reference.char_shares),
            js_distance(word_counts[rows], reference.word_shares),
        ]
        masked_dists = np.where(too_short[:, rows], np.nan, raw_dists)
        norms = np.hypot(*np.nan_to_num(masked_dists))
        is_closer = norms < min_norms[rows]
        closer = rows[is_closer]
        closest[closer], min_norms[closer], distances[:, closer] = (
            i,
            norms[is_closer],
            masked_dists[:, is_closer],
        )
    return closest, distances


def evaluate_quality(
    docs: DataFrame,
    references: list[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Add the base metrics, the distances to the closest language, and the `kept` flag.

    A text is kept if it passes the base rules and its combined distance to any one language is within the
    threshold, even if its label is wrong or null. The fallback reference, and languages with too few common
    words to detect a keyword list, apply only to the documents assigned to them by `lang`. Otherwise
    low-quality text in any language could pass by matching them.

    If a text is too short for a reliable histogram, that distance is null and passes; so do both if no
    reference applies. Ties go to the first language. A null or empty text fails the base rules. Every row is
    evaluated independently, including duplicates, and empty input gives empty output. Other columns are
    preserved unless they share a name with an output column.
    """
    lang_names = [reference.lang for reference in references]
    fallback_index = lang_names.index(None) if None in lang_names else -1
    discriminative = [
        _is_discriminative(reference, thresholds) for reference in references
    ]

    def evaluate_batch(texts: pa.Array, labels: pa.Array) -> dict:
        metrics, char_counts = _compute_base_metrics(texts)
        if not references:
            return (
                metrics
                | dict.fromkeys(_DIVERGENCE_FIELDS, [None] * len(texts))
                | {"kept": ~metrics["base_failed"]}
            )
        languages = pa.array(lang_names, pa.string())
        label_ids = pc.index_in(labels, languages).fill_null(fallback_index).to_numpy()
        eligible_rows = (
            np.flatnonzero((label_ids == i) | applies_to_all)
            for i, applies_to_all in enumerate(discriminative)
        )
        closest, distances = _find_closest_reference(
            texts, char_counts, references, eligible_rows, thresholds
        )
        return metrics | {
            "closest_lang": languages.take(
                pa.array(closest, mask=np.isnan(distances).all(axis=0))
            ),
            "char_distance": pa.array(distances[0], from_pandas=True),
            "word_distance": pa.array(distances[1], from_pandas=True),
            "kept": ~metrics["base_failed"]
            & (np.hypot(*np.nan_to_num(distances)) <= thresholds.distance),
        }

    return with_text_metrics(
        docs, text, evaluate_batch, QUALITY_SCHEMA, _language_label(lang)
    )
