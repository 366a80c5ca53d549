"""Tests for quality rules against a pure-Python reference and the labels. The corrupted texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.jobs import quality_verdicts
from tallyhouse.llm.quality import (
    BASE_METRICS_SCHEMA,
    fit_references,
    js_distance,
    evaluate_quality,
)
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, create_df, prose
from tests.support.tables import rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GREEK_SYLLABLES = "κα λο μι νε πα ρο σι τε φα χο δε βι"


def reference_base_metrics(text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_foreign_prose(seed, language):
    """Generate prose in a synthetic language whose vocabulary is disjoint from all others."""
    suffix = "q" + "".join(chr(ord("a") + int(digit)) for digit in f"{language:03d}")
    return re.sub(r"\w+", rf"\g<0>{suffix}", prose(seed, 200))


def make_keyword_list(seed):
    return " ".join(word for word in prose(seed, 400).split() if len(word) > 3)


def test_js_distance_ranges_from_0_to_1_and_corrects_for_small_samples():
    counts = np.array([[5e8, 5e8, 0], [0, 0, 1e9], [1e9, 0, 0], [3, 2, 0]])
    assert js_distance(counts, np.array([0.5, 0.5, 0])) == pytest.approx(
        [0, 1, 0.5579, 0], abs=1e-4
    )


def test_base_metrics_match_reference_for_edge_case_rows(spark):
    fragments = ["a ", "b ", "A ", "\n", "\n", "\r", "é#", "\u00a0", "<🎁>"]
    random_texts = [
        "".join(random.Random(seed).choices(fragments, k=seed)) for seed in range(200)
    ]
    texts = [*EDGE_CASE_TEXTS * 2, *random_texts, "a a a", "a a a a", prose(1, 200_000)]
    docs = create_df(
        spark,
        f"{DOCS_SCHEMA}, lang string, kept string",
        [(*doc, None, "old") for doc in enumerate(texts)],
    )
    scored = evaluate_quality(docs, fit_references(docs))
    assert rows(scored, "doc_id", *BASE_METRICS_SCHEMA.names) == [
        (i, *reference_base_metrics(text)) for i, text in enumerate(texts)
    ]


def test_keeps_only_clean_text_when_a_third_of_corpus_is_low_quality(scattered):
    clean = [(prose(seed, 60 + seed * 5), "xx") for seed in range(60)]
    clean += [(prose(seed, 200, GREEK_SYLLABLES), "el") for seed in range(20)]
    clean += [
        (prose(99, 200, GREEK_SYLLABLES), "xx"),
        (prose(98, 200), None),
        (prose(97, 55), "rare"),
    ]
    text = prose(100, 300)
    keywords = " ".join(word for word in text.split() if len(word) > 3)
    low_quality = [
        *[text.upper()] * 30,
        text.replace(" ", "$$$ "),
        keywords,
        *["ba buy " * 9000] * 3,
        prose(1, 49),
        None,
    ]
    labelled = [(*doc, True) for doc in clean] + [
        (bad_text, "xx", False) for bad_text in low_quality
    ]
    docs = create_df(
        scattered, "text string, lang string, is_clean boolean", labelled
    ).repartition(3)
    scored = evaluate_quality(docs, fit_references(docs)).collect()
    assert all(row.kept == row.is_clean for row in scored)
    assert {
        row.closest_lang for row in scored if row.is_clean and not row.text.isascii()
    } == {"el"}
    assert all((row.word_distance is None) == (row.n_words < 60) for row in scored)


@pytest.mark.parametrize("shared_word", ["", " ok"])
@pytest.mark.parametrize(
    "labels",
    [["r0", "r1", "r2", "r3"], [None] * 4, ["r0", "r1", None, None], ["und"] * 4],
)
def test_drops_keyword_lists_and_keeps_prose_with_low_resource_languages(
    spark, labels, shared_word
):
    clean = [(prose(seed, 200), "xx") for seed in range(30)] + [(prose(30, 200), None)]
    clean += [
        (make_foreign_prose(seed, i) + shared_word, lang)
        for i, lang in enumerate(labels)
        for seed in range(5)
    ]
    labelled = [(*doc, True) for doc in clean] + [
        (make_keyword_list(seed), "xx", False) for seed in range(5)
    ]
    docs = create_df(spark, "text string, lang string, is_clean boolean", labelled)
    scored = evaluate_quality(docs, fit_references(docs)).collect()
    assert not any(row.base_failed for row in scored)
    assert Counter((row.is_clean, row.kept) for row in scored) == {
        (True, True): 51,
        (False, False): 5,
    }


def test_fits_reference_for_each_language_with_enough_documents(spark):
    texts = [
        (make_foreign_prose(seed, language), f"l{language}")
        for language in range(230)
        for seed in range(10)
    ]
    docs = create_df(spark, "text string, lang string", texts)
    references = fit_references(docs)
    assert {reference.lang for reference in references} == {lang for _, lang in texts}
    assert all(
        row.kept and row.closest_lang == row.lang
        for row in evaluate_quality(docs, references).collect()
    )


def test_applies_only_base_rules_when_no_reference_matches(spark):
    mixed = create_df(
        spark,
        "text string, lang string",
        [(make_foreign_prose(1, language), "und") for language in range(10)],
    )
    docs = create_df(
        spark,
        f"{DOCS_SCHEMA}, lang string",
        [(1, prose(1, 200), "xx"), (2, "short", None)],
    )
    scored = evaluate_quality(docs, fit_references(mixed))
    assert rows(scored, "doc_id", "closest_lang", "kept") == [
        (1, None, True),
        (2, None, False),
    ]


def test_word_frequencies_are_exact_regardless_of_partitioning(spark):
    texts = [f"{prose(seed, 60)} seldom " + "seldom " * 30 for seed in range(10)]
    texts += [f"{prose(seed, 20_000)} seldom" for seed in (10, 11)]
    counts = Counter(re.findall(r"\w+", " ".join(texts).lower()))
    expected = sorted(count / counts.total() for _, count in counts.most_common(13))
    docs = create_df(
        spark, "text string, lang string", [(text, "xx") for text in texts]
    )
    for num_partitions in (1, 12):
        [reference] = fit_references(docs.coalesce(1).repartition(num_partitions))
        assert sorted(reference.word_shares[:-1]) == expected


def test_applies_only_base_rules_without_references(spark):
    docs = create_df(
        spark,
        f"{DOCS_SCHEMA}, lang string",
        [(1, prose(1, 50), "xx"), (2, "short", "xx")],
    )
    references = fit_references(docs.limit(0))
    assert rows(evaluate_quality(docs, references), "doc_id", "kept") == [
        (1, True),
        (2, False),
    ]
    assert rows(evaluate_quality(docs.limit(0), references)) == []


def test_job_matches_reference_metrics_and_held_out_labels(spark, sample):
    scored = quality_verdicts(spark, sample).toArrow()
    docs = rows(
        pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"])
    )
    assert rows(scored.select(["doc_id", *BASE_METRICS_SCHEMA.names])) == [
        (doc_id, *reference_base_metrics(text)) for doc_id, text in docs
    ]
    labelled = scored.to_pandas().merge(
        pq.read_table(f"{sample}/labels.parquet").to_pandas()
    )
    assert not labelled.kept[labelled.base_failed].any()
    keep_rates = labelled[~labelled.base_failed].groupby("quality").kept.mean()
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.99
