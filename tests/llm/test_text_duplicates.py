"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import text_duplicates
from tallyhouse.llm.dart_minhash import (
    WeightedSets,
    compute_dart_signatures,
    build_shingle_sets,
)
from tallyhouse.llm.jobs import near_duplicates
from tallyhouse.llm.spans import mix64
from tallyhouse.llm.text_duplicates import drop_near_duplicates, mark_near_duplicates
from tallyhouse.llm.text_matcher import NearDuplicateMatcher
from tests.llm.support import DOCS_SCHEMA, create_df, prose, reference_components
from tests.support.tables import rows


def compute_shingle_weights(text):
    words = (text or "").lower().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(a, b):
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection and intersection / (
        sum(a.values()) + sum(b.values()) - intersection
    )


def brute_force_duplicates(docs):
    shingles = {doc_id: compute_shingle_weights(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if similarity(shingles[a], shingles[b]) >= 0.8
    ]
    return sorted(
        (doc_id, min_id, doc_id == min_id)
        for doc_id, min_id in reference_components(shingles, edges).items()
    )


def apply_random_edits(text, seed, num_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build a corpus with edits on both sides of the threshold, a chain, a shared passage and exact duplicates."""
    base = prose(1, 200)
    passage = prose(2, 150)
    chain_words = prose(3, 500).split()
    texts = [
        *(apply_random_edits(base, seed, 1 + seed % 6) for seed in range(120)),
        *(" ".join(chain_words[i : i + 104]) for i in range(0, 400, 10)),
        *(f"{passage} {prose(seed, 10 + seed % 40)}" for seed in range(100, 180)),
        *[prose(4, 60)] * 50,
        *(prose(seed, 80) for seed in range(200, 220)),
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size", [1, 20, 3000])
def test_signature_match_rate_approximates_weighted_jaccard(size):
    weights_a, weights_b = np.random.default_rng(size).uniform(0.2, 3, (2, size))
    elements = np.tile(mix64(np.arange(size, dtype=np.uint64)), 2)
    signatures = compute_dart_signatures(
        WeightedSets(
            elements, np.append(weights_a, weights_b), np.array([0, size, 2 * size])
        ),
        4096,
    )
    expected = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(expected, abs=0.03)


def test_signatures_are_independent_of_batching():
    texts = ["", "two words", prose(1, 50), prose(2, 5000)]
    unbatched = [
        compute_dart_signatures(build_shingle_sets(pa.array([text]), 5), 192)[0]
        for text in texts
    ]
    assert np.array_equal(
        compute_dart_signatures(build_shingle_sets(pa.array(texts), 5), 192), unbatched
    )


def test_clusters_match_brute_force_when_buckets_span_many_tiles(scattered):
    docs = make_near_duplicate_corpus()
    marked = mark_near_duplicates(
        create_df(scattered, DOCS_SCHEMA, docs), NearDuplicateMatcher(block_load=50_000)
    )
    assert rows(marked, "doc_id", "class_id", "kept") == brute_force_duplicates(docs)


def test_full_comparison_finds_duplicates_missed_by_seeding_pass(spark, monkeypatch):
    seeding_tiles = text_duplicates._seeding_tiles
    monkeypatch.setattr(
        text_duplicates,
        "_seeding_tiles",
        lambda *args: seeding_tiles(*args).filter("node % 2 = 0"),
    )
    docs = make_near_duplicate_corpus()
    marked = mark_near_duplicates(
        create_df(spark, DOCS_SCHEMA, docs), NearDuplicateMatcher(block_load=30_000)
    )
    assert rows(marked, "doc_id", "class_id", "kept") == brute_force_duplicates(docs)


def test_skips_cross_block_comparison_for_texts_sharing_only_a_passage(
    spark, monkeypatch
):
    tiles = []
    remaining_tiles = text_duplicates._remaining_tiles
    monkeypatch.setattr(
        text_duplicates,
        "_remaining_tiles",
        lambda *args: tiles.append(remaining_tiles(*args)) or tiles[0],
    )
    docs = [(seed, f"{prose(0, 200)} {prose(seed, 40)}") for seed in range(1, 600)]
    assert (
        mark_near_duplicates(
            create_df(spark, DOCS_SCHEMA, docs),
            NearDuplicateMatcher(block_load=100_000),
        )
        .filter("kept")
        .count()
        == 599
    )
    assert tiles[0].filter("low != high").isEmpty()


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    words = [f"w{i}" for i in range(104)]
    long_text = prose(1, 200_000)
    docs = [
        *[(3, None), (1, ""), (2, " \n")],
        *[
            (4, "Same  words"),
            (4, "Same  words"),
            (4, "same words"),
            (None, "SAME\twords"),
            (5, "same words too"),
        ],
        *[(None, "no id"), (None, "no id"), (None, "nor this")],
        *[(6, " ".join(words)), (7, " ".join(words[:84])), (8, " ".join(words[21:]))],
        *[
            (9, long_text),
            (10, f"{long_text} end"),
            (11, f"{long_text[:700_000]} {prose(2, 100_000)}"),
        ],
    ]
    df = create_df(
        spark,
        f"{DOCS_SCHEMA}, _class int, digest int, kept int",
        [(*doc, 1, 2, 3) for doc in docs],
    )
    deduplicated = drop_near_duplicates(df)
    assert deduplicated.dtypes == df.dtypes
    assert rows(deduplicated.drop("text")) == [
        (doc_id, 1, 2, 3) for doc_id in (None, None, 1, 4, 5, 6, 8, 9, 11)
    ]


def test_job_matches_brute_force(spark, data_folder):
    source = str(data_folder / "sf0.001")
    docs = rows(
        pq.read_table(f"{source}/documents.parquet", columns=["doc_id", "text"])
    )
    assert rows(near_duplicates(spark, source)) == brute_force_duplicates(docs)
