"""Tests for data mixing: samples meet the target marginals, with weights that match standard raking."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.jobs import source_mix
from tallyhouse.llm.mixing import (
    TemperedTarget,
    keyword_topic,
    mix_to_targets,
    word_count,
)
from tests.llm.support import create_df, get_executed_plan
from tests.support.tables import rows

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, lang string, n_tokens bigint"


def test_weights_match_reference_raking_for_correlated_dimensions(scattered):
    sizes = np.array([[9000, 1500], [1500, 3000]])
    cells = [
        (source, lang)
        for (source, lang), size in np.ndenumerate(sizes)
        for _ in range(size)
    ]
    docs = [
        (doc_id, "ab"[source], "xy"[lang], 10)
        for doc_id, (source, lang) in enumerate(cells)
    ]
    fitted = sizes.astype(float)
    for _ in range(100):
        fitted *= (np.array([1500, 1500]) / fitted.sum(axis=1))[:, None]
        fitted *= np.array([1800, 1200]) / fitted.sum(axis=0)

    mixed = mix_to_targets(
        create_df(scattered, SIZED_DOCS_SCHEMA, docs),
        {"source": TemperedTarget(0), "lang": {"x": 3, "y": 2}},
        0.2,
    )
    actual = rows(mixed, "source", "lang", "probability", "sampled")
    assert [cell[2] for cell in sorted({row[:3] for row in actual})] == pytest.approx(
        (fitted / sizes).ravel(), 2e-3
    )
    sampled_counts = Counter(row[0] for row in actual if row[3])
    assert sampled_counts == pytest.approx({"a": 1500, "b": 1500}, rel=0.07)


def test_handles_edge_case_rows_and_infeasible_targets(spark):
    docs = [
        (1, "big", 900),
        (2, None, 90),
        (3, "tiny", 10),
        (4, "unnamed", 0),
        (None, "big", None),
        (5, "big", -7),
    ]
    schema = "doc_id bigint, source string, n_tokens int, sampled int, _cell int"
    df = create_df(spark, schema, [(*doc, 1, 2) for doc in docs * 2])
    mixed = mix_to_targets(
        df, {"source": {"big": 2, None: 1, "tiny": 1, "absent": 5}}, 0.18
    )
    actual = rows(mixed, "doc_id", "probability", "sampled", "_cell")
    assert actual[0::2] == actual[1::2]
    assert [row[1] for row in actual[0::2]] == pytest.approx([0.1, 0.1, 0.5, 1, 0, 0.1])
    assert actual[6][2:] == (True, 2) and actual[8][2:] == (False, 2)


def test_sampling_depends_on_seed_but_not_row_order(spark):
    docs = [(doc_id, "a", "x", 5) for doc_id in range(100)]

    def sample_rows(records, seed):
        return rows(
            mix_to_targets(
                create_df(spark, SIZED_DOCS_SCHEMA, records),
                {"source": {"a": 1}},
                0.5,
                seed=seed,
            ).where("sampled")
        )

    assert (
        sample_rows(docs, 1)
        == sample_rows(random.Random(0).sample(docs, 100), 1)
        != sample_rows(docs, 2)
    )


def test_word_count_and_keyword_topic_handle_edge_cases(spark):
    texts = create_df(
        spark,
        "text string",
        [(None,), (" \n",), ("a\u00a0b\tc ",), ("word " * 200_000 + "x@y License",)],
    )
    features = texts.select(
        word_count("text"),
        keyword_topic("text", {"legal": ["License"], "mail": ["@"]}, "other"),
    )
    assert rows(features) == [
        (0, "other"),
        (0, "other"),
        (2, "other"),
        (200_002, "legal"),
    ]


def test_job_meets_source_targets_without_python_udfs(spark, sample):
    mixed = source_mix(spark, sample)
    assert not any(
        keyword in get_executed_plan(mixed) for keyword in ("Python", "Arrow", "Pandas")
    )
    docs = mixed.toPandas()
    weights = docs.groupby("source").n_tokens.sum() ** 0.5
    expected_tokens = (docs.n_tokens * docs.probability).groupby(docs.source).sum()
    assert expected_tokens.to_dict() == pytest.approx(
        (weights / weights.sum() * docs.n_tokens.sum() / 2).to_dict(), rel=5e-3
    )
