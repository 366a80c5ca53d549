"""Tests for embedding deduplication against a brute-force reference."""

import math

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.embedding_duplicates import (
    EMBEDDING_DUPLICATES_SQL,
    Quantised,
    link_embeddings,
)
from tallyhouse.llm.jobs import embedding_duplicates
from tests.llm.support import create_df
from tests.support.tables import to_arrow_table, rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_duplicates(table):
    with duckdb.connect() as connection:
        return rows(
            connection.register("embeddings", table)
            .sql(EMBEDDING_DUPLICATES_SQL)
            .to_arrow_table()
        )


def make_vector_with_cosine(cosine):
    return [cosine, math.sqrt(1 - cosine**2)]


@pytest.mark.parametrize("width", [1, 3, 64, 1536])
def test_quantised_cosine_upper_bound_holds(width):
    vectors = np.random.default_rng(width).standard_cauchy((200, width))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    records = Quantised.of(unit_vectors).records()
    assert {len(record) for record in records} == {width + 8}
    quantised = Quantised.from_records(records)
    slack = quantised.cosine_ceilings(quantised) - unit_vectors @ unit_vectors.T
    assert quantised.codes.dtype == np.int8 and 0 <= slack.min() and slack.mean() < 0.15


def test_clusters_chains_and_invalid_vectors_match_brute_force_across_tiles(scattered):
    rng = np.random.default_rng(1)
    clusters = rng.normal(size=(6, 16))[rng.integers(0, 6, 240)] + rng.normal(
        0, 0.3, (240, 16)
    )
    chain = [
        [math.cos(step * 0.3), math.sin(step * 0.3)] for step in rng.permutation(18)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    labelled = [
        *((vector, i % 5 // 4) for i, vector in enumerate(clusters.tolist())),
        *[(clusters[0].tolist(), 0)] * 150,
        *((vector, 0) for vector in chain + invalid_vectors),
        *[([1.0, 0.0], None)] * 2,
    ]
    table = to_arrow_table(
        VECTORS_SCHEMA, [(1000 - i, *row) for i, row in enumerate(labelled)]
    )
    linked = link_embeddings(scattered.createDataFrame(table), 0.93, block_vectors=40)
    assert rows(
        linked, "vec_id", "n_links", "component_id", "kept"
    ) == brute_force_duplicates(table)


def test_applies_threshold_in_full_precision_and_preserves_edge_case_rows(spark):
    records = [
        (1, [1e300, 0.0], 1),
        (2, make_vector_with_cosine(0.93 + 1e-12), 1),
        (3, [1e-300, 0.0], 2),
        (4, make_vector_with_cosine(0.93 - 1e-12), 2),
        *[(5, [1.0], 3), (5, [1.0], 3), (None, [2.0], 3), (None, [-1.0], 3)],
    ]
    vectors = create_df(
        spark,
        f"{VECTORS_SCHEMA}, kept string, _class int",
        [(*row, "old", 7) for row in records],
    )
    assert rows(
        link_embeddings(vectors, 0.93),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
        "_class",
    ) == [
        (None, 0, None, True, 7),
        (None, 2, 5, False, 7),
        (1, 1, 1, True, 7),
        (2, 1, 1, False, 7),
        (3, 0, 3, True, 7),
        (4, 0, 4, True, 7),
        *[(5, 2, 5, True, 7)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(link_embeddings(create_df(spark, VECTORS_SCHEMA, []), 0.93)) == []


def test_job_matches_reference_sql(spark, sample):
    linked = embedding_duplicates(spark, sample)
    assert (
        linked.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert rows(linked) == brute_force_duplicates(
        pq.read_table(f"{sample}/embeddings.parquet")
    )
