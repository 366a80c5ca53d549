"""Tests for toxicity scoring: held-out accuracy and edge cases. The insults are words invented for the tests."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.jobs import toxicity_scores
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity, sample_training_data
from tests.llm.support import DOCS_SCHEMA, create_df, prose
from tests.support.tables import rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["zork", "blarghead", "snivvel", "wumpish"]


def insulting(seed, words):
    rng = random.Random(seed)
    clean_words = prose(seed, words).split()
    return " ".join(
        word if index % 40 else rng.choice(INSULTS)
        for index, word in enumerate(clean_words)
    )


TRAINING_DOCS = [
    (seed, (prose if seed % 4 else insulting)(seed, 60 + seed)) for seed in range(400)
]


def test_classifies_held_out_documents_accurately(spark, data_folder):
    source = str(data_folder / "sf0.1")
    result_df = toxicity_scores(spark, source)
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    scored = result_df.toPandas()
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    holdout = scored[scored.held_out].merge(
        pq.read_table(f"{source}/labels.parquet").to_pandas()
    )
    assert (
        holdout.predicted[holdout.toxic == 1].mean() > 0.85
        and holdout.predicted[holdout.toxic == 0].mean() < 0.01
    )


def test_held_out_labels_and_extra_columns_do_not_affect_scores(spark, tmp_path):
    def compute_scores(source_dir, held_out_label, lang):
        ids, texts = zip(*TRAINING_DOCS)
        labels = [
            (
                held_out_label
                if zlib.crc32(str(doc_id).encode()) % 5 == 0
                else int(doc_id % 4 == 0)
            )
            for doc_id in ids
        ]
        source_dir.mkdir()
        pq.write_table(
            pa.table({"doc_id": ids, "text": texts, "lang": [lang] * 400}),
            source_dir / "documents.parquet",
        )
        pq.write_table(
            pa.table({"doc_id": ids, "toxic": labels}), source_dir / "labels.parquet"
        )
        return rows(toxicity_scores(spark, str(source_dir)))

    assert compute_scores(tmp_path / "a", 0, "en") == compute_scores(
        tmp_path / "b", 1, "fr"
    )


def test_edge_case_rows_are_scored_without_truncation(spark):
    labels = [(seed, int(seed % 4 == 0)) for seed, _ in TRAINING_DOCS] * 2 + [
        (None, 1),
        (1, None),
        (0, 0),
        (400, 0),
    ]
    model = fit_toxicity(
        create_df(
            spark, DOCS_SCHEMA, [*TRAINING_DOCS, *TRAINING_DOCS[:9], (400, None)]
        ),
        create_df(spark, LABELS_SCHEMA, labels),
    )
    clean_text = prose(999, 200_000)
    texts = [
        None,
        "",
        " ?!",
        clean_text,
        f"{clean_text} {insulting(998, 60_000)}",
        insulting(997, 90).upper(),
        "x" * 50_000,
    ]
    docs_df = create_df(
        spark,
        f"{DOCS_SCHEMA}, score string, _record int",
        [(*doc, "old", 7) for doc in enumerate(texts)] * 2,
    )
    scored = rows(
        score_toxicity(docs_df, model), "doc_id", "score", "predicted", "_record"
    )
    assert scored[0::2] == scored[1::2]
    assert [row[1] for row in scored[:6]] == [0] * 6
    assert [row[2:] for row in scored[0::2]] == [
        (predicted, 7) for predicted in (0, 0, 0, 0, 1, 1, 0)
    ]
    assert rows(score_toxicity(docs_df.limit(0), model)) == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    docs_df = create_df(spark, DOCS_SCHEMA, TRAINING_DOCS[:8])
    assert (
        rows(
            score_toxicity(
                docs_df, fit_toxicity(docs_df, create_df(spark, LABELS_SCHEMA, labels))
            ),
            "predicted",
        )
        == [(0,)] * 8
    )


def test_training_sample_respects_document_and_byte_limits(spark):
    docs_df = create_df(
        spark,
        DOCS_SCHEMA,
        [(doc_id, "x" * (10 if doc_id % 4 else 100)) for doc_id in range(400)],
    )
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    )
    sample_df, toxic_fraction = sample_training_data(
        docs_df, labels_df, sample_documents=30, sample_bytes=1000
    )
    assert (
        rows(sample_df.groupBy("toxic").count()) == [(0, 30), (1, 10)]
        and toxic_fraction == 0.25
    )
