"""Tests for the corpus pipeline: each stage is applied to the previous stage's output."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from corpus_pipeline import STAGES
from tests.llm.support import EDGE_CASE_TEXTS, create_df, prose
from tests.support.tables import rows

CONFLICTING_COLUMNS = "kept int, score int, topic int, n_tokens int, sampled int, class_id int, length int, _row int, `a.b` int"
SCHEMA = (
    f"doc_id bigint, text string, lang string, source string, {CONFLICTING_COLUMNS}"
)


def test_stages_filter_previous_output_and_rerun_resumes_after_failure(
    spark, sample, target, monkeypatch
):
    def fail_stage(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*STAGES[:2], (STAGES[2][0], fail_stage)]
    )
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, sample, target)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, fail_stage) for name, _ in STAGES[:2]), *STAGES[2:]],
    )
    pieces = corpus_pipeline.run(spark, sample, target).toPandas()

    paths = [
        f"{sample}/documents.parquet",
        *(f"{target}/{name}" for name, _ in STAGES[:-1]),
    ]
    raw, high_quality, non_toxic, deduplicated, mixed = (
        set(rows(pq.read_table(path))) for path in paths
    )
    assert raw > high_quality > non_toxic > deduplicated > mixed
    labels = pq.read_table(f"{sample}/labels.parquet").to_pandas().set_index("doc_id")
    assert labels.quality.reindex([doc[0] for doc in high_quality]).mean() > 0.98
    assert (
        labels.toxic.reindex([doc[0] for doc in high_quality - non_toxic]).mean() > 0.9
    )
    assert labels.toxic.reindex([doc[0] for doc in non_toxic]).mean() < 0.03
    assert (
        len({doc[1] for doc in deduplicated})
        == len(deduplicated)
        > 0.85 * len(non_toxic)
    )
    assert set(pieces.doc_id) == {doc[0] for doc in mixed}
    assert pieces.groupby("sequence_id").length.sum().max() <= 4096
    assert (pieces.ids.map(len) == 4 * pieces.length).all()
    assert (
        (pieces.offset == 0)
        | (pieces.offset == (pieces.offset + pieces.length).shift())
    ).all()


@pytest.mark.parametrize("stage", dict(STAGES).values(), ids=dict(STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_folder, stage):
    source = str(data_folder / "sf0.001")
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 80) for seed in range(20)),
        prose(99, 160_000),
    ]
    records = [(i or None, text, None, None, *range(9)) for i, text in enumerate(texts)]
    docs = create_df(spark, SCHEMA, records + records[:12])
    result = stage(spark, docs, source)
    if stage is corpus_pipeline.pack_sequences:
        assert rows(result.where("piece = 0"), "doc_id") == rows(docs, "doc_id")
    else:
        assert result.dtypes == docs.dtypes
        assert set() < set(rows(result)) <= set(records)
    assert rows(stage(spark, create_df(spark, SCHEMA, []), source)) == []
