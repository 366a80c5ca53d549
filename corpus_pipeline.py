"""From raw documents to packed training sequences, in five stages.

    spark-submit corpus_pipeline.py /data/corpus /data/run-17

Each stage reads the previous stage's output and writes Parquet. All stages except the last are filters that
leave rows unchanged and preserve any extra columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import build_session
from tallyhouse.llm.frames import read_table, filter_by_derived_columns
from tallyhouse.llm.jobs import (
    CONTEXT_TOKENS,
    toxicity_model,
    training_mix,
    build_training_pieces,
)
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.quality import fit_references, evaluate_quality
from tallyhouse.llm.text_duplicates import drop_near_duplicates
from tallyhouse.llm.toxicity import score_toxicity
from tallyhouse.plans.scratch import new_scratch_path, scratch_scope
from tallyhouse.sources.filesystem import Location


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or unlike any language in the input."""
    return filter_by_derived_columns(
        docs, lambda df: evaluate_quality(df, fit_references(docs)), F.col("kept")
    )


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in `sf_dir`. Null and empty texts are kept."""
    model = toxicity_model(spark, sf_dir)
    return filter_by_derived_columns(
        docs, lambda df: score_toxicity(df, model), F.col("predicted") == 0
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest-id row per group. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def keep_balanced_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions.

    Null is treated as its own category, and duplicate rows get the same sampling decision.
    """
    return filter_by_derived_columns(docs, training_mix, F.col("sampled"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokenized documents into sequences, one row per piece. Null or empty text yields only the EOS token."""
    packed = pack_pieces(build_training_pieces(docs), CONTEXT_TOKENS)
    return packed.repartition("sequence_id").sortWithinPartitions(
        "sequence_id", "offset"
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_duplicates", keep_one_copy),
    ("source_mix", keep_balanced_mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output.

    Each stage writes to its own subdirectory of `target`, which defaults to a path in the shared checkpoint
    directory. Rerunning with the same target skips completed stages.
    """
    output_root = Location(spark, target or new_scratch_path(spark))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output = output_root / name
        if not output.exists():
            with scratch_scope(spark):
                output.create_with(stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(output.uri)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="folder for the output of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.source, arguments.target)
