"""Helpers and small corpora for the LLM tests. All texts are synthetic."""

import random
import zlib
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import to_arrow_table

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  Two   spaces,\ttabs\r\nand \n line ends \n",
    "naïve e\u0301 \u0301 Straße ΣΑΣ İ 你好 世界 🎁 \u00a0  x\u3000 y\u2028\nz \u2581 \u2581\u2581q \x00\x0b\x0c\x1f \x85 a",
    "<|endoftext|> <s></s><unk> it's 12345<|startoftext|>",
    "x" * 23 + " " + "x" * 24 + " " + "x" * 22 + " " + "x" * 25 + " " + "y" * 3000,
]


def create_df(
    spark: SparkSession, schema: str, records: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(schema, records))


def prose(
    seed: int, words: int, syllables: str = "ba de fi go ku la me ni po ru sa te"
) -> str:
    """Generate sentences of synthetic words. About a third are single syllables, to mimic stop words."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    tokens = [
        "".join(rng.choices(syllable_pool, k=rng.choice([1, 3, 4])))
        for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, words, 12)
    )


def checksum(ids: Sequence[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
