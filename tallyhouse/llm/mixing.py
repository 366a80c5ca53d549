"""Corpus sampling that matches target token shares on several margins at once, such as source and language.

Token counts are aggregated into cells, one per combination of values. Iterative proportional fitting (raking) then
scales the cells' sampling probabilities one margin at a time until all targets are met. No Python runs on executors.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    materialize_lookup_table,
    unused_column_name,
    text_or_empty,
)
from tallyhouse.plans.frames import skew_join
from tallyhouse.plans.scratch import materialize_with_metric

CELLS_PER_TASK = 200_000
# Cap the weights, which would otherwise grow without bound when a margin's target is infeasible.
MAX_WEIGHT = 1e9


@dataclass(frozen=True)
class TemperedTarget:
    """Target shares proportional to tokens ** exponent: 1 keeps the current distribution, 0 makes it uniform.

    Each value's sampling rate is capped at `max_boost` times that of the value with the most tokens.
    """

    exponent: float
    max_boost: float = math.inf


Target = Mapping[object, float] | TemperedTarget


def word_count(text_col: str) -> Column:
    """Count words separated by ASCII whitespace, as a proxy for the token count that needs no tokenizer."""
    return F.regexp_count(text_or_empty(text_col), F.lit(r"\S+")).cast("bigint")


def keyword_topic(
    text_col: str, keywords: Mapping[str, Sequence[str]], default_topic: str
) -> Column:
    """Return the first topic with a keyword in the text, or `default_topic` if none matches."""
    matches = [
        F.when(reduce(or_, map(F.col(text_col).contains, words)), topic)
        for topic, words in keywords.items()
    ]
    return F.coalesce(*matches, F.lit(default_topic))


def _compute_target_tokens(
    cells: DataFrame, margin: str, target: Target, token_budget: float
) -> DataFrame:
    """Return (margin, goal), where `goal` is the part of the token budget allocated to each value."""
    tokens = F.col("tokens")
    counts = cells.groupBy(margin).agg(F.sum(tokens).alias("tokens"))
    if isinstance(target, TemperedTarget):
        counts, max_tokens = materialize_with_metric(counts, F.max(tokens))
        boost = F.try_divide(F.lit(max_tokens or 0), tokens) ** (1 - target.exponent)
        weight = F.when(
            tokens > 0, tokens * F.least(boost, F.lit(float(target.max_boost)))
        )
    else:
        if any(share < 0 for share in target.values()):
            raise ValueError("Target shares cannot be negative.")
        cases = [
            F.when(F.col(margin)["value"].eqNullSafe(value), float(share))
            for value, share in target.items()
        ]
        weight = F.coalesce(*cases, F.lit(0.0))
    weights, total = materialize_with_metric(
        counts.withColumn("wish", weight), F.sum(F.when(tokens > 0, F.col("wish")))
    )
    return weights.select(
        margin, (F.col("wish") * token_budget / (total or 1)).alias("goal")
    )


def _rake(
    cells: DataFrame,
    targets: Mapping[str, Target],
    fraction: float,
    tolerance: float,
    max_iter: int,
) -> DataFrame:
    """Add each cell's sampling `probability`, computed by iterative proportional fitting on `tokens`.

    Probabilities are capped at 1, so when a cell's weight exceeds 1 the other cells in its margins cover the shortfall.
    """
    cells, (n_cells, total_tokens) = materialize_with_metric(
        cells, F.array(F.count("*"), F.sum("tokens"))
    )
    n_partitions = max(math.ceil(n_cells / CELLS_PER_TASK), 1)
    cells = cells.coalesce(n_partitions).withColumn("weight", F.lit(float(fraction)))
    goals = {
        margin: _compute_target_tokens(
            cells, margin, target, fraction * (total_tokens or 0)
        )
        for margin, target in targets.items()
    }

    probability = F.least("weight", F.lit(1.0))
    goal = F.col("goal")
    scale = F.when(goal == 0, 0.0).otherwise(
        F.coalesce(F.try_divide(goal, "expected"), F.lit(1.0))
    )
    max_change_expr = F.max(
        F.try_divide(F.abs(probability - F.col("before")), "before")
    )
    for _ in range(max_iter):
        cells = cells.withColumn("before", probability)
        for margin, goal_df in goals.items():
            expected = cells.groupBy(margin).agg(
                F.sum(F.col("tokens") * probability).alias("expected")
            )
            scaled = skew_join(
                cells,
                expected.join(goal_df, margin).select(margin, scale.alias("scale")),
                margin,
            )
            weight = F.least(F.col("weight") * F.col("scale"), F.lit(MAX_WEIGHT))
            cells, max_change = materialize_with_metric(
                scaled.withColumn("weight", weight).drop("scale"), max_change_expr
            )
            cells = cells.coalesce(n_partitions)
        if (max_change or 0) < tolerance:
            break
    return cells.withColumn("probability", probability)


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target],
    fraction: float,
    tokens_col: str = "n_tokens",
    seed: int = 0,
    tolerance: float = 1e-3,
    max_iter: int = 20,
) -> DataFrame:
    """Add each document's calibrated sampling `probability` and a `sampled` flag.

    `targets` maps a column to the relative share of sampled tokens for each of its values, and `fraction` is the
    fraction of all tokens to sample. Values missing from a mapping are never sampled, and the shares of values with
    no tokens are redistributed. Sampling is without replacement: a value with fewer tokens than its target is
    included in full. Fitting converges when an iteration's largest relative change in probability is below `tolerance`.

    Null is treated as a regular value. A null or negative token count is treated as 0, and the document still gets
    its cell's probability. Sampling uses a hash of `doc_id` and `seed`, so it is deterministic across runs and
    executor failures, and rows with equal or null ids get the same random value. Empty input produces empty output.
    Other columns are preserved unless they share a name with an output column.
    """
    if not targets or not 0 < fraction <= 1:
        raise ValueError("Name at least one target, and a share above 0 and up to 1.")
    # Wrap each value in a struct to make the joins null-safe.
    margins = {
        f"margin{index}": F.struct(F.col(name).alias("value"))
        for index, name in enumerate(targets)
    }
    group_cols = [value.alias(margin) for margin, value in margins.items()]
    cells = docs.groupBy(*group_cols).agg(
        F.sum(F.greatest(F.col(tokens_col).cast("bigint"), F.lit(0))).alias("tokens")
    )
    raked = _rake(
        cells, dict(zip(margins, targets.values())), fraction, tolerance, max_iter
    )

    cell_col = unused_column_name(docs, "cell")
    prob_col = unused_column_name(docs, "chance")
    lookup_df = materialize_lookup_table(
        raked.select(
            F.struct(*margins).alias(cell_col), F.col("probability").alias(prob_col)
        )
    )
    random_value = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2.0**53
    return (
        docs.join(lookup_df, F.struct(*group_cols) == F.col(cell_col), "left")
        .withColumns(
            {"probability": F.col(prob_col), "sampled": random_value < F.col(prob_col)}
        )
        .drop(cell_col, prob_col)
    )
