"""Match many wildcard patterns against many texts without a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.patterns import (
    has_literal,
    is_substring_pattern,
    extract_literals,
    to_regex,
)
from tallyhouse.plans.frames import semi_join, skew_join, repartition_for_fanout
from tallyhouse.plans.scratch import materialize, materialize_with_metric

# Lengths of the n-grams used as join keys. Longer n-grams stay selective as the number of texts grows.
NGRAM_LENGTHS = (1, 3, 5, 8, 16)


def _explode_ngrams(df: DataFrame, text_column: str, lengths: Column) -> DataFrame:
    """Return one row per n-gram of the given lengths, with its value in `piece` and its position in `start`."""
    with_lengths = df.withColumn("length", F.explode(lengths)).filter(
        F.col("length") <= F.length(text_column)
    )
    return (
        with_lengths.withColumn(
            "start",
            F.explode(
                F.sequence(F.lit(1), F.length(text_column) - F.col("length") + 1)
            ),
        )
        .withColumn("piece", F.substring(text_column, F.col("start"), F.col("length")))
        .drop("length")
    )


def pattern_join(
    patterns: DataFrame, texts: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join each distinct `pattern` containing a literal to the `texts` with equal `on` keys and a matching `text`.

    A matching text must contain every n-gram of the pattern's literals. Each pattern is therefore
    joined only to the texts that contain its rarest n-gram, then evaluated in full. Patterns with an
    n-gram that occurs in no text, such as most typos, are dropped before the join. `texts` is read twice.
    """
    pattern = F.col("pattern")
    join_keys = [*on, "piece"]
    max_literal_length = F.array_max(
        F.transform("runs", lambda literal: F.length(literal))
    )
    ngram_length = F.array_max(
        F.filter(
            F.lit(list(NGRAM_LENGTHS)), lambda length: length <= max_literal_length
        )
    )
    literals = (
        patterns.select(*on, pattern)
        .distinct()
        .withColumn("runs", extract_literals(pattern))
        .withColumn("usable", ngram_length)
        .withColumn("run", F.explode("runs"))
    )
    pattern_ngrams, lengths = materialize_with_metric(
        _explode_ngrams(literals, "run", F.array("usable")).select(*join_keys, pattern),
        F.collect_set(F.length("piece")),
    )

    text_ngrams = _explode_ngrams(
        repartition_for_fanout(texts, "text"),
        "text",
        F.lit(sorted(lengths) or [NGRAM_LENGTHS[-1]]),
    )
    ngram_counts = (
        semi_join(text_ngrams.select(*join_keys), pattern_ngrams, "piece")
        .groupBy(*join_keys)
        .count()
    )
    is_substring = is_substring_pattern(pattern)
    probes = materialize(
        skew_join(pattern_ngrams, ngram_counts, join_keys, "left")
        .groupBy(*on, pattern)
        .agg(
            F.min_by("piece", "count").alias("piece"),
            F.bool_and(F.col("count").isNotNull()).alias("possible"),
        )
        .filter("possible")
        .select(
            *join_keys,
            pattern,
            F.when(is_substring, F.get(extract_literals(pattern), 0)).alias("needle"),
            F.when(~is_substring, to_regex(pattern)).alias("regex"),
        )
    )

    is_first_occurrence = F.instr("text", F.col("piece")) == F.col("start")
    is_match = F.coalesce(F.contains("text", "needle"), F.regexp_like("text", "regex"))
    return (
        text_ngrams.join(probes, join_keys)
        .filter(F.when(is_first_occurrence, is_match))
        .select(pattern, *texts.columns)
    )


def length_join(
    patterns: DataFrame, summaries: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join each distinct wildcard-only `pattern` to the `summaries` of every text `length` it matches.

    These patterns can match every text, so they must never be joined to the individual texts.
    """
    pattern = F.col("pattern")
    wildcard_patterns = (
        patterns.filter(~has_literal(pattern)).select(*on, pattern).distinct()
    )
    return (
        summaries.withColumn("least", F.explode(F.sequence(F.lit(0), "length")))
        .join(
            wildcard_patterns.withColumn(
                "least", F.length(F.replace(pattern, F.lit("%")))
            ),
            [*on, "least"],
        )
        .filter(pattern.contains("%") | (F.col("least") == F.col("length")))
        .drop("least", "length")
    )
