"""Near-duplicate detection for product names."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.frames import with_columns_once, repartition_for_fanout
from tallyhouse.plans.similarity import find_similar_pairs
from tallyhouse.sources.store import Source, open_store


def similar_product_names(
    spark: SparkSession, source: Source, threshold: float = 0.8
) -> DataFrame:
    """Return all product pairs whose names have a character trigram similarity of at least `threshold`.

    Case and extra spaces are ignored. Catalog ingestion only rejects exact duplicate names, so it misses these.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    normalized_name = F.trim(F.regexp_replace(F.lower("name"), " +", " "))
    trigrams = F.array_distinct(
        F.regexp_extract_all(normalized_name, F.lit("(?s)(?=(...))."), 1)
    )
    tokens = F.transform(trigrams, lambda trigram: F.xxhash64(trigram))
    name_tokens = with_columns_once(
        repartition_for_fanout(open_store(spark, source)["product"], "id"),
        tokens=tokens,
    ).select("id", "tokens")
    truncated_threshold = Fraction(int(Fraction(str(threshold)) * 10**9), 10**9)
    return find_similar_pairs(name_tokens, truncated_threshold).toDF(
        "product_a", "product_b", "similarity"
    )
