"""Key-range data skipping: read only the parts of a large table that may contain a batch's keys.

Parquet stores min/max statistics for every page. If the table is sorted by an integer key, filtering
on a few ranges of that key skips all other pages. String keys are stored alongside their hash.
"""

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 256

# Number of low-order bits ignored when bucketing keys, coarsest first. The first yields at most `MAX_RANGES` buckets.
_IGNORED_BITS = (56, 48, 40, 32, 28, 24, 20, 16, 12)


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort by `key` so that each written file and page covers its own key range."""
    return df.repartitionByRange(key).sortWithinPartitions(key)


def _build_balanced_or(conditions: list[str]) -> str:
    """Combine conditions into a balanced OR tree to limit depth, since Spark traverses expressions recursively."""
    mid = len(conditions) // 2
    return (
        f"({_build_balanced_or(conditions[:mid])} OR {_build_balanced_or(conditions[mid:])})"
        if mid
        else conditions[0]
    )


def build_key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a filter of at most `MAX_RANGES` tight ranges covering all batch keys. False positives are possible."""
    buckets = (
        batch.filter(F.isnotnull(key))
        .select(
            F.col(key).cast("bigint"),
            F.explode(F.lit(list(_IGNORED_BITS))).alias("bits"),
        )
        .groupBy("bits", F.call_function("shiftright", F.col(key), F.col("bits")))
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
        .orderBy(F.desc("bits"))
        .take(len(_IGNORED_BITS) * MAX_RANGES + 1)
    )
    ranges = ["false"]
    for _, level_buckets in groupby(buckets, lambda bucket: bucket.bits):
        finer_ranges = [
            f"({key} >= {bucket.low}L AND {key} <= {bucket.high}L)"
            for bucket in level_buckets
        ]
        if len(finer_ranges) > MAX_RANGES:
            break
        ranges = finer_ranges
    return F.expr(_build_balanced_or(ranges))
