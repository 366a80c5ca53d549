"""Exact set similarity join using Jaccard similarity."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.frames import (
    with_columns_once,
    hash_to_bitmask,
    skew_join,
    repartition_for_fanout,
    union_all,
)
from tallyhouse.plans.pairs import generate_tiled_pairs
from tallyhouse.plans.scratch import materialize, materialize_with_metric

# Buckets with more probe sets (`leads`) than this are split further before their sets are compared.
# Up to this size, scanning the packed bitmaps is cheap and avoids the shuffle that a split would need.
BUCKET_SIZE = 32_768

# Number of hash slots used to count token frequencies, regardless of token cardinality.
COUNT_SLOTS = 65_536

# Columns that hold a set's parity bitmap, one 64-bit word each.
_BITMAP_COLUMNS = ("word0", "word1", "word2", "word3")


def _sort_tokens_by_frequency(items: DataFrame) -> Column:
    """Sort `tokens` by approximate frequency across all items, rarest first.

    Any consistent global order finds all pairs, so tokens may share a hash slot. This keeps the counts
    small enough to inline as a lookup array, instead of shuffling every token to join it to its count.
    """

    def hash_to_slot(token: Column | str) -> Column:
        return F.pmod(F.hash(token), F.lit(COUNT_SLOTS))

    counts_by_slot = dict(
        items.select(F.explode("tokens").alias("token"))
        .groupBy(hash_to_slot("token"))
        .count()
        .collect()
    )
    counts_csv = ",".join(
        str(counts_by_slot.get(slot, 0)) for slot in range(COUNT_SLOTS)
    )
    counts = F.split(F.lit(counts_csv), ",").cast("array<bigint>")
    return F.sort_array(
        F.transform(
            "tokens",
            lambda token: F.struct(counts[hash_to_slot(token)], token.alias("token")),
        )
    )["token"]


def _parity_bitmap(word_index: int) -> Column:
    """Compute one of the `_BITMAP_COLUMNS`. Each token flips a single bit in exactly one word."""
    word_tokens = F.filter(
        "tokens",
        lambda token: F.pmod(F.hash(token), F.lit(len(_BITMAP_COLUMNS))) == word_index,
    )
    return F.aggregate(
        word_tokens,
        F.lit(0).cast("bigint"),
        lambda acc, token: acc.bitwiseXOR(hash_to_bitmask(token)),
    )


def _can_reach_threshold(
    difference_count: Column, total_tokens: Column, threshold: Fraction
) -> Column:
    """Check whether two sets can differ in `difference_count` of their `total_tokens` and still meet the threshold."""
    max_ratio = (1 - threshold) / (1 + threshold)
    return (
        difference_count.cast("bigint") * max_ratio.denominator
        <= total_tokens.cast("bigint") * max_ratio.numerator
    )


def _floor_fraction(count: Column, fraction: Fraction) -> Column:
    return F.call_function(
        "div", count.cast("bigint") * fraction.numerator, F.lit(fraction.denominator)
    )


def _assign_buckets(
    sets: DataFrame, threshold: Fraction, bucket_size: int
) -> DataFrame:
    """Assign sets to buckets so that any matching pair shares a `bucket` in which the smaller set is a probe.

    A set of n tokens shares at least threshold * n with any match, so at most `max_unmatched` tokens
    are not shared, and its k-th shared token is among the first max_unmatched + k. Each set gets one row
    per possible first shared token (prefix filtering; Xiao, Wang, Lin and Yu, 2008). A set is a probe
    (`leads`) where it has `skipped` no more than its half of the pair's allowed differences. Oversized
    buckets are split by the second shared token, then the third, up to the minimum overlap of distinct
    matching sets. `tiles` is the number of tiles of `bucket_size` needed to hold the bucket's sets.
    """
    token_count = F.size("tokens")
    max_unmatched = _floor_fraction(token_count, 1 - threshold)
    max_depth = max(1, int(threshold / (1 - threshold)))

    pending = sets.withColumns({"bucket": F.lit(0), "at": F.lit(0)})
    finalized = []
    for depth in range(1, max_depth + 1):
        exploded = (
            pending.withColumn(
                "at",
                F.explode(
                    F.sequence(F.col("at") + 1, max_unmatched.cast("int") + depth)
                ),
            )
            .filter(F.col("at") <= token_count)
            .withColumn(
                "bucket", F.xxhash64("bucket", F.element_at("tokens", F.col("at")))
            )
            .withColumn("skipped", F.col("at") - depth)
            .withColumn(
                "leads", _can_reach_threshold(F.col("skipped"), token_count, threshold)
            )
        )
        counts = exploded.groupBy("bucket").agg(
            F.count("*").alias("size"), F.count_if("leads").alias("leaders")
        )
        large_buckets, max_probes = materialize_with_metric(
            counts.filter(F.col("size") > bucket_size), F.max("leaders")
        )
        # Small enough to broadcast: each row represents more than a full tile of sets.
        buckets = exploded.join(F.broadcast(large_buckets), "bucket", "left").fillna(
            1, ["size", "leaders"]
        )
        if depth == max_depth or (max_probes or 0) <= bucket_size:
            break
        finalized.append(buckets.filter(F.col("leaders") <= bucket_size))
        pending = materialize(
            buckets.filter(F.col("leaders") > bucket_size).select(*pending.columns)
        )
    assignments = union_all([*finalized, buckets]).filter(F.col("leaders") > 0)
    return assignments.select(
        *sets.columns,
        "bucket",
        "skipped",
        "leads",
        F.ceil(F.col("size") / bucket_size).alias("tiles"),
    )


def _generate_candidate_pairs(
    sets: DataFrame, threshold: Fraction, bucket_size: int
) -> DataFrame:
    """Return candidate pairs (a, b) with a < b, possibly duplicated, covering all pairs that meet the threshold.

    Each tile's sets are packed into one array per set size and skipped-token count, and each probe set
    scans only the arrays that could contain a match. The Hamming distance between two parity bitmaps is
    a lower bound on the number of differing tokens, even with all words XOR-folded into one. This
    eliminates nearly all false positives within the task.
    """
    members = _assign_buckets(sets, threshold, bucket_size).withColumn(
        "tokens", F.size("tokens")
    )
    signature_columns = ["tokens", "skipped", "set_id", *_BITMAP_COLUMNS]
    folded_bitmap = reduce(
        lambda acc, word: acc.bitwiseXOR(word), map(F.col, _BITMAP_COLUMNS)
    ).alias("folded")

    # Hash each set to one tile of its bucket, and replicate the probe sets to every tile.
    assigned_tile = F.pmod(F.xxhash64("set_id"), F.col("tiles")).alias("tile")
    packed = (
        repartition_for_fanout(
            members.select("bucket", assigned_tile, *signature_columns),
            "bucket",
            "tile",
        )
        .groupBy(
            "bucket",
            "tile",
            F.col("tokens").alias("other_tokens"),
            F.col("skipped").alias("other_skipped"),
        )
        .agg(
            F.collect_list(F.struct("set_id", *_BITMAP_COLUMNS, folded_bitmap)).alias(
                "others"
            )
        )
        .withColumn("others_folded", F.col("others.folded"))
    )
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")
    probes = repartition_for_fanout(
        members.filter("leads").select("bucket", all_tiles, *signature_columns),
        "bucket",
        "tile",
    )

    total_tokens = F.col("tokens") + F.col("other_tokens")
    max_overlap = F.least(
        F.col("tokens") - F.col("skipped"),
        F.col("other_tokens") - F.col("other_skipped"),
    )
    candidates = (
        probes.join(packed.hint("merge"), ["bucket", "tile"])
        .filter(
            (F.col("tokens") <= F.col("other_tokens"))
            & _can_reach_threshold(
                total_tokens - 2 * max_overlap, total_tokens, threshold
            )
        )
        .select(
            "*",
            folded_bitmap,
            _floor_fraction(total_tokens, (1 - threshold) / (1 + threshold)).alias(
                "most_differences"
            ),
        )
        .select("*", F.posexplode("others_folded").alias("place", "other_folded"))
        .filter(
            F.bit_count(F.col("folded").bitwiseXOR(F.col("other_folded")))
            <= F.col("most_differences")
        )
    )
    hamming_distance = sum(
        F.bit_count(F.col(word).bitwiseXOR(F.col("other")[word]))
        for word in _BITMAP_COLUMNS
    )
    return (
        with_columns_once(candidates, other=F.col("others")[F.col("place")])
        .filter(hamming_distance <= F.col("most_differences"))
        .select(
            F.least("set_id", "other.set_id").alias("a"),
            F.greatest("set_id", "other.set_id").alias("b"),
        )
        .filter(F.col("a") < F.col("b"))
    )


def find_similar_pairs(
    items: DataFrame, threshold: Fraction, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return (a, b, similarity) with a < b for every pair of `(id, tokens)` rows with similarity >= `threshold`.

    `tokens` arrays must not contain duplicates, and the threshold must be strictly between 0 and 1.
    Identical token sets are deduplicated before comparison. The result is exact, with no false negatives.
    """
    items = materialize(
        items.filter(F.size("tokens") > 0).withColumn("tokens", F.sort_array("tokens"))
    )
    distinct_sets = materialize(
        items.groupBy("tokens")
        .agg(F.min("id").alias("set_id"), F.count("*").alias("size"))
        .withColumns(
            {"tokens": _sort_tokens_by_frequency(items)}
            | {
                name: _parity_bitmap(index)
                for index, name in enumerate(_BITMAP_COLUMNS)
            }
        )
    )
    sets = distinct_sets.select("set_id", "tokens")
    has_duplicates = F.col("size") > 1
    duplicate_sets = distinct_sets.filter(has_duplicates).select(
        "set_id", "size", F.sort_array("tokens").alias("tokens")
    )
    duplicate_items = materialize(
        items.join(duplicate_sets, "tokens").select("set_id", "id", "size")
    )

    candidates = (
        _generate_candidate_pairs(distinct_sets.drop("size"), threshold, bucket_size)
        .distinct()
        .join(sets.toDF("a", "a_tokens"), "a")
        .join(sets.toDF("b", "b_tokens"), "b")
    )
    intersection_size = F.col("shared")
    union_size = F.size("a_tokens") + F.size("b_tokens") - intersection_size
    similar_sets = (
        with_columns_once(
            candidates, shared=F.size(F.array_intersect("a_tokens", "b_tokens"))
        )
        .filter(
            intersection_size.cast("bigint") * threshold.denominator
            >= union_size.cast("bigint") * threshold.numerator
        )
        .select("a", "b", (intersection_size / union_size).alias("similarity"))
    )
    id_mapping = duplicate_items.drop("size").union(
        distinct_sets.filter(~has_duplicates).select(
            "set_id", F.col("set_id").alias("id")
        )
    )
    cross_set_pairs = (
        similar_sets.join(id_mapping.toDF("a", "x"), "a")
        .join(id_mapping.toDF("b", "y"), "b")
        .select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "similarity"
        )
    )
    same_set_pairs = generate_tiled_pairs(
        duplicate_items.toDF("group", "member", "size")
    )
    return cross_set_pairs.unionByName(
        same_set_pairs.withColumn("similarity", F.lit(1.0))
    )
