"""Find pairs of members that share groups without enumerating all pairs in large groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.plans.frames import (
    semi_join,
    with_columns_once,
    hash_to_bitmask,
    skew_join,
    repartition_for_fanout,
    union_all,
)
from tallyhouse.plans.scratch import materialize, materialize_with_metric

# Approximate maximum number of members per tile, which bounds the cross product of any two tiles.
TILE_SIZE = 256


def generate_tiled_pairs(members: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return member pairs (a, b) with a < b, once for each group that contains both.

    Expects distinct `(group, member, size)` rows that the caller has already pruned, where `size` is an
    upper bound on the group's member count. Groups larger than one tile are hash-partitioned into
    tiles, and the tile pairs are distributed across the cluster.
    """
    tile_count = F.ceil(F.col("size") / tile_size)
    tiles = members.groupBy(
        "group",
        F.pmod(F.xxhash64("member"), tile_count).alias("tile"),
        tile_count.alias("tiles"),
    )
    tiles = tiles.agg(F.collect_list("member").alias("members"))
    replicated_tiles = tiles.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    lower = F.least("tile", "partner").alias("lower")
    upper = F.greatest("tile", "partner").alias("upper")

    def get_tile_members(side: str) -> Column:
        return F.first(
            F.when(F.col("tile") == F.col(side), F.col("members")), ignorenulls=True
        )

    pairs = (
        repartition_for_fanout(
            replicated_tiles.select("*", lower, upper), "group", "lower", "upper"
        )
        .groupBy("group", "lower", "upper")
        .agg(
            get_tile_members("lower").alias("left"),
            get_tile_members("upper").alias("right"),
        )
        .withColumn("x", F.explode("left"))
        .withColumn("y", F.explode("right"))
        .filter((F.col("lower") < F.col("upper")) | (F.col("x") < F.col("y")))
    )
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))


def _with_group_size(memberships: DataFrame) -> DataFrame:
    return skew_join(
        memberships,
        memberships.groupBy("group").agg(F.count("*").alias("size")),
        "group",
    )


def count_cooccurrences(
    memberships: DataFrame, min_count: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return (a, b, shared) with a < b for members that share at least `min_count` groups.

    Expects distinct `(group, member)` rows. A qualifying pair must share a group beyond the
    `min_count - 1` largest of either member. Each member's largest groups are therefore pruned from
    pair generation and checked only for candidate pairs found in other groups. A group that covers
    most of the table then generates no pairs, and the counts remain exact.
    """
    member_counts = (
        memberships.groupBy("member").count().filter(F.col("count") >= min_count)
    )
    frequent = materialize(skew_join(memberships, member_counts, "member", "left_semi"))

    # Spark also applies the rank limit before the shuffle, so a member of every group does not become a hot key.
    size_rank = F.row_number().over(
        Window.partitionBy("member").orderBy(F.desc("size"), "group")
    )
    ranked = (
        _with_group_size(frequent)
        .filter(F.col("size") > tile_size)
        .withColumn("rank", size_rank)
    )
    pruned, pruned_count = materialize_with_metric(
        ranked.filter(F.col("rank") < min(min_count, tile_size)).select(
            "group", "member"
        )
    )
    pairs = generate_tiled_pairs(
        _with_group_size(frequent.join(pruned, ["group", "member"], "left_anti")),
        tile_size,
    )
    pair_counts = pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))
    if pruned_count:
        pair_counts = _add_pruned_group_counts(pair_counts, pruned, frequent, min_count)
    return pair_counts.filter(F.col("shared") >= min_count)


def _add_pruned_group_counts(
    pair_counts: DataFrame, pruned: DataFrame, memberships: DataFrame, min_count: int
) -> DataFrame:
    """Add the shared groups that were pruned for either member to each pair's count."""
    pruned_group_members = semi_join(memberships, pruned, "group")
    # Each member's group bitmask acts as a Bloom filter, letting most pairs skip the membership lookup.
    member_profiles = materialize(
        union_all([pruned_group_members, pruned.withColumnRenamed("group", "withheld")])
        .groupBy("member")
        .agg(
            F.collect_list("withheld").alias("withheld"),
            F.bit_or(hash_to_bitmask(F.coalesce("group", "withheld"))),
        )
    )
    for side in "ab":
        pair_counts = pair_counts.join(
            member_profiles.toDF(side, f"{side}_withheld", f"{side}_bits"), side, "left"
        )
    common_bits = F.col("a_bits").bitwiseAND(F.col("b_bits"))
    pair_counts = pair_counts.filter(
        (F.col("shared") >= min_count) | (common_bits != 0)
    )
    pruned_groups = F.array_union("a_withheld", "b_withheld")
    groups_to_check = F.filter(
        pruned_groups, lambda group: common_bits.bitwiseAND(hash_to_bitmask(group)) != 0
    )
    candidates = materialize(
        with_columns_once(
            pair_counts,
            unseen=F.when(common_bits != 0, groups_to_check).otherwise(F.array()),
        )
        .filter(F.col("shared") + F.size("unseen") >= min_count)
        .select("a", "b", "shared", "unseen")
    )
    confirmed = (
        candidates.select("a", "b", F.explode("unseen").alias("group"))
        .join(
            pruned_group_members.withColumnRenamed("member", "a"),
            ["group", "a"],
            "left_semi",
        )
        .join(
            pruned_group_members.withColumnRenamed("member", "b"),
            ["group", "b"],
            "left_semi",
        )
        .select("a", "b", F.lit(1).alias("shared"))
    )
    return (
        candidates.drop("unseen")
        .unionByName(confirmed)
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
    )
