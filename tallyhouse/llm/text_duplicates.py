"""Cluster near-duplicate documents into classes using DartMinHash LSH, with exact verification of every link.

1. Collapse identical texts into one node.
2. Assign nodes that match on a signature band to the same bucket.
3. Compare each node with a bounded block of its largest buckets. This connects a group of near duplicates
   of any size at linear cost.
4. In oversized buckets, prune texts with too much unique content to match any other class. This handles
   buckets caused by shared boilerplate at linear cost.
5. In buckets that still hold several classes, compare all cross-class pairs in bounded tiles (pairs of blocks).

Every pair that shares a bucket is therefore compared, already in the same class, or provably below the
threshold. Candidate pairs are never materialized as rows.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.classes import with_duplicate_classes
from tallyhouse.llm.frames import (
    broadcast_if_small,
    materialize_lookup_table,
    unused_column_name,
    text_or_empty,
)
from tallyhouse.llm.text_matcher import (
    SHARDED_SETS_SCHEMA,
    NearDuplicateMatcher,
    weigh_shard,
)
from tallyhouse.llm.workers import iter_text_chunks, with_text_metrics
from tallyhouse.plans.frames import skew_join, repartition_for_fanout
from tallyhouse.plans.graphs import connected_components
from tallyhouse.plans.scratch import materialize, materialize_with_metric

# Fixed overhead that each text adds to a block's load on top of its bytes. Also limits the texts per block.
TEXT_LOAD = 2048
# Estimated size of one digest in a broadcast table.
DIGEST_BYTES = 64

_TILE_KEYS = ["bucket", "low", "high"]


def _text_digest(text: str) -> Column:
    return F.unhex(F.substring(F.sha2(text_or_empty(text), 256), 1, 32))


def _assign_block(load: Column, matcher: NearDuplicateMatcher) -> Column:
    """Hash-partition nodes into as many blocks as `load` requires. The hash is salted by bucket."""
    return F.pmod(F.xxhash64("node", "bucket"), F.ceil(load / matcher.block_load))


def _seeding_tiles(members: DataFrame, matcher: NearDuplicateMatcher) -> DataFrame:
    """Assign each node to one block of its largest bucket, and of its second largest if that has over two nodes."""
    top_buckets = F.slice(
        F.sort_array(
            F.collect_list(F.struct("size", "bucket", "bucket_load")), asc=False
        ),
        1,
        2,
    )
    seed_buckets = F.filter(
        top_buckets, lambda bucket, rank: (rank == 0) | (bucket["size"] > 2)
    )
    block = _assign_block(F.col("bucket_load"), matcher)
    return (
        members.groupBy("node")
        .agg(seed_buckets.alias("chosen"))
        .select("node", F.inline("chosen"))
        .withColumns({"component": F.col("node"), "earlier_bands": F.lit(0)})
        .withColumns(dict.fromkeys(["block", "low", "high"], block))
    )


def _remaining_tiles(members: DataFrame, matcher: NearDuplicateMatcher) -> DataFrame:
    """Build tiles that cover every cross-component pair of nodes in each bucket.

    A bucket's largest component gets dedicated blocks if it exceeds one block. These have negative IDs and
    are never paired with each other. A pair that also matches on an earlier band is handled in that band's bucket.
    """
    component_loads = members.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    major = F.max(
        F.when(F.col("load") > matcher.block_load, F.struct("load", "component"))
    )
    minor_load = F.sum("load") - F.coalesce(major["load"], F.lit(0))
    bucket_stats = component_loads.groupBy("bucket").agg(
        F.count("*").alias("parties"), major.alias("major"), minor_load.alias("minor")
    )

    in_major = F.col("component").eqNullSafe(F.col("major.component"))
    block = F.when(
        in_major, -1 - _assign_block(F.col("major.load"), matcher)
    ).otherwise(_assign_block(F.col("minor"), matcher))
    n_major_blocks = F.coalesce(
        F.ceil(F.col("major.load") / matcher.block_load), F.lit(0)
    )
    paired_blocks = F.sequence(
        F.when(in_major, 0).otherwise(-n_major_blocks),
        F.ceil(F.col("minor") / matcher.block_load) - 1,
    )
    return (
        skew_join(members, bucket_stats.where(F.col("parties") > 1), "bucket")
        .withColumns({"block": block, "earlier_bands": F.col("bucket").bitwiseAND(255)})
        .withColumn("other", F.explode(paired_blocks))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )


def _with_texts(df: DataFrame, n_rows: int, texts: DataFrame) -> DataFrame:
    """Join `text` onto `df` by `digest`. `n_rows` is the row count of `df`, used to decide whether to broadcast."""
    digests = broadcast_if_small(df.select("digest"), n_rows * DIGEST_BYTES)
    return df.join(
        texts.join(digests, "digest", "left_semi").dropDuplicates(["digest"]), "digest"
    )


def _prune_unmatchable_members(
    members: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    matcher: NearDuplicateMatcher,
) -> DataFrame:
    """Drop members of oversized buckets that cannot match any text from another component in the bucket.

    A text of weight w that shares weight s with all other components combined can reach the threshold t only
    against a text whose weight is at most s (1 + t) / t - w and at least t w.
    """
    oversized = members.where(F.col("bucket_load") > matcher.block_load)
    bucket_stats = oversized.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("is_mixed")
    )
    candidates = (
        skew_join(oversized, bucket_stats.where("is_mixed"), "bucket")
        .select("node", "component")
        .distinct()
    )
    candidates, (n_candidates, total_load) = materialize_with_metric(
        candidates.join(nodes.select("node", "digest", "load"), "node"),
        F.array(F.count("*"), F.sum("load")),
    )
    if n_candidates == 0:
        return members

    n_shards = math.ceil(total_load / (4 * matcher.block_load))
    sharded = _with_texts(candidates, n_candidates, texts).mapInArrow(
        lambda batches: (
            matcher.shard(chunk, n_shards) for chunk in iter_text_chunks(batches)
        ),
        from_arrow_schema(SHARDED_SETS_SCHEMA),
    )
    max_match_weight = F.sum("shared") * (1 + 1e-9 + 1 / matcher.threshold) - F.sum(
        "weight"
    )
    weight_limits = materialize(
        sharded.groupBy("shard")
        .applyInArrow(weigh_shard, "node bigint, weight double, shared double")
        .groupBy("node")
        .agg(F.sum("weight").alias("weight"), max_match_weight.alias("limit"))
        .coalesce(n_shards)
    )
    feasible = oversized.join(
        weight_limits.where(F.col("limit") >= matcher.threshold * F.col("weight")),
        "node",
    )
    min_weights = feasible.groupBy("bucket").agg(F.min("weight").alias("lightest"))
    matchable = skew_join(feasible, min_weights, "bucket").where(
        F.col("limit") >= F.col("lightest")
    )
    return members.where(F.col("bucket_load") <= matcher.block_load).union(
        matchable.select(members.columns)
    )


def _apply_per_tile(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    return (
        repartition_for_fanout(df, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(lambda tile: func(tile), schema)
    )


def _find_similarity_links(
    tiles: DataFrame, nodes: DataFrame, texts: DataFrame, matcher: NearDuplicateMatcher
) -> DataFrame:
    """Prefilter tiles by signature, then join texts onto only the remaining rows for exact verification."""
    assignments = tiles.select(
        *_TILE_KEYS, "earlier_bands", "block", "node", "component"
    )
    with_signatures = assignments.join(
        nodes.select("node", "digest", "signature"), "node"
    )
    candidates, n_candidates = materialize_with_metric(
        _apply_per_tile(with_signatures, matcher.screen, with_signatures.schema)
    )
    return _apply_per_tile(
        _with_texts(candidates, n_candidates, texts), matcher.link, "a bigint, b bigint"
    )


def _find_duplicate_classes(
    docs: DataFrame, text: str, matcher: NearDuplicateMatcher
) -> DataFrame:
    """Return (digest, component, class_id) for texts that have an exact or near duplicate."""
    texts = docs.select(
        "doc_id", _text_digest(text).alias("digest"), text_or_empty(text).alias("text")
    )
    # Cap the load so that even the longest texts share a block with a few others, or step 3 would link none of them.
    load = F.least(F.octet_length("text") + TEXT_LOAD, F.lit(matcher.block_load // 4))
    nodes = materialize(
        with_text_metrics(
            texts, "text", matcher.sign, pa.schema({"signature": pa.binary()})
        )
        .select("doc_id", "digest", "signature", load.alias("load"))
        .groupBy("digest", "signature", "load")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    banded = nodes.select("node", "load", F.explode(matcher.buckets()).alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.count("*").alias("size"), F.sum("load").alias("bucket_load")
    )
    members = materialize(skew_join(banded, buckets.where(F.col("size") > 1), "bucket"))

    texts = texts.drop("doc_id")
    seed_components = materialize(
        connected_components(
            _find_similarity_links(
                _seeding_tiles(members, matcher), nodes, texts, matcher
            )
        )
    )
    members = materialize(
        members.join(seed_components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    remaining = _remaining_tiles(
        _prune_unmatchable_members(members, nodes, texts, matcher), matcher
    )
    links = seed_components.toDF("a", "b").union(
        _find_similarity_links(remaining, nodes, texts, matcher)
    )
    return with_duplicate_classes(nodes, links).select(
        "digest", "component", "class_id"
    )


def _with_duplicate_class(
    docs: DataFrame, text: str, matcher: NearDuplicateMatcher
) -> tuple[DataFrame, str]:
    """Add a (component, class_id) struct, null for unique documents. Return the DataFrame and the new column's name."""
    join_key = unused_column_name(docs, "digest")
    class_col = unused_column_name(docs, "class")
    classes = (
        _find_duplicate_classes(docs, text, matcher)
        .select("digest", F.struct("component", "class_id"))
        .toDF(join_key, class_col)
    )
    return (
        docs.join(
            materialize_lookup_table(classes),
            _text_digest(text) == F.col(join_key),
            "left",
        ).drop(join_key),
        class_col,
    )


def mark_near_duplicates(
    docs: DataFrame,
    matcher: NearDuplicateMatcher = NearDuplicateMatcher(),
    text: str = "text",
) -> DataFrame:
    """Add `class_id`, the smallest `doc_id` among transitive near duplicates, and `kept`, true for rows with that ID.

    Texts are near duplicates if the weighted Jaccard similarity of their shingles reaches the threshold. Case
    and whitespace type are ignored. A null text is treated as empty, all texts without words form one class, and
    a text shorter than a shingle matches only texts with the same words. A null ID becomes the `class_id` only if
    the class has no other ID. Duplicate rows get the same result, and empty input gives empty output. Other
    columns are preserved unless they share a name with an output column.
    """
    marked, class_col = _with_duplicate_class(docs, text, matcher)
    class_id = F.coalesce(F.col(class_col)["class_id"], "doc_id")
    return marked.withColumns(
        {"class_id": class_id, "kept": F.col("doc_id").eqNullSafe(class_id)}
    ).drop(class_col)


def drop_near_duplicates(
    docs: DataFrame,
    matcher: NearDuplicateMatcher = NearDuplicateMatcher(),
    text: str = "text",
) -> DataFrame:
    """Deduplicate to one row per `mark_near_duplicates` class, keeping the smallest ID. Columns are unchanged."""
    marked, class_col = _with_duplicate_class(docs, text, matcher)
    representatives = marked.where(
        F.isnotnull(class_col)
        & F.col("doc_id").eqNullSafe(F.col(class_col)["class_id"])
    )
    return (
        marked.where(F.isnull(class_col))
        .union(representatives.dropDuplicates([class_col]))
        .drop(class_col)
    )
