"""Market basket analysis. A basket is the set of distinct products in an order."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.frames import (
    semi_join,
    skew_join,
    repartition_for_fanout,
    union_all,
)
from tallyhouse.plans.pairs import count_cooccurrences
from tallyhouse.plans.scratch import materialize, materialize_with_metric
from tallyhouse.sources.store import Source, Store, open_store


def _load_baskets(store: Store) -> tuple[DataFrame, int]:
    """Return distinct order-product pairs as (group, member) rows, along with the basket count."""
    baskets = materialize(
        store["productinorder"]
        .select("order_id", "product_id")
        .toDF("group", "member")
        .distinct()
    )
    return baskets, baskets.select("group").distinct().count()


def products_bought_together(
    spark: SparkSession, source: Source, min_baskets: int = 3
) -> DataFrame:
    """Return co-occurring product pairs with their confidence and lift."""
    baskets, basket_count = _load_baskets(open_store(spark, source))
    product_counts = baskets.groupBy("member").agg(F.count("*").cast("double"))
    pairs = skew_join(
        count_cooccurrences(baskets, min_baskets),
        product_counts.toDF("a", "a_baskets"),
        "a",
    )
    pair_count = F.col("shared")
    return skew_join(pairs, product_counts.toDF("b", "b_baskets"), "b").select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        pair_count.alias("baskets"),
        (pair_count / F.col("a_baskets")).alias("confidence_ab"),
        (pair_count / F.col("b_baskets")).alias("confidence_ba"),
        (
            pair_count * float(basket_count) / (F.col("a_baskets") * F.col("b_baskets"))
        ).alias("lift"),
    )


def _extend_itemsets(occurrences: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Extend each `(prefix, rest, weight)` occurrence with each product in `rest` that forms a frequent itemset.

    The new `rest` is pruned to products that also form a frequent itemset with the old prefix, so a
    basket only generates candidates from subsets already known to be frequent.
    """
    itemset_size = F.size("products")
    extensions = frequent_itemsets.groupBy(
        F.slice("products", 1, itemset_size - 1).alias("prefix")
    ).agg(F.collect_list(F.element_at("products", itemset_size)).alias("extensions"))
    rest = F.col("rest")
    return (
        skew_join(occurrences, extensions, "prefix")
        .select(
            "prefix", "weight", F.array_intersect("rest", "extensions").alias("rest")
        )
        .select("*", F.posexplode("rest").alias("index", "product"))
        .filter(F.col("index") < F.size(rest) - 1)
        .select(
            F.array_append("prefix", F.col("product")).alias("prefix"),
            F.slice(rest, F.col("index") + 2, F.size(rest)).alias("rest"),
            "weight",
        )
    )


def frequent_product_sets(
    spark: SparkSession,
    source: Source,
    min_baskets: int = 10,
    support_denominator: int = 1000,
    max_size: int = 4,
) -> DataFrame:
    """Mine frequent itemsets of two to `max_size` products as bundle candidates.

    An itemset must appear in at least `min_baskets` baskets and have support of at least
    `1 / support_denominator`. Itemsets grow one product at a time from the frequent pairs. Product
    arrays stay bounded as the data grows: the number of frequent products is at most
    `support_denominator` times the mean basket size.
    """
    if max_size < 2:
        raise ValueError("A set has at least two products.")
    baskets, basket_count = _load_baskets(open_store(spark, source))
    min_count = max(min_baskets, ceil(basket_count / support_denominator))
    pairs = count_cooccurrences(baskets, min_count).select(
        F.array("a", "b").alias("products"), F.col("shared").alias("baskets")
    )
    itemsets, itemset_count = materialize_with_metric(pairs)
    levels = [itemsets]

    basket_items = semi_join(
        baskets, itemsets.select(F.explode("products").alias("member")), "member"
    ).groupBy("group")
    basket_items = basket_items.agg(
        F.sort_array(F.collect_list("member")).alias("rest")
    ).filter(F.size("rest") > 2)
    weighted_baskets = materialize(
        basket_items.groupBy("rest").agg(F.count("*").alias("weight"))
    )
    occurrences = (
        repartition_for_fanout(weighted_baskets, "rest")
        .withColumn("prefix", F.explode("rest"))
        .withColumn("prefix", F.array("prefix"))
    )
    while itemset_count and len(levels) + 1 < max_size:
        occurrences = _extend_itemsets(occurrences, itemsets)
        itemsets, itemset_count = materialize_with_metric(
            occurrences.select("prefix", F.explode("rest").alias("product"), "weight")
            .groupBy(F.array_append("prefix", F.col("product")).alias("products"))
            .agg(F.sum("weight").alias("baskets"))
            .filter(F.col("baskets") >= min_count)
        )
        levels.append(itemsets)
    return union_all(levels).select(
        F.array_join(F.col("products").cast("array<string>"), "|").alias("product_ids"),
        F.size("products").alias("set_size"),
        "baskets",
        (F.col("baskets") / basket_count).alias("support"),
    )
