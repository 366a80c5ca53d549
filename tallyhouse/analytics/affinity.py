"""Cross-sell candidates from a random walk with restart on the bipartite product-order graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import views
from tallyhouse.plans.frames import skew_join, run_concurrently
from tallyhouse.plans.scratch import materialize, materialize_with_metric
from tallyhouse.sources.store import Source, open_store

# Fraction of each product's initial score that is added back on every iteration.
RESTART_PROBABILITY = 0.15

# Target adjacency list size, so that high-degree nodes are split across multiple rows.
NEIGHBOURS_PER_ROW = 2048

# Checkpoint the scores at this interval to truncate lineage.
STEPS_PER_CHECKPOINT = 3


def _build_adjacency_lists(
    edges: DataFrame, node_col: str, neighbour_col: str
) -> DataFrame:
    """Return (node, degree, neighbours) adjacency lists for one side of the bipartite graph."""
    degrees = edges.groupBy(node_col).agg(F.count("*").alias("degree"))
    bucket = F.pmod(
        F.xxhash64(neighbour_col), F.ceil(F.col("degree") / NEIGHBOURS_PER_ROW)
    )
    grouped = skew_join(edges, degrees, node_col).groupBy(node_col, "degree", bucket)
    return materialize(
        grouped.agg(F.collect_list(neighbour_col).alias("neighbours")).select(
            node_col, "degree", "neighbours"
        )
    )


def _propagate_scores(
    scores: DataFrame, adjacency: DataFrame, node_col: str, neighbour_col: str
) -> DataFrame:
    """Split each node's score evenly among its neighbours and return (neighbour, score) rows."""
    contribution = (F.col("score") / F.col("degree")).alias("score")
    return skew_join(adjacency, scores, node_col).select(
        F.explode("neighbours").alias(neighbour_col), contribution
    )


def product_affinity(
    spark: SparkSession, source: Source, category: str, steps: int = 15
) -> DataFrame:
    """Score each ordered product's affinity to `category` using a random walk over shared orders.

    Scores propagate from products to orders and back without generating product pairs, so the cost
    is linear in the number of order lines.
    """
    store = open_store(spark, source)
    edges = materialize(
        store["productinorder"].select("order_id", "product_id").distinct()
    )
    category_products = (
        views.category_links(store)
        .filter(F.col("name") == category)
        .select("product_id")
        .distinct()
    )
    seeds = category_products.withColumn("is_seed", F.lit(True))
    flagged = edges.select("product_id").distinct().join(seeds, "product_id", "left")
    (products, seed_count), orders_by_product, products_by_order = run_concurrently(
        spark,
        [
            lambda: materialize_with_metric(
                flagged.fillna(False), F.count_if("is_seed")
            ),
            lambda: _build_adjacency_lists(edges, "product_id", "order_id"),
            lambda: _build_adjacency_lists(edges, "order_id", "product_id"),
        ],
    )

    initial_scores = products.filter("is_seed").select(
        "product_id", F.lit(1 / max(seed_count, 1)).alias("score")
    )
    scores = initial_scores
    for step in range(1, steps + 1):
        order_contribs = _propagate_scores(
            scores, orders_by_product, "product_id", "order_id"
        ).groupBy("order_id")
        product_contribs = _propagate_scores(
            order_contribs.agg(F.sum("score").alias("score")),
            products_by_order,
            "order_id",
            "product_id",
        )
        scores = (
            product_contribs.withColumn(
                "score", F.col("score") * (1 - RESTART_PROBABILITY)
            )
            .unionByName(
                initial_scores.withColumn("score", F.col("score") * RESTART_PROBABILITY)
            )
            .groupBy("product_id")
            .agg(F.sum("score").alias("score"))
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return products.join(scores, "product_id", "left").fillna(0.0, "score")
