"""Recommend products that a customer has not purchased yet.

Customers are clustered by purchase history (the `taste` column is the cluster id) and recommended their
cluster's most popular products. Cost is linear in the number of purchases, and no candidates are pruned.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models import evaluation
from tallyhouse.operators import views
from tallyhouse.plans.frames import skew_join, union_all
from tallyhouse.plans.ordered import with_group_row_number
from tallyhouse.plans.scratch import materialize, materialize_with_metric
from tallyhouse.sources.releases import Target
from tallyhouse.sources.store import Source, open_store

NUM_CLUSTERS = 16
CLUSTERING_ITERATIONS = 3

# Product popularity in each cluster is smoothed with this many pseudo-observations from the global distribution.
PRIOR_PURCHASES = 200

# An extra cluster containing all customers. Its ranking is the baseline.
GLOBAL_CLUSTER_ID = NUM_CLUSTERS


def _count_buyers_by_cluster(
    purchases: DataFrame, customers: DataFrame
) -> tuple[DataFrame, list[int]]:
    """Return (product_id, buyers) with one buyer count per cluster, and the total purchases per cluster."""
    counts = F.array(
        *[
            F.count_if(F.col("taste") == cluster_id)
            for cluster_id in range(NUM_CLUSTERS)
        ]
    )
    totals = F.array(
        *[
            F.coalesce(F.sum(F.col("buyers")[cluster_id]), F.lit(0))
            for cluster_id in range(NUM_CLUSTERS)
        ]
    )
    products = (
        purchases.join(customers, "customer")
        .groupBy("product_id")
        .agg(counts.alias("buyers"))
    )
    return materialize_with_metric(products, totals)


def _reassign_clusters(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Assign each customer to the cluster that maximizes the leave-one-out likelihood of their purchases."""
    products, totals = _count_buyers_by_cluster(purchases, customers)
    cluster_scores = []
    for cluster_id, cluster_total in enumerate(totals):
        other_buyers = F.col("buyers")[cluster_id] - (
            F.col("taste") == cluster_id
        ).cast("int")
        relative_size = (
            NUM_CLUSTERS * (cluster_total + 1) / (sum(totals) + NUM_CLUSTERS)
        )
        cluster_scores.append(
            F.struct(
                F.sum(F.log1p(other_buyers / relative_size)).alias("fit"),
                F.lit(cluster_id).alias("taste"),
            )
        )
    by_customer = (
        purchases.join(customers, "customer")
        .join(products, "product_id")
        .groupBy("customer")
    )
    return materialize(
        by_customer.agg(
            F.greatest(*cluster_scores)["taste"].alias("taste"),
            F.count("*").alias("purchase_count"),
        )
    )


def _rank_products_by_cluster(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Return (taste, rank, product_id, score) for all purchased products, per cluster and for `GLOBAL_CLUSTER_ID`."""
    products, totals = _count_buyers_by_cluster(purchases, customers)
    global_share = sum(
        F.col("buyers")[cluster_id] for cluster_id in range(NUM_CLUSTERS)
    ) / max(sum(totals), 1)
    shares = [
        (F.col("buyers")[cluster_id] + PRIOR_PURCHASES * F.col("overall"))
        / (cluster_total + PRIOR_PURCHASES)
        for cluster_id, cluster_total in enumerate(totals)
    ]
    scores = F.posexplode(F.array(*shares, F.col("overall"))).alias("taste", "score")
    scored = products.withColumn("overall", global_share).select("product_id", scores)
    return with_group_row_number(
        scored, ["taste"], [F.desc("score"), "product_id"], "rank"
    )


def _get_top_unpurchased(
    purchases: DataFrame, memberships: DataFrame, rankings: DataFrame, top: int
) -> DataFrame:
    """Return the `top` highest-ranked unpurchased products for each `(customer, taste)` membership.

    If a customer's i-th highest-ranked purchase has rank r, then r - i unpurchased products precede it. The
    j-th unpurchased product therefore has rank j plus the number of purchases with r - i < j, which avoids
    scanning the ranking. For a customer with n purchases, only ranks up to n + top are needed.
    """
    membership_keys = ["customer", "taste"]
    max_rank = F.col("purchase_count") + top
    max_purchase_counts = memberships.groupBy("taste").agg(
        F.max("purchase_count").alias("purchase_count")
    )
    candidates = materialize(
        skew_join(rankings, max_purchase_counts, "taste")
        .filter(F.col("rank") <= max_rank)
        .drop("purchase_count")
    )
    purchased_ranks = materialize(
        purchases.join(memberships, "customer")
        .join(candidates, ["taste", "product_id"])
        .filter(F.col("rank") < max_rank)
        .select(*membership_keys, "rank")
    )
    unpurchased_before = F.col("rank") - F.col("own_rank")
    unpurchased_ranks = F.array(
        *[
            F.count_if(unpurchased_before < position) + position
            for position in range(1, top + 1)
        ]
    )
    selected_ranks = (
        union_all(
            [
                memberships,
                with_group_row_number(
                    purchased_ranks, membership_keys, ["rank"], "own_rank"
                ),
            ]
        )
        .groupBy(*membership_keys)
        .agg(unpurchased_ranks.alias("ranks"))
        .select(*membership_keys, F.posexplode("ranks").alias("index", "rank"))
    )
    return selected_ranks.join(candidates, ["taste", "rank"]).withColumn(
        "position", F.col("index") + 1
    )


def product_recommendations(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    held_out_days: int = 56,
    top: int = 10,
) -> DataFrame:
    """Recommend unpurchased products to every customer, training only on orders before the holdout period."""
    store = open_store(spark, source)
    is_held_out = (
        F.datediff(views.latest_order_date(store), "date_created") < held_out_days
    )
    all_purchases = views.product_lines(store).groupBy("customer", "product_id")
    all_purchases = materialize(
        all_purchases.agg(F.bool_and(is_held_out).alias("held_out"))
    )
    purchases = all_purchases.filter(~F.col("held_out")).drop("held_out")

    customers = purchases.select(
        "customer", F.pmod(F.hash("customer"), F.lit(NUM_CLUSTERS)).alias("taste")
    )
    customers = materialize(customers.distinct())
    for _ in range(CLUSTERING_ITERATIONS):
        customers = _reassign_clusters(purchases, customers)
    memberships = customers.withColumn(
        "taste", F.explode(F.array("taste", F.lit(GLOBAL_CLUSTER_ID)))
    )
    top_products = materialize(
        _get_top_unpurchased(
            purchases, memberships, _rank_products_by_cluster(purchases, customers), top
        )
    )

    is_model = F.col("taste") != GLOBAL_CLUSTER_ID
    eval_df = top_products.join(
        all_purchases.filter("held_out"), ["customer", "product_id"], "left"
    )
    eval_df = eval_df.withColumn(
        "method", F.when(is_model, "model").otherwise("most_buyers")
    )
    quality = evaluation.aggregate_metric(eval_df, "hits", F.count("held_out")).union(
        evaluation.aggregate_metric(
            eval_df, "distinct_products", F.count_distinct("product_id")
        )
    )
    recommendations = top_products.filter(is_model).select(
        F.col("customer").alias("email"), "position", "product_id", "score"
    )
    return evaluation.publish(recommendations, quality, target)
