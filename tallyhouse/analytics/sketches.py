"""Approximate aggregations that use fixed-size, mergeable sketches to avoid shuffling every row."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import total
from tallyhouse.functions.times import format_month
from tallyhouse.operators import views
from tallyhouse.plans.calendar import explode_trailing_window
from tallyhouse.plans.frames import skew_join
from tallyhouse.sources.releases import Release, Target
from tallyhouse.sources.store import Source, open_store

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8% and use at most 16 kB.
HLL_LG_CONFIG_K = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _build_customer_sketch() -> Column:
    # Hash first, because the sketch would otherwise ignore empty strings.
    return F.hll_sketch_agg(F.xxhash64("customer"), HLL_LG_CONFIG_K).alias("sketch")


def _estimate_sketch_union() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch", True))


def approx_category_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct buyers per category.

    Buyers are pre-aggregated per product, so the category join fans out one sketch per product
    instead of all its order lines.
    """
    store = open_store(spark, source)
    product_sketches = (
        views.order_lines(store).groupBy("product_id").agg(_build_customer_sketch())
    )
    links = store["productcategory"].select("product_id", "category_id").distinct()
    buyer_counts = (
        skew_join(links, product_sketches, "product_id")
        .groupBy("category_id")
        .agg(_estimate_sketch_union().alias("buyers"))
    )
    return (
        views.categories(store)
        .join(buyer_counts, "category_id", "left")
        .fillna(0, "buyers")
    )


def approx_active_customers(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    since: date | None = None,
    days: int = 30,
) -> DataFrame:
    """Estimate, for each day, the number of distinct customers who ordered in the trailing `days` days.

    The target stores one sketch per day, and estimates are computed from those sketches alone. With
    `since`, only orders on or after that date are read, and their daily sketches are upserted.
    """
    orders = views.orders(open_store(spark, source))
    if since is not None:
        orders = orders.filter(F.col("date_created") >= since)
    daily_sketches = orders.groupBy("date_created").agg(
        F.count("*").alias("orders"), _build_customer_sketch()
    )
    published = (
        Release(spark, target)
        .upsert("daily_customers", daily_sketches, ["date_created"])
        .publish()
    )
    return (
        explode_trailing_window(
            published["daily_customers"], "date_created", days, "order_date"
        )
        .groupBy("order_date")
        .agg(
            total("orders").alias("order_count"),
            _estimate_sketch_union().alias("customers"),
        )
    )


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and the upper quantiles of order amounts per month and status."""
    estimates = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        open_store(spark, source)["store_order"]
        .groupBy(format_month("date_created").alias("month"), "status")
        .agg(
            F.count("*").alias("order_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)]
        )
    )
