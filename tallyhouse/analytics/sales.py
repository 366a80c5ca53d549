"""Sales and revenue reports by product, category and period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import total
from tallyhouse.functions.times import format_month
from tallyhouse.operators import views
from tallyhouse.plans.calendar import explode_trailing_window
from tallyhouse.plans.frames import skew_join, union_all
from tallyhouse.plans.ordered import with_running_sums
from tallyhouse.plans.scratch import materialize, materialize_with_metric
from tallyhouse.sources.store import Source, Store, open_store

# A product gets the first class whose threshold exceeds the cumulative revenue share of higher-ranked products.
REVENUE_CLASSES = (("A", 0.80), ("B", 0.95))
DEFAULT_REVENUE_CLASS = "C"


def _get_sold_products(store: Store) -> DataFrame:
    """Return (product_id, sold, name, price) for catalog products in delivered orders."""
    delivered_lines = views.order_lines(store).filter(views.is_complete())
    units_sold = delivered_lines.groupBy("product_id").agg(
        total("quantity").alias("sold")
    )
    return units_sold.join(views.products(store), "product_id")


def daily_order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count, customer count and sales for every calendar day, with trailing 7-day sales."""
    daily = (
        views.orders(open_store(spark, source))
        .groupBy("date_created")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer").alias("customer_count"),
            F.sum("amount").alias("amount"),
            total("amount", views.is_complete()).alias("completed_amount"),
        )
    )
    is_same_day = F.col("order_date") == F.col("date_created")
    return (
        explode_trailing_window(materialize(daily), "date_created", 7, "order_date")
        .groupBy("order_date")
        .agg(
            *[total(name, is_same_day).alias(name) for name in daily.columns[1:]],
            total("amount").alias("amount_7d")
        )
    )


def _count_monthly_orders_by_category(
    store: Store, lines: DataFrame, category_links: DataFrame
) -> DataFrame:
    """Return (name, month, order_count), where a null name marks the total across all orders.

    Each category name maps to one bit of a 64-bit word. This limits join fan-out to a few words per line, even
    for products with many categories, and a bitwise OR deduplicates an order's categories before the shuffle.
    """
    min_id = F.min("category_id")
    category_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), min_id.bitwiseAND(63).cast("int")
    )
    category_masks = (
        views.categories(store)
        .groupBy("name")
        .agg(F.shiftright(min_id, 6).alias("word"), category_bit.alias("bit"))
    )
    product_masks = (
        skew_join(category_links, category_masks, "name")
        .groupBy("product_id", "word")
        .agg(F.bit_or("bit").alias("bits"))
    )
    line_masks = skew_join(lines, product_masks, "product_id")
    order_masks = line_masks.groupBy("order_id", "month", "word").agg(
        F.bit_or("bits").alias("bits")
    )
    order_categories = skew_join(order_masks, category_masks, "word").filter(
        F.col("bits").bitwiseAND(F.col("bit")) != 0
    )
    rollup_rows = union_all(
        [order_categories, lines.select("order_id", "month").distinct()]
    )
    return rollup_rows.groupBy("name", "month").agg(F.count("*").alias("order_count"))


def category_month_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up delivered units, revenue and orders by category and month, without double-counting in subtotals.

    Categories overlap, so their totals are not additive. Each product's monthly totals are instead counted once
    per category name and once under a null name for the overall total. Months are additive because each order
    belongs to exactly one.
    """
    store = open_store(spark, source)
    lines = materialize(
        views.product_lines(store)
        .filter(views.is_complete())
        .select(
            "order_id",
            "product_id",
            "quantity",
            "price",
            F.trunc("date_created", "month").alias("month"),
        )
    )
    category_links = views.category_links(store).select("product_id", "name").distinct()
    product_totals = lines.groupBy("product_id", "month").agg(
        total("quantity").alias("units"),
        total(F.col("price") * F.col("quantity")).alias("revenue"),
    )
    monthly = union_all(
        [
            product_totals,
            skew_join(category_links, product_totals, "product_id"),
            _count_monthly_orders_by_category(store, lines, category_links),
        ]
    )
    has_name = F.col("name").isNotNull()
    has_month = F.col("month").isNotNull()
    level = (
        F.when(has_name & has_month, "category_month")
        .when(has_name, "category")
        .when(has_month, "month")
    )
    return (
        monthly.withColumn("month", format_month("month"))
        .groupingSets([["name", "month"], ["name"]], "name", "month")
        .agg(
            *[
                F.sum(measure).alias(measure)
                for measure in ("units", "revenue", "order_count")
            ]
        )
        .select(level.otherwise("total").alias("level"), "*")
        .fillna("")
    )


def top_products_per_category(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return each category's best-selling products with their share of its delivered units."""
    store = open_store(spark, source)
    links = views.category_links(store).select("category_id", "product_id").distinct()
    candidates = materialize(
        skew_join(
            links, _get_sold_products(store).filter(F.col("sold") > 0), "product_id"
        )
    )
    totals = candidates.groupBy("category_id").agg(F.sum("sold").alias("category_sold"))
    # Spark also applies the rank limit before the shuffle, so a large category does not become a hot key.
    position = F.row_number().over(
        Window.partitionBy("category_id").orderBy(F.desc("sold"), "product_id")
    )
    top_products = (
        candidates.withColumn("position", position)
        .filter(F.col("position") <= top)
        .join(totals, "category_id")
    )
    share = (F.col("sold") / F.col("category_sold")).alias("share")
    return top_products.select(
        "category_id", "position", "product_id", "name", "sold", share
    )


def product_revenue_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products by delivered revenue and assign ABC classes by cumulative revenue share."""
    revenue = (F.col("price") * F.col("sold")).alias("revenue")
    product_revenue = (
        _get_sold_products(open_store(spark, source))
        .select("product_id", revenue)
        .filter(F.col("revenue") > 0)
    )
    product_revenue, total_revenue = materialize_with_metric(
        product_revenue, total("revenue")
    )
    ranked = with_running_sums(
        product_revenue,
        [],
        [F.desc("revenue"), "product_id"],
        position=F.lit(1),
        cumulative=F.col("revenue"),
    )
    preceding_share = (F.col("cumulative") - F.col("revenue")) / total_revenue
    classes = [
        F.when(preceding_share < threshold, name) for name, threshold in REVENUE_CLASSES
    ]
    return ranked.select(
        "product_id",
        "position",
        "revenue",
        F.least(F.col("cumulative") / total_revenue, F.lit(1.0)).alias(
            "cumulative_share"
        ),
        F.coalesce(*classes, F.lit(DEFAULT_REVENUE_CLASS)).alias("revenue_class"),
    )


def idle_products(
    spark: SparkSession, source: Source, min_idle_days: int = 90
) -> DataFrame:
    """Find products never ordered or idle for at least `min_idle_days`, which the product report does not surface."""
    store = open_store(spark, source)
    demand = (
        views.order_lines(store)
        .groupBy("product_id")
        .agg(
            F.max("date_created").alias("last_ordered"),
            F.sum("quantity").alias("units"),
        )
    )
    idle_days = F.datediff(views.latest_order_date(store), "last_ordered")
    return (
        views.products(store)
        .join(demand, "product_id", "left")
        .filter(idle_days.isNull() | (idle_days >= min_idle_days))
        .select(
            "product_id", "name", "last_ordered", idle_days.alias("idle_days"), "units"
        )
        .fillna(0, "units")
    )
