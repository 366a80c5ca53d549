"""Product and category sales reports. Order lines are aggregated per product before joining names or categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import total
from tallyhouse.operators import views
from tallyhouse.plans.frames import skew_join
from tallyhouse.plans.ordered import with_global_row_number
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.store import Store


def sum_units_by_product(lines: DataFrame) -> DataFrame:
    """Return (product_id, sold, waiting), splitting units by `status` into delivered orders and all others."""
    sold = total("quantity", views.is_complete())
    waiting = total("quantity", ~views.is_complete())
    return lines.groupBy("product_id").agg(sold.alias("sold"), waiting.alias("waiting"))


def aggregate_order_lines(store: Store) -> DataFrame:
    """Aggregate the lines of known orders to (product_id, status, quantity), materialized for reuse across reports."""
    lines = views.order_lines(store)
    return materialize(
        lines.groupBy("product_id", "status").agg(total("quantity").alias("quantity"))
    )


def _resolve_order_lines(store: Store, aggregated_lines: DataFrame | None) -> DataFrame:
    return views.order_lines(store) if aggregated_lines is None else aggregated_lines


def compute_product_units(
    store: Store, aggregated_lines: DataFrame | None = None
) -> DataFrame:
    """Apply `sum_units_by_product` to all known orders, reusing the output of `aggregate_order_lines` if given."""
    return sum_units_by_product(_resolve_order_lines(store, aggregated_lines))


def sum_by_product_name(store: Store, product_metrics: DataFrame) -> DataFrame:
    """Sum every column except `product_id` by product name, dropping unknown products."""
    measures = [
        F.sum(column).alias(column)
        for column in product_metrics.columns
        if column != "product_id"
    ]
    return (
        product_metrics.join(views.products(store), "product_id")
        .groupBy("name")
        .agg(*measures)
    )


def filter_products_with_demand(report: DataFrame) -> DataFrame:
    """Keep the product report rows that have units sold or waiting."""
    return report.filter((F.col("sold") > 0) | (F.col("waiting") > 0))


def product_statistics(
    store: Store, aggregated_lines: DataFrame | None = None
) -> DataFrame:
    """Return (name, sold, waiting) for every product name that has units sold or waiting."""
    return filter_products_with_demand(
        sum_by_product_name(store, compute_product_units(store, aggregated_lines))
    )


def sum_units_by_category(store: Store, lines: DataFrame) -> DataFrame:
    """Return (name, delivered, category_id) for each category name with at least one matching order line.

    A product's units count in full for each category link, including duplicate links. `category_id` is
    the lowest id among the matched categories with that name.
    """
    units = lines.groupBy("product_id").agg(total("quantity").alias("units"))
    return (
        skew_join(views.category_links(store), units, "product_id")
        .groupBy("name")
        .agg(
            F.sum("units").alias("delivered"), F.min("category_id").alias("category_id")
        )
    )


def sum_delivered_by_category(
    store: Store, aggregated_lines: DataFrame | None = None
) -> DataFrame:
    """Apply `sum_units_by_category` to delivered orders, reusing the output of `aggregate_order_lines` if given."""
    return sum_units_by_category(
        store, _resolve_order_lines(store, aggregated_lines).filter(views.is_complete())
    )


def get_undelivered_categories(store: Store) -> DataFrame:
    """Return (name, delivered = 0) for each category whose name has no delivered order lines."""
    undelivered = skew_join(
        views.categories(store), sum_delivered_by_category(store), "name", "left_anti"
    )
    return undelivered.select("name", F.lit(0).cast("bigint").alias("delivered"))


def compute_category_totals(
    store: Store, aggregated_lines: DataFrame | None = None
) -> DataFrame:
    """Return (name, delivered), combining `sum_delivered_by_category` and `get_undelivered_categories` in one pass."""
    delivered = sum_delivered_by_category(store, aggregated_lines).withColumnRenamed(
        "category_id", "shown_id"
    )
    return (
        skew_join(views.categories(store), delivered, "name", "left")
        .filter(
            F.col("shown_id").isNull() | (F.col("shown_id") == F.col("category_id"))
        )
        .select("name", F.coalesce("delivered", F.lit(0)).alias("delivered"))
    )


def rank_categories(totals: DataFrame) -> DataFrame:
    """Add a 1-based `position`, ordered by delivered units descending and then by name."""
    return with_global_row_number(totals, [F.desc("delivered"), "name"], "position")


def category_statistics(
    store: Store, aggregated_lines: DataFrame | None = None
) -> DataFrame:
    """Return (position, name, delivered) for all categories, ranked by delivered units."""
    return rank_categories(compute_category_totals(store, aggregated_lines)).select(
        "position", "name", "delivered"
    )
