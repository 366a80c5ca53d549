"""Table views with consistently named join keys, and the base joins shared by most jobs.

Tables are exported independently, so any foreign key may reference a missing row. The inner joins
here drop these orphaned rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import fold
from tallyhouse.plans.frames import skew_join
from tallyhouse.sources.schemas import COMPLETE
from tallyhouse.sources.store import Store


def is_complete() -> Column:
    """Return whether the row's order has been delivered."""
    return F.col("status") == COMPLETE


def products(store: Store) -> DataFrame:
    """Return products as (product_id, name, price)."""
    return store["product"].withColumnRenamed("id", "product_id")


def categories(store: Store) -> DataFrame:
    """Return categories as (category_id, name)."""
    return store["category"].withColumnRenamed("id", "category_id")


def category_links(store: Store) -> DataFrame:
    """Return (category_id, product_id, name) for each link to a known category, including duplicates."""
    return (
        store["productcategory"]
        .select("product_id", "category_id")
        .join(categories(store), "category_id")
    )


def orders(store: Store) -> DataFrame:
    """Return orders keyed by `order_id`, with the lowercased email as the `customer` key used in analyses."""
    return (
        store["store_order"]
        .withColumnRenamed("id", "order_id")
        .withColumn("customer", F.lower("email"))
    )


def escrows(store: Store) -> DataFrame:
    """Return escrows with `amount` renamed to `wei` to distinguish it from the order amount."""
    return store["escrow"].withColumnRenamed("amount", "wei")


def order_lines(store: Store) -> DataFrame:
    """Return (line_id, product_id, quantity) and the `orders` columns for each line of a known order."""
    return skew_join(
        store["productinorder"].withColumnRenamed("id", "line_id"),
        orders(store),
        "order_id",
    )


def product_lines(store: Store) -> DataFrame:
    """Return `order_lines` for known products, with the product name and price."""
    return order_lines(store).join(products(store), "product_id")


def category_lines(store: Store) -> DataFrame:
    """Return one row per order line and category name, with the product's number of `links` to that name."""
    link_counts = (
        category_links(store)
        .groupBy("product_id", "name")
        .agg(F.count("*").alias("links"))
    )
    return order_lines(store).join(link_counts, "product_id")


def latest_order_date(store: Store) -> Column:
    """Return the latest order date, which analyses use as the as-of date instead of the system clock."""
    latest: date | None = store["store_order"].agg(F.max("date_created")).first()[0]
    return F.lit(latest).cast("date")


def lookup(keys: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Left join `keys` to `table`, adding the matching row as a `match` struct and a `found` flag.

    String keys match ignoring case and accents. If several rows match, the one with the lowest id is
    used, so no row of `keys` is dropped or duplicated.
    """
    join_key = fold(on) if dict(table.dtypes)[on] == "string" else F.col(on)
    deduplicated = table.groupBy(join_key.alias("_key")).agg(
        F.min_by(F.struct(*table.columns), "id").alias("match")
    )
    joined = skew_join(keys.withColumn("_key", join_key), deduplicated, "_key", "left")
    return joined.withColumn("found", F.col("match").isNotNull()).drop("_key")
