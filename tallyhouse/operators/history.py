"""Customer-facing and courier-facing views of orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import fold
from tallyhouse.functions.times import format_utc_midnight
from tallyhouse.operators import views
from tallyhouse.operators.search import get_products_with_categories
from tallyhouse.plans.frames import skew_join
from tallyhouse.sources.schemas import CREATED
from tallyhouse.sources.store import Store


def orders_to_deliver(store: Store) -> DataFrame:
    """Return (id, email) for orders awaiting courier pickup, regardless of payment status."""
    return store["store_order"].filter(F.col("status") == CREATED).select("id", "email")


def get_customer_orders(store: Store, email: str) -> DataFrame:
    """Return the orders matching an email, ignoring case and accents."""
    return store["store_order"].filter(fold("email") == fold(F.lit(email)))


def filter_store_by_customer(store: Store, email: str | None) -> Store:
    """Filter the store's orders and order lines by email. Return the store unchanged if `email` is None."""
    if email is None:
        return store
    customer_orders = get_customer_orders(store, email)
    customer_lines = store["productinorder"].join(
        customer_orders.select(F.col("id").alias("order_id")), "order_id", "left_semi"
    )
    return store.with_tables(store_order=customer_orders, productinorder=customer_lines)


def get_order_products(store: Store) -> DataFrame:
    """Return (order_id, product_id, quantity, categories, name, price) per order and distinct known product.

    Repeated products within an order are deduplicated by keeping the first line; quantities are not summed.
    """
    grouped_lines = store["productinorder"].groupBy("order_id", "product_id")
    deduplicated = grouped_lines.agg(F.min_by("quantity", "id").alias("quantity"))
    return skew_join(
        deduplicated,
        get_products_with_categories(store).withColumnRenamed("id", "product_id"),
        "product_id",
    )


def with_order_details(store: Store, orders: DataFrame) -> DataFrame:
    """Enrich orders with the customer-facing `products`, `price` and `timestamp` columns.

    `products` lists (categories, name, price, quantity) sorted by product id. `price` is the order's stored total.
    """
    entry = F.struct(
        "product_id",
        F.struct("categories", "name", "price", "quantity").alias("product"),
    )
    sorted_products = F.sort_array(F.collect_list(entry))["product"].alias("products")
    products_by_order = (
        get_order_products(store).groupBy("order_id").agg(sorted_products)
    )
    detail_columns = {
        "products": F.coalesce("products", F.array()),
        "timestamp": format_utc_midnight("date_created"),
    }
    return (
        orders.join(products_by_order, "order_id", "left")
        .withColumns(detail_columns)
        .withColumnRenamed("amount", "price")
    )


def order_history(store: Store) -> DataFrame:
    """Return (order_id, email, products, price, status, timestamp) for each order."""
    enriched_orders = with_order_details(store, views.orders(store))
    return enriched_orders.select(
        "order_id", "email", "products", "price", "status", "timestamp"
    )
