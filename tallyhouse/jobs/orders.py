"""Jobs that ingest orders and build order views for customers and couriers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import utc_date
from tallyhouse.operators import documents, history
from tallyhouse.operators import order_intake as intake
from tallyhouse.operators.verdicts import filter_rejected
from tallyhouse.plans.frames import run_concurrently, union_all
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.releases import Release, Target, write_json_lines
from tallyhouse.sources.requests import order_items, order_requests
from tallyhouse.sources.store import Source, Store, open_store


def parse_order_items(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish order request items as typed rows, and quarantine request bodies that are not JSON objects."""
    requests = order_requests(open_store(spark, source)["api_request"])
    items = (
        order_items(requests)
        .filter(F.col("position").isNotNull())
        .select(
            "request_id",
            "position",
            "product_id",
            "quantity",
            "id_state",
            "quantity_state",
        )
    )
    malformed_requests = requests.filter(F.col("fields").isNull()).select(
        "request_id", "body"
    )
    release = (
        Release(spark, target)
        .replace("order_items", items)
        .replace("unreadable_bodies", malformed_requests)
    )
    return release.publish()["order_items"]


def _validate_and_assign_ids(store: Store) -> tuple[DataFrame, DataFrame, int]:
    """Return all validation results, the accepted requests with new order ids, and the last existing order id."""
    validation_results, last_order_id = run_concurrently(
        store.spark,
        [
            lambda: materialize(intake.validate_orders(store, store["api_request"])),
            lambda: store.last_id("store_order"),
        ],
    )
    return (
        validation_results,
        intake.number_orders(validation_results, last_order_id),
        last_order_id,
    )


def order_intake(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    owner_wallet: str | None = None,
) -> DataFrame:
    """Validate and price order requests, and publish the accepted ones as orders with their lines and escrows.

    The escrows pay out to `owner_wallet`, which defaults to the owner wallet of the store's latest escrow.
    An orphaned escrow whose order id collides with a new order is moved to `displaced_escrows`.
    """
    store = open_store(spark, source)
    (validation_results, accepted_orders, last_order_id), last_line_id, payee_wallet = (
        run_concurrently(
            spark,
            [
                lambda: _validate_and_assign_ids(store),
                lambda: store.last_id("productinorder"),
                lambda: intake.payee(store, owner_wallet),
            ],
        )
    )
    rejected_orders = filter_rejected(validation_results).select(
        "request_id", "message"
    )
    new_rows_by_table = intake.order_additions(
        accepted_orders, last_line_id, payee_wallet
    )
    release = (
        Release(spark, target)
        .copy_state(store)
        .upsert("escrow", new_rows_by_table.pop("escrow"), ["order_id"])
    )
    release.replace(
        "displaced_escrows",
        intake.displaced_escrows(store, accepted_orders, last_order_id),
    )
    release.append_all(new_rows_by_table).replace(
        "rejected_orders", rejected_orders
    ).publish()
    return union_all(
        [
            rejected_orders,
            accepted_orders.select(
                "request_id", "order_id", "amount", utc_date("ts").alias("date_created")
            ),
        ]
    )


def create_order_lines(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish only the new order lines from accepted requests."""
    store = open_store(spark, source)
    _, accepted_orders, _ = _validate_and_assign_ids(store)
    lines = intake.create_lines(accepted_orders, store.last_id("productinorder"))
    Release(spark, target).copy_state(store).append("productinorder", lines).publish()
    return lines.select("id", "order_id", "product_id", "quantity")


def open_escrows(spark: SparkSession, source: Source, owner_wallet: str) -> DataFrame:
    """Return a new, unpaid escrow for each accepted order request."""
    _, accepted_orders, _ = _validate_and_assign_ids(open_store(spark, source))
    return intake.open_escrows(accepted_orders, owner_wallet).drop("courier_wallet")


def orders_to_deliver(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish the orders that are available for courier pickup."""
    return write_json_lines(
        history.orders_to_deliver(open_store(spark, source)),
        "orders_to_deliver",
        target,
    )


def delivery_documents(
    spark: SparkSession, source: Source, page_size: int = documents.PAGE_SIZE
) -> DataFrame:
    """Return the orders available for pickup as paginated JSON documents for couriers."""
    return documents.build_delivery_documents(open_store(spark, source), page_size)


def customer_orders(spark: SparkSession, source: Source, email: str) -> DataFrame:
    """Return all orders for a customer, using a case- and accent-insensitive email match."""
    return history.get_customer_orders(open_store(spark, source), email)


def order_history(
    spark: SparkSession, source: Source, target: Target = None, email: str | None = None
) -> DataFrame:
    """Publish a nested JSON record per order, optionally filtered by customer, and return the records flattened.

    The result has one row per order and product. An order without products has one row with position 0.
    """
    records = history.order_history(
        history.filter_store_by_customer(open_store(spark, source), email)
    )
    published = write_json_lines(records, "order_history", target)
    return published.select(
        "*", F.posexplode_outer("products").alias("index", "product")
    ).select(
        "order_id",
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("position"),
        "email",
        "status",
        F.col("price").alias("order_price"),
        F.col("timestamp").alias("created"),
        "product.name",
        "product.price",
        "product.quantity",
        F.array_join("product.categories", "|").alias("categories"),
    )


def order_history_documents(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    email: str | None = None,
    page_size: int = documents.PAGE_SIZE,
) -> DataFrame:
    """Publish order histories as paginated, customer-facing JSON documents, optionally filtered by customer."""
    pages = documents.history_documents(
        history.filter_store_by_customer(open_store(spark, source), email), page_size
    )
    return (
        Release(spark, target)
        .replace("history_documents", pages)
        .publish()["history_documents"]
    )
