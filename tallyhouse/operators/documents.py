"""Serialize results as paginated JSON documents for the store's clients.

Each document holds one page of entries, so no single task has to assemble the full result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import fold
from tallyhouse.operators import history, reports, search, views
from tallyhouse.plans.frames import skew_join, run_concurrently, union_all
from tallyhouse.plans.ordered import Ordering, with_page_number, with_global_row_number
from tallyhouse.sources.store import Store

PAGE_SIZE = 1000


def to_json_document(**fields: Column) -> Column:
    """Serialize the given fields as a JSON object. Nulls are included because clients expect every key."""
    aliased_fields = [column.alias(name) for name, column in fields.items()]
    return F.to_json(F.struct(*aliased_fields), {"ignoreNullFields": "false"}).alias(
        "document"
    )


def paginate(
    df: DataFrame, order_by: Ordering, columns: Sequence[str], page_size: int
) -> DataFrame:
    """Return (page, entries) with sorted rows as structs, in zero-based pages. Empty input yields one empty page."""
    numbered = with_global_row_number(df, order_by, "place", first=0).select(
        F.call_function("div", F.col("place"), F.lit(page_size))
        .cast("int")
        .alias("page"),
        F.struct("place", F.struct(*columns).alias("entry")).alias("placed"),
    )
    first_page = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("page")
    )
    pages = union_all([numbered, first_page]).groupBy("page")
    return pages.agg(F.sort_array(F.collect_list("placed"))["entry"].alias("entries"))


def build_statistics_documents(store: Store, page_size: int = PAGE_SIZE) -> DataFrame:
    """Build `{"statistics": [...]}` pages for both sales reports: product objects by name, category names by rank."""
    product_pages, category_pages = run_concurrently(
        store.spark,
        [
            lambda: paginate(
                reports.product_statistics(store),
                ["name"],
                ["name", "sold", "waiting"],
                page_size,
            ),
            lambda: paginate(
                reports.compute_category_totals(store),
                [F.desc("delivered"), "name"],
                ["name"],
                page_size,
            ),
        ],
    )
    names = F.col("entries.name")
    return union_all(
        pages.select(
            F.lit(report).alias("report"),
            "page",
            F.size("entries").alias("entries"),
            F.try_element_at(names, F.lit(1)).alias("first_name"),
            F.try_element_at(names, F.lit(-1)).alias("last_name"),
            to_json_document(statistics=payload),
        )
        for report, pages, payload in (
            ("product", product_pages, F.col("entries")),
            ("category", category_pages, names),
        )
    )


def build_search_documents(
    store: Store, name: str = "", category: str = "", page_size: int = PAGE_SIZE
) -> DataFrame:
    """Build `{"categories": [...], "products": [...]}` pages for a search. Each list is sorted and paginated by id."""
    matched_products = search.get_products_with_categories(
        store, search.find_products(store, name, category)
    )
    product_pages, category_pages = run_concurrently(
        store.spark,
        [
            lambda: paginate(
                matched_products,
                ["id"],
                ["categories", "id", "name", "price"],
                page_size,
            ),
            lambda: paginate(
                search.find_categories(store, name, category),
                ["id"],
                ["name"],
                page_size,
            ),
        ],
    )
    pages = product_pages.toDF("page", "products").join(
        category_pages.toDF("page", "categories"), "page", "full"
    )
    products = F.coalesce("products", F.array())
    categories = F.coalesce("categories.name", F.array())
    return pages.select(
        "page",
        F.size(categories).alias("category_count"),
        F.size(products).alias("product_count"),
        to_json_document(categories=categories, products=products),
    )


def build_delivery_documents(store: Store, page_size: int = PAGE_SIZE) -> DataFrame:
    """Build `{"orders": [...]}` pages of orders awaiting courier pickup, sorted by order id."""
    pages = paginate(
        history.orders_to_deliver(store), ["id"], ["id", "email"], page_size
    )
    return pages.select(
        "page",
        F.size("entries").alias("order_count"),
        to_json_document(orders=F.col("entries")),
    )


def history_documents(store: Store, page_size: int = PAGE_SIZE) -> DataFrame:
    """Build `{"orders": [...]}` pages of each customer's orders, sorted by order id.

    Pages are keyed by the lexicographically smallest variant of the customer's email.
    """
    orders = views.orders(store).withColumn("owner", fold("email"))
    canonical_emails = orders.groupBy("owner").agg(F.min("email").alias("email"))
    normalized_orders = skew_join(
        orders.select("order_id", "amount", "status", "date_created", "owner"),
        canonical_emails,
        "owner",
    )
    paged_orders = with_page_number(
        normalized_orders.drop("owner"), ["email"], ["order_id"], page_size, "page"
    )

    entry = F.struct(
        "order_id", F.struct("products", "price", "status", "timestamp").alias("order")
    )
    documents = (
        history.with_order_details(store, paged_orders)
        .groupBy("email", "page")
        .agg(
            F.count("*").cast("int").alias("order_count"),
            F.min("order_id").alias("first_order_id"),
            F.sum(F.size("products")).alias("product_entries"),
            F.sort_array(F.collect_list(entry))["order"].alias("orders"),
        )
    )
    return documents.select("*", to_json_document(orders=F.col("orders"))).drop(
        "orders"
    )
