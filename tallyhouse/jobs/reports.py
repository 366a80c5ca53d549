"""Jobs for the owner's sales reports and ad-hoc SQL over the sales tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import total
from tallyhouse.functions.times import format_month
from tallyhouse.operators import documents, reports, views
from tallyhouse.operators.lifecycle import DELIVER, Lifecycle
from tallyhouse.operators.order_intake import validate_orders
from tallyhouse.operators.verdicts import filter_accepted
from tallyhouse.plans.frames import semi_join, run_concurrently, union_all
from tallyhouse.plans.scratch import materialize, new_scratch_path
from tallyhouse.sources.releases import Release, Target, write_json_lines
from tallyhouse.sources.schemas import SALES_TABLES
from tallyhouse.sources.store import Source, Store, open_published, open_store

# Order lines are pre-aggregated by product before joining to categories. For order counts, each category name is
# one bit in a 64-bit mask, so a line joins to only a few masks regardless of how many categories its product has.
UNITS_BY_CATEGORY_AND_STATUS_SQL = """
    WITH names AS (
        SELECT name, shiftright(min(id), 6) AS word, shiftleft(1L, int(min(id) & 63)) AS bit
        FROM category GROUP BY name
    ), filed AS (
        SELECT k.product_id, n.*
        FROM productcategory k JOIN category c ON c.id = k.category_id JOIN names n ON n.name = c.name
    ), lines AS (
        SELECT l.*, o.status FROM productinorder l JOIN store_order o ON o.id = l.order_id
    ), per_product AS (
        SELECT product_id, status, count(*) AS line_count, sum(quantity) AS units FROM lines GROUP BY ALL
    ), sums AS (
        SELECT name, status, sum(line_count) AS line_count, coalesce(sum(units), 0) AS units
        FROM filed JOIN per_product USING (product_id) GROUP BY ALL
    ), per_order AS (
        SELECT order_id, status, word, bit_or(bits) AS bits
        FROM lines JOIN (SELECT product_id, word, bit_or(bit) AS bits FROM filed GROUP BY ALL) USING (product_id)
        GROUP BY ALL
    ), counts AS (
        SELECT name, status, count(*) AS order_count
        FROM per_order JOIN names USING (word) WHERE bits & bit != 0 GROUP BY ALL
    )
    SELECT * FROM sums JOIN counts USING (name, status)
"""


def product_statistics(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish the sold and pending unit counts for every ordered product."""
    return write_json_lines(
        reports.product_statistics(open_store(spark, source)),
        "product_statistics",
        target,
    )


def category_statistics(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish all categories ranked by delivered units; the output files are sorted by rank."""
    ranking = reports.category_statistics(open_store(spark, source))
    return write_json_lines(ranking.orderBy("position"), "category_statistics", target)


def statistics_documents(
    spark: SparkSession, source: Source, page_size: int = documents.PAGE_SIZE
) -> DataFrame:
    """Return both sales reports as paginated JSON documents for the owner."""
    return documents.build_statistics_documents(open_store(spark, source), page_size)


def undelivered_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return the categories that have never had a delivery."""
    return reports.get_undelivered_categories(open_store(spark, source))


def category_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the category report's order lines for drill-down. The report counts each line `links` times."""
    lines = views.category_lines(open_store(spark, source))
    return lines.select("line_id", "order_id", "name", "quantity", "status", "links")


def order_line_facts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Publish order lines with their product and order details, partitioned by month.

    If `months` is given, such as ["2025-06"], only those partitions are computed and overwritten.
    """
    facts = views.product_lines(open_store(spark, source)).select(
        "line_id",
        "order_id",
        "product_id",
        "name",
        "quantity",
        "status",
        format_month("date_created").alias("month"),
        (F.col("price") * F.col("quantity")).alias("line_value"),
    )
    if months is not None:
        facts = facts.filter(F.col("month").isin(*months))
    # Rebalance to keep the file count per month low and to split months that are too large for one task.
    facts = facts.hint("rebalance", "month")
    release = Release(spark, target).replace_partitions(
        "order_line_facts", facts, "month", months
    )
    return release.publish()["order_line_facts"]


def store_sql(
    spark: SparkSession,
    source: Source,
    statement: str = UNITS_BY_CATEGORY_AND_STATUS_SQL,
) -> DataFrame:
    """Register the sales tables as temporary views with the same names and run a SQL statement over them."""
    store = open_store(spark, source)
    for name in SALES_TABLES:
        store[name].createOrReplaceTempView(name)
    return spark.sql(statement)


def _load_or_init_report(store: Store, target: Target) -> Store:
    """Load the target's published report, initializing it from the current store on the first run."""
    published = open_published(store.spark, target)
    if "product_report" in published:
        return published
    zero = F.lit(0).cast("bigint")
    report = reports.sum_by_product_name(store, reports.compute_product_units(store))
    report = report.withColumns({"units_ordered": zero, "units_delivered": zero})
    return Release(store.spark, target).replace("product_report", report).publish()


def product_statistics_refresh(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Incrementally update the product report from new order requests and events, upserting only changed products.

    The refresh is idempotent: the target tracks processed requests and deliveries, so replaying all or part
    of a batch has no effect. `units_ordered` and `units_delivered` are cumulative since the first run.
    """
    store = open_store(spark, source)
    target = target or new_scratch_path(spark)
    published, orders, deliveries = run_concurrently(
        spark,
        [
            lambda: _load_or_init_report(store, target),
            lambda: materialize(
                filter_accepted(validate_orders(store, store["api_request"])).select(
                    "request_id", "items"
                )
            ),
            lambda: Lifecycle(store, store["order_event"])
            .steps.filter(F.col(DELIVER).isNotNull())
            .select("order_id"),
        ],
    )
    if "counted_requests" in published:
        orders = orders.join(published["counted_requests"], "request_id", "left_anti")
        deliveries = deliveries.join(
            published["counted_deliveries"], "order_id", "left_anti"
        )

    ordered_lines = orders.select(F.inline("items")).select(
        "product_id", F.col("quantity").alias("added")
    )
    delivered_lines = semi_join(
        store["productinorder"], deliveries, "order_id"
    ).withColumnRenamed("quantity", "moved")
    deltas = (
        union_all([ordered_lines, delivered_lines])
        .groupBy("product_id")
        .agg(*[total(c).alias(c) for c in ("added", "moved")])
    )
    updates = (
        reports.sum_by_product_name(store, deltas)
        .join(published["product_report"], "name", "left")
        .fillna(0)
        .select(
            "name",
            (F.col("sold") + F.col("moved")).alias("sold"),
            (F.col("waiting") + F.col("added") - F.col("moved")).alias("waiting"),
            (F.col("units_ordered") + F.col("added")).alias("units_ordered"),
            (F.col("units_delivered") + F.col("moved")).alias("units_delivered"),
        )
    )
    release = (
        Release(spark, target)
        .upsert("product_report", updates, key=["name"])
        .append("counted_requests", orders.select("request_id"))
        .append("counted_deliveries", deliveries)
    )
    return reports.filter_products_with_demand(release.publish()["product_report"])
