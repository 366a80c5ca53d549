"""Customer profiles, cohort retention and account linking. Customers are keyed by lowercased email."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import total
from tallyhouse.functions.times import format_month
from tallyhouse.operators import views
from tallyhouse.plans.frames import skew_join
from tallyhouse.plans.graphs import connected_components
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.store import Source, open_store


def customer_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's recency, frequency, spend, longest gap between orders and top product."""
    store = open_store(spark, source)
    # Aggregating by day first bounds each customer's window partition to one row per date.
    previous_order_date = F.lag("date_created").over(
        Window.partitionBy("customer").orderBy("date_created")
    )
    order_stats = (
        views.orders(store)
        .groupBy("customer", "date_created")
        .agg(
            F.count("*").alias("orders"),
            total("amount", views.is_complete()).alias("spent"),
        )
        .withColumn("gap", F.datediff("date_created", previous_order_date))
        .groupBy("customer")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("spent").alias("spent"),
            F.min("date_created").alias("first_order"),
            F.max("date_created").alias("last_order"),
            F.datediff(views.latest_order_date(store), F.max("date_created")).alias(
                "recency_days"
            ),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    top_products = (
        views.order_lines(store)
        .groupBy("customer", "product_id")
        .agg(total("quantity").alias("units"))
        .groupBy("customer")
        .agg(
            F.min(F.struct(-F.col("units"), "product_id"))["product_id"].alias(
                "top_product_id"
            )
        )
    )
    return order_stats.join(top_products, "customer", "left").withColumnRenamed(
        "customer", "email"
    )


def customer_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    store = open_store(spark, source)
    month = F.trunc("date_created", "month")
    customer_months = (
        views.orders(store)
        .groupBy("customer")
        .agg(F.collect_set(month).alias("months"))
    )
    activity = customer_months.select(
        F.array_min("months").alias("start"), F.explode("months").alias("month")
    )
    cohorts = (
        activity.groupBy(
            "start",
            F.months_between("month", "start").cast("int").alias("months_later"),
        )
        .count()
        .groupBy("start")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("months_later", "count"))).alias(
                "active_by_age"
            )
        )
    )
    cohort_age = F.months_between(
        F.trunc(views.latest_order_date(store), "month"), "start"
    ).cast("int")
    cohort_size = F.col("active_by_age")[0]
    active_count = F.coalesce(
        F.try_element_at("active_by_age", F.col("months_later")), F.lit(0)
    )
    return cohorts.withColumn(
        "months_later", F.explode(F.sequence(F.lit(0), cohort_age))
    ).select(
        format_month("start").alias("cohort"),
        "months_later",
        cohort_size.alias("cohort_size"),
        active_count.alias("active"),
        (active_count / cohort_size).alias("retention"),
    )


def linked_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts transitively linked by shared wallets, such as households or one person's aliases.

    Each wallet's customers are linked only to the one whose email sorts first, so even a wallet shared
    by thousands produces just one edge per customer.
    """
    store = open_store(spark, source)
    wallet = F.lower("customer_wallet").alias("wallet")
    customer_wallets = materialize(
        views.orders(store)
        .join(views.escrows(store), "order_id", "left")
        .select("customer", wallet)
        .distinct()
    )
    wallets = (
        customer_wallets.dropna()
        .groupBy("wallet")
        .agg(F.min("customer").alias("first_user"))
    )
    edges = skew_join(customer_wallets, wallets, "wallet").select(
        F.col("customer").alias("a"), F.col("first_user").alias("b")
    )
    wallet_counts = wallets.groupBy(F.col("first_user").alias("customer")).agg(
        F.count("*").alias("wallets")
    )
    members = materialize(
        customer_wallets.select("customer")
        .distinct()
        .join(wallet_counts, "customer", "left")
        .join(
            connected_components(edges).withColumnRenamed("node", "customer"),
            "customer",
            "left",
        )
        .withColumn("component", F.coalesce("component", "customer"))
    )
    groups = members.groupBy("component").agg(
        F.min("customer").alias("group_email"),
        F.count("*").alias("group_size"),
        total("wallets").alias("group_wallets"),
    )
    return skew_join(members, groups, "component").select(
        F.col("customer").alias("email"), *groups.columns[1:]
    )
