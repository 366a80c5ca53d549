"""Example invocations of jobs that require extra arguments, using values for the sample store."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import affinity
from tallyhouse.jobs import orders, search
from tallyhouse.sources.store import Source

# (name, category) terms that cover the four search modes, wildcards, escapes and accents.
SEARCHES = (
    ("", ""),
    ("", "tea"),
    ("ECLAIR", ""),
    ("t_a", "range"),
    (r"100\%", ""),
    ("", "decor"),
)


def search_products(spark: SparkSession, source: Source) -> DataFrame:
    return search.search_products(spark, source, SEARCHES)


def search_categories(spark: SparkSession, source: Source) -> DataFrame:
    return search.search_categories(spark, source, SEARCHES)


def customer_orders(spark: SparkSession, source: Source) -> DataFrame:
    return orders.customer_orders(spark, source, "Purchasing@Wholesale.example")


def open_escrows(spark: SparkSession, source: Source) -> DataFrame:
    return orders.open_escrows(spark, source, "0x" + "1" * 40)


def product_affinity(spark: SparkSession, source: Source) -> DataFrame:
    return affinity.product_affinity(spark, source, "Garden")
