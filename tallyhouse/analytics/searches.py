"""Search term analytics. A term is the lowercased product name field of a search request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.patterns import contains_pattern
from tallyhouse.functions.text import fold
from tallyhouse.functions.times import (
    MICROS_PER_MINUTE,
    micros_between,
    utc_date,
    week_start,
)
from tallyhouse.plans.frames import skew_join, anti_join, union_all
from tallyhouse.plans.ordered import with_previous_non_null
from tallyhouse.plans.pattern_join import length_join, pattern_join
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.requests import ORDER, filter_by_route, searches
from tallyhouse.sources.store import Source, open_store


def _extract_search_terms(requests: DataFrame) -> DataFrame:
    """Return one (request_id, ts, caller, term) row per search with a non-null term."""
    searches_with_term = searches(requests).dropna(subset="name")
    return searches_with_term.select(
        "request_id",
        "ts",
        F.lower("email").alias("caller"),
        F.lower("name").alias("term"),
    )


def search_conversion(
    spark: SparkSession, source: Source, within_minutes: int = 30
) -> DataFrame:
    """Compute the conversion rate of each search term using last-touch attribution.

    Each order request is attributed to its caller's latest search in the preceding `within_minutes` minutes.
    """
    requests = open_store(spark, source)["api_request"].dropna(subset="email")
    orders = (
        filter_by_route(requests, ORDER)
        .select("request_id", "ts", F.lower("email").alias("caller"))
        .distinct()
    )
    is_search = F.col("term").isNotNull()
    current_search = F.when(is_search, F.struct("request_id", "ts", "term"))
    timeline = with_previous_non_null(
        union_all([_extract_search_terms(requests), orders]),
        ["caller"],
        ["ts", "request_id"],
        previous=current_search,
    )
    in_attribution_window = (
        micros_between("previous.ts", "ts") <= within_minutes * MICROS_PER_MINUTE
    )
    search = F.coalesce(
        current_search, F.when(in_attribution_window, F.col("previous"))
    )
    return (
        timeline.select(
            search["term"].alias("term"),
            F.when(~is_search, search["request_id"]).alias("credited"),
        )
        .dropna(subset="term")
        .groupBy("term")
        .agg(
            F.count_if(F.col("credited").isNull()).alias("searches"),
            F.count_distinct("credited").alias("converted"),
            F.count("credited").alias("order_requests"),
        )
        .withColumn("conversion", F.col("converted") / F.col("searches"))
    )


def unmatched_search_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Return search terms that match no product, indicating gaps in the catalog."""
    store = open_store(spark, source)
    terms = materialize(
        _extract_search_terms(store["api_request"])
        .groupBy("term")
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct("caller").alias("callers"),
            F.max("ts").alias("last_searched"),
        )
        .withColumn("pattern", contains_pattern("term"))
    )
    product_names = store["product"].select(fold("name").alias("text"))
    name_lengths = product_names.select(F.length("text").alias("length")).distinct()
    matched = union_all(
        [pattern_join(terms, product_names), length_join(terms, name_lengths)]
    )
    return anti_join(terms, matched, "pattern").drop("pattern")


def approx_frequent_search_terms(
    spark: SparkSession, source: Source, one_in: int = 200
) -> DataFrame:
    """Return the terms that account for at least 1 / `one_in` of a week's searches.

    The counts are exact: deduplicating the log already shuffles every search, so a sketch would
    save little.
    """
    week = week_start(utc_date("ts")).alias("week_start")
    term_counts = materialize(
        _extract_search_terms(open_store(spark, source)["api_request"])
        .groupBy(week, "term")
        .agg(F.count("*").alias("searches"))
    )
    weekly_totals = term_counts.groupBy("week_start").agg(
        F.sum("searches").alias("week_searches")
    )
    frequent_terms = skew_join(term_counts, weekly_totals, "week_start").filter(
        F.col("searches") * one_in >= F.col("week_searches")
    )
    return frequent_terms.select("week_start", "term", "week_searches", "searches")
