"""Jobs that search the catalog, either for given terms or for every search in the request log."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import documents, search
from tallyhouse.operators.search_log import summarize_search_results
from tallyhouse.plans.frames import union_all
from tallyhouse.sources import requests
from tallyhouse.sources.releases import Release, Target, write_json_lines
from tallyhouse.sources.store import Source, Store, open_store

Searches = Sequence[tuple[str, str]]


def _run_searches(
    search_fn: Callable[[Store, str, str], DataFrame], store: Store, searches: Searches
) -> DataFrame:
    return union_all(
        search_fn(store, name, category).withColumn("search_no", F.lit(search_no))
        for search_no, (name, category) in enumerate(searches, start=1)
    )


def search_products(
    spark: SparkSession, source: Source, searches: Searches, target: Target = None
) -> DataFrame:
    """Publish the products matching each (name, category) search, with all their categories."""
    store = open_store(spark, source)
    matches = search.get_products_with_categories(
        store, _run_searches(search.find_products, store, searches)
    )
    published = write_json_lines(
        matches.select("search_no", "id", "name", "price", "categories"),
        "found_products",
        target,
    )
    return published.withColumn("categories", F.array_join("categories", "|"))


def search_categories(
    spark: SparkSession, source: Source, searches: Searches
) -> DataFrame:
    """Return the categories matching each (name, category) search."""
    return _run_searches(
        search.find_categories, open_store(spark, source), searches
    ).select("search_no", "id", "name")


def search_documents(
    spark: SparkSession,
    source: Source,
    name: str = "",
    category: str = "",
    page_size: int = documents.PAGE_SIZE,
) -> DataFrame:
    """Return one search's results as customer-facing JSON documents. Empty terms match the whole catalog."""
    return documents.build_search_documents(
        open_store(spark, source), name, category, page_size
    )


def catalog_search(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish the product and category match counts, and the first match of each, for every logged search."""
    store = open_store(spark, source)
    summaries = summarize_search_results(store, requests.searches(store["api_request"]))
    return (
        Release(spark, target)
        .replace("search_answers", summaries)
        .publish()["search_answers"]
    )
