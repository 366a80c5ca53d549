"""Catalog ingestion and deduplication jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import views
from tallyhouse.operators.catalog_load import CatalogLoad, validate_catalog
from tallyhouse.operators.verdicts import if_accepted, filter_rejected
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.catalog_files import catalog_feed, read_catalog_feed
from tallyhouse.sources.releases import Release, Target
from tallyhouse.sources.store import Source, open_store


def validate_catalog_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each uploaded line independently, so the owner sees all errors in a file at once."""
    store = open_store(spark, source)
    validated_lines = validate_catalog(
        store, catalog_feed(store["catalog_upload"].dropna(subset="content"))
    )
    return validated_lines.select(
        "upload_id",
        "line_no",
        "message",
        *map(if_accepted, ("categories", "name", "price"))
    )


def catalog_load(
    spark: SparkSession, source: Source, target: Target = None, files: str | None = None
) -> DataFrame:
    """Load each uploaded catalog file atomically and return the result of each upload.

    Uploads are read from the `files` directory if given, otherwise from the `catalog_upload` table.
    Rejected files are listed in the published `rejected_uploads` table.
    """
    store = open_store(spark, source)
    load = CatalogLoad(
        store,
        (
            read_catalog_feed(spark, files)
            if files
            else catalog_feed(store["catalog_upload"])
        ),
    )
    new_rows_by_table, upload_results = load.outcome()
    release = Release(spark, target).copy_state(store).append_all(new_rows_by_table)
    release.replace(
        "rejected_uploads",
        filter_rejected(upload_results).select("upload_id", "file_name", "message"),
    ).publish()
    return upload_results.drop("uploaded_at", "file_name")


def load_products(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish only the new products from the uploads, and return them with their source line numbers."""
    store = open_store(spark, source)
    load = CatalogLoad(store, catalog_feed(store["catalog_upload"]))
    Release(spark, target).copy_state(store).append("product", load.products).publish()
    return load.loaded_lines.select("id", "name", "price", "upload_id", "line_no")


def load_categories(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish only the new categories from the uploads, keeping the first spelling of each name."""
    store = open_store(spark, source)
    load = CatalogLoad(store, catalog_feed(store["catalog_upload"]))
    Release(spark, target).copy_state(store).append(
        "category", load.categories
    ).publish()
    return load.created_categories.drop("name_key")


def link_categories(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish only the product-category links from the uploads."""
    store = open_store(spark, source)
    links = CatalogLoad(store, catalog_feed(store["catalog_upload"])).links
    Release(spark, target).copy_state(store).append("productcategory", links).publish()
    return links


def merge_duplicate_categories(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Merge categories with the same name and deduplicate product-category links.

    Both kinds of duplicate inflate the category report. The lowest id in each duplicate group is kept.
    Publishes the deduplicated tables and `category_merges`, which maps each category to its canonical id.
    """
    store = open_store(spark, source)
    category_mapping = views.lookup(
        store["category"], store["category"], "name"
    ).select(
        F.col("id").alias("category_id"),
        F.col("match.id").alias("merged_into"),
        "match.name",
    )
    links = (
        store["productcategory"]
        .join(category_mapping, "category_id")
        .groupBy("product_id", F.col("merged_into").alias("category_id"), "name")
        .agg(F.min("id").alias("link_id"), F.count("*").alias("links_merged"))
    )
    links = materialize(links)
    canonical_categories = category_mapping.filter(
        F.col("category_id") == F.col("merged_into")
    )
    (
        Release(spark, target)
        .copy_state(store)
        .replace(
            "category",
            canonical_categories.select(F.col("category_id").alias("id"), "name"),
        )
        .replace(
            "productcategory",
            links.select(F.col("link_id").alias("id"), "product_id", "category_id"),
        )
        .replace("category_merges", category_mapping.drop("name"))
        .publish()
    )
    return links
