"""Catalog search for a single pair of name and category terms.

Matching ignores case and accents, and an empty term is treated as absent. The terms combine as follows:

    name  category   products                          categories
    -     -          all                               all
    -     given      category name contains the term   name ends with the term, even without products
    given -          name contains the term            has a matching product
    given given      name contains the name term       has a matching product and name contains the category term
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.patterns import contains_pattern, ends_with_pattern, to_regex
from tallyhouse.functions.text import fold
from tallyhouse.operators import views
from tallyhouse.sources.store import Store


def _filter_name_like(df: DataFrame, pattern: Column) -> DataFrame:
    return df.filter(F.regexp_like(fold("name"), to_regex(pattern)))


def _filter_linked(
    store: Store, df: DataFrame, link_key: str, other_df: DataFrame, other_key: str
) -> DataFrame:
    """Keep the rows of `df` that are linked to a row of `other_df` through `productcategory`."""
    links = store["productcategory"].join(
        other_df.select(F.col("id").alias(other_key)), other_key, "left_semi"
    )
    return df.join(
        links.select(F.col(link_key).alias("id")).distinct(), "id", "left_semi"
    )


def find_products_by_name(store: Store, name: str) -> DataFrame:
    """Return the products whose name contains the term."""
    return _filter_name_like(store["product"], contains_pattern(F.lit(name)))


def find_products_by_category(store: Store, category: str) -> DataFrame:
    """Return the products in any category whose name contains the term."""
    matching_categories = _filter_name_like(
        store["category"], contains_pattern(F.lit(category))
    )
    return _filter_linked(
        store, store["product"], "product_id", matching_categories, "category_id"
    )


def find_categories_by_suffix(store: Store, category: str) -> DataFrame:
    """Return the categories whose name ends with the term."""
    return _filter_name_like(store["category"], ends_with_pattern(F.lit(category)))


def find_categories_by_product(store: Store, name: str) -> DataFrame:
    """Return the categories linked to a product whose name contains the term."""
    return _filter_linked(
        store,
        store["category"],
        "category_id",
        find_products_by_name(store, name),
        "product_id",
    )


def find_categories_by_product_and_name(
    store: Store, name: str, category: str
) -> DataFrame:
    """Filter `find_categories_by_product` to the categories whose name contains the category term."""
    return _filter_name_like(
        find_categories_by_product(store, name), contains_pattern(F.lit(category))
    )


def find_products(store: Store, name: str = "", category: str = "") -> DataFrame:
    """Return (id, name, price) for the products that match the search."""
    if name:
        return find_products_by_name(store, name)
    return find_products_by_category(store, category) if category else store["product"]


def find_categories(store: Store, name: str = "", category: str = "") -> DataFrame:
    """Return (id, name) for the categories that match the search."""
    if name:
        return (
            find_categories_by_product_and_name(store, name, category)
            if category
            else find_categories_by_product(store, name)
        )
    return find_categories_by_suffix(store, category) if category else store["category"]


def get_products_with_categories(
    store: Store, products: DataFrame | None = None
) -> DataFrame:
    """Add `categories` to `products` (default: all): the names of their distinct categories, ordered by category id."""
    category_names = (
        views.category_links(store)
        .groupBy(F.col("product_id").alias("id"))
        .agg(
            F.sort_array(F.collect_set(F.struct("category_id", "name")))["name"].alias(
                "categories"
            )
        )
    )
    joined = (store["product"] if products is None else products).join(
        category_names, "id", "left"
    )
    return joined.withColumn("categories", F.coalesce("categories", F.array()))
