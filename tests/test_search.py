"""Tests for the four search modes using the sample store."""

import json
from itertools import product

import pytest

from tallyhouse.functions.patterns import contains_pattern
from tallyhouse.jobs.search import catalog_search, search_documents
from tallyhouse.operators import search
from tallyhouse.plans.pattern_join import length_join, pattern_join
from tallyhouse.sources.store import open_store
from tests.support.shop import request
from tests.support.tables import to_arrow_table, rows

# (name term, category term, product ids, category ids)
SEARCH_CASES = [
    ("", "", [1, 2, 3, 4, 5], [1, 2, 3, 4, 5]),
    ("", "drinks", [1, 2, 3], [1, 2]),
    ("t_a", "", [1, 2], [1, 2]),
    ("TÉA", "hot", [1, 2], [2]),
    ("t\\_a", "", [], []),
    ("m\\ug", "g%r", [3], [3]),
    ("", "sories", [], [5]),
    ("%____%_%_", "_%", [1, 2, 4], [1, 2, 4]),
    ("", "_" * 11, [3], [3, 5]),
]


@pytest.mark.parametrize(("name", "category", "products", "categories"), SEARCH_CASES)
def test_single_search_returns_matching_products_and_categories(
    spark, shop, name, category, products, categories
):
    store = open_store(spark, shop())
    assert rows(search.find_products(store, name, category), "id") == [
        (product_id,) for product_id in products
    ]
    assert rows(search.find_categories(store, name, category), "id") == [
        (category_id,) for category_id in categories
    ]


def test_batch_search_matches_single_search_results(spark, shop):
    log = [
        request(i, "search", None, {"name": case[0], "category": case[1]})
        for i, case in enumerate(SEARCH_CASES)
    ]
    assert rows(catalog_search(spark, shop(api_request=log))) == [
        (
            i,
            len(products),
            len(categories),
            min(products, default=None),
            min(categories, default=None),
        )
        for i, (_, _, products, categories) in enumerate(SEARCH_CASES)
    ]


def test_wildcard_only_terms_use_length_join(spark, shop):
    terms = ["".join(chars) for chars in product("%_", repeat=10)]
    patterns_df = spark.createDataFrame(
        to_arrow_table("term string", zip(terms))
    ).select(contains_pattern("term").alias("pattern"))
    names_df = spark.range(5000).selectExpr("string(id) AS text")
    assert pattern_join(patterns_df, names_df).isEmpty()
    assert (
        length_join(
            patterns_df, names_df.selectExpr("length(text) AS length").distinct()
        ).count()
        == 2 + 3 + 4 + 5
    )

    log = [request(i, "search", None, {"name": term}) for i, term in enumerate(terms)]
    results_df = catalog_search(
        spark, shop(api_request=log, product=[(i, str(i), 1.0) for i in range(5000)])
    )
    counts_by_min_length = [5000, 5000, 4990, 4900, 4000, *[0] * 6]
    assert rows(results_df, "request_id", "product_count") == list(
        enumerate(counts_by_min_length[term.count("_")] for term in terms)
    )


def test_matched_product_lists_all_categories_without_duplicates(spark, shop):
    pages = rows(search_documents(spark, shop(), category="drinks", page_size=2))
    assert [page[:3] for page in pages] == [(0, 2, 2), (1, 0, 1)]
    first_page, second_page = (json.loads(page[3]) for page in pages)
    assert (
        first_page["categories"]
        == first_page["products"][0]["categories"]
        == ["Drinks", "Hot Drinks"]
    )
    assert second_page["products"] == [
        {"categories": ["Drinks Gear"], "id": 3, "name": "Mug", "price": 7.25}
    ]


def test_search_without_matches_returns_one_empty_document(spark, shop):
    assert rows(search_documents(spark, shop(), name="sofa")) == [
        (0, 0, 0, '{"categories":[],"products":[]}')
    ]
