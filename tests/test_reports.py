"""Tests for the sales reports using the sample store."""

import json
from pathlib import Path

from tallyhouse.jobs import reports
from tallyhouse.sources.store import open_published
from tests.support.shop import ANA, SHOP_TABLES, event, order
from tests.support.tables import rows


def test_product_statistics_exclude_products_without_orders(spark, shop):
    expected = [
        ("Black tea", 0, 4),
        ("Green tea", 5, 1),
        ("Kettle", 0, 1),
        ("Mug", 1, 0),
    ]
    assert rows(reports.product_statistics(spark, shop())) == expected


def test_categories_are_saved_in_rank_order(scattered, shop, target):
    reports.category_statistics(scattered, shop(), target)
    files = sorted(Path(target).glob("*/category_statistics/part-*.json"))
    saved_rows = [
        tuple(json.loads(line).values())
        for file in files
        for line in file.read_text().splitlines()
    ]
    assert saved_rows[:3] == [
        (1, "Drinks", 5),
        (2, "Hot Drinks", 5),
        (3, "Drinks Gear", 2),
    ]
    assert saved_rows[3:] == [(4, "Kitchen", 0), (5, "accessories", 0)]


def test_statistics_documents_are_paginated(spark, shop):
    pages = rows(
        reports.statistics_documents(spark, shop(), page_size=3),
        "report",
        "page",
        "document",
    )
    assert [json.loads(page[2])["statistics"] for page in pages if page[1] == 1] == [
        ["Kitchen", "accessories"],
        [{"name": "Mug", "sold": 1, "waiting": 0}],
    ]


def test_store_sql_resolves_tables_by_name(spark, shop):
    statement = "SELECT name FROM product WHERE id NOT IN (SELECT product_id FROM productinorder)"
    assert rows(reports.store_sql(spark, shop(), statement)) == [("Spoon",)]


def test_republishing_overwrites_only_selected_month_partitions(spark, shop, target):
    orders = [
        (*row[:3], row[3].replace(month=row[0]), *row[4:])
        for row in SHOP_TABLES["store_order"]
    ]
    reports.order_line_facts(spark, shop(store_order=orders), target)
    corrected_export = shop(
        store_order=orders, productinorder=[(1, 9, 1, 1), (4, 9, 1, 2)]
    )
    facts_df = reports.order_line_facts(
        spark, corrected_export, target, months=["2023-02", "2023-03"]
    )
    assert rows(facts_df, "month", "quantity") == [
        ("2023-01", 1),
        ("2023-01", 2),
        ("2023-01", 3),
        ("2023-02", 9),
    ]


def test_refresh_upserts_changed_products_without_double_counting(spark, shop, target):
    batch = shop(
        api_request=[order(1, (5, 2))], order_event=[event(1, "deliver", 2, ANA)]
    )
    expected = [
        ("Black tea", 0, 4, 0, 0),
        ("Green tea", 6, 0, 0, 1),
        ("Kettle", 1, 0, 0, 1),
        ("Mug", 1, 0, 0, 0),
    ]
    assert rows(reports.product_statistics_refresh(spark, batch, target)) == [
        *expected,
        ("Spoon", 0, 2, 2, 0),
    ]
    changes_df = (
        open_published(spark, target).tables["product_report"].read_changes(spark)
    )
    assert rows(changes_df, "name") == [("Green tea",), ("Kettle",), ("Spoon",)]

    overlapping_batch = shop(
        api_request=[order(1, (5, 2)), order(2, (5, 1))],
        order_event=[event(1, "deliver", 2, ANA)],
    )
    assert rows(
        reports.product_statistics_refresh(spark, overlapping_batch, target)
    ) == [*expected, ("Spoon", 0, 3, 3, 0)]
