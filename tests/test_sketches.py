"""Tests comparing sketch estimates with exact SQL results."""

from datetime import date

import pytest

from tallyhouse.analytics import sketches
from tallyhouse.sources.store import open_store
from tests.support.tables import rows, run_sql


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def export(request, data_folder):
    return (
        str(data_folder / "sf0.1")
        if request.param == "sf0.1"
        else request.getfixturevalue(request.param)
    )


def assert_close(approx_rows, exact_rows):
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in exact_rows]
    for (*_, estimate), (*_, exact_count) in zip(approx_rows, exact_rows):
        assert abs(estimate - exact_count) <= 0.04 * exact_count


def test_approx_category_buyers_within_tolerance(spark, export):
    exact_sql = """
        SELECT c.id, c.name, count(DISTINCT lower(email))
        FROM category c
        LEFT JOIN productcategory k ON k.category_id = c.id
        LEFT JOIN productinorder l USING (product_id)
        LEFT JOIN store_order o ON o.id = l.order_id
        GROUP BY ALL"""
    assert_close(
        rows(sketches.approx_category_buyers(spark, export)),
        rows(run_sql(export, exact_sql)),
    )


def test_approx_active_customers_within_tolerance(spark, export):
    exact_sql = """
        WITH span AS (SELECT generate_series(min(date_created), max(date_created), INTERVAL 1 DAY) d FROM store_order)
        SELECT today, count(id), count(DISTINCT lower(email))
        FROM (SELECT unnest(d)::DATE AS today FROM span)
        LEFT JOIN store_order ON date_created BETWEEN today - 29 AND today
        GROUP BY today"""
    assert_close(
        rows(sketches.approx_active_customers(spark, export)),
        rows(run_sql(export, exact_sql)),
    )


def test_incremental_sketch_update_matches_full_recompute(spark, awkward, target):
    store = open_store(spark, awkward)
    since = date(2025, 5, 10)
    orders_df = store["store_order"]
    historical_store = store.with_tables(
        store_order=orders_df.filter(orders_df.date_created < since)
    )
    sketches.approx_active_customers(spark, historical_store, target)
    incremental_store = store.with_tables(
        store_order=orders_df.filter(orders_df.date_created >= since)
    )
    updated_df = sketches.approx_active_customers(
        spark, incremental_store, target, since
    )
    assert rows(updated_df) == rows(sketches.approx_active_customers(spark, store))


def test_approx_amount_quantiles_within_rank_tolerance(spark, export):
    exact_sql = "SELECT strftime(date_created, '%Y-%m'), status, list(amount ORDER BY amount) FROM store_order GROUP BY ALL"
    approx_rows = rows(sketches.approx_amount_quantiles(spark, export))
    exact_rows = rows(run_sql(export, exact_sql))
    for (*group_key, amounts), (month, status, count, *quantiles) in zip(
        exact_rows, approx_rows, strict=True
    ):
        assert [month, status, count] == [*group_key, len(amounts)]
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, amount in enumerate(amounts, start=1)
                if amount == estimate
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )
