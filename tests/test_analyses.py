"""Tests for analytics and audit jobs on datasets small enough to verify by hand. All users and data errors are synthetic."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from tallyhouse.analytics import (
    affinity,
    audits,
    baskets,
    customers,
    duplicates,
    finance,
    sales,
    searches,
)
from tallyhouse.jobs.reports import store_sql
from tests.support.shop import ANA, BO, COURIER, OWNER, SHOP_TABLES, STRANGER, request
from tests.support.tables import assert_same_rows, at, rows

JULY = partial(date, 2023, 7)

# Ana places another order in September, for two black teas.
REPEAT_CUSTOMER_TABLES = {
    "store_order": [
        *SHOP_TABLES["store_order"],
        (4, 6.0, "COMPLETE", date(2023, 9, 1), "ANA@example.com", None),
    ],
    "productinorder": [*SHOP_TABLES["productinorder"], (7, 2, 2, 4)],
    "escrow": [*SHOP_TABLES["escrow"], (4, 6, OWNER, ANA, COURIER, True, True)],
}

EXPECTED_RESULTS = {
    customers.customer_summary: [
        ("ana@example.com", 2, 25.75, JULY(1), date(2023, 9, 1), 0, 62, 1),
        ("bo@example.com", 1, 0.0, JULY(3), JULY(3), 60, None, 2),
        ("ána@example.com", 1, 0.0, JULY(2), JULY(2), 61, None, 1),
    ],
    customers.customer_cohorts: [
        ("2023-07", 0, 3, 3, 1.0),
        ("2023-07", 1, 3, 0, 0.0),
        ("2023-07", 2, 3, 1, 1 / 3),
    ],
    finance.courier_earnings: [
        (COURIER, "2023-07", 1, 3, 1, 6, 3),
        (COURIER, "2023-09", 1, 1, 0, 0, 4),
    ],
    finance.open_order_aging: [
        ("awaiting_payment", "30-89", 1, 12.0, 0, 3),
        ("under_way", "30-89", 1, 32.5, 32, 2),
    ],
    sales.category_month_rollup: [
        ("category_month", "Drinks", "2023-07", 5, 12.5, 1),
        ("category_month", "Drinks", "2023-09", 2, 6.0, 1),
        ("category_month", "Drinks Gear", "2023-07", 1, 7.25, 1),
        ("category_month", "Hot Drinks", "2023-07", 5, 12.5, 1),
        ("category", "Drinks", "", 7, 18.5, 2),
        ("category", "Drinks Gear", "", 1, 7.25, 1),
        ("category", "Hot Drinks", "", 5, 12.5, 1),
        ("month", "", "2023-07", 6, 19.75, 1),
        ("month", "", "2023-09", 2, 6.0, 1),
        ("total", "", "", 8, 25.75, 2),
    ],
    sales.top_products_per_category: [
        (1, 1, 1, "Green tea", 5, 5 / 7),
        (1, 2, 2, "Black tea", 2, 2 / 7),
        (2, 1, 1, "Green tea", 5, 1.0),
        (3, 1, 3, "Mug", 1, 1.0),
    ],
    store_sql: [
        ("Drinks", "COMPLETE", 3, 7, 2),
        ("Drinks", "CREATED", 1, 4, 1),
        ("Drinks", "PENDING", 1, 1, 1),
        ("Drinks Gear", "COMPLETE", 2, 2, 1),
        ("Hot Drinks", "COMPLETE", 2, 5, 1),
        ("Hot Drinks", "PENDING", 1, 1, 1),
        ("Kitchen", "PENDING", 1, 1, 1),
    ],
}


def make_block(minute, kind, sender, receiver, wei=0, party=None):
    """Build a `chain_block` row with a single transaction."""
    return (minute, at(minute), OWNER, [(sender, receiver, Decimal(wei), kind, party)])


@pytest.mark.parametrize("job", EXPECTED_RESULTS, ids=lambda job: job.__name__)
def test_reports_match_expected_results(spark, shop, job):
    assert_same_rows(
        rows(job(spark, shop(**REPEAT_CUSTOMER_TABLES))), EXPECTED_RESULTS[job]
    )


def test_revenue_classes_use_cumulative_share_of_higher_ranked_products(spark, shop):
    products = [
        (1, "a", 70.0),
        (2, "b", 20.0),
        (3, "c", 6.0),
        (4, "d", 4.0),
        (5, "unsold", 9.0),
    ]
    export_dir = shop(
        product=products,
        productinorder=[(product_id, 1, product_id, 1) for product_id in range(1, 5)],
    )
    expected = [
        (1, 1, 70.0, 0.7, "A"),
        (2, 2, 20.0, 0.9, "A"),
        (3, 3, 6.0, 0.96, "B"),
        (4, 4, 4.0, 1.0, "C"),
    ]
    assert_same_rows(rows(sales.product_revenue_classes(spark, export_dir)), expected)


def test_daily_totals_fill_missing_dates_and_use_seven_day_rolling_window(spark, shop):
    orders = [
        (1.0, "COMPLETE", JULY(1), "a@x"),
        (2.0, "CREATED", JULY(1), "A@x"),
        (8.0, "PENDING", JULY(8), "b@x"),
    ]
    totals_df = sales.daily_order_totals(
        spark,
        shop(
            store_order=[
                (order_id, *order, None) for order_id, order in enumerate(orders)
            ]
        ),
    )
    gap_rows = [(JULY(day), 0, 0, 0, 0, 3) for day in range(2, 8)]
    assert rows(totals_df) == [
        (JULY(1), 2, 1, 3, 1, 3),
        *gap_rows,
        (JULY(8), 1, 1, 8, 0, 8),
    ]


def test_affinity_propagates_through_shared_orders(spark, shop):
    scores_df = affinity.product_affinity(spark, shop(), "Kitchen", steps=2)
    # After one iteration the kettle scores 0.575 and green tea 0.425; the latter is split evenly between orders 1 and 2.
    expected = [
        (1, False, 0.425),
        (2, False, 0.0),
        (3, False, 0.85 * 0.10625),
        (4, True, 0.85 * 0.39375 + 0.15),
    ]
    assert_same_rows(rows(scores_df), expected)


def test_frequent_itemsets_require_min_support_of_ten_baskets(spark, shop):
    order_baskets = [[2, 10, 3, 3]] * 9 + [[2, 10], [3]]
    line_items = [
        (order_id, product_id)
        for order_id, basket in enumerate(order_baskets)
        for product_id in basket
    ]
    export_dir = shop(
        productinorder=[
            (line_id, None, product_id, order_id)
            for line_id, (order_id, product_id) in enumerate(line_items)
        ]
    )
    assert rows(baskets.frequent_product_sets(spark, export_dir)) == [
        ("2|10", 2, 10, 10 / 11)
    ]


@pytest.mark.parametrize("threshold", [0.9999, 2 / 3])
def test_similar_product_names_accepts_arbitrary_thresholds(spark, shop, threshold):
    export_dir = shop(
        product=[(1, "Green  tea", 1.0), (2, "green tea", 1.0), (3, "Black tea", 1.0)]
    )
    assert rows(duplicates.similar_product_names(spark, export_dir, threshold)) == [
        (1, 2, 1.0)
    ]


def test_order_is_attributed_to_latest_search_within_30_minutes(spark, shop):
    terms_by_minute = {0: "Mug", 1: "Tea", 50: "tea"}
    search_requests = [
        request(minute, "search", "Bo@x", {"name": name})
        for minute, name in terms_by_minute.items()
    ]
    order_requests = [
        request(minute, "order", "bo@x") for minute in (2, 31, 32, 81)
    ] + [request(51, "order", "ana@x")]
    report_df = searches.search_conversion(
        spark, shop(api_request=(search_requests + order_requests) * 2)
    )
    assert rows(report_df) == [("mug", 1, 0, 0, 0.0), ("tea", 2, 1, 2, 0.5)]


def test_wallet_statements_track_running_balance_across_days(spark, shop):
    blocks = [
        make_block(1, "issue", None, ANA, 10),
        make_block(2, "transfer", ANA, ANA, 3),
        make_block(3000, "transfer", ANA, BO, 12),
    ]
    july_1 = date(2025, 7, 1)
    july_3 = date(2025, 7, 3)
    statements_df = finance.wallet_statements(spark, shop(chain_block=blocks * 2))
    assert rows(statements_df) == [
        (ANA, july_1, 13, 3, 10),
        (ANA, july_3, 0, 12, -2),
        (BO, july_3, 12, 0, 12),
    ]


def test_fulfilment_times_use_earliest_contract_call_of_each_kind(spark, shop):
    calls = [
        (0, "create", "0xa"),
        (1, "create", "0xb"),
        (2, "pay", "0xA"),
        (9, "pay", "0xa"),
        (11, "pay", "0xb"),
    ]
    blocks = [
        make_block(minute, kind, ANA, contract)
        for minute, kind, contract in [*calls, (60, "payout", "0xa")]
    ]
    assert rows(finance.fulfilment_times(spark, shop(chain_block=blocks))) == [
        ("2025-07", "payment", 2, 120, 600, 600),
        ("2025-07", "whole", 1, 3600, 3600, 3600),
    ]


def test_counts_violations_per_constraint(spark, shop):
    export_dir = shop(
        product=[*SHOP_TABLES["product"], (5, "MÚG", None), (6, "x" * 257, 1.0)],
        productinorder=[(1, None, 9, 1), (2, 1, 9, 9)],
        userrole=[(1, 2, 4)],
    )
    violation_counts = rows(audits.check_constraints(spark, export_dir))
    assert len(violation_counts) == 26 and [
        row for row in violation_counts if row[2]
    ] == [
        *(("product", rule, 1) for rule in ("key", "length", "not_null", "unique")),
        *[("productinorder", "order_id", 1), ("productinorder", "product_id", 2)],
        *[("userrole", "role_code", 1), ("userrole", "user_id", 1)],
    ]


def test_amount_audit_reports_first_finding_for_partially_written_orders(spark, shop):
    line_items = [(2, 1, 1), (None, 9, 3), (None, 1, 4), (1, 1, 4), (1, 2, 5)]
    export_dir = shop(
        store_order=[
            (order_id, 5.0, "CREATED", JULY(1), "", None) for order_id in range(1, 6)
        ],
        productinorder=[(line_id, *line) for line_id, line in enumerate(line_items)],
    )
    assert rows(audits.order_amount_audit(spark, export_dir)) == [
        (2, "no_lines", 0, 5, 0),
        (3, "unknown_product", 1, 5, 0),
        (4, "null_quantity", 2, 5, 2.5),
        (5, "amount_differs", 1, 5, 3),
    ]


def test_reconciles_orders_escrows_and_chain_transactions(spark, shop):
    export_dir = shop(
        store_order=[(*row[:5], f"0xC{row[0]}") for row in SHOP_TABLES["store_order"]],
        escrow=[
            SHOP_TABLES["escrow"][0],
            (2, 33, OWNER, ANA, COURIER, True, True),
            (9, 1, OWNER, BO, None, False, False),
        ],
        chain_block=[
            *[
                make_block(1, "pay", ANA, "0xc1", 19),
                make_block(2, "add_courier", OWNER, "0xc1", party=COURIER),
            ]
            * 2,
            *[
                make_block(3, "add_courier", OWNER, "0xc2", party=STRANGER),
                make_block(4, "payout", ANA, "0xc2"),
            ],
        ],
    )
    assert rows(audits.escrow_reconciliation(spark, export_dir)) == [
        (1, "payout_missing"),
        *(
            (2, finding)
            for finding in (
                "amount_differs",
                "courier_differs",
                "payment_differs",
                "status_behind",
            )
        ),
        *[(3, "no_escrow"), (9, "no_order")],
    ]


def test_flags_search_and_order_requests_from_non_customers(spark, shop):
    calls = [
        ("search", None),
        ("order", "cy@example.com"),
        ("order", "BO@example.com"),
        ("search", "ÁNA@example.com"),
    ]
    request_log = [
        request(request_id, *call)
        for request_id, call in enumerate([*calls, ("delete", None)])
    ]
    assert rows(
        audits.role_violations(
            spark, shop(api_request=request_log * 2, userrole=[(1, 1, 1), (2, 7, 2)])
        )
    ) == [
        (0, "search", "no_login", None),
        (1, "order", "unknown_user", None),
        (2, "order", "not_a_customer", 7),
    ]
