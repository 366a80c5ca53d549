"""Tests for order intake and order history. The invalid requests are synthetic."""

import json
from datetime import date

from tallyhouse.jobs import orders
from tallyhouse.sources.store import open_store
from tests.support.shop import ANA, BO, OWNER, SHOP_TABLES, STRANGER, order, request
from tests.support.tables import rows

# (item list JSON, address, expected error message)
ORDER_REQUEST_CASES = [
    (
        '[{"id": 1, "quantity": 2.7}, {"id": 9, "id": "3", "quantity": true}]',
        BO[2:].upper(),
        None,
    ),
    ("[]", BO, "Field requests is missing."),
    ('[{"id": "x"}]', BO, "Product quantity is missing for request number 0."),
    (
        '[{"id": 1, "quantity": 1}, 5]',
        BO,
        "Product id is missing for request number 1.",
    ),
    ('[{"id": null, "quantity": 1}]', BO, "Invalid product id for request number 0."),
    (
        '[{"id": 1, "quantity": "2.7"}]',
        BO,
        "Invalid product quantity for request number 0.",
    ),
    (
        '[{"id": 1, "quantity": 2147483648}]',
        BO,
        "Invalid product quantity for request number 0.",
    ),
    ('[{"id": 99, "quantity": 1}, {}]', "", "Invalid product for request number 0."),
    ('[{"id": 1e30, "quantity": 1}]', BO, "Invalid product for request number 0."),
    ('[{"id": 1e400, "quantity": 1}]', BO, "Invalid product for request number 0."),
    ('[{"id": -1e400, "quantity": 1}]', BO, "Invalid product id for request number 0."),
    ('[{"id": 1, "quantity": 1}]', "", "Field address is missing."),
    ('[{"id": 1, "quantity": 1}]', f"{BO} ", "Invalid address."),
]


def test_valid_requests_create_orders_lines_and_escrows_idempotently(
    spark, shop, target
):
    log = [
        request(
            request_id,
            "order",
            "bo@example.com",
            f'{{"requests": {items}, "address": "{address}"}}',
        )
        for request_id, (items, address, _) in enumerate(ORDER_REQUEST_CASES)
    ]
    export = shop(api_request=log + log[:1])
    orders.order_intake(spark, export, target)
    results_df = orders.order_intake(spark, export, target)
    assert rows(results_df, "request_id", "message") == [
        (i, case[2]) for i, case in enumerate(ORDER_REQUEST_CASES)
    ]

    updated_store = open_store(spark, target)
    assert rows(updated_store["store_order"])[3:] == [
        (4, 12.25, "CREATED", date(2025, 7, 1), "bo@example.com", None)
    ]
    assert rows(updated_store["productinorder"])[6:] == [(7, 2, 1, 4), (8, 1, 3, 4)]
    assert rows(updated_store["escrow"])[3:] == [(4, 12, OWNER, BO, None, False, False)]
    assert updated_store["rejected_orders"].count() == len(ORDER_REQUEST_CASES) - 1


def test_escrow_amount_is_summed_in_item_order(spark, shop):
    products = [(1, "a", 0.1), (2, "b", 0.2), (3, "c", 0.7), (4, "d", 1e19)]
    log = [
        order(1, (1, 1), (2, 1), (3, 1)),
        order(2, (3, 1), (2, 1), (1, 1)),
        order(3, (4, 1)),
    ]
    escrows_df = orders.open_escrows(
        spark, shop(product=products, api_request=log), OWNER
    )
    assert rows(escrows_df, "order_id", "amount") == [
        (4, int(0.1 + 0.2 + 0.7)),
        (5, int(0.7 + 0.2 + 0.1)),
        (6, None),
    ]


def test_malformed_bodies_are_quarantined(spark, shop, target):
    log = [
        order(1, (1, 1)),
        request(2, "order", None, '{"requests": ['),
        request(3, "order", None, "{}"),
    ]
    assert rows(orders.parse_order_items(spark, shop(api_request=log), target)) == [
        (1, 0, 1, 1, "ok", "ok")
    ]
    assert rows(open_store(spark, target)["unreadable_bodies"]) == [
        (2, '{"requests": [')
    ]


def test_history_keeps_first_line_of_duplicate_product(spark, shop):
    history_df = orders.order_history(spark, shop(), email="ANA@example.com")
    assert rows(history_df, "order_id", "position", "name", "quantity") == [
        (1, 1, "Green tea", 2),
        (1, 2, "Mug", 1),
        (2, 1, "Green tea", 1),
        (2, 2, "Kettle", 1),
    ]


def test_large_order_is_written_as_a_single_record(spark, shop, target):
    products = [(product_id, f"part {product_id}", 1.0) for product_id in range(50_001)]
    export = shop(
        product=products,
        productinorder=[
            (product_id, 1, product_id, 1) for product_id, _, _ in products
        ],
    )
    orders.order_history(spark, export, target)
    saved_df = open_store(spark, target)["order_history"].selectExpr(
        "order_id", "price", "size(products)"
    )
    assert rows(saved_df) == [(1, 19.75, 50_001), (2, 32.5, 0), (3, 12.0, 0)]


def test_new_escrow_uses_store_owner_and_replaced_escrow_is_archived(
    spark, shop, target
):
    orphan_escrow = (4, 999, STRANGER, ANA, None, True, False)
    orders.order_intake(
        spark, shop(escrow=[orphan_escrow], api_request=[order(1, (1, 2))]), target
    )
    updated_store = open_store(spark, target)
    assert rows(updated_store["escrow"]) == [(4, 5, STRANGER, BO, None, False, False)]
    assert rows(updated_store["displaced_escrows"]) == [orphan_escrow]


def test_new_lines_are_appended_in_request_order(scattered, shop, target):
    log = [
        order(1, (5, 1), minute=9),
        order(2, (3, 7), (3, 8)),
        order(3, (9, 1)),
        order(4, (2, 2)),
    ]
    orders.create_order_lines(scattered, shop(api_request=log), target)
    new_lines = [(7, 7, 3, 4), (8, 8, 3, 4), (9, 2, 2, 5), (10, 1, 5, 6)]
    assert (
        rows(open_store(scattered, target)["productinorder"])
        == SHOP_TABLES["productinorder"] + new_lines
    )


def test_history_documents_filter_by_customer_email(spark, shop):
    assert rows(
        orders.order_history_documents(spark, shop(), email="BÓ@example.com"),
        "first_order_id",
    ) == [(3,)]


def test_history_documents_group_by_normalized_email(spark, shop):
    empty_order = (4, 1.0, "CREATED", date(2023, 7, 4), "ANA@example.com", None)
    export = shop(
        store_order=[*SHOP_TABLES["store_order"], empty_order],
        productinorder=[(1, None, 3, 1), (2, 5, 3, 1)],
    )
    pages = rows(orders.order_history_documents(spark, export, page_size=2))
    assert [page[:5] for page in pages] == [
        ("ANA@example.com", 0, 2, 1, 1),
        ("ANA@example.com", 1, 1, 4, 0),
        ("bo@example.com", 0, 1, 3, 0),
    ]
    mug = {
        "categories": ["Drinks Gear"],
        "name": "Mug",
        "price": 7.25,
        "quantity": None,
    }
    assert json.loads(pages[0][5])["orders"] == [
        {
            "products": [mug],
            "price": 19.75,
            "status": "COMPLETE",
            "timestamp": "2023-07-01T00:00:00Z",
        },
        {
            "products": [],
            "price": 32.5,
            "status": "PENDING",
            "timestamp": "2023-07-02T00:00:00Z",
        },
    ]
