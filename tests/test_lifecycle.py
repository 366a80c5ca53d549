"""Tests for the order lifecycle, from payment to settlement."""

import json
from decimal import Decimal

from tallyhouse.jobs import lifecycle
from tallyhouse.sources.store import open_store
from tests.support.shop import BO, COURIER, OWNER, SHOP_TABLES, STRANGER, event, request
from tests.support.tables import at, rows

# (kind, actor, balance, expected error message) for order 3, which costs 12 and is unpaid.
ATTEMPTS = [
    ("pickup", COURIER, 0, "Transfer not complete."),
    ("pay", BO, 11, "Insufficient funds."),
    ("pay", STRANGER, 100, "Transfer already complete."),
    ("pay", BO.upper(), 12, None),
    ("pay", BO, 100, "Transfer already complete."),
    ("deliver", BO, 0, "Invalid order id."),
    ("pickup", "", 0, "Missing address."),
    ("pickup", COURIER[2:].upper(), 0, None),
    ("pickup", STRANGER, 0, "Invalid order id."),
    ("deliver", None, 0, "Missing keys."),
    ("deliver", STRANGER, 0, "Invalid customer account."),
    ("deliver", BO, 0, None),
    ("deliver", BO, 0, "Invalid order id."),
]
EVENT_LOG = [
    event(event_id, kind, 3, actor, balance)
    for event_id, (kind, actor, balance, _) in enumerate(ATTEMPTS)
]


def assert_delivered(store):
    assert rows(store["store_order"], "id", "status") == [
        (1, "COMPLETE"),
        (2, "PENDING"),
        (3, "COMPLETE"),
    ]
    assert rows(store["escrow"]) == [
        *SHOP_TABLES["escrow"][:2],
        (3, 12, OWNER, BO, COURIER, True, True),
    ]
    assert rows(store["payouts"]) == [
        (3, "courier", COURIER, 2),
        (3, "owner", OWNER, 9),
    ]


def test_events_are_validated_against_state_at_event_time(spark, shop, target):
    export = shop(order_event=EVENT_LOG)
    lifecycle.order_state(spark, export, target)
    assert rows(lifecycle.order_state(spark, export, target))[2] == (
        3,
        "COMPLETE",
        True,
        True,
        COURIER,
        3,
    )
    updated_store = open_store(spark, target)
    assert_delivered(updated_store)
    expected_rejections = [
        (event_id, attempt[3])
        for event_id, attempt in enumerate(ATTEMPTS)
        if attempt[3]
    ]
    assert (
        rows(updated_store["rejected_events"], "event_id", "message")
        == expected_rejections
    )


def test_payment_pickup_and_delivery_jobs_can_be_chained(spark, shop, tmp_path):
    export = shop(order_event=EVENT_LOG)
    lifecycle.apply_payments(spark, export, tmp_path / "paid")
    lifecycle.apply_pickups(spark, [tmp_path / "paid", export], tmp_path / "picked_up")
    lifecycle.apply_deliveries(
        spark, [tmp_path / "picked_up", export], tmp_path / "delivered"
    )
    assert_delivered(open_store(spark, tmp_path / "delivered"))


def test_incremental_replay_matches_full_replay(spark, awkward, target):
    store = open_store(spark, awkward)
    log = store["order_event"]
    lifecycle.order_state(
        spark, store.with_tables(order_event=log.filter(log.ts < at(30))), target
    )
    resumed_store = open_store(spark, target).with_tables(
        order_event=log.filter(log.ts >= at(30))
    )
    incremental_df, full_df = (
        lifecycle.order_state(spark, src).drop("accepted_events")
        for src in (resumed_store, store)
    )
    assert rows(incremental_df) == rows(full_df)


def test_events_can_be_parsed_from_raw_requests(spark, shop):
    keys = json.dumps({"address": BO[2:]})  # Dummy key file with no key material.
    cases = [
        ("pay", {"id": "", "keys": keys}, "Missing order id."),
        ("pay", {"id": "three", "keys": keys}, "Invalid order id."),
        ("pay", {"id": 3}, "Missing keys."),
        (
            "pay",
            {"id": 3, "keys": json.dumps({"address": STRANGER})},
            "Insufficient funds.",
        ),
        ("pay", {"id": "3", "keys": keys}, None),
        ("pick_up_order", {"id": 3.9, "address": COURIER}, None),
        ("delivered", {"id": 3, "keys": keys}, None),
    ]
    log = [
        request(request_id, route, None, body)
        for request_id, (route, body, _) in enumerate(cases)
    ]
    funding = (1, at(0), OWNER, [(None, BO, Decimal(100), "issue", None)])
    results_df = lifecycle.order_event_verdicts(
        spark, shop(api_request=log, chain_block=[funding]), log="api_request"
    )
    assert rows(results_df) == [
        (request_id, case[2]) for request_id, case in enumerate(cases)
    ]


def test_no_order_is_settled_twice(spark, shop, target):
    assert rows(lifecycle.settle_orders(spark, shop(), target)) == [
        (1, OWNER, COURIER, 15, 3, 1)
    ]
    updated_export = shop(
        store_order=[
            (*row[:2], "COMPLETE", *row[3:]) for row in SHOP_TABLES["store_order"][:2]
        ]
    )
    assert rows(
        lifecycle.settle_orders(spark, updated_export, target),
        "order_id",
        "owner_share",
    ) == [(1, 15), (2, 25)]
