"""Tests for jobs that read the blockchain export."""

from datetime import date
from decimal import Decimal
from random import Random

from tallyhouse.analytics.payable import payable_orders
from tallyhouse.jobs.chain import account_balances, flatten_transactions
from tests.support.shop import ANA, BO, COURIER, OWNER
from tests.support.tables import at, rows


def block(block_number, *transactions):
    transaction_rows = [
        (sender, receiver, Decimal(wei), kind, None)
        for kind, sender, receiver, wei in transactions
    ]
    return (block_number, at(block_number), OWNER, transaction_rows)


def test_deduplicates_transactions_across_overlapping_exports(spark, shop, target):
    blocks = [
        block(block_number, *[("transfer", ANA, BO, 2**70)] * 2)
        for block_number in range(3)
    ]
    flatten_transactions(spark, shop(chain_block=blocks[:2]), target)
    transactions_df = flatten_transactions(
        spark, shop(chain_block=blocks[1:] + blocks[2:]), target
    )
    expected = [
        (block_number, tx_index, 2**70)
        for block_number in range(3)
        for tx_index in (0, 1)
    ]
    assert rows(transactions_df, "block_number", "tx_index", "wei") == expected


def test_repeated_payout_is_applied_only_once(spark, shop):
    order = (1, 19.75, "COMPLETE", date(2023, 7, 1), "ana@example.com", "0xContract")
    payout = ("payout", ANA, "0xcontract", 0)
    blocks = [
        block(1, ("issue", None, ANA, 100), ("pay", ANA, "0xcontract", 19), payout),
        block(2, payout),
    ]
    balances_df = account_balances(spark, shop(store_order=[order], chain_block=blocks))
    assert dict(rows(balances_df, "address", "wei")) == {
        ANA: 81,
        OWNER: 15,
        COURIER: 3,
        "0xcontract": 1,
    }


def test_paginated_payable_orders_match_sequential_processing(scattered, shop):
    rng = Random(1)
    orders = [
        (order_id, BO if order_id % 20 else ANA, rng.choice([1.5, 4.0, 30.25, 90.0]))
        for order_id in range(120)
    ]
    balances, expected = {ANA: 100, BO: 1200}, []
    export_dir = shop(
        store_order=[
            (order_id, price, "CREATED", date(2025, 1, 1), "", None)
            for order_id, _, price in orders
        ],
        escrow=[
            (order_id, int(price), OWNER, wallet, None, False, False)
            for order_id, wallet, price in orders
        ],
        chain_block=[
            block(
                1, *[("issue", None, wallet, wei) for wallet, wei in balances.items()]
            )
        ],
    )
    for order_id, wallet, price in orders:
        is_payable = balances[wallet] >= price
        balances[wallet] -= int(price) if is_payable else 0
        expected.append((order_id, wallet, is_payable, balances[wallet]))
    assert rows(payable_orders(scattered, export_dir, orders_per_page=8)) == expected
