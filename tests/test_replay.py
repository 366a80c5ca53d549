"""Tests for replaying all logs in chronological order."""

from pathlib import Path

import pytest

from tallyhouse.jobs import reports
from tallyhouse.jobs.replay import store_log_replay
from tallyhouse.sources.releases import Release
from tallyhouse.sources.store import open_store
from tests.support.shop import (
    BO,
    COURIER,
    OWNER,
    SHOP_TABLES,
    event,
    order,
    request,
    sign_up,
    upload,
)
from tests.support.tables import rows, write_export


def test_replay_validates_entries_against_point_in_time_state(spark, shop, target):
    export = shop(
        catalog_upload=[upload(10, "Cold,Juice,4")],
        api_request=[
            order(5, (6, 1)),
            order(20, (6, 5)),
            request(21, "delete", "ana@example.com"),
            sign_up(22, "cy@example.com"),
        ],
        order_event=[
            event(15, "pay", 4, BO, 99),
            event(30, "pay", 4, BO, 99),
            event(31, "pickup", 4, COURIER),
            event(32, "deliver", 4, BO),
        ],
    )
    assert rows(
        store_log_replay(spark, export, target),
        "entry_id",
        "action",
        "message",
        "order_id",
        "user_id",
    ) == [
        (5, "order", "Invalid product for request number 0.", None, None),
        (10, "upload", None, None, None),
        (15, "pay", "Invalid order id.", 4, None),
        (20, "order", None, 4, None),
        (21, "closure", None, None, None),
        (22, "sign_up", None, None, 8),
        (30, "pay", None, 4, None),
        (31, "pickup", None, 4, None),
        (32, "deliver", None, 4, None),
    ]
    published = open_store(spark, target)
    assert rows(published["escrow"])[-1] == (4, 20, OWNER, BO, COURIER, True, True)
    assert rows(published["app_user"], "id") == [(7,), (8,)]
    assert rows(published["payouts"], "wei") == [(4,), (16,)]
    assert ("Juice", 5, 0) in rows(published["product_statistics"])
    assert rows(published["category_statistics"])[0] == (1, "Cold", 5)


def test_resumed_incremental_replay_matches_single_run(
    spark, awkward, tmp_path, monkeypatch
):
    single_run_path = tmp_path / "at_once"
    resumed_path = tmp_path / "resumed"
    store_log_replay(spark, awkward, single_run_path)
    original_publish = Release.publish

    def fail_in_second_period(release, **notes):
        if release.previous.notes.get("applied_through"):
            raise RuntimeError("stopped")
        return original_publish(release, **notes)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Release, "publish", fail_in_second_period)
        store_log_replay(spark, awkward, resumed_path, period_days=3)
    store_log_replay(spark, awkward, resumed_path, period_days=3)
    store_log_replay(spark, awkward, resumed_path, period_days=3)

    expected = open_store(spark, single_run_path)
    actual = open_store(spark, resumed_path)
    for name in expected.tables:
        assert rows(actual[name]) == rows(expected[name]), name
    assert rows(actual["product_statistics"]) == rows(
        reports.product_statistics(spark, resumed_path)
    )
    assert rows(actual["category_statistics"]) == rows(
        reports.category_statistics(spark, resumed_path)
    )


def test_replay_publishes_reports_when_logs_are_empty(spark, shop, target):
    assert store_log_replay(spark, shop(), target).isEmpty()
    assert open_store(spark, target)["product_statistics"].count() == 4


def test_late_entry_is_applied_once_and_flagged(spark, shop, target):
    export = shop(api_request=[order(10, (1, 1))])
    store_log_replay(spark, export, target)
    write_export(
        Path(export),
        **SHOP_TABLES,
        api_request=[order(10, (1, 1)), order(8, (2, 1), logged=12)]
    )
    for _ in range(2):
        journal_df = store_log_replay(spark, export, target)
    assert rows(journal_df, "entry_id", "order_id", "late") == [
        (8, 5, True),
        (10, 4, False),
    ]
    assert rows(open_store(spark, target)["store_order"], "id", "amount")[3:] == [
        (4, 2.5),
        (5, 3.0),
    ]
