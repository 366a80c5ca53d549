"""Tests for user registration and deletion. All users and passwords are synthetic."""

import pytest

from tallyhouse.jobs import users
from tallyhouse.sources.store import open_store
from tests.support.shop import SHOP_TABLES, request, sign_up
from tests.support.tables import rows


def test_rejected_sign_up_does_not_reserve_email_or_id(spark, shop, target):
    log = [
        sign_up(1, "cy@example.com", password="short"),
        sign_up(2, "Cy@example.com"),
        sign_up(3, "cy@example.com"),
        sign_up(4, "BO@example.com"),
        sign_up(5, " di@example.com"),
        sign_up(6, "di@example.com and more"),
        request(7, "register_courier", None, {"forename": "Ed", "surname": 5}),
    ]
    export = shop(api_request=log)
    users.register_users(spark, export, target)
    assert rows(
        users.register_users(spark, export, target), "request_id", "message", "user_id"
    ) == [
        (1, "Invalid password.", None),
        (2, None, 8),
        (3, "Email already exists.", None),
        (4, "Email already exists.", None),
        (5, "Invalid email.", None),
        (6, None, 9),
        (7, "Field surname is missing.", None),
    ]
    assert rows(open_store(spark, target)["userrole"]) == [
        *SHOP_TABLES["userrole"],
        (4, 8, 1),
        (5, 9, 1),
    ]


def test_deletion_preserves_orders_and_user_id_is_not_reused(spark, shop, target):
    deletions = [
        request(request_id, "delete", "BO@example.com") for request_id in (1, 2)
    ]
    export = shop(api_request=[*deletions, sign_up(3, "bo@example.com")])
    assert rows(users.delete_users(spark, export, target)) == [
        (1, None, 7, 2),
        (2, "Unknown user.", None, 0),
    ]
    published = open_store(spark, target)
    assert (rows(published["app_user"]), rows(published["userrole"])) == (
        SHOP_TABLES["app_user"][:1],
        SHOP_TABLES["userrole"][:1],
    )
    assert rows(published["store_order"]) == SHOP_TABLES["store_order"]
    assert rows(users.register_users(spark, [target, export]), "user_id") == [(8,)]


def test_deleted_user_can_register_again(spark, shop, target):
    deletions = [
        request(request_id, "delete", "bo@example.com") for request_id in (2, 4)
    ]
    sign_ups = [sign_up(request_id, "Bo@example.com") for request_id in (1, 3, 5, 6)]
    merged_df = users.user_directory_merge(
        spark, shop(api_request=deletions + sign_ups), target
    )
    assert rows(merged_df, "user_id", "request_id") == [(1, None), (9, 5)]
    assert rows(open_store(spark, target)["userrole"]) == [(1, 1, 1), (5, 9, 1)]


def test_unknown_role_raises_value_error(spark, shop):
    with pytest.raises(ValueError, match="Unknown role"):
        users.users_with_role(spark, shop(), "admin")
