"""A store dataset small enough to verify by hand. All users, wallets and passwords are synthetic."""

import json
from datetime import date
from decimal import Decimal

from tests.support.tables import at

OWNER, ANA, BO, COURIER, STRANGER = ("0x" + digit * 40 for digit in "1abcd")

SHOP_TABLES = {
    "product": [
        (1, "Green tea", 2.5),
        (2, "Black tea", 3.0),
        (3, "Mug", 7.25),
        (4, "Kettle", 30.0),
        (5, "Spoon", 1.0),
    ],
    "category": [
        (1, "Drinks"),
        (2, "Hot Drinks"),
        (3, "Drinks Gear"),
        (4, "Kitchen"),
        (5, "accessories"),
    ],
    # Link 5 is a duplicate of link 4.
    "productcategory": [
        (1, 1, 1),
        (2, 1, 2),
        (3, 2, 1),
        (4, 3, 3),
        (5, 3, 3),
        (6, 4, 4),
        (7, 5, 4),
    ],
    "store_order": [
        (1, 19.75, "COMPLETE", date(2023, 7, 1), "ana@example.com", None),
        (2, 32.5, "PENDING", date(2023, 7, 2), "Ána@example.com", None),
        (3, 12.0, "CREATED", date(2023, 7, 3), "bo@example.com", None),
    ],
    # Order 1 has two line items for green tea.
    "productinorder": [
        (1, 2, 1, 1),
        (2, 1, 3, 1),
        (3, 3, 1, 1),
        (4, 1, 1, 2),
        (5, 1, 4, 2),
        (6, 4, 2, 3),
    ],
    "app_user": [
        (1, "Ana", "Reed", "ana@example.com"),
        (7, "Bo", "Lund", "bo@example.com"),
    ],
    "userrole": [(1, 1, 1), (2, 7, 1), (3, 7, 2)],
    "escrow": [
        (1, 19, OWNER, ANA, COURIER, True, True),
        (2, 32, OWNER, ANA, COURIER, True, True),
        (3, 12, OWNER, BO, None, False, False),
    ],
}


def upload(upload_id: int, content: str | None, minute: float | None = None) -> tuple:
    """Build a `catalog_upload` row. `minute` defaults to the upload ID."""
    return (
        upload_id,
        at(upload_id if minute is None else minute),
        "products.csv",
        content,
    )


def event(
    event_id: int,
    kind: str,
    order_id: int | None,
    actor: str | None,
    balance: int = 0,
    **time_offsets: float,
) -> tuple:
    """Build an `order_event` row. `minute` sets the event time and `logged` the log time (default: `minute`)."""
    minute = time_offsets.get("minute", event_id)
    return (
        event_id,
        at(minute),
        at(time_offsets.get("logged", minute)),
        kind,
        order_id,
        actor,
        Decimal(balance),
    )


def request(
    request_id: int,
    route: str,
    email: str | None,
    body: object = None,
    **time_offsets: float,
) -> tuple:
    """Build an `api_request` row. The body is serialized as JSON unless it is a string or None."""
    minute = time_offsets.get("minute", request_id)
    raw_body = body if body is None or isinstance(body, str) else json.dumps(body)
    return (
        request_id,
        at(minute),
        at(time_offsets.get("logged", minute)),
        route,
        email,
        raw_body,
    )


def order(request_id: int, *items: tuple, **time_offsets: float) -> tuple:
    """Build an order request row for Bo from (product ID, quantity) pairs."""
    body = {
        "requests": [
            {"id": product_id, "quantity": quantity} for product_id, quantity in items
        ],
        "address": BO,
    }
    return request(request_id, "order", "bo@example.com", body, **time_offsets)


def sign_up(
    request_id: int, email: str, password: str = "made-up-secret", **time_offsets: float
) -> tuple:
    """Build a customer sign-up request row."""
    body = {
        "forename": f"Name{request_id}",
        "surname": "Test",
        "email": email,
        "password": password,
    }
    return request(request_id, "register_customer", None, body, **time_offsets)
