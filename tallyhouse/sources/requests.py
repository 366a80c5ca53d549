"""Parse the raw request log into typed rows. A malformed request body never fails a job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.json_values import (
    is_positive_overflow,
    is_missing,
    json_array,
    json_field,
    json_integer,
    json_text,
    extract_object_fields,
    parse_body,
)
from tallyhouse.functions.wallets import WEI_TYPE
from tallyhouse.plans.frames import with_columns_once
from tallyhouse.sources.schemas import ROLE_CODES

SEARCH = "search"
ORDER = "order"
DELETE = "delete"

# Maps each sign-up route to the role code it grants.
SIGN_UP_ROLES = {
    "register_customer": ROLE_CODES["customer"],
    "register_courier": ROLE_CODES["courier"],
}

# Maps each order lifecycle route to its event kind.
EVENT_KINDS = {"pay": "pay", "pick_up_order": "pickup", "delivered": "deliver"}

# Fields extracted from each type of request body.
SEARCH_FIELDS = ("name", "category")
ORDER_FIELDS = ("requests", "address")
SIGN_UP_FIELDS = ("forename", "surname", "email", "password")
EVENT_FIELDS = ("id", "address", "keys")


def filter_by_route(requests: DataFrame, *routes: str) -> DataFrame:
    """Filter the request log to the given routes, without deduplicating."""
    return requests.filter(F.col("route").isin(*routes))


def _map_route(values_by_route: Mapping[str, int | str]) -> Column:
    return F.coalesce(
        *[
            F.when(F.col("route") == route, value)
            for route, value in values_by_route.items()
        ]
    )


def _with_body_fields(
    requests: DataFrame, body: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add a `fields` struct with one variant per field name, or null if the body is not a JSON object."""
    parsed = with_columns_once(requests, fields=parse_body(body))
    return with_columns_once(
        parsed, fields=extract_object_fields(F.col("fields"), body, field_names)
    )


def _with_text_fields(requests: DataFrame, field_names: Sequence[str]) -> DataFrame:
    parsed = _with_body_fields(requests, F.col("body"), field_names)
    return with_columns_once(
        parsed, **{name: json_text(F.col("fields")[name]) for name in field_names}
    )


def searches(requests: DataFrame) -> DataFrame:
    """Return (request_id, ts, email, name, category) per search. Missing, empty or non-string terms are null."""
    parsed = _with_text_fields(filter_by_route(requests, SEARCH), SEARCH_FIELDS)
    return parsed.select("request_id", "ts", "email", *SEARCH_FIELDS).distinct()


def parse_sign_ups(requests: DataFrame) -> DataFrame:
    """Return (request_id, ts, role_code, forename, surname, email, password_length) per sign-up.

    Missing, empty or non-string fields are null. Passwords are dropped before the first shuffle, so
    they are never written to temporary files.
    """
    return (
        _with_text_fields(filter_by_route(requests, *SIGN_UP_ROLES), SIGN_UP_FIELDS)
        .select(
            "request_id",
            "ts",
            _map_route(SIGN_UP_ROLES).alias("role_code"),
            "forename",
            "surname",
            "email",
            F.length("password").alias("password_length"),
        )
        .distinct()
    )


def parse_account_closures(requests: DataFrame) -> DataFrame:
    """Return (request_id, ts, email) per request to close the caller's account."""
    return (
        filter_by_route(requests, DELETE).select("request_id", "ts", "email").distinct()
    )


def order_requests(requests: DataFrame) -> DataFrame:
    """Return (request_id, ts, email, body, fields) per order request. `fields` is null for a malformed body."""
    deduplicated = (
        filter_by_route(requests, ORDER)
        .select("request_id", "ts", "email", "body")
        .distinct()
    )
    return _with_body_fields(deduplicated, F.col("body"), ORDER_FIELDS)


def order_items(orders: DataFrame) -> DataFrame:
    """Explode `order_requests` into one row per item. A request without items gets one row with a null `position`.

    Adds `product_id` and `quantity` (null unless convertible to 64-bit integers), a validation state for each
    ('missing', 'invalid' or 'ok'), and `id_is_huge`, which flags positive ids that overflow 64 bits.
    """

    def validation_state(raw_col: str, parsed_col: str) -> Column:
        return (
            F.when(F.col(parsed_col).isNotNull(), "ok")
            .when(is_missing(F.col(raw_col)), "missing")
            .otherwise("invalid")
        )

    items = orders.select(
        "*",
        F.posexplode_outer(json_array(F.col("fields.requests"))).alias(
            "position", "item"
        ),
    )
    raw_items = with_columns_once(
        items,
        sent_id=json_field(F.col("item"), "id"),
        sent_quantity=json_field(F.col("item"), "quantity"),
    )
    parsed_items = with_columns_once(
        raw_items,
        product_id=json_integer(F.col("sent_id")),
        quantity=json_integer(F.col("sent_quantity")),
    )
    return parsed_items.withColumns(
        {
            "id_state": validation_state("sent_id", "product_id"),
            "quantity_state": validation_state("sent_quantity", "quantity"),
            "id_is_huge": F.col("product_id").isNull()
            & is_positive_overflow(F.col("sent_id")),
        }
    ).drop("item", "sent_id", "sent_quantity")


def parse_order_events(requests: DataFrame, balance: Column) -> DataFrame:
    """Parse raw payment, pickup and delivery requests into `order_event` rows.

    An id that is not a 64-bit integer becomes 0, which never matches an order. Couriers send their address
    directly, while customers send a key file from which only the address is kept. `balance` supplies the
    caller's balance at request time, since request bodies do not include it.
    """
    parsed = _with_body_fields(
        filter_by_route(requests, *EVENT_KINDS), F.col("body"), EVENT_FIELDS
    )
    raw_id, address, keys = (F.col("fields")[name] for name in EVENT_FIELDS)
    kind = _map_route(EVENT_KINDS)
    key_file_address = F.get_json_object(json_text(keys), "$.address")
    return parsed.select(
        F.col("request_id").alias("event_id"),
        "ts",
        "logged_at",
        kind.alias("kind"),
        F.when(~is_missing(raw_id), F.coalesce(json_integer(raw_id), F.lit(0))).alias(
            "order_id"
        ),
        F.when(kind == "pickup", json_text(address))
        .otherwise(key_file_address)
        .alias("actor"),
        balance.cast(WEI_TYPE).alias("balance"),
    )


def redact_secrets(requests: DataFrame) -> DataFrame:
    """Redact secrets so the log can be copied. Validation results for sign-ups, searches and orders are unchanged.

    Sign-up passwords are masked with one asterisk per character. Search and order bodies are kept,
    and the bodies of all other routes are set to null.
    """
    is_sign_up = F.col("route").isin(*SIGN_UP_ROLES)
    parsed = _with_body_fields(
        requests, F.when(is_sign_up, F.col("body")), SIGN_UP_FIELDS
    )
    text_cols = {name: json_text(F.col("fields")[name]) for name in SIGN_UP_FIELDS}
    text_cols["password"] = F.repeat(F.lit("*"), F.length(text_cols["password"]))
    masked_body = F.to_json(
        F.struct(*[col.alias(name) for name, col in text_cols.items()])
    )
    body = F.when(is_sign_up, masked_body).when(
        F.col("route").isin(SEARCH, ORDER), F.col("body")
    )
    return parsed.withColumn("body", body).drop("fields")
