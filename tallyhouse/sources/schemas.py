"""Schemas and constants for the store's state and log tables."""

# Tables that hold the store's current state. Jobs that change the store publish all of them.
STATE_TABLES = {
    "product": "id bigint, name string, price double",
    "category": "id bigint, name string",
    "productcategory": "id bigint, product_id bigint, category_id bigint",
    "store_order": "id bigint, amount double, status string, date_created date, email string, address string",
    "productinorder": "id bigint, quantity int, product_id bigint, order_id bigint",
    "app_user": "id bigint, forename string, surname string, email string",
    "userrole": "id bigint, user_id bigint, role_code int",
    "escrow": (
        "order_id bigint, amount bigint, owner_wallet string, customer_wallet string, "
        "courier_wallet string, paid boolean, courier_set boolean"
    ),
}

# Incremental input tables. All except uploads may contain exact duplicate rows.
LOG_TABLES = {
    "catalog_upload": "upload_id bigint, uploaded_at timestamp, file_name string, content string",
    "order_event": (
        "event_id bigint, ts timestamp, logged_at timestamp, kind string, order_id bigint, "
        "actor string, balance decimal(38,0)"
    ),
    "api_request": "request_id bigint, ts timestamp, logged_at timestamp, route string, email string, body string",
    "chain_block": (
        "block_number bigint, mined_at timestamp, miner string, transactions "
        "array<struct<sender: string, receiver: string, wei: decimal(38,0), kind: string, party: string>>"
    ),
}

SCHEMAS = STATE_TABLES | LOG_TABLES

# Tables from the sales database, as opposed to the user database and the blockchain.
SALES_TABLES = (
    "product",
    "category",
    "productcategory",
    "store_order",
    "productinorder",
)

# Maximum string length, in characters, that the store's databases accept.
MAX_TEXT_LENGTH = 256

# Order statuses in lifecycle order. Payment does not change the status.
CREATED = "CREATED"
PENDING = "PENDING"
COMPLETE = "COMPLETE"

# The fixed roles and their codes.
ROLE_CODES = {"customer": 1, "courier": 2, "owner": 3}
