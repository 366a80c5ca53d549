"""Data quality checks for constraints, cross-table consistency and on-chain state. Findings never fail a job."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import first_error_message, total
from tallyhouse.functions.text import fold
from tallyhouse.functions.wallets import as_wei, truncate_to_wei
from tallyhouse.operators import ledger, views
from tallyhouse.plans.frames import skew_join, union_all
from tallyhouse.sources.requests import ORDER, SEARCH, filter_by_route
from tallyhouse.sources.schemas import (
    CREATED,
    MAX_TEXT_LENGTH,
    ROLE_CODES,
    SALES_TABLES,
)
from tallyhouse.sources.store import Source, Store, open_store

# Source database constraints, in addition to the `id` primary key and the string length limit.
DATABASE_TABLES = (*SALES_TABLES, "app_user", "userrole")
NULLABLE_COLUMNS = ("quantity", "address")
UNIQUE_COLUMNS = {"product": "name", "app_user": "email"}
FOREIGN_KEYS = (
    ("productcategory", "product_id", "product"),
    ("productcategory", "category_id", "category"),
    ("productinorder", "product_id", "product"),
    ("productinorder", "order_id", "store_order"),
    ("userrole", "user_id", "app_user"),
)

# A stored total may differ from the sum of its lines by up to absolute + relative * abs(stored total).
ABSOLUTE_TOLERANCE = 1e-4
RELATIVE_TOLERANCE = 1e-9


def _check_row_constraints(table_name: str, df: DataFrame) -> DataFrame:
    """Count violations of the constraints that can be checked in a single table scan."""
    null_checks = [
        F.col(column).isNull()
        for column in df.columns
        if column not in NULLABLE_COLUMNS
    ]
    length_checks = [
        F.length(column) > MAX_TEXT_LENGTH
        for column, dtype in df.dtypes
        if dtype == "string"
    ]
    counts = {
        "key": F.count("*") - F.count_distinct("id"),
        "not_null": F.count_if(reduce(or_, null_checks)),
    }
    if length_checks:
        counts["length"] = F.count_if(reduce(or_, length_checks))
    if table_name == "userrole":
        counts["role_code"] = F.count_if(~F.col("role_code").isin(*ROLE_CODES.values()))
    summary = df.agg(*[count.alias(rule) for rule, count in counts.items()])
    return summary.withColumn("table_name", F.lit(table_name)).unpivot(
        "table_name", list(counts), "rule", "violations"
    )


def _summarize_violations(
    df: DataFrame, table_name: str, rule: str, violations: Column
) -> DataFrame:
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(rule).alias("rule"),
        violations.alias("violations"),
    )


def _check_foreign_key(
    store: Store, table_name: str, column: str, parent: str
) -> DataFrame:
    key_counts = (
        store[table_name]
        .dropna(subset=column)
        .groupBy(F.col(column).alias("id"))
        .count()
    )
    return _summarize_violations(
        key_counts.join(store[parent], "id", "left_anti"),
        table_name,
        column,
        total("count"),
    )


def check_constraints(spark: SparkSession, source: Source) -> DataFrame:
    """Count violations of each primary key, not-null, length, unique and foreign key constraint."""
    store = open_store(spark, source)
    duplicate_count = F.count("value") - F.count_distinct("value")
    return union_all(
        [
            *[_check_row_constraints(name, store[name]) for name in DATABASE_TABLES],
            *[
                _summarize_violations(
                    store[name].select(fold(column).alias("value")),
                    name,
                    "unique",
                    duplicate_count,
                )
                for name, column in UNIQUE_COLUMNS.items()
            ],
            *[_check_foreign_key(store, *foreign_key) for foreign_key in FOREIGN_KEYS],
        ]
    )


def order_amount_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find partially written orders whose stored total does not reconcile with their order lines."""
    store = open_store(spark, source)
    line_totals = (
        store["productinorder"]
        .join(views.products(store), "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count("price").alias("priced"),
            F.count("quantity").alias("counted"),
            F.sum(F.col("price") * F.col("quantity")).alias("computed_amount"),
        )
    )
    tolerance = ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs("amount")
    finding = first_error_message(
        (F.col("line_count") == 0, "no_lines"),
        (F.col("priced") < F.col("line_count"), "unknown_product"),
        (F.col("counted") < F.col("line_count"), "null_quantity"),
        (
            F.abs(F.col("amount") - F.col("computed_amount")) > tolerance,
            "amount_differs",
        ),
    )
    return (
        views.orders(store)
        .join(line_totals, "order_id", "left")
        .fillna(0, ["line_count", "computed_amount"])
        .withColumn("finding", finding)
        .dropna(subset="finding")
        .select(
            "order_id",
            "finding",
            "line_count",
            F.col("amount").alias("stored_amount"),
            "computed_amount",
        )
    )


def escrow_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile orders, escrows and on-chain transactions to find failed payouts and lost updates."""
    store = open_store(spark, source)
    is_payment, is_pickup, is_payout = (
        F.col("kind") == kind
        for kind in (ledger.PAY, ledger.ADD_COURIER, ledger.PAYOUT)
    )
    # Only payments need deduplication: a duplicate block would double-count them but not affect the other calls.
    payments = ledger.get_nonzero_transfers(
        store["chain_block"], "kind", "receiver"
    ).filter(is_payment)
    other_calls = ledger.transactions(
        store["chain_block"], "kind", "receiver", "party"
    ).filter(is_pickup | is_payout)
    contract_states = (
        union_all([payments, other_calls])
        .groupBy(F.col("receiver").alias("address"))
        .agg(
            F.sum("wei").alias("paid_wei"),
            F.bool_or(is_payout).alias("paid_out"),
            F.max(
                F.when(is_pickup, F.struct("block_number", "tx_index", "party"))
            ).alias("last_pickup"),
        )
    )
    orders = skew_join(
        views.orders(store).withColumn("address", F.lower("address")),
        contract_states,
        "address",
        "left",
    )

    has_order = F.col("status").isNotNull()
    has_escrow = F.col("paid").isNotNull()
    has_both = has_order & has_escrow
    paid_out = F.coalesce("paid_out", F.lit(False))
    missed_pickup = F.col("last_pickup").isNotNull() & (F.col("status") == CREATED)
    checks = {
        "no_order": ~has_order,
        "no_escrow": ~has_escrow,
        "payout_missing": views.is_complete() & ~paid_out,
        "status_behind": (paid_out & ~views.is_complete()) | missed_pickup,
        "amount_differs": has_both
        & ~F.col("wei").eqNullSafe(truncate_to_wei(F.col("amount"))),
        "payment_differs": has_both
        & (as_wei(F.col("paid_wei")) != as_wei(F.when(F.col("paid"), F.col("wei")))),
        "courier_differs": has_both
        & ~F.lower("courier_wallet").eqNullSafe(F.col("last_pickup.party")),
    }
    findings = F.array(*[F.when(condition, name) for name, condition in checks.items()])
    joined = orders.join(views.escrows(store), "order_id", "full")
    return joined.select("order_id", F.explode(findings).alias("finding")).dropna()


def role_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find logged search and order requests from callers without the customer role."""
    store = open_store(spark, source)
    customer_roles = store["userrole"].filter(
        F.col("role_code") == ROLE_CODES["customer"]
    )
    customers = customer_roles.select(
        F.col("user_id").alias("id"), F.lit(True).alias("is_customer")
    ).distinct()
    users = store["app_user"].select("id", "email").join(customers, "id", "left")
    requests = filter_by_route(store["api_request"], SEARCH, ORDER).select(
        "request_id", "route", "email"
    )
    reason = first_error_message(
        (F.col("email").isNull(), "no_login"),
        (~F.col("found"), "unknown_user"),
        (F.col("match.is_customer").isNull(), "not_a_customer"),
    )
    return (
        views.lookup(requests, users, "email")
        .select(
            "request_id",
            "route",
            reason.alias("reason"),
            F.col("match.id").alias("user_id"),
        )
        .dropna(subset="reason")
        .distinct()
    )
