"""Determine which unpaid orders each wallet can pay from its current balance.

A wallet's orders are evaluated oldest first against a running balance. To avoid processing a
high-volume wallet in a single task, its orders are split into pages that are processed in
parallel once each page's opening balance is known.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.wallets import WEI_TYPE, as_wei, has_sufficient_funds
from tallyhouse.operators import ledger, views
from tallyhouse.plans.frames import skew_join, union_all
from tallyhouse.plans.ordered import with_page_number, with_running_sums
from tallyhouse.plans.scratch import materialize_with_metric
from tallyhouse.sources.schemas import CREATED
from tallyhouse.sources.store import Source, open_store

ORDERS_PER_PAGE = 1000


def _deduct_if_affordable(funds: Column, order: Column) -> Column:
    return F.when(
        has_sufficient_funds(funds, order["amount"]),
        (funds - order["wei"]).cast(WEI_TYPE),
    ).otherwise(funds)


def _compute_page_opening_balances(pages: DataFrame) -> DataFrame:
    """Return opening balances as (wallet, page, start), given `pages` with their wallet's initial `funds`.

    Uses fixed-point iteration: compute each page's spend from its estimated opening balance, then update
    the estimate from the spend of the preceding pages. At least one more page converges per iteration, and
    in practice only the few pages near where the funds run out need their own iteration. Pages before a
    wallet's first incorrect estimate have converged and are excluded from later iterations.
    """
    estimates = pages.select("wallet", "page", "funds", F.col("funds").alias("start"))
    converged = []
    mismatch_count = True
    while mismatch_count:
        spent = F.col("start") - F.aggregate("orders", "start", _deduct_if_affordable)
        page_spend = (
            pages.drop("funds")
            .join(estimates, ["wallet", "page"])
            .withColumn("spent", spent)
            .drop("orders")
        )
        cumulative = with_running_sums(
            page_spend, ["wallet"], ["page"], spent_so_far=F.col("spent")
        )
        corrected = F.col("funds") - F.col("spent_so_far") + F.col("spent")
        balances, mismatch_count = materialize_with_metric(
            cumulative.select(
                "wallet",
                "page",
                corrected.alias("start"),
                (corrected != F.col("start")).alias("wrong"),
            ),
            F.count_if("wrong"),
        )
        first_mismatch = (
            balances.filter("wrong")
            .groupBy("wallet")
            .agg(F.min(F.struct("page", "start")).alias("resume"))
        )
        balances = skew_join(balances, first_mismatch, "wallet", "left")
        is_pending = (F.col("page") >= F.col("resume.page")).eqNullSafe(True)
        converged.append(balances.filter(~is_pending).select("wallet", "page", "start"))
        estimates = balances.filter(is_pending).select(
            "wallet", "page", F.col("resume.start").alias("funds"), "start"
        )
    return union_all(converged)


def payable_orders(
    spark: SparkSession, source: Source, orders_per_page: int = ORDERS_PER_PAGE
) -> DataFrame:
    """Flag the unpaid orders each wallet can currently pay, oldest first, to target payment reminders.

    Orders that exceed the remaining balance are skipped, so later, smaller orders may still be payable.
    """
    store = open_store(spark, source)
    unpaid = (
        views.orders(store)
        .filter(F.col("status") == CREATED)
        .join(views.escrows(store).filter(~F.col("paid")), "order_id")
        .select(
            F.lower("customer_wallet").alias("wallet"),
            "date_created",
            "order_id",
            "amount",
            "wei",
        )
    )
    order_pages = (
        with_page_number(
            unpaid, ["wallet"], ["date_created", "order_id"], orders_per_page, "page"
        )
        .groupBy("wallet", "page")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("date_created", "order_id", "amount", "wei"))
            ).alias("orders")
        )
    )
    funds = ledger.compute_net_balances(
        ledger.get_nonzero_transfers(store["chain_block"], "sender", "receiver")
    ).toDF("wallet", "wei")
    pages, last_page = materialize_with_metric(
        skew_join(order_pages, funds, "wallet", "left").select(
            *order_pages.columns, as_wei(F.col("wei")).alias("funds")
        ),
        F.max("page"),
    )
    if last_page:
        multi_page_queues = pages.join(
            pages.filter(F.col("page") == 1).select("wallet"), "wallet", "left_semi"
        )
        pages = pages.join(
            _compute_page_opening_balances(multi_page_queues),
            ["wallet", "page"],
            "left",
        )
        pages = pages.withColumn("funds", F.coalesce("start", "funds"))

    # Within a page, `balances[i]` is the balance before order i and `balances[i + 1]` is the balance after it.
    balances = F.aggregate(
        "orders",
        F.array("funds"),
        lambda acc, order: F.concat(
            acc, F.array(_deduct_if_affordable(F.element_at(acc, -1), order))
        ),
    )
    order_balances = pages.withColumn("balances", balances).select(
        "wallet", F.inline(F.arrays_zip("orders", "balances"))
    )
    order = F.col("orders")
    balance_before = F.col("balances")
    return order_balances.filter(order.isNotNull()).select(
        order["order_id"].alias("order_id"),
        "wallet",
        has_sufficient_funds(balance_before, order["amount"]).alias("payable"),
        _deduct_if_affordable(balance_before, order).alias("funds_after"),
    )
