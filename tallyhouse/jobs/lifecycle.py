"""Jobs that apply payment, pickup and delivery events to orders and escrows, and settle delivered orders.

Events are read from the `order_event` log, or parsed from raw API requests when `log="api_request"`.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.wallets import courier_share, normalize_wallet, owner_share
from tallyhouse.operators import ledger, lifecycle
from tallyhouse.operators.lifecycle import DELIVER, PAY, PICKUP, STEPS, Lifecycle
from tallyhouse.operators.verdicts import if_accepted, filter_rejected
from tallyhouse.plans.frames import skew_join
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.releases import Release, Target
from tallyhouse.sources.requests import parse_order_events
from tallyhouse.sources.store import Source, Store, open_store

EVENT_LOG = "order_event"
REQUEST_LOG = "api_request"


def _load_events(store: Store, log: str) -> DataFrame:
    """Load order events from `log`. Raw requests lack the caller's balance, so the latest on-chain balance is used."""
    if log == EVENT_LOG:
        return store[log]
    if log != REQUEST_LOG:
        raise ValueError(
            f"Attempts come from {EVENT_LOG} or {REQUEST_LOG}, not from {log}."
        )
    events = parse_order_events(store[log], balance=F.lit(None)).withColumn(
        "address", normalize_wallet("actor")
    )
    balances = ledger.compute_net_balances(
        ledger.get_nonzero_transfers(store["chain_block"], "sender", "receiver")
    ).toDF("address", "balance")
    return materialize(
        skew_join(events.drop("balance"), balances, "address", "left").drop("address")
    )


def _apply_events(
    spark: SparkSession,
    source: Source,
    target: Target,
    log: str,
    event_kinds: Collection[str],
) -> Lifecycle:
    """Validate and apply events of the given kinds, and publish the tables they can affect."""
    store = open_store(spark, source)
    result = Lifecycle(store, _load_events(store, log), event_kinds)
    rejected_events = filter_rejected(result.verdicts).select(
        "event_id", "kind", "order_id", "message"
    )
    release = (
        Release(spark, target)
        .copy_state(store)
        .replace("rejected_events", rejected_events)
    )
    if PAY in event_kinds or PICKUP in event_kinds:
        release.upsert("escrow", result.escrows(only_changed=True), ["order_id"])
    if PICKUP in event_kinds or DELIVER in event_kinds:
        release.upsert("store_order", result.orders(only_changed=True), ["id"])
    if DELIVER in event_kinds:
        release.replace("payouts", result.payouts)
    release.publish()
    return result


def apply_payments(
    spark: SparkSession, source: Source, target: Target = None, log: str = EVENT_LOG
) -> DataFrame:
    """Accept each order's first sufficiently funded payment from its customer, and mark the escrow as paid."""
    event_results = _apply_events(spark, source, target, log, [PAY]).verdicts
    return event_results.select(
        "event_id", "order_id", "message", if_accepted(F.col("wei")).alias("paid_wei")
    )


def apply_pickups(
    spark: SparkSession, source: Source, target: Target = None, log: str = EVENT_LOG
) -> DataFrame:
    """Assign each paid order to the first courier to request it with a valid wallet, and mark it PENDING."""
    event_results = _apply_events(spark, source, target, log, [PICKUP]).verdicts
    return event_results.select(
        "event_id",
        "order_id",
        "message",
        if_accepted(F.col("wallet")).alias("courier_wallet"),
    )


def apply_deliveries(
    spark: SparkSession, source: Source, target: Target = None, log: str = EVENT_LOG
) -> DataFrame:
    """Complete each PENDING order whose customer confirms delivery, and pay the owner and the courier."""
    return _apply_events(spark, source, target, log, [DELIVER]).verdicts.select(
        "event_id",
        "order_id",
        "message",
        if_accepted(owner_share(F.col("wei"))).alias("owner_share"),
        if_accepted(courier_share(F.col("wei"))).alias("courier_share"),
    )


def order_state(
    spark: SparkSession, source: Source, target: Target = None, log: str = EVENT_LOG
) -> DataFrame:
    """Update all orders and escrows from a combined log of payment, pickup and delivery events."""
    return _apply_events(spark, source, target, log, STEPS).states


def order_event_verdicts(
    spark: SparkSession, source: Source, log: str = EVENT_LOG
) -> DataFrame:
    """Return the validation result of each event in a combined log, as of its event time."""
    store = open_store(spark, source)
    return Lifecycle(store, _load_events(store, log)).verdicts.select(
        "event_id", "message"
    )


def settle_orders(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Split each delivered order's payment between owner and courier, appending only unsettled orders."""
    release = Release(spark, target)
    settlements = lifecycle.settle_orders(open_store(spark, source))
    if "settlements" in release.previous:
        settlements = settlements.join(
            release.previous["settlements"], "order_id", "left_anti"
        )
    return release.append("settlements", settlements).publish()["settlements"]
