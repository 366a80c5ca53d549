"""Streaming jobs for order intake and order lifecycle tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import total
from tallyhouse.operators import lifecycle
from tallyhouse.operators import order_intake as intake
from tallyhouse.operators.verdicts import if_accepted, filter_rejected
from tallyhouse.operators.views import is_complete
from tallyhouse.plans.frames import semi_join, union_all
from tallyhouse.plans.key_ranges import build_key_range_filter, cluster_by_key
from tallyhouse.plans.scratch import materialize, materialize_with_metric
from tallyhouse.sources.releases import Release, Target
from tallyhouse.sources.requests import ORDER, filter_by_route
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.store import Source, Store, open_store
from tallyhouse.streaming.base import BACKFILL_BATCHES, Inbox, StreamJob


class OrderIntakeStream(StreamJob):
    """Validates and prices order requests, and appends each accepted order, its lines and its escrow exactly once.

    The published order tables contain the source store's existing rows, if any, followed by the new rows.
    """

    log = "api_request"
    arrives_by = "logged_at"
    tables = {
        **{name: SCHEMAS[name] for name in ("store_order", "productinorder", "escrow")},
        "rejected_orders": "request_id bigint, message string",
        "order_verdicts": (
            "request_id bigint, message string, line_count int, units bigint, amount double, customer_wallet string"
        ),
    }

    def __init__(
        self, store: Store, target: Target = None, owner_wallet: str | None = None
    ):
        super().__init__(store, target)
        self.owner_wallet = owner_wallet

    def prepare(self, release: Release) -> None:
        last_ids = {
            name: self.store.last_id(name) if name in self.store else 0
            for name in ("store_order", "productinorder")
        }
        release.copy_state(self.store, own=self.tables)
        release.note(owner_wallet=intake.payee(self.store, self.owner_wallet))
        release.note_last_ids(**last_ids)

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_by_route(stream, ORDER)

    def apply(self, batch: DataFrame, release: Release) -> None:
        # Duplicates can arrive at any time, so deduplicate against all previously processed requests.
        previous = release.previous
        new_requests = batch.join(
            previous["order_verdicts"].filter(
                build_key_range_filter(batch, "request_id")
            ),
            "request_id",
            "left_anti",
        )

        line_count = if_accepted(F.size("items"))
        validated, (total_orders, total_lines) = materialize_with_metric(
            intake.validate_orders(self.store, new_requests),
            F.array(F.count("items"), total(line_count)),
        )
        last_order_id, last_line_id = (
            previous.notes["last_ids"][name]
            for name in ("store_order", "productinorder")
        )
        new_orders = intake.number_orders(validated, last_order_id)
        additions = intake.order_additions(
            new_orders,
            last_line_id,
            self.owner_wallet or previous.notes["owner_wallet"],
        )
        release.upsert("escrow", additions.pop("escrow"), ["order_id"]).append_all(
            additions
        )
        release.append(
            "displaced_escrows",
            intake.displaced_escrows(previous, new_orders, last_order_id),
        )
        release.note_last_ids(
            store_order=last_order_id + total_orders,
            productinorder=last_line_id + total_lines,
        )

        units = F.aggregate(
            "items.quantity",
            F.lit(0).cast("bigint"),
            lambda acc, quantity: acc + quantity,
        )
        verdicts = validated.select(
            "request_id",
            "message",
            line_count.alias("line_count"),
            units.alias("units"),
            "amount",
            "customer_wallet",
        )
        release.append("order_verdicts", verdicts.sortWithinPartitions("request_id"))
        release.append(
            "rejected_orders",
            filter_rejected(validated).select("request_id", "message"),
        )

    def result(self, published: Store) -> DataFrame:
        return published["order_verdicts"]


class OrderStateStream(StreamJob):
    """Tracks each order's payment, pickup and delivery, and corrects them when late events arrive.

    A late payment can turn a rejected pickup into the accepted one, so all potentially valid attempts are
    retained and each order in a batch is recomputed from its full history. Deduplication is unnecessary,
    since only an order's earliest valid attempts affect its state.
    """

    log = "order_event"
    arrives_by = "logged_at"
    tables = {
        "order_states": (
            "order_id bigint, status string, pay_event_id bigint, pickup_event_id bigint, deliver_event_id bigint"
        )
    }

    def prepare(self, release: Release) -> None:
        # Most orders are in a terminal state (paid and delivered). Exclude them to avoid rescanning in every batch.
        open_orders = lifecycle.reachable_orders(self.store).filter(
            ~(is_complete() & F.col("paid"))
        )
        projected_orders = open_orders.drop(
            "email", "customer", "address", "owner_wallet"
        )
        release.replace("open_orders", cluster_by_key(projected_orders, "order_id"))

    def apply(self, batch: DataFrame, release: Release) -> None:
        previous = release.previous
        range_filter = build_key_range_filter(batch, "order_id")
        pruned_dfs = [
            previous[name].filter(range_filter)
            for name in ("open_orders", "attempts")
            if name in previous
        ]
        orders, *previous_attempts = (
            semi_join(df, batch, "order_id") for df in pruned_dfs
        )
        new_attempts = lifecycle.could_succeed(lifecycle.attempts(orders, batch))
        attempts = materialize(
            union_all(
                [new_attempts.withColumn("is_new", F.lit(True)), *previous_attempts]
            )
        )
        release.append(
            "attempts",
            attempts.filter("is_new").drop("is_new").sortWithinPartitions("order_id"),
        )
        event_id_cols = [
            F.col(step)["event_id"].alias(f"{step}_event_id")
            for step in lifecycle.STEPS
        ]
        self.apply_states(
            lifecycle.steps_taken(attempts).select(
                "order_id", "status", *event_id_cols
            ),
            release,
        )

    def apply_states(self, states: DataFrame, release: Release) -> None:
        """Upsert the recomputed states of the orders affected by a batch."""
        release.upsert("order_states", states, ["order_id"])

    def result(self, published: Store) -> DataFrame:
        return published["order_states"]


def stream_order_intake(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    inbox: Inbox = None,
    batches: int = BACKFILL_BATCHES,
    owner_wallet: str | None = None,
) -> DataFrame:
    """Validate and price order requests as they arrive, storing each accepted order exactly once."""
    return OrderIntakeStream(open_store(spark, source), target, owner_wallet).catch_up(
        inbox, batches
    )


def stream_order_state(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    inbox: Inbox = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Update each order's state from the event stream, handling arbitrarily late events."""
    return OrderStateStream(open_store(spark, source), target).catch_up(inbox, batches)
