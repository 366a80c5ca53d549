"""Streaming job that raises alerts for payments with no courier pickup by the deadline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    floor_div_micros,
)
from tallyhouse.operators.lifecycle import PAY, PICKUP
from tallyhouse.plans.frames import union_all
from tallyhouse.plans.ordered import with_previous_non_null
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.releases import Release, Target
from tallyhouse.sources.store import Source, Store, open_store
from tallyhouse.streaming.base import BACKFILL_BATCHES, Inbox, BoundedLatenessStreamJob

PICKUP_DEADLINE = 48 * MICROS_PER_HOUR

PICKED_UP = "picked_up"
OVERDUE = "overdue"
WAITING = "waiting"


def _with_next_pickup(events: DataFrame) -> DataFrame:
    """Add `pickup`, the order's first pickup at or after each event, by forward-filling in reverse time order."""
    is_pickup = F.col("kind") == PICKUP
    sort_keys = {
        "ago": F.bitwise_not(F.unix_micros("ts")),
        "pickups_first": ~is_pickup,
        "higher_ids_first": F.bitwise_not("event_id"),
    }
    pickup = F.when(is_pickup, F.struct("event_id", "ts"))
    return with_previous_non_null(
        events.withColumns(sort_keys), ["order_id"], list(sort_keys), pickup=pickup
    ).drop(*sort_keys)


class PickupAlertStream(BoundedLatenessStreamJob):
    """Matches each payment attempt to the next pickup attempt, and alerts once if none occurs by the deadline.

    A stream-stream join would pair every payment of a high-volume order with every one of its pickups.
    Instead, unresolved payments and recent pickups are kept as state across batches and matched in
    event-time order. An alert is retracted if a late-arriving pickup turns out to have met the deadline.
    """

    log = "order_event"
    tables = {
        "payments": "event_id bigint, order_id bigint, pickup_event_id bigint, wait_seconds bigint, outcome string",
        "alerts": "event_id bigint, order_id bigint, ts timestamp",
        "open_events": "event_id bigint, order_id bigint, ts timestamp, kind string, last_outcome string",
    }

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.drop("actor", "balance").filter(
            (F.col("order_id") > 0) & self.is_timely()
        )

    def advance(
        self,
        batch: DataFrame,
        release: Release,
        max_event_time: Column,
        watermark: Column,
    ) -> None:
        new_events = batch.filter(F.col("kind").isin(PAY, PICKUP)).drop("logged_at")
        wait_micros = micros_between("ts", "pickup.ts")
        outcome = (
            F.when(F.col("pickup").isNotNull(), PICKED_UP)
            .when(micros_between("ts", max_event_time) > PICKUP_DEADLINE, OVERDUE)
            .otherwise(WAITING)
        )
        events = materialize(
            _with_next_pickup(union_all([release.previous["open_events"], new_events]))
            .withColumn(
                "pickup", F.when(wait_micros <= PICKUP_DEADLINE, F.col("pickup"))
            )
            .withColumn("outcome", outcome)
        )

        payments = events.filter(F.col("kind") == PAY)
        pickup_id = F.col("pickup.event_id")
        wait_seconds = floor_div_micros(wait_micros, MICROS_PER_SECOND)
        outcomes = payments.select(
            "event_id",
            "order_id",
            pickup_id.alias("pickup_event_id"),
            wait_seconds.alias("wait_seconds"),
            "outcome",
        )
        release.upsert("payments", outcomes, ["event_id"])

        is_overdue = F.col("outcome") == OVERDUE
        was_overdue = F.col("last_outcome").eqNullSafe(OVERDUE)
        new_alerts = payments.filter(is_overdue & ~was_overdue).select(
            "event_id", "order_id", "ts"
        )
        release.upsert(
            "alerts",
            new_alerts,
            ["event_id"],
            removed=payments.filter(was_overdue & ~is_overdue),
        )

        # A payment's outcome is final once the watermark passes its pickup time or its deadline.
        deadline = F.timestamp_micros(F.unix_micros("ts") + PICKUP_DEADLINE)
        expires_at = F.when(
            F.col("kind") == PAY, F.coalesce("pickup.ts", deadline)
        ).otherwise(F.col("ts"))
        open_events = events.filter(expires_at >= watermark).withColumn(
            "last_outcome", F.col("outcome")
        )
        release.replace(
            "open_events",
            open_events.select("event_id", "order_id", "ts", "kind", "last_outcome"),
        )

    def result(self, published: Store) -> DataFrame:
        return published["payments"]


def stream_pickup_alerts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    inbox: Inbox = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Match payment attempts to pickup attempts, and flag payments with no pickup within 48 hours."""
    return PickupAlertStream(open_store(spark, source), target).catch_up(inbox, batches)
