"""Streaming jobs over the request log: hourly traffic metrics and sessionization."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import total
from tallyhouse.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
    utc_hour,
    floor_div_micros,
)
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.releases import Release, Target
from tallyhouse.sources.requests import ORDER, SEARCH
from tallyhouse.sources.store import Source, Store, open_store
from tallyhouse.streaming.base import BACKFILL_BATCHES, Inbox, BoundedLatenessStreamJob

# Inactivity timeout: a longer gap between a caller's consecutive requests ends the session.
SESSION_GAP = 30 * MICROS_PER_MINUTE

_SESSION_SCHEMA = "email string, started_at timestamp, ended_at timestamp, requests bigint, searches bigint, order_requests bigint"


class RequestRateStream(BoundedLatenessStreamJob):
    """Counts requests and distinct callers per route and hour, writing late requests to a separate table.

    Per-caller state is retained only for hours that can still receive requests.
    """

    log = "api_request"
    tables = {
        "hourly_traffic": "hour_start timestamp, route string, requests bigint, callers bigint, anonymous bigint",
        "late_requests": "request_id bigint, ts timestamp, logged_at timestamp, route string, email string",
        "recent_callers": "hour_start timestamp, route string, caller string, requests bigint",
    }

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.drop("body")

    def advance(
        self, batch: DataFrame, release: Release, latest_ts: Column, watermark: Column
    ) -> None:
        on_time_requests = batch.filter(self.is_timely()).select(
            utc_hour("ts").alias("hour_start"),
            "route",
            F.lower("email").alias("caller"),
            F.lit(1).alias("requests"),
        )
        caller_counts = (
            on_time_requests.unionByName(release.previous["recent_callers"])
            .groupBy("hour_start", "route", "caller")
            .agg(F.sum("requests").alias("requests"))
        )
        hourly_traffic = caller_counts.groupBy("hour_start", "route").agg(
            F.sum("requests").alias("requests"),
            F.count("caller").alias("callers"),
            total("requests", F.col("caller").isNull()).alias("anonymous"),
        )
        release.upsert("hourly_traffic", hourly_traffic, ["hour_start", "route"])
        release.replace(
            "recent_callers",
            caller_counts.filter(F.col("hour_start") >= utc_hour(watermark)),
        )
        release.append("late_requests", batch.filter(~self.is_timely()))

    def result(self, published: Store) -> DataFrame:
        return published["hourly_traffic"]


class SessionStream(BoundedLatenessStreamJob):
    """Sessionizes requests by caller. Finished sessions are appended; the result also includes open sessions.

    Requests in the same `SESSION_GAP`-wide time bucket always share a session. They are pre-aggregated,
    so even a hot key such as a crawler contributes only one row per bucket to the session window.
    """

    log = "api_request"
    tables = {"finished_sessions": _SESSION_SCHEMA, "open_sessions": _SESSION_SCHEMA}

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.drop("body").filter(F.col("email").isNotNull() & self.is_timely())

    def advance(
        self, batch: DataFrame, release: Release, latest_ts: Column, watermark: Column
    ) -> None:
        open_sessions = release.previous["open_sessions"]
        buckets = batch.groupBy(
            F.lower("email").alias("email"),
            floor_div_micros(F.unix_micros("ts"), SESSION_GAP),
        ).agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.count("*").alias("requests"),
            F.count_if(F.col("route") == SEARCH).alias("searches"),
            F.count_if(F.col("route") == ORDER).alias("order_requests"),
        )
        gap_secs = (micros_between("started_at", "ended_at") + SESSION_GAP).cast(
            "decimal(19,0)"
        ) / MICROS_PER_SECOND
        sessions = materialize(
            buckets.select(*open_sessions.columns)
            .union(open_sessions)
            .groupBy(
                "email", F.session_window("started_at", F.make_interval(secs=gap_secs))
            )
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                *[
                    F.sum(metric).alias(metric)
                    for metric in ("requests", "searches", "order_requests")
                ],
            )
            .select(*open_sessions.columns)
        )
        is_finished = micros_between("ended_at", watermark) > SESSION_GAP
        release.append("finished_sessions", sessions.filter(is_finished))
        release.replace("open_sessions", sessions.filter(~is_finished))

    def result(self, published: Store) -> DataFrame:
        return published["finished_sessions"].unionByName(published["open_sessions"])


def stream_request_rates(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    inbox: Inbox = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Aggregate hourly traffic per route, writing requests logged more than an hour late to a separate table."""
    return RequestRateStream(open_store(spark, source), target).catch_up(inbox, batches)


def stream_customer_sessions(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    inbox: Inbox = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Sessionize the request stream by caller and count the searches and order requests in each session."""
    return SessionStream(open_store(spark, source), target).catch_up(inbox, batches)
