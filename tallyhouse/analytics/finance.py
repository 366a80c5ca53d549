"""Financial reports on open orders, courier earnings and on-chain activity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import total
from tallyhouse.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    format_month,
    utc_date,
    floor_div_micros,
)
from tallyhouse.functions.wallets import WEI_TYPE, courier_share
from tallyhouse.operators import ledger, views
from tallyhouse.plans.frames import skew_join
from tallyhouse.plans.graphs import find_nearest_sources
from tallyhouse.plans.ordered import with_running_sums
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.schemas import PENDING
from tallyhouse.sources.store import Source, open_store

# Aging buckets for open orders, as (label, exclusive upper bound in days).
AGING_BUCKETS = (("0-6", 7), ("7-29", 30), ("30-89", 90))
OLDEST_AGING_BUCKET = "90+"

# Maps each fulfilment stage to the contract calls that start and end it.
STAGES = {
    "payment": (ledger.CREATE, ledger.PAY),
    "pickup": (ledger.PAY, ledger.ADD_COURIER),
    "delivery": (ledger.ADD_COURIER, ledger.PAYOUT),
    "whole": (ledger.CREATE, ledger.PAYOUT),
}


def courier_earnings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each courier's monthly deliveries with earned, pending and cumulative earnings."""
    store = open_store(spark, source)
    is_delivered = views.is_complete()
    is_in_transit = F.col("status") == PENDING
    courier_fee = courier_share(F.col("wei")).cast(WEI_TYPE)
    monthly = (
        views.orders(store)
        .filter(is_delivered | is_in_transit)
        .join(views.escrows(store).dropna(subset="courier_wallet"), "order_id")
        .groupBy(
            F.lower("courier_wallet").alias("courier_wallet"),
            format_month("date_created").alias("month"),
        )
        .agg(
            F.count_if(is_delivered).alias("delivered"),
            total(courier_fee, is_delivered).alias("earned_wei"),
            F.count_if(is_in_transit).alias("under_way"),
            total(courier_fee, is_in_transit).alias("expected_wei"),
        )
    )
    cumulative_window = Window.partitionBy("courier_wallet").orderBy("month")
    return monthly.withColumn(
        "earned_to_date", F.sum("earned_wei").over(cumulative_window)
    )


def open_order_aging(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize undelivered orders and their escrowed funds by fulfilment stage and aging bucket."""
    store = open_store(spark, source)
    stage = (
        F.when(F.col("paid").isNull(), "no_escrow")
        .when(F.col("status") == PENDING, "under_way")
        .when(F.col("paid"), "awaiting_pickup")
        .otherwise("awaiting_payment")
    )
    age = F.datediff(views.latest_order_date(store), "date_created")
    age_bucket = F.coalesce(
        *[F.when(age < end, label) for label, end in AGING_BUCKETS],
        F.lit(OLDEST_AGING_BUCKET)
    )
    return (
        views.orders(store)
        .filter(~views.is_complete())
        .join(views.escrows(store), "order_id", "left")
        .groupBy(stage.alias("stage"), age_bucket.alias("age_band"))
        .agg(
            F.count("*").alias("order_count"),
            F.sum("amount").alias("amount"),
            total(F.col("wei").cast(WEI_TYPE), F.col("paid")).alias("locked_wei"),
            F.min(F.struct("date_created", "order_id"))["order_id"].alias(
                "oldest_order_id"
            ),
        )
    )


def wallet_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Return credits, debits and closing balance per address for each day with transactions."""
    transfers = ledger.get_nonzero_transfers(
        open_store(spark, source)["chain_block"], "sender", "receiver"
    )
    daily = (
        ledger.to_postings(transfers)
        .groupBy("address", utc_date("mined_at").alias("statement_date"))
        .agg(F.sum("credit").alias("credits"), F.sum("debit").alias("debits"))
    )
    # Aggregating by day first bounds each window partition to one row per date, even for the owner's address.
    cumulative_window = Window.partitionBy("address").orderBy("statement_date")
    return daily.withColumn(
        "closing_wei", F.sum(F.col("credits") - F.col("debits")).over(cumulative_window)
    )


def fulfilment_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute on-chain payment, pickup and delivery duration quantiles by contract creation month.

    Quantiles are exact and come from a cumulative histogram of each group's distinct durations.
    """
    kinds = sorted({kind for calls in STAGES.values() for kind in calls})
    contracts = (
        ledger.transactions(
            open_store(spark, source)["chain_block"], "kind", "receiver"
        )
        .filter(F.col("receiver").isNotNull() & F.col("kind").isin(kinds))
        .groupBy("receiver")
        .agg(
            *[
                F.min(F.when(F.col("kind") == kind, F.col("mined_at"))).alias(kind)
                for kind in kinds
            ]
        )
        .dropna(subset=ledger.CREATE)
    )
    stage_durations = [
        F.struct(
            F.lit(name).alias("stage"),
            floor_div_micros(micros_between(start, end), MICROS_PER_SECOND).alias(
                "seconds"
            ),
        )
        for name, (start, end) in STAGES.items()
    ]
    group_cols = ["month", "stage"]
    histogram = materialize(
        contracts.select(
            format_month(utc_date(ledger.CREATE)).alias("month"),
            F.inline(F.array(*stage_durations)),
        )
        .filter(F.col("seconds") >= 0)
        .groupBy(*group_cols, "seconds")
        .count()
    )
    group_sizes = histogram.groupBy(*group_cols).agg(F.sum("count").alias("contracts"))
    cumulative = with_running_sums(
        histogram, group_cols, ["seconds"], reached=F.col("count")
    )

    def quantile(decile: int) -> Column:
        return F.min(
            F.when(
                F.col("reached") * 10 >= F.col("contracts") * decile, F.col("seconds")
            )
        )

    return (
        skew_join(cumulative, group_sizes, group_cols)
        .groupBy(*group_cols, "contracts")
        .agg(
            quantile(5).alias("median_seconds"),
            quantile(9).alias("p90_seconds"),
            quantile(10).alias("max_seconds"),
        )
    )


def fund_tracing(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each wallet back to the nearest initially funded address, with the distance in transfer hops."""
    is_issuance = (F.col("kind") == ledger.ISSUE) & F.col("receiver").isNotNull()
    is_transfer = (
        (F.col("kind") == ledger.TRANSFER)
        & (F.col("wei") > 0)
        & F.concat("sender", "receiver").isNotNull()
    )
    edges = materialize(
        ledger.transactions(
            open_store(spark, source)["chain_block"],
            "kind",
            "sender",
            "receiver",
            "wei",
        )
        .filter(is_issuance | is_transfer)
        .select(
            F.when(is_transfer, F.col("sender")).alias("origin"),
            F.col("receiver").alias("target"),
        )
        .distinct()
    )
    sources = edges.filter(F.col("origin").isNull()).select(
        F.col("target").alias("node")
    )
    addresses = (
        edges.select(F.explode(F.array("origin", "target")).alias("node"))
        .dropna()
        .distinct()
    )
    return addresses.join(
        find_nearest_sources(edges.dropna(), sources), "node", "left"
    ).withColumnRenamed("node", "address")
