"""Anomaly detection for wallets that probe other customers' orders."""

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import total
from tallyhouse.operators.lifecycle import PICKUP, Lifecycle
from tallyhouse.plans.scratch import materialize_with_metric
from tallyhouse.sources.store import Source, open_store

# Approximate family-wise error rate: the probability of flagging any wallet that behaves at the baseline rates.
FALSE_POSITIVE_RATE = 0.01

# Maps each probing signal to its denominator: the column counting the orders on which it could have occurred.
_SIGNALS = {
    "foreign_orders": "orders",
    "unknown_orders": "orders",
    "refused_pickups": "pickup_orders",
}


def _log_likelihood_ratio(
    hits: Column, trials: Column, baseline_rate: Column
) -> Column:
    """Return the log-likelihood ratio of a wallet's rate against the baseline, or 0 unless its rate is higher."""

    def log_ratio_term(count: Column, rate: Column) -> Column:
        return F.when(count > 0, count * F.log(count / trials / rate)).otherwise(0.0)

    return F.when(
        hits > trials * baseline_rate,
        log_ratio_term(hits, baseline_rate)
        + log_ratio_term(trials - hits, 1 - baseline_rate),
    ).otherwise(0.0)


def suspicious_actors(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an anomaly score for each well-formed wallet in the event log.

    The probing signals are attempts to pay or confirm other customers' orders, requests for nonexistent
    orders, and rejected pickups. They are counted per distinct order and compared with the rates of all
    other wallets, so retries and busy couriers do not stand out, and an isolated mistake scores far lower
    than a repeated pattern. `suspicious` flags scores above the significance threshold.
    """
    store = open_store(spark, source)
    is_foreign = F.col("known") & (F.col("kind") != PICKUP) & ~F.col("by_customer")
    pickup_refused = F.when(
        F.col("known") & (F.col("kind") == PICKUP), F.col("message").isNotNull()
    )
    per_order = (
        Lifecycle(store, store["order_event"])
        .verdicts.filter("well_formed")
        .groupBy("wallet", "order_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count("message").alias("refused"),
            F.bool_or(is_foreign).alias("is_foreign"),
            F.bool_or(~F.col("known") & F.col("order_id").isNotNull()).alias(
                "is_unknown"
            ),
            F.bool_and(pickup_refused).alias("pickup_refused"),
        )
    )
    count_columns = sorted({*_SIGNALS, *_SIGNALS.values()})
    wallets, (wallet_count, *totals) = materialize_with_metric(
        per_order.groupBy("wallet").agg(
            F.sum("attempts").alias("attempts"),
            F.sum("refused").alias("refused"),
            F.count("order_id").alias("orders"),
            F.count_if("is_foreign").alias("foreign_orders"),
            F.count_if("is_unknown").alias("unknown_orders"),
            F.count("pickup_refused").alias("pickup_orders"),
            F.count_if("pickup_refused").alias("refused_pickups"),
        ),
        F.array(F.count("*"), *map(total, count_columns)),
    )
    other_totals = {
        name: overall - F.col(name) for name, overall in zip(count_columns, totals)
    }
    score = sum(
        _log_likelihood_ratio(
            F.col(signal),
            F.col(trials),
            (other_totals[signal] + 1) / (other_totals[trials] + 2),
        )
        for signal, trials in _SIGNALS.items()
    )
    threshold = log(max(wallet_count, 1) / FALSE_POSITIVE_RATE)
    return wallets.withColumns({"score": score, "suspicious": score > threshold})
