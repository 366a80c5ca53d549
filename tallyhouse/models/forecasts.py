"""Demand and delivery time forecasts."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import total
from tallyhouse.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, micros_between
from tallyhouse.models import evaluation
from tallyhouse.operators import ledger, views
from tallyhouse.plans.frames import skew_join
from tallyhouse.plans.scratch import materialize, materialize_with_metric
from tallyhouse.sources.releases import Target
from tallyhouse.sources.store import Source, open_store

# Cap daily demand at this multiple of the category's median on days with sales, so bulk orders do not inflate forecasts.
BULK_FACTOR = 4

# Each courier's history is smoothed with this many pseudo-observations of the global mean duration.
PRIOR_DELIVERIES = 1.0

# The fallback duration when there is no delivery history, and the lower bound for training durations.
DEFAULT_HOURS = 48.0
MIN_HOURS = 1 / 60


def _fit_order_volume(orders: DataFrame, half_life_days: float) -> tuple[Column, float]:
    """Fit daily order volume as day-of-week seasonality times a linear trend.

    Return the expected order count as an expression over `day`, and the total weight of the training days.
    Day 0 is the first forecast day. Only one count per calendar day is collected to the driver.
    """
    counts_by_day = dict(
        orders.filter(F.col("day") < 0).groupBy("day").count().collect()
    )
    days = np.arange(min([*counts_by_day, -7]), 0)
    counts = np.array([counts_by_day.get(day, 0) for day in days])
    weights = 0.5 ** (-days / half_life_days)
    for _ in range(
        2
    ):  # Refit after clipping spikes, such as promotion days, to a bound from the first fit.
        seasonality = (np.bincount(days % 7, weights * counts) + 1e-9) / np.bincount(
            days % 7, weights
        )
        slope, level = np.polyfit(
            days, counts / seasonality[days % 7], 1, w=np.sqrt(weights)
        ).tolist()
        floor = max(level / 4, 0.01)
        expected = seasonality[days % 7] * np.maximum(level + slope * days, floor)
        counts = np.minimum(counts, 1.5 * expected + 3 * np.sqrt(expected))
    trend = F.greatest(level + slope * F.col("day"), F.lit(floor))
    return F.lit(seasonality.tolist())[F.pmod("day", F.lit(7))] * trend, float(
        weights.sum()
    )


def category_demand_forecast(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    held_out_days: int = 28,
    half_life_days: float = 91.0,
) -> DataFrame:
    """Forecast each category's daily ordered units over the holdout period, training on all earlier days.

    A forecast is the store's expected order volume on that day times the category's mean demand per order.
    Training weights decay exponentially with a half-life of `half_life_days`. `quality` reports error and bias.
    """
    store = open_store(spark, source)
    holdout_start = F.date_sub(views.latest_order_date(store), held_out_days - 1)
    day_offset = F.datediff("date_created", holdout_start).alias("day")
    day = F.col("day")
    units = F.col("units")
    expected_orders, total_weight = _fit_order_volume(
        store["store_order"].select(day_offset), half_life_days
    )

    links = views.category_links(store).select("product_id", "category_id").distinct()
    per_product = (
        views.order_lines(store)
        .groupBy("product_id", day_offset)
        .agg(total("quantity").alias("units"))
    )
    daily = (
        skew_join(per_product, links, "product_id")
        .groupBy("category_id", "day")
        .agg(F.sum(units).alias("units"))
    )
    observation = F.struct(
        (units / expected_orders).alias("rate"),
        (0.5 ** (-day / half_life_days) / total_weight).alias("weight"),
    )
    # Both collections hold at most one value per calendar day.
    categories = daily.groupBy("category_id").agg(
        F.sort_array(
            F.collect_list(F.when((day < 0) & (units > 0), observation))
        ).alias("sales"),
        F.map_from_entries(
            F.collect_list(F.when(day >= 0, F.struct(day, units)))
        ).alias("actuals"),
        (total(units, day.between(-held_out_days, -1)) / held_out_days).alias(
            "recent_mean"
        ),
    )
    median_low, median_high = (
        F.col("sales")[((F.size("sales") - shift) / 2).cast("int")]["rate"]
        for shift in (1, 0)
    )
    mean_rate = F.aggregate(
        "sales",
        F.lit(0.0),
        lambda acc, x: acc + x["weight"] * F.least(x["rate"], "cap"),
    )
    forecasts = materialize(
        categories.filter(F.size("sales") > 0)
        .withColumn("cap", BULK_FACTOR * (median_low + median_high) / 2)
        .withColumn("rate", mean_rate)
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(held_out_days - 1))))
        .select(
            "category_id",
            F.date_add(holdout_start, day).alias("order_date"),
            F.coalesce(F.try_element_at("actuals", day), F.lit(0)).alias("actual"),
            (F.col("rate") * expected_orders).alias("forecast"),
            "recent_mean",
        )
    )
    methods = {"model": F.col("forecast"), "recent_mean": F.col("recent_mean")}
    error = evaluation.mean_absolute_error(forecasts, "actual", methods)
    quality = error.union(evaluation.bias(forecasts, "actual", methods))
    return evaluation.publish(forecasts.drop("recent_mean"), quality, target)


def _extract_deliveries(blocks: DataFrame) -> DataFrame:
    """Return (contract, courier, picked_up_at, delivered_at) for each contract with a pickup."""
    calls = ledger.transactions(blocks, "kind", "receiver", "party").dropna(
        subset="receiver"
    )
    calls = calls.withColumnRenamed("receiver", "contract")
    first_call = F.min(F.struct("mined_at", "block_number", "tx_index", "party"))
    pickups = (
        calls.filter(F.col("kind") == ledger.ADD_COURIER)
        .groupBy("contract")
        .agg(
            first_call["party"].alias("courier"),
            first_call["mined_at"].alias("picked_up_at"),
        )
    )
    # Joining the pickups back to the calls keeps contracts without a payout, with the skewed side on the left.
    payout_time = F.when(
        (F.col("kind") == ledger.PAYOUT) & (F.col("mined_at") >= F.col("picked_up_at")),
        F.col("mined_at"),
    )
    delivery_calls = calls.filter(
        F.col("kind").isin(ledger.ADD_COURIER, ledger.PAYOUT)
    ).select("contract", "kind", "mined_at")
    return (
        skew_join(delivery_calls, pickups, "contract")
        .groupBy(*pickups.columns)
        .agg(F.min(payout_time).alias("delivered_at"))
    )


def delivery_time_estimates(
    spark: SparkSession, source: Source, target: Target = None, held_out_days: int = 90
) -> DataFrame:
    """Predict each holdout delivery's duration in hours at pickup, from its courier's earlier deliveries.

    Durations are averaged on a log scale. Estimates for couriers with few deliveries shrink toward the global mean.
    """
    blocks = open_store(spark, source)["chain_block"]
    latest_micros = blocks.agg(F.max(F.unix_micros("mined_at"))).first()[0] or 0
    cutoff = F.timestamp_micros(F.lit(latest_micros - held_out_days * MICROS_PER_DAY))

    hours = F.col("actual_hours")
    training_hours = F.when(
        F.col("delivered_at") <= cutoff, F.greatest(hours, F.lit(MIN_HOURS))
    )
    geometric_mean = F.coalesce(
        F.exp(F.avg(F.log(training_hours))), F.lit(DEFAULT_HOURS)
    )
    deliveries, (global_mean_hours, median_hours) = materialize_with_metric(
        _extract_deliveries(blocks).withColumn(
            "actual_hours",
            micros_between("picked_up_at", "delivered_at") / MICROS_PER_HOUR,
        ),
        F.array(geometric_mean, F.percentile_approx(training_hours, 0.5)),
    )
    duration_factor = F.exp(
        total(F.log(training_hours / global_mean_hours))
        / (F.count(training_hours) + PRIOR_DELIVERIES)
    )
    couriers = deliveries.groupBy("courier").agg(duration_factor.alias("pace"))
    estimates = skew_join(
        deliveries.filter(F.col("picked_up_at") > cutoff), couriers, "courier", "left"
    ).select(
        "contract",
        "courier",
        hours,
        (F.coalesce("pace", F.lit(1.0)) * global_mean_hours).alias("predicted_hours"),
    )
    methods = {
        "model": F.col("predicted_hours"),
        "median_duration": F.lit(median_hours),
    }
    return evaluation.publish(
        estimates,
        evaluation.mean_absolute_error(estimates, "actual_hours", methods),
        target,
    )
