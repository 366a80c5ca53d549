"""Logistic regression propensity models for unpaid orders and returning customers."""

from collections.abc import Sequence
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models import evaluation
from tallyhouse.operators import views
from tallyhouse.plans.frames import skew_join
from tallyhouse.plans.scratch import materialize, materialize_with_metric
from tallyhouse.sources.releases import Target
from tallyhouse.sources.store import Source, open_store

REGULARIZATION = 0.002

# Orders newer than this may still be awaiting payment, so they are excluded from the quality report.
DAYS_TO_PAY = 7

# Pseudo-counts added to both the observed and expected counts to smooth each customer's payment history.
PRIOR_UNPAID, PRIOR_PAID = 1.0, 6.0


def _fit_log_odds(
    training: DataFrame, label_col: str, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression and return its log-odds as an expression over the same features."""
    examples, (positives, negatives) = materialize_with_metric(
        training.select(
            F.col(label_col).cast("double").alias("label"),
            F.array(*features).alias("values"),
        ),
        F.array(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)),
    )
    if not (positives and negatives):
        return F.lit(log((positives + 1) / (negatives + 1)))
    regression = LogisticRegression(regParam=REGULARIZATION, tol=1e-4)
    model = regression.fit(examples.withColumn("features", array_to_vector("values")))
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def unpaid_order_risk(
    spark: SparkSession, source: Source, target: Target = None, held_out_days: int = 90
) -> DataFrame:
    """Predict the probability that each holdout order stays unpaid, using data available when it is placed.

    A base model fitted on older orders estimates risk from the order amount. Each customer's odds are then
    scaled by their observed number of unpaid training orders relative to the number that model expects.
    """
    store = open_store(spark, source)
    orders, baseline_rate = materialize_with_metric(
        views.orders(store)
        .join(views.escrows(store), "order_id")
        .withColumn("age", F.datediff(views.latest_order_date(store), "date_created"))
        .select(
            "order_id", "customer", "amount", "age", (~F.col("paid")).alias("unpaid")
        ),
        F.avg(F.when(F.col("age") >= held_out_days, F.col("unpaid").cast("int"))),
    )
    training = orders.filter(F.col("age") >= held_out_days)
    base_log_odds = _fit_log_odds(
        training, "unpaid", [F.signum("amount") * F.log1p(F.abs("amount"))]
    )

    count = F.count("*")
    observed = F.count_if("unpaid")
    expected = F.sum(_sigmoid(base_log_odds))
    unpaid_ratio = (observed + PRIOR_UNPAID) / (expected + PRIOR_UNPAID)
    paid_ratio = (count - observed + PRIOR_PAID) / (count - expected + PRIOR_PAID)
    customer_effects = training.groupBy("customer").agg(
        F.log(unpaid_ratio / paid_ratio).alias("habit")
    )
    holdout = skew_join(
        orders.filter(F.col("age") < held_out_days),
        customer_effects,
        "customer",
        "left",
    ).fillna(0.0, "habit")
    scored = materialize(
        holdout.withColumn("risk", _sigmoid(base_log_odds + F.col("habit")))
    )

    eval_df = scored.filter(F.col("age") >= DAYS_TO_PAY)
    model = {"model": F.col("risk")}
    quality = evaluation.mean_squared_error(
        eval_df, "unpaid", model | {"usual_rate": F.lit(baseline_rate)}
    ).union(
        evaluation.area_under_roc(
            eval_df, "unpaid", model | {"amount_alone": F.col("amount")}
        )
    )
    return evaluation.publish(
        scored.select("order_id", "unpaid", "risk"), quality, target
    )


def _build_customer_features(
    orders: DataFrame, cutoff: Column, horizon_days: int
) -> DataFrame:
    """Build customer features as of the cutoff date, with a `returned` label for ordering again within the horizon."""
    age = F.datediff(cutoff, "date_created")
    past_order_age = F.when(age >= 0, age)
    return (
        orders.groupBy("customer")
        .agg(
            F.count(past_order_age).alias("orders"),
            F.count_if(past_order_age < horizon_days).alias("recent_orders"),
            F.min(past_order_age).alias("recency"),
            F.max(past_order_age).alias("tenure"),
            F.bool_or(age.between(-horizon_days, -1)).alias("returned"),
        )
        .filter(F.col("orders") > 0)
    )


def customer_return_chance(
    spark: SparkSession, source: Source, target: Target = None, horizon_days: int = 90
) -> DataFrame:
    """Predict which customers order again within the horizon, as of one horizon before the latest order.

    The training cutoff is one more horizon earlier, so the prediction window never leaks into training.
    """
    store = open_store(spark, source)
    orders = views.orders(store)
    cutoff = F.date_sub(views.latest_order_date(store), horizon_days)
    # Expected number of orders since the customer's last order, at their historical order rate.
    missed_orders = (
        F.col("recency")
        * F.col("orders")
        / (F.col("tenure") - F.col("recency") + horizon_days)
    )
    features = [
        F.col("recency") / horizon_days,
        F.log1p(missed_orders),
        F.log("orders"),
        F.log1p("recent_orders"),
    ]
    log_odds = _fit_log_odds(
        _build_customer_features(
            orders, F.date_sub(cutoff, horizon_days), horizon_days
        ),
        "returned",
        features,
    )

    scored, return_rate = materialize_with_metric(
        _build_customer_features(orders, cutoff, horizon_days).withColumn(
            "chance", _sigmoid(log_odds)
        ),
        F.avg(F.col("returned").cast("int")),
    )
    model = {"model": F.col("chance")}
    quality = evaluation.mean_squared_error(
        scored, "returned", model | {"best_constant": F.lit(return_rate)}
    ).union(
        evaluation.area_under_roc(
            scored, "returned", model | {"last_order_date": -F.col("recency")}
        )
    )
    return evaluation.publish(
        scored.select(F.col("customer").alias("email"), "returned", "chance"),
        quality,
        target,
    )
