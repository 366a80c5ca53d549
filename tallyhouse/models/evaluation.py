"""Evaluate predictions against baselines and publish them with their metrics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.ordered import with_running_sums
from tallyhouse.sources.releases import Release, Target


def _unpivot_predictions(
    df: DataFrame, label_col: str, methods: Mapping[str, Column]
) -> DataFrame:
    """Unpivot to (actual, method, guess) per input row and method, dropping rows with a missing label."""
    predictions = [
        prediction.cast("double").alias(name) for name, prediction in methods.items()
    ]
    labeled = df.select(
        F.col(label_col).cast("double").alias("actual"), *predictions
    ).dropna(subset="actual")
    return labeled.unpivot("actual", list(methods), "method", "guess")


def aggregate_metric(df: DataFrame, metric: str, agg_expr: Column) -> DataFrame:
    """Evaluate an aggregate expression per `method` and return (method, metric, value)."""
    return df.groupBy("method").agg(
        F.lit(metric).alias("metric"), agg_expr.cast("double").alias("value")
    )


def mean_absolute_error(
    df: DataFrame, label_col: str, methods: Mapping[str, Column]
) -> DataFrame:
    """Compute each method's mean absolute error as (method, metric, value)."""
    error = F.abs(F.col("guess") - F.col("actual"))
    return aggregate_metric(
        _unpivot_predictions(df, label_col, methods),
        "mean_absolute_error",
        F.avg(error),
    )


def bias(df: DataFrame, label_col: str, methods: Mapping[str, Column]) -> DataFrame:
    """Compute each method's mean signed error as (method, metric, value). Positive values mean overprediction."""
    return aggregate_metric(
        _unpivot_predictions(df, label_col, methods),
        "bias",
        F.avg(F.col("guess") - F.col("actual")),
    )


def mean_squared_error(
    df: DataFrame, label_col: str, methods: Mapping[str, Column]
) -> DataFrame:
    """Compute each method's mean squared error as (method, metric, value)."""
    error = (F.col("guess") - F.col("actual")) ** 2
    return aggregate_metric(
        _unpivot_predictions(df, label_col, methods), "mean_squared_error", F.avg(error)
    )


def area_under_roc(
    df: DataFrame, label_col: str, methods: Mapping[str, Column]
) -> DataFrame:
    """Compute each method's exact ROC AUC as (method, metric, value), giving ties half credit."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    counts_by_score = (
        _unpivot_predictions(df, label_col, methods)
        .groupBy("method", "guess")
        .agg(
            F.sum("actual").alias("positives"),
            F.sum(1 - F.col("actual")).alias("negatives"),
        )
    )
    cumulative_counts = with_running_sums(
        counts_by_score, ["method"], ["guess"], negatives_so_far=negatives
    )
    u_statistic = F.sum(positives * (F.col("negatives_so_far") - negatives / 2))
    return aggregate_metric(
        cumulative_counts,
        "area_under_roc",
        F.try_divide(u_statistic, F.sum(positives) * F.sum(negatives)),
    )


def publish(predictions: DataFrame, quality: DataFrame, target: Target) -> DataFrame:
    """Publish the predictions with their quality report, and read them back."""
    release = Release(predictions.sparkSession, target).replace(
        "predictions", predictions
    )
    return release.replace("quality", quality, "json").publish()["predictions"]
