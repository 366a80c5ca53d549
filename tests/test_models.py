"""Tests for model quality on holdout data, edge-case handling and data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.models.anomalies import suspicious_actors
from tallyhouse.models.categorization import category_suggestions
from tallyhouse.models.forecasts import (
    category_demand_forecast,
    delivery_time_estimates,
)
from tallyhouse.models.propensity import customer_return_chance, unpaid_order_risk
from tallyhouse.models.recommendations import product_recommendations
from tallyhouse.models.segments import customer_segments
from tallyhouse.sources.store import open_store
from tests.support.shop import COURIER, OWNER, STRANGER, event
from tests.support.tables import assert_same_rows, rows, run_sql

AGED_ORDERS_SQL = "(SELECT *, lower(email) AS customer, max(date_created) OVER () - date_created AS age FROM store_order)"

# Maps each model to its prediction column and the reference SQL for the observed columns preceding it.
GROUND_TRUTH_QUERIES = {
    unpaid_order_risk: (
        "risk",
        f"SELECT id, NOT paid FROM {AGED_ORDERS_SQL} JOIN escrow ON order_id = id WHERE age < 90",
    ),
    customer_return_chance: (
        "chance",
        f"SELECT customer, min(age) < 90 FROM {AGED_ORDERS_SQL} GROUP BY customer HAVING max(age) >= 90",
    ),
    customer_segments: (
        "segment",
        f"SELECT customer, count(*), sum(amount), min(age) FROM {AGED_ORDERS_SQL} GROUP BY 1",
    ),
    category_demand_forecast: (
        "forecast",
        f"""WITH daily AS (
                SELECT category_id, age, sum(quantity)::BIGINT AS units
                FROM (SELECT DISTINCT product_id, category_id FROM productcategory)
                JOIN category c ON c.id = category_id
                JOIN productinorder USING (product_id) JOIN {AGED_ORDERS_SQL} o ON o.id = order_id GROUP BY ALL)
            SELECT category_id, (SELECT max(date_created) FROM store_order) - age::INT, coalesce(units, 0)
            FROM (SELECT DISTINCT category_id, unnest(range(28)) AS age FROM daily WHERE daily.age >= 28 AND units > 0)
            LEFT JOIN daily USING (category_id, age)""",
    ),
    delivery_time_estimates: (
        "predicted_hours",
        """WITH tx AS (
               SELECT *, generate_subscripts(transactions, 1) AS place, unnest(transactions) AS t FROM chain_block),
           pickup AS (
               SELECT lower(t.receiver) AS contract, min(mined_at) AS made,
                      first(lower(t.party) ORDER BY mined_at, block_number, place) AS courier
               FROM tx WHERE t.kind = 'add_courier' AND t.receiver IS NOT NULL GROUP BY contract)
           SELECT contract, courier, (SELECT epoch_us(min(mined_at)) - epoch_us(made) FROM tx
                WHERE t.kind = 'payout' AND lower(t.receiver) = contract AND mined_at >= made) / 3.6e9
           FROM pickup WHERE made > (SELECT max(mined_at) FROM chain_block) - INTERVAL 90 DAY""",
    ),
}


def quality(spark, target) -> dict:
    return {
        (method, metric): value
        for method, metric, value in rows(open_store(spark, target)["quality"])
    }


def test_unpaid_risk_beats_baselines_without_leaking_holdout_payments(
    spark, sample, target
):
    risks_df = unpaid_order_risk(spark, sample, target)
    metrics = quality(spark, target)
    assert (
        metrics["model", "mean_squared_error"]
        < metrics["usual_rate", "mean_squared_error"]
    )
    assert (
        metrics["model", "area_under_roc"] >= metrics["amount_alone", "area_under_roc"]
    )

    store = open_store(spark, sample)
    flipped_df = (
        store["escrow"]
        .join(risks_df, "order_id", "left")
        .withColumn("paid", F.coalesce("unpaid", "paid"))
    )
    rerun_df = unpaid_order_risk(
        spark, store.with_tables(escrow=flipped_df.select(*store["escrow"].columns))
    )
    assert_same_rows(
        rows(rerun_df, "order_id", "risk"), rows(risks_df, "order_id", "risk")
    )


def test_return_chance_beats_baselines_without_leaking_holdout_orders(
    spark, sample, target
):
    predictions_df = customer_return_chance(spark, sample, target)
    metrics = quality(spark, target)
    assert (
        metrics["model", "mean_squared_error"]
        <= 0.85 * metrics["best_constant", "mean_squared_error"]
    )
    assert (
        metrics["model", "area_under_roc"]
        >= metrics["last_order_date", "area_under_roc"] - 0.03
    )
    labels, scores = map(np.array, zip(*rows(predictions_df, "returned", "chance")))
    pairwise_auc = (
        np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1
    ) / 2
    assert metrics["model", "area_under_roc"] == pytest.approx(pairwise_auc)

    rerun_df = customer_return_chance(spark, perturb_recent_orders(spark, sample, 90))
    assert_same_rows(
        rows(rerun_df, "email", "chance"), rows(predictions_df, "email", "chance")
    )


def perturb_recent_orders(spark, export, days):
    """Return the store with recent orders reassigned to an unknown customer and unlinked from their order lines."""
    store = open_store(spark, export)
    orders_df = store["store_order"]
    is_recent = (
        F.datediff(orders_df.agg(F.max("date_created")).scalar(), "date_created") < days
    )
    overrides = {"email": F.lit("stranger"), "id": -F.col("id")}
    perturbed_df = orders_df.withColumns(
        {
            name: F.when(is_recent, expr).otherwise(F.col(name))
            for name, expr in overrides.items()
        }
    )
    return store.with_tables(store_order=perturbed_df)


def test_demand_forecast_beats_recent_mean_without_leaking_holdout_demand(
    spark, sample, target
):
    forecasts_df = category_demand_forecast(spark, sample, target)
    metrics = quality(spark, target)
    assert (
        metrics["model", "mean_absolute_error"]
        < metrics["recent_mean", "mean_absolute_error"]
    )
    rerun_df = category_demand_forecast(spark, perturb_recent_orders(spark, sample, 28))
    assert_same_rows(rows(rerun_df.drop("actual")), rows(forecasts_df.drop("actual")))


def test_delivery_estimates_beat_median_duration_without_leaking_holdout_payouts(
    spark, sample, target
):
    estimates_df = delivery_time_estimates(spark, sample, target)
    metrics = quality(spark, target)
    assert (
        metrics["model", "mean_absolute_error"]
        <= 0.8 * metrics["median_duration", "mean_absolute_error"]
    )

    store = open_store(spark, sample)
    contracts = [contract for (contract,) in rows(estimates_df, "contract")]
    filtered_txs = F.filter(
        "transactions",
        lambda tx: (tx["kind"] != "payout") | ~tx["receiver"].isin(contracts),
    )
    undelivered_store = store.with_tables(
        chain_block=store["chain_block"].withColumn("transactions", filtered_txs)
    )
    rerun_df = delivery_time_estimates(spark, undelivered_store)
    assert_same_rows(
        rows(rerun_df.drop("actual_hours")), rows(estimates_df.drop("actual_hours"))
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_recommendations_return_top_k_unpurchased_products_and_beat_bestsellers(
    request, scattered, target, tables
):
    export = request.getfixturevalue(tables)
    purchases_sql = f"""
        SELECT DISTINCT customer, product_id, age < 56 FROM {AGED_ORDERS_SQL} o JOIN productinorder ON order_id = o.id
        WHERE product_id IN (SELECT id FROM product)"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, product, is_holdout in rows(run_sql(export, purchases_sql)):
        (holdout if is_holdout else train)[customer].add(product)
    for customer, *rec in rows(product_recommendations(scattered, export, target)):
        recommendations[customer].append(rec)

    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    assert set(recommendations) <= set(train)
    hits = baseline_hits = 0
    for customer, purchased in train.items():
        candidates = [product for product in bestsellers if product not in purchased]
        ranks, products, scores = (
            [rec[column] for rec in recommendations[customer]] for column in range(3)
        )
        assert ranks == list(range(1, min(10, len(candidates)) + 1))
        assert len(set(products) & set(candidates)) == len(ranks) and scores == sorted(
            scores, reverse=True
        )
        hits += len(holdout[customer].intersection(products))
        baseline_hits += len(holdout[customer].intersection(candidates[:10]))
    if tables == "sample":
        metrics = quality(scattered, target)
        assert (
            metrics["model", "hits"]
            == hits
            > baseline_hits
            == metrics["most_buyers", "hits"]
        )
        assert (
            metrics["model", "distinct_products"]
            >= 2 * metrics["most_buyers", "distinct_products"]
        )


def test_category_suggestions_beat_majority_class_baseline(spark, sample):
    baseline_sql = "SELECT count(DISTINCT product_id) FROM productcategory GROUP BY category_id ORDER BY 1 DESC LIMIT 1"
    assert (
        category_suggestions(spark, sample).filter("agrees").count()
        >= 3 * rows(run_sql(sample, baseline_sql))[0][0]
    )


def test_category_suggestion_ignores_the_products_own_labels(spark, shop):
    teas = [(product_id, f"tea {product_id}", 1.0) for product_id in range(10, 30)]
    mugs = [(product_id, "mug", 1.0) for product_id in range(30, 40)]
    links = (
        [(tea[0], tea[0], 1) for tea in teas]
        + [(mug[0], mug[0], 3) for mug in mugs]
        + [(1, 1, 4), (2, 2, 99)]
    )
    export = shop(
        product=[(1, "misfiled MUG", 1.0), (2, "", 1.0), *teas, *mugs],
        productcategory=links,
    )
    suggestions = rows(category_suggestions(spark, export).drop("confidence"))
    assert suggestions[:3] == [
        (1, True, 3, False),
        (2, False, 1, False),
        (10, True, 1, True),
    ]
    assert rows(category_suggestions(spark, shop(productcategory=[])))[0] == (
        1,
        False,
        1,
        0.0,
        False,
    )


def test_segments_are_compact_and_stable(spark, sample):
    _, frequency, amount, recency, labels = map(
        np.array, zip(*rows(customer_segments(spark, sample)))
    )
    features = np.column_stack([np.log1p(frequency), np.log1p(amount.clip(0)), recency])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[labels == segment_id].mean(axis=0) for segment_id in range(6)]
    )
    squared_distances = ((features[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.3 * (features**2).sum()


@pytest.mark.parametrize("distinct_points", [1, 6])
def test_up_to_k_distinct_points_get_separate_segments(spark, shop, distinct_points):
    amounts = [1.0] * 200 + [1.0 + 10.0**-power for power in range(1, distinct_points)]
    orders = [
        (i, amount, "CREATED", date(2025, 1, 1), str(i), None)
        for i, amount in enumerate(amounts)
    ]
    assignments = set(
        rows(customer_segments(spark, shop(store_order=orders)), "amount", "segment")
    )
    assert sorted(segment for _, segment in assignments) == list(range(distinct_points))


def test_flags_order_enumeration_but_not_busy_courier_or_single_wrong_order(
    spark, shop
):
    wallets = {order_id: f"0x{order_id:040x}" for order_id in range(1, 61)}
    attempts = [("pay", order_id, wallet) for order_id, wallet in wallets.items()] + [
        ("pay", 2, wallets[1])
    ] * 30
    attempts += [("pickup", order_id, COURIER) for order_id in wallets]
    attempts += [("deliver", order_id, STRANGER) for order_id in range(50, 66)]
    export = shop(
        store_order=[
            (order_id, 5.0, "CREATED", date(2025, 1, 1), "", None)
            for order_id in wallets
        ],
        escrow=[
            (order_id, 5, OWNER, wallet, None, False, False)
            for order_id, wallet in wallets.items()
        ],
        order_event=[
            event(event_id, *attempt, 9) for event_id, attempt in enumerate(attempts)
        ],
    )
    flagged_df = suspicious_actors(spark, export).filter("suspicious")
    assert rows(flagged_df, "wallet", "foreign_orders", "unknown_orders") == [
        (STRANGER, 11, 5)
    ]


def test_flags_enumeration_via_rejected_pickups_but_not_occasional_conflicts(
    spark, shop
):
    other_courier = "0x" + "e" * 40
    attempts = [
        (order_id, COURIER if order_id % 4 else other_courier)
        for order_id in range(1, 201)
    ]
    attempts += [
        (order_id, other_courier if order_id % 4 else COURIER)
        for order_id in range(1, 201, 19)
    ]
    attempts += [(order_id, STRANGER) for order_id in range(1, 201)]
    export = shop(
        store_order=[
            (order_id, 5.0, "CREATED", date(2025, 1, 1), "", None)
            for order_id in range(1, 201)
        ],
        escrow=[
            (order_id, 5, OWNER, OWNER, None, True, False) for order_id in range(1, 201)
        ],
        order_event=[
            event(event_id, "pickup", *attempt)
            for event_id, attempt in enumerate(attempts)
        ],
    )
    assert rows(
        suspicious_actors(spark, export).filter("suspicious"),
        "wallet",
        "refused_pickups",
    ) == [(STRANGER, 200)]


def test_forecast_accounts_for_intermittent_and_historical_demand(spark, shop):
    days = range(428)
    export = shop(
        store_order=[
            (day, 1.0, "CREATED", date(2024, 1, 1) + timedelta(day), "", None)
            for day in days
        ],
        productinorder=[(day, 10, 4, day) for day in days[::5]]
        + [(1000 + day, 10, 3, day) for day in days[:100]],
    )
    forecast = dict(
        rows(
            category_demand_forecast(spark, export)
            .groupBy("category_id")
            .avg("forecast")
        )
    )
    assert forecast[4] == pytest.approx(2, rel=0.05) and 0.1 < forecast[3] < 1
