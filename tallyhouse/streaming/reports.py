"""Streaming jobs that incrementally update the owner's product and category sales reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import total
from tallyhouse.operators import reports, views
from tallyhouse.plans.frames import skew_join, anti_join, union_all
from tallyhouse.plans.key_ranges import build_key_range_filter, cluster_by_key
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.releases import Release, Target
from tallyhouse.sources.store import Source, Store, open_store
from tallyhouse.streaming.base import BACKFILL_BATCHES, Inbox, StreamJob
from tallyhouse.streaming.orders import OrderStateStream


def _join_with_range_pruning(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a `cluster_by_key` table pruned to the matching key ranges. `df` should be cheap to read twice."""
    return skew_join(
        df, lookup_df.filter(build_key_range_filter(df, join_key)), join_key, how
    )


class ProductReportStream(StreamJob):
    """Aggregates incoming order lines into the product report, upserting only the affected products.

    The report itself is the state, keyed by the lowest product id for each name. Joins run on the materialized
    batch, so Spark has size statistics and can split skewed partitions.
    """

    log = "productinorder"
    arrives_by = "id"
    tables = {
        "product_report": "name_id bigint, name string, sold bigint, waiting bigint"
    }

    def prepare(self, release: Release) -> None:
        products = views.products(self.store).drop("price")
        names = skew_join(
            products,
            products.groupBy("name").agg(F.min("product_id").alias("name_id")),
            "name",
        )
        release.replace("product_names", cluster_by_key(names, "product_id"))
        release.replace(
            "order_statuses",
            cluster_by_key(
                views.orders(self.store).select("order_id", "status"), "order_id"
            ),
        )

    def apply(self, batch: DataFrame, release: Release) -> None:
        previous = release.previous
        units = materialize(
            reports.sum_units_by_product(
                _join_with_range_pruning(batch, previous["order_statuses"], "order_id")
            )
        )
        deltas = materialize(
            _join_with_range_pruning(
                units, previous["product_names"], "product_id"
            ).drop("product_id")
        )
        previous_totals = (
            previous["product_report"]
            .filter(build_key_range_filter(deltas, "name_id"))
            .join(deltas, "name_id", "left_semi")
        )
        agg_exprs = [F.sum(name).alias(name) for name in ("sold", "waiting")]
        updated_totals = (
            previous_totals.unionByName(deltas)
            .groupBy("name_id", "name")
            .agg(*agg_exprs)
        )
        release.upsert(
            "product_report",
            updated_totals.sortWithinPartitions("name_id"),
            ["name_id"],
        )

    def result(self, published: Store) -> DataFrame:
        return reports.filter_products_with_demand(published["product_report"]).drop(
            "name_id"
        )


def _update_ranking(previous_totals: DataFrame, deltas: DataFrame) -> DataFrame:
    agg_exprs = [total(name).alias(name) for name in ("delivered", "newly_delivered")]
    ranked = reports.rank_categories(
        union_all([previous_totals, deltas]).groupBy("name").agg(*agg_exprs)
    )
    return ranked.select("name", "position", "delivered", "newly_delivered")


class CategoryRankingStream(OrderStateStream):
    """Republishes the category ranking as delivery events complete orders.

    Additional events can move an order's delivery earlier but never undo it, so each order is counted once.
    """

    def prepare(self, release: Release) -> None:
        super().prepare(release)
        lines = (
            views.order_lines(self.store)
            .filter(~views.is_complete())
            .select("order_id", "product_id", "quantity")
        )
        release.replace("undelivered_lines", cluster_by_key(lines, "order_id"))
        release.replace(
            "category_links",
            cluster_by_key(views.category_links(self.store), "product_id"),
        )
        categories = self.store["category"].select(
            "name", F.lit(0).alias("newly_delivered")
        )
        release.replace(
            "category_ranking",
            _update_ranking(categories, reports.sum_delivered_by_category(self.store)),
        )

    def apply_states(self, states: DataFrame, release: Release) -> None:
        previous = release.previous
        states = materialize(states)
        super().apply_states(states, release)
        delivered = states.dropna(subset="deliver_event_id")
        range_filter = build_key_range_filter(delivered, "order_id")
        previously_delivered = (
            previous["order_states"]
            .filter(range_filter)
            .dropna(subset="deliver_event_id")
        )
        newly_delivered = anti_join(delivered, previously_delivered, "order_id")
        lines = skew_join(
            previous["undelivered_lines"].filter(range_filter),
            newly_delivered,
            "order_id",
        )
        units = materialize(
            lines.groupBy("product_id").agg(total("quantity").alias("delivered"))
        )
        deltas = _join_with_range_pruning(
            units, previous["category_links"], "product_id"
        )
        deltas = deltas.withColumn("newly_delivered", F.col("delivered"))
        release.replace(
            "category_ranking", _update_ranking(previous["category_ranking"], deltas)
        )

    def result(self, published: Store) -> DataFrame:
        return published["category_ranking"]


def stream_product_statistics(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    inbox: Inbox = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Update the sold and waiting unit totals per product as order lines arrive."""
    return ProductReportStream(open_store(spark, source), target).catch_up(
        inbox, batches
    )


def stream_category_statistics(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    inbox: Inbox = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Update the category ranking as deliveries are confirmed in the event stream."""
    return CategoryRankingStream(open_store(spark, source), target).catch_up(
        inbox, batches
    )
