"""Replay all of the store's logs in global timestamp order.

There are only two dependencies between the logs: a product cannot be ordered before it is uploaded, and
an event cannot apply to an order before it is placed. Each log can therefore be applied in bulk, with new
products and orders carrying their creation time. Ties are ordered uploads first, then requests, then events.
Orders are not checked against the user directory, because a login stays valid after its account is closed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import MICROS_PER_DAY
from tallyhouse.operators import order_intake as intake
from tallyhouse.operators import reports, users
from tallyhouse.operators.catalog_load import CatalogLoad
from tallyhouse.operators.lifecycle import Lifecycle
from tallyhouse.operators.verdicts import filter_rejected
from tallyhouse.plans.frames import anti_join, run_concurrently, union_all
from tallyhouse.plans.scratch import materialize, new_scratch_path, scratch_scope
from tallyhouse.session import temporary_defaults
from tallyhouse.sources.catalog_files import catalog_feed
from tallyhouse.sources.releases import Release, Target
from tallyhouse.sources.schemas import STATE_TABLES
from tallyhouse.sources.store import Source, Store, open_published, open_store

# The event-time column and the unique ID column of each log.
LOG_TIMESTAMP_COLUMNS = {
    "catalog_upload": "uploaded_at",
    "api_request": "ts",
    "order_event": "ts",
}
LOG_ID_COLUMNS = {
    "catalog_upload": "upload_id",
    "api_request": "request_id",
    "order_event": "event_id",
}

# A replay retains every release, and much of the data is hex addresses, which Snappy cannot compress.
PARQUET_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def _to_journal_entries(
    verdicts: DataFrame, action: Column, id_col: str, ts_col: str = "ts"
) -> DataFrame:
    entity_cols = [
        column for column in ("order_id", "user_id") if column in verdicts.columns
    ]
    return verdicts.select(
        action.alias("action"),
        F.col(id_col).alias("entry_id"),
        F.col(ts_col).alias("ts"),
        "message",
        *entity_cols
    )


def _upsert_escrows(
    existing: DataFrame, new: DataFrame, last_order_id: int
) -> DataFrame:
    """Upsert new escrows, flagged `just_opened`. Only rows with `order_id` above `last_order_id` can be replaced."""
    is_replaceable = F.coalesce(F.col("order_id") > last_order_id, F.lit(False))
    retained = existing.filter(~is_replaceable).unionByName(
        existing.filter(is_replaceable).join(new, "order_id", "left_anti")
    )
    return retained.withColumn("just_opened", F.lit(False)).unionByName(
        new.withColumn("just_opened", F.lit(True))
    )


class _PeriodReplay:
    """Replays one period into a release. Each step returns its journal entries and updates `store` as needed."""

    def __init__(self, store: Store, target: Target, owner_wallet: str | None):
        self.store = store
        self.release = Release(store.spark, target)
        self.owner_wallet = owner_wallet

    def publish(self, applied_through: int | None, late: bool = False) -> Store:
        """Apply the store's logs to its tables and publish the result."""
        with scratch_scope(self.store.spark), temporary_defaults(
            self.store.spark, PARQUET_COMPRESSION_CONF
        ):
            journals = run_concurrently(
                self.store.spark, [self._apply_sales, self._apply_accounts]
            )
            self.release.append(
                "journal", union_all(journals).withColumn("late", F.lit(late))
            )
            entry_ids = [
                self.store[log].select(F.lit(log), id_col).toDF("log", "entry_id")
                for log, id_col in LOG_ID_COLUMNS.items()
            ]
            return self.release.append("read_entries", union_all(entry_ids)).publish(
                applied_through=applied_through
            )

    def _apply_sales(self) -> DataFrame:
        upload_journal = self._load_uploads()
        order_journal = self._take_orders()
        event_journal = self._apply_events()
        line_totals = reports.aggregate_order_lines(self.store)
        ranking = reports.category_statistics(self.store, line_totals).orderBy(
            "position"
        )
        self.release.replace(
            "product_statistics",
            reports.product_statistics(self.store, line_totals),
            "json",
        )
        self.release.replace("category_statistics", ranking, "json")
        return union_all([upload_journal, order_journal, event_journal])

    def _grow(self, inserts: dict[str, DataFrame]) -> None:
        updated_tables = {
            name: union_all([self.store[name], df]) for name, df in inserts.items()
        }
        self.store = self.store.with_tables(**updated_tables)

    def _load_uploads(self) -> DataFrame:
        load = CatalogLoad(self.store, catalog_feed(self.store["catalog_upload"]))
        inserts, verdicts = load.outcome()
        self.release.append_all(inserts)
        new_products = load.loaded_lines.select(
            "id", "name", "price", F.col("uploaded_at").alias("listed_at")
        )
        self._grow(inserts | {"product": new_products})
        return _to_journal_entries(
            verdicts, F.lit("upload"), "upload_id", "uploaded_at"
        )

    def _take_orders(self) -> DataFrame:
        """Process order requests. New orders and escrows are not written yet, because events may still update them."""
        validated = materialize(
            intake.validate_orders(self.store, self.store["api_request"])
        )
        last_order_id = self.store.last_id("store_order")
        placed = intake.number_orders(validated, last_order_id)
        lines = intake.create_lines(placed, self.store.last_id("productinorder"))
        self.release.append("productinorder", lines)
        new_orders = intake.create_orders(
            placed, F.col("ts").alias("placed_at"), F.lit(True).alias("just_placed")
        )
        self._grow({"store_order": new_orders, "productinorder": lines})
        self.release.append(
            "displaced_escrows",
            intake.displaced_escrows(self.store, placed, last_order_id),
        )
        new_escrows = intake.open_escrows(placed, self.owner_wallet)
        self.store = self.store.with_tables(
            escrow=_upsert_escrows(self.store["escrow"], new_escrows, last_order_id)
        )
        return _to_journal_entries(
            union_all([placed, filter_rejected(validated)]),
            F.lit("order"),
            "request_id",
        )

    def _apply_events(self) -> DataFrame:
        lifecycle = Lifecycle(self.store, self.store["order_event"])
        orders = lifecycle.orders_to_save(F.col("just_placed")).drop(
            "placed_at", "just_placed"
        )
        escrows = materialize(
            lifecycle.escrows_to_save(F.col("just_opened")).drop("just_opened")
        )
        self.release.upsert("store_order", orders, ["id"]).upsert(
            "escrow", escrows, ["order_id"]
        )
        self.release.append("payouts", lifecycle.payouts_from(escrows))
        self.store = self.store.with_tables(store_order=lifecycle.orders())
        return _to_journal_entries(lifecycle.verdicts, F.col("kind"), "event_id")

    def _apply_accounts(self) -> DataFrame:
        merge = users.UserDirectoryMerge(self.store, self.store["api_request"])
        inserts = users.build_user_inserts(merge.joined)
        deleted_users = materialize(merge.departed)
        self.release.upsert(
            "app_user", inserts["app_user"], ["id"], removed=deleted_users.toDF("id")
        )
        deleted_links = self.store["userrole"].join(deleted_users, "user_id")
        self.release.upsert(
            "userrole", inserts["userrole"], ["id"], removed=deleted_links
        ).note(last_ids=merge.last_ids)
        rejections_and_closures = merge.verdicts.filter(
            F.col("message").isNotNull() | ~F.col("signs_up")
        )
        action = F.when(F.col("signs_up"), "sign_up").otherwise("closure")
        return _to_journal_entries(
            union_all([merge.added, rejections_and_closures]), action, "request_id"
        )


def _filter_logs_by_time(
    logs: Store, start_micros: int | None, end_micros: int | None = None
) -> dict[str, DataFrame]:
    """Filter each log to the range (start_micros, end_micros]; None leaves that side unbounded."""
    entries = {}
    for name, ts_col in LOG_TIMESTAMP_COLUMNS.items():
        entries[name] = logs[name]
        if start_micros is not None:
            entries[name] = entries[name].filter(
                F.col(ts_col) > F.timestamp_micros(F.lit(start_micros))
            )
        if end_micros is not None:
            entries[name] = entries[name].filter(
                F.col(ts_col) <= F.timestamp_micros(F.lit(end_micros))
            )
    return entries


def _find_late_entries(logs: Store, state: Store) -> dict[str, DataFrame]:
    """Return each log's entries that arrived after their period was published."""
    late_entries = {}
    for log, entries in _filter_logs_by_time(
        logs, None, state.notes["applied_through"]
    ).items():
        processed = (
            state["read_entries"]
            .filter(F.col("log") == log)
            .withColumnRenamed("entry_id", LOG_ID_COLUMNS[log])
        )
        late_entries[log] = anti_join(entries, processed, LOG_ID_COLUMNS[log])
    return late_entries


def _find_next_period_end(
    logs: Store, watermark: int | None, period_days: int
) -> int | None:
    """Return the inclusive end of the next non-empty period in epoch microseconds, or None if no entries remain."""
    timestamps = [
        log.select(F.unix_micros(LOG_TIMESTAMP_COLUMNS[name]).alias("at"))
        for name, log in _filter_logs_by_time(logs, watermark).items()
    ]
    min_ts, max_ts = union_all(timestamps).agg(F.min("at"), F.max("at")).first()
    return (
        None
        if min_ts is None
        else min(max_ts, (min_ts // MICROS_PER_DAY + period_days) * MICROS_PER_DAY - 1)
    )


def store_log_replay(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    period_days: int = 28,
    owner_wallet: str | None = None,
) -> DataFrame:
    """Apply uploads, sign-ups, closures, orders and order events in time order; return the journal of verdicts.

    Each period publishes all tables, both sales reports, the payouts and the journal as one release.
    `period_days` limits the work lost to an interruption and does not affect the results. A rerun with the
    same target resumes after the last published period. Late-arriving entries that belong to an already
    published period are applied first, against the current state, and flagged `late`.
    """
    if period_days < 1:
        raise ValueError("A period must last at least one day.")
    logs = open_store(spark, source)
    target = target or new_scratch_path(spark)
    state = open_published(spark, target)
    if "applied_through" not in state.notes:
        with temporary_defaults(spark, PARQUET_COMPRESSION_CONF):
            state = (
                Release(spark, target)
                .copy_state(logs, own=STATE_TABLES)
                .publish(applied_through=None)
            )
    owner_wallet = intake.payee(state, owner_wallet)

    if state.notes["applied_through"] is not None:
        late_entries = _find_late_entries(logs, state)
        if not all(entries.isEmpty() for entries in late_entries.values()):
            replay = _PeriodReplay(
                state.with_tables(**late_entries), target, owner_wallet
            )
            state = replay.publish(state.notes["applied_through"], late=True)

    while True:
        start = state.notes["applied_through"]
        end = _find_next_period_end(logs, start, period_days)
        # Run one period even if the logs are empty, so that the reports are published.
        if end is None and "journal" in state:
            return state["journal"]
        state = _PeriodReplay(
            state.with_tables(**_filter_logs_by_time(logs, start, end)),
            target,
            owner_wallet,
        ).publish(end)
