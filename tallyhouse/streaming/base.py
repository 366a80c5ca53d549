"""Base classes for streaming jobs: log ingestion, exactly-once batch publishing and backfills."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from os import PathLike
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import MICROS_PER_HOUR, micros_between
from tallyhouse.plans.frames import anti_join, union_all
from tallyhouse.plans.scratch import (
    materialize_with_metric,
    new_scratch_path,
    scratch_scope,
)
from tallyhouse.session import is_local, temporary_defaults
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.releases import Release, Target
from tallyhouse.sources.requests import redact_secrets
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.store import Store, open_published

Inbox = str | PathLike | None

BACKFILL_BATCHES = 3

STREAM_SETTINGS = {
    # Keep state on disk so that unbounded deduplication state is not limited by memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Consumes one log and publishes a release to the target folder for each micro-batch.

    Each release records its batch id. When Spark replays a batch after a restart, it is applied
    only if it has not been published yet, so no row is lost or counted twice.
    """

    log: ClassVar[str]
    arrives_by: ClassVar[str]
    tables: ClassVar[Mapping[str, str]] = {}

    def __init__(self, store: Store, target: Target = None):
        self.store = store
        self.spark = store.spark
        self.target = Location(self.spark, target or new_scratch_path(self.spark))

    def prepare(self, release: Release) -> None:
        """Initialize the target before the first batch. The `tables` start empty unless populated here."""

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, release: Release) -> None:
        """Apply one micro-batch of `transform` output to the release."""

    @abstractmethod
    def result(self, published: Store) -> DataFrame:
        """Return the job's result from a published release."""

    @property
    def row_id(self) -> str:
        """The name of the log's id column."""
        return SCHEMAS[self.log].split()[0]

    @property
    def published(self) -> Store:
        """The target's latest release."""
        return open_published(self.spark, self.target.uri)

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query on a streaming DataFrame with the log's schema, using the trigger if given."""
        return self._start(self.transform(stream), trigger)

    def read(self, inbox: str | PathLike, **options: Any) -> DataFrame:
        """Read a folder of Parquet files as a stream. Options such as `maxBytesPerTrigger` control batch size."""
        reader = self.spark.readStream.schema(SCHEMAS[self.log]).options(
            recursiveFileLookup=True, **options
        )
        return reader.parquet(str(inbox))

    def catch_up(
        self, inbox: Inbox = None, batches: int = BACKFILL_BATCHES
    ) -> DataFrame:
        """Process new files in `inbox` if given, otherwise backfill the store's new log rows in `batches` parts."""
        if batches < 1:
            raise ValueError("A backfill needs at least one batch.")
        transformed = self.transform(self.read(inbox or self._own_inbox().uri))
        for _ in [inbox] if inbox else self._deliver_log(batches):
            self._start(transformed, {"availableNow": True}).awaitTermination()
        return self.result(self.published)

    def _start(
        self, transformed: DataFrame, trigger: Mapping[str, Any]
    ) -> StreamingQuery:
        if "batch" not in self.published.notes:
            release = Release(self.spark, self.target.uri).declare(self.tables)
            self.prepare(release)
            release.publish(batch=-1)
        writer = transformed.writeStream.outputMode("update").foreachBatch(
            self._publish_batch
        )
        if trigger:
            writer = writer.trigger(**trigger)
        settings = dict(STREAM_SETTINGS)
        if is_local(self.spark):
            # State partitions are never coalesced, and Spark's default count is too high for a single machine.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with temporary_defaults(self.spark, settings):
            return writer.start(checkpointLocation=(self.target / "_checkpoint").uri)

    def _publish_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            # Materializing the batch runs its stateful operators exactly once. Reading it back in the job's
            # session restores adaptive query execution, which Spark disables in stateful streaming queries.
            materialized_batch, row_count = materialize_with_metric(
                batch, reader=self.spark
            )
            release = Release(self.spark, self.target.uri)
            if row_count and batch_id > release.previous.notes["batch"]:
                self.apply(materialized_batch, release)
                release.publish(batch=batch_id)

    def _own_inbox(self) -> Location:
        inbox = self.target / "inbox"
        inbox.make_folder()
        return inbox

    def _deliver_log(self, batches: int) -> Iterator[None]:
        """Stage new log rows and move them to the target's inbox one partition at a time, yielding after each."""
        inbox = self._own_inbox()
        backlog_uri = (self.target / "_backlog").uri
        if inbox.names():
            yield  # An interrupted run may have left the last partition unprocessed.
        yield from self._deliver_parts(open_published(self.spark, backlog_uri))

        new_rows = self.store[self.log]
        if inbox.names():
            inbox_rows = self.spark.read.schema(SCHEMAS[self.log]).parquet(
                inbox.uri, recursiveFileLookup=True
            )
            new_rows = anti_join(new_rows, inbox_rows, self.row_id).select(
                *new_rows.columns
            )
        partitioned = _split_by_arrival(new_rows, self.arrives_by, batches)
        partitioned = (
            redact_secrets(partitioned) if self.log == "api_request" else partitioned
        )
        staged = (
            Release(self.spark, backlog_uri)
            .replace_partitions(self.log, partitioned, "part")
            .publish()
        )
        yield from self._deliver_parts(staged)
        if not inbox.names():
            yield  # Publish the initial release even if the log is empty.

    def _deliver_parts(self, staged: Store) -> Iterator[None]:
        inbox = self._own_inbox()
        for path in staged.tables[self.log].paths if self.log in staged else ():
            if (partition := Location(self.spark, path)).exists():
                partition.move_to(inbox / f"{len(inbox.names()):08d}")
                yield


def _split_by_arrival(
    df: DataFrame, arrival_col: str, num_partitions: int
) -> DataFrame:
    """Add a `part` column that splits rows into ranges of similar size. Its string labels sort in arrival order."""
    arrival = F.col(arrival_col).cast("double")
    quantiles = [i / num_partitions for i in range(1, num_partitions + 1)]
    upper_bounds = df.agg(F.percentile_approx(arrival, quantiles)).first()[0] or []
    partition_index = sum(
        ((arrival > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )
    return df.withColumn("part", F.format_string("p%06d", partition_index))


class BoundedLatenessStreamJob(StreamJob):
    """Consumes a log that arrives in `logged_at` order, counting only rows logged within `max_delay`.

    This bounds the lateness of future rows, so the job only keeps state for a recent window. Rows older
    than that window, such as those from delayed files or very late duplicates, go to `delayed_rows`.
    Spark's built-in watermark would drop them silently.
    """

    arrives_by = "logged_at"

    # Maximum delay between event time and `logged_at`. Rows logged later are ignored.
    max_delay = MICROS_PER_HOUR
    # Tolerance for rows that arrive out of `logged_at` order.
    max_disorder = MICROS_PER_HOUR

    def is_timely(self) -> Column:
        """Return whether a row was logged within `max_delay` of its event time."""
        return micros_between("ts", "logged_at") <= self.max_delay

    @abstractmethod
    def advance(
        self,
        batch: DataFrame,
        release: Release,
        max_event_time: Column,
        watermark: Column,
    ) -> None:
        """Apply a batch of new, deduplicated rows to the release.

        `max_event_time` is the latest `ts` seen so far. No future on-time row has a `ts` before `watermark`.
        """

    def apply(self, batch: DataFrame, release: Release) -> None:
        previous = release.previous
        new_rows = batch.distinct()
        recent_dfs = []
        if "seen" in previous.notes:
            in_window = self._is_open(previous.notes["seen"][1])
            recent_dfs = [previous["recent_rows"]]
            release.append("delayed_rows", new_rows.filter(~in_window))
            new_rows = new_rows.filter(in_window).join(
                previous["recent_rows"], self.row_id, "left_anti"
            )
        else:
            release.append("delayed_rows", batch.limit(0))
        new_rows, max_times = materialize_with_metric(
            new_rows, F.array(*[F.max(F.unix_micros(c)) for c in ("ts", "logged_at")])
        )
        if None in max_times:
            return
        max_ts, max_logged_at = map(
            max, max_times, previous.notes.get("seen", max_times)
        )
        # Duplicates share the original's `logged_at`, so deduplication only needs the ids in the current window.
        recent_ids = union_all(
            [new_rows.select(self.row_id, "logged_at"), *recent_dfs]
        ).filter(self._is_open(max_logged_at))
        release.replace("recent_rows", recent_ids).note(seen=[max_ts, max_logged_at])
        watermark = max_logged_at - self.max_disorder - self.max_delay
        self.advance(
            new_rows,
            release,
            F.timestamp_micros(F.lit(max_ts)),
            F.timestamp_micros(F.lit(watermark)),
        )

    def _is_open(self, max_logged_at: int) -> Column:
        return F.col("logged_at") >= F.timestamp_micros(
            F.lit(max_logged_at - self.max_disorder)
        )
