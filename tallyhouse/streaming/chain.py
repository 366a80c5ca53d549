"""Streaming job that maintains running totals per blockchain address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import ledger
from tallyhouse.sources.releases import Release, Target
from tallyhouse.sources.store import Source, Store, open_store
from tallyhouse.streaming.base import BACKFILL_BATCHES, Inbox, StreamJob


class BalanceStream(StreamJob):
    """Sums transactions per address in a stateful aggregation, and upserts the addresses changed by each batch."""

    log = "chain_block"
    arrives_by = "block_number"
    tables = {
        "balances": (
            "address string, sent_wei decimal(38,0), received_wei decimal(38,0), balance_wei decimal(38,0), "
            "tx_count bigint, last_block bigint"
        )
    }

    def transform(self, stream: DataFrame) -> DataFrame:
        # Duplicate blocks can arrive at any time, so there is no watermark and every block number stays in state.
        fields = ("sender", "receiver", "wei")
        return (
            ledger.to_postings(
                ledger.transactions(
                    ledger.deduplicate_blocks(
                        ledger.select_transaction_fields(stream, *fields)
                    ),
                    *fields
                )
            )
            .groupBy("address")
            .agg(
                F.sum("debit").alias("sent_wei"),
                F.sum("credit").alias("received_wei"),
                (F.sum("credit") - F.sum("debit")).alias("balance_wei"),
                F.count("*").alias("tx_count"),
                F.max("block_number").alias("last_block"),
            )
        )

    def apply(self, batch: DataFrame, release: Release) -> None:
        release.upsert("balances", batch, ["address"])

    def result(self, published: Store) -> DataFrame:
        return published["balances"]


def stream_account_balances(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    inbox: Inbox = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Update each address's sent and received totals as blocks arrive."""
    return BalanceStream(open_store(spark, source), target).catch_up(inbox, batches)
