"""Jobs that build transaction and balance tables from the blockchain export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.wallets import to_ether
from tallyhouse.operators import ledger
from tallyhouse.sources.releases import Release, Target
from tallyhouse.sources.store import Source, open_store


def flatten_transactions(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish one row per transaction. Blocks already in the target are skipped, so exports may overlap."""
    release = Release(spark, target)
    blocks = ledger.deduplicate_blocks(open_store(spark, source)["chain_block"])
    if "transactions" in release.previous:
        existing_blocks = release.previous["transactions"].filter(
            F.col("tx_index") == 0
        )
        blocks = blocks.join(existing_blocks, "block_number", "left_anti")
    return release.append(
        "transactions", ledger.flatten_transactions(blocks)
    ).publish()["transactions"]


def account_balances(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish the exact balance of every wallet and contract, including escrow payouts."""
    balances = ledger.compute_account_balances(open_store(spark, source)).withColumn(
        "ether", to_ether(F.col("wei"))
    )
    return Release(spark, target).replace("balances", balances).publish()["balances"]
