"""Transactions and balances from exported chain blocks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.wallets import as_wei
from tallyhouse.operators import views
from tallyhouse.operators.lifecycle import split_escrows
from tallyhouse.plans.frames import semi_join, union_all
from tallyhouse.sources.store import Store

# Transaction kinds. The last four are calls to an escrow contract.
ISSUE = "issue"
TRANSFER = "transfer"
CREATE = "create"
PAY = "pay"
ADD_COURIER = "add_courier"
PAYOUT = "payout"


def deduplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Deduplicate blocks by block number, since a block may be exported more than once."""
    return blocks.dropDuplicates(["block_number"])


def flatten_transactions(blocks: DataFrame) -> DataFrame:
    """Return raw (block_number, tx_index, mined_at, sender, receiver, wei, kind, party) for each transaction."""
    exploded = blocks.select(
        "block_number", "mined_at", F.posexplode("transactions").alias("tx_index", "tx")
    )
    return exploded.select("block_number", "tx_index", "mined_at", "tx.*")


def select_transaction_fields(blocks: DataFrame, *fields: str) -> DataFrame:
    """Prune each block's nested transactions to the given fields."""
    return blocks.withColumn(
        "transactions",
        F.arrays_zip(*[F.col("transactions")[field].alias(field) for field in fields]),
    )


def transactions(blocks: DataFrame, *fields: str) -> DataFrame:
    """Flatten transactions, reading only the given fields and lowercasing addresses."""
    addresses = {
        field: F.lower(field)
        for field in fields
        if field in ("sender", "receiver", "party")
    }
    return flatten_transactions(select_transaction_fields(blocks, *fields)).withColumns(
        addresses
    )


def get_nonzero_transfers(blocks: DataFrame, *fields: str) -> DataFrame:
    """Return distinct `transactions` with nonzero `wei`. Only this small subset needs a shuffle to deduplicate."""
    return transactions(blocks, "wei", *fields).filter(F.col("wei") != 0).distinct()


def to_postings(transfers: DataFrame) -> DataFrame:
    """Explode each `(sender, receiver, wei)` transfer into one posting per `address`, with `credit` and `debit`.

    Null addresses are skipped, and a self-transfer yields a single posting with both amounts.
    """
    address, wei = F.col("address"), F.col("wei")
    addresses = F.array("sender", F.nullif("receiver", "sender"))
    return (
        transfers.withColumn("address", F.explode(addresses))
        .filter(address.isNotNull())
        .withColumn("credit", as_wei(F.when(address == F.col("receiver"), wei)))
        .withColumn("debit", as_wei(F.when(address == F.col("sender"), wei)))
    )


def compute_net_balances(transfers: DataFrame) -> DataFrame:
    """Return (address, wei) with credits minus debits for every address in the transfers."""
    return (
        to_postings(transfers)
        .groupBy("address")
        .agg(F.sum(F.col("credit") - F.col("debit")).alias("wei"))
    )


def derive_payout_transfers(store: Store) -> DataFrame:
    """Derive the transfers from contract to owner and courier, once per escrow whose contract had a payout call.

    These transfers are internal to the contract, so the chain does not list them as transactions.
    """
    payouts = transactions(store["chain_block"], "kind", "receiver").filter(
        F.col("kind") == PAYOUT
    )
    contracts = views.orders(store).select(
        "order_id", F.lower("address").alias("sender")
    )
    paid_out = semi_join(
        contracts, payouts.withColumnRenamed("receiver", "sender"), "sender"
    )
    shares = [
        F.struct(
            F.lower(f"{party}_wallet").alias("receiver"),
            F.col(f"{party}_share").alias("wei"),
        )
        for party in ("owner", "courier")
    ]
    transfers = paid_out.join(split_escrows(store["escrow"]), "order_id").select(
        "sender", F.inline(F.array(*shares))
    )
    return transfers.dropna(subset="receiver")


def compute_account_balances(store: Store) -> DataFrame:
    """Compute net balances from all transactions and payout transfers, including addresses from zero-value calls."""
    blocks = store["chain_block"]
    zero_value_calls = transactions(blocks, "sender", "receiver", "wei").filter(
        F.col("wei").isNull() | (F.col("wei") == 0)
    )
    return compute_net_balances(
        union_all(
            [
                get_nonzero_transfers(blocks, "sender", "receiver"),
                zero_value_calls,
                derive_payout_transfers(store),
            ]
        )
    )
