"""Column expressions for wallet addresses and wei amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WEI_TYPE = "decimal(38,0)"

# Payout split for a delivered order, in percent.
OWNER_PERCENT = 80
COURIER_PERCENT = 20


def is_wallet_address(text: Column) -> Column:
    """Check whether the text is exactly 40 hex digits with an optional 0x prefix, ignoring case."""
    return text.rlike(r"\A(?:0[xX])?[0-9a-fA-F]{40}\z")


def normalize_wallet(address: Column | str) -> Column:
    """Normalize an address to the lowercase, 0x-prefixed form used for storage and comparison."""
    lowered = F.lower(address)
    return F.when(lowered.startswith("0x"), lowered).otherwise(
        F.concat(F.lit("0x"), lowered)
    )


def _share(amount: Column, percent: int) -> Column:
    # Divide before multiplying to avoid 64-bit overflow.
    quotient = F.call_function("div", amount, F.lit(100))
    return quotient * percent + F.call_function(
        "div", amount % 100 * percent, F.lit(100)
    )


def owner_share(amount: Column) -> Column:
    """Return the owner's share of an escrow amount, truncated to whole wei."""
    return _share(amount, OWNER_PERCENT)


def courier_share(amount: Column) -> Column:
    """Return the courier's share of an escrow amount, truncated to whole wei."""
    return _share(amount, COURIER_PERCENT)


def as_wei(amount: Column) -> Column:
    """Cast an amount to a 38-digit decimal, treating null as 0."""
    return F.coalesce(amount.cast(WEI_TYPE), F.lit(0).cast(WEI_TYPE))


def truncate_to_wei(price: Column) -> Column:
    """Truncate an order amount toward zero to get its escrow amount. Return null on 64-bit overflow."""
    return F.when(price < 2.0**63, price.try_cast("bigint"))


def has_sufficient_funds(balance: Column, price: Column) -> Column:
    """Check whether a wei balance covers a fractional price, without a lossy cast of the balance to double."""
    # A double beyond the 64-bit range is an integer, but a direct cast would keep only its leading digits.
    high = (price / 2.0**64).cast("bigint")
    low = (price % 2.0**64 / 4).cast("bigint")
    exact_large_price = high * F.lit(Decimal(2**64)) + low.cast(WEI_TYPE) * 4
    required_wei = F.when(F.abs(price) < 2.0**63, F.ceil(price).cast(WEI_TYPE)).when(
        F.abs(price) <= 1e38, exact_large_price
    )
    return F.coalesce(balance >= required_wei, price < 0)


def to_ether(wei: Column) -> Column:
    """Convert wei to ether (10^18 wei) via scientific notation, since decimal division would lose precision."""
    return F.concat(wei.cast("string"), F.lit("E-18")).cast("decimal(38,18)")
