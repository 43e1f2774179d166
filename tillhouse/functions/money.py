"""Exact decimal arithmetic for monetary amounts. Amounts are never converted to floats."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

AMOUNT_TYPE = "decimal(19,5)"
TOTAL_TYPE = "decimal(29,5)"
PAYOUT_TYPE = "decimal(33,7)"

# Platform fee as a fraction of a restaurant's sales.
FEE_RATE = Decimal("0.25")


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if all are null."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def processing_fee(sales: Column, fee_rate: Column | Decimal = FEE_RATE) -> Column:
    return (sales * lit(fee_rate)).cast(PAYOUT_TYPE)


def reward(
    sales: Column, bonus_payment: Column, fee_rate: Column | Decimal = FEE_RATE
) -> Column:
    """Compute a restaurant's payout: sales minus bonus payments and the processing fee. Can be negative."""
    return (sales - bonus_payment - processing_fee(sales, fee_rate)).cast(PAYOUT_TYPE)


def percent_of(amount: Column, percent: Column) -> Column:
    """Compute `amount * percent / 100`, rounded once to five decimal places (HALF_UP).

    The direct product exceeds 38 digits of precision, so Spark would apply an intermediate rounding.
    Scaling both operands by 100,000 to integers keeps the product exact.
    """
    scaled_product = (amount * 100_000).cast("decimal(29,0)") * (
        percent * 100_000
    ).cast("decimal(19,0)")
    return (F.round(scaled_product, -7) * lit(Decimal("0.000000000001"))).cast(
        TOTAL_TYPE
    )
