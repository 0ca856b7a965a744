"""Exact decimal arithmetic for money and usage quantities."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide
from pyspark.sql.types import DecimalType

from dialstar.functions.columns import ColumnLike, to_column

FEE = DecimalType(10, 2)
INVOICE_AMOUNT = DecimalType(12, 2)
CHARGE = DecimalType(10, 4)
QUANTITY = DecimalType(12, 3)
DAILY_REVENUE = DecimalType(12, 4)

# Higher-precision types for aggregated totals.
INVOICE_TOTAL = DecimalType(22, 2)
QUANTITY_TOTAL = DecimalType(22, 3)
REVENUE_TOTAL = DecimalType(24, 4)


def cast_or_zero(amount: ColumnLike, data_type: DecimalType) -> Column:
    """Cast an amount to ``data_type``, replacing null with 0. Ties round away from zero."""
    return coalesce(to_column(amount).cast(data_type), lit(0).cast(data_type))


def total(amount: ColumnLike, data_type: DecimalType) -> Column:
    """Sum an amount and cast it to ``data_type``, returning 0 for empty or all-null input."""
    return cast_or_zero(F.sum(amount), data_type)


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide as doubles, returning null if the denominator is 0 or null."""
    return try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def rated_charge(
    quantity: ColumnLike, unit_price: ColumnLike, factor: Column | Decimal
) -> Column:
    """Compute quantity x price x factor exactly, then round once to ``CHARGE``; null on overflow."""
    return (to_column(quantity) * to_column(unit_price) * lit(factor)).try_cast(CHARGE)
