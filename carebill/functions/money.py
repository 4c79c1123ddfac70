"""Exact money arithmetic. Amounts are decimals throughout."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.types import DecimalType

from carebill.schema import AMOUNT, TOTAL

# Maximum absolute value of a single price or invoice item.
MAX_AMOUNT = Decimal("99999999.99")

# Prices multiplied by unvalidated quantities need higher precision than invoice totals.
WIDE_TOTAL_TYPE = DecimalType(28, 2)


def exceeds_max_amount(amount: str | Column) -> Column:
    """Check whether the absolute value of ``amount`` exceeds ``MAX_AMOUNT``."""
    return F.abs(amount) > MAX_AMOUNT


def zero_if_null(amount: str | Column, data_type: DecimalType = TOTAL) -> Column:
    """Cast ``amount`` to ``data_type``, replacing null with 0.00."""
    return zeroifnull(amount).cast(data_type)


def total(amount: str | Column, data_type: DecimalType = TOTAL) -> Column:
    """Sum ``amount``, ignoring nulls. Returns 0.00 if there are no non-null values."""
    return zero_if_null(F.sum(amount), data_type)


def to_cents(amount: str) -> Column:
    """Convert a price or item amount to integer cents."""
    return (col(amount) * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount. Inverse of ``to_cents``."""
    return (cents * Decimal("0.01")).cast(AMOUNT)
