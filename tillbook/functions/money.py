"""Exact decimal arithmetic for amounts and quantities."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bround,
    coalesce,
    col,
    lit,
    try_divide,
    when,
)

from tillbook.functions.text import as_column

AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"
CHARGE_TYPE = "decimal(18,2)"
UNIT_PRICE_TYPE = "decimal(25,6)"

# Maximum difference at which two totals are considered equal.
TOLERANCE = Decimal("0.01")


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Aggregate the exact sum of `value` over rows matching `where`, or 0 if there are none."""
    if where is not None:
        value = when(where, as_column(value))
    return null_to_zero(F.sum(value)).cast(TOTAL_TYPE)


def array_sum(values: Column | str) -> Column:
    """Return the exact sum of an array, treating null elements as 0. A null array returns null."""
    return aggregate(
        values,
        lit(0).cast(TOTAL_TYPE),
        lambda acc, x: (acc + null_to_zero(x)).cast(TOTAL_TYPE),
    )


def as_charge(value: Column | str) -> Column:
    """Convert an amount to a document charge: its absolute value, rounded half-even to cents."""
    return bround(F.abs(value), 2).cast(CHARGE_TYPE)


def unit_price() -> Column:
    """Return the absolute unit price, rounded half-even to six places, or list_price if qty is 0."""
    quotient = bround(try_divide(F.abs("amount"), F.abs("qty")), 6)
    return coalesce(quotient, "list_price").cast(UNIT_PRICE_TYPE)


def line_tax() -> Column:
    """Return the signed tax included in a line's amount. Documents use ticket-level tax instead."""
    return col("amount") - col("amount_ex_tax")
