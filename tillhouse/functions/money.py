"""Exact decimal arithmetic on prices and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import MONEY, MONEY_TOTAL


def line_amount() -> Column:
    """Multiply quantity by the order line price, which often differs from the catalog price."""
    return F.col("quantity") * F.col("product_price")


def as_money(amount: Column) -> Column:
    """Cast an amount to ``MONEY``, raising an error on overflow regardless of ANSI mode."""
    overflow_message = F.concat(
        F.lit("Amount does not fit DECIMAL(19,4): "), amount.cast("string")
    )
    return F.coalesce(
        amount.try_cast(MONEY),
        F.when(amount.isNotNull(), F.raise_error(overflow_message)),
    )


def total(amount: Column | str) -> Column:
    """Sum amounts exactly, returning 0 rather than null for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def whole_cents(price: Column) -> Column:
    """Round to two decimal places using half-even (banker's) rounding."""
    return F.bround(price, 2).cast("decimal(19,2)")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is not positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )
