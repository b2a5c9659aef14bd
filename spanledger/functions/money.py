"""Column expressions for token amounts, prices and USD values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# No real transfer is worth this much; such values indicate incorrect prices or decimals.
USD_CAP = 1e15

NATIVE_DECIMALS = 18


def to_token_units(raw_amount: Column, decimals: Column | int) -> Column:
    """Convert an amount from base units to token units, or null if ``decimals`` is null."""
    return F.try_divide(raw_amount.cast("double"), F.pow(F.lit(10.0), F.lit(decimals)))


def to_cents(usd: Column) -> Column:
    """Round to two decimal places, with ties rounded away from zero."""
    return F.round(usd, 2)


def valid_usd_or_null(column: str = "amount_usd") -> Column:
    """Return the USD value, or null if it is negative, NaN or at least ``USD_CAP``."""
    usd = F.col(column)
    return F.when((usd >= 0) & (usd < USD_CAP), usd)


def total(column: Column | str) -> Column:
    """Sum a double column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0.0))


def is_positive_finite(column: str) -> Column:
    """Check whether a price or amount is positive and neither infinite nor NaN."""
    return (F.col(column) > 0) & (F.col(column) < float("inf"))
