"""Arithmetic with the library's conventions for nulls, division by zero and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp a number to a range. Unlike `least` and `greatest`, this preserves nulls."""
    return F.when(number < low, low).when(number > high, high).otherwise(number)


def or_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def sum_or_zero(number: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return or_zero(F.sum(number))


def sum_where(condition: Column, number: Column | str) -> Column:
    """Sum over the rows that match a condition; 0 if there are none."""
    return sum_or_zero(
        F.when(condition, F.col(number) if isinstance(number, str) else number)
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator * 100`; null if the denominator is 0."""
    return F.try_divide(numerator, denominator) * 100


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a percentage to two decimals using half-even rounding: 1/32 gives 3.12."""
    return F.rint(percent(numerator, denominator) * 100) / 100


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def round_to_significant_bits(number: Column, bits: int) -> Column:
    """Round a number to `bits` significant bits using Veltkamp splitting (Dekker, 1971).

    The rounding is monotonic and does not need the value range, so it can bin any
    numeric column into ordered buckets: `2 ** (bits - 1)` for each doubling of the value.
    """
    value = number.cast("double")
    scaled = value * float(2 ** (53 - bits) + 1)
    return F.nanvl(scaled - (scaled - value), value)
