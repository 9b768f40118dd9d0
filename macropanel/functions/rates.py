"""Rate arithmetic and formatting. Rates are in percent, differences in percentage points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEXT = "N/A"


def percent_change(current: Column, base: Column) -> Column:
    """Return the percent change from ``base`` to ``current``; null unless the base is positive."""
    return F.when(base > 0, 100.0 * (F.try_divide(current, base) - 1.0))


def rate_spread(rate_col: str, base_col: str) -> Column:
    """Subtract ``base_col`` from ``rate_col``, e.g. inflation from a nominal rate to get the real rate."""
    return F.col(rate_col) - F.col(base_col)


def direction_label(current: Column, previous: Column | float) -> Column:
    """Return 'up' if ``current`` exceeds ``previous``, otherwise 'down' (including when either is null)."""
    return F.when(current > previous, "up").otherwise("down")


def format_fixed(value: Column) -> Column:
    """Format to two decimals with half-even rounding and no thousands separators, or 'N/A' for null.

    The digits are exact up to 2 ** 63; beyond that, digits after the seventeenth are zeros.
    """
    # Spark prints only enough digits to round-trip a double, which gives large values fewer than two
    # decimals. Formatting the integer and fractional parts separately keeps both exact.
    is_large = (F.abs(value) >= 2.0**45) & (F.abs(value) < 2.0**63)
    fraction = F.substring(F.format_number(F.abs(value) % 1, 2), 2, 3)
    exact_text = F.concat(value.try_cast("bigint").cast("string"), fraction)
    text = F.when(is_large, exact_text).otherwise(
        F.translate(F.format_number(value, 2), ",", "")
    )
    return F.coalesce(text, F.lit(MISSING_TEXT))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def median_of_sorted(values: Column, count: Column) -> Column:
    """Return the median of the first ``count`` elements of a sorted array."""
    lower = F.shiftright(count - 1, 1)
    upper = F.shiftright(count, 1)
    return (F.get(values, lower) + F.get(values, upper)) / 2
