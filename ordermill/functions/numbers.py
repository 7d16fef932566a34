"""Sums, ratios and rounding.

Monetary amounts are summed as decimals, so totals do not depend on partitioning. Ratios are computed as doubles from
those exact totals, and are null rather than infinite when the divisor is zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nullif,
    rint,
    try_divide,
    when,
)


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def coalesce_zero(column: Column | str) -> Column:
    return coalesce(column, lit(0))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(column))


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    return try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def percent(part: Column | str, total: Column | str) -> Column:
    return safe_divide(part, total) * 100


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide and truncate toward zero. Unlike `floor(a / b)`, this stays exact beyond 2^53."""
    return call_function("div", as_column(dividend), lit(divisor))


def round_half_even(value: Column, places: int) -> Column:
    """Round a double as NumPy and pandas do: scale, round to the nearest integer (half to even), and scale back.

    `bround` differs because it uses the double's decimal representation: it rounds 1.015 to 1.02, while this gives 1.01.
    """
    scale = 10**places
    return rint(value * scale) / scale


def divide_half_even(dividend: Column, divisor: Column, places: int) -> Column:
    """Return the exact quotient of two decimals or integers rounded half to even, or null if the divisor is zero.

    Decimal division has a fixed scale, which can turn a near tie into a tie. Using the remainder avoids double rounding.
    """
    scaled = F.abs(dividend) * 10**places
    abs_divisor = nullif(F.abs(divisor), lit(0))
    quotient = integer_divide(scaled, abs_divisor)
    twice_remainder = scaled % abs_divisor * 2
    round_up = (twice_remainder > abs_divisor) | (
        (twice_remainder == abs_divisor) & (quotient % 2 == 1)
    )
    sign = when((dividend < 0) == (divisor < 0), 1).otherwise(-1)
    return sign * (quotient + round_up.cast("long")) * lit(Decimal(1).scaleb(-places))
