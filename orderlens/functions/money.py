"""Exact arithmetic for amounts and percentages.

Amounts are summed as integer cents in a ``bigint``, which is about twice as fast as a wide decimal and holds
92 quadrillion dollars. Every quotient is rounded once, half away from zero, using integer arithmetic.
``round(avg(x), 2)`` would round twice, because Spark's decimal average keeps only six decimal places.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, try_divide, when

TOTAL_TYPE = "decimal(20,2)"
PRICE_TYPE = "decimal(10,2)"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def to_cents(dollars: Column | str) -> Column:
    """Convert a decimal amount to integer cents."""
    return (as_column(dollars) * 100).cast("bigint")


def to_dollars(cents: Column | str, data_type: str = TOTAL_TYPE) -> Column:
    """Convert cents to a decimal amount."""
    return (as_column(cents) * Decimal("0.01")).cast(data_type)


def truncating_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding up. The dividend must be non-negative."""
    return truncating_div(dividend + divisor - 1, divisor)


def round_div(dividend: Column, divisor: Column) -> Column:
    """Return the quotient rounded to the nearest integer, or null if the divisor is not positive."""
    rounding_adjustment = truncating_div(dividend % divisor * 2, divisor)
    return when(divisor > 0, truncating_div(dividend, divisor) + rounding_adjustment)


def mean_dollars(
    cents: Column | str, count: Column | str, data_type: str = PRICE_TYPE
) -> Column:
    """Return the mean ``cents / count`` in dollars, rounded to the cent, or null if ``count`` is 0."""
    return to_dollars(round_div(as_column(cents), as_column(count)), data_type)


def unrounded_mean_dollars(cents: Column | str, count: Column | str) -> Column:
    """Return the mean ``cents / count`` in dollars as an unrounded double."""
    return try_divide(as_column(cents), as_column(count) * 100)


def ratio(
    dividend: Column | str, divisor: Column | str, digits: int, places: int
) -> Column:
    """Return the quotient of two integers as ``decimal(digits, places)``, or null if the divisor is 0."""
    unscaled_value = round_div(as_column(dividend) * 10**places, as_column(divisor))
    return (unscaled_value * Decimal(1).scaleb(-places)).cast(
        f"decimal({digits},{places})"
    )


def percent(
    part: Column | str, whole: Column | str, digits: int = 4, places: int = 1
) -> Column:
    """Return one count as a percentage of another, or null if ``whole`` is 0."""
    return ratio(as_column(part) * 100, whole, digits, places)


def percent_of_cents(
    part: Column | str, whole: Column | str, digits: int = 4
) -> Column:
    """Compute ``percent`` for sums of cents, which can overflow a ``bigint`` when scaled."""
    return percent(
        as_column(part).cast("decimal(20,0)"),
        as_column(whole).cast("decimal(20,0)"),
        digits,
    )
