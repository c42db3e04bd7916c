"""Date expressions that are independent of time zone and locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofweek,
    get,
    lit,
    month,
    substring_index,
    trunc,
    year,
)

from orderlens.functions.money import as_column

SECONDS_PER_DAY = 86_400
WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def day_literal(day: date) -> Column:
    """Build a date literal from a string, because ``lit`` rejects dates before year 1000."""
    return lit(day.isoformat()).cast("date")


def truncate_to_day(date_col: Column | str = "order_date") -> Column:
    """Truncate a date or ``timestamp_ntz`` to a date."""
    return as_column(date_col).cast("date")


def month_start(date_col: Column | str = "order_date") -> Column:
    """Return the first day of the month."""
    return trunc(truncate_to_day(date_col), "month")


def month_label(date_col: Column | str = "order_date") -> Column:
    """Format the month as ``yyyy-MM``. Formatting is slow, so group by ``month_start`` and format after aggregating."""
    return substring_index(truncate_to_day(date_col).cast("string"), "-", 2)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference in calendar months: 31 January to 1 February is 1."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between ``timestamp_ntz`` values. ``timestamp_diff`` would apply the session time zone."""
    return (end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast(
        "decimal(18,6)"
    )


def weekday_number(date_col: Column | str = "order_date") -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date_col) - 1


def weekday_name(weekday: Column | str) -> Column:
    """Return the English name for a ``weekday_number``."""
    return get(lit(list(WEEKDAY_NAMES)), as_column(weekday))
