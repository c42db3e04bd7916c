"""Pieces shared by the queries' SQL statements (DuckDB dialect)."""

from decimal import Decimal
from fractions import Fraction

from orderlens.functions.bands import Bands
from orderlens.schema import ORDER_FIELDS


def quotient(dividend: str, divisor: str, digits: int, places: int) -> str:
    """An exactly rounded quotient of numbers with at most two decimals. DuckDB itself would divide as doubles."""
    top = f"(({dividend}) * {100 * 10**places})::HUGEINT"
    bottom = f"(nullif({divisor}, 0) * 100)::HUGEINT"
    units = f"sign({top}) * ((2 * abs({top}) + {bottom}) // (2 * {bottom}))"
    return f"(({units})::DECIMAL(30, 0) * {Decimal(1).scaleb(-places)})::DECIMAL({digits}, {places})"


def percent(part: str, whole: str, digits: int = 4, places: int = 1) -> str:
    """An exactly rounded percentage."""
    return quotient(f"100 * ({part})", whole, digits, places)


def total(amount: str = "order_value", where: str = "true") -> str:
    """A sum of amounts that is 0 if there are none."""
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::DECIMAL(20, 2)"


def scaled_percentile(values: str, fraction: Fraction) -> str:
    """An interpolated percentile of a sorted list, times the fraction's denominator so that it stays exact."""
    position = f"((len({values}) - 1) * {fraction.numerator})"
    parts = fraction.denominator
    lower, upper = (
        f"{values}[({position} + {shift}) // {parts} + 1]::DECIMAL(24, 2)"
        for shift in (0, parts - 1)
    )
    return (
        f"({lower} * {parts} + ({upper} - {lower}) * ({position} % {parts})::INTEGER)"
    )


def banded(rows: str, value: str, bands: Bands, name: str = "value_band") -> str:
    """The rows with the label of the highest band whose percentile their value reaches."""
    floors = ", ".join(scaled_percentile("sorted", cut) for cut in bands.cuts)
    tests = [
        f"WHEN {value} * {cut.denominator} >= floors[{number}] THEN '{bands.labels[number]}'"
        for number, cut in enumerate(bands.cuts, start=1)
    ]
    return f"""(
        SELECT * EXCLUDE (floors), CASE {" ".join(reversed(tests))} ELSE '{bands.labels[0]}' END AS {name}
        FROM (SELECT *, (SELECT [{floors}] FROM (SELECT list_sort(list({value})) AS sorted FROM {rows})) AS floors
              FROM {rows})
    )"""


FIELDS = ", ".join(ORDER_FIELDS)
MONTH = "date_trunc('month', order_date)::DATE"
YEAR_MONTH = "strftime(order_date, '%Y-%m')"
REVENUE = total()
LOST_REVENUE = total(where="delivered = 0")
FAILURES = "count(*) FILTER (delivered = 0)"
DELIVERIES = "count(*) FILTER (delivered = 1)"
MEAN_VALUE = quotient("sum(order_value)", "count(order_value)", 10, 2)
DELIVERY_RATE = percent(DELIVERIES, "count(*)")
FAILURE_RATE = percent(FAILURES, "count(*)")
ALL_REVENUE = "(SELECT sum(order_value) FROM shop_orders)"
LAST_DAY = "(SELECT max(order_date) FROM shop_orders)"
IS_VALID = " AND ".join(
    [
        *(f"{name} IS NOT NULL" for name in ORDER_FIELDS),
        "order_value >= 0 AND delivered IN (0, 1) AND length(product_category) <= 100 AND length(payment_method) <= 50",
    ]
)
