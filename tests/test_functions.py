"""Tests for rounding, date and parsing expressions."""

import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from orderlens.functions import dates, money
from orderlens.functions.bands import Bands
from orderlens.functions.parsing import parse_field
from orderlens.sources.tables import create_small_dataframe
from tests.compare import collect_rows


def round_half_away_from_zero(value: Fraction, places: int) -> Decimal:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(units if value >= 0 else -units).scaleb(-places)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**13)),
        min_size=50,
        max_size=100,
    )
)
@example(
    [
        (46450, 4),
        (-46450, 4),
        (1, 2),
        (-1, 2),
        (9999, 20000),
        (1, 2000),
        (0, 3),
        (4 * 10**18, 4 * 10**18 + 1),
    ]
)
def test_quotients_are_rounded_once_half_away_from_zero(spark, pairs):
    df = create_small_dataframe(spark, pairs, "part bigint, whole bigint")
    mean = money.mean_dollars("part", "whole", money.TOTAL_TYPE)
    percentage = money.percent_of_cents("part", "whole", 24)
    assert collect_rows(df.select(mean, percentage)) == [
        (
            round_half_away_from_zero(Fraction(part, 100 * whole), 2),
            round_half_away_from_zero(Fraction(100 * part, whole), 1),
        )
        for part, whole in pairs
    ]


def test_division_by_zero_is_null(spark):
    df = create_small_dataframe(spark, [(5, 0)], "part bigint, whole bigint")
    helpers = (
        money.mean_dollars,
        money.unrounded_mean_dollars,
        money.percent,
        money.percent_of_cents,
    )
    assert collect_rows(
        df.select(*[helper("part", "whole") for helper in helpers])
    ) == [(None,) * 4]


def test_calendar_expressions(spark):
    rows = [
        (datetime(2023, 12, 31, 23, 59), date(2024, 1, 1)),
        (datetime(1, 1, 1), date(1, 3, 31)),
    ]
    df = create_small_dataframe(spark, rows, "order_date timestamp_ntz, later date")
    day = dates.truncate_to_day()
    result_df = df.select(
        dates.month_label(),
        dates.weekday_name(dates.weekday_number(day)),
        dates.calendar_months_between(day, "later"),
    )
    assert collect_rows(result_df) == [
        ("2023-12", "Sunday", 1),
        ("0001-01", "Monday", 2),
    ]


def test_bands_reject_inconsistent_definitions():
    with pytest.raises(ValueError, match="one more label"):
        Bands(("low", "high"), ())
    with pytest.raises(ValueError, match="must rise"):
        Bands(("low", "mid", "high"), (Fraction(2, 3), Fraction(1, 3)))


# Synthetic cell values and their expected parse results. Most are intentionally malformed.
CONVERSIONS = {
    "order_id": {
        **dict.fromkeys(["17", " +0017 ", "17.000", "0" * 30 + "17"], 17),
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            [
                None,
                "",
                " ",
                "17.",
                "17.5",
                "1e2",
                "no. 17",
                "１７",
                "17\n",
                "\t17",
                "9223372036854775808",
            ]
        ),
    },
    "delivered": {"1.0": 1, "-1": -1, "32767": 32767, "32768": None, "yes": None},
    "order_date": {
        **dict.fromkeys(
            ["2024-02-29", " 2024-02-29 late\nnight", "2024-02-29T23:10:00-08:00"],
            date(2024, 2, 29),
        ),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "2023-02-29",
                "0000-01-01",
                "2024-2-3",
                "2024-02",
                "29/02/24",
                "2024-02-29x",
                "2024-02-29\n",
            ]
        ),
    },
    "order_value": {
        **{
            text: Decimal(value)
            for text, value in [
                ("1.005", "1.01"),
                ("-1.005", "-1.01"),
                ("1.255E2", "125.50"),
            ]
        },
        **{
            text: Decimal(value)
            for text, value in [
                (".5", "0.50"),
                ("+5.", "5"),
                ("5e-3", "0.01"),
                ("1e7", "1e7"),
            ]
        },
        "1.00" + "4" + "9" * 50: Decimal("1.00"),
        "0." + "0" * 49 + "1e50": Decimal("1.00"),
        **dict.fromkeys(
            ["-0.004", "0e99", "1e-999999999", "1e-" + "9" * 400], Decimal(0)
        ),
        **dict.fromkeys(
            [
                "99999999.995",
                "1e8",
                "1e999999999",
                "$4.50",
                "4,50",
                "NaN",
                "Infinity",
                ".",
                "1e",
                "1d",
            ]
        ),
    },
    "product_category": {" Maps ": " Maps ", " ": " ", "": None},
}


@pytest.mark.parametrize("field", CONVERSIONS)
def test_text_cells_are_parsed_strictly(spark, field):
    raw_df = create_small_dataframe(
        spark, [(text,) for text in CONVERSIONS[field]], f"{field} string"
    )
    assert (
        dict(collect_rows(raw_df.select(field, parse_field(field))))
        == CONVERSIONS[field]
    )
