"""Synthetic shop dataset that combines edge cases: hot keys, many ties, extreme values, nulls and duplicates."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from orderlens.sources import tables
from tests import samples

_VALUES = ("0.00", "0.01", "25.00", "25.00", "25.00", "25.01", "70.10", "99999999.99")
_CATEGORIES = (*samples.EDGE_CASE_NAMES, "🎈" * 100, *["Maps"] * 12)
_METHODS = ("Cheque", "cheque ", "Invoice", "🎈" * 50)
_INVALID_VALUES = (
    None,
    "",
    " ",
    "17.0",
    "1.5",
    "-1",
    "x",
    "２",
    "1e2",
    "2023-02-30",
    "2024-03-10T02:30Z",
    "y" * 101,
)


def _generate_orders(rng: random.Random) -> list[tuple]:
    def make_order(order_id: int, customer_id: int, value: str) -> tuple:
        order_date = date(2023, 11, 25) + timedelta(
            rng.choice([rng.randrange(12), rng.randrange(100, 400)])
        )
        delivered = int(rng.random() > (0.5 if order_date.month == 12 else 0.05))
        return (
            order_id,
            customer_id,
            order_date,
            rng.choice(_CATEGORIES),
            Decimal(value),
            rng.choice(_METHODS),
            delivered,
        )

    hot_customer_orders = [make_order(i, -7, rng.choice(_VALUES)) for i in range(120)]
    tied_customer_orders = [
        make_order(1000 + i, 2**62 + i, "25.00") for i in range(120)
    ]
    other_orders = [
        make_order(2**63 - 1 - i, rng.randrange(30), rng.choice(_VALUES))
        for i in range(120)
    ]
    return hot_customer_orders + tied_customer_orders + other_orders


def _corrupt_row(row: tuple, replacements: list, rng: random.Random) -> tuple:
    fields = zip(row, replacements, strict=True)
    return tuple(
        rng.choice(bad_values) if rng.random() < 0.07 else value
        for value, bad_values in fields
    )


def write_tables(spark, data_dir: str) -> None:
    """Write the orders, sheet, landing and changes input tables as Parquet."""
    rng = random.Random(11)
    orders = _generate_orders(rng)
    typed_bad_values = [
        [None, 5],
        [None],
        [None],
        [None, "z" * 3000],
        [None, Decimal("-3.33")],
        [None, ""],
        [None, 2, -1],
    ]

    timestamped = [
        (*row[:2], datetime.combine(row[2], time(rng.choice([0, 2, 23]), 30)), *row[3:])
        for row in orders
    ]
    sheet = [_corrupt_row(row, typed_bad_values, rng) for row in timestamped]
    sheet += (
        [sheet[0]] * 150
        + [(None,) * 7] * 3
        + [(1, 99, None, "No values", None, "No flags", None)]
    )

    def make_landing_row(row: tuple) -> tuple:
        order_id = rng.choice([777_777, row[0], rng.randrange(5000, 5100)])
        return _corrupt_row(
            tuple(map(str, (order_id, *row[1:]))), [_INVALID_VALUES] * 7, rng
        )

    row_ids = rng.sample(range(-500, 500), 400)
    landing = [
        (row_id, *make_landing_row(rng.choice(orders[::9]))) for row_id in row_ids
    ]

    def make_change(change_id: int) -> tuple:
        order_id = rng.choice([3, rng.choice(orders)[0], rng.randrange(5000, 5020)])
        operation = rng.choice(["upsert"] * 6 + ["delete"] * 2 + ["DELETE", "hold"])
        fields = _corrupt_row(rng.choice(orders), typed_bad_values, rng)
        return samples.make_change_row(
            change_id, rng.randrange(6), operation, (order_id, *fields[1:])
        )

    changes = [make_change(change_id) for change_id in range(200)]
    input_tables = {
        tables.ORDERS: samples.orders(spark, rng.sample(orders, len(orders))),
        tables.SHEET: samples.sheet(spark, sheet),
        tables.LANDING: samples.make_landing_df(spark, landing),
        tables.CHANGES: samples.changes(spark, changes + changes[::7]),
    }
    for name, df in input_tables.items():
        df.coalesce(3).write.parquet(tables.table_path(data_dir, name))
