"""Row-level validation rules and error codes for the order table."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, length, lit, when

from orderlens.schema import MAX_NAME_LENGTH, ORDER_FIELDS

UNIQUE_KEY_RULE = "order_id_unique"


class Rule(NamedTuple):
    name: str
    is_broken: Column


def range_rules() -> dict[str, Rule]:
    """Return the range and length rules, keyed by field name. Nulls do not violate these rules."""
    return {
        "order_value": Rule("order_value_not_negative", col("order_value") < 0),
        "delivered": Rule("delivered_0_or_1", ~col("delivered").isin(0, 1)),
        **{
            name: Rule(f"{name}_length", length(name) > limit)
            for name, limit in MAX_NAME_LENGTH.items()
        },
    }


def row_rules() -> list[Rule]:
    """Return all eleven row-level validation rules."""
    not_null_rules = [
        Rule(f"{name}_not_null", col(name).isNull()) for name in ORDER_FIELDS
    ]
    return not_null_rules + list(range_rules().values())


def first_validation_error(
    has_raw_value: Callable[[str], Column] = lambda name: lit(False),
) -> Column:
    """Return a parsed row's error code, such as ``order_date_unreadable``, or null if the row is valid.

    Reports the first invalid field in schema order. ``has_raw_value`` tells whether a field was non-empty before
    parsing, which distinguishes ``_unreadable`` from ``_missing``. Range rule violations are ``_out_of_range``.
    """
    rules = range_rules()
    errors = []
    for name in ORDER_FIELDS:
        null_reason = when(has_raw_value(name), f"{name}_unreadable").otherwise(
            f"{name}_missing"
        )
        error = when(col(name).isNull(), null_reason)
        errors.append(
            error.when(rules[name].is_broken, f"{name}_out_of_range")
            if name in rules
            else error
        )
    return coalesce(*errors)
