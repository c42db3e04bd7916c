"""Parse string columns into the order schema's types. Unparseable values become null.

Spark's built-in casts are too lenient (they accept ``2022-02`` as a date, as well as full-width digits), so each
value is validated against a regex before it is cast.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    length,
    regexp_extract,
    substring,
    substring_index,
    trim,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType

from orderlens.schema import ORDER_SCHEMA

_INTEGER_PATTERN = r"\A[+-]?[0-9]+(?:\.0+)?\z"
_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]|\z)"
_MANTISSA_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_PLAIN_DECIMAL_PATTERN = _MANTISSA_PATTERN + r"\z"
_SCIENTIFIC_PATTERN = _MANTISSA_PATTERN + r"[eE]([+-]?[0-9]+)\z"
_ZERO_MANTISSA_PATTERN = r"\A[+-]?[0.]+[eE]"


def is_non_empty(raw_value: Column) -> Column:
    """Check that a string is neither null nor empty."""
    return raw_value.isNotNull() & (raw_value != "")


def parse_integer(raw_value: Column, data_type: DataType) -> Column:
    """Parse an integer with an optional sign and optional all-zero fraction, such as ``0017`` or ``+17.0``."""
    text = trim(raw_value)
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast(data_type)
    )


def parse_date(raw_value: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date in year 1 or later. Any time part is dropped without time zone conversion."""
    text = trim(raw_value)
    in_range = text >= date.min.isoformat()
    return when(
        text.rlike(_ISO_DATE_PATTERN) & in_range,
        substring(text, 1, 10).try_cast("date"),
    )


def parse_amount(raw_value: Column, data_type: DecimalType) -> Column:
    """Parse a decimal in plain or scientific notation, rounding half away from zero to the type's scale.

    Exponents that guarantee overflow or underflow are handled before the cast, which would otherwise expand a value
    like ``1e-999999999`` digit by digit.
    """
    text = trim(raw_value)
    exponent = regexp_extract(text, _SCIENTIFIC_PATTERN, 1).try_cast("double")
    max_exponent = length(text) + data_type.precision
    return (
        when(text.rlike(_PLAIN_DECIMAL_PATTERN), text)
        .when(exponent.isNull(), None)
        .when(text.rlike(_ZERO_MANTISSA_PATTERN) | (exponent < -max_exponent), "0")
        .when(exponent <= max_exponent, text)
        .try_cast(data_type)
    )


def parse_field(name: str) -> Column:
    """Parse an order field into its schema type. String fields are unchanged, except that empty strings become null."""
    raw_value = col(name)
    data_type = ORDER_SCHEMA[name].dataType
    if isinstance(data_type, IntegralType):
        return parse_integer(raw_value, data_type)
    if isinstance(data_type, DateType):
        return parse_date(raw_value)
    if isinstance(data_type, DecimalType):
        return parse_amount(raw_value, data_type)
    return when(raw_value != "", raw_value)
