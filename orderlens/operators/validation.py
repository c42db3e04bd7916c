"""Order validation: type casting, data quality rules, and deduplication by order id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    struct,
    when,
    xxhash64,
)

from orderlens.functions.parsing import is_non_empty, parse_field
from orderlens.functions.rules import UNIQUE_KEY_RULE, first_validation_error, row_rules
from orderlens.operators.joins import get_hot_keys
from orderlens.schema import ORDER_FIELDS, OrderDataError

RAW_FIELDS = tuple(f"raw_{name}" for name in ORDER_FIELDS)
# An order id with at most this many rows is too small to skew a task and is never treated as a hot key.
HOT_KEY_THRESHOLD = 1000


def _cast_order_fields(raw_df: DataFrame) -> DataFrame:
    """Cast the order fields to their declared types, keeping the original strings in ``RAW_FIELDS``."""
    string_df = raw_df.withColumns(
        {name: col(name).cast("string") for name in ORDER_FIELDS}
    )
    raw_columns = {
        raw_name: col(name)
        for raw_name, name in zip(RAW_FIELDS, ORDER_FIELDS, strict=True)
    }
    return string_df.withColumns(
        raw_columns | {name: parse_field(name) for name in ORDER_FIELDS}
    )


def _has_raw_value(name: str) -> Column:
    return is_non_empty(col(f"raw_{name}"))


def conform_orders(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Cast the order fields from strings to their declared types; other columns pass through.

    Values that fail to cast become null and are counted in ``unconverted_cells``. With ``strict``, any cast failure
    raises ``OrderDataError`` instead.
    """
    typed_df = _cast_order_fields(raw_df)
    cast_failed = {
        name: _has_raw_value(name) & col(name).isNull() for name in ORDER_FIELDS
    }
    if strict:
        failures = (
            typed_df.agg(
                *[count_if(failed).alias(name) for name, failed in cast_failed.items()]
            )
            .first()
            .asDict()
        )
        if any(failures.values()):
            raise OrderDataError(
                "cells do not convert",
                {name: count for name, count in failures.items() if count},
            )
    return typed_df.withColumn(
        "unconverted_cells", sum(failed.cast("int") for failed in cast_failed.values())
    ).drop(*RAW_FIELDS)


def constraint_violations(orders: DataFrame, strict: bool = False) -> DataFrame:
    """Count violations of each of the twelve order rules in typed rows. With ``strict``, raise on any violation."""
    # A separate subquery keeps the other eleven counters out of the shuffle by order id.
    duplicate_count = orders.agg(
        F.count("order_id") - count_distinct("order_id")
    ).scalar()
    violations = (
        orders.agg(*[count_if(rule.is_broken).alias(rule.name) for rule in row_rules()])
        .select(duplicate_count.alias(UNIQUE_KEY_RULE), "*")
        .unpivot([], None, "rule", "violations")
    )
    if strict and (
        failed_rules := {rule: count for rule, count in violations.collect() if count}
    ):
        raise OrderDataError("order rules are broken", failed_rules)
    return violations


def validate_rows(raw_df: DataFrame) -> DataFrame:
    """Cast raw rows, keep their strings in ``RAW_FIELDS`` and add ``reason``: the first error, or null if valid."""
    return _cast_order_fields(raw_df).withColumn(
        "reason", first_validation_error(_has_raw_value)
    )


def _with_first_valid(validated_df: DataFrame, row_struct: Column) -> DataFrame:
    """Add ``first_valid``: for each valid row, the minimum ``row_struct`` among the valid rows with its order id.

    Hot keys are resolved by a broadcast aggregate. Their rows, and all invalid rows, are salted before the window
    to avoid skewed partitions. If there are no hot keys, Spark skips that aggregate and its scan.
    """
    is_valid = col("reason").isNull()
    candidate = when(is_valid, row_struct)
    key_counts = (
        validated_df.filter(col("order_id").isNotNull()).groupBy("order_id").count()
    )
    frequent_keys = key_counts.filter(col("count") > HOT_KEY_THRESHOLD)
    first_per_hot_key = (
        validated_df.join(
            broadcast(get_hot_keys(frequent_keys, ["order_id"], "count")),
            "order_id",
            "left_semi",
        )
        .groupBy("order_id")
        .agg(F.min(candidate).alias("hot_first"))
    )
    should_salt = col("hot_first").isNotNull() | ~is_valid
    return (
        validated_df.join(broadcast(first_per_hot_key), "order_id", "left")
        .withColumn("salt", when(should_salt, xxhash64(row_struct)))
        .withColumn(
            "first_valid", F.min(candidate).over(Window.partitionBy("order_id", "salt"))
        )
        .withColumn("first_valid", when(is_valid, coalesce("hot_first", "first_valid")))
        .drop("hot_first", "salt")
    )


def validate_and_flag_duplicates(
    raw_df: DataFrame, arrival_columns: Sequence[str]
) -> DataFrame:
    """Cast and validate raw rows, then apply ``flag_duplicates``."""
    return flag_duplicates(
        validate_rows(raw_df.select(*arrival_columns, *ORDER_FIELDS)), arrival_columns
    )


def flag_duplicates(
    validated_df: DataFrame, arrival_columns: Sequence[str]
) -> DataFrame:
    """Flag duplicates in ``validate_rows`` output, leaving ``reason`` null for exactly one valid row per order id.

    ``arrival_columns`` uniquely identify a row and define arrival order. Later valid rows with the same id are flagged
    ``repeated_row`` if all their fields match the first, otherwise ``conflicting_order_id``; they reference that row
    in ``accepted_<arrival column>``. Invalid rows keep their reason. The input is scanned several times.
    """
    row_struct = struct(
        struct(*arrival_columns).alias("arrival"), struct(*ORDER_FIELDS).alias("fields")
    )
    reason = (
        when(col("reason").isNotNull(), col("reason"))
        .when(col("first_valid.arrival") == row_struct["arrival"], None)
        .when(col("first_valid.fields") == row_struct["fields"], "repeated_row")
        .otherwise("conflicting_order_id")
    )
    accepted_arrival = when(col("reason").isNotNull(), col("first_valid.arrival"))
    accepted_columns = {
        f"accepted_{name}": accepted_arrival[name] for name in arrival_columns
    }
    annotated_df = _with_first_valid(validated_df, row_struct)
    return (
        annotated_df.withColumn("reason", reason)
        .withColumns(accepted_columns)
        .drop("first_valid")
    )


def accepted_orders(flagged_df: DataFrame) -> DataFrame:
    """Return the valid, deduplicated orders from the output of ``flag_duplicates``."""
    return flagged_df.filter(col("reason").isNull()).select(*ORDER_FIELDS)


def rejected_rows(flagged_df: DataFrame) -> DataFrame:
    """Return the rows rejected by ``validate_rows`` or ``flag_duplicates``, with their raw values and the reason."""
    return flagged_df.filter(col("reason").isNotNull()).drop(*ORDER_FIELDS)
