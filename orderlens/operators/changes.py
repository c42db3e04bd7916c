"""Order change data capture (CDC). An ``upsert`` carries the full order, a ``delete`` removes it; the latest wins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from orderlens.functions.rules import first_validation_error
from orderlens.schema import ORDER_FIELDS

UPSERT = "upsert"
DELETE = "delete"
# Changes to the same order are sequenced by these columns.
CHANGE_SEQUENCE = ("changed_at", "change_id")
CHANGE_FIELDS = (*CHANGE_SEQUENCE, "change_type", *ORDER_FIELDS)


def change_validation_error() -> Column:
    """Return a change's validation error, or null if it is valid."""
    change_type = col("change_type")
    return (
        when(change_type == UPSERT, first_validation_error())
        .when(change_type == DELETE, None)
        .otherwise("unknown_change_type")
    )


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return changes of unknown type and upserts that fail validation, deduplicated and with a ``reason``."""
    return (
        changes.select(*CHANGE_FIELDS, change_validation_error().alias("reason"))
        .dropna(subset="reason")
        .distinct()
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per order. Partial aggregation before the shuffle avoids skew from hot keys."""
    value_columns = [name for name in CHANGE_FIELDS if name != "order_id"]
    return (
        changes.filter(change_validation_error().isNull())
        .groupBy("order_id")
        .agg(F.max(struct(*value_columns)).alias("latest"))
        .select("order_id", "latest.*")
        .select(*CHANGE_FIELDS)
    )


def filter_newer_changes(incoming: DataFrame, applied: DataFrame) -> DataFrame:
    """Filter ``get_latest_changes`` output to changes newer than all those already applied to the same order."""
    applied_versions = applied.select(
        col("order_id").alias("applied_to"),
        struct(*CHANGE_SEQUENCE).alias("applied_at"),
    )
    is_stale = (col("order_id") == col("applied_to")) & (
        struct(*CHANGE_SEQUENCE) <= col("applied_at")
    )
    return incoming.join(applied_versions, is_stale, "left_anti")


def get_upserted_orders(latest_changes: DataFrame) -> DataFrame:
    """Return the upserted orders from ``get_latest_changes`` output, excluding deletes."""
    return latest_changes.filter(col("change_type") == UPSERT).select(*ORDER_FIELDS)
