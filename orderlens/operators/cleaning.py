"""Clean raw order data: detect inconsistent name spellings, drop invalid rows and deduplicate orders."""

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, first, struct, trim

from orderlens.functions.dates import truncate_to_day
from orderlens.functions.rules import first_validation_error
from orderlens.schema import MAX_NAME_LENGTH, ORDER_FIELDS


def find_name_variants(
    raw_orders: DataFrame, columns: Sequence[str] = tuple(MAX_NAME_LENGTH)
) -> DataFrame:
    """Find names that differ from their most common spelling only in case, surrounding spaces or Unicode form.

    That spelling is returned as ``usual_name``. Reports compare names exactly, so each variant appears there as a
    separate category or payment method.
    """

    # Spark has no Unicode normalisation, and its collations equate different letters. The UDF sees only distinct names.
    @arrow_udf("string")
    def normalize_names(names: pa.Array) -> pa.Array:
        casefolded = (
            unicodedata.normalize("NFD", name).casefold() for name in names.to_pylist()
        )
        return pa.array(
            [unicodedata.normalize("NFC", name) for name in casefolded], pa.string()
        )

    name_counts = (
        raw_orders.unpivot([], list(columns), "column_name", "name")
        .filter(col("name").isNotNull())
        .groupBy("column_name", "name")
        .agg(count("*").alias("order_count"))
    )
    variant_window = Window.partitionBy("column_name", normalize_names(trim("name")))
    canonical_name = first("name").over(
        variant_window.orderBy(desc("order_count"), "name")
    )
    return name_counts.withColumn("usual_name", canonical_name).filter(
        col("name") != col("usual_name")
    )


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Deduplicate typed raw orders to one valid row per order id for the order table, with a ``versions`` count.

    Rows that fail validation are dropped and ``order_date`` is truncated to the day. The input is unordered, so the
    most frequent version of each order is kept, with ties broken by the lowest values, field by field.
    """
    value_columns = [name for name in ORDER_FIELDS if name != "order_id"]
    return (
        raw_orders.filter(first_validation_error().isNull())
        .withColumn("order_date", truncate_to_day())
        .groupBy(*ORDER_FIELDS)
        .count()
        .groupBy("order_id")
        .agg(
            F.min(struct(-col("count"), *value_columns)).alias("kept"),
            count("*").alias("versions"),
        )
        .select("order_id", *[f"kept.{name}" for name in value_columns], "versions")
    )
