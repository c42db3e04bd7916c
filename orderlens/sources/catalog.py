"""Create and write order tables registered in the Spark catalog."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.rules import UNIQUE_KEY_RULE
from orderlens.operators.joins import KeySet
from orderlens.operators.validation import constraint_violations
from orderlens.schema import ORDER_FIELDS, ORDER_SCHEMA, OrderDataError
from orderlens.sources import files

# Subdirectory last written by this process, keyed by (application ID, qualified table name).
_WRITTEN_LOCATIONS: dict[tuple[str, str], str] = {}


def create_order_table(
    spark: SparkSession, table_name: str, location: str | None = None
) -> None:
    """Create an empty order table if it does not exist. Without ``location``, it is a managed table."""
    if not spark.catalog.tableExists(table_name):
        description = "One row per order. Add rows with orderlens.sources.catalog.insert_orders, which checks them."
        spark.catalog.createTable(
            table_name, location, "parquet", ORDER_SCHEMA, description
        )


def insert_orders(orders_df: DataFrame, table_name: str) -> None:
    """Append orders matching ``ORDER_SCHEMA`` to a table, rejecting the whole batch on any constraint violation.

    Parquet tables do not enforce constraints, so the rows are validated before anything is written.
    """
    orders_df = orders_df.select(*ORDER_FIELDS)
    if orders_df.schema.simpleString() != ORDER_SCHEMA.simpleString():
        raise TypeError(
            f"expected {ORDER_SCHEMA.simpleString()}; convert other rows with conform_orders first"
        )
    constraint_violations(orders_df, strict=True)
    existing_df = orders_df.sparkSession.table(table_name)
    if not existing_df.isEmpty() and (
        conflict_count := KeySet(orders_df, "order_id").rows_in(existing_df).count()
    ):
        raise OrderDataError(
            "order ids are already stored", {UNIQUE_KEY_RULE: conflict_count}
        )
    orders_df.write.insertInto(table_name)


def overwrite_table(
    df: DataFrame, table_name: str, location: str | None = None
) -> None:
    """Overwrite a table's schema and data with any DataFrame, without validation.

    If ``location`` is set, the data is written to a new subdirectory of it. The previous subdirectory is deleted only
    if this run wrote it; other files under ``location`` are left untouched.
    """
    if not location:
        df.write.saveAsTable(table_name, format="parquet", mode="overwrite")
        return
    spark = df.sparkSession
    output_path = f"{location}/{uuid.uuid4().hex}"
    df.write.saveAsTable(
        table_name, format="parquet", mode="overwrite", path=output_path
    )
    table = spark.catalog.getTable(table_name)
    key = (spark.sparkContext.applicationId, f"{table.database}.{table.name}")
    if key in _WRITTEN_LOCATIONS:
        file_system, previous_path = files.resolve_path(spark, _WRITTEN_LOCATIONS[key])
        file_system.delete(previous_path, True)
    _WRITTEN_LOCATIONS[key] = output_path


@contextmanager
def trial_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique temporary table name and drop the table on exit.

    External tables keep their data files, so DataFrames read from them inside the block remain valid.
    """
    table_name = f"trial_orders_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
