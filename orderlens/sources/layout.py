"""A lookup-optimized copy of the orders that relies on data skipping in place of database indexes.

The copy is partitioned by month and delivery flag for partition pruning. Each partition is sorted by category and then
customer, so filters on either can skip row groups and pages using Parquet min/max statistics.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.functions.dates import month_label
from orderlens.functions.money import to_dollars
from orderlens.operators.tally import aggregate_measures
from orderlens.schema import ORDER_FIELDS, ORDER_SCHEMA

_LOOKUP_COPY_NAME = "orders_by_month"
_PARTITION_KEYS = ("order_month", "delivered")
# The order ID comes last so that range partitioning can split even the largest customer.
_SORT_KEYS = (*_PARTITION_KEYS, "product_category", "customer_id", "order_id")
_SCHEMA = StructType([*ORDER_SCHEMA.fields, StructField("order_month", StringType())])


def write_lookup_copy(orders_df: DataFrame, folder: str) -> None:
    """Write the partitioned, sorted copy under ``folder``, overwriting any existing copy."""
    sorted_df = (
        orders_df.select(*ORDER_FIELDS, month_label().alias("order_month"))
        .repartitionByRange(*_SORT_KEYS)
        .sortWithinPartitions(*_SORT_KEYS)
    )
    writer = sorted_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(
        f"{folder}/{_LOOKUP_COPY_NAME}",
        mode="overwrite",
        partitionBy=list(_PARTITION_KEYS),
    )


def read_lookup_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lookup copy. Filter on its ``order_month`` column (``yyyy-MM``) to prune partitions."""
    return (
        spark.read.schema(_SCHEMA)
        .parquet(f"{folder}/{_LOOKUP_COPY_NAME}")
        .select(*_SCHEMA.names)
    )


def monthly_lookups(orders_df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """Return monthly order counts and revenue for each named predicate. Each is pushed down into its own scan."""
    combined_df = None
    for name, predicate in predicates.items():
        filtered_df = orders_df.filter(predicate).withColumn("lookup", lit(name))
        combined_df = (
            filtered_df if combined_df is None else combined_df.union(filtered_df)
        )
    return (
        aggregate_measures(combined_df, "lookup", "order_month")
        .select("lookup", "order_month", "orders", to_dollars("cents").alias("revenue"))
        .orderBy("lookup", "order_month")
    )


def run_sample_lookups(orders_df: DataFrame) -> DataFrame:
    """Run lookups for all orders, failed deliveries, and the month, customer and category of the highest order ID."""
    columns = {
        "order_date": "order_month",
        "customer_id": "customer_id",
        "product_category": "product_category",
    }
    sample = orders_df.orderBy(desc("order_id")).select(*columns.values()).first()
    predicates = (
        {name: col(column) == sample[column] for name, column in columns.items()}
        if sample
        else {}
    )
    return monthly_lookups(
        orders_df, {"all": lit(True), **predicates, "delivered": col("delivered") == 0}
    )
