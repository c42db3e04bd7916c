"""Approximate queries and samples of the orders table. Results have error bounds, so there is no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import estimates
from orderlens.operators.sampling import stratified_sample
from orderlens.sources.csv_files import write_csv
from orderlens.sources.scratch import Scratch, materialize
from orderlens.sources.tables import read_orders


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quartiles and the 90th percentile per category and overall, within 0.1% rank error."""
    return estimates.approx_value_percentiles(read_orders(spark, data_dir))


def approx_order_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five order value bands and their bounds, based on approximate percentiles."""
    return estimates.approx_order_value_bands(read_orders(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per month, year and overall within 5%, from materialized category-month sketches."""
    return estimates.approx_active_customers(
        materialize(estimates.customer_sketches(read_orders(spark, data_dir)))
    )


def approx_customer_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's lifetime revenue percentile, within half a percentage point."""
    return estimates.approx_customer_percentile(read_orders(spark, data_dir))


def dashboard_sample_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a weighted stratified sample of 100 orders per category, month and delivery status to CSV and return it."""
    sample_df = stratified_sample(read_orders(spark, data_dir))
    write_csv(sample_df, Scratch(spark).folder, "order_sample")
    return sample_df
