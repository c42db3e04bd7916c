"""Streaming queries. Each replays a stored table in micro-batches and runs until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.queries import sql
from orderlens.queries.customers import COHORT_RETENTION_SQL, WITH_BUYERS
from orderlens.queries.loading import FIRST_VALID_ROWS, ORDER_CHANGES_MERGE_SQL
from orderlens.queries.revenue import REVENUE_TREND_SQL, SCORECARD_COLUMNS
from orderlens.sources.scratch import Scratch
from orderlens.sources.tables import (
    CHANGES,
    LANDING,
    ORDERS,
    WORKBOOKS,
    read_orders,
    table_path,
)
from orderlens.streaming.intake import OrderIngest, WorkbookIntake
from orderlens.streaming.replay import replay
from orderlens.streaming.reports import (
    CohortRetention,
    CustomerValues,
    FailureAlerts,
    RevenueTrend,
)
from orderlens.streaming.scorecard import CategoryScorecard

# Input rows per state store partition, sized so that each store's keys take at most a few gigabytes.
_ROWS_PER_STORE = 25_000_000


def _state_partitions(spark: SparkSession, data_dir: str, table: str) -> int:
    row_count = spark.read.parquet(table_path(data_dir, table)).count()
    return max(spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_STORE)


def stream_workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage workbook rows as the files arrive and return the per-file ingestion log."""
    return WorkbookIntake(spark, Scratch(spark).folder).catch_up(
        replay(spark, table_path(data_dir, WORKBOOKS))
    )


def stream_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, validate and write incoming rows, and return the ingested orders."""
    job = OrderIngest(
        spark, Scratch(spark).folder, _state_partitions(spark, data_dir, LANDING)
    )
    return job.catch_up(replay(spark, table_path(data_dir, LANDING)))


STREAM_ORDER_INGEST_SQL = FIRST_VALID_ROWS


def stream_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly revenue trend and return its final state."""
    return RevenueTrend(spark, Scratch(spark).folder).catch_up(
        replay(spark, table_path(data_dir, ORDERS))
    )


STREAM_REVENUE_TREND_SQL = REVENUE_TREND_SQL


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a category's failure rate reaches 20% in a seven-day sliding window, and return the active alerts."""
    return FailureAlerts(spark, Scratch(spark).folder).catch_up(
        replay(spark, table_path(data_dir, ORDERS))
    )


STREAM_FAILURE_ALERTS_SQL = f"""
    SELECT product_category, window_start, window_start + 6 AS window_end, count(*) AS total_orders,
           {sql.FAILURES} AS failed_deliveries, {sql.FAILURE_RATE} AS failure_rate_pct,
           {sql.LOST_REVENUE} AS revenue_at_risk
    FROM (SELECT *, order_date - unnest(range(7))::INTEGER AS window_start FROM shop_orders)
    GROUP BY product_category, window_start HAVING total_orders >= 10 AND failed_deliveries * 5 >= total_orders
"""


def stream_customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each customer's lifetime value and return the final customer table."""
    job = CustomerValues(
        spark,
        Scratch(spark).folder,
        partitions=_state_partitions(spark, data_dir, ORDERS),
    )
    return job.catch_up(replay(spark, table_path(data_dir, ORDERS)))


STREAM_CUSTOMER_LTV_SQL = f"""{WITH_BUYERS}
    SELECT customer_id, total_orders, total_revenue, avg_order_value, first_order, last_order,
           personal_delivery_rate_pct
    FROM totals
"""


def stream_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update cohort retention and return the final retention matrix."""
    job = CohortRetention(
        spark, Scratch(spark).folder, _state_partitions(spark, data_dir, ORDERS)
    )
    return job.catch_up(replay(spark, table_path(data_dir, ORDERS)))


STREAM_COHORT_RETENTION_SQL = COHORT_RETENTION_SQL


def stream_category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply order change events as they arrive and return the final category scorecard."""
    num_partitions = _state_partitions(spark, data_dir, CHANGES)
    job = CategoryScorecard(
        spark, Scratch(spark).folder, read_orders(spark, data_dir), num_partitions
    )
    return job.catch_up(replay(spark, table_path(data_dir, CHANGES)))


STREAM_CATEGORY_SCORECARD_SQL = (
    f"SELECT {SCORECARD_COLUMNS} FROM ({ORDER_CHANGES_MERGE_SQL}) GROUP BY ALL"
)
