"""Delivery performance reports on the orders table."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import cube, delivery
from orderlens.queries import sql
from orderlens.queries.revenue import BANDED_ORDERS
from orderlens.sources.tables import read_orders


def payment_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each payment method's delivery rate with the overall rate and compute its lost revenue."""
    return delivery.payment_delivery(read_orders(spark, data_dir))


PAYMENT_DELIVERY_SQL = f"""
    SELECT *, (delivery_rate_pct - overall_delivery_rate)::DECIMAL(4, 1) AS vs_average_pct
    FROM (
        SELECT payment_method, count(*) AS total_orders, {sql.DELIVERIES} AS delivered_count,
               {sql.FAILURES} AS failed_count, {sql.DELIVERY_RATE} AS delivery_rate_pct,
               {sql.MEAN_VALUE} AS avg_order_value, {sql.LOST_REVENUE} AS lost_revenue,
               (SELECT {sql.DELIVERY_RATE} FROM shop_orders) AS overall_delivery_rate
        FROM shop_orders GROUP BY payment_method
    )
"""


def failure_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delivery failure rate by category and month."""
    return delivery.failure_heatmap(read_orders(spark, data_dir))


FAILURE_HEATMAP_SQL = f"""
    SELECT product_category, {sql.YEAR_MONTH} AS year_month, count(*) AS total_orders,
           {sql.FAILURES} AS failed_deliveries, {sql.FAILURE_RATE} AS failure_rate_pct
    FROM shop_orders GROUP BY ALL
"""


def worst_failure_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten category-months by failure rate, among those with at least 20 orders."""
    return delivery.worst_failure_cells(read_orders(spark, data_dir))


WORST_FAILURE_CELLS_SQL = f"""
    SELECT * FROM ({FAILURE_HEATMAP_SQL}) WHERE total_orders >= 20
    ORDER BY failure_rate_pct DESC, product_category, year_month LIMIT 10
"""


def failure_spike_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category-months with a statistically significant failure spike and count the years each occurs in."""
    return delivery.failure_spike_cells(read_orders(spark, data_dir))


FAILURE_SPIKE_CELLS_SQL = f"""
    WITH categories AS (
        SELECT product_category, count(*)::HUGEINT AS n, {sql.FAILURES} AS f FROM shop_orders GROUP BY ALL
    ), cells AS (
        SELECT *, f / n AS p, failed_deliveries * n - total_orders * f AS scaled_excess
        FROM ({FAILURE_HEATMAP_SQL}) JOIN categories USING (product_category)
    )
    SELECT product_category, year_month, total_orders, failed_deliveries, total_orders * p AS expected_failures,
           (failed_deliveries - expected_failures) / sqrt(expected_failures * (1 - p)) AS z_score,
           count(*) OVER (PARTITION BY product_category, right(year_month, 2)) AS spike_years
    FROM cells
    WHERE total_orders >= 20 AND scaled_excess > 0 AND scaled_excess * scaled_excess >= 9 * total_orders * f * (n - f)
"""


def failure_driver_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue and failures by category, payment method, weekday and value band, with subtotals."""
    return cube.failure_cube(read_orders(spark, data_dir))


FAILURE_DRIVER_CUBE_SQL = f"""
    SELECT product_category, payment_method, dow_number, value_band, count(*) AS total_orders,
           count(DISTINCT customer_id) AS customers, {sql.REVENUE} AS total_revenue,
           {sql.FAILURES} AS failed_deliveries, {sql.LOST_REVENUE} AS revenue_at_risk,
           {sql.FAILURE_RATE} AS failure_rate_pct
    FROM (SELECT *, dayofweek(order_date)::INTEGER AS dow_number FROM {BANDED_ORDERS})
    GROUP BY CUBE (product_category, payment_method, dow_number, value_band) HAVING count(*) > 0
"""


def delivery_association_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square tests of delivery failure against category, payment method, weekday, month and value band."""
    return delivery.delivery_association_tests(read_orders(spark, data_dir))


DELIVERY_ASSOCIATION_TESTS_SQL = f"""
    WITH levels AS (
        SELECT factor, level, count(*) AS size, [{sql.FAILURES}, {sql.DELIVERIES}] AS outcomes
        FROM (
            UNPIVOT (
                SELECT delivered, product_category, payment_method, dayname(order_date) AS weekday,
                       monthname(order_date) AS month_of_year, value_band
                FROM {BANDED_ORDERS}
            ) ON COLUMNS(* EXCLUDE delivered) INTO NAME factor VALUE level
        )
        GROUP BY factor, level
    ), cells AS (
        SELECT *,
               size * sum(seen) OVER (PARTITION BY factor, outcome) / sum(seen) OVER (PARTITION BY factor) AS expected
        FROM (SELECT factor, level, size, unnest([0, 1]) AS outcome, unnest(outcomes) AS seen FROM levels)
    )
    SELECT factor, count(DISTINCT level) - 1 AS degrees_of_freedom,
           sum(if(expected > 0, (seen - expected) ** 2 / expected, 0)) AS chi_square,
           sqrt(chi_square / sum(seen)) AS cramers_v
    FROM cells GROUP BY factor
"""
