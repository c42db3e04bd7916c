"""Revenue reports on the orders table."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.bands import ORDER_VALUE_BANDS
from orderlens.operators import order_values, revenue
from orderlens.queries import sql
from orderlens.sources.tables import read_orders

BANDED_ORDERS = sql.assign_bands("shop_orders", "order_value", ORDER_VALUE_BANDS)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue with a three-month rolling average and month-over-month growth."""
    return revenue.revenue_trend(read_orders(spark, data_dir))


REVENUE_TREND_SQL = f"""
    SELECT month, revenue, orders, {sql.quotient("list_sum(latest)", "len(latest)", 20, 2)} AS revenue_3m_rolling_avg,
           {sql.percent("revenue - latest[-2]", "latest[-2]", 24)} AS mom_growth_pct
    FROM (
        SELECT *, list(revenue) OVER (ORDER BY month ROWS 2 PRECEDING) AS latest
        FROM (SELECT {sql.MONTH} AS month, {sql.REVENUE} AS revenue, count(*) AS orders FROM shop_orders GROUP BY ALL)
    )
"""


def weekly_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly order volume, peak daily orders, revenue, delivery rate and year-over-year volume growth."""
    return revenue.weekly_order_volume(read_orders(spark, data_dir))


WEEKLY_ORDER_VOLUME_SQL = f"""
    WITH weeks AS (
        SELECT date_trunc('week', order_date + 1)::DATE - 1 AS week_start, count(*) AS total_orders,
               list_max(map_values(histogram(order_date)))::BIGINT AS peak_day_orders, {sql.REVENUE} AS total_revenue,
               {sql.DELIVERY_RATE} AS delivery_rate_pct
        FROM shop_orders GROUP BY week_start
    )
    SELECT now.*, {sql.percent("now.total_orders - past.total_orders", "past.total_orders", 20)} AS yoy_growth_pct
    FROM weeks now LEFT JOIN weeks past ON past.week_start = now.week_start - 364
"""


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order volume, revenue and delivery rate by day of week."""
    return revenue.weekday_pattern(read_orders(spark, data_dir))


WEEKDAY_PATTERN_SQL = f"""
    SELECT dayname(order_date) AS day_of_week, dayofweek(order_date)::INTEGER AS dow_number, count(*) AS total_orders,
           {sql.REVENUE} AS total_revenue, {sql.MEAN_VALUE} AS avg_order_value,
           {sql.DELIVERY_RATE} AS delivery_rate_pct,
           {sql.percent("count(*)", "(SELECT count(*) FROM shop_orders)")} AS pct_of_all_orders
    FROM shop_orders GROUP BY day_of_week, dow_number
"""


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per category and rank the categories by revenue and by delivery risk."""
    return revenue.category_performance(read_orders(spark, data_dir))


SCORECARD_COLUMNS = f"""
    product_category, count(*) AS total_orders, {sql.REVENUE} AS total_revenue, {sql.MEAN_VALUE} AS avg_order_value,
    {sql.DELIVERY_RATE} AS delivery_rate_pct, {sql.FAILURES} AS failed_deliveries, {sql.LOST_REVENUE} AS revenue_at_risk
"""
CATEGORY_PERFORMANCE_SQL = f"""
    WITH cards AS (SELECT {SCORECARD_COLUMNS} FROM shop_orders GROUP BY ALL)
    SELECT *, 1 + (SELECT count(*) FROM cards WHERE total_revenue > own.total_revenue) AS revenue_rank,
           1 + (SELECT count(*) FROM cards WHERE delivery_rate_pct < own.delivery_rate_pct) AS delivery_risk_rank
    FROM cards own
"""


def order_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and delivery rate for five percentile bands of order value."""
    return order_values.order_value_bands(read_orders(spark, data_dir))


ORDER_VALUE_BANDS_SQL = f"""
    SELECT value_band, count(*) AS orders, {sql.REVENUE} AS total_revenue, {sql.MEAN_VALUE} AS avg_order_value,
           {sql.DELIVERY_RATE} AS delivery_rate_pct, {sql.percent(sql.REVENUE, sql.GRAND_TOTAL_REVENUE)} AS revenue_share_pct
    FROM {BANDED_ORDERS} GROUP BY value_band
"""


def lost_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue lost to failed deliveries and its share of total revenue."""
    return revenue.lost_revenue_share(read_orders(spark, data_dir))


LOST_REVENUE_SHARE_SQL = f"""
    SELECT {sql.REVENUE} AS total_revenue, {sql.LOST_REVENUE} AS lost_revenue,
           {sql.percent("lost_revenue", "total_revenue")} AS lost_pct
    FROM shop_orders
"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down month-over-month revenue change into new, returning, expansion, contraction and lapsed revenue."""
    return revenue.revenue_bridge(read_orders(spark, data_dir))


REVENUE_BRIDGE_SQL = f"""
    WITH spending AS (
        SELECT *, month = min(month) OVER (PARTITION BY customer_id) AS is_new
        FROM (SELECT customer_id, {sql.MONTH} AS month, sum(order_value) AS now FROM shop_orders GROUP BY ALL)
    ), month_before AS (
        SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS month, now AS before FROM spending
    ), calendar AS (
        SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM spending
    )
    SELECT month, {sql.total("before")} AS previous_revenue, {sql.total("now", "is_new")} AS new_revenue,
           {sql.total("now", "NOT is_new AND before IS NULL")} AS returning_revenue,
           {sql.total("now - before", "now > before")} AS expansion,
           {sql.total("before - now", "now < before")} AS contraction,
           {sql.total("before", "now IS NULL")} AS lapsed_revenue, {sql.total("now")} AS revenue
    FROM calendar LEFT JOIN (SELECT * FROM spending FULL JOIN month_before USING (customer_id, month)) USING (month)
    GROUP BY month
"""
