"""Customer reports on the stored orders: lifetime value, concentration and retention."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.bands import CUSTOMER_VALUE_BANDS, Bands
from orderlens.operators import cohorts, concentration, customers
from orderlens.queries import sql
from orderlens.sources.tables import read_orders

# Shared CTEs with the per-customer metrics used by the reference queries below.
WITH_BUYERS = f"""
    WITH totals AS (
        SELECT customer_id, count(*) AS total_orders, {sql.REVENUE} AS total_revenue,
               {sql.MEAN_VALUE} AS avg_order_value, {sql.DELIVERY_RATE} AS personal_delivery_rate_pct,
               {sql.FAILURES} AS failed_deliveries, {sql.LOST_REVENUE} AS revenue_at_risk,
               min(order_date) AS first_order, max(order_date) AS last_order,
               last(delivered ORDER BY order_date, order_id) AS last_order_delivered
        FROM shop_orders GROUP BY customer_id
    ), buyers AS (
        SELECT *, ({sql.MAX_ORDER_DATE} - last_order)::INTEGER AS recency_days, count(*) OVER () AS population,
               rank() OVER downwards AS revenue_rank, count(*) OVER downwards AS at_least_as_large,
               sum(total_revenue) OVER downwards AS cumulative_revenue,
               ntile(4) OVER (ORDER BY total_revenue DESC, customer_id)::INTEGER AS revenue_quartile
        FROM totals WINDOW downwards AS (ORDER BY total_revenue DESC)
    )
"""
BANDED_BUYERS = sql.assign_bands("buyers", "total_revenue", CUSTOMER_VALUE_BANDS)
_GROUP_TOTALS = f"""
    count(*) AS customers, sum(total_orders)::BIGINT AS total_orders, {sql.total("total_revenue")} AS total_revenue
"""
_GROUP_SHARE = sql.percent("sum(total_revenue)", sql.GRAND_TOTAL_REVENUE)


def customer_ltv_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by lifetime revenue, with quartile, percentile, lifespan and delivery rate."""
    return customers.customer_ltv_ranking(read_orders(spark, data_dir))


CUSTOMER_LTV_RANKING_SQL = f"""{WITH_BUYERS}
    SELECT customer_id, total_orders, total_revenue, avg_order_value,
           (last_order - first_order)::INTEGER AS customer_lifespan_days, personal_delivery_rate_pct, revenue_rank,
           revenue_quartile, (population - at_least_as_large) / greatest(population - 1, 1) AS revenue_percentile
    FROM buyers
"""


def ltv_quartile_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue by customer revenue quartile."""
    return customers.ltv_quartile_breakdown(read_orders(spark, data_dir))


LTV_QUARTILE_BREAKDOWN_SQL = f"""{WITH_BUYERS}
    SELECT revenue_quartile, {_GROUP_TOTALS}, min(total_revenue) AS min_customer_revenue,
           max(total_revenue) AS max_customer_revenue, {_GROUP_SHARE} AS revenue_share_pct
    FROM buyers GROUP BY revenue_quartile
"""


def ltv_segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue share and delivery losses by customer value band."""
    return customers.ltv_segment_share(read_orders(spark, data_dir))


LTV_SEGMENT_SHARE_SQL = f"""{WITH_BUYERS}
    SELECT value_band, {_GROUP_TOTALS}, {sql.total("revenue_at_risk")} AS revenue_at_risk,
           {sql.percent("sum(total_orders - failed_deliveries)", "sum(total_orders)")} AS delivery_rate_pct,
           {_GROUP_SHARE} AS revenue_share_pct
    FROM {BANDED_BUYERS} GROUP BY value_band
"""


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 4 on recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm_scores(read_orders(spark, data_dir))


CUSTOMER_RFM_SCORES_SQL = f"""{WITH_BUYERS}
    SELECT customer_id, recency_days, total_orders, total_revenue,
           (1 + 4 * (rank() OVER (ORDER BY recency_days DESC) - 1) // population)::INTEGER AS recency_score,
           (1 + 4 * (rank() OVER (ORDER BY total_orders) - 1) // population)::INTEGER AS frequency_score,
           (1 + 4 * (rank() OVER (ORDER BY total_revenue) - 1) // population)::INTEGER AS monetary_score
    FROM buyers
"""


def lapsed_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-quartile customers with no orders in the last 180 days, with their last delivery status."""
    return customers.lapsed_top_customers(read_orders(spark, data_dir))


LAPSED_TOP_CUSTOMERS_SQL = f"""{WITH_BUYERS}
    SELECT customer_id, total_revenue, total_orders, failed_deliveries, last_order AS last_order_date,
           recency_days AS days_since_last_order, last_order_delivered
    FROM {sql.assign_bands("buyers", "total_revenue", Bands(("other", "top"), (Fraction(3, 4),)))}
    WHERE value_band = 'top' AND recency_days > 180
"""


def customer_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 customers by revenue with their cumulative share of total revenue."""
    return concentration.customer_pareto(read_orders(spark, data_dir))


CUSTOMER_PARETO_SQL = f"""{WITH_BUYERS}
    SELECT revenue_rank, customer_id, total_revenue AS revenue,
           {sql.percent("revenue_rank", "population")} AS pct_of_customers,
           {sql.percent("cumulative_revenue", sql.GRAND_TOTAL_REVENUE)} AS cumulative_revenue_pct
    FROM buyers ORDER BY total_revenue DESC, customer_id LIMIT 50
"""


def top_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue share of the top 20% of customers."""
    return concentration.top_customer_share(read_orders(spark, data_dir))


TOP_CUSTOMER_SHARE_SQL = f"""{WITH_BUYERS}
    SELECT count(*) AS customers, {sql.total("total_revenue")} AS revenue,
           {sql.percent(sql.total("total_revenue"), sql.GRAND_TOTAL_REVENUE)} AS revenue_share_pct
    FROM buyers WHERE revenue_rank * 5 <= population
"""


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative revenue share of the top 1% through 100% of customers."""
    return concentration.pareto_curve(read_orders(spark, data_dir))


PARETO_CURVE_SQL = f"""{WITH_BUYERS}
    SELECT top_pct::INTEGER AS top_pct, (len(largest_first) * top_pct + 99) // 100 AS customers,
           list_sum(largest_first[:customers])::DECIMAL(20, 2) AS revenue,
           largest_first[customers] AS lowest_customer_revenue,
           {sql.percent("revenue", "list_sum(largest_first)")} AS cumulative_revenue_pct
    FROM (SELECT list_reverse_sort(list(total_revenue)) AS largest_first, unnest(range(1, 101)) AS top_pct FROM totals)
    WHERE largest_first IS NOT NULL
"""


_WITH_VISITS = f"""
    WITH visits AS (
        SELECT customer_id, order_value, min({sql.MONTH}) OVER (PARTITION BY customer_id) AS cohort_month,
               date_diff('month', cohort_month, order_date)::INTEGER AS month_number
        FROM shop_orders
    )
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for each cohort, defined by first-purchase month."""
    return cohorts.cohort_retention(read_orders(spark, data_dir))


COHORT_RETENTION_SQL = f"""{_WITH_VISITS}
    SELECT *, {sql.percent("active_customers", "cohort_size")} AS retention_rate_pct
    FROM (SELECT cohort_month, month_number, count(DISTINCT customer_id) AS active_customers FROM visits GROUP BY ALL)
    JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY ALL) USING (cohort_month)
"""


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by months since first purchase, pooled across all cohorts."""
    return cohorts.retention_curve(read_orders(spark, data_dir))


RETENTION_CURVE_SQL = f"""{_WITH_VISITS}, ages AS (
        SELECT DISTINCT customer_id, date_diff('month', cohort_month, {sql.MAX_ORDER_DATE}) AS age FROM visits
    )
    SELECT *, {sql.percent("active_customers", "eligible_customers")} AS retention_rate_pct
    FROM (
        SELECT point::INTEGER AS month_number, (SELECT count(*) FROM ages WHERE age >= point) AS eligible_customers,
               (SELECT count(DISTINCT customer_id) FROM visits WHERE visits.month_number = point) AS active_customers
        FROM (SELECT unnest(generate_series(0, max(age))) AS point FROM ages)
    )
"""


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's cumulative revenue per customer by months since first purchase."""
    return cohorts.cohort_lifetime_value(read_orders(spark, data_dir))


COHORT_LIFETIME_VALUE_SQL = f"""{_WITH_VISITS}
    SELECT cohort_month, month_number, cohort_size, revenue,
           (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_number))::DECIMAL(20, 2) AS cumulative_revenue,
           {sql.quotient("cumulative_revenue", "cohort_size", 20, 2)} AS cumulative_revenue_per_customer
    FROM (SELECT cohort_month, month_number, {sql.REVENUE} AS revenue FROM visits GROUP BY ALL)
    JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY ALL) USING (cohort_month)
"""


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative repurchase rate by days since the previous order, for successful and failed deliveries."""
    return cohorts.repurchase_curve(read_orders(spark, data_dir))


REPURCHASE_CURVE_SQL = f"""
    WITH visits AS (SELECT customer_id, order_date, min(delivered) = 0 AS had_failure FROM shop_orders GROUP BY ALL),
    lengths AS (
        SELECT visit.had_failure, (coalesce(later.order_date, {sql.MAX_ORDER_DATE}) - visit.order_date)::INTEGER AS days,
               count(*) AS waits, count(later.order_date) AS reorders
        FROM visits visit
        ASOF LEFT JOIN visits later ON visit.customer_id = later.customer_id AND visit.order_date < later.order_date
        GROUP BY ALL
    )
    SELECT *, 1 - product(1 - reorders / waiting) OVER (PARTITION BY had_failure ORDER BY days) AS reordered_share
    FROM (
        SELECT had_failure, days,
               (SELECT sum(waits)::BIGINT FROM lengths WHERE had_failure = own.had_failure AND days >= own.days)
                   AS waiting,
               reorders
        FROM lengths own WHERE reorders > 0
    )
"""


def repeat_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 90-day repeat purchase rate and revenue by whether the customer's first delivery failed."""
    return cohorts.repeat_after_failure(read_orders(spark, data_dir))


REPEAT_AFTER_FAILURE_SQL = f"""
    WITH starts AS (
        SELECT customer_id AS buyer, min(order_date) AS start_day,
               first(delivered ORDER BY order_date, order_id) AS first_delivered
        FROM shop_orders GROUP BY customer_id HAVING start_day + 90 <= {sql.MAX_ORDER_DATE}
    )
    SELECT first_delivered, count(DISTINCT buyer) AS customers, count(DISTINCT customer_id) AS repeat_customers,
           {sql.percent("repeat_customers", "customers")} AS repeat_rate_pct, {sql.REVENUE} AS repeat_revenue,
           {sql.quotient("repeat_revenue", "customers", 20, 2)} AS repeat_revenue_per_customer
    FROM starts LEFT JOIN shop_orders ON customer_id = buyer AND order_date - start_day BETWEEN 1 AND 90
    GROUP BY first_delivered
"""
