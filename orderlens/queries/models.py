"""Models trained on the orders table. Predictive models are evaluated on a holdout of the most recent days."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.models import (
    customer_outlook,
    decomposition,
    delivery_risk,
    demand,
    recommendations,
    risk_factors,
    root_causes,
    segments,
)
from orderlens.sources.scratch import Scratch
from orderlens.sources.tables import read_orders


def spend_tier_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into low, mid and high spend tiers, with boundaries learned from the data."""
    return segments.spend_tier_clusters(read_orders(spark, data_dir))


def customer_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_behaviour_segments(
        read_orders(spark, data_dir), Scratch(spark).folder
    )


def adjusted_failure_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of category, payment method and weekday on failure, each adjusted for the other two."""
    return risk_factors.adjusted_failure_factors(read_orders(spark, data_dir))


def failure_root_cause_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a short list of interpretable rules for the segments where delivery failures concentrate."""
    return root_causes.failure_root_cause_segments(read_orders(spark, data_dir))


def delivery_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last 90 days of orders for delivery failure risk with a model trained on earlier orders."""
    return delivery_risk.backtest_failure_model(
        read_orders(spark, data_dir), Scratch(spark).folder
    )


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted repeat purchase probability and actual outcome for the 90-day holdout."""
    return customer_outlook.backtest_return_model(
        read_orders(spark, data_dir), Scratch(spark).folder
    )


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual revenue for the 90-day holdout."""
    return customer_outlook.backtest_value_model(
        read_orders(spark, data_dir), Scratch(spark).folder
    )


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily orders and revenue per category for the 28-day holdout."""
    return demand.backtest_demand(read_orders(spark, data_dir), Scratch(spark).folder)


def category_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top three recommended categories and actual purchases for the 90-day holdout."""
    return recommendations.backtest_recommendations(
        read_orders(spark, data_dir), Scratch(spark).folder
    )


def revenue_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily revenue per category and overall into trend, weekday and seasonal components, flagging spikes."""
    return decomposition.revenue_decomposition(read_orders(spark, data_dir))


REVENUE_DECOMPOSITION_SQL = """
    WITH sales AS (
        SELECT product_category, order_date, sum(order_value) AS revenue FROM shop_orders
        GROUP BY GROUPING SETS ((product_category, order_date), (order_date))
    ), days AS (
        SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM sales
    ), filled AS (
        SELECT series.product_category, days.order_date, coalesce(revenue, 0)::DECIMAL(20, 2) AS revenue
        FROM (SELECT DISTINCT product_category FROM sales) series CROSS JOIN days
        LEFT JOIN sales
          ON sales.order_date = days.order_date AND sales.product_category IS NOT DISTINCT FROM series.product_category
    ), trended AS (
        SELECT *, avg(revenue) OVER (
            PARTITION BY product_category ORDER BY order_date ROWS BETWEEN 182 PRECEDING AND 182 FOLLOWING
        ) AS trend
        FROM filled
    ), weekly AS (
        SELECT *, coalesce(sum(revenue) OVER alike / nullif(sum(trend) OVER alike, 0), 1) AS weekday_factor
        FROM trended WINDOW alike AS (PARTITION BY product_category, dayofweek(order_date))
    ), seasonal AS (
        SELECT *, coalesce(sum(revenue) OVER alike / nullif(sum(trend * weekday_factor) OVER alike, 0), 1)
                      AS season_factor
        FROM weekly WINDOW alike AS (PARTITION BY product_category, month(order_date))
    )
    SELECT *, revenue - expected_revenue
              > greatest(0.01, 3 * sqrt(avg((revenue - expected_revenue) ** 2) OVER (PARTITION BY product_category)))
              AS spike
    FROM (SELECT *, trend * weekday_factor * season_factor AS expected_revenue FROM seasonal)
"""
