"""Breakdowns of unvalidated orders by category, payment method, delivery status, time and customer.

The input is not cleaned, so duplicate rows, negative values and invalid flags are included. Nulls are excluded from
the metrics that depend on them, and rows with a null grouping key are excluded from that breakdown.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    floor,
    inline,
    lit,
    struct,
    when,
)

from orderlens.functions.bands import SPEND_TIERS, Bands
from orderlens.functions.dates import (
    SECONDS_PER_DAY,
    truncate_to_day,
    month_label,
    month_start,
    seconds_between,
)
from orderlens.functions.money import (
    TOTAL_TYPE,
    mean_dollars,
    percent,
    ratio,
    to_dollars,
    unrounded_mean_dollars,
)
from orderlens.operators.distribution import (
    value_counts,
    percentile,
    running_totals,
    with_band,
)
from orderlens.operators.tally import grand_total, aggregate_measures

DELIVERY_STATUSES = {1: "Delivered", 0: "Not Delivered"}


def _aggregate_by_non_null_key(sheet: DataFrame, key: str) -> DataFrame:
    return aggregate_measures(sheet.filter(col(key).isNotNull()), key)


def _order_value_metrics(revenue_alias: str = "total_revenue") -> list[Column]:
    return [
        to_dollars("cents").alias(revenue_alias),
        unrounded_mean_dollars("cents", "valued_orders").alias("avg_order_value"),
        col("valued_orders").alias("order_count"),
    ]


def delivery_by(sheet: DataFrame, key: str) -> DataFrame:
    """Return the delivery rate per ``key``, highest first."""
    return (
        _aggregate_by_non_null_key(sheet, key)
        .select(
            key,
            col("deliveries").alias("delivered_count"),
            col("flagged_orders").alias("total"),
            percent("deliveries", "flagged_orders", digits=10, places=2).alias(
                "delivery_rate_pct"
            ),
        )
        .orderBy(desc("delivery_rate_pct"), key)
    )


def revenue_by(sheet: DataFrame, key: str) -> DataFrame:
    """Return revenue, unrounded mean order value and order count per ``key``, highest revenue first."""
    return (
        _aggregate_by_non_null_key(sheet, key)
        .select(key, *_order_value_metrics())
        .orderBy(desc("total_revenue"), key)
    )


def payment_distribution(sheet: DataFrame) -> DataFrame:
    """Count orders per payment method, most frequent first. Shares are of all rows, including null methods."""
    return (
        aggregate_measures(sheet, "payment_method")
        .select(
            "payment_method",
            col("orders").alias("order_count"),
            percent("orders", grand_total("orders"), digits=5, places=2).alias(
                "share_pct"
            ),
        )
        .filter(col("payment_method").isNotNull())
        .orderBy(desc("order_count"), "payment_method")
    )


def category_distribution(sheet: DataFrame) -> DataFrame:
    """Count orders per category, most frequent first. Shares are of rows with a non-null category."""
    return (
        _aggregate_by_non_null_key(sheet, "product_category")
        .select(
            "product_category",
            col("orders").alias("order_count"),
            percent("orders", grand_total("orders")).alias("share_pct"),
            F.count("*").over(Window.partitionBy()).alias("total_categories"),
        )
        .orderBy(desc("order_count"), "product_category")
    )


def delivery_status(sheet: DataFrame) -> DataFrame:
    """Count orders per delivery status, always listing both. Shares are of rows with a non-null ``delivered`` flag."""
    status_counts = [
        struct(
            lit(status).alias("status"),
            coalesce(
                F.sum(when(col("delivered") == flag, col("orders"))), lit(0)
            ).alias("order_count"),
        )
        for flag, status in DELIVERY_STATUSES.items()
    ]
    return (
        _aggregate_by_non_null_key(sheet, "delivered")
        .agg(array(*status_counts).alias("counts"), F.sum("orders").alias("flagged"))
        .select(inline("counts"), "flagged")
        .select(
            "status",
            "order_count",
            percent("order_count", "flagged", digits=5, places=2).alias("share_pct"),
        )
    )


def revenue_by_delivery(sheet: DataFrame) -> DataFrame:
    """Return revenue, unrounded mean order value and order count for delivered and undelivered orders."""
    status = when(col("delivered") == 1, DELIVERY_STATUSES[1]).otherwise(
        DELIVERY_STATUSES[0]
    )
    status_totals_df = aggregate_measures(
        sheet.filter(col("delivered").isin(*DELIVERY_STATUSES)), "delivered"
    )
    return status_totals_df.select(
        status.alias("status"), *_order_value_metrics()
    ).orderBy("status")


def _aggregate_by_day(sheet: DataFrame) -> DataFrame:
    return aggregate_measures(
        sheet.filter(col("order_date").isNotNull()),
        truncate_to_day().alias("order_date"),
    )


def daily_series(sheet: DataFrame) -> DataFrame:
    """Return revenue and mean order value per day.

    ``order_volume`` counts all rows, while ``order_count`` counts only those with a non-null order value.
    """
    revenue, mean, count = _order_value_metrics("daily_revenue")
    daily_df = _aggregate_by_day(sheet).select(
        "order_date", revenue, count, mean, col("orders").alias("order_volume")
    )
    return daily_df.orderBy("order_date")


def daily_revenue_stats(sheet: DataFrame) -> DataFrame:
    """Return the mean, maximum and minimum daily revenue across days that have orders."""
    return _aggregate_by_day(sheet).agg(
        F.count("*").alias("days_with_orders"),
        mean_dollars(F.sum("cents"), F.count("*"), TOTAL_TYPE).alias(
            "avg_daily_revenue"
        ),
        to_dollars(F.max("cents")).alias("max_daily_revenue"),
        to_dollars(F.min("cents")).alias("min_daily_revenue"),
    )


def date_coverage(sheet: DataFrame) -> DataFrame:
    """Return the first and last ``order_date`` and the number of full 24-hour periods between them."""
    first = F.min("order_date")
    last = F.max("order_date")
    days = floor(seconds_between(first, last) / SECONDS_PER_DAY)
    return sheet.agg(
        first.alias("first_date"),
        last.alias("last_date"),
        days.cast("int").alias("days_covered"),
    )


def monthly_summary(sheet: DataFrame) -> DataFrame:
    """Return revenue, order count, mean order value, distinct customers and deliveries per calendar month."""
    customer_months_df = aggregate_measures(
        sheet.filter(col("order_date").isNotNull()),
        month_start().alias("month"),
        "customer_id",
    )
    return (
        aggregate_measures(
            customer_months_df, "month", unique_customers=F.count("customer_id")
        )
        .orderBy("month")
        .select(
            month_label("month").alias("year_month"),
            to_dollars("cents").alias("total_revenue"),
            col("valued_orders").alias("order_count"),
            mean_dollars("cents", "valued_orders").alias("avg_order_value"),
            "unique_customers",
            col("deliveries").alias("delivered_count"),
        )
    )


def customer_overview(sheet: DataFrame) -> DataFrame:
    """Return the distinct customer count, total row count and mean rows per customer."""
    return aggregate_measures(
        aggregate_measures(sheet, "customer_id"),
        unique_customers=F.count("customer_id"),
    ).select(
        "unique_customers",
        col("orders").alias("total_orders"),
        ratio("orders", "unique_customers", digits=20, places=2).alias(
            "avg_orders_per_customer"
        ),
    )


def _select_spending_metrics(customers_df: DataFrame) -> DataFrame:
    return customers_df.select(
        "customer_id",
        col("valued_orders").alias("order_count"),
        to_dollars("cents").alias("total_spent"),
        mean_dollars("cents", "valued_orders").alias("avg_order_value"),
    )


def customer_spending(sheet: DataFrame) -> DataFrame:
    """Return order count, total spend and mean order value per customer."""
    return _select_spending_metrics(_aggregate_by_non_null_key(sheet, "customer_id"))


def top_customers(sheet: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` customers by total spend, breaking ties by lowest customer ID."""
    return _select_spending_metrics(
        _aggregate_by_non_null_key(sheet, "customer_id")
        .orderBy(desc("cents"), "customer_id")
        .limit(count)
    )


def customer_value_stats(sheet: DataFrame) -> DataFrame:
    """Return the mean, exact median and maximum of total spend per customer."""
    return running_totals(
        value_counts(_aggregate_by_non_null_key(sheet, "customer_id"), "cents")
    ).agg(
        mean_dollars(F.max("sum_all"), F.max("population"), TOTAL_TYPE).alias(
            "avg_ltv"
        ),
        to_dollars(percentile(Fraction(1, 2))).alias("median_ltv"),
        to_dollars(F.max("value")).alias("max_ltv"),
    )


def spend_tiers(sheet: DataFrame, tiers: Bands = SPEND_TIERS) -> DataFrame:
    """Return each customer's total spend and tier. The default tiers are the low, mid and high tertiles."""
    return with_band(
        _aggregate_by_non_null_key(sheet, "customer_id"), "cents", tiers
    ).select(
        "customer_id",
        to_dollars("cents").alias("total_spent"),
        tiers.label("band").alias("tier"),
    )
