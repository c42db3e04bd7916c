"""Headline metrics for an orders table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from orderlens.functions.dates import month_start
from orderlens.operators.cohorts import active_months, retention_of
from orderlens.operators.concentration import revenue_levels, top_share_of_levels
from orderlens.operators.delivery import worst_failure_cells
from orderlens.operators.revenue import lost_revenue_share
from orderlens.operators.tally import aggregate_measures
from orderlens.sources.scratch import materialize


def _as_scalar_struct(df: DataFrame) -> Column:
    # A scalar subquery requires df to have at most one row.
    return df.select(struct("*")).scalar()


def key_findings(orders: DataFrame) -> DataFrame:
    """Return a single row of headline metrics.

    Includes lost revenue, the category and month with the highest failure rate, the revenue share of the top 20% of
    customers, and the cohort with the lowest second-month retention.
    """
    category_months_df = materialize(
        aggregate_measures(
            orders, "product_category", month_start().alias("order_date")
        )
    )
    customers_df = materialize(active_months(orders).select("cents", "months"))
    lowest_retention_df = (
        retention_of(customers_df)
        .filter(col("month_number") == 1)
        .orderBy("retention_rate_pct", "cohort_month")
        .limit(1)
    )
    lost_revenue_df = lost_revenue_share(category_months_df)
    return lost_revenue_df.withColumns(
        {
            "worst": _as_scalar_struct(
                worst_failure_cells(category_months_df, count=1, min_orders=1)
            ),
            "top_fifth": _as_scalar_struct(
                top_share_of_levels(revenue_levels(customers_df))
            ),
            "weakest": _as_scalar_struct(lowest_retention_df),
        }
    ).select(
        *lost_revenue_df.columns,
        col("worst.product_category").alias("worst_category"),
        col("worst.year_month").alias("worst_month"),
        col("worst.failure_rate_pct").alias("worst_failure_rate_pct"),
        col("top_fifth.revenue_share_pct").alias("top_fifth_revenue_share_pct"),
        col("weakest.cohort_month").alias("weakest_cohort"),
        col("weakest.retention_rate_pct").alias("weakest_retention_pct"),
    )
