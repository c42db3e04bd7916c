"""Forecast daily orders and revenue per category several weeks ahead.

A category's forecast is the product of the current overall daily order level, the weekday weight, the category's
share of orders and, for revenue, its mean order value. Only the level is estimated from recent weeks. The other
three change slowly and are estimated from a long history, which reduces noise in small categories.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, datediff, explode, least, lit, when

from orderlens.functions.dates import weekday_number
from orderlens.functions.money import to_dollars
from orderlens.models import training
from orderlens.operators.tally import aggregate_measures
from orderlens.sources.scratch import materialize

# A whole number of weeks, so the level needs no weekday adjustment.
LEVEL_DAYS = 28
# Half-life of the exponential decay applied to orders when estimating shares and mean values.
_HALF_LIFE_DAYS = 180
# Keep weights above zero so that a long-inactive category still has a mean order value.
_MIN_WEIGHT = 1e-9


def forecast_demand(orders: DataFrame, cutoff: date, days: int = 28) -> DataFrame:
    """Forecast the ``days`` after the cutoff for each category, using only orders and categories seen by the cutoff.

    ``naive_orders`` and ``naive_revenue`` are a baseline that repeats the category's recent daily mean.
    """
    age_days = datediff(lit(cutoff), "order_date")
    history = (
        aggregate_measures(
            orders.filter(col("order_date") <= cutoff), "product_category", "order_date"
        )
        .withColumns({"age": age_days, "weekday": weekday_number()})
        .withColumn("weight", F.pow(0.5, col("age") / _HALF_LIFE_DAYS) + _MIN_WEIGHT)
    )

    def decayed_sum(measure: Column) -> Column:
        return F.sum(measure * col("weight"))

    def recent_sum(measure: str) -> Column:
        return F.sum(when(col("age") < LEVEL_DAYS, col(measure)).otherwise(0))

    # Add-one smoothing prevents a short history from giving any weekday zero weight.
    weekday_counts = [
        decayed_sum(when(col("weekday") == day, col("orders")).otherwise(0)) + 1
        for day in range(7)
    ]
    weekday_weights = history.agg(
        array(
            *[7 * count / (decayed_sum(col("orders")) + 7) for count in weekday_counts]
        )
    ).scalar()
    categories = history.groupBy("product_category").agg(
        decayed_sum(col("orders")).alias("faded_orders"),
        (decayed_sum(col("cents")) / decayed_sum(col("orders")) / 100).alias(
            "mean_value"
        ),
        recent_sum("orders").alias("recent_orders"),
        recent_sum("cents").alias("recent_cents"),
        F.max("age").alias("age"),
    )
    global_window = Window.partitionBy()
    level = F.sum("recent_orders").over(global_window) / least(
        F.max("age").over(global_window) + 1, lit(LEVEL_DAYS)
    )
    forecast_dates = array(
        *[lit(cutoff + timedelta(offset)) for offset in range(1, days + 1)]
    )
    return (
        categories.withColumn(
            "daily_orders",
            level * col("faded_orders") / F.sum("faded_orders").over(global_window),
        )
        .withColumn("order_date", explode(forecast_dates))
        .withColumn(
            "forecast_orders", col("daily_orders") * weekday_weights[weekday_number()]
        )
        .select(
            "product_category",
            "order_date",
            "forecast_orders",
            (col("forecast_orders") * col("mean_value")).alias("forecast_revenue"),
            (col("recent_orders") / LEVEL_DAYS).alias("naive_orders"),
            (col("recent_cents") / 100 / LEVEL_DAYS).alias("naive_revenue"),
        )
    )


def backtest_demand(
    orders: DataFrame, folder: str, days: int = 28, cutoff: date | None = None
) -> DataFrame:
    """Return forecasts and actuals for a holdout of ``days``, and write the mean absolute errors to ``folder``."""
    daily = materialize(aggregate_measures(orders, "product_category", "order_date"))
    forecast = forecast_demand(
        daily, cutoff or training.holdout_cutoff(daily, days), days
    )
    comparison = materialize(
        forecast.join(daily, ["product_category", "order_date"], "left")
        .fillna(0, ["orders", "cents"])
        .withColumns(
            {"actual_orders": col("orders"), "actual_revenue": to_dollars("cents")}
        )
    )
    errors = [
        avg(F.abs(col(f"{method}_{measure}") - col(f"actual_{measure}"))).alias(
            f"{method}_{measure}_error"
        )
        for measure in ("orders", "revenue")
        for method in ("forecast", "naive")
    ]
    training.report_metrics(comparison.agg(F.count("*").alias("rows"), *errors), folder)
    return comparison.select(
        "product_category",
        "order_date",
        "actual_orders",
        "actual_revenue",
        "forecast_orders",
        "forecast_revenue",
    ).orderBy("product_category", "order_date")
