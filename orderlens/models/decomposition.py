"""Decompose daily revenue into trend, weekday, seasonal and spike components to separate growth from demand spikes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    greatest,
    lit,
    month,
    sequence,
    sqrt,
    try_divide,
    unix_date,
)

from orderlens.functions.dates import weekday_number
from orderlens.functions.money import to_dollars
from orderlens.operators.tally import aggregate_measures
from orderlens.sources.scratch import materialize

_MIN_SPIKE_DOLLARS = 0.01


def _daily_series(orders: DataFrame) -> DataFrame:
    """Return zero-filled daily ``cents`` over the full order date range, per category and overall (null category)."""
    keys = ["product_category", "order_date"]
    epoch_day = unix_date("order_date")
    daily = materialize(aggregate_measures(orders, *keys).select(*keys, "cents"))
    daily = daily.withColumn(
        "product_category", explode(array("product_category", lit(None)))
    )
    calendar = daily.agg(sequence(F.min(epoch_day), F.max(epoch_day))).scalar()
    series = daily.select("product_category").distinct().withColumn("days", calendar)
    zero_rows = series.withColumn("day", explode("days")).select(
        keys[0], date_from_unix_date("day"), lit(0)
    )
    return daily.union(zero_rows).groupBy(keys).agg(F.sum("cents").alias("cents"))


def revenue_decomposition(
    orders: DataFrame, half_window_days: int = 182, spike_deviations: float = 3.0
) -> DataFrame:
    """Return revenue, ``trend``, weekday and seasonal factors, expected revenue and ``spike`` per series and day.

    The trend is a centred moving average over ``half_window_days`` on either side. The weekday factor is fitted after
    the trend and the monthly factor after both, so ``expected_revenue`` sums to each series' actual revenue. A day is a
    spike if its residual exceeds ``spike_deviations`` times the series' RMSE. Windows are partitioned by series.
    """
    series_window = Window.partitionBy("product_category")
    revenue = col("cents") / 100
    trend_window = series_window.orderBy("order_date").rowsBetween(
        -half_window_days, half_window_days
    )

    def period_factor(period: Column, baseline: Column) -> Column:
        window = Window.partitionBy("product_category", period)
        return coalesce(
            try_divide(F.sum(revenue).over(window), F.sum(baseline).over(window)),
            lit(1.0),
        )

    residual = revenue - col("expected_revenue")
    threshold = greatest(
        lit(_MIN_SPIKE_DOLLARS),
        spike_deviations * sqrt(avg(residual * residual).over(series_window)),
    )
    return (
        _daily_series(orders)
        .withColumn("revenue", to_dollars("cents"))
        .withColumn(
            "trend",
            F.sum("cents").over(trend_window) / count("*").over(trend_window) / 100,
        )
        .withColumn("weekday_factor", period_factor(weekday_number(), col("trend")))
        .withColumn(
            "season_factor",
            period_factor(month("order_date"), col("trend") * col("weekday_factor")),
        )
        .withColumn(
            "expected_revenue",
            col("trend") * col("weekday_factor") * col("season_factor"),
        )
        .withColumn("spike", residual > threshold)
        .drop("cents")
    )
