"""The additive measures from which the reports are derived.

Additive measures can be re-aggregated. Reports built on ``aggregate_measures`` therefore accept either order rows or
a finer-grained aggregate that still has their grouping columns. This lets a batch job feed many reports from one scan
and a streaming job maintain running totals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from orderlens.functions.money import mean_dollars, percent, to_dollars

# Maps each measure to the SQL expression for a single order's contribution.
MEASURES = {
    "cents": "bigint(order_value * 100)",
    "deliveries": "delivered",
    "orders": "1",
    "valued_orders": "int(order_value IS NOT NULL)",
    "flagged_orders": "int(delivered IS NOT NULL)",
    "failures": "int(delivered = 0)",
    "failed_cents": "if(delivered = 0, bigint(order_value * 100), 0)",
}


def measure_sql(rows: DataFrame, name: str) -> str:
    """Return the per-row SQL expression for one of the ``MEASURES``, for either order rows or pre-aggregated rows."""
    return name if set(MEASURES) <= set(rows.columns) else MEASURES[name]


def aggregate_measures(
    rows: DataFrame, *keys: Column | str, **aggregates: Column
) -> DataFrame:
    """Sum the ``MEASURES`` by ``keys``, replacing null sums with zero, and compute any extra named aggregates.

    Spark partially aggregates the sums before the shuffle, so key skew does not matter. It also prunes the measures
    that a report does not use, along with their source columns.
    """
    sums = [
        expr(f"coalesce(sum({measure_sql(rows, name)}), 0) AS {name}")
        for name in MEASURES
    ]
    return rows.groupBy(*keys).agg(
        *sums, *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )


def negate_measures(aggregated_df: DataFrame) -> DataFrame:
    """Negate all measures, so that adding the result retracts the original aggregate."""
    return aggregated_df.withColumns({name: -col(name) for name in MEASURES})


def grand_total(measure: str) -> Column:
    """Sum a measure over all rows of a report using an unpartitioned window.

    Use only on aggregates by low-cardinality keys, such as date or category, never by customer.
    """
    return F.sum(measure).over(Window.partitionBy())


def metric_columns(*names: str, **aliases: str) -> list[Column]:
    """Build metric columns for an aggregate of valid orders, by metric name or as ``alias="metric_name"``."""
    definitions = {
        "total_orders": lambda: col("orders"),
        "total_revenue": lambda: to_dollars("cents"),
        "avg_order_value": lambda: mean_dollars("cents", "orders"),
        "delivery_rate_pct": lambda: percent("deliveries", "orders"),
        "failed_deliveries": lambda: col("failures"),
        "failure_rate_pct": lambda: percent("failures", "orders"),
        "revenue_at_risk": lambda: to_dollars("failed_cents"),
    }
    metrics_by_alias = {name: name for name in names} | aliases
    return [
        definitions[metric]().alias(name) for name, metric in metrics_by_alias.items()
    ]
