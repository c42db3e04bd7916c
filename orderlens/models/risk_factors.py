"""Estimate the separate effects of category, payment method and weekday on delivery failure.

An order's expected failures are the overall failure rate times one factor for each of its three levels. The
factors are found by iterative proportional fitting, which needs only the order counts per combination of levels.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderlens.functions.dates import weekday_name, weekday_number
from orderlens.operators.tally import aggregate_measures
from orderlens.sources.scratch import Scratch
from orderlens.sources.tables import create_small_dataframe

DIMENSIONS = ("product_category", "payment_method", "weekday")
_OUTPUT_SCHEMA = "dimension string, level string, total_orders bigint, failed_deliveries bigint, risk_factor double"


def _level_totals(
    counts: DataFrame, dimension: str, factor_dfs: dict[str, DataFrame]
) -> list[dict]:
    """Return orders, failures and ``exposure`` (orders times their factors) for each level of a dimension.

    The factor tables have known sizes, so Spark broadcasts them if they are small and shuffles them otherwise.
    """
    for name, factor_df in factor_dfs.items():
        counts = counts.join(factor_df, name)
    exposure = math.prod(
        (col(f"{name}_factor") for name in factor_dfs), start=col("orders")
    )
    sums = [
        F.sum("orders").alias("orders"),
        F.sum("failures").alias("failures"),
        F.sum(exposure).alias("exposure"),
    ]
    return counts.groupBy(col(dimension).alias("name")).agg(*sums).toArrow().to_pylist()


def adjusted_failure_factors(
    orders: DataFrame, tolerance: float = 1e-9, max_passes: int = 100
) -> DataFrame:
    """Return each level's ``risk_factor``: a multiplier on the overall failure rate, adjusted for other dimensions.

    Each step runs one aggregation over the materialized counts and collects only one row per level to the driver.
    """
    spark = orders.sparkSession
    factors = {name: {} for name in DIMENSIONS}
    factor_dfs = {}
    rows = []
    combinations = aggregate_measures(
        orders, "product_category", "payment_method", weekday_number().alias("weekday")
    )
    with Scratch(spark) as scratch:
        counts = scratch.keep(
            combinations.withColumn("weekday", weekday_name("weekday"))
        )
        base_rate = counts.agg(F.sum("failures") / F.sum("orders")).first()[0]
        for _ in range(max_passes):
            rows, max_delta = [], 0.0
            for dimension, level_factors in factors.items():
                for level in _level_totals(counts, dimension, factor_dfs):
                    old_factor, expected = (
                        level_factors.get(level["name"], 1.0),
                        base_rate * level["exposure"],
                    )
                    level_factors[level["name"]] = new_factor = (
                        old_factor * level["failures"] / expected
                        if expected
                        else old_factor
                    )
                    max_delta = max(max_delta, abs(new_factor - old_factor))
                    rows.append(
                        (
                            dimension,
                            level["name"],
                            level["orders"],
                            level["failures"],
                            new_factor,
                        )
                    )
                factor_dfs[dimension] = create_small_dataframe(
                    spark,
                    [*level_factors.items()],
                    f"{dimension} string, {dimension}_factor double",
                )
            if max_delta <= tolerance:
                break
    return create_small_dataframe(spark, rows, _OUTPUT_SCHEMA)
