"""Sketch-based approximations with stated error bounds, for when the exact reports are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    split,
    substring_index,
)

from orderlens.functions.bands import ORDER_VALUE_BANDS, Bands
from orderlens.functions.dates import month_label, month_start
from orderlens.functions.money import PRICE_TYPE, to_cents, to_dollars
from orderlens.operators.ranking import with_cuts_reached
from orderlens.operators.tally import metric_columns, aggregate_measures
from orderlens.sources.scratch import materialize

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
_SKETCH_SIZE_LOG2 = 14
# One task merges all percentile sketches of a group, so inputs are coalesced to at most this many partitions.
_MAX_SKETCHES = 20_000
# Spark's percentile sketch can be off by nearly twice its nominal error, so request a much tighter bound.
_SAFETY_FACTOR = 10


def _approx_percentiles(
    value: Column | str, fractions: Sequence[float], rank_error: float
) -> Column:
    """Build an aggregate expression for approximate percentiles, accurate to within ``rank_error``."""
    fractions_array = split(
        lit(",".join(repr(float(fraction)) for fraction in fractions)), ","
    ).cast("array<double>")
    return percentile_approx(
        value, fractions_array, math.ceil(_SAFETY_FACTOR / rank_error)
    )


def approx_value_percentiles(
    orders: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 90),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate order value percentiles to within ``rank_error``, per category and overall (null category)."""
    estimates = _approx_percentiles(
        "cents", [percent / 100 for percent in percents], rank_error
    )
    return (
        orders.select("product_category", to_cents("order_value").alias("cents"))
        .coalesce(_MAX_SKETCHES)
        .rollup("product_category")
        .agg(count("*").alias("orders"), estimates.alias("estimates"))
        .select(
            "product_category",
            "orders",
            posexplode("estimates").alias("place", "cents"),
        )
        .select(
            "product_category",
            lit(list(percents))[col("place")].alias("percent"),
            "orders",
            to_dollars("cents", PRICE_TYPE).alias("approx_value"),
        )
        .orderBy("product_category", "percent")
    )


def approx_order_value_bands(
    orders: DataFrame, bands: Bands = ORDER_VALUE_BANDS, rank_error: float = 0.001
) -> DataFrame:
    """Return every value band, even if empty, with an estimated ``lower_bound`` and exact metrics for that bound."""
    cents = to_cents("order_value")
    estimates = (
        orders.coalesce(_MAX_SKETCHES)
        .agg(_approx_percentiles(cents, bands.cuts, rank_error))
        .first()[0]
    )
    # Collect the bounds once so that the reported bounds match those used to assign orders to bands.
    lower_bounds = estimates or [0] * len(bands.cuts)
    all_bands_df = orders.sparkSession.range(0, len(bands.labels), 1, 1).select(
        col("id").cast("int").alias("band")
    )
    band_totals_df = aggregate_measures(
        orders, bands.number(cents, lit(lower_bounds)).alias("band")
    )
    return (
        aggregate_measures(
            band_totals_df.unionByName(all_bands_df, allowMissingColumns=True), "band"
        )
        .orderBy("band")
        .select(
            bands.label("band").alias("value_band"),
            to_dollars(lit([0, *lower_bounds])[col("band")], PRICE_TYPE).alias(
                "lower_bound"
            ),
            "orders",
            *metric_columns("total_revenue", "failed_deliveries"),
        )
    )


def approx_customer_percentile(orders: DataFrame, error: float = 0.005) -> DataFrame:
    """Return each customer's exact revenue and the fraction of customers at or below it, to within ``error``.

    Revenues are looked up in a short list of estimated percentile boundaries, which avoids a global sort.
    """
    customers_df = materialize(
        aggregate_measures(orders, "customer_id").select("customer_id", "cents")
    )
    num_steps = math.ceil(2 / error)
    fractions = [step / num_steps for step in range(1, num_steps + 1)]
    boundaries = (
        customers_df.coalesce(_MAX_SKETCHES)
        .agg(_approx_percentiles("cents", fractions, error / 2))
        .first()[0]
    )
    return with_cuts_reached(
        customers_df, "step", col("cents"), boundaries or [], "bigint"
    ).select(
        "customer_id",
        *metric_columns("total_revenue"),
        (col("step") / num_steps).alias("approx_percentile"),
    )


def customer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of customers (at most 16 KiB) per category and month."""
    return orders.groupBy("product_category", month_start().alias("month")).agg(
        count("*").alias("orders"),
        hll_sketch_agg("customer_id", _SKETCH_SIZE_LOG2).alias("sketch"),
    )


def approx_active_customers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers from ``customer_sketches`` per month, year and overall, by category and in total."""
    month = month_label("month")
    customer_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches_df.withColumn(
            "period", explode(array(month, substring_index(month, "-", 1), lit("all")))
        )
        .groupingSets(
            [["period", "product_category"], ["period"]], "period", "product_category"
        )
        .agg(F.sum("orders").alias("orders"), customer_count.alias("approx_customers"))
        .orderBy("period", "product_category")
    )
