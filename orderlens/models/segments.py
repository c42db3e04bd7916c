"""K-means customer segmentation: three spend tiers, and recency, frequency and monetary (RFM) segments."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    lit,
    log1p,
    stddev_pop,
    when,
)

from orderlens.functions.bands import SPEND_TIERS
from orderlens.functions.money import truncating_div
from orderlens.models import kmeans
from orderlens.operators.customers import recency_frequency_spending
from orderlens.operators.distribution import (
    value_counts,
    lowest_reaching,
    running_totals,
    value_at,
)
from orderlens.operators.tally import metric_columns, aggregate_measures
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import create_small_dataframe

_INITIAL_TIER_PERCENTILES = (Fraction(1, 6), Fraction(1, 2), Fraction(5, 6))
_RFM_FEATURES = ("recency", "frequency", "spending")
_MODEL_SCHEMA = "means array<double>, scales array<double>, centres array<array<double>>, numbers array<int>"


def _log_revenue(cents: Column) -> Column:
    return log1p(cents / 100)


def _log_revenue_percentile(fraction: Fraction) -> Column:
    """Build an aggregate over ``running_totals`` of cents that interpolates a percentile on the log scale."""
    scaled_index = (col("population") - 1) * fraction.numerator
    lower = _log_revenue(value_at(truncating_div(scaled_index, fraction.denominator)))
    upper = _log_revenue(lowest_reaching(fraction))
    return (
        lower
        + (upper - lower)
        * F.max(scaled_index % fraction.denominator)
        / fraction.denominator
    )


def spend_tier_clusters(orders: DataFrame, max_passes: int = 20) -> DataFrame:
    """Return each customer's spend tier (low, mid or high) and its centroid on the log(1 + revenue) scale.

    Centroids start at percentiles 1/6, 1/2 and 5/6. K-means iterates over distinct totals rather than customers.
    """
    customers = materialize(
        aggregate_measures(orders, "customer_id").select("customer_id", "cents")
    )
    revenue_counts = materialize(value_counts(customers, "cents"))
    percentiles = (
        running_totals(revenue_counts)
        .agg(*map(_log_revenue_percentile, _INITIAL_TIER_PERCENTILES))
        .first()
    )
    log_revenue = _log_revenue(col("cents"))
    points = revenue_counts.withColumnRenamed("value", "cents").withColumn(
        "spending", log_revenue
    )
    result = kmeans.refine_centroids(
        points, ["spending"], [[value or 0.0] for value in percentiles], max_passes
    )
    return (
        customers.withColumn("spending", log_revenue)
        .withColumn("centre", kmeans.nearest_centroid(["spending"], result.joined))
        .select(
            "customer_id",
            *metric_columns("total_revenue"),
            SPEND_TIERS.label("centre").alias("tier"),
            lit([centroid for (centroid,) in result.moved])[col("centre")].alias(
                "tier_centre"
            ),
        )
    )


def _log_rfm_features() -> list[Column]:
    return [log1p("recency_days"), log1p("orders"), _log_revenue(col("cents"))]


def _with_scaled_features(
    customers: DataFrame, means: Sequence[float], scales: Sequence[float]
) -> DataFrame:
    features = zip(_RFM_FEATURES, _log_rfm_features(), means, scales, strict=True)
    return customers.withColumns(
        {name: (value - mean) * scale for name, value, mean, scale in features}
    )


def train_segments(
    customers: DataFrame, folder: str, count: int = 4, tolerance: float = 1e-4
) -> None:
    """Fit segments to the output of ``recency_frequency_spending`` and save the model in ``folder``.

    Each feature is transformed with log(1 + x) and standardised to mean 0 and variance 1. After initialisation, k-means
    iterates over all customers until every centroid moves less than ``tolerance`` standard deviations.
    """
    features = _log_rfm_features()
    means, scales = customers.agg(
        array(*[coalesce(avg(feature), lit(0.0)) for feature in features]),
        array(
            *[
                when(
                    F.min(feature) < F.max(feature), 1 / stddev_pop(feature)
                ).otherwise(0.0)
                for feature in features
            ]
        ),
    ).first()
    points = _with_scaled_features(customers, means, scales).withColumn(
        "copies", lit(1)
    )
    centroids, _, stats = kmeans.refine_centroids(
        points,
        _RFM_FEATURES,
        kmeans.init_centroids(points, _RFM_FEATURES, count),
        tolerance=tolerance,
    )

    by_revenue = sorted(
        range(count),
        key=lambda i: -stats[i].cents / stats[i].size if i in stats else math.inf,
    )
    segment_ids = [by_revenue.index(cluster_id) + 1 for cluster_id in range(count)]
    model = create_small_dataframe(
        customers.sparkSession, [(means, scales, centroids, segment_ids)], _MODEL_SCHEMA
    )
    model.write.json(f"{folder}/model", mode="overwrite")


def assign_segments(customers: DataFrame, folder: str) -> DataFrame:
    """Add ``segment`` to ``recency_frequency_spending`` rows using the saved model, including for unseen customers."""
    model = customers.sparkSession.read.json(f"{folder}/model", _MODEL_SCHEMA).first()
    segment = lit(model.numbers)[kmeans.nearest_centroid(_RFM_FEATURES, model.centres)]
    return _with_scaled_features(customers, model.means, model.scales).select(
        *customers.columns, segment.alias("segment")
    )


def customer_behaviour_segments(
    orders: DataFrame, folder: str, count: int = 4
) -> DataFrame:
    """Return each customer's RFM metrics and segment. Segment 1 has the highest mean revenue."""
    customers = recency_frequency_spending(orders)
    train_segments(customers, folder, count)
    return assign_segments(customers, folder).select(
        "customer_id",
        "recency_days",
        *metric_columns("total_orders", "total_revenue"),
        "segment",
    )
