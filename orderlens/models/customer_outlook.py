"""Predict whether each customer will order again and how much revenue they will generate.

Both models are trained on historical snapshots. A snapshot holds every customer's features as of a given date and
their outcomes over the following ``horizon``. Snapshots are spaced one horizon apart, back to the first order, and
the last outcome window ends at the cutoff, so no later data leaks into training.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    floor,
    lit,
    log,
    log1p,
    rint,
    sequence,
    struct,
    try_divide,
    when,
)

from orderlens.functions.money import to_cents, to_dollars
from orderlens.models import training
from orderlens.operators.distribution import running_totals
from orderlens.sources.scratch import materialize

_DAYS_PER_YEAR = 365
# Each customer's mean order value is smoothed with this many pseudo-orders at the global mean.
_PRIOR_ORDERS = 5
# Added to the days between first and last order, so that a single order does not give an infinite order rate.
_PRIOR_DAYS = 90
_REG_PARAM = 1e-3


def build_customer_snapshots(
    orders: DataFrame, cutoff: date, horizon: int = 90
) -> tuple[DataFrame, DataFrame]:
    """Return all available historical snapshots and the snapshot at the cutoff.

    Orders are aggregated by customer and horizon-length period, numbered backwards from the cutoff. All of a customer's
    snapshots are computed from their array of periods, whose size is bounded by the date range.
    """
    age_days = datediff(lit(cutoff), "order_date")
    periods = orders.groupBy(
        "customer_id", floor(age_days / horizon).alias("number")
    ).agg(
        count("*").alias("orders"),
        F.sum(to_cents("order_value")).alias("cents"),
        F.min(age_days).alias("least_age"),
        F.max(age_days).alias("greatest_age"),
    )
    period_list = collect_list(struct("number", "orders", "cents", "least_age")).alias(
        "periods"
    )
    customers = materialize(
        periods.groupBy("customer_id").agg(
            period_list, F.max("greatest_age").alias("greatest_age")
        )
    )

    periods_back = col("back")

    def sum_periods(
        measure: str, latest: Column, num_periods: int | None = None
    ) -> Column:
        def add_period(acc: Column, period: Column) -> Column:
            in_window = (
                period.number >= latest
                if num_periods is None
                else period.number.between(latest, latest + num_periods - 1)
            )
            return acc + when(in_window, period[measure]).otherwise(0)

        return aggregate("periods", lit(0).cast("bigint"), add_period)

    last_order_age = array_min(
        F.filter("periods", lambda period: period.number >= periods_back)["least_age"]
    )
    columns = [
        "customer_id",
        sum_periods("orders", periods_back).alias("past_orders"),
        sum_periods("cents", periods_back).alias("past_cents"),
        (last_order_age - periods_back * horizon).alias("recency_days"),
        (col("greatest_age") - periods_back * horizon).alias("tenure_days"),
        sum_periods("orders", periods_back, 1).alias("recent_orders"),
        sum_periods("orders", periods_back, max(1, _DAYS_PER_YEAR // horizon)).alias(
            "year_orders"
        ),
        sum_periods("orders", periods_back - 1, 1).alias("next_orders"),
        sum_periods("cents", periods_back - 1, 1).alias("next_cents"),
    ]
    snapshot_offsets = explode(
        sequence(lit(1), floor(col("greatest_age") / horizon).cast("int"))
    )
    history = customers.filter(col("greatest_age") >= horizon).withColumn(
        "back", snapshot_offsets
    )
    return history.select(columns), customers.filter("greatest_age >= 0").withColumn(
        "back", lit(0)
    ).select(columns)


def _feature_columns() -> dict[str, Column]:
    """Return log-scaled features, so that a reseller with thousands of orders does not dominate the scale."""
    order_rate = col("past_orders") / (
        col("tenure_days") - col("recency_days") + _PRIOR_DAYS
    )
    return {
        "log_orders": log("past_orders"),
        "log_recent_orders": log1p("recent_orders"),
        "log_year_orders": log1p("year_orders"),
        "log_recency": log1p(col("recency_days") / 30),
        "log_tenure": log1p(col("tenure_days") / 30),
        "log_orders_missed": log1p(col("recency_days") * order_rate),
    }


def _cells(snapshots: DataFrame, label: Column) -> DataFrame:
    """Bin customers with similar features into weighted rows, so training cost does not grow with customer count."""
    features = _feature_columns()
    bin_keys = [rint(col(name) * 3).alias(f"{name}_step") for name in features]
    aggs = {name: avg(name) for name in features} | {
        "label": avg(label),
        "weight": count("*"),
    }
    bins = (
        snapshots.withColumns(features)
        .groupBy(*bin_keys)
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
    )
    return training.with_neutral_example(bins.select(*aggs), weight=0.01)


def _build_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(_feature_columns()), outputCol="features")


def train_return_model(history: DataFrame, folder: str) -> None:
    """Train and save a logistic regression that predicts a repeat order within the horizon."""
    bins = _cells(history, (col("next_orders") > 0).cast("int"))
    training.fit_and_save(
        Pipeline(
            stages=[_build_assembler(), training.build_glm("binomial", _REG_PARAM)]
        ),
        bins,
        folder,
    )


def predict_return(snapshot: DataFrame, folder: str) -> DataFrame:
    """Add ``return_probability`` to a snapshot using the saved model."""
    scored = training.apply_saved_model(
        snapshot.withColumns(_feature_columns()), folder
    )
    return scored.select(
        *snapshot.columns, col("prediction").alias("return_probability")
    )


def backtest_return_model(
    orders: DataFrame, folder: str, horizon: int = 90, cutoff: date | None = None
) -> DataFrame:
    """Return repeat-order predictions at the cutoff alongside actual outcomes, and write metrics to ``folder``."""
    history, holdout = build_customer_snapshots(
        orders, cutoff or training.holdout_cutoff(orders, horizon), horizon
    )
    train_return_model(history, folder)
    scored = predict_return(holdout, folder).withColumn(
        "returned", col("next_orders") > 0
    )
    scored = materialize(
        scored.select(
            "customer_id",
            "past_orders",
            "recency_days",
            "returned",
            "return_probability",
        )
    )
    training.report_metrics(
        training.evaluate_classifier(scored, "return_probability", col("returned")),
        folder,
    )
    return scored


def train_value_model(history: DataFrame, folder: str) -> None:
    """Train and save a revenue model for the horizon: Poisson-predicted order count times smoothed order value."""
    global_mean_cents = (
        history.agg(try_divide(F.sum("past_cents"), F.sum("past_orders"))).first()[0]
        or 0.0
    )
    order_count_glm = training.build_glm("poisson", _REG_PARAM)
    order_cents = f"(past_cents + {_PRIOR_ORDERS * global_mean_cents:e}) / (past_orders + {_PRIOR_ORDERS})"
    revenue_stage = SQLTransformer(
        statement=f"SELECT *, prediction * {order_cents} / 100 AS predicted_revenue FROM __THIS__"
    )
    bins = _cells(history, col("next_orders"))
    training.fit_and_save(
        Pipeline(stages=[_build_assembler(), order_count_glm, revenue_stage]),
        bins,
        folder,
    )


def predict_revenue(snapshot: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_revenue`` to a snapshot using the saved model."""
    scored = training.apply_saved_model(
        snapshot.withColumns(_feature_columns()), folder
    )
    return scored.select(*snapshot.columns, "predicted_revenue")


def _value_quality(scored: DataFrame) -> DataFrame:
    """Return one row with total predicted and actual revenue, and the top predicted decile's actual revenue share."""
    actual = col("actual_revenue").cast("double")
    histogram = scored.groupBy(to_cents("predicted_revenue").alias("value")).agg(
        count("*").alias("copies"),
        F.sum("predicted_revenue").alias("predicted"),
        F.sum(actual).alias("actual"),
    )
    in_top_decile = col("below") * 10 >= col("population") * 9
    return running_totals(histogram).agg(
        coalesce(F.sum("copies"), lit(0)).alias("rows"),
        F.sum("predicted").alias("predicted_revenue"),
        F.sum("actual").alias("actual_revenue"),
        try_divide(F.sum(when(in_top_decile, col("actual"))), F.sum("actual")).alias(
            "top_tenth_share"
        ),
    )


def backtest_value_model(
    orders: DataFrame, folder: str, horizon: int = 90, cutoff: date | None = None
) -> DataFrame:
    """Return per-customer revenue predictions at the cutoff alongside actuals, and write metrics to ``folder``."""
    history, holdout = build_customer_snapshots(
        orders, cutoff or training.holdout_cutoff(orders, horizon), horizon
    )
    train_value_model(history, folder)
    scored = materialize(
        predict_revenue(holdout, folder).select(
            "customer_id",
            to_dollars("past_cents").alias("past_revenue"),
            to_dollars("next_cents").alias("actual_revenue"),
            "predicted_revenue",
        )
    )
    training.report_metrics(_value_quality(scored), folder)
    return scored
