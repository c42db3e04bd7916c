"""Predict the probability of delivery failure with logistic regression.

Orders with the same features and outcome are first aggregated into one weighted row. The fit is identical to training
on individual orders, but the optimizer iterates over a table that does not grow with the order count. Features are
sparse, so any number of categories and payment methods is supported.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    lit,
    log1p,
    month,
    rint,
    struct,
)

from orderlens.functions.dates import weekday_number
from orderlens.models import training
from orderlens.operators.tally import aggregate_measures
from orderlens.sources.scratch import materialize

# L2 regularization strength. Shrinking coefficients toward 0 avoids overfitting rare categories and category-months.
_PRIOR_PRECISION = 8.0
# The largest vocabulary that a vector can index, so that every level has a coefficient.
_MAX_LEVELS = 2**31 - 1


def _feature_columns() -> dict[str, Column]:
    return {
        "product_category": col("product_category"),
        "payment_method": col("payment_method"),
        "weekday": weekday_number(),
        "month_of_year": month("order_date"),
        "log_value": rint(log1p("order_value") * 2) / 2,
    }


def _with_feature_levels(df: DataFrame) -> DataFrame:
    """Add a ``levels`` array of categorical feature tokens, such as ``weekday:5``."""
    effects = [["product_category"], ["payment_method"], ["weekday"], ["month_of_year"]]
    effects.append(["month_of_year", "product_category"])
    return df.withColumn(
        "levels",
        array(*[concat_ws(":", lit("*".join(cols)), *cols) for cols in effects]),
    )


def train_failure_model(orders: DataFrame, folder: str) -> None:
    """Train on orders with a known delivery outcome and save the model."""
    features = _feature_columns()
    counts = materialize(
        aggregate_measures(orders.withColumns(features), *features).select(
            *features, "orders", "failures"
        )
    )
    examples = counts.withColumns(
        {"label": col("failures") / col("orders"), "weight": col("orders")}
    )
    failed = struct(
        lit(1.0).alias("label"), (col("weight") * col("label")).alias("weight")
    )
    delivered = struct(
        lit(0.0).alias("label"), (col("weight") * (1 - col("label"))).alias("weight")
    )
    outcomes = training.with_neutral_example(examples, 1.0).select(
        *features, inline(array(failed, delivered))
    )
    # Scale by the order count because the penalty is added to the mean loss per order.
    reg_param = _PRIOR_PRECISION / ((counts.agg(F.sum("orders")).first()[0] or 0) + 1)
    stages = [
        CountVectorizer(
            inputCol="levels", outputCol="level_flags", vocabSize=_MAX_LEVELS
        ),
        VectorAssembler(inputCols=["level_flags", "log_value"], outputCol="features"),
        LogisticRegression(
            weightCol="weight", regParam=reg_param, standardization=False, maxIter=1000
        ),
    ]
    training.fit_and_save(
        Pipeline(stages=stages),
        _with_feature_levels(outcomes.filter(col("weight") > 0)),
        folder,
    )


def score_orders(orders: DataFrame, folder: str) -> DataFrame:
    """Add ``failure_probability`` using the saved model. Unseen levels score as average; ``delivered`` is not read."""
    scored = training.apply_saved_model(
        _with_feature_levels(orders.withColumns(_feature_columns())), folder
    )
    return scored.select(
        *orders.columns, vector_to_array("probability")[1].alias("failure_probability")
    )


def backtest_failure_model(
    orders: DataFrame, folder: str, days: int = 90, cutoff: date | None = None
) -> DataFrame:
    """Train on orders up to the cutoff, score the holdout orders, and write evaluation metrics to ``folder``."""
    is_train = col("order_date") <= (cutoff or training.holdout_cutoff(orders, days))
    train_failure_model(orders.filter(is_train), folder)
    scored = score_orders(orders.filter(~is_train), folder)
    scored = materialize(scored.select("order_id", "delivered", "failure_probability"))
    training.report_metrics(
        training.evaluate_classifier(
            scored, "failure_probability", col("delivered") == 0
        ),
        folder,
    )
    return scored
