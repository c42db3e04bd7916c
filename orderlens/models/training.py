"""Shared utilities for the predictive models: holdout cutoffs, model persistence and evaluation metrics."""

import logging
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log,
    try_divide,
    when,
)

from orderlens.sources.scratch import Scratch
from orderlens.sources.tables import create_small_dataframe

_LOG = logging.getLogger(__name__)
# Scores are ranked in parallel within this many buckets. The number affects partition balance, never the result.
_NUM_BUCKETS = 10_000
_MIN_PROBABILITY = 1e-15


def holdout_cutoff(orders: DataFrame, days: int) -> date:
    """Return the last training date when the final ``days`` are held out."""
    max_date = orders.agg(F.max("order_date")).first()[0]
    return (max_date or date.today()) - timedelta(days)


def fit_and_save(pipeline: Pipeline, examples: DataFrame, folder: str) -> None:
    """Fit a pipeline on weighted examples, materialized to avoid recomputation, and save the model in ``folder``."""
    with Scratch(examples.sparkSession) as scratch:
        pipeline.fit(scratch.keep(examples)).write().overwrite().save(f"{folder}/model")


def apply_saved_model(df: DataFrame, folder: str) -> DataFrame:
    """Transform ``df`` with the model that ``fit_and_save`` wrote to ``folder``."""
    return PipelineModel.load(f"{folder}/model").transform(df)


def with_neutral_example(examples: DataFrame, weight: float) -> DataFrame:
    """Add one featureless example with ``label`` 0.5, so that even empty or single-class data can be fitted."""
    neutral = create_small_dataframe(
        examples.sparkSession, [(0.5, weight)], "label double, weight double"
    )
    return examples.unionByName(neutral, allowMissingColumns=True).fillna(0)


def build_glm(family: str, reg_param: float) -> GeneralizedLinearRegression:
    """Build a weighted GLM. Its Newton solver converges in a few iterations where gradient methods need dozens."""
    return GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=reg_param, tol=1e-3
    )


def evaluate_classifier(
    scored: DataFrame, probability_col: str, outcome: Column
) -> DataFrame:
    """Return one row with exact ROC AUC, plus log loss and MSE for the model and the best constant predictor."""
    probability = col(probability_col)
    label = outcome.cast("int")
    likelihood = greatest(
        when(outcome, probability).otherwise(1 - probability), lit(_MIN_PROBABILITY)
    )
    score_stats = scored.groupBy(
        floor(probability * _NUM_BUCKETS).alias("bracket"), probability.alias("chance")
    ).agg(
        F.sum(label).alias("positives"),
        F.sum(1 - label).alias("negatives"),
        F.sum(-log(likelihood)).alias("log_loss"),
        F.sum(F.pow(probability - label, 2)).alias("squared_error"),
    )
    negatives_below_in_bucket = (
        F.sum("negatives").over(Window.partitionBy("bracket").orderBy("chance"))
        - col("negatives") / 2
    )
    sums = [F.sum(name).alias(name) for name in (*score_stats.columns[2:], "wins")]
    buckets = (
        score_stats.withColumn("wins", col("positives") * negatives_below_in_bucket)
        .groupBy("bracket")
        .agg(*sums)
    )
    negatives_in_lower_buckets = (
        F.sum("negatives").over(Window.orderBy("bracket")) - col("negatives")
    ).cast("double")
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    row_count = positives + negatives
    base_rate = positives / row_count
    return buckets.withColumn(
        "wins", col("wins") + col("positives") * negatives_in_lower_buckets
    ).agg(
        coalesce(row_count, lit(0)).alias("rows"),
        try_divide(F.sum("wins"), positives * 1.0 * negatives).alias("roc_auc"),
        (F.sum("log_loss") / row_count).alias("log_loss"),
        (-base_rate * log(base_rate) - (1 - base_rate) * log(1 - base_rate)).alias(
            "constant_log_loss"
        ),
        (F.sum("squared_error") / row_count).alias("squared_error"),
        (base_rate * (1 - base_rate)).alias("constant_squared_error"),
    )


def report_metrics(metrics_df: DataFrame, folder: str) -> dict:
    """Write one row of metrics as JSON to ``folder/quality``, log it and return it as a dict."""
    metrics_df.write.json(f"{folder}/quality", mode="overwrite", ignoreNullFields=False)
    metrics = (
        metrics_df.sparkSession.read.json(f"{folder}/quality", metrics_df.schema)
        .first()
        .asDict()
    )
    _LOG.info("held-out quality in %s: %s", folder, metrics)
    return metrics
