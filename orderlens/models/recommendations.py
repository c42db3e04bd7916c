"""Recommend the categories that each customer is most likely to order next.

Scores follow a Dirichlet-multinomial posterior: the customer's order counts per category plus a fixed pseudo-count
distributed by overall popularity. New customers therefore get the best sellers, and frequent ones their favourites.
Only the customer's own categories and the overall best sellers can rank highest, so no other candidates are scored.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from orderlens.models import training
from orderlens.operators.joins import join_lookup
from orderlens.operators.shuffles import repartition_by_size
from orderlens.sources.editions import current_edition, new_edition
from orderlens.sources.scratch import materialize

PRIOR_ORDERS = 10
_KEY_COLUMNS = ["customer_id", "product_category"]


def _category_popularity(history: DataFrame) -> DataFrame:
    """Return each category's ``share`` of past orders and its popularity rank (``place``)."""
    totals = history.groupBy("product_category").agg(
        F.sum("past_orders").alias("orders")
    )
    share = col("orders") / F.sum("orders").over(Window.partitionBy())
    rank = row_number().over(Window.orderBy(desc("orders"), "product_category"))
    return materialize(
        totals.select(
            "product_category", share.alias("share"), rank.alias("place"), "orders"
        )
    )


def recommend(
    history: DataFrame, count: int = 3, prior_orders: float = PRIOR_ORDERS
) -> DataFrame:
    """Rank each customer's top ``count`` categories from materialized ``past_orders`` per customer and category."""
    popularity = _category_popularity(history)
    category_shares = collect_list(struct("product_category", "share"))
    best_sellers = (
        popularity.filter(col("place") <= count).agg(category_shares).scalar()
    )
    purchased = join_lookup(history, popularity, ["product_category"], "orders").select(
        *_KEY_COLUMNS, "share", "past_orders"
    )
    customers = (
        history.select("customer_id")
        .distinct()
        .withColumn("best_sellers", best_sellers)
    )
    candidates = purchased.union(
        customers.select("customer_id", inline("best_sellers"), lit(0))
    )
    score = (F.sum("past_orders") + prior_orders * F.max("share")).alias("score")
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "product_category")
    )
    by_customer = repartition_by_size(
        candidates, history.count() * (1 + count), "customer_id"
    )
    ranked = by_customer.groupBy(_KEY_COLUMNS).agg(score).withColumn("rank", rank)
    return ranked.filter(col("rank") <= count).select(
        "customer_id", "rank", "product_category"
    )


def _evaluate_recommendations(results: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row with the mean holdout hit rate per returning customer, for recommendations and best sellers."""
    returning = customers.filter("past_orders > 0 AND later_orders > 0")
    hit_rate_sum = results.agg(
        F.sum(try_divide("later_category_orders", "later_orders"))
    ).scalar()
    baseline = avg(col("later_best_sellers") / col("later_orders")).alias(
        "best_sellers_hit_share"
    )
    return returning.agg(F.count("*").alias("rows"), baseline).withColumn(
        "hit_share", try_divide(hit_rate_sum, "rows")
    )


def backtest_recommendations(
    orders: DataFrame,
    folder: str,
    count: int = 3,
    days: int = 90,
    cutoff: date | None = None,
) -> DataFrame:
    """Save recommendations as of the cutoff, report metrics, and return the recommendations with holdout counts."""
    spark = orders.sparkSession
    is_train = col("order_date") <= (cutoff or training.holdout_cutoff(orders, days))
    split_counts = (
        count_if(is_train).alias("past_orders"),
        count_if(~is_train).alias("later_category_orders"),
    )
    order_counts = materialize(orders.groupBy(_KEY_COLUMNS).agg(*split_counts))
    history = order_counts.filter("past_orders > 0").drop("later_category_orders")
    with new_edition(spark, f"{folder}/recommendations") as staging_path:
        recommend(history, count).write.parquet(staging_path, mode="append")
    recommendations = spark.read.parquet(
        current_edition(spark, f"{folder}/recommendations")
    )

    best_sellers = (
        _category_popularity(history)
        .filter(col("place") <= count)
        .agg(collect_list("product_category"))
        .scalar()
    )
    baseline_hits = when(
        array_contains(best_sellers, col("product_category")),
        col("later_category_orders"),
    )
    customers = materialize(
        order_counts.withColumn("later_if_best", baseline_hits.otherwise(0))
        .groupBy("customer_id")
        .agg(
            F.sum("past_orders").alias("past_orders"),
            F.sum("later_category_orders").alias("later_orders"),
            F.sum("later_if_best").alias("later_best_sellers"),
        )
    )
    row_count = recommendations.count() + order_counts.count()
    results = repartition_by_size(recommendations, row_count, "customer_id").join(
        customers, "customer_id"
    )
    results = (
        repartition_by_size(results, row_count, *_KEY_COLUMNS)
        .join(order_counts, _KEY_COLUMNS, "left")
        .fillna(0, "later_category_orders")
    )
    results = materialize(
        results.select(
            *recommendations.columns, "later_orders", "later_category_orders"
        )
    )
    training.report_metrics(_evaluate_recommendations(results, customers), folder)
    return results
