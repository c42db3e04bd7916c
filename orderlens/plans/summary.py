"""A summary table by category and month, refreshed incrementally from the order table's monthly partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from orderlens.operators.delivery import tally_category_months
from orderlens.operators.tally import metric_columns
from orderlens.plans.store import OrderStore
from orderlens.sources.scratch import Scratch

_SUMMARY_KEYS = ["product_category", "year_month"]
_METRIC_COLUMNS = (
    "total_orders",
    "total_revenue",
    "failed_deliveries",
    "revenue_at_risk",
)


def summarize(orders: DataFrame) -> DataFrame:
    """Aggregate order count, revenue, failed deliveries and revenue at risk for each category and month with orders."""
    return tally_category_months(orders).select(
        *_SUMMARY_KEYS, *metric_columns(*_METRIC_COLUMNS)
    )


def refresh_summary(store: OrderStore) -> DataFrame:
    """Build the summary or recompute its changed months; return it with new and changed rows flagged ``restated``.

    The summary is labelled with the orders version it was computed from, so it can catch up after any number of
    loads and merges, even if a run stopped between writing the two tables.
    """
    orders, summary = store.orders, store.summary
    source_version = summary.create(summarize(orders.read([])).schema).current().label
    previous_df = summary.read().select(
        *_SUMMARY_KEYS, struct(*_METRIC_COLUMNS).alias("before")
    )
    changed_months = orders.partitions_changed_since(int(source_version or 0))
    with Scratch(store.spark) as scratch:
        # The write counts its rows first, so materialize them to avoid a second scan of the orders.
        recomputed_df = scratch.keep(summarize(orders.read(changed_months)))
        summary.replace_partitions(
            changed_months, recomputed_df, label=str(orders.current().number)
        )
    return (
        summary.read()
        .join(previous_df, _SUMMARY_KEYS, "left")
        .select(
            *_SUMMARY_KEYS,
            *_METRIC_COLUMNS,
            (~struct(*_METRIC_COLUMNS).eqNullSafe(col("before"))).alias("restated")
        )
    )
