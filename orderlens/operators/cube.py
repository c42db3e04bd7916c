"""Revenue and failures by every combination of category, payment method, weekday and value band."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    explode,
    getbit,
    lit,
    nullif,
    posexplode,
    when,
)

from orderlens.functions.bands import ORDER_VALUE_BANDS
from orderlens.functions.dates import WEEKDAY_NAMES, weekday_number
from orderlens.functions.money import truncating_div
from orderlens.operators.order_values import with_value_band
from orderlens.operators.shuffles import repartition_by_size
from orderlens.operators.tally import MEASURES, metric_columns, aggregate_measures

_NAME_COLUMNS = ("product_category", "payment_method")
# Grouping columns for each subtotal level.
_SUBTOTAL_GROUPING_SETS = (_NAME_COLUMNS[:1], _NAME_COLUMNS[1:], ())
_ATTRIBUTES = (*_NAME_COLUMNS, "dow_number", "band")
# Sentinel values for "any": one past the last weekday index and one past the last band index.
_ANY_WEEKDAY = len(WEEKDAY_NAMES)
_ANY_BAND = len(ORDER_VALUE_BANDS.labels)
_SLOTS_PER_WEEKDAY = _ANY_BAND + 1
_SLOTS = (_ANY_WEEKDAY + 1) * _SLOTS_PER_WEEKDAY


def _slot_bit(weekday: Column, band: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), weekday * _SLOTS_PER_WEEKDAY + band
    )


def _aggregate_subtotals(bitmaps_df: DataFrame, max_rows: int) -> DataFrame:
    """Aggregate each customer's ``slots`` bitmap for every subtotal grouping set.

    The input has at most ``max_rows`` rows, one per customer, category and payment method. It is repartitioned by
    customer before the explode, so the exploded rows need no shuffle and partition size stays bounded. The number of
    category and payment method pairs caps the rows per customer, so high-volume customers do not cause skew.
    """

    def null_unless_grouped(name: str) -> Column:
        set_ids = [
            set_id
            for set_id, columns in enumerate(_SUBTOTAL_GROUPING_SETS)
            if name in columns
        ]
        return when(col("kind").isin(set_ids), col(name)).alias(name)

    return (
        repartition_by_size(
            bitmaps_df, max_rows * len(_SUBTOTAL_GROUPING_SETS), "customer_id"
        )
        .withColumn("kind", explode(lit(list(range(len(_SUBTOTAL_GROUPING_SETS))))))
        .groupBy("customer_id", "kind", *map(null_unless_grouped, _NAME_COLUMNS))
        .agg(bit_or("slots").alias("slots"))
        .drop("kind")
    )


def _count_distinct_customers(orders: DataFrame) -> DataFrame:
    """Return the exact distinct customer count for each cube cell.

    A plain distinct count would shuffle each customer's orders sixteen times. The 48 combinations of weekday (or any)
    and band (or any) fit in a bigint bitmap, so only the four grouping sets of category and payment method need
    separate rows.
    """
    weekdays = (col("dow_number"), lit(_ANY_WEEKDAY))
    bands = (col("band"), lit(_ANY_BAND))
    slot_mask = sum(_slot_bit(weekday, band) for weekday in weekdays for band in bands)
    bitmaps_df = orders.groupBy("customer_id", *_NAME_COLUMNS).agg(
        bit_or(slot_mask).alias("slots")
    )
    slot_counts = [F.sum(getbit("slots", lit(slot))) for slot in range(_SLOTS)]
    weekday = truncating_div(col("slot"), _SLOTS_PER_WEEKDAY).cast("int")
    return (
        bitmaps_df.unionByName(_aggregate_subtotals(bitmaps_df, orders.count()))
        .groupBy(*_NAME_COLUMNS)
        .agg(array(*slot_counts).alias("per_slot"))
        .select(*_NAME_COLUMNS, posexplode("per_slot").alias("slot", "customers"))
        .filter(col("customers") > 0)
        .select(
            *_NAME_COLUMNS,
            nullif(weekday, lit(_ANY_WEEKDAY)).alias("dow_number"),
            nullif(col("slot") % _SLOTS_PER_WEEKDAY, lit(_ANY_BAND)).alias("band"),
            "customers",
        )
    )


def failure_cube(orders: DataFrame) -> DataFrame:
    """Return orders, customers, revenue and failures for all 16 grouping sets. Rolled-up dimensions are null."""
    enriched_df = with_value_band(orders).withColumn("dow_number", weekday_number())
    cube_df = (
        aggregate_measures(enriched_df, *_ATTRIBUTES)
        .cube(*_ATTRIBUTES)
        .agg(*[F.sum(name).alias(name) for name in MEASURES])
    )
    combined_df = cube_df.unionByName(
        _count_distinct_customers(enriched_df), allowMissingColumns=True
    )
    return aggregate_measures(
        combined_df, *_ATTRIBUTES, customers=F.sum("customers")
    ).select(
        *_NAME_COLUMNS,
        "dow_number",
        ORDER_VALUE_BANDS.label("band").alias("value_band"),
        *metric_columns("total_orders"),
        "customers",
        *metric_columns(
            "total_revenue", "failed_deliveries", "revenue_at_risk", "failure_rate_pct"
        ),
    )
